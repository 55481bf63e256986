"""Words of many texts at once, as 64-bit hashes in numpy arrays.

The functions work on an Arrow string column inside a task.  They look at the
UTF-8 bytes of the whole column together, so their cost is a few array
operations per byte and does not depend on how the words are spread over rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

HASH_CHUNK_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (a bijection)."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def byte_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """Maps a byte to itself (A-Z to lower case), and separators to 0."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[0] = 1
    table[list(separators)] = 0
    return table


#: Words are runs of anything but a space or the control characters 9 to 13.
SPACED = byte_table(b" \t\n\v\f\r")
#: Words are runs of ASCII letters, ASCII digits and all non-ASCII characters.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))

_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class Words(NamedTuple):
    """Word hashes in text order; text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its texts in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2] if len(column) else None
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def words(column: pa.Array, table: np.ndarray = SPACED) -> Words:
    """All words of a column of texts, by the byte classes of ``table``."""
    data, offsets = utf8_bytes(column)
    data = table[data]
    inside = data != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(offsets) > 0)
    first[offsets[full]] = inside[offsets[full]]
    last[offsets[full + 1] - 1] = inside[offsets[full + 1] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(span_hashes(data, starts, ends), np.searchsorted(starts, offsets), starts, ends)


_powers: list[np.ndarray] = []


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < size:
        size = max(size, HASH_CHUNK_BYTES)
        base = np.full(size, _BASE, np.uint64)
        inverse = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        base[0] = inverse[0] = 1
        _powers[:] = [np.cumprod(base), np.cumprod(inverse)]
    return _powers[0], _powers[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order of their starts.

    Running sums of byte values times powers of an odd base give every span's
    polynomial hash by one subtraction, without a loop over words.
    """
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, low + HASH_CHUNK_BYTES, "right")))
        high = int(ends[done:upto].max())
        power, inverse = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * power[: high - low], out=sums[1:])
        a, b = starts[done:upto] - low, ends[done:upto] - low
        out[done:upto] = mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
        done = upto
    return out


def hash_of(text: str, table: np.ndarray = SPACED) -> list[int]:
    """The hashes of one text's words."""
    return words(pa.array([text]), table).hashes.tolist()


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, size):
        out = mix(out * np.uint64(_BASE) + hashes[k : k + count])
    return out
