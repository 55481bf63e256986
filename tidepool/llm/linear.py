"""Hashed text features and small linear models fitted on the driver.

Models are fitted on a bounded sample of labelled rows; its bound is a parameter
of the operator that draws it.  Features are computed in tasks over whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import map_batches
from tidepool.llm.words import utf8_bytes

FEATURES = 4096
#: Texts whose features are held at a time.
TEXTS_PER_BLOCK = 256
TRAINING_STEPS = 200


def blocks(batch: pa.RecordBatch | pa.Array, rows: int = TEXTS_PER_BLOCK) -> Iterator[pa.RecordBatch | pa.Array]:
    """Cut a batch or column into slices of a few rows."""
    for at in range(0, len(batch), rows):
        yield batch.slice(at, rows)


def gram_features(texts: pa.Array, table: np.ndarray, features: int = FEATURES) -> np.ndarray:
    """Hashed counts of three-byte sequences, square-rooted and scaled to length 1.

    ``table`` maps bytes to bytes first; a text of fewer than three bytes has
    no features.
    """
    data, offsets = utf8_bytes(texts)
    data = table[data].astype(np.uint32)
    grams = (data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)) * np.uint32(2654435761) if len(data) > 2 else data[:0]
    places = (grams >> np.uint32(32 - (features.bit_length() - 1))).astype(np.int64)
    out = np.zeros((len(offsets) - 1, features), np.float32)
    for row, low, high in zip(out, offsets[:-1], offsets[1:], strict=True):
        if high - low > 2:
            row += np.bincount(places[low : high - 2], minlength=features)
            row /= high - low - 2
    return np.sqrt(out)


def share_for(rows: int, wanted: int) -> float:
    """The share of rows to draw for about ``wanted`` of them."""
    return min(1.0, wanted / max(rows, 1))


def drawn(key: F.Column, share: F.Column) -> F.Column:
    """True for about ``share`` of all keys, always the same ones."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000


def collect_features(sample: DataFrame, label: str, features: Callable[[pa.Array], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The features and labels of a bounded sample (text, label), on the driver."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                found = features(block.column(0)).astype(np.float16)
                yield pa.RecordBatch.from_arrays([block.column(1), pa.array([row.tobytes() for row in found], pa.binary())], ["label", "features"])

    kind = dict(sample.dtypes)[label]
    rows = sample.select("text", label).transform(map_batches, compute, f"label {kind}, features binary").toArrow()
    values = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float16)
    return values.reshape(len(rows), -1 if len(rows) else 0).astype(np.float32), np.array(rows["label"].to_pylist())


def descend(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, rate: float, steps: int = TRAINING_STEPS) -> np.ndarray:
    """Minimise a smooth convex function by accelerated gradient steps."""
    at = ahead = start
    for step in range(steps):
        after = ahead - rate * gradient(ahead)
        ahead = after + step / (step + 3) * (after - at)
        at = after
    return at


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """A linear support vector machine (squared hinge loss); the last weight is the bias.

    Both classes weigh the same, however many rows they have.
    """
    side = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)

    def gradient(w: np.ndarray) -> np.ndarray:
        slack = np.maximum(0, 1 - side * (x @ w[:-1] + w[-1])) * side * weight
        return np.append(penalty * w[:-1] - 2 * (slack @ x), -2 * slack.sum()).astype(np.float32)

    return descend(gradient, np.zeros(x.shape[1] + 1, np.float32), 0.25)


def logistic(values: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-values)), without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * values))
