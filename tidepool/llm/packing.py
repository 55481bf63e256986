"""Token ids packed into fixed-length training rows, as binary matrices.

Best-fit-decreasing packing: segments, longest first, go to the open row with
the least room that still holds them, which a segment tree over the rooms
finds.  Texts longer than a row are cut into pieces first; no token is lost.

Each output record is one matrix:

* ``ids``: ``n_rows`` x ``row_length`` little-endian ids (``id_bytes`` each),
* ``cu_seqlens``: running segment lengths over the flattened matrix, from 0;
  the padding at a row's end is a segment too, so they cover every position,
* ``position_resets``: where positions start again from 0,
* ``doc_ids`` and ``pieces``: whose text a segment holds and which piece of it
  (from 0); both are null for padding.

Null and empty texts have no tokens, hence no segment.  A null ``doc_id`` stays
null with piece numbers that are not null.  Repeated rows are packed each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidepool.llm.byte_bpe import default_rank_file, encode_text, encoder, read_ranks
from tidepool.llm.storage import map_batches

ROW_LENGTH = 2048
ROWS_PER_MATRIX = 64
#: A task packs so many tokens at a time, which bounds its memory.
BLOCK_TOKENS = 4_000_000
PADDING_ID = 50_256

MATRIX_SCHEMA = T.StructType([
    T.StructField("n_rows", T.IntegerType()),
    T.StructField("row_length", T.IntegerType()),
    T.StructField("id_bytes", T.IntegerType()),
    T.StructField("ids", T.BinaryType()),
    T.StructField("cu_seqlens", T.ArrayType(T.IntegerType())),
    T.StructField("position_resets", T.ArrayType(T.IntegerType())),
    T.StructField("doc_ids", T.ArrayType(T.LongType())),
    T.StructField("pieces", T.ArrayType(T.IntegerType())),
])


class RoomIndex:
    """Open rows by room left; finds the smallest room of at least a given size.

    A segment tree over the rooms 0 to ``capacity`` holds how many rows have each.
    """

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the smallest room >= size, if any."""
        node = size + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.rows[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Rows of segment numbers; each row's lengths add up to ``capacity`` at most."""
    rows: list[list[int]] = []
    rooms = RoomIndex(capacity)
    for segment in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[segment])
        found = rooms.take(size)
        if found:
            room, row = found
            rows[row].append(segment)
        else:
            room, row = capacity, len(rows)
            rows.append([segment])
        if room > size:
            rooms.add(room - size, row)
    return rows


def pack_block(texts: list[np.ndarray], doc_ids: list[int | None], row_length: int, rows_per_matrix: int, padding_id: int, id_type: np.dtype) -> Iterator[dict]:
    """Pack the token ids of some texts; yields one record for each matrix."""
    pieces = [(k, part, ids[at : at + row_length]) for k, ids in enumerate(texts) for part, at in enumerate(range(0, len(ids), row_length))]
    rows = best_fit_decreasing(np.array([len(p[2]) for p in pieces], np.int64), row_length)
    for first in range(0, len(rows), rows_per_matrix):
        some = rows[first : first + rows_per_matrix]
        matrix = np.full((len(some), row_length), padding_id, id_type)
        sizes, docs, parts = [], [], []
        for line, row in zip(matrix, some, strict=True):
            at = 0
            for segment in row:
                k, part, ids = pieces[segment]
                line[at : at + len(ids)] = ids
                at += len(ids)
                sizes.append(len(ids))
                docs.append(doc_ids[k])
                parts.append(part)
            if at < row_length:
                sizes.append(row_length - at)
                docs.append(None)
                parts.append(None)
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        yield {
            "n_rows": len(some), "row_length": row_length, "id_bytes": id_type.itemsize, "ids": matrix.tobytes(),
            "cu_seqlens": ends, "position_resets": ends[:-1], "doc_ids": docs, "pieces": parts,
        }


def packed_matrices(documents: DataFrame, ranks: bytes, row_length: int = ROW_LENGTH, rows_per_matrix: int = ROWS_PER_MATRIX, padding_id: int = PADDING_ID, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Encode the texts of ``documents`` (doc_id, text) and pack them into matrices."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    arrow_schema = pa.schema([
        ("n_rows", pa.int32()), ("row_length", pa.int32()), ("id_bytes", pa.int32()), ("ids", pa.binary()),
        ("cu_seqlens", pa.list_(pa.int32())), ("position_resets", pa.list_(pa.int32())),
        ("doc_ids", pa.list_(pa.int64())), ("pieces", pa.list_(pa.int32())),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(shared.value)
        id_type = np.dtype("<u2" if max(encoding.max_token_value, padding_id) < 1 << 16 else "<u4")
        texts: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for record in pack_block(texts, doc_ids, row_length, rows_per_matrix, padding_id, id_type):
                yield pa.RecordBatch.from_pylist([record], arrow_schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode_text(encoding, text.as_py() or "").astype(id_type)
                texts.append(ids)
                doc_ids.append(doc_id)
                held += len(ids)
                if held >= block_tokens:
                    yield from flush()
                    texts, doc_ids, held = [], [], 0
        yield from flush()

    return documents.select("doc_id", "text").transform(map_batches, pack, MATRIX_SCHEMA)


def write_packed(documents: DataFrame, ranks: bytes, path: str, **options: int) -> None:
    """Write the packed matrices of ``documents`` as Parquet files at ``path``."""
    packed_matrices(documents, ranks, **options).write.parquet(path)


def packed_corpus(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """All documents as packed matrices of 50k byte-level BPE ids."""
    ranks = read_ranks(rank_file or default_rank_file())
    return packed_matrices(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)
