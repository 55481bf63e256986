"""Byte-level BPE encoding and decoding of whole texts with a local rank file.

Null text is empty text.  Empty text has no tokens.  Every text decodes back to
its own UTF-8 bytes.  Columns of the input other than the encoded one pass
through; the new column replaces one of the same name.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.storage import map_batches

#: The split pattern published with the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Longer texts are encoded in pieces of about so many characters.
PIECE_CHARS = 100_000

#: The split pattern takes a run of white space but its last character as one
#: match, and its engine gives up on very long runs; from this length on they
#: are cut out and encoded as the one match that they are.
LONG_SPACE = 10_000
_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Between a letter or digit and a space or line break a match of the split
#: pattern always ends, and what follows does not depend on what came before.
_SAFE_BOUNDARY = re.compile(r"(?<=[^\W_])(?=[ \n])")


@lru_cache(maxsize=4)
def encoder(rank_lines: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once in each Python worker."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines()) if token}
    return tiktoken.Encoding("local-ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def read_ranks(path: str) -> bytes:
    """The content of a rank file on the machine that starts the job."""
    with open(path, "rb") as file:
        return file.read()


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text where the split pattern always cuts, after ``size`` characters or more."""
    start = 0
    while len(text) - start > size and (cut := _SAFE_BOUNDARY.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _encode_pieces(encoding: tiktoken.Encoding, text: str) -> list[np.ndarray]:
    return [encoding.encode_to_numpy(piece, disallowed_special=()) for piece in safe_pieces(text)]


def encode_text(encoding: tiktoken.Encoding, text: str, long_space: int = LONG_SPACE) -> np.ndarray:
    """The token ids of one text."""
    if len(text) < long_space:
        return encoding.encode_to_numpy(text, disallowed_special=())
    parts, at = [], 0
    for run in re.finditer(f"[{_SPACES}]{{{long_space},}}", text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        parts += _encode_pieces(encoding, text[at : run.start()])
        parts.append(np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32))
        at = end
    return np.concatenate([*parts, *_encode_pieces(encoding, text[at:])])


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    columns = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n != name}
    return pa.RecordBatch.from_pydict(columns | {name: values})


def _schema_with(frame: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in frame.schema if f.name != name] + [T.StructField(name, kind)])


def encode(frame: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of column ``text`` as an array of ints."""
    shared = frame.sparkSession.sparkContext.broadcast(ranks)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(shared.value)
        for batch in batches:
            found = [encode_text(encoding, value or "") for value in batch.column(text).to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            values = np.concatenate(found).astype(np.int32)
            yield _with_column(batch, ids, pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)))

    return frame.transform(map_batches, encode_batches, _schema_with(frame, ids, T.ArrayType(T.IntegerType())))


def decode(frame: DataFrame, ranks: bytes, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the ids in column ``ids`` stand for; null ids give no bytes."""
    shared = frame.sparkSession.sparkContext.broadcast(ranks)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(shared.value)
        for batch in batches:
            found = [encoding.decode_bytes(value or []) for value in batch.column(ids).to_pylist()]
            yield _with_column(batch, decoded, pa.array(found, pa.binary()))

    return frame.transform(map_batches, decode_batches, _schema_with(frame, decoded, T.BinaryType()))


def default_rank_file() -> str:
    """The 50k rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Per document: token count, digest of its ids, and digest of the bytes they decode to."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return digests(documents, read_ranks(rank_file or default_rank_file()))


def digests(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode ``text``; return sizes and SHA-256 digests of both results."""
    encoded = encode(documents.select("doc_id", "text"), ranks).select(
        "doc_id",
        "token_ids",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
    )
    return decode(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
