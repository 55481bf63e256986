"""Token counts of whole texts under a local SentencePiece model, without their token ids.

A text is cut into pre-tokens that the model never joins: before a run of spaces,
and before a line break.  The tokens of each distinct pre-token are counted once.
A document's count is the sum over its distinct pre-tokens of how often it has
each, times that one's tokens.

The counts of the most frequent pre-tokens, up to ``FREQUENT``, go to every task
and settle most of a document at once.  What is left, the rare pre-tokens, meets
its counts in a join by pre-token, where no key is frequent.

Rules for odd rows: null text is empty and has no bytes and no tokens.  Repeated
rows are each counted and returned.  An empty table gives an empty result.  Other
columns pass through, but new columns replace those of the same name.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.storage import map_batches, stored

MODEL_FILE = "piece_bpe_32k.model"
#: Most pre-tokens whose counts every task holds, and the longest of them in characters.
FREQUENT, FREQUENT_CHARS = 400_000, 40
#: Distinct pre-tokens that a task collects before it hands them on.
COLLECTED = 400_000

#: The model's own sign for a space; in a text it means the same.
_SPACE_SIGN = "▁"
_CUT = re.compile("(?<=[^ ]) |(?=\n)")


def pre_tokens(text: str) -> list[str]:
    """The parts of a text that are encoded independently of each other.

    The model puts a space before whatever it encodes, so a part that follows a
    space goes without it.  A part that begins with a line break follows none.
    """
    text = text.replace(_SPACE_SIGN, " ")
    if not text:
        return []
    if text[0] == " " or "  " in text:
        return _CUT.split(text)
    return text.replace("\n", " \n").split(" ")


@lru_cache(maxsize=2)
def processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The model's encoder, built once in each Python worker.

    Raises ``ValueError`` for a model that joins text over a space or line break.
    """
    loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [loaded.id_to_piece(i) for i in range(loaded.get_piece_size())]
    if any(_SPACE_SIGN in piece.lstrip(_SPACE_SIGN) or "\n" in piece for piece in pieces) or loaded.normalize("\n  x ") != f"{_SPACE_SIGN}\n{_SPACE_SIGN * 2}x{_SPACE_SIGN}":
        raise ValueError("the model joins or changes text around spaces or line breaks")
    return loaded


def count_tokens(encoder: sentencepiece.SentencePieceProcessor, parts: list[str]) -> list[int]:
    """Tokens of each pre-token; an empty one is a single space."""
    encoded = encoder.encode(parts, num_threads=1)
    return [len(ids) - part.startswith("\n") if part else 1 for part, ids in zip(parts, encoded, strict=True)]


def _collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0):
            seen.update(pre_tokens(text.as_py() or ""))
            if len(seen) >= COLLECTED:
                yield pa.RecordBatch.from_pydict({"part": list(seen), "times": list(seen.values())})
                seen.clear()
    yield pa.RecordBatch.from_pydict({"part": pa.array(seen, pa.string()), "times": pa.array(seen.values(), pa.int64())})


def part_counts(texts: DataFrame, model: bytes) -> DataFrame:
    """Every distinct pre-token of ``text`` (part), how often it occurs (times) and its tokens (n)."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = processor(shared.value)
        for batch in batches:
            yield batch.append_column("n", pa.array(count_tokens(encoder, batch.column("part").to_pylist()), pa.int64()))

    distinct = map_batches(texts.select("text"), _collect, "part string, times long").groupBy("part").agg(F.sum("times").alias("times"))
    return map_batches(distinct, count, "part string, times long, n long")


def frequent_parts(counts: DataFrame, most: int = FREQUENT) -> DataFrame:
    """The most frequent short pre-tokens, ``most`` of them or less."""
    short = counts.where(F.length("part") <= FREQUENT_CHARS).withColumn("level", F.floor(F.log2("times") * 8))
    held, least = 0, None
    for level, size in sorted(short.groupBy("level").count().collect(), reverse=True):
        held += size
        if held > most:
            break
        least = level
    return short.where(F.lit(False) if least is None else F.col("level") >= least).select("part", "n")


@lru_cache(maxsize=1)
def _count_of(shared: Broadcast) -> dict[str, int]:
    return dict(zip(*(column.to_pylist() for column in shared.value.columns), strict=True))


def with_token_counts(frame: DataFrame, model: bytes, frequent: int = FREQUENT) -> DataFrame:
    """Replace ``text`` by its size in UTF-8 bytes (``n_bytes``) and in tokens (``n_tokens``)."""
    counts = stored(part_counts(frame, model), "part-counts")
    shared = frame.sparkSession.sparkContext.broadcast(frequent_parts(counts, frequent).toArrow())

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _count_of(shared)
        for batch in batches:
            settled, rare = [], []
            for text in batch.column("text"):
                parts = Counter(pre_tokens(text.as_py() or ""))
                left = {part: times for part, times in parts.items() if part not in known}
                settled.append(sum(times * known[part] for part, times in parts.items() if part not in left))
                rare.append(list(left.items()))
            columns = [batch.column("row"), batch.column("n_bytes"), pa.array(settled, pa.int64()), pa.array(rare, pa.map_(pa.string(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_bytes", "settled", "rare"])

    kept = F.struct(*(name for name in frame.columns if name not in ("text", "n_bytes", "n_tokens")))
    ready = frame.select(kept.alias("row"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    schema = T.StructType([*ready.drop("text").schema, T.StructField("settled", T.LongType()), T.StructField("rare", T.MapType(T.StringType(), T.LongType()))])
    documents = stored(map_batches(ready, settle, schema).withColumn("number", F.monotonically_increasing_id()), "settled-counts")
    rare = documents.select("number", F.explode("rare").alias("part", "times")).join(counts.select("part", "n"), "part")
    rest = rare.groupBy("number").agg(F.sum(F.col("times") * F.col("n")).alias("rest"))
    total = F.col("settled") + F.coalesce("rest", F.lit(0))
    return documents.drop("rare").join(rest, "number", "left").select("row.*", "n_bytes", total.alias("n_tokens"))


def default_model_file() -> str:
    """The 32k model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """Per document: bytes, tokens, and whether it has more than ``limit`` tokens."""
    with open(model_file or default_model_file(), "rb") as file:
        model = file.read()
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_token_counts(documents, model).withColumn("over_limit", F.col("n_tokens") > limit)
