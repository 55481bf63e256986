"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage is a function (spark, docs, data_dir).  It gets all documents that the
stage before it kept and returns those that it keeps, with the same columns; the
last one returns token ids.  Between stages the documents are written as Parquet
and read again, so a stage never repeats the work before it.

Rules for odd rows: documents without text or letters go in the first stage.  Rows
with a null id are kept or dropped by their text like all others, but each stays a
document of its own among near duplicates.  Of repeated rows with the same id and
text one stays.  Columns other than ``doc_id`` and ``text`` pass through to the last
stage.  Without documents, labels or benchmark items the stages that need them drop
nothing more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import byte_bpe, decontamination, language_id, quality_classifier, shingle_join
from tidepool.llm.storage import stored


def recognised_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in languages that the model does not know, letter noise, and texts without letters."""
    return language_id.keep_identified(docs, language_id.fit(docs.where(~language_id.held_out_fifth())))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely of the lowest grade than of any other."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality_classifier.keep_good(docs, quality_classifier.fit(docs, quality_classifier.graded_labels(labels)))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return shingle_join.keep_one_of_each(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its exact text."""
    ranks = byte_bpe.read_ranks(byte_bpe.default_rank_file())
    decoded = byte_bpe.decode(byte_bpe.encode(docs.select("doc_id", "text"), ranks), ranks)
    return decoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"),
                          (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("lossless"))


STAGES = [
    ("language", recognised_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("decontamination", decontaminated),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
