"""Streaming checkpoints read as tables: read positions and state size.

A Structured Streaming checkpoint holds an offsets log (what each batch
planned to read), a commits log (which batches finished) and the state
store files.  These functions turn them into DataFrames:

* :func:`source_positions` gives, per topic and partition, the next offset
  to read as of the last committed batch.  For a Kafka source the offsets
  log already holds those positions; for an archive-file source it holds how
  far the source's own log of files was read, and the position is one more
  than the highest offset in those files.
* :func:`state_size` totals the state files per stateful operator and lists
  its state names, from the ``state-metadata`` source and file sizes.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KAFKA_OFFSETS = "map<string, map<string, bigint>>"
FILE_ENTRY = "path string, batchId bigint"
# Operator properties of stateful processors list their state variables.
STATE_PROPERTIES = "stateVariables array<struct<stateName: string, stateVariableType: string>>"


def _log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every log file in ``folder`` with the batch id taken from the file name."""
    return (spark.read.text(folder)
            .select(F.regexp_extract(F.input_file_name(), r"/([0-9]+)(\.compact)?$", 1).alias("file_batch"),
                    F.col("value").alias("line")))


def committed_batches(spark: SparkSession, checkpoint: str) -> DataFrame:
    return (_log_lines(spark, os.path.join(checkpoint, "commits"))
            .select(F.col("file_batch").cast("bigint").alias("batch_id")).distinct())


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    row = committed_batches(spark, checkpoint).agg(F.max("batch_id")).first()
    return None if row is None else row[0]


def kafka_positions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Next offsets per topic partition from the offsets log entry of the last committed batch."""
    last = last_committed_batch(spark, checkpoint)
    lines = (_log_lines(spark, os.path.join(checkpoint, "offsets"))
             .filter(F.col("file_batch").cast("bigint") == F.lit(last))
             .filter(F.col("line").startswith("{") & ~F.col("line").contains("batchWatermarkMs")))
    parsed = lines.select(F.from_json("line", KAFKA_OFFSETS).alias("m"))
    topics = parsed.select(F.explode("m").alias("topic", "parts"))
    return topics.select("topic", F.explode("parts").alias("partition", "offset")).select(
        "topic", F.col("partition").cast("int"), F.col("offset").cast("bigint"))


def _plain_path(path) -> F.Column:
    """A local file's path in one form: ``file:///a`` and ``file:/a`` name the same file."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def file_positions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Next offsets per topic partition from the archive files that committed batches read.

    For a query with one archive folder as its source.  The source numbers its
    log entries by itself, apart from the batches; the last committed batch's
    entry in the offsets log names the last of them that it covers.
    """
    last = last_committed_batch(spark, checkpoint)
    covered = (_log_lines(spark, os.path.join(checkpoint, "offsets"))
               .filter(F.col("file_batch").cast("bigint") == F.lit(last))
               .select(F.max(F.get_json_object("line", "$.logOffset").cast("bigint"))).first()[0])
    entries = (_log_lines(spark, os.path.join(checkpoint, "sources", "0"))
               .filter(F.col("line").startswith("{"))
               .select(F.from_json("line", FILE_ENTRY).alias("e")).select("e.*"))
    files = entries.filter(F.col("batchId") <= F.lit(covered)).select(_plain_path("path").alias("path")).distinct()
    folders = [r[0] for r in files.select(F.regexp_replace("path", "/[^/]+$", "")).distinct().toLocalIterator()]
    if not folders:
        return spark.createDataFrame([], "topic string, partition int, offset bigint")
    data = (spark.read.parquet(*folders)
            .select("topic", "partition", "offset", _plain_path(F.col("_metadata.file_path")).alias("path"))
            .join(files, "path", "left_semi"))
    return data.groupBy("topic", "partition").agg((F.max("offset") + 1).cast("bigint").alias("offset"))


def source_positions(spark: SparkSession, checkpoints: list[str], kinds: dict[str, str] | None = None,
                     stop_offsets: dict | None = None, messages: DataFrame | None = None) -> DataFrame:
    """``checkpoint, topic, partition, offset, stop_offset`` for each checkpoint.

    ``kinds`` maps a checkpoint to ``"kafka"`` or ``"files"`` (default
    ``"files"``); ``stop_offsets`` maps ``(topic, partition)`` to a configured
    end offset, null for an unbounded read.  ``messages`` (topic, partition,
    offset) are those of the topics; with them, a partition that a checkpoint
    has not read yet is listed at its earliest offset.
    """
    kinds = kinds or {}
    earliest = None if messages is None else messages.groupBy("topic", "partition").agg(F.min("offset").alias("_first"))
    frames = []
    for ckpt in checkpoints:
        pos = kafka_positions(spark, ckpt) if kinds.get(ckpt) == "kafka" else file_positions(spark, ckpt)
        if earliest is not None:
            own = earliest.join(pos.select("topic").distinct(), "topic", "left_semi")
            pos = own.join(pos, ["topic", "partition"], "full").withColumn("offset", F.coalesce("offset", "_first"))
        frames.append(pos.select(F.lit(ckpt).alias("checkpoint"), "topic", "partition", "offset"))
    out = reduce(DataFrame.unionByName, frames)
    stops = stop_offsets or {}
    if stops:
        m = F.create_map(*[x for (t, p), o in stops.items()
                           for x in (F.lit(f"{t}/{p}"), F.lit(int(o)).cast("bigint"))])
        stop = m[F.concat_ws("/", "topic", F.col("partition").cast("string"))]
    else:
        stop = F.lit(None).cast("bigint")
    return out.withColumn("stop_offset", stop)


def render_positions(positions: DataFrame) -> DataFrame:
    """Text lines ``Topic: <t>, Partition: <p>, Offset: <o>``."""
    return positions.select(F.format_string("Topic: %s, Partition: %d, Offset: %d",
                                            "topic", "partition", "offset").alias("value"))


def state_size(spark: SparkSession, checkpoints: list[str]) -> DataFrame:
    """Per checkpoint and stateful operator: batch, bytes on disk, partitions, kinds, state names."""
    frames = []
    for ckpt in checkpoints:
        meta = spark.read.format("state-metadata").load(ckpt)
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(os.path.join(ckpt, "state"))
                 .select(F.regexp_extract("path", r"/state/([0-9]+)/", 1).cast("int").alias("operatorId"),
                         "length"))
        sizes = files.groupBy("operatorId").agg(F.sum("length").alias("bytes"))
        props = F.from_json("operatorProperties", STATE_PROPERTIES)
        meta = meta.withColumn("_vars", props["stateVariables"])
        per_op = (meta.groupBy("operatorId", "operatorName")
                  .agg(F.max("maxBatchId").alias("batch"), F.max("numPartitions").alias("partitions"),
                       F.sort_array(F.collect_set("stateStoreName")).alias("stores"),
                       F.first("_vars", ignorenulls=True).alias("vars")))
        report = (per_op.join(sizes, "operatorId", "left")
                  .select(F.lit(ckpt).alias("checkpoint"), F.col("batch").cast("bigint"),
                          F.col("operatorName").alias("operator"),
                          F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
                          F.col("partitions").cast("int"),
                          F.coalesce(F.transform("vars", lambda v: v["stateVariableType"]),
                                     F.col("stores")).alias("kinds"),
                          F.coalesce(F.transform("vars", lambda v: v["stateName"]),
                                     F.col("stores")).alias("state_names")))
        frames.append(report)
    return reduce(DataFrame.unionByName, frames)
