"""Jobs over all topic archives together: redelivery, completeness, throughput, disorder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.disorder import with_behind_ms
from tidepool.sources.archive import (BLOCK, MESSAGE_ID, distinct_messages, range_from_offsets,
                                      read_archive, utf8_text)

ARCHIVE_TABLES = ("product_log", "reading_log", "cdc_log")
CANDIDATE_BOUNDS_MS = (0, 250, 1_000, 10_000, 60_000)


def all_archives(spark: SparkSession, data_dir: str, tables=ARCHIVE_TABLES) -> DataFrame:
    frames = [read_archive(spark, data_dir, t) for t in tables]
    return reduce(DataFrame.unionByName, frames)


def redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (topic, partition, offset) with all envelope columns."""
    return distinct_messages(all_archives(spark, data_dir)).select(
        "topic", "partition", "offset", "timestamp", "key", "value")


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived rows against distinct messages per topic partition."""
    per_message = all_archives(spark, data_dir).groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("n"))
    return (per_message.groupBy("topic", "partition")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("messages"))
            .select("topic", "partition", F.col("rows").cast("bigint"), F.col("messages").cast("bigint"),
                    (F.col("rows") - F.col("messages")).cast("bigint").alias("redelivered")))


def offset_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range, gaps, time range and null values per topic partition."""
    msgs = distinct_messages(all_archives(spark, data_dir).select(
        *MESSAGE_ID, "timestamp", F.col("value").isNull().alias("no_value")))
    agg = msgs.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"), F.count_if("no_value").alias("null_values"))
    return agg.select("topic", "partition", "min_offset", "max_offset", "messages",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages"))
                      .cast("bigint").alias("missing_offsets"),
                      "min_ts", "max_ts", F.col("null_values").cast("bigint"))


def minute_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and payload bytes per topic and UTC minute of message time."""
    size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint")
    msgs = distinct_messages(all_archives(spark, data_dir).select(*MESSAGE_ID, "timestamp", size.alias("size")))
    minute = F.timestamp_millis(F.floor(F.unix_millis("timestamp") / F.lit(60_000)) * F.lit(60_000))
    return (msgs.groupBy("topic", minute.alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("size").alias("value_bytes"),
                 F.max("size").alias("max_value_bytes")))


def behind_per_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages with ``behind_ms``: earlier maximum in the partition minus own time, at least 0."""
    raw = all_archives(spark, data_dir)
    msgs = distinct_messages(raw, keep_block=True)
    return with_behind_ms(msgs, clamp=True, raw=raw).drop(BLOCK)


def disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: messages, disordered messages, nearest-rank p50 and p99 of behind_ms, and its maximum.

    Percentiles are exact.  Messages are first counted per distinct
    ``behind_ms`` value (a histogram, combined map-side); the rank scan runs
    over the histogram, whose size is bounded by the range of delays, not by
    the number of messages.
    """
    behind = behind_per_message(spark, data_dir)
    hist = behind.groupBy("topic", "behind_ms").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("topic").orderBy("behind_ms").rowsBetween(Window.unboundedPreceding,
                                                                     Window.currentRow)
    cum = (hist.withColumn("cum", F.sum("n").over(w))
           .withColumn("total", F.sum("n").over(Window.partitionBy("topic"))))

    def nearest_rank(pct: int):
        return F.min(F.when(F.col("cum") * 100 >= F.col("total") * pct, F.col("behind_ms")))

    return cum.groupBy("topic").agg(
        F.max("total").cast("bigint").alias("messages"),
        F.sum(F.when(F.col("behind_ms") > 0, F.col("n")).otherwise(0)).cast("bigint").alias("disordered"),
        nearest_rank(50).cast("bigint").alias("p50_behind_ms"),
        nearest_rank(99).cast("bigint").alias("p99_behind_ms"),
        F.max("behind_ms").cast("bigint").alias("max_behind_ms"))


def late_by_bound(spark: SparkSession, data_dir: str, bounds=CANDIDATE_BOUNDS_MS) -> DataFrame:
    """Messages a watermark with each candidate bound would treat as late, per topic."""
    behind = behind_per_message(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("messages")]
    aggs += [F.count_if(F.col("behind_ms") > F.lit(b)).alias(f"late_{b}") for b in bounds]
    counts = behind.groupBy("topic").agg(*aggs)
    stack = "stack({n}, {items}) as (bound_ms, late)".format(
        n=len(bounds), items=", ".join(f"cast({b} as bigint), late_{b}" for b in bounds))
    return counts.selectExpr("topic", stack, "messages").select(
        "topic", "bound_ms", F.col("late").cast("bigint"), F.col("messages").cast("bigint"))


def replay_from_offsets(spark: SparkSession, data_dir: str,
                        start_offsets: dict[int, int] | None = None,
                        table: str = "product_log") -> DataFrame:
    """Bounded read of a topic from per-partition start offsets (inclusive) to the log end.

    Partitions missing from ``start_offsets`` are read from their earliest
    offset; values are decoded as UTF-8 text.
    """
    msgs = distinct_messages(range_from_offsets(read_archive(spark, data_dir, table), start_offsets))
    return msgs.select("partition", "offset", utf8_text("value").alias("value"))
