"""Jobs over the device-reading topic archive (``reading_log``).

The archive holds two topics: ``agg-events``, written by a validating
producer and decoded strictly, and ``device-readings``, unchecked and decoded
leniently.  Every job works on distinct ``(topic, partition, offset)``
messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.json_decode import decode_reading_lenient, decode_reading_strict
from tidepool.functions.json_normalize import normalize_json
from tidepool.operators.running import with_running_totals
from tidepool.sources.archive import distinct_messages, read_archive, topic_messages, utf8_text

READING_TOPIC_TABLE = "reading_log"
STRICT_TOPIC = "agg-events"
LENIENT_TOPIC = "device-readings"
ORDER_CHUNK_MS = 60_000
PROCESSING_WINDOW = "10 seconds"


def reading_messages(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    messages = read_archive(spark, data_dir, READING_TOPIC_TABLE)
    if topic is not None:
        messages = topic_messages(messages, topic)
    return distinct_messages(messages)


def strict_records(spark: SparkSession, data_dir: str, topic: str = STRICT_TOPIC) -> DataFrame:
    """Distinct messages of ``topic`` with the strict ``reason``, ``id`` and ``value``."""
    msgs = reading_messages(spark, data_dir, topic)
    return (decode_reading_strict(msgs, "value", "reading")
            .select("topic", "partition", "offset", "timestamp", "value", "reason", "id", "reading"))


def fail_on_invalid(df: DataFrame) -> DataFrame:
    """Rows of ``df`` unchanged, or an error naming the first invalid record met.

    The check is a filter, so it runs whatever columns a caller later keeps
    (even for a bare count): any invalid record fails the job.
    """
    message = F.concat(F.lit("invalid record "), F.col("topic"), F.lit("/"),
                       F.col("partition").cast("string"), F.lit("/"), F.col("offset").cast("string"),
                       F.lit(": "), F.col("reason"))
    return df.filter(F.when(F.col("reason").isNull(), F.lit(True))
                     .otherwise(F.raise_error(message).cast("boolean")))


def strict_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed (id, value) rows of the aggregation events; an invalid record fails the job."""
    return _strict_checked(spark, data_dir).select("partition", "offset", "id", "value")


def _strict_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = fail_on_invalid(strict_records(spark, data_dir))
    return recs.select("partition", "offset", "timestamp", "id",
                       F.col("reading").cast("double").alias("value"))


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every aggregation event, its id's running count and sum so far.

    Records of an id (null ids form one group) are ordered by timestamp,
    partition and offset.
    """
    recs = _strict_checked(spark, data_dir).withColumn("ts_ms", F.unix_millis("timestamp"))
    chunk = F.floor(F.col("ts_ms") / F.lit(ORDER_CHUNK_MS))
    totals = with_running_totals(recs, ["id"], [F.col("ts_ms"), F.col("partition"), F.col("offset")],
                                 chunk, "value", "count", "sum")
    return totals.select("partition", "offset", "id", F.col("count").cast("bigint"),
                         F.col("sum").cast("double"))


def render_running_totals(df: DataFrame) -> DataFrame:
    """Text lines ``Key: <id> | Count: <count> | Sum: <sum>`` for a console or text sink."""
    return df.select(F.format_string("Key: %s | Count: %d | Sum: %s", F.coalesce(F.col("id"), F.lit("null")),
                                      F.col("count"), F.col("sum").cast("string")).alias("value"))


def hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max and average of strictly decoded values per id and UTC hour."""
    recs = _strict_checked(spark, data_dir)
    hour = F.timestamp_millis(F.floor(F.unix_millis("timestamp") / F.lit(3_600_000)) * F.lit(3_600_000))
    return (recs.groupBy("id", hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.avg("value").alias("avg_value")))


def lenient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = reading_messages(spark, data_dir, LENIENT_TOPIC)
    return (decode_reading_lenient(msgs, "value", "reading")
            .select("partition", "offset", "timestamp", "fallback", "id", "reading"))


def lenient_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, value) of every device reading; unreadable messages give ('unknown', 0.0)."""
    return lenient_records(spark, data_dir).select("partition", "offset", "id",
                                                   F.col("reading").alias("value"))


def fallback_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: device readings and how many fell back to ('unknown', 0.0)."""
    return (lenient_records(spark, data_dir).groupBy("partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("fallback")).cast("bigint").alias("fallbacks")))


def lenient_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum per exact id text over the whole device-readings topic, fallbacks included."""
    return (lenient_records(spark, data_dir).groupBy("id")
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("reading").alias("total")))


def processing_time_sums(spark: SparkSession, data_dir: str, size: str = PROCESSING_WINDOW) -> DataFrame:
    """Sum per id in tumbling processing-time windows: rows are stamped with the clock on arrival."""
    recs = lenient_records(spark, data_dir).withColumn("ingested_at", F.current_timestamp())
    return (recs.groupBy(F.window("ingested_at", size).alias("w"), "id")
            .agg(F.sum("reading").alias("sum"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "id", "sum"))


def top_devices(spark: SparkSession, data_dir: str, share: float = 0.0095) -> DataFrame:
    """Devices holding more than ``share`` of all device readings, with their counts.

    Counts are exact (one map-side combined aggregation over the stream); the
    threshold sits between the 0.9% an entry may not be below and the 1% an
    entry must reach.
    """
    counts = lenient_records(spark, data_dir).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return (counts.filter(F.col("n") > total * F.lit(share))
            .select("id", F.col("n").cast("bigint").alias("approx_readings")))


def strict_invalid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of either reading topic that the strict rules reject."""
    msgs = reading_messages(spark, data_dir)
    checked = decode_reading_strict(msgs, "value", "reading")
    return (checked.filter(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", utf8_text("value").alias("value")))


def json_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical compact JSON of every reading message (null when malformed)."""
    msgs = reading_messages(spark, data_dir)
    return msgs.select("topic", "partition", "offset", normalize_json(utf8_text("value")).alias("json"))
