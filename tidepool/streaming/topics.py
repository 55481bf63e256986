"""Topic sources and sinks for live streams, and time columns.

These are the edges of a streaming job: reading a Kafka topic (the whole
envelope, or values as text), a rate source emitting 0, 1, 2, ..., writing
text or JSON values to a topic, printing to the console, and the event-time
and ingestion-time columns that windows and timers run on.  The Kafka
connector is Spark's own; connection settings come from the caller.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE = ["topic", "partition", "offset", "timestamp", "key", "value"]


def topic_stream(spark: SparkSession, topic: str, servers: str, starting: str = "earliest",
                 options: dict[str, str] | None = None) -> DataFrame:
    """A Kafka topic as an unbounded stream of envelopes.

    ``starting`` is ``earliest``, ``latest`` or Kafka's per-partition JSON;
    ``options`` adds ``kafka.*`` settings such as SASL.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*ENVELOPE)


def topic_range(spark: SparkSession, topic: str, servers: str, starting_offsets: dict[int, int],
                options: dict[str, str] | None = None) -> DataFrame:
    """A bounded batch read of a topic from per-partition offsets (inclusive) to the current end."""
    start = json.dumps({topic: {str(p): int(o) for p, o in starting_offsets.items()}})
    reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", start)
              .option("endingOffsets", "latest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*ENVELOPE)


def values_as_text(df: DataFrame) -> DataFrame:
    return df.select(F.make_valid_utf8(F.col("value")).alias("value"))


def sequence_stream(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """0, 1, 2, ... as an unbounded stream (``value``), about ``rows_per_second`` a second."""
    return (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
            .select(F.col("value").cast("bigint").alias("value")))


def as_json_value(df: DataFrame) -> DataFrame:
    """Every row as compact JSON bytes in ``value``, null fields written, with a null key.

    ``timestamp`` is the time at which the row is emitted.
    """
    return df.select(F.lit(None).cast("binary").alias("key"),
                     F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
                     .cast("binary").alias("value"),
                     F.current_timestamp().alias("timestamp"))


def topic_write(df: DataFrame, topic: str, servers: str, checkpoint: str,
                options: dict[str, str] | None = None):
    """Write a stream's ``value`` (and optional ``key``) column to a Kafka topic."""
    writer = (df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("topic", topic).option("checkpointLocation", checkpoint))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.start()


def console_sink(df: DataFrame, label: str | None = None, mode: str = "append"):
    """Print a stream, each row prefixed with ``label`` when given."""
    out = df if label is None else df.select(F.lit(label).alias("label"), "*")
    return out.writeStream.format("console").option("truncate", "false").outputMode(mode).start()


def with_event_time(df: DataFrame, ts_col: str = "timestamp", bound_ms: int = 250) -> DataFrame:
    """Use ``ts_col`` as event time, tolerating ``bound_ms`` of disorder.

    Spark takes the maximum event time over all partitions, so an idle
    partition does not hold the watermark back.
    """
    return df.withWatermark(ts_col, f"{int(bound_ms)} milliseconds")


def with_ingestion_time(df: DataFrame, col: str = "ingested_at", delay: str = "0 seconds") -> DataFrame:
    """Stamp rows with the wall clock when read and use that as ascending event time."""
    return df.withColumn(col, F.current_timestamp()).withWatermark(col, delay)
