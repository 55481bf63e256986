"""Streaming running totals with keyed state kept in checkpoints.

The job reads aggregation events from a topic archive folder as a stream,
decodes them strictly, and for every record emits its id's running count
and sum.  Per-id totals live in a ``ValueState`` of a stateful processor; the
read position lives in the checkpoint, so a stopped job restarted on the
same checkpoint continues without losing or repeating records, and a job
with a new source can be seeded with the saved totals (``initialState``).

Within a micro-batch a key's records are applied in (timestamp, partition,
offset) order.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from tidepool.functions.json_decode import decode_reading_strict
from tidepool.streaming import seen_messages

ENVELOPE_SCHEMA = StructType([
    StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()), StructField("timestamp", TimestampType()),
    StructField("key", BinaryType()), StructField("value", BinaryType()),
])
TOTALS_STATE = "totals"
TOTALS_SCHEMA = StructType([StructField("count", LongType()), StructField("sum", DoubleType())])
OUTPUT_SCHEMA = StructType([
    StructField("partition", IntegerType()), StructField("offset", LongType()),
    StructField("id", StringType()), StructField("count", LongType()), StructField("sum", DoubleType()),
])
STATEFUL_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class RunningTotals(StatefulProcessor):
    """Keeps ``(count, sum)`` per id and emits the running values for every record."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getValueState(TOTALS_STATE, TOTALS_SCHEMA)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        row = initialState.iloc[0]
        self.totals.update((int(row["count"]), float(row["sum"])))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        # Most keys have few rows in a micro-batch, where plain arrays cost far less than pandas operations.
        partition, offset, ts_ms, value = (batch[c].to_numpy() for c in ("partition", "offset", "ts_ms", "value"))
        order = np.lexsort((offset, partition, ts_ms))
        count, total = self.totals.get() or (0, 0.0)
        sums = value[order].astype("float64")
        sums[0] += total
        sums = sums.cumsum()
        self.totals.update((count + len(sums), float(sums[-1])))
        yield pd.DataFrame({"partition": partition[order].astype("int32"), "offset": offset[order].astype("int64"),
                            "id": batch["id"].to_numpy()[order],
                            "count": np.arange(count + 1, count + len(sums) + 1), "sum": sums})

    def close(self) -> None:
        pass


def use_stateful_provider(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, which stateful processors need; set it before a query starts."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATEFUL_PROVIDER)


def archive_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                   drop_copies: bool = True) -> DataFrame:
    """A topic archive folder of Parquet files read as a stream.

    Redelivered copies of a message are dropped however late they come, and no
    message is dropped for being late (see
    :mod:`tidepool.streaming.seen_messages`).  ``drop_copies=False`` gives the
    raw stream, for jobs that handle copies themselves.  A micro-batch takes all
    files that are new, or ``max_files_per_trigger`` of them, oldest first.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(folder)
    return seen_messages.drop_copies(stream) if drop_copies else stream


def decoded_events(stream: DataFrame, topic: str = "agg-events") -> DataFrame:
    """Strictly decoded aggregation events; an invalid record fails the query."""
    msgs = stream.filter(F.col("topic") == F.lit(topic))
    dec = decode_reading_strict(msgs, "value", "reading")
    bad = F.concat(F.lit("invalid record "), F.col("partition").cast("string"), F.lit("/"),
                   F.col("offset").cast("string"), F.lit(": "), F.col("reason"))
    return dec.select("partition", "offset", F.unix_millis("timestamp").alias("ts_ms"),
                      F.when(F.col("reason").isNull(), F.col("id")).otherwise(F.raise_error(bad)).alias("id"),
                      F.col("reading").alias("value"))


def running_totals_stream(events: DataFrame, initial_state: DataFrame | None = None) -> DataFrame:
    """Running count and sum per id, one output row per input record.

    ``initial_state`` (columns ``id``, ``count``, ``sum``) seeds the totals,
    as when a job is migrated onto a new source.
    """
    grouped = events.groupBy("id")
    init = initial_state.groupBy("id") if initial_state is not None else None
    return grouped.transformWithStateInPandas(
        statefulProcessor=RunningTotals(), outputStructType=OUTPUT_SCHEMA, outputMode="Append",
        timeMode="None", initialState=init)


def run_running_totals(spark: SparkSession, source_folder: str, checkpoint: str, sink_folder: str,
                       initial_state: DataFrame | None = None, positions: DataFrame | None = None,
                       max_files_per_trigger: int | None = None) -> None:
    """Run the job over everything now in ``source_folder`` and stop (an ``availableNow`` run).

    Emitted rows go to a Parquet file sink, committed with the checkpoint,
    so each record's row is written exactly once across runs.  With
    ``positions`` (topic, partition, committed_offset) the source starts each
    partition at its saved position.
    """
    use_stateful_provider(spark)
    stream = archive_stream(spark, source_folder, max_files_per_trigger)
    if positions is not None:
        pos = positions.select("topic", "partition", F.col("committed_offset").alias("_start"))
        stream = (stream.join(pos, ["topic", "partition"], "left")
                  .filter(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
                  .drop("_start"))
    out = running_totals_stream(decoded_events(stream), initial_state)
    query = (out.writeStream.format("parquet").option("path", sink_folder)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def keyed_state(spark: SparkSession, checkpoint: str, batch_id: int | None = None,
                operator_id: int = 0) -> DataFrame:
    """Every key's saved totals in a checkpoint: ``key``, ``count``, ``sum`` (latest batch by default)."""
    reader = (spark.read.format("statestore").option("operatorId", operator_id)
              .option("stateVarName", TOTALS_STATE))
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    state = reader.load(checkpoint)
    return state.select(F.col("key.id").alias("key"), F.col("value.count").cast("bigint").alias("count"),
                        F.col("value.sum").cast("double").alias("sum"))


def render_keyed_state(state: DataFrame) -> DataFrame:
    """Text lines ``Keyed State - Key: <key>, Count: <count>, Sum: <sum>``."""
    return state.select(F.format_string("Keyed State - Key: %s, Count: %d, Sum: %s",
                                        F.coalesce(F.col("key"), F.lit("null")), F.col("count"),
                                        F.col("sum").cast("string")).alias("value"))


def sink_rows(spark: SparkSession, sink_folder: str) -> DataFrame:
    """The committed rows of a streaming file sink (uncommitted files are ignored)."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(sink_folder)


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that all machines share: ``spark.checkpoint.dir``, else the warehouse folder."""
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir"))
    return root.removeprefix("file:")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
