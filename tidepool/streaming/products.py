"""Event-time product streams: sliding windows, and sorting with a moving average.

Both jobs take the raw product envelope stream, put the watermark on the
envelope timestamp *before* decoding (so malformed messages still advance
event time), and keep the decoding filter above the watermark by making it
depend on the timestamp column.

* :func:`sliding_totals_stream` counts and sums prices per name in sliding
  windows and emits each window once the watermark passes its end.
* :func:`sort_and_smooth_stream` buffers each productId's on-time records in
  keyed list state and releases them in event-time order when the watermark
  passes them, either each record at its own time or one bucket at a time
  (one timer per key and bucket).  Each released record also updates the
  key's exponential moving average ``(previous + price) / 2``.  Rows that
  arrive behind the watermark are dropped: a row is late when its time is
  more than the bound below the largest time of earlier micro-batches.
  Redelivered copies meet in the buffer and are released once.
* :func:`fan_out` writes one computed stream to several sinks per
  micro-batch, computing the batch once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from tidepool.functions.json_decode import decode_product_strict
from tidepool.sources.archive import MESSAGE_ID

BOUND_MS = 250
BUCKET_MS = 100

BUFFER_SCHEMA = StructType([StructField("ts_ms", LongType()), StructField("partition", IntegerType()),
                            StructField("offset", LongType()), StructField("price", DoubleType())])
AVERAGE_SCHEMA = StructType([StructField("ema", DoubleType()), StructField("seq", LongType())])
SORTED_SCHEMA = StructType([
    StructField("kind", StringType()), StructField("productId", IntegerType()),
    StructField("seq", LongType()), StructField("ts", LongType()),
    StructField("partition", IntegerType()), StructField("offset", LongType()),
    StructField("event_ts", LongType()), StructField("price", DoubleType()),
    StructField("ema", DoubleType()),
])


def decoded_with_watermark(raw: DataFrame, bound_ms: int) -> DataFrame:
    """Valid decoded products with event time; the watermark is set on the raw envelopes.

    The delay is ``bound_ms + 1`` ms, so a row exactly ``bound_ms`` behind the
    largest earlier time is still on time.
    """
    marked = raw.withWatermark("timestamp", f"{int(bound_ms) + 1} milliseconds")
    decoded = decode_product_strict(marked, "value")
    # Depending on the timestamp keeps this filter above the watermark node.
    keep = F.col("reason").isNull() | F.col("timestamp").isNull()
    return decoded.filter(keep & F.col("timestamp").isNotNull())


def sliding_totals_stream(raw: DataFrame, size: str = "60 seconds", slide: str = "10 seconds",
                          bound_ms: int = BOUND_MS) -> DataFrame:
    """Count and sum of price per name and sliding window, emitted when the window closes."""
    marked = (raw.withWatermark("timestamp", f"{int(bound_ms)} milliseconds")
              .dropDuplicates(MESSAGE_ID))
    decoded = decode_product_strict(marked, "value")
    valid = decoded.filter(F.col("reason").isNull() | F.col("timestamp").isNull())
    return (valid.groupBy(F.window("timestamp", size, slide).alias("w"), "product_name")
            .agg(F.count(F.lit(1)).alias("eventsPerWindow"), F.sum("price").alias("sumPerWindow"))
            .select(F.unix_millis("w.start").alias("windowStart"), F.unix_millis("w.end").alias("windowEnd"),
                    "product_name", "eventsPerWindow", "sumPerWindow"))


class SortAndSmooth(StatefulProcessor):
    """Buffers a key's on-time rows, releases them in order, and keeps the moving average."""

    def __init__(self, bucket_ms: int | None, bound_ms: int = BOUND_MS):
        self.bucket_ms = bucket_ms
        self.bound_ms = bound_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", BUFFER_SCHEMA)
        self.average = handle.getValueState("average", AVERAGE_SCHEMA)

    def _release_time(self, ts_ms: int) -> int:
        if self.bucket_ms is None:
            return ts_ms
        return (ts_ms // self.bucket_ms + 1) * self.bucket_ms

    def _store(self, rows: list[tuple]) -> None:
        if rows:
            self.buffer.put(rows)
        else:
            self.buffer.clear()

    def _arm(self, rows: list[tuple]) -> None:
        """Keep one timer per key: at the earliest release time still buffered."""
        for t in list(self.handle.listTimers()):
            self.handle.deleteTimer(t)
        if rows:
            self.handle.registerTimer(min(self._release_time(r[0]) for r in rows))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        batch = pd.concat(list(rows), ignore_index=True)
        on_time = batch[batch["ts_ms"] > watermark]
        new = [(int(t), int(p), int(o), float(v)) for t, p, o, v in
               on_time[["ts_ms", "partition", "offset", "price"]].itertuples(index=False)]
        buffered = list(self.buffer.get()) + new
        self._store(buffered)
        self._arm(buffered)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        rows = {(r[1], r[2]): r for r in self.buffer.get()}  # one copy per message
        ready = sorted((r for r in rows.values() if self._release_time(r[0]) <= watermark),
                       key=lambda r: (r[0], r[1], r[2]))
        rest = [r for r in rows.values() if self._release_time(r[0]) > watermark]
        self._store(rest)
        self._arm(rest)
        if not ready:
            return
        ema, seq = self.average.get() if self.average.exists() else (None, 0)
        out = []
        for ts, part, off, price in ready:
            seq += 1
            release = self._release_time(ts)
            out.append(("row", key[0], seq, release, part, off, ts, price, None))
            if ema is None:
                ema = price
            else:
                ema = (ema + price) / 2
                out.append(("avg", key[0], seq, release, part, off, ts, price, ema))
        self.average.update((ema, seq))
        yield pd.DataFrame(out, columns=SORTED_SCHEMA.fieldNames())

    def close(self) -> None:
        pass


def sort_and_smooth_stream(raw: DataFrame, bucket_ms: int | None = None, bound_ms: int = BOUND_MS,
                           corrections: DataFrame | None = None) -> DataFrame:
    """Released rows (``kind = 'row'``) and averages (``kind = 'avg'``) per productId.

    ``ts`` is the record's own time, or its bucket release time when
    ``bucket_ms`` is set.  ``corrections`` (one row per product name with a
    ``delta``) is joined to the stream before buffering.
    """
    valid = decoded_with_watermark(raw, bound_ms)
    if corrections is not None:
        deltas = corrections.select(F.col("product_name").alias("_cname"), F.col("delta").alias("_delta"))
        valid = (valid.join(deltas, F.col("product_name") == F.col("_cname"), "left")
                 .withColumn("price", F.col("price") + F.coalesce(F.col("_delta"), F.lit(0.0))))
    events = valid.select("productId", F.unix_millis("timestamp").alias("ts_ms"), "partition", "offset",
                          "price", "timestamp")
    return events.groupBy("productId").transformWithStateInPandas(
        statefulProcessor=SortAndSmooth(bucket_ms, bound_ms), outputStructType=SORTED_SCHEMA,
        outputMode="Append", timeMode="EventTime")


def cleanse_stream(raw: DataFrame) -> DataFrame:
    """The product stream re-encoded as canonical JSON, invalid messages removed.

    Redelivered copies are dropped however late they come; written to a file or topic sink with a checkpoint, a restarted job neither loses nor
    repeats messages.  The decoder publishes the count of removed messages.
    """
    valid = decode_product_strict(raw.dropDuplicates(MESSAGE_ID), "value").filter(F.col("reason").isNull())
    value = F.to_json(F.struct("productId", "price", "product_name", "productInformation"),
                      {"ignoreNullFields": "false"})
    return valid.select("partition", "offset", "timestamp", value.alias("value"))


def fan_out(df: DataFrame, branches: dict[str, Callable[[DataFrame, int], None]], checkpoint: str,
            available_now: bool = True):
    """Feed each micro-batch of ``df`` to several writers, computing the batch once.

    Each writer gets ``(batch, batch_id)`` and must be idempotent per batch id
    (for example overwrite a folder named by the id), since a failed batch is
    retried.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for write in branches.values():
                write(batch, batch_id)
        finally:
            batch.unpersist()

    writer = df.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query
