"""Event-time windows: tumbling and sliding totals, and buffered window functions.

Windows are half-open ``[start, start + size)``, aligned to the epoch, and
exist only when they hold at least one row.  A sliding window of ``size``
moving by ``slide`` holds each row in ``size / slide`` windows.

Lateness follows a bounded-disorder watermark: a row does not count in a
window that had already closed when the row arrived, that is, whose end plus
the bound is at most the largest timestamp seen earlier in the row's topic
partition (``prior_max_ms``, see :mod:`tidepool.operators.disorder`).

Aggregation is ``groupBy(window, key)``: Spark combines partial counts and
sums on the map side, so a hot key costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Result rows that a task hands back together.
WINDOWS_PER_BATCH = 10_000


def _window_starts(ts_ms: Column, size_ms: int, slide_ms: int) -> Column:
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    n = size_ms // slide_ms
    last = F.floor(ts_ms / F.lit(slide_ms)) * F.lit(slide_ms)
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                       lambda k: (last - k * F.lit(slide_ms)).cast("bigint"))


def assign_windows(df: DataFrame, ts_ms_col: str, size_ms: int, slide_ms: int,
                   bound_ms: int | None = None, prior_max_col: str | None = None) -> DataFrame:
    """One row per (row, window containing it), with ``windowStart`` and ``windowEnd`` in ms.

    With ``bound_ms`` and ``prior_max_col``, windows that had closed before
    the row arrived are left out.
    """
    out = (df.withColumn("windowStart", F.explode(_window_starts(F.col(ts_ms_col), size_ms, slide_ms)))
           .withColumn("windowEnd", F.col("windowStart") + F.lit(size_ms)))
    if bound_ms is not None and prior_max_col is not None:
        closed = (F.col("windowEnd") + F.lit(bound_ms)) <= F.col(prior_max_col)
        out = out.filter(~F.coalesce(closed, F.lit(False)))
    return out


def sliding_window_totals(df: DataFrame, ts_ms_col: str, key_col: str, value_col: str,
                          size_ms: int = 60_000, slide_ms: int = 10_000,
                          bound_ms: int | None = 250, prior_max_col: str | None = "prior_max_ms",
                          count_name: str = "eventsPerWindow",
                          sum_name: str = "sumPerWindow") -> DataFrame:
    """Count and sum of ``value_col`` per key and sliding window."""
    windows = assign_windows(df, ts_ms_col, size_ms, slide_ms, bound_ms, prior_max_col)
    return (windows.groupBy("windowStart", "windowEnd", key_col)
            .agg(F.count(F.lit(1)).alias(count_name), F.sum(value_col).alias(sum_name)))


def _window_parts(batches: Iterator[pa.RecordBatch], value_cols: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The ``value_cols`` of sorted batches (windowStart, key, values ...), cut where the window or the key changes."""
    for batch in batches:
        if not len(batch):
            continue
        start = batch.column(0).to_numpy()
        # A null key has no code of its own, so it gets one.
        key = batch.column(1).dictionary_encode().indices.fill_null(-1).to_numpy()
        first = np.flatnonzero(np.r_[True, (start[1:] != start[:-1]) | (key[1:] != key[:-1])])
        windows = zip(start[first].tolist(), batch.column(1).take(pa.array(first)).to_pylist(), strict=True)
        values = batch.select(value_cols)
        for window, low, rows in zip(windows, first.tolist(), np.diff(first, append=len(batch)).tolist(), strict=True):
            yield window, values.slice(low, rows)


def buffered_window_apply(df: DataFrame, ts_ms_col: str, key_col: str, value_cols: list[str],
                          function: Callable[[Iterator[pa.RecordBatch]], tuple], result: StructType,
                          size_ms: int = 60_000, slide_ms: int = 10_000,
                          bound_ms: int | None = 250, prior_max_col: str | None = "prior_max_ms") -> DataFrame:
    """Hand all rows of a window and key to ``function``, which returns one row of ``result``.

    The function gets the window's ``value_cols`` as an iterator of Arrow
    batches.  Rows are sorted by window and key within their partition and cut
    where these change, so even a hot key's window, which only one task can
    hand to one function, is read in pieces and never held in memory as a whole.

    A key's windows that start within the same ``size_ms`` go to one task, so a
    row is shuffled at most twice, not once for every window that holds it.
    """
    ts, size = F.col(ts_ms_col), F.lit(size_ms)
    spans = F.sequence(F.floor((ts - F.lit(size_ms - slide_ms)) / size), F.floor(ts / size))
    # Rows are copied into their windows after this shuffle.  A given number keeps
    # Spark from merging partitions by their size before that.
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = df.withColumn("_span", F.explode_outer(spans)).repartition(partitions, "_span", key_col)
    windows = (assign_windows(sent, ts_ms_col, size_ms, slide_ms, bound_ms, prior_max_col)
               .where(F.floor(F.col("windowStart") / size).eqNullSafe(F.col("_span"))))
    ready = (windows.select(F.col("windowStart").cast("bigint"), key_col, *value_cols)
             .sortWithinPartitions("windowStart", key_col))
    schema = StructType([*ready.select("windowStart", key_col).schema, *result])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for window, parts in groupby(_window_parts(batches, value_cols), key=itemgetter(0)):
            rows.append((*window, *function(part for _, part in parts)))
            if len(rows) == WINDOWS_PER_BATCH:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), arrow, strict=True)], schema=arrow)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), arrow, strict=True)], schema=arrow)

    return ready.mapInArrow(run, schema).withColumn("windowEnd", F.col("windowStart") + F.lit(size_ms))


def count_and_sum(batches: Iterator[pa.RecordBatch]) -> tuple[int, float]:
    """A window function: the number of rows and the sum of their first column."""
    count, total = 0, 0.0
    for batch in batches:
        count += len(batch)
        total += float(np.sum(batch.column(0).to_numpy(zero_copy_only=False)))
    return count, total


def tumbling_totals(df: DataFrame, ts_col: str, key_col: str, value_col: str,
                    size: str = "1 day", count_name: str = "count",
                    sum_name: str = "sum") -> DataFrame:
    """Count and sum per key in epoch-aligned tumbling windows of ``size``.

    Returns ``window_start``, ``window_end`` (timestamps), the key, the count
    and the sum (double).
    """
    return (df.groupBy(F.window(ts_col, size).alias("_w"), key_col)
            .agg(F.count(F.lit(1)).alias(count_name),
                 F.sum(F.col(value_col).cast("double")).alias(sum_name))
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    key_col, count_name, sum_name))
