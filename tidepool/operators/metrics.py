"""Latency measurements: the distribution of emission time minus event time.

A stream processor measures, for each emitted result, the wall clock minus
the result's event time (or the end of its window) and reads the 99th
percentile over the most recent samples.  :func:`lag_stats` computes the same
distribution from a table of samples: it keeps the ``last_n`` most recent
(a top-k, so no task sorts the whole table) and returns count, minimum,
mean, maximum and exact percentiles over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SAMPLES = 10_000
DEFAULT_PERCENTILES = (0.5, 0.9, 0.99)


def lag_stats(df: DataFrame, observed_col: str, event_col: str, last_n: int = DEFAULT_SAMPLES,
              percentiles=DEFAULT_PERCENTILES) -> DataFrame:
    """One row: samples, min, mean, max and percentiles of ``observed - event`` in ms."""
    lag = (F.unix_millis(F.col(observed_col)) - F.unix_millis(F.col(event_col))).alias("lag_ms")
    recent = (df.select(F.col(observed_col), F.col(event_col), lag)
              .orderBy(F.col(observed_col).desc(), F.col(event_col).desc())
              .limit(last_n))
    pcts = [F.percentile(F.col("lag_ms"), p).alias(f"p{round(p * 100)}_ms") for p in percentiles]
    return recent.agg(F.count(F.lit(1)).alias("samples"), F.min("lag_ms").alias("min_ms"),
                      F.avg("lag_ms").alias("mean_ms"), F.max("lag_ms").alias("max_ms"), *pcts)


def closing_arrivals(arrived: DataFrame, windows: DataFrame, slide_ms: int, bound_ms: int, earliest_ms: int) -> DataFrame:
    """For each window, the arrival that closed it; all its columns are null when nothing did.

    ``arrived`` holds the received messages of a topic with ``ts_ms``,
    ``prior_max_ms`` (the largest time of lower offsets in the partition) and
    ``received_at``.  A partition passes a window with its first message whose
    time is ``bound_ms`` or more after the window's end, and the last partition
    to do so closes the window.

    The first message past a window's end is one that raises its partition's
    largest time over it.  So each message is matched only with the ends that it
    raises that time over, mostly none, and no range join is needed.  No window
    ends before ``earliest_ms``.
    """
    def last_end(time: Column) -> Column:
        return F.floor((time - F.lit(bound_ms)) / F.lit(slide_ms)) * F.lit(slide_ms)

    before = F.coalesce(last_end(F.col("prior_max_ms")), last_end(F.lit(earliest_ms)))
    newly = (arrived.withColumns({"_from": before + F.lit(slide_ms), "_to": last_end(F.col("ts_ms"))}).where("_from <= _to")
             .withColumn("windowEnd", F.explode(F.expr(f"sequence(_from, _to, bigint({int(slide_ms)}))"))))
    closing = newly.groupBy("windowEnd").agg(
        F.max_by(F.struct("partition", "offset", "ts_ms", "received_at"), F.struct("received_at", "partition")).alias("_last"))
    return windows.join(closing, "windowEnd", "left").select(
        "windowStart", "windowEnd", "_last.partition", "_last.offset",
        (F.col("_last.ts_ms") - F.col("windowEnd")).alias("event_delay_ms"),
        (F.unix_millis("_last.received_at") - F.col("windowEnd")).alias("emission_lag_ms"))
