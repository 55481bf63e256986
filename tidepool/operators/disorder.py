"""Event-time disorder: how far each message runs behind earlier ones.

The lateness rule of the event-time jobs compares a record's timestamp with
the largest timestamp of any *lower-offset* message of the same topic
partition (valid or not): a bounded-disorder watermark is exactly that
maximum minus the bound.

The maximum is a prefix scan over offsets.  A single window partitioned by
topic partition would put a whole (possibly very hot) partition into one
task, so the scan is split into offset blocks:

1. inside a block, a window over at most ``block_size`` offsets gives the
   maximum of the earlier rows of the block;
2. a per-block summary (one row per block) gives, through a window over the
   blocks of each partition, the maximum of all earlier blocks (the carry);
3. the carry is joined back on ``(topic, partition, block)``.

Step 1 reuses the ``(topic, partition, block)`` partitioning (and sort)
produced by :func:`tidepool.sources.archive.distinct_messages`.  The block
maxima of step 2 can be taken from the raw archive with a map-side
aggregate, since redelivered copies do not change a maximum; only that
small summary is shuffled again, and it is broadcast to the join when
adaptive execution finds it small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.sources.archive import BLOCK, DEFAULT_BLOCK_SIZE, offset_block

PARTITION_KEY = ["topic", "partition"]


def event_ms(col: str = "timestamp"):
    return F.unix_millis(F.col(col))


def with_prior_max(df: DataFrame, value_col: str, out_col: str = "prior_max_ms",
                   keys: list[str] | None = None, order_col: str = "offset",
                   block_size: int = DEFAULT_BLOCK_SIZE, null_keys: bool = False,
                   summary_source: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: max of ``value_col`` over rows of the same key with a lower ``order_col``.

    Null when there is no earlier row.  ``order_col`` values must be unique
    within a key (offsets are, once redeliveries are removed).  With
    ``null_keys`` a null key value is one key; otherwise keys must not be
    null (topic and partition never are), which lets the carry join reuse
    the existing ``(key, block)`` partitioning instead of shuffling again.

    ``summary_source`` may give the rows to take block maxima from when they
    are cheaper to read than ``df`` (a maximum is the same with or without
    redelivered copies, so the raw archive serves, aggregated map-side
    without deduplicating it first).
    """
    keys = keys or PARTITION_KEY
    if BLOCK not in df.columns:
        df = df.withColumn(BLOCK, offset_block(block_size) if order_col == "offset"
                           else F.expr(f"`{order_col}` div {int(block_size)}"))
    part = keys + [BLOCK]
    within = F.max(value_col).over(
        Window.partitionBy(*part).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1))
    source = df if summary_source is None else summary_source
    if BLOCK not in source.columns:
        source = source.withColumn(BLOCK, offset_block(block_size) if order_col == "offset"
                                   else F.expr(f"`{order_col}` div {int(block_size)}"))
    summary = (source.groupBy(*part).agg(F.max(value_col).alias("_block_max"))
               .withColumn("_carry", F.max("_block_max").over(
                   Window.partitionBy(*keys).orderBy(BLOCK)
                   .rowsBetween(Window.unboundedPreceding, -1)))
               .select(*[F.col(c).alias(f"_s_{c}") for c in part], "_carry"))
    if null_keys:
        cond = [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in part]
    else:
        cond = [F.col(c) == F.col(f"_s_{c}") for c in part]
    out = (df.withColumn("_within", within)
           .join(summary, cond, "left")
           .withColumn(out_col, F.greatest(F.col("_within"), F.col("_carry")))
           .drop("_within", "_carry", BLOCK, *[f"_s_{c}" for c in part]))
    return out


def with_behind_ms(df: DataFrame, ts_col: str = "timestamp", out_col: str = "behind_ms",
                   block_size: int = DEFAULT_BLOCK_SIZE, clamp: bool = False,
                   raw: DataFrame | None = None) -> DataFrame:
    """Add ``prior_max_ms``, ``ts_ms`` and ``behind_ms`` (prior max minus own time).

    ``behind_ms`` is null when no lower offset exists; with ``clamp`` it is
    at least 0 and 0 for the first message.  ``raw`` is the archive before
    deduplication, used for the per-block maxima.
    """
    df = df.withColumn("ts_ms", event_ms(ts_col))
    summary_source = None if raw is None else raw.withColumn("ts_ms", event_ms(ts_col))
    df = with_prior_max(df, "ts_ms", "prior_max_ms", block_size=block_size,
                        summary_source=summary_source)
    behind = F.col("prior_max_ms") - F.col("ts_ms")
    if clamp:
        behind = F.greatest(F.coalesce(behind, F.lit(0)), F.lit(0))
    return df.withColumn(out_col, behind.cast("bigint"))


def is_late(bound_ms: int) -> F.Column:
    """True when a row runs more than ``bound_ms`` behind the earlier maximum.

    A row exactly ``bound_ms`` behind is on time.
    """
    return F.coalesce(F.col("prior_max_ms") - F.col("ts_ms") > F.lit(bound_ms), F.lit(False))
