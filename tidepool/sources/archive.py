"""Topic archives: message envelopes kept as Parquet tables.

An archive row is one message as a topic consumer sees it: ``topic``,
``partition``, ``offset``, ``timestamp`` (producer time, used as event
time), ``key`` and ``value`` (raw bytes).  Archives can hold the same message
twice (a redelivery); such rows are identical, so a message is identified by
``(topic, partition, offset)``.

:func:`distinct_messages` removes redeliveries.  It hash-partitions on
``(topic, partition, offset block)`` before deduplicating, which is also the
partitioning that :mod:`tidepool.operators.disorder` needs, so a job that
deduplicates and then measures event-time disorder shuffles the archive once.
Offsets are unique per partition, so a block holds at most ``block_size``
distinct messages however skewed the partitions are.  Because the kept
columns include binary values, Spark deduplicates with a sort-based
aggregate (which spills instead of holding values in a hash map); its output
is already ordered by ``(topic, partition, block, offset)``, the order the
per-partition window needs, so that window adds no second sort.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import load_table

ENVELOPE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]
MESSAGE_ID = ["topic", "partition", "offset"]

# Name of the helper column holding ``offset div block_size``.
BLOCK = "_offset_block"
DEFAULT_BLOCK_SIZE = 1 << 18


def read_archive(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one topic archive table with the envelope columns."""
    return load_table(spark, data_dir, name).select(*ENVELOPE_COLUMNS)


def offset_block(block_size: int = DEFAULT_BLOCK_SIZE) -> Column:
    return F.expr(f"`offset` div {int(block_size)}")


def distinct_messages(df: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE,
                      keep_block: bool = False) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    Redelivered copies are identical in every column, so any copy can be
    kept.  The result stays hash-partitioned by ``(topic, partition, block)``
    so later per-partition windows reuse the shuffle.
    """
    blocked = df.withColumn(BLOCK, offset_block(block_size))
    deduped = (blocked.repartition("topic", "partition", BLOCK)
               .dropDuplicates(["topic", "partition", BLOCK, "offset"]))
    return deduped if keep_block else deduped.drop(BLOCK)


def utf8_text(col: str | Column = "value") -> Column:
    """Message bytes decoded as UTF-8, each malformed sequence replaced by U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c)


def topic_messages(df: DataFrame, topic: str) -> DataFrame:
    return df.filter(F.col("topic") == F.lit(topic))


def envelope(df: DataFrame) -> DataFrame:
    """The columns the product jobs receive: timestamp, key, raw value, partition."""
    return df.select("timestamp", "key", "value", "partition")


def range_from_offsets(df: DataFrame, start_offsets: dict[int, int] | None) -> DataFrame:
    """Bounded read from per-partition start offsets (inclusive) to the log end.

    A partition missing from ``start_offsets`` is read from its earliest
    offset.  The map is tiny (one entry per partition), so it is inlined as a
    ``map`` literal and evaluated in the scan's projection without a join.
    """
    if not start_offsets:
        return df
    keys = [F.lit(int(p)) for p in start_offsets]
    vals = [F.lit(int(o)).cast("bigint") for o in start_offsets.values()]
    starts = F.map_from_arrays(F.array(*keys), F.array(*vals))
    start = F.try_element_at(starts, F.col("partition"))
    return df.filter(start.isNull() | (F.col("offset") >= start))


def resume_from_positions(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after a committed position per ``(topic, partition)``.

    ``positions`` has ``topic``, ``partition`` and ``committed_offset`` (the
    next offset to read); partitions without a position are read from the
    earliest message.  Positions hold one row per partition, far smaller than
    the archive; the join is left to adaptive execution, which broadcasts it
    when its measured size is under the broadcast threshold.
    """
    pos = positions.select("topic", "partition", F.col("committed_offset").alias("_start"))
    joined = df.join(pos, ["topic", "partition"], "left")
    return (joined.filter(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
            .drop("_start"))


def append_new_messages(spark: SparkSession, df: DataFrame, table_path: str) -> None:
    """Append to the Parquet table at ``table_path`` the messages of ``df`` it does not hold yet.

    ``df`` is deduplicated and anti-joined on ``(topic, partition, offset)``
    with the table, so running again over the same input adds no rows.
    """
    fresh = distinct_messages(df)
    try:
        existing = spark.read.schema(df.schema).parquet(table_path).select(*MESSAGE_ID)
        fresh = fresh.join(existing, MESSAGE_ID, "left_anti")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        # No table yet: every message is new.
    fresh.write.mode("append").parquet(table_path)
