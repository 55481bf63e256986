"""Consumer groups that read archived topics and commit their positions on the way.

A group's outstanding messages are read in steps.  Each step takes the next
range of offsets of every partition, hands its messages to the caller's
processing, and only then appends the new positions to the commit log.  A
position is therefore never committed before all messages below it have been
processed.  A reader that stops, or fails, starts again from the last positions
in the log; the step it was in is processed again, so the processing must be
safe to repeat for the same messages.

The commit log is a Parquet table in the form of ``offset_commits``, with one
more column: how many messages each commit stands for.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.archive import MESSAGE_ID, distinct_messages

COMMIT_KEY = ["group_id", "topic", "partition"]
POSITION_FIELDS = ["committed_offset", "commit_time", "leader_epoch", "metadata"]
LOG_SCHEMA = ("group_id string, topic string, partition int, committed_offset bigint, "
              "commit_time timestamp, leader_epoch int, metadata string, messages bigint")


def latest_positions(commits: DataFrame) -> DataFrame:
    """The latest commit per group, topic and partition (ties to the highest offset)."""
    latest = F.max_by(F.struct(*POSITION_FIELDS), F.struct("commit_time", "committed_offset"))
    return (commits.groupBy(*COMMIT_KEY).agg(latest.alias("_p"))
            .select(*COMMIT_KEY, *[F.col(f"_p.{c}").alias(c) for c in POSITION_FIELDS]))


def read_commit_log(spark: SparkSession, log: str) -> DataFrame:
    """The commits in ``log``; none when nothing has been committed there yet."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(log)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def outstanding_ranges(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """What each group has still to read: ``start_offset`` to ``end_offset`` (exclusive) per partition.

    A group reads the topics it has positions for.  A partition without a
    position starts at its earliest message.
    """
    held = messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("_first"), (F.max("offset") + 1).alias("_end"))
    reads = positions.select("group_id", "topic").distinct().join(held, "topic")
    committed = positions.select(*COMMIT_KEY, "committed_offset")
    start = F.coalesce("committed_offset", "_first")
    return (reads.join(committed, COMMIT_KEY, "full")
            .select(*COMMIT_KEY, start.alias("start_offset"), F.greatest(start, "_end").alias("end_offset")))


def messages_in(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The messages of ``ranges``, each once for every range that holds it.

    ``ranges`` has ``topic``, ``partition``, ``_low`` and ``_high`` (exclusive), and
    columns that go to its messages.
    """
    first, last = ranges.agg(F.min("_low"), F.max("_high")).first()
    # The outer bounds reach the scan.  The semi join keeps all messages that no
    # range of their partition holds out of the shuffle that removes copies.
    near = messages.where((F.col("offset") >= first) & (F.col("offset") < last)).alias("m").join(
        ranges.alias("r"), F.expr("m.topic = r.topic and m.partition = r.partition and offset >= _low and offset < _high"), "left_semi")
    return (distinct_messages(near).join(ranges, ["topic", "partition"])
            .where("offset >= _low and offset < _high").drop("_low", "_high"))


def catch_up(messages: DataFrame, ranges: DataFrame, process: Callable[[DataFrame], None],
             log: str, steps: int = 4) -> str:
    """Read every group's ``ranges`` (see :func:`outstanding_ranges`), committing to ``log``.

    ``process`` gets the messages of one step as a DataFrame, each with the
    ``group_id`` that reads it and each once.  Returns the run's name, which the
    commits carry in ``metadata``.  ``ranges`` must stay the same while the log grows.
    """
    run = f"catch-up {uuid.uuid4().hex}"
    spark = messages.sparkSession
    low, high = (F.expr(f"start_offset + (end_offset - start_offset) * {at} div {steps}") for at in ("_step", "(_step + 1)"))
    parts = (ranges.withColumn("_step", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
             .select(*COMMIT_KEY, "_step", low.alias("_low"), high.alias("_high")).where("_low < _high"))
    # One pass over the message ids gives the commits of all steps: a row per group, partition and step.
    done = spark.createDataFrame(
        messages_in(messages.select(*MESSAGE_ID), parts).groupBy(*COMMIT_KEY, "_step")
        .agg((F.max("offset") + 1).alias("committed_offset"), F.count("*").alias("messages")).toArrow())
    for (step,) in parts.select("_step").distinct().orderBy("_step").collect():
        process(messages_in(messages, parts.where(F.col("_step") == step).drop("_step")))
        (done.where(F.col("_step") == step)
         .select(*COMMIT_KEY, "committed_offset", F.current_timestamp().alias("commit_time"),
                 F.lit(None).cast("int").alias("leader_epoch"), F.lit(run).alias("metadata"), "messages")
         .coalesce(1).write.mode("append").parquet(log))
    return run


def read_once(batch: DataFrame) -> None:
    """A processing that reads every message in full and keeps nothing."""
    batch.write.format("noop").mode("overwrite").save()
