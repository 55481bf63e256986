"""Jobs over consumer-group offset commits (``offset_commits``) and the archives they point into."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.cdc import with_previous_in_order
from tidepool.plans.topics import all_archives
from tidepool.sources.archive import distinct_messages, resume_from_positions
from tidepool.sources.tables import load_table
from tidepool.streaming.consumer_groups import (COMMIT_KEY, catch_up, latest_positions, outstanding_ranges,
                                                read_commit_log, read_once)
from tidepool.streaming.running_state import job_folder

CONSUMED_TABLES = ("product_log", "reading_log")


def commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset commits with identical repeated rows counted once."""
    return load_table(spark, data_dir, "offset_commits").dropDuplicates()


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current position per group, topic and partition: the latest commit (ties to the highest offset)."""
    return latest_positions(commits(spark, data_dir))


def group_start_positions(spark: SparkSession, data_dir: str, group_id: str) -> DataFrame:
    """``topic, partition, committed_offset`` where a restarted consumer of ``group_id`` starts.

    Feed it to a stream that has no saved state yet (for example the
    ``positions`` of ``streaming.running_state.run_running_totals``);
    partitions without a commit start at their earliest offset.
    """
    return (positions(spark, data_dir).filter(F.col("group_id") == F.lit(group_id))
            .select("topic", "partition", "committed_offset"))


def log_end_offsets(spark: SparkSession, data_dir: str, tables=CONSUMED_TABLES) -> DataFrame:
    """One more than the highest archived offset per topic partition."""
    return (all_archives(spark, data_dir, tables).groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("log_end_offset")))


def group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages each group still has to read per partition."""
    pos = positions(spark, data_dir).select(*COMMIT_KEY, "committed_offset")
    joined = pos.join(log_end_offsets(spark, data_dir), ["topic", "partition"], "left")
    return joined.select(*COMMIT_KEY, "committed_offset", F.col("log_end_offset").cast("bigint"),
                         (F.col("log_end_offset") - F.col("committed_offset")).cast("bigint").alias("lag"))


def resume_after_commit(spark: SparkSession, data_dir: str, group_id: str = "product-smoother") -> DataFrame:
    """Messages of the group's topic from its committed positions on (earliest where none)."""
    pos = positions(spark, data_dir).filter(F.col("group_id") == F.lit(group_id))
    topics = pos.select("topic").distinct()
    msgs = all_archives(spark, data_dir, CONSUMED_TABLES).join(topics, "topic", "left_semi")
    return distinct_messages(resume_from_positions(msgs, pos)).select(
        "topic", "partition", "offset", "timestamp", "key", "value")


def commit_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards on a partition.

    Each commit is compared with the one just before it (by time, then
    offset); the scan runs per group partition and UTC day of commit time,
    with a carry from the previous day holding commits, so a long commit log
    is never one task.
    """
    day = F.floor(F.unix_millis("commit_time") / F.lit(86_400_000))
    ordered = with_previous_in_order(commits(spark, data_dir), COMMIT_KEY,
                                     ["commit_time", "committed_offset"], "committed_offset",
                                     "previous_offset", day)
    return (ordered.filter(F.col("committed_offset") < F.col("previous_offset"))
            .select(*COMMIT_KEY, "commit_time", "previous_offset", "committed_offset"))


def group_catch_up(spark: SparkSession, data_dir: str, process: Callable[[DataFrame], None] = read_once,
                   log: str | None = None, steps: int = 4) -> DataFrame:
    """Run every group to the end of its topics; one row per group and partition with what it read.

    New positions go to the commit log in the folder ``log`` while the groups
    read, by default to a new log.  Given a log that has commits, the run
    goes on from them.
    """
    log = log or job_folder(spark, "group-commits")
    known = commits(spark, data_dir).unionByName(read_commit_log(spark, log).drop("messages"))
    start = latest_positions(known)
    messages = all_archives(spark, data_dir, CONSUMED_TABLES)
    # One row per group and partition, read once: the ranges stay the same while the log grows.
    before = spark.createDataFrame(outstanding_ranges(messages, start).toArrow())
    run = catch_up(messages, before, process, log, steps)
    read = (read_commit_log(spark, log).where(F.col("metadata") == run).groupBy(*COMMIT_KEY)
            .agg(F.max("committed_offset").alias("reached"), F.sum("messages").alias("messages")))
    return before.join(read, COMMIT_KEY, "left").select(
        *COMMIT_KEY, "start_offset", F.coalesce("reached", "start_offset").alias("committed_offset"),
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"))
