"""Jobs over the customer change-data-capture topic (``cdc_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import cdc
from tidepool.sources.archive import distinct_messages, read_archive

CDC_TOPIC_TABLE = "cdc_log"
# 15 February 2024, 00:00 UTC.
SNAPSHOT_MS = 1_707_955_200_000


def cdc_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_messages(read_archive(spark, data_dir, CDC_TOPIC_TABLE))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.change_events(cdc_messages(spark, data_dir))


def landing_rows(spark: SparkSession, data_dir: str, view_name: str = "customer_changes") -> DataFrame:
    """Change events exposed as the SQL table ``view_name`` and flattened with SQL.

    The table has the declared nested schema ``payload{before, after, op,
    ts_ms}``; undeclared fields are ignored and tombstones give no row.
    """
    decoded = (cdc_messages(spark, data_dir).filter(F.col("value").isNotNull())
               .select(cdc.decode_change(F.col("value")).alias("_e"))
               .filter(F.col("_e").isNotNull()).select("_e.payload"))
    decoded.createOrReplaceTempView(view_name)
    return spark.sql(cdc.FLATTEN_SQL.format(table=view_name))


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table after merging every change in offset order.

    The highest offset wins with or without redelivered copies, so none are removed first.
    """
    return cdc.current_state(cdc.change_events(read_archive(spark, data_dir, CDC_TOPIC_TABLE)))


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validity interval per snapshot, create or update of each customer."""
    return cdc.change_history(events(spark, data_dir))


def snapshot_at(spark: SparkSession, data_dir: str, as_of_ms: int = SNAPSHOT_MS) -> DataFrame:
    """The customer table as it stood at ``as_of_ms``; a change made at just that time already applies.

    Where change times run backwards, several versions of a customer can cover
    the time; the one with the highest offset counts.
    """
    history = change_history(spark, data_dir)
    covering = history.filter((F.col("valid_from_ms") <= as_of_ms)
                              & (F.col("valid_to_ms").isNull() | (F.col("valid_to_ms") > as_of_ms)))
    version = F.max_by(F.struct(*history.columns), F.col("offset"))
    return covering.groupBy("customerId").agg(version.alias("_version")).select("_version.*")


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows: one per field an update changed, with old and new text."""
    return cdc.field_changes(events(spark, data_dir))


def operation_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events per UTC day of change time and operation."""
    ev = events(spark, data_dir)
    day = F.date_from_unix_date(F.floor(F.col("ts_ms") / F.lit(86_400_000)).cast("int"))
    return ev.groupBy(day.alias("day"), F.col("op").alias("operation")).agg(
        F.count(F.lit(1)).alias("events"))


def topic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest message per key, tombstoned keys removed; copies change nothing."""
    return cdc.compact(read_archive(spark, data_dir, CDC_TOPIC_TABLE))


def counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present customers per exact state text."""
    return current_customers(spark, data_dir).groupBy("customerState").agg(
        F.count(F.lit(1)).alias("customers"))
