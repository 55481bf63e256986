"""Merging a change-event stream into a current customer table.

Each micro-batch is applied to the table as of the previous batch: for every
customer the change with the highest offset wins, whether it came with this
batch or an earlier one.  Deleted customers stay in the stored table with the
offset of their delete, so an older change that comes later cannot bring them
back; readers do not see them.  The
table is stored as versions, one Parquet folder per batch
(``<table>/version=<batch id>``), written with overwrite, so a retried batch
rewrites the same version from the same base and merging a batch again
changes nothing.  Readers take the highest complete version.  The stream's
checkpoint holds the read position, so a stopped job resumes after the last
merged batch.

Plain Parquet has no in-place MERGE, so a batch rewrites the table
(copy-on-write); the rewrite is one distributed aggregation.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import cdc
from tidepool.streaming.running_state import archive_stream, use_stateful_provider

STATE_COLUMNS = [n for n, _ in cdc.CUSTOMER_FIELDS] + ["last_op", "last_ts_ms"]
TABLE_SCHEMA = ", ".join(f"{n} {t}" for n, t in cdc.CUSTOMER_FIELDS) + \
    ", last_op string, last_ts_ms bigint, customer_key bigint, last_offset bigint"


def _versions(spark: SparkSession, table: str) -> DataFrame | None:
    """All versions of the table, or None before the first batch has been merged."""
    try:
        return spark.read.schema(TABLE_SCHEMA + ", version bigint").parquet(table)
    except AnalysisException:
        return None


def read_table(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The customer table at its latest version (or the latest version below ``before``)."""
    versions = _versions(spark, table)
    if versions is None:
        return spark.createDataFrame([], TABLE_SCHEMA)
    if before is not None:
        versions = versions.filter(F.col("version") < F.lit(before))
    latest = versions.select(F.max("version")).scalar()
    return versions.filter(F.col("version") == latest).drop("version")


def merge_batch(spark: SparkSession, events: DataFrame, table: str, batch_id: int) -> None:
    """Apply one batch of decoded change events (see ``operators.cdc.change_events``)."""
    base = read_table(spark, table, before=batch_id)
    changes = events.select(*[F.col(f"after.{n}").alias(n) for n, _ in cdc.CUSTOMER_FIELDS],
                            F.col("op").alias("last_op"), F.col("ts_ms").alias("last_ts_ms"),
                            "customer_key", F.col("offset").alias("last_offset"))
    fields = [c for c in base.columns if c != "customer_key"]
    latest = (base.unionByName(changes).groupBy("customer_key")
              .agg(F.max_by(F.struct(*fields), F.col("last_offset")).alias("_m")))
    (latest.select("_m.*", "customer_key").write.mode("overwrite")
     .parquet(os.path.join(table, f"version={int(batch_id)}")))


def run_merge(spark: SparkSession, source_folder: str, checkpoint: str, table: str) -> None:
    """Merge everything now in the archive folder into ``table`` and stop (``availableNow``)."""
    use_stateful_provider(spark)
    events = cdc.change_events(archive_stream(spark, source_folder))

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, table, batch_id)

    query = (events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """The merged customers in the shape of ``plans.customers.current_customers``."""
    present = F.col("last_op").isNull() | (F.col("last_op") != "d")
    return read_table(spark, table).filter(present).select(*STATE_COLUMNS)
