"""Jobs over the viewing-history CSV export (``view_rows``).

:func:`typed_views` is the loader's cleaning step: it turns the all-text
rows into typed view records (datetime as a UTC instant, duration as a
32-bit float, release date as a nullable date).  An unparseable datetime
fails the job.  The analytics jobs aggregate the typed views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.cleaning import (duration_class, parse_datetime, parse_duration,
                                         parse_release_date, release_date_class)
from tidepool.operators.windows import tumbling_totals
from tidepool.sources.tables import load_table

VIEW_TABLE = "view_rows"
VIEW_COLUMNS = ["datetime", "duration", "title", "genres", "release_date", "movie_id", "user_id"]


def typed_views(rows: DataFrame) -> DataFrame:
    """Typed view records from raw text rows; the unnamed index column is dropped.

    An unparseable datetime fails the job; the check is a filter on the
    parsed column, so it runs whatever columns a caller keeps.
    """
    typed = rows.select(
        parse_datetime(F.col("datetime")).alias("datetime"),
        parse_duration(F.col("duration")).alias("duration"),
        "title", "genres",
        parse_release_date(F.col("release_date")).alias("release_date"),
        "movie_id", "user_id")
    return typed.filter(F.col("datetime").isNotNull())


def views(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_views(load_table(spark, data_dir, VIEW_TABLE))


def avg_watch_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean watch duration per exact title, in double precision."""
    return (views(spark, data_dir).groupBy("title")
            .agg(F.avg(F.col("duration").cast("double")).alias("avg_watch_duration")))


def daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and total watch time per title in tumbling one-day (UTC) windows."""
    totals = tumbling_totals(views(spark, data_dir), "datetime", "title", "duration", "1 day",
                             "daily_view_count", "daily_total_watch_time")
    return totals.select("window_start", "window_end", "title",
                         F.col("daily_view_count").cast("bigint"),
                         F.col("daily_total_watch_time").cast("double"))


def _utc_day(ts: str) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_millis(F.col(ts)) / F.lit(86_400_000)).cast("int"))


def user_daily_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and total watch time per user and UTC day."""
    return (views(spark, data_dir).groupBy("user_id", _utc_day("datetime").alias("day"))
            .agg(F.count(F.lit(1)).alias("views"),
                 F.sum(F.col("duration").cast("double")).alias("total_duration")))


DURATION_OUTCOMES = ["number", "blank", "invalid"]
RELEASE_DATE_OUTCOMES = ["date", "blank", "not_available", "invalid"]


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per cleaning outcome of duration and release_date, zero counts included.

    One aggregation counts all seven classes; ``stack`` turns the counts into
    rows.
    """
    rows = load_table(spark, data_dir, VIEW_TABLE).select(
        duration_class(F.col("duration")).alias("d"),
        release_date_class(F.col("release_date")).alias("r"))
    aggs = ([F.count_if(F.col("d") == o).alias(f"duration__{o}") for o in DURATION_OUTCOMES]
            + [F.count_if(F.col("r") == o).alias(f"release_date__{o}") for o in RELEASE_DATE_OUTCOMES])
    counts = rows.agg(*aggs)
    pairs = ([("duration", o) for o in DURATION_OUTCOMES]
             + [("release_date", o) for o in RELEASE_DATE_OUTCOMES])
    stack = "stack({n}, {items}) as (field, outcome, rows)".format(
        n=len(pairs), items=", ".join(f"'{f}', '{o}', `{f}__{o}`" for f, o in pairs))
    return counts.selectExpr(stack).select("field", "outcome", F.col("rows").cast("bigint"))


def monthly_top_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed titles per calendar month (ties by title, code-point order)."""
    month = F.trunc(_utc_day("datetime"), "month")
    counts = (views(spark, data_dir).groupBy(month.alias("month"), "title")
              .agg(F.count(F.lit(1)).alias("views")))
    # One row per (month, title) after aggregation: the per-month window holds titles, not views.
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.col("views").desc(), F.col("title")))
    return (counts.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int"), "title", F.col("views").cast("bigint")))


def distinct_viewers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Views and approximate distinct viewers (HyperLogLog++) per title."""
    return (views(spark, data_dir).groupBy("title")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_viewers")))
