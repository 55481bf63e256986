"""Jobs over the product topic archive (``product_log``) and its lookups.

Every job starts from :func:`product_records`: the archive without
redeliveries, each message decoded strictly (see
:func:`tidepool.functions.json_decode.decode_product_strict`).  Jobs with an
event-time lateness rule also carry ``prior_max_ms``, the largest timestamp
of any lower-offset message of the same partition (valid or not), which is
what a bounded-disorder watermark had reached when the message arrived.

Each function takes the Spark session and the folder holding the tables and
returns a DataFrame with the job's result; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tidepool.functions.json_decode import decode_product_strict
from tidepool.operators.disorder import is_late, with_behind_ms, with_prior_max
from tidepool.operators.enrich import apply_corrections, cache_replay, latest_per_key, lookup_join
from tidepool.operators.metrics import closing_arrivals, lag_stats
from tidepool.operators.running import with_moving_average, with_position
from tidepool.operators.windows import assign_windows, buffered_window_apply, count_and_sum, sliding_window_totals
from tidepool.sources.archive import BLOCK, MESSAGE_ID, distinct_messages, envelope, offset_block, read_archive
from tidepool.sources.generate import (CATALOG_SEED, CATALOG_SIZE, product_catalog,
                                      sample_stream, sequence_source)
from tidepool.sources.tables import load_table

PRODUCT_TOPIC_TABLE = "product_log"
LATENESS_BOUND_MS = 250
WINDOW_SIZE_MS = 60_000
WINDOW_SLIDE_MS = 10_000
RELEASE_BUCKET_MS = 100
CACHE_TTL_MS = 1_000
# Positions and running values are computed in chunks of one event-time minute.
ORDER_CHUNK_MS = 60_000

WINDOW_TOTALS = StructType([StructField("eventsPerWindow", LongType()), StructField("sumPerWindow", DoubleType())])
DECODED = ["productId", "price", "product_name", "productInformation"]


def product_records(spark: SparkSession, data_dir: str, disorder: bool = False,
                    where: Column | None = None) -> DataFrame:
    """Distinct product messages with ``ts_ms``, decoded fields and ``reason`` (null when valid).

    With ``disorder``, also ``prior_max_ms`` and ``behind_ms``; ``where`` then
    selects messages by them before any message is decoded.
    """
    raw = read_archive(spark, data_dir, PRODUCT_TOPIC_TABLE)
    messages = distinct_messages(raw, keep_block=True)
    if disorder:
        messages = with_behind_ms(messages, raw=raw)
    else:
        messages = messages.drop(BLOCK).withColumn("ts_ms", F.unix_millis("timestamp"))
    if where is not None:
        messages = messages.filter(where)
    decoded = decode_product_strict(messages, "value")
    extra = ["prior_max_ms", "behind_ms"] if disorder else []
    return decoded.select("partition", "offset", "timestamp", "ts_ms", "value", *extra,
                          "reason", *DECODED)


def valid_products(spark: SparkSession, data_dir: str, disorder: bool = False,
                   where: Column | None = None) -> DataFrame:
    return product_records(spark, data_dir, disorder, where).filter(F.col("reason").isNull())


def on_time_products(spark: SparkSession, data_dir: str, bound_ms: int = LATENESS_BOUND_MS) -> DataFrame:
    """Valid records that a watermark with ``bound_ms`` of tolerated disorder does not drop."""
    return valid_products(spark, data_dir, disorder=True, where=~is_late(bound_ms))


def envelope_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp, key, raw value and partition of every distinct message, undecoded."""
    return envelope(distinct_messages(read_archive(spark, data_dir, PRODUCT_TOPIC_TABLE)))


def decode_or_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid decoded records with their envelope timestamp; invalid ones are dropped.

    The number of dropped records is published by the decoder as an observed
    metric (see :func:`tidepool.functions.json_decode.observe_rejects`).
    """
    records = product_records(spark, data_dir)
    return (records.filter(F.col("reason").isNull())
            .select("partition", "offset", *DECODED, "timestamp"))


def decode_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid messages with their envelope and the first problem found."""
    return (product_records(spark, data_dir).filter(F.col("reason").isNotNull())
            .select("partition", "offset", "timestamp", "value", "reason"))


def _window_output(df: DataFrame) -> DataFrame:
    return df.select(F.col("windowStart").cast("bigint"), F.col("windowEnd").cast("bigint"),
                     "product_name", F.col("eventsPerWindow").cast("bigint"),
                     F.col("sumPerWindow").cast("double"))


def sliding_window_totals_job(spark: SparkSession, data_dir: str,
                              size_ms: int = WINDOW_SIZE_MS, slide_ms: int = WINDOW_SLIDE_MS,
                              bound_ms: int = LATENESS_BOUND_MS) -> DataFrame:
    """Count and sum of price per product name in sliding event-time windows."""
    records = valid_products(spark, data_dir, disorder=True)
    return _window_output(sliding_window_totals(records, "ts_ms", "product_name", "price",
                                                size_ms, slide_ms, bound_ms, "prior_max_ms"))


def sliding_window_buffered_job(spark: SparkSession, data_dir: str,
                                size_ms: int = WINDOW_SIZE_MS, slide_ms: int = WINDOW_SLIDE_MS,
                                bound_ms: int = LATENESS_BOUND_MS) -> DataFrame:
    """The sliding totals, computed by a function that gets each window's prices."""
    records = valid_products(spark, data_dir, disorder=True)
    return _window_output(buffered_window_apply(records, "ts_ms", "product_name", ["price"], count_and_sum,
                                                WINDOW_TOTALS, size_ms, slide_ms, bound_ms, "prior_max_ms"))


def window_late_exclusions(spark: SparkSession, data_dir: str,
                           size_ms: int = WINDOW_SIZE_MS, slide_ms: int = WINDOW_SLIDE_MS,
                           bound_ms: int = LATENESS_BOUND_MS) -> DataFrame:
    """Per sliding window and product name, the valid records left out because the window had closed.

    This is the side output of the windowed job: the records that
    ``sliding_window_totals_job`` silently does not count, per window they
    would have belonged to.  Only windows with at least one such record.
    """
    records = valid_products(spark, data_dir, disorder=True)
    windows = assign_windows(records, "ts_ms", size_ms, slide_ms)
    closed = F.coalesce((F.col("windowEnd") + F.lit(bound_ms)) <= F.col("prior_max_ms"), F.lit(False))
    return (windows.filter(closed).groupBy("windowStart", "windowEnd", "product_name")
            .agg(F.count(F.lit(1)).alias("late_records"))
            .select(F.col("windowStart").cast("bigint"), F.col("windowEnd").cast("bigint"),
                    "product_name", F.col("late_records").cast("bigint")))


def latest_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """One effective correction per exact product name: latest updated_at, ties to the highest id."""
    corrections = load_table(spark, data_dir, "price_corrections")
    latest = latest_per_key(corrections, "product_name", ["updated_at", "correction_id"], ["delta"])
    return latest.select("product_name", F.col("delta").cast("double"), "updated_at",
                         F.col("correction_id").cast("bigint"))


def corrections_applied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records with the latest per-name price correction added to the price."""
    records = valid_products(spark, data_dir)
    corrected = apply_corrections(records, latest_corrections(spark, data_dir), "product_name", "price")
    return corrected.select("partition", "offset", "productId", "product_name",
                            F.col("price").cast("double"), "timestamp")


def _event_order():
    return [F.col("ts_ms"), F.col("partition"), F.col("offset")]


def _with_seq(df: DataFrame) -> DataFrame:
    chunk = F.floor(F.col("ts_ms") / F.lit(ORDER_CHUNK_MS))
    return with_position(df, ["productId"], _event_order(), chunk, "seq")


def event_time_order(spark: SparkSession, data_dir: str, bound_ms: int = LATENESS_BOUND_MS) -> DataFrame:
    """On-time records numbered per productId in (timestamp, partition, offset) order."""
    ordered = _with_seq(on_time_products(spark, data_dir, bound_ms))
    return ordered.select("partition", "offset", "productId", F.col("seq").cast("bigint"),
                          "timestamp", "price", "product_name")


def release_ts(ts_ms_col: str = "ts_ms", bucket_ms: int = RELEASE_BUCKET_MS):
    """The next multiple of ``bucket_ms`` strictly above the time (200 gives 300)."""
    return ((F.floor(F.col(ts_ms_col) / F.lit(bucket_ms)) + F.lit(1)) * F.lit(bucket_ms)).cast("bigint")


def bucket_release_order(spark: SparkSession, data_dir: str, bound_ms: int = LATENESS_BOUND_MS,
                         bucket_ms: int = RELEASE_BUCKET_MS) -> DataFrame:
    """On-time records in event-time order per productId, with the bucket release time."""
    ordered = _with_seq(on_time_products(spark, data_dir, bound_ms))
    return ordered.select("partition", "offset", "productId", F.col("seq").cast("bigint"),
                          "timestamp", release_ts("ts_ms", bucket_ms).alias("release_ts"), "price")


def sort_and_smooth_per_event(spark: SparkSession, data_dir: str,
                              bound_ms: int = LATENESS_BOUND_MS) -> DataFrame:
    """Exponential moving average of corrected prices per productId in event-time order.

    Late records are dropped, the latest price correction per name is added,
    the key's first record seeds the average and is not emitted.
    """
    records = on_time_products(spark, data_dir, bound_ms)
    corrected = apply_corrections(records, latest_corrections(spark, data_dir), "product_name", "price")
    smoothed = with_moving_average(_with_seq(corrected), ["productId"], "seq", "price", "ema")
    return (smoothed.filter(F.col("seq") >= 2)
            .select("productId", F.col("seq").cast("bigint"), F.col("ema").cast("double"),
                    F.col("ts_ms").cast("bigint").alias("ts")))


def sort_and_smooth_bucketed(spark: SparkSession, data_dir: str, bound_ms: int = LATENESS_BOUND_MS,
                             bucket_ms: int = RELEASE_BUCKET_MS) -> DataFrame:
    """Moving average per productId released in time buckets; ``ts`` is the release time."""
    records = on_time_products(spark, data_dir, bound_ms)
    smoothed = with_moving_average(_with_seq(records), ["productId"], "seq", "price", "ema")
    return (smoothed.filter(F.col("seq") >= 2)
            .select("productId", F.col("seq").cast("bigint"), F.col("ema").cast("double"),
                    release_ts("ts_ms", bucket_ms).alias("ts")))


def late_rows(spark: SparkSession, data_dir: str, bound_ms: int = LATENESS_BOUND_MS) -> DataFrame:
    """Valid records the sorting jobs drop as late, with how far behind they were."""
    records = valid_products(spark, data_dir, disorder=True, where=is_late(bound_ms))
    return records.select("partition", "offset", "timestamp", "productId", "product_name",
                          F.col("behind_ms").cast("bigint"))


def _locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "product_locations").select(
        "product_name", F.col("location_info").alias("locationInfo"))


def location_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid record with the location of its exact product name (null when unknown)."""
    records = valid_products(spark, data_dir)
    enriched = lookup_join(records, _locations(spark, data_dir), "product_name", "left")
    return enriched.select("partition", "offset", "productId", "price", "product_name",
                           "productInformation", "locationInfo")


def location_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names the location lookup cannot resolve, with their record count and first time."""
    records = valid_products(spark, data_dir)
    enriched = lookup_join(records, _locations(spark, data_dir), "product_name", "left")
    return (enriched.filter(F.col("locationInfo").isNull())
            .groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen")))


def enrichment_cache_stats(spark: SparkSession, data_dir: str, ttl_ms: int = CACHE_TTL_MS) -> DataFrame:
    """Lookups served from an expiring name cache and the number of cached names, over event time."""
    per_key = cache_replay(valid_products(spark, data_dir), "product_name", "ts_ms", ttl_ms)
    return per_key.agg(F.coalesce(F.sum(F.col("lookups") - F.col("misses")), F.lit(0))
                       .cast("bigint").alias("served_from_cache"),
                       F.count(F.lit(1)).cast("bigint").alias("cache_size"))


def hot_names_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` names with the most valid records and their share of all valid records."""
    counts = valid_products(spark, data_dir).groupBy("product_name").agg(
        F.count(F.lit(1)).alias("records"))
    # The total of all valid records (null names included) as a scalar subquery.
    with_total = counts.withColumn("_total", counts.select(F.sum("records")).scalar())
    top = (with_total.filter(F.col("product_name").isNotNull())
           .orderBy(F.col("records").desc(), F.col("product_name").asc()).limit(k))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("records").desc(), F.col("product_name").asc())))
    return ranked.select(F.col("rank").cast("int"), "product_name", F.col("records").cast("bigint"),
                         (F.col("records") / F.col("_total")).cast("double").alias("share"))


def distinct_names_per_minute(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct product names per event-time minute (HyperLogLog++)."""
    records = valid_products(spark, data_dir)
    minute = F.timestamp_millis(F.floor(F.col("ts_ms") / F.lit(60_000)) * F.lit(60_000))
    return (records.groupBy(minute.alias("minute_start"))
            .agg(F.approx_count_distinct("product_name", rsd).cast("bigint").alias("approx_names")))


def price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of price per product name."""
    records = valid_products(spark, data_dir)
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (records.groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
            .select("product_name", F.col("records").cast("bigint"),
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def canonical_product_json(prefix: str = "") -> F.Column:
    """Compact JSON with productId, price, product_name, productInformation in that order, nulls written."""
    return F.to_json(F.struct(*[F.col(prefix + c).alias(c) for c in DECODED]),
                     {"ignoreNullFields": "false"})


def topic_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records re-encoded as canonical JSON, keeping partition, offset and timestamp."""
    records = valid_products(spark, data_dir)
    return records.select("partition", "offset", "timestamp", canonical_product_json().alias("value"))


def location_enrichment_async(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location enrichment with output in any order.

    As the lookup is a table, all names are resolved at once by one join.  For
    a callable service with several calls in flight, see
    :func:`tidepool.operators.enrich.enrich_with_service`.
    """
    return location_enrichment(spark, data_dir)


def event_time_lag_percentiles(spark: SparkSession, data_dir: str,
                               last_n: int = 10_000) -> DataFrame:
    """Emission time minus window end of the sliding-window results, over the latest ``last_n``."""
    windows = sliding_window_totals_job(spark, data_dir)
    samples = windows.select(F.current_timestamp().alias("emitted_at"),
                             F.timestamp_millis("windowEnd").alias("window_end"))
    return lag_stats(samples, "emitted_at", "window_end", last_n)


def window_emission_lag(spark: SparkSession, data_dir: str, size_ms: int = WINDOW_SIZE_MS,
                        slide_ms: int = WINDOW_SLIDE_MS, bound_ms: int = LATENESS_BOUND_MS) -> DataFrame:
    """Per sliding window, the arrival that closed it and how long after the window's end it came.

    The 99th percentile of the delay is published as the observed metric
    ``emission_lag`` when the result is read in full.
    """
    windows = sliding_window_totals_job(spark, data_dir, size_ms, slide_ms, bound_ms).select("windowStart", "windowEnd").distinct()
    messages = distinct_messages(read_archive(spark, data_dir, PRODUCT_TOPIC_TABLE).select(*MESSAGE_ID, "timestamp"), keep_block=True)
    receipts = (load_table(spark, data_dir, "product_receipts").withColumn(BLOCK, offset_block())
                .groupBy("topic", "partition", BLOCK, "offset").agg(F.min("received_at").alias("received_at")))
    arrived = messages.join(receipts, ["topic", "partition", BLOCK, "offset"]).withColumn("ts_ms", F.unix_millis("timestamp"))
    earliest = read_archive(spark, data_dir, PRODUCT_TOPIC_TABLE).agg(F.min(F.unix_millis("timestamp"))).first()[0] or 0
    lag = closing_arrivals(with_prior_max(arrived, "ts_ms"), windows, slide_ms, bound_ms, earliest)
    return lag.observe("emission_lag", F.percentile_approx("emission_lag_ms", 0.99).alias("p99_ms"))


MESSAGES_PER_NAME = 50


def event_generator(spark: SparkSession, data_dir: str, n: int | None = None,
                    seed: int = CATALOG_SEED) -> DataFrame:
    """A product stream of ``n`` JSON messages sampled from a catalog built from the names file.

    By default the stream has ``MESSAGES_PER_NAME`` messages per row of the
    names file, so it grows with the names table.
    """
    names = load_table(spark, data_dir, "product_names")
    if n is None:
        n = MESSAGES_PER_NAME * names.count()
    catalog = product_catalog(spark, names, CATALOG_SIZE, seed=seed)
    stream = sample_stream(sequence_source(spark, n), catalog, CATALOG_SIZE, seed)
    return stream.select(F.col("seq").cast("bigint"), canonical_product_json().alias("value"))
