"""Streaming aggregations and landings over archive streams.

* :func:`processing_time_sums_stream`: leniently decoded readings stamped with
  the wall clock on arrival and summed per id in tumbling processing-time
  windows; in ``update`` mode the last update of a window is its result.
* :func:`sliding_buffered_stream`: each window's prices gathered per name
  and handed to a function (count and sum) when the window closes.
* :func:`avg_by_key_stream`: a continuously updated mean per key.
* :func:`cdc_landing_stream`: change events exposed as a SQL view over the
  stream and flattened with SQL, ready for a JSON-lines sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.json_decode import decode_product_strict, decode_reading_lenient
from tidepool.operators import cdc
from tidepool.sources.archive import MESSAGE_ID
from tidepool.streaming.topics import with_ingestion_time


def processing_time_sums_stream(raw: DataFrame, size: str = "10 seconds",
                                topic: str = "device-readings") -> DataFrame:
    """Sum of leniently decoded values per id and processing-time window (use ``update`` mode).

    ``raw`` is the undeduplicated envelope stream: the arrival time is the
    only watermark, and redelivered copies are dropped.
    """
    stamped = with_ingestion_time(raw.filter(F.col("topic") == F.lit(topic)), "ingested_at")
    unique = stamped.dropDuplicates(MESSAGE_ID)
    readings = decode_reading_lenient(unique, "value", "reading")
    return (readings.groupBy(F.window("ingested_at", size).alias("w"), "id")
            .agg(F.sum("reading").alias("sum"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "id", "sum"))


def sliding_buffered_stream(raw: DataFrame, size: str = "60 seconds", slide: str = "10 seconds",
                            bound_ms: int = 250) -> DataFrame:
    """Sliding windows whose buffered prices are reduced by a function when each window closes."""
    marked = (raw.withWatermark("timestamp", f"{int(bound_ms)} milliseconds")
              .dropDuplicates(MESSAGE_ID))
    valid = decode_product_strict(marked, "value").filter(
        F.col("reason").isNull() | F.col("timestamp").isNull())
    buffers = (valid.groupBy(F.window("timestamp", size, slide).alias("w"), "product_name")
               .agg(F.collect_list("price").alias("prices")))
    return buffers.select(F.unix_millis("w.start").alias("windowStart"),
                          F.unix_millis("w.end").alias("windowEnd"), "product_name",
                          F.size("prices").cast("bigint").alias("eventsPerWindow"),
                          F.aggregate("prices", F.lit(0.0), lambda acc, x: acc + x).alias("sumPerWindow"))


def avg_by_key_stream(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Mean of ``value`` per ``key``, updated as rows arrive (``update`` or ``complete`` mode)."""
    return df.groupBy(key).agg(F.avg(F.col(value).cast("double")).alias(out))


def cdc_landing_stream(spark: SparkSession, raw: DataFrame, view_name: str = "customer_changes") -> DataFrame:
    """Change events of a stream registered as SQL view ``view_name`` and flattened with SQL."""
    events = (raw.filter(F.col("value").isNotNull())
              .select(cdc.decode_change(F.col("value")).alias("_e")).select("_e.payload"))
    events.createOrReplaceTempView(view_name)
    return spark.sql(cdc.FLATTEN_SQL.format(table=view_name))
