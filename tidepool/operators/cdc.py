"""Change-data-capture (CDC) events of a customer table.

A change event carries ``payload.before`` and ``payload.after`` images of a
row, the operation ``op`` (``r`` snapshot read, ``c`` create, ``u`` update,
``d`` delete) and the change time ``ts_ms``.  A delete is followed by a
tombstone: a message with the same key and a null value.  The message key is
``{"customerId": n}``; all messages of a key lie in one topic partition, in
offset order.

Operators here decode and flatten events, merge them into the current table
(the last message per key wins, deletes remove the key), build validity
intervals and field-level audit rows, and compact the topic.  Merging uses
``max_by(..., offset)``, which Spark combines partially on the map side, so a
customer with many changes never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CUSTOMER_FIELDS = [
    ("customerId", "bigint"), ("customerFName", "string"), ("customerLName", "string"),
    ("customerEmail", "string"), ("customerPassword", "string"), ("customerStreet", "string"),
    ("customerCity", "string"), ("customerState", "string"), ("customerZipcode", "bigint"),
]
CUSTOMER_IMAGE = ", ".join(f"{n}: {t}" for n, t in CUSTOMER_FIELDS)
# Declared schema of a change event; undeclared fields are ignored.
CDC_EVENT_DDL = (f"payload struct<before: struct<{CUSTOMER_IMAGE}>, after: struct<{CUSTOMER_IMAGE}>, "
                 "op: string, ts_ms: bigint>")
CDC_KEY_DDL = "customerId bigint"

_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_corrupt"}


def decode_change(value: Column) -> Column:
    """Parse a change event body with the declared schema.

    A body that is not a JSON object raises an error, failing the job.
    """
    text = F.make_valid_utf8(value)
    parsed = F.from_json(text, CDC_EVENT_DDL + ", _corrupt string", _OPTIONS)
    is_object = F.coalesce(text.rlike(r"^[ \t\n\r]*\{"), F.lit(False))
    # A null body is a tombstone, not an error: it decodes to a null event.
    bad = text.isNotNull() & (parsed.isNull() | parsed["_corrupt"].isNotNull() | ~is_object)
    message = F.concat(F.lit("change event is not a JSON object: "), F.substring(text, 1, 200))
    return F.when(bad, F.raise_error(message)).otherwise(parsed)


def change_events(messages: DataFrame) -> DataFrame:
    """Decoded non-tombstone change events with ``customer_key`` from the message key.

    Columns: partition, offset, timestamp, customer_key, op, ts_ms, before, after.
    """
    live = messages.filter(F.col("value").isNotNull())
    key = F.from_json(F.make_valid_utf8(F.col("key")), CDC_KEY_DDL)
    decoded = live.select(
        "partition", "offset", "timestamp",
        key["customerId"].alias("customer_key"),
        decode_change(F.col("value")).alias("_e"),
    )
    # Filtering on the checked column keeps the failure for non-object bodies
    # whatever columns a caller keeps.
    return decoded.filter(F.col("_e").isNotNull()).select("partition", "offset", "timestamp", "customer_key",
             F.col("_e.payload.op").alias("op"), F.col("_e.payload.ts_ms").alias("ts_ms"),
             F.col("_e.payload.before").alias("before"), F.col("_e.payload.after").alias("after"))


def flatten_images(events: DataFrame) -> DataFrame:
    """Nine ``before_*`` columns, nine ``after_*`` columns, ``operation`` and ``timestamp_ms``."""
    cols = [F.col(f"before.{n}").alias(f"before_{n}") for n, _ in CUSTOMER_FIELDS]
    cols += [F.col(f"after.{n}").alias(f"after_{n}") for n, _ in CUSTOMER_FIELDS]
    return events.select(*cols, F.col("op").alias("operation"), F.col("ts_ms").alias("timestamp_ms"))


FLATTEN_SQL = (
    "SELECT " + ", ".join(f"payload.before.{n} AS before_{n}" for n, _ in CUSTOMER_FIELDS) + ", "
    + ", ".join(f"payload.after.{n} AS after_{n}" for n, _ in CUSTOMER_FIELDS)
    + ", payload.op AS operation, payload.ts_ms AS timestamp_ms FROM {table}"
)


def current_state(events: DataFrame) -> DataFrame:
    """The table after applying every change in offset order; deleted keys are absent."""
    last = F.max_by(F.struct("op", "ts_ms", "after"), F.col("offset"))
    merged = events.groupBy("customer_key").agg(last.alias("_last"))
    return (merged.filter(F.col("_last.op").isNull() | (F.col("_last.op") != "d"))
            .select(*[F.col(f"_last.after.{n}").alias(n) for n, _ in CUSTOMER_FIELDS],
                    F.col("_last.op").alias("last_op"), F.col("_last.ts_ms").alias("last_ts_ms")))


def with_next_in_order(df: DataFrame, key: str, order_col: str, value_col: str, out_col: str,
                       block_size: int = 1 << 16) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the key's next row in ``order_col`` order (null for the last).

    Computed per ``(key, order block)`` with a window, plus the first value of
    the next non-empty block from a one-row-per-block summary, so one key's
    rows are never gathered in a single task.
    """
    blk = F.expr(f"`{order_col}` div {int(block_size)}")
    df = df.withColumn("_blk", blk)
    within = F.lead(value_col).over(Window.partitionBy(key, "_blk").orderBy(order_col))
    firsts = (df.groupBy(key, "_blk").agg(F.min_by(value_col, order_col).alias("_first"))
              .withColumn("_next_first", F.lead("_first").over(Window.partitionBy(key).orderBy("_blk")))
              .select(key, "_blk", "_next_first"))
    return (df.withColumn("_within", within)
            .join(firsts, [key, "_blk"], "left")
            .withColumn(out_col, F.coalesce(F.col("_within"), F.col("_next_first")))
            .drop("_blk", "_within", "_next_first"))


def with_previous_in_order(df: DataFrame, keys: list[str], order_cols: list[str], value_col: str,
                           out_col: str, block: F.Column) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the previous row of the same key in ``order_cols`` order.

    ``block`` must never decrease along the order (e.g. the day of a time
    column).  A window per ``(keys, block)`` gives the previous row inside a
    block; the last row of the key's previous non-empty block comes from a
    one-row-per-block summary, so a key's rows are never gathered in one task.
    """
    df = df.withColumn("_blk", block)
    part = keys + ["_blk"]
    order = F.struct(*[F.col(c) for c in order_cols])
    w = Window.partitionBy(*part).orderBy(*order_cols)
    lasts = (df.groupBy(*part).agg(F.max_by(value_col, order).alias("_last"))
             .withColumn("_prev_last", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_blk")))
             .select(*part, "_prev_last"))
    return (df.withColumn("_within", F.lag(value_col).over(w))
            .withColumn("_rn", F.row_number().over(w))
            .join(lasts, part, "left")
            .withColumn(out_col, F.when(F.col("_rn") == 1, F.col("_prev_last"))
                        .otherwise(F.col("_within")))
            .drop("_blk", "_within", "_rn", "_prev_last"))


def change_history(events: DataFrame) -> DataFrame:
    """One validity interval per snapshot, create or update: from its ts_ms to the key's next change."""
    nexted = with_next_in_order(events.filter(F.col("customer_key").isNotNull()),
                                "customer_key", "offset", "ts_ms", "valid_to_ms")
    rows = nexted.filter(F.col("op").isin("r", "c", "u") & F.col("after").isNotNull())
    return rows.select(F.col("customer_key").alias("customerId"), "offset",
                       *[F.col(f"after.{n}").alias(n) for n, _ in CUSTOMER_FIELDS if n != "customerId"],
                       F.col("ts_ms").alias("valid_from_ms"), "valid_to_ms")


def field_changes(events: DataFrame) -> DataFrame:
    """One row per field (other than customerId) whose value an update changed."""
    updates = events.filter(F.col("op") == "u")
    changes = F.array(*[
        F.struct(F.lit(n).alias("field"),
                 F.col(f"before.{n}").cast("string").alias("old_value"),
                 F.col(f"after.{n}").cast("string").alias("new_value"))
        for n, _ in CUSTOMER_FIELDS if n != "customerId"])
    exploded = updates.select(F.col("customer_key").alias("customerId"), "offset",
                              F.col("ts_ms").alias("changed_at_ms"), F.explode(changes).alias("_c"))
    return (exploded.filter(~F.col("_c.old_value").eqNullSafe(F.col("_c.new_value")))
            .select("customerId", "offset", "changed_at_ms", "_c.field", "_c.old_value", "_c.new_value"))


def compact(messages: DataFrame) -> DataFrame:
    """A log-compacted topic: the highest-offset message per exact key bytes, tombstoned keys removed."""
    last = F.max_by(F.struct("partition", "offset", "timestamp", "value"), F.col("offset"))
    latest = messages.groupBy("key").agg(last.alias("_m"))
    return (latest.filter(F.col("_m.value").isNotNull())
            .select(F.make_valid_utf8(F.col("key")).alias("key"),
                    F.col("_m.partition").alias("partition"), F.col("_m.offset").alias("offset"),
                    F.col("_m.timestamp").alias("timestamp"),
                    F.make_valid_utf8(F.col("_m.value")).alias("value")))
