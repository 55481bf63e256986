"""Running values per key over an explicit order: positions, totals, moving averages.

A stream processor keeps a key's count and sum (or its average) in keyed
state and updates it record by record.  Over a table the same numbers are
prefix scans per key.  A plain window partitioned by the key would put a hot
key (one id or product may carry a third of all rows) into a single task, so
every scan here is split:

* rows are cut into **chunks** that are contiguous in the key's order (by
  default one minute of event time, ``ts_ms div chunk_ms``);
* a window per ``(key, chunk)`` gives the running value inside the chunk;
* a one-row-per-chunk summary, scanned per key, gives the carry from all
  earlier chunks, which is joined back.

The moving average is a weighted sum of all earlier rows in which each row
counts half as much as the next.  It is taken as running sums over blocks of
256 rows, plus the carry from the nine blocks before: a row further back
weighs less than the smallest double can express, whatever its value.  Each
chunk therefore starts with a copy of the nine blocks before it.

Null key values form one group.  They are replaced by a non-null pair
(``is null`` flag, text) so that equi-joins and hash partitioning keep
working on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
DEFAULT_CHUNK_MS = 60_000
EMA_BLOCK_ROWS = 256
EMA_CARRY_BLOCKS = 9
DEFAULT_EMA_CHUNK_ROWS = 1 << 16


def _surrogate_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    cols = []
    for i, k in enumerate(keys):
        df = (df.withColumn(f"_kn{i}", F.col(k).isNull())
              .withColumn(f"_kv{i}", F.coalesce(F.col(k).cast("string"), F.lit(""))))
        cols += [f"_kn{i}", f"_kv{i}"]
    return df, cols


def _drop_surrogates(df: DataFrame, sk: list[str]) -> DataFrame:
    return df.drop(*sk)


def with_running_totals(df: DataFrame, keys: list[str], order: list[Column | str],
                        chunk: Column, value_col: str | None = None,
                        count_col: str = "count", sum_col: str = "sum") -> DataFrame:
    """Add the running count (position from 1) and optionally running sum per key.

    ``order`` must be a total order within a key, and ``chunk`` must never
    decrease along it (e.g. event minute when ``order`` starts with the event
    time).
    """
    df, sk = _surrogate_keys(df, keys)
    df = df.withColumn(CHUNK, chunk)
    part = sk + [CHUNK]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                               Window.currentRow)
    df = df.withColumn("_cnt_in", F.count(F.lit(1)).over(w))
    aggs = [F.max("_cnt_in").alias("_c")]
    if value_col is not None:
        df = df.withColumn("_sum_in", F.sum(value_col).over(w))
        aggs.append(F.max_by("_sum_in", "_cnt_in").alias("_s"))
    wc = Window.partitionBy(*sk).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    summary = df.groupBy(*part).agg(*aggs)
    carry_cols = [F.coalesce(F.sum("_c").over(wc), F.lit(0)).alias("_carry_c")]
    if value_col is not None:
        carry_cols.append(F.coalesce(F.sum("_s").over(wc), F.lit(0.0)).alias("_carry_s"))
    summary = summary.select(*part, *carry_cols)
    out = df.join(summary, part, "inner")
    out = out.withColumn(count_col, (F.col("_carry_c") + F.col("_cnt_in")).cast("bigint"))
    drop = ["_cnt_in", "_carry_c", CHUNK]
    if value_col is not None:
        out = out.withColumn(sum_col, F.col("_carry_s") + F.col("_sum_in"))
        drop += ["_sum_in", "_carry_s"]
    return _drop_surrogates(out.drop(*drop), sk)


def with_position(df: DataFrame, keys: list[str], order: list[Column | str], chunk: Column,
                  out_col: str = "seq") -> DataFrame:
    """Position of each row within its key (from 1) in ``order``."""
    return with_running_totals(df, keys, order, chunk, None, count_col=out_col)


def with_moving_average(df: DataFrame, keys: list[str], seq_col: str, value_col: str,
                        out_col: str = "ema", chunk_rows: int = DEFAULT_EMA_CHUNK_ROWS) -> DataFrame:
    """Exponential moving average ``(previous + value) / 2`` in ``seq_col`` order per key.

    ``seq_col`` numbers a key's rows from 1 without gaps; the first row seeds
    the average.  ``chunk_rows`` is a multiple of 256 and at least 2304, the
    rows copied from one chunk to the next; a task works on one chunk of a key
    at a time.
    """
    halo = EMA_BLOCK_ROWS * EMA_CARRY_BLOCKS
    if chunk_rows % EMA_BLOCK_ROWS or chunk_rows < halo:
        raise ValueError(f"chunk_rows must be a multiple of {EMA_BLOCK_ROWS} and at least {halo}")
    df, sk = _surrogate_keys(df, keys)
    home = F.expr(f"(`{seq_col}` - 1) div {int(chunk_rows)}")
    in_halo = F.expr(f"pmod(`{seq_col}` - 1, {int(chunk_rows)})") >= chunk_rows - halo
    rows = (df.withColumn("_home", home)
            .withColumn(CHUNK, F.explode(F.when(in_halo, F.array(F.col("_home"), F.col("_home") + 1))
                                         .otherwise(F.array(F.col("_home")))))
            .withColumn("_block", F.expr(f"(`{seq_col}` - 1) div {EMA_BLOCK_ROWS}"))
            .withColumn("_at", F.expr(f"pmod(`{seq_col}` - 1, {EMA_BLOCK_ROWS})"))
            .repartition(*sk, CHUNK))
    # Scaled by 2^(_at - 256), prices add up without overflow; the seed counts twice.
    weight = F.pow(F.lit(2.0), F.col("_at") - EMA_BLOCK_ROWS + F.when(F.col(seq_col) == 1, 1).otherwise(0))
    in_block = (Window.partitionBy(*sk, CHUNK, "_block").orderBy(seq_col)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_scaled", F.sum(F.col(value_col) * weight).over(in_block))
    block_end = F.when(F.col("_at") == EMA_BLOCK_ROWS - 1, F.col("_scaled"))
    by_block = Window.partitionBy(*sk, CHUNK).orderBy("_block")
    rows = rows.withColumns({f"_end{d}": F.max(block_end).over(by_block.rangeBetween(-d, -d))
                             for d in range(1, EMA_CARRY_BLOCKS + 1)})
    carry = F.lit(0.0)
    for d in range(EMA_CARRY_BLOCKS, 0, -1):
        carry = F.coalesce(F.col(f"_end{d}"), F.lit(0.0)) + carry * F.lit(2.0 ** -EMA_BLOCK_ROWS)
    average = (F.col("_scaled") * F.pow(F.lit(2.0), EMA_BLOCK_ROWS - 1 - F.col("_at"))
               + carry * F.pow(F.lit(2.0), -1 - F.col("_at")))
    out = rows.filter(F.col(CHUNK) == F.col("_home")).withColumn(out_col, average)
    return _drop_surrogates(out.drop("_home", CHUNK, "_block", "_at", "_scaled",
                                     *[f"_end{d}" for d in range(1, EMA_CARRY_BLOCKS + 1)]), sk)
