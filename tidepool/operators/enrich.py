"""Lookups: enrichment from a table or a service, price corrections, cache replay.

Every lookup adds at most one value per input row:

* :func:`lookup_join` joins a lookup table on an exact key.  Spark
  chooses a broadcast or a shuffle join by the lookup's measured size.
* :func:`latest_per_key` resolves a versioned lookup to one row per key
  (latest ``updated_at``, ties to the highest id) with ``max_by``, which is
  combined on the map side.
* :func:`enrich_with_service` calls a caller's lookup function for the
  distinct keys of each partition, through a cache whose entries expire, with
  a bounded number of calls in flight.
* :func:`cache_replay` replays an expiring cache over event time and counts
  hits and misses per key.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType


def lookup_join(df: DataFrame, lookup: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``lookup`` on the exact value of ``key``; a null key matches nothing.

    Spark broadcasts the lookup when its measured size allows and else shuffles
    both sides, splitting a hot key's rows over several tasks.
    """
    return df.join(lookup, key, how)


def latest_per_key(df: DataFrame, key: str, order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """One row per ``key``: the values of the row with the greatest ``order_cols``."""
    order = F.struct(*[F.col(c) for c in order_cols])
    best = F.max_by(F.struct(*[F.col(c) for c in value_cols + order_cols]), order)
    keep = list(dict.fromkeys(value_cols + order_cols))
    return (df.groupBy(key).agg(best.alias("_best"))
            .select(key, *[F.col(f"_best.{c}").alias(c) for c in keep]))


def apply_corrections(df: DataFrame, corrections: DataFrame, key: str, value_col: str,
                      delta_col: str = "delta") -> DataFrame:
    """Add the per-key ``delta`` to ``value_col``; rows without a correction pass unchanged.

    ``corrections`` must hold one row per key (see :func:`latest_per_key`).
    """
    deltas = corrections.select(F.col(key).alias("_ckey"), F.col(delta_col).alias("_delta"))
    joined = df.join(deltas, F.col(key) == F.col("_ckey"), "left")
    return (joined.withColumn(value_col, F.col(value_col) + F.coalesce(F.col("_delta"), F.lit(0.0)))
            .drop("_ckey", "_delta"))


class ExpiringCache:
    """A map whose entries are fresh for ``ttl_ms`` after they were fetched.

    A hit does not renew an entry, and entries are never evicted, so the
    number of cached keys is the number of distinct keys looked up.
    """

    def __init__(self, ttl_ms: int, clock: Callable[[], float] | None = None):
        self.ttl_ms = ttl_ms
        self.clock = clock or (lambda: time.time() * 1000.0)
        self.entries: dict = {}
        self.hits = 0

    def get(self, key, now_ms: float | None = None):
        now = self.clock() if now_ms is None else now_ms
        entry = self.entries.get(key)
        if entry is not None and now - entry[1] <= self.ttl_ms:
            self.hits += 1
            return True, entry[0]
        return False, None

    def put(self, key, value, now_ms: float | None = None):
        now = self.clock() if now_ms is None else now_ms
        self.entries[key] = (value, now)


def enrich_with_service(df: DataFrame, key: str, fetch: Callable[[object], str | None],
                        out_col: str = "locationInfo", ttl_ms: int = 1_000,
                        max_in_flight: int = 1) -> DataFrame:
    """Add ``fetch(key)`` to every row, calling the service only on cache misses.

    Rows are hash-partitioned by ``key`` so each task sees all rows of its
    keys and its cache serves them.  Within a batch the distinct missing keys
    are fetched once, ``max_in_flight`` at a time (1 gives blocking calls, more
    gives concurrent calls whose results are used as they complete).  Adds the
    boolean ``cache_hit`` column.
    """
    fields = list(df.schema.fields) + [StructField(out_col, StringType()),
                                      StructField("cache_hit", BooleanType())]
    schema = StructType(fields)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = ExpiringCache(ttl_ms)
        pool = ThreadPoolExecutor(max_workers=max_in_flight) if max_in_flight > 1 else None
        try:
            for pdf in batches:
                keys = pdf[key].tolist()
                found, hit = {}, []
                missing, pending = [], set()
                for k in keys:
                    ok, value = cache.get(k)
                    if ok:
                        found[k] = value
                    elif k in pending:
                        ok = True  # fetched for an earlier row of this batch
                    else:
                        pending.add(k)
                        missing.append(k)
                    hit.append(ok)
                results = pool.map(fetch, missing) if pool else map(fetch, missing)
                for k, value in zip(missing, results):
                    cache.put(k, value)
                    found[k] = value
                out = pdf.copy()
                out[out_col] = [found.get(k) for k in keys]
                out["cache_hit"] = hit
                yield out
        finally:
            if pool:
                pool.shutdown()

    return df.repartition(key).mapInPandas(run, schema)


def lookup_stats(enriched: DataFrame, key: str, hit_col: str = "cache_hit") -> DataFrame:
    """``served_from_cache`` and ``cache_size`` (distinct keys looked up) of an enrichment's output."""
    return enriched.agg(F.count_if(F.col(hit_col)).cast("bigint").alias("served_from_cache"),
                        F.count_distinct(F.col(key)).cast("bigint").alias("cache_size"))


_REPLAY_SCHEMA = StructType([StructField("name_is_null", BooleanType()),
                             StructField("name_text", StringType()),
                             StructField("lookups", LongType()),
                             StructField("misses", LongType())])
_BLOCK_SCHEMA = StructType([StructField("name_is_null", BooleanType()),
                            StructField("name_text", StringType()),
                            StructField("block", LongType()),
                            StructField("lookups", LongType()),
                            StructField("cand_t", ArrayType(LongType())),
                            StructField("cand_misses", ArrayType(LongType())),
                            StructField("cand_last", ArrayType(LongType()))])
DEFAULT_REPLAY_BLOCK_MS = 3_600_000


def count_misses(times_ms: np.ndarray, ttl_ms: int) -> int:
    """Misses of an expiring cache for sorted distinct lookup times of one key.

    The first lookup misses; the next miss is the first lookup more than
    ``ttl_ms`` after the latest miss.  The walk jumps from miss to miss with
    a binary search, so it costs one step per miss.
    """
    n = len(times_ms)
    misses, i = 0, 0
    while i < n:
        misses += 1
        i = int(np.searchsorted(times_ms, times_ms[i] + ttl_ms, side="right"))
    return misses


def block_summary(times_ms: np.ndarray, block_start: int, ttl_ms: int):
    """For each lookup that can be a block's first miss: misses in the block and the last miss.

    A block's first miss is the first lookup more than ``ttl_ms`` after the
    last miss before the block, so it is a lookup within ``ttl_ms`` of the
    block start or the first one after that.  From any lookup taken as a
    miss, the rest of the block's chain is fixed; it is computed for all
    lookups at once by a backward pass over next-miss pointers.
    """
    n = len(times_ms)
    nxt = np.searchsorted(times_ms, times_ms + ttl_ms, side="right")
    count = np.ones(n, dtype=np.int64)
    last = times_ms.copy()
    for i in range(n - 1, -1, -1):
        j = nxt[i]
        if j < n:
            count[i] = 1 + count[j]
            last[i] = last[j]
    k = int(np.searchsorted(times_ms, block_start + ttl_ms, side="right"))
    k = min(k + 1, n)  # lookups up to start + ttl, and the first one after
    return times_ms[:k], count[:k], last[:k]


def cache_replay(df: DataFrame, key: str, ts_ms_col: str, ttl_ms: int = 1_000,
                 block_ms: int = DEFAULT_REPLAY_BLOCK_MS) -> DataFrame:
    """Per key: ``lookups`` and ``misses`` of an expiring cache replayed over event time.

    Each miss depends on the previous one, so the replay is a walk along the
    key's time line; it is split so no task holds a key's whole history:

    1. lookups are reduced to distinct (key, millisecond) with counts, a
       map-side combined aggregation (a lookup at the same millisecond as a
       miss is a hit);
    2. each (key, ``block_ms`` block) is summarised on its own: for every
       lookup that could be the block's first miss, the block's miss count
       and last miss (see :func:`block_summary`);
    3. per key, the block summaries are stitched in time order, carrying the
       last miss from block to block.

    Both steps run one Python call per partition over data sorted by key
    and block, and hold only one (key, block)'s distinct times, or one
    key's carried state, at a time; a block has at most ``block_ms``
    distinct milliseconds.  A null key is one key.
    """
    per_ms = (df.groupBy(F.col(key).isNull().alias("name_is_null"),
                         F.coalesce(F.col(key), F.lit("")).alias("name_text"),
                         F.col(ts_ms_col).alias("ts_ms"))
              .agg(F.count(F.lit(1)).alias("n"))
              .withColumn("block", F.floor(F.col("ts_ms") / F.lit(block_ms)).cast("bigint")))

    key_cols = ["name_is_null", "name_text"]

    def summarise(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows arrive sorted by (key, block, time); a group may span Arrow batches.
        out = {c: [] for c in _BLOCK_SCHEMA.fieldNames()}
        current, times, lookups = None, [], 0

        def emit():
            block = int(current[2])
            cand_t, cand_m, cand_l = block_summary(np.concatenate(times), block * block_ms, ttl_ms)
            for col, val in zip(_BLOCK_SCHEMA.fieldNames(),
                                (bool(current[0]), current[1], block, lookups, cand_t.tolist(),
                                 cand_m.tolist(), cand_l.tolist())):
                out[col].append(val)

        for pdf in batches:
            for k, g in pdf.groupby(key_cols + ["block"], sort=False):
                if k != current:
                    if current is not None:
                        emit()
                    current, times, lookups = k, [], 0
                times.append(g["ts_ms"].to_numpy(dtype=np.int64))
                lookups += int(g["n"].sum())
        if current is not None:
            emit()
        yield pd.DataFrame(out)

    blocks = (per_ms.repartition(*key_cols, "block")
              .sortWithinPartitions(*key_cols, "block", "ts_ms")
              .mapInPandas(summarise, _BLOCK_SCHEMA))

    def stitch(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Block summaries arrive sorted by (key, block).
        out = {c: [] for c in _REPLAY_SCHEMA.fieldNames()}
        current, last_miss, misses, lookups = None, None, 0, 0

        def emit():
            out["name_is_null"].append(bool(current[0]))
            out["name_text"].append(current[1])
            out["lookups"].append(lookups)
            out["misses"].append(misses)

        for pdf in batches:
            for row in pdf.itertuples(index=False):
                k = (row.name_is_null, row.name_text)
                if k != current:
                    if current is not None:
                        emit()
                    current, last_miss, misses, lookups = k, None, 0, 0
                cand_t = np.asarray(row.cand_t, dtype=np.int64)
                first = 0 if last_miss is None else int(
                    np.searchsorted(cand_t, last_miss + ttl_ms, side="right"))
                if first < len(cand_t):
                    misses += int(row.cand_misses[first])
                    last_miss = int(row.cand_last[first])
                lookups += int(row.lookups)
        if current is not None:
            emit()
        yield pd.DataFrame(out)

    return (blocks.repartition(*key_cols).sortWithinPartitions(*key_cols, "block")
            .mapInPandas(stitch, _REPLAY_SCHEMA))
