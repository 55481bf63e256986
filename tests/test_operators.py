"""Partitioned scan operators on small made-up rows, with tiny blocks and chunks.

The tiny sizes force every carry, halo and chunk boundary path that large
data would take, and each result is checked against a sequential loop.
"""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.operators.cdc import with_next_in_order
from tidepool.operators.disorder import with_prior_max
from tidepool.operators.enrich import ExpiringCache, cache_replay, count_misses
from tidepool.operators.running import with_moving_average, with_position, with_running_totals


@pytest.fixture(scope="module")
def events(spark):
    rnd = random.Random(7)
    rows = []
    for key in ["a", "b", None, "hot"]:
        n = 300 if key == "hot" else 40
        for i in range(n):
            rows.append((key, i * 3 + rnd.randint(0, 2), rnd.randint(0, 50), round(rnd.uniform(0, 100), 2)))
    return rows, spark.createDataFrame(rows, "k string, ord long, t long, v double")


def test_prior_max_across_blocks(spark, events):
    rows, df = events
    got = {(r.k, r.ord): r.pm for r in with_prior_max(df, "t", "pm", keys=["k"], order_col="ord",
                                                        block_size=4, null_keys=True).collect()}
    best = defaultdict(lambda: None)
    for k, o, t, _ in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        assert got[(k, o)] == best[k]
        best[k] = t if best[k] is None else max(best[k], t)


def test_running_totals_across_chunks(spark, events):
    rows, df = events
    out = with_running_totals(df, ["k"], [F.col("t"), F.col("ord")], F.floor(F.col("t") / 7), "v")
    got = {(r.k, r.ord): (r["count"], r["sum"]) for r in out.collect()}
    state = defaultdict(lambda: (0, 0.0))
    for k, o, t, v in sorted(rows, key=lambda r: (r[2], r[1])):
        c, s = state[k]
        state[k] = (c + 1, s + v)
        assert got[(k, o)][0] == c + 1
        assert got[(k, o)][1] == pytest.approx(s + v)


def test_moving_average_over_chunks_and_outliers(spark):
    rnd = random.Random(11)
    prices = [1e30] + [10.0] * 99 + [rnd.choice([0.0, rnd.uniform(0, 1000), 1e250]) for _ in range(5_500)]
    df = spark.createDataFrame(list(enumerate(prices, start=1)), "seq long, v double").withColumn("k", F.lit("a"))
    got = {r.seq: r.ema for r in with_moving_average(df, ["k"], "seq", "v", chunk_rows=2304).collect()}
    assert len(got) == len(prices)
    assert got[100] == pytest.approx(11.5777, abs=1e-4)
    ema = prices[0]
    for i, v in enumerate(prices[1:], start=2):
        ema = (ema + v) / 2
        assert got[i] == pytest.approx(ema, rel=1e-12)


def test_moving_average_per_key(spark, events):
    rows, df = events
    seq = with_position(df, ["k"], [F.col("ord")], F.floor(F.col("ord") / 50), "seq")
    out = with_moving_average(seq, ["k"], "seq", "v", "ema")
    got = {(r.k, r.seq): r.ema for r in out.collect()}
    groups = defaultdict(list)
    for k, o, _, v in rows:
        groups[k].append((o, v))
    for k, g in groups.items():
        ema = None
        for i, (_, v) in enumerate(sorted(g), start=1):
            ema = v if ema is None else (ema + v) / 2
            assert got[(k, i)] == pytest.approx(ema, rel=1e-12)


def test_next_in_order_across_blocks(spark, events):
    rows, df = events
    out = with_next_in_order(df.filter(F.col("k").isNotNull()), "k", "ord", "t", "nxt", block_size=4)
    got = {(r.k, r.ord): r.nxt for r in out.collect()}
    groups = defaultdict(list)
    for k, o, t, _ in rows:
        if k is not None:
            groups[k].append((o, t))
    for k, g in groups.items():
        g.sort()
        for (o, _), nxt in zip(g, g[1:] + [(None, None)]):
            assert got[(k, o)] == nxt[1]


def test_count_misses_matches_expiring_cache():
    rnd = random.Random(3)
    times = sorted({rnd.randint(0, 20_000) for _ in range(500)})
    cache = ExpiringCache(1000)
    misses = 0
    for t in times:
        hit, _ = cache.get("k", now_ms=t)
        if not hit:
            misses += 1
            cache.put("k", "v", now_ms=t)
    assert count_misses(np.array(times), 1000) == misses


def test_cache_replay_counts_hits_at_the_expiry_edge(spark):
    # Lookups of one name at 0, 600, 1000 and 1001 ms: miss, hit, hit, miss.
    df = spark.createDataFrame([("n", 0), ("n", 600), ("n", 1000), ("n", 1001), (None, 5), (None, 5)],
                               "name string, ts long")
    got = {(r.name_is_null, r.name_text): (r.lookups, r.misses) for r in cache_replay(df, "name", "ts").collect()}
    assert got == {(False, "n"): (4, 2), (True, ""): (2, 1)}


def test_previous_in_order_across_blocks(spark, events):
    from tidepool.operators.cdc import with_previous_in_order

    rows, df = events
    out = with_previous_in_order(df.filter(F.col("k").isNotNull()), ["k"], ["t", "ord"], "v", "prev",
                                 F.floor(F.col("t") / 7))
    got = {(r.k, r.ord): r.prev for r in out.collect()}
    groups = defaultdict(list)
    for k, o, t, v in rows:
        if k is not None:
            groups[k].append((t, o, v))
    for k, g in groups.items():
        g.sort()
        prev = None
        for t, o, v in g:
            assert got[(k, o)] == prev
            prev = v


def test_cache_replay_stitches_small_blocks(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "b", None]), rnd.randint(0, 30_000)) for _ in range(600)]
    df = spark.createDataFrame(rows, "name string, ts long")
    for block in (700, 2_500, 3_600_000):
        got = {(r.name_is_null, r.name_text): (r.lookups, r.misses)
               for r in cache_replay(df, "name", "ts", 1_000, block_ms=block).collect()}
        for name in ("a", "b", None):
            times = sorted(t for k, t in rows if k == name)
            cache = ExpiringCache(1000)
            misses = 0
            for t in times:
                hit, _ = cache.get(name, now_ms=t)
                if not hit:
                    misses += 1
                    cache.put(name, "v", now_ms=t)
            assert got[(name is None, name or "")] == (len(times), misses), (block, name)


def test_window_function_gets_whole_windows_in_batches(spark):
    import statistics

    import numpy as np
    from pyspark.sql.types import DoubleType, LongType, StructField, StructType

    from tidepool.operators.windows import buffered_window_apply

    rows = [(t * 700, name, float((t * 37) % 101)) for t in range(400) for name in ("hot", "hot", None, "é") if name != "é" or t % 50 == 0]
    frame = spark.createDataFrame(rows, "ts long, name string, price double")

    def median(batches):
        parts = [np.asarray(batch.column(0)) for batch in batches]
        return float(np.median(np.concatenate(parts))), len(parts)

    result = StructType([StructField("median", DoubleType()), StructField("parts", LongType())])
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        got = buffered_window_apply(frame, "ts", "name", ["price"], median, result, prior_max_col=None).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    want = {}
    for ts, name, price in rows:
        for k in range(6):
            want.setdefault(((ts // 10_000 - k) * 10_000, name), []).append(price)
    assert {(r.windowStart, r.name): r.median for r in got} == {window: statistics.median(prices) for window, prices in want.items()}
    assert len(got) == len(want) and max(r.parts for r in got) > 1


@pytest.mark.parametrize(("size", "slide"), [(60_000, 10_000), (30_000, 30_000), (4, 1)])
def test_rows_are_copied_into_their_windows_after_the_shuffle(spark, size, slide):
    from tidepool.operators.windows import buffered_window_apply, count_and_sum, sliding_window_totals
    from tidepool.plans.products import WINDOW_TOTALS

    # Times before 1970 and on the edges of windows, a repeated row, null names and rows that come late.
    rows = [((i - 40) * slide // 2, (None, "", "a", "a")[i % 4], float(i), None if i % 5 else (i - 40) * slide // 2 + i * size // 40)
            for i in range(120)]
    frame = spark.createDataFrame([*rows, rows[7]], "ts long, name string, price double, prior_max_ms long")
    got = buffered_window_apply(frame, "ts", "name", ["price"], count_and_sum, WINDOW_TOTALS, size, slide)
    want = sliding_window_totals(frame, "ts", "name", "price", size, slide)
    columns = ["windowStart", "windowEnd", "name", "eventsPerWindow", "sumPerWindow"]
    assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, want.select(columns).collect()))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.index("transform(") < plan.index("Exchange hashpartitioning"), "plans list the last step first"


def test_json_messages_carry_their_emission_time(spark):
    import datetime as dt
    import json

    from tidepool.streaming.topics import as_json_value

    before = dt.datetime.now()
    row = as_json_value(spark.createDataFrame([(1, None)], "a int, b string")).first()
    assert row.key is None and json.loads(row.value) == {"a": 1, "b": None}
    assert abs(row.timestamp - before) < dt.timedelta(minutes=5)
