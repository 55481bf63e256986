"""Property tests: chunked scans give the sequential answer for any block or chunk size."""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.operators.disorder import with_prior_max
from tidepool.operators.running import with_running_totals

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 200), st.integers(0, 99)),
                min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, block=st.integers(1, 50))
def test_prior_max_any_block_size(spark, rows, block):
    df = spark.createDataFrame(rows, "k string, ord long, t long")
    got = {(r.k, r.ord): r.pm for r in with_prior_max(df, "t", "pm", keys=["k"], order_col="ord",
                                                        block_size=block).collect()}
    best = defaultdict(lambda: None)
    for k, o, t in sorted(rows, key=lambda r: (r[0], r[1])):
        assert got[(k, o)] == best[k]
        best[k] = t if best[k] is None else max(best[k], t)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, chunk=st.integers(1, 80))
def test_running_totals_any_chunk_size(spark, rows, chunk):
    df = spark.createDataFrame(rows, "k string, ord long, v long")
    out = with_running_totals(df, ["k"], [F.col("ord")], F.floor(F.col("ord") / chunk),
                              "v", "n", "total")
    got = {(r.k, r.ord): (r.n, r.total) for r in out.collect()}
    state = defaultdict(lambda: (0, 0))
    for k, o, v in sorted(rows, key=lambda r: (r[0], r[1])):
        n, s = state[k]
        state[k] = (n + 1, s + v)
        assert got[(k, o)] == (n + 1, s + v)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, chunk_rows=st.sampled_from([2304, 2560, 1 << 16]))
def test_moving_average_any_chunk_size(spark, rows, chunk_rows):
    from tidepool.operators.running import with_moving_average, with_position

    df = spark.createDataFrame(rows, "k string, ord long, v long").withColumn("v", F.col("v").cast("double"))
    seq = with_position(df, ["k"], [F.col("ord")], F.floor(F.col("ord") / 17), "seq")
    out = with_moving_average(seq, ["k"], "seq", "v", "ema", chunk_rows=chunk_rows)
    got = {(r.k, r.ord): r.ema for r in out.collect()}
    groups = defaultdict(list)
    for k, o, v in rows:
        groups[k].append((o, float(v)))
    for k, g in groups.items():
        ema = None
        for o, v in sorted(g):
            ema = v if ema is None else (ema + v) / 2
            assert math.isclose(got[(k, o)], ema, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, block=st.integers(1, 40))
def test_next_and_previous_rows_any_block(spark, rows, block):
    from tidepool.operators.cdc import with_next_in_order, with_previous_in_order

    df = spark.createDataFrame(rows, "k string, ord long, v long")
    nxt = {(r.k, r.ord): r.n for r in with_next_in_order(df, "k", "ord", "v", "n", block).collect()}
    prv = {(r.k, r.ord): r.p for r in with_previous_in_order(df, ["k"], ["ord"], "v", "p",
                                                              F.floor(F.col("ord") / block)).collect()}
    groups = defaultdict(list)
    for k, o, v in rows:
        groups[k].append((o, v))
    for k, g in groups.items():
        g.sort()
        for i, (o, _) in enumerate(g):
            assert nxt[(k, o)] == (g[i + 1][1] if i + 1 < len(g) else None)
            assert prv[(k, o)] == (g[i - 1][1] if i > 0 else None)
