"""Product jobs compared with brute-force statements of their rules."""

from __future__ import annotations

import pytest

import brute
from tidepool.plans import products as P


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = f"{data_root}/{request.param}"
    return d, brute.products(d)


def test_decode_or_drop_keeps_exactly_valid_records(spark, case):
    d, recs = case
    got = {(r.partition, r.offset): (r.productId, r.price, r.product_name, r.productInformation)
           for r in P.decode_or_drop(spark, d).collect()}
    want = {(r["partition"], r["offset"]): tuple(r["decoded"][k] for k in
                                                 ("productId", "price", "product_name", "productInformation"))
            for r in recs if r["decoded"] is not None}
    assert got == want


def test_quarantine_holds_exactly_the_invalid_records(spark, case):
    d, recs = case
    got = {(r.partition, r.offset) for r in P.decode_quarantine(spark, d).collect()}
    assert got == {(r["partition"], r["offset"]) for r in recs if r["decoded"] is None}


def test_sliding_window_totals(spark, case):
    d, recs = case
    want = brute.sliding_windows(recs)
    got = {(r.windowStart, r.product_name): (r.eventsPerWindow, r.sumPerWindow)
           for r in P.sliding_window_totals_job(spark, d).collect()}
    assert set(got) == set(want)
    for k, (n, s) in want.items():
        assert got[k][0] == n and brute.close(got[k][1], s)


def test_buffered_windows_equal_incremental(spark, case):
    d, _ = case
    a = {tuple(r) for r in P.sliding_window_totals_job(spark, d).selectExpr(
        "windowStart", "product_name", "eventsPerWindow", "round(sumPerWindow, 6)").collect()}
    b = {tuple(r) for r in P.sliding_window_buffered_job(spark, d).selectExpr(
        "windowStart", "product_name", "eventsPerWindow", "round(sumPerWindow, 6)").collect()}
    assert a == b


def test_late_rows(spark, case):
    d, recs = case
    got = {(r.partition, r.offset): r.behind_ms for r in P.late_rows(spark, d).collect()}
    want = {(r["partition"], r["offset"]): r["prior_max"] - r["ts_ms"] for r in recs
            if r["decoded"] is not None and r["prior_max"] is not None
            and r["prior_max"] - r["ts_ms"] > 250}
    assert got == want


def test_event_time_order_and_bucket_release(spark, case):
    d, recs = case
    groups = brute.ordered_by_product(brute.on_time(recs))
    want = {(r["partition"], r["offset"]): (pid, i) for pid, g in groups.items()
            for i, r in enumerate(g, start=1)}
    got = {(r.partition, r.offset): (r.productId, r.seq) for r in P.event_time_order(spark, d).collect()}
    assert got == want
    bucket = P.bucket_release_order(spark, d).collect()
    assert {(r.partition, r.offset): (r.productId, r.seq) for r in bucket} == want
    for r in bucket:
        t = brute.ms(r.timestamp)
        assert r.release_ts == (t // 100 + 1) * 100


def test_sort_and_smooth(spark, case):
    d, recs = case
    corr = brute.latest_corrections(d)
    for fn, corrections, bucketed in ((P.sort_and_smooth_per_event, corr, False),
                                      (P.sort_and_smooth_bucketed, None, True)):
        want = {(pid, seq): (ema, ts) for pid, res in brute.smooth(brute.on_time(recs), corrections).items()
                for seq, ema, ts in res}
        got = {(r.productId, r.seq): (r.ema, r.ts) for r in fn(spark, d).collect()}
        assert set(got) == set(want)
        for k, (ema, ts) in want.items():
            assert brute.close(got[k][0], ema), (k, got[k], ema)
            assert got[k][1] == ((ts // 100 + 1) * 100 if bucketed else ts)


def test_corrections_applied(spark, case):
    d, recs = case
    corr = brute.latest_corrections(d)
    got = {(r.partition, r.offset): r.price for r in P.corrections_applied(spark, d).collect()}
    for r in recs:
        if r["decoded"] is None:
            continue
        p = r["decoded"]["price"] + corr.get(r["decoded"]["product_name"], 0.0)
        assert brute.close(got[(r["partition"], r["offset"])], p)


def test_enrichment_sync_and_async_agree_with_lookup(spark, case):
    d, recs = case
    loc = {r["product_name"]: r["location_info"] for r in brute.rows(d, "product_locations")}
    want = {(r["partition"], r["offset"]): loc.get(r["decoded"]["product_name"])
            for r in recs if r["decoded"] is not None}
    for fn in (P.location_enrichment, P.location_enrichment_async):
        got = {(r.partition, r.offset): r.locationInfo for r in fn(spark, d).collect()}
        assert got == want


def test_cache_stats(spark, case):
    d, recs = case
    hits, size = brute.cache_stats(recs)
    row = P.enrichment_cache_stats(spark, d).collect()[0]
    assert (row.served_from_cache, row.cache_size) == (hits, size)


def test_hot_names_and_quantiles(spark, case):
    d, recs = case
    valid = [r["decoded"] for r in recs if r["decoded"] is not None]
    counts = {}
    for v in valid:
        if v["product_name"] is not None:
            counts[v["product_name"]] = counts.get(v["product_name"], 0) + 1
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    got = P.hot_names_top10(spark, d).orderBy("rank").collect()
    assert [(r.product_name, r.records) for r in got] == top
    assert brute.close(got[0].share, top[0][1] / len(valid))
    q = {r.product_name: r for r in P.price_quantiles(spark, d).collect()}
    prices = {}
    for v in valid:
        prices.setdefault(v["product_name"], []).append(v["price"])
    import math
    for name, ps in prices.items():
        ps.sort()
        n = len(ps)
        assert q[name].records == n
        for qq, got_v in ((0.5, q[name].p50), (0.9, q[name].p90), (0.99, q[name].p99)):
            target = math.ceil(qq * n)
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, p in enumerate(ps) if p == got_v]
            assert ranks and any(abs(rk - target) <= tol for rk in ranks), (name, qq)


def test_cleanse_reencodes_valid_records_canonically(spark, case):
    import json

    d, recs = case
    want = {(r["partition"], r["offset"]): r["decoded"] for r in recs if r["decoded"] is not None}
    rows = P.topic_cleanse(spark, d).collect()
    assert {(r.partition, r.offset) for r in rows} == set(want)
    for r in rows:
        obj = json.loads(r.value)
        assert list(obj) == ["productId", "price", "product_name", "productInformation"]
        assert obj == want[(r.partition, r.offset)]
        price_text = r.value.split('"price":', 1)[1].split(',"product_name"', 1)[0]
        assert price_text == repr(float(price_text))


def _within(approx, exact):
    return abs(approx - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_distinct_names_per_minute_within_bounds(spark, case):
    from pyspark.sql import functions as F

    d, _ = case
    v = P.valid_products(spark, d)
    minute = F.timestamp_millis(F.floor(F.col("ts_ms") / 60000) * 60000)
    exact = {r[0]: r[1] for r in v.groupBy(minute).agg(F.count_distinct("product_name")).collect()}
    approx = {r.minute_start: r.approx_names for r in P.distinct_names_per_minute(spark, d).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k]) for k in exact)


def test_distinct_viewers_within_bounds(spark, case):
    from pyspark.sql import functions as F

    from tidepool.plans import views as V

    d, _ = case
    exact = {r[0]: (r[1], r[2]) for r in V.views(spark, d).groupBy("title")
             .agg(F.count(F.lit(1)), F.count_distinct("user_id")).collect()}
    got = {r.title: (r.views, r.approx_viewers) for r in V.distinct_viewers(spark, d).collect()}
    assert got.keys() == exact.keys()
    assert all(got[k][0] == exact[k][0] and _within(got[k][1], exact[k][1]) for k in exact)


def test_window_late_exclusions_complete_the_window_counts(spark, case):
    d, recs = case
    want = brute.late_exclusions(recs)
    got = {(r.windowStart, r.product_name): r.late_records
           for r in P.window_late_exclusions(spark, d).collect()}
    assert got == want
