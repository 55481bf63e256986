"""Reading jobs compared with brute-force statements of their rules."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

import brute
from tidepool.functions.json_normalize import normalize_text
from tidepool.plans import readings as R


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def d(request, data_root):
    return f"{data_root}/{request.param}"


def _topic(d, topic):
    return [m for m in brute.distinct(brute.rows(d, "reading_log")) if m["topic"] == topic]


def _strict_ok(d):
    return all(brute.decode_reading_strict(m["value"]) is not None for m in _topic(d, "agg-events"))


def test_strict_jobs_fail_on_any_invalid_record(spark, d):
    if _strict_ok(d):
        pytest.skip("every aggregation event is valid here")
    for job in (R.running_totals, R.strict_decode, R.hourly_stats):
        with pytest.raises(Exception, match="invalid record"):
            job(spark, d).collect()


def test_running_totals(spark, d):
    if not _strict_ok(d):
        pytest.skip("strict jobs fail on this data")
    want, state = brute.running_totals(d)
    got = {(r.partition, r.offset): (r.id, r["count"], r["sum"]) for r in R.running_totals(spark, d).collect()}
    assert set(got) == set(want)
    for k, (ident, c, s) in want.items():
        assert got[k][0] == ident and got[k][1] == c and brute.close(got[k][2], s)


def test_strict_decode(spark, d):
    if not _strict_ok(d):
        pytest.skip("strict jobs fail on this data")
    want = {(m["partition"], m["offset"]): brute.decode_reading_strict(m["value"]) for m in _topic(d, "agg-events")}
    got = {(r.partition, r.offset): {"id": r.id, "value": r.value} for r in R.strict_decode(spark, d).collect()}
    assert got == want


def test_strict_invalid_report(spark, d):
    msgs = brute.distinct(brute.rows(d, "reading_log"))
    want = {(m["topic"], m["partition"], m["offset"]) for m in msgs if brute.decode_reading_strict(m["value"]) is None}
    got = {(r.topic, r.partition, r.offset) for r in R.strict_invalid_report(spark, d).collect()}
    assert got == want


def test_lenient_decode_and_aggregates(spark, d):
    msgs = _topic(d, "device-readings")
    dec = {(m["partition"], m["offset"]): brute.decode_reading_lenient(m["value"]) for m in msgs}
    got = {(r.partition, r.offset): (r.id, r.value) for r in R.lenient_decode(spark, d).collect()}
    assert got == {k: (v[0], v[1]) for k, v in dec.items()}
    fb = defaultdict(lambda: [0, 0])
    for (p, _), v in dec.items():
        fb[p][0] += 1
        fb[p][1] += int(v[2])
    assert {r.partition: [r.records, r.fallbacks] for r in R.fallback_counts(spark, d).collect()} == dict(fb)
    totals = defaultdict(lambda: [0, 0.0])
    for v in dec.values():
        totals[v[0]][0] += 1
        totals[v[0]][1] += v[1]
    got_t = {r.id: (r.readings, r.total) for r in R.lenient_totals(spark, d).collect()}
    assert set(got_t) == set(totals)
    for k, (n, s) in totals.items():
        assert got_t[k][0] == n and brute.close(got_t[k][1], s)
    n = len(dec)
    counts = Counter(v[0] for v in dec.values())
    top = {r.id: r.approx_readings for r in R.top_devices(spark, d).collect()}
    for ident, c in counts.items():
        if c > 0.01 * n:
            assert ident in top
        if c < 0.009 * n:
            assert ident not in top
    for ident, c in top.items():
        assert abs(c - counts[ident]) <= 0.001 * n


def test_hourly_stats(spark, d):
    if not _strict_ok(d):
        pytest.skip("strict jobs fail on this data")
    agg = defaultdict(list)
    for m in _topic(d, "agg-events"):
        v = brute.decode_reading_strict(m["value"])
        agg[(v["id"], brute.ms(m["timestamp"]) // 3_600_000)].append(v["value"])
    got = {(r.id, brute.ms(r.hour_start) // 3_600_000): r for r in R.hourly_stats(spark, d).collect()}
    assert set(got) == set(agg)
    for k, vals in agg.items():
        r = got[k]
        assert r.readings == len(vals) and r.min_value == min(vals) and r.max_value == max(vals)
        assert brute.close(r.avg_value, sum(vals) / len(vals))


def test_json_normalize_matches_reference_printer(spark, d):
    msgs = brute.distinct(brute.rows(d, "reading_log"))
    want = {(m["topic"], m["partition"], m["offset"]):
            None if m["value"] is None else normalize_text(bytes(m["value"]).decode("utf-8", "replace"))
            for m in msgs}
    got = {(r.topic, r.partition, r.offset): r.json for r in R.json_normalize(spark, d).collect()}
    assert got == want


def test_json_normalize_keeps_meaning_and_format(spark, d):
    import json
    import re

    msgs = {(m["topic"], m["partition"], m["offset"]): m["value"] for m in brute.distinct(brute.rows(d, "reading_log"))}
    number = re.compile(r'-?\d+(\.\d+)?(E-?\d+)?')
    for r in R.json_normalize(spark, d).collect():
        raw = msgs[(r.topic, r.partition, r.offset)]
        if raw is None:
            assert r.json is None
            continue
        text = bytes(raw).decode("utf-8", "replace")
        try:
            first, _ = json.JSONDecoder().raw_decode(text.lstrip(" \t\n\r"))
        except ValueError:
            assert r.json in (None, "")
            continue
        assert json.loads(r.json) == first
        assert r.json == json.dumps(json.loads(r.json), separators=(",", ":"), ensure_ascii=False) or \
            any(ch in r.json for ch in ".E")
        for tok in re.findall(r'(?<=[:\[,])-?\d[\d.E-]*', r.json):
            assert number.fullmatch(tok), tok
