"""Brute-force statements of the jobs' rules, in plain Python, for comparison.

These read the Parquet tables with PyArrow and apply each rule record by
record, in the most direct way, with no Spark and no shared code.  They are
slow and only meant for small test data.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def ms(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    return (ts - EPOCH) // dt.timedelta(milliseconds=1)


def distinct(msgs: list[dict]) -> list[dict]:
    seen = {}
    for m in msgs:
        seen.setdefault((m["topic"], m["partition"], m["offset"]), m)
    return list(seen.values())


def prior_max(msgs: list[dict]) -> dict:
    """(topic, partition, offset) -> largest timestamp (ms) of lower offsets, or None."""
    out = {}
    by_part = defaultdict(list)
    for m in msgs:
        by_part[(m["topic"], m["partition"])].append(m)
    for part, ms_ in by_part.items():
        best = None
        for m in sorted(ms_, key=lambda r: r["offset"]):
            out[(m["topic"], m["partition"], m["offset"])] = best
            t = ms(m["timestamp"])
            best = t if best is None else max(best, t)
    return out


class Invalid(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Invalid("repeated key")
    return dict(pairs)


def _reject(_):
    raise Invalid("constant")


DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")


def strict_object(value: bytes | None, allowed: set[str]) -> dict:
    if value is None or len(value) == 0:
        raise Invalid("empty")
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError as exc:
        raise Invalid("utf8") from exc
    try:
        obj = json.loads(text, object_pairs_hook=_pairs, parse_constant=_reject)
    except ValueError as exc:
        raise Invalid("malformed") from exc
    if not isinstance(obj, dict):
        raise Invalid("not object")
    if set(obj) - allowed:
        raise Invalid("unknown key")
    if any(isinstance(v, (dict, list)) for v in obj.values()):
        raise Invalid("nested")
    return obj


def as_double(v, default=0.0):
    if v is None:
        return default
    if isinstance(v, bool):
        raise Invalid("bool")
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL.fullmatch(v):
        return float(v)
    raise Invalid("number")


def as_int32(v):
    if v is None:
        return 0
    if isinstance(v, bool):
        raise Invalid("bool")
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and INTEGER.fullmatch(v):
        n = int(v)
    else:
        raise Invalid("int")
    if not -(2 ** 31) <= n < 2 ** 31:
        raise Invalid("range")
    return n


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        raise Invalid("bool")
    return str(v)


PRODUCT_KEYS = {"productId", "price", "product_name", "productInformation"}


def decode_product(value):
    """Decoded product dict, or None when invalid."""
    try:
        o = strict_object(value, PRODUCT_KEYS)
        return {"productId": as_int32(o.get("productId")), "price": as_double(o.get("price")),
                "product_name": as_text(o.get("product_name")),
                "productInformation": as_text(o.get("productInformation"))}
    except Invalid:
        return None


def decode_reading_strict(value):
    try:
        o = strict_object(value, {"id", "value"})
        i = o.get("id")
        if isinstance(i, bool):
            raise Invalid("id")
        ident = None if i is None else (i if isinstance(i, str) else str(i))
        return {"id": ident, "value": as_double(o.get("value"))}
    except Invalid:
        return None


def decode_reading_lenient(value):
    if value is None:
        return ("unknown", 0.0, True)
    text = bytes(value).decode("utf-8", "replace")
    body = text.lstrip(" \t\n\r")
    try:
        obj, _ = json.JSONDecoder(parse_constant=_reject).raw_decode(body)
    except (ValueError, Invalid):
        return ("unknown", 0.0, True)
    if not isinstance(obj, dict) or "id" not in obj or "value" not in obj:
        return ("unknown", 0.0, True)
    i, v = obj["id"], obj["value"]
    if i is None:
        ident = "null"
    elif isinstance(i, bool):
        ident = "true" if i else "false"
    elif isinstance(i, (dict, list)):
        ident = ""
    else:
        ident = i if isinstance(i, str) else str(i)
    if isinstance(v, bool):
        val = 1.0 if v else 0.0
    elif isinstance(v, (int, float)):
        val = float(v)
    elif isinstance(v, str) and DECIMAL.fullmatch(v):
        val = float(v)
    else:
        val = 0.0
    return (ident, val, False)


def products(data_dir: str):
    """Distinct product messages with decoded fields (None when invalid) and prior max."""
    msgs = distinct(rows(data_dir, "product_log"))
    pm = prior_max(msgs)
    out = []
    for m in msgs:
        d = decode_product(m["value"])
        out.append({**m, "ts_ms": ms(m["timestamp"]), "decoded": d,
                    "prior_max": pm[(m["topic"], m["partition"], m["offset"])]})
    return out


def on_time(recs, bound=250):
    return [r for r in recs if r["decoded"] is not None
            and not (r["prior_max"] is not None and r["prior_max"] - r["ts_ms"] > bound)]


def sliding_windows(recs, size=60_000, slide=10_000, bound=250):
    acc = defaultdict(lambda: [0, 0.0])
    for r in recs:
        d = r["decoded"]
        if d is None:
            continue
        t = r["ts_ms"]
        last = (t // slide) * slide
        for k in range(size // slide):
            s = last - k * slide
            e = s + size
            if r["prior_max"] is not None and e + bound <= r["prior_max"]:
                continue
            a = acc[(s, d["product_name"])]
            a[0] += 1
            a[1] += d["price"]
    return {k: (v[0], v[1]) for k, v in acc.items()}


def late_exclusions(recs, size=60_000, slide=10_000, bound=250):
    acc = defaultdict(int)
    for r in recs:
        d = r["decoded"]
        if d is None or r["prior_max"] is None:
            continue
        last = (r["ts_ms"] // slide) * slide
        for k in range(size // slide):
            s = last - k * slide
            if s + size + bound <= r["prior_max"]:
                acc[(s, d["product_name"])] += 1
    return dict(acc)


def latest_corrections(data_dir: str):
    best = {}
    for c in rows(data_dir, "price_corrections"):
        k = c["product_name"]
        key = (c["updated_at"], c["correction_id"])
        if k not in best or key > best[k][0]:
            best[k] = (key, c["delta"])
    return {k: v[1] for k, v in best.items()}


def ordered_by_product(recs):
    groups = defaultdict(list)
    for r in recs:
        groups[r["decoded"]["productId"]].append(r)
    for g in groups.values():
        g.sort(key=lambda r: (r["ts_ms"], r["partition"], r["offset"]))
    return groups


def smooth(recs, corrections=None):
    """productId -> list of (seq, ema, ts_ms) for seq >= 2."""
    out = {}
    for pid, g in ordered_by_product(recs).items():
        ema, res = None, []
        for i, r in enumerate(g, start=1):
            p = r["decoded"]["price"]
            if corrections is not None and r["decoded"]["product_name"] in corrections:
                p = p + corrections[r["decoded"]["product_name"]]
            if ema is None:
                ema = p
            else:
                ema = (ema + p) / 2
                res.append((i, ema, r["ts_ms"]))
        out[pid] = res
    return out


def cache_stats(recs, ttl=1000):
    by_name = defaultdict(list)
    for r in recs:
        if r["decoded"] is not None:
            by_name[r["decoded"]["product_name"]].append((r["ts_ms"], r["partition"], r["offset"]))
    hits = 0
    for looks in by_name.values():
        last_miss = None
        for t, _, _ in sorted(looks):
            if last_miss is not None and t - last_miss <= ttl:
                hits += 1
            else:
                last_miss = t
    return hits, len(by_name)


def running_totals(data_dir: str):
    msgs = [m for m in distinct(rows(data_dir, "reading_log")) if m["topic"] == "agg-events"]
    recs = []
    for m in msgs:
        d = decode_reading_strict(m["value"])
        if d is None:
            raise Invalid(f"record {m['partition']}/{m['offset']}")
        recs.append((d["id"], ms(m["timestamp"]), m["partition"], m["offset"], d["value"]))
    state, out = {}, {}
    for ident, t, p, o, v in sorted(recs, key=lambda r: (r[1], r[2], r[3])):
        c, s = state.get(ident, (0, 0.0))
        c, s = c + 1, s + v
        state[ident] = (c, s)
        out[(p, o)] = (ident, c, s)
    return out, state


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
