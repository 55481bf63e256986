"""Consumer groups catching up with their commit log, and the arrivals that close windows."""

from __future__ import annotations

import os
from collections import defaultdict

import brute
import pytest

from tidepool.plans import commits, products


@pytest.fixture(params=["sf0.01", "odd"])
def case(request, data_root):
    return os.path.join(data_root, request.param)


def want_catch_up(case: str) -> dict:
    latest, offsets = {}, defaultdict(set)
    for c in brute.rows(case, "offset_commits"):
        key = c["group_id"], c["topic"], c["partition"]
        latest[key] = max(latest.get(key, (c["commit_time"], -1)), (c["commit_time"], c["committed_offset"]))
    for table in ("product_log", "reading_log"):
        for m in brute.rows(case, table):
            offsets[m["topic"], m["partition"]].add(m["offset"])
    keys = set(latest) | {(g, t, p) for g, topic in {k[:2] for k in latest} for t, p in offsets if t == topic}
    want = {}
    for group, topic, partition in keys:
        held = offsets[topic, partition]
        start = latest[group, topic, partition][1] if (group, topic, partition) in latest else min(held)
        read = [offset for offset in held if offset >= start]
        want[group, topic, partition] = start, max(read) + 1 if read else start, len(read)
    return want


def test_groups_catch_up_and_a_second_run_moves_nothing(spark, case, scratch_dir):
    log, seen = os.path.join(scratch_dir, "log"), []

    def process(batch):
        seen.extend((r.group_id, r.topic, r.partition, r.offset) for r in batch.select(*commits.COMMIT_KEY, "offset").collect())

    want = want_catch_up(case)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in commits.group_catch_up(spark, case, process, log).collect()}
    assert got == want
    assert len(seen) == len(set(seen)) == sum(n for _, _, n in want.values())
    again = {tuple(r)[:3]: tuple(r)[3:] for r in commits.group_catch_up(spark, case, process, log).collect()}
    assert again == {key: (reached, reached, 0) for key, (_, reached, _) in want.items()}
    assert len(seen) == len(set(seen))


def test_a_stopped_group_resumes_from_its_last_commit(spark, sf001, scratch_dir):
    log, seen, calls = os.path.join(scratch_dir, "log"), set(), []

    def fails_in_the_third_step(batch):
        calls.append(len(calls))
        if len(calls) == 3:
            raise RuntimeError("stopped for the test")
        seen.update((r.group_id, r.topic, r.partition, r.offset) for r in batch.select(*commits.COMMIT_KEY, "offset").collect())

    with pytest.raises(RuntimeError, match="stopped for the test"):
        commits.group_catch_up(spark, sf001, fails_in_the_third_step, log)
    first = len(seen)
    rest = commits.group_catch_up(spark, sf001, fails_in_the_third_step, log).collect()
    want = want_catch_up(sf001)
    assert 0 < first < len(seen) == sum(n for _, _, n in want.values())
    assert sum(r.messages for r in rest) == len(seen) - first
    assert {tuple(r)[:3]: r.committed_offset for r in rest} == {key: reached for key, (_, reached, _) in want.items()}


def test_steps_shuffle_only_messages_that_a_group_still_reads(spark, scratch_dir):
    from tidepool.streaming.consumer_groups import catch_up, read_commit_log

    # Two partitions with offsets far apart and every message twice; nobody reads the first 900 messages of each.
    messages = spark.createDataFrame(
        [("t", p, first + i, bytes([i % 256])) for p, first in ((0, 0), (1, 10**9)) for i in range(1000)] * 2,
        "topic string, partition int, offset long, value binary")
    ranges = spark.createDataFrame(
        [("a", "t", 0, 900, 1000), ("a", "t", 1, 10**9 + 900, 10**9 + 1000), ("b", "t", 1, 10**9 + 990, 10**9 + 1000), ("b", "t", 0, 1000, 1000)],
        "group_id string, topic string, partition int, start_offset long, end_offset long")
    log, batches, plans = os.path.join(scratch_dir, "log"), [], []

    def process(batch):
        batches.append([tuple(r) for r in batch.select("group_id", "partition", "offset").collect()])
        plans.append(batch._jdf.queryExecution().optimizedPlan().toString())

    catch_up(messages, ranges, process, log, 3)
    read = [row for batch in batches for row in batch]
    assert len(batches) == 3 and len(read) == len(set(read)) == 210
    commits_made = [tuple(r) for r in read_commit_log(spark, log).select("group_id", "partition", "committed_offset", "messages").collect()]
    assert sorted(commits_made) == sorted(
        (g, p, max(o for *key, o in batch if key == [g, p]) + 1, sum(key == [g, p] for *key, _ in batch))
        for batch in batches for g, p in {row[:2] for row in batch})
    # Plans list the last step first: the shuffle comes after messages outside the ranges are gone.
    assert all(0 < plan.index("RepartitionByExpression") < plan.index("LeftSemi") for plan in plans)


def test_closing_arrivals(spark, case):
    received = {}
    for r in brute.rows(case, "product_receipts"):
        key = r["topic"], r["partition"], r["offset"]
        received[key] = min(received.get(key, r["received_at"]), r["received_at"])
    partitions = defaultdict(list)
    for m in sorted(brute.distinct(brute.rows(case, "product_log")), key=lambda m: m["offset"]):
        if at := received.get((m["topic"], m["partition"], m["offset"])):
            partitions[m["partition"]].append((brute.ms(m["timestamp"]), m["offset"], at))
    rows = products.window_emission_lag(spark, case).collect()
    starts = {r.windowStart for r in products.sliding_window_totals_job(spark, case).select("windowStart").distinct().collect()}
    assert len(rows) == len(starts) > 100 and {r.windowStart for r in rows} == starts
    for row in rows:
        end = row.windowStart + 60_000
        first = [(at, partition, offset, ts) for partition, messages in partitions.items()
                 for ts, offset, at in [next((m for m in messages if m[0] >= end + 250), (None, None, None))] if at]
        at, partition, offset, ts = max(first) if first else (None, None, None, None)
        want = (end, partition, offset, ts - end, brute.ms(at) - end) if first else (end, None, None, None, None)
        assert tuple(row)[1:] == want
