"""Physical-plan checks: the shapes that keep jobs scalable.

* no window without partition columns over event rows (one task would hold
  them all), except over a top-k result of a few rows;
* Python runs only in the jobs that need it;
* scans read only the columns a job uses, with its filters pushed down.
"""

from __future__ import annotations

import re

import pytest

from tidepool.plans import commits, customers, products, readings, topics, views

JOBS = {
    "sliding": products.sliding_window_totals_job,
    "buffered": products.sliding_window_buffered_job,
    "smooth": products.sort_and_smooth_per_event,
    "bucketed": products.sort_and_smooth_bucketed,
    "order": products.event_time_order,
    "late": products.late_rows,
    "cache": products.enrichment_cache_stats,
    "hot": products.hot_names_top10,
    "running": readings.running_totals,
    "normalize": readings.json_normalize,
    "disorder": topics.disorder_profile,
    "history": customers.change_history,
    "current": customers.current_customers,
    "regressions": commits.commit_regressions,
    "top10": views.monthly_top_titles,
}
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
PYTHON_ALLOWED = {"normalize": "ArrowEvalPython", "cache": "MapInPandas"}


def _plan(spark, data_dir, name):
    return JOBS[name](spark, data_dir)._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(plan: str) -> list[str]:
    bad = []
    for spec in re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan):
        first = spec.split(",")[0]
        if "ASC NULLS" in first or "DESC NULLS" in first:
            bad.append(spec[:80])
    return bad


@pytest.mark.parametrize("name", sorted(JOBS))
def test_windows_are_partitioned(spark, sf001, name):
    plan = _plan(spark, sf001, name)
    bad = _unpartitioned_windows(plan)
    if name == "hot":
        # the only global window ranks the ten rows kept by a top-k
        assert len(bad) == 1 and "TakeOrderedAndProject" in plan
    else:
        assert bad == []


@pytest.mark.parametrize("name", sorted(JOBS))
def test_python_only_where_needed(spark, sf001, name):
    plan = _plan(spark, sf001, name)
    used = {n for n in PYTHON_NODES if n in plan}
    allowed = {PYTHON_ALLOWED[name]} if name in PYTHON_ALLOWED else set()
    assert used == allowed


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = _plan(spark, sf001, "running")
    scans = re.findall(r"FileScan parquet [^\n]*", plan)
    assert scans and all("EqualTo(topic,agg-events)" in s for s in scans)
    assert all("key:" not in re.search(r"ReadSchema: (struct<[^>]*>)", s).group(1) for s in scans)
    plan = _plan(spark, sf001, "current")
    for s in re.findall(r"FileScan parquet [^\n]*", plan):
        assert "ReadSchema" in s
