"""Plan shape: built-in expressions only, one scan where promised, pruning and pushdown."""

from __future__ import annotations

import re
import uuid

import pytest
from pyspark.sql import functions as F

from accesslens.operators.sites import select_site
from accesslens.plans import jobs
from accesslens.plans.store import LogStore
from sample_logs import frames

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

READ_ONLY_JOBS = [
    "parse_access_log", "top_files", "top_hosts", "site_rankings", "ranking_entries", "tenant_rankings",
    "combined_site_report", "daily_site_traffic", "issue_summary", "host_activity", "saved_search_hits",
    "parse_quality", "compat_clean_differences", "approx_distinct_hosts", "approx_size_quantiles",
    "traffic_anomaly_flags", "bot_host_detection", "report_changes", "site_data_version",
    "hourly_status_mix", "host_sessions", "referer_rankings",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["parse_access_log_compat", "compat_clean_differences"])
def test_original_field_rules_run_on_spread_lines(spark, small, name):
    plan = getattr(jobs, f"{name}_job")(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "RebalancePartitions" in plan


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, small, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, small))
    assert not any(node in plan for node in PYTHON_NODES), name


def _scans(plan: str, table: str) -> int:
    return len(re.findall(rf"FileScan parquet [^\n]*{table}\.parquet", plan))


def test_site_rankings_scan_lines_once(spark, small):
    df = jobs.site_rankings_job(spark, small)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert _scans(final, "log_lines") == 1


def test_page_flows_parse_lines_once(spark, small):
    df = jobs.page_flows_job(spark, small)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert _scans(final, "log_lines") == 1


def test_original_job_searches_the_lines_once(spark, small, monkeypatch):
    read, audit = [], jobs.rankings.missing_size_by_status
    monkeypatch.setattr(jobs.rankings, "missing_size_by_status", lambda rows, groups: read.append(_plan(rows)) or audit(rows, groups))
    jobs.compat_file_report_job(spark, small)
    assert "log_lines" not in read[0]


def test_top_files_reads_only_the_line(spark, small):
    plan = _plan(jobs.top_files_job(spark, small))
    schemas = re.findall(r"FileScan parquet [^\n]*log_lines\.parquet[^\n]*ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<line:string>"]


def test_filters_on_parsed_fields_stay_above_the_parse(spark, small):
    plan = _plan(jobs.error_requests_job(spark, small))
    # the regex appears once: in the parse, not again in a pushed-down filter
    assert plan.count("regexp_replace") == 1


def test_select_site_prunes_partitions(spark, scratch):
    lines, site_files = frames(spark)
    store = LogStore(spark, f"{scratch}/store-{uuid.uuid4().hex[:8]}")
    store.ingest(lines, site_files)
    df = select_site(store.requests(), "a@example.org", "007")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(tenant" in plan and "(site" in plan
    assert df.count() == 4
    assert df.where(F.col("site") != "007").count() == 0
