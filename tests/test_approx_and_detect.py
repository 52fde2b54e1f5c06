"""Approximate statistics stay within their stated error; detection rules fire as described.

Exact answers for the approximate jobs come from DuckDB over the same tables.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from accesslens.operators import detect, quality
from accesslens.operators.requests import parse_access_log, with_log_date
from accesslens.plans import duckdb_sql, jobs


def _exact(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("log_lines", "site_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(f"WITH {duckdb_sql.SITE_REQUESTS_CTE} {sql}").fetchall()


@pytest.fixture(scope="module", params=["medium", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_hosts_within_five_percent(spark, tables):
    exact = {(t, s): n for t, s, n in _exact(
        tables, "SELECT tenant, site, count(DISTINCT host) FROM site_requests GROUP BY ALL")}
    got = {(r["tenant"], r["site"]): r["n_hosts_est"] for r in jobs.approx_distinct_hosts_job(spark, tables).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_daily_distinct_hosts_within_five_percent(spark, tables):
    exact = {(t, s, d): n for t, s, d, n in _exact(
        tables, "SELECT tenant, site, log_date, count(DISTINCT host) FROM site_requests GROUP BY ALL")}
    got = {(r["tenant"], r["site"], r["log_date"]): r["n_hosts_est"]
           for r in jobs.approx_daily_distinct_hosts_job(spark, tables).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_heavy_paths_bounds(spark, tables):
    counts = _exact(tables, "SELECT tenant, site, path, count(*) FROM site_requests WHERE path IS NOT NULL GROUP BY ALL")
    totals = {}
    for t, s, _, n in counts:
        totals[(t, s)] = totals.get((t, s), 0) + n
    got = {(r["tenant"], r["site"], r["path"]): r["count_est"] for r in jobs.approx_heavy_paths_job(spark, tables).collect()}
    exact = {(t, s, p): n for t, s, p, n in counts}
    for (t, s, p), n in exact.items():
        total = totals[(t, s)]
        if n >= 0.01 * total:
            assert (t, s, p) in got
        if n < 0.009 * total:
            assert (t, s, p) not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * totals[key[:2]]


def test_size_quantiles_rank_error(spark, tables):
    sizes = {}
    for t, s, v in _exact(tables, "SELECT tenant, site, content_size FROM site_requests WHERE content_size IS NOT NULL"):
        sizes.setdefault((t, s), []).append(v)
    rows = {(r["tenant"], r["site"]): r for r in jobs.approx_size_quantiles_job(spark, tables).collect()}
    assert set(rows) == set(sizes)
    for key, values in sizes.items():
        values.sort()
        n = len(values)
        assert rows[key]["n_sizes"] == n
        for q, col in ((50, "p50"), (95, "p95"), (99, "p99")):
            v = rows[key][col]
            target = math.ceil(q / 100 * n)
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            assert first - 0.01 * n <= target <= last + 0.01 * n, (key, col, v, target, first, last)


# -- detection on made-up traffic ---------------------------------------------------------------
def _line(host, when, path, status, agent="Mozilla/5.0", method="GET"):
    stamp = when.strftime("%d/%b/%Y:%H:%M:%S") + " +0000"
    return f'{host} - - [{stamp}] "{method} {path} HTTP/1.1" {status} 10 "-" "{agent}"'


def _requests(spark, lines):
    rows = [(i, "file:/made-up.log", "t@example.org", "site", line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, source_file string, tenant string, site string, line string")
    return with_log_date(parse_access_log(df))


def test_bot_host_detection_rules(spark):
    t0 = dt.datetime(2025, 3, 2, 8)
    lines = [_line("person.example", t0 + dt.timedelta(minutes=i), f"/p{i}.html", 200) for i in range(6)]
    lines += [_line("crawler.example", t0, "/a", 200, agent="ExampleBot/2.1")]
    lines += [_line("robots.example", t0, "/robots.txt", 200, agent="Mozilla/5.0")]
    lines += [_line("fast.example", t0 + dt.timedelta(seconds=i), f"/x{i}", 200) for i in range(40)]
    got = {r["host"]: (r["kind"], r["reason"]) for r in detect.bot_host_detection(_requests(spark, lines)).collect()}
    assert got["person.example"] == ("person", None)
    assert got["crawler.example"] == ("bot", "agent")
    assert got["robots.example"] == ("bot", "robots.txt")
    assert got["fast.example"] == ("bot", "rate")


def test_traffic_anomaly_flags_a_spike(spark):
    t0 = dt.datetime(2025, 3, 2, 0)
    lines = []
    for h in range(48):
        n = 200 if h == 30 else 10
        lines += [_line(f"h{i}.example", t0 + dt.timedelta(hours=h, seconds=i), "/", 200) for i in range(n)]
    flags = detect.traffic_anomaly_flags(_requests(spark, lines)).collect()
    assert [(r["hour"], r["traffic_anomaly"]) for r in flags] == [(t0 + dt.timedelta(hours=30), True)]


def test_parse_quality_counts_repeats_of_the_line_before(spark):
    good = '9.example - - [02/Mar/2025:08:00:00 +0000] "GET /a HTTP/1.1" 200 7'
    bad_time = good.replace("02/Mar", "31/Feb")
    texts = [("a", t) for t in (good, good, "", "", bad_time, "junk", good)] + [("b", good)]
    lines = spark.createDataFrame([(f, k, t) for k, (f, t) in enumerate(texts, 1)], "source_file string, line_no int, line string")
    rows = {r["source_file"]: tuple(r)[1:] for r in quality.parse_quality(lines).collect()}
    assert rows == {"a": (7, 4, 2, 1, 2), "b": (1, 1, 0, 0, 0)}
