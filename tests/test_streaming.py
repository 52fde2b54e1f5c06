"""Stream jobs: restart from a checkpoint, and end equal to the batch answer.

Made-up line batches land in a folder in two waves; after each wave the
job runs with ``availableNow`` from the same checkpoint and stops, so the
second run is a restart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from accesslens.operators import rankings
from accesslens.operators.requests import parse_access_log
from accesslens.operators.sites import site_requests
from accesslens.streaming import live
from sample_logs import frames


def _run_waves(spark, scratch, start):
    lines, site_files = frames(spark)
    landing = f"{scratch}/landing-{uuid.uuid4().hex[:8]}"
    first = lines.where(F.col("line_id") <= 8)
    second = lines.where(F.col("line_id") > 8)
    for wave in (first, second):
        wave.repartition(2).write.mode("append").parquet(landing)
        live.run_until_caught_up(start(live.line_batch_stream(spark, landing, files_per_trigger=1)))
    return lines, site_files


def _paths(scratch, *names):
    tag = uuid.uuid4().hex[:8]
    return [f"{scratch}/{n}-{tag}" for n in names]


def _rows(df):
    """Rows in a fixed order; None sorts first."""
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is not None, v) for v in row])


def test_arriving_lines_are_spread_over_tasks(spark, scratch):
    (landing,) = _paths(scratch, "landing")
    frames(spark)[0].write.parquet(landing)
    plan = live.line_batch_stream(spark, landing)._jdf.queryExecution().analyzed().toString()
    assert "RebalancePartitions" in plan


def test_tail_logs_each_line_once(spark, scratch):
    out, ckpt = _paths(scratch, "tail", "ckpt")
    lines, _ = _run_waves(spark, scratch, lambda s: live.tail_logs(s, out, ckpt))
    got = spark.read.parquet(out)
    assert got.count() == lines.count()
    want = parse_access_log(lines).select(*got.columns)
    assert _rows(got) == _rows(want)


def test_live_top_files_equals_batch(spark, scratch):
    out, ckpt = _paths(scratch, "top", "ckpt")
    lines, _ = _run_waves(spark, scratch, lambda s: live.live_top_k(parse_access_log(s), "path", 3, out, ckpt))
    got = _rows(live.read_top_k(spark, out, "path"))
    assert got == _rows(rankings.top_files(parse_access_log(lines), k=3))


def test_a_ranking_update_cut_short_leaves_the_version_before(spark, scratch):
    (out,) = _paths(scratch, "cut")

    def counts(*rows):
        return spark.createDataFrame([(0, *r) for r in rows], "_all int, path string, count long")

    live.merge_top_k(spark, counts(("/a", 3), ("/b", 2)), out, 0, ["_all"], "path", 2)
    # A crash while batch 1 was written: files without the success mark.
    counts(("/x", 99)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{out}/batch-1")
    assert _rows(live.read_top_k(spark, out, "path")) == [(1, "/a", 3), (2, "/b", 2)]
    live.merge_top_k(spark, counts(("/c", 4)), out, 1, ["_all"], "path", 2)
    assert _rows(live.read_top_k(spark, out, "path")) == [(1, "/c", 4), (2, "/a", 3)]


def test_live_missing_size_audit_keeps_one_null_group(spark, scratch):
    out, ckpt = _paths(scratch, "missing", "ckpt")
    lines, _ = _run_waves(spark, scratch, lambda s: live.live_missing_size_by_status(s, out, ckpt))
    got = _rows(live.read_live_table(spark, out).select("status", "count"))
    want = _rows(rankings.missing_size_by_status(parse_access_log(lines)))
    assert got == want
    assert sum(1 for status, _ in got if status is None) == 1


def test_live_site_rankings_equal_batch(spark, scratch):
    out, ckpt = _paths(scratch, "ranks", "ckpt")
    holder = {}

    def start(stream):
        return live.live_site_rankings(stream, holder["site_files"], out, ckpt)

    holder["site_files"] = frames(spark)[1]
    lines, site_files = _run_waves(spark, scratch, start)
    cols = ["tenant", "site", "section", "rank", "name", "value"]
    got = _rows(live.read_live_table(spark, out).select(*cols))
    want = _rows(rankings.site_rankings(site_requests(lines, site_files)).select(*cols))
    assert got == want


def test_search_alerts_once_per_search_and_line(spark, scratch):
    out, ckpt = _paths(scratch, "alerts", "ckpt")
    searches = spark.createDataFrame(
        [(1, "a@example.org", ["SHOP.HTML"]), (2, "a@example.org", ["", None]), (3, "b@example.org", [" 403 "])],
        "search_id long, tenant string, terms array<string>",
    )
    holder = {"site_files": frames(spark)[1]}
    _run_waves(spark, scratch, lambda s: live.live_search_alerts(s, holder["site_files"], searches, out, ckpt))
    got = sorted((r["search_id"], r["line_id"]) for r in spark.read.parquet(out).collect())
    # search 1 matches both shop.html lines of tenant a; search 2 has no real term and is skipped
    assert [s for s, _ in got] == [1, 1, 3]
    assert len(set(got)) == len(got)
