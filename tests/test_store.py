"""The shared store: loading, reports, refresh, purge and archive."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from accesslens.operators import rankings
from accesslens.operators.sites import site_requests
from accesslens.plans import archive, issues, reporting
from accesslens.plans.store import LogStore
from sample_logs import F1, F2, F4, LINE_SCHEMA, SITE_FILES_SCHEMA, clf, frames


def _store(spark, scratch):
    return LogStore(spark, f"{scratch}/store-{uuid.uuid4().hex[:8]}")


def _counts(df):
    return {(r["tenant"], r["site"]): r["n"] for r in df.groupBy("tenant", "site").agg(F.count("*").alias("n")).collect()}


def test_ingest_twice_adds_nothing_and_lists_unregistered(spark, scratch):
    lines, site_files = frames(spark)
    store = _store(spark, scratch)
    unregistered = store.ingest(lines, site_files).collect()
    assert [(r["source_file"], r["n_lines"]) for r in unregistered] == [(F4, 1)]
    first = _counts(store.requests())
    store.ingest(lines, site_files)
    assert _counts(store.requests()) == first
    # names are kept exactly: '007' stays a string, the trailing blank stays
    assert first == {("a@example.org", "007"): 4, ("a@example.org", "shop "): 6, ("b@example.org", "shop"): 3}


def test_many_sites_are_written_by_several_tasks(spark, scratch):
    lines, store = frames(spark)[0], _store(spark, scratch)
    sites = spark.range(40).select(F.lit("a@example.org").alias("tenant"), F.concat(F.lit("site-"), "id").alias("site"), F.lit(F1).alias("source_file"))
    reporting.run_site_reports(store, lines, sites)
    for table in ("loaded_files", "reports"):
        written = spark.read.parquet(f"{store.root}/{table}").select(F.regexp_extract(F.input_file_name(), r"/part-(\d+)", 1)).distinct()
        assert written.count() > 1, table


def test_replacing_uploads_reads_the_lists_of_loaded_files_once(spark, scratch, monkeypatch):
    lines, site_files = frames(spark)
    # Made up for the test: a line without text, one that comes twice, and one without a file.
    odd = [(90, F2, 7, None, None), (91, F2, 8, clf("h.example", 4, "/again", 200, 1), None), (91, F2, 8, clf("h.example", 4, "/again", 200, 1), None), (92, None, 1, "lost", None)]
    lines = lines.unionByName(spark.createDataFrame(odd, LINE_SCHEMA))
    store, reports, save = _store(spark, scratch), [], LogStore.save_reports
    monkeypatch.setattr(LogStore, "save_reports", lambda self, rows: reports.append(rows) or save(self, rows))
    reporting.run_site_reports(store, lines.where((F.col("line_id") != 2) | F.col("source_file").isNull()), site_files)
    result = reporting.replace_uploads(store, lines, site_files)
    assert not [f for rows in [*reports, result] for f in rows.inputFiles() if "/loaded_files/" in f]
    assert sorted(tuple(r) for r in result.collect()) == [
        ("a@example.org", "007", F1, 4, 4, True, True),
        ("a@example.org", "shop ", F2, 9, 5, False, False),
        ("b@example.org", "shop", "file:/up/b/shop/access-3.log", 3, 3, False, False),
    ]
    assert [len(r["top_files"]) for r in store.reports().where("site = '007'").collect()] == [3]


def test_loading_shuffles_no_lines_for_the_list_of_files(spark, scratch, monkeypatch):
    lines, site_files = frames(spark)
    store, plans, load = _store(spark, scratch), [], LogStore.load
    monkeypatch.setattr(LogStore, "load", lambda self, rows, **more: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or load(self, rows, **more))
    store.ingest(lines, site_files)
    assert "strategy=broadcast" in plans[0]


def test_arriving_lines_are_not_shuffled_for_the_lists_of_files(spark, scratch, monkeypatch):
    lines, site_files = frames(spark)
    store, plans, load = _store(spark, scratch), [], LogStore.load
    store.ingest(lines.where(F.col("source_file") == F1), site_files)
    monkeypatch.setattr(LogStore, "load", lambda self, rows, *more: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or load(self, rows, *more))
    store.ingest_stream_batch(lines, site_files, "stream", 0)
    assert plans[0].count("strategy=broadcast") == 2
    assert _counts(store.requests()) == {("a@example.org", "007"): 4, ("a@example.org", "shop "): 6, ("b@example.org", "shop"): 3}


def test_pages_are_counted_as_paths_and_not_stored_again(spark, scratch):
    lines, site_files = frames(spark)
    store = _store(spark, scratch)
    store.ingest(lines, site_files)
    stored = {r["section"] for r in spark.read.parquet(f"{store.root}/ranking_counts").select("section").distinct().collect()}
    assert stored == {rankings.FILES, rankings.HOSTS}
    wanted = rankings.section_counts(site_requests(lines, site_files), ["tenant", "site"])
    assert sorted(store.ranking_counts().collect()) == sorted(wanted.collect())


def test_a_load_is_read_without_the_others(spark, scratch):
    lines, site_files = frames(spark)
    store = _store(spark, scratch)
    for name in (F1, F2):
        store.ingest(lines.where(F.col("source_file") == name), site_files)
    rows = store.load_rows(store.latest_load)
    assert {r["source_file"] for r in rows.select("source_file").distinct().collect()} == {F2}
    assert all(f"load_id={store.latest_load}" in path for path in rows.inputFiles())


def test_loading_a_new_file_keeps_earlier_rows_of_the_same_day(spark, scratch):
    lines, site_files = frames(spark)
    store = _store(spark, scratch)
    store.ingest(lines.where(F.col("source_file") == F1), site_files)
    assert _counts(store.requests()) == {("a@example.org", "007"): 4}
    later = "file:/up/a/007/access-1b.log"
    extra = spark.createDataFrame(
        [(100, later, 1, clf("10.0.0.9", 3, "/new", 200, 1), dt.datetime(2025, 3, 3, 18))], LINE_SCHEMA
    )
    extra_reg = spark.createDataFrame(
        [(6, "a@example.org", "007", later, dt.datetime(2025, 3, 3), None)], SITE_FILES_SCHEMA
    )
    store.ingest(lines.unionByName(extra), site_files.unionByName(extra_reg))
    assert _counts(store.requests()) == {
        ("a@example.org", "007"): 5, ("a@example.org", "shop "): 6, ("b@example.org", "shop"): 3,
    }
    day3 = store.requests().where((F.col("site") == "007") & (F.col("log_date") == dt.date(2025, 3, 3)))
    assert day3.select("source_file").distinct().count() == 2


def test_site_reports_have_three_sections_even_when_empty(spark, scratch):
    lines, site_files = frames(spark)
    store = _store(spark, scratch)
    junk_only = lines.where(F.col("line").startswith("junk") | (F.col("line") == ""))
    reporting.run_site_reports(store, junk_only, site_files)
    rows = store.reports().collect()
    assert [(r["site"], r["top_files"], r["top_ip"], r["top_10_pages"]) for r in rows] == [("shop ", [], [], [])]


def test_site_reports_match_rankings(spark, scratch):
    lines, site_files = frames(spark)
    store = _store(spark, scratch)
    reporting.run_site_reports(store, lines, site_files)
    got = {(r["site"]): [(e["name"], e["value"]) for e in r["top_files"]] for r in store.reports().collect()}
    assert got["shop "] == [("/shop.html", 2), ("/cart", 1)]
    assert got["007"] == [("/index.html", 2), ("/a.png", 1), ("/b.html", 1)]
    pages = {r["site"]: [(e["name"], e["value"]) for e in r["top_10_pages"]] for r in store.reports().collect()}
    assert pages["007"] == [("/index.html", 2)]


def test_refresh_only_rewrites_stale_sites(spark, scratch):
    lines, site_files = frames(spark)
    store = _store(spark, scratch)
    versions = {(r["tenant"], r["site"]): r["data_version"] for r in
                reporting.data_versions(site_requests(lines, site_files).select("tenant", "site", "source_file")).collect()}
    entry = "array<struct<name:string,value:bigint>>"
    saved = spark.createDataFrame(
        [
            (1, "a@example.org", "007", versions[("a@example.org", "007")], dt.datetime(2025, 3, 10), [("/kept", 9)]),
            (2, "a@example.org", "shop ", "0" * 64, dt.datetime(2025, 3, 10), [("/old", 1)]),
        ],
        f"report_id long, tenant string, site string, data_version string, created_at timestamp, top_files {entry}",
    ).withColumn("top_10_pages", F.array().cast(entry)).withColumn("top_ip", F.lit(None).cast(entry))
    out = {r["site"]: (r["refreshed"], r["n_top_files"]) for r in
           reporting.refresh_reports(store, lines, site_files, saved).collect()}
    assert out == {"007": (False, 1), "shop ": (True, 2), "shop": (True, 3)}
    written = {r["site"] for r in store.reports().collect()}
    assert written == {"shop ", "shop"}


@pytest.fixture(params=["static", "dynamic"])
def overwrite_mode(spark, request):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", request.param)
    yield request.param
    spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_purge_removes_only_exact_sites(spark, scratch, overwrite_mode):
    lines, site_files = frames(spark)
    store = _store(spark, scratch)
    reporting.run_site_reports(store, lines, site_files)
    requests = spark.createDataFrame(
        [(1, "a@example.org", "shop "), (2, "a@example.org", "shop "), (3, "A@example.org", "007"),
         (4, "b@example.org", "nothing")],
        "request_id long, tenant string, site string",
    )
    unmatched = {r["request_id"] for r in store.purge(requests).collect()}
    assert unmatched == {3, 4}
    assert _counts(store.requests()) == {("a@example.org", "007"): 4, ("b@example.org", "shop"): 3}
    assert {r["site"] for r in store.reports().collect()} == {"007", "shop"}
    # loading again after a purge reloads the purged site's registered files
    store.ingest(lines, site_files)
    assert _counts(store.requests())[("a@example.org", "shop ")] == 6
    # the input rows themselves are untouched
    assert lines.where(F.col("source_file") == F2).count() == 6


def test_report_json_round_trip(spark, scratch):
    lines, site_files = frames(spark)
    ranked = rankings.site_rankings(site_requests(lines, site_files))
    reports = rankings.report_columns(ranked, ["tenant", "site"])
    out = f"{scratch}/json-{uuid.uuid4().hex[:8]}"
    reporting.write_report_json(reports, out, ["tenant", "site"])
    reporting.write_report_json(reports, out, ["tenant", "site"])
    back = reporting.read_report_json(spark, out, ["tenant", "site"])
    assert back.count() == 3
    got = sorted((r["tenant"], r["site"], r["top_files"], r["top_ip"], r["top_10_pages"]) for r in back.collect())
    want = sorted((r["tenant"], r["site"], r["top_files"], r["top_ip"], r["top_10_pages"]) for r in
                  reporting.with_all_sections(reports).collect())
    assert got == want


def test_archive_twice_gives_the_same_archive(spark, scratch):
    lines, site_files = frames(spark)
    req = site_requests(lines, site_files)
    out = f"{scratch}/archive-{uuid.uuid4().hex[:8]}"
    archive.archive_logs(req, out, dt.date(2025, 3, 1), dt.date(2025, 3, 5))
    first = sorted(tuple(r) for r in archive.archive_summary(spark, out).collect())
    archive.archive_logs(req, out, dt.date(2025, 3, 1), dt.date(2025, 3, 5))
    assert sorted(tuple(r) for r in archive.archive_summary(spark, out).collect()) == first
    assert {r[2] for r in first} == {dt.date(2025, 3, 3), dt.date(2025, 3, 4)}


def _places(store):
    return {(r["place"], r["log_date"]): r["n"] for r in store.history().groupBy("place", "log_date").agg(F.count("*").alias("n")).collect()}


def test_retired_days_are_in_one_place_even_after_a_crash(spark, scratch, monkeypatch):
    lines, site_files = frames(spark)
    store = _store(spark, scratch)
    store.ingest(lines, site_files)
    everything = {("live", dt.date(2025, 3, 3)): 4, ("live", dt.date(2025, 3, 4)): 3, ("live", dt.date(2025, 3, 5)): 2, ("live", None): 4}
    assert _places(store) == everything

    def crash(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch:
        patch.setattr(LogStore, "_append", crash)
        with pytest.raises(OSError, match="made-up"):
            store.retire_days(dt.date(2025, 3, 4))
    assert _places(store) == everything
    for _ in range(2):  # the second time changes nothing
        store.retire_days(dt.date(2025, 3, 4))
        assert _places(store) == {("archive" if day == dt.date(2025, 3, 3) else place, day): n for (place, day), n in everything.items()}
    store.purge(spark.createDataFrame([(1, "a@example.org", "007")], "request_id long, tenant string, site string"))
    assert ("archive", dt.date(2025, 3, 3)) not in _places(store)


def test_rows_are_sorted_for_writing_without_the_ids_of_their_folders(spark, scratch, monkeypatch):
    lines, site_files = frames(spark)
    # Made up for the test: a line without text, and one that comes twice.
    odd = [(90, F2, 7, None, None), (91, F2, 8, clf("h.example", 4, "/again", 200, 1), None), (91, F2, 8, clf("h.example", 4, "/again", 200, 1), None)]
    store, dealt, kind = _store(spark, scratch), [], type(lines)
    store.ingest(lines.limit(0), site_files)  # loads and moves without rows leave nothing to see
    store.retire_days(dt.date(2025, 3, 5))
    assert store.history().count() == 0
    hint = kind.hint
    monkeypatch.setattr(kind, "hint", lambda self, *more: dealt.append(self.columns) or hint(self, *more))
    store.ingest(lines.unionByName(spark.createDataFrame(odd, LINE_SCHEMA)), site_files)
    store.retire_days(dt.date(2025, 3, 5))
    requests, _counts_by_name, archived = dealt
    assert "load_id" not in requests and "retire_id" not in archived
    assert _places(store) == {("archive", dt.date(2025, 3, 3)): 4, ("archive", dt.date(2025, 3, 4)): 5, ("live", dt.date(2025, 3, 5)): 2, ("live", None): 5}


def test_issues_open_once_and_late_days_add_up(spark, scratch):
    lines, site_files = frames(spark)
    requests = site_requests(lines, site_files)
    later = requests.where("path = '/index.html' and status = 404").withColumn("log_date", F.date_add("log_date", 5)).withColumn("event_time", F.lit(None).cast("timestamp"))
    both = requests.unionByName(later).unionByName(later)
    out = f"{scratch}/issues-{uuid.uuid4().hex[:8]}"
    issues.export_issues(both, out, until=dt.date(2025, 3, 4))
    # An export that broke off: documents without the file that puts them in force.
    issues.read_issues(spark, out).drop("export_id").write.mode("append").json(f"{out}/documents/log_date=2025-03-08/export_id=cut")
    issues.export_issues(both, out)
    issues.export_issues(both, out)
    got = {(r["path"], r["log_date"].day): (r["action"], r["n_new"], r["n_total"], r["first_seen"]) for r in issues.read_issues(spark, out).collect()}
    at = dt.datetime(2025, 3, 3, 10)
    assert got == {
        ("/index.html", 3): ("open", 1, 1, at), ("/b.html", 3): ("open", 1, 1, at),
        ("/index.html", 8): ("update", 2, 3, at), ("/y", 5): ("open", 1, 1, dt.datetime(2025, 3, 5, 10)),
    }
