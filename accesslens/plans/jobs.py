"""Ready-to-run jobs over a folder of stored tables.

Each job takes a session and ``tables_dir`` (the folder holding
``log_lines.parquet``, ``site_files.parquet`` and the other tables), runs one
analysis end to end and returns its result as a DataFrame.  Jobs that write
(stores, reports, archives, quarantine) put their output in a fresh folder
under the session's shared checkpoint folder and return what reads back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators import approx, detect, outages, quality, rankings, reports, search, sites, traffic
from accesslens.operators.requests import (
    combined_requests,
    error_requests,
    fill_missing,
    missing_size_rows,
    page_requests,
    parse_access_log,
    parse_referer,
    with_log_date,
)
from accesslens.plans import reporting
from accesslens.plans.store import LogStore
from accesslens.plans.substring_index import SubstringIndex
from accesslens.plans.word_index import WordIndex
from accesslens.session import fresh_dir, require_utc
from accesslens.sources.tables import Tables
from accesslens.sources.tsv import tsv_to_requests

CLEAN = ["host", "timestamp", "path", "status", "content_size", "event_time", "parse_ok"]
SITE = ["tenant", "site"]

# Terms of the example log search: GET requests that failed with 404 from browsers.
EXAMPLE_SEARCH_TERMS = ["get", " 404 ", "Mozilla"]
# The archived range of the example archive job, end exclusive.
ARCHIVE_START = dt.date(2025, 3, 1)
ARCHIVE_END = dt.date(2025, 3, 15)


def _parsed(spark: SparkSession, tables_dir: str, mode: str = "clean") -> DataFrame:
    require_utc(spark)
    return parse_access_log(Tables(spark, tables_dir).log_lines, mode=mode)


def _site_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    require_utc(spark)
    t = Tables(spark, tables_dir)
    return sites.site_requests(t.log_lines, t.site_files)


# -- parsing ------------------------------------------------------------------
def parse_access_log_job(spark, tables_dir):
    """Every line parsed by the clean grammar."""
    return _parsed(spark, tables_dir).select("line_id", *CLEAN)


def parse_access_log_compat_job(spark, tables_dir):
    """Every line parsed by the original job's field rules, defects included."""
    return _parsed(spark, tables_dir, "compat").select(
        "line_id", "host", "timestamp", "path", "status", "content_size"
    )


def _compat_field(field):
    def job(spark, tables_dir):
        return _parsed(spark, tables_dir, "compat").select("line_id", field)

    job.__name__ = f"extract_{field}_job"
    job.__doc__ = f"The original job's {field} field of every line."
    return job


extract_host_job = _compat_field("host")
extract_timestamp_job = _compat_field("timestamp")
extract_path_job = _compat_field("path")
extract_status_job = _compat_field("status")
extract_content_size_job = _compat_field("content_size")


def fill_missing_job(spark, tables_dir):
    """Parsed requests with null status and size set to 0."""
    return fill_missing(_parsed(spark, tables_dir)).select(
        "line_id", "host", "path", "status", "content_size"
    )


def missing_size_rows_job(spark, tables_dir):
    """Requests without a size, before any zero-fill."""
    return missing_size_rows(_parsed(spark, tables_dir)).select("line_id", "status", "parse_ok")


def page_requests_job(spark, tables_dir):
    """Requests for paths containing 'html'."""
    return page_requests(_parsed(spark, tables_dir)).select("line_id", "path")


def error_requests_job(spark, tables_dir):
    """Requests with status 400 to 599."""
    return error_requests(_parsed(spark, tables_dir)).select(
        "line_id", "host", "path", "status", "event_time"
    )


def search_logs_job(spark, tables_dir, terms=None):
    """Lines containing every example term, literally and ignoring case."""
    lines = Tables(spark, tables_dir).log_lines
    return search.search_logs(lines, list(EXAMPLE_SEARCH_TERMS if terms is None else terms)).select(
        "line_id", "source_file", "line_no", "line"
    )


def build_search_index_job(spark, tables_dir):
    """Index the words of all log lines in a fresh folder, then list every file's words from it."""
    index = WordIndex(spark, fresh_dir(spark, "word-index"))
    index.add(Tables(spark, tables_dir).log_lines)
    return index.terms()


def build_substring_index_job(spark, tables_dir):
    """Index all triples of characters of the log lines in a fresh folder, then count each file's lines from it."""
    index = SubstringIndex(spark, fresh_dir(spark, "substring-index"))
    index.add(Tables(spark, tables_dir).log_lines)
    return index.triples()


# -- counts and rankings ----------------------------------------------------
def missing_size_by_status_job(spark, tables_dir):
    return rankings.missing_size_by_status(_parsed(spark, tables_dir))


def hits_by_path_job(spark, tables_dir):
    return rankings.hits_by_path(_parsed(spark, tables_dir))


def hits_by_page_job(spark, tables_dir):
    return rankings.hits_by_page(_parsed(spark, tables_dir))


def hits_by_host_job(spark, tables_dir):
    return rankings.hits_by_host(_parsed(spark, tables_dir))


def top_files_job(spark, tables_dir):
    return rankings.top_files(_parsed(spark, tables_dir))


def top_pages_job(spark, tables_dir, k=1):
    return rankings.top_pages(_parsed(spark, tables_dir), k=k)


def top_hosts_job(spark, tables_dir):
    return rankings.top_hosts(_parsed(spark, tables_dir))


def insights_report_job(spark, tables_dir):
    """The insights report over all lines, written as one JSON document and read back."""
    report = rankings.insights_report(fill_missing(_parsed(spark, tables_dir)))
    out = fresh_dir(spark, "insights-report")
    reporting.write_single_report(report, out)
    return reporting.read_report_json(spark, out, [])


def site_rankings_job(spark, tables_dir):
    """Every site's rankings; keys are counted per file before meeting the catalog."""
    require_utc(spark)
    t = Tables(spark, tables_dir)
    return sites.site_rankings_by_file(t.log_lines, t.site_files)


def ranking_entries_job(spark, tables_dir):
    t = Tables(spark, tables_dir)
    require_utc(spark)
    return rankings.ranking_entries(sites.site_rankings_by_file(t.log_lines, t.site_files))


def tenant_rankings_job(spark, tables_dir):
    """Top ten paths and hosts per tenant; a line counts once per tenant."""
    t = Tables(spark, tables_dir)
    require_utc(spark)
    parsed = parse_access_log(t.log_lines.select("source_file", "line"))
    return sites.rankings_by_file(
        parsed, t.site_files, ["tenant"], k=10, sections=[rankings.FILES, rankings.HOSTS]
    )


def combined_site_report_job(spark, tables_dir):
    """Site rankings over access-log lines and tab-separated rows together."""
    require_utc(spark)
    t = Tables(spark, tables_dir)
    clf = parse_access_log(t.log_lines.select("source_file", "line")).select("source_file", "host", "path")
    tsv = tsv_to_requests(t.tsv_requests).select("source_file", "host", "path")
    return sites.rankings_by_file(clf.unionByName(tsv), t.site_files, SITE)


def tsv_file_report_job(spark, tables_dir):
    """Report rankings per tab-separated file."""
    req = tsv_to_requests(Tables(spark, tables_dir).tsv_requests)
    return rankings.section_rankings(req, ["source_file"])


def compat_file_report_job(spark, tables_dir):
    """The original job per uploaded file: compat fields, zero-fill, '' as a key.

    Writes one JSON report per file and the per-file missing-size audit, and
    returns the rankings read back from the written reports.
    """
    out = fresh_dir(spark, "compat-file-reports")
    # Stored once, as both the audit and the rankings need the fields and the searches for them take longest.
    _parsed(spark, tables_dir, "compat").select("source_file", "host", "path", "status", "content_size").write.parquet(f"{out}/requests")
    parsed = spark.read.parquet(f"{out}/requests")
    audit = rankings.missing_size_by_status(parsed, ["source_file"])
    audit.write.mode("overwrite").parquet(f"{out}/missing_size_by_status")
    ranked = rankings.section_rankings(fill_missing(parsed), ["source_file"])
    reporting.write_report_json(rankings.report_columns(ranked, ["source_file"]), f"{out}/reports", ["source_file"])
    back = reporting.read_report_json(spark, f"{out}/reports", ["source_file"])
    return reports.report_rows(back, keys=["source_file"])


# -- sites and catalog ---------------------------------------------------------
def select_site_job(spark, tables_dir):
    """Requests of the site registered first (smallest file_id); only its files are parsed."""
    require_utc(spark)
    t = Tables(spark, tables_dir)
    own = t.site_files.join(sites.first_registration(t.site_files), SITE, "left_semi")
    return sites.site_requests(t.log_lines, own).select(
        "line_id", "source_file", "host", "path", "status", "content_size", "event_time", "parse_ok"
    )


def tenant_logs_job(spark, tables_dir):
    """Requests of the tenant registered first, across its sites; only its files are parsed."""
    require_utc(spark)
    t = Tables(spark, tables_dir)
    own = t.site_files.join(sites.first_registration(t.site_files).select("tenant"), "tenant", "left_semi")
    return sites.site_requests(t.log_lines, own).select(
        "site", "line_id", "host", "path", "status", "event_time", "parse_ok"
    )


def site_inventory_job(spark, tables_dir):
    site_files = Tables(spark, tables_dir).site_files
    return sites.site_inventory(_file_requests(spark, tables_dir), site_files)


def site_catalog_job(spark, tables_dir):
    """The merged upload manifest, upserted into a manifest table and read back."""
    t = Tables(spark, tables_dir)
    catalog = sites.site_catalog(t.site_files, t.log_lines)
    out = fresh_dir(spark, "site-catalog")
    catalog.write.parquet(f"{out}/v1")
    merged = sites.merge_catalog(spark.read.parquet(f"{out}/v1"), catalog)
    merged.write.parquet(f"{out}/v2")
    return spark.read.parquet(f"{out}/v2")


def catalog_audit_job(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return sites.catalog_audit(t.site_files, t.log_lines)


def account_sites_job(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return sites.account_sites(t.accounts, t.site_files, t.log_lines)


def site_data_version_job(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return sites.site_data_version(t.log_lines, t.site_files)


def site_name_collisions_job(spark, tables_dir):
    return sites.site_name_collisions(Tables(spark, tables_dir).site_files)


def ingest_site_logs_job(spark, tables_dir):
    """Load every registered file into a fresh store twice; the second load adds nothing."""
    t = Tables(spark, tables_dir)
    store = LogStore(spark, fresh_dir(spark, "store"))
    store.ingest(t.log_lines, t.site_files)
    store.ingest(t.log_lines, t.site_files)
    return store.requests().select(
        "tenant", "site", "line_id", "source_file", "line_no", "host", "path", "status",
        "content_size", "event_time", "parse_ok", "log_date",
    )


def site_insights_report_job(spark, tables_dir):
    """The insights job for every site: load, rank, save reports; rows read back from them."""
    require_utc(spark)
    t = Tables(spark, tables_dir)
    store = LogStore(spark, fresh_dir(spark, "store"))
    reporting.run_site_reports(store, t.log_lines, t.site_files)
    return reports.report_rows(store.reports(), keys=SITE)


def refresh_reports_job(spark, tables_dir):
    require_utc(spark)
    t = Tables(spark, tables_dir)
    store = LogStore(spark, fresh_dir(spark, "store"))
    return reporting.refresh_reports(store, t.log_lines, t.site_files, t.saved_reports)


def report_status_job(spark, tables_dir):
    t = Tables(spark, tables_dir)
    versions = sites.site_data_version(t.log_lines, t.site_files)
    return reports.report_status(versions, t.saved_reports)


def purge_sites_job(spark, tables_dir):
    """Load all sites and saved reports into a fresh store, then apply the purge requests."""
    require_utc(spark)
    t = Tables(spark, tables_dir)
    store = LogStore(spark, fresh_dir(spark, "store"))
    store.ingest(t.log_lines, t.site_files)
    saved = reports.with_all_sections(t.saved_reports)
    store.save_reports(saved.select("data_version", "created_at", *rankings.SECTIONS, *SITE))
    store.purge(t.purge_requests)
    n_lines = store.requests().groupBy(*SITE).agg(F.count(F.lit(1)).alias("n_lines"))
    n_reports = store.reports().groupBy(*SITE).agg(F.count(F.lit(1)).alias("n_reports"))
    return n_lines.join(n_reports, SITE, "full_outer").select(
        *SITE,
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_reports", F.lit(0)).cast("bigint").alias("n_reports"),
    )


def archive_logs_job(spark, tables_dir, start=ARCHIVE_START, end=ARCHIVE_END):
    """Archive whole days in [start, end) and summarise what the archive holds."""
    from accesslens.plans.archive import archive_logs, archive_summary

    out = fresh_dir(spark, "archive")
    archive_logs(_site_requests(spark, tables_dir), out, start, end)
    return archive_summary(spark, out)


def page_flows_job(spark, tables_dir):
    return traffic.page_flows(_site_requests(spark, tables_dir))


def _requests_with_agents(spark, tables_dir):
    """Combined-format lines and tab-separated rows, with referer and agent."""
    require_utc(spark)
    t = Tables(spark, tables_dir)
    columns = ["source_file", "host", "path", "status", "event_time", "referer", "agent"]
    clf = combined_requests(t.log_lines.select("source_file", "line")).select(*columns)
    return clf.unionByName(tsv_to_requests(t.tsv_requests).withColumnRenamed("useragent", "agent").select(*columns))


def agent_families_job(spark, tables_dir):
    return traffic.agent_families(_requests_with_agents(spark, tables_dir), Tables(spark, tables_dir).site_files)


def broken_links_job(spark, tables_dir):
    return traffic.broken_links(_requests_with_agents(spark, tables_dir), Tables(spark, tables_dir).site_files)


def export_daily_issues_job(spark, tables_dir):
    """Export the first days' errors, then the rest, then all once more, which adds nothing."""
    from accesslens.plans.issues import export_issues, read_issues

    out, requests = fresh_dir(spark, "issues"), _site_requests(spark, tables_dir)
    export_issues(requests, out, until=ARCHIVE_END)
    export_issues(requests, out)
    export_issues(requests, out)
    return read_issues(spark, out).select(*SITE, "status", "path", "log_date", "action", "n_new", "n_total", "first_seen")


# -- reports ----------------------------------------------------------------------
def read_report_job(spark, tables_dir):
    return reports.report_sizes(Tables(spark, tables_dir).saved_reports).select(
        "report_id", "tenant", "site", "data_version", "created_at", "n_pages", "n_files", "n_ips"
    )


def report_rows_job(spark, tables_dir):
    return reports.report_rows(Tables(spark, tables_dir).saved_reports)


def write_report_job(spark, tables_dir):
    """Write each site's latest saved report as one JSON document (twice) and read it back."""
    latest = reports.latest_reports(Tables(spark, tables_dir).saved_reports)
    out = fresh_dir(spark, "report-json")
    reporting.write_report_json(latest, out, SITE)
    reporting.write_report_json(latest, out, SITE)
    return reports.report_rows(reporting.read_report_json(spark, out, SITE), keys=SITE)


def dedupe_saved_reports_job(spark, tables_dir):
    """Keep each site's latest report; the kept reports are rewritten to a new table."""
    saved = Tables(spark, tables_dir).saved_reports
    kept = reports.latest_reports(saved)
    out = fresh_dir(spark, "saved-reports")
    kept.drop("n_dropped").write.parquet(out)
    counts = kept.select(*SITE, "n_dropped")
    return spark.read.parquet(out).join(counts, SITE).select(
        *SITE, "report_id", "data_version", "created_at", "n_dropped"
    )


def report_changes_job(spark, tables_dir):
    t = Tables(spark, tables_dir)
    fresh = rankings.site_rankings(_site_requests(spark, tables_dir))
    return reports.report_changes(fresh, t.saved_reports)


# -- traffic --------------------------------------------------------------------
def _file_requests(spark, tables_dir) -> DataFrame:
    """Parsed lines with source_file and log_date, before any catalog join."""
    require_utc(spark)
    lines = Tables(spark, tables_dir).log_lines
    return with_log_date(parse_access_log(lines.select("source_file", "received_at", "line")))


def status_by_site_job(spark, tables_dir):
    site_files = Tables(spark, tables_dir).site_files
    return traffic.status_by_site_from_files(_file_requests(spark, tables_dir), site_files)


def missing_size_audit_job(spark, tables_dir):
    site_files = Tables(spark, tables_dir).site_files
    return traffic.missing_size_audit_from_files(_file_requests(spark, tables_dir), site_files)


def daily_site_traffic_job(spark, tables_dir):
    site_files = Tables(spark, tables_dir).site_files
    return traffic.daily_site_traffic_from_files(_file_requests(spark, tables_dir), site_files)


def host_activity_job(spark, tables_dir):
    site_files = Tables(spark, tables_dir).site_files
    return traffic.host_activity_from_files(_file_requests(spark, tables_dir), site_files)


def issue_summary_job(spark, tables_dir):
    site_files = Tables(spark, tables_dir).site_files
    return traffic.issue_summary_from_files(_file_requests(spark, tables_dir), site_files)


def site_outages_job(spark, tables_dir):
    """When each site answered nobody for an hour or more, by access logs and tab-separated logs together."""
    t, columns = Tables(spark, tables_dir), ["source_file", "host", "status", "event_time"]
    requests = _file_requests(spark, tables_dir).select(*columns).unionByName(tsv_to_requests(t.tsv_requests).select(*columns))
    return outages.site_outages(requests, t.site_files)


def hourly_status_mix_job(spark, tables_dir):
    site_files = Tables(spark, tables_dir).site_files
    return traffic.hourly_status_mix_from_files(_file_requests(spark, tables_dir), site_files)


def host_sessions_job(spark, tables_dir):
    site_files = Tables(spark, tables_dir).site_files
    return traffic.host_sessions_from_files(_file_requests(spark, tables_dir), site_files)


def referer_rankings_job(spark, tables_dir):
    t = Tables(spark, tables_dir)
    requests = parse_referer(t.log_lines.select("source_file", "line"))
    return rankings.referer_rankings_from_files(requests, t.site_files)


def top_error_paths_job(spark, tables_dir):
    site_files = Tables(spark, tables_dir).site_files
    return traffic.top_error_paths_from_files(_file_requests(spark, tables_dir), site_files)


def late_data_days_job(spark, tables_dir):
    site_files = Tables(spark, tables_dir).site_files
    return traffic.late_data_days_from_files(_file_requests(spark, tables_dir), site_files)


def approx_distinct_hosts_job(spark, tables_dir):
    site_files = Tables(spark, tables_dir).site_files
    return approx.approx_distinct_hosts(_file_requests(spark, tables_dir), site_files)


def approx_daily_distinct_hosts_job(spark, tables_dir):
    site_files = Tables(spark, tables_dir).site_files
    return approx.approx_daily_distinct_hosts(_file_requests(spark, tables_dir), site_files)


def approx_heavy_paths_job(spark, tables_dir):
    return approx.approx_heavy_paths(_site_requests(spark, tables_dir))


def approx_size_quantiles_job(spark, tables_dir):
    return approx.approx_size_quantiles(_site_requests(spark, tables_dir))


def traffic_anomaly_flags_job(spark, tables_dir):
    return detect.traffic_anomaly_flags(_site_requests(spark, tables_dir))


def bot_host_detection_job(spark, tables_dir):
    """Client kinds over the lines of registered files; a line counts once, however many sites have its file."""
    require_utc(spark)
    t = Tables(spark, tables_dir)
    registered = t.log_lines.join(t.site_files.select("source_file"), "source_file", "left_semi")
    return detect.bot_host_detection(parse_access_log(registered))


# -- quality and search -------------------------------------------------------------
def parse_quality_job(spark, tables_dir):
    require_utc(spark)
    return quality.parse_quality(Tables(spark, tables_dir).log_lines)


def quarantine_unparsed_lines_job(spark, tables_dir):
    """Unparsable lines, written to their own table and read back."""
    out = fresh_dir(spark, "quarantine")
    lines = Tables(spark, tables_dir).log_lines
    quality.quarantine_unparsed_lines(lines).select(
        "line_id", "source_file", "line_no", "line", "blank"
    ).write.parquet(out)
    return spark.read.parquet(out)


def compat_clean_differences_job(spark, tables_dir):
    require_utc(spark)
    return quality.compat_clean_differences(Tables(spark, tables_dir).log_lines)


def saved_search_hits_job(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return search.saved_search_hits(t.log_lines, t.site_files, t.saved_searches)


def read_log_tsv_job(spark, tables_dir):
    """Typed tab-separated rows in the request shape."""
    return tsv_to_requests(Tables(spark, tables_dir).tsv_requests).select(
        "row_id", "source_file", "host", "timestamp", "path", "status", "content_size",
        "event_time", "parse_ok", "line",
    )
