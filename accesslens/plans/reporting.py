"""Report jobs: build, save, refresh and export insights reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators import rankings as R
from accesslens.operators.reports import with_all_sections
from accesslens.plans.store import ENTRIES, LogStore

SITE = ["tenant", "site"]


def data_versions(files: DataFrame) -> DataFrame:
    """Per (tenant, site): n_files and data_version from distinct loaded file URIs."""
    return (
        files.select("tenant", "site", "source_file").distinct()
        .groupBy(*SITE)
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sha2(F.array_join(F.array_sort(F.collect_list("source_file")), "\n"), 256).alias(
                "data_version"
            ),
        )
    )


def build_reports(counts: DataFrame, versions: DataFrame, k: int = 10, pages_k: int = 1) -> DataFrame:
    """One report row per site in ``versions``: data_version, created_at and three sections.

    Rankings come from the ``counts`` that the store keeps; a site without
    any rankable request gets three empty sections.
    """
    sections = R.report_columns(R.rank_sections(counts.join(versions, SITE, "left_semi"), SITE, k, pages_k), SITE)
    return with_all_sections(
        versions.select(*SITE, "data_version").join(sections, SITE, "left")
    ).select(
        "data_version",
        F.current_timestamp().alias("created_at"),
        *[F.col(s).cast(ENTRIES).alias(s) for s in R.SECTIONS],
        *SITE,
    )


def run_site_reports(store: LogStore, lines: DataFrame, site_files: DataFrame) -> DataFrame:
    """The insights job for every registered site, from raw lines to saved reports.

    Loads new files into the store (parsed once), ranks every site from the
    stored counts, and replaces each site's saved report, stamped with its
    data_version.  Returns the unregistered
    files found while loading.
    """
    unregistered = store.ingest(lines, site_files)
    # One row per site, kept because reports ask for it twice and it takes a read of every site's list of files.
    versions = data_versions(store.loaded_files()).checkpoint(eager=True)
    store.save_reports(build_reports(store.ranking_counts(), versions))
    return unregistered


def refresh_reports(
    store: LogStore, lines: DataFrame, site_files: DataFrame, saved: DataFrame
) -> DataFrame:
    """Recompute reports only for sites whose saved report is missing or stale.

    Files the store lacks are loaded first, so only their lines are read and
    parsed.  A site is current when a saved report carries its data_version.
    Stale and missing sites are ranked from the stored counts and their
    reports are written to the store, replacing earlier ones; current
    reports and other sites are left untouched.  Returns one row per site
    with lines: tenant, site, data_version, refreshed, n_top_files.
    """
    store.ingest(lines, site_files)
    versions = data_versions(store.loaded_files())
    current = saved.join(versions.select(*SITE, "data_version"), [*SITE, "data_version"], "left_semi")
    best = current.groupBy(*SITE).agg(
        F.max(F.struct("created_at", "report_id", F.size(F.coalesce("top_files", F.array()))
                       .alias("n"))).alias("_b")
    ).select(*SITE, F.col("_b.n").alias("n_top_files"))
    stale = versions.join(best, SITE, "left_anti").checkpoint(eager=True)
    store.save_reports(build_reports(store.ranking_counts(), stale))
    written = store.reports().join(stale.select(*SITE), SITE, "left_semi").select(
        *SITE, F.size("top_files").alias("n_top_files")
    )
    kept = versions.join(best, SITE).select(*SITE, "data_version", F.lit(False).alias("refreshed"), "n_top_files")
    redone = stale.select(*SITE, "data_version").join(written, SITE, "left").select(
        *SITE, "data_version", F.lit(True).alias("refreshed"), F.coalesce("n_top_files", F.lit(0)).alias("n_top_files")
    )
    return kept.unionByName(redone).select(
        *SITE, "data_version", "refreshed", F.col("n_top_files").cast("int")
    )


def replace_uploads(store: LogStore, lines: DataFrame, site_files: DataFrame) -> DataFrame:
    """Take in a round of uploads, some under the names of loaded files, and renew the reports they concern.

    A file whose lines differ from those loaded is loaded again in place of
    them, and new files are added; then the reports of just their sites are
    written anew.  Returns one row per (tenant, site, source_file) in the store:
    n_lines, n_parsed, replaced and report_refreshed.
    """
    store.ingest(lines, site_files, replace_changed=True)
    # One row per file, kept because the reports and the result ask for it several times.
    files = store.loaded_files().checkpoint(eager=True)
    replaced = files.where(F.col("load_id") == store.latest_load)
    sites = replaced.select(*SITE).distinct()
    store.save_reports(build_reports(store.ranking_counts(), data_versions(files.join(sites, SITE, "left_semi"))))
    marked = replaced.select(*SITE, "source_file", F.lit(True).alias("_replaced"))
    return (
        store.requests().groupBy(*SITE, "source_file")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if("parse_ok").alias("n_parsed"))
        .join(marked, [*SITE, "source_file"], "left")
        .join(sites.withColumn("_refreshed", F.lit(True)), SITE, "left")
        .select(
            *SITE, "source_file", "n_lines", "n_parsed",
            F.coalesce("_replaced", F.lit(False)).alias("replaced"),
            F.coalesce("_refreshed", F.lit(False)).alias("report_refreshed"),
        )
    )


def write_report_json(reports: DataFrame, path: str, keys: list[str]) -> None:
    """Write one JSON document per key (partition) with all three sections.

    A null or missing section is written as an empty list; rewriting a key
    replaces its earlier document and leaves other keys alone.
    """
    (
        with_all_sections(reports)
        .select(*R.SECTIONS, *keys)
        .repartition(*keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .json(path)
    )


def read_report_json(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Read report documents back with a fixed schema; a missing section reads as empty."""
    schema = ", ".join([f"{s} array<struct<name:string,value:bigint>>" for s in R.SECTIONS] + [f"{k} string" for k in keys])
    return with_all_sections(spark.read.schema(schema).json(path))


def write_single_report(report: DataFrame, path: str) -> None:
    """Write a one-row report as a single JSON document, replacing an earlier one."""
    with_all_sections(report).select(*R.SECTIONS).coalesce(1).write.mode("overwrite").json(path)
