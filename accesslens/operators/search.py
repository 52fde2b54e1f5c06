"""Log search: ad-hoc term search and saved searches per tenant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.matching import lower_terms, matches_all, terms_literal
from accesslens.operators.sites import site_membership


def search_logs(lines: DataFrame, terms: list[str]) -> DataFrame:
    """Lines containing every term, literally and ignoring case."""
    return lines.where(matches_all(F.col("line"), terms_literal(terms)))


def tenant_lines(lines: DataFrame, site_files: DataFrame) -> DataFrame:
    """Lines of each tenant's registered files, once per tenant even if under two of its sites."""
    owners = site_membership(site_files).select("tenant", "source_file").distinct()
    return lines.join(owners, "source_file")


def search_matches(lines: DataFrame, site_files: DataFrame, searches: DataFrame) -> DataFrame:
    """One row per (saved search, matching line of its tenant): search_id, tenant, line columns.

    Searches are joined to lines on tenant; each line meets only its own
    tenant's searches, so the work is lines x searches-per-tenant.
    """
    scoped = tenant_lines(lines, site_files)
    return scoped.join(searches.select("search_id", "tenant", "terms"), "tenant").where(
        matches_all(F.col("line"), F.col("terms"))
    )


def saved_search_hits(lines: DataFrame, site_files: DataFrame, searches: DataFrame) -> DataFrame:
    """Per saved search: the number of distinct terms and of matching lines of its tenant."""
    hits = (
        search_matches(lines.select("source_file", "line"), site_files, searches)
        .groupBy("search_id")
        .agg(F.count(F.lit(1)).alias("n_matches"))
    )
    return (
        searches.select("search_id", "tenant", F.size(lower_terms(F.col("terms"))).alias("n_terms"))
        .join(hits, "search_id", "left")
        .select(
            "search_id", "tenant", F.col("n_terms").cast("int"),
            F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches"),
        )
    )


def actionable_searches(searches: DataFrame) -> DataFrame:
    """Searches with at least one non-empty, non-null term (alerts skip the rest)."""
    return searches.where(F.exists("terms", lambda t: t.isNotNull() & (t != "")))
