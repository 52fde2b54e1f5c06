"""Request counts and top-k rankings.

Counting is a grouped ``count`` (Spark pre-aggregates each partition before
the shuffle, so a hot key costs one partial row per task).  Top-k per group
uses ``row_number`` with a literal bound, which Spark plans as a window group
limit: every task keeps only its k best rows per group before the shuffle, so
no task ever receives a whole large group.  A global top-k is
``orderBy(...).limit(k)``, planned as a take-ordered merge of per-task top-k.

Ties are broken by key ascending in binary (UTF-8 byte) order, which is how
Spark compares strings, so rankings do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Report section names and their default depths.
PAGES = "top_10_pages"
FILES = "top_files"
HOSTS = "top_ip"
SECTIONS = [PAGES, FILES, HOSTS]

ENTRY_TYPE = "array<struct<name:string,value:bigint>>"


def hits_by(requests: DataFrame, key: str, groups: list[str] | None = None) -> DataFrame:
    """Requests per non-null ``key`` (within ``groups``): groups..., key, count."""
    groups = list(groups or [])
    return (
        requests.where(F.col(key).isNotNull())
        .groupBy(*groups, key)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def hits_by_path(requests: DataFrame) -> DataFrame:
    return hits_by(requests, "path")


def hits_by_page(requests: DataFrame, pattern: str = "html") -> DataFrame:
    return hits_by(requests.where(F.col("path").contains(pattern)), "path")


def hits_by_host(requests: DataFrame) -> DataFrame:
    return hits_by(requests, "host")


def missing_size_by_status(requests: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Requests without a size per status (null status its own group); every group returned."""
    groups = list(groups or [])
    return (
        requests.where(F.col("content_size").isNull())
        .groupBy(*groups, "status")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_k(counts: DataFrame, key: str, k: int, value: str = "count") -> DataFrame:
    """Global top ``k`` rows of ``counts`` by value desc, key asc: rank, key, value."""
    best = counts.orderBy(F.desc(value), F.asc(key)).limit(k)
    order = Window.orderBy(F.desc(value), F.asc(key))
    return best.select(F.row_number().over(order).alias("rank"), key, value)


def top_files(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested paths: rank, path, count."""
    return top_k(hits_by_path(requests), "path", k)


def top_pages(requests: DataFrame, k: int = 1, pattern: str = "html") -> DataFrame:
    """The ``k`` most requested paths containing ``pattern``: rank, path, count."""
    return top_k(hits_by_page(requests, pattern), "path", k)


def top_hosts(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest client hosts: rank, host, count."""
    return top_k(hits_by_host(requests), "host", k)


def rank_within(
    counts: DataFrame,
    groups: list[str],
    key: str,
    k: int,
    value: str = "count",
    limit: Column | None = None,
) -> DataFrame:
    """Top ``k`` rows per group by value desc, key asc, with a 1-based ``rank``.

    ``limit`` may lower the bound per row (for example by section) as long as
    it never exceeds ``k``; the literal ``k`` lets Spark limit each group
    before the shuffle.
    """
    order = Window.partitionBy(*groups).orderBy(F.desc(value), F.asc(key))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= limit)
    return ranked


def section_keys(requests: DataFrame, groups: list[str], pattern: str = "html", sections: list[str] = SECTIONS) -> DataFrame:
    """One row per (request, section) the request counts in: groups..., section, name.

    Paths count under top_files, hosts under top_ip, and paths containing
    ``pattern`` under top_10_pages; null keys are skipped.
    """
    path, host = F.col("path"), F.col("host")
    entries = {
        FILES: F.struct(F.lit(FILES).alias("section"), path.alias("name")),
        HOSTS: F.struct(F.lit(HOSTS).alias("section"), host.alias("name")),
        PAGES: F.when(path.contains(pattern), F.struct(F.lit(PAGES).alias("section"), path.alias("name"))),
    }
    return (
        requests.select(*groups, F.explode(F.array(*[entries[s] for s in sections])).alias("e"))
        .where(F.col("e.name").isNotNull())
        .select(*groups, "e.section", "e.name")
    )


def section_counts(requests: DataFrame, groups: list[str], pattern: str = "html", sections: list[str] = SECTIONS) -> DataFrame:
    """Requests per (groups, section, name): groups..., section, name, value."""
    keys = section_keys(requests, groups, pattern, sections)
    return keys.groupBy(*groups, "section", "name").agg(F.count(F.lit(1)).alias("value"))


def with_page_counts(counts: DataFrame, pattern: str = "html") -> DataFrame:
    """Add the page section to counts of paths and hosts: a page has the count of its path."""
    is_page = (F.col("section") == FILES) & F.col("name").contains(pattern)
    sections = F.when(is_page, F.array(F.lit(FILES), F.lit(PAGES))).otherwise(F.array("section"))
    return counts.withColumn("section", F.explode(sections))


def rank_sections(counts: DataFrame, groups: list[str], k: int = 10, pages_k: int = 1) -> DataFrame:
    """Rank section counts per (groups, section): ranks 1..k, 1..pages_k for pages."""
    bound = F.when(F.col("section") == PAGES, F.lit(pages_k)).otherwise(F.lit(k))
    ranked = rank_within(
        counts, [*groups, "section"], "name", max(k, pages_k), value="value", limit=bound
    )
    return ranked.select(*groups, "section", F.col("rank").cast("int"), "name", "value")


def section_rankings(
    requests: DataFrame,
    groups: list[str],
    k: int = 10,
    pages_k: int = 1,
    pattern: str = "html",
    sections: list[str] | None = None,
) -> DataFrame:
    """All report rankings per group from one scan: groups..., section, rank, name, value.

    Each request expands to at most three (section, name) keys, which are
    counted together (one shuffle) and ranked per (group, section).
    """
    counts = section_counts(requests, groups, pattern)
    if sections is not None:
        counts = counts.where(F.col("section").isin(sections))
    return rank_sections(counts, groups, k, pages_k)


def site_rankings(requests: DataFrame, k: int = 10, pages_k: int = 1) -> DataFrame:
    """Every site's three rankings: tenant, site, section, rank, name, value."""
    return section_rankings(requests, ["tenant", "site"], k, pages_k)


def entries_of(ranked: DataFrame, groups: list[str], section: str | None = None) -> Column:
    """Aggregate expression: a ranking's entries as an ordered array of {name, value}.

    Ranks travel with the entries and the array is sorted by them, because
    collect_list itself promises no order.
    """
    cond = F.lit(True) if section is None else (F.col("section") == section)
    collected = F.collect_list(
        F.when(cond, F.struct(F.col("rank"), F.col("name"), F.col("value")))
    )
    return F.transform(
        F.array_sort(collected),
        lambda e: F.struct(e["name"].alias("name"), e["value"].alias("value")),
    )


def ranking_entries(rankings: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """One row per (groups, section): the ranking as an ordered list of {name, value}."""
    groups = list(groups if groups is not None else ["tenant", "site"])
    return rankings.groupBy(*groups, "section").agg(
        entries_of(rankings, groups).alias("entries")
    )


def report_columns(rankings: DataFrame, groups: list[str]) -> DataFrame:
    """One report row per group with the three sections as entry arrays.

    With no groups this is a global aggregate, which yields one row with
    three empty arrays when there is nothing to rank.
    """
    return rankings.groupBy(*groups).agg(
        *[entries_of(rankings, groups, s).alias(s) for s in SECTIONS]
    )


def insights_report(requests: DataFrame, k: int = 10, pages_k: int = 1) -> DataFrame:
    """The insights report over all requests: one row of three entry arrays."""
    return report_columns(section_rankings(requests, [], k, pages_k), [])


def referer_rankings_from_files(requests: DataFrame, site_files: DataFrame, k: int = 10) -> DataFrame:
    """Per site, the ``k`` most frequent referers and the share of requests without one.

    ``requests`` carries source_file, parse_ok and referer (see
    :func:`accesslens.functions.parsing.referer_fields`); only parsed lines
    count.  Rows are counted per (source_file, referer) before the catalog
    join.  Columns: tenant, site, n_requests, n_no_referer,
    no_referer_share, rank, referer, n.  A site whose requests name no
    referer gets one row with null rank, referer and n.
    """
    from accesslens.operators.sites import site_membership

    per_file = (
        requests.where(F.col("parse_ok"))
        .groupBy("source_file", "referer")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Sites are named by non-null keys; saying so here gives both branches
    # below the same plan, so the per-site counts are shuffled once.
    members = site_membership(site_files).where(F.col("tenant").isNotNull() & F.col("site").isNotNull())
    per_site = (
        per_file.join(members, "source_file")
        .groupBy("tenant", "site", "referer")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )
    totals = per_site.groupBy("tenant", "site").agg(
        F.sum("n").cast("bigint").alias("n_requests"),
        F.coalesce(F.sum(F.when(F.col("referer").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("n_no_referer"),
    )
    # Null referers sort last, so named referers take ranks 1, 2, ...  Ranking
    # before dropping them keeps both branches on the same per-site counts,
    # whose shuffle Spark then runs once.
    order = Window.partitionBy("tenant", "site").orderBy(
        F.col("referer").isNull(), F.desc("n"), F.asc("referer")
    )
    top = (
        per_site.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .where(F.col("referer").isNotNull())
    )
    return totals.join(top, ["tenant", "site"], "left").select(
        "tenant",
        "site",
        "n_requests",
        "n_no_referer",
        (F.col("n_no_referer") / F.col("n_requests")).alias("no_referer_share"),
        F.col("rank").cast("int").alias("rank"),
        "referer",
        "n",
    )
