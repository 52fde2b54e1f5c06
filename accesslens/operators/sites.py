"""Tenants, sites and their files.

A site is identified by the exact pair (tenant, site); a tenant is an
account e-mail.  The upload catalog (``site_files``) registers files under
sites, and a raw line belongs to every (tenant, site) that registered its
file, however often that registration was repeated.  Lines of files nobody
registered belong to no site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.requests import parse_access_log, with_log_date

SITE_KEY = ["tenant", "site"]


def site_membership(site_files: DataFrame) -> DataFrame:
    """Distinct (tenant, site, source_file) registrations."""
    return site_files.select("tenant", "site", "source_file").distinct()


def tag_sites(lines: DataFrame, site_files: DataFrame) -> DataFrame:
    """Lines of registered files, one row per (tenant, site, line).

    An inner equi-join on source_file with the de-duplicated catalog.  The
    catalog grows with the number of files, not lines; Spark broadcasts it
    only when its measured size is under the broadcast threshold, and uses a
    shuffle join (with adaptive skew splitting for very large files) beyond.
    """
    return lines.join(site_membership(site_files), "source_file")


def site_requests(lines: DataFrame, site_files: DataFrame) -> DataFrame:
    """Registered lines, parsed by the clean grammar, with tenant, site and log_date."""
    return with_log_date(parse_access_log(tag_sites(lines, site_files)))


def select_site(requests: DataFrame, tenant: str, site: str) -> DataFrame:
    """All rows of one exact (tenant, site); on a table partitioned by them this prunes files."""
    return requests.where((F.col("tenant") == F.lit(tenant)) & (F.col("site") == F.lit(site)))


def tenant_logs(requests: DataFrame, tenant: str) -> DataFrame:
    """All rows of one tenant across its sites."""
    return requests.where(F.col("tenant") == F.lit(tenant))


def first_registration(site_files: DataFrame) -> DataFrame:
    """The (tenant, site) of the catalog row with the smallest file_id, as a one-row DataFrame."""
    return site_files.orderBy("file_id").limit(1).select("tenant", "site")


def site_catalog(site_files: DataFrame, lines: DataFrame) -> DataFrame:
    """One manifest row per distinct (tenant, site, source_file).

    Repeated registrations merge into n_registrations with the first and last
    upload time; has_lines says whether any line of the file has arrived.
    """
    arrived = lines.select("source_file").distinct().withColumn("has_lines", F.lit(True))
    return (
        site_files.groupBy("tenant", "site", "source_file")
        .agg(
            F.count(F.lit(1)).alias("n_registrations"),
            F.min("uploaded_at").alias("first_uploaded_at"),
            F.max("uploaded_at").alias("last_uploaded_at"),
        )
        .join(arrived, "source_file", "left")
        .select(
            "tenant", "site", "source_file", "n_registrations", "first_uploaded_at",
            "last_uploaded_at", F.coalesce("has_lines", F.lit(False)).alias("has_lines"),
        )
    )


def merge_catalog(manifest: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``manifest``, both shaped like :func:`site_catalog`.

    Keys are (tenant, site, source_file).  A key present on both sides keeps
    the larger registration count, the earlier first and the later last upload
    time, and has_lines if either side has it, so merging the same catalog
    again changes nothing.
    """
    key = ["tenant", "site", "source_file"]
    m = manifest.alias("m")
    u = updates.alias("u")
    return m.join(u, key, "full_outer").select(
        *key,
        F.greatest("m.n_registrations", "u.n_registrations").alias("n_registrations"),
        F.least("m.first_uploaded_at", "u.first_uploaded_at").alias("first_uploaded_at"),
        F.greatest("m.last_uploaded_at", "u.last_uploaded_at").alias("last_uploaded_at"),
        (F.coalesce("m.has_lines", F.lit(False)) | F.coalesce("u.has_lines", F.lit(False))).alias(
            "has_lines"
        ),
    )


def catalog_audit(site_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files with a catalog problem: unregistered, never arrived, or registered twice.

    One row per source_file that has no catalog row, or no line, or more than
    one catalog row for the same (tenant, site).
    """
    per_pair = site_files.groupBy("source_file", "tenant", "site").agg(
        F.count(F.lit(1)).alias("_n")
    )
    registered = per_pair.groupBy("source_file").agg(
        F.sum("_n").alias("n_registrations"),
        F.count(F.lit(1)).alias("n_sites"),
        F.max("_n").alias("_max_per_pair"),
    )
    arrived = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines"))
    both = registered.join(arrived, "source_file", "full_outer").select(
        "source_file",
        F.coalesce("n_registrations", F.lit(0)).cast("bigint").alias("n_registrations"),
        F.coalesce("n_sites", F.lit(0)).cast("bigint").alias("n_sites"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("_max_per_pair", F.lit(0)).alias("_max_per_pair"),
    )
    issue = (
        F.when(F.col("n_registrations") == 0, "unregistered")
        .when(F.col("n_lines") == 0, "never_arrived")
        .when(F.col("_max_per_pair") > 1, "registered_twice")
    )
    return both.withColumn("issue", issue).where(F.col("issue").isNotNull()).drop("_max_per_pair")


def site_name_collisions(site_files: DataFrame) -> DataFrame:
    """Site names registered by two or more tenants, with those tenants sorted."""
    return (
        site_files.groupBy("site")
        .agg(
            F.count_distinct("tenant").alias("n_tenants"),
            F.count_distinct("source_file").alias("n_files"),
            F.array_sort(F.collect_set("tenant")).alias("tenants"),
        )
        .where(F.col("n_tenants") >= 2)
    )


def site_inventory(requests: DataFrame, site_files: DataFrame) -> DataFrame:
    """Each site's loaded files with line counts and time span.

    ``requests`` are parsed lines with their source_file; they are counted per
    file before the catalog joins in.
    """
    per_file = requests.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("parse_ok"), 1)).alias("n_parsed"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    return per_file.join(site_membership(site_files), "source_file").select(
        "tenant", "site", "source_file", "n_lines", "n_parsed", "first_time", "last_time"
    )


def account_sites(accounts: DataFrame, site_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per account: distinct site names, distinct registered files and lines of its sites."""
    per_file = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("_n"))
    members = site_membership(site_files)
    per_tenant = members.groupBy("tenant").agg(
        F.count_distinct("site").alias("n_sites"),
        F.count_distinct("source_file").alias("n_files"),
    )
    lines_per_tenant = (
        members.join(per_file, "source_file").groupBy("tenant").agg(F.sum("_n").alias("n_lines"))
    )
    return (
        accounts.select("account_id", "email")
        .join(per_tenant, F.col("email") == F.col("tenant"), "left")
        .drop("tenant")
        .join(lines_per_tenant, F.col("email") == F.col("tenant"), "left")
        .select(
            "account_id",
            "email",
            F.coalesce("n_sites", F.lit(0)).cast("bigint").alias("n_sites"),
            F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
            F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        )
    )


def site_files_with_lines(lines: DataFrame, site_files: DataFrame) -> DataFrame:
    """Distinct (tenant, site, source_file) registrations whose file has at least one line."""
    arrived = lines.select("source_file").distinct()
    return site_membership(site_files).join(arrived, "source_file", "left_semi")


def site_data_version(lines: DataFrame, site_files: DataFrame) -> DataFrame:
    """Each site's data version: SHA-256 of its loaded file URIs.

    The URIs (distinct, with at least one line) are sorted in binary order,
    joined by a newline and hashed as UTF-8.  The collected list holds one
    entry per file of a site, so it grows with files, never with lines.
    """
    return (
        site_files_with_lines(lines, site_files)
        .groupBy("tenant", "site")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sha2(F.array_join(F.array_sort(F.collect_list("source_file")), "\n"), 256).alias(
                "data_version"
            ),
        )
    )


def rankings_by_file(
    requests: DataFrame,
    owners: DataFrame,
    groups: list[str],
    k: int = 10,
    pages_k: int = 1,
    sections: list[str] | None = None,
) -> DataFrame:
    """Report rankings per owner group, counting keys per source file first.

    ``requests`` are parsed requests with ``source_file``; ``owners`` maps
    source_file to the ``groups`` columns (for example tenant and site).
    Keys are counted per file (partially aggregated in each task), and only
    those per-file counts are joined to the owners and summed, so the
    request rows never cross a shuffle; this matters when the catalog is too
    large to broadcast.  A file owned by two groups counts in both.
    """
    from accesslens.operators import rankings

    per_file = rankings.section_counts(requests, ["source_file"])
    if sections is not None:
        per_file = per_file.where(F.col("section").isin(sections))
    per_group = (
        per_file.join(owners.select(*groups, "source_file").distinct(), "source_file")
        .groupBy(*groups, "section", "name")
        .agg(F.sum("value").cast("bigint").alias("value"))
    )
    return rankings.rank_sections(per_group, groups, k, pages_k)


def site_rankings_by_file(
    lines: DataFrame, site_files: DataFrame, k: int = 10, pages_k: int = 1
) -> DataFrame:
    """Every site's three report rankings, straight from raw lines.

    Same result as ``site_rankings(site_requests(lines, site_files))``, with
    keys counted per file before they meet the catalog (see
    :func:`rankings_by_file`).
    """
    parsed = parse_access_log(lines.select("source_file", "line"))
    return rankings_by_file(parsed, site_files, ["tenant", "site"], k, pages_k)
