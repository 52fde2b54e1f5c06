"""Approximate site statistics with stated error bounds.

These answer dashboard questions cheaply at any scale: distinct hosts with a
HyperLogLog++ sketch, size percentiles with a Greenwald-Khanna style
summary, and heavy paths from partially aggregated counts.  All sketches are
built per task and merged in the shuffle, so no group is materialised whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.sites import site_membership

SITE = ["tenant", "site"]

# Binary logarithm of the distinct-count sketch's size.  At 2^14 its relative standard
# deviation is 0.8%, and small groups are counted exactly; the dashboard promises 5%.
DISTINCT_LOG_K = 14
# Accuracy of the percentile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_hosts(requests: DataFrame, site_files: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Estimated distinct non-null hosts per site, and per column of ``by``.

    Parsed lines are sketched per source file; only the sketches meet the
    catalog and are merged per site.
    """
    per_file = requests.groupBy("source_file", *by).agg(
        F.hll_sketch_agg("host", F.lit(DISTINCT_LOG_K)).alias("hosts")
    )
    merged = F.hll_union_agg("hosts")
    return (
        per_file.join(site_membership(site_files), "source_file")
        .groupBy(*SITE, *by)
        .agg(F.hll_sketch_estimate(merged).cast("double").alias("n_hosts_est"))
    )


def approx_daily_distinct_hosts(requests: DataFrame, site_files: DataFrame) -> DataFrame:
    """Estimated distinct non-null hosts per site and day (null day its own group)."""
    return approx_distinct_hosts(requests, site_files, ("log_date",))


def approx_size_quantiles(requests: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per site with sizes: n_sizes and the 50th, 95th and 99th percentile size.

    Each percentile is an observed size whose rank is within n / accuracy of
    the exact rank.
    """
    q = F.percentile_approx("content_size", [0.5, 0.95, 0.99], accuracy)
    return (
        requests.where(F.col("content_size").isNotNull())
        .groupBy(*SITE)
        .agg(F.count(F.lit(1)).alias("n_sizes"), q.alias("_q"))
        .select(
            *SITE,
            "n_sizes",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p95"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_heavy_paths(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Per site, the paths taking at least ``share`` of its requests with a path.

    Counts come from a partially aggregated grouped count, so they are exact
    (well within any error bound); the site totals are a second small
    aggregate joined back on the site key.
    """
    with_path = requests.where(F.col("path").isNotNull())
    counts = with_path.groupBy(*SITE, "path").agg(F.count(F.lit(1)).alias("_n"))
    totals = with_path.groupBy(*SITE).agg(F.count(F.lit(1)).alias("_total"))
    return (
        counts.join(totals, SITE)
        .where(F.col("_n") >= F.lit(share) * F.col("_total"))
        .select(*SITE, "path", F.col("_n").cast("double").alias("count_est"))
    )
