"""Behavioural detection: unusual site hours and automated clients.

Both are rule-based and fully declarative.  Hourly traffic per site is a
small table (sites x hours), so the per-site baseline is a window over it;
client features are one grouped aggregate over the requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accesslens.operators.requests import is_error

SITE = ["tenant", "site"]

# Agent text that self-identifies automated clients (matched case-insensitively).
BOT_AGENT_PATTERN = r"(?i)(bot|crawl|spider|slurp|curl|wget|python-requests|httpclient|scrapy)"
# The last double-quoted field of a combined-format line: the user agent.
AGENT_RE = r'(?s)"((?:[^"\\]++|\\.)*+)"\s*$'


def site_hourly_traffic(requests: DataFrame) -> DataFrame:
    """Requests and errors per (tenant, site, hour), hours from parsed event times."""
    return (
        requests.where(F.col("event_time").isNotNull())
        .groupBy(*SITE, F.date_trunc("hour", "event_time").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count(F.when(is_error(F.col("status")), 1)).alias("n_errors"),
        )
    )


def traffic_anomaly_flags(requests: DataFrame, z: float = 3.0, min_requests: int = 20) -> DataFrame:
    """Flag site hours whose volume or error rate departs from the site's normal.

    The normal pattern of a site is learned from its own active hours: the
    mean and standard deviation of hourly requests, and its overall error
    rate.  An hour is a traffic anomaly when its volume is more than ``z``
    standard deviations from the mean, and an error anomaly when it has at
    least ``min_requests`` requests and its error rate exceeds the site rate
    by more than ``z`` binomial standard errors.
    """
    hourly = site_hourly_traffic(requests)
    site = Window.partitionBy(*SITE)
    with_base = (
        hourly.withColumn("mean_requests", F.avg("n_requests").over(site))
        .withColumn("sd_requests", F.coalesce(F.stddev_pop("n_requests").over(site), F.lit(0.0)))
        .withColumn("site_error_rate", F.sum("n_errors").over(site) / F.sum("n_requests").over(site))
    )
    rate = F.col("n_errors") / F.col("n_requests")
    p = F.col("site_error_rate")
    se = F.sqrt(p * (1 - p) / F.col("n_requests"))
    z_req = F.when(
        F.col("sd_requests") > 0, (F.col("n_requests") - F.col("mean_requests")) / F.col("sd_requests")
    ).otherwise(F.lit(0.0))
    z_err = F.when(se > 0, (rate - p) / se).otherwise(F.lit(0.0))
    return with_base.select(
        *SITE,
        "hour",
        "n_requests",
        "n_errors",
        rate.alias("error_rate"),
        F.col("mean_requests").alias("expected_requests"),
        z_req.alias("z_requests"),
        z_err.alias("z_errors"),
        (F.abs(z_req) > z).alias("traffic_anomaly"),
        ((F.col("n_requests") >= min_requests) & (z_err > z)).alias("error_anomaly"),
    ).where(F.col("traffic_anomaly") | F.col("error_anomaly"))


def bot_host_detection(requests: DataFrame, min_requests: int = 5) -> DataFrame:
    """Classify each client host as ``bot`` or ``person`` from its behaviour.

    Features per host: self-declared bot agents, robots.txt fetches, HEAD
    requests, missing referers, error share and request rate per active
    minute (distinct minutes are sketched, so a very busy host stays cheap).
    A host is a bot when its agent says so, it fetched robots.txt, or it is
    busy (``min_requests`` or more) and either requests faster than 30 per
    active minute or sends almost never a referer with mostly HEAD or error
    responses.
    """
    agent = F.regexp_extract(F.col("line"), AGENT_RE, 1)
    has_agent = F.col("line").rlike(r'"\s+\d{3}\s+\S+\s+".*"\s*$')
    feats = (
        requests.where(F.col("host").isNotNull() & F.col("parse_ok"))
        .select(
            "host",
            "status",
            F.when(has_agent, agent).alias("agent"),
            F.col("path"),
            F.regexp_extract(F.col("line"), r'"\s*(\S+)', 1).alias("method_token"),
            F.date_trunc("minute", "event_time").alias("minute"),
        )
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count(F.when(F.col("agent").rlike(BOT_AGENT_PATTERN), 1)).alias("n_bot_agent"),
            F.count(F.when(F.col("path").startswith("/robots.txt"), 1)).alias("n_robots"),
            F.count(F.when(F.upper("method_token") == "HEAD", 1)).alias("n_head"),
            F.count(F.when(F.col("agent").isNull(), 1)).alias("n_no_agent"),
            F.count(F.when(is_error(F.col("status")), 1)).alias("n_errors"),
            F.approx_count_distinct("minute", 0.02).alias("active_minutes"),
            F.approx_count_distinct("path", 0.02).alias("distinct_paths"),
        )
    )
    per_min = F.col("n_requests") / F.greatest(F.col("active_minutes"), F.lit(1))
    busy = F.col("n_requests") >= min_requests
    reason = (
        F.when(F.col("n_bot_agent") > 0, "agent")
        .when(F.col("n_robots") > 0, "robots.txt")
        .when(busy & (per_min > 30), "rate")
        .when(
            busy
            & (F.col("n_no_agent") == F.col("n_requests"))
            & ((F.col("n_head") + F.col("n_errors")) > 0.5 * F.col("n_requests")),
            "probing",
        )
    )
    return feats.select(
        "host",
        "n_requests",
        "n_bot_agent",
        "n_robots",
        "n_head",
        "n_errors",
        per_min.alias("requests_per_active_minute"),
        F.col("distinct_paths").cast("bigint").alias("distinct_paths_est"),
        F.when(reason.isNotNull(), "bot").otherwise("person").alias("kind"),
        reason.alias("reason"),
    )
