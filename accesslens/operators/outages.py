"""Times when a site answered nobody, whether it failed or fell silent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accesslens.operators.sites import site_membership


def site_outages(requests: DataFrame, site_files: DataFrame, minutes: int = 60) -> DataFrame:
    """Per site, each time of at least ``minutes`` between two answered requests without one in between.

    ``requests`` need source_file, host, status and event_time; a status below 500
    is an answer, 500 to 599 a failure.  Returns tenant, site, last_answered,
    next_answered, and the requests (n_failed) and hosts (n_hosts) that failed
    meanwhile.  A site's history is ordered by its hours, not its requests: no
    outage of an hour or more lies within one hour of the clock.
    """
    if minutes < 60:
        raise ValueError("minutes must be at least 60, as each hour is looked at as a whole")
    site = ["tenant", "site"]
    answered, failed = F.col("status") < 500, F.col("status").between(500, 599)
    hour = F.floor(F.unix_seconds("event_time") / 3600).alias("hour")
    known = requests.where((answered | failed) & F.col("event_time").isNotNull())
    members = site_membership(site_files)

    time = F.when(answered, F.col("event_time"))
    per_file = known.groupBy("source_file", hour).agg(F.min(time).alias("first"), F.max(time).alias("last"))
    hours = per_file.join(members, "source_file").groupBy(*site, "hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    earlier = Window.partitionBy(*site).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*site).orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("before", F.last("last", True).over(earlier)).withColumn("after", F.last("first", True).over(later))

    long_enough = F.unix_micros("first") - F.unix_micros("before") >= minutes * 60_000_000
    outages = hours.where(long_enough).select(*site, F.col("before").alias("last_answered"), F.col("first").alias("next_answered"))

    failures = known.where(failed).groupBy("source_file", hour, "event_time", "host").agg(F.count(F.lit(1)).alias("n"))
    at = F.col("event_time")
    # The answer before a failure is the hour's last one, or that of an earlier hour.  Failures between two answers of one hour have none.
    previous = F.when(at > F.col("last"), F.col("last")).when(F.col("first").isNull() | (at < F.col("first")), F.col("before"))
    placed = failures.join(members, "source_file").join(hours, [*site, "hour"]).withColumn("last_answered", previous)
    per_host = placed.where("last_answered is not null").groupBy(*site, "last_answered", "host").agg(F.sum("n").alias("n"))
    counts = per_host.groupBy(*site, "last_answered").agg(F.sum("n").alias("n_failed"), F.count("host").alias("n_hosts"))
    return outages.join(counts, [*site, "last_answered"], "left").select(
        *site, "last_answered", "next_answered", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_failed", "n_hosts")]
    )
