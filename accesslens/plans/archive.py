"""Long-term archive of whole days of loaded requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators.requests import total_size
from accesslens.plans.store import REQUESTS_SCHEMA


def archive_logs(requests: DataFrame, path: str, start: dt.date, end: dt.date) -> None:
    """Copy whole days with log_date in [start, end) to ``path``.

    The archive is zstd-compressed Parquet partitioned by tenant, site and
    log_date.  Dynamic partition overwrite replaces exactly the archived
    days, so archiving again (say after late data) gives the same archive
    and leaves other days alone.  Rows without a date are never archived.
    """
    days = requests.where(
        (F.col("log_date") >= F.lit(start)) & (F.col("log_date") < F.lit(end))
    )
    (
        days.select(*[f.name for f in REQUESTS_SCHEMA.fields])
        # one task per site-day where it fits; adaptive execution splits hot days
        .hint("rebalance", "tenant", "site", "log_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("tenant", "site", "log_date")
        .parquet(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REQUESTS_SCHEMA).parquet(path)


def archive_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per archived (tenant, site, log_date): rows, distinct files and bytes."""
    return read_archive(spark, path).groupBy("tenant", "site", "log_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("source_file").alias("n_files"),
        total_size(F.col("content_size")).alias("bytes_sum"),
    )
