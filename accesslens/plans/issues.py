"""Daily export of error requests to an issue tracker, as JSON documents.

An issue is one (tenant, site, status, path).  The exported documents are also
the record of what the tracker knows: each carries the issue's running total, so
an export reads them and the new days alone.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accesslens.operators.requests import error_requests
from accesslens.plans.store import path_exists, read_or_empty

ISSUE = ["tenant", "site", "status", "path"]
DOCUMENT = "tenant string, site string, status int, path string, action string, n_new long, n_total long, first_seen timestamp, log_date date, export_id string"
DAYS = "log_date date, export_id string"


def read_issues(spark: SparkSession, root: str) -> DataFrame:
    """All exported documents: one for each issue and day."""
    if not path_exists(spark, f"{root}/documents"):
        return spark.createDataFrame([], DOCUMENT)
    done = read_or_empty(spark, f"{root}/exported_days", spark.createDataFrame([], DAYS).schema).select("export_id").distinct()
    return spark.read.schema(DOCUMENT).json(f"{root}/documents").join(done, "export_id", "left_semi")


def export_issues(requests: DataFrame, root: str, until: dt.date | None = None) -> None:
    """Export the issues of every day not exported yet, in order of the days.

    ``until`` is the last day to take; without it, requests that have no date
    follow as one last export.  An issue is opened by its first document and
    updated by later ones.  Each document tells its new requests, its total so far
    and when the issue was first seen.  One file lists an export's days and puts it
    in force; an export that broke off before that is made again.
    """
    spark, export_id = requests.sparkSession, uuid.uuid4().hex
    schema = spark.createDataFrame([], DAYS).schema
    exported = read_or_empty(spark, f"{root}/exported_days", schema).select(F.col("log_date").alias("_day"))
    errors = error_requests(requests)
    if until is not None:
        errors = errors.where(F.col("log_date") <= F.lit(until))
    daily = errors.groupBy(*ISSUE, "log_date").agg(F.count(F.lit(1)).alias("n_new"), F.min("event_time").alias("_first"))
    daily = daily.join(exported.distinct(), F.col("log_date").eqNullSafe(F.col("_day")), "left_anti")
    known = read_issues(spark, root).groupBy(*[F.col(c).alias(f"_{c}") for c in ISSUE]).agg(F.max("n_total").alias("_total"), F.min("first_seen").alias("_seen"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ISSUE]
    so_far = Window.partitionBy(*ISSUE).orderBy(F.col("log_date").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    documents = daily.join(known, same, "left").select(
        *ISSUE,
        F.when(F.col("_total").isNull() & (F.count(F.lit(1)).over(so_far) == 1), "open").otherwise("update").alias("action"),
        "n_new",
        (F.coalesce("_total", F.lit(0)) + F.sum("n_new").over(so_far)).alias("n_total"),
        F.least("_seen", F.min("_first").over(so_far)).alias("first_seen"),
        "log_date",
        F.lit(export_id).alias("export_id"),
    )
    documents.write.mode("append").partitionBy("log_date", "export_id").json(f"{root}/documents")
    written = spark.read.schema(DOCUMENT).json(f"{root}/documents").where(F.col("export_id") == export_id)
    written.select("log_date", "export_id").distinct().coalesce(1).write.mode("append").parquet(f"{root}/exported_days")
