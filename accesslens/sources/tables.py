"""Stored input tables, one Parquet dataset per name under a folder.

The tables follow the layout a log-analytics service keeps:

* ``log_lines``: one row per raw line of an uploaded file
  (line_id, source_file, line_no, line, received_at);
* ``tsv_requests``: typed rows of tab-separated logs;
* ``site_files``: the upload catalog (tenant, site, source_file, ...);
* ``accounts``, ``saved_reports``, ``saved_searches``, ``purge_requests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; scans prune columns and push filters."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the named tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
