"""Session helpers: shared work folders and time-zone checks."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a folder under the session's warehouse directory
    (``spark.sql.warehouse.dir``, where tables live and so reachable by every
    executor) is used and registered as the checkpoint folder.  Jobs put
    written tables and stream checkpoints here, so lost executors can be
    replaced and lineage can be cut with ``DataFrame.checkpoint``.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = f"{warehouse.rstrip('/')}/_accesslens_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def require_utc(spark: SparkSession) -> None:
    """Dates and rendered times are defined in UTC; refuse other session zones."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    if tz not in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        raise ValueError(f"spark.sql.session.timeZone must be UTC, not {tz!r}")
