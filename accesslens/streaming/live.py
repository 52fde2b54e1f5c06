"""Live log processing with Structured Streaming.

Arriving logs are files dropped into a folder: line batches (Parquet with the
``log_lines`` columns, as a log shipper writes them), or the log files
themselves, as text or tab-separated.  Every job keeps a checkpoint, so it can be
stopped and restarted (or re-run after a failure) without losing or
repeating input.  There is no watermark: a late line always counts.

Sinks:

* stateless jobs (tailing, alerts) append to a Parquet file sink, whose
  commit log makes each row appear exactly once;
* live rankings keep running counts in Spark's state store (update mode) and
  merge each micro-batch's changed counts into a bounded top-k table: counts
  only grow, so the new top k always lies within the old top k plus the keys
  that changed;
* live summaries that need exact distinct counts load each micro-batch into
  the partitioned request store and recompute only the partitions (site
  days, sites) the batch touched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from accesslens.operators import rankings as R
from accesslens.operators import search, traffic
from accesslens.operators.requests import parse_access_log
from accesslens.operators.sites import site_membership
from accesslens.plans.store import LogStore, dealt_by_folder, path_exists
from accesslens.sources.files import list_log_files, read_log_files
from accesslens.sources.text import file_uri
from accesslens.sources.tsv import TSV_OPTIONS, TSV_SCHEMA, tsv_to_requests

LINE_BATCH_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


# -- sources --------------------------------------------------------------------
def line_batch_stream(spark: SparkSession, directory: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw log lines from Parquet line batches arriving in ``directory``.

    A file is cut at its row groups only, so the lines are spread evenly over tasks:
    parsing them takes far longer than reading them.
    """
    reader = spark.readStream.schema(LINE_BATCH_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(directory).hint("rebalance")


def tsv_file_stream(spark: SparkSession, directory: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of typed rows from tab-separated files arriving below ``directory``, read as by ``read_log_tsv``.

    Only whole new files are read; lines appended to a file already read
    are not seen, so writers should move finished files into place.
    """
    reader = spark.readStream.schema(TSV_SCHEMA).options(**TSV_OPTIONS).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.csv(directory).withColumn("source_file", file_uri(F.col("_metadata.file_path")))


# -- running ----------------------------------------------------------------------
def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# -- stateless jobs ------------------------------------------------------------------
def tail_logs(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every arriving line, parsed by the clean grammar, to Parquet at ``output``."""
    parsed = parse_access_log(lines).select(
        "line_id", "source_file", "line_no", "host", "timestamp", "path", "status",
        "content_size", "event_time", "parse_ok",
    )
    writer = parsed.writeStream.format("parquet").option("checkpointLocation", checkpoint).option(
        "path", output
    ).outputMode("append")
    return _start(writer, available_now)


def tail_logs_tsv(rows: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append arriving tab-separated rows, in the request shape, to Parquet at ``output``."""
    shaped = tsv_to_requests(rows).select(
        "source_file", "host", "timestamp", "path", "status", "content_size",
        "event_time", "parse_ok", "line",
    )
    writer = shaped.writeStream.format("parquet").option("checkpointLocation", checkpoint).option(
        "path", output
    ).outputMode("append")
    return _start(writer, available_now)


def live_search_alerts(
    lines: DataFrame,
    site_files: DataFrame,
    searches: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append one alert per (saved search, arriving line of its tenant) that matches.

    Searches with no non-empty term are skipped.  Lines are joined to their
    tenants and then to those tenants' searches (stream-static joins).
    """
    alerts = search.search_matches(
        lines.select("line_id", "source_file", "line"), site_files, search.actionable_searches(searches)
    ).select("search_id", "line_id", "source_file", "line")
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).option(
        "path", output
    ).outputMode("append")
    return _start(writer, available_now)


# -- live rankings --------------------------------------------------------------------
def _version_path(output: str, batch_id: int) -> str:
    return f"{output.rstrip('/')}/batch-{batch_id}"


def _newest_version(spark: SparkSession, output: str, before: int | None = None) -> str | None:
    """Folder of a live table's newest complete version, of micro-batches below ``before`` if given.

    Every micro-batch writes a version of its own and never touches earlier
    ones.  A version is complete once Spark has put its success mark there, so
    a crash at any point leaves the one before it in force.
    """
    if not path_exists(spark, output):
        return None
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(output)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in fs.listStatus(root)]
    ids = sorted((int(n.removeprefix("batch-")) for n in names if n.startswith("batch-")), reverse=True)
    wanted = (i for i in ids if before is None or i < before)
    return next((p for i in wanted if path_exists(spark, f"{(p := _version_path(output, i))}/_SUCCESS")), None)


def read_live_table(spark: SparkSession, output: str) -> DataFrame:
    """The current content of a live ranking or audit at ``output``."""
    version = _newest_version(spark, output)
    if version is None:
        raise FileNotFoundError(f"no complete version of a live table at {output}")
    return spark.read.parquet(version)


def merge_top_k(
    spark: SparkSession, updates: DataFrame, path: str, batch_id: int, groups: list[str], key: str, k: int,
    value: str = "count", limit=None,
) -> None:
    """Write micro-batch ``batch_id``'s version of the top-k table at ``path``.

    ``updates`` holds the new absolute counts of keys changed in this
    micro-batch.  Rows of the version before whose key changed are replaced by
    their new count, the union is ranked per group, and only ranks 1..k are
    kept.  A replayed micro-batch starts from the same version and gives the
    same table.
    """
    cols = [*groups, key, value]
    fresh = updates.select(*cols)
    if before := _newest_version(spark, path, batch_id):
        kept = spark.read.parquet(before).select(*cols).join(fresh, [*groups, key], "left_anti")
        fresh = kept.unionByName(fresh)
    ranked = R.rank_within(fresh, groups, key, k, value=value, limit=limit)
    ranked.select(*groups, F.col("rank").cast("int"), key, value).write.mode("overwrite").parquet(_version_path(path, batch_id))


def live_top_k(
    requests: DataFrame, key: str, k: int, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the ``k`` most frequent non-null ``key`` values of a parsed request stream."""
    spark = requests.sparkSession
    counts = requests.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_top_k(spark, batch.withColumn("_all", F.lit(0)), output, batch_id, ["_all"], key, k)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _start(writer, available_now)


def read_top_k(spark: SparkSession, output: str, key: str) -> DataFrame:
    return read_live_table(spark, output).select("rank", key, "count")


def live_site_rankings(
    lines: DataFrame, site_files: DataFrame, output: str, checkpoint: str,
    k: int = 10, pages_k: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Keep every site's three report rankings current as lines arrive."""
    spark = lines.sparkSession
    tagged = lines.join(site_membership(site_files), "source_file")
    keys = R.section_keys(parse_access_log(tagged, only=["host", "path"]), ["tenant", "site"])
    counts = keys.groupBy("tenant", "site", "section", "name").agg(F.count(F.lit(1)).alias("value"))
    bound = F.when(F.col("section") == R.PAGES, F.lit(pages_k)).otherwise(F.lit(k))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_top_k(
            spark, batch, output, batch_id, ["tenant", "site", "section"], "name", max(k, pages_k),
            value="value", limit=bound,
        )

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _start(writer, available_now)


def live_missing_size_by_status(
    lines: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the missing-size audit (requests without size per status) current."""
    spark = lines.sparkSession
    counts = R.missing_size_by_status(parse_access_log(lines, only=["status", "content_size"]))

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select("status", "count")
        if before := _newest_version(spark, output, batch_id):
            old = spark.read.parquet(before).alias("old")
            # null status is a group of its own, so match it null-safely
            same = F.col("old.status").eqNullSafe(F.col("new.status"))
            old = old.join(fresh.alias("new"), same, "left_anti")
            fresh = old.unionByName(fresh)
        fresh.write.mode("overwrite").parquet(_version_path(output, batch_id))

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _start(writer, available_now)


# -- live loading and summaries -------------------------------------------------------------
def stream_ingest_site_logs(
    lines: DataFrame, site_files: DataFrame, store: LogStore, checkpoint: str,
    on_batch=None, available_now: bool = True,
) -> StreamingQuery:
    """Load each micro-batch's registered lines into the store's partitioned request table.

    The stream is identified by its checkpoint; each micro-batch is loaded
    once (a replay after a failure adds nothing) and files loaded by other
    loads are skipped.  ``on_batch(batch_requests)`` may refresh summaries
    from the rows just loaded (see :func:`daily_traffic_updater` and
    :func:`issue_summary_updater`).
    """
    stream_id = hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:16]

    def load(batch: DataFrame, batch_id: int) -> None:
        loaded = store.ingest_stream_batch(batch, site_files, stream_id, batch_id)
        if on_batch is not None:
            on_batch(loaded)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    return _start(writer, available_now)


def follow_log_folder(
    store: LogStore, folders: dict[str, str], site_files: DataFrame, output: str, checkpoint: str,
    uploaded_as: Callable[[Column], Column] = lambda path: path, k: int = 10, pages_k: int = 1,
    files_per_trigger: int = 1000, available_now: bool = True,
) -> StreamingQuery:
    """Store the log files that arrive in ``folders`` and keep every site's rankings current at ``output``.

    ``folders`` and ``uploaded_as`` are as in :meth:`LogStore.load_log_files`.
    The stream lists new files only; each micro-batch then reads its own and
    adds them as one load.  Only then does it rank the sites that got requests,
    from the store's counts, and publish a complete table beside the one before
    it (read it with :func:`read_live_table`).  Stopped at any point, a restart
    repeats the micro-batch: a complete load stands, and the table is made again.
    """
    spark = store.spark
    stream_id = hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:16]
    site = ["tenant", "site"]

    def update(arrived: DataFrame, batch_id: int) -> None:
        names = arrived.select("format", "file").collect()  # at most files_per_trigger for each format
        files = {f: sorted({r["file"] for r in names if r["format"] == f}) for f in folders}
        if not any(files.values()):
            return
        loaded = store.ingest_stream_batch(read_log_files(spark, files, uploaded_as), site_files, stream_id, batch_id)
        touched = loaded.select(*site).distinct()
        ranked = R.rank_sections(store.ranking_counts().join(touched, site, "left_semi"), site, k, pages_k)
        if before := _newest_version(spark, output, batch_id):
            ranked = spark.read.parquet(before).join(touched, site, "left_anti").unionByName(ranked)
        ranked.write.mode("overwrite").parquet(_version_path(output, batch_id))

    arrivals = list_log_files(spark, folders, uploaded_as, stream=True, files_per_trigger=files_per_trigger)
    return _start(arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update), available_now)


def daily_traffic_updater(store: LogStore, output: str):
    """Recompute the site days a batch touched from the store; overwrite just those days."""

    def update(touched: DataFrame) -> None:
        days = touched.select("tenant", "site", "log_date").distinct().alias("d")
        req = store.requests().alias("r")
        same_day = (
            (F.col("r.tenant") == F.col("d.tenant"))
            & (F.col("r.site") == F.col("d.site"))
            & F.col("r.log_date").eqNullSafe(F.col("d.log_date"))
        )
        rows = req.join(days, same_day, "left_semi")
        (
            dealt_by_folder(traffic.daily_site_traffic(rows), "tenant", "site", "log_date")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("tenant", "site", "log_date").parquet(output)
        )

    return update


def issue_summary_updater(store: LogStore, output: str):
    """Recompute the error summary of the sites a batch touched; overwrite just those sites."""

    def update(touched: DataFrame) -> None:
        sites = touched.where(F.col("status").between(400, 599)).select("tenant", "site").distinct()
        rows = store.requests().join(sites, ["tenant", "site"], "left_semi")
        (
            traffic.issue_summary(rows).hint("rebalance", "tenant", "site")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("tenant", "site").parquet(output)
        )

    return update
