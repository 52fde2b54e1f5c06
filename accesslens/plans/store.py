"""The shared store: parsed requests and saved reports of every tenant's sites.

Layout under one root folder (on storage every executor can reach):

* ``requests/``: parsed requests, Parquet, partitioned by load, tenant, site and
  log_date, so a load, a site or a day is read by partition pruning alone;
* ``loaded_files/``: which load brought which file, with a fingerprint of its
  content; it makes loading idempotent without rescanning the requests;
* ``ranking_counts/``: requests per file and path or host, counted once when a
  file is loaded, from which all rankings are made;
* ``replaced_files/``: files whose rows of an earlier load no longer count;
* ``finished_loads/``: one row for each load that is complete;
* ``archive/``: old days in compact form, and ``retired_days/``: up to which day
  each load's rows count there and no longer in ``requests``;
* ``reports/``: one saved report per site, Parquet, partitioned by tenant
  and site and replaced site by site with dynamic partition overwrite.

A load writes its rows under an id of its own and adds the one row of
``finished_loads`` last.  Reads take only rows of finished loads, so a load
takes effect as a whole: one that broke off anywhere leaves nothing to see, and
the next one loads its files again.  The store assumes one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.operators import rankings as R
from accesslens.operators.requests import parse_access_log, with_log_date
from accesslens.operators.sites import site_membership
from accesslens.session import shared_dir
from accesslens.sources.files import TEXT, list_log_files, read_log_files

ENTRY = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.LongType())])
ENTRIES = T.ArrayType(ENTRY)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("host", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_size", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("parse_ok", T.BooleanType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("tenant", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("log_date", T.DateType()),
    ]
)
REQUEST_COLUMNS = [f.name for f in REQUESTS_SCHEMA.fields]

SITE_DAY = ["tenant", "site", "log_date"]

#: Requests as stored: with the kind of their file, and the load that brought them.
STORED_SCHEMA = T.StructType(
    [f for f in REQUESTS_SCHEMA.fields if f.name not in SITE_DAY]
    + [T.StructField("format", T.StringType())]
    + [f for f in REQUESTS_SCHEMA.fields if f.name in SITE_DAY]
    + [T.StructField("load_id", T.StringType())]
)

FILE_KEY = ["source_file", "format"]

LOADED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("loaded_by", T.StringType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("tenant", T.StringType()),
        T.StructField("site", T.StringType()),
    ]
)

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("tenant", T.StringType()),
        T.StructField("site", T.StringType()),
    ]
)

REPLACED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("replaced_by", T.StringType()),
    ]
)

FINISHED_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("loaded_by", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

ARCHIVE_SCHEMA = T.StructType(
    [f for f in STORED_SCHEMA.fields if f.name not in SITE_DAY]
    + [f for f in STORED_SCHEMA.fields if f.name in SITE_DAY]
    + [T.StructField("retire_id", T.StringType())]
)

RETIRED_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("before", T.DateType()),
        T.StructField("retire_id", T.StringType()),
    ]
)

UNREGISTERED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("load_id", T.StringType()),
    ]
)

# Who loaded a file: a whole-file batch load, or the id of one stream.
BATCH_LOAD = "batch"

REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("data_version", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("top_10_pages", ENTRIES),
        T.StructField("top_files", ENTRIES),
        T.StructField("top_ip", ENTRIES),
        T.StructField("tenant", T.StringType()),
        T.StructField("site", T.StringType()),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORTS_SCHEMA.fields]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        # With the limit Spark knows that nothing is there, and leaves out joins with it.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(path)


def dealt_by_folder(rows: DataFrame, *folders: str) -> DataFrame:
    """A table of few rows for each of many folders, dealt out so that many tasks write the folders.

    Adaptive execution would put such rows in one task for their small size, and it would
    write thousands of files one after another.
    """
    return rows.repartition(2 * rows.sparkSession.sparkContext.defaultParallelism, *folders)


def _ddl_type(kind: T.DataType) -> str:
    return kind.simpleString()


def fingerprints(lines: DataFrame) -> DataFrame:
    """Per file, a value that changes with its content: its number of lines and a sum of their hashes.

    Each line is hashed with its number, so the order of rows does not matter.
    """
    total = F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)"))
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.concat_ws("/", F.count(F.lit(1)), total).alias("fingerprint")
    )


class LogStore:
    """Parsed requests, loaded-file manifest and saved reports under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        shared_dir(spark)  # makes sure DataFrame.checkpoint has a folder
        self.root = root.rstrip("/")
        self.latest_load: str | None = None  # the last load made through this object
        tag = hashlib.sha1(self.root.encode("utf-8")).hexdigest()[:16]
        # Per table of site rows: its name when registered, its columns and its partitions.
        self._tables = {
            "requests": (f"accesslens_requests_{tag}", STORED_SCHEMA, ["load_id", *SITE_DAY]),
            "archive": (f"accesslens_archive_{tag}", ARCHIVE_SCHEMA, ["retire_id", *SITE_DAY]),
            "ranking_counts": (f"accesslens_counts_{tag}", COUNTS_SCHEMA, ["tenant", "site"]),
            "loaded_files": (f"accesslens_loaded_{tag}", LOADED_SCHEMA, ["tenant", "site"]),
            "reports": (f"accesslens_reports_{tag}", REPORTS_SCHEMA, ["tenant", "site"]),
        }

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        return read_or_empty(self.spark, self._path(table), schema)

    def _append(self, rows: DataFrame, table: str, *partitions: str) -> None:
        """Add ``rows`` to a table.  A leading partition ``name=value`` holds for all rows, which then lack that column."""
        shared = [p for p in partitions if "=" in p]
        varying = partitions[len(shared) :]
        writer = rows.write.mode("append")
        (writer.partitionBy(*varying) if varying else writer).parquet("/".join([self._path(table), *shared]))

    # -- reading ---------------------------------------------------------
    def _in_force(self, rows: DataFrame) -> DataFrame:
        """Rows of finished loads, without those of files that a later finished load replaced."""
        finished = self._read("finished_loads", FINISHED_SCHEMA).select("load_id")
        rows = rows.join(finished, "load_id", "left_semi")
        if path_exists(self.spark, self._path("replaced_files")):
            replaced = self._read("replaced_files", REPLACED_SCHEMA)
            replaced = replaced.join(finished.withColumnRenamed("load_id", "replaced_by"), "replaced_by", "left_semi")
            rows = rows.join(replaced.select(*FILE_KEY, "load_id"), [*FILE_KEY, "load_id"], "left_anti")
        return rows

    def _live(self) -> DataFrame:
        rows = self._in_force(self._read("requests", STORED_SCHEMA))
        if path_exists(self.spark, self._path("retired_days")):
            retired = self._read("retired_days", RETIRED_SCHEMA).groupBy("load_id").agg(F.max("before").alias("_before"))
            old = F.coalesce(F.col("log_date") < F.col("_before"), F.lit(False))
            rows = rows.join(retired, "load_id", "left").where(~old).drop("_before")
        return rows

    def requests(self) -> DataFrame:
        """All loaded requests outside the archive, with the ``format`` of their file."""
        return self._live().select(*REQUEST_COLUMNS, "format")

    def archived(self) -> DataFrame:
        """All requests in the archive, with the ``retire_id`` of the move that brought them."""
        moves = self._read("retired_days", RETIRED_SCHEMA).select("retire_id").distinct()
        rows = self._read("archive", ARCHIVE_SCHEMA).join(moves, "retire_id", "left_semi")
        return self._in_force(rows).select(*REQUEST_COLUMNS, "format", "retire_id")

    def history(self) -> DataFrame:
        """Every loaded request, wherever it is kept: ``place`` is 'live' or 'archive'."""
        live = self.requests().withColumn("retire_id", F.lit(None).cast("string")).withColumn("place", F.lit("live"))
        return live.unionByName(self.archived().withColumn("place", F.lit("archive")))

    def loaded_files(self) -> DataFrame:
        return self._in_force(self._read("loaded_files", LOADED_SCHEMA)).select(*LOADED_SCHEMA.fieldNames())

    def ranking_counts(self) -> DataFrame:
        """Requests of each site by ranked name: tenant, site, section, name, value."""
        # Pages are paths, so their counts are not stored again.
        counts = self._in_force(self._read("ranking_counts", COUNTS_SCHEMA)).where(F.col("section") != R.PAGES)
        return R.with_page_counts(counts.groupBy("tenant", "site", "section", "name").agg(F.sum("value").alias("value")))

    def reports(self) -> DataFrame:
        return self._read("reports", REPORTS_SCHEMA)

    # -- loading ---------------------------------------------------------
    def load(
        self,
        requests: DataFrame,
        loaded_by: str = BATCH_LOAD,
        batch_id: int | None = None,
        contents: DataFrame | None = None,
        replaces: DataFrame | None = None,
        files: DataFrame | None = None,
    ) -> str:
        """Add parsed requests of sites as one load, and return its id.

        ``contents`` may give each file's ``fingerprint``.  ``replaces`` names
        files (``source_file``, ``format``, ``load_id``) whose rows of an
        earlier load stop counting at the moment when the new ones begin to.
        ``files`` may list the files of each site that have requests (tenant,
        site, ``source_file``, ``format``), where the caller knows them.

        The rebalance hint lets adaptive execution split a hot site over
        several tasks and merge small ones, so neither a skewed site nor many
        small sites produce huge or tiny files.  The days of a site stay
        together, as every task makes the folders of its sites anew.
        """
        load_id = uuid.uuid4().hex
        if "format" not in requests.columns:
            requests = requests.withColumn("format", F.lit(TEXT))
        # The folder holds the load's id, so that no row carries it while the rows are sorted by site and day.
        rows = requests.select(*[c for c in STORED_SCHEMA.fieldNames() if c != "load_id"])
        self._append(rows.hint("rebalance", "tenant", "site"), "requests", f"load_id={load_id}", *SITE_DAY)
        # Everything else comes from the rows as written, so that nothing is parsed twice.
        written = self.load_rows(load_id)
        if files is None:
            files = written.select("tenant", "site", *FILE_KEY).distinct()
        if contents is None:
            files = files.withColumn("fingerprint", F.lit(None).cast("string"))
        else:
            files = files.join(contents, FILE_KEY, "left")
        files = files.withColumn("loaded_by", F.lit(loaded_by)).withColumn("load_id", F.lit(load_id))
        self._append(dealt_by_folder(files.select(*LOADED_SCHEMA.fieldNames()), "tenant", "site"), "loaded_files", "tenant", "site")
        counts = R.section_counts(written, ["tenant", "site", *FILE_KEY], sections=[R.FILES, R.HOSTS]).withColumn("load_id", F.lit(load_id))
        self._append(counts.select(*COUNTS_SCHEMA.fieldNames()).hint("rebalance", "tenant", "site"), "ranking_counts", "tenant", "site")
        if replaces is not None:
            self._append(replaces.select(*FILE_KEY, "load_id", F.lit(load_id).alias("replaced_by")), "replaced_files")
        self._finish(load_id, loaded_by, batch_id)
        self.latest_load = load_id
        return load_id

    def _finish(self, load_id: str, loaded_by: str, batch_id: int | None) -> None:
        """The one row, in one file, that puts a load in force."""
        self._append(self.spark.createDataFrame([(load_id, loaded_by, batch_id)], FINISHED_SCHEMA).coalesce(1), "finished_loads")

    def load_rows(self, load_id: str) -> DataFrame:
        """The requests that one load brought."""
        path = f"{self._path('requests')}/load_id={load_id}"
        if not path_exists(self.spark, path):  # a load without rows
            return self.spark.createDataFrame([], STORED_SCHEMA).limit(0)
        return self.spark.read.schema(STORED_SCHEMA).option("basePath", self._path("requests")).parquet(path)

    def _to_load(self, contents: DataFrame, site_files: DataFrame, replace_changed: bool) -> tuple[DataFrame, DataFrame | None]:
        """Which site's files of ``contents`` to load, and which loaded ones they replace."""
        loaded, replaces = self.loaded_files(), None
        if replace_changed:
            # One row per file, but stored in a folder for each site, and asked for twice.
            loaded = loaded.checkpoint(eager=True)
            # An earlier load stands for a file only with the very same content.
            changed = loaded.join(contents.select(*FILE_KEY, F.col("fingerprint").alias("_new")), FILE_KEY)
            replaces = changed.where(~F.col("fingerprint").eqNullSafe(F.col("_new"))).select(*FILE_KEY, "load_id").distinct()
            loaded = loaded.join(contents.select(*FILE_KEY, "fingerprint"), [*FILE_KEY, "fingerprint"], "left_semi")
        todo = site_membership(site_files).join(contents.select(*FILE_KEY), "source_file")
        return todo.join(loaded, ["tenant", "site", *FILE_KEY], "left_anti"), replaces

    def _list_unregistered(self, files: DataFrame, site_files: DataFrame, load_id: str) -> DataFrame:
        """Keep the files that no site registered in ``unregistered_files``, and return them."""
        unknown = files.join(site_membership(site_files), "source_file", "left_anti").withColumn("load_id", F.lit(load_id))
        self._append(unknown.select(*UNREGISTERED_SCHEMA.fieldNames()), "unregistered_files")
        return self._read("unregistered_files", UNREGISTERED_SCHEMA).where(F.col("load_id") == load_id).drop("load_id")

    def ingest(self, lines: DataFrame, site_files: DataFrame, replace_changed: bool = False) -> DataFrame:
        """Load registered files not loaded yet; return the unregistered files.

        Lines are joined to the registrations still to load (an anti join
        against ``loaded_files``), parsed once, and appended to ``requests``; a
        file loaded later for the same site and day lands beside the earlier
        ones.  Files that have lines but no registration are listed
        (source_file, n_lines) in the store's ``unregistered_files`` instead.

        With ``replace_changed``, a loaded file whose lines differ from those
        loaded is loaded again, and its new rows replace the old ones.
        """
        # One row per file, kept because it is asked for three times and takes a read of all lines.
        contents = fingerprints(lines).withColumn("format", F.lit(TEXT)).checkpoint(eager=True)
        todo, replaces = self._to_load(contents, site_files, replace_changed)
        # The list of files is sent to the lines, which far outnumber it, so that they are not shuffled for it.
        rows = with_log_date(parse_access_log(lines.join(F.broadcast(todo), "source_file")))
        load_id = self.load(rows, contents=contents.select(*FILE_KEY, "fingerprint"), replaces=replaces, files=todo.select("tenant", "site", *FILE_KEY))
        return self._list_unregistered(contents, site_files, load_id)

    def load_log_files(
        self, folders: dict[str, str], site_files: DataFrame, uploaded_as: Callable[[Column], Column] = lambda path: path, replace_changed: bool = False
    ) -> DataFrame:
        """Load the registered log files below ``folders`` that the store lacks; return the unregistered ones.

        ``folders`` maps a format ('text' or 'tsv') to its folder;
        ``uploaded_as`` turns a file's URI into the registered one.  Files are
        listed first, and only new ones are read: the driver holds their names,
        as Spark itself does for any read.  Files without lines are looked at
        again by each load.  ``replace_changed`` works as in :meth:`ingest`, by
        size and time of change.
        """
        found = list_log_files(self.spark, folders, uploaded_as)
        todo, replaces = self._to_load(found, site_files, replace_changed)
        new = found.join(todo.select(*FILE_KEY).distinct(), FILE_KEY).select("format", "file").distinct().collect()
        load_id = uuid.uuid4().hex
        if new:
            requests = read_log_files(self.spark, {f: sorted(r["file"] for r in new if r["format"] == f) for f in folders}, uploaded_as)
            load_id = self.load(requests.join(todo, FILE_KEY), contents=found.select(*FILE_KEY, "fingerprint"), replaces=replaces)
        return self._list_unregistered(found.withColumn("n_lines", F.lit(None).cast("long")), site_files, load_id)

    def finished_batch(self, stream_id: str, batch_id: int) -> str | None:
        """The load that holds micro-batch ``batch_id`` of stream ``stream_id``, once complete."""
        done = self._read("finished_loads", FINISHED_SCHEMA)
        found = done.where((F.col("loaded_by") == stream_id) & (F.col("batch_id") == batch_id)).first()
        return found["load_id"] if found else None

    def ingest_stream_batch(self, batch: DataFrame, site_files: DataFrame, stream_id: str, batch_id: int) -> DataFrame:
        """Load one micro-batch of arriving lines and return its requests; a replay adds nothing.

        A file's lines may arrive over several micro-batches, so a stream
        loads every registered line of each new micro-batch.  Spark replays a
        failed micro-batch with the same id and the same input: if its load is
        complete, it stands; if not, it never counted and is made again.  Files
        that another load (a whole-file batch load or another stream) already
        loaded are skipped.  Requests may come parsed, with a ``format``.
        """
        load_id = self.finished_batch(stream_id, batch_id)
        if load_id is None:
            keys = [k for k in FILE_KEY if k in batch.columns]
            others = self.loaded_files().where(F.col("loaded_by") != stream_id).select("tenant", "site", *keys).distinct()
            # Both lists of files are sent to the lines, which far outnumber them.
            rows = batch.join(F.broadcast(site_membership(site_files)), "source_file").join(F.broadcast(others), ["tenant", "site", *keys], "left_anti")
            rows = rows if "parse_ok" in batch.columns else with_log_date(parse_access_log(rows))
            load_id = self.load(rows, stream_id, batch_id)
        return self.load_rows(load_id)

    # -- retiring --------------------------------------------------------
    def retire_days(self, before: dt.date) -> None:
        """Move requests of days before ``before`` to the archive; rows without a date stay.

        Rows that reach such a day later join the others with the next move.
        The archive is written first.  One file of ``retired_days`` then puts the
        move in force for all rows at once, so that each counts in exactly one
        place even if this breaks off.  Files of retired days under
        ``requests/`` are no longer read and may be deleted to free their space.
        """
        retire_id = uuid.uuid4().hex
        loads = self._read("finished_loads", FINISHED_SCHEMA).select("load_id", F.lit(before).alias("before"), F.lit(retire_id).alias("retire_id"))
        old = self._live().where(F.col("log_date") < F.lit(before))
        (
            old.select(*[c for c in ARCHIVE_SCHEMA.fieldNames() if c != "retire_id"])
            .hint("rebalance", "tenant", "site")
            .write.mode("append")
            .option("compression", "zstd")
            .partitionBy(*SITE_DAY)
            .parquet(f"{self._path('archive')}/retire_id={retire_id}")
        )
        self._append(loads.coalesce(1), "retired_days")

    # -- reports ---------------------------------------------------------
    def save_reports(self, reports: DataFrame) -> None:
        """Replace the saved report of every site present in ``reports``; others stay."""
        (
            dealt_by_folder(reports.select(*REPORT_COLUMNS), "tenant", "site")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("tenant", "site")
            .parquet(self._path("reports"))
        )

    # -- removing --------------------------------------------------------
    def _register(self, key: str) -> str:
        name, schema, parts = self._tables[key]
        cols = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in schema.fields)
        self.spark.sql(
            # Overwriting a site with nothing deletes its rows only in static mode, so the
            # table asks for that itself, whatever the session's mode is.
            f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'static') PARTITIONED BY ({', '.join(parts)}) LOCATION '{self._path(key)}'"
        )
        return name

    def _drop_sites(self, key: str, sites: list[tuple[str, str]]) -> None:
        """Delete the partitions of (tenant, site) pairs by overwriting them with nothing."""
        name, schema, parts = self._tables[key]
        fixed = parts[: parts.index("site") + 1]
        wanted = self.spark.createDataFrame(sites, "tenant string, site string")
        stored = self._read(key, schema).select(*fixed).distinct().join(F.broadcast(wanted), ["tenant", "site"], "left_semi").collect()
        data_cols = [f for f in schema.fields if f.name not in fixed]
        nulls = ", ".join(f"CAST(NULL AS {_ddl_type(f.dataType)}) AS `{f.name}`" for f in data_cols)
        spec = ", ".join([*(f"{p} = :{p}" for p in fixed), *parts[len(fixed) :]])
        for row in stored:
            self.spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {nulls} WHERE false", args={p: row[p] for p in fixed})

    def purge(self, purge_requests: DataFrame) -> DataFrame:
        """Remove the named sites' loaded rows, manifest entries and saved reports.

        Requests name exact (tenant, site) pairs; repeats act once.  Input
        log files are never touched.  Returns the requests that matched no
        stored site, and keeps them in the store's ``unmatched_purges``.  The list of pairs to purge is a small control list
        (one row per request), so it is brought to the driver to issue one
        partition overwrite per site.
        """
        targets = purge_requests.select("tenant", "site").distinct()
        stored = (
            self.loaded_files().select("tenant", "site")
            .unionByName(self.reports().select("tenant", "site"))
            .distinct()
        )
        unmatched = purge_requests.join(stored, ["tenant", "site"], "left_anti").checkpoint(eager=True)
        self._append(unmatched.select("request_id", "tenant", "site"), "unmatched_purges")
        pairs = targets.join(stored, ["tenant", "site"], "left_semi").collect()
        if pairs:
            # The manifest goes last: should this break off, the next purge finds the site again.
            keys = ["requests", "archive", "ranking_counts", "reports", "loaded_files"]
            for key in keys:
                if not path_exists(self.spark, self._path(key)):
                    self._append(self.spark.createDataFrame([], self._tables[key][1]), key, *self._tables[key][2])
                self._register(key)
            for key in keys:
                self._drop_sites(key, [(row["tenant"], row["site"]) for row in pairs])
        return unmatched
