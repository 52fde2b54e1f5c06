"""Tab-separated access logs with a header row.

The files carry nine columns, ``host logname time method url response bytes
referer useragent``, with ``time`` in epoch seconds.  They are read with a
fixed typed schema (no inference), quotes taken literally, and short rows
padded with nulls.  ``tsv_to_requests`` turns such rows into the same request
shape that parsing access-log lines gives, so both kinds rank together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.sources.text import file_uri

TSV_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("logname", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("response", T.IntegerType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("referer", T.StringType()),
        T.StructField("useragent", T.StringType()),
    ]
)

# Quotes are ordinary characters, and empty fields stay empty strings.
FIELD_OPTIONS = {"sep": "\t", "quote": "", "escape": "", "mode": "PERMISSIVE", "nullValue": "\u0000null\u0000", "emptyValue": ""}
TSV_OPTIONS = {**FIELD_OPTIONS, "header": "true", "enforceSchema": "true", "lineSep": "\n"}

TSV_COLUMNS = [f.name for f in TSV_SCHEMA.fields]


def read_log_tsv(spark: SparkSession, paths) -> DataFrame:
    """Typed rows of the tab-separated files at ``paths``, plus ``source_file``.

    The header row is skipped, quotes are ordinary characters, a field that
    does not parse as its type is null, and rows with fewer fields are padded
    with nulls.  Empty fields read as empty strings.
    """
    if isinstance(paths, str):
        paths = [paths]
    return (
        spark.read.schema(TSV_SCHEMA).options(**TSV_OPTIONS)
        .csv(list(paths))
        .withColumn("source_file", file_uri(F.col("_metadata.file_path")))
    )


def clf_time_text(ts: Column) -> Column:
    """Render an instant the way CLF does, in UTC: 26/Mar/2025:00:00:01 +0000."""
    return F.concat(F.date_format(ts, "dd/MMM/yyyy:HH:mm:ss"), F.lit(" +0000"))


def tsv_to_requests(rows: DataFrame) -> DataFrame:
    """Request fields from typed TSV rows; other columns pass through.

    ``path`` is the url unchanged, ``event_time`` the epoch seconds as an
    instant, ``timestamp`` that instant as CLF text, and ``line`` the nine
    fields joined by tabs with nulls written as empty text, so that text
    search works on both kinds of log.  ``parse_ok`` is true when time,
    response and url are all present.
    """
    event_time = F.timestamp_seconds(F.col("time"))
    line = F.concat_ws(
        "\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in TSV_COLUMNS]
    )
    return rows.select(
        "*",
        F.when(F.col("time").isNotNull(), clf_time_text(event_time)).alias("timestamp"),
        F.col("url").alias("path"),
        F.col("response").alias("status"),
        F.col("bytes").alias("content_size"),
        event_time.alias("event_time"),
        (F.col("time").isNotNull() & F.col("response").isNotNull() & F.col("url").isNotNull()).alias(
            "parse_ok"
        ),
        line.alias("line"),
    )
