"""Parse quality: per-file statistics, quarantine, and grammar comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions import parsing
from accesslens.operators.requests import parse_access_log

FIELDS = ["host", "timestamp", "path", "status", "content_size"]


def repeats_by_file(lines: DataFrame) -> DataFrame:
    """Per source_file with any, ``n_repeats``: lines whose text equals the line before.

    An equi-join of each line with its predecessor on (source_file, line_no)
    rather than a per-file window, so a very large file is spread over many
    tasks instead of one.  Texts are compared by 96 bits of hashes, so that no
    text is shuffled.
    """
    marks = lines.select("source_file", "line_no", F.xxhash64("line").alias("_a"), F.hash("line").alias("_b"))
    before = marks.withColumn("line_no", F.col("line_no") + 1)
    return marks.join(before, ["source_file", "line_no", "_a", "_b"]).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_repeats")
    )


def parse_quality(lines: DataFrame) -> DataFrame:
    """Per source_file: lines, parsed, blank, parsed with impossible time, and repeats."""
    parsed = parse_access_log(lines.select("source_file", "line")).select(
        "source_file", "line", "parse_ok", "event_time"
    )
    base = parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("parse_ok"), 1)).alias("n_parsed"),
        F.count(F.when(parsing.blank_line(F.col("line")), 1)).alias("n_blank"),
        F.count(F.when(F.col("parse_ok") & F.col("event_time").isNull(), 1)).alias("n_bad_time"),
    )
    return base.join(repeats_by_file(lines), "source_file", "left").select(
        "source_file", "n_lines", "n_parsed", "n_blank", "n_bad_time",
        F.coalesce("n_repeats", F.lit(0)).cast("bigint").alias("n_repeats"),
    )


def quarantine_unparsed_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not fit the clean grammar, unchanged, with a ``blank`` flag."""
    return lines.where(~parsing.parse_ok_only(F.col("line"))).withColumn(
        "blank", parsing.blank_line(F.col("line"))
    )


def compat_clean_differences(lines: DataFrame) -> DataFrame:
    """Per field, how many lines the compat and clean grammars read differently.

    Compat '' counts as null, the compat host loses its one trailing
    white-space character, and sizes compare as bigint; nulls equal nulls.
    """
    line = F.col("line")
    # Spread evenly first, as for the original field rules alone.
    parsed = parse_access_log(lines.select("line").hint("rebalance"), only=FIELDS)
    compat = parsing.compat_fields(line)
    texts = {
        "host": F.rtrim(compat["host"], F.lit(" \t")),
        "timestamp": compat["timestamp"],
        "path": compat["path"],
    }
    # No clean text is empty.  With '' for null on both sides, each search of the line runs once.
    differ = {f: F.coalesce(text, F.lit("")) != F.coalesce(f, F.lit("")) for f, text in texts.items()}
    differ["status"] = ~compat["status"].eqNullSafe(F.col("status"))
    differ["content_size"] = ~compat["content_size"].cast("bigint").eqNullSafe(F.col("content_size"))
    counts = parsed.agg(F.count(F.lit(1)).alias("n_lines"), *[F.count_if(differ[f]).alias(f) for f in FIELDS])
    stacked = ", ".join(f"'{f}', `{f}`" for f in FIELDS)
    return counts.select(
        F.expr(f"stack({len(FIELDS)}, {stacked})").alias("field", "n_differ"), "n_lines"
    )
