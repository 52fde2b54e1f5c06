"""Parsing lines into requests, and the row-level filters over requests.

All functions take and return DataFrames and pass other columns through,
so callers choose what to keep and Catalyst prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions import parsing

REQUEST_FIELDS = ["host", "timestamp", "path", "status", "content_size", "event_time", "parse_ok"]
COMPAT_FIELDS = ["host", "timestamp", "path", "status", "content_size"]
_GROUPS = "_clf_groups"
_HOST = "_clf_host"
_TARGET = "_clf_target"
_REFERER = "_clf_referer"


def parse_access_log(lines: DataFrame, line_col: str = "line", mode: str = "clean", only: list[str] | None = None) -> DataFrame:
    """Add request fields parsed from ``line_col``; one row out per row in.

    ``mode="clean"`` (default) adds host, timestamp, path, status (int),
    content_size (bigint), event_time (timestamp) and parse_ok, or those of
    them that ``only`` names: the path and the time take a good part of the work.
    ``mode="compat"`` adds host, timestamp, path, status and content_size
    (int) by the original job's independent field rules, where failed
    strings are '' and failed numbers null.
    """
    line = F.col(line_col)
    if mode == "compat":
        fields = parsing.compat_fields(line)
        keep = [c for c in lines.columns if c not in fields]
        # Five searches a line take far longer than reading it, and a stored file is cut at its
        # row groups only, so the lines are spread evenly first.
        return lines.hint("rebalance").select(*keep, *[expr.alias(name) for name, expr in fields.items()])
    if mode != "clean":
        raise ValueError(f"mode must be 'clean' or 'compat', not {mode!r}")
    if only == ["host"]:
        host = F.when(F.col(_HOST) != "", F.col(_HOST)).alias("host")
        keep = [c for c in lines.columns if c not in REQUEST_FIELDS]
        return lines.withColumn(_HOST, parsing.clean_host_text(line)).select(*keep, F.inline(F.array(F.struct(host))))
    # Each regex result is its own column, so every regex runs once per line
    # however many fields use it (Catalyst does not inline an expensive
    # expression into several places when collapsing projections).
    staged = lines.withColumn(_GROUPS, parsing.clean_groups(line))
    groups = F.col(_GROUPS)
    staged = staged.withColumn(
        _TARGET, F.when(parsing.groups_ok(groups), parsing.request_target_text(groups.getItem(5)))
    )
    fields = parsing.clean_fields_from(groups, F.col(_TARGET))
    keep = [c for c in lines.columns if c not in fields]
    # The fields come out of a generator that yields exactly one row per
    # line.  Catalyst pushes a filter below a projection by copying the
    # projected expressions into it, which would run the regexes once for
    # the filter and again for the output; it keeps filters on generated
    # columns above the generator, so they run once.
    parsed = F.struct(*[expr.alias(name) for name, expr in fields.items() if only is None or name in only])
    return staged.select(*keep, F.inline(F.array(parsed)))


def parse_referer(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``parse_ok`` and ``referer`` (the quoted field after the size) from ``line_col``.

    The regex runs once per line; like :func:`parse_access_log`, the fields
    come out of a one-row generator so that filters on them stay above it.
    """
    line = F.col(line_col)
    staged = lines.withColumn(_REFERER, parsing.referer_rewrite(line))
    fields = parsing.referer_fields_from(line, F.col(_REFERER))
    keep = [c for c in lines.columns if c not in fields]
    parsed = F.struct(*[expr.alias(name) for name, expr in fields.items()])
    return staged.select(*keep, F.inline(F.array(parsed)))


def combined_requests(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parsed requests of combined-format lines, with ``referer`` and ``agent`` as written; other lines are left out.

    These are the lines that parse by the clean grammar and name both after
    the status and the optional size, in double quotes.
    """
    line = F.col(line_col)
    quoted = lines.where(line.rlike(parsing.COMBINED_TAIL_RE))
    fields = [F.regexp_extract(line, parsing.COMBINED_TAIL_RE, k).alias(name) for k, name in ((1, "referer"), (2, "agent"))]
    kept = [c for c in lines.columns if c not in ("referer", "agent")]
    return parse_access_log(quoted.select(*kept, *fields), line_col).where("parse_ok")


def fill_missing(requests: DataFrame, value: int = 0) -> DataFrame:
    """Replace null status and null content_size by ``value``; strings stay as they are."""
    return requests.fillna(value, subset=["status", "content_size"])


def missing_size_rows(requests: DataFrame) -> DataFrame:
    """Requests whose content_size is null (use before any zero-fill)."""
    return requests.where(F.col("content_size").isNull())


def page_requests(requests: DataFrame, pattern: str = "html") -> DataFrame:
    """Requests whose path contains ``pattern`` literally, case-sensitively; null paths excluded."""
    return requests.where(F.col("path").contains(pattern))


def is_error(status) -> "F.Column":
    """Client or server error: status 400 to 599 (null is not an error)."""
    return F.coalesce(status.between(400, 599), F.lit(False))


def total_size(size: Column) -> Column:
    """Sum of sizes as bigint: 0 if there are none, null if the total does not fit a bigint."""
    return F.coalesce(F.sum(size.cast("decimal(38,0)")), F.lit(0)).try_cast("bigint")


def error_requests(requests: DataFrame) -> DataFrame:
    """Requests that ended with status 400 to 599."""
    return requests.where(F.col("status").between(400, 599))


def with_log_date(requests: DataFrame) -> DataFrame:
    """Add ``log_date``, the UTC date of event_time (null when event_time is null)."""
    return requests.withColumn("log_date", F.to_date(F.col("event_time")))
