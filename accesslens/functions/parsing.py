"""Column expressions that parse access-log lines.

Two grammars are offered.

``clean`` (the default) reads a Common Log Format line by position:
``host ident user [dd/MMM/yyyy:HH:mm:ss +zzzz] "request" status [size] ...``.
Surrounding white space is ignored, the request may hold backslash-escaped
quotes, the status has three digits and the size is digits or ``-``; any
further fields (referer, agent) are allowed.  A line that does not fit gets
``parse_ok = false`` and null fields.

``compat`` reproduces the field rules of the original single-file insights
job, defects included, so that old reports can be compared with new ones:
each field is found by its own search over the whole line, failed string
fields are ``''`` and failed numbers are null.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation.  The clean grammar runs the line regex once:
one ``regexp_replace`` rewrites a matching line into its fields joined by a
separator, and ``split`` cuts them apart.  The resulting array is kept as
an intermediate column, so the regex runs once per line however many
fields are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, title case, as they appear in CLF times.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# Pattern for parsing a CLF time such as 26/Mar/2025:00:00:01 -0400.
CLF_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# The clean grammar.  Groups: 1 host, 2 ident, 3 user, 4 time, 5 request,
# 6 status, 7 size.  Possessive quantifiers keep long quoted requests from
# recursing deeply in the JVM regex engine.
CLEAN_LINE_RE = (
    r"(?s)^\s*+(\S++)\s++(\S++)\s++(\S++)\s++"
    r"\[(\d{2}/(?:" + MONTHS + r")/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]\s++"
    r"\"((?:[^\"\\]++|\\.)*+)\"\s++"
    r"(\d{3})(?:\s++(\d++|-)(?=\s|$))?(?:\s.*)?$"
)

# Field separator for the one-pass split; lines that contain it fall back to
# one regexp_extract per field.
_SEP = "\u0000"
_MARK = "\u0001ok"
_N_GROUPS = 7

# Target of a request: the request without its first token (the method) and
# without a final token that starts with HTTP/ (the protocol), which may
# follow the method directly.
REQUEST_TARGET_RE = r"(?s)^\s*\S+(?:\s+HTTP/\S*|\s+(.*?)(?:\s+HTTP/\S*)?)?\s*$"


def clean_groups(line: Column) -> Column:
    """The line rewritten as [mark, 7 groups] when it fits the clean grammar.

    A line that does not fit comes back as a one-element array (the line
    itself) or null; :func:`groups_ok` tells the two apart.  Use it as its
    own column and derive fields from that column (see
    :func:`clean_fields_from`), so the line regex runs once per line.
    """
    template = _MARK + _SEP + _SEP.join(f"${i}" for i in range(1, _N_GROUPS + 1))
    fast = F.split(F.regexp_replace(line, CLEAN_LINE_RE, template), _SEP)
    slow = F.when(
        line.rlike(CLEAN_LINE_RE),
        F.array(F.lit(_MARK), *[F.regexp_extract(line, CLEAN_LINE_RE, i) for i in range(1, _N_GROUPS + 1)]),
    )
    return F.when(line.contains(_SEP), slow).otherwise(fast)


def clean_host_text(line: Column) -> Column:
    """The host alone ('' when the line does not fit): one extraction, without rewriting and cutting the line."""
    return F.regexp_extract(line, CLEAN_LINE_RE, 1)


def groups_ok(groups: Column) -> Column:
    """True when a :func:`clean_groups` array holds a parsed line."""
    matched = (F.size(groups) == _N_GROUPS + 1) & (groups.getItem(0) == _MARK)
    return F.coalesce(matched, F.lit(False))


def request_target_text(request: Column) -> Column:
    """Target of a request string ('' when nothing is left): method and protocol dropped, trimmed."""
    return F.regexp_extract(request, REQUEST_TARGET_RE, 1)


def request_target(request: Column) -> Column:
    """Path of a request string: method and protocol dropped, trimmed, null if empty."""
    target = request_target_text(request)
    return F.when(target != "", target)


def clean_fields_from(groups: Column, target: Column | None = None) -> dict[str, Column]:
    """Clean-grammar request fields from a :func:`clean_groups` array column.

    ``target``, when given, is a column already holding
    :func:`request_target_text` of the request group, so that the path
    regex also runs once.
    """
    ok = groups_ok(groups)
    host, _ident, _user, ts, request, status, size = [
        F.when(ok, groups.getItem(i)) for i in range(1, _N_GROUPS + 1)
    ]
    path = request_target(request) if target is None else F.when(target != "", target)
    return {
        "host": host,
        "timestamp": ts,
        "path": path,
        "status": status.cast("int"),
        "content_size": F.when((size != "") & (size != "-"), size.try_cast("bigint")),
        "event_time": F.try_to_timestamp(ts, F.lit(CLF_TIME_FORMAT)),
        "parse_ok": ok,
    }


def clean_fields(line: Column) -> dict[str, Column]:
    """Clean-grammar request fields of ``line`` as named column expressions (one expression each)."""
    return clean_fields_from(clean_groups(line))


def parse_ok_only(line: Column) -> Column:
    """True when ``line`` fits the clean grammar (one regex test, no field work)."""
    return line.rlike(CLEAN_LINE_RE)


# The clean grammar again, with only one group: the referer of a combined-format
# line, the quoted field right after the size.  A parsed line without one
# leaves the group unset.
REFERER_LINE_RE = (
    r"(?s)^\s*+\S++\s++\S++\s++\S++\s++"
    r"\[\d{2}/(?:" + MONTHS + r")/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\]\s++"
    r"\"(?:[^\"\\]++|\\.)*+\"\s++"
    r"\d{3}(?:\s++(?:\d++|-)(?:\s++\"((?:[^\"\\]++|\\.)*+)\")?(?=\s|$))?(?:\s.*)?$"
)


# What stands behind the request in a combined-format line: status, size if any,
# then the quoted referer and agent.
COMBINED_TAIL_RE = (
    r"(?s)^\s*+\S++\s++\S++\s++\S++\s++\[[^\]]*+\]\s++\"(?:[^\"\\]++|\\.)*+\"\s++"
    r"\d{3}(?:\s++(?:\d++|-))?\s++\"((?:[^\"\\]++|\\.)*+)\"\s++\"((?:[^\"\\]++|\\.)*+)\"(?=\s|$)"
)

_REFERER_MARK = _MARK + _SEP


def referer_rewrite(line: Column) -> Column:
    """``line`` rewritten to a marker plus its referer when it parses; unchanged otherwise.

    Keep it as its own column and derive fields with
    :func:`referer_fields_from`, so the regex runs once per line.
    """
    return F.regexp_replace(line, REFERER_LINE_RE, _REFERER_MARK + "$1")


def referer_fields_from(line: Column, rewritten: Column) -> dict[str, Column]:
    """``parse_ok`` and ``referer`` from ``line`` and its :func:`referer_rewrite`.

    ``referer`` is the text between the quotes as written; it is null when
    the line does not parse, has no referer field, or the field is empty or
    ``-``.  A line that does not fit comes back unchanged and lacks the
    marker; lines that contain the marker's first character take one test
    and one extraction instead.
    """
    risky = line.contains(_MARK[0])
    fast_ref = F.substring(rewritten, len(_REFERER_MARK) + 1, 1 << 30)
    ok = F.coalesce(
        F.when(risky, line.rlike(REFERER_LINE_RE)).otherwise(rewritten.startswith(_REFERER_MARK)), F.lit(False)
    )
    raw = F.when(risky, F.regexp_extract(line, REFERER_LINE_RE, 1)).otherwise(fast_ref)
    return {"parse_ok": ok, "referer": F.when(ok & ~raw.isin("", "-"), raw)}


def referer_fields(line: Column) -> dict[str, Column]:
    """``parse_ok`` and ``referer`` of ``line`` as column expressions."""
    return referer_fields_from(line, referer_rewrite(line))


# ---------------------------------------------------------------------------
# compat grammar: the original job's five independent field searches.
# Each search looks at the whole line; "(?s)" lets "." cross carriage returns
# that sit inside a line.

# First token and the one space or tab after it.
COMPAT_HOST_RE = r"^(\S+[ \t])"
# A bracketed time with a negative offset, without its month and with 0 for every digit.
COMPAT_TIME_SHAPE = "00//0000:00:00:00 -0000]"
# All-digit token ending the line after white space ("$" also matches before
# one final line terminator).
COMPAT_SIZE_RE = r"\s(\d+)$"

# Numbers as the lenient string-to-integer cast reads them: an optional sign, then digits
# with an optional fraction (dropped), or a fraction alone (zero).
_WHOLE_RE = r"^([+-]?\d+)(?:\.\d*)?$"
_FRACTION_RE = r"^[+-]?\.\d*$"


def lenient_int(token: Column) -> Column:
    """Read ``token`` as a 32-bit integer, truncating a fraction toward zero.

    '200.5' gives 200, '.5' gives 0; anything else that is not numeric, or
    a value outside the 32-bit range, gives null.
    """
    # Where there are digits, the token is asked for once, as finding it may take a search of a line.
    whole = F.regexp_extract(token, _WHOLE_RE, 1).try_cast("int")
    return F.coalesce(whole, F.when(token.rlike(_FRACTION_RE), F.lit(0)))


def compat_host(line: Column) -> Column:
    return F.regexp_extract(line, COMPAT_HOST_RE, 1)


def _pieces_after(line: Column, mark: str) -> Column:
    """The text behind each ``mark`` up to the next one, in order."""
    # Java cuts at an escaped character without its regex engine.
    return F.slice(F.split(line, f"\\{mark}"), 2, 1 << 30)


def _last_after(line: Column, mark: str, may_fit: str, take) -> Column:
    """What ``take`` finds in the text behind the last ``mark`` where it finds anything; '' if it never does.

    The line is cut at its marks once.  Only where the piece up to the next mark
    matches ``may_fit`` is the whole text behind a mark looked at, from the end of
    the line backwards, one at a time, until something is found.
    """
    pieces = F.reverse(_pieces_after(line, mark))
    places = F.filter(F.transform(pieces, lambda p, i: F.when(p.rlike(may_fit), i + 1)), lambda k: k.isNotNull())

    def next_found(found: Column, k: Column) -> Column:
        return F.when(found != "", found).otherwise(take(F.call_function("substring_index", line, F.lit(mark), -k)))

    return F.aggregate(places, F.lit(""), next_found)


def compat_timestamp(line: Column) -> Column:
    """Text in the last brackets shaped like a CLF time with a negative offset."""

    def is_time(text: Column) -> Column:
        around_month = F.concat(F.substring(text, 1, 3), F.substring(text, 7, 21))
        return (F.translate(around_month, "123456789", "000000000") == COMPAT_TIME_SHAPE) & F.substring(text, 4, 3).rlike(r"\A\w{3}\z")

    # A time holds no bracket, so the piece up to the next one tells.
    last = F.try_element_at(F.filter(_pieces_after(line, "["), is_time), F.lit(-1))
    return F.when(line.isNotNull(), F.coalesce(F.substring(last, 1, 26), F.lit("")))


def compat_path(line: Column) -> Column:
    """Second of three words behind a quote: a plain word, the target, and HTTP with another quote later on."""

    def target(text: Column) -> Column:
        words = F.split(text, r"\s+", 3)
        return F.when(F.get(words, F.lit(2)).rlike(r'\AHTTP[^"]*"'), F.get(words, F.lit(1))).otherwise(F.lit(""))

    found = _last_after(line, '"', r"\A\w+\s", target)
    return F.when(line.contains("HTTP"), found).otherwise(F.when(line.isNotNull(), F.lit("")))


def compat_status(line: Column) -> Column:
    """Number right behind the last double quote that white space and a token follow."""
    return lenient_int(_last_after(line, '"', r"\A\s", lambda text: F.regexp_extract(text, r"^\s+(\S+)", 1)))


def compat_content_size(line: Column) -> Column:
    digits = F.regexp_extract(line, COMPAT_SIZE_RE, 1)
    return F.when(digits != "", digits.try_cast("int"))


def compat_fields(line: Column) -> dict[str, Column]:
    """The five compat fields of ``line`` as named column expressions."""
    return {
        "host": compat_host(line),
        "timestamp": compat_timestamp(line),
        "path": compat_path(line),
        "status": compat_status(line),
        "content_size": compat_content_size(line),
    }


def blank_line(line: Column) -> Column:
    """True for an empty line or one of white space only."""
    return line.rlike(r"^\s*$")
