"""Access-log parsing: the clean grammar and the original job's field rules.

Lines here are made up for the tests.  ``AT`` is the common prefix
``h1 - - [02/Jan/2024:03:04:05 -0400]``; its time is 07:04:05 UTC.
"""

from __future__ import annotations

import datetime as dt
import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from accesslens.functions import parsing
from accesslens.operators.quality import compat_clean_differences
from accesslens.operators.requests import parse_access_log
from accesslens.plans import duckdb_sql
from sample_logs import clf

AT = "h1 - - [02/Jan/2024:03:04:05 -0400]"
T = "02/Jan/2024:03:04:05 -0400"
UTC_T = dt.datetime(2024, 1, 2, 7, 4, 5)

# (line, compat fields, clean fields): [host, timestamp, path, status, content_size]
CASES = [
    (f'{AT} "GET /a.html HTTP/1.0" 200 512', ["h1 ", T, "/a.html", 200, 512], ["h1", T, "/a.html", 200, 512]),
    (f'{AT} "GET /a HTTP/1.0" 404 -', ["h1 ", T, "/a", 404, None], ["h1", T, "/a", 404, None]),
    (f'{AT} "POST /q?f=html HTTP/1.1" 304 0', ["h1 ", T, "/q?f=html", 304, 0], ["h1", T, "/q?f=html", 304, 0]),
    (
        'h1 - - [02/Jan/2024:03:04:05 +0200] "GET /a HTTP/1.0" 200 5',
        ["h1 ", "", "/a", 200, 5],
        ["h1", "02/Jan/2024:03:04:05 +0200", "/a", 200, 5],
    ),
    (
        'h1 - - [31/Feb/2024:03:04:05 -0400] "GET /a HTTP/1.0" 200 5',
        ["h1 ", "31/Feb/2024:03:04:05 -0400", "/a", 200, 5],
        ["h1", "31/Feb/2024:03:04:05 -0400", "/a", 200, 5],
    ),
    (f'{AT} "GET /a" 200 5', ["h1 ", T, "", 200, 5], ["h1", T, "/a", 200, 5]),
    (f'{AT} "GET /a b HTTP/1.0" 200 5', ["h1 ", T, "", 200, 5], ["h1", T, "/a b", 200, 5]),
    (f'{AT} "-" 408 -', ["h1 ", T, "", 408, None], ["h1", T, None, 408, None]),
    (f'{AT} "GET /a HTTP/1.1" 200 5 "-" "Agent/1.0"', ["h1 ", T, "/a", None, None], ["h1", T, "/a", 200, 5]),
    (f'{AT} "GET /a HTTP/1.0" 404', ["h1 ", T, "/a", 404, 404], ["h1", T, "/a", 404, None]),
    (f'{AT} "GET /a HTTP/1.0" 200 3000000000', ["h1 ", T, "/a", 200, None], ["h1", T, "/a", 200, 3000000000]),
    (f'{AT} "GET /a HTTP/1.0" 200 5 ', ["h1 ", T, "/a", 200, None], ["h1", T, "/a", 200, 5]),
    (f' {AT} "GET /a HTTP/1.0" 200 5', ["", T, "/a", 200, 5], ["h1", T, "/a", 200, 5]),
    ("corrupt", ["", "", "", None, None], [None, None, None, None, None]),
    ("", ["", "", "", None, None], [None, None, None, None, None]),
    ("retry in 30", ["retry ", "", "", None, 30], [None, None, None, None, None]),
    # a carriage return before the line break is trimmed by clean, ignored once by compat
    (f'{AT} "GET /a HTTP/1.0" 200 5\r', ["h1 ", T, "/a", 200, 5], ["h1", T, "/a", 200, 5]),
    # escaped quotes inside the request
    (
        f'{AT} "GET /say?q=\\"hi\\" HTTP/1.1" 200 7',
        ["h1 ", T, '/say?q=\\"hi\\"', 200, 7],
        ["h1", T, '/say?q=\\"hi\\"', 200, 7],
    ),
    # tab after the host; lower-case method; -0000 offset
    (
        'h2\t- - [02/Jan/2024:03:04:05 -0000] "get /x HTTP/2" 500 1',
        ["h2\t", "02/Jan/2024:03:04:05 -0000", "/x", 500, 1],
        ["h2", "02/Jan/2024:03:04:05 -0000", "/x", 500, 1],
    ),
    # a four-digit status does not fit the clean grammar
    (f'{AT} "GET /a HTTP/1.0" 2000 5', ["h1 ", T, "/a", 2000, 5], [None, None, None, None, None]),
    # a fractional status token truncates under the lenient compat cast
    (f'{AT} "GET /a HTTP/1.0" 200.5 5', ["h1 ", T, "/a", 200, 5], [None, None, None, None, None]),
    # requests without a target, with blanks before the protocol, and for a path named like one
    (f'{AT} "GET HTTP/1.1" 200 5', ["h1 ", T, "", 200, 5], ["h1", T, None, 200, 5]),
    (f'{AT} "GET /a  HTTP/1.1" 200 5', ["h1 ", T, "/a", 200, 5], ["h1", T, "/a", 200, 5]),
    (f'{AT} "GET HTTP/x HTTP/1.1" 200 5', ["h1 ", T, "HTTP/x", 200, 5], ["h1", T, "HTTP/x", 200, 5]),
    # several candidates for a field: the last one counts
    (
        f'{AT} [03/Jan/2024:00:00:00 -0100] [x] "GET /a HTTP/1.0" "GET /b HTTP/1.0" 404 "z" 7',
        ["h1 ", "03/Jan/2024:00:00:00 -0100", "/b", 7, 7],
        [None, None, None, None, None],
    ),
    # request cut off mid-way: no closing quote
    (f'{AT} "GET /a HTT', ["h1 ", T, "", None, None], [None, None, None, None, None]),
]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id int, line string")
    clean = {r["id"]: r for r in parse_access_log(lines).collect()}
    compat = {r["id"]: r for r in parse_access_log(lines, mode="compat").collect()}
    return clean, compat


FIELDS = ["host", "timestamp", "path", "status", "content_size"]


@pytest.mark.parametrize("i", range(len(CASES)))
def test_clean_fields(parsed, i):
    row = parsed[0][i]
    assert [row[f] for f in FIELDS] == CASES[i][2]
    assert row["parse_ok"] == (CASES[i][2][0] is not None)


@pytest.mark.parametrize("i", range(len(CASES)))
def test_compat_fields(parsed, i):
    row = parsed[1][i]
    assert [row[f] for f in FIELDS] == CASES[i][1]


def test_differences_between_the_grammars_search_each_line_once(spark):
    # made-up lines: those above, one that comes twice, an empty one and one without text
    texts = [case[0] for case in CASES] + [CASES[0][0], "", None]
    lines = spark.createDataFrame([(t,) for t in texts], "line string")
    counted = compat_clean_differences(lines)
    pairs = [(old, new) for _, old, new in CASES] + [(CASES[0][1], CASES[0][2])] + 2 * [([None] * 5, [None] * 5)]
    expected = {}
    for i, field in enumerate(FIELDS):
        old = [(o[i][:-1] if i == 0 and o[i] else o[i]) for o, _ in pairs]
        expected[field] = sum((o if o != "" else None) != n[i] for o, (_, n) in zip(old, pairs))
    assert {r["field"]: (r["n_differ"], r["n_lines"]) for r in counted.collect()} == {f: (n, len(texts)) for f, n in expected.items()}
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Contains\(line#\d+, HTTP\)", plan)) == 1
    assert "gettimestamp" not in plan.lower()


def test_event_time(parsed):
    clean = parsed[0]
    assert clean[0]["event_time"] == UTC_T
    assert clean[3]["event_time"] == dt.datetime(2024, 1, 2, 1, 4, 5)
    assert clean[4]["event_time"] is None  # 31 February
    assert clean[13]["event_time"] is None


def test_clean_parse_keeps_every_row_and_column(spark):
    lines = spark.createDataFrame([(1, "x", "keep"), (2, None, "keep")], "id int, line string, other string")
    out = parse_access_log(lines)
    assert out.count() == 2
    assert "other" in out.columns
    assert out.where(F.col("parse_ok")).count() == 0


@pytest.mark.parametrize(
    "token,value",
    [("200", 200), ("200.5", 200), ("-3.9", -3), (".5", 0), ("+7", 7), ("1e3", None), ("abc", None),
     ("99999999999", None), ("-", None), ("", None)],
)
def test_lenient_int(spark, token, value):
    got = spark.range(1).select(parsing.lenient_int(F.lit(token)).alias("v")).first()["v"]
    assert got == value


def test_the_host_alone_takes_one_extraction(spark):
    # made-up lines; the last two hold the characters that mark and part the fields
    good = clf("h1", 3, "/x", 200, 1)
    texts = [good, f"  {good}", "junk line", "", None, good + " \x00", "\x01ok\x00" + good]
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id long, line string")
    alone = parse_access_log(lines, only=["host"])
    assert sorted(alone.select("line_id", "host").collect()) == sorted(parse_access_log(lines).select("line_id", "host").collect())
    plan = alone._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == 1 and "regexp_replace(" not in plan


def test_only_the_named_fields_are_parsed(spark):
    lines = spark.createDataFrame([(1, '10.0.0.1 - - [03/Mar/2025:10:00:00 +0000] "GET /a HTTP/1.1" 200 5')], "id int, line string")
    some = parse_access_log(lines, only=["host", "status"])
    assert [r.asDict() for r in some.drop("line").collect()] == [{"id": 1, "host": "10.0.0.1", "status": 200}]
    assert "gettimestamp" not in some._jdf.queryExecution().optimizedPlan().toString().lower()


def test_no_python_in_parse_plan(spark):
    lines = spark.createDataFrame([("x",)], "line string")
    plan = parse_access_log(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


# -- both engines agree on generated lines ------------------------------------------------
_PIECES = {
    "host": ["h1", "10.0.0.1", "::1", "Bot.Example.COM", "", " h3", "-"],
    "time": ["[02/Jan/2024:03:04:05 -0400]", "[29/Feb/2025:10:00:00 +0530]", "[02/jan/2024:03:04:05 -0400]",
             "[02/Jan/2024:03:04:05 +0000]", "[2024-01-02 03:04:05]", "[02/Jan/2024:24:00:00 -0000]"],
    "req": ['"GET /a.html HTTP/1.1"', '"GET /a b HTTP/1.0"', '"-"', '"get /x?q=\\"y\\" HTTP/1.1"', '"GET /"',
            '"POST /café/ü.html?x=1 HTTP/2.0"', '"GET /a HTTP/1.1', '""', '"BREW /pot HTTP/1.1 extra"'],
    "status": ["200", "404", "2000", "20", "-", "200.5", "599"],
    "size": ["", " 512", " -", " 3000000000", " 12a", " 99999999999999999999", " 0"],
    "tail": ["", " ", "\r", ' "-" "Mozilla/5.0"', "\t", " extra"],
}


def _random_lines(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        p = {k: rnd.choice(v) for k, v in _PIECES.items()}
        lead = rnd.choice(["", " ", "\t"])
        out.append(f"{lead}{p['host']} - - {p['time']} {p['req']} {p['status']}{p['size']}{p['tail']}")
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_spark_and_duckdb_parse_alike(spark, scratch, seed):
    lines = _random_lines(seed, 400)
    rows = [(i, f"file:/u/{seed}.log", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, source_file string, line_no int, line string")
    cols = ["line_id", "host", "timestamp", "path", "status", "content_size", "event_time", "parse_ok"]
    got = sorted(tuple(r) for r in parse_access_log(df).select(*cols).collect())

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("CREATE TABLE log_lines (line_id BIGINT, source_file VARCHAR, line_no INTEGER, line VARCHAR)")
    con.executemany("INSERT INTO log_lines VALUES (?, ?, ?, ?)", rows)
    want = sorted(tuple(r) for r in con.execute(duckdb_sql.PARSE_ACCESS_LOG_SQL).fetchall())
    assert got == want

    ccols = ["line_id", "host", "timestamp", "path", "status", "content_size"]
    got_c = sorted(tuple(r) for r in parse_access_log(df, mode="compat").select(*ccols).collect())
    want_c = sorted(tuple(r) for r in con.execute(duckdb_sql.PARSE_ACCESS_LOG_COMPAT_SQL).fetchall())
    assert got_c == want_c


# Made-up combined-format lines for the referer field.
_REQ = '10.0.0.9 - - [26/Mar/2025:10:00:00 +0000] "GET /a HTTP/1.1"'
REFERER_CASES = [
    (f'{_REQ} 200 12 "http://a.example/x" "Agent/1.0"', True, "http://a.example/x"),
    (f'{_REQ} 200 - "http://a.example/\\"q\\"" ""', True, 'http://a.example/\\"q\\"'),
    (f'{_REQ} 200 12 "-" "Agent/1.0"', True, None),
    (f'{_REQ} 200 12 "" "Agent/1.0"', True, None),
    (f'{_REQ} 200 12', True, None),
    (f'{_REQ} 200 "http://no-size.example/"', True, None),
    (f'{_REQ} 200 12 "http://a.example/"x', True, None),
    (f'\u0001host - - [26/Mar/2025:10:00:00 +0000] "GET /a HTTP/1.1" 200 12 "http://m.example/" ""', True,
     "http://m.example/"),
    ('\u0001ok\u0000 not a request', False, None),
    ("not a request", False, None),
    ("", False, None),
]


def test_referer_fields(spark):
    from accesslens.functions.parsing import referer_fields

    df = spark.createDataFrame([(i, line) for i, (line, _, _) in enumerate(REFERER_CASES)], "i int, line string")
    fields = referer_fields(F.col("line"))
    got = {r.i: (r.ok, r.ref) for r in df.select("i", fields["parse_ok"].alias("ok"), fields["referer"].alias("ref")).collect()}
    assert got == {i: (ok, ref) for i, (_, ok, ref) in enumerate(REFERER_CASES)}


def test_referer_parse_ok_agrees_with_clean_grammar(spark):
    from accesslens.functions.parsing import clean_fields, referer_fields

    df = spark.createDataFrame([(line,) for line, _, _ in REFERER_CASES], "line string")
    rows = df.select(
        clean_fields(F.col("line"))["parse_ok"].alias("a"), referer_fields(F.col("line"))["parse_ok"].alias("b")
    ).collect()
    assert all(r.a == r.b for r in rows)
