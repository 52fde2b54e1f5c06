"""The index of triples: its counts, and searches that equal a search of all lines."""

from __future__ import annotations

import uuid

import numpy as np
import pytest

from accesslens.operators.search import search_logs
from accesslens.plans.substring_index import SubstringIndex
from accesslens.plans.word_index import WordIndex, pack, unpack
from accesslens.sources.tables import Tables

SCHEMA = "line_id long, source_file string, line_no int, line string"
# Made-up lines: short and empty ones, a character beyond 16 bits, a line feed, a repeated row.
LINES = [
    (1, "a", 1, "GET /Shop"), (2, "a", 2, ""), (3, "a", 3, "ab"), (4, "a", 4, "x"), (5, "b", 1, "\U0001f600\U0001f600ab\n"),
    (6, "b", 2, "aaaa"), (6, "b", 2, "aaaa"), (900, "b", 3, "ÉCOLE shop get"),
]


@pytest.fixture
def index(spark, scratch):
    return SubstringIndex(spark, f"{scratch}/triples-{uuid.uuid4().hex[:8]}")


def test_counts_grow_file_by_file(spark, index):
    lines = spark.createDataFrame(LINES, SCHEMA)
    index.add(lines.where("source_file = 'a'"))
    first = {tuple(r) for r in index.triples().collect()}
    assert first == {("a", t, 1) for t in ("get", "et ", "t /", " /s", "/sh", "sho", "hop")}
    index.add(lines)
    both = {tuple(r) for r in index.triples().collect()}
    assert first < both and ("b", "aaa", 2) in both
    assert {t for f, t, _ in both if "\U0001f600" in t} == {"\U0001f600\U0001f600a", "\U0001f600ab"}


@pytest.mark.parametrize(
    "terms", [["shop"], ["HOP", "get"], ["a"], ["ab"], ["x"], ["a", "b"], ["\U0001f600"], ["ab\n"], ["école", "p"], ["", "shop"], [""], [], ["never"], ["aaa", "zz"], [None, "et"]]
)
def test_searches_equal_a_full_search(spark, index, terms):
    lines = spark.createDataFrame(LINES, SCHEMA)
    index.add(lines)
    assert sorted(map(tuple, index.search(lines, terms).select("line_id", "line").collect())) == sorted(
        map(tuple, search_logs(lines, terms).select("line_id", "line").collect())
    )


def test_only_lines_are_shuffled(spark):
    lines = spark.createDataFrame(LINES, SCHEMA)
    for lists in (SubstringIndex.lists, WordIndex.lists):
        plan = lists(lines)._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate" not in plan and plan.index("MapInArrow") < plan.index("Repartition")


def test_packed_ids_come_back():
    ids = np.array([0, 63, -64, 64, 1 << 40, -(1 << 62), (1 << 62) - 1, 5], np.int64)
    packed, sizes = pack(ids)
    assert unpack(packed).tolist() == ids.tolist() and sizes.tolist()[:4] == [1, 1, 1, 2] and sizes.sum() == len(packed)


def test_searches_of_stored_lines(spark, small, index):
    lines = Tables(spark, small).log_lines
    index.add(lines)
    for terms in (["get", " 404 ", "Mozilla"], ['"'], ["index.h"]):
        got, want = (sorted(r["line_id"] for r in rows.collect()) for rows in (index.search(lines, terms), search_logs(lines, terms)))
        assert got == want and want
