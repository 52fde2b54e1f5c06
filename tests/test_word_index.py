"""The word index: lookups, additions file by file, and additions that broke off."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from accesslens.plans import word_index
from accesslens.plans.word_index import WordIndex

SCHEMA = "line_id long, source_file string, line_no int, line string"
# Made-up lines: words in other scripts, repeated words, punctuation alone, and an empty line.
ONE = [(1, "a", 1, 'GET /Shop.html get "GET"'), (2, "a", 2, ""), (3, "a", 3, "--- //"), (4, "a", 4, "école ÉCOLE café-bar")]
TWO = [(5, "b", 1, "get école"), (5, "b", 1, "get école")]


@pytest.fixture
def index(spark, scratch):
    return WordIndex(spark, f"{scratch}/index-{uuid.uuid4().hex[:8]}")


def found(index, *words):
    return sorted(r["line_id"] for r in index.lines_with(list(words)).collect())


def test_lookups_and_additions(spark, index):
    index.add(spark.createDataFrame(ONE, SCHEMA))
    first = {tuple(r) for r in index.terms().collect()}
    assert first == {("a", "get", 1, 3, 1, 1), ("a", "shop", 1, 1, 1, 1), ("a", "html", 1, 1, 1, 1), ("a", "école", 1, 2, 4, 4), ("a", "café", 1, 1, 4, 4), ("a", "bar", 1, 1, 4, 4)}
    index.add(spark.createDataFrame(ONE + TWO, SCHEMA))  # file a is known already
    assert {tuple(r) for r in index.terms().collect()} - first == {("b", "get", 2, 2, 1, 1), ("b", "école", 2, 2, 1, 1)}
    assert found(index, "Get") == [1, 5]
    assert found(index, "get", "ÉCOLE", "get") == [5]
    assert found(index, "sho") == found(index, "get", "never") == []


def test_common_words_are_listed_block_by_block(spark, index, monkeypatch):
    monkeypatch.setattr(word_index, "BLOCK_LINES", 10)
    lines = spark.range(1, 96).select(F.col("id").alias("line_id"), F.lit("a").alias("source_file"), F.col("id").cast("int").alias("line_no"), F.lit("get").alias("line"))
    lists = word_index.postings(lines).select(F.size("line_ids")).collect()
    assert len(lists) == 10 and max(r[0] for r in lists) == 10
    index.add(lines)
    assert [tuple(r) for r in index.terms().collect()] == [("a", "get", 95, 95, 1, 95)]


def test_the_first_addition_shuffles_lines_once(spark, index):
    lines = spark.createDataFrame(ONE, SCHEMA)
    new = lines.join(index.files().select("source_file"), "source_file", "left_anti")
    plan = word_index.word_lists(new)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Repartition") == 1


def test_an_addition_broken_off_leaves_nothing(spark, index):
    rows = word_index.postings(spark.createDataFrame(ONE, SCHEMA)).select("*", F.lit("cut").alias("added"), F.lit(1).alias("bucket"))
    rows.drop("block").write.partitionBy("added", "bucket").parquet(f"{index.root}/postings")
    assert index.terms().count() == 0
    index.add(spark.createDataFrame(ONE, SCHEMA))
    assert found(index, "bar") == [4]
