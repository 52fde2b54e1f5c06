"""Near copies and repeated passages, against plain comparisons of everything with everything."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from accesslens.llm.components import connected_components
from accesslens.llm.near_duplicates import drop_near_duplicates, near_duplicates
from accesslens.llm.repeats import MANY, PLAIN, SPAN, WIDTH, drop_repeats, gathered, remove_repeats, repeated_spans, stretches

SCHEMA = "doc_id long, text string, kept string, n_chars long"


def made_up_texts() -> list[str | None]:
    """Random prose with copies, copies with a few words changed, shared passages and odd texts."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words, n))
    base, passage = prose(120), prose(60)
    texts = [prose(int(n)) for n in rng.integers(1, 200, 30)]
    for changes in range(12):  # from equal to hardly alike
        copy = base.split()
        for at in rng.integers(0, len(copy), changes * 2):
            copy[at] = "changed"
        texts.append(" ".join(copy))
    texts += [f"{prose(20)} {passage} {prose(20)}" for _ in range(4)]
    return [*texts, None, "", " \n ", "one", "One", "two words", texts[0], "é" * 150, "xé" * 150, "ab" * 5000]


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, t, "clash", len(t or "")) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(3)


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))) if words else frozenset()


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_a_full_comparison(documents, width, percent):
    sets, group = [shingles(t, width) for t in TEXTS], list(range(len(TEXTS)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = near_duplicates(documents, width, percent).collect()
    assert len(rows) == len(TEXTS) + 1
    assert {(r.doc_id, r.component_id, r.n_shingles, r.kept) for r in rows} == {(k, g, len(sets[k]), g == k) for k, g in enumerate(group)}
    left = drop_near_duplicates(documents, width, percent)
    assert left.columns == documents.columns
    assert sorted(r.doc_id for r in left.collect()) == [k for k, g in enumerate(group) if g == k]


def test_large_groups_are_compared_in_parts(documents):
    whole = {(r.doc_id, r.component_id) for r in near_duplicates(documents, 3, 85).collect()}
    assert {(r.doc_id, r.component_id) for r in near_duplicates(documents, 3, 85, chunk=200).collect()} == whole


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).repartition(7)
    rows = connected_components(edges.union(spark.createDataFrame([(900, 901)], "a long, b long"))).collect()
    assert {(r.node, r.root) for r in rows} == {(k, 0) for k in range(1, 200)} | {(901, 900)}


def test_removed_bytes_equal_a_full_comparison(documents):
    data = [(t or "").encode() for t in [*TEXTS, TEXTS[0]]]
    places = {}
    for k, text in enumerate(data):
        for at in range(len(text) - WIDTH + 1):
            places.setdefault(text[at : at + WIDTH], []).append((k, at))
    gone = [np.zeros(len(t), bool) for t in data]
    for found in places.values():
        if len(found) > 1:
            for k, at in found:
                gone[k][at : at + WIDTH] = True
    rows = remove_repeats(documents).collect()
    assert len(rows) == len(data)
    for row in rows:
        cut = gone[row.doc_id]
        runs = int(np.count_nonzero(np.diff(np.r_[0, cut.astype(int)]) == 1))
        assert (row.n_removed, row.n_spans) == (int(cut.sum()), runs)
        assert bytes(row.kept) == np.frombuffer(data[row.doc_id], np.uint8)[~cut].tobytes()
    assert any(g.any() and not g.all() for g in gone)


def in_surroundings(rng: np.random.Generator, n: int) -> np.ndarray:
    """Made-up texts of 300 bytes, a row each, that share the 100 in their middle alone."""
    texts = rng.integers(97, 123, (n, 300), np.uint8)
    texts[:, 100:200] = np.random.default_rng(5).integers(97, 123, 100, np.uint8)
    return texts


def test_a_passage_in_many_surroundings_sends_few_stretches_to_one_place():
    texts = in_surroundings(np.random.default_rng(6), 2000)
    rows = gathered(stretches(texts.ravel(), np.arange(2001) * 300, np.arange(2001)))
    dealt_by_digit = rows["first"][np.isin(rows["role"], [PLAIN, MANY])]
    assert np.unique(dealt_by_digit, return_counts=True)[1].max() <= 2


def test_rims_of_a_common_passage_equal_a_full_comparison(spark):
    texts = in_surroundings(np.random.default_rng(7), 60)
    for k in range(0, 60, 3):  # these share 50 to 69 bytes more, before or after the passage
        side = slice(50 - k // 3, 100) if k % 2 else slice(200, 250 + k // 3)
        texts[k + 1, side] = texts[k, side]
        texts[k + 1, 0 if k % 2 else -1] = texts[k, 0 if k % 2 else -1]
        if k % 4 == 0:
            texts[k + 1, 50:100] = texts[k, 50:100]
    data = [t.tobytes() for t in texts]
    places = {}
    for k, text in enumerate(data):
        for at in range(101):
            places.setdefault(text[at : at + WIDTH], []).append((k, at))
    gone = np.zeros(texts.shape, bool)
    for k, at in (p for found in places.values() if len(found) > 1 for p in found):
        gone[k, at : at + WIDTH] = True
    assert gone.any()
    table = spark.createDataFrame([(k, t.decode()) for k, t in enumerate(data)], "doc_id long, text string")
    for parts in (1, 7):
        assert {r.doc_id: r.n_removed for r in remove_repeats(table.repartition(parts)).collect()} == dict(enumerate(gone.sum(1).tolist()))


def test_crowded_digits_change_no_result(documents):
    def starts(crowd: int) -> dict[int, set[int]]:
        rows = repeated_spans(documents, bucket_bytes=1 << 12, crowd=crowd).collect()
        spans = {r["text_key"]: np.frombuffer(b"".join(r["spans"]), SPAN) for r in rows}
        return {k: {int(s) + i for s, n in v.tolist() for i in range(n)} for k, v in spans.items()}

    assert starts(0) == starts(1 << 30) != {}


def test_second_digits_have_64_bits():
    """Stretches around one common passage differ in this digit alone, so half of it would be too little."""
    texts = in_surroundings(np.random.default_rng(8), 2000)
    digits = stretches(texts.ravel(), np.arange(2001) * 300, np.arange(2001))["rest"].astype(np.uint64)
    assert len(np.unique(digits >> np.uint64(32))) > 1000 and len(np.unique(digits & np.uint64(0xFFFFFFFF))) > 1000


def test_documents_keep_their_columns_without_repeats(documents):
    left = drop_repeats(documents)
    assert left.columns == documents.columns and left.count() == len(TEXTS) + 1
    assert left.filter(F.col("n_chars") != F.length("text")).count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).count() == 0
    assert remove_repeats(none).count() == 0
