"""Quality score and rules, source mix, neighbours and page text on small made-up tables."""

from __future__ import annotations

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from accesslens.llm.mixing import apportion, draw_mix, mix_sources
from accesslens.llm.neighbours import nearest_neighbours
from accesslens.llm.page_text import extract_page_text, read_page, site_templates
from accesslens.llm.quality_model import fit_quality_model, held_out, score_quality
from accesslens.llm.quality_rules import apply_quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, score string"
ODD = [None, "", " \n\t ", "a", "a b c d e a b c d e", "x\nx\n \n x\nx", "# * $ % & | < >", "same " * 3000]


def prose(rng: np.random.Generator, n: int) -> str:
    return " ".join(rng.choice(["the", "of", "and", "to", "river", "stone", "walked", "morning", "quiet", "garden"], n)) + "."


@pytest.fixture(scope="module")
def documents(spark):
    """Prose and shouted junk in turn, then odd texts; one row twice, and a column named like a result."""
    rng = np.random.default_rng(1)
    texts = [prose(rng, 80) if k % 2 else prose(rng, 80).upper().replace(" ", "!! $$ ") for k in range(300)]
    rows = [(k, t, "en" if k % 3 else None, [None, "a", "b", "c"][k % 4], "x") for k, t in enumerate([*texts, *ODD])]
    return spark.createDataFrame([*rows, rows[1]], SCHEMA)


def test_held_out_labels_are_predicted(spark, documents):
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)] + [(5, None), (None, 1), (9999, 0)], "doc_id long, quality int")
    model = fit_quality_model(documents, labels)
    rows = score_quality(documents, model).withColumn("held", held_out(F.col("doc_id"))).collect()
    assert len(rows) == 300 + len(ODD) + 1 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held and r.doc_id < 300]
    assert len(held) > 40 and np.mean([r.predicted == r.doc_id % 2 for r in held]) > 0.95


def test_a_model_without_labels_scores_all_alike(spark, documents):
    model = fit_quality_model(documents, spark.createDataFrame([], "doc_id long, quality int"))
    assert score_quality(documents, model).select("score").distinct().count() == 1


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = {}
    for k in range(len(words) - 4):
        windows.setdefault(tuple(words[k : k + 5]), []).append(k)
    again = {p for places in windows.values() if len(places) > 1 for k in places for p in range(k, k + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_rule_counts_and_verdicts(documents):
    texts = {r.doc_id: r.text for r in documents.collect()}
    rows = apply_quality_rules(documents).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        counts = counted(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (row.base_failed and row.kept)


def test_texts_full_of_symbols_are_dropped(spark):
    """Prose and made-up tables of words between bars, of all lengths, a tenth of them tables."""
    rng = np.random.default_rng(4)
    texts = [prose(rng, 40 + k) if k % 10 else prose(rng, 40 + k).replace(" ", " | ") for k in range(300)]
    rows = apply_quality_rules(spark.createDataFrame([(k, t, "en", None, None) for k, t in enumerate(texts)], SCHEMA), most_repeated=100).collect()
    assert {r.doc_id for r in rows if not r.kept} == set(range(0, 300, 10))


def test_mix_comes_near_its_targets(documents):
    sizes = {r.doc_id: (r.source, len((r.text or "").encode().split())) for r in documents.collect()}
    rows = mix_sources(documents).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(documents.repartition(5)).collect()))
    taken, targets = {}, {}
    for row in rows:
        source, size = sizes[row.doc_id]
        assert row["size"] == size and 0 <= row.taken <= 2 * size
        taken[source] = taken.get(source, 0) + row.taken
        targets[source] = row.target
    total = sum(r["size"] for r in rows)
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - t) <= 64 for s, t in targets.items())
    assert draw_mix(documents).columns == documents.columns


def test_blocks_go_to_the_highest_quotients(spark):
    targets = {"a": 5300.0, "b": 2400.0, "c": 1700.0, "d": 600.0, "e": 10.0, "f": 0.0}
    blocks = dict.fromkeys(targets, 0)
    for _ in range(round(sum(targets.values()) / 1000)):
        blocks[max(targets, key=lambda s: targets[s] / (2 * blocks[s] + 1))] += 1
    rows = apportion(spark.createDataFrame(list(targets.items()), "source string, target double"), 1000).collect()
    assert {r.source: r.blocks for r in rows} == blocks


def test_neighbours_equal_a_full_search(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((600, 16)).astype(np.float32)
    vectors[7] = vectors[8]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    bad = [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [float("inf")] + [1.0] * 15), (604, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5, block=200).collect()
    assert len(found) == 30 * 5
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    want = {(q, int(v)) for q in range(0, 600, 20) for v in np.lexsort((np.arange(600), -scores[q]))[:5]}
    assert len(want & {(r.query_id, r.vec_id) for r in found}) >= 0.97 * len(want)
    assert all(r.score == pytest.approx(scores[r.query_id, r.vec_id]) for r in found)


def test_copies_of_a_vector_rank_by_id(spark):
    rows = [(k, [1.0, 2.0, 2.0]) for k in range(300)] + [(1000 + k, [1.0, 2.0, -float(k)]) for k in range(5)] + [(7, [1.0, 2.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id").isin(2, 299, 1000), k=3, block=50).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == [
        (2, 1, 0, 9.0), (2, 2, 1, 9.0), (2, 3, 3, 9.0), (299, 1, 0, 9.0), (299, 2, 1, 9.0), (299, 3, 2, 9.0), (1000, 1, 0, 5.0), (1000, 2, 1, 5.0), (1000, 3, 2, 5.0)
    ]


def test_page_text_keeps_the_article_alone():
    page = """<html><head><title>T</title><script>"</p>"</script></head><body><nav><a>Menu</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p><b>One
    two<br>three<!-- no --><p>Four<form>Search</form></article><div id=comments><p>First!</div><footer>(c)</footer>"""
    assert read_page(page)[0] == ["A & B", "One two three", "Four"]


def test_templates_are_what_a_host_repeats(spark):
    rows = [(k, f"http://a.example/{k}", f"<body><div>Slogan of the site</div><p>Story {k}</p></body>") for k in range(8)]
    rows += [(8, "http://b.example/", "<body><div>Slogan of the site</div><p>Story 8"), (9, None, None), (10, "no url", ""), (11, "http://a.example/x", "<div")]
    found = {r.page_id: r.text for r in extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[k] == f"Story {k}" for k in range(8))
    assert found[8] == "Slogan of the site\nStory 8" and found[9] == "" and found[10] == ""


def page_texts(spark, bodies: list[str]) -> list[str]:
    """The texts of made-up pages of one host."""
    rows = [(k, f"http://a.example/{k}", f"<body>{body}</body>") for k, body in enumerate(bodies)]
    return [r.text for r in extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_a_wrapper_around_the_article_is_no_template(spark):
    wrapped = "<div class=page><header>Site</header><article><h1>Title {0}</h1><p>Story {0}</p></article></div>"
    assert page_texts(spark, [wrapped.format(k) for k in range(8)]) == [f"Title {k}\nStory {k}" for k in range(8)]
    page, inside = wrapped.format(1), "<h1>Title 1</h1><p>Story 1</p>"
    assert read_page(page, read_page(page)[1] - read_page(inside)[1])[0] == ["Title 1", "Story 1"]


def test_site_boxes_inside_articles_go_and_copies_stay(spark):
    inside = "<main><p>Story {0}</p><div class=x1><p>Join our club</p></div><p>End of {0}</p></main>"
    assert page_texts(spark, [inside.format(k) for k in range(8)]) == [f"Story {k}\nEnd of {k}" for k in range(8)]
    copies = page_texts(spark, ["<article><p>Told often</p><p>The end</p></article>"] * 8 + [f"<article><p>Story {k}</p></article>" for k in range(8)])
    assert copies == ["Told often\nThe end"] * 8 + [f"Story {k}" for k in range(8)]


def test_names_drop_no_article():
    for name in ("content has-sidebar", "no-sidebar", "with-comments", "sidebar"):
        assert read_page(f'<body><div class="{name}"><article><p class="share-price">Up 3 %</p></article><p>Other</p></div>')[0] == ["Up 3 %"]
    assert read_page("<body><form><main><h1>Title</h1><div id=promo><article>A long story</article></div></main></form>")[0] == ["Title", "A long story"]
    assert read_page("<body><article>Story</article><div class=related><article>A much longer teaser</article></div>")[0] == ["Story"]


def test_rare_subtrees_are_left_out_before_they_are_gathered(spark):
    """40 pages, each pair of five sharing a box of its own: 8 boxes on 5 pages each, none on a fifth of all."""
    rows = [("a.example", f"<body><div>Box {k // 5}</div><div>Everywhere</div><p>Story {k}</p></body>") for k in range(40)]
    found = site_templates(spark.createDataFrame(rows, "host string, html string"))
    assert [len(r.template) for r in found.collect()] == [1]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("collect_list") < plan.index("Join")
    assert "filter(" not in plan


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert apply_quality_rules(none).count() == mix_sources(none).count() == 0
    assert nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
    assert extract_page_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_headings_and_items_of_articles_stay_though_they_recur(spark):
    box = "<div class=promo><p>Get our letter</p><a href=/join>Join</a></div>"
    page = "<html><body><article><h1>Dish {k}</h1><h2>Ingredients</h2><ul><li>Salt</li><li>Root {k}</li></ul>{box}<p>Cook it {k} hours.</p></article></body></html>"
    rows = [(k, f"https://food.example/{k}", page.format(k=k, box=box)) for k in range(8)]
    found = extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {k: f"Dish {k}\nIngredients\nSalt\nRoot {k}\nCook it {k} hours." for k in range(8)}


@pytest.mark.parametrize(
    "unit",
    ["<a ", "<script ", "<!", "<a '", '<a <a ">"', "<!--", '<p class="'],
)
def test_broken_markup_is_read_in_one_pass(unit):
    # Made-up pages: a megabyte of tags or quotes that never end.  Reading them anew from every tag would take hours.
    started = time.monotonic()
    assert read_page("<p>Before</p>" + unit * (1_000_000 // len(unit)))[0][0] == "Before"
    deep = "<div>" * 50_000 + "</b>" * 50_000 + "<p>Inside</p>"
    assert read_page(deep)[0] == ["Inside"]
    assert time.monotonic() - started < 30


def test_markup_that_is_not_closed():
    assert read_page('<p title="a > b">One<svg viewBox="0"/> two<p>Three <b id=x>four</b> <!-- five')[0] == ["One two", "Three four"]
    assert read_page("1 < 2 <p>x</p><i")[0] == ["1 < 2", "x", "<i"]
