"""Personal data: strict finds against plain patterns, loose ones on texts kept out of the fit."""

from __future__ import annotations

import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from accesslens.llm.personal_data import KINDS, find_personal_data, fit_personal_data_model, passes_luhn, redact, strict_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plainly(text: str) -> list[tuple[int, int, int]]:
    out = []
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            fits = {
                "email": lambda: True,
                "ip": lambda m=m: all(int(p) < 256 for p in m.group().split(".")),
                "card": lambda d=digits: 16 <= len(d) <= 19 and passes_luhn(d),
                "phone": lambda d=digits: 8 <= len(d) <= 15,
            }[kind]
            if fits():
                out.append((number, *m.span()))
    return out


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["@", ".", "a", "_x", "-", "+", "1", "25", "256", " ", "(", ")", "/", "[", "é", "4111111111111111", "a@b.c", "+1 555", "1.2.3.4", "007"])).map("".join))
def test_strict_finds_equal_plain_patterns(text):
    assert strict_spans(text) == plainly(text)


@pytest.mark.parametrize("text", ["1" * 10**6, "a" * 10**6, "1." * 5 * 10**5, "+1 " * 3 * 10**5, "a@" * 5 * 10**5, "1 " * 5 * 10**5, "+1" + "." * 10**6, "(1" * 5 * 10**5])
def test_long_runs_take_little_time(text):
    start = time.monotonic()
    strict_spans(text)
    assert time.monotonic() - start < 5


def card(rng: random.Random) -> str:
    body = "".join(rng.choice("0123456789") for _ in range(15))
    return next(body + d for d in "0123456789" if passes_luhn(body + d))


def made_up(rng: random.Random, loose: bool) -> tuple[str, str]:
    """An invented piece of personal data, and its kind."""
    kind = rng.choice(KINDS)
    number = "".join(rng.choice("23456789") for _ in range(10))
    if kind == "email":
        name = rng.choice(["kim", "lou.f", "sam_9", "ana-b"])
        return (f"{name} at mail{number[0]} dot example dot org" if loose else f"{name}@mail{number[0]}.example.org"), kind
    if kind == "ip":
        return ("[.]" if loose else ".").join(str(rng.randrange(256)) for _ in range(4)), kind
    if kind == "card":
        digits = card(rng)
        return (".".join(digits[k : k + 4] for k in range(0, 16, 4)) if loose else digits), kind
    return (f"{number[:3]}-{number[3:6]}-{number[6:]}" if loose else f"+1 ({number[:3]}) {number[3:6]}-{number[6:]}"), kind


def sentence(rng: random.Random, inside: str) -> str:
    words = ["we", "met", "her", "at", "the", "old", "mill", "in", "1987", "for", "version 2.0.1", "and", "paid", "$1,250.50", "on", "12/03/2019"]
    before, after = (" ".join(rng.choices(words, k=8)) for _ in range(2))
    return f"{before} {inside} {after}"


@pytest.fixture(scope="module")
def model(spark):
    """Fitted on invented texts that hold personal data in its usual form alone."""
    rng = random.Random(1)
    rows = [(k, sentence(rng, made_up(rng, loose=False)[0] if k % 2 else "nothing")) for k in range(800)]
    return fit_personal_data_model(spark.createDataFrame(rows, "doc_id long, text string"))


def test_loose_notations_are_found_and_other_numbers_left(spark, model):
    rng = random.Random(2)
    wanted, rows = {}, []
    for k in range(400):
        inside, kind = made_up(rng, loose=True) if k % 2 else ("nothing", None)
        rows.append((k, sentence(rng, inside)))
        wanted[k] = kind and (kind, rows[-1][1].index(inside), rows[-1][1].index(inside) + len(inside))
    found = {r["doc_id"]: [tuple(s)[:3] for s in r["spans"]] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert sum(wanted[k] in found[k] for k in found if wanted[k]) >= 0.9 * 200
    assert sum(bool(found[k]) for k in found if not wanted[k]) <= 0.02 * 200


def test_redaction_and_odd_rows(spark, model):
    rows = [(1, None, "x"), (2, "", "x"), (None, "é a@b.org, 1.2.3.4!", "x"), (4, "no data", "x"), (4, "no data", "x")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string"), model)
    assert [tuple(s) for s in found.filter("doc_id is null").first()["spans"]] == [("email", 2, 9, True), ("ip", 11, 18, True)]
    assert sorted((r["text"] for r in redact(found).collect()), key=str) == ["", None, "no data", "no data", "é [email], [ip]!"]


def test_without_examples_nothing_is_added(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    nothing = fit_personal_data_model(empty)
    assert find_personal_data(empty, nothing).count() == 0
    assert nothing.accepted(["call 555-123-4567 now"]) == [[]]
