"""Personal data in texts: strict formats, and loosely written ones that a trained model accepts.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual form
are found by fixed rules.  Generators then propose whatever else might be one, such
as "jo (at) mail dot org" or a number without its country code.  Proposals may
overlap.  Boosted trees judge each by its format and its surroundings, and the best
ones above their kind's threshold are added.

No labels are needed: the strict finds of a sample of the corpus, rewritten in loose
forms where they stand, show what to accept.  Other proposals there show what not to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from accesslens.llm.arrays import in_slices
from accesslens.llm.quality_model import Trees, fit_trees

KINDS = ["email", "ip", "card", "phone"]
SPANS = "array<struct<kind: string, start: int, end: int, strict: boolean>>"

#: Everything numeric lies in such a run, so all other patterns look at these alone.
NUMERIC = re.compile(r"[0-9+(][0-9 .()+/\[\]-]*")
LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

AT = re.compile(r" ?(?:@|\(at\)|\[at\]) ?| at ")
LOOSE_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\.| ?(?:\(dot\)|\[dot\]) ?| dot )[A-Za-z0-9-]{1,63})+")
LOOSE_NUMBER = re.compile(r"[+(]?[0-9](?:[ ().\-/\[\]]{0,3}[0-9])++")
#: No address or number is longer than this when written loosely.
LONGEST = 160
AROUND = 40
Span = tuple[int, int, int]  # kind, start, end


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others, as on payment cards."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[0::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _local_start(text: str, at: int, least: int) -> int:
    """Where the run of characters allowed before an @ at ``at`` begins."""
    start = at
    while start > least and text[start - 1] in LOCAL:
        start -= 1
    return start


def strict_spans(text: str) -> list[Span]:
    """Finds in their usual form, by kind and start; those of one kind do not overlap."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = _local_start(text, at, last)
        domain = DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            found.append((0, start, last))
        at = text.find("@", last)
    for area in NUMERIC.finditer(text):
        if area.end() - area.start() > 6:
            for m in IP.finditer(text, *area.span()):
                if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m.group().split(".")):
                    found.append((1, *m.span()))
            for m in CARD.finditer(text, *area.span()):
                digits = m.group().replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((2, *m.span()))
            for m in PHONE.finditer(text, *area.span()):
                if 8 <= sum(map(str.isdigit, m.group())) <= 15:
                    found.append((3, *m.span()))
    return sorted(found)


def _numbers_in(chain: str, at: int) -> Iterator[Span]:
    """Every row of whole pieces between blanks that has as many digits as a number of some kind."""
    pieces = [(m.start(), m.end()) for m in re.finditer("[^ ]+", chain)]
    for k, (a, _) in enumerate(pieces):
        sizes: list[int] = []
        for c, b in pieces[k:]:
            sizes += map(len, re.findall("[0-9]+", chain[c:b]))
            n = sum(sizes)
            if n > 19 or b - a > LONGEST:
                break
            if len(sizes) == 4 and n <= 12:
                yield 1, at + a, at + b
            if 13 <= n:
                yield 2, at + a, at + b
            if 7 <= n <= 15:
                yield 3, at + a, at + b


def proposals(text: str) -> list[Span]:
    """Whatever might be personal data, in any notation; proposals may overlap."""
    found = set()
    for m in AT.finditer(text):
        start = _local_start(text, m.start(), max(0, m.start() - 64))
        domain = LOOSE_DOMAIN.match(text, m.end()) if start < m.start() else None
        if domain:
            found.add((0, start, domain.end()))
    for area in NUMERIC.finditer(text):
        if area.end() - area.start() > 6:
            for m in LOOSE_NUMBER.finditer(text, *area.span()):
                found.update(_numbers_in(m.group(), m.start()))
    return sorted(found)


def describe(text: str, span: Span) -> list[float]:
    """Numbers that tell a proposal's format and surroundings."""
    kind, start, end = span
    inside, before, after = text[start:end], text[max(0, start - AROUND) : start], text[end : end + AROUND]
    groups = re.findall("[0-9]+", inside)
    sizes = [len(g) for g in groups] or [0]
    digits = "".join(groups)
    word = before.split()[-1].lower() if before.split() else ""
    word_hash = crc32(word.encode())
    return [
        *(kind == k for k in range(len(KINDS))),
        len(inside), len(digits), len(groups), max(sizes), min(sizes), sizes[0], sizes[-1],
        *(inside.count(c) for c in " .-/([@+"),
        all(len(g) < 4 and int(g) < 256 for g in groups), bool(digits) and len(digits) < 20 and passes_luhn(digits),
        " at " in inside, " dot " in inside or "dot)" in inside or "dot]" in inside,
        inside[0] == "0", before[-1:].isalnum(), after[:1].isalnum(), before[-1:].isspace(), after[:1].isspace(),
        before[-1:] in list("$#=:\"'/"), sum(map(str.isdigit, before)), sum(map(str.isdigit, after)),
        len(word), word.isalpha(), *((word_hash >> k) & 1 for k in range(6)),
    ]


def rewritten(kind: int, found: str) -> list[str]:
    """A strict find in loose notations."""
    if kind == 0:
        name, _, host = found.partition("@")
        return [f"{name} at {host.replace('.', ' dot ')}", f"{name}(at){host}", f"{name} [at] {host.replace('.', ' [dot] ')}", f"{name} @ {host}"]
    if kind == 1:
        return [found.replace(".", "[.]"), found.replace(".", " . "), found.replace(".", "-")]
    digits = re.sub("[^0-9]", "", found)
    if kind == 2:
        fours = [digits[k : k + 4] for k in range(0, len(digits), 4)]
        return [".".join(fours), "/".join(fours), "  ".join(fours)]
    local = digits[-10:]
    return [f"({local[:3]}) {local[3:6]}-{local[6:]}", f"{local[:3]}-{local[3:6]}-{local[6:]}", f"{local[:3]}.{local[3:6]}.{local[6:]}", f"00{digits[:-10]} {local[:3]} {local[3:]}"]


def overlaps(span: Span, others: list[Span]) -> bool:
    return any(span[1] < end and start < span[2] for _, start, end in others)


def examples(text: str) -> Iterator[tuple[list[float], int]]:
    """Described proposals of a text with their labels: 1 for rewritten strict finds, 0 for others."""
    strict = strict_spans(text)
    for kind, start, end in strict:
        before, after = text[max(0, start - 2 * AROUND) : start], text[end : end + 2 * AROUND]
        for new in rewritten(kind, text[start:end]):
            window, wanted = before + new + after, (kind, len(before), len(before) + len(new))
            yield from ((describe(window, p), int(p == wanted)) for p in proposals(window) if overlaps(p, [wanted]))
    yield from ((describe(text, p), 0) for p in proposals(text) if not overlaps(p, strict))


@dataclass
class PersonalDataModel:
    trees: Trees
    thresholds: np.ndarray  # one a kind

    def accepted(self, texts: list[str]) -> list[list[Span]]:
        """What to add to the strict finds of each text: the best proposals that overlap nothing better."""
        strict = [strict_spans(t) for t in texts]
        open_ = [(k, p) for k, t in enumerate(texts) for p in proposals(t) if not overlaps(p, strict[k])]
        out: list[list[Span]] = [[] for _ in texts]
        if open_:
            scores = self.trees.score(np.array([describe(texts[k], p) for k, p in open_], float))
            good = np.flatnonzero(scores >= self.thresholds[[p[0] for _, p in open_]])
            for at in good[np.argsort(-scores[good], kind="stable")]:
                k, p = open_[at]
                if not overlaps(p, out[k]):
                    out[k].append(p)
        return out


def threshold(scores: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """The lowest score from which on at least ``precision`` of the labels are 1; infinite if there is none."""
    order = np.argsort(-scores, kind="stable")
    scores, right = scores[order], np.cumsum(labels[order]) / np.arange(1, len(labels) + 1)
    last = np.r_[scores[1:] != scores[:-1], True][: len(scores)]  # equal scores stand or fall together
    good = np.flatnonzero(last & (right >= precision))
    return max(0.5, float(scores[good[-1]])) if len(good) else np.inf


def fit_personal_data_model(documents: DataFrame, most_texts: int = 4000, most_examples: int = 20_000, precision: float = 0.98, seed: int = 13) -> PersonalDataModel:
    """Learns which loosely written proposals are personal data, from ``text`` of a sample of documents.

    At most ``most_texts`` document ids with a digit or an @ in the text are
    drawn by a seeded hash, and of their examples at most ``most_examples``, so
    the driver holds some MB.  Every fourth example is kept out of the fit and sets
    each kind's threshold for ``precision``.  Kinds without examples are never added.
    """

    def describe_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_slices(whole, 0)):
            rows = [e for text in batch.column(0).to_pylist() for e in examples(text)]
            columns = [pa.array([x for x, _ in rows], pa.list_(pa.float64())), pa.array([y for _, y in rows], pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["x", "y"])

    ids = documents.filter(F.col("text").rlike("[0-9@]") & F.col("doc_id").isNotNull()).select("doc_id")
    sample = ids.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most_texts).distinct()
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text").filter("text is not null")
    found = texts.mapInArrow(describe_all, "x array<double>, y int").orderBy(F.xxhash64("x", "y"), "x", "y").limit(most_examples).toArrow()
    y = found["y"].to_numpy().astype(float)
    width = len(describe("0", (0, 0, 1)))
    x = np.array(found["x"].to_pylist(), float).reshape(len(y), width)
    kept_out = np.arange(len(y)) % 4 == 0
    trees = fit_trees(x[~kept_out], y[~kept_out])
    scores, kinds = trees.score(x[kept_out]), x[kept_out, : len(KINDS)] > 0
    return PersonalDataModel(trees, np.array([threshold(scores[k], y[kept_out][k], precision) for k in kinds.T]))


def find_personal_data(documents: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Every row of ``documents`` with ``spans``: all finds in ``text``, by kind and start.

    Starts and ends count characters; ``strict`` tells finds in their usual form
    from those the model added.  Null and empty texts have none.  A column
    ``spans`` that the rows had is replaced.
    """

    @arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())]))
        for batch in batches:
            rows = []
            for part in in_slices(batch):
                texts = [t or "" for t in part.to_pylist()]
                for text, added in zip(texts, model.accepted(texts), strict=True):
                    both = sorted([(*s, True) for s in strict_spans(text)] + [(*s, False) for s in added])
                    rows.append([{"kind": KINDS[k], "start": a, "end": b, "strict": strict} for k, a, b, strict in both])
            yield pa.array(rows, kind)

    return documents.withColumn("spans", spans("text"))


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` of ``find_personal_data`` with each find in ``text`` replaced by its kind in brackets; ``spans`` goes.

    Where finds overlap, all their characters go and the first names the kind.
    """

    @arrow_udf("string")
    def without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            out = []
            for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
                parts, last = [], 0
                for span in sorted(found or [], key=lambda s: (s["start"], -s["end"])):
                    if span["start"] >= last:
                        parts += [text[last : span["start"]], f"[{span['kind']}]"]
                    last = max(last, span["end"])
                out.append(None if text is None else "".join([*parts, text[last:]]))
            yield pa.array(out, pa.string())

    return documents.withColumn("text", without("text", "spans")).drop("spans")
