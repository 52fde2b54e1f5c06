"""Token alignment against a comparison of every token with every other."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from accesslens.llm import alignment
from accesslens.llm.alignment import align, align_documents
from accesslens.llm.pieces import byte_characters, load_tokenizer
from accesslens.session import fresh_dir

# Made-up texts: special strings, scripts that fall apart into bytes, and white space of all kinds.
TEXTS = [None, "", " ", "plain words, plainly", "<|endoftext|></s><0x41>", "日本 👩‍💻 naïve\t\n\n  x ", "ab" * 3000, "plain words again", "▁ sign", "é \x00 ﬁ"]
NAMES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def rows_of(texts: list[str | None]) -> list[tuple]:
    """What the corpus job returns, one text at a time and every pair of tokens at a time."""
    a_path, b_path = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in NAMES)
    a, b = load_tokenizer(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    byte = {c: k for k, c in enumerate(byte_characters())}
    found, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a_ids, b_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        a_bytes = [bytes(byte[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found.append(None)
            continue
        a_ends, b_ends = (np.cumsum([len(t) for t in x]).tolist() for x in (a_bytes, b_bytes))
        a_starts, b_starts = [0, *a_ends[:-1]], [0, *b_ends[:-1]]
        links = [(a_ids[i], b_ids[j]) for i in range(len(a_ids)) for j in range(len(b_ids)) if a_starts[i] < b_ends[j] and b_starts[j] < a_ends[i]]
        counts.update(links)
        cuts = [0, *sorted({*a_ends} & {*b_ends})]
        parts = [
            "|".join(",".join(str(i) for i, e in zip(ids, ends, strict=True) if low < e <= high) for ids, ends in ((a_ids, a_ends), (b_ids, b_ends)))
            for low, high in zip(cuts, cuts[1:], strict=False)
        ]
        found.append((len(a_ids), len(b_ids), len(parts), links, hashlib.sha256(";".join(parts).encode()).hexdigest()))
    best = Counter()
    for (_, right), n in counts.items():
        best[right] = max(best[right], n)
    return [
        (*f[:3], len(f[3]), sum(counts[p] == best[p[1]] for p in f[3]), sum(counts[p] for p in f[3]), f[4]) if f else (0, 0, 0, 0, 0, 0, "") for f in found
    ]


def test_documents_equal_brute_force(spark):
    rows = [(k, t, "clash", "clash") for k, t in enumerate(TEXTS)]
    documents = spark.createDataFrame([*rows, rows[3], (None, "no id", "", "")], "doc_id long, text string, chunk string, n_a string").repartition(4)
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in NAMES]
    got = sorted((tuple(r) for r in align_documents(documents, *paths).collect()), key=str)
    ids = [*range(len(TEXTS)), 3, None]
    expected = rows_of([*TEXTS, TEXTS[3], "no id"])
    assert got == sorted(((i, *e) for i, e in zip(ids, expected, strict=True)), key=str)


def test_stored_files_stay_small(spark, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", 1)
    folders = []
    monkeypatch.setattr(alignment, "fresh_dir", lambda *a: folders.append(fresh_dir(*a)) or folders[-1])
    documents = spark.range(50).selectExpr("id AS doc_id", "'some words' AS text").coalesce(1)
    assert align_documents(documents, *[os.path.join(os.environ["TOKENIZER_DIR"], n) for n in NAMES]).count() == 50
    per_file = spark.read.parquet(folders[0]).groupBy("_metadata.file_path").count().collect()
    assert sum(r["count"] for r in per_file) == 50 and max(r["count"] for r in per_file) <= alignment.CHUNKS_PER_FILE


def test_no_documents(spark):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in NAMES]
    assert align_documents(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(1, 29)), st.sets(st.integers(1, 29)))
def test_links_are_the_overlaps(a, b):
    sides = [sorted({*cuts, 30}) for cuts in (a, b)]
    ends = np.array([*sides[0], *sides[1]])
    starts = np.array([0, *sides[0][:-1], 0, *sides[1][:-1]])
    right = np.arange(len(ends)) >= len(sides[0])
    found = align(starts, ends, right)
    pairs = {(i, j) for i in np.flatnonzero(~right) for j in np.flatnonzero(right) if starts[i] < ends[j] and starts[j] < ends[i]}
    assert sorted(zip(found.left, found.right, strict=True)) == sorted(pairs)
    assert found.group[-1] + 1 == len({*sides[0]} & {*sides[1]})
