"""Token counts, packing and id files, against the tokenizers library itself."""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pytest

from accesslens.llm.id_files import read_id_files, write_id_files
from accesslens.llm.packing import pack_documents, plan_runs
from accesslens.llm.pieces import TextEncoder, load_tokenizer
from accesslens.llm.range_coder import decode_block, encode_block
from accesslens.llm.token_counts import TokenCounter, count_tokens

# Made-up texts with everything that cutting at blanks could get wrong.
TEXTS = [
    None,
    "",
    " ",
    "\n\t  \n",
    "The cat's mat, isn't it? 12345 #1!",
    "a  b   c\n\nd \te ",
    "<|endoftext|> and <|startoftext|>x<|endoftext|>",
    "ÉCOLE straße İstanbul ΣΑΣ été ́x",
    "日本語 テキスト 👩‍💻 ok",
    "\x1c\x1f odd \x85 space here",
    "aaaaaaaaaaaaaaaaaaaaaaaaa" * 20,
    "word " * 3000,
    " " * 50_000 + "x" * 50_000 + "\n" * 50_000,
    "ΟΔΟΣ ΣΑΣ. 'S we'LL DON'T’S ǅ Ⅷ½² \ufeffé",
    "<|endoftext",
    "government\u209d x\u0558y \u058b\ua7ce1 \u088f\U000107bb",  # letters to some Unicode releases only
    "½²x ǅ·Ⅷ а́б 1\x852\xa03 “quoted”—so… naïve",
]
WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"
SCHEMA = "doc_id long, text string, n_tokens string, length string"


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected(name: str, text: str | None) -> list[int]:
    return load_tokenizer(path(name)).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def documents(spark):
    """The texts, one row twice, a row without id, and columns named like results."""
    rows = [(k, t, "x", "y") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", "x", "y")], SCHEMA)


def test_counts_equal_the_library():
    assert TokenCounter(path(WORDS)).count(TEXTS) == [len(expected(WORDS, t)) for t in TEXTS]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_ids_equal_the_library(name):
    found = TextEncoder(path(name)).encode([t or "" for t in TEXTS])
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [expected(name, t) for t in TEXTS]


def test_count_tokens_rows(documents):
    rows = count_tokens(documents, path(WORDS)).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(expected(WORDS, text)))
        assert row.over_limit == (row.n_tokens > 2048)


def test_sequences_are_gapless_and_hold_every_id(documents):
    rows = pack_documents(documents, path(BYTES), 512).collect()
    places = {}
    for row in rows:
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
        ids = expected(BYTES, "no id" if row.doc_id is None else TEXTS[row.doc_id]) + [0]
        piece = np.array(ids[row.start : row.start + row.length], "<u4")
        assert len(piece) == row.length and zlib.crc32(piece.tobytes()) == row.ids_crc32
    for used in places.values():
        used.sort()
        assert [o for o, _ in used] == [sum(n for _, n in used[:k]) for k in range(len(used))]
        assert sum(n for _, n in used) <= 512
    assert sum(r.length for r in rows if r.doc_id == 4) == 2 * (len(expected(BYTES, TEXTS[4])) + 1)


@pytest.mark.parametrize("seed", range(4))
def test_plans_place_each_length_once_and_waste_little(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 101, rng.integers(1, 4000)) if seed else np.full(1000, 7)
    names, counts = np.unique(lengths, return_counts=True)
    filled, placed = {}, {}
    for length, first, end, sequence, each, offset in plan_runs(dict(zip(names.tolist(), counts.tolist(), strict=True)), 100):
        for k in range(end - first):
            filled.setdefault(sequence + k // each, []).append((offset + k % each * length, length))
            placed.setdefault(length, []).append(first + k)
    assert {n: sorted(p) for n, p in placed.items()} == {n: list(range(c)) for n, c in zip(names.tolist(), counts.tolist(), strict=True)}
    for used in filled.values():
        used.sort()
        assert all(o == sum(n for _, n in used[:k]) for k, (o, _) in enumerate(used)) and sum(n for _, n in used) <= 100
    least = -(-int(lengths.sum()) // 100) if seed else -(-1000 // 14)
    assert len(filled) <= least * 1.02 + 1


@pytest.mark.parametrize("n", [0, 1, 2, 300, 5000, 70_000])
def test_coded_blocks_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (np.zeros(n, np.int64), rng.integers(0, 49_408, n), np.minimum(rng.zipf(1.3, n), 49_407)):
        assert (decode_block(encode_block(ids, 49_408)) == ids).all()


def test_a_damaged_block_is_refused():
    block = bytearray(encode_block(np.arange(1000), 49_408))
    block[100] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        decode_block(bytes(block))


def test_id_files_read_back_in_order(documents, scratch):
    out = f"{scratch}/ids-{uuid.uuid4().hex[:8]}"
    write_id_files(documents, path(WORDS), out, end_id=2)
    rows = sorted(read_id_files(documents.sparkSession, out).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 4, 4, *range(5, len(TEXTS))]
    start = 0
    for row in rows:
        ids = expected(WORDS, "no id" if row.doc_id is None else TEXTS[row.doc_id]) + [2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist(), row.n_tokens) == (start, ids, len(ids))
        start += len(ids)


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert count_tokens(none, path(WORDS)).count() == 0
    assert pack_documents(none, path(BYTES)).count() == 0
    out = f"{scratch}/ids-{uuid.uuid4().hex[:8]}"
    write_id_files(none, path(WORDS), out, end_id=2)
    assert read_id_files(spark, out).count() == 0
