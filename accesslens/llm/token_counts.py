"""Token counts of whole texts, by merging symbols of many words at once.

The vocabulary is a byte-level one with word ends, stored as a ``tokenizers``
JSON file.  Distinct words of a batch are held as one ragged array of symbol
ids.  Every pass finds each word's lowest-ranked adjacent pair and applies it
at all its places simultaneously, until no word has a pair left that the
vocabulary merges.  What survives are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from accesslens.llm.arrays import in_slices
from accesslens.llm.pieces import WordCutter, WordTable, byte_characters, load_tokenizer

NO_RANK = np.iinfo(np.int64).max


class RankMerger:
    """Merges the symbols of many words at once, lowest rank first."""

    def __init__(self, vocabulary: dict[str, int], merges: list, word_end: str):
        characters = byte_characters()
        self._inner = np.array([vocabulary[c] for c in characters], np.int64)
        self._last = np.array([vocabulary[c + word_end] for c in characters], np.int64)
        self._size = max(vocabulary.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocabulary[a] * self._size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self._size + right
        at = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
        return np.where(self._keys[at] == wanted, self._ranks[at], NO_RANK)

    def counts(self, words: list[bytes]) -> np.ndarray:
        """Surviving symbols of each word; words hold at least one byte."""
        left = np.zeros(len(words), np.int64)
        if not words:
            return left
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(lengths)
        symbols = self._inner[data]
        symbols[ends - 1] = self._last[data[ends - 1]]
        of = np.repeat(np.arange(len(words)), lengths)
        ranks = np.full(len(symbols), NO_RANK)
        inside = of[1:] == of[:-1]
        ranks[:-1][inside] = self._rank(symbols[:-1][inside], symbols[1:][inside])
        while len(of):
            starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
            sizes = np.diff(np.r_[starts, len(of)])
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NO_RANK
            if done.any():
                left[of[starts[done]]] = sizes[done]
                go_on = np.repeat(~done, sizes)
                symbols, of, ranks = symbols[go_on], of[go_on], ranks[go_on]
                lowest, sizes = lowest[~done], sizes[~done]
                if not len(of):
                    break
            hit = ranks == np.repeat(lowest, sizes)
            # In a run such as "aaa" pairs overlap: from the left, every second one merges.
            place = np.arange(len(hit))
            run_start = np.maximum.accumulate(np.where(hit & ~np.r_[False, hit[:-1]], place, 0))
            hit &= (place - run_start) % 2 == 0
            at = np.flatnonzero(hit)
            symbols[at] = self._merged[ranks[at]]
            stays = np.ones(len(hit), bool)
            stays[at + 1] = False
            changed = np.zeros(len(hit), bool)
            changed[at] = True
            symbols, of, ranks, changed = symbols[stays], of[stays], ranks[stays], changed[stays]
            changed[:-1] |= changed[1:]  # the pair before a merged symbol is new as well
            again = np.flatnonzero(changed)
            follows = np.zeros(len(again), bool)
            inner = again < len(of) - 1
            follows[inner] = of[again[inner]] == of[again[inner] + 1]
            ranks[again] = NO_RANK
            again = again[follows]
            ranks[again] = self._rank(symbols[again], symbols[again + 1])
        return left


class TokenCounter:
    """Counts tokens of texts; remembers the counts of words in a bounded table."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self._normalize = load_tokenizer(path).normalizer.normalize_str
        self._split = WordCutter(path)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, special)))
        self._merger = RankMerger(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self._table = WordTable(self._word_counts)

    def _word_counts(self, words: list[str]) -> list[int]:
        fixed, parts, of = np.zeros(len(words), np.int64), [], []
        for k, word in enumerate(words):
            plain = [word]
            if "<" in word:
                plain = self._special.split(word)
                fixed[k] = len(plain) - 1
            for text in plain:
                found = self._split(self._normalize(text)) if text else []
                parts += found
                of += [k] * len(found)
        distinct = list(dict.fromkeys(parts))
        counts = dict(zip(distinct, self._merger.counts([p.encode() for p in distinct]).tolist(), strict=True))
        np.add.at(fixed, np.array(of, np.int64), np.array([counts[p] for p in parts], np.int64))
        return fixed.tolist()

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text.  No token crosses a blank, so words count on their own."""
        cut = [(t or "").split(" ") for t in texts]
        known = self._table.fill(set().union(*cut))
        return [sum(map(known.__getitem__, words)) for words in cut]


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    """One counter a worker process, kept from task to task."""
    return TokenCounter(path)


def n_tokens(text: Column, tokenizer_path: str) -> Column:
    """Tokens of ``text`` under the vocabulary at ``tokenizer_path``; 0 for null."""

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts = [n for part in in_slices(batch) for n in _counter(tokenizer_path).count(part.to_pylist())]
            yield pa.array(counts, pa.int64())

    return count(text)


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Sizes of every document: bytes, tokens and whether it exceeds ``limit`` tokens.

    Reads ``doc_id`` and ``text`` and returns one row for each row, repeats
    included; other columns are left out.  Null and empty texts have 0 bytes
    and 0 tokens.
    """
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens(F.col("text"), tokenizer_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
