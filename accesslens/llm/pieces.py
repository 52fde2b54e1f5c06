"""Token ids of whole texts, and a bounded per-worker table of values of words."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import regex
import tiktoken

KEPT_WORDS = 300_000
LONG_WORD = 2_000
#: How byte-level vocabularies cut texts; possessive, so that long runs need no backtracking.
BYTE_LEVEL_PARTS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

#: Characters outside scripts whose kinds, lower case and composed forms are the same in every Unicode release.
RARE = regex.compile(r"[^\x00-\u0557\u2000-\u206f\u3000-\u9fff]").search

#: How vocabularies with word ends cut texts, and the same for texts of Latin letters, which ``re`` does faster.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LATIN, NUMERALS, BLANKS = "a-zA-ZªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
LATIN_PARTS = re.compile(f"[{LATIN}]++|[{NUMERALS}]|'(?:s|t|re|ve|m|ll|d)|[^{LATIN}{NUMERALS}{BLANKS}]++").findall
BEYOND_LATIN = re.compile("[^\x00-ɏ‐-‧]").search


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return [chr(b) if b in set(shown) else chr(256 + hidden.index(b)) for b in range(256)]


def load_tokenizer(path: str):
    """The tokenizer stored at ``path``, single-threaded: Spark runs one task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordCutter:
    """Cuts normalized texts into words, as the ``tokenizers`` file at ``path`` asks for.

    Letters of the newest Unicode releases are letters to some libraries only,
    so texts with rare characters go to ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            pattern = json.load(f)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._usual = pattern == WORD_PARTS
        self._all_scripts = regex.compile(pattern).findall
        self._library = load_tokenizer(path).pre_tokenizer

    def __call__(self, text: str) -> list[str]:
        if not BEYOND_LATIN(text) and self._usual:
            return LATIN_PARTS(text)
        if not RARE(text):
            return self._all_scripts(text)
        return [text[a:b] for _, (a, b) in self._library.pre_tokenize_str(text)]


class WordTable:
    """Values of words, filled in batches by ``encode`` and bounded in size.

    ``encode`` takes a list of distinct words and returns one value for each.
    When the table is full, the later half goes: frequent words come early.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], kept: int = KEPT_WORDS):
        self._encode, self._kept, self._known = encode, kept, {}

    def fill(self, words: Iterable[str]) -> dict:
        """The table, now holding every word of ``words``."""
        if len(self._known) > self._kept:
            self._known = dict(islice((x for x in self._known.items() if len(x[0]) < LONG_WORD), self._kept // 2))
        missing = [w for w in words if w not in self._known]
        if missing:
            self._known.update(zip(missing, self._encode(missing), strict=True))
        return self._known


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without added special tokens.

    Takes ``tokenizers`` files with byte-level vocabularies, and merges with
    ``tiktoken``, which gives the same ids in less than half the time.  Where
    the vocabulary marks word ends, each word is handed over with a line feed
    at its end; white space never gets into words there, and texts are composed
    and put in lower case first.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, special = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = {c: b for b, c in enumerate(byte_characters())}
        end = model.get("end_of_word_suffix")
        tokens = {}
        for token, number in model["vocab"].items():
            if token not in special:
                closed = bool(end) and token.endswith(end)
                text = bytes(byte[c] for c in (token.removesuffix(end) if closed else token))
                if not end or text == b"\n" * (not closed) or b"\n" not in text:
                    tokens[text + b"\n" * closed] = number
        # Single bytes first, then closed single bytes, then merges as they were learnt.
        order = sorted(tokens, key=lambda t: (len(t) > 1, not (end and len(t) == 2 and t.endswith(b"\n")), tokens[t]))
        self._ids = np.array([tokens[t] for t in order] + list(special.values()), "<u4")
        ranks = {t: rank for rank, t in enumerate(order)}
        added = {t: len(order) + k for k, t in enumerate(special)}
        self._encoding = tiktoken.Encoding("texts", pat_str=r"[^\n]+\n" if end else BYTE_LEVEL_PARTS, mergeable_ranks=ranks, special_tokens=added)
        self._words = None
        if end:
            self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
            self._words = WordCutter(path)
            self._normalizer = load_tokenizer(path).normalizer

    def _normalize(self, text: str) -> str:
        """Composed and in lower case, letter by letter: a sigma at a word's end is like any other."""
        if RARE(text):
            return self._normalizer.normalize_str(text)
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _closed_words(self, text: str) -> str:
        """All words of ``text``, a line feed after each; special strings stand as they are."""
        parts = self._special.split(text) if "<" in text else [text]
        for k in range(0, len(parts), 2):
            words = self._words(self._normalize(parts[k])) if parts[k] else []
            parts[k] = "\n".join([*words, ""])
        return "".join(parts)

    def token_bytes(self) -> dict[int, bytes]:
        """What each id of a byte-level vocabulary without word ends stands for."""
        size = self._encoding.n_vocab
        return {int(self._ids[k]): self._encoding.decode_single_token_bytes(k) for k in range(size)}

    def encode_plain(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text by a vocabulary without word ends; special strings count as ordinary text."""
        return [self._ids[self._encoding.encode_to_numpy(t, disallowed_special=())] for t in texts]

    def encode(self, texts: list[str]) -> list[bytes]:
        """One string of ids for each text."""
        if self._words:
            texts = map(self._closed_words, texts)
        return [self._ids[self._encoding.encode_to_numpy(t, allowed_special="all")].tobytes() for t in texts]
