"""An adaptive range coder for blocks of token ids.

A block's ids stand in parallel lanes, each lane a stretch of the text, and all
lanes are coded one id a step, so that every step is a few array operations.
One model serves all lanes of a block and starts anew with the next block:

* order 2: the id that last followed the two ids before,
* order 1: the id that last followed the id before,
* order 0: how often each id has occurred.

How often predictions of each order and confidence came true so far sets their
weights in the mix that drives the coder.
"""

from __future__ import annotations

import zlib

import numpy as np

BITS = 24
TOTAL = 1 << BITS
DIGIT = 31  # bits a code word; the coder's window holds two words
LANES, STEPS = 4096, 256
BLOCK_IDS = LANES * STEPS
CONTEXTS = 1 << 18
LEAST = 8  # of TOTAL, for an id that has not occurred yet


class MixedModel:
    """Ranges of TOTAL for the ids that may come next in each lane.

    Table entries hold a predicted id times 4, plus how sure it is (0 to 3).
    """

    def __init__(self, lanes: int, vocabulary: int):
        self._after_two, self._after_one = np.zeros(CONTEXTS, np.int32), np.zeros(vocabulary, np.int32)
        self._counts = np.zeros(vocabulary, np.int64)
        self._tried, self._true = np.full((2, 4), 8.0), np.full((2, 4), 1.0)
        self._before, self._last = np.zeros(lanes, np.int32), np.zeros(lanes, np.int32)
        self._seen: list[tuple] = []
        self._refresh()

    def _refresh(self) -> None:
        if self._seen:
            ids, two, one, hit_two, hit_one = map(np.concatenate, zip(*self._seen, strict=True))
            self._counts += np.bincount(ids, minlength=len(self._counts))
            tried_one = np.bincount(one, minlength=4) - np.bincount(one[hit_two], minlength=4)
            self._tried += [np.bincount(two, minlength=4), tried_one]
            self._true += [np.bincount(two[hit_two], minlength=4), np.bincount(one[hit_one], minlength=4)]
            self._seen = []
        free = TOTAL - LEAST * len(self._counts)
        shares = self._counts * (free / max(1, int(self._counts.sum())))
        self._starts = np.zeros(len(shares) + 1, np.int32)
        np.cumsum(shares.astype(np.int32) + LEAST, out=self._starts[1:])
        self._starts[-1] = TOTAL
        # At most 3/4 and 1/2, so that an eighth is always left to order 0.
        self._weights = (np.clip(self._true / self._tried, 1 / 1024, [[0.75], [0.5]]) * TOTAL).astype(np.int64)

    def predict(self) -> None:
        mixed = self._before * np.int32(40503) + self._last * np.int32(30011)
        self._context = (mixed ^ (mixed >> 15)) & np.int32(CONTEXTS - 1)
        two, one = self._after_two[self._context], self._after_one[self._last]
        self._two, self._two_sure, self._one, self._one_sure = two >> 2, two & 3, one >> 2, one & 3
        self._w2 = self._weights[0][self._two_sure]
        self._w1 = ((self._weights[1][self._one_sure] * (TOTAL - self._w2)) >> BITS) * (self._one != self._two)
        self._base = self._w2 + self._w1
        self._rest = TOTAL - self._base

    def find(self, at: np.ndarray) -> np.ndarray:
        """The ids whose ranges hold the points ``at``."""
        ids = np.where(at < self._w2, self._two, self._one)
        other = np.flatnonzero(at >= self._base)
        point = (((at[other] - self._base[other] + 1) << BITS) - 1) // self._rest[other]
        ids[other] = np.searchsorted(self._starts, point.astype(np.int32), side="right") - 1
        return ids

    def ranges(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each lane's range for its id; the model then learns the ids."""
        hit_two, same_one = ids == self._two, ids == self._one
        at_two, at_one = np.flatnonzero(hit_two), np.flatnonzero(same_one > hit_two)
        start = (self._starts[ids] * self._rest) >> BITS
        size = ((self._starts[ids + 1] * self._rest) >> BITS) - start
        start += self._base
        start[at_one], size[at_one] = self._w2[at_one], self._w1[at_one]
        start[at_two], size[at_two] = 0, self._w2[at_two]
        entry = ids << 2
        self._after_two[self._context] = entry + np.minimum(self._two_sure + 1, 3) * hit_two
        self._after_one[self._last] = entry + np.minimum(self._one_sure + 1, 3) * same_one
        self._seen.append((ids, self._two_sure, self._one_sure, hit_two, same_one > hit_two))
        if len(self._seen) == 16:
            self._refresh()
        self._before, self._last = self._last, ids
        return start, size


def _shape(n: int) -> tuple[int, int]:
    lanes = min(LANES, max(1, n // STEPS))
    return lanes, -(-n // lanes)


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Codes ids from 0 to below ``vocabulary``; the end has a checksum over everything before."""
    lanes, steps = _shape(len(ids))
    grid = np.zeros(lanes * steps, np.int32)
    grid[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = MixedModel(lanes, vocabulary)
    low, width = np.zeros(lanes, np.int64), np.full(lanes, 1 << 2 * DIGIT, np.int64)
    out_lanes, out_words = [], []
    mask = (1 << DIGIT) - 1
    for row in grid:
        model.predict()
        start, size = model.ranges(row)
        part = width >> BITS
        low += part * start
        width = part * size
        full = np.flatnonzero(width < 1 << DIGIT)
        out_lanes.append(full)
        out_words.append(low[full] >> DIGIT)
        low[full] = (low[full] & mask) << DIGIT
        width[full] <<= DIGIT
    every = np.arange(lanes)
    lane = np.concatenate([*out_lanes, every, every])
    words = np.concatenate([*out_words, low >> DIGIT, low & mask])
    order = np.argsort(lane, kind="stable")
    words = words[order]
    while (over := np.flatnonzero(words > mask)).size:  # carries go to the word before
        carry = words[over] >> DIGIT
        words[over] &= mask
        words[over - 1] += carry
    head = np.array([len(ids), vocabulary], "<u4").tobytes()
    body = head + np.bincount(lane, minlength=lanes).astype("<u4").tobytes() + words.astype("<u4").tobytes()
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ``ValueError`` if the block was damaged."""
    if len(block) < 12 or zlib.crc32(block[:-4]) != int.from_bytes(block[-4:], "little"):
        raise ValueError("a block of token ids is damaged: its checksum does not match")
    values = np.frombuffer(block, "<u4", len(block) // 4 - 1)
    n, vocabulary = int(values[0]), int(values[1])
    lanes, steps = _shape(n)
    counts, words = values[2 : 2 + lanes].astype(np.int64), np.append(values[2 + lanes :], 0).astype(np.int64)
    at = np.cumsum(counts) - counts
    code = (words[at] << DIGIT) | words[at + 1]
    at += 2
    width = np.full(lanes, 1 << 2 * DIGIT, np.int64)
    model, grid = MixedModel(lanes, vocabulary), np.zeros((steps, lanes), np.int32)
    for row in grid:
        model.predict()
        part = width >> BITS
        row[:] = model.find(np.minimum(code // part, TOTAL - 1))
        start, size = model.ranges(row)
        code -= part * start
        width = part * size
        full = np.flatnonzero(width < 1 << DIGIT)
        code[full] = (code[full] << DIGIT) | words[at[full]]
        width[full] <<= DIGIT
        at[full] += 1
    return grid.T.reshape(-1)[:n]
