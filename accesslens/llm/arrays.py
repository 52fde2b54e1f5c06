"""Texts of Arrow batches as flat numpy arrays of bytes and word hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def in_slices(batch: pa.RecordBatch | pa.Array, column: int | None = None, most: int = SLICE_BYTES) -> Iterator:
    """``batch`` in parts whose texts hold about ``most`` bytes; a longer text is a part of its own."""
    texts = batch if column is None else batch.column(column)
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + most, side="right")))
        yield batch.slice(at, end - at)
        at = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` and the offsets at which each text starts and ends; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    found = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return found[bounds[0] : bounds[-1]], bounds - bounds[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit values, one for each different value of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random odd multiplier for each byte value.
BYTE_KEYS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each word: the longest runs without ASCII white space."""
    solid = np.zeros(len(data) + 1, bool)
    np.logical_not(IS_SPACE[data], out=solid[:-1])
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(solid & (first | ~np.r_[False, solid[:-1]]))
    ends = np.flatnonzero(np.r_[False, solid[:-1]] & (first | ~solid))
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: its bytes' keys, each times a key for the place in the word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    begins = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    keys = mixed(np.arange(1, int(lengths.max()) + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)
    solid = data[place + np.repeat(starts, lengths)]
    return mixed(np.add.reduceat(BYTE_KEYS[solid] * keys[place], begins) + lengths.astype(np.uint64))


def windows(hashes: np.ndarray, of: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` neighbouring words of one text, and the number of the text."""
    n = max(0, len(hashes) - width + 1)
    whole = of[:n] == of[width - 1 :] if n else np.zeros(0, bool)
    out = hashes[:n].copy()
    for k in range(1, width):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : n + k])
    return out[whole], of[:n][whole]


def distinct(hashes: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different hashes of each text, in ascending order within the text."""
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], of[new]
