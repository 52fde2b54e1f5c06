"""A document quality score: gradient-boosted trees over document statistics.

The trees are grown here, on histograms of binned statistics, from a bounded
sample of labelled documents.  For scoring they are flat arrays, and all rows of
a batch walk down a tree together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from accesslens.llm.arrays import distinct, in_slices, utf8, windows, word_bounds, word_hashes

#: Byte classes whose shares are statistics; a byte in none of them counts as "other".
CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "blank": b" \t\r\v\f",
    "line": b"\n",
    "stop": b".,;:'\"-()",
    "call": b"!?",
    "symbol": b"#*$%&|<>{}[]=_/\\^~+@`",
    "accented": bytes(range(128, 256)),
}
BYTE_CLASS = np.full(256, len(CLASSES), np.uint8)
for _number, _members in enumerate(CLASSES.values()):
    BYTE_CLASS[list(_members)] = _number


def document_statistics(texts: pa.Array) -> np.ndarray:
    """A row of statistics for each text; all 0 for null and empty texts.

    Columns: shares of the byte classes; log of the number of words; mean word
    length; longest word; share of different words, of different three-word
    windows; words a line.
    """
    data, offsets = utf8(texts)
    n, kinds = len(texts), len(CLASSES) + 1
    of_byte = np.repeat(np.arange(n), np.diff(offsets))
    counts = np.bincount(of_byte * kinds + BYTE_CLASS[data], minlength=n * kinds).reshape(n, kinds)
    starts, ends, of = word_bounds(data, offsets)
    hashes = word_hashes(data, starts, ends)
    words = np.bincount(of, minlength=n)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, of, ends - starts)
    threes, of_three = windows(hashes, of, 3)
    def some(x: np.ndarray) -> np.ndarray:
        return np.maximum(x, 1)

    return np.column_stack(
        [
            counts / some(np.diff(offsets))[:, None],
            np.log1p(words),
            np.bincount(of, ends - starts, minlength=n) / some(words),
            np.log1p(longest),
            np.bincount(distinct(hashes, of)[1], minlength=n) / some(words),
            np.bincount(distinct(threes, of_three)[1], minlength=n) / some(np.bincount(of_three, minlength=n)),
            np.log1p(words / (1 + counts[:, 4])),
        ]
    )


@dataclass
class Trees:
    """Complete binary trees of one depth; node k has children 2k + 1 and 2k + 2."""

    column: np.ndarray  # trees x inner nodes
    limit: np.ndarray  # trees x inner nodes; at or below it a row goes left
    value: np.ndarray  # trees x leaves
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of statistics."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for column, limit, value in zip(self.column, self.limit, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < len(column):
                node = 2 * node + 1 + (x[rows, column[node]] > limit[node])
            total += value[node - len(column)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, ridge: float = 1.0, least: float = 1.0) -> Trees:
    """Boosted trees for labels ``y`` (0 or 1) over statistics ``x``.

    Each split is the best of at most ``bins`` limits a column by the gain in
    second-order loss; a side holds at least ``least`` of summed curvature.
    Without rows, or with one label only, the score is the same for all.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    inner, leaves = 2**depth - 1, 2**depth
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)), float(np.log(share / (1 - share))))
    if not len(y) or y.min() == y.max():
        return model
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)])
    columns = x.shape[1]
    flat = binned + np.arange(columns) * bins
    total = np.full(len(y), model.base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = y - chance, chance * (1 - chance)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = ((node - first)[:, None] * columns * bins + flat).ravel()
            sums = [np.bincount(at, np.repeat(v, columns), width * columns * bins).reshape(width, columns, bins) for v in (slope, curve)]
            left = [s.cumsum(2) for s in sums]
            right = [s[:, :, -1:] - s for s in left]
            gain = left[0] ** 2 / (left[1] + ridge) + right[0] ** 2 / (right[1] + ridge)
            gain = np.where((left[1] >= least) & (right[1] >= least), gain, -1.0)
            for k in range(width):
                column, cut = divmod(int(gain[k].argmax()), bins)
                if gain[k, column, cut] > 0 and cut < len(edges[column]):
                    model.column[tree, first + k], model.limit[tree, first + k] = column, edges[column][cut]
            node = 2 * node + 1 + (x[np.arange(len(y)), model.column[tree, node]] > model.limit[tree, node])
        leaf = node - inner
        model.value[tree] = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + ridge)
        total += model.value[tree][leaf]
    return model


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are kept for measuring; false for a null id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def fit_quality_model(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000, seed: int = 5) -> Trees:
    """Fits the score to ``labels.quality`` outside the held-out quarter.

    At most ``most_rows`` labels are used, drawn by a seeded hash of the id, so
    the statistics gathered on the driver stay within about 3 MB.  Labels that
    are null or belong to no document are left out.
    """
    sample = (
        labels.select("doc_id", "quality")
        .filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "quality")
        .limit(most_rows)
    )

    @arrow_udf("array<double>")
    def statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [r for part in in_slices(batch) for r in document_statistics(part).tolist()]
            yield pa.array(rows, pa.list_(pa.float64()))

    found = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample.distinct()), "doc_id")
        .select("doc_id", "quality", statistics("text").alias("x"))
        .groupBy("doc_id", "quality")
        .agg(F.min("x").alias("x"))  # one row a label, however often a document is repeated
    )
    rows = sorted((r["doc_id"], r["quality"], r["x"]) for r in found.collect())
    x = np.array([r[2] for r in rows]).reshape(len(rows), len(CLASSES) + 7)
    return fit_trees(x, np.array([r[1] for r in rows], float))


def score_quality(documents: DataFrame, model: Trees, threshold: float = 0.7) -> DataFrame:
    """Every row of ``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    The score sees the text alone.  Null and empty texts are scored as documents
    without words.  Columns of those names that the rows had are replaced.
    """

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = [model.score(document_statistics(part)) for part in in_slices(batch)]
            yield pa.array(np.concatenate([*scores, np.zeros(0)]))

    return documents.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
