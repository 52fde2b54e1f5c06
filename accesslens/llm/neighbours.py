"""Nearest neighbours by inner product, from one-bit codes of rotated vectors.

Vectors are turned by one random rotation into a space with more dimensions and kept
as the signs of their components, packed into bits, with two correction scalars.  The
more bits, the closer the estimate.  Queries are turned alike and rounded to 16 levels,
so that counting common bits gives their inner products with all codes of a block,
within a known error.  Only vectors whose upper bound reaches the exact score of the
query's k-th best are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accesslens.session import fresh_dir

#: Bits that a rounded query component has.
LEVELS = 4
#: Pairs of a query and a vector that are estimated, and compared exactly, at a time.
TILE, EXACT = 1 << 17, 1 << 15


@lru_cache(maxsize=4)
def rotation(size: int, seed: int = 11) -> np.ndarray:
    """Turns ``size`` dimensions into at least as many, a multiple of 64; the same for equal seeds."""
    bits = -(-max(size, min(4 * size, 1024)) // 64) * 64
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, size)))
    return (q * np.sign(np.diag(r))).T


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the turned vectors, the factor of the estimate and the length left out.

    For a turned vector x with signs s (as +-1), x = f s + e with f = |x|^2 / <x, s>
    and <x, e> = 0.  So <q, x> is f <q, s> + <q, e>, and |e|^2 = f^2 d - |x|^2 bounds the rest.
    """
    turned = vectors @ rotation(vectors.shape[1])
    norm2 = np.einsum("ij,ij->i", turned, turned)
    factor = norm2 / np.abs(turned).sum(1)
    left = np.sqrt(np.maximum(factor**2 * turned.shape[1] - norm2, 0))
    return np.packbits(turned >= 0, axis=1), factor, left


class Queries:
    """Queries turned and rounded, each level's bits packed like a code."""

    def __init__(self, vectors: np.ndarray):
        turned = vectors @ rotation(vectors.shape[1])
        top = np.abs(turned).max(1, keepdims=True)
        self._step = 2 * top / (2**LEVELS - 1)
        rounded = np.rint((turned + top) / self._step).astype(np.uint8)
        self._planes = [np.packbits(rounded >> k & 1, axis=1).view(np.uint64) for k in range(LEVELS)]
        self._total = rounded.sum(1, dtype=np.int64)[:, None]
        self._bits = turned.shape[1]
        self._norm2 = np.einsum("ij,ij->i", vectors, vectors)[:, None]
        self._lost2 = ((turned - (rounded * self._step - top)) ** 2).sum(1)[:, None]

    def estimate(self, codes: np.ndarray, factor: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products with all ``codes`` and the deviation of their errors."""
        common = np.zeros((len(self._total), len(codes)), np.int32)
        both = np.empty(common.shape, np.uint64)
        for k, plane in enumerate(self._planes):
            level = np.zeros(common.shape, np.uint16)
            for word, column in enumerate(codes.T):
                np.bitwise_and(plane[:, word, None], column, out=both)
                level += np.bitwise_count(both)
            common += level.astype(np.int32) << k
        ones = np.bitwise_count(codes).sum(1, dtype=np.int64)
        middle = (2**LEVELS - 1) / 2
        products = self._step * (2 * common - self._total - middle * (2 * ones - self._bits))
        return products * factor, np.sqrt(self._norm2 * left**2 / self._bits + self._lost2 * factor**2)


def _exact(queries: np.ndarray, vectors: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
    parts = range(0, len(row), EXACT)
    return np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", queries[row[a : a + EXACT]], vectors[column[a : a + EXACT]]) for a in parts)])


def _without_spare_copies(vectors: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Rows of a block without copies of a vector that ``most`` rows with smaller ids hold: they never get a rank."""
    whole = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
    of = np.unique(whole, return_inverse=True)[1]
    order = np.lexsort((ids, of))
    place = np.arange(len(order)) - np.searchsorted(of[order], of[order])
    return np.sort(order[place < most])


def search_block(
    queries: np.ndarray, own_rows: np.ndarray, vectors: np.ndarray, codes: tuple[np.ndarray, ...], rows_of: np.ndarray, ids: np.ndarray, k: int, width: float = 3.0
) -> tuple[np.ndarray, ...]:
    """Each query's ``k`` nearest rows of a block, its own row left out: place of the query, id, score.

    ``codes`` are the block's, as ``encode`` gives them.  Bounds are ``width``
    deviations wide.
    """
    kept = _without_spare_copies(vectors, ids, k + 1)
    vectors, rows_of, ids = vectors[kept], rows_of[kept], ids[kept]
    signs, factor, left = (c[kept] for c in codes)
    signs = np.ascontiguousarray(signs).view(np.uint64)
    out: list[list[np.ndarray]] = [[], [], []]
    first, strip = min(2 * k, len(ids)), max(1, TILE // len(ids))
    for at in range(0, len(queries), strip):
        part = queries[at : at + strip]
        estimate, error = Queries(part).estimate(signs, factor, left)
        own = own_rows[at : at + strip, None] == rows_of
        estimate[own] = -np.inf
        # The k-th exact score among the likeliest is what all others must be able to reach.
        likeliest = np.argpartition(-estimate, first - 1, axis=1)[:, :first]
        scores = _exact(part, vectors, np.repeat(np.arange(len(part)), first), likeliest.ravel()).reshape(len(part), first)
        scores[np.take_along_axis(own, likeliest, 1)] = -np.inf
        bar = np.sort(scores, axis=1)[:, -min(k, first)]
        able = estimate + width * error >= bar[:, None]
        np.put_along_axis(able, likeliest, True, 1)
        row, column = np.nonzero(able & ~own)
        exact = _exact(part, vectors, row, column)
        order = np.lexsort((ids[column], -exact, row))
        row, column, exact = row[order], column[order], exact[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        for found, new in zip(out, (row[best] + at, ids[column[best]], exact[best]), strict=True):
            found.append(new)
    return tuple(map(np.concatenate, out))


def usable(vector: Column) -> Column:
    """Vectors with a direction: neither null, empty nor zero, all components finite numbers."""
    doubles = vector.cast("array<double>")
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(doubles, lambda x: x != 0)


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows."""
    return lists.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)


def with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (``embedding`` and others) with ``code``, ``factor`` and ``left`` of each vector."""
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        sizes = rows["_size"].to_numpy()
        for size in np.unique(sizes):
            same = rows.filter(pa.array(sizes == size))
            signs, factor, left = encode(_matrix(same["embedding"]))
            packed = pa.array([s.tobytes() for s in signs], pa.binary())
            for name, column in (("code", packed), ("factor", pa.array(factor)), ("left", pa.array(left))):
                same = same.append_column(name, column)
            yield from same.to_batches()


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, block: int = 8192, query_block: int = 32_768) -> DataFrame:
    """The ``k`` nearest other vectors of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` picks the queries among the rows of ``vectors`` (``vec_id``,
    ``embedding``).  Nearness is the inner product in double precision; ties go
    to the smaller id.  Vectors that are null, zero or not finite, and null ids,
    take no part; vectors of another length than a query's are no candidates.
    Rows that repeat an id stay queries and candidates of their own.

    Codes are made once and stored.  Each block of vectors meets each block of
    queries in a task of its own that returns at most ``k`` rows a query.  A vector
    travels once for every ``query_block`` queries.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("_query"))
    rows = rows.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    rows = rows.withColumn("_size", F.size("embedding")).withColumn("_row", F.monotonically_increasing_id())
    path = fresh_dir(spark, "vectors")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    rows.mapInArrow(with_codes, f"{kinds}, code binary, factor double, left double").write.parquet(path)
    rows = spark.read.parquet(path)
    sizes = rows.agg(F.count("*").alias("n"), F.count_if("_query").alias("q")).first()
    n_blocks, q_blocks = -(-sizes["n"] // block) or 1, -(-sizes["q"] // query_block) or 1

    def number(n: int) -> Column:
        return F.pmod("_row", F.lit(n)).cast("int")  # a cogroup matches keys of equal types only

    to_queries = rows.withColumn("_v", number(n_blocks)).withColumn("_q", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))))
    queries = rows.filter("_query").drop("code", "factor", "left").withColumn("_q", number(q_blocks))
    queries = queries.withColumn("_v", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        if left.num_rows and right.num_rows:
            signs = np.frombuffer(b"".join(right["code"].to_pylist()), np.uint8).reshape(right.num_rows, -1)
            codes = signs, right["factor"].to_numpy(), right["left"].to_numpy()
            found = search_block(
                _matrix(left["embedding"]), left["_row"].to_numpy(), _matrix(right["embedding"]), codes, right["_row"].to_numpy(), right["vec_id"].to_numpy(), k
            )
        row, ids, scores = found
        of = pa.array(row)
        return pa.table({"query_id": left["vec_id"].take(of), "_row": left["_row"].take(of), "vec_id": pa.array(ids, pa.int64()), "score": pa.array(scores)})

    keys = ["_size", "_q", "_v"]
    near = queries.groupBy(*keys).cogroup(to_queries.groupBy(*keys)).applyInArrow(meet, "query_id long, _row long, vec_id long, score double")
    best = Window.partitionBy("query_id", "_row").orderBy(F.col("score").desc(), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
