"""Whitening of embeddings: uncorrelated components of equal variance.

Entries are first put on a grid of integers, as quantised embeddings are stored.
Sums over rows are then exact, so reruns agree however the rows are dealt.  Only
sums travel between tasks: a number for each pair of dimensions, never vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.spectrum import largest

#: Vectors handled at once hold about this many entries.
ENTRIES = 1 << 20
#: Entries beyond this on the grid are not exact, so their vectors take no part.
FARTHEST = 1 << 40


@dataclass
class Grid:
    """An entry c becomes floor(scale * c) + shift."""

    scale: float = 64.0
    shift: int = 1_000_000

    def read(self, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The usable vectors of each length: their places in ``vectors``, and a matrix with a row for each."""
        sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * self.scale
        fits = np.abs(flat) < FARTHEST  # false for null and for what is not finite
        of = np.repeat(np.arange(len(sizes)), sizes)
        usable = (sizes > 0) & (np.bincount(of, ~fits, len(sizes)) == 0)
        starts = np.cumsum(sizes) - sizes
        for size in np.unique(sizes[usable]):
            rows, most = np.flatnonzero(usable & (sizes == size)), max(1, ENTRIES // size)
            for at in range(0, len(rows), most):
                part = rows[at : at + most]
                yield part, np.floor(flat[starts[part, None] + np.arange(size)]).astype(np.int64) + self.shift


@dataclass
class Whitening:
    """What whitening needs to know: from ``n`` vectors, with ``sums`` of each dimension."""

    grid: Grid
    n: int
    sums: np.ndarray
    directions: np.ndarray  # one component a column
    variances: np.ndarray  # of the components, falling
    total: float  # variance over all dimensions

    def from_mean(self, points: np.ndarray) -> np.ndarray:
        """n times the distance of points from the mean in each dimension, exact as integers."""
        near = self.sums // max(self.n, 1)
        return (points - near) * self.n - (self.sums - near * self.n)

    def apply(self, points: np.ndarray) -> np.ndarray:
        return self.from_mean(points) / self.n @ (self.directions / np.sqrt(self.variances))


def _products(vectors: DataFrame, grid: Grid, size: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of x x' over all usable vectors of length ``size``, where ``of`` gives the x of each."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, points in grid.read(batch.column(0)):
                if points.shape[1] == size:
                    x = of(points).astype(float)
                    total = x.T @ x + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total.tolist())], ["i", "products"])

    parts = vectors.select("embedding").mapInArrow(add_up, "i int, products array<double>")
    found = parts.select("i", F.posexplode("products").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    i, j = found["i"].to_numpy(), found["j"].to_numpy()
    out = np.zeros((i.max(initial=-1) + 1,) * 2)
    out[i, j] = found["v"].to_numpy()
    return out


def fit_whitening(vectors: DataFrame, components: int = 32, grid: Grid | None = None) -> Whitening:
    """The components with the largest variance over all usable rows of ``vectors`` (``embedding``).

    Vectors that are null or empty, or hold null or non-finite entries, take no
    part.  Nor do vectors of another length than most have; of lengths equally
    frequent the greater counts.  Directions without variance are left out, so
    there may be fewer components than asked for, or none.  The driver holds
    one number for each pair of dimensions, whatever the number of rows.
    """
    grid = grid or Grid()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for _, points in grid.read(batch.column(0)):
                n, total = found.get(points.shape[1], (0, 0))
                found[points.shape[1]] = n + len(points), total + points.sum(0)
        rows = [list(found), [n for n, _ in found.values()], [s.tolist() for _, s in found.values()]]
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(r, k) for r, k in zip(rows, kinds, strict=True)], ["size", "n", "sums"])

    parts = vectors.select("embedding").mapInArrow(sums, "size int, n long, sums array<long>")
    by_place = parts.select("size", "n", F.posexplode("sums").alias("place", "s")).groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    by_size = by_place.groupBy("size").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "s"))).alias("sums"))
    first = by_size.orderBy(F.desc("n"), F.desc("size")).first()
    if first is None:
        return Whitening(grid, 0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    n, total = first["n"], np.array([s["s"] for s in first["sums"]], np.int64)
    near = total // n
    off = (total - near * n) / n  # less than 1, so taking its square away costs no precision
    covariance = _products(vectors, grid, len(total), lambda points: points - near) / n - np.outer(off, off)
    variances, directions = largest(covariance, components)
    return Whitening(grid, n, total, directions, variances, float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``whitened`` and ``deviation`` of every row that took part in the fit or could have.

    ``whitened`` has an entry for each component.  ``deviation`` is the squared
    distance from the mean on the grid, times the square of the number of fitted
    vectors: an exact integer, null where it exceeds a long.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, points in model.grid.read(batch.column(1)):
                if points.shape[1] == len(model.sums):
                    off = model.from_mean(points)
                    too_far = np.einsum("ij,ij->i", off.astype(float), off.astype(float)) > 9.2e18
                    deviation = pa.array(np.einsum("ij,ij->i", off, off), mask=too_far)
                    white = model.apply(points)
                    offsets = pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1])
                    lists = pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), lists, deviation], ["vec_id", "whitened", "deviation"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(rows, "vec_id long, whitened array<double>, deviation long")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, in its worst entry; 0 without components.

    Measured on the rows themselves, with a column of ones for their mean.
    """
    if not len(model.variances):
        return 0.0
    sums = _products(vectors, model.grid, len(model.sums), lambda points: np.column_stack([model.apply(points), np.ones(len(points))])) / model.n
    mean = sums[-1, :-1]
    return float(np.abs(sums[:-1, :-1] - np.outer(mean, mean) - np.eye(len(mean))).max())
