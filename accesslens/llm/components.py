"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.session import fresh_dir

EDGES = "node long, root long"


def union_find(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some edges, each with the least node that it is joined to."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent = list(range(len(nodes)))
    for x, y in zip(place[: len(a)].tolist(), place[len(a) :].tolist(), strict=True):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        while parent[y] != y:
            parent[y] = y = parent[parent[y]]
        parent[max(x, y)] = min(x, y)
    for k, up in enumerate(parent):  # parents come first, so theirs are final
        parent[k] = parent[up]
    return nodes, nodes[np.array(parent, np.int64)]


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over each batch of edges: one edge a node is left."""
    for batch in batches:
        nodes, roots = union_find(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        other = nodes != roots
        yield pa.RecordBatch.from_arrays([pa.array(nodes[other]), pa.array(roots[other])], ["node", "root"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected to, for every node but the roots.

    ``edges`` has two columns of longs.  Tasks first join their own edges by
    union-find.  Then every node hands its larger neighbours, and next its
    smaller ones, to the least neighbour, until nothing moves.  Each round is
    stored under the session's shared folder; rounds grow with the logarithm of
    the number of nodes.
    """
    spark = edges.sparkSession

    def stored(frame: DataFrame) -> tuple[DataFrame, tuple]:
        path = fresh_dir(spark, "components")
        frame.write.parquet(path)
        out = spark.read.schema(EDGES).parquet(path)
        return out, tuple(out.agg(F.count("*"), F.sum(F.hash("node", "root"))).first())

    def towards_least(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("node").agg(F.min("root").alias("least")).select(F.col("node").alias("of"), F.least("of", "least").alias("least"))
        return pairs.join(least, F.col("node") == F.col("of"))

    now, state = stored(edges.toDF("node", "root").mapInArrow(_joined, EDGES))
    before = None
    while state != before and state[0]:
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        large = towards_least(both).filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).filter("node != root").distinct()
        small = towards_least(large)
        small = small.select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root")).filter("node != root").distinct()
        before = state
        now, state = stored(small)
    return now
