"""Groups of near copies: documents whose sets of word shingles are largely equal.

Every different set gets a SuperMinHash signature.  Sets with an equal band of
their signatures are candidates; candidates that hang together form a cluster,
and inside clusters links are confirmed on the full sets.  Copies with equal
sets are one from the start, and no list of all pairs is ever made: a document
that has joined a group is not compared with the rest of it again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.arrays import LOWER, distinct, in_slices, mixed, utf8, windows, word_bounds, word_hashes
from accesslens.llm.components import connected_components, union_find
from accesslens.session import fresh_dir

#: 20 bands of 5: two sets alike by 0.85 share none in 1 of 100,000 cases, by 0.8 in 3 of 10,000.
BANDS, ROWS = 20, 5
SLOTS = BANDS * ROWS
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Different shingles of each text as ascending hashes, and the number of the text.

    Words are cut at ASCII white space, A to Z in lower case.  A text of fewer
    than ``width`` words has all of them as its one shingle.
    """
    data, offsets = utf8(texts)
    data = LOWER[data]
    starts, ends, of = word_bounds(data, offsets)
    words = word_hashes(data, starts, ends)
    found, of_found = windows(words, of, width)
    count = np.bincount(of, minlength=len(texts))
    for size in range(1, width):
        few = count[of] == size
        short, of_short = windows(words[few], of[few], size)
        found, of_found = np.concatenate([found, mixed(short + np.uint64(size))]), np.concatenate([of_found, of_short])
    return distinct(found, of_found)


def super_minhash(hashes: np.ndarray, of: np.ndarray, n: int, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures of ``n`` sets, ``slots`` values each.

    Each element visits the slots in a random order of its own and offers the
    value j + r at its j-th visit, with r random below 1.  A set is done as soon
    as every slot holds a value below the next visit's, mostly after one visit.
    """
    out = np.full((n, slots), np.uint64(2**64 - 1))
    order = None
    for j in range(slots):
        random = mixed(hashes + np.uint64(int(STEP) * (j + 1) % 2**64))
        swap = j + (mixed(random) % np.uint64(slots - j)).astype(np.int64)
        if j == 0:
            slot = swap
        else:
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.uint8), (len(hashes), 1))
                order[rows := np.arange(len(hashes)), first] = 0
                order[rows, 0] = first
            rows = np.arange(len(hashes))
            slot = order[rows, swap].astype(np.int64)
            order[rows, swap] = order[rows, j]
            order[rows, j] = slot
        np.minimum.at(out.reshape(-1), of * slots + slot, (np.uint64(j) << np.uint64(56)) | (random >> np.uint64(8)))
        open_ = (out.max(axis=1) >> np.uint64(56) > np.uint64(j))[of]
        if not open_.any():
            break
        hashes, of = hashes[open_], of[open_]
        if j == 0:
            first = slot[open_]
        else:
            order = order[open_]
    return out


def bands(signatures: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature, different for different bands."""
    parts = signatures.reshape(len(signatures), BANDS, ROWS)
    out = np.arange(BANDS, dtype=np.uint64)[None, :] * STEP
    for k in range(ROWS):
        out = mixed(out * STEP + parts[:, :, k])
    return out.view(np.int64)


def linked(sets: list[np.ndarray], keys: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that join all sets alike by ``percent``, directly or through others.

    Candidates share a value of ``keys``.  A set that is reached leaves the list
    of those to compare with, so large groups take few comparisons a set.
    """
    sizes = np.array([len(s) for s in sets])
    left, a, b = np.arange(len(sets)), [], []
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            k = reached.pop()
            near = 100 * np.minimum(sizes[left], sizes[k]) >= percent * np.maximum(sizes[left], sizes[k])
            near = np.flatnonzero(near)
            near = near[(keys[left[near]] == keys[k]).any(axis=1)]
            if not len(near):
                continue
            others = left[near]
            flat = np.concatenate([sets[o] for o in others])
            at = np.minimum(np.searchsorted(sets[k], flat), sizes[k] - 1)
            both = np.add.reduceat((sets[k][at] == flat).astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
            alike = 100 * both >= percent * (sizes[others] + sizes[k] - both)
            found = others[alike]
            a += [k] * len(found)
            b += found.tolist()
            reached += found.tolist()
            left = np.delete(left, near[alike])
    return np.array(a, np.int64), np.array(b, np.int64)


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, chunk: int = 1 << 20) -> DataFrame:
    """Every document row with the group of near copies it belongs to.

    Two documents are linked if their sets of ``width``-word shingles have at
    least ``percent`` % of their union in common; groups are all documents that
    links connect.  Returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    group's least id), ``kept`` (whether that is the row's own) and ``text_key``.  Texts that
    are null or have no words are linked with nothing.  Rows with equal texts
    are one group even if their ids repeat.  Groups of more than ``chunk``
    shingles are compared in parts, each pair of parts in a task of its own.
    """
    spark = documents.sparkSession

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_slices(whole, 1)):
            hashes, of = shingles(batch.column(1), width)
            n = batch.num_rows
            count = np.bincount(of, minlength=n)
            node = np.zeros(n, np.uint64)
            np.add.at(node, of, mixed(hashes + STEP))
            keys = bands(super_minhash(hashes, of, n))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(keys.reshape(-1)))
            columns = [batch.column(0), batch.column(2), pa.array(count), pa.array(mixed(node + count.astype(np.uint64)).view(np.int64)), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "node", "bands"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    path = fresh_dir(spark, "signatures")
    texts.mapInArrow(sketch, f"doc_id {id_type}, text_key long, n_shingles long, node long, bands array<long>").write.parquet(path)
    sketches = spark.read.parquet(path)

    with_words = sketches.filter("n_shingles > 0")
    banded = with_words.select("node", F.explode("bands").alias("band")).distinct()
    leaders = banded.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).filter("leader != last").select("band", "leader")
    clusters = connected_components(banded.join(leaders, "band").filter("node != leader").select("node", "leader"))

    members = clusters.select("node", F.col("root").alias("cluster")).unionByName(clusters.select(F.col("root").alias("node"), F.col("root").alias("cluster")).distinct())
    one_each = with_words.groupBy("node").agg(F.min(F.struct("doc_id", "text_key", "n_shingles")).alias("one")).select("node", "one.*")
    members = members.join(one_each, "node")
    parts = members.groupBy("cluster").agg((F.floor(F.sum("n_shingles") / chunk) + 1).cast("int").alias("parts"))
    path = fresh_dir(spark, "clusters")
    members.join(parts, "cluster").write.parquet(path)
    members = spark.read.parquet(path)
    size = members.agg(F.sum(F.col("n_shingles") * F.col("parts"))).first()[0] or 0
    buckets = int(size // (2 * chunk)) + 1

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_slices(whole, 0)):
            hashes, of = shingles(batch.column(0), width)
            ends = np.searchsorted(of, np.arange(batch.num_rows + 1)) * 8
            sets = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(hashes.tobytes())])
            keys = bands(super_minhash(hashes, of, batch.num_rows))
            keys = pa.array([k.tobytes() for k in keys], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], sets, keys], ["node", "cluster", "parts", "hashes", "keys"])

    def confirm(group: pa.Table) -> pa.Table:
        group = group.sort_by([("cluster", "ascending"), ("low", "ascending"), ("high", "ascending"), ("node", "ascending")])
        unit = np.column_stack([group[c].to_numpy() for c in ("cluster", "low", "high")])
        nodes = group["node"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in group["hashes"].to_pylist()]
        keys = np.frombuffer(b"".join(group["keys"].to_pylist()), np.int64).reshape(-1, BANDS)
        cuts = np.flatnonzero(np.r_[True, (unit[1:] != unit[:-1]).any(axis=1), True])
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            x, y = linked(sets[start:end], keys[start:end], percent)
            a.append(nodes[start + x])
            b.append(nodes[start + y])
        found, roots = union_find(np.concatenate(a), np.concatenate(b))
        other = found != roots
        return pa.table({"node": found[other], "root": roots[other]})

    wanted = members.select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"), "node", "cluster", "parts")
    # Always a merge join: the cost then grows evenly, without a step where a broadcast stops fitting.
    sets = (
        texts.join(wanted.hint("merge"), (F.col("text_key") == F.col("_text_key")) & F.col("doc_id").eqNullSafe(F.col("_doc_id")))
        .select("text", "node", "cluster", "parts")
        .mapInArrow(full_sets, "node long, cluster long, parts int, hashes binary, keys binary")
    )
    own = F.pmod(F.xxhash64("node"), "parts").cast("int")
    units = (
        sets.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(F.pmod(F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other")), F.lit(buckets)).alias("bucket"), "node", "cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "hashes", "keys")
    )
    groups = connected_components(units.groupBy("bucket").applyInArrow(confirm, "node long, root long")).withColumnRenamed("node", "_node")
    grouped = sketches.select("doc_id", "text_key", "n_shingles", "node").join(groups, F.col("node") == F.col("_node"), "left").withColumn("group", F.coalesce("root", "node"))
    least = grouped.filter("n_shingles > 0").groupBy(F.col("group").alias("_group")).agg(F.min("doc_id").alias("least"))
    return (
        grouped.join(least, (F.col("group") == F.col("_group")) & (F.col("n_shingles") > 0), "left")
        .withColumn("component_id", F.coalesce("least", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key")
    )


def drop_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents`` that ``near_duplicates`` keeps: one of each group, and all others.

    Rows that repeat both id and text count once.
    """
    kept = near_duplicates(documents, width, percent).filter("kept").select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"))
    return (
        documents.withColumn("_key", F.xxhash64("text"))
        .join(kept, (F.col("_key") == F.col("_text_key")) & F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left_semi")
        .dropDuplicates(["_key", "doc_id"])
        .select(*documents.columns)
    )
