"""Packing documents into token sequences of a fixed length.

Which lengths share a sequence is decided on the histogram of piece lengths,
which has at most ``capacity`` rows however large the corpus is.  Sums of one,
two and three lengths are looked up by the gap they fill exactly; combinations
are consumed as often as the counts allow, and best fit places the rest.  The
pieces then find their places by their rank among pieces of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accesslens.llm.arrays import in_slices
from accesslens.llm.pieces import TextEncoder
from accesslens.session import fresh_dir

#: Rows of a run: pieces of ``length`` ranked from ``first`` up to before ``end``
#: go ``each`` to a sequence, from sequence ``sequence`` on, starting at ``offset``.
RUN_SCHEMA = "length long, first long, end long, sequence long, each long, offset long"


class ExactFits:
    """Available lengths, indexed by the sums of one, two and three of them."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts  # counts[n]: pieces of length n still without a place

    def _pair(self, total: int, taken: tuple[int, ...] = ()) -> tuple[int, int] | None:
        """Two available lengths with this sum, the longest possible first."""
        small = np.arange(1, total // 2 + 1)
        have = self.counts
        ok = (have[small] > 0) & (have[total - small] > 0)
        ok &= (small * 2 != total) | (have[small] > 1)
        for k in np.flatnonzero(ok):
            parts = (total - int(small[k]), int(small[k]))
            if all(have[p] >= (parts + taken).count(p) for p in parts):
                return parts
        return None

    def filling(self, gap: int, taken: int) -> tuple[int, ...] | None:
        """Up to three available lengths that fill ``gap`` exactly beside one of ``taken``."""
        if self.counts[gap] > (gap == taken):
            return (gap,)
        if pair := self._pair(gap, (taken,)):
            return pair
        there = np.flatnonzero(self.counts[1 : gap - 1]) + 1
        if not len(there):
            return None
        held = (self.counts > 0).astype(np.float32)[:gap]
        size = 1 << (2 * gap).bit_length()
        sums = np.rint(np.fft.irfft(np.fft.rfft(held, size) ** 2, size))[:gap] > 0  # sums of two available lengths
        for first in there[sums[gap - there]][::-1].tolist():
            if self.counts[first] > (first == taken) and (pair := self._pair(gap - first, (taken, first))):
                return (first, *pair)
        return None


def plan_runs(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces of a histogram of lengths, as rows of ``RUN_SCHEMA``."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] += n
    used, runs, sequences = np.zeros(capacity + 1, np.int64), [], 0

    def place(length: int, n: int, sequence: int, each: int, offset: int) -> None:
        runs.append((length, int(used[length]), int(used[length]) + n, sequence, each, offset))
        used[length] += n
        counts[length] -= n

    n = int(counts[capacity])
    if n:
        place(capacity, n, 0, 1, 0)
        sequences = n
    fits, rest = ExactFits(counts), []
    for longest in range(capacity - 1, 0, -1):
        while counts[longest]:
            others = fits.filling(capacity - longest, longest)
            if others is None:
                rest.append((longest, int(counts[longest])))
                counts[longest] = 0
                break
            parts = (longest, *others)
            times = min(int(counts[p]) // parts.count(p) for p in parts)
            offset = 0
            for part in parts:
                place(part, times, sequences, 1, offset)
                offset += part
            sequences += times

    open_gaps: dict[int, list[tuple[int, int]]] = {}  # gap: (first sequence, sequences)
    for length, n in rest:
        counts[length] = n
        while n:
            gap = min((g for g in open_gaps if g >= length), default=0)
            if gap:
                first, many = open_gaps[gap].pop()
                if not open_gaps[gap]:
                    del open_gaps[gap]
            else:
                gap, first, many = capacity, sequences, -(-n // (capacity // length))
                sequences += many
            each = gap // length
            full, over = divmod(min(n, many * each), each)
            if full:
                place(length, full * each, first, each, capacity - gap)
                if left := gap - each * length:
                    open_gaps.setdefault(left, []).append((first, full))
            if over:
                place(length, over, first + full, each, capacity - gap)
                open_gaps.setdefault(gap - over * length, []).append((first + full, 1))
            if (untouched := many - full - (over > 0)) > 0:
                open_gaps.setdefault(gap, []).append((first + full + (over > 0), untouched))
            n -= full * each + over
    return runs


@lru_cache(maxsize=2)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def encode_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The token ids of every document, cut into pieces of at most ``capacity`` ids.

    ``end_id`` closes each document, so null and empty texts give one piece of
    one id.  Only longer documents are cut; the first of their pieces may be
    shorter than the others.  Returns ``doc_id``, ``piece`` (from 0), ``start``
    (ids of the document before the piece), ``length`` and ``ids``
    (little-endian unsigned 32-bit).  Repeated rows stay repeated.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = int(end_id).to_bytes(4, "little")
        for batch in (part for whole in batches for part in in_slices(whole, 1)):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            rows, pieces, starts, parts = [], [], [], []
            for row, ids in enumerate(_encoder(tokenizer_path).encode(texts)):
                ids += end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total, capacity), total]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(a)
                    parts.append(ids[4 * a : 4 * b])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array([len(p) // 4 for p in parts], pa.int64()),
                    pa.array(parts, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048, buckets: int = 256) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` ids.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` and is read twice, so
    hand in a stored table.  Only the histogram of lengths, at most
    ``capacity`` rows, reaches the driver.  Ranks among equal lengths are taken
    in ``buckets`` parts, so that one very common length is not one task.
    """
    spark = pieces.sparkSession
    bucketed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = bucketed.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = spark.createDataFrame(plan_runs(histogram, capacity), RUN_SCHEMA)
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    ranked = (
        bucketed.withColumn("_rank", F.row_number().over(within) - 1)
        .join(bases, ["length", "_bucket"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
    )
    place = F.col("_rank") - F.col("first")
    return (
        ranked.join(F.broadcast(runs.withColumnRenamed("length", "_length")), (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first")) & (F.col("_rank") < F.col("end")))
        .withColumn("sequence_id", F.col("sequence") + F.floor(place / F.col("each")))
        .withColumn("offset", F.col("offset") + F.pmod(place, F.col("each")) * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Where every piece of every document goes: few sequences of at most ``capacity`` ids.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``; ``encode_pieces`` has the ids themselves.
    The pieces are stored once under the session's shared folder.
    """
    pieces = encode_pieces(documents, tokenizer_path, capacity).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    path = fresh_dir(documents.sparkSession, "pieces")
    pieces.write.parquet(path)
    return pack_pieces(documents.sparkSession.read.parquet(path), capacity)
