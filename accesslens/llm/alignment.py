"""Which tokens of two tokenizers cover the same bytes, and how often across a corpus.

A text cut by tokenizer A and by tokenizer B gives two rows of byte intervals.
Sorted together by their starts, they fall into groups wherever a start reaches
the greatest end so far: there tokens of both sides end.  Inside a group, each
start opens a stretch that one token of either side covers, which links the two.

The count of a linked pair of ids needs the whole corpus.  Texts are stored in
chunks, each with a list of its different pairs.  Only these lists are counted
and joined; the links themselves are stored as places in their chunk's list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accesslens.llm.arrays import in_slices
from accesslens.llm.pieces import TextEncoder
from accesslens.session import fresh_dir

#: Texts of one chunk hold about this many bytes; a longer text is a chunk of its own.
CHUNK_BYTES = 2 << 20
#: So many bytes of a chunk are aligned at once, which takes about a hundred times as much memory.
PART_BYTES = 1 << 18
#: Chunks of a stored file.  Spark reads thousands of rows of a file at once, and each chunk is a row of several MB.
CHUNKS_PER_FILE = 16
PER_TEXT = "doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, digests array<string>"
CHUNK = f"chunk long, {PER_TEXT}, pairs array<long>, counts array<long>, links binary"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


@dataclass
class Alignment:
    """Groups and links of tokens that cover the same bytes.

    ``order`` lists the tokens by their starts, ``group`` has their groups in
    that order.  ``left`` and ``right`` are the tokens of each link.
    """

    order: np.ndarray
    group: np.ndarray
    left: np.ndarray
    right: np.ndarray


def align(starts: np.ndarray, ends: np.ndarray, right: np.ndarray) -> Alignment:
    """Aligns two gapless rows of intervals over the same range; ``right`` marks those of the second row."""
    order = np.lexsort((right, starts))
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), bool)
    opens[1:] = starts[1:] >= reach[:-1]
    place = np.arange(len(order))
    is_right = right[order]
    latest = [np.maximum.accumulate(np.where(side, place, 0)) for side in (~is_right, is_right)]
    complete = np.ones(len(order), bool)  # both tokens from a start on are in
    complete[:-1] = starts[1:] != starts[:-1]
    return Alignment(order, np.cumsum(opens) - 1, *(order[x[complete]] for x in latest))


class PairOfTokenizers:
    """Tokens of texts by a byte-level vocabulary (A) and by a sentencepiece model (B), as bytes of a blank and the text."""

    def __init__(self, a_path: str, b_path: str):
        self._a = TextEncoder(a_path)
        self._b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        found = self._a.token_bytes()
        self.size_a, self.size_b = max(found) + 1, self._b.vocab_size()
        pieces = ((self._b.id_to_piece(i), self._b.is_byte(i)) for i in range(self.size_b))
        b_bytes = [bytes([int(p[3:5], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces]
        self._bytes = [found.get(i, b"") for i in range(self.size_a)] + b_bytes
        self.lengths = np.array([len(t) for t in self._bytes], np.int64)
        ids = [*range(self.size_a), *range(self.size_b)]
        #: The ids in decimal, after nothing, a comma, a bar and a semicolon.
        self.written = [b"%s%d" % (mark, i) for mark in (b"", b",", b"|", b";") for i in ids]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of A, and those of B counted on from the last of A; none where either loses bytes of the text."""
        none = np.zeros(0, np.int64)
        out = []
        spaced = [" " + t for t in texts]
        for text, a, b in zip(spaced, self._a.encode_plain(spaced), self._b.encode(texts, num_threads=1), strict=True):
            ids = a.astype(np.int64), np.array(b, np.int64) + self.size_a
            whole = text.encode()
            same = len(text) > 1 and all(b"".join(map(self._bytes.__getitem__, x.tolist())) == whole for x in ids)
            out.append(ids if same else (none, none))
        return out


@lru_cache(maxsize=1)
def _tokenizers(a_path: str, b_path: str) -> PairOfTokenizers:
    """One pair a worker process, kept from task to task."""
    return PairOfTokenizers(a_path, b_path)


def align_texts(both: PairOfTokenizers, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """Per text: the numbers of A tokens, B tokens, groups and links, and a digest of the groups; then the linked ids and their text."""
    found = both.encode(texts)
    sides = [np.concatenate([f[side] for f in found]) for side in (0, 1)]
    ids = np.concatenate(sides)
    of = np.concatenate([np.repeat(np.arange(len(texts)), [len(f[side]) for f in found]) for side in (0, 1)])
    right = np.arange(len(ids)) >= len(sides[0])
    ends = np.concatenate([np.cumsum(both.lengths[x]) for x in sides])
    aligned = align(ends - both.lengths[ids], ends, right)
    # As written: by group, A before B, each side in order.
    order = aligned.order[np.lexsort((right[aligned.order], aligned.group))]
    group = np.zeros(len(ids), np.int64)
    group[aligned.order] = aligned.group
    group, side, text = group[order], right[order], of[order]
    mark = np.ones(len(ids), np.int64)
    mark[1:][side[1:] != side[:-1]] = 2
    mark[1:][group[1:] != group[:-1]] = 3
    firsts = np.searchsorted(text, np.arange(len(texts) + 1))
    mark[firsts[:-1][np.diff(firsts) > 0]] = 0
    codes = mark * len(both.lengths) + ids[order]
    digests = []
    for a, b in zip(firsts, firsts[1:], strict=False):
        written = b"".join(map(both.written.__getitem__, codes[a:b].tolist()))
        digests.append(hashlib.sha256(written).hexdigest() if written else "")
    n = len(texts)
    new_group = np.ones(len(ids), bool)
    new_group[1:] = group[1:] != group[:-1]
    numbers = [np.bincount(of[~right], minlength=n), np.bincount(of[right], minlength=n), np.bincount(text[new_group], minlength=n)]
    of_link = of[aligned.left]
    numbers.append(np.bincount(of_link, minlength=n))
    return np.stack(numbers), digests, ids[aligned.left] * both.size_b + ids[aligned.right] - both.size_a, of_link


def align_documents(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How tokens of two vocabularies match in each document, and how common their links are in the corpus.

    ``a_path`` names a byte-level vocabulary of ``tokenizers``, ``b_path`` a
    ``sentencepiece`` model.  Columns: ``doc_id``; tokens ``n_a`` and ``n_b``;
    ``n_groups`` and ``n_links``; ``n_best``, links whose pair of ids is as
    frequent as any other with the same id of B; ``count_sum``, the corpus-wide
    counts of the pairs over all links; ``groups_sha256``.  Each row of the
    input gives one, repeated ids included; other columns are left out.  Null and
    empty texts, and texts that a vocabulary cannot give back, have zeros and ''.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(a_path, b_path)
        chunk = TaskContext.get().partitionId() << 32
        for batch in (part for whole in batches for part in in_slices(whole, 1, CHUNK_BYTES)):
            parts = [align_texts(both, [t or "" for t in part.to_pylist()]) for part in in_slices(batch.column(1), most=PART_BYTES)]
            numbers, links = np.concatenate([p[0] for p in parts], axis=1), np.concatenate([p[2] for p in parts])
            digests = [d for p in parts for d in p[1]]
            pairs, places, counts = np.unique(links, return_inverse=True, return_counts=True)
            # Frequent pairs get small places, and bytes of equal weight lie together, which packs well.
            common = np.argsort(-counts, kind="stable")
            rank = np.empty(len(common), "<u4")
            rank[common] = np.arange(len(common))
            packed = rank[places].view(np.uint8).reshape(-1, 4).T.tobytes()
            row = [chunk, batch.column(0).to_pylist(), *numbers.tolist(), digests, pairs[common], counts[common], packed]
            kinds = [pa.int64(), *[pa.list_(pa.int64())] * 5, pa.list_(pa.string()), *[pa.list_(pa.int64())] * 2, pa.binary()]
            names = ["chunk", "doc_ids", "n_a", "n_b", "n_groups", "n_links", "digests", "pairs", "counts", "links"]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)
            chunk += 1

    def per_text(left: pa.Table, right: pa.Table) -> pa.Table:
        places = np.frombuffer(left["links"][0].as_py(), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
        value = np.zeros((2, right.num_rows), np.int64)
        value[:, right["place"].to_numpy()] = right["count"].to_numpy(), right["best"].to_numpy()
        names = ["doc_ids", "n_a", "n_b", "n_groups", "n_links"]
        columns = [left[name].combine_chunks().flatten() for name in names]
        ends = np.r_[0, np.cumsum(columns[-1].to_numpy())]
        sums = np.stack([np.r_[0, np.cumsum(v[places])] for v in value])
        count_sum, n_best = np.diff(sums[:, ends])
        digests = left["digests"].combine_chunks().flatten()
        return pa.table([*columns, pa.array(n_best), pa.array(count_sum), digests], [f.split()[0] for f in RESULT.split(", ")])

    spark = documents.sparkSession
    size_b = sentencepiece.SentencePieceProcessor(model_file=b_path).vocab_size()
    path = fresh_dir(spark, "aligned")
    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(chunks, CHUNK)
    found.write.option("compression", "zstd").option("maxRecordsPerFile", CHUNKS_PER_FILE).parquet(path)
    stored = spark.read.schema(CHUNK).parquet(path)
    listed = stored.select("chunk", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "p")).select("chunk", "place", "p.pairs", "p.counts")
    totals = listed.groupBy("pairs").agg(F.sum("counts").alias("count"))
    # A window holds the pairs of one id of B: as many as A has ids, at most.
    most = F.max("count").over(Window.partitionBy(F.col("pairs") % size_b))
    totals = totals.withColumn("best", (F.col("count") == most).cast("long"))
    values = listed.join(totals, "pairs").select("chunk", "place", "count", "best")
    texts = spark.read.schema(CHUNK).parquet(path).drop("pairs", "counts")
    return texts.groupBy("chunk").cogroup(values.groupBy("chunk")).applyInArrow(per_text, RESULT)
