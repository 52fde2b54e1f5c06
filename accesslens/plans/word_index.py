"""A word index over log lines: which lines hold a word, without reading the log.

Layout under one root folder:

* ``postings/``: for every word, file and block of lines, the ids of the lines
  that hold it, partitioned by the addition that brought them and by a hash of
  the word, and sorted by word, so that a lookup reads a few row groups;
* ``files/``: the indexed files.  Each addition writes them in one file, last of
  all, and only postings of additions listed there count.  An addition that broke
  off is made again by the next one.

A list never holds more than a block of lines, however common the word.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.llm.arrays import in_slices
from accesslens.plans.store import read_or_empty

#: A word: ASCII letters and digits, and everything beyond ASCII.
WORD_RE = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
BLOCK_LINES = 16_384
BUCKETS = 64

POSTINGS_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("n_occurrences", T.LongType()),
        T.StructField("first_line_no", T.IntegerType()),
        T.StructField("last_line_no", T.IntegerType()),
        T.StructField("packed_ids", T.BinaryType()),
        T.StructField("added", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)
#: What is stored of each list; ``packed_ids`` holds the steps from one id to the next, as ``pack`` writes them.
LISTS = "term string, source_file string, n_lines long, n_occurrences long, first_line_no int, last_line_no int, packed_ids binary"
LIST_COLUMNS = [c.split()[0] for c in LISTS.split(", ")]
FILES_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("added", T.StringType())])


def _bucket(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(BUCKETS)).cast("int")


def in_file_order(lines: DataFrame) -> DataFrame:
    """``lines`` with neighbouring lines of a file together, spread over tasks by blocks of lines."""
    block = F.floor(F.col("line_no") / BLOCK_LINES).alias("block")
    return lines.select("source_file", "line_no", "line_id", "line", block).repartition("source_file", "block").sortWithinPartitions("source_file", "line_no")


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signed numbers in seven bits a byte, the last byte of each below 128; and how many bytes each takes."""
    left = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    sizes = np.ones(len(left), np.int64)
    for bits in range(7, int(left.max(initial=0)).bit_length(), 7):
        sizes += left >= np.uint64(1 << bits)
    at = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)
    while len(left):
        more = left > 127
        out[at] = (left & np.uint64(127)) | (more * np.uint64(128))
        left, at = left[more] >> np.uint64(7), at[more] + 1
    return out, sizes


def unpack(data: np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` wrote."""
    if not len(data):
        return np.zeros(0, np.int64)
    starts = np.r_[0, np.flatnonzero(data < 128)[:-1] + 1]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.r_[starts, len(data)]))
    found = np.add.reduceat((data & 127).astype(np.uint64) << (place * 7).astype(np.uint64), starts)
    return (found >> np.uint64(1)).view(np.int64) ^ -(found & np.uint64(1)).view(np.int64)


def posting_lists(lines: pa.RecordBatch, term: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Lists of a block's lines that hold a term, from the number of the term and the row of every occurrence.

    Returns each list's term, and the columns of ``LISTS`` but for the term.
    """
    key = np.sort(term * lines.num_rows + row)
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    times = np.diff(np.r_[first, len(key)])
    term, row = np.divmod(key[first], lines.num_rows)
    names = lines["source_file"].dictionary_encode(null_encoding="encode")
    file, block = names.indices.to_numpy(), lines["block"].fill_null(-1).to_numpy()
    part = np.cumsum(np.r_[False, (file[1:] != file[:-1]) | (block[1:] != block[:-1])])[row]
    starts = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (part[1:] != part[:-1])])
    ids = lines["line_id"].to_numpy()[row]
    steps = np.diff(ids, prepend=0)
    steps[starts] = ids[starts]
    packed, sizes = pack(steps)
    bounds = np.r_[0, np.cumsum(np.add.reduceat(sizes, starts))].astype(np.int32)
    ends = []
    for extreme, missing in ((np.minimum, 1 << 40), (np.maximum, -1 << 40)):
        number = extreme.reduceat(lines["line_no"].cast(pa.int64()).fill_null(missing).to_numpy()[row], starts)
        ends.append(pa.array(number, mask=number == missing).cast(pa.int32()))
    held = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(packed)])
    n_lines = np.diff(np.r_[starts, len(row)])
    return term[starts], [names.dictionary.take(pa.array(file[row[starts]])), pa.array(n_lines), pa.array(np.add.reduceat(times, starts)), *ends, held]


def word_lists(lines: DataFrame) -> DataFrame:
    """The words of ``lines`` (source_file, line_no, line_id, line): rows of ``LISTS``, one or a few per word, file and block of lines.

    Words are lower-cased.  Every row of ``lines`` counts, repeated ones too.
    Only the lines are shuffled, not their words.
    """

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = pc.list_parent_indices(batch["words"]).to_numpy()
            if len(row):
                words = batch["words"].flatten().dictionary_encode()
                term, columns = posting_lists(batch, words.indices.to_numpy().astype(np.int64), row)
                yield pa.RecordBatch.from_arrays([words.dictionary.take(pa.array(term)), *columns], LIST_COLUMNS)

    words = F.transform(F.regexp_extract_all("line", F.lit(WORD_RE), F.lit(0)), F.lower)
    return in_file_order(lines).select("source_file", "line_no", "line_id", "block", words.alias("words")).mapInArrow(lists, LISTS)


def unpacked(lists: DataFrame) -> DataFrame:
    """Rows of ``LISTS`` with the array ``line_ids`` in place of ``packed_ids``."""

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_slices(whole, len(LIST_COLUMNS) - 1)):
            total = np.r_[0, np.cumsum(unpack(np.frombuffer(b"".join(batch["packed_ids"].to_pylist()), np.uint8)))]
            bounds = np.r_[0, np.cumsum(batch["n_lines"].to_numpy())]
            found = total[1:] - np.repeat(total[bounds[:-1]], np.diff(bounds))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(bounds.astype(np.int32), found)], [*LIST_COLUMNS[:-1], "line_ids"])

    return lists.select(*LIST_COLUMNS).mapInArrow(ids, LISTS.replace("packed_ids binary", "line_ids array<long>"))


def postings(lines: DataFrame) -> DataFrame:
    """The words of ``lines`` with the ids of the lines that hold them, block by block."""
    return unpacked(word_lists(lines))


class WordIndex:
    """An index under ``root`` that grows file by file."""

    lists = staticmethod(word_lists)

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def files(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/files", FILES_SCHEMA)

    def _postings(self) -> DataFrame:
        stored = read_or_empty(self.spark, f"{self.root}/postings", POSTINGS_SCHEMA)
        return stored.join(self.files().select("added").distinct(), "added", "left_semi")

    def add(self, lines: DataFrame) -> None:
        """Index the files of ``lines`` that the index lacks; files are taken as complete."""
        added = uuid.uuid4().hex
        new = lines.join(self.files().select("source_file"), "source_file", "left_anti")
        rows = self.lists(new).withColumn("added", F.lit(added)).withColumn("bucket", _bucket(F.col("term")))
        (
            rows.select(*POSTINGS_SCHEMA.fieldNames())
            .hint("rebalance", "bucket")
            .sortWithinPartitions("added", "bucket", "term", "source_file", "first_line_no")
            .write.mode("append")
            .option("compression", "zstd")
            .partitionBy("added", "bucket")
            .parquet(f"{self.root}/postings")
        )
        names = new.select("source_file").distinct().withColumn("added", F.lit(added))
        names.coalesce(1).write.mode("append").parquet(f"{self.root}/files")

    def terms(self) -> DataFrame:
        """Per file and word: n_lines, n_occurrences, first_line_no, last_line_no."""
        return self._postings().groupBy("source_file", "term").agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_occurrences").alias("n_occurrences"),
            F.min("first_line_no").alias("first_line_no"),
            F.max("last_line_no").alias("last_line_no"),
        )

    def lines_with(self, words: list[str]) -> DataFrame:
        """``source_file`` and ``line_id`` of the lines that hold all ``words`` as whole words, in any case."""
        # Spark itself lower-cases and hashes the words, as it did for the index.
        term = F.lower("word")
        wanted = self.spark.createDataFrame([(w,) for w in words], "word string").select(term.alias("term"), _bucket(term).alias("bucket")).distinct().collect()
        terms = [r["term"] for r in wanted]
        found = self._postings().where(F.col("bucket").isin([r["bucket"] for r in wanted]) & F.col("term").isin(terms))
        per_line = unpacked(found).select("source_file", "term", F.explode("line_ids").alias("line_id")).distinct()
        return per_line.groupBy("source_file", "line_id").count().where(F.col("count") == len(terms)).drop("count")
