"""An index of three-character strings over log lines, to search for any text, also inside words.

It is kept like the word index, with triples in place of words.  Lines of one or
two characters have no triple and are listed under their whole text, so that short
terms find them too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.arrays import in_slices, utf8
from accesslens.operators.search import search_logs
from accesslens.plans import word_index
from accesslens.plans.word_index import WordIndex, in_file_order, posting_lists

#: Every three neighbouring characters; each match moves on by one whole character.
TRIPLE_RE = r"(?s)(?=(...))."
#: Parts of the range of line ids that a search reads or skips as a whole.
PARTS = 256


def triples(text: Column) -> Column:
    """The different triples of ``text`` in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TRIPLE_RE), F.lit(1)))


def lists_of(lines: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of ``LISTS`` for the triples of ``lines``, whose texts are in lower case."""
    data, bounds = utf8(lines["line"])
    text = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    bounds = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][bounds]
    if not len(text):
        return
    # Characters are numbered from 1; 0 stands behind the end of lines with one or two.
    used = np.flatnonzero(np.bincount(text))
    base = len(used) + 1
    if base**3 * lines.num_rows >= 1 << 63:
        half = lines.num_rows // 2
        yield from lists_of(lines.slice(0, half))
        yield from lists_of(lines.slice(half))
        return
    number = np.zeros(int(used[-1]) + 1, np.int64)
    number[used] = np.arange(1, base)
    code = np.r_[number[text], 0, 0]
    lengths = np.diff(bounds)
    row = np.repeat(np.arange(lines.num_rows), lengths)
    left = bounds[1:][row] - np.arange(len(text))  # characters up to the end of the line
    starts = np.flatnonzero((left > 2) | ((lengths[row] < 3) & (left == lengths[row])))
    second, third = (np.where(left[starts] > k, code[starts + k], 0) for k in (1, 2))
    term, columns = posting_lists(lines, (code[starts] * base + second) * base + third, row[starts])
    # The triples as texts again.
    codes = np.stack([term // base**2, term // base % base, term % base], axis=1)
    parts, held = np.r_[0, used][codes], codes > 0
    sizes = np.where(held, 1 + (parts > 0x7F) + (parts > 0x7FF) + (parts > 0xFFFF), 0).sum(axis=1)
    written = parts[held].astype("<u4").tobytes().decode("utf-32-le").encode()
    offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
    terms = pa.Array.from_buffers(pa.string(), len(term), [None, pa.py_buffer(offsets), pa.py_buffer(written)])
    columns[2] = pa.nulls(len(term), pa.int64())
    yield pa.RecordBatch.from_arrays([terms, *columns], word_index.LIST_COLUMNS)


def triple_lists(lines: DataFrame) -> DataFrame:
    """The triples of ``lines`` (source_file, line_no, line_id, line): rows as of the word index.

    Every row of ``lines`` counts, repeated ones too.  ``n_occurrences`` is null:
    only lines are counted.  Only the lines are shuffled, not their triples.
    """

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, 3):
                yield from lists_of(part)

    return in_file_order(lines).withColumn("line", F.lower("line")).mapInArrow(lists, word_index.LISTS)


class SubstringIndex(WordIndex):
    """An index of triples under ``root`` that grows file by file."""

    lists = staticmethod(triple_lists)

    def triples(self) -> DataFrame:
        """Per file and triple: n_lines, the number of its lines that hold the triple."""
        whole = self._postings().where(F.length("term") == 3)
        return whole.groupBy("source_file", F.col("term").alias("triple")).agg(F.sum("n_lines").alias("n_lines"))

    def candidates(self, terms: list[str]) -> DataFrame | None:
        """``source_file`` and ``line_id`` of the lines that may hold all ``terms``; None if all lines may.

        These lines hold every triple of the terms.  Only if no term has three
        characters, the shorter ones are looked for inside the triples.
        """
        # Spark itself lower-cases, cuts and hashes the terms, as it did for the index.
        given = self.spark.createDataFrame([(t,) for t in terms if t], "term string")
        wanted = given.select(F.explode(triples(F.col("term"))).alias("part")).distinct()
        parts = wanted.select("part", word_index._bucket(F.col("part")).alias("bucket")).collect()
        found = self._postings()
        if parts:
            found = found.where(F.col("bucket").isin(sorted({r["bucket"] for r in parts})) & F.col("term").isin([r["part"] for r in parts]))
        else:
            parts = given.select(F.lower("term").alias("part")).distinct().collect()
            if not parts:
                return None
            inside = F.filter(F.array(*[F.lit(r["part"]) for r in parts]), lambda part: F.contains(F.col("term"), part))
            found = found.withColumn("term", F.explode(inside))
        per_line = word_index.unpacked(found).select("source_file", "term", F.explode("line_ids").alias("line_id")).distinct()
        return per_line.groupBy("source_file", "line_id").count().where(F.col("count") == len(parts)).drop("count")

    def search(self, lines: DataFrame, terms: list[str]) -> DataFrame:
        """The rows of ``lines`` that hold every term, literally and in any case, as ``search_logs`` finds them.

        ``lines`` are those indexed.  The range of candidate ids is cut into
        ``PARTS`` parts, and the scan is told which of them hold candidates.  A
        table stored in order of ``line_id`` then reads just the row groups
        concerned, and only candidates are compared with the terms.
        """
        found = self.candidates(terms)
        if found is None:
            return search_logs(lines, terms)
        found = found.checkpoint(eager=True)
        low, high = found.agg(F.min("line_id"), F.max("line_id")).first()
        if low is None:
            return lines.limit(0)
        width = (high - low) // PARTS + 1
        held = sorted(r["part"] for r in found.select(F.floor((F.col("line_id") - low) / width).alias("part")).distinct().collect())
        runs: list[list[int]] = []
        for part in held:
            if runs and runs[-1][1] == part - 1:
                runs[-1][1] = part
            else:
                runs.append([part, part])
        near = F.lit(False)
        for first, last in runs:
            near |= F.col("line_id").between(low + first * width, low + (last + 1) * width - 1)
        return search_logs(lines.where(near).join(found, ["source_file", "line_id"], "left_semi"), terms)
