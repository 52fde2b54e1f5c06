"""Token ids of a corpus as compressed files in document order, written and read by Spark.

Each file holds a range of documents in ascending order.  Its rows are blocks of
about a million ids: an index of the documents inside, and the range-coded ids.
Files are Parquet, so Spark's commit protocol covers lost executors, and any
store that Spark reaches will do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accesslens.llm.arrays import in_slices
from accesslens.llm.pieces import TextEncoder, load_tokenizer
from accesslens.llm.range_coder import BLOCK_IDS, decode_block, encode_block

BLOCKS = "part int, start long, doc_ids array<long>, lengths array<long>, n_ids long, block binary"


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[TextEncoder, int]:
    return TextEncoder(path), load_tokenizer(path).get_vocab_size()


def write_id_files(documents: DataFrame, tokenizer_path: str, path: str, end_id: int) -> None:
    """Encodes every text, closes it with ``end_id`` and writes the ids to ``path`` in order of ``doc_id``.

    Null and empty texts have the end id alone.  Null ids come first; rows that
    share an id follow one another by a hash of their text.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, vocabulary = _encoder(tokenizer_path)
        part, start, doc_ids, ids = TaskContext.get().partitionId(), 0, [], []
        end = int(end_id).to_bytes(4, "little")

        def block() -> pa.RecordBatch:
            flat = np.frombuffer(b"".join(ids), "<u4")
            row = [part, start, doc_ids, [len(x) // 4 for x in ids], len(flat), encode_block(flat, max(vocabulary, end_id + 1))]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()]
            names = ["part", "start", "doc_ids", "lengths", "n_ids", "block"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

        held = 0
        for batch in (part_ for whole in batches for part_ in in_slices(whole, 1)):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for doc_id, found in zip(batch.column(0).to_pylist(), encoder.encode(texts), strict=True):
                doc_ids.append(doc_id)
                ids.append(found + end)
                held += len(found) // 4 + 1
                if held >= BLOCK_IDS:
                    yield block()
                    start, held, doc_ids, ids = start + held, 0, [], []
        if held:
            yield block()

    keys = [F.col("doc_id"), F.xxhash64("text")]
    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of ``write_id_files``: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit.  A damaged block fails the read.
    """
    stored = spark.read.schema(BLOCKS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, base, lengths, block = (batch.column(name)[row] for name in ("start", "base", "lengths", "block"))
                sizes = lengths.values.to_numpy()
                ids = decode_block(block.as_py()).astype("<u4")
                ends = np.cumsum(sizes)
                bounds = np.concatenate([[0], ends]).astype(np.int32) * 4
                column = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(ids.tobytes())])
                starts = pa.array(ends - sizes + (start.as_py() + base.as_py()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[row].values, starts, pa.array(sizes), column], ["doc_id", "start", "n_tokens", "ids"])

    return stored.join(files, "part").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
