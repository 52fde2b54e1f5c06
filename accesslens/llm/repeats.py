"""Long passages that occur more than once, found by ordering suffixes to a limited depth.

Two places repeat each other if the ``WIDTH`` bytes from there on are equal.
Suffixes are told apart by most significant digits first, and one that is alone
after a digit leaves the race.  Sorting every suffix of a corpus would move many
times its size, so stretches of neighbouring suffixes travel as one: the
``WIDTH``-byte strings that share the same least ``FIRST``-byte string inside
them.  That string depends on the content alone, so equal strings fall into
matching stretches wherever they are.

1. First digit: the shared ``FIRST`` bytes.  A stretch alone with them is unique.
2. Second digit: all bytes of the stretch.  Equal stretches repeat throughout.
3. Stretches equal in the first digit alone lie at the rim of a repeat.  Every
   ``WIDTH``-byte string in them is then compared with those of its partners.  They
   meet by their first digit; where thousands of stretches share it, each string is
   dealt out by its own hash instead.

However many texts share a passage, each task sends a few stretches or strings
with the same digits to one place: what it finds repeated itself is settled, and
stretches whose first digit it sees with several second ones go on to step 3.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from accesslens.llm.arrays import BYTE_KEYS, in_slices, mixed, utf8
from accesslens.session import fresh_dir

WIDTH, FIRST = 200, 100
ODD = np.uint64(0x9E3779B97F4A7C15)
#: One stretch: its first digit, the rest of it, its text, where its strings start,
#: how many there are, where the shared bytes lie from there, its role, and how many
#: stretches of its task have its first digit, as a power of two.
STRETCH = np.dtype([("first", "<u8"), ("rest", "<u8"), ("text", "<i8"), ("start", "<u4"), ("n", "u1"), ("shared", "u1"), ("role", "u1"), ("peers", "u1")])
#: A first digit of more stretches than this has its strings dealt out one by one.
CROWD = 4096
#: KNOWN: surely repeated.  MANY: stands for several equal ones.  RIM_KNOWN: surely at a rim.
PLAIN, KNOWN, MANY, RIM_KNOWN = range(4)
SPAN = np.dtype([("start", "<u4"), ("n", "<u4")])
RIM = np.dtype([("start", "<u4"), ("n", "u1"), ("shared", "u1"), ("first", "<u8")])
#: One string of a stretch at a rim: its hash, 32 bits of the stretch's first digit and its place there, its text, start and role.
STRING = np.dtype([("first", "<u8"), ("rest", "<u4"), ("text", "<i8"), ("start", "<u4"), ("role", "u1")])
#: The same before it is dealt out, with the first digit of its stretch.
STRING_OF = np.dtype([*STRING.descr, ("stretch", "<u8")])


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mixed(left * ODD + right)


def _hashes_of_64(data: np.ndarray) -> np.ndarray:
    """A hash of the 64 bytes from each place on."""
    h, size = BYTE_KEYS[data], 1
    while size < 64:
        n = len(h) - size
        if n <= 0:
            return np.zeros(0, np.uint64)
        h = h[:n] * ODD + h[size:]
        h ^= h >> np.uint64(29)
        size *= 2
    return h


def _hashes(of_64: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the WIDTH bytes from ``at`` on: of four overlapping parts of 64."""
    return _joined(_joined(of_64[at], of_64[at + 64]), _joined(of_64[at + 128], of_64[at + WIDTH - 64]))


def stretches(data: np.ndarray, offsets: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The stretches of some texts; ``texts`` has a key for each."""
    of_64 = _hashes_of_64(data)
    n_windows = len(data) - WIDTH + 1
    if n_windows <= 0:
        return np.zeros(0, STRETCH)
    n = len(data) - FIRST + 1
    first = mixed(of_64[:n] + of_64[FIRST - 64 :][:n] * ODD)
    # The least in each window; of equal ones the leftmost.
    least = (first & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    size, wanted = 1, WIDTH - FIRST + 1
    while size * 2 <= wanted:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:n_windows], least[wanted - size :][:n_windows])
    shared = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int8)
    long = np.diff(offsets) >= WIDTH
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - WIDTH + 1] -= 1
    whole = np.cumsum(inside[:n_windows]) > 0
    new = whole & np.r_[True, (shared[1:] != shared[:-1]) | ~whole[:-1]]
    starts = np.flatnonzero(new)
    new[1:] |= whole[:-1] & ~whole[1:]
    stops = np.append(np.flatnonzero(new), n_windows)
    ends = stops[np.searchsorted(stops, starts, side="right")]
    of = np.searchsorted(offsets, starts, side="right") - 1
    out = np.zeros(len(starts), STRETCH)
    at = shared[starts]
    out["first"], out["text"], out["start"] = first[at], texts[of], starts - offsets[of]
    out["n"], out["shared"] = ends - starts, at - starts
    rest = _joined(_hashes(of_64, starts), _hashes(of_64, ends - 1)) + out["n"].astype(np.uint64) * ODD + out["shared"].astype(np.uint64)
    out["rest"] = mixed(rest)
    return out


def _groups(rows: np.ndarray, *keys: str) -> tuple[np.ndarray, np.ndarray]:
    """Order of ``rows`` by ``keys``, the main one last, and which ordered rows begin a group."""
    order = np.lexsort([rows[k] for k in keys])
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for k in keys:
        column = rows[k][order]
        new[1:] |= column[1:] != column[:-1]
    return order, new


def _once(rows: np.ndarray) -> np.ndarray:
    """One row for each place in a text, however many copies of the text there are."""
    return rows[np.unique(rows[["text", "start"]], return_index=True)[1]]


def gathered(rows: np.ndarray) -> np.ndarray:
    """Equal stretches of one task become KNOWN, and one MANY speaks for them to other tasks.

    Of different stretches with one first digit, two tell other tasks that it has
    several; the others become RIM_KNOWN.
    """
    if not len(rows):
        return rows
    order, new = _groups(rows, "rest", "first")
    rows, starts = rows[order], np.flatnonzero(new)
    if "peers" in rows.dtype.names:
        _, of, sizes = np.unique(rows["first"], return_inverse=True, return_counts=True)
        rows["peers"] = np.log2(sizes)[of]
    several = np.diff(np.append(starts, len(rows))) > 1
    spokesmen = rows[starts[several]]
    rows["role"][np.repeat(several, np.diff(np.append(starts, len(rows))))] = KNOWN
    spokesmen["role"] = MANY
    sent = np.concatenate([rows[rows["role"] == PLAIN], spokesmen])
    sent = sent[np.lexsort([sent["rest"], sent["first"]])]
    sent["role"][2:][sent["first"][2:] == sent["first"][:-2]] = RIM_KNOWN
    return np.concatenate([_once(rows[rows["role"] == KNOWN]), sent])


def sorted_out(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of stretches with all partners beside them: those that repeat, and those at a rim with their partners."""
    known, rims = rows[rows["role"] == KNOWN], rows[rows["role"] == RIM_KNOWN]
    rows = rows[(rows["role"] == PLAIN) | (rows["role"] == MANY)]
    if not len(rows):
        return _once(known), _once(rims)
    order, new = _groups(rows, "rest", "first")
    rows = rows[order]
    weight = 1 + (rows["role"] == MANY)
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(rows)))
    repeated = np.repeat(np.add.reduceat(weight, starts) > 1, sizes)
    first = rows["first"]
    group = np.cumsum(np.r_[True, first[1:] != first[:-1]]) - 1
    n_classes = np.bincount(group, new)  # different second digits under one first digit
    rim = (n_classes > 1)[group] & (~repeated | new)
    return _once(np.concatenate([known, rows[repeated & (rows["role"] != MANY)]])), _once(np.concatenate([rims, rows[rim]]))


def crowded(rows: np.ndarray, crowd: int) -> np.ndarray:
    """First digits of more than ``crowd`` stretches, as far as the tasks' counts tell (within a factor of four)."""
    rows = rows[(rows["role"] == PLAIN) | (rows["role"] == MANY)]
    digits, of = np.unique(rows["first"], return_inverse=True)
    return digits[np.bincount(of, 2.0 ** rows["peers"], len(digits)) > crowd]


def _by_text(rows: np.ndarray, kind: np.dtype) -> Iterator[tuple[int, bytes]]:
    """The fields of ``kind`` of each text's rows, as bytes."""
    if len(rows):
        order = np.argsort(rows["text"], kind="stable")
        texts = rows["text"][order]
        packed = np.zeros(len(rows), kind)
        for name in kind.names:
            packed[name] = rows[name][order] if name in rows.dtype.names else 1
        cuts = np.flatnonzero(np.r_[True, texts[1:] != texts[:-1], True])
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield int(texts[a]), packed[a:b].tobytes()


def strings_at(data: np.ndarray, begins: np.ndarray, texts: np.ndarray, rims: np.ndarray) -> np.ndarray:
    """Every string of some stretches at rims; their texts have the keys ``texts`` and begin at ``begins`` in ``data``."""
    n = rims["n"].astype(np.int64)
    of = np.repeat(np.arange(len(rims)), n)
    within = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    out = np.zeros(len(of), STRING_OF)
    out["text"], out["start"] = texts[of], rims["start"][of] + within
    out["first"] = _hashes(_hashes_of_64(data), begins[of] + out["start"])
    place = rims["shared"][of].astype(np.int64) - within  # from the string to the shared bytes
    out["stretch"] = rims["first"][of]
    out["rest"] = mixed(out["stretch"] + place.astype(np.uint64)) >> np.uint64(32)
    return out


def _dealt(rows: np.ndarray, buckets: int, by: np.ndarray | None = None) -> Iterator[tuple[int, bytes]]:
    """The rows for each bucket, as bytes; they go by their first digit or by the values ``by``."""
    # What is known already may go anywhere; texts spread it.
    settled = (rows["role"] == KNOWN) | (rows["role"] == RIM_KNOWN)
    to = np.where(settled, rows["text"].astype("<u8"), rows["first"] if by is None else by) % np.uint64(buckets)
    order = np.argsort(to, kind="stable")
    rows, to = rows[order], to[order]
    cuts = np.flatnonzero(np.r_[True, to[1:] != to[:-1], True]) if len(rows) else []
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield int(to[a]), rows[a:b].tobytes()


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _rows(found: Iterator[tuple], kinds: dict[str, pa.DataType]) -> pa.Table:
    columns = list(zip(*found, strict=True)) or [()] * len(kinds)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))


def repeated_spans(documents: DataFrame, bucket_bytes: int = 32 << 20, crowd: int = CROWD) -> DataFrame:
    """Where every text repeats: ``text_key`` and ``spans``, arrays of (start, number of strings) as bytes.

    Equal texts share a row.  The stretches are dealt to buckets by their first
    digit, one for about ``bucket_bytes`` of text, and so are the strings at rims, but
    for those of crowded digits.  The driver holds the list of these, at most one for
    every ``crowd`` stretches of the corpus: 8 bytes for some 200 KB of text.
    """
    spark = documents.sparkSession
    texts = documents.select(_text_key(F.col("text")).alias("text_key"), "text").filter(F.octet_length("text") >= WIDTH)
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_slices(whole, 1)):
            data, offsets = utf8(batch.column(1))
            rows = gathered(stretches(data, offsets, batch.column(0).to_numpy()))
            yield from _rows(_dealt(rows, buckets), {"bucket": pa.int64(), "stretches": pa.binary()}).to_batches()

    def sort_out(group: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(group["stretches"].to_pylist()), STRETCH)
        repeated, rim = sorted_out(rows)
        many = crowded(rows, crowd).astype("<u8").tobytes()
        found = [*((t, b, None, None) for t, b in _by_text(repeated, SPAN)), *((t, None, b, None) for t, b in _by_text(rim, RIM))]
        found += [(None, None, None, many)] if many else []
        return _rows(iter(found), {"text_key": pa.int64(), "span": pa.binary(), "rim": pa.binary(), "crowd": pa.binary()})

    path, kinds = fresh_dir(spark, "repeats"), "text_key long, span binary, rim binary, crowd binary"
    texts.mapInArrow(find, "bucket long, stretches binary").groupBy("bucket").applyInArrow(sort_out, kinds).write.parquet(path)
    sorted_ = spark.read.schema(kinds).parquet(path)
    crowds = np.sort(np.frombuffer(b"".join(r["crowd"] for r in sorted_.filter("crowd is not null").select("crowd").collect()), "<u8"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in (part for whole in batches for part in in_slices(whole, 1)):
            data, offsets = utf8(batch.column(1))
            keys, begins, rims = [], [], []
            for key, begin, found in zip(batch.column(0).to_pylist(), offsets.tolist(), batch.column(2), strict=False):
                if key != last:  # rows come in order of their key; a copy of the text adds nothing
                    rims.append(np.unique(np.frombuffer(b"".join(found.as_py()), RIM)))
                    keys.append(np.full(len(rims[-1]), key, np.int64))
                    begins.append(np.full(len(rims[-1]), begin, np.int64))
                last = key
            if rims:
                rows = gathered(strings_at(data, np.concatenate(begins), np.concatenate(keys), np.concatenate(rims)))
                by = np.where(np.isin(rows["stretch"], crowds), rows["first"], rows["stretch"])
                yield from _rows(_dealt(rows[list(STRING.names)].astype(STRING), buckets, by), {"bucket": pa.int64(), "strings": pa.binary()}).to_batches()

    def compare(group: pa.Table) -> pa.Table:
        repeated, _ = sorted_out(np.frombuffer(b"".join(group["strings"].to_pylist()), STRING))
        return _rows(_by_text(repeated, SPAN), {"text_key": pa.int64(), "span": pa.binary()})

    rims = sorted_.filter("rim is not null").groupBy("text_key").agg(F.collect_list("rim").alias("rims"))
    one_each = texts.join(rims.hint("merge"), "text_key").select("text_key", "text", "rims")
    at_rims = one_each.mapInArrow(fetch, "bucket long, strings binary").groupBy("bucket").applyInArrow(compare, "text_key long, span binary")
    spans = sorted_.filter("span is not null").select("text_key", "span").unionByName(at_rims)
    return spans.groupBy("text_key").agg(F.collect_list("span").alias("spans"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Every document row with all passages removed that occur twice or more in the corpus.

    A byte goes if a string of ``WIDTH`` bytes over it also starts elsewhere, in
    the same document or another.  All occurrences go, judged on the input.
    Adds ``kept`` (the bytes left, in order), ``n_removed`` and ``n_spans``
    (removed runs); columns of those names are replaced.  Null texts count as
    empty, and shorter texts stay whole.
    """

    @arrow_udf("struct<kept: binary, n_removed: long, n_spans: long>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            rows = []
            for text, found in zip(texts, spans, strict=True):
                data = (text.as_py() or "").encode()
                if found.is_valid:
                    runs = np.frombuffer(b"".join(found.as_py()), SPAN)
                    change = np.zeros(len(data) + 1, np.int32)
                    np.add.at(change, runs["start"], 1)
                    np.add.at(change, runs["start"].astype(np.int64) + runs["n"] + WIDTH - 1, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    n_spans = int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]]))
                    rows.append({"kept": np.frombuffer(data, np.uint8)[~gone].tobytes(), "n_removed": int(gone.sum()), "n_spans": n_spans})
                else:
                    rows.append({"kept": data, "n_removed": 0, "n_spans": 0})
            yield pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    columns = [F.col(f"`{c}`") for c in documents.columns if c not in ("kept", "n_removed", "n_spans")]
    spans = repeated_spans(documents).withColumnRenamed("text_key", "_text_key").withColumnRenamed("spans", "_spans")
    joined = documents.withColumn("_key", _text_key(F.col("text"))).join(spans.hint("merge"), F.col("_key") == F.col("_text_key"), "left")
    return joined.select(*columns, cut("text", "_spans").alias("_cut")).select(*columns, "_cut.kept", "_cut.n_removed", "_cut.n_spans")


def drop_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with their texts as ``remove_repeats`` leaves them; ``n_chars``, if there, follows.

    Where a removed run cuts a character in two, the rest of the character goes too.
    """

    @arrow_udf("string")
    def whole_characters(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([b.decode("utf-8", "ignore") for b in batch.to_pylist()], pa.string())

    text = F.when(F.col("n_removed") > 0, whole_characters("kept")).otherwise(F.col("text"))
    left = remove_repeats(documents).withColumn("text", text)
    if "n_chars" in documents.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.select(*documents.columns)
