"""Mixing sources to target weights in whole blocks of words.

Sources get blocks by Sainte-Laguë apportionment: each further block goes to the
source with the highest quotient target / (2 x blocks + 1).  A source's blocks
are dealt to its shards in proportion to their size, as integers.  Within a
shard documents stand in a seeded order, and the shard's blocks are taken from
its front, starting again when the shard is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from accesslens.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Words of ``text``, cut at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """The words wanted of each source: ``source``, ``source_size``, ``target``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words.  A target stops at ``most`` times its source's
    size; the excess goes to the others by weight.  With sources ordered by
    size / weight, those that stop come first, so one pass over the list of
    sources finds where stopping ends.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*map(F.lit, weights))
    room = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = room.rowsBetween(Window.unboundedPreceding, -1)
    later = room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sources.withColumn("weight", F.get(cycle, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
        .withColumn("limit", F.col("source_size") * float(most))
        .withColumn("wanted", F.sum("source_size").over(everything) * float(share))
        .withColumn("rate", (F.col("wanted") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(later))
        .withColumn("rate", F.min(F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "rate"))).over(everything)["rate"])
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("rate") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def apportion(targets: DataFrame, block: int) -> DataFrame:
    """Adds ``blocks``: each source's share of round(all targets / block), by highest quotients.

    Rounding target / block gives all blocks but a few.  Only as many quotients
    as are missing or over are compared, at most half the number of sources
    for each source.
    """
    everything = Window.partitionBy()
    base = (
        targets.withColumn("base", F.floor(F.col("target") / block + 0.5))
        .withColumn("short", F.round(F.sum("target").over(everything) / block).cast("long") - F.sum("base").over(everything))
    )
    n = F.abs("short")
    seat = F.when(F.col("short") > 0, F.col("base") + F.col("step")).otherwise(F.col("base") - 1 - F.col("step"))
    quotient = F.col("target") / (2 * F.col("seat") + 1)
    order = Window.orderBy(F.col("quotient") * -F.signum("short"), F.col("source").isNull(), "source", "step")
    moved = (
        base.filter("short != 0 and target > 0")
        .withColumn("step", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)))
        .withColumn("seat", seat)
        .filter("seat >= 0")
        .withColumn("quotient", quotient)
        .withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= n)
        .groupBy(F.col("source").alias("_source"))
        .agg(F.sum(F.signum("short")).cast("long").alias("moved"))
    )
    return base.join(moved, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        *targets.columns, (F.col("base") + F.coalesce("moved", F.lit(0))).alias("blocks")
    )


def mix_sources(
    documents: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block: int = 64,
    shard_words: int = 500_000,
    seed: int = 17,
) -> DataFrame:
    """How many words a mix takes of every document, repeats counted.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` and
    ``taken``.  The words taken of a source differ from its target by about
    half a block, and no document gives more than ``most`` times its size.
    Null and empty texts have size 0 and give nothing.  A null source is a
    source of its own.  Equal seeds give equal mixes.  Sizes are stored once
    under the session's shared folder; a large source is cut into shards of
    about ``shard_words`` words, which are worked on apart.
    """
    spark = documents.sparkSession
    path = fresh_dir(spark, "sizes")
    documents.select("doc_id", "source", n_words(F.col("text")).alias("size")).write.parquet(path)
    sizes = spark.read.parquet(path)
    quotas = apportion(source_targets(sizes, weights, share, most), block).withColumnRenamed("source", "_source")
    n_shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))
    draw = F.xxhash64(F.lit(seed), "doc_id", "size")
    dealt = (
        sizes.join(quotas, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("draw", draw)
        .withColumn("shard", F.pmod(F.xxhash64("draw"), n_shards))
    )
    shards = dealt.groupBy("_source", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_size").alias("all_size"), F.first("blocks").alias("all_blocks"))
    upto = F.sum("shard_size").over(Window.partitionBy("_source").orderBy("shard"))
    # Blocks up to a shard's end less those up to its start: integers that add up to the source's blocks.
    def share_to(size: Column) -> Column:
        return F.round(F.col("all_blocks") * size / F.greatest("all_size", F.lit(1)))

    shards = shards.withColumn("upto", upto).select(
        F.col("_source").alias("_of"),
        F.col("shard").alias("_shard"),
        F.greatest("shard_size", F.lit(1)).alias("shard_size"),
        F.least(F.col("shard_size") * float(most), (share_to(F.col("upto")) - share_to(F.col("upto") - F.col("shard_size"))) * block).cast("long").alias("quota"),
    )
    line = Window.partitionBy("_source", "shard").orderBy("draw", "doc_id", "size")
    end = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rest = F.pmod("quota", "shard_size")
    return (
        dealt.withColumn("end", end)
        .join(shards, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("shard") == F.col("_shard")))
        .withColumn("over", F.greatest(F.lit(0), F.least("size", rest - F.col("end") + F.col("size"))))
        .select("doc_id", "size", "source_size", "target", (F.floor(F.col("quota") / F.col("shard_size")) * F.col("size") + F.col("over")).cast("long").alias("taken"))
    )


def draw_mix(documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: rows of ``documents``, each as often as ``mix_sources`` takes it.

    A document that is taken in part counts as taken if that is half of it or
    more.  Documents without words are not part of a mix.
    """
    copies = (
        mix_sources(documents, weights, share, most)
        .filter("size > 0")
        .groupBy(F.col("doc_id").alias("_doc_id"), F.col("size").alias("_size"))
        .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_copies"))
        .filter("_copies > 0")
    )
    return (
        documents.join(copies, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (n_words(F.col("text")) == F.col("_size")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
        .select(*documents.columns)
    )
