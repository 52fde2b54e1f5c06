"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, as a stored table, and returns a
table with the columns of ``documents``; the last returns the places of all
pieces in the sequences.  ``run`` stores every stage, so that a failed run can go on
from the last complete one.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from accesslens.llm.mixing import draw_mix
from accesslens.llm.near_duplicates import drop_near_duplicates
from accesslens.llm.packing import pack_documents
from accesslens.llm.quality_model import fit_quality_model, score_quality
from accesslens.llm.queries import read, tokenizer
from accesslens.llm.repeats import drop_repeats
from accesslens.plans.store import path_exists
from accesslens.session import fresh_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted to the table ``labels``, accepts."""
    model = fit_quality_model(docs, read(spark, sf_dir, "labels"))
    return score_quality(docs, model).filter("predicted = 1").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, width=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long passages that several of them share."""
    return drop_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return draw_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document stands in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``.

    The stages are stored below ``folder``, a new one by default.  Called again
    with the folder of a run that broke off, it goes on behind the last complete
    stage.
    """
    docs, folder = read(spark, sf_dir, "documents"), folder or fresh_dir(spark, "stages")
    for number, (_, stage) in enumerate(STAGES, 1):
        # What a stage left when it broke off stays, and the next attempt writes beside it.
        paths = (f"{folder}/{number}-{attempt}" for attempt in count())
        path = next(p for p in paths if path_exists(spark, f"{p}/_SUCCESS") or not path_exists(spark, p))
        if not path_exists(spark, path):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
