"""Ready-to-run corpus jobs over a folder of stored tables: job(spark, tables_dir) -> DataFrame.

Vocabulary files are taken from the folder that the environment variable
TOKENIZER_DIR names; it must hold the same files on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.alignment import align_documents
from accesslens.llm.id_files import read_id_files, write_id_files
from accesslens.llm.mixing import mix_sources
from accesslens.llm.near_duplicates import near_duplicates
from accesslens.llm.neighbours import nearest_neighbours
from accesslens.llm.packing import pack_documents
from accesslens.llm.page_text import extract_page_text
from accesslens.llm.personal_data import KINDS, find_personal_data, fit_personal_data_model
from accesslens.llm.quality_model import fit_quality_model, held_out, score_quality
from accesslens.llm.quality_rules import apply_quality_rules
from accesslens.llm.repeats import remove_repeats
from accesslens.llm.token_counts import count_tokens
from accesslens.llm.whitening import fit_whitening, identity_error, whiten
from accesslens.session import fresh_dir


def tokenizer(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, to budget training and find those over the context length."""
    return count_tokens(read(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"))


def packed_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix of half as much again as the corpus takes."""
    return mix_sources(read(spark, tables_dir, "documents"))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score for every document."""
    documents = read(spark, tables_dir, "documents")
    model = fit_quality_model(documents, read(spark, tables_dir, "labels"))
    return score_quality(documents.select("doc_id", "text"), model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based quality counts and verdicts for every document."""
    return apply_quality_rules(read(spark, tables_dir, "documents"))


def similar_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector, to review what lies close together."""
    return nearest_neighbours(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_page_text(read(spark, tables_dir, "pages"))


def id_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corpus as compressed token-id files, and reads an index with checksums back from them."""
    path = fresh_dir(spark, "token-ids")
    write_id_files(read(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"), path, end_id=2)
    return read_id_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes or more that occur twice."""
    return remove_repeats(read(spark, tables_dir, "documents")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and which one of each to keep."""
    return near_duplicates(read(spark, tables_dir, "documents"), width=3, percent=85)


def whitened_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 main components of every embedding, uncorrelated and of equal variance: one row for each."""
    vectors = read(spark, tables_dir, "embeddings")
    model = fit_whitening(vectors, components=32)
    explained = F.array(*map(F.lit, (model.variances / (model.total or 1)).tolist())).cast("array<double>")
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(identity_error(vectors, model)).alias("identity_error"),
    )


def aligned_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the tokens of two vocabularies match in every document, to carry models from one to the other."""
    return align_documents(read(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds e-mail addresses, IP addresses, card numbers and phone numbers."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(documents, fit_personal_data_model(documents))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["strict"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    strict = F.filter("spans", lambda s: s["strict"])
    return found.select("doc_id", *map(count, KINDS), F.sha2(written(strict), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
