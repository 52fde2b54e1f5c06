"""Rule-based document quality: counts, and distance from the language's own profile.

Every language has two reference histograms, summed over all its documents: of
character classes, and of common words.  A document whose histograms lie too far
from them, by Jensen-Shannon distance, is not ordinary prose of its language.
Junk is part of these sums too and draws the character classes towards itself, so
the documents that pass are held against the classes of each other once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.session import fresh_dir

#: Very frequent words of some languages.  Others are judged by character classes alone.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "for", "it"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "dem"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "que"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "se"],
}
#: Patterns of the character classes; characters of words in none of them form one more class.
CHARACTER_CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{Nd}", "stop": r"[.,;:'\"()\-]", "call": r"[!?]"}
WINDOW = 5


def with_repeated_words(counted: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words in a window of ``WINDOW`` that the text holds twice or more.

    ``windows`` has one hash a window.  Sorted with their places, equal windows
    are neighbours; each repeated one then adds the words that the one before
    did not cover.  Texts without repeats skip this.  Every step is a column of
    its own, so that no step is worked out again for each element of the next.
    """
    here = F.col("_sorted")
    return (
        counted.withColumn("_repeats", F.size(F.array_distinct("windows")) < F.size("windows"))
        .withColumn("_sorted", F.when(F.col("_repeats"), F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .withColumn(
            "_again",
            F.filter(
                here,
                lambda x, k: F.coalesce(x["h"] == F.get(here, k - 1)["h"], F.lit(False))
                | F.coalesce(x["h"] == F.get(here, k + 1)["h"], F.lit(False)),
            ),
        )
        .withColumn("_places", F.sort_array(F.transform("_again", lambda x: x["i"])))
        .withColumn("_fresh", F.transform("_places", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_places", k + 1) - p, F.lit(WINDOW)))))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate("_fresh", F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long"))
    )


def text_counts(documents: DataFrame) -> DataFrame:
    """The counts that the rules and the histograms need, one row for each document row."""
    text = F.coalesce("text", F.lit(""))
    lists = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.trim(x, F.lit(" \t\x0b\f\r"))) > 0)
    window = lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, WINDOW)])
    counted = (
        documents.select("doc_id", "lang", text.alias("text"), F.coalesce(F.try_element_at(lists, F.coalesce("lang", F.lit(""))), F.array().cast("array<string>")).alias("common"))
        .withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
        .withColumn("lines", lines)
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("windows", F.when(F.col("n_words") >= WINDOW, F.transform(F.slice("words", 1, F.greatest(F.lit(0), F.size("words") - WINDOW + 1)), window)).otherwise(F.array().cast("array<bigint>")))
        .withColumn("found", F.filter(F.transform("words", F.lower), lambda w: F.array_contains("common", w)))
    )
    return with_repeated_words(counted).select(
        "doc_id",
        "lang",
        "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.array(*[F.regexp_count("text", F.lit(p)).cast("double") for p in CHARACTER_CLASSES.values()]).alias("classes"),
        F.transform("common", lambda c: F.size(F.filter("found", lambda w: w == c)).cast("double")).alias("common"),
    )


def jensen_shannon(p: Column, q: Column) -> Column:
    """The distance of two histograms, from 0 (alike) to 1; 0 if either is empty."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, v: a + v)
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    shares = F.zip_with(p, q, lambda a, b: F.struct((a / F.greatest(total(p), F.lit(1.0))).alias("a"), (b / F.greatest(total(q), F.lit(1.0))).alias("b")))
    terms = F.transform(shares, lambda s: (part(s["a"], s["b"]) + part(s["b"], s["a"])) / 2)
    return F.when((total(p) > 0) & (total(q) > 0), F.sqrt(F.greatest(F.lit(0.0), total(terms)))).otherwise(0.0)


def apply_quality_rules(
    documents: DataFrame,
    least_words: int = 10,
    most_repeated: int = 20,
    judged_from: int = 30,
    most_class_distance: float = 0.25,
    most_word_distance: float = 0.2,
    most_usual_distance: float = 0.12,
) -> DataFrame:
    """Counts and a verdict for every document row.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them in repeated five-word windows.  ``kept``
    also asks that both histograms lie within their distance of the language's
    references, plus 1 / sqrt(words), since short texts differ by chance, and
    the character classes within ``most_usual_distance`` plus 1.5 / sqrt(characters)
    of those summed over the documents that meet all of this.  Texts of fewer
    than ``judged_from`` words are too short for distances and pass.  Null texts
    have no words.  A null language is one of its own.
    Returns ``doc_id``, the counts, both distances, ``base_failed`` and ``kept``.
    The counts are stored once under the session's shared folder.
    """
    spark = documents.sparkSession
    path = fresh_dir(spark, "text-counts")
    text_counts(documents).write.parquet(path)
    counts = spark.read.parquet(path)
    rest = lambda whole, parts: F.greatest(F.lit(0.0), whole - F.aggregate(parts, F.lit(0.0), lambda a, v: a + v))
    counts = counts.withColumn("classes", F.concat("classes", F.array(F.col("n_symbols").cast("double"), rest(F.col("word_chars") - F.col("n_symbols"), F.col("classes")))))
    counts = counts.withColumn("common", F.when(F.size("common") > 0, F.concat("common", F.array(rest(F.col("n_words"), F.col("common"))))).otherwise(F.col("common")))
    n_classes, n_common = len(CHARACTER_CLASSES) + 2, len(COMMON_WORDS["en"]) + 1
    references = counts.groupBy(F.col("lang").alias("_lang")).agg(
        F.array(*[F.sum(F.get("classes", F.lit(k))) for k in range(n_classes)]).alias("all_classes"),
        F.array(*[F.coalesce(F.sum(F.get("common", F.lit(k))), F.lit(0.0)) for k in range(n_common)]).alias("all_common"),
    )
    base_failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    chance = 1 / F.sqrt(F.greatest("n_words", F.lit(1)))
    near = (F.col("class_distance") <= most_class_distance + chance) & (F.col("word_distance") <= most_word_distance + chance)
    measured = (
        counts.join(references, F.col("lang").eqNullSafe(F.col("_lang")))
        .withColumn("class_distance", jensen_shannon(F.col("classes"), F.col("all_classes")))
        .withColumn("word_distance", F.when(F.size("common") > 0, jensen_shannon(F.col("common"), F.col("all_common"))).otherwise(0.0))
        .withColumn("base_failed", base_failed)
        .withColumn("near", near)
    )
    usual = measured.groupBy(F.col("lang").alias("_usual_lang")).agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col("near") & ~F.col("base_failed"), F.get("classes", F.lit(k)))), F.lit(0.0)) for k in range(n_classes)]).alias("usual_classes")
    )
    usual_limit = most_usual_distance + 1.5 / F.sqrt(F.greatest("word_chars", F.lit(1)))
    return (
        measured.join(usual, F.col("lang").eqNullSafe(F.col("_usual_lang")))
        .withColumn("near", F.col("near") & (jensen_shannon(F.col("classes"), F.col("usual_classes")) <= usual_limit))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance", "base_failed",
            (~F.col("base_failed") & ((F.col("n_words") < judged_from) | F.col("near"))).alias("kept"),
        )
    )
