"""The corpus jobs: each applies one operator to a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gridlens.llm import (decontamination, exact_dedup, fill_middle, language, mixing, near_duplicates, passages,
                          personal_data, phrases, pieces, quality, url_filters)
from gridlens.llm.tables import read, stored

# Which hosts and sections a crawl keeps: (host, path, verdict).
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
# How often the rarest source may be repeated for every use of the most common one.
REPETITION = 2.0
# From this score on, a text counts as good.
GOOD = 0.7


def _remainder(n: int) -> Column:
    """A document's share for holding out: crc32 of its doc_id as text, modulo ``n``."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(n))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies of another, and which one stays."""
    return exact_dedup.exact_groups(read(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the crawl rules allow or block, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.judge_urls(read(spark, folder, "pages"), rules)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts, a digest of the checked spans, and all spans with their scores."""
    found = personal_data.find_personal_data(read(spark, folder, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != "iban")
    return found.select(
        "doc_id", *[of_kind(k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
        F.sha2(personal_data.span_text(base), 256).alias("base_sha256"),
        personal_data.span_text(F.col("spans")).alias("spans"), F.col("spans.score").alias("scores"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read(spark, folder, "documents")
    held_out = _remainder(5) == 0
    model = language.fit_languages(docs.filter(~held_out))
    return language.identify_language(docs.withColumn("held_out", held_out), model, ["doc_id", "held_out"]).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones that are not held out."""
    measured = stored(quality.measure_texts(read(spark, folder, "documents")), "measures")
    held_out = _remainder(4) == 2
    model = quality.learn_quality(measured.filter(~held_out), read(spark, folder, "labels"))
    return quality.score_quality(measured, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text.

    The vocabulary is ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_texts(read(spark, folder, "documents"), model).select("doc_id", "n_tokens", "ids", "exact")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """A training order in which rarer sources are used up to twice as often as the commonest."""
    return mixing.mix_sources(read(spark, folder, "documents"), repetition=REPETITION)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share at least nine tenths of their three-word shingles with others."""
    return near_duplicates.similar_documents(read(spark, folder, "documents"), shingle_words=3, percent=90).select(
        "doc_id", "n_shingles", "component_id")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents have in common with earlier ones."""
    return passages.repeated_passages(read(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two to five words that stand out most in each language."""
    return phrases.collocations(read(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain passages of ten words or more from benchmark items."""
    found = decontamination.benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was rearranged for learning to fill in its middle, with digests of the result and of the text restored from it."""
    made = fill_middle.fill_in_middle(read(spark, folder, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
