"""From raw documents to token ids for training.

Each stage takes the documents that the one before it kept and is written as
Parquet before the next one starts, so a run can be resumed and inspected.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.llm.exact_dedup import drop_exact_copies
from gridlens.llm.language import fit_languages, identify_language
from gridlens.llm.mixing import mixed_documents
from gridlens.llm.near_duplicates import drop_near_copies
from gridlens.llm.pieces import encode_texts
from gridlens.llm.tables import read, stored

# How often the rarest source may be repeated for every use of the most common one.
REPETITION = 2.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in none of the languages that the labelled documents have.

    The language found replaces the one that came with the document.
    """
    own = {name: f"own_{i}" for i, name in enumerate(docs.columns)}  # documents may have columns named like what is found
    renamed = docs.select(*[F.col(f"`{name}`").alias(column) for name, column in own.items()], "text")
    found = identify_language(renamed, fit_languages(docs), list(own.values())).filter("accepted")
    return found.select(*[F.col("lang_pred" if name == "lang" else column).alias(name) for name, column in own.items()])


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops exact copies."""
    return drop_exact_copies(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops near duplicates."""
    return drop_near_copies(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats documents of rarer sources and puts all in training order."""
    return mixed_documents(docs, repetition=REPETITION, with_place=True)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turns texts into token ids; sorted by ``place``, they are in training order."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
                        ["doc_id", "place"])


STAGES = [
    ("identify languages", keep_known_languages),
    ("drop exact copies", keep_one_of_equal_texts),
    ("drop near copies", keep_one_of_similar_texts),
    ("balance sources", balance_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
