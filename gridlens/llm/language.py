"""Language identification by the nearest centroid.

A text becomes a vector of weighted letter trigrams of length one. Each
language has a few centroids, found by clustering its training vectors, since
one language comes in several styles. A text belongs to the language of the
centroid with the largest cosine. It is rejected if it lies much farther from
that centroid than known texts of its length ever do.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from gridlens.llm import words

FEATURES = 4096
LENGTHS = 32
UNDETERMINED = "und"
# Bytes of letters stay (A-Z lower-cased, all of UTF-8 beyond ASCII); the rest is a gap.
_LETTERS = np.array([b if b >= 128 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the features, centroids with their languages, and the lowest cosine accepted.

    ``reach`` has one entry for each doubling of a text's length, since a short
    text shares few trigrams with any centroid.
    """

    weights: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    reach: np.ndarray


def _counts(column: pa.Array) -> np.ndarray:
    """How often each hashed trigram occurs, one row per text."""
    data, at = words.utf8(column)
    b = _LETTERS[data]
    codes = ((b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D))
             * np.uint32(0x27D4EB2F)) >> np.uint32(20) if len(b) > 2 else b[:0]
    out = np.zeros((len(column), FEATURES), np.float32)
    for i, (start, end) in enumerate(zip(at[:-1], at[1:] - 2)):
        if end > start:
            out[i] = np.bincount(codes[start:end], minlength=FEATURES)
    return out


def _vectors(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    vectors = np.log1p(_counts(column)) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _small(batch: pa.RecordBatch, text: str | int = "text", rows: int = 512) -> Iterator[pa.RecordBatch]:
    for piece in words.pieces(batch, text):
        for first in range(0, piece.num_rows, rows):
            yield piece.slice(first, rows)


def _length_class(column: pa.Array) -> np.ndarray:
    return np.log2(np.maximum(np.diff(words.utf8(column)[1]), 1)).astype(int).clip(0, LENGTHS - 1)


def _padded(docs: DataFrame) -> DataFrame:
    """Texts with a gap at either end, so that first and last letters count as such."""
    return docs.withColumn("text", F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit(" ")))


def _weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequencies over all given texts."""
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for piece in _small(batch):
                total += (_counts(piece.column("text")) > 0).sum(axis=0)
                n += piece.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(-1, FEATURES), pa.int32()), pa.array([n, *total], pa.int64())], ["feature", "n"])

    found = docs.select("text").mapInArrow(frequencies, "feature int, n long").groupBy("feature").agg(F.sum("n"))
    by_feature = dict(found.collect())  # FEATURES + 1 rows
    n = by_feature.get(-1, 0)
    return np.array([np.log((1 + n) / (1 + by_feature.get(i, 0))) + 0.01 for i in range(FEATURES)], np.float32)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Up to ``k`` centroids of length one; starts from texts far from each other."""
    chosen = [vectors.mean(axis=0)]
    for _ in range(min(k, len(vectors))):
        chosen.append(vectors[np.argmin(np.max(vectors @ np.array(chosen).T, axis=1))])
    centroids = np.array(chosen[1:])
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.array([vectors[nearest == c].sum(axis=0) for c in np.unique(nearest)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


def fit_languages(docs: DataFrame, centroids: int = 4, sample_per_language: int = 1500,
                  slack: float = 0.25) -> LanguageModel:
    """Learns from the documents with a ``lang`` and a text with letters.

    Feature weights come from all of them. The clusters of each language are
    fitted to about ``sample_per_language`` documents, drawn by a hash of their
    doc_id; languages are fitted in parallel. A text is accepted down to ``slack``
    times the lowest cosine that a training text of its length or more has with
    its centroid; texts shorter than any of those are always accepted.
    Every ``lang`` is learned, however rare.
    """
    docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", "text")
    # Broadcast, so that drawing the sample needs no shuffle of texts by language. Counts
    # are far smaller than the centroids, which every task gets as well.
    counts = F.broadcast(docs.groupBy("lang").count())
    draw = (F.xxhash64("doc_id", F.xxhash64("text")) / 2.0**64 + 0.5) * F.col("count") < sample_per_language
    sample = _padded(docs.join(counts, "lang").filter(draw).select("lang", "text"))
    weights = _weights(_padded(docs))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        texts = pa.RecordBatch.from_arrays([pa.array(group["text"], pa.string())], ["text"])
        vectors = np.concatenate([_vectors(p.column("text"), weights) for p in _small(texts)])
        found = _cluster(vectors, centroids)
        lowest = np.full(LENGTHS, 2.0)
        np.minimum.at(lowest, _length_class(texts.column("text")), (vectors @ found.T).max(axis=1))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "lowest": [lowest] * len(found), "vector": list(found)})

    rows = sample.groupBy("lang").applyInPandas(fit, "lang string, lowest array<double>, vector array<float>") \
        .orderBy("lang", "vector").collect()  # a few per language
    lowest = np.array([r["lowest"] for r in rows]).reshape(-1, LENGTHS).min(axis=0, initial=2.0)
    known = np.flatnonzero(lowest < 2.0)
    reach = slack * np.minimum.accumulate(lowest[::-1])[::-1]
    if len(known):
        reach[:known[0]] = 0.0
        reach[known[-1]:] = slack * lowest[known[-1]]
    return LanguageModel(weights, [r["lang"] for r in rows],
                         np.array([r["vector"] for r in rows], np.float32).reshape(-1, FEATURES), reach)


def identify_language(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The language of every whole text.

    Returns the columns ``keep`` and ``lang_pred``, ``score`` (cosine with the
    nearest centroid, 0 to 1) and ``accepted``. A null text, one without a
    letter, and any text if the model knows no language, gets ``und``, score 0
    and is not accepted. Equal texts get equal results.
    """
    schema = StructType([*docs.select(*keep).schema.fields, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType()), StructField("accepted", BooleanType())])
    names = np.array([*model.languages, UNDETERMINED], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _small(batch, len(keep) + 1):
                cosines = _vectors(piece.column(len(keep) + 1), model.weights) @ model.centroids.T
                letters = np.asarray(piece.column(len(keep)).to_numpy(zero_copy_only=False), bool)
                if not len(model.languages):
                    cosines, letters = np.zeros((piece.num_rows, 1)), letters & False
                best = np.where(letters, np.argmax(cosines, axis=1), len(model.languages))
                score = np.where(letters, np.clip(cosines.max(axis=1), 0, 1), 0.0)
                accepted = letters & (score >= model.reach[_length_class(piece.column(len(keep) + 1))])
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns[:len(keep)], pa.array(names[best], pa.string()),
                     pa.array(score, pa.float64()), pa.array(accepted)], schema.names)

    # Positions, not names, tell these two from kept columns.
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    padded = F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit(" "))
    return docs.select(*keep, letters, padded).mapInArrow(predict, schema)
