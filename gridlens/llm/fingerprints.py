"""Document fingerprints that estimate how much of one text another contains.

A fingerprint keeps the hash of every word shingle below a fixed fraction of
the hash range. Kept hashes are a fair sample of the text's shingles whatever
its length, so fingerprints of a page and a book can be compared, and the
fingerprint of a union is the union of fingerprints. Short texts, of which
that fraction would leave little, keep their ``FLOOR`` smallest hashes; each
fingerprint records the limit up to which it is complete, and two are compared
below the lower limit. All of it runs inside Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

SHINGLE_WORDS = 5
# One of this many shingle hashes is kept, and never fewer than FLOOR.
SCALE = 16
FLOOR = 32

_ALL = 2**63 - 1
_LIMIT = -(2**63) + 2**64 // SCALE


def fingerprints(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The fingerprint of every whole text.

    Returns one row per input row: ``doc_id``, ``n_chars`` (code points) and
    ``sketch``, a struct of ``upto`` (complete up to this hash) and ``hashes``
    (distinct, ascending). Words are split at white space and compared without
    case; a text of fewer than five words is one shingle. A null text counts as
    empty; texts without words have no hashes. Columns named in ``keep`` follow
    doc_id; others are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashed = docs.select("doc_id", *keep, F.length(text).alias("n_chars"),
                         F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    n = F.size("words")
    shingles = F.transform(
        F.slice("words", F.lit(1), n - (SHINGLE_WORDS - 1)),
        lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, SHINGLE_WORDS)]))
    whole = F.array(F.xxhash64(F.array_join(F.col("words").cast("array<string>"), " ")))
    hashed = hashed.select("doc_id", *keep, "n_chars", F.when(n >= SHINGLE_WORDS, shingles).when(
        n > 0, whole).otherwise(F.array().cast("array<long>")).alias("shingles"))
    hashed = hashed.select("doc_id", *keep, "n_chars", "shingles", F.sort_array(F.array_distinct(
        F.filter("shingles", lambda h: h <= _LIMIT))).alias("low"))

    smallest = F.slice(F.sort_array(F.array_distinct("shingles")), 1, FLOOR)
    hashed = hashed.select("doc_id", *keep, "n_chars", F.when(F.size("low") >= FLOOR, F.col("low")).otherwise(
        smallest).alias("hashes"), (F.size("low") >= FLOOR).alias("enough"))
    upto = F.when(F.col("enough"), _LIMIT).when(F.size("hashes") < FLOOR, _ALL).otherwise(
        F.greatest(F.element_at("hashes", FLOOR), F.lit(_LIMIT)))
    return hashed.select("doc_id", *keep, F.col("n_chars").cast("long").alias("n_chars"),
                         F.struct(upto.alias("upto"), F.col("hashes").alias("hashes")).alias("sketch"))


def _shared(a: Column, b: Column) -> tuple[Column, Column, Column]:
    """Kept hashes of either, and of both, up to the lower limit."""
    upto = F.least(a["upto"], b["upto"])
    below = lambda s: F.filter(s["hashes"], lambda h: h <= upto)
    return F.size(below(a)), F.size(below(b)), F.size(F.array_intersect(below(a), below(b)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles common to two texts among all of theirs (0 to 1).

    Two texts without words are alike; a null fingerprint gives 0.
    """
    n_a, n_b, both = _shared(a, b)
    empty = (F.size(a["hashes"]) == 0) & (F.size(b["hashes"]) == 0)
    return F.when(empty, 1.0).otherwise(F.coalesce(both / F.nullif(n_a + n_b - both, F.lit(0)), F.lit(0.0)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second one has (0 to 1).

    A text without words is contained in any; a null fingerprint gives 0.
    """
    n_a, _, both = _shared(a, b)
    return F.when(F.size(a["hashes"]) == 0, 1.0).otherwise(F.coalesce(both / F.nullif(n_a, F.lit(0)), F.lit(0.0)))


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts taken together."""
    upto = F.least(a["upto"], b["upto"])
    return F.struct(upto.alias("upto"), F.sort_array(F.filter(
        F.array_union(a["hashes"], b["hashes"]), lambda h: h <= upto)).alias("hashes"))


def fingerprint_text(sketch: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal, comma-joined."""
    return F.array_join(F.transform(sketch["hashes"], lambda h: F.hex(h)), ",")
