"""Mixing sources to target weights.

Sources are weighted by their token share to a power between 0 (all alike) and
1 (as they are). The power is found by bisection: the largest one that
reaches a wanted entropy, or the smallest one that keeps repetition within a
limit. Each source then fills its token budget with whole passes over its
documents, and a last, partial pass over blocks in random order.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridlens.llm.tables import stored

# Blocks that each source's documents are dealt into; budgets are met to half a block.
BLOCKS = 256
# The part of a pass over which the documents of one block are spread.
WITHIN_BLOCK = 1e-6


def _bisect(holds: Callable[[list[float]], list[bool]], ways: int = 16, rounds: int = 6) -> float:
    """Where a condition over [0, 1] that is true from some point on begins.

    Every round tests several points in one pass over the sources.
    """
    low, high = 0.0, 1.0
    for _ in range(rounds):
        points = [low + (high - low) * k / ways for k in range(ways + 1)]
        true = holds(points)
        first = true.index(True) if True in true else ways
        low, high = points[max(first - 1, 0)], points[first]
        if first == 0:
            break
    return high


def temperature(sources: DataFrame, entropy: float | None = None, repetition: float | None = None) -> float:
    """The exponent for token shares (``tokens`` per source).

    ``entropy``: the wanted entropy of the weights in bits, met as closely as
    exponents between 0 and 1 allow. ``repetition``: how often the rarest
    source may be repeated while every document is used once.
    """
    if (entropy is None) == (repetition is None):
        raise ValueError("give either entropy or repetition")
    n = F.col("tokens").cast("double")
    largest, smallest, sources_found = sources.agg(F.max(n), F.min(n), F.count("*")).first()
    if not sources_found:
        return 1.0
    if repetition is not None:
        return _bisect(lambda points: [(1 - t) * math.log(largest / smallest) <= math.log(repetition) + 1e-12 for t in points])
    share = n / largest

    def low_enough(points: list[float]) -> list[bool]:
        sums = sources.agg(*[F.sum(F.pow(share, F.lit(t))) for t in points],
                           *[F.sum(F.pow(share, F.lit(t)) * F.log(share) * t) for t in points]).first()
        return [(math.log(z) - s / z) / math.log(2) <= entropy for z, s in zip(sums[:len(points)], sums[len(points):])]

    return _bisect(low_enough)


def _uniform(*columns) -> Column:
    """A hash of the columns, spread over [0, 1)."""
    return F.xxhash64(*columns) / F.lit(2.0**64) + F.lit(0.5)


def _planned(docs: DataFrame, entropy: float | None, repetition: float | None, budget: int | None,
             seed: int) -> DataFrame:
    """One row per use of a document: ``doc`` (its row), ``tokens, weight, repeat, place``."""
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS)).cast("int")
    blocks = docs.select(F.col("source").alias("s"), block.alias("b"), tokens.alias("n"))
    blocks = stored(blocks.groupBy("s", "b").agg(F.sum("n").alias("n")), "blocks")
    sources = stored(blocks.groupBy("s").agg(F.greatest(F.sum("n"), F.lit(1)).alias("tokens")), "sources")

    power = temperature(sources, entropy, repetition)
    share = lambda n: F.pow(n.cast("double"), F.lit(power))
    total, once = sources.agg(F.sum(share(F.col("tokens"))), F.max(F.col("tokens") / share(F.col("tokens")))).first()
    total = total or 1.0
    budget = (once or 0.0) * total if budget is None else float(budget)

    # Whole passes, then blocks in random order until the source's budget is met.
    source = Window.partitionBy("s")
    of_source = F.greatest(F.sum("n").over(source), F.lit(1))
    plan = blocks.withColumn("t", of_source).withColumn("weight", share(F.col("t")) / total)
    plan = plan.withColumn("passes", F.round(F.col("weight") * budget / F.col("t"), 9)).withColumn(
        "whole", F.floor("passes"))
    turn = source.orderBy(_uniform(F.lit(seed), "whole", "b"), "b")
    reached = F.sum("n").over(turn) - F.col("n") / 2
    partial = (reached < (F.col("passes") - F.col("whole")) * F.col("t")).cast("int")
    plan = plan.select("s", "b", "weight", "passes", (F.col("whole") + partial).cast("int").alias("uses"))

    rows = docs.select(F.struct("*").alias("doc"), tokens.alias("tokens"), block.alias("block"))
    used = rows.join(plan, F.col("doc.source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    used = used.filter("uses > 0").withColumn("repeat", F.explode(F.sequence(F.lit(0), F.col("uses") - 1)))
    # A block's documents stay together; each has a place of its own, so that ranges of places can be as small as needed.
    of_block = _uniform(F.lit(seed), F.col("repeat").cast("long"), "b") * (1 - WITHIN_BLOCK)
    of_document = _uniform(F.lit(seed), "doc.doc_id", "doc.text") * WITHIN_BLOCK
    place = (F.col("repeat") + of_block + of_document) / F.col("passes")
    return used.select("doc", "tokens", "weight", "repeat", place.alias("place"))


def mix_sources(docs: DataFrame, entropy: float | None = None, repetition: float | None = None,
                budget: int | None = None, seed: int = 0) -> DataFrame:
    """How often, and when, each document is used so that sources have their target weights.

    ``budget`` is the number of tokens (words) to fill. By default it is the
    smallest one that uses every document at least once, so that nothing is
    lost and rarer sources are repeated.

    Returns one row per use of a document: ``doc_id, source, tokens``,
    ``weight`` (of the source), ``repeat`` (0 for the first use) and ``place``.
    Sorted by ``place``, any long stretch has about the target weights. A null
    source is a source of its own; texts without words cost nothing and follow
    their block. Repeated rows are separate documents. An empty table gives no
    rows; other columns are ignored.
    """
    return _planned(docs, entropy, repetition, budget, seed).select(
        "doc.doc_id", "doc.source", "tokens", "weight", "repeat", "place")


def mixed_documents(docs: DataFrame, entropy: float | None = None, repetition: float | None = None,
                    budget: int | None = None, seed: int = 0, with_place: bool = False) -> DataFrame:
    """The documents in training order, with all their columns, one row per use.

    Takes what ``mix_sources`` takes. Rows are dealt to partitions by ranges of
    their place, so files written from the result are in order. Spark may read
    files in another one; ``with_place`` adds the column ``place`` (instead of
    any that the documents have), by which the order can be restored.
    """
    if with_place:
        docs = docs.drop("place")
    planned = _planned(docs, entropy, repetition, budget, seed)
    return planned.repartitionByRange("place").sortWithinPartitions("place").select(
        "doc.*", *["place"] * with_place)
