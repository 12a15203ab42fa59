"""Exact duplicates: texts that are equal up to runs of white space.

Most digests occur once or a few times and are grouped by an ordinary
shuffle. A few may hold a large share of all rows (an error page, an empty
text). Those are found first with Misra-Gries summaries, counted exactly, and
broadcast, so that their rows are decided where they lie and never meet in
one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from gridlens.llm.tables import stored

# Matches a run of white space only where one space would change it: a run
# that starts with another character, or one of at least two.
_CHANGED_RUN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text with each run of white space as one space.

    A null text counts as empty.
    """
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), _CHANGED_RUN, " "), 256)


def _reduce(counts: Counter, counters: int) -> Counter:
    """Misra-Gries reduction to at most ``counters`` entries."""
    if len(counts) <= counters:
        return counts
    cut = sorted(counts.values(), reverse=True)[counters]
    return Counter({value: n - cut for value, n in counts.items() if n > cut})


def frequent_values(df: DataFrame, column: str, counters: int = 1000) -> DataFrame:
    """At most ``counters`` values, with every value of more than 1 / (counters + 1) of the rows.

    Each partition keeps a summary of bounded size; summaries merge by adding
    their counts and keeping the largest.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary: Counter = Counter()
        for batch in batches:
            summary.update(batch.column(0).to_pylist())
            summary = _reduce(summary, counters)
        if summary:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(summary.keys()), pa.string()),
                 pa.array(list(summary.values()), pa.int64())], ["value", "n"])

    partial = df.select(F.col(column).cast("string")).mapInArrow(summarise, "value string, n long")
    merged = partial.groupBy("value").agg(F.sum("n").alias("n"))
    return merged.orderBy(F.desc("n"), "value").limit(counters).select(F.col("value").alias(column))


def exact_groups(docs: DataFrame, counters: int = 1000) -> DataFrame:
    """Which documents have the same text, and which one of each group stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest doc_id of
    the group), ``group_size``, ``kept`` and ``text_sha256``. Exactly one row
    of a group has ``kept``, also where rows repeat with their doc_id. Rows
    without a doc_id take part and stay only if their whole group has none.
    An empty table gives no rows; other columns are ignored.
    """
    rows = stored(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256"),
                              F.monotonically_increasing_id().alias("row")), "digests")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row").alias("order")
    rows = rows.select("doc_id", "text_sha256", order)

    candidates = F.broadcast(frequent_values(rows, "text_sha256", counters))
    winners = (rows.join(candidates, "text_sha256").groupBy("text_sha256")
               .agg(F.min("order").alias("first"), F.count("*").alias("group_size"))
               .filter("group_size > 1"))
    winners = stored(winners, "frequent-texts")  # at most `counters` rows
    frequent = rows.join(F.broadcast(winners), "text_sha256")

    group = Window.partitionBy("text_sha256")
    others = (rows.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti")
              .withColumn("first", F.min("order").over(group))
              .withColumn("group_size", F.count("*").over(group)))
    return frequent.unionByName(others).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("order.row") == F.col("first.row")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, counters: int = 1000) -> DataFrame:
    """The documents without exact copies, with all their columns.

    Of equal texts the row with the smallest doc_id stays; of rows that repeat
    both doc_id and text, one.
    """
    groups = stored(exact_groups(docs, counters), "exact-groups")
    keep = groups.filter("kept").select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest"))
    repeated = (groups.filter(F.col("doc_id").eqNullSafe(F.col("keep_id")))
                .groupBy(F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest"))
                .count().filter("count > 1").drop("count"))

    packed = docs.select(F.struct("*").alias("doc"), text_digest(F.col("text")).alias("own"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.col("own") == F.col("digest"))
    kept = packed.join(keep, same, "left_semi")
    if not repeated.isEmpty():
        once = kept.join(repeated, same, "left_anti")
        several = (kept.join(repeated, same, "left_semi")
                   .withColumn("id", F.col("doc.doc_id")).dropDuplicates(["id", "own"]).drop("id"))
        kept = once.unionByName(several)
    return kept.select("doc.*")
