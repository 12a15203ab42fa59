"""Training examples for filling in the middle of a text.

A text is cut twice between units (a word with the white space before it) and
its parts are put in another order, so that a model learns to write the middle
from what stands around it. One match of a repeated group finds all units: the
regex library keeps the end of every repetition, which gives the number of
units and both cuts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Possessive, since no other way to divide the text is ever needed.
_UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")


def _cuts(columns: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Number of units, and the characters before either cut, for two random numbers per text."""
    for texts, one, other in columns:
        rows = []
        for text, a, b in zip(texts, one, other):
            ends = _UNITS.fullmatch(text).ends(1)
            n = len(ends)
            low, high = sorted((a % (n + 1), b % (n + 1)))
            rows.append((n, ends[low - 1] if low else 0, ends[high - 1] if high else 0))
        yield pd.DataFrame(rows, columns=["n", "first", "second"])


def _draw(digest: Column, k: int) -> Column:
    """The ``k``-th group of eight hexadecimal digits as a number."""
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearranges ``percent`` of the texts into prefix, suffix and middle.

    Of these, ``suffix_first`` percent put the suffix before the prefix. Returns
    ``doc_id, n, form, prefix_chars, middle_chars, output``: the number of
    units, ``plain``, ``psm`` or ``spm``, the lengths of the first two parts (null if plain) and the text to train on.

    Which texts and where they are cut depends on ``seed`` and doc_id alone, so
    rows that repeat a doc_id draw alike, and all rows without one do. A null
    text counts as empty; empty texts and those that contain a marker stay
    plain. An empty table gives no rows. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
    cuts = F.pandas_udf(_cuts, "n long, first int, second int")
    rows = rows.withColumn("cut", cuts("text", _draw(F.col("digest"), 0), _draw(F.col("digest"), 1)))

    text, first, second = F.col("text"), F.col("cut.first"), F.col("cut.second")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (_draw(F.col("digest"), 2) % 100 >= percent), "plain")
            .when(_draw(F.col("digest"), 3) % 100 < suffix_first, "spm").otherwise("psm"))
    before, middle, after = (text.substr(F.lit(1), first), text.substr(first + 1, second - first),
                             text.substr(second + 1, F.length(text)))
    rearranged = F.col("form") != "plain"
    output = (F.when(~rearranged, text)
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), before, F.lit(SUFFIX), after, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), after, F.lit(PREFIX), before, F.lit(MIDDLE), middle)))
    return rows.withColumn("form", form).select(
        "doc_id", F.col("cut.n").alias("n"), "form",
        F.when(rearranged, first.cast("long")).alias("prefix_chars"),
        F.when(rearranged, (second - first).cast("long")).alias("middle_chars"), output.alias("output"))


def restore_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made an output from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
