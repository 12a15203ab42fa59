"""Phrases whose words occur together more often than chance: collocations.

Counting all phrases needs the suffixes of all pieces of text, cut to the
longest phrase wanted. They are partitioned vertically: prefixes are counted
first and packed into groups that fit into memory, and each group builds its
own suffix subtree, whose leaf totals give the count of every phrase in it.

A prefix that occurs less often than wanted begins no phrase, so it is not
extended, and suffixes end before it. The sets of frequent prefixes reach the
tasks as bit tables of a fixed size: false hits there cost traffic, never
correctness.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from gridlens.llm import words
from gridlens.llm.tables import stored

# The suffixes that one group holds, at about 100 bytes each while it is built.
GROUP_SUFFIXES = 1 << 20
# Texts are read in portions of about this many bytes.
PORTION_BYTES = 1 << 22
# Counts that a task keeps to add up those of its next portions: 15 MB.
_KEPT_COUNTS = 1 << 18
# Bits of a table of frequent prefixes: 8 MB.
_TABLE_BITS = 26

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_OUTSIDE = _BREAKS.copy()
_OUTSIDE[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Words(NamedTuple):
    """The words of several texts: keys (of language and word), places, text numbers, and whether the next word follows in the same piece."""

    data: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    followed: np.ndarray


def _words(portion: pa.RecordBatch) -> _Words:
    data, at = words.utf8(portion.column("text"))
    hashes, starts, ends, first = words.words(data, at, outside=_OUTSIDE)
    text = np.repeat(np.arange(portion.num_rows), np.diff(first))
    seeds = portion.column("seed").to_numpy(zero_copy_only=False).view(np.uint64)
    keys = words.mix(hashes ^ words.mix(seeds)[text]) | np.uint64(1)  # zero stands for no word
    breaks = np.cumsum(_BREAKS[data], dtype=np.int32)[starts]
    followed = np.concatenate(((breaks[1:] == breaks[:-1]) & (text[1:] == text[:-1]), [False]))[:len(keys)]
    return _Words(data, keys, starts, ends, text, followed)


def _joined(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a prefix with one more word."""
    return words.mix(prefix * np.uint64(0xC2B2AE3D27D4EB4F) + word)


def _prefixes(found: _Words, tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the prefixes that are one word longer than those in the last of the ``tables``, and where one begins.

    It does where all its parts of one word, of two words and so on are in their table.
    """
    prefix, begins = found.keys, np.ones(len(found.keys), bool)
    for n, table in enumerate(tables, 1):
        begins[begins] = _in_table(table, prefix[begins])
        begins &= np.roll(begins, -1) & found.followed
        prefix = _joined(prefix, np.roll(found.keys, -n))
    return prefix, begins


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values, where each first occurs, and how often."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    new = np.flatnonzero(np.concatenate((np.ones(min(1, len(values)), bool), ordered[1:] != ordered[:-1])))
    return ordered[new], order[new], np.diff(np.concatenate((new, [len(values)])))


def _in_table(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    bit = values >> np.uint64(64 - _TABLE_BITS)
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


def _bit_table(prefixes: DataFrame) -> np.ndarray:
    """A set of prefixes, given by the keys of their words, as a bit table of fixed size."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, *others = (c.to_numpy(zero_copy_only=False).view(np.uint64) for c in batch.columns)
            for word in others:
                first = _joined(first, word)
            yield pa.RecordBatch.from_arrays([pa.array((first >> np.uint64(64 - _TABLE_BITS)).astype(np.int64) + 1)], ["bit"])

    bits = prefixes.mapInArrow(join, "bit long")
    rows = (bits.groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toArrow())
    table = np.zeros(1 << (_TABLE_BITS - 3), np.uint8)
    for bucket, found in zip(rows["bucket"].to_pylist(), rows["bits"].to_pylist()):
        table[(bucket - 1) * len(found):bucket * len(found)] = np.frombuffer(found, np.uint8)
    return table


def _count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in each language: ``lang, word, key, n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for portion in words.pieces(batch, most_bytes=PORTION_BYTES):
                found = _words(portion)
                keys, at, n = _counted(found.keys)
                data = _LOWER[found.data].tobytes()
                spelled = [data[a:b] for a, b in zip(found.starts[at].tolist(), found.ends[at].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [portion.column("lang").take(pa.array(found.text[at])), pa.array(spelled, pa.binary()).cast(pa.string()),
                     pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "word", "key", "n"])

    counted = texts.mapInArrow(count, "lang string, word string, key long, n long")
    return counted.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def _count_prefixes(texts: DataFrame, tables: list[np.ndarray]) -> DataFrame:
    """How often the prefixes occur that are one word longer than those in the last table: ``w1, w2, ..., n``."""
    columns = [f"w{k + 1}" for k in range(len(tables) + 1)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for portion in words.pieces(batch, most_bytes=PORTION_BYTES):
                found = _words(portion)
                prefix, begins = _prefixes(found, tables)
                at = np.flatnonzero(begins)
                _, own, n = _counted(prefix[at])
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(found.keys[at[own] + k].view(np.int64)) for k in range(len(columns))), pa.array(n)],
                    [*columns, "n"])

    return (texts.mapInArrow(count, "".join(f"{c} long, " for c in columns) + "n long")
            .groupBy(*columns).agg(F.sum("n").alias("n")))


def _added_up(counts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the last column, ``n``, of rows that are otherwise equal, so that a task passes on a frequent phrase once, not once a portion."""
    kept, size = [], 0
    for batch in counts:
        kept.append(batch)
        size += batch.num_rows
        if size >= _KEPT_COUNTS:
            kept = _sums(kept)
            size = sum(b.num_rows for b in kept)
            if size >= _KEPT_COUNTS // 2:
                yield from kept
                kept, size = [], 0
    if kept:
        yield from _sums(kept)


def _sums(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    *keys, n = names = counts[0].schema.names
    added = pa.Table.from_batches(counts).group_by(keys, use_threads=False).aggregate([(n, "sum")])
    return added.select([*keys, f"{n}_sum"]).rename_columns(names).to_batches()


def _suffixes(texts: DataFrame, tables: list[np.ndarray], heavy: np.ndarray, groups: int, most_words: int) -> DataFrame:
    """Distinct suffixes with their counts: ``part, w1, w2, ..., n``. Missing words at the end are zero.

    Each begins with a prefix in the last table and ends before the first one
    that is not. Those that end with their first prefix are left out, since it
    is counted already. All suffixes of a prefix fall into one of ``groups``. A prefix
    too ``heavy`` for a group is extended to the whole suffix, and so spread
    over all of them; its part is negative.
    """
    columns, known = [f"w{k + 1}" for k in range(most_words)], len(tables)

    def of_portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for portion in words.pieces(batch, most_bytes=PORTION_BYTES):
                found = _words(portion)
                prefix, begins = _prefixes(found, tables[:-1])
                begins[begins] = _in_table(tables[-1], prefix[begins])
                at = np.flatnonzero(begins & np.roll(begins, -1))
                follow, whole, goes_on = [found.keys[at + k] for k in range(known)], prefix[at], np.ones(len(at), bool)
                for k in range(known, most_words):
                    goes_on[goes_on] = begins[at[goes_on] + k - known + 1]
                    follow.append(np.zeros(len(at), np.uint64))
                    follow[-1][goes_on] = found.keys[at[goes_on] + k]
                    whole = _joined(whole, follow[-1])
                _, own, n = _counted(whole)
                spread = _in_table(heavy, prefix[at[own]])
                part = (np.where(spread, whole[own], prefix[at[own]]) % np.uint64(groups)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(spread, -1 - part, part)), *(pa.array(w[own].view(np.int64)) for w in follow), pa.array(n)],
                    ["part", *columns, "n"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _added_up(of_portions(batches))

    schema = "part long, " + "".join(f"{c} long, " for c in columns) + "n long"
    return texts.mapInArrow(cut, schema).groupBy("part", *columns).agg(F.sum("n").alias("n"))


def _subtree_counts(suffixes: DataFrame, least: int, known: int) -> DataFrame:
    """Counts of phrases of more than ``known`` words from one suffix subtree per part: ``phrase`` (word keys) and ``n``."""
    columns = [c for c in suffixes.columns if c.startswith("w")]

    def count(part: pa.Table) -> pa.Table:
        follow = [part[c].to_numpy() for c in columns]
        order = np.lexsort(follow[::-1])
        follow, n = [w[order] for w in follow], part["n"].to_numpy()[order]
        partial = part["part"][0].as_py() < 0
        new = np.zeros(len(n), bool)
        new[0] = True
        phrases, totals = [], []
        table = np.stack(follow, 1)
        for depth, word in enumerate(follow, 1):
            # Nodes of this depth begin where any word so far changes; their leaves lie side by side.
            new[1:] |= word[1:] != word[:-1]
            node = np.flatnonzero(new)
            total = np.add.reduceat(n, node)
            if depth > known:
                keep = (word[node] != 0) & (partial | (total >= least))
                keys = table[node[keep], :depth].ravel()
                phrases.append(pa.ListArray.from_arrays(pa.array(np.arange(0, len(keys) + 1, depth, np.int32)), pa.array(keys)))
                totals.append(total[keep])
        return pa.table({"phrase": pa.concat_arrays(phrases), "n": np.concatenate(totals)})

    counted = suffixes.groupBy("part").applyInArrow(count, "phrase array<long>, n long")
    return counted.groupBy("phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _exact(value: Column) -> Column:
    return value.cast("decimal(19,0)")


def _scored(phrases: DataFrame, counted: DataFrame, frequent: DataFrame) -> DataFrame:
    """Each phrase at its weakest cut: ``lang, phrase, a, l, r, n, score``. ``counted`` has all phrases."""
    languages = frequent.select(F.col("key").alias("head"), "lang", F.col("total").alias("n"))
    counts = counted.unionByName(frequent.select(F.array("key").alias("phrase"), "n"))
    side = lambda name: counts.select(F.col("phrase").alias(f"{name}_words"), F.col("n").alias(name))
    cuts = phrases.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.withColumns({"head": F.col("phrase")[0], "l_words": F.slice("phrase", 1, F.col("k")),
                             "r_words": F.slice("phrase", F.col("k") + 1, F.size("phrase"))})
    cuts = cuts.join(side("l"), "l_words").join(side("r"), "r_words").join(languages, "head")
    cuts = cuts.withColumns({"above": _exact(F.col("a") * 1000) * _exact(F.col("n")),
                             "below": _exact(F.col("l")) * _exact(F.col("r"))})
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a", "n").agg(weakest).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _within_longer(phrases: DataFrame) -> DataFrame:
    """Phrases that occur only inside one and the same longer phrase.

    A longer one by several words implies one by a single word, which is just as frequent.
    """
    longer = phrases.filter(F.size("phrase") > 2)
    inner = F.array(F.slice("phrase", 1, F.size("phrase") - 1), F.slice("phrase", 2, F.size("phrase") - 1))
    inside = longer.select(F.explode(inner).alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("n"))
    return inside.join(phrases, ["phrase", "n"], "left_semi")


def _ranked(found: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language. Parts of a language are cut first, so no task sorts all of it."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    parts = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    within = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(within)).filter(F.col("rank") <= most)
    return (found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .filter(F.col("rank") <= most))


def collocations(docs: DataFrame, least: int = 100, most_words: int = 5, most: int = 2000,
                 group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The strongest phrases of each language.

    Phrases are 2 to ``most_words`` (3 or more) words that follow each other at least
    ``least`` times with nothing but blanks between them; letters A-Z count as
    lower case. With ``a`` occurrences of a phrase, ``l`` and ``r`` of its two
    parts and ``n`` words in the language, its score is 1000 * a * n / (l * r),
    rounded down, at the cut where that is lowest (the first of several). A
    phrase that only occurs inside one longer phrase is left out. The ``most``
    best of each language are returned with their ``rank``, by score, ``a`` and
    spelling: ``lang, rank, phrase, a, l, r, n, score``.

    Every row counts, repeated ones too. A null text is empty, a null language
    is ``und``. An empty table, or one without frequent phrases, gives no rows.
    Other columns are ignored.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("seed"))

    vocabulary = stored(_count_words(texts), "words")
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = stored(vocabulary.filter(F.col("n") >= least).join(totals, "lang"), "frequent-words")

    # Prefixes are extended word by word; only what is frequent enough is worth a subtree.
    tables, short = [_bit_table(frequent.select("key"))], []
    for name in ("frequent-pairs", "frequent-triples"):
        prefixes = stored(_count_prefixes(texts, tables).filter(F.col("n") >= least), name)
        tables.append(_bit_table(prefixes.drop("n")))
        short.append(prefixes.select(F.array(*prefixes.drop("n").columns).alias("phrase"), "n"))

    phrases = short[0].unionByName(short[1])
    if most_words > len(tables):
        # A group takes whole prefixes, so each must be small against it.
        heavy = _bit_table(prefixes.filter(F.col("n") > group_suffixes // 8).drop("n"))
        groups = max(1, -(-(prefixes.agg(F.sum("n")).first()[0] or 0) // group_suffixes))
        longer = _subtree_counts(_suffixes(texts, tables, heavy, groups, most_words), least, len(tables))
        phrases = phrases.unionByName(longer)
    phrases = stored(phrases, "phrases")

    found = _scored(phrases.join(_within_longer(phrases), "phrase", "left_anti"), phrases, frequent)
    spelled = (found.select("phrase", F.posexplode("phrase").alias("at", "key"))
               .join(frequent.select("key", "word"), "key").groupBy("phrase")
               .agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
               .select("phrase", F.array_join("words.word", " ").alias("spelling")))
    found = found.join(spelled, "phrase").withColumn("phrase", F.col("spelling"))
    return _ranked(found, most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
