"""Benchmark passages that leaked into training documents.

The documents are divided into shards. Each shard gets a suffix array: the
places where its texts go on like some benchmark passage, in the order of the
words that follow. Every suffix of the benchmark is then looked up by binary
search, narrowing the range of matching places word by word. What remains
after a whole window has been read are verbatim copies, and windows that
follow each other join into the longest matches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridlens.llm import words
from gridlens.llm.tables import stored

WINDOW = 10
# Texts are indexed in shards of about this many bytes.
SHARD_BYTES = 1 << 23
# How many benchmark words one pass over the documents looks for: 8 MB of hashes.
PASS_WORDS = 1 << 20
# Long items are cut into overlapping parts of this many windows.
_PART = 4096

# Words are runs of ASCII letters and digits and of anything beyond ASCII.
_OUTSIDE = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# Suffixes are indexed only where their first words, up to three, begin some window.
_LEAD = 3


def _lead(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each position on."""
    total = np.zeros(len(at), np.uint64)
    for k in range(n):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[at + k]
    return total * np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Passages:
    """Benchmark windows: where each begins in ``hashes``, its length, and the items that have it.

    ``leads`` holds one table per number of leading words, set where a window may begin.
    """

    hashes: np.ndarray
    at: np.ndarray
    size: np.ndarray
    items: list[tuple[str, ...]]
    leads: dict[int, np.ndarray]

    @classmethod
    def of_parts(cls, parts: Sequence[tuple[str, np.ndarray]], window: int) -> Passages:
        """Collects the distinct windows of item parts given as word hashes."""
        hashes = np.concatenate([np.zeros(0, np.uint64), *(h for _, h in parts)])
        first, found = 0, {}
        for item, h in parts:
            size = min(window, len(h))
            for k in range(len(h) - size + 1):
                begin = first + k
                found.setdefault(hashes[begin:begin + size].tobytes(), (begin, size, set()))[2].add(item)
            first += len(h)
        at = np.array([begin for begin, _, _ in found.values()], np.int64)
        size = np.array([n for _, n, _ in found.values()], np.int64)
        leads, bits = {}, max(16, int(32 * len(at)).bit_length())
        for n in range(1, _LEAD + 1):
            of = at[np.minimum(size, _LEAD) == n]
            if len(of):
                leads[n] = np.zeros(1 << bits, bool)
                leads[n][_lead(hashes, of, n) >> np.uint64(64 - bits)] = True
        return cls(hashes, at, size, [tuple(items) for _, _, items in found.values()], leads)

    def find(self, shard: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences in a shard: positions of their first words, and which windows they are.

        ``first`` says where each text begins among the word hashes of the shard.
        """
        left = np.repeat(first[1:], np.diff(first)) - np.arange(len(shard))  # words to the end of the text
        wanted = np.zeros(len(shard), bool)
        for n, table in self.leads.items():
            at = np.flatnonzero(left >= n)
            shift = np.uint64(64 - (len(table).bit_length() - 1))
            wanted[at[table[_lead(shard, at, n) >> shift]]] = True
        suffixes = np.flatnonzero(wanted)
        if not len(suffixes):
            return suffixes, suffixes
        # Beyond its end a text goes on with zeros, so that no match crosses into the next.
        follow = [np.where(left[suffixes] > d, shard[np.minimum(suffixes + d, len(shard) - 1)], np.uint64(0))
                  for d in range(int(self.size.max()))]
        order = np.lexsort(follow[::-1])
        suffixes = suffixes[order]

        low, high = np.zeros(len(self.at), np.int64), np.full(len(self.at), len(suffixes))
        for d, column in enumerate(follow):
            open_ = np.flatnonzero((self.size > d) & (low < high))
            word = self.hashes[self.at[open_] + d]
            column = column[order]
            begin = _bisect(column, word, low[open_], high[open_], after=False)
            high[open_] = _bisect(column, word, begin, high[open_], after=True)
            low[open_] = begin
        count = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(self.at)), count)
        within = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        return suffixes[low[which] + within], which


def _bisect(column: np.ndarray, value: np.ndarray, low: np.ndarray, high: np.ndarray, after: bool) -> np.ndarray:
    """Where each value belongs within its own sorted range of a column, before or after equal ones."""
    low, high = low.copy(), high.copy()
    while True:
        open_ = np.flatnonzero(low < high)
        if not len(open_):
            return low
        middle = (low[open_] + high[open_]) // 2
        smaller = column[middle] <= value[open_] if after else column[middle] < value[open_]
        low[open_[smaller]] = middle[smaller] + 1
        high[open_[~smaller]] = middle[~smaller]


def _parts(benchmark: DataFrame, window: int) -> DataFrame:
    """Benchmark items as word hashes, long ones cut into parts that overlap by a window less one word."""
    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.pieces(batch):
                hashes, _, _, first = words.words(*words.utf8(piece.column("text")), outside=_OUTSIDE)
                rows = [(item, hashes[k:min(k + _PART + window - 1, b)].view(np.int64))
                        for item, a, b in zip(piece.column("item").to_pylist(), first[:-1], first[1:]) if b > a
                        for k in range(a, max(a + 1, b - window + 1), _PART)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(pa.int64()))],
                    ["item", "words"])

    texts = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(hash_items, "item string, words array<long>")


_FOUND = "n_words long, n_hit long, items array<string>, matches array<struct<first:long,last:long,start:int,end:int>>"


def _merged(at: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Joins stretches that overlap or touch, one (first, end) per row."""
    order = np.argsort(at, kind="stable")
    at, end = at[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.concatenate(([True], at[1:] > end[:-1])))
    return np.stack((at[new], end[np.concatenate((new[1:], [len(at)])) - 1]), 1)


def _search(docs: DataFrame, passages: Passages, earlier: bool, later: bool) -> DataFrame:
    """One pass: adds to each row what it shares with the passages.

    What an ``earlier`` pass found is kept, and the text only for a ``later`` one.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in words.pieces(batch, most_bytes=SHARD_BYTES):
                data, at = words.utf8(shard.column("text"))
                hashes, starts, ends, first = words.words(data, at, outside=_OUTSIDE)
                place, which = passages.find(hashes, first)
                text = np.searchsorted(first, place, "right") - 1
                order = np.argsort(text, kind="stable")
                bounds = np.searchsorted(text[order], np.arange(shard.num_rows + 1))
                items, matches, hit = [()] * shard.num_rows, [()] * shard.num_rows, np.zeros(shard.num_rows, np.int64)
                if earlier:
                    items, before = shard.column("items").to_pylist(), shard.column("matches").to_pylist()
                for i in range(shard.num_rows):
                    own = order[bounds[i]:bounds[i + 1]]
                    stretches = np.stack((place[own], place[own] + passages.size[which[own]]), 1)
                    if earlier and before[i]:
                        old = np.array([(m["first"], m["last"] + 1) for m in before[i]]) + first[i]
                        stretches = np.concatenate((stretches, old))
                    if not len(stretches):
                        continue
                    stretches = _merged(*stretches.T)
                    items[i] = sorted({item for w in np.unique(which[own]) for item in passages.items[w]}.union(items[i]))
                    hit[i] = np.diff(stretches).sum()
                    # Characters are counted by their first bytes.
                    chars = np.cumsum((data[at[i]:at[i + 1]] & 0xC0) != 0x80)
                    matches[i] = [{"first": a - first[i], "last": b - 1 - first[i],
                                   "start": chars[starts[a] - at[i]] - 1, "end": chars[ends[b - 1] - at[i] - 1]}
                                  for a, b in stretches]
                yield pa.RecordBatch.from_arrays(
                    [*(shard.column(c) for c in kept), pa.array(np.diff(first)), pa.array(hit),
                     pa.array(items, pa.list_(pa.string())),
                     pa.array(matches, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()),
                                                           ("start", pa.int32()), ("end", pa.int32())])))],
                    [*kept, "n_words", "n_hit", "items", "matches"])

    kept = ["doc", "text"] if later else ["doc"]
    columns = "".join(f"{c} {docs.schema[c].dataType.simpleString()}, " for c in kept)
    return docs.mapInArrow(search, columns + _FOUND)


def _contaminated(docs: DataFrame, benchmark: DataFrame, window: int, pass_words: int) -> DataFrame:
    """The ``doc`` of each row with what was found in its ``text``."""
    parts = stored(_parts(benchmark, window).withColumn("row", F.monotonically_increasing_id()), "benchmark-words")
    total = parts.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    passes = max(1, -(-total // pass_words))
    for k in range(passes):
        rows = parts.filter(F.pmod(F.xxhash64("row"), F.lit(passes)) == k).select("item", "words").toArrow().to_pylist()
        passages = Passages.of_parts([(r["item"], np.array(r["words"], np.int64).view(np.uint64)) for r in rows], window)
        docs = _search(docs, passages, earlier=k > 0, later=k + 1 < passes)
        if k + 1 < passes:
            docs = stored(docs, "contamination")
    return docs


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      pass_words: int = PASS_WORDS) -> DataFrame:
    """What each document shares with benchmark items, word for word.

    Shared is whatever ``window`` successive words of an item, or the whole of
    a shorter item, occur in the text; letters A-Z count as lower case and
    punctuation is ignored. Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside a match), ``items`` (ids as text, in
    order) and ``matches``, the longest common stretches as words ``first`` to
    ``last`` and characters ``start`` to ``end`` (exclusive).

    A null text has no words. Rows that repeat are judged each for itself, and
    items without an id share an empty one. Without documents there are no
    rows, without items no matches. Other columns are ignored. A benchmark of
    more than ``pass_words`` words is looked up in several passes, between
    which the documents are written out.
    """
    packed = docs.select(F.struct("doc_id").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    return _contaminated(packed, benchmark, window, pass_words).select(
        "doc.doc_id", "n_words", "n_hit", "items", "matches")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that share nothing with the benchmark, with all their columns."""
    packed = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    return _contaminated(packed, benchmark, window, PASS_WORDS).filter("n_hit = 0").select("doc.*")
