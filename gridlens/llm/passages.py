"""Passages that occur in more than one document.

Under a hash function, every shingle that is the smallest over some stretch of
the minimal passage length owns a compact window: the widest stretch in which
it stays the smallest. Windows follow from a Cartesian tree over the hashes,
and there are only about two per passage length, yet any two equal passages
own windows with the same smallest shingle. Joining windows on it, under
several functions so that similar passages meet too, gives the stretches of
two documents to compare word by word.

Documents with a smallest shingle in common are compared with the first of
them only. Where that one has just a part of what later ones share, those meet
again: on a hash of all words of the passage, and, for passages with edits, on
the shingles next to the part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from gridlens.llm import words
from gridlens.llm.prefilter import that_may_match
from gridlens.llm.tables import stored

SHINGLE_WORDS = 5
PASSAGE_WORDS = 50
FUNCTIONS = 4
# Among passages of equal length, this share of common shingles is a Jaccard similarity of 0.8.
COMMON = 8 / 9

_POSITION = np.uint64((1 << 28) - 1)
_BOUNDS = ["start", "end", "first_start", "first_end"]


def _ranks(shingles: np.ndarray, k: int) -> np.ndarray:
    """What the ``k``-th hash function orders shingles by."""
    return words.mix(shingles ^ np.uint64(0x9E3779B97F4A7C15 * (k + 1) % 2**64))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` successive values, of which there are at least as many."""
    least, reach = values, 1
    while reach * 2 <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
    return np.minimum(least[:len(values) - width + 1], least[width - reach:])


def _smaller_before(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each value the nearest smaller one before it in its text, or -1: the Cartesian tree's left links."""
    found = np.arange(-1, len(values) - 1)
    open_ = np.arange(len(values))
    while len(open_):
        at = found[open_]
        outside = (at < 0) | (text[at] != text[open_])
        found[open_[outside]] = -1
        larger = ~outside & (values[at] > values[open_])
        open_ = open_[larger]
        found[open_] = found[found[open_]]
    return found


def compact_windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Windows of at least ``width`` values in which one value stays the smallest.

    ``first`` says where each text begins in ``hashes``. Returns the position of
    the smallest value, and the first and last positions of its window. Of
    equal values the first one counts as the smaller.
    """
    n = len(hashes)
    if n < width:
        return (np.zeros(0, np.int64),) * 3
    ranked = (hashes & ~_POSITION) | np.arange(n, dtype=np.uint64)
    least = _least(ranked, width)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    least = least[text[:n - width + 1] == text[width - 1:]]
    owners = np.unique((least & _POSITION).astype(np.int64))
    # Whatever ends a window is itself the smallest over a wide enough stretch, so owners suffice.
    values, of = ranked[owners], text[owners]
    before = _smaller_before(values, of)
    after = len(owners) - 1 - _smaller_before(values[::-1], of[::-1])[::-1]
    left = np.where(before >= 0, owners[before] + 1, first[of])
    right = np.where(after < len(owners), owners[np.minimum(after, len(owners) - 1)], first[of + 1]) - 1
    return owners, left, right


def _windows(docs: DataFrame) -> DataFrame:
    """Compact windows of all texts: ``key`` (function and smallest shingle), ``id``, and bytes ``start`` to ``end``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.pieces(batch):
                data, at = words.utf8(piece.column("text"))
                hashes, starts, ends, first = words.words(data, at)
                # The last words of a text begin no shingle.
                inside = np.ones(len(hashes), bool)
                for k in range(1, SHINGLE_WORDS):
                    inside[np.maximum(first[1:] - k, first[:-1])[np.diff(first) > 0]] = False
                word = np.flatnonzero(inside)
                joined = words.shingles(hashes, SHINGLE_WORDS)[word] if len(word) else hashes[:0]
                bounds = np.searchsorted(word, first)
                ids = piece.column("id")
                for k in range(FUNCTIONS):
                    values = _ranks(joined, k)
                    owner, left, right = compact_windows(values, bounds, PASSAGE_WORDS - SHINGLE_WORDS + 1)
                    text = np.searchsorted(bounds, owner, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values[owner].view(np.int64)), ids.take(pa.array(text)),
                         pa.array((starts[word[left]] - at[text]).astype(np.int32)),
                         pa.array((ends[word[right] + SHINGLE_WORDS - 1] - at[text]).astype(np.int32))],
                        ["key", "id", "start", "end"])

    key = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(find, f"key long, id {key}, start int, end int")


def _common_stretches(found: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of at least a passage's length in which COMMON of the shingles were found."""
    least = PASSAGE_WORDS - SHINGLE_WORDS + 1
    total = np.concatenate(([0], np.cumsum(np.where(found, 1, -round(COMMON / (1 - COMMON))))))
    highest_after = np.maximum.accumulate(total[::-1])[::-1]
    begins = np.flatnonzero(found & ~np.concatenate(([False], found[:-1])))
    done = 0
    for start in begins:
        if start < done:
            continue
        end = int(np.searchsorted(-highest_after, -total[start], "right")) - 1
        if end - start < least:
            continue
        best = start + int(np.argmax(total[start:end + 1]))
        tight = start + int(np.argmin(total[start:best + 1])), best
        if tight[1] - tight[0] >= least:
            # A shorter passage may stand before the best part.
            for first, last in _common_stretches(found[start:tight[0]]):
                yield start + first, start + last
            start, end = tight
        yield start, end
        done = end


class _Shingled:
    """The shingles of many texts, at the positions of their first words. ``text`` says which text a word is in."""

    def __init__(self, column: pa.Array):
        data, at = words.utf8(column)
        hashes, self.starts, self.ends, self.first = words.words(data, at)
        self.text = np.repeat(np.arange(len(column)), np.diff(self.first))
        self.shingles = words.shingles(hashes, SHINGLE_WORDS)
        self.inside = self.within_text(SHINGLE_WORDS)
        self.at = at
        self._characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))

    def within_text(self, n: int) -> np.ndarray:
        """Which words begin ``n`` successive ones of the same text."""
        return self.text[:max(0, len(self.text) - n + 1)] == self.text[n - 1:]

    def own(self, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The values at some positions, made different for each text."""
        return values[at] ^ words.mix(self.text[at].astype(np.uint64) + np.uint64(1))

    def characters(self, byte: np.ndarray, text: np.ndarray) -> np.ndarray:
        """How many characters of its text precede a byte."""
        return self._characters[byte] - self._characters[self.at[text]]


def _among(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which values occur among the others."""
    return pc.is_in(pa.array(values), pa.array(others)).to_numpy(zero_copy_only=False)


def _unmatched(a: _Shingled, b: _Shingled, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where texts have passages of minimal length that their counterparts lack, and the hashes of these.

    ``found`` says which shingles a counterpart has. Only passages whose
    smallest shingle is among those count: because of it, this text was compared
    with that one and not with others that have the passage. All this depends on
    the passage alone, so it holds for the others as well.
    """
    width = PASSAGE_WORDS - SHINGLE_WORDS + 1
    if len(a.shingles) < width:
        return np.zeros(0, np.int64), a.shingles[:0]
    ranks = _ranks(a.shingles, 0) & ~_POSITION
    common = _least(np.where(found, ranks, ~np.uint64(0)), width) == _least(ranks, width)
    at = np.flatnonzero(common & a.within_text(PASSAGE_WORDS))
    own, other = (words.shingles(t.shingles, width, SHINGLE_WORDS) for t in (a, b))
    at = at[~_among(a.own(own, at), b.own(other, np.flatnonzero(b.within_text(PASSAGE_WORDS))))]
    return at, own[at]


def _edges(a: _Shingled, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where texts depart from their counterparts, and hashes of how they go on there.

    One hash is of the first shingle that the counterpart lacks. The other is
    the smallest of all it lacks within a passage's length, which is mostly the
    same in texts that differ from each other just there.
    """
    lacking = a.inside & ~found
    common = a.inside & found
    ranks = np.where(lacking, _ranks(a.shingles, 0), ~np.uint64(0))
    reach = np.arange(PASSAGE_WORDS - SHINGLE_WORDS)
    at, hashes = [np.zeros(0, np.int64)], [a.shingles[:0]]
    for step in (1, -1):
        beside = np.concatenate(([False], common[:-1])) if step == 1 else np.concatenate((common[1:], [False]))
        edge = np.flatnonzero(lacking & beside[:len(lacking)])
        on = np.clip(edge[:, None] + step * reach, 0, max(0, len(ranks) - 1))
        least = np.where(a.text[on] == a.text[edge][:, None], ranks[on], ~np.uint64(0)).min(axis=1)
        at += [edge, edge]
        hashes += [words.mix(a.shingles[edge] + np.uint64(step % 4)), words.mix(least + np.uint64(2))]
    return np.concatenate(at), np.concatenate(hashes)


def _compare(batches: Iterator[pa.RecordBatch], seek: bool) -> Iterator[pa.RecordBatch]:
    """Finds the passages of one stretch of text that another one has as well.

    With ``seek``, rows with a ``key`` follow for finding others to compare, from
    byte ``start`` to ``end``: passages that the other one lacks, without a
    ``first_id``, and edges of what both have.
    """
    names = ["doc_id", "start", "end", "first_id", "first_start", "first_end", "n_words", "common", "key"]
    for batch in (piece for whole in batches for half in words.pieces(whole, "one") for piece in words.pieces(half, "other")):
        pairs = batch.select(["doc_id", "first_id", "offset", "first_offset", "byte"])
        a, b = _Shingled(batch.column("one")), _Shingled(batch.column("other"))
        at, there = np.flatnonzero(a.inside), np.flatnonzero(b.inside)
        found = np.zeros(len(a.shingles), bool)
        found[at] = _among(a.own(a.shingles, at), b.own(b.shingles, there))

        out = []
        many = np.bincount(a.text[:len(found)][found], minlength=len(batch))
        many = many >= COMMON * (PASSAGE_WORDS - SHINGLE_WORDS + 1)
        for i in np.flatnonzero(many):
            first, other = a.first[i], b.first[i]
            for start, end in _common_stretches(found[first:a.first[i + 1] - SHINGLE_WORDS + 1]):
                start, end = start + first, end + first
                same = np.flatnonzero(_among(b.shingles[other:b.first[i + 1] - SHINGLE_WORDS + 1], a.shingles[start:end]))
                out.append((i, start, end, other + same[0], other + same[-1], found[start:end].mean()))
        row, start, end, first_start, first_end = np.array([o[:5] for o in out], np.int64).reshape(-1, 5).T
        picked = pairs.take(pa.array(row))
        offset, first_offset = (picked.column(c).to_numpy() for c in ("offset", "first_offset"))
        last = SHINGLE_WORDS - 1
        yield pa.RecordBatch.from_arrays(
            [picked.column("doc_id"), pa.array(a.characters(a.starts[start], row) + offset),
             pa.array(a.characters(a.ends[end + last - 1], row) + offset), picked.column("first_id"),
             pa.array(b.characters(b.starts[first_start], row) + first_offset),
             pa.array(b.characters(b.ends[first_end + last], row) + first_offset),
             pa.array(end - start + last), pa.array([o[5] for o in out], pa.float64()), pa.nulls(len(out), pa.int64())], names)

        if not seek:
            continue
        at, hashes = _unmatched(a, b, found)
        row = a.text[at]
        picked = pairs.take(pa.array(row))
        byte = picked.column("byte").to_numpy() - a.at[row]
        yield pa.RecordBatch.from_arrays(
            [picked.column("doc_id"), pa.array(a.starts[at] + byte), pa.array(a.ends[at + PASSAGE_WORDS - 1] + byte),
             pa.nulls(len(row), picked.column("first_id").type), *[pa.nulls(len(row), pa.int64())] * 3,
             pa.nulls(len(row), pa.float64()), pa.array(hashes.view(np.int64))], names)

        at, hashes = _edges(a, found)
        row = a.text[at]
        picked = pairs.take(pa.array(row))
        byte = picked.column("byte").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [picked.column("doc_id"), pa.array(byte), pa.array(byte + np.diff(a.at)[row]), picked.column("first_id"),
             *[pa.nulls(len(row), pa.int64())] * 3, pa.nulls(len(row), pa.float64()),
             pa.array(hashes.view(np.int64))], names)


def _pairs(windows: DataFrame) -> DataFrame:
    """Each document with the first one that has a ``key`` in common, and the bytes to compare in both."""
    shared = windows.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    shared = stored(shared.select("key", "first"), "shared-keys")
    # Most windows are their document's own and need not be shuffled with their bounds.
    windows = stored(that_may_match(windows, "key", shared).join(shared, "key"), "shared-windows")
    source = windows.filter("id = first").groupBy("key").agg(
        F.min("start").alias("first_start"), F.max("end").alias("first_end"))
    return windows.filter("id > first").join(source, "key").groupBy(F.col("id").alias("doc_id"), "first").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        F.min("first_start").alias("first_start"), F.max("first_end").alias("first_end"))


def _compared(pairs: DataFrame, texts: DataFrame, seek: bool) -> DataFrame:
    """What ``_compare`` finds in all pairs."""
    def stretch(start: str, end: str) -> list[Column]:
        """The text between two bytes, and how many characters precede it."""
        whole = F.col("text").cast("binary")
        return [F.substr(whole, (F.col(start) + 1).cast("int"), (F.col(end) - F.col(start)).cast("int")),
                F.length(F.substr(whole, F.lit(1), F.col(start).cast("int")).cast("string")).cast("long")]

    one, offset = stretch("start", "end")
    pairs = pairs.join(texts, pairs["doc_id"] == texts["id"]).select(
        "doc_id", F.col("first").alias("first_id"), "first_start", "first_end", one.alias("one"), offset.alias("offset"),
        F.col("start").cast("long").alias("byte"))
    other, offset = stretch("first_start", "first_end")
    pairs = pairs.join(texts, pairs["first_id"] == texts["id"]).select(
        "doc_id", "first_id", "offset", offset.alias("first_offset"), "byte", "one", other.alias("other"))
    key = texts.schema["id"].dataType.simpleString()
    return pairs.mapInArrow(lambda batches: _compare(batches, seek), f"doc_id {key}, start long, end long, first_id {key}, "
                            "first_start long, first_end long, n_words long, common double, key long")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least 50 words that a document shares with an earlier one.

    Words are split at white space and compared without regard to the case of
    A-Z. A passage counts as shared if eight ninths of its five-word shingles
    occur in the same stretch of the other document (a Jaccard similarity of
    0.8), so a few words may differ.

    Returns one row per passage and earlier document it was found in:
    ``doc_id, start, end`` (code points, end exclusive), ``first_id,
    first_start, first_end``, ``n_words`` and ``common`` (share of shingles).
    Of the documents that have a shingle in common, each is compared with the
    one of the smallest doc_id, so that a passage in n documents costs n
    comparisons; those that go on alike where this one departs are compared once
    more. Every 50 words that an earlier document has word by word are found. A
    passage with edits can be missed if several earlier documents have parts of
    it. Documents without a doc_id take no part; rows that repeat a doc_id count
    as one document, and each of them is compared. Null, empty and short texts
    have no passages; an empty table gives no rows. Other columns are ignored.
    """
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = stored(_pairs(_windows(texts)), "pairs")
    compared = stored(_compared(pairs, texts, seek=True), "compared")

    # What the first document lacks may still be common to later ones. Edges count among its own counterparts only.
    lacking = compared.filter("key is not null").select(
        F.xxhash64("key", "first_id").alias("key"), F.col("doc_id").alias("id"), "start", "end")
    before = pairs.select("doc_id", "first", *[F.col(c).alias(f"{c}_before") for c in _BOUNDS])
    # Two documents that were compared before are compared once more if they may share text beyond that.
    beyond = " or ".join(f"{c} {'>' if c.endswith('end') else '<'} {c}_before" for c in _BOUNDS)
    later = stored(_pairs(lacking).join(before, ["doc_id", "first"], "left").filter(
        f"start_before is null or {beyond}").select("doc_id", "first", *[
            (F.greatest if c.endswith("end") else F.least)(c, f"{c}_before").alias(c) for c in _BOUNDS]), "later-pairs")
    replaced = later.select("doc_id", F.col("first").alias("first_id"))
    return compared.filter("key is null").join(replaced, ["doc_id", "first_id"], "left_anti").unionByName(
        _compared(later, texts, seek=False)).select(
        "doc_id", "start", "end", "first_id", "first_start", "first_end", "n_words", "common")
