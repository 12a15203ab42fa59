"""Near duplicates by the Jaccard similarity of word shingles, without missing any.

Documents are partitioned into groups of similar ones (by their most frequent
token). A token-group matrix stores which tokens occur in each group,
and the number of a document's tokens found in a group bounds how similar any
member can be; only groups whose bound suffices are opened and compared
exactly.

So that the matrix stays far smaller than the corpus, its tokens are slices:
the shingles of a set that fall into one of m ranges of the hash space. Two
sets that differ in at most d shingles have at least m - d equal slices, and m
is chosen above the largest difference that the threshold permits. Slices, as
opposed to single shingles, are rarely equal just because two documents quote
the same passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridlens.llm import words
from gridlens.llm.components import connected_components
from gridlens.llm.prefilter import that_may_match
from gridlens.llm.tables import stored

# What one group holds at most: about this many documents and shingles.
GROUP_DOCS = 256
GROUP_SHINGLES = 400_000


def _sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, ascending."""
    hashes, _, _, first = words.words(*words.utf8(column))
    joined = words.shingles(hashes, n)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= n:
            found = np.sort(joined[a:b - n + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        else:
            sets.append(words.shingles(hashes[a:b], b - a) if b > a else hashes[:0])
    return sets


class _Slicing:
    """Size classes of sets, and the number of slices and permitted difference in each."""

    def __init__(self, percent: int):
        self.percent = percent
        self.bounds = [1]
        while self.bounds[-1] < 2**40:
            self.bounds.append(max(self.bounds[-1] + 1, self.bounds[-1] * max(150, 10_000 // percent + 1) // 100))
        self.differences = [(100 - percent) * 2 * (b - 1) // (100 + percent) for b in self.bounds[1:]]

    def tokens(self, found: np.ndarray) -> tuple[np.ndarray, int]:
        """A set's matrix tokens, and how many of them any similar set must share."""
        size = len(found)
        if not size:
            return np.zeros(0, np.uint64), 1
        own = int(np.searchsorted(self.bounds, size, "right")) - 1
        largest = size * 100 // self.percent
        # A similar but larger set may lie in the next class; then both have that class's tokens.
        classes = [own, own + 1] if largest >= self.bounds[own + 1] else [own]
        mixed, tokens, needs = words.mix(found + np.uint64(1)), [], []
        for c in classes:
            spare = 2 + self.differences[c] // 8
            m = self.differences[c] + spare
            place = ((found >> np.uint64(32)) * np.uint64(m)) >> np.uint64(32)
            starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            # At most d slices differ, so among the first d + spare of both sets, that many spare ones are equal.
            d = (100 - self.percent) * (size + min(largest, self.bounds[c + 1] - 1)) // (100 + self.percent)
            end = starts[d + spare] if len(starts) > d + spare else size
            starts = starts[:d + spare]
            slices = words.mix(np.add.reduceat(mixed[:end], starts) + np.uint64(c))
            if len(starts) <= d:
                # All shingles lie in few slices, and each of those might differ. Sets for
                # which that is so share one of their first shingles.
                first = size - -(-size * self.percent // 100) + 1
                slices = np.append(slices, words.mix(found[:first] ^ np.uint64(c + 1)))
            tokens.append(slices)
            needs.append(max(1, len(starts) - d))
        return np.concatenate(tokens), min(needs)


def _described(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: set size, two hashes of the set, and matrix tokens with how many must be shared."""
    slicing = _Slicing(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.pieces(batch):
                sets = _sets(piece.column("text"), n)
                tokens, needs = zip(*map(slicing.tokens, sets))
                at = pa.array(np.cumsum([0, *map(len, tokens)]).astype(np.int32))
                whole = np.array([[s.sum(dtype=np.uint64), words.mix(s ^ np.uint64(99)).sum(dtype=np.uint64)]
                                  for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns[:3], pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, whole.T.copy()),
                     pa.ListArray.from_arrays(at, pa.array(np.concatenate(tokens).view(np.int64))),
                     pa.array(needs, pa.int32())],
                    ["doc_id", "digest", "row", "n_shingles", "set_a", "set_b", "tokens", "need"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return _texts(docs).withColumn("row", F.monotonically_increasing_id()).select(
        "doc_id", "digest", "row", "text").mapInArrow(
        describe, f"doc_id {key}, digest long, row long, n_shingles long, set_a long, set_b long, "
                  "tokens array<long>, need int")


def _texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("digest"), text.alias("text"))


def _opened(n: int, percent: int):
    """Compares visiting documents with a group's members, or members with each other."""
    def compare(unit: pd.DataFrame) -> pd.DataFrame:
        unit = unit.drop_duplicates(["row", "visitor"], ignore_index=True)
        sets = [s for piece in words.pieces(pa.RecordBatch.from_arrays([pa.array(unit["text"], pa.string())], ["text"]))
                for s in _sets(piece.column("text"), n)]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count[column] > 1
        column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        both = np.zeros((len(sets), len(sets)), np.float32)
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            part = slice(*np.searchsorted(column, [first, first + 4096]))
            block = np.zeros((len(sets), 4096), np.float32)
            block[owner[part], column[part] - first] = 1
            both += block @ block.T
        common = both.astype(np.int64)
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        visitor = unit["visitor"].to_numpy(bool)
        linked &= (visitor[:, None] != visitor[None, :]) if visitor.any() else ~np.eye(len(sets), dtype=bool)

        rows = unit["row"].to_numpy()
        root, before = rows.copy(), None
        while before is None or (root != before).any():
            before = root
            root = np.minimum(root, np.where(linked, root[None, :], root[:, None]).min(axis=1))
        links = linked @ unit["copies"].to_numpy(np.int64)
        return pd.DataFrame({"row": rows, "root": root, "links": links})[links > 0]

    return compare


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar word shingles.

    Words are split at white space and compared without regard to the case of
    A-Z. Two documents are linked when their sets of distinct shingles have a
    Jaccard similarity of at least ``percent`` / 100. A text of fewer words
    than a shingle has is one shingle; texts without words, and null texts, are
    linked with nothing.

    Returns one row per input row: ``doc_id``, ``digest`` (a hash of the
    text), ``n_shingles``, ``component_id`` (smallest doc_id reachable by
    links), ``n_links`` (directly linked documents) and ``kept``, which exactly
    one row of a group has. Repeated rows are documents of their own. Equal sets are compared with others once, and a
    group is compared in parts of bounded size. An empty table gives no rows;
    other columns are ignored.
    """
    described = stored(_described(docs, shingle_words, percent), "shingle-sets")
    same = ["set_a", "set_b", "n_shingles"]
    sets = stored(described.filter("n_shingles > 0").groupBy(*same).agg(
        F.min("row").alias("row"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"),
        F.count("*").alias("copies")), "distinct-sets")

    # Tokens that occur once lead nowhere. Equal sets are told apart from their first one
    # only after that, since few tokens are left then.
    tokens = described.select("row", F.explode("tokens").alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("n")).filter("n > 1")
    tokens = stored(tokens.join(common, "token").join(sets.select("row"), "row"), "common-tokens")

    # Groups: sets whose most frequent token is the same, in as many parts as their bounds ask for.
    # Similar sets mostly agree on it, so even thousands of near copies fill few groups.
    homes = tokens.groupBy("row").agg(F.max(F.struct("n", "token")).alias("home"))
    distinct = described.drop("tokens").join(sets.select("row", "copies"), "row").join(homes, "row")
    parts = distinct.groupBy("home").agg(F.ceil(F.greatest(
        F.count("*") / GROUP_DOCS, F.sum("n_shingles") / GROUP_SHINGLES)).alias("parts"))
    grouped = stored(distinct.join(parts, "home").select(
        "row", "doc_id", "digest", "copies", "n_shingles", "need",
        F.xxhash64("home", F.pmod(F.xxhash64("row"), "parts")).alias("group")), "groups")

    # The matrix: which tokens occur in each group.
    tokens = stored(tokens.select("row", "token").join(grouped.select("row", "group", "need"), "row"), "tokens")
    matrix = tokens.groupBy("token", "group").agg(F.count("*").alias("members"))

    # Each pair of groups is looked at from one side, and a group's own tokens count if another member has them.
    asks = tokens.select("token", "row", "need", F.col("group").alias("own"))
    opened = stored(asks.join(matrix, "token").filter("group < own or (group = own and members > 1)")
                    .groupBy("row", "own", "group").agg(F.count("*").alias("found"), F.min("need").alias("need"))
                    .filter("found >= need").select("row", "own", "group"), "opened-groups")

    # A unit of work: the members of a group, alone or with a bounded number of visitors.
    members = tokens.select("row", "group").distinct()
    visits = opened.filter("own != group").join(grouped.select("row", "n_shingles"), "row")
    parts = visits.groupBy("group").agg(F.ceil(F.greatest(
        F.count("*") / GROUP_DOCS, F.sum("n_shingles") / GROUP_SHINGLES)).alias("parts"))
    visits = visits.join(parts, "group").select(
        "row", "group", F.pmod(F.xxhash64("row"), "parts").alias("part"), F.lit(True).alias("visitor"))
    hosts = parts.select("group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).join(
        members, "group").select("row", "group", "part", F.lit(False).alias("visitor"))
    alone = opened.filter("own = group").select("row", "group", F.lit(-1).alias("part"), F.lit(False).alias("visitor"))
    units = alone.unionByName(visits).unionByName(hosts)
    units = stored(units, "units")
    needed = grouped.join(units.select("row").distinct(), "row", "left_semi").select(
        "row", "copies", F.col("doc_id").alias("id"), F.col("digest").alias("text_digest"))
    # Few texts are compared at all, so the others are left out before the join shuffles them.
    texts = that_may_match(_texts(docs), "digest", needed.select(F.col("text_digest").alias("digest")))
    texts = texts.join(needed, F.col("doc_id").eqNullSafe(F.col("id")) & (
        F.col("digest") == F.col("text_digest"))).select("row", "copies", "text")
    compared = stored(units.join(texts, "row").groupBy("group", "part").applyInPandas(
        _opened(shingle_words, percent), "row long, root long, links long"), "links")

    # From sets back to documents.
    linked = connected_components(compared.select("row", "root"))
    links = compared.groupBy(F.col("row").alias("node")).agg(F.sum("links").alias("links"))
    labelled = sets.join(linked, F.col("row") == F.col("node"), "left").select(
        *same, "row", "first", "copies", F.coalesce("component", "row").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("keep"))
    labelled = labelled.join(smallest, "component").join(links, F.col("row") == F.col("node"), "left").select(
        *same, "keep", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return described.select("doc_id", "digest", "row", *same).join(labelled, same, "left").select(
        "doc_id", "digest", "n_shingles", F.coalesce("keep.doc_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(F.col("row") == F.col("keep.row"), F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each group of similar ones, with all their columns.

    The one with the smallest doc_id stays; of several rows with that doc_id,
    one. Documents without a doc_id stay only if their whole group has none, and
    then one of them does.
    """
    found = similar_documents(docs, shingle_words, percent)
    dropped = stored(found.groupBy(F.col("doc_id").alias("id"), F.col("digest").alias("text_digest")).agg(
        F.max("kept").alias("one_stays"), F.min("kept").alias("all_stay")).filter("not all_stay"), "near-copies")
    packed = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("own"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.col("own") == F.col("text_digest"))
    kept = packed.join(dropped, same, "left_anti")
    repeated = dropped.filter("one_stays")
    if not repeated.isEmpty():
        several = packed.join(repeated, same, "left_semi").withColumn("id", F.col("doc.doc_id"))
        kept = kept.unionByName(several.dropDuplicates(["id", "own"]).drop("id"))
    return kept.select("doc.*")
