"""Exact copies, near copies and shared passages against plain Python."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.llm import exact_dedup, near_duplicates, passages
from gridlens.llm.components import connected_components
from gridlens.llm.prefilter import that_may_match

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, row string, digest int"  # the last two clash with names used inside


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


def prose(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts with copies, edited copies, shared passages and odd rows."""
    rng = random.Random(3)
    rows = [prose(rng, rng.choice([1, 2, 3, 9, 12, 40, 150, 400])) for _ in range(120)]
    for text in list(rows[:60]):
        words = text.split()
        for _ in range(rng.randrange(1, 4)):
            words[rng.randrange(len(words))] = "edited"
        rows.append(" ".join(words))
    rows += [rows[0].replace(" ", "\n\t"), rows[0], "", None, " ", "\t\n ", "A b", "a B", "é È", prose(rng, 30_000)]
    shared = prose(rng, 60)
    rows += [f"{prose(rng, 80)} {shared} {prose(rng, 30)}" for _ in range(20)]
    ids = rng.sample(range(1000), len(rows))
    return list(zip(ids, rows))


def test_exact_groups(spark, corpus):
    expected = {}
    for i, text in corpus:
        digest = hashlib.sha256(re.sub("[\x20\x09-\x0d]+", " ", text or "").encode()).hexdigest()
        expected.setdefault(digest, []).append(i)
    for counters in (2, 1000):
        found = exact_dedup.exact_groups(frame(spark, corpus), counters).collect()
        assert len(found) == len(corpus)
        for r in found:
            group = expected[r.text_sha256]
            assert (r.keep_id, r.group_size, r.kept) == (min(group), len(group), r.doc_id == min(group))


def test_one_of_repeated_rows_stays(spark):
    rows = [(2, "a  b"), (2, "a b"), (2, "other"), (1, "c"), (None, "c"), (None, "d"), (None, "d")]
    kept = exact_dedup.drop_exact_copies(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "row", "digest"]
    assert sorted((r.doc_id or 0, r.text.replace("  ", " ")) for r in kept.collect()) == [
        (0, "d"), (1, "c"), (2, "a b"), (2, "other")]


def test_frequent_values_keeps_heavy_ones(spark):
    rows = [(i, "heavy" if i % 3 == 0 else f"t{i}") for i in range(900)]
    found = exact_dedup.frequent_values(frame(spark, rows).repartition(5), "text", 4).collect()
    assert len(found) <= 4 and "heavy" in {r.text for r in found}


def links(corpus, n, percent):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    sets = [(i, shingles(t)) for i, t in corpus]
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                yield i, j


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80), (1, 60)])
def test_similar_documents(spark, corpus, n, percent):
    component, count = {i: i for i, _ in corpus}, dict.fromkeys((i for i, _ in corpus), 0)
    pairs = list(links(corpus, n, percent))
    for a, b in pairs:
        count[a] += 1
        count[b] += 1
    for _ in corpus:
        for a, b in pairs:
            component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates.similar_documents(frame(spark, corpus), n, percent).collect()
    assert {r.doc_id: (r.component_id, r.n_links) for r in found} == {i: (component[i], count[i]) for i in count}


def test_one_of_each_group_of_near_copies_stays(spark):
    rng = random.Random(8)
    a, b, c = (prose(rng, 100) for _ in range(3))
    rows = [(1, a), (1, a), (1, a + " end"), (2, a), (1, b), (3, b + " end"), (None, c), (None, c + " end"), (4, ""), (4, "")]
    kept = near_duplicates.drop_near_copies(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "row", "digest"]
    assert sorted((r.doc_id or 0, r.text[:20]) for r in kept.collect()) == sorted(
        [(1, a[:20]), (1, b[:20]), (0, c[:20]), (4, ""), (4, "")])


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_similar_sets_share_enough_tokens(percent):
    rng, slicing = np.random.default_rng(2), near_duplicates._Slicing(percent)
    for _ in range(3000):
        union = rng.integers(0, 2**64, int(rng.integers(1, 600)), np.uint64)
        apart = int(len(union) * (100 - percent) // 100)
        cut = int(rng.integers(0, apart + 1))  # what only the one set has; the rest only the other
        a, b = np.sort(union[cut:]), np.sort(np.concatenate((union[:cut], union[apart:])))
        (x, need_x), (y, need_y) = slicing.tokens(a), slicing.tokens(b)
        assert len(np.intersect1d(x, y)) >= max(need_x, need_y)


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 100), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 1 for i in range(2, 61)}, 100: 90}


def test_compact_windows():
    rng = np.random.default_rng(1)
    for _ in range(100):
        first = np.concatenate(([0], np.cumsum(rng.integers(0, 30, 4))))
        values, width = rng.integers(0, 2**63, first[-1], np.uint64), int(rng.integers(1, 9))
        expected = []
        for a, b in zip(first[:-1], first[1:]):
            for at in range(a, b):
                left = max([a, *(k + 1 for k in range(a, at) if values[k] < values[at])])
                right = min([b - 1, *(k - 1 for k in range(at + 1, b) if values[k] < values[at])])
                if right - left + 1 >= width:
                    expected.append((at, left, right))
        assert sorted(zip(*passages.compact_windows(values, first, width))) == sorted(expected)


def test_all_common_stretches_are_found():
    def stretches(*runs):
        found = np.concatenate([np.full(n, k % 2 == 0) for k, n in enumerate(runs)])
        return sorted(passages._common_stretches(found))

    assert stretches(60, 12, 120) == [(0, 60), (72, 192)]
    assert stretches(120, 20, 60) == [(0, 120), (140, 200)]
    assert stretches(50, 8, 70, 12, 120, 20, 46) == [(0, 50), (58, 128), (140, 260), (280, 326)]
    assert stretches(60, 5, 60) == [(0, 125)]
    assert stretches(40, 20, 40) == []


def test_repeated_passages(spark, corpus):
    where = {}
    for i, text in corpus:
        words = WORD.findall((text or "").lower())
        for k in range(len(words) - 49):
            where.setdefault(tuple(words[k:k + 50]), set()).add(i)
    repeated = {i for ids in where.values() if len(ids) > 1 for i in ids}
    texts = dict(corpus)
    found = passages.repeated_passages(frame(spark, corpus)).collect()
    assert repeated <= {i for r in found for i in (r.doc_id, r.first_id)}
    for r in found:
        one = WORD.findall(texts[r.doc_id][r.start:r.end].lower())
        other = WORD.findall(texts[r.first_id][r.first_start:r.first_end].lower())
        assert len(one) == r.n_words >= 50 and r.first_id < r.doc_id
        assert len(set(one) & set(other)) >= 0.8 * len(set(one))


def test_passages_that_the_first_document_has_in_part(spark):
    rng = random.Random(5)
    line, longer = prose(rng, 44), prose(rng, 70)
    passage, extended = f"{prose(rng, 4)} {line} {prose(rng, 4)}", f"{longer} {prose(rng, 20)}"
    rows = [(1, f"{prose(rng, 30)} {line} {prose(rng, 30)} {longer} {prose(rng, 9)}")]
    rows += [(i, f"{prose(rng, 60)} {passage} {prose(rng, 60)} {extended} {prose(rng, 60)}") for i in (2, 3, 4)]
    texts = dict(rows)
    found = passages.repeated_passages(frame(spark, rows)).collect()
    for i in (3, 4):
        own = [texts[i][r.start:r.end] for r in found if (r.doc_id, r.first_id) == (i, 2)]
        assert len(own) == 2 and all(any(p in t for t in own) for p in (passage, extended))
    assert [r.first_id for r in found if r.doc_id == 2] == [1]


def test_most_passages_with_edits_are_found(spark):
    """Each of 80 passages of 120 words comes back in a later text with two words changed."""
    rng = random.Random(8)
    rows = []
    for i in range(80):
        words = prose(rng, 120).split()
        edited = list(words)
        edited[rng.randrange(20, 60)] = edited[rng.randrange(60, 100)] = "edited"
        rows += [(i, f"{prose(rng, 90)} {' '.join(words)} {prose(rng, 50)}"),
                 (100 + i, f"{prose(rng, 30)} {' '.join(edited)} {prose(rng, 200)}")]
    found = {(r.doc_id, r.first_id) for r in passages.repeated_passages(frame(spark, rows)).collect()}
    assert found <= {(100 + i, i) for i in range(80)} and len(found) >= 72


def test_edited_passages_around_a_line_of_an_earlier_document(spark):
    """Each of 60 made-up lines recurs in two later texts, within a passage of which one has a word changed."""
    rng = random.Random(9)
    rows = []
    for i in range(60):
        line = prose(rng, 44)
        passage = f"{prose(rng, 8)} {line} {prose(rng, 8)}"
        edited = passage.split()
        edited[rng.randrange(13, 47)] = "edited"
        rows += [(i, f"{prose(rng, 60)} {line} {prose(rng, 60)}"),
                 (100 + i, f"{prose(rng, 60)} {' '.join(edited)} {prose(rng, 60)}"),
                 (200 + i, f"{prose(rng, 60)} {passage} {prose(rng, 60)}")]
    found = {(r.doc_id, r.first_id) for r in passages.repeated_passages(frame(spark, rows)).collect()}
    assert found <= {(200 + i, 100 + i) for i in range(60)} and len(found) >= 57


def test_empty_tables(spark):
    none = frame(spark, [])
    assert exact_dedup.exact_groups(none).count() == exact_dedup.drop_exact_copies(none).count() == 0
    assert near_duplicates.drop_near_copies(none).count() == passages.repeated_passages(none).count() == 0


def test_prefilter_misses_nothing_and_drops_most(spark):
    rows = spark.range(20_000).withColumn("digest", F.xxhash64("id"))
    wanted = rows.filter("id % 100 = 0")
    found = {r.id for r in that_may_match(rows, "digest", wanted.select("digest")).collect()}
    assert {r.id for r in wanted.collect()} <= found and len(found) < 300
