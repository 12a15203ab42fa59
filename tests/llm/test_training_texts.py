"""Collocations, benchmark passages and fill-in-middle examples against plain Python."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from gridlens.llm import decontamination, fill_middle, phrases

SCHEMA = "doc_id long, text string, lang string, n long, items string, key int"  # the last three clash with names used inside


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, 1, "x", 2) for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts of few words, so that phrases repeat, with odd rows."""
    rng = random.Random(4)
    vocabulary = ["a", "B", "été", "The", "the", "of", "x-1", "new york", "in the end", "zz\x01"]
    ends = [" "] * 9 + ["\t", ". ", "\n", ", ", "!", "\r\n", ";", "  "]
    rows = [(i, "".join(rng.choice(vocabulary) + rng.choice(ends) for _ in range(rng.randrange(60))), rng.choice(["en", "fr", None]))
            for i in range(150)]
    return rows + [(200, None, "en"), (201, "", None), (None, "of the of the of the", "en"), (7, "of the", "en"), (7, "of the", "en"),
                   (202, "hot line again " * 3000, "en"), (203, "once", "xx"), (204, "...", "fr")]


def counted_phrases(rows):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(found)
            for n in range(1, 6):
                counts[lang].update(tuple(found[i:i + n]) for i in range(len(found) - n + 1))
    return counts, totals


def expected_collocations(rows, least, most):
    counts, totals = counted_phrases(rows)
    for lang, f in counts.items():
        candidates = {p for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + n] for p in candidates for n in range(2, len(p)) for i in range(len(p) - n + 1) if f[p[i:i + n]] <= f[p]}
        best = []
        for p in candidates - inside:
            score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:most], 1):
            yield lang, rank, phrase.decode(), -a, l, r, totals[lang], -score


@pytest.mark.parametrize("least, most, group", [(5, 2000, 1 << 20), (3, 20, 64), (40, 5, 2000)])
def test_collocations(spark, corpus, least, most, group):
    found = phrases.collocations(frame(spark, corpus).repartition(3), least=least, most=most, group_suffixes=group)
    expected = sorted(expected_collocations(corpus, least, most))
    assert expected and sorted(map(tuple, found.collect())) == expected


def test_counted_phrases_are_not_cut_out_again(spark, monkeypatch):
    cut, suffixes = [], phrases._suffixes
    monkeypatch.setattr(phrases, "_suffixes", lambda *given: cut.append(suffixes(*given)) or cut[-1])
    rows = [(i, f"red green blue, w{i} x{i}", "en") for i in range(9)] + [(i, "one two three four", "en") for i in range(5)]
    found = phrases.collocations(frame(spark, rows), least=5)
    assert sorted((r.phrase, r.a) for r in found.collect()) == [("one two three four", 5), ("red green blue", 9)]
    assert [(r.n, r.w5) for r in cut[0].collect()] == [(5, 0)]


def test_a_task_passes_on_a_phrase_once(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PORTION_BYTES", 50)
    kind, mapped = type(spark.range(0)), []
    run = kind.mapInArrow
    monkeypatch.setattr(kind, "mapInArrow", lambda self, *given: mapped.append(run(self, *given)) or mapped[-1])
    rows = [(i, "one two three four", "en") for i in range(20)]
    found = phrases.collocations(frame(spark, rows).coalesce(1), least=5)
    assert [(r.phrase, r.a) for r in found.collect()] == [("one two three four", 20)]
    assert [r.n for cut in mapped if "part" in cut.columns for r in cut.collect()] == [20]


def test_counts_add_up_however_many_a_task_keeps(monkeypatch):
    counts = [pa.RecordBatch.from_pydict({"w1": [k, k + 1, 0], "n": [1, 2, 3]}) for k in range(1, 30)]
    for kept in (1, 4, 1000):
        monkeypatch.setattr(phrases, "_KEPT_COUNTS", kept)
        added = Counter()
        for batch in phrases._added_up(iter(counts)):
            for row in batch.to_pylist():
                added[row["w1"]] += row["n"]
        assert added == {0: 87, 1: 1, 30: 2} | {k: 3 for k in range(2, 30)}
    assert list(phrases._added_up(iter([]))) == []


def test_collocations_without_frequent_phrases(spark, corpus):
    assert phrases.collocations(frame(spark, [])).count() == 0
    assert phrases.collocations(frame(spark, corpus[:3]), least=1000).count() == 0


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [(m[0], m.start(), m.end()) for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)]


def expected_matches(text, benchmark, size):
    own = words(text)
    hit, items = set(), set()
    for item, passage in benchmark:
        given = [w for w, *_ in words(passage)]
        n = min(size, len(given))
        windows = {tuple(given[i:i + n]) for i in range(len(given) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(w for w, *_ in own[i:i + n]) in windows:
                hit.update(range(i, i + n))
                items.add(str(item))
    return len(own), len(hit), sorted(items), {c for i in hit for c in range(own[i][1], own[i][2])}


@pytest.fixture(scope="module")
def leaks():
    """Made-up benchmark items, and documents that contain all or part of some."""
    rng = random.Random(9)
    prose = lambda n: " ".join(rng.choice(["red", "Blue", "grün", "42", "end."]) + rng.choice("abcdefgh") for _ in range(n))
    benchmark = [(i, prose(rng.choice([1, 2, 3, 9, 10, 11, 30, 60]))) for i in range(30)]
    benchmark += [(30, benchmark[7][1] + " more"), (31, None), (32, "..."), (33, "École"), (33, "two parts of one item")]
    rows = []
    for i in range(80):
        item = benchmark[rng.randrange(30)][1].split()
        part = item[rng.randrange(len(item)):][:rng.randrange(60)]
        rows.append((i, f"{prose(rng.randrange(40))} -- {rng.choice([' ', ', ', chr(10)]).join(part).upper()} {prose(rng.randrange(9))}", "en"))
    rows += [(90, None, None), (91, "", None), (91, "école École", None), (None, "école! Two parts -- of one ITEM", None)]
    rows.append((92, f"{prose(50_000)} {' '.join(t for _, t in benchmark[:30])}", None))
    return rows, benchmark


@pytest.mark.parametrize("size, pass_words", [(10, 1 << 20), (10, 150), (4, 1 << 20)])
def test_benchmark_matches(spark, leaks, size, pass_words):
    rows, benchmark = leaks
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    found = decontamination.benchmark_matches(frame(spark, rows), items, size, pass_words).collect()
    result = [(r.doc_id, r.n_words, r.n_hit, r.items, sum(m.last - m.first + 1 for m in r.matches), [(m.start, m.end) for m in r.matches])
              for r in found]
    assert len(result) == len(rows)
    by_id = lambda r: (r[0] is None, r[0] or 0, r[1])
    for (doc, text, _), (i, n, hit, ids, inside, spans) in zip(sorted(rows, key=lambda r: by_id((r[0], len(words(r[1]))))),
                                                              sorted(result, key=by_id)):
        n_words, n_hit, expected, chars = expected_matches(text, benchmark, size)
        assert (i, n, hit, ids, inside) == (doc, n_words, n_hit, expected, n_hit)
        assert chars <= {c for a, b in spans for c in range(a, b)}
        assert all(a in chars and b - 1 in chars for a, b in spans)


def test_contaminated_documents_go(spark, leaks):
    rows, benchmark = leaks
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    kept = decontamination.drop_contaminated(frame(spark, rows), items)
    clean = [i for i, text, _ in rows if not expected_matches(text, benchmark, 10)[1]]
    assert kept.columns == frame(spark, []).columns
    assert 0 < len(clean) < len(rows) and sorted(r.doc_id for r in kept.collect()) == sorted(clean)
    assert decontamination.drop_contaminated(frame(spark, rows), items.limit(0)).count() == len(rows)
    assert decontamination.benchmark_matches(frame(spark, []), items).count() == 0


UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected_example(doc_id, text):
    ends = [0, *(m.end() for m in UNIT.finditer(text))]
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = (ends[k] for k in sorted((h1 % len(ends), h2 % len(ends))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(ends) - 1, "plain", None, None, text
    if h4 % 100 < 80:
        return len(ends) - 1, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(ends) - 1, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choice(["word", "é", " ", "\n", "\t\v", "𝒳", "<", "<S", "P>", "\x01"]) for _ in range(rng.randrange(30)))
             for _ in range(300)]
    texts += [None, "", " ", "a", " a", "a ", "marked <P> text", "<M>", "long text\n" * 100_000] * 3
    rows = [(None if i % 50 == 49 else i // 2, t, None) for i, t in enumerate(texts)]
    made = fill_middle.fill_in_middle(frame(spark, rows))
    made = made.withColumn("restored", fill_middle.restore_text(made["output"], made["form"]))
    expected = [(i, *expected_example(i, t or ""), t or "") for i, t, _ in rows]
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[-1])
    assert sorted(map(tuple, made.collect()), key=key) == sorted(expected, key=key)
    assert {e[2] for e in expected} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(frame(spark, [])).count() == 0
