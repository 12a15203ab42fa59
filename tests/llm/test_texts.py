"""Language, quality, token ids, mixing, fingerprints, URL rules and personal data."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

import corpus_pipeline
from gridlens.llm import fingerprints, language, mixing, personal_data, pieces, quality, url_filters

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_languages_are_told_apart_and_others_rejected(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.fit_languages(table.filter("doc_id % 2 = 0"))
    found = language.identify_language(table.filter("doc_id % 2 = 1"), model, ["doc_id", "text", "lang"])
    right, accepted = found.agg(F.avg(F.expr("int(lang = lang_pred)")), F.avg(F.expr("int(accepted)"))).first()
    assert right > 0.97 and accepted > 0.99
    odd = language.identify_language(docs(spark, [None, "", "12 !?", "Все люди рождаются свободными и равными " * 9]), model)
    assert [(r.lang_pred == "und", r.accepted) for r in odd.orderBy("doc_id").collect()] == [(True, False)] * 3 + [(False, False)]
    nothing = language.fit_languages(table.limit(0))
    assert language.identify_language(docs(spark, ["text"]), nothing).first().lang_pred == "und"


def test_every_language_is_learned(spark):
    rows = spark.range(1001).selectExpr("id as doc_id", "concat('l', id) as lang", "'some letters' as text")
    assert len(set(language.fit_languages(rows).languages)) == 1001


def test_quality_model_learns_an_interaction():
    rng = np.random.default_rng(0)
    measures = rng.random((4000, len(quality.MEASURES)))
    good = ((measures[:, 0] > 0.5) ^ (measures[:, 1] > 0.5)).astype(float)
    model = quality.fit_additive_model(measures[:3000], good[:3000])
    assert ((model.score(measures[3000:]) > 0.5) == good[3000:]).mean() > 0.95


def test_quality_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    measured = quality.measure_texts(spark.read.parquet(f"{folder}/documents.parquet")).cache()
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.learn_quality(measured.filter("doc_id % 3 > 0"), labels)
    held = quality.score_quality(measured.filter("doc_id % 3 = 0"), model).join(labels, "doc_id").collect()
    assert np.mean([(r.score > 0.5) == r.quality for r in held]) > 0.93
    odd = quality.score_quality(quality.measure_texts(docs(spark, [None, "", " \n", "a\n\nb"])), model).collect()
    assert all(0 <= r.score <= 1 for r in odd) and len(odd) == 4


def test_token_ids_match_the_library_and_decode(spark):
    proto = sentencepiece_model_pb2.ModelProto.FromString(open(MODEL, "rb").read())
    proto.trainer_spec.model_type = 1  # score paths as a unigram vocabulary does
    library = SentencePieceProcessor(model_proto=proto.SerializeToString())
    rng = random.Random(5)
    alphabet = "abcdeinorst  .\n\té語𐍈"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 25))) for _ in range(300)]
    texts += ["Hello  world", " leading", "trailing ", "x" * 500]
    encoder = pieces.PieceEncoder(proto.SerializeToString(), remembered=50)
    score = lambda ids: sum(proto.pieces[i].score for i in ids)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert encoder.decode(ids) == text
        assert score(ids) == pytest.approx(score(library.nbest_encode(text, 1)[0]))
    found = pieces.encode_texts(docs(spark, [*texts, None, "", "a▁b"]), MODEL)
    assert [r.exact for r in found.orderBy("doc_id").collect()] == [True] * (len(texts) + 2) + [False]
    back = pieces.decode_tokens(found, MODEL).orderBy("doc_id").collect()
    assert [r.text for r in back] == [*texts, "", "", "a b"]


def test_mixing_meets_its_targets(spark):
    rows = [(i, "w " * (5 + i % 7), s) for i, s in enumerate(["a"] * 3000 + ["b"] * 600 + ["c"] * 300 + [None] * 900)]
    table = spark.createDataFrame([*rows, (9999, None, "a")], "doc_id long, text string, source string")
    used = mixing.mix_sources(table, repetition=3.0).cache()
    assert used.select("doc_id").distinct().count() == table.count()
    assert used.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 3
    shares = used.groupBy("source").agg((F.sum("tokens") / used.agg(F.sum("tokens")).first()[0]).alias("share"),
                                        F.first("weight").alias("weight")).collect()
    assert all(abs(r.share - r.weight) < 0.01 for r in shares)
    even = mixing.mix_sources(table, entropy=2.0, budget=8000).agg(F.sum("tokens"), F.min("weight")).first()
    assert abs(even[0] - 8000) < 400 and even[1] == pytest.approx(0.25, abs=0.01)
    ordered = mixing.mixed_documents(table, repetition=3.0)
    assert ordered.columns == table.columns and ordered.count() == used.count()
    assert mixing.mix_sources(table.limit(0), repetition=2.0).count() == 0


def test_training_order_survives_encoding(spark):
    table = spark.range(400).selectExpr("id as doc_id", "repeat('w ', 5 + id % 7) as text", "concat('s', id % 3) as source")
    encoded = corpus_pipeline.encode(spark, corpus_pipeline.balance_sources(spark, table, ""), "")
    expected = mixing.mix_sources(table, repetition=corpus_pipeline.REPETITION)
    order = lambda used: [tuple(r) for r in used.select("place", "doc_id").orderBy("place", "doc_id").collect()]
    assert order(encoded) == order(expected)


def test_fingerprints_estimate_likeness_and_containment(spark):
    rng = random.Random(2)
    page = " ".join(f"w{rng.randrange(9999)}" for _ in range(3000))
    book = page + " " + " ".join(f"v{rng.randrange(9999)}" for _ in range(27_000))
    texts = [page, book, page.upper(), "", None, "one two", "one three"]
    found = fingerprints.fingerprints(docs(spark, texts))
    a, b = found.select(F.col("doc_id").alias("a"), F.col("sketch").alias("x")), found.select(
        F.col("doc_id").alias("b"), F.col("sketch").alias("y"))
    x, y = F.col("x"), F.col("y")
    likes = {(r.a, r.b): r for r in a.crossJoin(b).select(
        "a", "b", fingerprints.likeness(x, y).alias("like"), fingerprints.containment(x, y).alias("held"),
        (fingerprints.merged(x, y)["hashes"] == y["hashes"]).alias("absorbed")).collect()}
    assert likes[0, 1].held > 0.99 and likes[0, 1].absorbed and abs(likes[0, 1].like - 0.1) < 0.04
    assert likes[0, 2].like == likes[3, 4].like == likes[5, 5].like == 1 and likes[5, 6].like == likes[0, 3].like == 0


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/en/x", "block"),
                                   ("b.org", "", "block"), ("b.org", "", "allow"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    urls = {"http://A.net/en/1?q=/": "a.net/en/", "https://www.a.net/en/xy#/": "a.net/en/x", "http://ba.net/en/": "net/",
            "http://a.net": None, "http://b.org?x": "b.org", "http://xb.org/": None, "b.org/": None, None: None, "": None,
            "http://" + "l." * 400 + "net/" + "d/" * 400: "net/"}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] * 2, "page_id long, url string")
    found = url_filters.judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(urls)
    for r in found:
        assert r.rule == list(urls.values())[r.page_id]
        assert r.verdict == {"net/": "block", "a.net/en/x": "block", "b.org": "block"}.get(r.rule, "allow")


PLAIN = {  # the patterns as usually written
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def confirmed(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data(spark):
    """All addresses and numbers here are made up for the test."""
    rng = random.Random(4)
    parts = ["a@b.c", "..", ".d@e.f", "@", "x", " ", "é", "1.2.3.4", ".5.6.7", "256", "4539 1488 0343 6467", "-", "+1 (555) 010-9999",
             "4539148803436467", "+", "7", "𐍈", "\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(600)]
    texts += [None, "1 " * 60_000, "a." * 60_000, "a@" + "b." * 60_000 + "c", "IBAN GB82 WEST 1234 5698 7654 32.", "GB83WEST12345698765432"]
    found = [r.spans for r in personal_data.find_personal_data(docs(spark, texts)).orderBy("doc_id").collect()]
    for text, spans in zip(texts[:601], found):
        expected = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if confirmed(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in spans if s.kind != "iban"] == expected
    assert [(s.kind, s.start, s.end) for s in found[-2]] == [("iban", 5, 32)] and not found[-1]
    assert [len(s) for s in found[601:604]] == [0, 0, 1]


def test_words_before_a_number_change_its_score(spark):
    texts = ["server 10.0.0.1", "see version 10.0.0.1"]
    found = personal_data.find_personal_data(docs(spark, texts)).orderBy("doc_id").collect()
    assert [[s.score for s in r.spans] for r in found] == [[0.6], [0.2]]


def test_positions_in_a_text_with_many_spans(spark):
    text = "é" + " at 10.0.0.1" * 3000
    (row,) = personal_data.find_personal_data(docs(spark, [text])).collect()
    assert [(s.start, s.end) for s in row.spans if s.kind == "ip"] == [(5 + 12 * k, 13 + 12 * k) for k in range(3000)]


def test_places_in_the_training_order_differ(spark):
    places = [r.place for r in mixing.mix_sources(spark.createDataFrame(
        [(i, f"text {i}", "a" if i % 3 else "b") for i in range(3000)], "doc_id long, text string, source string"),
        repetition=2.0).collect()]
    assert len(set(places)) == len(places) >= 3000


def test_unknown_languages_leave_the_corpus(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumns({"score": F.lit(7), "accepted": F.lit("x")})
    foreign = table.limit(5).withColumns({"text": F.lit("Все люди рождаются свободными и равными " * 9), "lang": F.lit(None).cast("string"),
                                          "doc_id": -1 - F.col("doc_id")})
    kept = corpus_pipeline.keep_known_languages(spark, table.unionByName(foreign), data_root)
    assert kept.columns == table.columns
    rows = kept.select("doc_id", "lang", "score", "accepted").collect()
    assert all(r.doc_id >= 0 and (r.score, r.accepted) == (7, "x") for r in rows) and len(rows) > 0.99 * table.count()
    given = {r.doc_id: r.lang for r in table.collect()}
    assert sum(given[r.doc_id] == r.lang for r in rows) > 0.97 * len(rows)
