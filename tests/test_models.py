"""TF-IDF against a plain-Python computation, and model invariants."""

import math
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG
from gridlens.operators import forecast, news
from gridlens.operators.splits import holdout_split, seeded_hash
from gridlens.plans.inputs import GridInputs
from gridlens.sources import decode

TOKEN = regex.compile(r"[\p{L}\p{N}_]{2,}")


def items(spark, folder):
    return news.news_training_set(decode.decode_news(GridInputs(spark, folder).news_messages))


def test_tfidf_matches_plain_computation(spark, odd_dir):
    docs = {(r.kafka_partition, r.kafka_offset): r.text for r in items(spark, odd_dir).collect()}
    terms = {}
    for k, text in docs.items():
        toks = TOKEN.findall(text.lower())
        terms[k] = Counter(toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])])
    total = Counter()
    for c in terms.values():
        total.update(c)
    vocab = {t for t, _ in sorted(total.items(), key=lambda kv: (-kv[1], kv[0]))[:3000]}
    n = len(docs)
    df = Counter(t for c in terms.values() for t in c if t in vocab)
    want = {}
    for k, c in terms.items():
        raw = {t: tf * (math.log((1 + n) / (1 + df[t])) + 1) for t, tf in c.items() if t in vocab}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            want[(k[0], k[1], t)] = (c[t], v / norm)
    got = {(r.kafka_partition, r.kafka_offset, r.term): (r.tf, r.weight)
           for r in news.news_tfidf(items(spark, odd_dir)).collect()}
    assert set(got) == set(want)
    for key, (tf, w) in want.items():
        assert got[key][0] == tf and abs(got[key][1] - w) < 1e-9


def test_risk_scores_and_defaults(spark):
    rows = [(0, 1, "t", "d", "incident", "high"), (0, 2, "t", "d", "odd", "critical"),
            (0, 3, "t", "d", "maintenance", "High"), (0, 4, "t", "d", "normal_news", "low")]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, title string, "
                                     "district string, category string, severity string")
    got = [round(r.risk_score, 6) for r in news.news_risk_scores(df).orderBy("kafka_offset").collect()]
    assert got == [0.95, 0.15, 0.35, 0.04]


def test_holdout_split_is_exact_and_disjoint(spark):
    df = spark.range(0, 1001).withColumn("c", (F.col("id") % 3).cast("string"))
    split = holdout_split(df, ["id"], 0.25, 42).collect()
    assert sum(r.is_test for r in split) == math.ceil(0.25 * 1001)
    strat = holdout_split(df, ["id"], 0.25, 42, "c").collect()
    by = Counter((r.c, r.is_test) for r in strat)
    for c in "012":
        n = by[(c, True)] + by[(c, False)]
        assert by[(c, True)] == round(0.25 * n)
    assert sorted(holdout_split(df, ["id"], 0.25, 42).collect()) == sorted(split)


@pytest.mark.parametrize("buckets", [1, 3, 1 << 16])
def test_holdout_split_takes_the_smallest_hashes_at_any_bucket_size(spark, buckets):
    # 90 keys, every third of them delivered twice, and strata of 1, 2 and many rows, one without a name.
    keys = [(i, None if i > 60 else "big" if i > 3 else "two" if i > 1 else "one") for i in range(1, 91)]
    rows = keys + [k for k in keys if k[0] % 3 == 0 and k[0] > 3]
    df = spark.createDataFrame(rows, "id long, c string")
    hashes = {r.id: r.h for r in df.select("id", seeded_hash(["id"], 7).alias("h")).collect()}
    for stratum in (None, "c"):
        split = holdout_split(df, ["id"], 0.3, 7, stratum, buckets=buckets).collect()
        assert sorted((r.id, str(r.c)) for r in split) == sorted((i, str(c)) for i, c in rows)
        for name in {c for _, c in rows} if stratum else {0}:
            part = [r for r in split if not stratum or r.c == name]
            n = len(part)
            k = 0 if n < 2 else min(max(1, round(0.3 * n) if stratum else math.ceil(0.3 * n)), n - 1)
            ordered = sorted(hashes[r.id] for r in part)
            assert all(r.is_test == (k > 0 and hashes[r.id] <= ordered[k - 1]) for r in part)


def test_linear_signal_is_recovered_and_chosen(spark):
    # Made-up district history whose load is an exact linear function.
    rows = []
    for c in range(1, 41):
        for d in ("A", "B"):
            v, i, m = 210.0 + (c * 7) % 20, 2.0 + (c * 3) % 5, 10 + c % 4
            rows.append((c, d, "Residential", 0.5 * v + 3.0 * i + 2.0 * m, v, i, m, 0, 0, 0, 0))
    train = spark.createDataFrame(rows, ", ".join(
        f"{n} {t}" for n, t in [("cycle_id", "int"), ("district", "string"), ("zone_type", "string"),
                                ("total_energy_consumption", "double"), ("avg_voltage", "double"),
                                ("avg_current", "double"), ("total_meters", "bigint"),
                                ("overload_count", "bigint"), ("voltage_drop_count", "bigint"),
                                ("hour", "int"), ("dayofweek", "int")]))
    trained = forecast.train_forecast_models(train, DEFAULT_CONFIG, forest_depth=5)
    metrics = {r.model_name: r for r in trained.metrics.collect()}
    # Targets are about 130; district and zone one-hots are collinear, so the
    # solver falls back to an iterative method that stops near, not at, zero.
    assert metrics["linear_regression"].rmse < 1e-6 * 130 * 10
    assert trained.best_name == "linear_regression"
    for r in metrics.values():
        assert r.rmse >= r.mae >= 0 and r.r2_score <= 1
        assert r.train_rows + r.test_rows == 80 and r.test_rows == 20


def test_forecast_run_invariants(spark, small_dir):
    inp = GridInputs(spark, small_dir)
    totals = inp.district_totals.persist()
    rows = forecast.forecast_training_set(totals)
    trained = forecast.train_forecast_models(rows, forest_depth=5)
    assert sum(r.is_best for r in trained.metrics.collect()) == 1
    out = forecast.forecast_next_cycle(totals, trained.best_model).collect()
    top = totals.agg(F.max("cycle_id")).first()[0]
    assert {r.predicted_cycle_id for r in out} == {top + 1}
    assert len(out) == totals.select("district").distinct().count()
    assert all(r.predicted_consumption >= 0 for r in out)


def test_too_few_rows_skip_training(spark, small_dir):
    rows = forecast.forecast_training_set(GridInputs(spark, small_dir).district_totals).limit(35)
    assert forecast.train_forecast_models(rows).metrics.count() == 0
    few = items(spark, small_dir).limit(9)
    assert news.train_news_classifier(few) is None


def test_news_classifier_beats_majority(spark, odd_dir):
    data = items(spark, odd_dir)
    trained = news.train_news_classifier(data)
    m = trained.metrics.first()
    majority = data.groupBy("category").count().agg(F.max("count")).first()[0] / data.count()
    assert 0 <= m.f1_score <= 1 and m.accuracy > majority
    assert m.train_rows + m.test_rows == m.total_rows == data.count()
