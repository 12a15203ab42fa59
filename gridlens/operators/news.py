"""News analysis: training rows, TF-IDF, category classifier, grid risk.

TF-IDF is computed with DataFrame aggregations in long form (one row per
document and term) and, for the classifier, as MLlib vectors over a
vocabulary fitted on the training side. The inverse document frequency is
the smoothed ln((1 + n) / (1 + df)) + 1.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (CountVectorizerModel, ElementwiseProduct, IndexToString,
                                Normalizer, StringIndexer)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window, functions as F

from gridlens.config import (CLASSIFICATION_TASK, DEFAULT_CONFIG, NEWS_CATEGORY_RISK,
                             NEWS_CATEGORY_RISK_DEFAULT, NEWS_MODEL, NEWS_SEVERITY_MULTIPLIER,
                             NEWS_SEVERITY_MULTIPLIER_DEFAULT, RISK_STATUSES, GridConfig)
from gridlens.functions.text import news_message, tokens, unigrams_and_bigrams
from gridlens.functions.time import parse_iso_time
from gridlens.operators.grid import latest_per_key
from gridlens.operators.splits import holdout_split, sized_partitions

DOC_KEY = ("kafka_partition", "kafka_offset")


def news_training_set(decoded: DataFrame) -> DataFrame:
    """Joined text and defaulted labels; items with blank text are dropped."""
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("description", F.lit("")))
    return (decoded.withColumn("text", text)
            .filter(F.col("text").rlike(r"(?U)\S"))
            .select(*DOC_KEY, "title", "description", "text",
                    F.coalesce("category", F.lit("unknown")).alias("category"),
                    F.coalesce("district", F.lit("unknown")).alias("district"),
                    F.coalesce("severity", F.lit("low")).alias("severity"),
                    "language", parse_iso_time("timestamp").alias("event_time")))


def with_terms(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``terms``: lower-cased tokens followed by adjacent-token bigrams."""
    return docs.withColumn("terms", unigrams_and_bigrams(tokens(F.col(text_col))))


def term_counts(docs: DataFrame, key=DOC_KEY) -> DataFrame:
    """(document, term, tf) for every term occurring in a document."""
    return (with_terms(docs).select(*key, F.explode("terms").alias("term"))
            .groupBy(*key, "term").agg(F.count(F.lit(1)).alias("tf")))


def vocabulary(counts: DataFrame, size: int) -> DataFrame:
    """The ``size`` terms with most occurrences, ties by term code points.

    Term totals are aggregated in parallel; only the top ``size`` rows (a
    bounded set) are ordered in one place.
    """
    totals = counts.groupBy("term").agg(F.sum("tf").alias("total"))
    return totals.orderBy(F.col("total").desc(), F.col("term").asc()).limit(int(size))


def news_tfidf(docs: DataFrame, size: int = 3000, key=DOC_KEY) -> DataFrame:
    """TF-IDF weights in long form, L2-normalised per document."""
    docs = docs.dropDuplicates(list(key))
    counts = term_counts(docs, key)
    vocab = F.broadcast(vocabulary(counts, size).select("term"))
    n = docs.count()
    kept = counts.join(vocab, "term", "left_semi")
    df = kept.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.broadcast(df.select("term", (F.log((1.0 + n) / (1.0 + F.col("df"))) + 1.0).alias("idf")))
    raw = kept.join(idf, "term").withColumn("raw", F.col("tf") * F.col("idf"))
    norms = raw.groupBy(*key).agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return (raw.join(norms, list(key))
            .select(*key, "term", F.col("tf").cast("long").alias("tf"),
                    (F.col("raw") / F.col("norm")).alias("weight")))


def _lookup(mapping: dict, default: float, key: Column) -> Column:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(F.try_element_at(m, key), F.lit(float(default)))


def risk_score(category: Column, severity: Column) -> Column:
    """min(category base x severity multiplier, 1); exact, case-sensitive match."""
    base = _lookup(NEWS_CATEGORY_RISK, NEWS_CATEGORY_RISK_DEFAULT, category)
    mult = _lookup(NEWS_SEVERITY_MULTIPLIER, NEWS_SEVERITY_MULTIPLIER_DEFAULT, severity)
    return F.least(base * mult, F.lit(1.0))


def news_risk_scores(items: DataFrame, category_col: str = "category") -> DataFrame:
    return items.select(*DOC_KEY, "title", "district", F.col(category_col).alias("category"),
                        "severity", risk_score(F.col(category_col), F.col("severity")).alias("risk_score"))


def attach_grid_state(items: DataFrame, latest_state: DataFrame,
                      cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """Left-joins each item to its district's newest grid state."""
    state = latest_state.select(F.col("district").alias("_s_district"),
                                F.col("avg_voltage").alias("_s_avg_voltage"),
                                F.col("voltage_drop_count").alias("_s_drops"),
                                F.col("district_status").alias("_s_status"),
                                F.lit(True).alias("_s_matched"))
    j = items.join(state, items["district"] == state["_s_district"], "left")
    v, drops, status, matched = (F.col("_s_avg_voltage"), F.col("_s_drops"),
                                 F.col("_s_status"), F.col("_s_matched"))
    # NaN voltage is not below the threshold.
    low = (v < cfg.anomaly_voltage) & ~F.isnan(v)
    correlated = F.coalesce(matched & (F.coalesce(low, F.lit(False))
                                       | F.coalesce(drops > cfg.anomaly_drop_count, F.lit(False))
                                       | F.coalesce(status.isin(*RISK_STATUSES), F.lit(False))),
                            F.lit(False))
    return j.withColumns({
        "latest_avg_voltage": v,
        "latest_voltage_drop_count": F.coalesce(drops, F.lit(0)).cast("long"),
        "latest_district_status": F.coalesce(status, F.lit("unknown")),
        "correlated_with_physical_anomaly": correlated,
    }).drop("_s_district", "_s_avg_voltage", "_s_drops", "_s_status", "_s_matched")


def news_grid_correlation(items: DataFrame, latest_state: DataFrame,
                          cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    return attach_grid_state(items, latest_state, cfg).select(
        *DOC_KEY, "title", "district", "latest_avg_voltage", "latest_voltage_drop_count",
        "latest_district_status", "correlated_with_physical_anomaly")


def newest_first() -> Column:
    """Version order of a story: event time (null oldest), then broker position."""
    oldest = F.lit("0001-01-01 00:00:00").cast("timestamp")
    return F.struct(F.coalesce("event_time", oldest).alias("t"), F.col("kafka_partition"),
                    F.col("kafka_offset"))


def latest_news_reports(items: DataFrame) -> DataFrame:
    """The newest version of each story, identified by title and district."""
    return latest_per_key(items, ["title", "district"], newest_first()).select(
        "title", "district", "kafka_partition", "kafka_offset", "description", "text",
        "category", "severity", "language", "event_time")


def news_feed(reports: DataFrame, latest_state: DataFrame, n: int = 20,
              cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """The n newest reports with a one-line message and a warning level."""
    order = [F.col("event_time").desc_nulls_last(), F.col("kafka_partition").desc(),
             F.col("kafka_offset").desc()]
    top = reports.orderBy(*order).limit(int(n))
    scored = attach_grid_state(top.withColumn("risk_score", risk_score(F.col("category"),
                                                                        F.col("severity"))),
                               latest_state, cfg)
    # At most n rows are numbered.
    w = Window.orderBy(*order)
    return scored.select(
        F.row_number().over(w).cast("int").alias("position"), "title", "district", "category",
        "risk_score", "correlated_with_physical_anomaly",
        news_message(F.col("district"), F.col("category"), F.col("risk_score"),
                     F.col("title")).alias("message"),
        F.when(F.col("correlated_with_physical_anomaly"), "warning").otherwise("info").alias("level"))


# Classifier ----------------------------------------------------------------

@dataclass
class NewsClassifier:
    model: PipelineModel
    metrics: DataFrame


METRIC_SCHEMA = ("model_name string, task string, accuracy double, f1_score double, "
                 "total_rows bigint, train_rows bigint, test_rows bigint, "
                 "training_time_seconds double, inference_time_seconds double")


def fit_tfidf_classifier(train: DataFrame, cfg: GridConfig = DEFAULT_CONFIG) -> PipelineModel:
    """TF-IDF over a training-side vocabulary plus multinomial logistic
    regression with L2 penalty C = 1 (regParam = 1 / training rows)."""
    # Replayed copies of an item count once in the vocabulary and the document frequencies.
    once = train.dropDuplicates(list(DOC_KEY))
    docs = with_terms(once)
    counts = docs.select(*DOC_KEY, F.explode("terms").alias("term")).groupBy(*DOC_KEY, "term").count()
    counts = counts.withColumnRenamed("count", "tf")
    vocab_rows = vocabulary(counts, cfg.vocabulary_size).select("term").collect()
    vocab = [r["term"] for r in vocab_rows]
    n, n_docs = train.count(), once.count()
    dfs = dict(counts.join(F.broadcast(vocabulary(counts, cfg.vocabulary_size).select("term")),
                           "term", "left_semi")
               .groupBy("term").count().collect())
    idf = [math.log((1.0 + n_docs) / (1.0 + dfs.get(t, 0))) + 1.0 for t in vocab]
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="terms", outputCol="_tf")
    scale = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="_tfidf")
    norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol="features")
    labels = StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep").fit(train)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=1000, tol=1e-4,
                            regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False,
                            family="multinomial", predictionCol="_pred_ix")
    to_label = IndexToString(inputCol="_pred_ix", outputCol="predicted_category",
                             labels=labels.labels)
    stages = [cv, scale, norm, labels]
    staged = PipelineModel(stages=stages).transform(with_terms(train)).select("features", "label")
    staged = staged.persist()
    lr_model = lr.fit(staged)
    staged.unpersist()
    return PipelineModel(stages=[*stages, lr_model, to_label])


def classify(model: PipelineModel, items: DataFrame) -> DataFrame:
    return model.transform(with_terms(items))


def classification_metrics(scored: DataFrame, label: str = "category",
                           prediction: str = "predicted_category") -> tuple[float, float]:
    """Accuracy and support-weighted F1 over the categories."""
    pairs = scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("c"))
    actual = pairs.groupBy(F.col(label).alias("k")).agg(F.sum("c").alias("support"))
    predicted = pairs.groupBy(F.col(prediction).alias("k")).agg(F.sum("c").alias("pred"))
    hits = (pairs.filter(F.col(label) == F.col(prediction))
            .select(F.col(label).alias("k"), F.col("c").alias("tp")))
    per = (actual.join(predicted, "k", "full_outer").join(hits, "k", "left")
           .fillna(0, ["support", "pred", "tp"]))
    f1 = F.when(F.col("support") + F.col("pred") > 0,
                2.0 * F.col("tp") / (F.col("support") + F.col("pred"))).otherwise(0.0)
    row = per.agg(F.sum("tp").alias("tp"), F.sum("support").alias("n"),
                  F.sum(f1 * F.col("support")).alias("wf1")).first()
    n = row["n"] or 0
    if n == 0:
        return float("nan"), float("nan")
    return row["tp"] / n, row["wf1"] / n


def train_news_classifier(items: DataFrame, cfg: GridConfig = DEFAULT_CONFIG
                          ) -> NewsClassifier | None:
    """Readiness check, stratified seeded holdout, fit, and holdout metrics.

    Returns None when there are too few rows or categories.
    """
    spark = items.sparkSession
    own_cache = not items.is_cached  # a cache of the caller's stays
    items = items.persist() if own_cache else items
    stats = items.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("category").alias("k")).first()
    n, k = stats["n"], stats["k"]
    if n < cfg.news_min_rows or k < cfg.news_min_classes:
        if own_cache:
            items.unpersist()
        return None
    smallest = items.groupBy("category").count().agg(F.min("count")).first()[0]
    stratum = "category" if smallest >= 2 else None
    split = holdout_split(items, list(DOC_KEY), cfg.test_share, cfg.seed, stratum)
    split = sized_partitions(split, n).persist()
    train = split.filter(~F.col("is_test"))
    test = split.filter(F.col("is_test"))
    n_test = test.count()
    if own_cache:
        items.unpersist()
    t0 = time.perf_counter()
    model = fit_tfidf_classifier(train, cfg)
    t1 = time.perf_counter()
    accuracy, f1 = classification_metrics(classify(model, test))
    t2 = time.perf_counter()
    split.unpersist()
    metrics = spark.createDataFrame(
        [(NEWS_MODEL, CLASSIFICATION_TASK, accuracy, f1, n, n - n_test, n_test, t1 - t0, t2 - t1)],
        METRIC_SCHEMA)
    return NewsClassifier(model, metrics)


def analyze_news(items: DataFrame, model: PipelineModel, latest_state: DataFrame,
                 n: int = 100, now: Column | None = None, cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """Classifies the n newest items, scores their risk from the predicted
    category, relates them to the grid and keeps the newest per story."""
    stamp = now if now is not None else F.current_timestamp()
    order = [F.col("event_time").desc_nulls_last(), F.col("kafka_partition").desc(),
             F.col("kafka_offset").desc()]
    newest = items.orderBy(*order).limit(int(n))
    stories = latest_per_key(newest, ["title", "district"], newest_first())
    scored = classify(model, stories)
    scored = scored.withColumn("risk_score", risk_score(F.col("predicted_category"),
                                                        F.col("severity")))
    joined = attach_grid_state(scored, latest_state, cfg)
    return joined.select("title", "district", "description", "text",
                         F.col("category").alias("original_category"), "predicted_category",
                         "severity", "risk_score", "latest_avg_voltage",
                         "latest_voltage_drop_count", "latest_district_status",
                         "correlated_with_physical_anomaly", stamp.alias("analyzed_at"),
                         F.lit(cfg.analytics_source).alias("source"))
