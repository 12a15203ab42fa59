"""News analysis jobs over a folder of tables.

``news_analysis_run`` is the batch job: readiness check, stratified seeded
holdout, TF-IDF + logistic regression, metrics, then classification of the
newest items with risk and grid correlation, upserted by (title, district).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.operators import grid, news
from gridlens.plans.inputs import GridInputs
from gridlens.session import checkpoint_root, new_work_dir
from gridlens.sources import decode, tables


def _items(inp: GridInputs) -> DataFrame:
    return news.news_training_set(decode.decode_news(inp.news_messages))


def _state(inp: GridInputs) -> DataFrame:
    return grid.latest_district_state(inp.district_totals)


def news_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return _items(GridInputs(spark, data_dir))


def news_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = GridInputs(spark, data_dir)
    return news.news_tfidf(_items(inp), inp.cfg.vocabulary_size)


def store_news_metrics(spark: SparkSession, store: str, metrics: DataFrame) -> None:
    """Upserts the classifier's metrics row by task."""
    tables.write_keyed_table(spark, f"{store}/nlp_model_metrics",
                             metrics.withColumn("updated_at", F.current_timestamp()),
                             ["task"], "task")


def news_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains the classifier, upserts its metrics by task and returns them."""
    inp = GridInputs(spark, data_dir)
    trained = news.train_news_classifier(_items(inp), inp.cfg)
    if trained is None:
        return spark.createDataFrame([], news.METRIC_SCHEMA)
    store_news_metrics(spark, new_work_dir(spark, "news_metrics"), trained.metrics)
    return trained.metrics


def news_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.news_risk_scores(_items(GridInputs(spark, data_dir)))


def news_grid_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = GridInputs(spark, data_dir)
    return news.news_grid_correlation(_items(inp), _state(inp), inp.cfg)


def latest_news_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.latest_news_reports(_items(GridInputs(spark, data_dir)))


def news_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = GridInputs(spark, data_dir)
    return news.news_feed(news.latest_news_reports(_items(inp)), _state(inp),
                          inp.cfg.news_feed_rows, inp.cfg)


def run_news_analysis(inp: GridInputs, store: str) -> DataFrame:
    """The news job over ``inp``, writing its tables below ``store``.

    Upserts the metrics row by task and the analysed reports by (title,
    district) into hash-bucketed partitions. Returns this run's reports;
    none when there are too few items or categories.
    """
    spark = inp.spark
    checkpoint_root(spark)
    items = _items(inp).persist()
    trained = news.train_news_classifier(items, inp.cfg)
    if trained is None:
        items.unpersist()
        return spark.createDataFrame([], (
            "title string, district string, description string, text string, "
            "original_category string, predicted_category string, severity string, "
            "risk_score double, latest_avg_voltage double, latest_voltage_drop_count bigint, "
            "latest_district_status string, correlated_with_physical_anomaly boolean, "
            "analyzed_at timestamp, source string"))
    store_news_metrics(spark, store, trained.metrics)
    reports = news.analyze_news(items, trained.model, _state(inp), inp.cfg.news_scoring_rows,
                                cfg=inp.cfg).checkpoint()  # what is stored is what is returned
    keys = ["title", "district"]
    bucketed = reports.withColumn("bucket", tables.key_bucket(keys))
    tables.write_keyed_table(spark, f"{store}/nlp_reports", bucketed, keys, "bucket")
    items.unpersist()
    return reports


def news_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = GridInputs(spark, data_dir)
    return run_news_analysis(inp, new_work_dir(spark, "news_store"))


__all__ = ["news_training_set", "news_tfidf", "news_classifier_metrics", "news_risk_scores",
           "news_grid_correlation", "latest_news_reports", "news_feed", "news_analysis_run",
           "run_news_analysis"]
