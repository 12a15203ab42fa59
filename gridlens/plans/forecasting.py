"""Load forecasting jobs over a folder of tables.

``load_forecast_run`` is the batch job a scheduler calls: readiness check,
seeded holdout, three regressors, best by RMSE, next-cycle forecasts, and
scoring of earlier forecasts, writing each result to its store table. The
other functions are the read-side queries of those results; they score the
last-value stand-in forecasts (next cycle = this cycle) so that they run on
the history alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.config import BEST_MODEL_TASK, REGRESSION_TASK
from gridlens.operators import forecast, news
from gridlens.plans.inputs import GridInputs
from gridlens.session import new_work_dir
from gridlens.sources import decode, tables

DEFAULT_HISTORY_DISTRICT = "Haut Plateau"


def forecast_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = GridInputs(spark, data_dir)
    return forecast.forecast_training_set(inp.district_totals, cfg=inp.cfg)


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = GridInputs(spark, data_dir)
    rows = forecast.forecast_training_set(inp.district_totals, cfg=inp.cfg)
    items = news.news_training_set(decode.decode_news(inp.news_messages))
    return forecast.training_readiness(rows, items, inp.cfg)


def store_model_metrics(spark: SparkSession, store: str, metrics: DataFrame) -> None:
    """Appends the run's metric rows to the history and replaces the current
    best-model row (keyed by task)."""
    now = F.current_timestamp()
    (metrics.drop("is_best").withColumn("created_at", now)
     .write.mode("append").parquet(f"{store}/ml_model_metrics"))
    best = (metrics.filter(F.col("is_best"))
            .select(F.lit(BEST_MODEL_TASK).alias("task"),
                    F.col("model_name").alias("best_model_name"), "mae", "rmse", "r2_score",
                    now.alias("updated_at")))
    tables.write_keyed_table(spark, f"{store}/ml_best_model", best, ["task"], "task")


def forecast_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains the three regressors, stores their metrics (history and the
    current best) and returns this run's rows."""
    inp = GridInputs(spark, data_dir)
    rows = forecast.forecast_training_set(inp.district_totals, cfg=inp.cfg)
    metrics = forecast.train_forecast_models(rows, inp.cfg).metrics.persist()
    if not metrics.isEmpty():
        store_model_metrics(spark, new_work_dir(spark, "forecast_metrics"), metrics)
    return metrics


def _stand_in_comparisons(inp: GridInputs) -> DataFrame:
    totals = inp.district_totals
    return forecast.compare_predictions(forecast.last_value_forecasts(totals), totals)


COMPARISON_COLUMNS = ("cycle_id", "district", "zone_type", "actual_consumption",
                      "predicted_consumption", "absolute_error", "percentage_error")


def store_comparisons(spark: SparkSession, store: str, comparisons: DataFrame,
                      source: str) -> DataFrame:
    """Upserts comparisons by (cycle, district) and returns the stored table."""
    stamped = (comparisons.withColumn("compared_at", F.current_timestamp())
               .withColumn("source", F.lit(source)))
    path = f"{store}/ml_prediction_comparisons"
    tables.write_keyed_table(spark, path, stamped, ["cycle_id", "district"], "cycle_id")
    # No comparison yet (a first run) leaves no table: an empty frame then.
    return tables.read_table(spark, path, stamped.schema)


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the stand-in forecasts against actual load, upserts the
    comparisons and returns them as stored."""
    inp = GridInputs(spark, data_dir)
    stored = store_comparisons(spark, new_work_dir(spark, "comparisons"),
                               _stand_in_comparisons(inp), inp.cfg.analytics_source)
    return stored.select(*COMPARISON_COLUMNS)


def forecast_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_error_summary(_stand_in_comparisons(GridInputs(spark, data_dir)))


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = GridInputs(spark, data_dir)
    return forecast.latest_predictions(forecast.last_value_forecasts(inp.district_totals))


def latest_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.latest_prediction_error(_stand_in_comparisons(GridInputs(spark, data_dir)))


def prediction_history(spark: SparkSession, data_dir: str,
                       district: str = DEFAULT_HISTORY_DISTRICT) -> DataFrame:
    return forecast.prediction_history(_stand_in_comparisons(GridInputs(spark, data_dir)), district)


def run_forecast(inp: GridInputs, store: str) -> DataFrame:
    """The forecasting job over ``inp``, writing its tables below ``store``.

    Appends the metric history, stores the current best model row, upserts
    the forecasts by (predicted cycle, district) and the comparisons of all
    stored forecasts with actuals by (cycle, district). Returns the new
    forecasts; none when the history is too short to train.
    """
    spark = inp.spark
    totals = inp.district_totals.persist()
    rows = forecast.forecast_training_set(totals, cfg=inp.cfg)
    trained = forecast.train_forecast_models(rows, inp.cfg)
    if trained.best_model is None:
        totals.unpersist()
        return spark.createDataFrame([], (
            "predicted_cycle_id int, district string, based_on_cycle_id int, zone_type string, "
            "predicted_consumption double, latest_real_consumption double, avg_voltage double, "
            "avg_current double, total_meters bigint, prediction_generated_at timestamp, "
            "source string"))
    store_model_metrics(spark, store, trained.metrics)
    predictions = forecast.forecast_next_cycle(totals, trained.best_model, cfg=inp.cfg)
    tables.write_keyed_table(spark, f"{store}/ml_predictions", predictions,
                             ["predicted_cycle_id", "district"], "predicted_cycle_id")
    stored = tables.read_table(spark, f"{store}/ml_predictions")
    store_comparisons(spark, store, forecast.compare_predictions(stored, totals),
                      inp.cfg.analytics_source)
    newest = tables.read_table(spark, f"{store}/ml_predictions").agg(
        F.max("predicted_cycle_id")).first()[0]
    totals.unpersist()
    return (tables.read_table(spark, f"{store}/ml_predictions")
            .filter(F.col("predicted_cycle_id") == newest).select(*predictions.columns))


def load_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains, forecasts and scores over the folder's whole meter history."""
    inp = GridInputs(spark, data_dir)
    return run_forecast(inp, new_work_dir(spark, "forecast_store"))


__all__ = ["forecast_training_set", "training_readiness", "forecast_model_metrics",
           "forecast_comparison", "forecast_error_summary", "latest_predictions",
           "latest_prediction_error", "prediction_history", "load_forecast_run",
           "run_forecast", "REGRESSION_TASK"]
