"""Next-cycle load forecasting per district with MLlib.

The training rows are the district history (one row per cycle and
district). Three regressors are fitted on one seeded holdout split, the one
with the lowest holdout RMSE forecasts each district's next cycle, and
earlier forecasts are scored against the load that actually arrived.

Holdout R² is not forecast skill: the features include the cycle's own
voltage, current and meter count, which nearly determine its load. The
comparison of forecasts with actuals measures the real skill.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window, functions as F

from gridlens.config import (CLASSIFICATION_TASK, DEFAULT_CONFIG, REGRESSION_MODELS,
                             REGRESSION_TASK, GridConfig)
from gridlens.functions.coerce import nan_to_null, number_or
from gridlens.functions.time import time_features
from gridlens.operators.grid import latest_district_state, latest_per_key
from gridlens.operators.splits import holdout_split, sized_partitions
from gridlens.session import checkpoint_root

TARGET = "total_energy_consumption"
NUMERIC_FEATURES = ("cycle_id", "avg_voltage", "avg_current", "total_meters", "overload_count",
                    "voltage_drop_count", "hour", "dayofweek")


def forecast_training_set(totals: DataFrame, time_col: str = "processed_at",
                          cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned district history with calendar features; rows without a
    usable target are dropped."""
    hour, weekday = time_features(time_col)
    return (totals.filter(nan_to_null(TARGET).isNotNull())
            .select("cycle_id", "district",
                    F.coalesce("zone_type", F.lit("unknown")).alias("zone_type"),
                    F.col(TARGET),
                    number_or("avg_voltage", cfg.default_voltage).alias("avg_voltage"),
                    number_or("avg_current", 0.0).alias("avg_current"),
                    F.coalesce("total_meters", F.lit(0)).cast("long").alias("total_meters"),
                    F.coalesce("overload_count", F.lit(0)).cast("long").alias("overload_count"),
                    F.coalesce("voltage_drop_count", F.lit(0)).cast("long").alias("voltage_drop_count"),
                    hour.alias("hour"), weekday.alias("dayofweek")))


def feature_stages():
    """One-hot district and zone (unseen values give all zeros) plus the
    numeric features, assembled into ``features``."""
    indexer = StringIndexer(inputCols=["district", "zone_type"],
                            outputCols=["_district_ix", "_zone_ix"], handleInvalid="keep")
    # The extra 'unseen' index is the dropped last category, so unseen -> zeros.
    encoder = OneHotEncoder(inputCols=["_district_ix", "_zone_ix"],
                            outputCols=["_district_vec", "_zone_vec"], dropLast=True,
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["_district_vec", "_zone_vec", *NUMERIC_FEATURES],
                                outputCol="features", handleInvalid="keep")
    return [indexer, encoder, assembler]


def regressors(cfg: GridConfig = DEFAULT_CONFIG, forest_depth: int = 12) -> dict:
    """The three models compared: least squares with intercept, an 80-tree
    forest on all features, and 100-stage depth-3 boosting at rate 0.1."""
    common = dict(featuresCol="features", labelCol=TARGET, predictionCol="prediction")
    return {
        "linear_regression": LinearRegression(regParam=0.0, elasticNetParam=0.0,
                                              fitIntercept=True, standardization=True, **common),
        "random_forest": RandomForestRegressor(numTrees=80, featureSubsetStrategy="all",
                                               maxDepth=forest_depth, seed=cfg.seed,
                                               checkpointInterval=10, **common),
        "gradient_boosting": GBTRegressor(maxIter=100, maxDepth=3, stepSize=0.1,
                                          seed=cfg.seed, checkpointInterval=10, **common),
    }


def regression_metrics(scored: DataFrame, label: str = TARGET,
                       prediction: str = "prediction") -> dict:
    """MAE, RMSE and R² of a scored frame, in one aggregation."""
    err = F.col(label) - F.col(prediction)
    row = scored.agg(F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
                     F.sum(err * err).alias("sse"), F.var_pop(label).alias("variance"),
                     F.count(F.lit(1)).alias("n")).first()
    n = row["n"] or 0
    if n == 0:
        return {"mae": None, "rmse": None, "r2_score": None}
    sst = n * (row["variance"] or 0.0)
    r2 = 1.0 - row["sse"] / sst if sst > 0 else float("nan")
    return {"mae": row["mae"], "rmse": (row["mse"] or 0.0) ** 0.5, "r2_score": r2}


@dataclass
class ForecastModels:
    metrics: DataFrame
    best_name: str | None
    best_model: PipelineModel | None


def _metric_schema() -> str:
    return ("model_name string, task string, mae double, rmse double, r2_score double, "
            "train_rows bigint, test_rows bigint, training_time_seconds double, "
            "inference_time_seconds double, is_best boolean")


def split_training_set(training: DataFrame, cfg: GridConfig = DEFAULT_CONFIG) -> tuple[DataFrame, int]:
    n = training.count()
    share = cfg.small_test_share if n < cfg.small_set_rows else cfg.test_share
    return holdout_split(training, ["cycle_id", "district"], share, cfg.seed), n


def train_forecast_models(training: DataFrame, cfg: GridConfig = DEFAULT_CONFIG,
                          forest_depth: int = 12) -> ForecastModels:
    """Fits the three regressors on one holdout split and reports each.

    Returns no metric rows when the training set has fewer rows than the
    readiness floor. Fitting and scoring are timed separately.
    """
    spark = training.sparkSession
    # Tree ensembles checkpoint their lineage every 10 iterations into the
    # session's checkpoint folder, so a lost executor does not replay them.
    checkpoint_root(spark)
    training = training.persist()
    split, n = split_training_set(training, cfg)
    if n < cfg.forecast_min_rows:
        training.unpersist()
        return ForecastModels(spark.createDataFrame([], _metric_schema()), None, None)
    split = sized_partitions(split, n).persist()
    train = split.filter(~F.col("is_test"))
    test = split.filter(F.col("is_test"))
    n_test = test.count()
    training.unpersist()

    def fit(item):
        name, estimator = item
        t0 = time.perf_counter()
        model = Pipeline(stages=[*feature_stages(), estimator]).fit(train)
        t1 = time.perf_counter()
        m = regression_metrics(model.transform(test))
        t2 = time.perf_counter()
        return name, model, (name, REGRESSION_TASK, m["mae"], m["rmse"], m["r2_score"],
                             n - n_test, n_test, t1 - t0, t2 - t1)

    # The three fits are independent Spark jobs; they run side by side.
    with ThreadPoolExecutor(max_workers=3) as pool:
        results = list(pool.map(fit, regressors(cfg, forest_depth).items()))
    split.unpersist()
    models = {name: model for name, model, _ in results}
    rows = [row for _, _, row in results]
    order = {name: i for i, name in enumerate(REGRESSION_MODELS)}

    def rank(r):
        rmse = r[3]
        bad = rmse is None or rmse != rmse
        return (bad, rmse if not bad else 0.0, order[r[0]])

    best = min(rows, key=rank)[0]
    metrics = spark.createDataFrame([(*r, r[0] == best) for r in rows], _metric_schema())
    return ForecastModels(metrics, best, models[best])


def forecast_next_cycle(totals: DataFrame, model: PipelineModel, time_col: str = "processed_at",
                        now: Column | None = None, cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each district's next-cycle load from its latest row.

    The predicted cycle is the highest cycle of the history + 1 for every
    district; the features are those of the district's latest row with the
    cycle set to the predicted one. Forecasts are never negative.
    """
    stamp = now if now is not None else F.current_timestamp()
    latest = latest_district_state(totals)
    top = totals.agg(F.max("cycle_id")).first()[0]
    next_cycle = F.lit(None if top is None else int(top) + 1).cast("int")
    hour, weekday = time_features(time_col)
    rows = latest.select(
        next_cycle.alias("cycle_id"), "district",
        F.coalesce("zone_type", F.lit("unknown")).alias("_zone"),
        number_or("avg_voltage", cfg.default_voltage).alias("_avg_voltage"),
        number_or("avg_current", 0.0).alias("_avg_current"),
        F.coalesce("total_meters", F.lit(0)).cast("long").alias("_total_meters"),
        F.coalesce("overload_count", F.lit(0)).cast("long").alias("overload_count"),
        F.coalesce("voltage_drop_count", F.lit(0)).cast("long").alias("voltage_drop_count"),
        hour.alias("hour"), weekday.alias("dayofweek"),
        F.col("cycle_id").alias("based_on_cycle_id"), "zone_type",
        F.col(TARGET).alias("latest_real_consumption"), "avg_voltage", "avg_current",
        "total_meters")
    features = rows.withColumnsRenamed({"zone_type": "_zone_type_raw", "_zone": "zone_type",
                                        "avg_voltage": "_v", "_avg_voltage": "avg_voltage",
                                        "avg_current": "_c", "_avg_current": "avg_current",
                                        "total_meters": "_m", "_total_meters": "total_meters"})
    scored = model.transform(features)
    return scored.select(
        F.col("cycle_id").alias("predicted_cycle_id"), "district", "based_on_cycle_id",
        F.col("_zone_type_raw").alias("zone_type"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_consumption"),
        "latest_real_consumption", F.col("_v").alias("avg_voltage"),
        F.col("_c").alias("avg_current"), F.col("_m").alias("total_meters"),
        stamp.alias("prediction_generated_at"), F.lit(cfg.analytics_source).alias("source"))


def last_value_forecasts(totals: DataFrame) -> DataFrame:
    """Stand-in forecasts: next cycle's load equals this cycle's load."""
    return totals.select((F.col("cycle_id") + 1).cast("int").alias("predicted_cycle_id"),
                         "district", F.col(TARGET).alias("predicted_consumption"))


def compare_predictions(predictions: DataFrame, totals: DataFrame) -> DataFrame:
    """Forecasts matched to the actual load of their cycle and district."""
    actual = totals.select("cycle_id", "district", "zone_type",
                           F.col(TARGET).alias("actual_consumption"))
    j = predictions.select(F.col("predicted_cycle_id").alias("cycle_id"), "district",
                           "predicted_consumption").join(actual, ["cycle_id", "district"])
    err = F.abs(F.col("actual_consumption") - F.col("predicted_consumption"))
    return j.select("cycle_id", "district", "zone_type", "actual_consumption",
                    "predicted_consumption", err.alias("absolute_error"),
                    F.when(F.col("actual_consumption") == 0, F.lit(0.0))
                    .otherwise(F.try_divide(err, F.col("actual_consumption")) * 100.0)
                    .alias("percentage_error"))


def forecast_error_summary(comparisons: DataFrame) -> DataFrame:
    diff = F.col("actual_consumption") - F.col("predicted_consumption")
    return comparisons.groupBy("district").agg(
        F.count(F.lit(1)).alias("compared_cycles"),
        F.avg("absolute_error").alias("mae"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
        F.avg("percentage_error").alias("mape"),
        F.sum("actual_consumption").alias("total_actual"),
        F.max("cycle_id").cast("int").alias("last_cycle_id"))


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Forecasts of the newest forecast cycle, largest first."""
    top = F.broadcast(predictions.agg(F.max("predicted_cycle_id").alias("_top")))
    rows = predictions.join(top, predictions["predicted_cycle_id"] == top["_top"]).drop("_top")
    # One cycle's forecasts: at most one row per district.
    w = Window.orderBy(F.col("predicted_consumption").desc(), F.col("district").asc())
    return rows.select(F.row_number().over(w).cast("int").alias("position"),
                       "predicted_cycle_id",
                       (F.col("predicted_cycle_id") - 1).cast("int").alias("based_on_cycle_id"),
                       "district", "predicted_consumption")


def latest_prediction_error(comparisons: DataFrame) -> DataFrame:
    return latest_per_key(comparisons, ["district"], F.col("cycle_id")).select(*comparisons.columns)


def prediction_history(comparisons: DataFrame, district: str) -> DataFrame:
    rows = comparisons.filter(F.col("district") == district)
    w = Window.orderBy("cycle_id")
    return rows.select(F.row_number().over(w).cast("int").alias("position"), "cycle_id", "district",
                       "actual_consumption", "predicted_consumption", "absolute_error",
                       "percentage_error")


def training_readiness(forecast_rows: DataFrame, news_rows: DataFrame,
                       cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whether each model has enough rows (and classes) to be trained."""
    f = forecast_rows.agg(F.lit(REGRESSION_TASK).alias("task"),
                          F.count(F.lit(1)).alias("row_count"),
                          F.lit(None).cast("long").alias("class_count"))
    f = f.withColumn("ready", F.col("row_count") >= cfg.forecast_min_rows)
    n = news_rows.agg(F.lit(CLASSIFICATION_TASK).alias("task"),
                      F.count(F.lit(1)).alias("row_count"),
                      F.count_distinct("category").cast("long").alias("class_count"))
    n = n.withColumn("ready", (F.col("row_count") >= cfg.news_min_rows)
                     & (F.col("class_count") >= cfg.news_min_classes))
    return f.unionByName(n)
