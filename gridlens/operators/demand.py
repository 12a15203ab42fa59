"""Stored load forecasts: how good they were, and whom to curtail before a saturation they announce."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# The share of its limit to which a concentrator's load is brought back.
SAFE_SHARE = 0.8


def newest_forecasts(forecasts: DataFrame, *key: str) -> DataFrame:
    """The forecast of each key that was made last, with all its columns."""
    made = F.struct("prediction_generated_at", "forecast_id")
    return forecasts.groupBy(*key).agg(F.max_by(F.struct(*forecasts.columns), made).alias("f")).select("f.*")


def forecast_skill_report(forecasts: DataFrame, totals: DataFrame) -> DataFrame:
    """Errors of each model's stored forecasts against the actual load, per district.

    A district's forecast is the sum over its concentrators. ``totals`` has one
    row per cycle and district.
    """
    newest = newest_forecasts(forecasts, "model_name", "predicted_cycle_id", "district", "concentrator_id")
    expected = newest.groupBy("model_name", "district", F.col("predicted_cycle_id").alias("cycle_id")).agg(
        F.sum("predicted_consumption").alias("forecast"))
    actual = F.col("total_energy_consumption")
    compared = expected.join(totals.select("cycle_id", "district", "total_energy_consumption"), ["cycle_id", "district"])
    error = F.col("forecast") - actual
    return compared.filter(actual.isNotNull()).groupBy("model_name", "district").agg(
        F.count(F.lit(1)).alias("compared_cycles"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.when(actual == 0, 0.0).otherwise(F.abs(error) / actual * 100)).alias("mape"), F.avg(error).alias("bias"))


def demand_response_plan(forecasts: DataFrame, concentrators: DataFrame, measured: DataFrame) -> DataFrame:
    """Which meters to curtail, in order, until each concentrator's expected load is safe again.

    ``forecasts`` are those of one model, ``concentrators`` the concentrator
    totals with their saturation threshold, and ``measured`` has one reading per
    meter and cycle. The largest consumers of the cycle that a forecast is based
    on are called first. Meters of one concentrator are ordered in one task;
    their number is bounded by what such a device serves.
    """
    limits = concentrators.groupBy(F.col("cycle_id").alias("based_on_cycle_id"), "concentrator_id").agg(
        F.sum("saturation_threshold").alias("limit"))
    newest = newest_forecasts(forecasts, "predicted_cycle_id", "concentrator_id")
    expected, safe = F.col("predicted_consumption"), F.col("limit") * SAFE_SHARE
    # NaN counts as larger than any number.
    at_risk = newest.join(limits, ["based_on_cycle_id", "concentrator_id"]).filter(
        ~F.isnan(expected) & ~F.isnan("limit") & (expected > safe)).select(
        "predicted_cycle_id", "based_on_cycle_id", "concentrator_id", expected.alias("expected"), safe.alias("safe"))
    consumers = measured.filter("energy_consumption > 0").select(
        F.col("cycle_id").alias("based_on_cycle_id"), "concentrator_id", "meter_id",
        F.col("energy_consumption").alias("expected_relief"))
    order = Window.partitionBy("predicted_cycle_id", "concentrator_id").orderBy(F.desc("expected_relief"), "meter_id")
    relief = F.sum("expected_relief").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    called = at_risk.join(consumers, ["based_on_cycle_id", "concentrator_id"]).withColumns({
        "call_order": F.row_number().over(order), "remaining_load": F.col("expected") - relief})
    before = F.lag("remaining_load").over(order)
    return called.withColumn("load_before", F.coalesce(before, "expected")).filter("load_before > safe").select(
        "predicted_cycle_id", "concentrator_id", "call_order", "meter_id", "expected_relief", "remaining_load")
