"""Jobs about customers and their demand: statements, suspects, shared figures and curtailment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.config import BEST_MODEL_TASK
from gridlens.operators import customers, demand, meters
from gridlens.plans.inputs import GridInputs


def anonymous_load_release(spark: SparkSession, data_dir: str, least_meters: int = 50) -> DataFrame:
    """Load figures for sharing, none of which covers fewer than ``least_meters`` meters."""
    inp = GridInputs(spark, data_dir)
    measured = meters.measured_readings(inp.delivered_readings, inp.cfg, "distributor_id", "district", "zone_type")
    return customers.anonymous_load_release(measured, least_meters)


def customer_usage_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's hourly consumption, compared with the mean of the district."""
    inp = GridInputs(spark, data_dir)
    readings = inp.stored(inp.delivered_readings.select(
        "meter_id", "cycle_id", "district", "energy_consumption", "kafka_timestamp", "kafka_partition", "kafka_offset"))
    curve = meters.meter_load_curve(readings, inp.cfg)
    return customers.customer_usage_statement(curve, customers.usual_districts(readings), inp.cfg)


def meter_tampering_suspects(spark: SparkSession, data_dir: str, least_cycles: int = 8) -> DataFrame:
    """Meters by the lasting fall of their consumption against their neighbours'."""
    inp = GridInputs(spark, data_dir)
    return customers.meter_tampering_suspects(
        meters.measured_readings(inp.delivered_readings, inp.cfg, "district"), least_cycles)


def forecast_skill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model's stored forecasts were from the actual load, per district."""
    inp = GridInputs(spark, data_dir)
    return demand.forecast_skill_report(inp.load_forecasts, inp.district_totals)


def demand_response_plan(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """The largest consumers to curtail before a forecast saturation.

    Uses the forecasts of ``model``, by default of the one last found best.
    """
    inp = GridInputs(spark, data_dir)
    if model is None:
        best = inp.model_runs.filter(F.col("task") == BEST_MODEL_TASK).orderBy(F.desc("created_at"), "model_name").first()
        model = best and best["model_name"]
    measured = meters.measured_readings(inp.delivered_readings, inp.cfg, "concentrator_id")
    return demand.demand_response_plan(
        inp.load_forecasts.filter(F.col("model_name") == F.lit(model)), inp.concentrators, measured)
