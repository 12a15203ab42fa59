"""Batch reports over a folder of grid tables.

Each function takes ``(spark, data_dir)`` and returns the report as a lazy
DataFrame over the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import grid, quality, rollup
from gridlens.plans.inputs import GridInputs
from gridlens.session import new_work_dir
from gridlens.sources import decode
from gridlens.sources.encode import write_messages

_FLAGS = (*quality.FLAG_COLUMNS, "invalid_record")


def decode_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed meter readings of the meter topic."""
    return GridInputs(spark, data_dir).readings


def flag_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with their quality flags."""
    return GridInputs(spark, data_dir).flagged


def district_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which districts are at risk in each cycle, and how much did they consume?"""
    return GridInputs(spark, data_dir).districts


def district_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = GridInputs(spark, data_dir)
    return grid.district_alerts(inp.districts, cfg=inp.cfg)


def cycle_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = GridInputs(spark, data_dir)
    return grid.cycle_progress(inp.districts, inp.expected_districts, cfg=inp.cfg)


def _quality_report(inp: GridInputs, exact: bool) -> DataFrame:
    readings = decode.decode_meter_readings(inp.meter_messages, (), quality.REQUIRED_FIELDS)
    flagged = inp.stored(quality.flag_readings(readings, inp.cfg)
                         .select("cycle_id", "meter_id", "district", "zone_type", *_FLAGS))
    return quality.cycle_quality_report(flagged, quality.expected_meter_count(flagged),
                                        inp.expected_districts, exact=exact, cfg=inp.cfg)


def cycle_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quality_report(GridInputs(spark, data_dir), exact=True)


def cycle_quality_report_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quality_report(GridInputs(spark, data_dir), exact=False)


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = GridInputs(spark, data_dir)
    return quality.quality_alerts(_quality_report(inp, exact=True), cfg=inp.cfg)


def bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = GridInputs(spark, data_dir)
    flagged = inp.stored(inp.flagged.select(
        "cycle_id", "meter_id", "district", "zone_type", "energy_consumption", "voltage", "current", "status",
        "event_time", *_FLAGS))
    return grid.bias_report(quality.complete_readings(flagged), quality.expected_meter_count(flagged))


def district_cycle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return GridInputs(spark, data_dir).district_totals


def latest_district_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid.latest_district_state(GridInputs(spark, data_dir).district_totals)


def distributor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return GridInputs(spark, data_dir).distributors


def concentrator_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return GridInputs(spark, data_dir).concentrators


def publish_rollup_events(spark: SparkSession, data_dir: str, sink: dict | None = None) -> DataFrame:
    """Publishes the distributor and concentrator totals as JSON messages to
    Kafka (``sink={"format": "kafka", ...}``) or to a file sink, by default a
    fresh folder below the checkpoint root; returns the messages written."""
    inp = GridInputs(spark, data_dir)
    messages = rollup.publish_rollup_events(inp.distributors, inp.concentrators)
    target = sink or {"format": "parquet", "path": new_work_dir(spark, "published") + "/messages"}
    write_messages(messages, target)
    if target.get("format") == "kafka":
        return messages
    return spark.read.parquet(target["path"]).select("topic", "value")


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = GridInputs(spark, data_dir)
    return rollup.rollup_reconciliation(inp.reported_distributors, inp.distributors)


def concentrator_status_check(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = GridInputs(spark, data_dir)
    return rollup.concentrator_status_check(inp.reported_concentrators, inp.concentrators)


def district_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings that split a district's consumption into several groups."""
    return grid.district_name_variants(GridInputs(spark, data_dir).districts)
