"""Jobs for crews and producers: meter histories, incidents, weather and faulty payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.operators import incidents, meters, news, weather
from gridlens.plans.inputs import GridInputs
from gridlens.session import new_work_dir
from gridlens.sources import decode, validate


def meter_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """A gap-free load curve of every meter, with estimates marked."""
    inp = GridInputs(spark, data_dir)
    return meters.meter_load_curve(inp.delivered_readings, inp.cfg)


def meter_maintenance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which meters are silent, faulty or under-supplied."""
    inp = GridInputs(spark, data_dir)
    return meters.meter_maintenance_report(inp.flagged, inp.cfg)


def grid_incident_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of time in which a district was at risk, with what the news reported."""
    inp = GridInputs(spark, data_dir)
    items = news.news_training_set(decode.decode_news(inp.news_messages))
    return incidents.grid_incident_log(inp.district_totals, items, inp.cfg)


def weather_load_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each district's load moves with the weather. The load and mean
    weather of every cycle are written to a table first."""
    inp = GridInputs(spark, data_dir)
    # A message that was sent again has the same text.
    observations = decode.decode_weather(inp.weather_messages.dropDuplicates(["value"]))
    path = new_work_dir(spark, "weather") + "/load_and_weather"
    weather.load_and_weather(inp.district_totals, observations, inp.cfg).write.parquet(path)
    return weather.weather_load_correlation(spark.read.parquet(path))


def payload_type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many payload values had a wrong JSON type, per topic, cycle and key.
    The counts per sender are written to a table, to find the devices at fault."""
    inp = GridInputs(spark, data_dir)
    messages = inp.meter_messages
    for other in (inp.rollup_messages, inp.weather_messages, inp.news_messages):
        messages = messages.unionByName(other)
    path = new_work_dir(spark, "mismatches") + "/type_mismatches"
    (validate.type_mismatches(messages).groupBy("topic", "cycle_id", "sender", "payload_key")
     .agg(F.count(F.lit(1)).alias("mismatch_count")).write.parquet(path))
    return (spark.read.parquet(path).groupBy("topic", "cycle_id", "payload_key")
            .agg(F.sum("mismatch_count").alias("mismatch_count")))
