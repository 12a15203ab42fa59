"""Incidents: consecutive cycles in which a district is at risk, with the news of that time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridlens.config import DEFAULT_CONFIG, GridConfig
from gridlens.functions.time import cycle_at, cycle_start


def _of_status(status: str) -> Column:
    return F.count_if(F.col("district_status") == status).alias(f"{status}_cycles")


def grid_incident_log(totals: DataFrame, news: DataFrame, cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per longest run of successive cycles at risk of a district.

    ``totals`` has one row per cycle and district. News belongs to an incident
    if its time falls into one of the cycles; a story counts once by its title.
    """
    order = Window.partitionBy("district").orderBy("cycle_id")
    # Successive cycles keep the same distance from their row number.
    risky = (totals.filter(F.col("district_status") != "normal")
             .withColumn("run", F.col("cycle_id") - F.row_number().over(order)))
    voltage = F.col("avg_voltage")
    incidents = risky.groupBy("district", "run").agg(
        F.min("cycle_id").alias("first_cycle_id"), F.max("cycle_id").alias("last_cycle_id"),
        F.count(F.lit(1)).alias("cycle_count"), _of_status("voltage_risk"), _of_status("overload_risk"),
        F.sum("voltage_drop_count").alias("voltage_drop_count"), F.sum("overload_count").alias("overload_count"),
        F.min(F.when(~F.isnan(voltage), voltage)).alias("lowest_avg_voltage"))

    # A run covers whole cycles, so the news of a run is that of its cycles.
    stories = news.select("district", cycle_at(F.col("event_time"), cfg).alias("cycle_id"), F.struct("title").alias("story"))
    told = (stories.distinct().join(risky.select("district", "cycle_id", "run"), ["district", "cycle_id"])
            .groupBy("district", "run").agg(F.count_distinct("story").alias("news_count")))
    return incidents.join(told, ["district", "run"], "left").select(
        "district", "first_cycle_id", "last_cycle_id", cycle_start(F.col("first_cycle_id"), cfg).alias("started_at"),
        cycle_start(F.col("last_cycle_id") + 1, cfg).alias("ended_at"), "cycle_count", "voltage_risk_cycles",
        "overload_risk_cycles", "voltage_drop_count", "overload_count", "lowest_avg_voltage",
        F.coalesce("news_count", F.lit(0)).cast("long").alias("news_count"))
