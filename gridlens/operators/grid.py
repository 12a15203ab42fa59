"""District consumption, its alerts, cycle progress and the bias report.

All of these are grouped aggregations with map-side partial aggregation, so
a hot district (a third of all readings) is pre-aggregated in every task
before the shuffle and never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridlens.config import DEFAULT_CONFIG, GridConfig
from gridlens.functions.coerce import safe_ratio
from gridlens.schemas import BIAS_KEY, DISTRICT_KEY

DISTRICT_MEASURES = ("total_energy_consumption", "avg_voltage", "avg_current", "total_meters",
                     "overload_count", "voltage_drop_count", "invalid_record_count",
                     "missing_values_count", "invalid_voltage_count", "invalid_current_count",
                     "invalid_energy_count", "inconsistent_energy_count",
                     "last_meter_timestamp", "district_status", "quality_score")
DISTRICT_COLUMNS = (*DISTRICT_KEY, *DISTRICT_MEASURES)
BIAS_COLUMNS = (*BIAS_KEY, "meter_count", "avg_energy_per_meter", "overload_count",
                "voltage_drop_count", "meter_share_percent", "overload_rate_percent",
                "voltage_drop_rate_percent")


def count_status(status: str) -> Column:
    return F.count_if(F.col("status") == status).cast("long")


def district_status(drops: Column, overloads: Column, meters: Column,
                    cfg: GridConfig = DEFAULT_CONFIG) -> Column:
    """Voltage risk first, then overload risk, else normal."""
    return (F.when(drops > meters * cfg.risk_share, "voltage_risk")
            .when(overloads > meters * cfg.risk_share, "overload_risk")
            .otherwise("normal"))


def reading_sums(complete: DataFrame, keys) -> DataFrame:
    """Sums of complete flagged readings per group, from which every load report follows.

    Sums of disjoint sets of readings merge (``merge_sums``), so a report can
    be brought up to date from what each batch added.
    """
    return complete.groupBy(*keys).agg(
        F.sum("energy_consumption").alias("energy"),
        F.sum("voltage").alias("voltage"),
        F.sum("current").alias("current"),
        F.count(F.lit(1)).alias("meters"),
        count_status("overload").alias("overload_count"),
        count_status("voltage_drop").alias("voltage_drop_count"),
        F.sum("invalid_record").cast("long").alias("invalid_record_count"),
        F.sum("missing_required_field").cast("long").alias("missing_values_count"),
        F.sum("invalid_voltage").cast("long").alias("invalid_voltage_count"),
        F.sum("invalid_current").cast("long").alias("invalid_current_count"),
        F.sum("invalid_energy").cast("long").alias("invalid_energy_count"),
        F.sum("inconsistent_energy").cast("long").alias("inconsistent_energy_count"),
        F.max("event_time").alias("last_meter_timestamp"),
    )


def merge_sums(sums: DataFrame, keys) -> DataFrame:
    """Adds up ``reading_sums`` of the same group."""
    measures = [c for c in sums.columns if c not in keys and c != "last_meter_timestamp"]
    return sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in measures],
                                   F.max("last_meter_timestamp").alias("last_meter_timestamp"))


def district_rows(sums: DataFrame, cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """The district report's rows from the sums of each district grouping."""
    meters = F.col("meters")
    return sums.withColumns({
        "total_energy_consumption": F.col("energy"),
        "avg_voltage": F.col("voltage") / meters,
        "avg_current": F.col("current") / meters,
        "total_meters": meters,
        "district_status": district_status(F.col("voltage_drop_count"), F.col("overload_count"), meters, cfg),
        "quality_score": F.lit(100.0) - safe_ratio(F.col("invalid_record_count"), meters, 100.0),
    }).select(*DISTRICT_COLUMNS)


def district_consumption(complete: DataFrame, cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per cycle and district grouping of complete flagged readings.

    Load, mean voltage and current, meter rows (duplicates count), fault and
    flag counts, the latest reading time, a status and a quality score.
    """
    return district_rows(reading_sums(complete, DISTRICT_KEY), cfg)


def district_alerts(districts: DataFrame, now: Column | None = None,
                    cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """One alert per district row whose status is not normal."""
    stamp = now if now is not None else F.current_timestamp()
    return (districts.filter(F.col("district_status") != "normal")
            .select(*DISTRICT_KEY, F.col("district_status").alias("alert_type"),
                    "total_energy_consumption", "avg_voltage", "overload_count",
                    "voltage_drop_count", stamp.alias("created_at"),
                    F.lit(cfg.stream_source).alias("source")))


def cycle_progress(districts: DataFrame, expected_districts: int, now: Column | None = None,
                   cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """Districts received per cycle; completed once all expected have reported."""
    stamp = now if now is not None else F.current_timestamp()
    return (districts.filter(F.col("cycle_id").isNotNull())
            .groupBy("cycle_id")
            .agg(F.count_distinct("district").cast("long").alias("district_count"))
            .select("cycle_id", "district_count",
                    F.when(F.col("district_count") >= int(expected_districts), "completed")
                    .otherwise("processing").alias("status"),
                    stamp.alias("updated_at"), F.lit(cfg.stream_source).alias("source")))


def bias_rows(sums: DataFrame, expected_meters: int, now: Column | None = None) -> DataFrame:
    """The bias report's rows from the sums of each cycle, district and zone."""
    stamp = now if now is not None else F.current_timestamp()
    meters = F.col("meters")
    return sums.select(
        *BIAS_KEY, meters.alias("meter_count"), (F.col("energy") / meters).alias("avg_energy_per_meter"),
        "overload_count", "voltage_drop_count",
        safe_ratio(meters, F.lit(int(expected_meters)), 100.0).alias("meter_share_percent"),
        safe_ratio(F.col("overload_count"), meters, 100.0).alias("overload_rate_percent"),
        safe_ratio(F.col("voltage_drop_count"), meters, 100.0).alias("voltage_drop_rate_percent"),
        stamp.alias("processed_at"))


def bias_report(complete: DataFrame, expected_meters: int, now: Column | None = None) -> DataFrame:
    """Per cycle, district and zone: meter share, mean load and fault rates."""
    return bias_rows(reading_sums(complete, BIAS_KEY), expected_meters, now)


def district_cycle_totals(districts: DataFrame, cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merges the grouping rows of a cycle and district into one row.

    Sums, meter-weighted means, the zone type of the largest group and a
    status recomputed from the sums. ``processed_at`` is the latest reading.
    """
    m = F.col("total_meters")
    agg = districts.groupBy("cycle_id", "district").agg(
        F.sum("total_energy_consumption").alias("total_energy_consumption"),
        F.sum(F.col("avg_voltage") * m).alias("_wv"),
        F.sum(F.col("avg_current") * m).alias("_wc"),
        F.sum(m).cast("long").alias("total_meters"),
        F.sum("overload_count").cast("long").alias("overload_count"),
        F.sum("voltage_drop_count").cast("long").alias("voltage_drop_count"),
        # Zone of the group with most meters, ties to the smallest zone text.
        F.min_by("zone_type", F.struct((-m).alias("m"), F.col("zone_type").alias("z"))).alias("zone_type"),
        F.max("last_meter_timestamp").alias("processed_at"),
    )
    return agg.select(
        "cycle_id", "district", "zone_type", "total_energy_consumption",
        safe_ratio(F.col("_wv"), F.col("total_meters")).alias("avg_voltage"),
        safe_ratio(F.col("_wc"), F.col("total_meters")).alias("avg_current"),
        "total_meters", "overload_count", "voltage_drop_count",
        district_status(F.col("voltage_drop_count"), F.col("overload_count"),
                        F.col("total_meters"), cfg).alias("district_status"),
        "processed_at")


def latest_per_key(df: DataFrame, keys, order: Column) -> DataFrame:
    """The row with the highest ``order`` per key.

    A ``max_by`` aggregate rather than a window: it aggregates partially in
    every task, so a key holding a large share of the rows is not sorted in
    one task.
    """
    cols = [c for c in df.columns]
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row")))
    return picked.select("_row.*")


def latest_district_state(totals: DataFrame) -> DataFrame:
    """Each district's row of its highest cycle."""
    return latest_per_key(totals, ["district"], F.col("cycle_id")).select(*totals.columns)


def district_name_variants(districts: DataFrame) -> DataFrame:
    """Spellings of a district's name that differ only by case or surrounding white space.

    Takes district consumption rows and returns one row per spelling of names
    that have several, with the share of the name's meters it holds.
    """
    name = F.lower(F.regexp_replace("district", r"(?U)^\s+|\s+$", ""))
    spellings = districts.filter(F.col("district").isNotNull()).groupBy(name.alias("name_group"), "district").agg(
        F.count_distinct("cycle_id").alias("cycle_count"), F.count(F.lit(1)).alias("row_count"),
        F.sum("total_meters").alias("total_meters"), F.sum("total_energy_consumption").alias("total_energy_consumption"))
    group = Window.partitionBy("name_group")
    return spellings.select(
        "name_group", "district", F.count(F.lit(1)).over(group).alias("group_spellings"), "cycle_count", "row_count",
        "total_meters", "total_energy_consumption",
        (F.col("total_meters") / F.sum("total_meters").over(group) * 100).alias("meter_share_percent")
    ).filter("group_spellings > 1")
