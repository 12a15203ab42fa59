"""Two-level rollup of meter readings (distributor, then concentrator), the
saturation rule, and reconciliation with the totals the field devices sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from gridlens.config import CONCENTRATOR_TOPIC, DEFAULT_CONFIG, DISTRIBUTOR_TOPIC, GridConfig
from gridlens.functions.coerce import safe_ratio
from gridlens.functions.numbers import round_half_up
from gridlens.operators.grid import latest_per_key, reading_sums
from gridlens.schemas import CONCENTRATOR_KEY, DISTRIBUTOR_KEY, DISTRIBUTOR_TOTAL
from gridlens.sources.encode import encode_events

DISTRIBUTOR_COLUMNS = ("level", *DISTRIBUTOR_KEY, "total_energy_consumption", "avg_voltage",
                       "avg_current", "total_meters", "overload_count", "voltage_drop_count")
CONCENTRATOR_COLUMNS = ("level", *CONCENTRATOR_KEY, "total_energy_consumption", "avg_voltage",
                        "avg_current", "total_meters", "total_distributors", "overload_count",
                        "voltage_drop_count", "saturation_threshold", "district_status")


def distributor_rows(sums: DataFrame) -> DataFrame:
    """Distributor totals from the sums of their readings."""
    meters = F.col("meters")
    return sums.select(
        F.lit("distributor").alias("level"), *DISTRIBUTOR_KEY,
        round_half_up(F.col("energy"), 4).alias("total_energy_consumption"),
        round_half_up(F.col("voltage") / meters, 2).alias("avg_voltage"),
        round_half_up(F.col("current") / meters, 2).alias("avg_current"),
        meters.alias("total_meters"), "overload_count", "voltage_drop_count")


def distributor_rollup(complete: DataFrame) -> DataFrame:
    """Per cycle and distributor: energy (4 places), mean voltage and current
    (2 places, half away from zero), meters and fault counts."""
    return distributor_rows(reading_sums(complete, DISTRIBUTOR_KEY))


def zone_limit(zone_type: Column, cfg: GridConfig = DEFAULT_CONFIG) -> Column:
    expr = None
    for zone, limit in cfg.zone_limits:
        expr = (F.when(zone_type == zone, F.lit(limit)) if expr is None
                else expr.when(zone_type == zone, F.lit(limit)))
    return expr.otherwise(F.lit(cfg.default_zone_limit))


def concentrator_status(energy: Column, threshold: Column, overloads: Column, drops: Column,
                        meters: Column, cfg: GridConfig = DEFAULT_CONFIG) -> Column:
    """Saturation first, then overload, then voltage risk, else normal."""
    return (F.when(energy > threshold, "saturation_risk")
            .when(overloads > meters * cfg.risk_share, "overload_risk")
            .when(drops > meters * cfg.risk_share, "voltage_risk")
            .otherwise("normal"))


def small_dimension(df: DataFrame, cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hints a broadcast for a dimension whose row count is checked small.

    A dimension above the limit is joined by shuffle (AQE may still pick a
    broadcast from runtime statistics).
    """
    n = df.count()
    return F.broadcast(df) if n <= cfg.broadcast_row_limit else df


def concentrator_rollup(distributors: DataFrame, district_dim: DataFrame,
                        cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """Combines rounded distributor totals per cycle and concentrator.

    Means are weighted by meters. The saturation threshold is meters x zone
    limit x the district's load factor (1.0 for a district not in the
    dimension); the status sees the energy sum before rounding.
    """
    m = F.col("total_meters")
    agg = distributors.groupBy(*CONCENTRATOR_KEY).agg(
        F.sum("total_energy_consumption").alias("s"),
        F.sum(F.col("avg_voltage") * m).alias("wv"),
        F.sum(F.col("avg_current") * m).alias("wc"),
        F.sum(m).cast("long").alias("total_meters"),
        F.count(F.lit(1)).alias("total_distributors"),
        F.sum("overload_count").cast("long").alias("overload_count"),
        F.sum("voltage_drop_count").cast("long").alias("voltage_drop_count"),
    )
    dim = small_dimension(district_dim.select(F.col("district").alias("_dd"),
                                              F.col("district_factor").alias("_df")), cfg)
    joined = agg.join(dim, agg["district"] == dim["_dd"], "left")
    threshold = (F.col("total_meters") * zone_limit(F.col("zone_type"), cfg)
                 * F.coalesce(F.col("_df"), F.lit(cfg.default_district_factor)))
    return joined.select(
        F.lit("concentrator").alias("level"), *CONCENTRATOR_KEY,
        round_half_up(F.col("s"), 4).alias("total_energy_consumption"),
        round_half_up(safe_ratio(F.col("wv"), F.col("total_meters")), 2).alias("avg_voltage"),
        round_half_up(safe_ratio(F.col("wc"), F.col("total_meters")), 2).alias("avg_current"),
        "total_meters", "total_distributors", "overload_count", "voltage_drop_count",
        threshold.alias("saturation_threshold"),
        concentrator_status(F.col("s"), threshold, F.col("overload_count"),
                            F.col("voltage_drop_count"), F.col("total_meters"), cfg)
        .alias("district_status"))


def publish_rollup_events(distributors: DataFrame, concentrators: DataFrame) -> DataFrame:
    """Distributor and concentrator totals as JSON messages on their topics."""
    return (encode_events(distributors.select(*DISTRIBUTOR_COLUMNS), DISTRIBUTOR_TOPIC)
            .unionByName(encode_events(concentrators.select(*CONCENTRATOR_COLUMNS),
                                       CONCENTRATOR_TOPIC)))


def current_messages(published: DataFrame) -> DataFrame:
    """The last message of each topic and rollup key; earlier ones are superseded.

    ``published`` has ``published_at`` and ``published_batch`` to tell the order.
    """
    names = [*DISTRIBUTOR_KEY]
    types = {f.name: f.dataType.simpleString() for f in DISTRIBUTOR_TOTAL.fields}
    key = F.from_json("value", ", ".join(f"{c} {types[c]}" for c in names))
    keyed = published.select("*", key.alias("key")).select(*published.columns, *[F.col(f"key.{c}") for c in names])
    latest = latest_per_key(keyed, ["topic", *names], F.struct("published_at", "published_batch"))
    return latest.select("topic", "value")


def _broker_order() -> Column:
    return F.struct("kafka_timestamp", "kafka_partition", "kafka_offset")


def latest_reports(reports: DataFrame, keys) -> DataFrame:
    """The last delivered report per key, in broker order."""
    valid = reports
    for k in keys:
        valid = valid.filter(F.col(k).isNotNull())
    return latest_per_key(valid, keys, _broker_order())


def rollup_reconciliation(reported: DataFrame, distributors: DataFrame,
                          tolerance: float = 0.001) -> DataFrame:
    """Reported distributor totals against totals recomputed from readings."""
    rep = latest_reports(reported, ["cycle_id", "distributor_id"]).select(
        "cycle_id", "distributor_id",
        F.col("total_energy_consumption").alias("reported_energy"),
        F.col("total_meters").alias("reported_meters"), F.lit(True).alias("_r"))
    der = (distributors.groupBy("cycle_id", "distributor_id")
           .agg(F.sum("total_energy_consumption").alias("derived_energy"),
                F.sum("total_meters").cast("long").alias("derived_meters"))
           .withColumn("_d", F.lit(True)))
    j = rep.join(der, ["cycle_id", "distributor_id"], "full_outer")
    diff = F.col("derived_energy") - F.col("reported_energy")
    state = (F.when(F.col("_r").isNull(), "missing_report")
             .when(F.col("_d").isNull(), "missing_readings")
             .when((F.col("reported_meters") == F.col("derived_meters"))
                   & (F.abs(diff) <= tolerance), "match")
             .otherwise("mismatch"))
    return j.select("cycle_id", "distributor_id", "reported_energy", "reported_meters",
                    "derived_energy", "derived_meters",
                    F.when(F.col("_r") & F.col("_d"), diff).alias("energy_difference"),
                    state.alias("state"))


def concentrator_status_check(reported: DataFrame, concentrators: DataFrame) -> DataFrame:
    """Status each concentrator reported against the recomputed status."""
    rep = latest_reports(reported, ["cycle_id", "concentrator_id"]).select(
        "cycle_id", "concentrator_id", F.col("district_status").alias("reported_status"),
        F.lit(True).alias("_r"))
    # Status of the row with most meters, ties to the smallest district.
    ranked = (concentrators.groupBy("cycle_id", "concentrator_id")
              .agg(F.min_by("district_status",
                            F.struct((-F.col("total_meters")).alias("m"),
                                     F.col("district").alias("d"))).alias("recomputed_status")))
    rec = ranked.withColumn("_c", F.lit(True))
    j = rep.join(rec, ["cycle_id", "concentrator_id"], "full_outer")
    agrees = F.coalesce(F.col("_r") & F.col("_c")
                        & (F.col("reported_status") == F.col("recomputed_status")), F.lit(False))
    return j.select("cycle_id", "concentrator_id", "reported_status", "recomputed_status",
                    agrees.alias("agrees"))
