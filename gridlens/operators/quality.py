"""Data-quality flags of meter readings and the per-cycle quality report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from gridlens.config import DEFAULT_CONFIG, GridConfig, QUALITY_ALERTS
from gridlens.functions.coerce import safe_ratio

REQUIRED_FIELDS = ("cycle_id", "meter_id", "distributor_id", "concentrator_id", "district",
                   "zone_type", "energy_consumption", "voltage", "current", "timestamp")
REPORT_COLUMNS = ("cycle_id", "total_records", "distinct_meters", "district_count",
                  "zone_type_count", "missing_values_count", "invalid_voltage_count",
                  "invalid_current_count", "invalid_energy_count", "inconsistent_energy_count",
                  "invalid_records_count", "duplicate_count", "missing_districts_count",
                  "meter_coverage_rate", "invalid_rate", "quality_score", "quality_status")
FLAG_COLUMNS = ("missing_required_field", "invalid_voltage", "invalid_current",
                "invalid_energy", "inconsistent_energy")


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def _out_of_range(c: Column, lo: float, hi: float) -> Column:
    # NaN compares above every number, so a NaN value is out of range.
    return c.isNull() | (c < lo) | (c > hi)


def flag_missing_required(readings: DataFrame) -> DataFrame:
    """``missing_required_field`` = 1 when a required field is null (city,
    coordinates and status are optional)."""
    missing = None
    for name in REQUIRED_FIELDS:
        c = F.col(name).isNull()
        missing = c if missing is None else missing | c
    return readings.withColumn("missing_required_field", _flag(missing))


def flag_invalid_voltage(readings: DataFrame, cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    return readings.withColumn("invalid_voltage", _flag(
        _out_of_range(F.col("voltage"), cfg.voltage_min, cfg.voltage_max)))


def flag_invalid_current(readings: DataFrame, cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    return readings.withColumn("invalid_current", _flag(
        _out_of_range(F.col("current"), cfg.current_min, cfg.current_max)))


def flag_invalid_energy(readings: DataFrame, cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    return readings.withColumn("invalid_energy", _flag(
        _out_of_range(F.col("energy_consumption"), cfg.energy_min, cfg.energy_max)))


def flag_inconsistent_energy(readings: DataFrame, cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """Expected energy = V x I / 1000 x hours of a cycle; inconsistent when it
    or the reading is missing, or they differ by more than the tolerance."""
    expected = F.col("voltage") * F.col("current") / F.lit(1000.0) * F.lit(cfg.hours_per_cycle)
    df = readings.withColumns({
        "expected_energy": expected,
        "energy_consistency_error": F.abs(F.col("energy_consumption") - expected),
    })
    return df.withColumn("inconsistent_energy", _flag(
        F.col("expected_energy").isNull() | F.col("energy_consistency_error").isNull()
        | (F.col("energy_consistency_error") > cfg.max_energy_error)))


def flag_readings(readings: DataFrame, cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds the 0/1 quality flags and ``invalid_record`` to decoded readings.

    Missing required fields, voltage, current and energy out of range, and
    energy inconsistent with voltage x current over the cycle. The ``level``
    column is dropped (every row is a meter reading).
    """
    df = readings.drop("level")
    df = flag_missing_required(df)
    df = flag_invalid_voltage(df, cfg)
    df = flag_invalid_current(df, cfg)
    df = flag_invalid_energy(df, cfg)
    df = flag_inconsistent_energy(df, cfg)
    return df.withColumn("invalid_record", F.greatest(*[F.col(c) for c in FLAG_COLUMNS]))


def complete_readings(flagged: DataFrame) -> DataFrame:
    """Readings with every required field; out-of-range values stay."""
    return flagged.filter(F.col("missing_required_field") == 0)


def grade_quality(score: Column, cfg: GridConfig = DEFAULT_CONFIG) -> Column:
    return (F.when(score >= cfg.grade_excellent, "excellent")
            .when(score >= cfg.grade_good, "good")
            .when(score >= cfg.grade_acceptable, "acceptable")
            .otherwise("poor"))


def expected_meter_count(readings: DataFrame) -> int:
    """Distinct non-null meter ids of the readings: the default meter population."""
    return int(readings.agg(F.count_distinct("meter_id")).first()[0])


_COUNTED = {"total_records": None, "missing_values_count": "missing_required_field",
            "invalid_voltage_count": "invalid_voltage", "invalid_current_count": "invalid_current",
            "invalid_energy_count": "invalid_energy", "inconsistent_energy_count": "inconsistent_energy",
            "invalid_records_count": "invalid_record"}
_DISTINCT = {"distinct_meters": "meter_id", "district_count": "district", "zone_type_count": "zone_type"}
# 2^14 registers estimate within 1%, and count small sets exactly.
_SKETCH_SIZE = 14


def _flag_counts() -> list[Column]:
    return [(F.count(F.lit(1)) if flag is None else F.sum(flag).cast("long")).alias(name)
            for name, flag in _COUNTED.items()]


def cycle_tallies(flagged: DataFrame, exact: bool = True) -> DataFrame:
    """What a set of flagged readings adds to the quality reports of its cycles.

    Exact tallies hold one row per cycle and meter (with its district and
    zone), so that distinct counts stay exact when tallies are put together.
    Otherwise there is one row per cycle, with a sketch of each set.
    """
    rows = flagged.filter(F.col("cycle_id").isNotNull())
    if exact:
        return rows.groupBy("cycle_id", *_DISTINCT.values()).agg(*_flag_counts())
    return rows.groupBy("cycle_id").agg(
        *_flag_counts(), *[F.hll_sketch_agg(c, _SKETCH_SIZE).alias(c) for c in _DISTINCT.values()])


def merge_tallies(tallies: DataFrame, expected_meters: int, expected_districts: int, exact: bool = True,
                  cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """The quality report of the cycles whose tallies are given, from one or many batches."""
    def distinct(c: str) -> Column:
        return F.count_distinct(c) if exact else F.hll_sketch_estimate(F.hll_union_agg(c))

    report = tallies.groupBy("cycle_id").agg(
        *[distinct(c).cast("long").alias(name) for name, c in _DISTINCT.items()],
        *[F.sum(name).alias(name) for name in _COUNTED])
    return coverage_metrics(report, expected_meters, expected_districts, cfg).select(*REPORT_COLUMNS)


def cycle_quality_report(flagged: DataFrame, expected_meters: int, expected_districts: int,
                         exact: bool = True, cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-cycle volumes, distinct counts, flag sums, coverage and grade.

    Runs over all flagged readings, complete or not, of non-null cycles.
    With ``exact=False`` the three distinct counts are estimated from sketches,
    which spares the shuffle of all meters.
    """
    if not exact:
        return merge_tallies(cycle_tallies(flagged, False), expected_meters, expected_districts, False, cfg)
    report = flagged.filter(F.col("cycle_id").isNotNull()).groupBy("cycle_id").agg(
        *[F.count_distinct(c).cast("long").alias(name) for name, c in _DISTINCT.items()], *_flag_counts())
    return coverage_metrics(report, expected_meters, expected_districts, cfg).select(*REPORT_COLUMNS)


def coverage_metrics(report: DataFrame, expected_meters: int, expected_districts: int,
                     cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """Duplicates, coverage, invalid rate, score and grade of a cycle report.

    Nothing is clamped: more meters than expected give a coverage above 100.
    """
    rate = safe_ratio(F.col("invalid_records_count"), F.col("total_records"), 100.0)
    df = report.withColumns({
        "duplicate_count": (F.col("total_records") - F.col("distinct_meters")).cast("long"),
        "missing_districts_count": (F.lit(int(expected_districts)) - F.col("district_count")).cast("long"),
        "meter_coverage_rate": safe_ratio(F.col("distinct_meters"), F.lit(int(expected_meters)), 100.0),
        "invalid_rate": rate,
    })
    df = df.withColumn("quality_score", F.lit(100.0) - F.col("invalid_rate"))
    return df.withColumn("quality_status", grade_quality(F.col("quality_score"), cfg))


_ALERT_TEXTS = {
    "missing_values": "Some readings lack a required field",
    "invalid_voltage": "Some readings have a voltage out of range or none",
    "invalid_current": "Some readings have a current out of range or none",
    "invalid_energy": "Some readings have an energy out of range or none",
    "inconsistent_energy": "Some readings have an energy that voltage and current do not explain",
    "duplicates": "There are more readings than meters",
    "district_coverage": "Not every district has sent readings",
    "low_quality_score": "Too many readings are invalid",
}


def quality_alerts(report: DataFrame, now: Column | None = None,
                   cfg: GridConfig = DEFAULT_CONFIG, carry=()) -> DataFrame:
    """One row per cycle and fired data-quality alert (at most eight per cycle).

    ``carry`` names report columns to keep on each alert row."""
    stamp = now if now is not None else F.current_timestamp()
    conditions = {
        "missing_values": F.col("missing_values_count") > 0,
        "invalid_voltage": F.col("invalid_voltage_count") > 0,
        "invalid_current": F.col("invalid_current_count") > 0,
        "invalid_energy": F.col("invalid_energy_count") > 0,
        "inconsistent_energy": F.col("inconsistent_energy_count") > 0,
        "duplicates": F.col("duplicate_count") > 0,
        "district_coverage": F.col("missing_districts_count") > 0,
        "low_quality_score": F.col("quality_score") < cfg.low_quality_score,
    }
    candidates = F.array(*[
        F.struct(F.lit(kind).alias("alert_type"), F.lit(_ALERT_TEXTS[kind]).alias("message"),
                 F.coalesce(conditions[kind], F.lit(False)).alias("fired"))
        for kind in QUALITY_ALERTS])
    fired = F.filter(candidates, lambda a: a["fired"])
    return (report.select("cycle_id", "quality_score", *carry, F.explode(fired).alias("a"))
            .select("cycle_id", F.col("a.alert_type").alias("alert_type"),
                    F.col("a.message").alias("message"), "quality_score",
                    stamp.alias("created_at"), F.lit(cfg.stream_source).alias("source"), *carry))
