"""The history of single meters: gap-free load curves and maintenance figures.

Readings are first reduced to one row per meter and cycle, which repeats and
replays do not change. Cycles are numbered in order, so that a gap is a
difference of two numbers, whichever cycles the input has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridlens.config import DEFAULT_CONFIG, GridConfig
from gridlens.operators.rollup import small_dimension
from gridlens.operators.views import number_rows_distributed


def _identified(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("meter_id").isNotNull() & F.col("cycle_id").isNotNull())


def numbered_cycles(readings: DataFrame) -> DataFrame:
    """All cycles that occur, numbered from 1 in order: ``cycle_id, number``."""
    return number_rows_distributed(readings.select("cycle_id").distinct(), [F.col("cycle_id")], "number")


def measured_readings(readings: DataFrame, cfg: GridConfig = DEFAULT_CONFIG, *columns: str) -> DataFrame:
    """Each meter's valid reading of a cycle that was delivered last: ``meter_id, cycle_id,
    energy_consumption`` and the given columns.

    Readings need the broker columns ``kafka_timestamp, kafka_partition, kafka_offset``.
    """
    energy = F.col("energy_consumption")
    valid = energy.isNotNull() & ~F.isnan(energy) & energy.between(cfg.energy_min, cfg.energy_max)
    delivered = F.struct("kafka_timestamp", "kafka_partition", "kafka_offset")
    return (_identified(readings).filter(valid).groupBy("meter_id", "cycle_id")
            .agg(F.max_by(F.struct("energy_consumption", *columns), delivered).alias("last"))
            .select("meter_id", "cycle_id", "last.*"))


def meter_load_curve(readings: DataFrame, cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """One energy value per meter and cycle, from its first to its last measured one.

    The valid reading delivered last counts as measured. Cycles between two
    measured ones get the value on the straight line between them. Readings
    need the broker columns ``kafka_timestamp, kafka_partition, kafka_offset``.
    """
    readings = _identified(readings)
    cycles = small_dimension(numbered_cycles(readings), cfg)
    measured = measured_readings(readings, cfg).withColumnRenamed("energy_consumption", "energy").join(cycles, "cycle_id")

    after = Window.partitionBy("meter_id").orderBy("cycle_id")
    stretch = measured.withColumns({
        "next_cycle": F.lead("cycle_id").over(after), "next_energy": F.lead("energy").over(after),
        "next_number": F.coalesce(F.lead("number").over(after), F.col("number") + 1)})
    filled = stretch.select(
        "meter_id", "energy", "next_energy", "next_cycle", F.col("cycle_id").alias("from_cycle"), F.col("number").alias("from_number"),
        F.explode(F.sequence("number", F.col("next_number") - 1)).alias("number")).join(cycles, "number")
    share = (F.col("cycle_id") - F.col("from_cycle")) / (F.col("next_cycle") - F.col("from_cycle"))
    between = F.col("energy") + (F.col("next_energy") - F.col("energy")) * share
    # Rounding must not carry a value beyond its neighbours.
    between = F.greatest(F.least("energy", "next_energy"), F.least(F.greatest("energy", "next_energy"), between))
    is_measured = F.col("number") == F.col("from_number")
    return filled.select(
        "meter_id", "cycle_id", F.when(is_measured, F.col("energy")).otherwise(between).alias("energy_kwh"),
        F.when(is_measured, "measured").otherwise("estimated").alias("quality"))


def meter_maintenance_report(flagged: DataFrame, cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """Silent, faulty and under-supplied meters: one row per meter, counted in cycles.

    ``longest_silence`` is the most cycles in a row without a reading, also
    before the meter's first and after its last one.
    """
    flagged = _identified(flagged)
    numbered = numbered_cycles(flagged)
    total = numbered.count()

    def any_with(condition: Column) -> Column:
        return F.max(F.coalesce(condition, F.lit(False)).cast("int"))

    reported = (flagged.groupBy("meter_id", "cycle_id").agg(
        any_with(F.col("invalid_record") == 1).alias("invalid"),
        any_with(F.col("inconsistent_energy") == 1).alias("inconsistent"),
        any_with(F.col("status") == "voltage_drop").alias("drop"),
        F.min("distributor_id").alias("distributor_id"))
        .join(small_dimension(numbered, cfg), "cycle_id"))
    before = F.lag("number", 1, 0).over(Window.partitionBy("meter_id").orderBy("number"))
    return (reported.withColumn("silence", F.col("number") - before - 1).groupBy("meter_id").agg(
        F.max_by("distributor_id", "cycle_id").alias("distributor_id"),
        F.count(F.lit(1)).alias("reported_cycles"),
        (F.lit(total) - F.count(F.lit(1))).cast("long").alias("missed_cycles"),
        F.greatest(F.max("silence"), F.lit(total) - F.max("number")).cast("long").alias("longest_silence"),
        F.sum("invalid").alias("invalid_cycles"), F.sum("inconsistent").alias("inconsistent_cycles"),
        F.sum("drop").alias("voltage_drop_cycles"), F.max("cycle_id").alias("last_cycle_id")))
