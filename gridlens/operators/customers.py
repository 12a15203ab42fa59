"""What meters tell about customers: usage statements, falls in consumption, and figures safe to share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gridlens.config import DEFAULT_CONFIG, GridConfig
from gridlens.functions.time import cycle_start

# Areas from the most to the least local, and the column each is grouped by.
RELEASE_LEVELS = (("distributor", "distributor_id"), ("district", "district"), ("zone", "zone_type"))


def anonymous_load_release(measured: DataFrame, least_meters: int = 50) -> DataFrame:
    """Load figures that each cover at least ``least_meters`` meters, as local as that allows.

    ``measured`` has one reading per meter and cycle. A reading is released in
    the first area that has enough meters not released more locally; what is
    left in a whole city of too few is withheld. Levels are decided on one row
    per distributor, so readings are shuffled only as partial sums.
    """
    parts = measured.groupBy("cycle_id", *[column for _, column in RELEASE_LEVELS]).agg(
        F.count(F.lit(1)).alias("meters"), F.sum("energy_consumption").alias("energy"))
    parts = parts.withColumns({"level": F.lit(None).cast("string"), "area": F.lit(None).cast("string")})
    for level, column in RELEASE_LEVELS:
        left = F.when(F.col("level").isNull(), F.col("meters"))
        enough = F.sum(left).over(Window.partitionBy("cycle_id", column)) >= least_meters
        released = F.col("level").isNull() & F.col(column).isNotNull() & enough
        parts = parts.withColumns({"level": F.when(released, F.lit(level)).otherwise(F.col("level")),
                                   "area": F.when(released, F.col(column)).otherwise(F.col("area"))})
    return (parts.groupBy("cycle_id", F.coalesce("level", F.lit("city")).alias("level"),
                          F.coalesce("area", F.lit("all")).alias("area"))
            .agg(F.sum("meters").alias("meter_count"), F.sum("energy").alias("total_energy"))
            .filter(F.col("meter_count") >= least_meters)
            .withColumn("avg_energy", F.col("total_energy") / F.col("meter_count")))


def usual_districts(readings: DataFrame) -> DataFrame:
    """The district that most of a meter's readings name: ``meter_id, district``.

    Readings need ``kafka_partition`` and ``kafka_offset``; replays count once.
    """
    named = readings.filter(F.col("meter_id").isNotNull() & F.col("district").isNotNull())
    counts = named.groupBy("meter_id", "district").agg(F.count_distinct("kafka_partition", "kafka_offset").alias("n"))
    return counts.groupBy("meter_id").agg(F.min(F.struct(-F.col("n"), "district"))["district"].alias("district"))


def customer_usage_statement(curve: DataFrame, districts: DataFrame, cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each meter's hourly consumption next to the mean of its district.

    ``curve`` is the gap-free load curve, ``districts`` has one row per meter.
    """
    estimated = F.when(F.col("quality") == "estimated", F.col("energy_kwh")).otherwise(0.0)
    hours = (curve.groupBy("meter_id", F.date_trunc("hour", cycle_start(F.col("cycle_id"), cfg)).alias("hour_start"))
             .agg(F.sum("energy_kwh").alias("energy_kwh"), F.sum(estimated).alias("estimated_kwh"))
             .join(districts, "meter_id", "left"))
    # A district can hold a large share of all meters: its mean is joined, not computed over one partition.
    means = hours.groupBy("district", "hour_start").agg(F.avg("energy_kwh").alias("district_avg_kwh"))
    mean = F.col("district_avg_kwh")
    return hours.join(means, ["district", "hour_start"], "left").select(
        "meter_id", "hour_start", "district", "energy_kwh", "estimated_kwh", "district_avg_kwh",
        F.when(mean != 0, (F.col("energy_kwh") / mean - 1) * 100).alias("difference_percent"))


def meter_tampering_suspects(measured: DataFrame, least_cycles: int = 8) -> DataFrame:
    """Where each meter's consumption changed most against its neighbours', and by how much it fell.

    A meter's consumption is taken relative to the median of its district in
    the same cycle. Its history is cut once, so that the squared differences
    from the mean of each part are smallest; both parts have at least
    ``least_cycles`` values. Shorter histories are left out.
    """
    measured = measured.filter(F.col("district").isNotNull())
    # Medians are merged from counts of distinct values, of which four decimal places up to 10 kWh leave few.
    medians = measured.groupBy("cycle_id", "district").agg(F.median("energy_consumption").alias("median"))
    ratios = measured.join(medians.filter("median != 0"), ["cycle_id", "district"]).select(
        "meter_id", "cycle_id", (F.col("energy_consumption") / F.col("median")).alias("ratio"))

    whole = Window.partitionBy("meter_id")
    earlier = whole.orderBy("cycle_id").rowsBetween(Window.unboundedPreceding, -1)
    n_before, n = F.count("ratio").over(earlier), F.count("ratio").over(whole)
    cuts = ratios.select(
        "meter_id", "cycle_id", n_before.alias("n_before"), (n - n_before).alias("n_after"),
        F.sum("ratio").over(earlier).alias("before"), F.sum("ratio").over(whole).alias("all"))
    cuts = cuts.filter((F.col("n_before") >= least_cycles) & (F.col("n_after") >= least_cycles)).select(
        "meter_id", "cycle_id", "n_before", "n_after", (F.col("before") / F.col("n_before")).alias("ratio_before"),
        ((F.col("all") - F.col("before")) / F.col("n_after")).alias("ratio_after"))
    # The farther apart the two means, the smaller the squared differences that remain.
    gain = (F.col("n_before") * F.col("n_after") / (F.col("n_before") + F.col("n_after"))
            * F.pow(F.col("ratio_before") - F.col("ratio_after"), F.lit(2)))
    best = cuts.withColumn("gain", gain).withColumn("best", F.max("gain").over(whole)).filter("gain >= best - 1e-9")
    cut = F.min(F.struct("cycle_id", "ratio_before", "ratio_after"))
    return best.groupBy("meter_id").agg(cut.alias("cut")).select(
        "meter_id", F.col("cut.cycle_id").alias("break_cycle_id"), "cut.ratio_before", "cut.ratio_after",
        F.when(F.col("cut.ratio_before") != 0, (1 - F.col("cut.ratio_after") / F.col("cut.ratio_before")) * 100)
        .alias("drop_percent"))
