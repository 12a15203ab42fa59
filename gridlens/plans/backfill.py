"""Batch rebuilds and audit history over the whole meter archive.

``report_backfill`` rebuilds the stream's tables (districts, alerts,
progress, quality report and alerts, bias) from every archived message,
for use after a rule fix or a lost checkpoint. Streams can go on from them.

``sticky_alert_history`` reconstructs every alert that was ever raised
while cycles were still filling, as a monitor that never withdraws alerts
would have kept them. Arrivals are bucketed by broker time into trigger
intervals; cumulative windows over the buckets give each district group's
(and each cycle's) running totals after every interval, from which the
alerts implied at that moment follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from gridlens.config import DEFAULT_CONFIG, GridConfig
from gridlens.operators import grid, quality
from gridlens.plans.inputs import GridInputs
from gridlens.schemas import DISTRICT_KEY
from gridlens.session import new_work_dir
from gridlens.sources import decode, tables
from gridlens.streaming import reports


REPORT_TABLES = ("district_consumption", "district_alerts", "cycle_progress", "data_quality_reports",
                 "data_quality_alerts", "data_quality_bias_reports")


def rebuild_reports(inp: GridInputs, store: str) -> DataFrame:
    """Writes the report tables below ``store``, a new folder, with the partial
    results that the monitoring streams go on from. Returns per-table row and
    cycle counts read back from what was written."""
    flagged = inp.stored(inp.flagged)
    expected_meters = quality.expected_meter_count(flagged)
    for report in (reports.district_report(inp.expected_districts, inp.cfg),
                   reports.quality_report(expected_meters, inp.expected_districts, inp.cfg),
                   reports.bias_report(expected_meters, inp.cfg)):
        report.add(flagged, store, 0)
    summary = None
    for name in REPORT_TABLES:
        counts = tables.read_table(inp.spark, f"{store}/{name}").agg(
            F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"),
            F.count_distinct("cycle_id").alias("cycles"))
        summary = counts if summary is None else summary.unionByName(counts)
    return summary


def report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = GridInputs(spark, data_dir)
    return rebuild_reports(inp, new_work_dir(spark, "backfill"))


def _bucket(ts: Column, seconds: int) -> Column:
    """End of the trigger interval a broker time falls in."""
    secs = F.unix_micros(ts)
    width = int(seconds) * 1_000_000
    return F.timestamp_micros((F.floor(secs / width) + 1) * width)


def _running(cols: list[str], partition: list[str]):
    w = (Window.partitionBy(*partition).orderBy("bucket")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return {c: F.sum(c).over(w) for c in cols}


def district_alert_history(flagged: DataFrame, interval_seconds: int = 30,
                           cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every district alert implied after some trigger interval."""
    complete = quality.complete_readings(flagged).withColumn(
        "bucket", _bucket(F.col("kafka_timestamp"), interval_seconds))
    per_bucket = complete.groupBy(*DISTRICT_KEY, "bucket").agg(
        F.count(F.lit(1)).alias("meters"),
        grid.count_status("overload").alias("overloads"),
        grid.count_status("voltage_drop").alias("drops"))
    running = per_bucket.withColumns(_running(["meters", "overloads", "drops"], list(DISTRICT_KEY)))
    status = grid.district_status(F.col("drops"), F.col("overloads"), F.col("meters"), cfg)
    states = running.withColumn("alert_type", status)
    final = (states.groupBy(*DISTRICT_KEY)
             .agg(F.max_by("alert_type", F.col("bucket")).alias("final_status")))
    raised = states.filter(F.col("alert_type") != "normal")
    history = raised.groupBy(*DISTRICT_KEY, "alert_type").agg(
        F.min("bucket").alias("first_raised_at"), F.max("bucket").alias("last_raised_at"),
        F.count(F.lit(1)).alias("raised_batches"))
    key = [history[k].eqNullSafe(final[k]) for k in DISTRICT_KEY]
    cond = key[0]
    for c in key[1:]:
        cond = cond & c
    j = history.join(final, cond, "left")
    return j.select(
        F.lit("district").alias("scope"), *[history[k] for k in DISTRICT_KEY],
        history["alert_type"], "first_raised_at", "last_raised_at", "raised_batches",
        F.coalesce(F.col("final_status") == history["alert_type"], F.lit(False)).alias("active_at_end"))


def quality_alert_history(flagged: DataFrame, expected_meters: int, expected_districts: int,
                          interval_seconds: int = 30, cfg: GridConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every data-quality alert implied after some trigger interval.

    Running distinct counts are running sums of first arrivals: a meter (or
    district) counts in the interval where the cycle first received it.
    """
    rows = (flagged.filter(F.col("cycle_id").isNotNull())
            .withColumn("bucket", _bucket(F.col("kafka_timestamp"), interval_seconds)))
    sums = rows.groupBy("cycle_id", "bucket").agg(
        F.count(F.lit(1)).alias("total_records"),
        *[F.sum(c).cast("long").alias(n) for c, n in (
            ("missing_required_field", "missing_values_count"),
            ("invalid_voltage", "invalid_voltage_count"),
            ("invalid_current", "invalid_current_count"),
            ("invalid_energy", "invalid_energy_count"),
            ("inconsistent_energy", "inconsistent_energy_count"),
            ("invalid_record", "invalid_records_count"))])

    def first_seen(col: str, name: str) -> DataFrame:
        return (rows.filter(F.col(col).isNotNull()).groupBy("cycle_id", col)
                .agg(F.min("bucket").alias("bucket"))
                .groupBy("cycle_id", "bucket").agg(F.count(F.lit(1)).alias(name)))

    joined = (sums.join(first_seen("meter_id", "distinct_meters"), ["cycle_id", "bucket"], "left")
              .join(first_seen("district", "district_count"), ["cycle_id", "bucket"], "left")
              .join(first_seen("zone_type", "zone_type_count"), ["cycle_id", "bucket"], "left")
              .fillna(0, ["distinct_meters", "district_count", "zone_type_count"]))
    measures = [c for c in joined.columns if c not in ("cycle_id", "bucket")]
    running = joined.withColumns(_running(measures, ["cycle_id"]))
    report = quality.coverage_metrics(running, expected_meters, expected_districts, cfg)
    fired = quality.quality_alerts(report, cfg=cfg, carry=("bucket",))
    last = report.groupBy("cycle_id").agg(F.max("bucket").alias("_last"))
    history = fired.groupBy("cycle_id", "alert_type").agg(
        F.min("bucket").alias("first_raised_at"), F.max("bucket").alias("last_raised_at"),
        F.count(F.lit(1)).alias("raised_batches"))
    return (history.join(last, "cycle_id")
            .select(F.lit("quality").alias("scope"), "cycle_id", "alert_type", "first_raised_at",
                    "last_raised_at", "raised_batches",
                    (F.col("last_raised_at") == F.col("_last")).alias("active_at_end")))


def sticky_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """District and quality alerts ever raised while cycles filled, with
    when they were first and last implied and whether the final data still
    implies them."""
    inp = GridInputs(spark, data_dir)
    readings = decode.decode_meter_readings(
        inp.meter_messages, ("kafka_partition", "kafka_offset", "kafka_timestamp"))
    # Written once, since both histories read the flagged readings several times.
    flagged = inp.stored(quality.flag_readings(readings, inp.cfg))
    districts = district_alert_history(flagged, cfg=inp.cfg)
    cycles = quality_alert_history(flagged, quality.expected_meter_count(flagged), inp.expected_districts,
                                   cfg=inp.cfg)
    return districts.unionByName(cycles, allowMissingColumns=True)
