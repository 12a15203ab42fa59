"""Queries behind the operations dashboard.

They read the district table, its alerts and progress, and the model run
history. Only top-n selections are numbered (1, 2, ...) in one task; lists
that grow with the data are numbered partition by partition.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridlens.config import CLASSIFICATION_TASK, REGRESSION_TASK
from gridlens.functions.text import alert_message
from gridlens.functions.time import minute_label
from gridlens.operators.grid import DISTRICT_COLUMNS
from gridlens.schemas import DISTRICT_KEY
from gridlens.session import checkpoint_root


def _key_order() -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in DISTRICT_KEY]


def most_recent(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in ``order``: a distributed top-k."""
    return df.orderBy(*order).limit(int(n))


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Numbers the rows 1, 2, ... in ``order``. Use on bounded sets only."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def number_rows_distributed(df: DataFrame, order: list[Column], name: str = "position",
                            partitions: int | None = None) -> DataFrame:
    """Numbers the rows 1, 2, ... in ``order`` without moving them to one task.

    The rows are range-partitioned and sorted within each partition; one
    count per partition (a list as long as the partition count) gives each
    partition's first position, and a row's position is that offset plus its
    rank inside the partition, read from ``monotonically_increasing_id``
    (partition id in the upper bits, record number in the lower 33).

    Range bounds come from a sample drawn anew by every job, so the sorted
    partitions are checkpointed once (to the session's checkpoint folder)
    and both the counts and the positions are read from that copy.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    counts = {r["_pid"]: r["count"] for r in ordered.groupBy("_pid").count().collect()}
    offsets, running = {}, 0
    for pid in sorted(counts):
        offsets[pid] = running
        running += counts[pid]
    offset = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) \
        if offsets else F.create_map(F.lit(0), F.lit(0))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ordered.withColumn(name, (offset[F.col("_pid")] + local + 1).cast("int"))
            .drop("_pid", "_mid"))


def recent_district_rows(districts: DataFrame, n: int = 1500) -> DataFrame:
    """The n newest district rows, listed by cycle, district and key."""
    newest = most_recent(districts, n, [F.col("last_meter_timestamp").desc_nulls_last(),
                                        *_key_order()])
    listed = number_rows(newest, [F.col("cycle_id").asc_nulls_first(),
                                  F.col("district").asc_nulls_first(), *_key_order()])
    return listed.select("position", *DISTRICT_COLUMNS)


def selected_cycle(districts: DataFrame, cycle: int | None = None) -> DataFrame:
    """One row naming the selected cycle (default: the highest present)."""
    if cycle is not None:
        return districts.sparkSession.createDataFrame([(int(cycle),)], "cycle_id int")
    return districts.agg(F.max("cycle_id").alias("cycle_id"))


def cycle_slice(districts: DataFrame, cycle: int | None = None,
                names: Iterable[str] | None = None) -> DataFrame:
    """District rows of one cycle, optionally of some districts only."""
    if cycle is not None:
        rows = districts.filter(F.col("cycle_id") == int(cycle))
    else:
        sel = F.broadcast(selected_cycle(districts).withColumnRenamed("cycle_id", "_sel"))
        rows = districts.join(sel, districts["cycle_id"] == sel["_sel"]).drop("_sel")
    if names is not None:
        rows = rows.filter(F.col("district").isin(list(names)))
    return rows.select(*DISTRICT_COLUMNS)


def district_map_points(slice_: DataFrame) -> DataFrame:
    return slice_.select("district", "city", "concentrator_id", "latitude", "longitude",
                         "total_energy_consumption", "district_status", "zone_type",
                         "avg_voltage", "avg_current", "total_meters", "overload_count",
                         "voltage_drop_count")


def cycle_status_view(districts: DataFrame, progress: DataFrame,
                      cycle: int | None = None) -> DataFrame:
    """Exactly one row: the selected cycle's status and districts received."""
    sel = selected_cycle(districts, cycle)
    j = sel.join(progress.select("cycle_id", "status", "district_count"), "cycle_id", "left")
    return j.select("cycle_id", F.coalesce("status", F.lit("unknown")).alias("status"),
                    F.coalesce("district_count", F.lit(0)).cast("long").alias("district_count"))


def cycle_kpis(slice_: DataFrame) -> DataFrame:
    """Exactly one row of headline figures of a cycle slice."""
    return slice_.agg(
        F.coalesce(F.sum("total_energy_consumption"), F.lit(0.0)).alias("total_energy"),
        F.avg("avg_voltage").alias("avg_voltage"),
        F.coalesce(F.sum("total_meters"), F.lit(0)).cast("long").alias("total_meters"),
        F.count_distinct("district").cast("long").alias("district_count"),
        F.count_if(F.col("district_status") != "normal").cast("long").alias("alert_count"))


def zone_summary(slice_: DataFrame) -> DataFrame:
    """Load per zone type and each zone's share of the slice's load."""
    z = slice_.groupBy("zone_type").agg(
        F.sum("total_energy_consumption").alias("total_energy"),
        F.avg("avg_voltage").alias("avg_voltage"),
        F.sum("total_meters").cast("long").alias("total_meters"))
    # The share's denominator runs over the handful of zone rows only.
    whole = F.sum("total_energy").over(Window.partitionBy())
    return z.select("zone_type", "total_energy", "avg_voltage", "total_meters",
                    (F.try_divide(F.col("total_energy"), whole) * 100.0).alias("energy_share_percent"))


def consumption_heatmap(districts: DataFrame, n: int = 100, pattern: str = "HH:mm") -> DataFrame:
    """Load by district and minute label over the n newest district rows.

    Every district and label among the selected rows get a cell, 0 where the
    pair has no row: the selection is pivoted to one column per label and
    unpivoted back to long form.
    """
    newest = most_recent(districts.filter(F.col("last_meter_timestamp").isNotNull()), n,
                         [F.col("last_meter_timestamp").desc(), *_key_order()])
    cells = (newest.select("district", minute_label("last_meter_timestamp", pattern).alias("label"),
                           "total_energy_consumption")
             .groupBy("district", "label").agg(F.sum("total_energy_consumption").alias("e"))
             .persist())  # at most n rows, needed for the labels and for the cells
    labels = sorted(r[0] for r in cells.select("label").distinct().collect())
    if not labels:
        return cells.select("district", "label", F.col("e").alias("total_energy"))
    names = [f"l{i}" for i in range(len(labels))]
    wide = (cells.groupBy("district").pivot("label", labels).agg(F.first("e"))
            .toDF("district", *names))
    long = wide.unpivot("district", names, "slot", "total_energy")
    mapping = F.create_map(*[x for i, lab in enumerate(labels)
                             for x in (F.lit(names[i]), F.lit(lab))])
    return long.select("district", mapping[F.col("slot")].alias("label"),
                       F.coalesce("total_energy", F.lit(0.0)).alias("total_energy"))


def cycle_list(districts: DataFrame) -> DataFrame:
    cycles = districts.filter(F.col("cycle_id").isNotNull()).select("cycle_id").distinct()
    return number_rows_distributed(cycles, [F.col("cycle_id")]).select("position", "cycle_id")


def district_ranking(slice_: DataFrame) -> DataFrame:
    """A cycle's district rows by load, largest first (NaN counts as largest)."""
    ranked = number_rows_distributed(slice_, [F.col("total_energy_consumption").desc(),
                                              F.col("district").asc_nulls_first(),
                                              F.col("city").asc_nulls_first(),
                                              F.col("concentrator_id").asc_nulls_first()])
    return ranked.select("position", "district", "city", "concentrator_id", "zone_type",
                         "total_energy_consumption", "avg_voltage", "avg_current",
                         "total_meters", "overload_count", "voltage_drop_count",
                         "invalid_record_count", "quality_score", "district_status",
                         "last_meter_timestamp")


def voltage_history(districts: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    rows = districts if names is None else districts.filter(F.col("district").isin(list(names)))
    return (rows.select(*DISTRICT_KEY, "avg_voltage")
            .orderBy(F.col("cycle_id").asc_nulls_first(), F.col("district").asc_nulls_first()))


def cycle_alert_feed(alerts: DataFrame, districts: DataFrame,
                     cycle: int | None = None) -> DataFrame:
    """The selected cycle's district alerts, each with a one-line message."""
    sel = F.broadcast(selected_cycle(districts, cycle).withColumnRenamed("cycle_id", "_sel"))
    rows = alerts.join(sel, alerts["cycle_id"] == sel["_sel"]).drop("_sel")
    return rows.select(*DISTRICT_KEY, "alert_type", "total_energy_consumption", "avg_voltage",
                       alert_message(F.col("district"), F.col("alert_type"),
                                     F.col("total_energy_consumption"),
                                     F.col("avg_voltage")).alias("message"))


def model_leaderboard(model_runs: DataFrame) -> DataFrame:
    """Regression metric history, newest first."""
    rows = model_runs.filter(F.col("task") == REGRESSION_TASK)
    # Rows equal in time and model are ordered by their metrics, so that
    # positions are reproducible; repeated rows stay next to each other.
    ties = [F.col(c).asc_nulls_first() for c in ("mae", "rmse", "r2_score", "training_time_seconds",
                                                 "inference_time_seconds", "train_rows", "test_rows")]
    ranked = number_rows_distributed(rows, [F.col("created_at").desc(), F.col("model_name").asc(),
                                            *ties])
    return ranked.select("position", "created_at", "model_name", "mae", "rmse", "r2_score",
                         "training_time_seconds", "inference_time_seconds", "train_rows",
                         "test_rows")


def latest_news_metrics(model_runs: DataFrame) -> DataFrame:
    """The newest news-classifier run."""
    rows = model_runs.filter(F.col("task") == CLASSIFICATION_TASK)
    return (rows.orderBy(F.col("created_at").desc()).limit(1)
            .select("created_at", "model_name", "accuracy", "f1_score", "total_rows"))


def dashboard_panels(districts: DataFrame, progress: DataFrame, cycle: int | None = None,
                     names: Iterable[str] | None = None) -> DataFrame:
    """All figures of the operations view in one pass over the stored district rows.

    ``panel`` is ``headline``, ``zone`` or ``district`` for the chosen cycle
    (default: the latest) and districts (default: all that it has), or
    ``history`` for each cycle of these districts. No rows if none are chosen.
    """
    if cycle is None:
        cycle = districts.agg(F.max("cycle_id")).first()[0]
    chosen = cycle_slice(districts, -1 if cycle is None else cycle, names)
    rows = districts.withColumns({"chosen": F.col("cycle_id") == F.lit(cycle), "district_name": F.col("district")})
    if names is None:
        rows = rows.join(chosen.select("district").distinct(), "district", "left_semi")
    else:
        rows = rows.filter(F.col("district").isin(list(names)) & F.lit(not chosen.isEmpty()))

    of_chosen, of_zone, of_district, of_cycle = [F.col(c) for c in ("chosen", "zone_type", "district", "cycle_id")]
    levels = rows.groupingSets(
        [[of_chosen], [of_chosen, of_zone], [of_chosen, of_district], [of_cycle, of_district]],
        of_chosen, of_zone, of_district, of_cycle).agg(
        F.grouping("zone_type").alias("no_zone"), F.grouping("district").alias("no_district"), F.grouping("cycle_id").alias("no_cycle"),
        F.sum("total_energy_consumption").alias("total_energy"), F.avg("avg_voltage").alias("avg_voltage"),
        F.sum("total_meters").cast("long").alias("total_meters"),
        # Grouping replaces its own columns, so distinct districts are counted from a copy.
        F.count_distinct("district_name").alias("district_count"),
        F.count_if(F.col("district_status") != "normal").alias("alert_count"))
    panel = (F.when(F.col("no_cycle") == 0, "history").when(F.col("no_zone") == 0, "zone")
             .when(F.col("no_district") == 0, "district").otherwise("headline"))
    item = (F.when(F.col("panel") == "headline", "all").when(F.col("panel") == "zone", F.col("zone_type"))
            .otherwise(F.col("district")))
    found = levels.withColumn("panel", panel).filter((F.col("panel") == "history") | F.col("chosen"))
    found = found.withColumns({"item": item, "cycle_id": F.coalesce("cycle_id", F.lit(cycle).cast("int"))})
    status = progress.select("cycle_id", F.col("status").alias("cycle_status"))
    return found.join(status, "cycle_id", "left").select(
        "panel", "cycle_id", "item", F.coalesce("cycle_status", F.lit("unknown")).alias("cycle_status"),
        "total_energy", "avg_voltage", "total_meters", "district_count", "alert_count")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The sorted non-null values of a column (cycles to pick from, the
    districts of a cycle, districts with comparisons)."""
    return (df.select(column).filter(F.col(column).isNotNull()).distinct()
            .orderBy(column))
