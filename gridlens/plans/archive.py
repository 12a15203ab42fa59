"""Archive, cycle completion and retention jobs, plus the ingest decoders of
weather and news, over a folder of tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.config import CONCENTRATOR_TOPIC
from gridlens.operators import cycles, grid, weather
from gridlens.plans.inputs import GridInputs
from gridlens.session import new_work_dir
from gridlens.sources import decode, tables
from gridlens.sources.archive import ARCHIVE_COLUMNS, route_grid_topics as archive_routes
from gridlens.sources.store import ARCHIVES, GridStore

DEFAULT_SPLIT_TIME = datetime(2026, 3, 2, 12, 0, 0, tzinfo=timezone.utc)


def decode_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_weather(GridInputs(spark, data_dir).weather_messages)


def decode_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_news(GridInputs(spark, data_dir).news_messages)


def weather_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = GridInputs(spark, data_dir)
    return weather.weather_conditions(decode.decode_weather(inp.weather_messages), inp.cfg)


def _archived(inp: GridInputs, name: str) -> GridStore:
    """A fresh store holding the folder's grid topics in their archives and
    the folder's ledger."""
    store = GridStore(inp.spark, new_work_dir(inp.spark, name))
    store.append_archives(inp.routed)
    store.seed_ledger(inp.cycle_ledger)
    return store


def route_grid_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the grid topics to the three archive tables; returns the
    archived rows."""
    store = _archived(GridInputs(spark, data_dir), "archive")
    rows = None
    for target in ARCHIVES:
        a = store.archive(target).select(*ARCHIVE_COLUMNS)
        rows = a if rows is None else rows.unionByName(a)
    return rows


def _of_concentrators(inp: GridInputs) -> DataFrame:
    """The concentrators' messages, told by their topic before any payload is parsed."""
    return inp.meter_messages.unionByName(inp.rollup_messages).filter(F.col("topic") == CONCENTRATOR_TOPIC)


def _concentrators(inp: GridInputs) -> tuple[DataFrame, int]:
    conc = archive_routes(_of_concentrators(inp))
    return conc, cycles.expected_concentrator_count(conc)


def _newly(inp: GridInputs) -> DataFrame:
    conc, expected = _concentrators(inp)
    return cycles.newly_completed_cycles(conc, inp.cycle_ledger, expected)


def newly_completed_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _newly(GridInputs(spark, data_dir))


def cycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives the topics, marks newly completed cycles in the ledger with
    their archive counts, and returns those audit rows."""
    inp = GridInputs(spark, data_dir)
    _, expected = _concentrators(inp)
    return _archived(inp, "audit").complete_cycles(expected)


def purge_completed_cycles(spark: SparkSession, data_dir: str, enabled: bool = True) -> DataFrame:
    """Archives the topics, completes cycles, then purges the raw meter rows
    of every completed cycle and records it in the ledger, unless retention is
    not ``enabled``. Returns the deletions."""
    inp = GridInputs(spark, data_dir)
    _, expected = _concentrators(inp)
    store = _archived(inp, "retention")
    store.complete_cycles(expected)
    return store.purge_completed(enabled=enabled)


def late_readings_after_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = GridInputs(spark, data_dir)
    _, expected = _concentrators(inp)
    conc = archive_routes(_of_concentrators(inp), extra=("kafka_timestamp",))
    readings = decode.decode_meter_readings(
        inp.meter_messages, ("kafka_partition", "kafka_offset", "kafka_timestamp"))
    return cycles.late_readings_after_completion(cycles.completion_times(conc, expected), readings)


def upsert_district_table(spark: SparkSession, data_dir: str,
                          split_time: datetime = DEFAULT_SPLIT_TIME) -> DataFrame:
    """Builds the keyed district table from messages before ``split_time``,
    then applies the later messages as an update that rewrites only the
    cycles they touch (late rows touch old cycles), twice to show that a
    replayed update changes nothing. Returns the table as stored."""
    inp = GridInputs(spark, data_dir)
    path = new_work_dir(spark, "district_table") + "/district_consumption"
    split = F.lit(split_time)
    msgs = inp.meter_messages
    before = GridInputs.from_messages(inp, msgs.filter(F.col("kafka_timestamp") < split))
    # District rows and cycles are few; each is computed once, however often it is written.
    earlier = before.districts.persist()
    tables.write_partitions(earlier, path, "cycle_id")
    earlier.unpersist()
    touched = (decode.decode_meter_readings(
        msgs.filter(F.col("kafka_timestamp") >= split), ("kafka_partition",))
        .select("cycle_id").filter(F.col("cycle_id").isNotNull()).distinct()).persist()
    affected = inp.complete.join(cycles.cycle_set(touched), "cycle_id", "left_semi")
    update = grid.district_consumption(affected, inp.cfg).persist()
    for _ in range(2):
        tables.write_partitions(update, path, "cycle_id", touched)
    update.unpersist()
    touched.unpersist()
    return tables.read_table(spark, path).select(*inp.districts.columns)


__all__ = ["decode_weather", "decode_news", "weather_conditions", "route_grid_topics",
           "newly_completed_cycles", "cycle_audit", "purge_completed_cycles",
           "late_readings_after_completion", "upsert_district_table"]
