"""Operations-view jobs: the dashboard's queries over a folder of tables.

District rows are rolled up from the folder's meter messages, or read from
``table``, the path of the district table that the district stream keeps; a
view of one ``cycle`` then reads only that cycle's partition.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import grid, views
from gridlens.plans.inputs import GridInputs
from gridlens.session import new_work_dir
from gridlens.sources.tables import read_table
from gridlens.streaming.reports import district_report


def _inputs(spark: SparkSession, data_dir: str, table: str | None) -> GridInputs:
    """The folder's inputs; the district rows come from ``table``, if given."""
    inp = GridInputs(spark, data_dir)
    if table is not None:
        inp.__dict__["districts"] = read_table(spark, table).select(*grid.DISTRICT_COLUMNS)
    return inp


def recent_district_rows(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    inp = _inputs(spark, data_dir, table)
    return views.recent_district_rows(inp.districts, inp.cfg.recent_rows)


def cycle_slice(spark: SparkSession, data_dir: str, cycle: int | None = None,
                districts: Iterable[str] | None = None, table: str | None = None) -> DataFrame:
    """District rows of the chosen cycle (default: the latest) and districts (default: all)."""
    return views.cycle_slice(_inputs(spark, data_dir, table).districts, cycle, districts)


def district_map_points(spark: SparkSession, data_dir: str, cycle: int | None = None,
                        districts: Iterable[str] | None = None, table: str | None = None) -> DataFrame:
    return views.district_map_points(cycle_slice(spark, data_dir, cycle, districts, table))


def cycle_status_view(spark: SparkSession, data_dir: str, cycle: int | None = None,
                      table: str | None = None) -> DataFrame:
    inp = _inputs(spark, data_dir, table)
    progress = grid.cycle_progress(inp.districts, inp.expected_districts, cfg=inp.cfg)
    return views.cycle_status_view(inp.districts, progress, cycle)


def cycle_kpis(spark: SparkSession, data_dir: str, cycle: int | None = None,
               districts: Iterable[str] | None = None, table: str | None = None) -> DataFrame:
    return views.cycle_kpis(cycle_slice(spark, data_dir, cycle, districts, table))


def zone_summary(spark: SparkSession, data_dir: str, cycle: int | None = None,
                 districts: Iterable[str] | None = None, table: str | None = None) -> DataFrame:
    return views.zone_summary(cycle_slice(spark, data_dir, cycle, districts, table))


def consumption_heatmap(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    inp = _inputs(spark, data_dir, table)
    return views.consumption_heatmap(inp.districts, inp.cfg.heatmap_rows)


def cycle_list(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    return views.cycle_list(_inputs(spark, data_dir, table).districts)


def district_ranking(spark: SparkSession, data_dir: str, cycle: int | None = None,
                     districts: Iterable[str] | None = None, table: str | None = None) -> DataFrame:
    return views.district_ranking(cycle_slice(spark, data_dir, cycle, districts, table))


def voltage_history(spark: SparkSession, data_dir: str, districts: Iterable[str] | None = None,
                    table: str | None = None) -> DataFrame:
    return views.voltage_history(_inputs(spark, data_dir, table).districts, districts)


def cycle_alert_feed(spark: SparkSession, data_dir: str, cycle: int | None = None,
                     table: str | None = None) -> DataFrame:
    inp = _inputs(spark, data_dir, table)
    return views.cycle_alert_feed(grid.district_alerts(inp.districts, cfg=inp.cfg), inp.districts, cycle)


def operations_dashboard(spark: SparkSession, data_dir: str, cycle: int | None = None,
                         districts: Iterable[str] | None = None, store: str | None = None) -> DataFrame:
    """Every panel of the operations view for a cycle and districts.

    Reads only the district and progress tables below ``store``, which the
    district stream keeps; without one they are built from the folder first.
    """
    if store is None:
        inp = GridInputs(spark, data_dir)
        store = new_work_dir(spark, "dashboard")
        district_report(inp.expected_districts, inp.cfg).add(inp.flagged, store, 0)
    return views.dashboard_panels(read_table(spark, f"{store}/district_consumption"),
                                  read_table(spark, f"{store}/cycle_progress"), cycle, districts)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.model_leaderboard(GridInputs(spark, data_dir).model_runs)


def latest_news_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.latest_news_metrics(GridInputs(spark, data_dir).model_runs)
