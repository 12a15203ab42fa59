"""The Spark jobs against the reference SQL run by DuckDB on the same tables."""

import datetime as dt
import math
import os
from collections import defaultdict

import duckdb
import pytest

from gridlens.plans import archive, dashboard, dashboard_sql, forecasting, forecasting_sql, reports
from gridlens.plans.reports_sql import REFERENCE_SQL as REPORT_SQL

REFERENCE_SQL = dict(REPORT_SQL)
REFERENCE_SQL.update({
    "cycle_slice": dashboard_sql.CYCLE_SLICE_SQL,
    "district_map_points": dashboard_sql.DISTRICT_MAP_POINTS_SQL,
    "cycle_kpis": dashboard_sql.CYCLE_KPIS_SQL,
    "zone_summary": dashboard_sql.ZONE_SUMMARY_SQL,
    "district_ranking": dashboard_sql.DISTRICT_RANKING_SQL,
    "voltage_history": dashboard_sql.VOLTAGE_HISTORY_SQL,
    "recent_district_rows": dashboard_sql.RECENT_DISTRICT_ROWS_SQL,
    "consumption_heatmap": dashboard_sql.CONSUMPTION_HEATMAP_SQL,
    "cycle_status_view": dashboard_sql.CYCLE_STATUS_VIEW_SQL,
    "cycle_alert_feed": dashboard_sql.CYCLE_ALERT_FEED_SQL,
    "forecast_error_summary": forecasting_sql.FORECAST_ERROR_SUMMARY_SQL,
    "latest_predictions": forecasting_sql.LATEST_PREDICTIONS_SQL,
    "latest_prediction_error": forecasting_sql.LATEST_PREDICTION_ERROR_SQL,
    "prediction_history": forecasting_sql.PREDICTION_HISTORY_SQL,
})

JOBS = {
    "decode_meter_readings": reports.decode_meter_readings,
    "flag_readings": reports.flag_readings,
    "district_consumption": reports.district_consumption,
    "cycle_quality_report": reports.cycle_quality_report,
    "distributor_rollup": reports.distributor_rollup,
    "district_cycle_totals": reports.district_cycle_totals,
    "latest_district_state": reports.latest_district_state,
    "forecast_comparison": forecasting.forecast_comparison,
    "cycle_list": dashboard.cycle_list,
    "model_leaderboard": dashboard.model_leaderboard,
    "latest_news_metrics": dashboard.latest_news_metrics,
    "concentrator_rollup": reports.concentrator_rollup,
    "rollup_reconciliation": reports.rollup_reconciliation,
    "weather_conditions": archive.weather_conditions,
    "cycle_slice": dashboard.cycle_slice,
    "district_map_points": dashboard.district_map_points,
    "cycle_kpis": dashboard.cycle_kpis,
    "zone_summary": dashboard.zone_summary,
    "district_ranking": dashboard.district_ranking,
    "voltage_history": dashboard.voltage_history,
    "recent_district_rows": dashboard.recent_district_rows,
    "consumption_heatmap": dashboard.consumption_heatmap,
    "cycle_status_view": dashboard.cycle_status_view,
    "cycle_alert_feed": dashboard.cycle_alert_feed,
    "forecast_error_summary": forecasting.forecast_error_summary,
    "latest_predictions": forecasting.latest_predictions,
    "latest_prediction_error": forecasting.latest_prediction_error,
    "prediction_history": forecasting.prediction_history,
}
TABLES = ("meter_messages", "rollup_messages", "weather_messages", "news_messages",
          "grid_districts", "model_runs", "cycle_ledger")


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def split(row):
    exact, floats = [], []
    for v in row:
        v = norm(v)
        (floats if isinstance(v, float) else exact).append(v)
    return tuple(exact), floats


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))


def assert_rows_match(got, want):
    assert len(got) == len(want)
    groups = defaultdict(list)
    for r in want:
        k, f = split(r)
        groups[k].append(f)
    for r in got:
        k, f = split(r)
        assert k in groups, k
        options = groups[k]
        hit = next((i for i, o in enumerate(options)
                    if len(o) == len(f) and all(close(x, y) for x, y in zip(f, o))), None)
        assert hit is not None, (k, f, options[:3])
        options.pop(hit)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    cols, want = duck(path, REFERENCE_SQL[name])
    df = JOBS[name](spark, path)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert_rows_match(got, want)
