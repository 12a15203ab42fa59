"""Reference SQL (DuckDB dialect) of the forecast-scoring queries in
``forecasting``, over the last-value stand-in forecasts."""

from __future__ import annotations

from gridlens.plans.reports_sql import FORECAST_COMPARISON_SQL, READINGS_CTE

COMPARISON_CTE = f"""{READINGS_CTE},
forecasts AS (
  SELECT cycle_id + 1 AS predicted_cycle_id, district,
         total_energy_consumption AS predicted_consumption
  FROM district_cycle_rows
),
comparisons AS (
  SELECT a.cycle_id, a.district, a.zone_type, a.total_energy_consumption AS actual_consumption,
         f.predicted_consumption,
         abs(a.total_energy_consumption - f.predicted_consumption) AS absolute_error,
         CASE WHEN a.total_energy_consumption = 0 THEN 0.0
              ELSE abs(a.total_energy_consumption - f.predicted_consumption)
                   / a.total_energy_consumption * 100.0 END AS percentage_error
  FROM forecasts f JOIN district_cycle_rows a
    ON a.cycle_id = f.predicted_cycle_id AND a.district = f.district
)"""

FORECAST_ERROR_SUMMARY_SQL = f"""WITH {COMPARISON_CTE}
SELECT district, CAST(count(*) AS BIGINT) AS compared_cycles, avg(absolute_error) AS mae,
       sqrt(avg((actual_consumption - predicted_consumption)
                * (actual_consumption - predicted_consumption))) AS rmse,
       avg(percentage_error) AS mape, sum(actual_consumption) AS total_actual,
       CAST(max(cycle_id) AS INTEGER) AS last_cycle_id
FROM comparisons GROUP BY district"""

LATEST_PREDICTIONS_SQL = f"""WITH {COMPARISON_CTE},
newest AS (SELECT * FROM forecasts WHERE predicted_cycle_id = (SELECT max(predicted_cycle_id) FROM forecasts))
SELECT CAST(row_number() OVER (ORDER BY predicted_consumption DESC, district ASC) AS INTEGER) AS position,
       CAST(predicted_cycle_id AS INTEGER) AS predicted_cycle_id,
       CAST(predicted_cycle_id - 1 AS INTEGER) AS based_on_cycle_id, district, predicted_consumption
FROM newest"""

LATEST_PREDICTION_ERROR_SQL = f"""WITH {COMPARISON_CTE}
SELECT * FROM comparisons
QUALIFY row_number() OVER (PARTITION BY district ORDER BY cycle_id DESC) = 1"""

PREDICTION_HISTORY_SQL = f"""WITH {COMPARISON_CTE}
SELECT CAST(row_number() OVER (ORDER BY cycle_id) AS INTEGER) AS position, cycle_id, district,
       actual_consumption, predicted_consumption, absolute_error, percentage_error
FROM comparisons WHERE district = 'Haut Plateau'"""

__all__ = ["FORECAST_COMPARISON_SQL", "FORECAST_ERROR_SUMMARY_SQL", "LATEST_PREDICTIONS_SQL",
           "LATEST_PREDICTION_ERROR_SQL", "PREDICTION_HISTORY_SQL"]
