"""Reference SQL (DuckDB dialect) of the operations-view queries in
``dashboard``, built on the district rows of ``reports_sql``."""

from __future__ import annotations

from gridlens.plans.reports_sql import DISTRICT_COLUMNS, READINGS_CTE

SLICE_CTE = f"""{READINGS_CTE},
slice AS (
  SELECT * FROM district_rows WHERE cycle_id = (SELECT max(cycle_id) FROM district_rows)
)"""

KEY_ORDER = ("city ASC NULLS FIRST, district ASC NULLS FIRST, zone_type ASC NULLS FIRST, "
             "latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, concentrator_id ASC NULLS FIRST")

CYCLE_SLICE_SQL = f"""WITH {SLICE_CTE}
SELECT {DISTRICT_COLUMNS} FROM slice"""

DISTRICT_MAP_POINTS_SQL = f"""WITH {SLICE_CTE}
SELECT district, city, concentrator_id, latitude, longitude, total_energy_consumption,
       district_status, zone_type, avg_voltage, avg_current, total_meters, overload_count,
       voltage_drop_count
FROM slice"""

CYCLE_KPIS_SQL = f"""WITH {SLICE_CTE}
SELECT coalesce(sum(total_energy_consumption), 0.0) AS total_energy,
       avg(avg_voltage) AS avg_voltage,
       CAST(coalesce(sum(total_meters), 0) AS BIGINT) AS total_meters,
       CAST(count(DISTINCT district) AS BIGINT) AS district_count,
       CAST(count(*) FILTER (WHERE district_status <> 'normal') AS BIGINT) AS alert_count
FROM slice"""

ZONE_SUMMARY_SQL = f"""WITH {SLICE_CTE},
zones AS (
  SELECT zone_type, sum(total_energy_consumption) AS total_energy, avg(avg_voltage) AS avg_voltage,
         CAST(sum(total_meters) AS BIGINT) AS total_meters
  FROM slice GROUP BY zone_type
)
SELECT zone_type, total_energy, avg_voltage, total_meters,
       CASE WHEN sum(total_energy) OVER () = 0 THEN NULL
            ELSE total_energy / sum(total_energy) OVER () * 100.0 END AS energy_share_percent
FROM zones"""

DISTRICT_RANKING_SQL = f"""WITH {SLICE_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_energy_consumption DESC NULLS LAST,
                                        district ASC NULLS FIRST, city ASC NULLS FIRST,
                                        concentrator_id ASC NULLS FIRST) AS INTEGER) AS position,
       district, city, concentrator_id, zone_type, total_energy_consumption, avg_voltage,
       avg_current, total_meters, overload_count, voltage_drop_count, invalid_record_count,
       quality_score, district_status, last_meter_timestamp
FROM slice"""

VOLTAGE_HISTORY_SQL = f"""WITH {READINGS_CTE}
SELECT cycle_id, city, district, zone_type, latitude, longitude, concentrator_id, avg_voltage
FROM district_rows ORDER BY cycle_id, district"""

RECENT_DISTRICT_ROWS_SQL = f"""WITH {READINGS_CTE},
newest AS (
  SELECT * FROM district_rows
  ORDER BY last_meter_timestamp DESC NULLS LAST, cycle_id ASC NULLS FIRST, {KEY_ORDER}
  LIMIT 1500
)
SELECT CAST(row_number() OVER (ORDER BY cycle_id ASC NULLS FIRST, district ASC NULLS FIRST,
                                        cycle_id ASC NULLS FIRST, {KEY_ORDER}) AS INTEGER) AS position,
       {DISTRICT_COLUMNS}
FROM newest"""

CONSUMPTION_HEATMAP_SQL = f"""WITH {READINGS_CTE},
newest AS (
  SELECT * FROM district_rows WHERE last_meter_timestamp IS NOT NULL
  ORDER BY last_meter_timestamp DESC, cycle_id ASC NULLS FIRST, {KEY_ORDER}
  LIMIT 100
),
cells AS (
  SELECT district, strftime(last_meter_timestamp, '%H:%M') AS label,
         sum(total_energy_consumption) AS e
  FROM newest GROUP BY 1, 2
),
grid AS (
  SELECT d.district, l.label FROM (SELECT DISTINCT district FROM cells) d,
                                  (SELECT DISTINCT label FROM cells) l
)
SELECT g.district, g.label, coalesce(c.e, 0.0) AS total_energy
FROM grid g LEFT JOIN cells c ON c.district = g.district AND c.label = g.label"""

CYCLE_STATUS_VIEW_SQL = f"""WITH {READINGS_CTE},
progress AS (
  SELECT cycle_id, CAST(count(DISTINCT district) AS BIGINT) AS district_count,
         CASE WHEN count(DISTINCT district) >= (SELECT count(*) FROM grid_districts)
              THEN 'completed' ELSE 'processing' END AS status
  FROM district_rows WHERE cycle_id IS NOT NULL GROUP BY cycle_id
),
selected AS (SELECT max(cycle_id) AS cycle_id FROM district_rows)
SELECT s.cycle_id, coalesce(p.status, 'unknown') AS status,
       CAST(coalesce(p.district_count, 0) AS BIGINT) AS district_count
FROM selected s LEFT JOIN progress p ON p.cycle_id = s.cycle_id"""

CYCLE_ALERT_FEED_SQL = f"""WITH {SLICE_CTE},
alerts AS (SELECT * FROM slice WHERE district_status <> 'normal')
SELECT cycle_id, city, district, zone_type, latitude, longitude, concentrator_id,
       district_status AS alert_type, total_energy_consumption, avg_voltage,
       district || ' | ' || district_status || ' | Consumption='
         || CASE WHEN isnan(total_energy_consumption) THEN 'nan'
                 ELSE printf('%.2f', CAST(round(CAST(round(total_energy_consumption, 10) AS DECIMAL(38, 10)), 2) AS DOUBLE)) END
         || ' kWh | Voltage='
         || CASE WHEN isnan(avg_voltage) THEN 'nan'
                 ELSE printf('%.2f', CAST(round(CAST(round(avg_voltage, 10) AS DECIMAL(38, 10)), 2) AS DOUBLE)) END
         || ' V' AS message
FROM alerts"""
