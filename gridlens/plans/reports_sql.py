"""Reference SQL (DuckDB dialect) of the grid reports.

Each constant states in plain SQL what its job in ``reports`` returns, over
the input tables registered as views under their own names. The tests run
them with DuckDB and compare with the Spark jobs; they are a second,
independent statement of the rules, not a way to run the jobs.
"""

from __future__ import annotations

ISO_PATTERN = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?"


def _text(key: str) -> str:
    return f"CASE WHEN json_type(j, '$.{key}') = 'VARCHAR' THEN json_extract_string(j, '$.{key}') END"


def _double(key: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract_string(j, '$.{key}') AS DOUBLE) END")


def _int(key: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{key}') IN ('BIGINT', 'UBIGINT') "
            f"AND TRY_CAST(json_extract_string(j, '$.{key}') AS INTEGER) IS NOT NULL "
            f"THEN CAST(json_extract_string(j, '$.{key}') AS INTEGER) END")


def _bigint(key: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{key}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(j, '$.{key}') AS BIGINT) END")


def _round_half_up(expr: str, places: int) -> str:
    """Half away from zero on the decimal value (NaN and infinities kept)."""
    return (f"CASE WHEN isnan({expr}) OR isinf({expr}) THEN {expr} ELSE CAST(round(CAST("
            f"round({expr}, 10) AS DECIMAL(38, 10)), {places}) AS DOUBLE) END")


def _iso_time(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{ISO_PATTERN}') THEN timezone('UTC', TRY_CAST("
            f"CASE WHEN regexp_matches({col}, '(Z|[+-]\\d{{2}}(:?\\d{{2}})?)$') THEN {col} "
            f"ELSE {col} || '+00:00' END AS TIMESTAMPTZ)) END")


READINGS_CTE = f"""
meter_json AS (
  SELECT kafka_partition, kafka_offset, kafka_timestamp,
         CASE WHEN json_valid(value) THEN value END AS j
  FROM meter_messages
),
readings AS (
  SELECT kafka_partition, kafka_offset, kafka_timestamp,
         {_text('level')} AS level, {_int('cycle_id')} AS cycle_id,
         {_text('city')} AS city, {_text('meter_id')} AS meter_id,
         {_text('distributor_id')} AS distributor_id,
         {_text('concentrator_id')} AS concentrator_id, {_text('district')} AS district,
         {_text('zone_type')} AS zone_type, {_double('latitude')} AS latitude,
         {_double('longitude')} AS longitude,
         {_double('energy_consumption')} AS energy_consumption,
         {_double('voltage')} AS voltage, {_double('current')} AS current,
         {_text('status')} AS status, {_text('timestamp')} AS timestamp
  FROM meter_json
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND json_type(j, '$.level') = 'VARCHAR' AND json_extract_string(j, '$.level') = 'meter'
),
decoded AS (
  SELECT *, {_iso_time('timestamp')} AS event_time FROM readings
),
checked AS (
  SELECT *, voltage * current / 1000.0 * 0.25 AS expected_energy FROM decoded
),
flagged AS (
  SELECT kafka_partition, kafka_offset, kafka_timestamp, cycle_id, city, meter_id,
         distributor_id, concentrator_id, district, zone_type, latitude, longitude,
         energy_consumption, voltage, current, status, timestamp, event_time,
         CASE WHEN cycle_id IS NULL OR meter_id IS NULL OR distributor_id IS NULL
                OR concentrator_id IS NULL OR district IS NULL OR zone_type IS NULL
                OR energy_consumption IS NULL OR voltage IS NULL OR current IS NULL
                OR timestamp IS NULL THEN 1 ELSE 0 END AS missing_required_field,
         CASE WHEN voltage IS NULL OR voltage < 170 OR voltage > 250 THEN 1 ELSE 0 END AS invalid_voltage,
         CASE WHEN current IS NULL OR current < 0 OR current > 200 THEN 1 ELSE 0 END AS invalid_current,
         CASE WHEN energy_consumption IS NULL OR energy_consumption < 0 OR energy_consumption > 10
              THEN 1 ELSE 0 END AS invalid_energy,
         expected_energy,
         abs(energy_consumption - expected_energy) AS energy_consistency_error,
         CASE WHEN expected_energy IS NULL OR energy_consumption IS NULL
                OR abs(energy_consumption - expected_energy) > 0.5 THEN 1 ELSE 0 END AS inconsistent_energy
  FROM checked
),
flags AS (
  SELECT *, greatest(missing_required_field, invalid_voltage, invalid_current, invalid_energy,
                     inconsistent_energy) AS invalid_record
  FROM flagged
),
complete AS (
  SELECT * FROM flags WHERE missing_required_field = 0
),
districts AS (
  SELECT cycle_id, city, district, zone_type, latitude, longitude, concentrator_id,
         sum(energy_consumption) AS total_energy_consumption,
         avg(voltage) AS avg_voltage, avg(current) AS avg_current,
         CAST(count(*) AS BIGINT) AS total_meters,
         CAST(count(*) FILTER (WHERE status = 'overload') AS BIGINT) AS overload_count,
         CAST(count(*) FILTER (WHERE status = 'voltage_drop') AS BIGINT) AS voltage_drop_count,
         CAST(sum(invalid_record) AS BIGINT) AS invalid_record_count,
         CAST(sum(missing_required_field) AS BIGINT) AS missing_values_count,
         CAST(sum(invalid_voltage) AS BIGINT) AS invalid_voltage_count,
         CAST(sum(invalid_current) AS BIGINT) AS invalid_current_count,
         CAST(sum(invalid_energy) AS BIGINT) AS invalid_energy_count,
         CAST(sum(inconsistent_energy) AS BIGINT) AS inconsistent_energy_count,
         max(event_time) AS last_meter_timestamp
  FROM complete
  GROUP BY cycle_id, city, district, zone_type, latitude, longitude, concentrator_id
),
district_rows AS (
  SELECT *,
         CASE WHEN voltage_drop_count > 0.02 * total_meters THEN 'voltage_risk'
              WHEN overload_count > 0.02 * total_meters THEN 'overload_risk'
              ELSE 'normal' END AS district_status,
         100.0 - CAST(invalid_record_count AS DOUBLE) / total_meters * 100.0 AS quality_score
  FROM districts
),
district_totals AS (
  SELECT cycle_id, district,
         arg_min(zone_type, (-total_meters, zone_type)) AS zone_type,
         sum(total_energy_consumption) AS total_energy_consumption,
         sum(avg_voltage * total_meters) / sum(total_meters) AS avg_voltage,
         sum(avg_current * total_meters) / sum(total_meters) AS avg_current,
         CAST(sum(total_meters) AS BIGINT) AS total_meters,
         CAST(sum(overload_count) AS BIGINT) AS overload_count,
         CAST(sum(voltage_drop_count) AS BIGINT) AS voltage_drop_count,
         max(last_meter_timestamp) AS processed_at
  FROM district_rows GROUP BY cycle_id, district
),
district_cycle_rows AS (
  SELECT cycle_id, district, zone_type, total_energy_consumption, avg_voltage, avg_current,
         total_meters, overload_count, voltage_drop_count,
         CASE WHEN voltage_drop_count > 0.02 * total_meters THEN 'voltage_risk'
              WHEN overload_count > 0.02 * total_meters THEN 'overload_risk'
              ELSE 'normal' END AS district_status,
         processed_at
  FROM district_totals
)"""

DISTRICT_COLUMNS = """cycle_id, city, district, zone_type, latitude, longitude, concentrator_id,
       total_energy_consumption, avg_voltage, avg_current, total_meters, overload_count,
       voltage_drop_count, invalid_record_count, missing_values_count, invalid_voltage_count,
       invalid_current_count, invalid_energy_count, inconsistent_energy_count,
       last_meter_timestamp, district_status, quality_score"""

DECODE_METER_READINGS_SQL = f"""WITH {READINGS_CTE}
SELECT kafka_partition, kafka_offset, level, cycle_id, city, meter_id, distributor_id,
       concentrator_id, district, zone_type, latitude, longitude, energy_consumption, voltage,
       current, status, timestamp, event_time
FROM decoded"""

FLAG_READINGS_SQL = f"""WITH {READINGS_CTE}
SELECT kafka_partition, kafka_offset, cycle_id, city, meter_id, distributor_id, concentrator_id,
       district, zone_type, latitude, longitude, energy_consumption, voltage, current, status,
       timestamp, event_time, missing_required_field, invalid_voltage, invalid_current,
       invalid_energy, expected_energy, energy_consistency_error, inconsistent_energy,
       invalid_record
FROM flags"""

DISTRICT_CONSUMPTION_SQL = f"""WITH {READINGS_CTE}
SELECT {DISTRICT_COLUMNS} FROM district_rows"""

CYCLE_QUALITY_REPORT_SQL = f"""WITH {READINGS_CTE},
expected AS (
  SELECT (SELECT count(DISTINCT meter_id) FROM decoded) AS meters,
         (SELECT count(*) FROM grid_districts) AS districts
),
report AS (
  SELECT cycle_id, CAST(count(*) AS BIGINT) AS total_records,
         CAST(count(DISTINCT meter_id) AS BIGINT) AS distinct_meters,
         CAST(count(DISTINCT district) AS BIGINT) AS district_count,
         CAST(count(DISTINCT zone_type) AS BIGINT) AS zone_type_count,
         CAST(sum(missing_required_field) AS BIGINT) AS missing_values_count,
         CAST(sum(invalid_voltage) AS BIGINT) AS invalid_voltage_count,
         CAST(sum(invalid_current) AS BIGINT) AS invalid_current_count,
         CAST(sum(invalid_energy) AS BIGINT) AS invalid_energy_count,
         CAST(sum(inconsistent_energy) AS BIGINT) AS inconsistent_energy_count,
         CAST(sum(invalid_record) AS BIGINT) AS invalid_records_count
  FROM flags WHERE cycle_id IS NOT NULL GROUP BY cycle_id
),
scored AS (
  SELECT r.*, CAST(r.total_records - r.distinct_meters AS BIGINT) AS duplicate_count,
         CAST(e.districts - r.district_count AS BIGINT) AS missing_districts_count,
         CAST(r.distinct_meters AS DOUBLE) / e.meters * 100.0 AS meter_coverage_rate,
         CAST(r.invalid_records_count AS DOUBLE) / r.total_records * 100.0 AS invalid_rate
  FROM report r, expected e
)
SELECT cycle_id, total_records, distinct_meters, district_count, zone_type_count,
       missing_values_count, invalid_voltage_count, invalid_current_count, invalid_energy_count,
       inconsistent_energy_count, invalid_records_count, duplicate_count, missing_districts_count,
       meter_coverage_rate, invalid_rate, 100.0 - invalid_rate AS quality_score,
       CASE WHEN 100.0 - invalid_rate >= 98 THEN 'excellent'
            WHEN 100.0 - invalid_rate >= 95 THEN 'good'
            WHEN 100.0 - invalid_rate >= 90 THEN 'acceptable' ELSE 'poor' END AS quality_status
FROM scored"""

DISTRIBUTOR_ROLLUP_SQL = f"""WITH {READINGS_CTE}
SELECT 'distributor' AS level, cycle_id, city, distributor_id, concentrator_id, district,
       zone_type, latitude, longitude,
       {_round_half_up('sum(energy_consumption)', 4)} AS total_energy_consumption,
       {_round_half_up('avg(voltage)', 2)} AS avg_voltage,
       {_round_half_up('avg(current)', 2)} AS avg_current,
       CAST(count(*) AS BIGINT) AS total_meters,
       CAST(count(*) FILTER (WHERE status = 'overload') AS BIGINT) AS overload_count,
       CAST(count(*) FILTER (WHERE status = 'voltage_drop') AS BIGINT) AS voltage_drop_count
FROM complete
GROUP BY cycle_id, city, distributor_id, concentrator_id, district, zone_type, latitude, longitude"""

DISTRICT_CYCLE_TOTALS_SQL = f"""WITH {READINGS_CTE}
SELECT * FROM district_cycle_rows"""

LATEST_DISTRICT_STATE_SQL = f"""WITH {READINGS_CTE}
SELECT cycle_id, district, zone_type, total_energy_consumption, avg_voltage, avg_current,
       total_meters, overload_count, voltage_drop_count, district_status, processed_at
FROM district_cycle_rows
QUALIFY row_number() OVER (PARTITION BY district ORDER BY cycle_id DESC) = 1"""

FORECAST_COMPARISON_SQL = f"""WITH {READINGS_CTE},
forecasts AS (
  SELECT cycle_id + 1 AS predicted_cycle_id, district,
         total_energy_consumption AS predicted_consumption
  FROM district_cycle_rows
)
SELECT a.cycle_id, a.district, a.zone_type, a.total_energy_consumption AS actual_consumption,
       f.predicted_consumption,
       abs(a.total_energy_consumption - f.predicted_consumption) AS absolute_error,
       CASE WHEN a.total_energy_consumption = 0 THEN 0.0
            ELSE abs(a.total_energy_consumption - f.predicted_consumption)
                 / a.total_energy_consumption * 100.0 END AS percentage_error
FROM forecasts f JOIN district_cycle_rows a
  ON a.cycle_id = f.predicted_cycle_id AND a.district = f.district"""

CYCLE_LIST_SQL = f"""WITH {READINGS_CTE}
SELECT CAST(row_number() OVER (ORDER BY cycle_id) AS INTEGER) AS position, cycle_id
FROM (SELECT DISTINCT cycle_id FROM district_rows WHERE cycle_id IS NOT NULL)"""

MODEL_LEADERBOARD_SQL = """
SELECT CAST(row_number() OVER (
         ORDER BY created_at DESC, model_name ASC, mae NULLS FIRST, rmse NULLS FIRST,
                  r2_score NULLS FIRST, training_time_seconds NULLS FIRST,
                  inference_time_seconds NULLS FIRST, train_rows NULLS FIRST,
                  test_rows NULLS FIRST) AS INTEGER) AS position,
       created_at, model_name, mae, rmse, r2_score, training_time_seconds,
       inference_time_seconds, train_rows, test_rows
FROM model_runs WHERE task = 'energy_consumption_regression'"""

LATEST_NEWS_METRICS_SQL = """
SELECT created_at, model_name, accuracy, f1_score, total_rows
FROM model_runs WHERE task = 'rss_technical_report_classification'
ORDER BY created_at DESC LIMIT 1"""

REFERENCE_SQL = {
    "decode_meter_readings": DECODE_METER_READINGS_SQL,
    "flag_readings": FLAG_READINGS_SQL,
    "district_consumption": DISTRICT_CONSUMPTION_SQL,
    "cycle_quality_report": CYCLE_QUALITY_REPORT_SQL,
    "distributor_rollup": DISTRIBUTOR_ROLLUP_SQL,
    "district_cycle_totals": DISTRICT_CYCLE_TOTALS_SQL,
    "latest_district_state": LATEST_DISTRICT_STATE_SQL,
    "forecast_comparison": FORECAST_COMPARISON_SQL,
    "cycle_list": CYCLE_LIST_SQL,
    "model_leaderboard": MODEL_LEADERBOARD_SQL,
    "latest_news_metrics": LATEST_NEWS_METRICS_SQL,
}


DISTRIBUTOR_CTE = f"""{READINGS_CTE},
distributors AS (
  SELECT cycle_id, city, distributor_id, concentrator_id, district, zone_type, latitude, longitude,
         {_round_half_up('sum(energy_consumption)', 4)} AS total_energy_consumption,
         {_round_half_up('avg(voltage)', 2)} AS avg_voltage,
         {_round_half_up('avg(current)', 2)} AS avg_current,
         CAST(count(*) AS BIGINT) AS total_meters,
         CAST(count(*) FILTER (WHERE status = 'overload') AS BIGINT) AS overload_count,
         CAST(count(*) FILTER (WHERE status = 'voltage_drop') AS BIGINT) AS voltage_drop_count
  FROM complete
  GROUP BY cycle_id, city, distributor_id, concentrator_id, district, zone_type, latitude, longitude
)"""

CONCENTRATOR_ROLLUP_SQL = f"""WITH {DISTRIBUTOR_CTE},
sums AS (
  SELECT cycle_id, city, concentrator_id, district, zone_type, latitude, longitude,
         sum(total_energy_consumption) AS s,
         sum(avg_voltage * total_meters) / sum(total_meters) AS wv,
         sum(avg_current * total_meters) / sum(total_meters) AS wc,
         CAST(sum(total_meters) AS BIGINT) AS total_meters,
         CAST(count(*) AS BIGINT) AS total_distributors,
         CAST(sum(overload_count) AS BIGINT) AS overload_count,
         CAST(sum(voltage_drop_count) AS BIGINT) AS voltage_drop_count
  FROM distributors
  GROUP BY cycle_id, city, concentrator_id, district, zone_type, latitude, longitude
),
limits AS (
  SELECT s.*, s.total_meters
              * CASE WHEN s.zone_type = 'Residential' THEN 0.55
                     WHEN s.zone_type = 'Commercial' THEN 0.95 ELSE 0.75 END
              * coalesce(g.district_factor, 1.0) AS saturation_threshold
  FROM sums s LEFT JOIN grid_districts g ON g.district = s.district
)
SELECT 'concentrator' AS level, cycle_id, city, concentrator_id, district, zone_type, latitude,
       longitude, {_round_half_up('s', 4)} AS total_energy_consumption,
       {_round_half_up('wv', 2)} AS avg_voltage, {_round_half_up('wc', 2)} AS avg_current,
       total_meters, total_distributors, overload_count, voltage_drop_count, saturation_threshold,
       CASE WHEN s > saturation_threshold THEN 'saturation_risk'
            WHEN overload_count > 0.02 * total_meters THEN 'overload_risk'
            WHEN voltage_drop_count > 0.02 * total_meters THEN 'voltage_risk'
            ELSE 'normal' END AS district_status
FROM limits"""

ROLLUP_RECONCILIATION_SQL = f"""WITH {DISTRIBUTOR_CTE},
reported_json AS (
  SELECT kafka_partition, kafka_offset, kafka_timestamp,
         CASE WHEN json_valid(value) THEN value END AS j
  FROM rollup_messages WHERE topic = 'grid.distributors'
),
reported_rows AS (
  SELECT kafka_partition, kafka_offset, kafka_timestamp, {_int('cycle_id')} AS cycle_id,
         {_text('distributor_id')} AS distributor_id,
         {_double('total_energy_consumption')} AS reported_energy,
         {_bigint('total_meters')} AS reported_meters
  FROM reported_json WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
),
reported AS (
  SELECT * FROM reported_rows WHERE cycle_id IS NOT NULL AND distributor_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cycle_id, distributor_id
                             ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) = 1
),
derived AS (
  SELECT cycle_id, distributor_id, sum(total_energy_consumption) AS derived_energy,
         CAST(sum(total_meters) AS BIGINT) AS derived_meters
  FROM distributors GROUP BY cycle_id, distributor_id
)
SELECT coalesce(r.cycle_id, d.cycle_id) AS cycle_id,
       coalesce(r.distributor_id, d.distributor_id) AS distributor_id,
       r.reported_energy, r.reported_meters, d.derived_energy, d.derived_meters,
       CASE WHEN r.cycle_id IS NOT NULL AND d.cycle_id IS NOT NULL
            THEN d.derived_energy - r.reported_energy END AS energy_difference,
       CASE WHEN r.cycle_id IS NULL THEN 'missing_report'
            WHEN d.cycle_id IS NULL THEN 'missing_readings'
            WHEN r.reported_meters = d.derived_meters
                 AND abs(d.derived_energy - r.reported_energy) <= 0.001 THEN 'match'
            ELSE 'mismatch' END AS state
FROM reported r FULL OUTER JOIN derived d
  ON r.cycle_id = d.cycle_id AND r.distributor_id = d.distributor_id"""

WEATHER_CONDITIONS_SQL = f"""
WITH weather_json AS (
  SELECT kafka_partition, kafka_offset, CASE WHEN json_valid(value) THEN value END AS j
  FROM weather_messages
),
decoded AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' THEN {_text('source')} END AS source,
         CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' THEN {_text('city')} END AS city,
         CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' THEN {_text('timestamp')} END AS timestamp,
         CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' THEN {_double('temperature')} END AS t,
         CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' THEN {_double('humidity')} END AS h,
         CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' THEN {_double('cloudiness')} END AS c,
         CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' THEN {_double('wind_speed')} END AS w,
         CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' THEN {_text('weather_condition')} END AS station_condition
  FROM weather_json
),
coerced AS (
  SELECT *, CASE WHEN t IS NULL OR isnan(t) THEN 0.0 ELSE t END AS temperature,
         CASE WHEN h IS NULL OR isnan(h) THEN 0.0 ELSE h END AS humidity,
         CASE WHEN c IS NULL OR isnan(c) THEN 0.0 ELSE c END AS cloudiness,
         CASE WHEN w IS NULL OR isnan(w) THEN 0.0 ELSE w END AS wind_speed
  FROM decoded
)
SELECT kafka_partition, kafka_offset, source, city, timestamp, temperature, humidity, cloudiness,
       wind_speed, station_condition,
       CASE WHEN cloudiness > 75 AND humidity > 70 THEN 'cloudy'
            WHEN wind_speed > 35 THEN 'windy'
            WHEN temperature > 32 THEN 'hot'
            WHEN temperature < 10 THEN 'cold'
            WHEN cloudiness < 25 THEN 'clear'
            ELSE 'partly_cloudy' END AS weather_condition,
       temperature >= 30 AS cooling_risk, temperature <= 10 AS heating_risk,
       cloudiness >= 70 AS solar_variability_risk, wind_speed >= 35 AS wind_risk
FROM coerced"""

REFERENCE_SQL.update({
    "concentrator_rollup": CONCENTRATOR_ROLLUP_SQL,
    "rollup_reconciliation": ROLLUP_RECONCILIATION_SQL,
    "weather_conditions": WEATHER_CONDITIONS_SQL,
})
