"""Declared schemas of every input the library reads.

Payloads are parsed with these schemas and never inferred: a key that is
absent, null or of another JSON type becomes null in its own column only.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B, TS = (T.StringType(), T.IntegerType(), T.LongType(),
                     T.DoubleType(), T.BooleanType(), T.TimestampType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# A topic message as delivered by the broker (or a file dump of it).
TOPIC_MESSAGE = _struct(
    ("topic", S), ("kafka_partition", I), ("kafka_offset", L),
    ("kafka_timestamp", TS), ("value", S),
)

# A message set aside because it cannot be used.
QUARANTINED = _struct(
    ("topic", S), ("kafka_partition", I), ("kafka_offset", L),
    ("kafka_timestamp", TS), ("reason", S), ("value", S),
)

METER_READING = _struct(
    ("level", S), ("cycle_id", I), ("city", S), ("meter_id", S),
    ("distributor_id", S), ("concentrator_id", S), ("district", S),
    ("zone_type", S), ("latitude", D), ("longitude", D),
    ("energy_consumption", D), ("voltage", D), ("current", D),
    ("status", S), ("timestamp", S),
)

DISTRIBUTOR_TOTAL = _struct(
    ("level", S), ("cycle_id", I), ("city", S), ("distributor_id", S),
    ("concentrator_id", S), ("district", S), ("zone_type", S),
    ("latitude", D), ("longitude", D), ("total_energy_consumption", D),
    ("avg_voltage", D), ("avg_current", D), ("total_meters", L),
    ("overload_count", L), ("voltage_drop_count", L), ("timestamp", S),
)

CONCENTRATOR_TOTAL = _struct(
    ("level", S), ("cycle_id", I), ("city", S), ("concentrator_id", S),
    ("district", S), ("zone_type", S), ("latitude", D), ("longitude", D),
    ("total_energy_consumption", D), ("avg_voltage", D), ("avg_current", D),
    ("total_meters", L), ("total_distributors", L), ("overload_count", L),
    ("voltage_drop_count", L), ("district_status", S), ("timestamp", S),
)

WEATHER_OBSERVATION = _struct(
    ("source", S), ("city", S), ("timestamp", S), ("temperature", D),
    ("humidity", D), ("cloudiness", D), ("wind_speed", D),
    ("weather_condition", S), ("cooling_risk", B), ("heating_risk", B),
    ("solar_variability_risk", B), ("wind_risk", B),
)

NEWS_ITEM = _struct(
    ("source", S), ("city", S), ("district", S), ("timestamp", S),
    ("title", S), ("description", S), ("category", S), ("severity", S),
    ("language", S),
)

# Keys of the archive that are read out of any grid payload.
ARCHIVE_KEYS = _struct(
    ("cycle_id", I), ("level", S), ("district", S), ("concentrator_id", S),
    ("timestamp", S),
)

GRID_DISTRICT = _struct(
    ("district", S), ("zone_type", S), ("latitude", D), ("longitude", D),
    ("district_factor", D),
)

CYCLE_LEDGER = _struct(
    ("cycle_id", I), ("status", S), ("completed_at", TS),
    ("raw_meter_deleted", B), ("raw_meter_deleted_at", TS),
)

MODEL_RUN = _struct(
    ("created_at", TS), ("task", S), ("model_name", S), ("mae", D),
    ("rmse", D), ("r2_score", D), ("accuracy", D), ("f1_score", D),
    ("training_time_seconds", D), ("inference_time_seconds", D),
    ("train_rows", L), ("test_rows", L), ("total_rows", L),
)

LOAD_FORECAST = _struct(
    ("forecast_id", L), ("model_name", S), ("predicted_cycle_id", I),
    ("based_on_cycle_id", I), ("district", S), ("concentrator_id", S),
    ("predicted_consumption", D), ("prediction_generated_at", TS),
)

# Grouping key of a district consumption row.
DISTRICT_KEY = ("cycle_id", "city", "district", "zone_type", "latitude",
                "longitude", "concentrator_id")
DISTRIBUTOR_KEY = ("cycle_id", "city", "distributor_id", "concentrator_id",
                   "district", "zone_type", "latitude", "longitude")
CONCENTRATOR_KEY = ("cycle_id", "city", "concentrator_id", "district",
                    "zone_type", "latitude", "longitude")
BIAS_KEY = ("cycle_id", "district", "zone_type")
