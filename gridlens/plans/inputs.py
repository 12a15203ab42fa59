"""Input tables of a deployment folder and the derived frames jobs share.

A folder holds one Parquet table per name: the topic dumps
``meter_messages``, ``rollup_messages``, ``weather_messages`` and
``news_messages``, and the stores ``grid_districts``, ``model_runs``,
``cycle_ledger`` and ``load_forecasts``. Every derived frame is lazy; Catalyst prunes the columns
and pushes the filters of each job down to the scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.config import (CONCENTRATOR_TOPIC, DEFAULT_CONFIG, DISTRIBUTOR_TOPIC, GridConfig)
from gridlens.operators import grid, quality, rollup
from gridlens.schemas import CYCLE_LEDGER, GRID_DISTRICT, LOAD_FORECAST, MODEL_RUN
from gridlens.session import new_work_dir, prepare_session
from gridlens.sources import decode
from gridlens.sources.archive import route_grid_topics
from gridlens.sources.topics import read_topic_dump


class GridInputs:
    """Lazy access to the tables of one folder and the frames built on them."""

    def __init__(self, spark: SparkSession, data_dir: str, cfg: GridConfig = DEFAULT_CONFIG):
        prepare_session(spark)
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.cfg = cfg

    @classmethod
    def from_messages(cls, base: "GridInputs", meter_messages: DataFrame) -> "GridInputs":
        """The same folder, with the meter topic replaced by ``meter_messages``."""
        inp = cls(base.spark, base.data_dir, base.cfg)
        inp.__dict__["meter_messages"] = meter_messages
        return inp

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def topic(self, name: str) -> DataFrame:
        return read_topic_dump(self.spark, self.path(name))

    def stored(self, readings: DataFrame) -> DataFrame:
        """The same rows from a new work folder, for jobs that read them more
        than once: parsing payloads costs far more than reading a few columns."""
        path = new_work_dir(self.spark, "readings") + "/parsed"
        readings.write.parquet(path)
        return self.spark.read.schema(readings.schema).parquet(path)

    # Stores -------------------------------------------------------------
    @cached_property
    def grid_districts(self) -> DataFrame:
        return self.spark.read.schema(GRID_DISTRICT).parquet(self.path("grid_districts"))

    @cached_property
    def model_runs(self) -> DataFrame:
        return self.spark.read.schema(MODEL_RUN).parquet(self.path("model_runs"))

    @cached_property
    def cycle_ledger(self) -> DataFrame:
        return self.spark.read.schema(CYCLE_LEDGER).parquet(self.path("cycle_ledger"))

    @cached_property
    def load_forecasts(self) -> DataFrame:
        return self.spark.read.schema(LOAD_FORECAST).parquet(self.path("load_forecasts"))

    @cached_property
    def expected_districts(self) -> int:
        return self.grid_districts.count()

    # Meter readings -----------------------------------------------------
    @cached_property
    def meter_messages(self) -> DataFrame:
        return self.topic("meter_messages")

    @cached_property
    def readings(self) -> DataFrame:
        return decode.decode_meter_readings(self.meter_messages)

    @cached_property
    def delivered_readings(self) -> DataFrame:
        """Readings with the broker columns that tell replays and the last delivery."""
        return decode.decode_meter_readings(self.meter_messages, ("kafka_partition", "kafka_offset", "kafka_timestamp"))

    @cached_property
    def flagged(self) -> DataFrame:
        return quality.flag_readings(self.readings, self.cfg)

    @cached_property
    def complete(self) -> DataFrame:
        return quality.complete_readings(self.flagged)

    @cached_property
    def expected_meters(self) -> int:
        return quality.expected_meter_count(decode.decode_meter_readings(self.meter_messages, (), ("meter_id",)))

    @cached_property
    def districts(self) -> DataFrame:
        return grid.district_consumption(self.complete, self.cfg)

    @cached_property
    def district_totals(self) -> DataFrame:
        return grid.district_cycle_totals(self.districts, self.cfg)

    @cached_property
    def distributors(self) -> DataFrame:
        return rollup.distributor_rollup(self.complete)

    @cached_property
    def concentrators(self) -> DataFrame:
        return rollup.concentrator_rollup(self.distributors, self.grid_districts, self.cfg)

    # Rollup reports and archive -----------------------------------------
    @cached_property
    def rollup_messages(self) -> DataFrame:
        return self.topic("rollup_messages")

    @cached_property
    def reported_distributors(self) -> DataFrame:
        msgs = self.rollup_messages.filter(F.col("topic") == DISTRIBUTOR_TOPIC)
        return decode.decode_distributor_totals(msgs)

    @cached_property
    def reported_concentrators(self) -> DataFrame:
        msgs = self.rollup_messages.filter(F.col("topic") == CONCENTRATOR_TOPIC)
        return decode.decode_concentrator_totals(msgs)

    @cached_property
    def routed_concentrators(self) -> DataFrame:
        """The concentrators' archive rows, told by their topic before any payload is parsed."""
        messages = self.meter_messages.unionByName(self.rollup_messages)
        return route_grid_topics(messages.filter(F.col("topic") == CONCENTRATOR_TOPIC))

    @cached_property
    def routed(self) -> DataFrame:
        return route_grid_topics(self.meter_messages.unionByName(self.rollup_messages))

    # Weather and news ---------------------------------------------------
    @cached_property
    def weather_messages(self) -> DataFrame:
        return self.topic("weather_messages")

    @cached_property
    def news_messages(self) -> DataFrame:
        return self.topic("news_messages")
