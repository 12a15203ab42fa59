"""Keyed tables, retention and cycle completion."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F
from gridlens.plans import archive
from gridlens.plans.inputs import GridInputs
from gridlens.schemas import DISTRICT_KEY
from gridlens.sources.archive import route_grid_topics
from gridlens.sources import tables


def test_upsert_replaces_by_null_safe_key(spark, scratch):
    # Made-up keyed rows for the test.
    path = f"{scratch}/t"
    first = spark.createDataFrame([(1, "a", None, 1.0), (1, "b", "x", 2.0), (2, "a", None, 3.0)],
                                  "cycle_id int, k string, k2 string, v double")
    tables.write_keyed_table(spark, path, first, ["cycle_id", "k", "k2"], "cycle_id")
    update = spark.createDataFrame([(1, "a", None, 9.0), (3, "z", None, 4.0)],
                                   "cycle_id int, k string, k2 string, v double")
    for _ in range(2):
        tables.write_keyed_table(spark, path, update, ["cycle_id", "k", "k2"], "cycle_id")
    rows = sorted((r.cycle_id, r.k, r.k2, r.v) for r in tables.read_table(spark, path).collect())
    assert rows == [(1, "a", None, 9.0), (1, "b", "x", 2.0), (2, "a", None, 3.0), (3, "z", None, 4.0)]


def test_empty_partition_rewrite_withdraws_rows(spark, scratch):
    path = f"{scratch}/alerts"
    rows = spark.createDataFrame([(1, "voltage_risk"), (2, "overload_risk")], "cycle_id int, alert_type string")
    tables.write_partitions(rows, path, "cycle_id")
    touched = spark.createDataFrame([(1,)], "cycle_id int")
    tables.write_partitions(rows.limit(0), path, "cycle_id", touched)
    assert [(r.cycle_id, r.alert_type) for r in tables.read_table(spark, path).collect()] == [(2, "overload_risk")]


def test_upsert_district_table_equals_full_recompute(spark, small_dir):
    inp = GridInputs(spark, small_dir)
    got = archive.upsert_district_table(spark, small_dir, dt.datetime(2026, 3, 2, 3, tzinfo=dt.timezone.utc))
    def key(df):
        return Counter(tuple(r[k] for k in DISTRICT_KEY) + (r.total_meters,) for r in df.collect())
    assert key(got) == key(inp.districts)


def test_archive_routes_known_topics_only(spark, small_dir):
    inp = GridInputs(spark, small_dir)
    routed = inp.routed
    assert routed.filter(F.col("payload").isNull()).count() == 0
    assert {r.target for r in routed.select("target").distinct().collect()} <= {
        "meter_archive", "distributor_archive", "concentrator_archive"}
