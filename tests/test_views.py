"""Dashboard queries on small made-up district rows."""

import datetime as dt
import re

from pyspark.sql import functions as F

from gridlens.operators import views
from gridlens.plans import dashboard
from gridlens.plans.inputs import GridInputs


def test_distributed_numbering_is_a_total_order(spark):
    rows = [(i % 7, None if i % 5 == 0 else float(i % 3)) for i in range(503)]
    df = spark.createDataFrame(rows, "a int, b double").repartition(6)
    order = [F.col("a").desc(), F.col("b").asc_nulls_first()]
    got = views.number_rows_distributed(df, order, partitions=5).collect()
    assert sorted(r.position for r in got) == list(range(1, 504))
    by_pos = [(r.a, r.b) for r in sorted(got, key=lambda r: r.position)]
    key = [(-a, float("-inf") if b is None else b) for a, b in by_pos]
    assert key == sorted(key)


def district_rows(spark):
    t = dt.datetime(2026, 3, 2, 0, 10)
    cols = ("cycle_id int, city string, district string, zone_type string, latitude double, "
            "longitude double, concentrator_id string, total_energy_consumption double, "
            "avg_voltage double, avg_current double, total_meters bigint, overload_count bigint, "
            "voltage_drop_count bigint, invalid_record_count bigint, missing_values_count bigint, "
            "invalid_voltage_count bigint, invalid_current_count bigint, invalid_energy_count bigint, "
            "inconsistent_energy_count bigint, last_meter_timestamp timestamp, "
            "district_status string, quality_score double")

    def row(cycle, district, energy, zone="Residential", status="normal", city="C", minute=0):
        return (cycle, city, district, zone, 1.0, 2.0, "CC-1", energy, 220.0, 4.0, 10, 0, 0, 0, 0,
                0, 0, 0, 0, t + dt.timedelta(minutes=minute), status, 100.0)
    data = [row(1, "A", 5.0), row(1, "B", 3.0),
            row(2, "A", 4.0, minute=15), row(2, "B", float("nan"), status="voltage_risk", minute=16),
            row(2, "C", 6.0, zone="Commercial", minute=17), row(2, "C", 1.0, city=None, minute=17)]
    return spark.createDataFrame(data, cols)


def test_slice_kpis_zones_and_ranking(spark):
    d = district_rows(spark)
    s = views.cycle_slice(d)
    assert {r.cycle_id for r in s.collect()} == {2}
    kpi = views.cycle_kpis(s).first()
    assert kpi.total_meters == 40 and kpi.district_count == 3 and kpi.alert_count == 1
    zones = {r.zone_type: r for r in views.zone_summary(views.cycle_slice(d, cycle=1)).collect()}
    assert abs(zones["Residential"].energy_share_percent - 100.0) < 1e-9
    ranking = views.district_ranking(s).orderBy("position").collect()
    assert [r.district for r in ranking] == ["B", "C", "A", "C"]
    assert [r.city for r in ranking] == ["C", "C", "C", None]
    empty = views.cycle_kpis(views.cycle_slice(d, cycle=9)).first()
    assert (empty.total_energy, empty.total_meters, empty.district_count, empty.avg_voltage) == (0.0, 0, 0, None)


def test_heatmap_fills_missing_cells(spark):
    cells = views.consumption_heatmap(district_rows(spark), n=100).collect()
    pairs = {(r.district, r.label): r.total_energy for r in cells}
    assert len(pairs) == 3 * 4
    assert pairs[("A", "00:10")] == 5.0 and pairs[("A", "00:27")] == 0.0


def test_status_view_for_unknown_cycle(spark):
    d = district_rows(spark)
    progress = spark.createDataFrame([(1, "completed", 18)], "cycle_id int, status string, district_count bigint")
    row = views.cycle_status_view(d, progress).first()
    assert (row.cycle_id, row.status, row.district_count) == (2, "unknown", 0)


def test_coerce_defaults_stamp_and_distinct_values(spark):
    from pyspark.sql import types as T
    from gridlens.functions.coerce import coerce_defaults, stamp
    # Made-up raw values: text numbers, junk, NaN and nulls.
    raw = spark.createDataFrame([("1.5", "7", "true", "2026-03-02 00:00:00"),
                                 ("x", None, "maybe", None), ("NaN", "3", None, "n/a")],
                                "v string, n string, b string, t string")
    schema = T.StructType([T.StructField("v", T.DoubleType()), T.StructField("n", T.LongType()),
                           T.StructField("b", T.BooleanType()), T.StructField("t", T.TimestampType())])
    now = F.lit(dt.datetime(2030, 1, 1))
    rows = coerce_defaults(raw, schema, now).collect()
    assert [r.v for r in rows] == [1.5, 0.0, 0.0]
    assert [r.n for r in rows] == [7, 0, 3]
    assert [r.b for r in rows] == [True, False, False]
    assert [r.t for r in rows] == [dt.datetime(2026, 3, 2), dt.datetime(2030, 1, 1), dt.datetime(2030, 1, 1)]
    stamped = stamp(raw, "analytics_job", now).first()
    assert stamped.source == "analytics_job" and stamped.processed_at == dt.datetime(2030, 1, 1)
    d = district_rows(spark)
    assert [r.cycle_id for r in views.distinct_values(d, "cycle_id").collect()] == [1, 2]


def test_views_of_a_stored_district_table_read_one_cycle(spark, small_dir, scratch):
    rolled = GridInputs(spark, small_dir).districts
    table = f"{scratch}/district_consumption"
    rolled.write.partitionBy("cycle_id").parquet(table)
    cycle, name = rolled.filter("district is not null").select("cycle_id", "district").orderBy("cycle_id").first()
    stored = dashboard.cycle_slice(spark, small_dir, cycle, [name], table)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PartitionFilters: \[[^\]]*cycle_id#\d+ = {cycle}\)", plan)
    expected = rolled.filter((F.col("cycle_id") == cycle) & (F.col("district") == name)).count()
    assert stored.count() == expected > 0
    ranked = dashboard.district_ranking(spark, small_dir, cycle, table=table).collect()
    assert sorted(r.position for r in ranked) == list(range(1, rolled.filter(F.col("cycle_id") == cycle).count() + 1))
