"""Meter histories, incidents, weather, faulty payloads and the dashboard against plain Python."""

import datetime as dt
import json
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brute import REQUIRED, decode_meter, flag, same
from gridlens.operators import incidents, meters
from gridlens.plans import dashboard, field
from gridlens.plans.inputs import GridInputs
from gridlens.schemas import TOPIC_MESSAGE
from gridlens.sources import tables

START = dt.datetime(2026, 3, 2)
READING = "meter_id string, cycle_id int, energy_consumption double, kafka_timestamp timestamp, kafka_partition int, kafka_offset long"


def expected_curve(rows):
    rows = [r for r in rows if r[0] is not None and r[1] is not None]
    cycles = sorted({r[1] for r in rows})
    measured = defaultdict(dict)
    for meter, cycle, energy, *order in sorted(rows, key=lambda r: r[3:]):
        if energy is not None and 0 <= energy <= 10:
            measured[meter][cycle] = energy
    for meter, known in measured.items():
        for c in cycles:
            if c in known:
                yield meter, c, known[c], "measured"
            elif min(known) < c < max(known):
                a, b = max(k for k in known if k < c), min(k for k in known if k > c)
                yield meter, c, known[a] + (known[b] - known[a]) * (c - a) / (b - a), "estimated"


def assert_rows(got, want):
    got, want = sorted(got, key=repr_key), sorted(want, key=repr_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(same(a, b, 1e-7) for a, b in zip(g, w)), (g, w)


def repr_key(row):
    return tuple(str(v) for v in row if not isinstance(v, float))


def test_load_curve_fills_gaps(spark):
    """Made-up readings with gaps at both ends, replays, invalid values and a stray cycle number."""
    rng = random.Random(1)
    cycles = [1, 2, 3, 5, 6, 7, 8, 11, 12, 2_000_000_000]
    rows = [(f"SM-{m}", c, rng.choice([0.0, 10.0, 10.01, -0.1, None, math.nan, rng.random(), rng.random(), rng.random()]),
             START + dt.timedelta(seconds=rng.randrange(9)), rng.randrange(2), i)
            for i, (m, c) in enumerate((rng.randrange(12), rng.choice(cycles)) for _ in range(150))]
    rows += rng.sample(rows, 40) + [(None, 4, 1.0, START, 0, 900), ("SM-0", None, 1.0, START, 0, 901), ("silent", 9, None, START, 0, 902)]
    rng.shuffle(rows)
    found = meters.meter_load_curve(spark.createDataFrame(rows, READING)).collect()
    assert_rows(map(tuple, found), list(expected_curve(rows)))
    assert {r.quality for r in found} == {"measured", "estimated"}
    assert meters.meter_load_curve(spark.createDataFrame([], READING)).count() == 0


def flagged_rows(inp):
    rows = [(r, decode_meter(r.value)) for r in inp.meter_messages.collect()]
    return [(m, flag(d)) for m, d in rows if d is not None]


def test_load_curve_and_maintenance_of_the_whole_topic(spark, odd_dir):
    flagged = flagged_rows(GridInputs(spark, odd_dir))
    readings = [(r["meter_id"], r["cycle_id"], r["energy_consumption"], m.kafka_timestamp, m.kafka_partition, m.kafka_offset)
                for m, r in flagged]
    assert_rows(map(tuple, field.meter_load_curve(spark, odd_dir).collect()), list(expected_curve(readings)))

    by_meter, cycles = defaultdict(lambda: defaultdict(list)), set()
    for _, r in flagged:
        if r["meter_id"] is not None and r["cycle_id"] is not None:
            by_meter[r["meter_id"]][r["cycle_id"]].append(r)
            cycles.add(r["cycle_id"])
    want = []
    for meter, own in by_meter.items():
        silence = longest = 0
        for c in sorted(cycles):
            silence = 0 if c in own else silence + 1
            longest = max(longest, silence)
        last = max(own)
        senders = [r["distributor_id"] for r in own[last] if r["distributor_id"] is not None]
        count = lambda test: sum(any(test(r) for r in rows) for rows in own.values())
        want.append((meter, min(senders, default=None), len(own), len(cycles) - len(own), longest, count(lambda r: r["invalid_record"]),
                     count(lambda r: r["inconsistent_energy"]), count(lambda r: r["status"] == "voltage_drop"), last))
    assert_rows(map(tuple, field.meter_maintenance_report(spark, odd_dir).collect()), want)


def test_incidents_and_their_news(spark):
    """Made-up district states: runs with gaps, and news exactly on both bounds."""
    totals = [("A", 1, "normal", 220.0), ("A", 2, "voltage_risk", 205.0), ("A", 3, "overload_risk", math.nan), ("A", 5, "voltage_risk", math.nan),
              ("B", 3, "overload_risk", 221.0), ("B", 4, "overload_risk", 219.0), ("a", 2, "voltage_risk", 200.0)]
    totals = spark.createDataFrame([(*t, 2, 1) for t in totals],
                                   "district string, cycle_id int, district_status string, avg_voltage double, voltage_drop_count long, overload_count long")
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    news = [("A", "first", at(15)), ("A", "first", at(20)), ("A", None, at(30)), ("A", None, at(31)), ("A", "late", at(45)),
            ("A", "early", at(15) - dt.timedelta(microseconds=1)), ("A", "timeless", None), ("B", "other", at(59)), ("B", "after", at(60))]
    news = spark.createDataFrame(news, "district string, title string, event_time timestamp")
    found = incidents.grid_incident_log(totals, news).collect()
    assert_rows(map(tuple, found), [
        ("A", 2, 3, at(15), at(45), 2, 1, 1, 4, 2, 205.0, 2), ("A", 5, 5, at(60), at(75), 1, 1, 0, 2, 1, None, 0),
        ("B", 3, 4, at(30), at(60), 2, 0, 2, 4, 2, 219.0, 1), ("a", 2, 2, at(15), at(30), 1, 1, 0, 2, 1, 200.0, 0)])


def test_every_risky_cycle_is_in_one_incident(spark, small_dir):
    totals = GridInputs(spark, small_dir).district_totals.filter("district_status <> 'normal'")
    covered = [(r.district, c) for r in field.grid_incident_log(spark, small_dir).collect() for c in range(r.first_cycle_id, r.last_cycle_id + 1)]
    assert sorted(covered) == sorted((r.district, r.cycle_id) for r in totals.collect())


def fits(value, kind):
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    return {"string": isinstance(value, str), "boolean": isinstance(value, bool), "double": number,
            "int": number and isinstance(value, int) and -2**31 <= value < 2**31,
            "bigint": number and isinstance(value, int) and -2**63 <= value < 2**63}[kind]


def parsed(value):
    try:
        found = json.loads(value)
        return found if isinstance(found, dict) else None
    except (TypeError, ValueError):
        return None


def all_messages(spark, folder):
    inp = GridInputs(spark, folder)
    return inp.meter_messages.unionByName(inp.rollup_messages).unionByName(inp.weather_messages).unionByName(inp.news_messages)


# Values that are made up to have the wrong type or level in one way each.
FAULTY = [
    ("grid.meters", '{"level": "meter", "cycle_id": 5.0, "voltage": "221.3", "city": 5, "status": true, "district": {"a": "b"}}'),
    ("grid.meters", '{"level": "meter", "cycle_id": 1e1, "current": [1], "zone_type": null, "energy_consumption": NaN}'),
    ("grid.meters", '{"level": 3, "cycle_id": 3000000000, "voltage": true, "latitude": 1}'),
    ("grid.concentrators", '{"level": "concentrator", "cycle_id": 7, "concentrator_id": "C", "total_meters": 9223372036854775808, "saturation_threshold": "1"}'),
    ("grid.concentrators", '{"level": "concentrator", "cycle_id": 7, "concentrator_id": 4, "total_meters": 1.5}'),
    ("grid.distributors", '{"level": "distributor", "cycle_id": "7", "distributor_id": "D", "timestamp": 8}'),
    ("grid.distributors", '{"level": "distributor", "cycle_id": 7, "distributor_id": "D"}'),
    ("env.weather", '{"source": "S", "cycle_id": 3, "wind_risk": "true", "cooling_risk": 0, "temperature": "1"}'),
    ("news.feed", '{"title": 5, "description": "x", "nested": {"title": 5}}'), ("news.feed", "[1]"), ("news.feed", '{"a": 1} {"b": 2}'),
    ("grid.meters", None), ("env.weather", ""), ("env.weather", "{}"), ("elsewhere", '{"a": 1}'), ("elsewhere", "text")]


def faulty(spark):
    return spark.createDataFrame([(t, 0, i, START, v) for i, (t, v) in enumerate(FAULTY)], TOPIC_MESSAGE)


def expected_fault(topic, value):
    payload = parsed(value)
    if value is None or payload is None:
        return "tombstone" if value is None else "unparseable"
    level, keys = {"grid.meters": ("meter", REQUIRED), "grid.distributors": ("distributor", ("cycle_id", "distributor_id")),
                   "grid.concentrators": ("concentrator", ("cycle_id", "concentrator_id"))}.get(topic, (None, ()))
    if level and payload.get("level") != level:
        return "wrong_level"
    kinds = {"cycle_id": "int", **dict.fromkeys(("energy_consumption", "voltage", "current"), "double")}
    return None if all(fits(payload.get(k), kinds.get(k, "string")) for k in keys) else "missing_field"


def test_repeated_batch_of_new_rows_is_harmless(spark, scratch):
    rows = lambda *ids: spark.createDataFrame([(i, "x") for i in ids], "id int, text string")
    append = lambda df, batch: tables.append_new(df, f"{scratch}/log", ["id"], F.floor(F.col("id") / 10), batch)
    for batch, ids in ((0, (1, 1, 2, 15)), (1, (2, 3)), (1, (2, 3)), (2, (1, 15))):
        append(rows(*ids), batch)
    assert sorted(r.id for r in tables.read_table(spark, f"{scratch}/log").collect()) == [1, 2, 3, 15]


def panels(districts, progress, cycle, names):
    chosen = [r for r in districts if r.cycle_id == cycle and (names is None or r.district in names)]
    names = {r.district for r in chosen} if names is None else set(names)
    groups = defaultdict(list)
    for r in chosen:
        for panel, item in (("headline", "all"), ("zone", r.zone_type), ("district", r.district)):
            groups[panel, cycle, item].append(r)
    for r in districts if chosen else []:
        if r.district in names:
            groups["history", r.cycle_id, r.district].append(r)
    for (panel, of, item), rows in groups.items():
        yield (panel, of, item, progress.get(of, "unknown"), sum(r.total_energy_consumption for r in rows),
               sum(r.avg_voltage for r in rows) / len(rows), sum(r.total_meters for r in rows), len({r.district for r in rows}),
               sum(r.district_status != "normal" for r in rows))
