"""Statements, suspects, shared figures, forecast errors and curtailment against plain Python."""

import datetime as dt
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from brute import decode_meter, same
from gridlens.operators import customers, demand
from gridlens.plans import customers as jobs, field, reports
from gridlens.plans.inputs import GridInputs

START = dt.datetime(2026, 3, 2)


def assert_same(found, want, keys):
    found = {tuple(r[:keys]): tuple(r[keys:]) for r in found}
    assert found.keys() == want.keys()
    for key, values in want.items():
        assert all(same(a, b, 1e-6) for a, b in zip(found[key], values, strict=True)), (key, found[key], values)


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    return GridInputs(spark, odd_dir)


@pytest.fixture(scope="module")
def readings(inputs):
    """All decoded readings, in the order of their delivery."""
    rows = sorted(inputs.meter_messages.collect(), key=lambda r: (r.kafka_timestamp, r.kafka_partition, r.kafka_offset))
    decoded = [(r.kafka_partition, r.kafka_offset, decode_meter(r.value)) for r in rows]
    return [(p, o, d) for p, o, d in decoded if d is not None]


@pytest.fixture(scope="module")
def measured(readings):
    last = {}
    for _, _, r in readings:
        energy = r["energy_consumption"]
        if None not in (r["meter_id"], r["cycle_id"], energy) and 0 <= energy <= 10:
            last[r["meter_id"], r["cycle_id"]] = r
    return last


@pytest.mark.parametrize("least", [2, 4, 50])
def test_released_figures(spark, odd_dir, measured, least):
    want, cycles = {}, defaultdict(list)
    for (_, cycle), r in measured.items():
        cycles[cycle].append(r)
    for cycle, left in cycles.items():
        for level, column in (*customers.RELEASE_LEVELS, ("city", None)):
            groups, kept = defaultdict(list), []
            for r in left:
                groups[r[column] if column else "all"].append(r)
            for area, group in groups.items():
                if area is None or len(group) < least:
                    kept += group
                else:
                    total = sum(r["energy_consumption"] for r in group)
                    want[cycle, level, area] = len(group), total, total / len(group)
            left = kept
    assert want
    assert_same(jobs.anonymous_load_release(spark, odd_dir, least).collect(), want, 3)


def test_usage_statements(spark, odd_dir, readings):
    named = defaultdict(set)
    for partition, offset, r in readings:
        if r["meter_id"] is not None and r["district"] is not None:
            named[r["meter_id"], r["district"]].add((partition, offset))
    usual = {}
    for (meter, district), messages in named.items():
        usual[meter] = min(usual.get(meter, (1, "")), (-len(messages), district))
    hours = defaultdict(lambda: [0.0, 0.0])
    for r in field.meter_load_curve(spark, odd_dir).collect():
        start = START + dt.timedelta(minutes=15 * (r.cycle_id - 1))
        of_hour = hours[r.meter_id, start.replace(minute=0)]
        of_hour[0] += r.energy_kwh
        of_hour[1] += r.energy_kwh * (r.quality == "estimated")
    areas = defaultdict(list)
    for (meter, hour), (energy, _) in hours.items():
        areas[usual.get(meter, (0, None))[1], hour].append(energy)
    want = {}
    for (meter, hour), (energy, estimated) in hours.items():
        district = usual.get(meter, (0, None))[1]
        mean = statistics.mean(areas[district, hour]) if district is not None else None
        want[meter, hour] = district, energy, estimated, mean, (energy / mean - 1) * 100 if mean else None
    assert_same(jobs.customer_usage_statement(spark, odd_dir).collect(), want, 2)


def expected_suspects(rows, least):
    neighbours, ratios = defaultdict(list), defaultdict(list)
    for _, cycle, energy, district in rows:
        neighbours[cycle, district].append(energy)
    for meter, cycle, energy, district in sorted(rows, key=lambda r: r[1]):
        if district is not None and (median := statistics.median(neighbours[cycle, district])):
            ratios[meter].append((cycle, energy / median))
    for meter, own in ratios.items():
        best = None
        for k in range(least, len(own) - least + 1):
            parts = [[v for _, v in own[:k]], [v for _, v in own[k:]]]
            means = [math.fsum(p) / len(p) for p in parts]
            left = math.fsum((v - m) ** 2 for p, m in zip(parts, means) for v in p)
            if best is None or left < best[0] - 1e-9:
                best = left, own[k][0], *means
        if best:
            _, cycle, before, after = best
            yield (meter,), (cycle, before, after, (1 - after / before) * 100 if before else None)


def test_suspects_of_the_whole_topic(spark, odd_dir, measured):
    rows = [(*key, r["energy_consumption"], r["district"]) for key, r in measured.items()]
    want = dict(expected_suspects(rows, 4))
    assert want
    assert_same(jobs.meter_tampering_suspects(spark, odd_dir, 4).collect(), want, 1)


def test_suspects_with_a_planted_fall(spark):
    """Made-up meters: one falls to a third, one is always at zero, one never changes, one has too short a history."""
    rng = random.Random(4)
    rows = [(f"m{m}", c, round(rng.uniform(0.9, 1.1), 4), "A") for m in range(9) for c in range(1, 31)]
    rows += [("thief", c, 0.9 if c < 18 else 0.3, "A") for c in range(1, 31)]
    rows += [("zero", c, 0.0, "A") for c in range(1, 31)] + [("short", c, 1.0, "A") for c in range(1, 16)]
    rows += [("alone", c, 0.5, "B") for c in range(1, 17)] + [("nowhere", c, 0.5, None) for c in range(1, 31)]
    rng.shuffle(rows)
    schema = "meter_id string, cycle_id int, energy_consumption double, district string"
    found = customers.meter_tampering_suspects(spark.createDataFrame(rows, schema)).collect()
    assert_same(found, dict(expected_suspects(rows, 8)), 1)
    by_meter = {r.meter_id: r for r in found}
    assert by_meter["thief"].break_cycle_id == 18 and 60 < by_meter["thief"].drop_percent < 73
    assert max(found, key=lambda r: r.drop_percent or 0).meter_id == "thief"
    assert by_meter["zero"].drop_percent is None and by_meter["alone"].break_cycle_id == 9
    assert not {"short", "nowhere"} & by_meter.keys()
    assert customers.meter_tampering_suspects(spark.createDataFrame([], schema)).count() == 0


def newest(forecasts, *key):
    last = {}
    for f in sorted(forecasts, key=lambda f: (f.prediction_generated_at, f.forecast_id)):
        last[tuple(f[k] for k in key)] = f
    return last.values()


def test_forecast_skill(spark, odd_dir, inputs):
    actual = {(r.cycle_id, r.district): r.total_energy_consumption for r in inputs.district_totals.collect()}
    sums, errors = Counter(), defaultdict(list)
    for f in newest(inputs.load_forecasts.collect(), "model_name", "predicted_cycle_id", "district", "concentrator_id"):
        sums[f.model_name, f.district, f.predicted_cycle_id] += f.predicted_consumption
    for (model, district, cycle), forecast in sums.items():
        if (load := actual.get((cycle, district))) is not None:
            errors[model, district].append((forecast - load, load))
    assert errors
    mean = lambda values: sum(values) / len(values)
    assert_same(jobs.forecast_skill_report(spark, odd_dir).collect(), {
        key: (len(own), mean([abs(e) for e, _ in own]), math.sqrt(mean([e * e for e, _ in own])),
              mean([abs(e) / load * 100 if load else 0.0 for e, load in own]), mean([e for e, _ in own]))
        for key, own in errors.items()}, 2)


def test_demand_response(spark):
    """Made-up concentrators: one brought back exactly to its safe load, one without enough meters, one safe, three without usable figures."""
    at = lambda hour: START + dt.timedelta(hours=hour)
    forecasts = [(1, 5, 4, "A", 10.0, at(1)), (2, 5, 4, "A", 99.0, at(0)), (3, 5, 4, "A", 12.0, at(1)), (4, 5, 4, "B", 20.0, at(1)),
                 (5, 5, 4, "C", 8.0, at(1)), (6, 5, 4, "D", math.nan, at(1)), (7, 5, 4, "E", 20.0, at(1)), (8, 5, 4, "F", 20.0, at(1))]
    limits = [(4, "A", 4.0), (4, "A", 6.0), (3, "A", 1.0), (4, "B", 10.0), (4, "C", 10.0), (4, "D", 1.0), (4, "E", math.nan)]
    measured = [("m3", 4, 1.0, "A"), ("m2", 4, 1.0, "A"), ("m1", 4, 2.0, "A"), ("m4", 4, 0.5, "A"), ("m5", 3, 9.0, "A"),
                ("m6", 4, 3.0, "B"), ("m7", 4, 0.0, "B"), *[(f"n{c}", 4, 1.0, c) for c in "CDEF"]]
    found = demand.demand_response_plan(
        spark.createDataFrame(forecasts, "forecast_id long, predicted_cycle_id int, based_on_cycle_id int, concentrator_id string, "
                                         "predicted_consumption double, prediction_generated_at timestamp"),
        spark.createDataFrame(limits, "cycle_id int, concentrator_id string, saturation_threshold double"),
        spark.createDataFrame(measured, "meter_id string, cycle_id int, energy_consumption double, concentrator_id string"))
    assert sorted(map(tuple, found.collect())) == [
        (5, "A", 1, "m1", 2.0, 10.0), (5, "A", 2, "m2", 1.0, 9.0), (5, "A", 3, "m3", 1.0, 8.0), (5, "B", 1, "m6", 3.0, 17.0)]


def test_demand_response_of_the_best_model(spark, small_dir):
    inp = GridInputs(spark, small_dir)
    limits = Counter()
    for r in inp.concentrators.collect():
        limits[r.cycle_id, r.concentrator_id] += r.saturation_threshold
    plan = jobs.demand_response_plan(spark, small_dir, "random_forest").collect()
    expected = {(f.predicted_cycle_id, f.concentrator_id): f for f in newest(
        inp.load_forecasts.filter("model_name = 'random_forest'").collect(), "predicted_cycle_id", "concentrator_id")}
    assert plan
    for r in plan:
        f = expected[r.predicted_cycle_id, r.concentrator_id]
        assert r.remaining_load + r.expected_relief > 0.8 * limits[f.based_on_cycle_id, r.concentrator_id] - 1e-9
    assert jobs.demand_response_plan(spark, small_dir).columns == list(plan[0].__fields__)


def test_spellings_of_district_names(spark, small_dir):
    rows = [r for r in GridInputs(spark, small_dir).districts.collect() if r.district is not None]
    groups = defaultdict(lambda: defaultdict(list))
    for r in rows:
        groups[r.district.strip().lower()][r.district].append(r)
    want = {}
    for name, spellings in groups.items():
        everyone = sum(r.total_meters for own in spellings.values() for r in own)
        for spelling, own in spellings.items():
            if len(spellings) > 1:
                n = sum(r.total_meters for r in own)
                want[name, spelling] = (len(spellings), len({r.cycle_id for r in own}), len(own), n,
                                        sum(r.total_energy_consumption for r in own), n / everyone * 100)
    assert want
    assert_same(reports.district_name_variants(spark, small_dir).collect(), want, 2)
