"""Decoding, flags and district / quality reports against plain-Python rules."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from brute import decode_meter, district_consumption, flag, quality_report, same
from gridlens.operators import grid, quality
from gridlens.plans.inputs import GridInputs
from gridlens.schemas import DISTRICT_KEY, TOPIC_MESSAGE
from gridlens.sources import decode

T0 = dt.datetime(2026, 3, 2, 0, 1, 0)


def reading(**over):
    base = {"level": "meter", "cycle_id": 1, "city": "C", "meter_id": "SM-1",
            "distributor_id": "DST-1", "concentrator_id": "CC-1", "district": "D1",
            "zone_type": "Residential", "latitude": 1.0, "longitude": 2.0,
            "energy_consumption": 0.22, "voltage": 220.0, "current": 4.0,
            "status": "normal", "timestamp": "2026-03-02T00:00:00Z"}
    base.update(over)
    return base


def messages(spark, payloads):
    rows = []
    for i, p in enumerate(payloads):
        value = p if isinstance(p, str) or p is None else json.dumps(p)
        rows.append(("grid.meters", 0, i, T0, value))
    return spark.createDataFrame(rows, TOPIC_MESSAGE)


def flags_of(spark, payloads):
    return quality.flag_readings(decode.decode_meter_readings(messages(spark, payloads))).orderBy("kafka_offset").collect()


def test_range_bounds_are_valid(spark):
    cases = [reading(voltage=170.0, current=1.0, energy_consumption=0.0425),
             reading(voltage=250.0, current=1.0, energy_consumption=0.0625),
             reading(voltage=169.99), reading(voltage=250.01),
             reading(current=0.0, energy_consumption=0.0), reading(current=200.0, energy_consumption=11.0),
             reading(current=-0.01), reading(current=200.01),
             reading(energy_consumption=0.0), reading(energy_consumption=10.0),
             reading(energy_consumption=-0.01), reading(energy_consumption=10.01)]
    rows = flags_of(spark, cases)
    assert [r.invalid_voltage for r in rows[:4]] == [0, 0, 1, 1]
    assert [r.invalid_current for r in rows[4:8]] == [0, 0, 1, 1]
    assert [r.invalid_energy for r in rows[8:]] == [0, 0, 1, 1]


def test_energy_consistency_threshold(spark):
    rows = flags_of(spark, [reading(voltage=200.0, current=20.0, energy_consumption=1.5),
                            reading(voltage=200.0, current=20.0, energy_consumption=1.51)])
    assert [r.inconsistent_energy for r in rows] == [0, 1]


def test_null_voltage_nan_and_optional_fields(spark):
    # Made-up payloads: a NaN token, a number sent as text, a truncated message.
    payloads = [reading(voltage=None), reading(city=None, status=None),
                '{"level": "meter", "cycle_id": 1, "voltage": NaN, "meter_id": "SM-2"}',
                '{"level": "meter", "cycle_id": "1", "voltage": "220.5"}',
                '{"level": "meter", "cycle_id": 1, "meter_id": "SM-', None,
                reading(level="Meter"), reading(level="distributor")]
    rows = flags_of(spark, payloads)
    assert len(rows) == 4
    null_v, optional, nan_v, text_nums = rows
    assert (null_v.missing_required_field, null_v.invalid_voltage, null_v.inconsistent_energy) == (1, 1, 1)
    assert (optional.missing_required_field, optional.invalid_record) == (0, 0)
    assert nan_v.voltage != nan_v.voltage and nan_v.invalid_voltage == 1 and nan_v.inconsistent_energy == 1
    assert text_nums.cycle_id is None and text_nums.voltage is None


def test_text_fields_take_only_string_tokens(spark):
    # Made-up payloads: text keys given a number, a boolean, an object and an
    # array, next to quoted values that only look like such tokens.
    payloads = [reading(meter_id=17, district=True, zone_type={"a": 1}, status=[1], city=2.5e3),
                reading(meter_id="17", district="true", zone_type="{a}", status="-4", city="[C]")]
    unquoted, quoted = decode.decode_meter_readings(messages(spark, payloads)).orderBy("kafka_offset").collect()
    assert (unquoted.meter_id, unquoted.district, unquoted.zone_type, unquoted.status,
            unquoted.city) == (None,) * 5
    assert unquoted.distributor_id == "DST-1" and unquoted.energy_consumption == 0.22
    assert (quoted.meter_id, quoted.district, quoted.zone_type, quoted.status,
            quoted.city) == ("17", "true", "{a}", "-4", "[C]")


def test_types_of_top_level_fields_count_and_text_after_the_object_does_not_parse(spark):
    # Made-up payloads: the same key nested with another type, and trailing text.
    whole = json.dumps(reading())
    payloads = [reading(diag={"district": "x", "city": 1}, district=5, city="C"),
                whole + " junk", whole + whole, whole + "}", whole + " \n"]
    rows = decode.decode_meter_readings(messages(spark, payloads)).orderBy("kafka_offset").collect()
    assert [r.kafka_offset for r in rows] == [0, 4]
    assert (rows[0].district, rows[0].city) == (None, "C")
    values = [('{"a": {"b": 1}} ', True), ('{"a": 1} {"b": 2}', False), ('{"a": 1}, {"b": 2}', False),
              ('[{"a": 1}]', False), ("null", False), ("", False), ("{}", True), ('{"a": 1}]', False),
              ('{"a": ', False), (None, False)]
    found = spark.createDataFrame(values, "value string, expected boolean").select(
        "value", "expected", decode.is_json_object(F.col("value")).alias("found")).collect()
    assert [r.value for r in found if r.found != r.expected] == []


def test_event_time_formats(spark):
    texts = ["2026-03-02T01:00:00+01:00", "2026-03-02T00:00:00Z", "2026-03-02 00:00:00",
             "n/a", "", None, "2026-03-02"]
    rows = decode.decode_meter_readings(messages(spark, [reading(timestamp=t) for t in texts])) \
        .orderBy("kafka_offset").collect()
    midnight = dt.datetime(2026, 3, 2)
    assert [r.event_time for r in rows] == [midnight, midnight, midnight, None, None, None, None]


def test_status_rules_and_precedence(spark):
    def hundred(drops, overloads):
        out = []
        for i in range(100):
            status = "voltage_drop" if i < drops else "overload" if i < drops + overloads else "normal"
            out.append(reading(meter_id=f"SM-{i}", status=status))
        return out
    for drops, overloads, expected in [(2, 0, "normal"), (3, 0, "voltage_risk"),
                                       (3, 3, "voltage_risk"), (0, 3, "overload_risk")]:
        flagged = quality.flag_readings(decode.decode_meter_readings(messages(spark, hundred(drops, overloads))))
        row = grid.district_consumption(quality.complete_readings(flagged)).first()
        assert row.district_status == expected


def test_quality_grades_and_alerts(spark):
    for invalid, grade, low in [(2, "excellent", False), (5, "good", False),
                                (10, "acceptable", True), (11, "poor", True)]:
        rows = [reading(meter_id=f"SM-{i}", voltage=300.0 if i < invalid else 220.0)
                for i in range(100)]
        flagged = quality.flag_readings(decode.decode_meter_readings(messages(spark, rows)))
        report = quality.cycle_quality_report(flagged, expected_meters=100, expected_districts=1)
        assert report.first().quality_status == grade
        kinds = {r.alert_type for r in quality.quality_alerts(report).collect()}
        assert ("low_quality_score" in kinds) == low
        assert "duplicates" not in kinds and "district_coverage" not in kinds


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_district_and_quality_reports_match_plain_rules(spark, request, folder):
    path = request.getfixturevalue(folder)
    inp = GridInputs(spark, path)
    raw = inp.meter_messages.select("value").collect()
    decoded = [d for d in (decode_meter(r.value) for r in raw) if d is not None]
    flagged = [flag(d) for d in decoded]
    assert inp.readings.count() == len(decoded)

    expected = district_consumption(flagged)
    got = {tuple(r[k] for k in DISTRICT_KEY): r for r in inp.districts.collect()}
    assert set(got) == set(expected)
    for k, want in expected.items():
        for col, value in want.items():
            assert same(got[k][col], value, 1e-9), (k, col, got[k][col], value)

    meters = len({d["meter_id"] for d in decoded if d["meter_id"] is not None})
    report = quality.cycle_quality_report(inp.flagged, inp.expected_meters, inp.expected_districts)
    assert inp.expected_meters == meters
    want_q = quality_report(flagged, meters, inp.expected_districts)
    got_q = {r.cycle_id: r for r in report.collect()}
    assert set(got_q) == set(want_q)
    for c, want in want_q.items():
        for col, value in want.items():
            assert same(got_q[c][col], value), (c, col)


def test_approximate_counts_stay_close(spark, small_dir):
    inp = GridInputs(spark, small_dir)
    exact = {r.cycle_id: r for r in quality.cycle_quality_report(
        inp.flagged, inp.expected_meters, inp.expected_districts).collect()}
    approx = quality.cycle_quality_report(inp.flagged, inp.expected_meters, inp.expected_districts,
                                          exact=False).collect()
    assert {r.cycle_id for r in approx} == set(exact)
    for r in approx:
        e = exact[r.cycle_id]
        for col in ("distinct_meters", "district_count", "zone_type_count"):
            assert abs(r[col] - e[col]) <= 0.05 * e[col]
        assert r.total_records == e.total_records and r.quality_score == e.quality_score


def test_plans_have_no_python_udfs(spark, small_dir):
    inp = GridInputs(spark, small_dir)
    for df in (inp.districts, inp.concentrators, inp.routed):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None


def test_each_payload_is_parsed_once(spark, small_dir):
    inp = GridInputs(spark, small_dir)
    df = decode.decode_meter_readings(inp.meter_messages).filter(F.col("district") == "D1")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # Other uses of the parser are in branches for payloads that have nested objects or trailing text.
    assert len(re.findall(r"from_json\(StructField\(level,StringType,true\), *StructField\(cycle_id", plan)) == 1
    lines = [line.strip() for line in plan.splitlines()]
    filter_at = next(i for i, line in enumerate(lines) if "Filter" in line and "district" in line)
    generate_at = next(i for i, line in enumerate(lines) if "Generate" in line)
    assert filter_at < generate_at
