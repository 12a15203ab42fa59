"""Payloads are the bulk of every input: jobs parse them once and never keep them in memory."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridlens.operators import quality
from gridlens.plans import backfill, customers, dashboard, reports
from gridlens.plans.inputs import GridInputs
from gridlens.schemas import TOPIC_MESSAGE
from gridlens.sources import decode
from gridlens.sources.archive import route_grid_topics

START = datetime(2026, 3, 2)


def meter_messages(spark, meters=5, cycles=4):
    """Made-up readings: every meter sends one in each cycle."""
    rows = []
    for n in range(meters * cycles):
        cycle, meter = divmod(n, meters)
        sent = START + timedelta(minutes=15 * cycle, seconds=meter)
        value = {"level": "meter", "cycle_id": cycle + 1, "city": "C", "meter_id": f"M{meter}", "distributor_id": "D1",
                 "concentrator_id": "K1", "district": "Nord", "zone_type": "Residential", "latitude": 1.0, "longitude": 2.0,
                 "energy_consumption": 0.2, "voltage": 220.0, "current": 3.6, "status": "normal", "timestamp": sent.isoformat()}
        rows.append(("grid.meters", 0, n, sent, json.dumps(value)))
    return spark.createDataFrame(rows, TOPIC_MESSAGE)


@pytest.mark.parametrize("job", [
    reports.cycle_quality_report, reports.cycle_quality_report_approx, reports.quality_alerts, reports.bias_report,
    backfill.report_backfill, backfill.sticky_alert_history, customers.customer_usage_statement,
    dashboard.consumption_heatmap], ids=lambda job: job.__name__)
def test_each_payload_is_parsed_once(spark, small_dir, monkeypatch, job):
    read = spark.sparkContext.accumulator(0)

    def count(value):
        read.add(1)
        return value

    messages = meter_messages(spark).withColumn("value", F.udf(count, "string").asNondeterministic()("value"))
    monkeypatch.setattr(GridInputs, "meter_messages", property(lambda self: messages))
    assert job(spark, small_dir).collect()
    assert read.value == 20


@pytest.mark.parametrize("job", [reports.cycle_quality_report_approx, reports.quality_alerts], ids=lambda job: job.__name__)
def test_quality_reports_read_only_the_fields_they_check(spark, small_dir, monkeypatch, job):
    parse, read = decode.parse_json, set()
    monkeypatch.setattr(decode, "parse_json", lambda value, schema: read.update(schema.names) or parse(value, schema))
    monkeypatch.setattr(GridInputs, "meter_messages", property(lambda self: meter_messages(spark)))
    assert job(spark, small_dir).count()
    assert read == {"level", *quality.REQUIRED_FIELDS}
