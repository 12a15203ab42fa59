"""Plain-Python versions of the grid rules, for checking the Spark jobs row
by row on small tables."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timezone

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
DOUBLE = ("latitude", "longitude", "energy_consumption", "voltage", "current")
TEXT = ("level", "city", "meter_id", "distributor_id", "concentrator_id", "district",
        "zone_type", "status", "timestamp")
REQUIRED = ("cycle_id", "meter_id", "distributor_id", "concentrator_id", "district",
            "zone_type", "energy_consumption", "voltage", "current", "timestamp")


def parse_time(text):
    if text is None or not ISO.match(text):
        return None
    t = text.replace(" ", "T")
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    try:
        d = datetime.fromisoformat(t)
    except ValueError:
        return None
    if d.tzinfo is None:
        d = d.replace(tzinfo=timezone.utc)
    return d.astimezone(timezone.utc).replace(tzinfo=None)


def decode_meter(value):
    """Typed reading of one payload, or None when it is dropped."""
    if value is None:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    if not isinstance(obj, dict) or obj.get("level") != "meter":
        return None
    out = {}
    c = obj.get("cycle_id")
    out["cycle_id"] = c if isinstance(c, int) and not isinstance(c, bool) and -2**31 <= c < 2**31 else None
    for k in DOUBLE:
        v = obj.get(k)
        out[k] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    for k in TEXT:
        v = obj.get(k)
        out[k] = v if isinstance(v, str) else None
    out["event_time"] = parse_time(out["timestamp"])
    return out


def gt(a, b):
    """Spark ordering: NaN above every number."""
    if math.isnan(a):
        return not math.isnan(b)
    return a > b


def lt(a, b):
    return gt(b, a)


def flag(r):
    v, i, e = r["voltage"], r["current"], r["energy_consumption"]
    missing = int(any(r[k] is None for k in REQUIRED))
    bad = lambda x, lo, hi: int(x is None or lt(x, lo) or gt(x, hi))
    expected = None if v is None or i is None else v * i / 1000.0 * 0.25
    err = None if expected is None or e is None else abs(e - expected)
    r = dict(r)
    r.update(missing_required_field=missing, invalid_voltage=bad(v, 170, 250),
             invalid_current=bad(i, 0, 200), invalid_energy=bad(e, 0, 10),
             expected_energy=expected, energy_consistency_error=err,
             inconsistent_energy=int(err is None or gt(err, 0.5)))
    r["invalid_record"] = max(r[k] for k in ("missing_required_field", "invalid_voltage",
                                             "invalid_current", "invalid_energy",
                                             "inconsistent_energy"))
    return r


def district_consumption(flagged):
    key = ("cycle_id", "city", "district", "zone_type", "latitude", "longitude", "concentrator_id")
    groups = defaultdict(list)
    for r in flagged:
        if r["missing_required_field"] == 0:
            groups[tuple(r[k] for k in key)].append(r)
    out = {}
    for k, rows in groups.items():
        n = len(rows)
        drops = sum(r["status"] == "voltage_drop" for r in rows)
        over = sum(r["status"] == "overload" for r in rows)
        invalid = sum(r["invalid_record"] for r in rows)
        times = [r["event_time"] for r in rows if r["event_time"] is not None]
        out[k] = dict(
            total_energy_consumption=sum(r["energy_consumption"] for r in rows),
            avg_voltage=sum(r["voltage"] for r in rows) / n,
            avg_current=sum(r["current"] for r in rows) / n,
            total_meters=n, overload_count=over, voltage_drop_count=drops,
            invalid_record_count=invalid,
            last_meter_timestamp=max(times) if times else None,
            district_status=("voltage_risk" if drops > 0.02 * n else
                             "overload_risk" if over > 0.02 * n else "normal"),
            quality_score=100 - invalid / n * 100)
    return out


def quality_report(flagged, expected_meters, expected_districts):
    groups = defaultdict(list)
    for r in flagged:
        if r["cycle_id"] is not None:
            groups[r["cycle_id"]].append(r)
    out = {}
    for c, rows in groups.items():
        n = len(rows)
        meters = len({r["meter_id"] for r in rows if r["meter_id"] is not None})
        districts = len({r["district"] for r in rows if r["district"] is not None})
        invalid = sum(r["invalid_record"] for r in rows)
        score = 100 - invalid / n * 100
        out[c] = dict(total_records=n, distinct_meters=meters, district_count=districts,
                      duplicate_count=n - meters, missing_districts_count=expected_districts - districts,
                      meter_coverage_rate=meters / expected_meters * 100,
                      invalid_records_count=invalid, quality_score=score,
                      quality_status=("excellent" if score >= 98 else "good" if score >= 95
                                      else "acceptable" if score >= 90 else "poor"))
    return out


def same(a, b, tol=1e-9):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b
