import re
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from tests.rules import python_decode
from vibralert.plans import batch

EPOCH = datetime(1970, 1, 1)


def python_device_time(text):
    """The device time forms, parsed in plain Python (naive UTC)."""
    if text is None:
        return None
    if re.fullmatch("[0-9]+", text):
        return EPOCH + timedelta(milliseconds=int(text)) if int(text) < 253402300800000 else None
    form = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})", text)
    try:
        parsed = form and datetime.fromisoformat(form[1] + (form[2] or ".0")[:7] + form[3].replace("Z", "+00:00"))
    except ValueError:
        return None
    return parsed and parsed.astimezone(timezone.utc).replace(tzinfo=None)


def test_clock_skew_matches_plain_rules(spark, sf001):
    want = Counter()
    for r in pq.read_table(f"{sf001}/sensor_messages.parquet").to_pylist():
        if r["topic"] != "sensor_raw":
            continue
        text = None if r["value"] is None else r["value"].decode("utf-8")
        reason, fields = python_decode(text)
        if reason is not None:
            continue
        taken = python_device_time(fields["utctime"])
        if taken is None:
            continue
        lag = (r["timestamp"].replace(tzinfo=None) - taken).total_seconds()
        if lag > 600 or lag < -60:
            want[(r["partition"], r["offset"], "late" if lag > 600 else "ahead", round(lag, 3))] += 1
    got = Counter((r["partition"], r["offset"], r["direction"], round(r["lag_seconds"], 3))
                  for r in batch.clock_skew_readings(spark, sf001).collect())
    assert got == want and len(got) > 0


def test_device_daily_health_matches_plain_rules(spark, sf001):
    from vibralert.schemas import AXES

    profiles = {r["deviceId"]: r.asDict() for r in batch.threshold_profiles(spark, sf001).collect()}
    days = {}
    for r in batch.valid_readings(spark, sf001).collect():
        taken = python_device_time(r["utcTime"])
        key = (r["deviceId"], taken.date() if taken else None)
        day = days.setdefault(key, {"readings": 0, 1: 0, 2: 0, "axes": Counter()})
        day["readings"] += 1
        prof = profiles.get(r["deviceId"])
        if prof is None:
            continue
        devs = {a: abs(r[a] - prof[f"baseline_{a}"]) for a in AXES}

        def over(role):
            return [a for a in AXES if devs[a] == devs[a] and devs[a] > prof[f"{role}_{a}"]]
        level = 2 if over("limit2") else 1 if over("limit1") else 0
        if level:
            day[level] += 1
        day["axes"].update(over("limit1"))
    want = {}
    for key, day in days.items():
        most = max(day["axes"].values(), default=0)
        worst = next((a for a in AXES if most and day["axes"][a] == most), None)
        want[key] = (day["readings"], day[1], day[2], worst)
    got = {(r["deviceId"], r["day"]): (r["readings"], r["level1"], r["level2"], r["worst_axis"])
           for r in batch.device_daily_health(spark, sf001).collect()}
    assert got == want
