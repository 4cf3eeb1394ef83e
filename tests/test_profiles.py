import json
from datetime import datetime

import pytest

from vibralert.operators.profiles import (
    accepted_profiles,
    grade_profiles,
    refused_devices,
    replay_replies,
    shared_profile,
    threshold_records,
    threshold_requests,
)

T0 = datetime(2026, 2, 28, 23, 0, 0)


def record(dev, accx, accy, accz, gx, gy, gz):
    return {"DEVICEID": dev, "ACCX": accx, "ACCY": accy, "ACCZ": accz, "GYROX": gx, "GYROY": gy,
            "GYROZ": gz}


GOOD = json.dumps([record("A1", "0", "0", "1", "32", "0", "0"),
                   record("A1", "1.9375", "1.875", "1.8125", "96", "24", "12"),
                   record("A1", "1.984375", "1.9375", "1.859375", "192", "24.5", "12.375")])

# Registry and reply log made up for the test; each device shows one refusal reason.
DEVICES = ["02:00:00:00:00:01", "02:00:00:00:00:02", "02:00:00:00:00:03", "02:00:00:00:00:04",
           "02:00:00:00:00:05", "02:00:00:00:00:06", "02:00:00:00:00:07", "02:00:00:00:00:08",
           "020000000009", "02:00:00:00:00:09", "02:00:00:00:00:0a", "02:00:00:00:00:0B",
           "02:00:00:00:00:0C", "02:00:00:00:00:0D", "02:00:00:00:00:0E"]
REPLIES = [
    ("02:00:00:00:00:01", 200, GOOD, T0),
    ("02:00:00:00:00:01", 200, GOOD, T0),
    ("02:00:00:00:00:03", 200, GOOD, T0),
    ("02:00:00:00:00:03", 200, GOOD.replace("192", "193"), T0),
    ("02:00:00:00:00:04", 404, '{"error":"no thresholds for device"}', T0),
    ("02:00:00:00:00:05", 200, '[{"DEVICEID":"x"', T0),
    ("02:00:00:00:00:06", 200, json.dumps(json.loads(GOOD)[:2]), T0),
    ("02:00:00:00:00:07", 200, GOOD.replace('"24.5"', '"n/a"'), T0),
    ("02:00:00:00:00:08", 500, None, T0),
    ("020000000009", 200, GOOD, T0),
    ("02:00:00:00:00:09", 200, GOOD, T0),
    ("02:00:00:00:00:0a", 200, GOOD.replace('"ACCX"', '"accx"'), T0),
    ("02:00:00:00:00:0B", 200, json.dumps(json.loads(GOOD) + [record("A1", "9", "9", "9", "9", "9", "9")]), T0),
    ("02:00:00:00:00:0C", 200, GOOD.replace('"96"', '96').replace('"0"', '0'), T0),
    ("02:00:00:00:00:0D", 200, GOOD + ',"x":[1]', T0),
    ("02:00:00:00:00:0E", 200, GOOD + '],["x"', T0),
    ("99:99", 200, GOOD, T0),
]
EXPECTED = {
    "02:00:00:00:00:01": None,
    "02:00:00:00:00:02": "no_reply",
    "02:00:00:00:00:03": "duplicate_profile",
    "02:00:00:00:00:04": "http_error",
    "02:00:00:00:00:05": "malformed_body",
    "02:00:00:00:00:06": "short_profile",
    "02:00:00:00:00:07": "bad_number",
    "02:00:00:00:00:08": "http_error",
    "020000000009": "duplicate_profile",
    "02:00:00:00:00:09": "duplicate_profile",
    "02:00:00:00:00:0a": "bad_number",
    "02:00:00:00:00:0B": None,
    "02:00:00:00:00:0C": None,
    "02:00:00:00:00:0D": "malformed_body",
    "02:00:00:00:00:0E": "malformed_body",
}


@pytest.fixture(scope="module")
def frames(spark):
    devices = spark.createDataFrame([(d,) for d in DEVICES + DEVICES[:2]], "device_id string")
    replies = spark.createDataFrame(REPLIES, "device_id string, status int, body string, replied_at timestamp")
    return devices, replies


@pytest.fixture(scope="module")
def graded(spark, frames):
    devices, replies = frames
    return grade_profiles(replay_replies(threshold_requests(devices), replies)).cache()


def test_requests_one_per_distinct_id(frames):
    devices, _ = frames
    rows = {r["device_id"]: r["request_body"] for r in threshold_requests(devices).collect()}
    assert len(rows) == len(DEVICES)
    assert rows["02:00:00:00:00:01"] == '{"deviceid":"02:00:00:00:00:01"}'


def test_lookup_rows(frames):
    devices, replies = frames
    lookup = replay_replies(threshold_requests(devices), replies).collect()
    per = {}
    for r in lookup:
        per.setdefault(r["device_id"], []).append(r)
    assert len(per["02:00:00:00:00:01"]) == 1
    assert len(per["02:00:00:00:00:03"]) == 2
    assert per["02:00:00:00:00:02"][0]["status"] is None
    assert "99:99" not in per


def test_reasons(graded):
    got = {r["device_id"]: r["reason"] for r in graded.collect()}
    assert got == EXPECTED


def test_every_device_in_exactly_one_table(graded):
    accepted = {r["deviceId"] for r in accepted_profiles(graded).collect()}
    refused = {r["device_id"] for r in refused_devices(graded).collect()}
    for d in DEVICES:
        assert (d.replace(":", "") in accepted) != (d in refused)


def test_profile_values_by_name(graded):
    prof = {r["deviceId"]: r for r in accepted_profiles(graded).collect()}["020000000001"]
    assert prof["baseline_gyroX"] == 32.0 and prof["baseline_accZ"] == 1.0
    assert prof["limit1_accX"] == 1.9375 and prof["limit2_gyroZ"] == 12.375
    unquoted = {r["deviceId"]: r for r in accepted_profiles(graded).collect()}["02000000000C"]
    assert unquoted["limit1_gyroX"] == 96.0


def test_shared_profile_needs_the_launch_device(graded):
    profiles = accepted_profiles(graded)
    assert shared_profile(profiles, "02:00:00:00:00:01").count() == 1
    with pytest.raises(ValueError):
        shared_profile(profiles, "02:00:00:00:00:04")


def test_threshold_records(spark, frames):
    devices, replies = frames
    rows = threshold_records(replies, devices).collect()
    by_dev = {}
    for r in rows:
        by_dev.setdefault(r["device_id"], []).append(r)
    good = sorted(by_dev["02:00:00:00:00:01"], key=lambda r: r["position"])
    assert [r["position"] for r in good] == [0, 1, 2]
    assert good[2]["GYROX"] == "192" and good[0]["DEVICEID"] == "A1"
    assert "02:00:00:00:00:05" not in by_dev and "99:99" not in by_dev
    lower = by_dev["02:00:00:00:00:0a"][0]
    assert lower["ACCX"] is None
    assert len(by_dev["02:00:00:00:00:0B"]) == 4


def test_bare_numbers_keep_their_text(spark):
    # Made-up reply whose limits are numbers, not strings.
    body = '[{"DEVICEID":"A","ACCX":1.50,"ACCY": 1e-05 ,"ACCZ":"2.0","GYROX":-0.10,"GYROY":7,"GYROZ":1e400}]'
    replies = spark.createDataFrame([("A", 200, body, None)], "device_id string, status int, body string, replied_at timestamp")
    row = threshold_records(replies, spark.createDataFrame([("A",)], "device_id string")).first()
    assert [row[n] for n in ("ACCX", "ACCY", "ACCZ", "GYROX", "GYROY", "GYROZ")] == ["1.50", "1e-05", "2.0", "-0.10", "7", "1e400"]
