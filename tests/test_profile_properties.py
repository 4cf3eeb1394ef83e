"""Random registries and reply logs: profile grading agrees with the plain-Python rules."""

import json
import math
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.rules import python_profiles
from vibralert.operators.profiles import (
    accepted_profiles,
    grade_profiles,
    refused_devices,
    replay_replies,
    threshold_requests,
)

FIELDS = ("DEVICEID", "ACCX", "ACCY", "ACCZ", "GYROX", "GYROY", "GYROZ")
value = st.one_of(st.sampled_from(["0", "1.5", "-0.25", "96", "n/a", "", " 2 ", "1e2", "NaN", "Infinity"]),
                  st.floats(-200, 200, allow_nan=False), st.none())


@st.composite
def record(draw):
    keys = list(FIELDS)
    if draw(st.booleans()) and draw(st.booleans()):
        keys[1] = "accx"
    return {k: draw(value) for k in keys if not (k != "DEVICEID" and draw(st.integers(0, 20)) == 0)}


@st.composite
def body(draw):
    records = draw(st.lists(record(), min_size=0, max_size=5))
    text = json.dumps(records, indent=draw(st.sampled_from([None, 2])))
    damage = draw(st.sampled_from(["none"] * 5 + ["cut", "object", "null"]))
    if damage == "cut":
        return text[: max(1, len(text) // 2)]
    if damage == "object":
        return '{"error":"no thresholds for device"}'
    if damage == "null":
        return None
    return text


@st.composite
def registry_and_replies(draw):
    ids = draw(st.lists(st.sampled_from(["02:00:01", "020001", "02:00:02", "02:00:03", "02:00:0a",
                                         "02:00:0A", "02:00:04"]), min_size=1, max_size=6, unique=True))
    replies = []
    for device in ids + ["99:99"]:
        for n in range(draw(st.integers(0, 2))):
            status = draw(st.sampled_from([200, 200, 200, 404, 500]))
            replies.append((device, status, draw(body()), datetime(2026, 2, 28, 23, n)))
    if replies and draw(st.booleans()):
        replies.append(replies[0])
    return ids, replies


@settings(max_examples=12, deadline=None)
@given(registry_and_replies())
def test_profiles_match_rules(spark, case):
    # Registries and replies are made up for the test.
    ids, replies = case
    devices = spark.createDataFrame([(d,) for d in ids], "device_id string")
    schema = "device_id string, status int, body string, replied_at timestamp"
    log = spark.createDataFrame(replies, schema)
    graded = grade_profiles(replay_replies(threshold_requests(devices), log)).cache()
    reasons, profiles = python_profiles(set(ids), replies)
    got_reasons = {r["device_id"]: r["reason"] for r in refused_devices(graded).collect()}
    assert got_reasons == {d: r for d, r in reasons.items() if r is not None}
    def plain(values):
        return {k: "NaN" if isinstance(v, float) and math.isnan(v) else v for k, v in values.items()}

    got = {r["deviceId"]: plain({k: v for k, v in r.asDict().items() if k != "deviceId"})
           for r in accepted_profiles(graded).collect()}
    assert got == {d: plain(v) for d, v in profiles.items()}
    graded.unpersist()
