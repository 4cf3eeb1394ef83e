"""Streams over stored tables that have grown into folders of several files."""

import json
import tempfile
from collections import Counter
from datetime import datetime, timedelta

import pytest

from vibralert.plans import batch, replay
from vibralert.schemas import AXES, MESSAGE_SCHEMA

DEVICE = "02:5E:FF:00:00:01"
START = datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def grown(spark):
    """Readings made up for the test: of twelve records, one is damaged and three breach a limit."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    values = [0.0] * 8 + [5.0, 5.0, 20.0]
    payloads = [json.dumps({"deviceId": DEVICE, "msgID": str(i), "utctime": f"2026-03-01T00:{i:02}:00.000Z",
                            **dict.fromkeys(AXES, str(value))}) for i, value in enumerate(values)] + ["{damaged"]
    messages = [(None, bytearray(text.encode()), "sensor_raw", 0, i, START + timedelta(minutes=i), 0) for i, text in enumerate(payloads)]
    lines = [(f"offset={i}, enqueuedTime=2026-03-01T00:00:00Z, sequenceNumber={i}, content={text}, deviceId=unit-1, end",)
             for i, text in enumerate(payloads)]
    records = [{"DEVICEID": DEVICE.replace(":", ""), **{axis.upper(): limit for axis in AXES}} for limit in ("0", "1", "10")]
    for name, rows, schema in (
        ("sensor_messages", messages, MESSAGE_SCHEMA), ("hub_envelopes", lines, "value string"),
        ("devices", [(DEVICE, "hall", "vt", START)], "device_id string, site string, model string, registered_at timestamp"),
        ("threshold_replies", [(DEVICE, 200, json.dumps(records), START)], "device_id string, status int, body string, replied_at timestamp"),
    ):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(frame):
    return Counter(map(tuple, frame.collect()))


def test_alert_stream_reads_every_record(spark, grown):
    found = rows(replay.alert_stream(spark, grown))
    assert found == rows(batch.alert_audit(spark, grown)) and found.total() == 3


def test_application_counts_every_record(spark, grown):
    found = dict(map(tuple, replay.monitoring_app(spark, grown).collect()))
    assert found == {"dashboard": 11, "rejects": 1, "alert_audit": 3, "commands": 3, "alert_posts": 3, "console": 11}


def test_dashboard_stream_reads_every_record(spark, grown):
    found = rows(replay.stream_dashboard(spark, grown))
    assert found == rows(batch.dashboard_feed(spark, grown).select("key", "value")) and found.total() == 11


def test_alert_table_reads_every_record(spark, grown):
    found = rows(replay.stream_alerts(spark, grown))
    assert found == rows(batch.alerts(spark, grown)) and found.total() == 3


def test_shared_profile_stream_reads_every_record(spark, grown):
    found = replay.shared_profile_stream(spark, grown, launch_device=DEVICE)
    assert Counter(row.level for row in found.collect()) == {1: 2, 2: 1}


def test_display_stream_reads_every_record(spark, grown):
    found = replay.stream_readings(spark, grown)
    assert rows(found) == rows(batch.valid_readings(spark, grown).select(*found.columns)) and found.count() == 11


def test_reject_stream_reads_every_record(spark, grown):
    found = rows(replay.stream_rejects(spark, grown))
    assert found == rows(batch.reject_readings(spark, grown)) and found.total() == 1


def test_fanout_reads_every_record(spark, grown):
    found = dict(map(tuple, replay.stream_fanout(spark, grown).collect()))
    assert found == {"dashboard": 11, "rejects": 1, "alert_audit": 3, "commands": 3, "alert_posts": 3}


def test_envelope_stream_reads_every_line(spark, grown):
    found = rows(replay.envelope_stream(spark, grown))
    assert found == rows(batch.envelope_alerts(spark, grown)) and found.total() == 3


def test_bursts_count_every_alert(spark, grown):
    counts = Counter()
    for row in replay.alert_bursts(spark, grown).collect():
        counts.update(level1=row.level1, level2=row.level2)
    assert counts == {"level1": 2, "level2": 1}
