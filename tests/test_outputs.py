import pytest
from pyspark.sql import functions as F

from vibralert.operators.envelopes import unwrap
from vibralert.operators.outputs import (
    audit_rows,
    command_rows,
    dashboard_records,
    post_rows,
)
from vibralert.operators.scoring import alert_id, grade_shared
from vibralert.schemas import AXES
from tests.test_scoring import values


@pytest.fixture(scope="module")
def alert(spark):
    schema = "deviceId string, msgID string, utcTime string, " + ", ".join(f"{a} double" for a in AXES)
    df = spark.createDataFrame(
        [("AABBCC000001", "1", "2024-01-01T00:00:00Z", 128.25, 0.0, 0.0, 0.0, 0.0, 1.0)], schema)
    prof = values()
    graded = grade_shared(df, prof, ["deviceId", "msgID", "utcTime", *AXES])
    for name, value in prof.items():
        graded = graded.withColumn(name, F.lit(value))
    return graded.withColumn("alert_id", alert_id(F.col("deviceId"), F.col("msgID"),
                                                   F.col("utcTime"), F.col("level")))


def test_dashboard_record(alert):
    row = dashboard_records(alert).collect()[0]
    expected = ('{"deviceId":"AABBCC000001","utcTime":"2024-01-01T00:00:00Z","gyroX":128.25,'
                '"gyroY":0.0,"gyroZ":0.0,"accX":0.0,"accY":0.0,"accZ":1.0}')
    assert row["value"] == expected and row["key"] == expected


def test_command_and_diagnostic(alert):
    audit = audit_rows(alert, ["deviceId", "msgID", "utcTime", "level", "alert_id"])
    arow = audit.collect()[0]
    diag = ("2024-01-01T00:00:00Z: gyroDX96.25 vs 96.0: gyroDY0.0 vs 24.0: gyroDZ0.0 vs 12.0, "
            "accDX: 0.0 vs 1.9375, accDY: 0.0 vs 1.875, accDZ: 0.0 vs 1.8125")
    assert arow["diagnostic"] == diag
    assert arow["log_line"] == "Alert 1 for SeqNo: 2024-01-01T00:00:00Z"
    cmd = command_rows(audit).collect()[0]
    assert cmd["body"] == "1 " + diag and cmd["device"] == "AABBCC000001"
    assert (cmd["message_id"], cmd["correlation_id"]) == ("msg_x", "corr_x")


def test_post_body(alert):
    body = post_rows(alert).collect()[0]["body"]
    assert body == '{"deviceid":"AABBCC000001","alert":"1","utctime":"2024-01-01T00:00:00Z"}'


def test_special_values_in_text(spark):
    schema = "deviceId string, utcTime string, " + ", ".join(f"{a} double" for a in AXES)
    df = spark.createDataFrame([('a"b', "t", float("nan"), float("inf"), -float("inf"), 1e-4, 1e7, 0.002)], schema)
    value = dashboard_records(df).collect()[0]["value"]
    assert value == ('{"deviceId":"a\\"b","utcTime":"t","gyroX":"NaN","gyroY":"Infinity",'
                     '"gyroZ":"-Infinity","accX":1.0E-4,"accY":1.0E7,"accZ":0.002}')


def test_alert_id_identity(spark):
    rows = [("d", "1", "t", 1), ("d", "1", "t", 1), ("d", None, "t", 1), ("d", "", "t", 1),
            ("d", "1", "t", 2), ("d1", "", "t", 1)]
    df = spark.createDataFrame(rows, "d string, m string, t string, l int")
    ids = [r[0] for r in df.select(alert_id(F.col("d"), F.col("m"), F.col("t"), F.col("l"))).collect()]
    assert ids[0] == ids[1]
    assert len(set(ids[1:])) == 5
    assert all(len(i) == 64 and i == i.lower() for i in ids)


# Envelope lines made up for the test.
ENVELOPES = [
    ('offset=4096, enqueuedTime=2024-01-01T00:00:07Z, sequenceNumber=17, '
     'content={"deviceId":"AA:01","accX":"0.5"}, deviceId=unit-1, end',
     ("4096", "2024-01-01T00:00:07Z", 17, '{"deviceId":"AA:01","accX":"0.5"}', "unit-1")),
    ("offset=9", ("", "", None, "", "")),
    ('content={"a":{"b":1},"c":2}, x', ("", "", None, '{"a":{"b":1}', "")),
    ("sequenceNumber=99999999999, offset=1,", ("1", "", 99999999999, "", "")),
    ("sequenceNumber=abc, ", ("", "", None, "", "")),
]


def test_unwrap(spark):
    df = spark.createDataFrame([(e[0],) for e in ENVELOPES], "value string")
    got = {r["value"]: (r["offset"], r["enqueuedTime"], r["sequenceNumber"], r["content"], r["deviceId"])
           for r in unwrap(df).collect()}
    for line, expected in ENVELOPES:
        assert got[line] == expected
