import json
import math

import pytest
from pyspark.sql import functions as F

from vibralert.operators.decode import decode_payloads, strict_readings

BASE = {"deviceId": "AA:BB:CC:00:00:01", "msgID": "1", "utctime": "2024-01-01T00:00:00Z",
        "gyroX": "128.25", "gyroY": "0", "gyroZ": "0", "accX": "0", "accY": "0", "accZ": "1"}


def payload(**changes):
    body = dict(BASE)
    for key, value in changes.items():
        if value is ...:
            body.pop(key)
        else:
            body[key] = value
    return json.dumps(body)


# Payloads made up for the test, each damaged in one way.
CASES = [
    (None, "empty_payload"),
    ("", "empty_payload"),
    (payload()[:-1], "malformed_json"),
    ("[" + payload() + "]", "malformed_json"),
    (payload().replace('"', "'"), "malformed_json"),
    ("plain log text", "malformed_json"),
    ("123", "malformed_json"),
    ("null", "malformed_json"),
    (payload() + " trailing", "malformed_json"),
    (payload() + payload(), "malformed_json"),
    (payload() + "," + payload(), "malformed_json"),
    (payload() + " trailing }", "malformed_json"),
    (payload() + "]}", "malformed_json"),
    (payload() + ',"x":{}', "malformed_json"),
    (payload() + ',"value":' + payload(gyroX="9"), "malformed_json"),
    (payload() + ',{"_hash":"0"}', "malformed_json"),
    (payload() + "],[" + payload(), "malformed_json"),
    (payload() + "]}, [{}", "malformed_json"),
    ("{}," + payload(), "malformed_json"),
    ('{"deviceId":"x","gyroX":NaN}', "malformed_json"),
    (payload(deviceId=...), "missing_field"),
    (payload(utctime=...) .replace("}", ',"utcTime":"2024"}'), "missing_field"),
    (payload(gyroY=None), "missing_field"),
    (payload(accX="1,5"), "bad_number"),
    (payload(accX=""), "bad_number"),
    (payload(accX="0.5-"), "bad_number"),
    (payload(accX="nan"), "bad_number"),
    (payload(accX="inf"), "bad_number"),
    (payload(accX="-inf"), "bad_number"),
    (payload(accX="0x1p3"), "bad_number"),
    (payload(accX=True), "bad_number"),
    (payload(accX="1.5\u2028"), "bad_number"),
    (payload(accX="1.5\u0085"), "bad_number"),
    (payload(accX="1.5\n"), None),
    (payload(accX=" 1.5 "), None),
    (payload(accX="1e2"), None),
    (payload(accX="1.5d"), None),
    (payload(accX="NaN"), None),
    (payload(accX="Infinity"), None),
    (payload(accX="-Infinity"), None),
    (payload(accX=0.25), None),
    (payload(msgID=...), None),
    (payload(fw="3.1.2"), None),
    (payload().replace(",", ", ").replace(":", ": ", 1), None),
    (payload().replace("}", ',"gyroX":"7"}'), None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(i, text) for i, (text, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "offset long, payload string").withColumn("partition", F.lit(0))
    return {r["offset"]: r for r in decode_payloads(df, keep=["partition", "offset"]).collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_reject_reason(decoded, index):
    assert decoded[index]["reject_reason"] == CASES[index][1], CASES[index][0]


def test_valid_values(decoded):
    by_text = {CASES[i][0]: decoded[i] for i in range(len(CASES))}
    assert by_text[payload(accX=" 1.5 ")]["accX"] == 1.5
    assert by_text[payload(accX="1e2")]["accX"] == 100.0
    assert by_text[payload(accX="1.5d")]["accX"] == 1.5
    assert math.isnan(by_text[payload(accX="NaN")]["accX"])
    assert by_text[payload(accX="-Infinity")]["accX"] == -math.inf
    assert by_text[payload(accX=0.25)]["accX"] == 0.25
    assert by_text[payload(msgID=...)]["msgID"] is None
    repeated = by_text[payload().replace("}", ',"gyroX":"7"}')]
    assert repeated["gyroX"] == 7.0
    row = by_text[payload(fw="3.1.2")]
    assert row["deviceId"] == "AABBCC000001"
    assert row["utcTime"] == "2024-01-01T00:00:00Z"


def test_malformed_rows_have_no_fields(decoded):
    for index, (_, reason) in enumerate(CASES):
        if reason in ("empty_payload", "malformed_json"):
            row = decoded[index]
            assert row["deviceId"] is None and row["gyroX"] is None and row["utcTime"] is None


def test_device_id_keeps_case_and_spaces(spark):
    df = spark.createDataFrame(
        [(0, 0, payload(deviceId=" aa-bb:cc")), (0, 1, payload(deviceId="02:5e:ff:00:00:01"))],
        "partition int, offset long, payload string")
    ids = [r["deviceId"] for r in decode_payloads(df).orderBy("offset").collect()]
    assert ids == [" aa-bbcc", "025eff000001"]


def test_strict_mode_raises_with_position(spark):
    df = spark.createDataFrame([(3, 17, payload(accX="1,5")), (3, 18, payload())],
                               "partition int, offset long, payload string")
    with pytest.raises(Exception, match=r"bad_number.*partition=3 offset=17"):
        strict_readings(decode_payloads(df, keep=["partition", "offset"])).collect()


def test_strict_mode_passes_clean_input(spark):
    df = spark.createDataFrame([(0, 1, payload())], "partition int, offset long, payload string")
    rows = strict_readings(decode_payloads(df, keep=["partition", "offset"])).collect()
    assert len(rows) == 1 and rows[0]["gyroX"] == 128.25


def test_payload_parsed_once(spark):
    df = spark.createDataFrame([(0, 1, payload())], "partition int, offset long, payload string")
    decoded = decode_payloads(df, keep=["partition", "offset"])
    filtered = decoded.where((F.col("gyroX") > 1) & (F.col("accZ") > 0) & F.col("reject_reason").isNull())
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1


def test_payload_is_prepared_once(spark):
    records = spark.createDataFrame([("{}",)], "payload string")
    plan = decode_payloads(records)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1
