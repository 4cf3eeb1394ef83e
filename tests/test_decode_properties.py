"""Random payloads: the Spark decoder agrees with the plain-Python rules."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.rules import _number, python_decode
from vibralert.operators.decode import decode_payloads
from vibralert.schemas import AXES

number_text = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
    st.integers(-10**6, 10**6).map(str),
    st.sampled_from(["NaN", "Infinity", "-Infinity", "+1.5", " 2.5 ", "1e3", "1.5d", "7F", ".5", "5.",
                     "nan", "inf", "-inf", "", "1,5", "0.5-", "0x1p3", "1e", "abc", "1.2.3"]),
)
axis_value = st.one_of(number_text, st.none(), st.floats(-1e6, 1e6, allow_nan=False),
                       st.integers(-1000, 1000), st.booleans())
device = st.text(alphabet="0123456789ABCDEFabcdef:- ", min_size=0, max_size=17)


@st.composite
def payload(draw):
    """A made-up reading payload, sometimes deliberately damaged."""
    fields = {"deviceId": draw(st.one_of(device, st.none())),
              "msgID": draw(st.one_of(st.text(max_size=5), st.none())),
              "utctime": draw(st.one_of(st.text(max_size=25), st.none()))}
    for axis in AXES:
        fields[axis] = draw(axis_value)
    drop = draw(st.sets(st.sampled_from(list(fields))))
    obj = {k: v for k, v in fields.items() if k not in drop}
    text = json.dumps(obj, separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    damage = draw(st.sampled_from(["none"] * 6 + ["cut", "array", "quotes", "empty", "trail"]))
    if damage == "cut":
        text = text[: draw(st.integers(0, max(0, len(text) - 1)))]
    elif damage == "array":
        text = "[" + text + "]"
    elif damage == "quotes":
        text = text.replace('"', "'")
    elif damage == "empty":
        text = ""
    elif damage == "trail":
        text = text + " x"
    return text


def _same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@settings(max_examples=15, deadline=None)
@given(st.lists(payload(), min_size=1, max_size=40))
def test_decoder_matches_rules(spark, payloads):
    df = spark.createDataFrame(list(enumerate(payloads)), "offset long, payload string")
    got = {r["offset"]: r for r in decode_payloads(df.withColumn("partition", F.lit(0))).collect()}
    for i, text in enumerate(payloads):
        reason, fields = python_decode(text)
        row = got[i]
        assert row["reject_reason"] == reason, text
        if reason is None:
            assert row["deviceId"] == fields["deviceId"].replace(":", "")
            assert row["msgID"] == fields["msgID"] and row["utcTime"] == fields["utctime"]
            for axis in AXES:
                assert _same(row[axis], _number(fields[axis])), (axis, text)
