"""Hub envelopes: readings wrapped in ``name=value,`` transport metadata.

A line looks like ``offset=<n>, enqueuedTime=<t>, sequenceNumber=<n>,
content=<reading JSON>, deviceId=<unit>, end``.  Each field is the text after
the first occurrence of its label up to the next comma (empty when the label
or the comma is missing); ``content`` runs to the first ``}`` directly followed
by a comma and keeps that brace, so a nested object can cut it short.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vibralert.operators.decode import decode_payloads

# Extraction patterns: labels are case-sensitive; (?s) lets a value span lines.
OFFSET_PATTERN = r"(?s)offset=([^,]*),"
ENQUEUED_TIME_PATTERN = r"(?s)enqueuedTime=([^,]*),"
SEQUENCE_NUMBER_PATTERN = r"(?s)sequenceNumber=([^,]*),"
CONTENT_PATTERN = r"(?s)content=(.*?\}),"
UNIT_PATTERN = r"(?s)deviceId=([^,]*),"


def _field(line: Column, pattern: str) -> Column:
    return F.regexp_extract(line, pattern, 1)


def sequence_number(text: Column) -> Column:
    """A sequence number as a 64-bit integer; null when empty or not an integer."""
    return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("bigint"))


def unwrap(lines: DataFrame, line: str = "value") -> DataFrame:
    """The five envelope fields of every line, next to the line itself."""
    text = F.col(line)
    return lines.select(
        text.alias("value"),
        _field(text, OFFSET_PATTERN).alias("offset"),
        _field(text, ENQUEUED_TIME_PATTERN).alias("enqueuedTime"),
        sequence_number(_field(text, SEQUENCE_NUMBER_PATTERN)).alias("sequenceNumber"),
        _field(text, CONTENT_PATTERN).alias("content"),
        _field(text, UNIT_PATTERN).alias("deviceId"),
    )


def decode_envelopes(unwrapped: DataFrame) -> DataFrame:
    """Decode each envelope's content as a reading payload.

    Keeps ``value``, ``content``, ``sequenceNumber`` and ``unit`` (the
    envelope's device field) beside the decoded reading and ``reject_reason``.
    """
    framed = unwrapped.select(
        "value", "content", "sequenceNumber", F.col("deviceId").alias("unit")
    )
    return decode_payloads(framed, payload="content")
