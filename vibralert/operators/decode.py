"""Topic selection, reading decode and validation.

A message's payload is parsed once into the nine wire fields.  Each record
then either becomes a typed reading (device, message id, time, six doubles)
or receives one reject reason, so damaged records are quarantined instead of
stopping the job.  Reasons, first match wins:

``empty_payload``   payload null or empty
``malformed_json``  not one JSON object in standard syntax
``missing_field``   deviceId, utctime or an axis absent or JSON null
``bad_number``      an axis that is not a number (see ``functions.numbers``)
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vibralert.functions.json import parse_json_once, quote_numbers
from vibralert.functions.numbers import is_number_text
from vibralert.schemas import AXES, WIRE_FIELDS, WIRE_SCHEMA

READINGS_TOPIC = "sensor_raw"

REJECT_REASONS = ("empty_payload", "malformed_json", "missing_field", "bad_number")


def topic_records(messages: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    """Records of one topic, exactly (case matters), with the payload as text.

    Returns ``partition, offset, payload``; on Parquet the topic predicate and
    the three columns reach the scan.
    """
    return messages.where(F.col("topic") == F.lit(topic)).select(
        "partition", "offset", F.col("value").cast("string").alias("payload")
    )


def _any(conditions) -> Column:
    out = None
    for cond in conditions:
        out = cond if out is None else (out | cond)
    return F.coalesce(out, F.lit(False))


def decode_payloads(records: DataFrame, payload: str = "payload", keep=None) -> DataFrame:
    """Parse ``payload`` once and add the decoded reading and ``reject_reason``.

    Output columns: ``keep`` (default: every input column), then ``deviceId``
    (colons removed), ``msgID``, ``utcTime``, the six axes as doubles and
    ``reject_reason`` (null for a valid reading).  Decoded fields are null when
    the payload is not a JSON object.

    The work is laid out in steps that each compute a value once as a column
    (parse, fields, number checks, then values and reason), so
    the generated code stays small and nothing is evaluated twice.
    """
    keep = list(records.columns) if keep is None else list(keep)
    text = F.col(payload)
    parsed = parse_json_once(
        records, quote_numbers(text, AXES), WIRE_SCHEMA, "_w", keep,
        _empty=text.isNull() | (text == F.lit("")),
    )
    fields = parsed.select(
        *keep, "_empty", F.col("_w").isNotNull().alias("_obj"),
        *[F.col("_w").getField(name).alias(f"_f_{name}") for name in WIRE_FIELDS],
    )
    numbers = fields.select("*", *[is_number_text(F.col(f"_f_{axis}")).alias(f"_m_{axis}")
                                   for axis in AXES])
    missing = _any(F.col(f"_f_{name}").isNull() for name in ("deviceId", "utctime") + AXES)
    bad_number = _any(~F.col(f"_m_{axis}") for axis in AXES)
    reason = (
        F.when(F.col("_empty"), F.lit("empty_payload"))
        .when(~F.col("_obj"), F.lit("malformed_json"))
        .when(missing, F.lit("missing_field"))
        .when(bad_number, F.lit("bad_number"))
    )
    return numbers.select(
        *keep,
        F.replace(F.col("_f_deviceId"), F.lit(":"), F.lit("")).alias("deviceId"),
        F.col("_f_msgID").alias("msgID"),
        F.col("_f_utctime").alias("utcTime"),
        *[F.when(F.col(f"_m_{axis}"), F.col(f"_f_{axis}").try_cast("double")).alias(axis)
          for axis in AXES],
        reason.alias("reject_reason"),
    )


def valid_readings(decoded: DataFrame) -> DataFrame:
    """Rows of ``decode_payloads`` that passed validation (no reject reason)."""
    return decoded.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_records(decoded: DataFrame, keep=("partition", "offset", "payload")) -> DataFrame:
    """Rows of ``decode_payloads`` that failed validation, with their reason."""
    return decoded.where(F.col("reject_reason").isNotNull()).select(*keep, "reject_reason")


def refuse_rejects(decoded: DataFrame, keep=("partition", "offset")) -> None:
    """Raise ``ValueError`` naming a rejected record of ``decoded``, if it has one."""
    for row in rejected_records(decoded, keep).limit(1).collect():
        where = " ".join(f"{name}={row[name]}" for name in keep)
        raise ValueError(f"rejected record ({row['reject_reason']}) at {where}")


def strict_readings(decoded: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Valid readings, or an error at the first rejected record.

    The check is part of the plan: evaluating the frame raises as soon as a
    task meets a record with a reject reason, naming the reason and the
    record's position, so no action produces a partial result and a write of
    this frame aborts without committing.  Every row passes the filter or
    raises, so the check cannot be pruned or reordered away.
    """
    where = F.concat_ws(
        " ", *[F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in keep]
    )
    message = F.concat(
        F.lit("rejected record ("), F.col("reject_reason"), F.lit(") at "), where
    )
    checked = decoded.where(
        F.when(F.col("reject_reason").isNotNull(), F.raise_error(message)).otherwise(F.lit(True))
    )
    return checked.drop("reject_reason")
