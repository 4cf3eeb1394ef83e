"""Threshold profiles: from registry devices to one baseline and two limit sets.

The maintenance system answers a threshold request with a JSON array of
records; position is the meaning (0 baseline, 1 level-1 limit, 2 level-2
limit) and fields are read by name.  A device whose answers cannot give one
unambiguous profile is refused with the first reason that applies:

``no_reply``           no answer at all
``duplicate_profile``  several distinct answers, or another registry id with
                       the same colon-free form
``http_error``         status other than 200
``malformed_body``     body null or not a JSON array
``short_profile``      fewer than three records
``bad_number``         one of the 18 values absent or not a number
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vibralert.functions.json import STRICT_JSON, one_value, quote_numbers
from vibralert.functions.numbers import number_from_text
from vibralert.schemas import (
    AXES,
    PROFILE_ROLES,
    THRESHOLD_AXIS_FIELDS,
    THRESHOLD_FIELDS,
    THRESHOLD_RECORD_SCHEMA,
    profile_columns,
)

PROFILE_REJECT_REASONS = (
    "no_reply",
    "duplicate_profile",
    "http_error",
    "malformed_body",
    "short_profile",
    "bad_number",
)

LOOKUP_COLUMNS = ("device_id", "request_body", "status", "body", "replied_at")


def colon_free(device_id):
    """A registry id in the form readings carry: every colon removed."""
    return F.translate(device_id, ":", "")


def threshold_requests(devices: DataFrame) -> DataFrame:
    """One request per distinct registry id: ``{"deviceid":"<id as registered>"}``."""
    ids = devices.select("device_id").distinct()
    return ids.select(
        "device_id",
        F.to_json(F.struct(F.col("device_id").alias("deviceid"))).alias("request_body"),
    )


def distinct_answers(replies: DataFrame) -> DataFrame:
    """Reply rows with identical copies counted once."""
    return replies.select("device_id", "status", "body", "replied_at").distinct()


def replay_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Lookup snapshot from a recorded reply log instead of live calls.

    Each request gets the recorded answers for exactly its device id, one row
    per distinct answer, or a single row of nulls when there is none; answers
    for ids nobody asked about are not returned.  This is a plain left join,
    so it scales with the registry and the log and needs no service.
    """
    return requests.join(distinct_answers(replies), "device_id", "left").select(*LOOKUP_COLUMNS)


def _record_array(body):
    """The body as an array of record texts (null when it is not a JSON array)."""
    return one_value(quote_numbers(body, THRESHOLD_AXIS_FIELDS.values()), T.ArrayType(T.StringType()))


def _record(text):
    """One record text as a struct of the seven text fields; null fields when
    the element is not an object."""
    parsed = F.from_json(text, THRESHOLD_RECORD_SCHEMA, STRICT_JSON)
    is_object = F.coalesce(text.rlike(r"^\s*\{"), F.lit(False))
    return F.when(is_object, parsed)


def threshold_records(replies: DataFrame, devices: DataFrame) -> DataFrame:
    """Positional records of every successful reply for a registered device.

    One row per array element (``position`` 0, 1, 2, ...) with the seven fields
    as text; bodies that are not JSON arrays give no rows.
    """
    registered = devices.select("device_id").distinct()
    ok = distinct_answers(replies).where(F.col("status") == 200).join(
        registered, "device_id", "left_semi"
    )
    exploded = ok.select(
        "device_id", "replied_at", F.posexplode(_record_array(F.col("body"))).alias("position", "_text")
    )
    rec = _record(F.col("_text"))
    return exploded.select(
        "device_id",
        "replied_at",
        F.col("position").cast("int").alias("position"),
        *[rec.getField(name).alias(name) for name in THRESHOLD_FIELDS],
    )


def _per_device(lookup: DataFrame) -> DataFrame:
    """One row per registry id: answer count, and the answer when there is one."""
    return lookup.groupBy("device_id").agg(
        F.count("status").alias("answers"),
        F.max("status").alias("status"),
        F.max("body").alias("body"),
    )


def _with_limits(replies: DataFrame) -> DataFrame:
    """``replies`` with the 18 ``<role>_<axis>`` doubles of their ``body`` and ``fault``.

    ``fault`` names what is wrong with the status or the body, null if nothing is.
    The body is parsed once, then each of the first three records once.
    """
    keep = list(replies.columns)
    parsed = replies.select(
        *keep, F.inline(F.array(F.struct(_record_array(F.col("body")).alias("_records"))))
    )
    roles = {role: _record(F.get(F.col("_records"), i)).alias(f"_{role}")
             for i, role in enumerate(PROFILE_ROLES)}
    split = parsed.select(*keep, "_records", F.inline(F.array(F.struct(*roles.values()))))
    values = {
        f"{role}_{axis}": number_from_text(F.col(f"_{role}").getField(THRESHOLD_AXIS_FIELDS[axis]))
        for role in PROFILE_ROLES
        for axis in AXES
    }
    any_bad = None
    for value in values.values():
        cond = value.isNull()
        any_bad = cond if any_bad is None else (any_bad | cond)
    records = F.col("_records")
    fault = (
        F.when(~F.col("status").eqNullSafe(F.lit(200)), F.lit("http_error"))
        .when(records.isNull(), F.lit("malformed_body"))
        .when(F.size(records) < 3, F.lit("short_profile"))
        .when(any_bad, F.lit("bad_number"))
    )
    return split.select(*keep, *[value.alias(name) for name, value in values.items()], fault.alias("fault"))


def grade_profiles(lookup: DataFrame) -> DataFrame:
    """Every registry id with its profile values and its refusal reason, if any.

    ``lookup`` has the columns of ``replay_replies``.  The result has
    ``device_id``, ``deviceId`` (colon-free), the 18 ``<role>_<axis>`` doubles
    and ``reason`` (null for an accepted profile).
    """
    per_device = _per_device(lookup).withColumn("deviceId", colon_free(F.col("device_id")))
    same_form = Window.partitionBy("deviceId")
    reason = (
        F.when(F.col("answers") == 0, F.lit("no_reply"))
        .when((F.col("answers") > 1) | (F.count("*").over(same_form) > 1), F.lit("duplicate_profile"))
        .otherwise(F.col("fault"))
    )
    graded = _with_limits(per_device).withColumn("reason", reason)
    return graded.select("device_id", "deviceId", *profile_columns(), "reason")


def profile_history(replies: DataFrame) -> DataFrame:
    """``deviceId``, ``start`` and the 18 values of every usable reply.

    A reply's profile is in force for its device from the moment it was given; other replies
    change nothing.
    """
    usable = _with_limits(replies).where("fault is null")
    return usable.select(colon_free(F.col("device_id")).alias("deviceId"), F.col("replied_at").alias("start"), *profile_columns())


def accepted_profiles(graded: DataFrame) -> DataFrame:
    """Profiles of ``grade_profiles`` without a refusal, keyed by ``deviceId``."""
    return graded.where(F.col("reason").isNull()).select("deviceId", *profile_columns())


def refused_devices(graded: DataFrame) -> DataFrame:
    """Registry ids of ``grade_profiles`` that have no usable profile, with the reason."""
    return graded.where(F.col("reason").isNotNull()).select("device_id", "reason")


def _launch_rows(profiles: DataFrame, launch_device: str):
    """The launch device's profile rows (at most two are fetched)."""
    chosen = profiles.where(F.col("deviceId") == colon_free(F.lit(launch_device)))
    return chosen, chosen.limit(2).collect()


def _require_one(rows, launch_device: str):
    if len(rows) != 1:
        raise ValueError(
            f"launch device {launch_device!r} has {len(rows)} accepted profiles; exactly one is needed"
        )


def shared_profile(profiles: DataFrame, launch_device: str) -> DataFrame:
    """The one profile that scores every reading, chosen by a registry id.

    Raises ``ValueError`` when the device has no accepted profile, so nothing
    is scored without it.  The frame is a filter over the (small, keyed)
    profile snapshot.
    """
    chosen, rows = _launch_rows(profiles, launch_device)
    _require_one(rows, launch_device)
    return chosen


def shared_profile_values(profiles: DataFrame, launch_device: str) -> dict:
    """The launch device's 18 limits as Python floats, fetched in one small job;
    ``ValueError`` when the device has no accepted profile."""
    _, rows = _launch_rows(profiles, launch_device)
    _require_one(rows, launch_device)
    row = rows[0].asDict()
    return {name: row[name] for name in row if name != "deviceId"}
