"""Decode, validate and grade message records once for every destination.

``grade_records`` turns topic records into one wide frame: the decoded
reading, its reject reason, the matched profile, deviations and level.
``stage`` narrows it to what the outputs need, and ``destinations`` projects
the stage into the five outputs (dashboard records, rejects, alert audit,
device commands, alert posts), so a batch table or a micro-batch is parsed
and graded a single time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vibralert.operators.decode import decode_payloads
from vibralert.operators.outputs import command_rows, dashboard_json, diagnostic, log_line, post_rows
from vibralert.operators.scoring import GRADE_COLUMNS, alert_id, attach_profiles, with_grades
from vibralert.schemas import AXES, PROFILE_ROLES

ALERT_KEYS = ["partition", "offset", "deviceId", "msgID", "utcTime", "level"]
DESTINATIONS = ("dashboard", "rejects", "alert_audit", "commands", "alert_posts")

ALERT_COLUMNS = ALERT_KEYS + ["alert_id"]

# What the display shows of a valid reading.
DISPLAY_COLUMNS = ["partition", "offset", "deviceId", "utcTime", *AXES]

# The ``kind`` of a staged record, and the kinds that go to a destination if it isn't alerts alone.
REJECTED, VALID, ALERT = 0, 1, 2
KINDS_OF = {"dashboard": (VALID, ALERT), "display": (VALID, ALERT), "rejects": (REJECTED,)}


def grade_records(records: DataFrame, profiles: DataFrame, profile_rows=None, shared=None) -> DataFrame:
    """Every topic record decoded and, when valid and profiled, graded.

    ``records`` has ``partition, offset, payload``.  The payload text is kept
    only on rejected rows (the quarantine needs it), so valid rows do not drag
    it through the join.  ``level`` is null for rejected rows and for devices
    without a profile.  With ``shared``, the values of one profile by column name,
    every valid reading is graded against it and ``profiles`` is not read.
    """
    decoded = decode_payloads(records, keep=["partition", "offset", "payload"])
    decoded = decoded.withColumn(
        "payload", F.when(F.col("reject_reason").isNotNull(), F.col("payload"))
    )
    names = [f"{role}_{axis}" for role in PROFILE_ROLES for axis in AXES]
    if shared is None:
        joined = attach_profiles(decoded, profiles, profile_rows)
    else:
        constants = {name: F.lit(shared[name]).cast("double") for name in names}
        joined = decoded.withColumns({**constants, "_profiled": F.lit(True)})
    usable = F.col("_profiled").isNotNull() & F.col("reject_reason").isNull()
    graded = with_grades(joined, {name: F.col(name) for name in names}, usable=usable)
    return graded.select(
        "partition", "offset", "payload", "reject_reason",
        "deviceId", "msgID", "utcTime", *AXES, *names, *GRADE_COLUMNS,
    )


def stage(graded: DataFrame, axes: bool = False) -> DataFrame:
    """The narrow per-record result every destination is projected from.

    Columns: ``partition, offset, payload`` (rejected rows only),
    ``reject_reason``, ``deviceId, msgID, utcTime, level``, ``alert_id`` and
    ``diagnostic`` (alerts only), ``dashboard`` (valid rows only) and ``kind``
    (0 rejected, 1 valid, 2 alert).  Profile limits and deviations are used
    for the diagnostic and then dropped, so a saved or persisted stage is much
    narrower than the graded frame.  With ``axes`` it keeps the readings' values,
    which only the display needs.
    """
    is_alert = F.coalesce(F.col("level") > 0, F.lit(False))
    is_valid = F.col("reject_reason").isNull()
    kind = F.when(~is_valid, F.lit(REJECTED)).when(is_alert, F.lit(ALERT)).otherwise(F.lit(VALID))
    return graded.select(
        "partition", "offset", "payload", "reject_reason", "deviceId", "msgID", "utcTime", "level",
        F.when(is_alert, alert_id(F.col("deviceId"), F.col("msgID"), F.col("utcTime"),
                                  F.col("level"))).alias("alert_id"),
        F.when(is_alert, diagnostic()).alias("diagnostic"),
        F.when(is_valid, dashboard_json()).alias("dashboard"),
        kind.alias("kind"), *(AXES if axes else ()),
    )


def destinations(staged: DataFrame) -> dict:
    """The destination frames of a staged frame, by destination name.

    One that was narrowed to the columns of alerts has just the frame ``alerts``.
    """
    alerts = staged.where(F.col("kind") == ALERT)
    if "diagnostic" not in staged.columns:
        return {"alerts": alerts.select(*ALERT_COLUMNS)}
    audit = alerts.select(*ALERT_COLUMNS, "diagnostic", log_line().alias("log_line"))
    valid = staged.where(F.col("kind") >= VALID)
    display = {"display": valid.select(*DISPLAY_COLUMNS)} if "accX" in staged.columns else {}
    return display | {
        "alerts": alerts.select(*ALERT_COLUMNS),
        "dashboard": valid.select("partition", "offset", F.col("dashboard").alias("key"),
                                  F.col("dashboard").alias("value")),
        "rejects": staged.where(F.col("kind") == REJECTED).select(
            "partition", "offset", "payload", "reject_reason"
        ),
        "alert_audit": audit,
        "commands": command_rows(audit),
        "alert_posts": post_rows(audit),
    }
