"""Outbound records: dashboard feed, alert audit, device commands, alert posts.

Every format is a column expression over graded readings, so each micro-batch
is decoded and graded once and every destination is a projection of it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vibralert.functions.text import double_text
from vibralert.schemas import AXES

# Fixed ids every device command carries.
COMMAND_MESSAGE_ID = "msg_x"
COMMAND_CORRELATION_ID = "corr_x"

# Labels of the six axis parts of a diagnostic, in print order: gyro parts
# follow a colon, acc parts a comma and carry their own colon.
DIAGNOSTIC_LABELS = (
    ("gyroX", ": gyroDX"),
    ("gyroY", ": gyroDY"),
    ("gyroZ", ": gyroDZ"),
    ("accX", ", accDX: "),
    ("accY", ", accDY: "),
    ("accZ", ", accDZ: "),
)


def dashboard_json() -> Column:
    """Compact JSON of a reading for the dashboard: device, time, six axes.

    Axes are JSON numbers in the JVM's double form; NaN and infinities are
    written as JSON strings.  The message id is left out.
    """
    return F.to_json(F.struct(F.col("deviceId"), F.col("utcTime"), *[F.col(a) for a in AXES]))


def dashboard_records(readings: DataFrame, keep=()) -> DataFrame:
    """Dashboard record per reading: ``key`` and ``value`` are the same JSON text."""
    return readings.select(*keep, dashboard_json().alias("value")).select(
        *keep, F.col("value").alias("key"), "value"
    )


def fired_limit(axis: str) -> Column:
    """The limit of the level that fired, for one axis."""
    return F.when(F.col("level") == 2, F.col(f"limit2_{axis}")).otherwise(F.col(f"limit1_{axis}"))


def diagnostic() -> Column:
    """Alert diagnostic: the time, then every axis deviation against its limit."""
    parts = [F.col("utcTime")]
    for axis, label in DIAGNOSTIC_LABELS:
        parts += [F.lit(label), double_text(F.col(f"{axis}_dev")), F.lit(" vs "),
                  double_text(fired_limit(axis))]
    return F.concat(*parts)


def log_line() -> Column:
    """The one-line alert log entry: ``Alert <level> for SeqNo: <utcTime>``."""
    return F.concat(F.lit("Alert "), F.col("level").cast("string"), F.lit(" for SeqNo: "),
                    F.col("utcTime"))


def audit_rows(alerts: DataFrame, keep) -> DataFrame:
    """Alerts with their diagnostic and log line; ``alerts`` must still carry the
    profile limits and deviations."""
    return alerts.select(*keep, diagnostic().alias("diagnostic"), log_line().alias("log_line"))


def command_rows(audit: DataFrame) -> DataFrame:
    """Device command per audited alert: level digit, a space, the diagnostic."""
    return audit.select(
        "alert_id",
        F.col("deviceId").alias("device"),
        F.concat(F.col("level").cast("string"), F.lit(" "), F.col("diagnostic")).alias("body"),
        F.lit(COMMAND_MESSAGE_ID).alias("message_id"),
        F.lit(COMMAND_CORRELATION_ID).alias("correlation_id"),
    )


def alert_post_body() -> Column:
    """JSON posted to the maintenance system: deviceid, alert level as text, utctime."""
    return F.to_json(
        F.struct(
            F.col("deviceId").alias("deviceid"),
            F.col("level").cast("string").alias("alert"),
            F.col("utcTime").alias("utctime"),
        )
    )


def post_rows(alerts: DataFrame) -> DataFrame:
    """Alert-post body per alert."""
    return alerts.select("alert_id", alert_post_body().alias("body"))
