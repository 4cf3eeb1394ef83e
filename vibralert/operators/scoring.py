"""Grading readings against threshold profiles.

For each axis the deviation is ``|reading - baseline|``.  A reading breaches
a limit set when some axis deviation is not NaN and strictly greater than its
limit; level 2 is tested first and wins, so a reading raises at most one
alert.  All of it is column arithmetic inside whole-stage code generation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vibralert.schemas import AXES, PROFILE_ROLES

# Profiles are broadcast to the readings when the snapshot has at most this
# many rows: one row per device of 19 values, about 200 bytes in memory, so
# at most about 100 MB per executor.  Larger fleets use a shuffle join, where
# adaptive execution splits the partition of a hot device.
BROADCAST_PROFILE_ROWS = 500_000

# Buckets a device's readings are spread over in the shuffle-join fallback, so
# a device sending a third of all readings still fills many tasks; each
# profile row is copied once per bucket.
JOIN_SALT_BUCKETS = 32


def deviation(reading: Column, baseline: Column) -> Column:
    """Absolute deviation of a reading from its baseline, in double precision."""
    return F.abs(reading - baseline)


def breach(deviations, limits) -> Column:
    """True when some deviation is a number strictly above its limit.

    NaN compares greater than everything in Spark SQL, so it counts as the lowest
    value here: a NaN axis never breaches and never hides another axis.
    """
    out = None
    for dev, limit in zip(deviations, limits):
        cond = F.nanvl(dev, F.lit(float("-inf"))) > limit
        out = cond if out is None else (out | cond)
    return F.coalesce(out, F.lit(False))


def level_of(breach2: Column, breach1: Column) -> Column:
    """Severity: 2 if the level-2 limits are breached, else 1 if level-1, else 0."""
    return F.when(breach2, F.lit(2)).when(breach1, F.lit(1)).otherwise(F.lit(0))


def _limit_cols(source):
    """Column per ``<role>_<axis>``; ``source`` maps a name to a column."""
    return {f"{role}_{axis}": source(f"{role}_{axis}") for role in PROFILE_ROLES for axis in AXES}


GRADE_COLUMNS = [f"{axis}_dev" for axis in AXES] + ["breach2", "breach1", "level"]


def with_grades(df: DataFrame, limits: dict, usable=None) -> DataFrame:
    """Add the six ``<axis>_dev`` deviations, ``breach2``, ``breach1`` and ``level``.

    ``limits`` maps each ``<role>_<axis>`` name to a column (joined profile
    columns or literals of a shared profile); readings come from the axis
    columns.  Deviations are computed once, then the breach flags from them,
    then the level, each step a column of its own.  With ``usable`` (a
    condition) the added columns are null where it does not hold.
    """
    devs = df.select("*", *[deviation(F.col(axis), limits[f"baseline_{axis}"]).alias(f"{axis}_dev")
                            for axis in AXES])
    dev_cols = [F.col(f"{axis}_dev") for axis in AXES]
    flags = devs.select(
        "*",
        breach(dev_cols, [limits[f"limit2_{a}"] for a in AXES]).alias("breach2"),
        breach(dev_cols, [limits[f"limit1_{a}"] for a in AXES]).alias("breach1"),
    )
    graded = flags.withColumn("level", level_of(F.col("breach2"), F.col("breach1")))
    if usable is None:
        return graded
    masked = [F.when(usable, F.col(name)).alias(name) for name in GRADE_COLUMNS]
    rest = [c for c in graded.columns if c not in GRADE_COLUMNS]
    return graded.select(*rest, *masked)


def shared_limits(values: dict) -> dict:
    """Literal columns for a single profile's 18 values (a constant per query)."""
    return _limit_cols(lambda name: F.lit(values[name]).cast("double"))


def grade_shared(readings: DataFrame, values: dict, keep) -> DataFrame:
    """Grade every reading against one shared profile given as plain values.

    The profile is one checked row, so its values become constants of the
    projection: no join, no shuffle, one narrow stage over the readings.
    Output: ``keep``, six ``<axis>_dev``, ``breach2``, ``breach1``, ``level``.
    """
    return with_grades(readings, shared_limits(values)).select(*keep, *GRADE_COLUMNS)


def attach_profiles(readings: DataFrame, profiles: DataFrame, profile_rows=None) -> DataFrame:
    """Left-join each reading with the profile of exactly its ``deviceId``.

    Adds the 18 profile columns and ``_profiled`` (true when a profile was
    found).  ``profile_rows`` is the snapshot's row count if the caller knows
    it; otherwise it is counted here (the snapshot is small and saved).  The
    profile side is broadcast only under ``BROADCAST_PROFILE_ROWS``.
    """
    names = [f"{role}_{axis}" for role in PROFILE_ROLES for axis in AXES]
    side = profiles.select("deviceId", *names, F.lit(True).alias("_profiled"))
    if profile_rows is None:
        profile_rows = profiles.count()
    return join_by_device(readings, side, profile_rows)


def join_by_device(readings: DataFrame, side: DataFrame, side_rows: int) -> DataFrame:
    """Left join with a table of one row per ``deviceId``, broadcast only while it is small."""
    if side_rows <= BROADCAST_PROFILE_ROWS:
        return readings.join(F.broadcast(side), "deviceId", "left")
    return salted_join(readings, side)


def salted_join(readings: DataFrame, side: DataFrame) -> DataFrame:
    """Left join on ``deviceId`` with each device's readings spread over
    ``JOIN_SALT_BUCKETS`` buckets.

    The bucket is a hash of the record's position and fields (deterministic, so a
    retried task sends every row to the same place, and damaged records without
    any field spread as well); the profile side is
    copied into every bucket, so each reading still meets exactly its
    device's profile.
    """
    own = [name for name in ("partition", "offset", "utcTime", "msgID", *AXES) if name in readings.columns]
    left = readings.withColumn("_bucket", F.pmod(F.xxhash64(*own), F.lit(JOIN_SALT_BUCKETS)).cast("int"))
    right = side.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(JOIN_SALT_BUCKETS - 1))))
    return left.join(right, ["deviceId", "_bucket"], "left").drop("_bucket")


def grade_per_device(readings: DataFrame, profiles: DataFrame, keep, profile_rows=None,
                     extra=()) -> DataFrame:
    """Grade every reading against its own device's profile.

    Readings whose device has no profile stay, with null deviations and a null
    level.  Output: ``keep``, ``extra`` profile columns, six ``<axis>_dev``,
    ``breach2``, ``breach1``, ``level``.
    """
    joined = attach_profiles(readings, profiles, profile_rows)
    graded = with_grades(joined, _limit_cols(F.col), usable=F.col("_profiled").isNotNull())
    return graded.select(*keep, *extra, *GRADE_COLUMNS)


def alert_id(device: Column, msg_id: Column, utc_time: Column, level: Column) -> Column:
    """Delivery id of an alert: SHA-256 over the JSON of its four identity fields.

    JSON keeps the fields apart unambiguously (a null message id is left out,
    an empty one is written), so alerts share an id exactly when all four are
    equal; receivers use it to drop repeated deliveries.
    """
    identity = F.to_json(
        F.struct(
            device.alias("deviceId"),
            msg_id.alias("msgID"),
            utc_time.alias("utcTime"),
            level.alias("level"),
        )
    )
    return F.sha2(identity, 256)


def raise_alerts(graded: DataFrame, keep) -> DataFrame:
    """Graded readings at level 1 or 2, with their ``alert_id``.

    No debounce and no all-clear: each breaching reading is its own alert.
    """
    alerts = graded.where(F.col("level") > 0)
    return alerts.select(
        *keep,
        alert_id(F.col("deviceId"), F.col("msgID"), F.col("utcTime"), F.col("level")).alias("alert_id"),
    )
