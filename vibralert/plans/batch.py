"""Batch jobs over a folder of stored tables.

Each function takes a ``SparkSession`` and the folder holding the tables (see
``vibralert.sources.tables``) and returns a DataFrame.  Jobs that must save a
table (quarantine, snapshot, outbox, audit) write it under a fresh folder in
the session's shared checkpoint folder and return what was written.

Grading jobs take an optional ``snapshot``: a ``ProfileSnapshot`` saved by the
start-up job (``ProfileSnapshot.open`` reads one written by ``python -m
vibralert bootstrap``).  Without one, each job builds the snapshot from the
recorded replies in the folder first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibralert.functions.time import device_time, seconds_between
from vibralert.operators import decode, envelopes, outputs, profiles, scoring
from vibralert.plans.bootstrap import ProfileSnapshot, save_profile_snapshot, save_profiles_only
from vibralert.plans.grading import DESTINATIONS, destinations, grade_records, stage
from vibralert.schemas import AXES
from vibralert.sinks.tables import publish_to_kafka, read_table, write_table
from vibralert.sources import tables
from vibralert.workspace import new_work_dir

# The registry id whose profile scores every reading in shared-profile mode
# (one-profile mode grades every reading against this device's thresholds).
DEFAULT_LAUNCH_DEVICE = "02:5E:FF:00:00:01"

READING_KEYS = ["partition", "offset", "deviceId", "msgID", "utcTime"]


# --- readings ---------------------------------------------------------------

def topic_filter(spark: SparkSession, folder: str, topic: str = decode.READINGS_TOPIC) -> DataFrame:
    """Records of the readings topic with the payload as text."""
    return decode.topic_records(tables.messages(spark, folder), topic)


def _records(spark, folder, topic=decode.READINGS_TOPIC):
    """Topic records spread over the cores before the CPU-heavy decode."""
    return tables.spread(topic_filter(spark, folder, topic))


def _decoded(spark, folder, topic=decode.READINGS_TOPIC, keep=("partition", "offset")):
    return decode.decode_payloads(_records(spark, folder, topic), keep=list(keep))


def decode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every on-topic record parsed into a typed reading (nulls where it cannot)."""
    return _decoded(spark, folder).drop("reject_reason")


def valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of the on-topic records that pass validation."""
    return decode.valid_readings(_decoded(spark, folder))


def reject_readings(spark: SparkSession, folder: str, work_dir=None) -> DataFrame:
    """Damaged on-topic records with their reason, saved as a quarantine table."""
    rejected = decode.rejected_records(_decoded(spark, folder, keep=("partition", "offset", "payload")))
    path = write_table(rejected, f"{work_dir or new_work_dir(spark, 'rejects')}/quarantine")
    return spark.read.parquet(path)


def strict_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings; an error, before any row is returned, if a record is damaged."""
    decoded = _decoded(spark, folder)
    decode.refuse_rejects(decoded)
    return decode.strict_readings(decoded)


# --- envelopes --------------------------------------------------------------

def unwrap_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """The five envelope fields of every hub envelope line."""
    return envelopes.unwrap(tables.envelopes(spark, folder))


def _envelope_decoded(spark, folder):
    lines = tables.spread(tables.envelopes(spark, folder))
    return envelopes.decode_envelopes(envelopes.unwrap(lines))


def envelope_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings decoded from envelope content that pass validation."""
    valid = decode.valid_readings(_envelope_decoded(spark, folder))
    return valid.select("sequenceNumber", "unit", "deviceId", "msgID", "utcTime", *AXES)


def envelope_rejects(spark: SparkSession, folder: str, work_dir=None) -> DataFrame:
    """Envelope lines whose content is not a valid reading, saved as a quarantine table."""
    rejected = decode.rejected_records(
        _envelope_decoded(spark, folder), keep=("value", "content")
    )
    path = write_table(rejected, f"{work_dir or new_work_dir(spark, 'envelope-rejects')}/quarantine")
    return spark.read.parquet(path)


def envelope_alerts(spark: SparkSession, folder: str, snapshot=None) -> DataFrame:
    """Alerts of readings unwrapped from envelopes, graded per device."""
    snap = snapshot or grading_profiles(spark, folder)
    readings = envelope_readings(spark, folder)
    graded = scoring.grade_per_device(
        readings, snap.profiles(spark),
        keep=["sequenceNumber", "deviceId", "msgID", "utcTime"], profile_rows=snap.profile_rows,
    )
    return scoring.raise_alerts(graded, ["sequenceNumber", "deviceId", "msgID", "utcTime", "level"])


# --- thresholds -------------------------------------------------------------

def threshold_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The request body for every distinct registry device."""
    return profiles.threshold_requests(tables.devices(spark, folder))


def recorded_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup snapshot built from the recorded replies of the maintenance system."""
    requests = threshold_requests(spark, folder)
    return profiles.replay_replies(requests, tables.threshold_replies(spark, folder))


def threshold_records(spark: SparkSession, folder: str) -> DataFrame:
    """Positional records of each successful reply, fields kept as text."""
    return profiles.threshold_records(
        tables.threshold_replies(spark, folder), tables.devices(spark, folder)
    )


def profile_snapshot(spark: SparkSession, folder: str, work_dir=None) -> ProfileSnapshot:
    """Save the recorded-reply lookup, the accepted profiles and the refusals."""
    work_dir = work_dir or new_work_dir(spark, "profiles")
    return save_profile_snapshot(spark, recorded_lookup(spark, folder), work_dir)


def grading_profiles(spark: SparkSession, folder: str, work_dir=None) -> ProfileSnapshot:
    """Save only the accepted profiles, which is all a grading job reads."""
    work_dir = work_dir or new_work_dir(spark, "profiles")
    return save_profiles_only(spark, recorded_lookup(spark, folder), work_dir)


def threshold_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One baseline and two limit sets per device with a usable reply (saved snapshot)."""
    return grading_profiles(spark, folder).profiles(spark)


def profile_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The reason each registry device has no usable profile (saved table)."""
    return profile_snapshot(spark, folder).rejects(spark)


def shared_profile(spark: SparkSession, folder: str, launch_device: str = DEFAULT_LAUNCH_DEVICE,
                   snapshot=None) -> DataFrame:
    """The launch device's profile; an error when it has none."""
    snap = snapshot or grading_profiles(spark, folder)
    return profiles.shared_profile(snap.profiles(spark), launch_device)


# --- grading ----------------------------------------------------------------

def _shared_graded(spark, folder, launch_device, snapshot=None):
    snap = snapshot or grading_profiles(spark, folder)
    values = profiles.shared_profile_values(snap.profiles(spark), launch_device)
    return scoring.grade_shared(valid_readings(spark, folder), values, READING_KEYS)


def axis_deviations(spark: SparkSession, folder: str,
                    launch_device: str = DEFAULT_LAUNCH_DEVICE, snapshot=None) -> DataFrame:
    """Per-axis deviation of every valid reading from the shared baseline."""
    graded = _shared_graded(spark, folder, launch_device, snapshot)
    return graded.select(*READING_KEYS, *[f"{axis}_dev" for axis in AXES])


def severity_levels(spark: SparkSession, folder: str,
                    launch_device: str = DEFAULT_LAUNCH_DEVICE, snapshot=None) -> DataFrame:
    """Both breach flags and the level of every valid reading, shared profile."""
    graded = _shared_graded(spark, folder, launch_device, snapshot)
    return graded.select(*READING_KEYS, "breach2", "breach1", "level")


def shared_profile_alerts(spark: SparkSession, folder: str,
                          launch_device: str = DEFAULT_LAUNCH_DEVICE, snapshot=None) -> DataFrame:
    """Alerts of every reading graded against the shared profile."""
    graded = _shared_graded(spark, folder, launch_device, snapshot)
    return scoring.raise_alerts(graded, READING_KEYS + ["level"])


def _per_device_graded(spark, folder, snapshot=None):
    snap = snapshot or grading_profiles(spark, folder)
    return scoring.grade_per_device(
        valid_readings(spark, folder), snap.profiles(spark), keep=READING_KEYS + list(AXES),
        profile_rows=snap.profile_rows,
        extra=[f"{role}_{axis}" for role in ("limit1", "limit2") for axis in AXES],
    )


def severity_per_device(spark: SparkSession, folder: str, snapshot=None, also=()) -> DataFrame:
    """Level of every valid reading against its own device's profile (null without one).

    ``also`` names axes to keep.
    """
    return _per_device_graded(spark, folder, snapshot).select(*READING_KEYS, *also, "level")


def alerts(spark: SparkSession, folder: str, snapshot=None) -> DataFrame:
    """Every reading that breaches its own device's limits, with its alert id."""
    return scoring.raise_alerts(_per_device_graded(spark, folder, snapshot), READING_KEYS + ["level"])


def alert_dedup(spark: SparkSession, folder: str, snapshot=None) -> DataFrame:
    """Alerts collapsed to one row per identity, with the number of copies.

    A grouped count: partial aggregation before the shuffle keeps a hot
    device's repeats from reaching one task as raw rows.
    """
    return alerts(spark, folder, snapshot).groupBy("deviceId", "msgID", "utcTime", "level").agg(
        F.count(F.lit(1)).alias("copies")
    )


def unprofiled_devices(spark: SparkSession, folder: str, snapshot=None) -> DataFrame:
    """Devices sending valid readings that have no accepted profile, with reading counts."""
    graded = severity_per_device(spark, folder, snapshot)
    return graded.where(F.col("level").isNull()).groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("readings")
    )


def device_alert_summary(spark: SparkSession, folder: str, snapshot=None) -> DataFrame:
    """Per device: valid readings, readings at each level and whether it is graded.

    A maintenance overview of which devices breach their limits and how often.
    ``graded`` is false for devices without an accepted profile (all their
    level counts are then 0).  Counting is partial before the shuffle, so a
    hot device reaches its reducer as a few partial counts.
    """
    levels = severity_per_device(spark, folder, snapshot)
    return levels.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("level") == 0).alias("level0"),
        F.count_if(F.col("level") == 1).alias("level1"),
        F.count_if(F.col("level") == 2).alias("level2"),
        F.max(F.col("level").isNotNull()).alias("graded"),
    )


def device_daily_health(spark: SparkSession, folder: str, snapshot=None) -> DataFrame:
    """Per device and UTC day of the device clock: readings, alerts by level and
    the axis that breached its level-1 limit most often.

    ``day`` is null for readings whose time text is in no known form (they are
    kept, not dropped).  ``worst_axis`` is null on days without a breach; ties
    go to the first axis in gyroX, gyroY, gyroZ, accX, accY, accZ order.
    Readings of devices without a profile count in ``readings`` only.  The
    grouping key spreads a hot device over its days and counts are combined
    before the shuffle.
    """
    graded = _per_device_graded(spark, folder, snapshot)
    def over_limit1(axis):
        dev = F.col(f"{axis}_dev")
        return F.count_if(~F.isnan(dev) & (dev > F.col(f"limit1_{axis}")))

    breaches = {axis: over_limit1(axis) for axis in AXES}
    daily = graded.groupBy("deviceId", F.to_date(device_time(F.col("utcTime"))).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("level") == 1).alias("level1"),
        F.count_if(F.col("level") == 2).alias("level2"),
        *[expr.alias(f"_{axis}") for axis, expr in breaches.items()],
    )
    most = F.greatest(*[F.col(f"_{axis}") for axis in AXES])
    worst = None
    for axis in reversed(AXES):
        pick = F.when((F.col(f"_{axis}") == most) & (most > 0), F.lit(axis))
        worst = pick if worst is None else F.coalesce(pick, worst)
    return daily.select("deviceId", "day", "readings", "level1", "level2",
                        worst.alias("worst_axis"))


def clock_skew_readings(spark: SparkSession, folder: str, late_after_seconds: float = 600.0,
                        ahead_after_seconds: float = 60.0) -> DataFrame:
    """Valid readings whose device clock disagrees with the broker's time.

    ``lag_seconds`` is broker time minus device time: readings delivered more
    than ``late_after_seconds`` after they were taken are ``late`` (queued or
    replayed), readings stamped more than ``ahead_after_seconds`` after the
    broker received them are ``ahead`` (a device clock running fast).
    Readings whose time text is in no known form are left out.  Grading never
    depends on this; it is a data-quality report for the device fleet.
    """
    messages = tables.messages(spark, folder)
    records = messages.where(F.col("topic") == F.lit(decode.READINGS_TOPIC)).select(
        "partition", "offset", F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("broker_time"),
    )
    decoded = decode.decode_payloads(tables.spread(records),
                                     keep=["partition", "offset", "broker_time"])
    valid = decode.valid_readings(decoded)
    timed = valid.select(*READING_KEYS, device_time(F.col("utcTime")).alias("device_time"),
                         "broker_time")
    lag = seconds_between(F.col("broker_time"), F.col("device_time"))
    direction = (F.when(lag > late_after_seconds, F.lit("late"))
                 .when(lag < -ahead_after_seconds, F.lit("ahead")))
    flagged = timed.select("*", lag.alias("lag_seconds"), direction.alias("direction"))
    return flagged.where(F.col("direction").isNotNull())


def profile_level_changes(spark: SparkSession, folder: str,
                          launch_device: str = DEFAULT_LAUNCH_DEVICE, snapshot=None) -> DataFrame:
    """Readings whose per-device level differs from the shared-profile level.

    Both levels come from one pass: the shared profile as constants and the
    device's own profile through the (broadcast when small) profile join.
    """
    snap = snapshot or grading_profiles(spark, folder)
    values = profiles.shared_profile_values(snap.profiles(spark), launch_device)
    shared = scoring.with_grades(valid_readings(spark, folder), scoring.shared_limits(values))
    readings = shared.select(*READING_KEYS, *AXES, F.col("level").alias("shared_level"))
    graded = scoring.grade_per_device(
        readings, snap.profiles(spark), keep=READING_KEYS + ["shared_level"],
        profile_rows=snap.profile_rows,
    )
    changed = graded.where(
        F.col("level").isNull() | (F.col("level") != F.col("shared_level"))
    )
    return changed.select(*READING_KEYS, "shared_level", F.col("level").alias("device_level"))


# --- destinations -------------------------------------------------------------

def _graded_records(spark, folder, snapshot=None):
    snap = snapshot or grading_profiles(spark, folder)
    return grade_records(_records(spark, folder), snap.profiles(spark), snap.profile_rows)


def dashboard_feed(spark: SparkSession, folder: str, topic=None, kafka_options=None) -> DataFrame:
    """Dashboard record (key = value = compact JSON) of every valid reading.

    With ``topic``, the records are also published there; ``kafka_options`` has the brokers
    and the caller's security settings (see ``sinks.tables.publish_to_kafka``).
    """
    valid = valid_readings(spark, folder)
    records = outputs.dashboard_records(valid, keep=["partition", "offset"])
    if topic:
        publish_to_kafka(records, topic, kafka_options or {})
    return records


def _saved_destination(spark, folder, name, snapshot=None):
    frames = destinations(stage(_graded_records(spark, folder, snapshot)))
    path = write_table(frames[name], f"{new_work_dir(spark, name)}/{name}")
    return spark.read.parquet(path)


def alert_audit(spark: SparkSession, folder: str, snapshot=None) -> DataFrame:
    """Audit table of alerts with diagnostic text and log line (saved)."""
    return _saved_destination(spark, folder, "alert_audit", snapshot)


def device_commands(spark: SparkSession, folder: str, snapshot=None) -> DataFrame:
    """Command outbox: the command each alert sends to its device (saved)."""
    return _saved_destination(spark, folder, "commands", snapshot)


def alert_posts(spark: SparkSession, folder: str, snapshot=None) -> DataFrame:
    """Alert-post outbox: the JSON body posted per alert (saved)."""
    return _saved_destination(spark, folder, "alert_posts", snapshot)


def write_destinations(graded: DataFrame, out_dir: str) -> dict:
    """Write the five destination tables of a graded frame, replacing earlier runs.

    The narrow stage is saved first, sorted by record kind within each
    partition (a local sort, no shuffle): each destination then reads only the
    columns and, through row-group statistics, mostly only the row groups of
    its kind, instead of parsing the source again; a lost executor re-reads
    saved files rather than recomputing the lineage.
    """
    spark = graded.sparkSession
    staged = write_table(stage(graded).sortWithinPartitions("kind"), f"{out_dir}/_stage")
    frames = destinations(spark.read.parquet(staged))
    return {name: write_table(frames[name], f"{out_dir}/{name}") for name in DESTINATIONS}


def batch_backfill(spark: SparkSession, folder: str, out_dir=None, snapshot=None) -> DataFrame:
    """Grade a stored archive of topic records and write all five destination tables.

    Nothing is sent to external systems.  Rerunning into the same ``out_dir``
    replaces the tables.  Returns the alert audit table.
    """
    out_dir = out_dir or new_work_dir(spark, "backfill")
    snap = snapshot or profile_snapshot(spark, folder, f"{out_dir}/bootstrap")
    graded = grade_records(_records(spark, folder), snap.profiles(spark), snap.profile_rows)
    paths = write_destinations(graded, out_dir)
    return read_table(spark, paths["alert_audit"])
