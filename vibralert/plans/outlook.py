"""What maintenance should look at next: unusual axis combinations, limits soon reached, incidents of whole sites, and the daily work list."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vibralert.operators import decode, scoring
from vibralert.plans import batch, fleet
from vibralert.schemas import AXES
from vibralert.sinks.tables import write_table
from vibralert.sources import tables
from vibralert.streaming import bursts
from vibralert.workers import ship_library
from vibralert.workspace import new_work_dir

# One in a thousand readings of a normal distribution in six dimensions lies further out.
UNUSUAL = 22.458

# Axes whose correlations have a smaller determinant all but determine each other.
LEAST_DETERMINANT = 1e-9

DAY_MICROS = 86_400_000_000


def _is_finite(name: str):
    return ~F.isnan(name) & (F.abs(name) < F.lit(float("inf")))


def _inverted(devices: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Inverse correlation matrix of each device whose axes all vary and don't determine each other."""
    size = len(AXES)
    for some in devices:
        inverses = []
        for values in some[[f"{a}_{b}" for a in AXES for b in AXES]].to_numpy(float).reshape(-1, size, size):
            spread = np.sqrt(np.diag(values))
            with np.errstate(all="ignore"):
                related = values / np.outer(spread, spread)
                usable = np.isfinite(related).all() and np.linalg.det(related) >= LEAST_DETERMINANT
            inverses.append(np.linalg.inv(related).ravel() if usable else None)
        spreads = {f"{axis}_spread": np.sqrt(some[f"{axis}_{axis}"]) for axis in AXES}
        yield some[["deviceId", *[f"{axis}_mean" for axis in AXES]]].assign(**spreads, inverse=inverses)


def joint_outliers(spark: SparkSession, folder: str, limit: float = UNUSUAL) -> DataFrame:
    """Readings whose six axes are unusual together, though none breaches its limit.

    ``distance`` is the squared Mahalanobis distance from the mean of the device's own readings,
    by its correlations, so an axis's unit or zero point doesn't matter.  Means and
    covariances are merged before the shuffle, and only they meet the readings again.
    """
    ship_library(spark)
    finite = batch.severity_per_device(spark, folder, also=AXES)
    for axis in AXES:
        finite = finite.where(_is_finite(axis))
    pairs = {f"{a}_{b}": F.covar_samp(a, b) for a in AXES for b in AXES}
    means = {f"{a}_mean": F.avg(a) for a in AXES}
    sums = finite.groupBy("deviceId").agg(*[value.alias(name) for name, value in {**pairs, **means}.items()])
    columns = ", ".join(f"{a}_{kind} double" for kind in ("mean", "spread") for a in AXES)
    known = sums.mapInPandas(_inverted, f"deviceId string, {columns}, inverse array<double>").where("inverse is not null")
    known = spark.read.parquet(write_table(known, f"{new_work_dir(spark, 'correlations')}/devices"))

    joined = scoring.join_by_device(finite.where("coalesce(level, 0) = 0"), known, known.count()).where("inverse is not null")
    off = [((F.col(a) - F.col(f"{a}_mean")) / F.col(f"{a}_spread")).alias(f"{a}_off") for a in AXES]
    terms = [F.col(f"{a}_off") * F.col(f"{b}_off") * F.col("inverse")[i * len(AXES) + j] for i, a in enumerate(AXES) for j, b in enumerate(AXES)]
    measured = joined.select("*", *off).withColumn("distance", sum(terms[1:], terms[0]))
    return measured.where(F.col("distance") > limit).select("partition", "offset", "deviceId", "msgID", "utcTime", "distance")


def limit_forecast(spark: SparkSession, folder: str, min_span_days: float = 1.0, horizon_days: float = 30.0) -> DataFrame:
    """When each axis of a device will reach its limits if its deviation goes on as it did.

    The trend is the least-squares line of the deviation over record time; a reading that was
    sent again counts once.  ``trend_now`` is its value at the latest record.  Days are 0 for a limit
    that the trend has reached, and null if it never does or not within ``horizon_days``.
    Axes seen for less than ``min_span_days`` have no trend.  The sums behind a line are
    merged before the shuffle.
    """
    messages = tables.messages(spark, folder)
    now = messages.agg(F.max(F.unix_micros("timestamp"))).first()[0] or 0
    records = messages.where(F.col("topic") == decode.READINGS_TOPIC).select(
        ((F.unix_micros("timestamp") - now) / DAY_MICROS).alias("day"), F.col("value").cast("string").alias("payload"))
    valid = decode.valid_readings(decode.decode_payloads(tables.spread(records), keep=["day"]))
    once = valid.groupBy("deviceId", "msgID", "utcTime", *AXES).agg(F.min("day").alias("day"))
    snap = batch.grading_profiles(spark, folder)
    joined = scoring.attach_profiles(once, snap.profiles(spark), snap.profile_rows).where("_profiled")
    each = F.inline(F.array(*[F.struct(
        F.lit(axis).alias("axis"), scoring.deviation(F.col(axis), F.col(f"baseline_{axis}")).alias("apart"),
        F.col(f"limit1_{axis}").alias("limit1"), F.col(f"limit2_{axis}").alias("limit2")) for axis in AXES]))
    apart = joined.select("deviceId", "day", each).where(_is_finite("apart"))
    lines = apart.groupBy("deviceId", "axis").agg(
        F.regr_slope("apart", "day").alias("slope"), F.regr_intercept("apart", "day").alias("trend_now"),
        (F.max("day") - F.min("day")).alias("span"), F.first("limit1").alias("limit1"), F.first("limit2").alias("limit2"))

    def days_to(limit: str):
        ahead = F.when(F.col("slope") > 0, (F.col(limit) - F.col("trend_now")) / F.col("slope"))
        days = F.when(F.col("trend_now") >= F.col(limit), 0.0).otherwise(F.when(ahead <= horizon_days, ahead))
        return F.when(~F.isnan(limit), days).alias(f"days_to_{limit}")

    found = lines.where(F.col("span") >= min_span_days).select("deviceId", "axis", "trend_now", days_to("limit1"), days_to("limit2"))
    return found.where("days_to_limit1 is not null or days_to_limit2 is not null")


def site_incidents(spark: SparkSession, folder: str, hold_minutes: float = 10.0, min_devices: int = 3, min_share: float = 0.1,
                   max_delay_hours: float = bursts.MAX_DELAY_HOURS) -> DataFrame:
    """Stretches of time in which many devices of one site are alarmed at once.

    An alert keeps its device alarmed for ``hold_minutes`` of device time; alerts that are not in time are left
    out.  An incident lasts while at least ``min_devices`` devices and ``min_share`` of the site's are
    alarmed.  Alerts are first joined into one stretch per device and alarm, so a busy device
    counts a few rows; then each site's begins and ends are followed in order.
    """
    hold = int(hold_minutes * 60_000_000)
    snap = batch.grading_profiles(spark, folder)
    registry = tables.devices(spark, folder).where("site is not null").select("site", "device_id").distinct()
    alerts = bursts.timed_alerts(tables.messages(spark, folder), snap.profiles(spark), snap.profile_rows)
    timely = alerts.where(bursts.in_time(max_delay_hours)).select("deviceId", F.unix_micros("taken").alias("at")).distinct()

    # A device's alarm goes on while its alerts are at most ``hold`` apart.
    own = Window.partitionBy("deviceId").orderBy("at")
    new = (F.col("at") - F.lag("at").over(own) > hold).cast("int")
    alarms = timely.withColumn("new", F.coalesce(new, F.lit(0))).withColumn("alarm", F.sum("new").over(own))
    alarms = alarms.groupBy("deviceId", "alarm").agg(F.min("at").alias("start"), (F.max("at") + hold).alias("end"))
    members = registry.select("site", F.translate("device_id", ":", "").alias("deviceId")).distinct()
    sited = alarms.join(members, "deviceId").select("site", "deviceId", "start", "end")

    least = registry.groupBy("site").agg(F.greatest(F.lit(float(min_devices)), F.count(F.lit(1)) * min_share).alias("least"))
    edge = lambda at, change: F.struct(F.col(at).alias("at"), F.lit(change).alias("change"))
    edges = sited.select("site", F.inline(F.array(edge("start", 1), edge("end", -1))))
    edges = edges.groupBy("site", "at").agg(F.sum("change").alias("change"))
    order = Window.partitionBy("site").orderBy("at")
    counted = edges.withColumn("alarmed", F.sum("change").over(order)).join(least, "site")
    counted = counted.withColumn("many", F.col("alarmed") >= F.col("least"))
    turns = counted.withColumn("begins", F.col("many") & ~F.coalesce(F.lag("many").over(order), F.lit(False)))
    turns = turns.withColumn("incident", F.sum(F.col("begins").cast("int")).over(order)).withColumn("until", F.lead("at").over(order))
    incidents = turns.where("many").groupBy("site", "incident").agg(
        F.min("at").alias("started"), F.max("until").alias("ended"), F.max("alarmed").alias("peak"))
    touching = incidents.join(sited, "site").where((F.col("start") < F.col("ended")) & (F.col("end") > F.col("started")))
    return touching.groupBy("site", F.timestamp_micros("started").alias("started"), F.timestamp_micros("ended").alias("ended"), "peak").agg(
        F.count_distinct("deviceId").alias("devices")).select("site", "started", "ended", "devices", "peak")


def maintenance_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered device that needs attention, with its reasons.

    They are a running fault, a limit soon reached, an ongoing silence, or the lack of a threshold profile.
    Devices are matched whatever the spelling of their ids, and ``site`` is the only
    one that their registry rows name.
    """
    device = fleet.registry_form(F.col("deviceId")).alias("device")
    registry = tables.devices(spark, folder).groupBy(fleet.registry_form(F.col("device_id")).alias("device")).agg(
        F.when(F.count_distinct("site") == 1, F.max("site")).alias("site"))
    faults = fleet.alert_episodes(spark, folder).where("ongoing").groupBy(device).agg(
        F.max("peak").alias("fault_level"), F.min("started").alias("fault_since"))
    soon = limit_forecast(spark, folder).groupBy(device).agg(F.min(F.least("days_to_limit1", "days_to_limit2")).alias("days_to_limit"))
    silent = fleet.silent_devices(spark, folder).where("ongoing").select("device", F.col("silent_from").alias("silent_since"))
    profiled = batch.threshold_profiles(spark, folder).select(device, F.lit(False).alias("no_profile")).distinct()
    plan = registry
    for reasons in (faults, soon, silent, profiled):
        plan = plan.join(reasons, "device", "left")
    plan = plan.withColumn("no_profile", F.coalesce("no_profile", F.lit(True)))
    needed = F.coalesce(F.col("fault_level").cast("double"), "days_to_limit", F.unix_micros("silent_since").cast("double")).isNotNull() | F.col("no_profile")
    return plan.where(needed).select("device", "site", "fault_level", "fault_since", "days_to_limit", "silent_since", "no_profile")
