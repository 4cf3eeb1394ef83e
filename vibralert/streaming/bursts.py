"""Alert counts per device and ten minutes, kept up to date while the stream runs.

A window belongs to the device's clock, but the broker's record times drive the
watermark.  So a device with a wrong clock can't close another's windows.  Counted
alerts are remembered until no repeat of them can be in time, so replayed readings
add nothing, and a window is forgotten once no alert in time can reach it any more.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vibralert.functions.time import device_time
from vibralert.operators import decode, scoring
from vibralert.schemas import PROFILE_SCHEMA
from vibralert.sinks.tables import read_table, write_batch
from vibralert.streaming.jobs import _writer

WINDOW_SECONDS = 600
MAX_DELAY_HOURS = 6.0

# Record times may run backwards by so much between partitions of a topic.
DISORDER_SECONDS = 600

LATE_COLUMNS = ["deviceId", "msgID", "utcTime", "level", "alert_id", "recorded"]


def timed_alerts(messages: DataFrame, profiles: DataFrame, profile_rows: int,
                 topic=decode.READINGS_TOPIC) -> DataFrame:
    """Alerts of message records with ``taken`` (device time) and ``recorded`` (record time)."""
    records = messages.where(F.col("topic") == topic).select(
        F.col("timestamp").alias("recorded"), F.col("value").cast("string").alias("payload"))
    valid = decode.valid_readings(decode.decode_payloads(records, keep=["recorded"]))
    keep = ["recorded", "deviceId", "msgID", "utcTime"]
    alerts = scoring.raise_alerts(scoring.grade_per_device(valid, profiles, keep, profile_rows), [*keep, "level"])
    return alerts.withColumn("taken", device_time(F.col("utcTime")))


def in_time(max_delay_hours: float = MAX_DELAY_HOURS):
    """True when device time and record time differ by at most ``max_delay_hours``."""
    apart = F.abs(F.unix_micros("taken") - F.unix_micros("recorded"))
    return F.coalesce(apart <= int(max_delay_hours * 3_600_000_000), F.lit(False))


def start_burst_stream(messages: DataFrame, profiles_path: str, profile_rows: int, checkpoint: str, out_dir: str,
                       max_delay_hours: float = MAX_DELAY_HOURS, trigger=None) -> StreamingQuery:
    """Keep ``out_dir/alert_bursts`` up to date, and collect alerts that are not in time in ``out_dir/late_alerts``.

    Each micro-batch writes what it adds to the windows that its alerts belong to
    (``read_bursts`` adds it up), so a restart or a replayed batch changes nothing.
    """
    spark = messages.sparkSession
    profiles = spark.read.schema(PROFILE_SCHEMA).parquet(profiles_path)
    timely = in_time(max_delay_hours)
    # Repeats of an alert that are in time were recorded at most twice the delay apart.
    memory = f"{math.ceil(2 * max_delay_hours * 3600) + DISORDER_SECONDS} seconds"
    alerts = timed_alerts(messages, profiles, profile_rows).withWatermark("recorded", memory)
    # Alerts that are not in time are all kept, repeats too: each gets a number of its own.
    marked = alerts.withColumns({"timely": timely, "copy": F.when(timely, 0.0).otherwise(F.rand(7))})
    fresh = marked.dropDuplicatesWithinWatermark(["alert_id", "timely", "copy"])

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # repeats must be dropped once
        try:
            window = F.window("taken", f"{WINDOW_SECONDS} seconds")["start"].alias("window_start")
            counts = batch.where("timely").groupBy("deviceId", window).agg(
                F.count_if(F.col("level") == 1).alias("level1"), F.count_if(F.col("level") == 2).alias("level2"))
            write_batch(counts, f"{out_dir}/alert_bursts", batch_id)
            late = batch.where("not timely").select(*LATE_COLUMNS)
            write_batch(late, f"{out_dir}/late_alerts", batch_id, late.count())
        finally:
            batch.unpersist()

    return _writer(fresh, checkpoint, trigger).foreachBatch(route).start()


def read_bursts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per device and window, with all that the micro-batches counted."""
    updates = read_table(spark, f"{out_dir}/alert_bursts")
    return updates.groupBy("deviceId", "window_start").agg(F.sum("level1").alias("level1"), F.sum("level2").alias("level2"))
