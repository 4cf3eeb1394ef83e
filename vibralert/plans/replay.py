"""Streaming and delivery jobs run over stored tables.

The stored ``sensor_messages`` table is replayed as a file stream from the
earliest record (in production the same jobs read the Kafka topic), and
``hub_envelopes`` lines as a line stream.  Streams run with the
``availableNow`` trigger, so each job consumes everything present, stops, and
returns what its sinks hold.  The start-up job (``bootstrap``, used by the
application, the alert stream and the envelope stream) looks thresholds up
through an authenticated maintenance-system session replaying the recorded
replies in ``threshold_replies``; jobs that only grade read a profile
snapshot built from the same replies.  All written tables go under a fresh
folder in the session's shared checkpoint folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibralert.operators import profiles
from vibralert.plans import batch
from vibralert.plans.bootstrap import ProfileSnapshot, save_profile_snapshot
from vibralert.plans.grading import DESTINATIONS
from vibralert.schemas import MESSAGE_SCHEMA
from vibralert.sinks.delivery import SpoolSender, deliver_alert_posts, deliver_commands
from vibralert.sinks.ledger import CommandCalls, PostCalls, acknowledged, deliver_missing
from vibralert.sinks.tables import read_table, write_table
from vibralert.sources import tables
from vibralert.sources.maintenance import (
    DryRunTransport,
    ReplyLogTransport,
    attach_reply_log,
    lookup_thresholds,
)
from vibralert.sources.streams import line_stream, message_stream
from vibralert.streaming import bursts, jobs
from vibralert.streaming.fanout import AlertDelivery, FanoutWriter
from vibralert.workspace import new_work_dir

AVAILABLE_NOW = {"availableNow": True}

# Addresses and account used when the recorded reply log stands in for the
# maintenance system; the replay checks the session protocol, not a secret.
REPLAY_URL = "replay://maintenance/thresholds"
REPLAY_USER = "replay"
REPLAY_PASSWORD = "replay"

# Alert address of dry-run delivery: requests are recorded, never sent.
DRY_RUN_ALERT_URL = "dry-run://maintenance/alerts"


def replay_messages(spark: SparkSession, folder: str, topics="sensor_raw",
                    starting: str = "earliest", max_files=None, checkpoint=None) -> DataFrame:
    """The stored message table as a message stream of the listed topics.

    A Parquet file of one row group is read by one task, so the records are spread
    over the cluster's cores, as partitions of a topic would be.
    """
    return message_stream(
        spark, topics=topics, starting=starting, source="files", max_per_trigger=max_files, checkpoint=checkpoint,
        min_partitions=spark.sparkContext.defaultParallelism, **tables.stream_files(spark, folder, "sensor_messages"),
    )


def ask_for_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup of every registry device through an authenticated session whose
    answers come from the recorded reply log (one POST per distinct device)."""
    requests = profiles.threshold_requests(tables.devices(spark, folder))
    with_log = attach_reply_log(requests, tables.threshold_replies(spark, folder))
    return lookup_thresholds(with_log, ReplyLogTransport, REPLAY_URL, REPLAY_USER, REPLAY_PASSWORD)


def threshold_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Replies of the maintenance system per registry device, saved as a snapshot."""
    path = write_table(ask_for_thresholds(spark, folder), f"{new_work_dir(spark, 'lookup')}/replies")
    return spark.read.parquet(path)


def bootstrap(spark: SparkSession, folder: str, work_dir: str) -> ProfileSnapshot:
    """The start-up job: look up once, save replies, profiles and refusals."""
    return save_profile_snapshot(spark, ask_for_thresholds(spark, folder), f"{work_dir}/bootstrap")


def threshold_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """The saved profile snapshot of a start-up run."""
    return bootstrap(spark, folder, new_work_dir(spark, "bootstrap")).profiles(spark)


def message_source(spark: SparkSession, folder: str, topics="sensor_raw",
                   starting: str = "latest") -> DataFrame:
    """Records read from the message stream with the fixed schema, as a sink holds them."""
    work = new_work_dir(spark, "message-source")
    stream = replay_messages(spark, folder, topics, starting, checkpoint=f"{work}/checkpoint")
    q = jobs._start(stream, f"{work}/checkpoint", "parquet", f"{work}/records", AVAILABLE_NOW)
    jobs.run_until_done(q)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{work}/records")


def stream_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The display query's rows (valid readings, no level), collected in a Parquet sink."""
    work = new_work_dir(spark, "console")
    q = jobs.start_console_stream(replay_messages(spark, folder), f"{work}/checkpoint",
                                  sink="parquet", path=f"{work}/readings", trigger=AVAILABLE_NOW)
    jobs.run_until_done(q)
    return spark.read.parquet(f"{work}/readings")


def stream_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table the reject stream wrote."""
    work = new_work_dir(spark, "stream-rejects")
    q = jobs.start_reject_stream(replay_messages(spark, folder), f"{work}/checkpoint",
                                 f"{work}/rejects", trigger=AVAILABLE_NOW)
    jobs.run_until_done(q)
    return spark.read.parquet(f"{work}/rejects")


def stream_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard records the stream published (to a Parquet folder here)."""
    work = new_work_dir(spark, "stream-dashboard")
    q = jobs.start_dashboard_stream(replay_messages(spark, folder), f"{work}/checkpoint",
                                    f"{work}/dashboard", trigger=AVAILABLE_NOW)
    jobs.run_until_done(q)
    return spark.read.parquet(f"{work}/dashboard").select("key", "value")


def stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts the stream appended, graded against the saved profile snapshot."""
    work = new_work_dir(spark, "stream-alerts")
    snap = batch.grading_profiles(spark, folder, f"{work}/snapshot")
    writer = FanoutWriter(snap.profiles_path, snap.profile_rows, f"{work}/out",
                          destination_names=("alerts",))
    q = jobs.start_fanout_stream(replay_messages(spark, folder), writer, f"{work}/checkpoint",
                                 trigger=AVAILABLE_NOW)
    jobs.run_until_done(q)
    return read_table(spark, writer.path("alerts"))


def _dry_run_writer(work: str, snap: ProfileSnapshot, shared_profile=None) -> FanoutWriter:
    command_spool = f"{work}/sent/commands"
    post_spool = f"{work}/sent/alert_posts"
    return FanoutWriter(
        snap.profiles_path, snap.profile_rows, f"{work}/out",
        command_sender=lambda: SpoolSender(command_spool),
        alert_delivery=AlertDelivery(DRY_RUN_ALERT_URL, REPLAY_USER, REPLAY_PASSWORD,
                                     lambda: DryRunTransport(post_spool)),
        shared_profile=shared_profile,
    )


def run_alert_stream(spark: SparkSession, folder: str, work: str, writer=None,
                     max_files=None, snap=None) -> FanoutWriter:
    """Bootstrap, then run the alert stream over the table until it is consumed."""
    writer = writer or _dry_run_writer(work, snap or bootstrap(spark, folder, work))
    q = jobs.start_fanout_stream(replay_messages(spark, folder, max_files=max_files), writer,
                                 f"{work}/checkpoint", trigger=AVAILABLE_NOW)
    jobs.run_until_done(q)
    return writer


def alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The alert query end to end; returns the final alert audit table.

    Commands and alert posts are delivered in dry-run mode: recorded in spool
    folders beside the outboxes, never sent.
    """
    work = new_work_dir(spark, "alert-stream")
    writer = run_alert_stream(spark, folder, work)
    return read_table(spark, writer.path("alert_audit"))


def shared_profile_stream(spark: SparkSession, folder: str,
                          launch_device: str = batch.DEFAULT_LAUNCH_DEVICE) -> DataFrame:
    """The alert stream with every device graded against the launch device's profile.

    The profile is looked up first; without an accepted one the job fails before
    it reads a message.  Returns the final alert audit table; deliveries are
    recorded as in ``alert_stream``.
    """
    work = new_work_dir(spark, "shared-profile-stream")
    snap = bootstrap(spark, folder, work)
    values = profiles.shared_profile_values(snap.profiles(spark), launch_device)
    writer = run_alert_stream(spark, folder, work, _dry_run_writer(work, snap, values), snap=snap)
    return read_table(spark, writer.path("alert_audit"))


def stream_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each destination received from the alert stream."""
    work = new_work_dir(spark, "fanout")
    snap = batch.grading_profiles(spark, folder, f"{work}/snapshot")
    writer = FanoutWriter(snap.profiles_path, snap.profile_rows, f"{work}/out")
    q = jobs.start_fanout_stream(replay_messages(spark, folder), writer, f"{work}/checkpoint",
                                 trigger=AVAILABLE_NOW)
    jobs.run_until_done(q)
    return destination_counts(spark, writer)


def destination_counts(spark: SparkSession, writer: FanoutWriter) -> DataFrame:
    """``destination, rows`` for the five tables of a fan-out writer."""
    counts = None
    for name in DESTINATIONS:
        one = read_table(spark, writer.path(name)).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("destination"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def alert_bursts(spark: SparkSession, folder: str, max_delay_hours: float = bursts.MAX_DELAY_HOURS) -> DataFrame:
    """Alerts by level of each device and ten minutes of its clock, as the stream left them."""
    work = new_work_dir(spark, "alert-bursts")
    snap = batch.grading_profiles(spark, folder, f"{work}/snapshot")
    q = bursts.start_burst_stream(replay_messages(spark, folder), snap.profiles_path, snap.profile_rows,
                                  f"{work}/checkpoint", f"{work}/out", max_delay_hours, AVAILABLE_NOW)
    jobs.run_until_done(q)
    return bursts.read_bursts(spark, f"{work}/out")


def delivery_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Both outboxes delivered with a lasting log; returns every acknowledged alert.

    Deliveries are recorded in spool folders, never sent.
    """
    work = new_work_dir(spark, "delivery-ledger")
    snap = batch.grading_profiles(spark, folder, f"{work}/snapshot")
    sent, ledger = f"{work}/sent", f"{work}/ledger"
    deliver_missing(batch.device_commands(spark, folder, snap), ledger, "commands",
                    lambda: CommandCalls(SpoolSender(f"{sent}/commands")))
    deliver_missing(batch.alert_posts(spark, folder, snap), ledger, "alert_posts",
                    lambda: PostCalls(DryRunTransport(f"{sent}/posts"), DRY_RUN_ALERT_URL, REPLAY_USER, REPLAY_PASSWORD))
    known = batch.alerts(spark, folder, snap).select("deviceId", "msgID", "utcTime", "level", "alert_id").distinct()
    return acknowledged(spark, ledger).join(known, "alert_id").select("destination", *known.columns)


def envelope_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of the wrapped feed, streamed line by line; returns the alerts table."""
    work = new_work_dir(spark, "envelope-stream")
    snap = bootstrap(spark, folder, work)
    lines = line_stream(spark, fmt="parquet", **tables.stream_files(spark, folder, "hub_envelopes"))
    q = jobs.start_envelope_stream(lines, snap.profiles_path, snap.profile_rows,
                                   f"{work}/checkpoint", f"{work}/out", trigger=AVAILABLE_NOW)
    jobs.run_until_done(q)
    return read_table(spark, f"{work}/out/alerts")


def command_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Commands a sender received when the command outbox was delivered."""
    work = new_work_dir(spark, "command-delivery")
    outbox = batch.device_commands(spark, folder)
    spool = f"{work}/sent"
    deliver_commands(outbox, lambda: SpoolSender(spool))
    return spark.read.schema(
        "device string, body string, message_id string, correlation_id string").json(spool)


def alert_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Alert bodies POSTed to the maintenance system (dry-run transport)."""
    work = new_work_dir(spark, "alert-delivery")
    outbox = batch.alert_posts(spark, folder)
    spool = f"{work}/sent"
    deliver_alert_posts(outbox, lambda: DryRunTransport(spool), DRY_RUN_ALERT_URL,
                        REPLAY_USER, REPLAY_PASSWORD)
    sent = spark.read.schema("method string, url string, body string").json(spool)
    return sent.where(F.col("method") == "POST").select("body")


def monitoring_app(spark: SparkSession, folder: str) -> DataFrame:
    """The application: look thresholds up, then run the alert stream and the display
    on one read of the source until it is consumed or something fails.

    Returns the rows each destination received; ``console`` is the display's table.
    """
    work = new_work_dir(spark, "app")
    writer = _dry_run_writer(work, bootstrap(spark, folder, work))
    writer.destination_names += ("display",)
    run_alert_stream(spark, folder, work, writer)
    console = read_table(spark, writer.path("display")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("console").alias("destination"), "rows")
    return destination_counts(spark, writer).unionByName(console)
