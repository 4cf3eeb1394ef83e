"""Command line: ``python -m vibralert <command> ...`` (run with ``spark-submit``).

Commands
  backfill   grade a stored archive of message records into the five tables
  bootstrap  look up thresholds for every registry device and save the snapshot
  monitor    run the alert stream and its display from a Kafka topic or a folder

Secrets are read from environment variables named on the command line and
are never printed.
"""

import argparse
import importlib
import os
import sys

from pyspark.sql import SparkSession

from vibralert.plans import batch
from vibralert.plans.bootstrap import ProfileSnapshot, save_profile_snapshot
from vibralert.settings import apply_recommended
from vibralert.schemas import PROFILE_SCHEMA
from vibralert.sinks.command_format import register_formats
from vibralert.sinks.delivery import SpoolSender
from vibralert.sinks.tables import publish_to_kafka
from vibralert.sources import tables
from vibralert.sources.maintenance import DryRunTransport, HttpTransport, lookup_thresholds
from vibralert.operators.profiles import shared_profile_values, threshold_requests
from vibralert.sources.streams import message_stream
from vibralert.streaming import jobs
from vibralert.streaming.fanout import AlertDelivery, FanoutWriter


def _secret(name):
    value = os.environ.get(name) if name else None
    if name and value is None:
        raise SystemExit(f"environment variable {name} is not set")
    return value or ""


def options_of(pairs) -> dict:
    """Settings from ``key=value`` texts; ``env:NAME`` as a value reads that environment variable."""
    options = {}
    for pair in pairs or ():
        key, _, value = pair.partition("=")
        options[key] = _secret(value[len("env:"):]) if value.startswith("env:") else value
    return options


def kafka_options(brokers, pairs) -> dict:
    """Kafka settings: the brokers, and ``options_of`` the pairs."""
    return {"kafka.bootstrap.servers": brokers, **options_of(pairs)}


def command_format(spark, name):
    """The format's name, after its class was made known if ``name`` is ``module:Class``."""
    module, _, source = name.partition(":")
    if not source:
        register_formats(spark)
        return name
    found = getattr(importlib.import_module(module), source)
    register_formats(spark, found)
    return found.name()


def look_up_thresholds(spark, args):
    """Threshold replies of every registry device, live or recorded."""
    if args.recorded:
        return batch.recorded_lookup(spark, args.tables)
    if not args.url:
        raise SystemExit("--url is required unless --recorded is given")
    return lookup_thresholds(threshold_requests(tables.devices(spark, args.tables)), HttpTransport, args.url,
                             _secret(args.user_env), _secret(args.password_env), sessions=args.sessions)


def _parser():
    p = argparse.ArgumentParser(prog="vibralert")
    sub = p.add_subparsers(dest="command", required=True)

    b = sub.add_parser("backfill", help="grade a stored archive into the destination tables")
    b.add_argument("--tables", required=True, help="folder with sensor_messages, devices, threshold_replies")
    b.add_argument("--out", required=True, help="folder for the destination tables (replaced)")
    b.add_argument("--brokers", help="also publish the dashboard records to Kafka")
    b.add_argument("--dashboard-topic", default="dashboard")
    b.add_argument("--dashboard-option", action="append", metavar="KEY=VALUE",
                   help="Kafka setting of the dashboard brokers; env:NAME as value reads a secret")
    b.add_argument("--snapshot", help="folder written by bootstrap, used instead of recorded replies")

    s = sub.add_parser("bootstrap", help="look up thresholds and save the profile snapshot")
    s.add_argument("--tables", required=True, help="folder with the devices registry export")
    s.add_argument("--out", required=True, help="folder for replies, profiles and refusals")
    s.add_argument("--url", help="threshold address of the maintenance system")
    s.add_argument("--user-env", default="MAINTENANCE_USER")
    s.add_argument("--password-env", default="MAINTENANCE_PASSWORD")
    s.add_argument("--recorded", action="store_true",
                   help="use the recorded threshold_replies table instead of calling the system")
    s.add_argument("--sessions", type=int, help="most sessions asking the system at once")

    m = sub.add_parser("monitor", help="run the alert stream and its display")
    m.add_argument("--brokers", help="Kafka brokers of the readings")
    m.add_argument("--replay", metavar="FOLDER", help="read message records from Parquet files arriving here, instead of Kafka")
    m.add_argument("--topics", default="sensor_raw")
    m.add_argument("--source-option", action="append", metavar="KEY=VALUE",
                   help="Kafka setting of --brokers; env:NAME as value reads a secret")
    m.add_argument("--starting", default="latest", choices=("earliest", "latest"))
    m.add_argument("--snapshot", help="folder written by bootstrap; without it thresholds are looked up first")
    m.add_argument("--tables", help="folder with the devices registry export, for that lookup")
    m.add_argument("--url", help="threshold address of the maintenance system, for that lookup")
    m.add_argument("--recorded", action="store_true", help="look up in the recorded threshold_replies table of --tables")
    m.add_argument("--sessions", type=int, help="most sessions asking the system at once")
    m.add_argument("--out", required=True, help="folder for destination tables and checkpoints")
    m.add_argument("--dashboard-topic", help="also publish dashboard records to this topic")
    m.add_argument("--dashboard-brokers", help="brokers of that topic, if not --brokers")
    m.add_argument("--dashboard-option", action="append", metavar="KEY=VALUE",
                   help="Kafka setting of the dashboard brokers; env:NAME as value reads a secret")
    m.add_argument("--launch-device", help="grade every reading against this device's profile")
    m.add_argument("--alert-url", help="alert address of the maintenance system")
    m.add_argument("--user-env", default="MAINTENANCE_USER")
    m.add_argument("--password-env", default="MAINTENANCE_PASSWORD")
    m.add_argument("--dry-run", action="store_true", help="record deliveries instead of sending")
    m.add_argument("--command-format", metavar="NAME",
                   help="output format that sends device commands, e.g. command-spool; module:Class adds one")
    m.add_argument("--command-option", action="append", metavar="KEY=VALUE",
                   help="option of that format; env:NAME as value reads a secret")
    m.add_argument("--show-rows", type=int, default=20, help="readings of each micro-batch to display")
    m.add_argument("--until-done", action="store_true", help="stop when everything present has been read")
    m.add_argument("--trigger-seconds", type=int, default=2)
    m.add_argument("--max-records-per-batch", type=int, default=5_000_000)
    m.add_argument("--max-in-flight", type=int, default=16, help="concurrent alert posts per task")
    m.add_argument("--delivery-tasks", type=int, help="most sessions posting alerts at once")
    return p


def main(argv=None):
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"vibralert-{args.command}").getOrCreate()
    apply_recommended(spark)
    if args.command == "backfill":
        snap = ProfileSnapshot.open(spark, args.snapshot) if args.snapshot else None
        batch.batch_backfill(spark, args.tables, out_dir=args.out, snapshot=snap)
        if args.brokers:
            dashboard = spark.read.parquet(f"{args.out.rstrip('/')}/dashboard").select("key", "value")
            publish_to_kafka(dashboard, args.dashboard_topic, kafka_options(args.brokers, args.dashboard_option))
        return 0
    if args.command == "bootstrap":
        snap = save_profile_snapshot(spark, look_up_thresholds(spark, args), args.out)
        print(f"profiles: {snap.profile_rows} at {snap.profiles_path}")
        return 0
    if not args.brokers and not args.replay:
        raise SystemExit("--brokers or --replay is required")
    snapshot = args.snapshot
    if not snapshot:
        if not args.tables:
            raise SystemExit("--snapshot or --tables is required")
        snapshot = f"{args.out.rstrip('/')}/snapshot"
        save_profile_snapshot(spark, look_up_thresholds(spark, args), snapshot)
    profiles_path = f"{snapshot.rstrip('/')}/profiles"
    profile_rows = spark.read.schema(PROFILE_SCHEMA).parquet(profiles_path).count()
    shared = None
    if args.launch_device:
        shared = shared_profile_values(spark.read.schema(PROFILE_SCHEMA).parquet(profiles_path), args.launch_device)
    out = args.out.rstrip("/")

    def spool_sender():
        return SpoolSender(f"{out}/sent/commands")

    def spool_transport():
        return DryRunTransport(f"{out}/sent/alert_posts")

    # Commands stay in their outbox table unless a dry run spools them or a format sends them.
    sender = spool_sender if args.dry_run else None
    delivery = None
    if args.dry_run:
        delivery = AlertDelivery("dry-run://alerts", "", "", spool_transport)
    elif args.alert_url:
        delivery = AlertDelivery(args.alert_url, _secret(args.user_env), _secret(args.password_env),
                                 HttpTransport, args.max_in_flight, args.delivery_tasks)
    # The input cluster's settings hold for the dashboard too, unless it has brokers of its own.
    dashboard = (kafka_options(args.dashboard_brokers, args.dashboard_option) if args.dashboard_brokers
                 else kafka_options(args.brokers, [*(args.source_option or ()), *(args.dashboard_option or ())]))
    trigger = {"availableNow": True} if args.until_done else {"processingTime": f"{args.trigger_seconds} seconds"}
    sends = bool(args.command_format) and not args.dry_run
    writer = FanoutWriter(profiles_path, profile_rows, f"{out}/tables", command_sender=sender,
                          alert_delivery=delivery, dashboard_topic=args.dashboard_topic,
                          kafka_options=dashboard, shared_profile=shared, show_rows=args.show_rows,
                          command_format=command_format(spark, args.command_format) if sends else None,
                          command_options=options_of(args.command_option))

    checkpoint = f"{out}/checkpoints/alerts"
    source = {"source": "files", "folder": args.replay} if args.replay else {
        "source": "kafka", "brokers": args.brokers, "options": kafka_options(args.brokers, args.source_option),
        "max_per_trigger": args.max_records_per_batch}
    stream = message_stream(spark, args.topics, args.starting, checkpoint=checkpoint,
                            min_partitions=spark.sparkContext.defaultParallelism, **source)
    jobs.run_together(spark, [jobs.start_fanout_stream(stream, writer, checkpoint, trigger=trigger)])
    return 0


if __name__ == "__main__":
    sys.exit(main())
