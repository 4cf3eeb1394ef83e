"""Routing each graded micro-batch to every destination.

``FanoutWriter`` is a ``foreachBatch`` function.  A micro-batch is decoded and
graded once, and what its destinations need is kept for the duration of the batch; each table
receives its projection under ``batch_id=<n>``, replacing any rows an earlier
attempt of the same batch wrote.  Outboxes are delivered only after they are
written, so a replayed batch re-sends the same rows (at least once) and
receivers drop repeats by ``alert_id``.  A failing write or send raises, which
stops the query before the batch is committed.
"""

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vibralert.plans.grading import (
    ALERT, ALERT_COLUMNS, DESTINATIONS, KINDS_OF, REJECTED, VALID, destinations, grade_records, stage,
)
from vibralert.schemas import PROFILE_SCHEMA
from vibralert.sinks.delivery import deliver_alert_posts, deliver_commands
from vibralert.sinks.tables import publish_to_kafka, write_batch


@dataclass
class AlertDelivery:
    """Where alert posts go: the alert address, credentials and a transport factory."""

    url: str
    user: str
    password: str
    transport_factory: object
    max_in_flight: int = 1
    tasks: object = None


class FanoutWriter:
    """``foreachBatch`` handler writing the destinations of graded readings.

    ``records`` of a micro-batch have ``partition, offset, payload``.
    ``destination_names`` picks the tables to write (all five by default, or
    e.g. ``("alerts",)``).  ``dashboard_topic`` (with ``kafka_options``),
    ``command_sender`` and ``alert_delivery`` are optional; without them
    nothing leaves the cluster.  Each is fed from its table after it is
    written.  ``shared_profile`` (18 values by column name) grades every device's
    readings against that one profile instead of the device's own.

    The destination ``display`` holds the valid readings without a level, from the
    same read of the source; ``show_rows`` prints so many of them of each micro-batch.
    ``command_format`` names an output format that commands are written to, with
    ``command_options`` (see ``sinks.command_format``).
    """

    def __init__(self, profiles_path: str, profile_rows: int, out_dir: str,
                 destination_names=DESTINATIONS, command_sender=None, alert_delivery=None,
                 commands_in_flight: int = 1, dashboard_topic=None, kafka_options=None,
                 shared_profile=None, command_format=None, command_options=None, show_rows: int = 0):
        self.profiles_path = profiles_path
        self.profile_rows = profile_rows
        self.out_dir = out_dir.rstrip("/")
        self.destination_names = tuple(destination_names)
        self.command_sender = command_sender
        self.alert_delivery = alert_delivery
        self.commands_in_flight = commands_in_flight
        self.dashboard_topic = dashboard_topic
        self.kafka_options = kafka_options or {}
        self.shared_profile = shared_profile
        self.command_format = command_format
        self.command_options = command_options or {}
        self.show_rows = show_rows

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def write_destination(self, name: str, frame: DataFrame, batch_id: int, rows=None) -> str:
        return write_batch(frame, self.path(name), batch_id, rows)

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        profiles = spark.read.schema(PROFILE_SCHEMA).parquet(self.profiles_path)
        display = self.show_rows > 0 or "display" in self.destination_names
        staged = stage(grade_records(records, profiles, self.profile_rows, self.shared_profile), axes=display)
        shown = ("display",) if self.show_rows else ()
        wanted = {kind for name in self.destination_names + shown for kind in KINDS_OF.get(name, (ALERT,))}
        if wanted != {REJECTED, VALID, ALERT}:
            # The optimizer moves this condition below the grading by copying the grading into it.
            staged = staged.where(F.col("kind").isin(*wanted))
        if self.destination_names + shown == ("alerts",):
            # Without the texts of the other tables, the JVM also compiles the grading instead of interpreting it.
            staged = staged.select(*ALERT_COLUMNS, F.lit(ALERT).alias("kind"))
        staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # This count computes the stage; then each table's size is known and it gets few files.
            kinds = {row["kind"]: row["count"] for row in staged.groupBy("kind").count().collect()}
            frames = destinations(staged)
            written = {}
            for name in self.destination_names:
                rows = sum(kinds.get(kind, 0) for kind in KINDS_OF.get(name, (ALERT,)))
                written[name] = self.write_destination(name, frames[name], batch_id, rows)
            if self.show_rows:
                frames["display"].show(self.show_rows, truncate=False)
            if self.dashboard_topic and "dashboard" in written:
                dashboard = spark.read.parquet(written["dashboard"]).select("key", "value")
                publish_to_kafka(dashboard, self.dashboard_topic, self.kafka_options)
            if self.command_sender is not None and "commands" in written:
                deliver_commands(spark.read.parquet(written["commands"]), self.command_sender,
                                 self.commands_in_flight)
            if self.command_format and "commands" in written:
                commands = spark.read.parquet(written["commands"])
                commands.write.format(self.command_format).options(**self.command_options).mode("append").save()
            if self.alert_delivery is not None and "alert_posts" in written:
                d = self.alert_delivery
                deliver_alert_posts(spark.read.parquet(written["alert_posts"]),
                                    d.transport_factory, d.url, d.user, d.password,
                                    d.max_in_flight, d.tasks)
        finally:
            staged.unpersist()

