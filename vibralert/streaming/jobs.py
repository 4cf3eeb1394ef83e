"""Starting the streaming queries.

Every query runs in append mode and requires a checkpoint location, so a
restart resumes from the last committed micro-batch instead of skipping or
repeating input.  Readings are graded per record with no state, so late,
out-of-order and repeated readings are graded like any other and nothing
waits for a watermark.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vibralert.operators import decode, envelopes, history, outputs, scoring
from vibralert.plans.grading import DISPLAY_COLUMNS
from vibralert.schemas import PROFILE_SCHEMA
from vibralert.sinks.tables import write_batch
from vibralert.streaming.fanout import FanoutWriter

ALERT_COLUMNS = ["partition", "offset", "deviceId", "msgID", "utcTime", "level", "alert_id"]


def _writer(frame: DataFrame, checkpoint: str, trigger=None, query_name=None):
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    writer = frame.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"}))


def _start(frame, checkpoint, sink, path=None, trigger=None, query_name=None, options=None):
    writer = _writer(frame, checkpoint, trigger, query_name).format(sink)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    return writer.start(path) if path else writer.start()


def _valid(messages: DataFrame, topic: str) -> DataFrame:
    return decode.valid_readings(
        decode.decode_payloads(decode.topic_records(messages, topic), keep=["partition", "offset"])
    )


def start_console_stream(messages: DataFrame, checkpoint: str, sink: str = "console",
                         path=None, topic=decode.READINGS_TOPIC, trigger=None) -> StreamingQuery:
    """The display query: decoded valid readings (no level) to ``console``,
    ``memory`` (``path`` is the table name) or a Parquet folder."""
    frame = _valid(messages, topic).select(*DISPLAY_COLUMNS)
    if sink == "memory":
        return _start(frame, checkpoint, "memory", trigger=trigger, query_name=path)
    if sink == "console":
        return _start(frame, checkpoint, "console", trigger=trigger, query_name="console_readings")
    return _start(frame, checkpoint, sink, path, trigger)


def start_reject_stream(messages: DataFrame, checkpoint: str, path: str,
                        topic=decode.READINGS_TOPIC, trigger=None) -> StreamingQuery:
    """Quarantine of damaged records, appended per micro-batch; never stops for them."""
    records = decode.topic_records(messages, topic)
    decoded = decode.decode_payloads(records, keep=["partition", "offset", "payload"])
    return _start(decode.rejected_records(decoded), checkpoint, "parquet", path, trigger)


def start_dashboard_stream(messages: DataFrame, checkpoint: str, path=None,
                           topic=decode.READINGS_TOPIC, trigger=None, kafka=None) -> StreamingQuery:
    """Every valid reading to the dashboard: a Kafka topic when ``kafka`` gives
    ``{"kafka.bootstrap.servers": ..., "topic": ..., security options}``, else
    a Parquet folder of ``key, value`` text."""
    records = outputs.dashboard_records(_valid(messages, topic))
    if kafka:
        binary = records.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value")
        return _start(binary, checkpoint, "kafka", trigger=trigger, options=kafka)
    return _start(records, checkpoint, "parquet", path, trigger)


def start_alert_table_stream(messages: DataFrame, profiles_path: str, profile_rows: int,
                             checkpoint: str, path: str, topic=decode.READINGS_TOPIC,
                             trigger=None) -> StreamingQuery:
    """Alerts appended to a Parquet folder, graded per device against the saved
    profile snapshot (a stream-static join; broadcast when the snapshot is small)."""
    spark = messages.sparkSession
    profiles = spark.read.schema(PROFILE_SCHEMA).parquet(profiles_path)
    graded = scoring.grade_per_device(
        _valid(messages, topic), profiles,
        keep=["partition", "offset", "deviceId", "msgID", "utcTime"], profile_rows=profile_rows,
    )
    alerts = scoring.raise_alerts(graded, ALERT_COLUMNS[:-1])
    return _start(alerts, checkpoint, "parquet", path, trigger)


def start_fanout_stream(messages: DataFrame, writer: FanoutWriter, checkpoint: str,
                        topic=decode.READINGS_TOPIC, trigger=None) -> StreamingQuery:
    """The alert query: every micro-batch graded once and routed by ``writer``."""
    records = decode.topic_records(messages, topic)
    return _writer(records, checkpoint, trigger).foreachBatch(writer).start()


def start_history_stream(messages: DataFrame, history_path: str, checkpoint: str, out_dir: str,
                         topic=decode.READINGS_TOPIC, trigger=None) -> StreamingQuery:
    """Readings graded by the profile in force at their record's time.

    ``history_path`` is a table of ``deviceId``, ``start`` and the profile values.  Every
    micro-batch reads it anew, so profiles added there take effect without a restart.
    All valid readings go to ``out_dir/graded``, those of level 1 or 2 to ``out_dir/alerts``.
    """
    records = messages.where(F.col("topic") == topic).select(
        "partition", "offset", F.col("timestamp").alias("recorded"), F.col("value").cast("string").alias("payload"))

    def route(batch: DataFrame, batch_id: int):
        versions = history.profile_versions(batch.sparkSession.read.parquet(history_path))
        valid = decode.valid_readings(decode.decode_payloads(batch, keep=["partition", "offset", "recorded"]))
        graded = history.grade_by_history(valid, versions, ["partition", "offset", "deviceId", "msgID", "utcTime"])
        graded = graded.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(graded, f"{out_dir}/graded", batch_id, graded.count())
            alerts = graded.where("level > 0")
            write_batch(alerts, f"{out_dir}/alerts", batch_id, alerts.count())
        finally:
            graded.unpersist()

    return _writer(records, checkpoint, trigger).foreachBatch(route).start()


def start_envelope_stream(lines: DataFrame, profiles_path: str, profile_rows: int,
                          checkpoint: str, out_dir: str, trigger=None) -> StreamingQuery:
    """Envelope lines unwrapped, decoded and graded; alerts and quarantine per batch."""
    def route(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        profiles = spark.read.schema(PROFILE_SCHEMA).parquet(profiles_path)
        decoded = envelopes.decode_envelopes(envelopes.unwrap(batch))
        decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(decode.rejected_records(decoded, keep=("value", "content")),
                        f"{out_dir}/rejects", batch_id)
            graded = scoring.grade_per_device(
                decode.valid_readings(decoded), profiles,
                keep=["sequenceNumber", "deviceId", "msgID", "utcTime"], profile_rows=profile_rows,
            )
            alerts = scoring.raise_alerts(
                graded, ["sequenceNumber", "deviceId", "msgID", "utcTime", "level"]
            )
            write_batch(alerts, f"{out_dir}/alerts", batch_id)
        finally:
            decoded.unpersist()

    return _writer(lines.select("value"), checkpoint, trigger).foreachBatch(route).start()


def run_until_done(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow``; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed") from None
    return query


def run_together(spark, queries, poll_seconds: float = 0.5) -> None:
    """Wait for all ``queries``; when one fails, stop the others and raise.

    Each query is watched on its own (the session-wide ``awaitAnyTermination``
    would also report failures of unrelated earlier queries).  Queries that
    end normally (``availableNow``) are waited out; continuous queries keep
    this call blocking until one of them fails.
    """
    pending = list(queries)
    try:
        while pending:
            for q in list(pending):
                try:
                    done = q.awaitTermination(poll_seconds)
                except Exception as err:
                    raise RuntimeError(f"stream {q.name or q.id} failed") from err
                if done or not q.isActive:
                    if q.exception() is not None:
                        raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")
                    pending.remove(q)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
