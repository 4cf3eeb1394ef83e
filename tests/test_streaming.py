"""Streams over a split copy of the stored messages equal the batch jobs."""

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vibralert.operators.decode import topic_records
from vibralert.plans import batch, replay
from vibralert.plans.bootstrap import save_profile_snapshot
from vibralert.plans.grading import ALERT, ALERT_COLUMNS, REJECTED, VALID
from vibralert.schemas import PROFILE_SCHEMA, WIRE_FIELDS
from vibralert.sinks import tables as tables_module
from vibralert.sinks.tables import read_table
from vibralert.sources import tables
from vibralert.sources.streams import message_stream
from vibralert.streaming import fanout, jobs
from vibralert.streaming.fanout import FanoutWriter

NOW = {"availableNow": True}


def _plain(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def rows(df, columns=None):
    if columns:
        df = df.select(*columns)
    return Counter(tuple(_plain(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def landing(spark, sf001):
    """The message table split into five files, read one file per micro-batch."""
    import tempfile
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landing"
    tables.messages(spark, sf001).repartition(5, "partition", "offset").write.parquet(folder)
    return folder


@pytest.fixture(scope="module")
def snapshot(spark, sf001):
    import tempfile
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return save_profile_snapshot(spark, batch.recorded_lookup(spark, sf001), work)


def stream(spark, landing):
    return message_stream(spark, starting="earliest", source="files", folder=landing, max_per_trigger=1)


def test_readings_rejects_dashboard_match_batch(spark, sf001, landing, scratch):
    q1 = jobs.start_console_stream(stream(spark, landing), f"{scratch}/c1", sink="parquet",
                                   path=f"{scratch}/readings", trigger=NOW)
    q2 = jobs.start_reject_stream(stream(spark, landing), f"{scratch}/c2", f"{scratch}/rejects", trigger=NOW)
    q3 = jobs.start_dashboard_stream(stream(spark, landing), f"{scratch}/c3", f"{scratch}/dash", trigger=NOW)
    jobs.run_together(spark, [q1, q2, q3])
    assert q1.lastProgress is not None and q1.lastProgress["batchId"] >= 4
    cols = jobs.DISPLAY_COLUMNS
    assert rows(spark.read.parquet(f"{scratch}/readings"), cols) == rows(batch.valid_readings(spark, sf001), cols)
    assert rows(spark.read.parquet(f"{scratch}/rejects")) == rows(batch.reject_readings(spark, sf001))
    assert rows(spark.read.parquet(f"{scratch}/dash"), ["key", "value"]) == \
        rows(batch.dashboard_feed(spark, sf001), ["key", "value"])


def test_alert_table_stream_matches_batch(spark, sf001, landing, snapshot, scratch):
    q = jobs.start_alert_table_stream(stream(spark, landing), snapshot.profiles_path, snapshot.profile_rows,
                                      f"{scratch}/ck", f"{scratch}/alerts", trigger=NOW)
    jobs.run_until_done(q)
    assert rows(spark.read.parquet(f"{scratch}/alerts")) == rows(batch.alerts(spark, sf001))


class Crash(Exception):
    pass


class CrashAfterCommands(FanoutWriter):
    """Fails once inside batch 2, between the command and alert-post writes."""

    crashed = False

    def write_destination(self, name, frame, batch_id, rows=None):
        path = super().write_destination(name, frame, batch_id, rows)
        if batch_id == 2 and name == "commands" and not CrashAfterCommands.crashed:
            CrashAfterCommands.crashed = True
            raise Crash("made-up failure for the test")
        return path


def test_crash_and_restart_lose_and_repeat_nothing(spark, sf001, landing, snapshot, scratch):
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    crashing = CrashAfterCommands(snapshot.profiles_path, snapshot.profile_rows, out)
    with pytest.raises(Exception):
        jobs.run_until_done(jobs.start_fanout_stream(stream(spark, landing), crashing, ck, trigger=NOW))
    assert CrashAfterCommands.crashed
    plain = FanoutWriter(snapshot.profiles_path, snapshot.profile_rows, out)
    jobs.run_until_done(jobs.start_fanout_stream(stream(spark, landing), plain, ck, trigger=NOW))
    again = jobs.start_fanout_stream(stream(spark, landing), plain, ck, trigger=NOW)
    jobs.run_until_done(again)
    assert rows(read_table(spark, plain.path("alert_audit"))) == rows(batch.alert_audit(spark, sf001))
    assert rows(read_table(spark, plain.path("commands"))) == rows(batch.device_commands(spark, sf001))
    assert rows(read_table(spark, plain.path("alert_posts"))) == rows(batch.alert_posts(spark, sf001))
    assert rows(read_table(spark, plain.path("rejects"))) == rows(batch.reject_readings(spark, sf001))


def test_message_source_positions(spark, sf001):
    earliest = replay.message_source(spark, sf001, topics="sensor_raw,SENSOR_RAW", starting="earliest")
    stored = tables.messages(spark, sf001).where("topic in ('sensor_raw', 'SENSOR_RAW')")
    assert rows(earliest) == rows(stored)
    assert replay.message_source(spark, sf001).count() == 0


def test_fanout_counts(spark, sf001):
    counts = {r["destination"]: r["rows"] for r in replay.stream_fanout(spark, sf001).collect()}
    assert counts["dashboard"] == batch.dashboard_feed(spark, sf001).count()
    assert counts["rejects"] == batch.reject_readings(spark, sf001).count()
    n_alerts = batch.alerts(spark, sf001).count()
    assert counts["alert_audit"] == counts["commands"] == counts["alert_posts"] == n_alerts


def test_envelope_stream_matches_batch(spark, sf001):
    assert rows(replay.envelope_stream(spark, sf001)) == rows(batch.envelope_alerts(spark, sf001))


class AlwaysFails(FanoutWriter):
    """A destination that rejects every write (made up for the test)."""

    def write_destination(self, name, frame, batch_id, rows=None):
        raise Crash("made-up destination failure")


def test_one_failed_stream_ends_the_job(spark, landing, snapshot, scratch):
    failing = AlwaysFails(snapshot.profiles_path, snapshot.profile_rows, f"{scratch}/out")
    slow = {"processingTime": "1 second"}
    q1 = jobs.start_fanout_stream(stream(spark, landing), failing, f"{scratch}/ck1", trigger=slow)
    q2 = jobs.start_console_stream(stream(spark, landing), f"{scratch}/ck2", sink="parquet",
                                   path=f"{scratch}/display", trigger=slow)
    with pytest.raises(RuntimeError, match="failed"):
        jobs.run_together(spark, [q1, q2])
    assert not q1.isActive and not q2.isActive


def test_unreachable_dashboard_topic_ends_the_stream(spark, landing, snapshot, scratch):
    # Brokers made up for the test; without a reachable Kafka the publish must fail the batch.
    writer = FanoutWriter(snapshot.profiles_path, snapshot.profile_rows, f"{scratch}/out",
                          dashboard_topic="dashboard",
                          kafka_options={"kafka.bootstrap.servers": "unreachable.invalid:9092"})
    with pytest.raises(Exception):
        jobs.run_until_done(jobs.start_fanout_stream(stream(spark, landing), writer, f"{scratch}/ck",
                                                     trigger=NOW))


def test_merged_tables_keep_their_rows_and_the_stream_resumes(spark, sf001, landing, snapshot, scratch, monkeypatch):
    names = ("alert_audit", "commands", "alert_posts", "rejects")
    plain = FanoutWriter(snapshot.profiles_path, snapshot.profile_rows, f"{scratch}/out")
    wanted = {name: rows(frame) for name, frame in {
        "alert_audit": batch.alert_audit(spark, sf001), "commands": batch.device_commands(spark, sf001),
        "alert_posts": batch.alert_posts(spark, sf001), "rejects": batch.reject_readings(spark, sf001)}.items()}
    started = jobs.start_fanout_stream(stream(spark, landing), plain, f"{scratch}/ck", trigger=NOW)
    jobs.run_until_done(started)
    located = tables_module._located

    def killed(session, path):  # made-up failure, just before the marker would be created
        if f"/{tables_module.MARKERS}/" in path:
            raise Crash
        return located(session, path)

    for name in names:
        monkeypatch.setattr(tables_module, "_located", killed)
        with pytest.raises(Crash):
            tables_module.compact_table(spark, plain.path(name))
        monkeypatch.setattr(tables_module, "_located", located)
        assert rows(read_table(spark, plain.path(name))) == wanted[name]
        found = tables_module.compact_table(spark, plain.path(name))
        assert found == {"rows": sum(wanted[name].values()), "files_before": 5, "files_after": 2}
        assert tables_module.compact_table(spark, plain.path(name)) == {**found, "files_before": 2}
        assert rows(read_table(spark, plain.path(name))) == wanted[name]

    records = tables.messages(spark, sf001).where("topic = 'sensor_raw'").selectExpr("partition", "offset", "cast(value as string) payload")
    last = rows(spark.read.parquet(f"{plain.path('commands')}/batch_id=4"))
    plain(records.where("false"), 4)  # a replay of the newest batch still replaces its own rows
    assert rows(read_table(spark, plain.path("commands"))) == wanted["commands"] - last
    plain(records, 5)
    assert rows(read_table(spark, plain.path("commands"))) == wanted["commands"] - last + wanted["commands"]
    with pytest.raises(ValueError, match="merged"):
        plain(records, 3)


def test_few_files_are_filled_by_many_tasks(spark, scratch):
    frame = spark.range(0, 8, 1, 4).select("id", F.spark_partition_id().alias("task"))
    found = spark.read.parquet(tables_module.write_batch(frame, f"{scratch}/table", 0, rows=8))
    assert len(found.inputFiles()) == 1
    assert {row.task for row in found.collect()} == {0, 1, 2, 3}


def test_only_rows_of_the_destinations_are_kept(spark, scratch, monkeypatch):
    kept, split = [], fanout.destinations
    monkeypatch.setattr(fanout, "destinations", lambda staged: kept.append({row.kind for row in staged.select("kind").distinct().collect()}) or split(staged))
    spark.createDataFrame([("a", *[0.0] * 6, *[1.0] * 12)], PROFILE_SCHEMA).write.parquet(f"{scratch}/profiles")
    # Made-up readings of one device: below its limits, above them, and a damaged one.
    payloads = [json.dumps({name: "a" if name == "deviceId" else value for name in WIRE_FIELDS}) for value in ("0.5", "2")] + ["{"]
    records = spark.createDataFrame([(0, i, text) for i, text in enumerate(payloads)], "partition int, offset long, payload string")
    for name in ("alerts", "rejects", "dashboard"):
        writer = FanoutWriter(f"{scratch}/profiles", 1, f"{scratch}/out", destination_names=(name,))
        writer(records, 0)
        assert read_table(spark, writer.path(name)).count() == len(kept[-1])
    assert kept == [{ALERT}, {REJECTED}, {VALID, ALERT}]


@pytest.mark.parametrize("shared", [False, True])
def test_readings_for_all_destinations_are_graded_once(spark, sf001, snapshot, scratch, monkeypatch, shared):
    plans, split = [], fanout.destinations
    monkeypatch.setattr(fanout, "destinations", lambda staged: plans.append(staged._jdf.queryExecution().optimizedPlan().toString()) or split(staged))
    profile = snapshot.profiles(spark).drop("deviceId").first().asDict() if shared else None
    writer = FanoutWriter(snapshot.profiles_path, snapshot.profile_rows, f"{scratch}/out", shared_profile=profile)
    settings = {"spark.sql.debug.maxToStringFields": "100", "spark.sql.adaptive.enabled": "false"}
    for name, value in settings.items():  # the plan in full, and only one version of it
        spark.conf.set(name, value)
    try:
        writer(topic_records(tables.messages(spark, sf001)), 0)
    finally:
        for name in settings:
            spark.conf.unset(name)
    # Six axes are compared with two limits each.
    assert plans[0].count("nanvl(") == 12


def test_odd_records_reach_their_destinations(spark, scratch):
    spark.createDataFrame([("a", *[0.0] * 6, *[1.0] * 12)], PROFILE_SCHEMA).write.parquet(f"{scratch}/profiles")
    # Made-up records: no text, an empty one, a device without a profile, and an alert that comes twice.
    payloads = [None, ""] + [json.dumps({name: device if name == "deviceId" else "2" for name in WIRE_FIELDS}) for device in "baa"]
    records = spark.createDataFrame([(0, min(i, 3), text) for i, text in enumerate(payloads)], "partition int, offset long, payload string")
    writer = FanoutWriter(f"{scratch}/profiles", 1, f"{scratch}/out")
    writer(records, 0)
    offsets = {name: sorted(row.offset for row in read_table(spark, writer.path(name)).collect()) for name in ("rejects", "dashboard", "alert_audit")}
    assert offsets == {"rejects": [0, 1], "dashboard": [2, 3, 3], "alert_audit": [3, 3]}


def test_a_table_of_alerts_needs_no_texts_of_other_tables(spark, sf001, snapshot, scratch, monkeypatch):
    columns, split = [], fanout.destinations
    monkeypatch.setattr(fanout, "destinations", lambda staged: columns.append(staged.columns) or split(staged))
    writer = FanoutWriter(snapshot.profiles_path, snapshot.profile_rows, f"{scratch}/out", destination_names=("alerts",))
    writer(topic_records(tables.messages(spark, sf001)), 0)
    assert columns == [[*ALERT_COLUMNS, "kind"]]
    assert rows(read_table(spark, writer.path("alerts"))) == rows(batch.alerts(spark, sf001))


def test_copies_of_a_record_go_to_one_task(spark, scratch):
    # Made-up records: four copies of each of 20 positions.
    copies = spark.range(0, 80, 1, 1).selectExpr(
        "cast(null as binary) key", "cast('{}' as binary) value", "'sensor_raw' topic", "0 partition", "id div 4 offset",
        "timestamp'2026-03-01' timestamp", "0 timestampType")
    copies.write.parquet(f"{scratch}/copies")
    spread = message_stream(spark, starting="earliest", source="files", folder=f"{scratch}/copies", min_partitions=4)
    found = []
    query = spread.writeStream.option("checkpointLocation", f"{scratch}/copies-ck").trigger(**NOW).foreachBatch(
        lambda records, _: found.extend(records.select("offset", F.spark_partition_id().alias("task")).distinct().collect()))
    jobs.run_until_done(query.start())
    assert len(found) == 20 and len({row.task for row in found}) > 1
