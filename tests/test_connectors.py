"""Source options, the shuffle-join fallback, line streams and the display sink."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from vibralert.operators import scoring
from vibralert.plans import batch
from vibralert.plans.bootstrap import save_profile_snapshot
from vibralert.sources.streams import kafka_source_options, line_stream, message_stream
from vibralert.streaming import jobs

NOW = {"availableNow": True}


def test_kafka_source_options():
    opts = kafka_source_options("b1:9092,b2:9092", "sensor_raw,other", "earliest",
                                max_per_trigger=1000,
                                options={"kafka.security.protocol": "SASL_SSL"}, min_partitions=64)
    assert opts == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "subscribe": "sensor_raw,other",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "1000",
        "minPartitions": "64",
        "kafka.security.protocol": "SASL_SSL",
    }
    with pytest.raises(ValueError):
        kafka_source_options("b:9092", "t", "middle")
    with pytest.raises(ValueError):
        kafka_source_options("", "t")


def test_shuffle_join_fallback_gives_the_same_levels(spark, sf001, scratch):
    snap = save_profile_snapshot(spark, batch.recorded_lookup(spark, sf001), scratch)
    readings = batch.valid_readings(spark, sf001)
    keep = ["partition", "offset", "deviceId"]
    small = scoring.grade_per_device(readings, snap.profiles(spark), keep, profile_rows=snap.profile_rows)

    def as_rows(df):
        return Counter(tuple(r) for r in df.select(*keep, "level").collect())

    expected = as_rows(small)
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key in settings:
            spark.conf.set(key, "-1")
        large = scoring.grade_per_device(readings, snap.profiles(spark), keep,
                                         profile_rows=scoring.BROADCAST_PROFILE_ROWS + 1)
        got = as_rows(large)
        plan = large._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert got == expected


def test_envelope_text_stream(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/hub_envelopes.parquet")
    lines.where(~F.col("value").contains("\n")).write.text(f"{scratch}/lines")
    snap = save_profile_snapshot(spark, batch.recorded_lookup(spark, sf001), f"{scratch}/snap")
    stream = line_stream(spark, f"{scratch}/lines", file_glob="*.txt", fmt="text")
    q = jobs.start_envelope_stream(stream, snap.profiles_path, snap.profile_rows,
                                   f"{scratch}/ck", f"{scratch}/out", trigger=NOW)
    jobs.run_until_done(q)
    got = Counter(tuple(r) for r in spark.read.parquet(f"{scratch}/out/alerts").drop("batch_id").collect())
    assert got == Counter(tuple(r) for r in batch.envelope_alerts(spark, sf001).collect())


def test_display_stream_to_memory(spark, sf001, scratch):
    stream = message_stream(spark, starting="earliest", source="files", folder=sf001,
                            file_glob="sensor_messages.parquet")
    q = jobs.start_console_stream(stream, f"{scratch}/ck", sink="memory", path="display_rows",
                                  trigger=NOW)
    jobs.run_until_done(q)
    assert spark.table("display_rows").count() == batch.valid_readings(spark, sf001).count()


def test_recommended_settings_never_override(spark):
    from vibralert.settings import RECOMMENDED, apply_recommended

    before = {k: spark.conf.get(k, None) for k in RECOMMENDED}
    changed = apply_recommended(spark)
    for key, value in before.items():
        if value not in (None, ""):
            assert key not in changed and spark.conf.get(key) == value
    for key in changed:
        if before[key] in (None, ""):
            spark.conf.unset(key)


def test_salted_join_spreads_a_hot_device(spark):
    from vibralert.schemas import AXES, profile_columns

    schema = "deviceId string, msgID string, utcTime string, " + ", ".join(f"{a} double" for a in AXES)
    hot = [("HOT", str(i), f"t{i}", float(i), 0.0, 0.0, 0.0, 0.0, 1.0) for i in range(2000)]
    readings = spark.createDataFrame(hot + [("COLD", "1", "t", 0.0, 0.0, 0.0, 0.0, 0.0, 1.0)], schema)
    names = profile_columns()
    profiles = spark.createDataFrame([("HOT", *[1.0] * len(names)), ("COLD", *[1.0] * len(names))],
                                     "deviceId string, " + ", ".join(f"{n} double" for n in names))
    side = profiles.select("deviceId", *names, F.lit(True).alias("_profiled"))
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        joined = scoring.salted_join(readings, side).withColumn("_task", F.spark_partition_id())
        hot_rows = joined.where("deviceId = 'HOT'")
        tasks = hot_rows.select("_task").distinct().count()
        matched = hot_rows.where(F.col("_profiled")).count()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert matched == 2000
    assert tasks > 4


def test_file_replay_latest_reads_every_file_that_arrives_after_the_first_start(spark, scratch):
    import datetime as dt
    import glob
    import os

    from vibralert.schemas import MESSAGE_SCHEMA

    # Made-up records; neither their broker times nor their files' times say when the files arrive.
    def written(offset, day):
        row = (None, b"{}", "sensor_raw", 0, offset, dt.datetime(2026, 3, 1) + dt.timedelta(day), 0)
        spark.createDataFrame([row], MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/elsewhere/{offset}")
        (file,) = glob.glob(f"{scratch}/elsewhere/{offset}/part-*")
        os.utime(file, (day * 86_400, day * 86_400))
        return file

    def land(file):
        os.makedirs(f"{scratch}/landing", exist_ok=True)
        os.rename(file, f"{scratch}/landing/{os.path.basename(file)}")

    def run():
        stream = message_stream(spark, starting="latest", source="files", folder=f"{scratch}/landing",
                                checkpoint=f"{scratch}/ck")
        q = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck") \
            .trigger(availableNow=True).start(f"{scratch}/out")
        jobs.run_until_done(q)
        return sorted(r["offset"] for r in spark.read.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/out").collect())

    older, newer = written(2, 1), written(3, 90)
    land(written(1, 20))
    assert run() == []
    land(older)  # moved in while the stream is stopped, though written before its first start
    assert run() == [2]
    land(newer)
    assert run() == [2, 3]
    assert run() == [2, 3]
    with pytest.raises(ValueError, match="checkpoint"):
        message_stream(spark, starting="latest", source="files", folder=f"{scratch}/landing")


def test_threshold_lookup_uses_several_sessions_and_survives_silence(spark):
    from pyspark.sql import functions as F

    from vibralert.sources.maintenance import HttpTransport, Reply, lookup_thresholds

    class Silent:
        def send(self, method, url, headers, body=None, context=None):
            if method == "GET":
                return [Reply(200, "", {"x-csrf-token": "t"})]
            return [] if "dev7" in body else [Reply(200, "[]")]

        def close(self):
            pass

    requests = spark.range(300).selectExpr("concat('dev', id) device_id", "concat('dev', id, ';') request_body").distinct()
    replies = lookup_thresholds(requests, Silent, "http://none", "user", "made-up")
    assert replies.withColumn("task", F.spark_partition_id()).select("task").distinct().count() > 1
    silent = replies.where("device_id = 'dev7'").collect()
    assert len(silent) == 1 and silent[0]["status"] is None and replies.count() == 300
    # Nothing listens on port 9 of this machine, so the connection is refused.
    assert HttpTransport(timeout=0.2, attempts=2).send("GET", "http://127.0.0.1:9/", {}) == []
