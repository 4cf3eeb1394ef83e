from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.test_time import python_device_time
from vibralert.plans import batch
from vibralert.sinks.tables import read_table
from vibralert.sources import tables
from vibralert.sources.streams import message_stream
from vibralert.streaming import bursts, jobs

DELAY = timedelta(hours=6)


@pytest.fixture(scope="module")
def expected(spark, sf001):
    """Windows and late alerts, counted in plain Python."""
    times = tables.messages(spark, sf001).where("topic = 'sensor_raw'").select("partition", "offset", "timestamp").distinct()
    windows, late, seen = {}, Counter(), set()
    for row in batch.alerts(spark, sf001).join(times, ["partition", "offset"]).collect():
        taken, recorded = python_device_time(row.utcTime), row.timestamp.replace(tzinfo=None)
        if taken is None or abs(taken - recorded) > DELAY:
            late[row.alert_id] += 1
            continue
        start = taken - timedelta(minutes=taken.minute % 10, seconds=taken.second, microseconds=taken.microsecond)
        counts = windows.setdefault((row.deviceId, start), [0, 0])
        if row.alert_id not in seen:
            seen.add(row.alert_id)
            counts[row.level - 1] += 1
    return {key: tuple(counts) for key, counts in windows.items()}, late


@pytest.mark.parametrize("files", [1, 4])
def test_bursts_do_not_depend_on_micro_batches(spark, sf001, expected, scratch, files):
    snap = batch.grading_profiles(spark, sf001, f"{scratch}/snapshot")
    messages = tables.messages(spark, sf001)
    shares = [i / files for i in range(1, files)]
    edges = [None, *(messages.selectExpr("unix_micros(timestamp) t").approxQuantile("t", shares, 0.0) if shares else []), None]
    at = F.unix_micros("timestamp")

    def run():
        stream = message_stream(spark, starting="earliest", source="files", folder=f"{scratch}/landing", max_per_trigger=1)
        jobs.run_until_done(bursts.start_burst_stream(stream, snap.profiles_path, snap.profile_rows, f"{scratch}/ck", f"{scratch}/out",
                                                      trigger={"availableNow": True}))

    for low, high in zip(edges, edges[1:]):  # each part arrives after the one before; the stream stops in between
        part = messages.where((at >= low) if low else F.lit(True)).where((at < high) if high else F.lit(True))
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        run()
    run()
    windows, late = expected
    found = bursts.read_bursts(spark, f"{scratch}/out").collect()
    assert {(r.deviceId, r.window_start.replace(tzinfo=None)): (r.level1, r.level2) for r in found} == windows
    assert len(found) == len(windows) > 100
    assert Counter(r.alert_id for r in read_table(spark, f"{scratch}/out/late_alerts").collect()) == late
