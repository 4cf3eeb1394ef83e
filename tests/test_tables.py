"""Jobs over the stored sf0.01 tables, checked against plain Python and DuckDB."""

import json
import math
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from vibralert.operators.decode import REJECT_REASONS
from vibralert.operators.profiles import PROFILE_REJECT_REASONS
from vibralert.plans import batch
from vibralert.plans.reference_sql import reference_sql
from vibralert.schemas import AXES
from tests.rules import _number, python_decode, python_profiles

@pytest.fixture(scope="module")
def topic_rows(sf001):
    table = pq.read_table(f"{sf001}/sensor_messages.parquet").to_pylist()
    out = []
    for r in table:
        if r["topic"] == "sensor_raw":
            text = None if r["value"] is None else r["value"].decode("utf-8")
            out.append((r["partition"], r["offset"], text))
    return out


@pytest.fixture(scope="module")
def expected(topic_rows):
    return [(p, o, t, *python_decode(t)) for p, o, t in topic_rows]


def test_topic_filter_count(spark, sf001, topic_rows):
    assert batch.topic_filter(spark, sf001).count() == len(topic_rows)


def test_reject_reasons_match_plain_rules(spark, sf001, expected):
    want = Counter((p, o, reason) for p, o, _, reason, _ in expected if reason)
    got = Counter((r["partition"], r["offset"], r["reject_reason"])
                  for r in batch.reject_readings(spark, sf001).collect())
    assert got == want
    assert {reason for _, _, reason in got} <= set(REJECT_REASONS)


def test_valid_readings_match_plain_rules(spark, sf001, expected):
    want = Counter()
    for p, o, _, reason, f in expected:
        if reason is None:
            axes = tuple("nan" if math.isnan(v) else v for v in (_number(f[a]) for a in AXES))
            want[(p, o, f["deviceId"].replace(":", ""), f["msgID"], f["utctime"], axes)] += 1
    got = Counter()
    for r in batch.valid_readings(spark, sf001).collect():
        axes = tuple("nan" if math.isnan(r[a]) else r[a] for a in AXES)
        got[(r["partition"], r["offset"], r["deviceId"], r["msgID"], r["utcTime"], axes)] += 1
    assert got == want


def test_valid_plus_rejected_is_topic(spark, sf001, topic_rows):
    valid = batch.valid_readings(spark, sf001).count()
    rejected = batch.reject_readings(spark, sf001).count()
    assert valid + rejected == len(topic_rows)


def test_decode_keeps_every_record(spark, sf001, topic_rows):
    assert batch.decode_readings(spark, sf001).count() == len(topic_rows)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name", ["topic_filter", "unwrap_envelopes", "threshold_requests"])
def test_reference_sql(spark, sf001, name):
    con = duckdb.connect()
    for t in ("sensor_messages", "hub_envelopes", "threshold_replies", "devices"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    job = getattr(batch, name)(spark, sf001)
    sql_rows = Counter(tuple(r) for r in con.execute(reference_sql()[name]).fetchall())
    assert _rows(job) == sql_rows


def test_per_device_levels_match_plain_rule(spark, sf001):
    profiles = {r["deviceId"]: r.asDict() for r in batch.threshold_profiles(spark, sf001).collect()}
    want = Counter()
    for r in batch.valid_readings(spark, sf001).collect():
        prof = profiles.get(r["deviceId"])
        level = None
        if prof is not None:
            def breached(role):
                for a in AXES:
                    dev = abs(r[a] - prof[f"baseline_{a}"])
                    if not math.isnan(dev) and dev > prof[f"{role}_{a}"]:
                        return True
                return False
            level = 2 if breached("limit2") else 1 if breached("limit1") else 0
        want[(r["partition"], r["offset"], level)] += 1
    got = Counter((r["partition"], r["offset"], r["level"])
                  for r in batch.severity_per_device(spark, sf001).collect())
    assert got == want


def test_alert_laws(spark, sf001):
    levels = batch.severity_per_device(spark, sf001)
    alerts = batch.alerts(spark, sf001)
    assert alerts.count() == levels.where("level > 0").count()
    dedup = batch.alert_dedup(spark, sf001).collect()
    assert sum(r["copies"] for r in dedup) == alerts.count()
    assert all(r["copies"] >= 1 for r in dedup)


def test_profiles_and_rejects_partition_the_registry(spark, sf001):
    registry = {r["device_id"] for r in pq.read_table(f"{sf001}/devices.parquet").to_pylist()}
    accepted = {r["deviceId"] for r in batch.threshold_profiles(spark, sf001).collect()}
    rejects = batch.profile_rejects(spark, sf001).collect()
    refused = [r["device_id"] for r in rejects]
    assert len(refused) == len(set(refused))
    assert {r["reason"] for r in rejects} <= set(PROFILE_REJECT_REASONS)
    for d in registry:
        assert (d.replace(":", "") in accepted) != (d in refused)


def test_dashboard_matches_jvm_double_text(spark, sf001):
    rows = batch.dashboard_feed(spark, sf001).collect()
    assert len(rows) == batch.valid_readings(spark, sf001).count()
    for r in rows:
        assert r["key"] == r["value"]
        obj = json.loads(r["value"])
        assert list(obj) == ["deviceId", "utcTime", *AXES]


def test_shared_profile_grading(spark, sf001):
    levels = batch.severity_levels(spark, sf001)
    shared_alerts = batch.shared_profile_alerts(spark, sf001)
    assert shared_alerts.count() == levels.where("level > 0").count()
    changes = batch.profile_level_changes(spark, sf001)
    assert changes.where("device_level = shared_level").count() == 0


def test_strict_mode_fails_on_damaged_tables(spark, sf001):
    with pytest.raises(Exception, match="rejected record"):
        batch.strict_validation(spark, sf001)  # refused before any row is asked for


def test_backfill_equals_batch_destinations(spark, sf001, scratch):
    out = f"{scratch}/backfill"
    first = _rows(batch.batch_backfill(spark, sf001, out_dir=out))
    assert first == _rows(batch.alert_audit(spark, sf001))
    again = _rows(batch.batch_backfill(spark, sf001, out_dir=out))
    assert again == first
    assert _rows(spark.read.parquet(f"{out}/commands")) == _rows(batch.device_commands(spark, sf001))


def test_device_alert_summary(spark, sf001):
    want = {}
    for r in batch.severity_per_device(spark, sf001).collect():
        row = want.setdefault(r["deviceId"], {"readings": 0, 0: 0, 1: 0, 2: 0, "graded": False})
        row["readings"] += 1
        if r["level"] is not None:
            row[r["level"]] += 1
            row["graded"] = True
    got = {r["deviceId"]: {"readings": r["readings"], 0: r["level0"], 1: r["level1"], 2: r["level2"],
                           "graded": r["graded"]}
           for r in batch.device_alert_summary(spark, sf001).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_profiles_match_plain_rules(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    registry = {r["device_id"] for r in pq.read_table(f"{folder}/devices.parquet").to_pylist()}
    replies = [(r["device_id"], r["status"], r["body"], r["replied_at"])
               for r in pq.read_table(f"{folder}/threshold_replies.parquet").to_pylist()]
    reasons, want = python_profiles(registry, replies)
    got_reasons = {r["device_id"]: r["reason"] for r in batch.profile_rejects(spark, folder).collect()}
    assert got_reasons == {d: r for d, r in reasons.items() if r is not None}
    got = {r["deviceId"]: {k: v for k, v in r.asDict().items() if k != "deviceId"}
           for r in batch.threshold_profiles(spark, folder).collect()}
    assert got == want


def test_replacing_refuses_foreign_folders(spark, scratch):
    import os

    from vibralert.sinks.tables import write_table

    target = f"{scratch}/table"
    write_table(spark.range(3), target)
    write_table(spark.range(5), target)
    assert spark.read.parquet(target).count() == 5
    foreign = f"{scratch}/notes"
    os.makedirs(foreign)
    # A made-up file standing for someone else's data in the target folder.
    with open(f"{foreign}/readme.txt", "w") as handle:
        handle.write("kept")
    with pytest.raises(ValueError, match="refusing to replace"):
        write_table(spark.range(1), foreign)
    assert os.path.exists(f"{foreign}/readme.txt")


def test_grading_with_a_saved_snapshot(spark, sf001, scratch):
    from vibralert.plans.bootstrap import ProfileSnapshot, save_profile_snapshot

    save_profile_snapshot(spark, batch.recorded_lookup(spark, sf001), f"{scratch}/snap")
    snap = ProfileSnapshot.open(spark, f"{scratch}/snap")
    assert snap.rejects_path is not None and snap.profile_rows > 0
    assert _rows(batch.alerts(spark, sf001, snapshot=snap)) == _rows(batch.alerts(spark, sf001))
    assert _rows(batch.device_daily_health(spark, sf001, snapshot=snap)) == \
        _rows(batch.device_daily_health(spark, sf001))


def test_alert_texts_match_plain_formatting(spark, sf001):
    from tests.rules import jvm_double_text

    profiles = {r["deviceId"]: r.asDict() for r in batch.threshold_profiles(spark, sf001).collect()}
    readings = {(r["partition"], r["offset"]): r for r in batch.valid_readings(spark, sf001).collect()}
    labels = [("gyroX", ": gyroDX"), ("gyroY", ": gyroDY"), ("gyroZ", ": gyroDZ"),
              ("accX", ", accDX: "), ("accY", ", accDY: "), ("accZ", ", accDZ: ")]
    audit = batch.alert_audit(spark, sf001).collect()
    assert audit
    for a in audit:
        r = readings[(a["partition"], a["offset"])]
        prof = profiles[r["deviceId"]]
        role = f"limit{a['level']}"
        text = r["utcTime"] + "".join(
            label + jvm_double_text(abs(r[axis] - prof[f"baseline_{axis}"])) + " vs "
            + jvm_double_text(prof[f"{role}_{axis}"])
            for axis, label in labels
        )
        assert a["diagnostic"] == text
        assert a["log_line"] == f"Alert {a['level']} for SeqNo: {r['utcTime']}"
    commands = {(c["alert_id"], c["body"]) for c in batch.device_commands(spark, sf001).collect()}
    assert commands == {(a["alert_id"], f"{a['level']} {a['diagnostic']}") for a in audit}
    posts = {(p["alert_id"], p["body"]) for p in batch.alert_posts(spark, sf001).collect()}
    assert posts == {(a["alert_id"], json.dumps({"deviceid": a["deviceId"], "alert": str(a["level"]),
                                                 "utctime": a["utcTime"]}, separators=(",", ":"),
                                                ensure_ascii=False))
                     for a in audit}


def test_dashboard_text_matches_plain_formatting(spark, sf001):
    from tests.rules import jvm_double_text

    def number(x):
        text = jvm_double_text(x)
        return f'"{text}"' if text in ("NaN", "Infinity", "-Infinity") else text

    readings = {(r["partition"], r["offset"]): r for r in batch.valid_readings(spark, sf001).collect()}
    for d in batch.dashboard_feed(spark, sf001).collect():
        r = readings[(d["partition"], d["offset"])]
        head = json.dumps({"deviceId": r["deviceId"], "utcTime": r["utcTime"]}, separators=(",", ":"),
                          ensure_ascii=False)[:-1]
        want = head + "".join(f',"{a}":{number(r[a])}' for a in AXES) + "}"
        assert d["value"] == want and d["key"] == want


def test_envelope_alerts_match_plain_rules(spark, sf001):
    profiles = {r["deviceId"]: r.asDict() for r in batch.threshold_profiles(spark, sf001).collect()}
    want = Counter()
    for r in batch.envelope_readings(spark, sf001).collect():
        prof = profiles.get(r["deviceId"])
        if prof is None:
            continue

        def breached(role):
            for a in AXES:
                dev = abs(r[a] - prof[f"baseline_{a}"])
                if not math.isnan(dev) and dev > prof[f"{role}_{a}"]:
                    return True
            return False
        level = 2 if breached("limit2") else 1 if breached("limit1") else 0
        if level:
            want[(r["sequenceNumber"], r["deviceId"], r["msgID"], r["utcTime"], level)] += 1
    got = Counter((r["sequenceNumber"], r["deviceId"], r["msgID"], r["utcTime"], r["level"])
                  for r in batch.envelope_alerts(spark, sf001).collect())
    assert got == want
    graded = sum(1 for r in batch.envelope_readings(spark, sf001).collect() if r["deviceId"] in profiles)
    assert graded > 0.5 * batch.envelope_readings(spark, sf001).count()
