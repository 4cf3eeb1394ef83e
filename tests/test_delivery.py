"""Lookups and outbound delivery through recording and failing stand-ins."""

import base64
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vibralert.operators.profiles import replay_replies, threshold_requests
from vibralert.plans import batch, replay
from vibralert.sinks.delivery import SpoolSender, deliver_alert_posts, deliver_commands
from vibralert.sources import tables
from vibralert.sources.maintenance import DryRunTransport, Reply, fingerprint
from vibralert.workers import ship_library


class FailingSender:
    """A device hub that refuses every send (made up for the test)."""

    def send(self, device, body, message_id, correlation_id):
        raise IOError("device hub unavailable")

    def close(self):
        pass


class RefusingTransport(DryRunTransport):
    """Accepts the handshake, answers every POST with 500 (made up for the test)."""

    def send(self, method, url, headers, body=None, context=None):
        replies = super().send(method, url, headers, body, context)
        return replies if method == "GET" else [Reply(500, None, {}, None)]


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_library(spark, sys.modules[__name__])


def test_session_lookup_equals_recorded_join(spark, sf001):
    via_session = Counter(tuple(r) for r in replay.threshold_lookup(spark, sf001).collect())
    requests = threshold_requests(tables.devices(spark, sf001))
    joined = replay_replies(requests, tables.threshold_replies(spark, sf001))
    assert via_session == Counter(tuple(r) for r in joined.collect())


def test_commands_delivered_once_each(spark, sf001):
    sent = replay.command_delivery(spark, sf001)
    outbox = batch.device_commands(spark, sf001).select("device", "body", "message_id", "correlation_id")
    assert Counter(tuple(r) for r in sent.collect()) == Counter(tuple(r) for r in outbox.collect())


def test_failed_send_fails_the_batch(spark, sf001):
    outbox = batch.device_commands(spark, sf001)
    with pytest.raises(Exception, match="device hub unavailable"):
        deliver_commands(outbox, FailingSender)


def test_alert_posts_carry_session_credentials(spark, sf001, scratch):
    outbox = batch.alert_posts(spark, sf001)
    spool = f"{scratch}/sent"
    # The user name and password below are made up for the test.
    deliver_alert_posts(outbox, lambda: DryRunTransport(spool), "dry-run://alerts", "ops", "s3cret")
    sent = spark.read.json(spool).collect()
    auth = fingerprint("Basic " + base64.b64encode(b"ops:s3cret").decode())
    gets = [r for r in sent if r["method"] == "GET"]
    posts = [r for r in sent if r["method"] == "POST"]
    assert gets and all(r["headers"]["X-CSRF-TOKEN"] == "Fetch" and r["headers"]["Authorization"] == auth
                        for r in gets)
    assert all(r["headers"]["X-CSRF-TOKEN"] == DryRunTransport.TOKEN and r["headers"]["Cookie"] ==
               DryRunTransport.COOKIE and r["headers"]["Authorization"] == auth and r["url"] == "dry-run://alerts"
               for r in posts)
    assert Counter(r["body"] for r in posts) == Counter(r["body"] for r in outbox.collect())


def test_refused_post_fails_the_batch(spark, sf001, scratch):
    outbox = batch.alert_posts(spark, sf001)
    spool = f"{scratch}/refused"
    with pytest.raises(Exception, match="status 500"):
        deliver_alert_posts(outbox, lambda: RefusingTransport(spool), "dry-run://alerts", "ops", "pw")


def test_spool_sender_records_calls(spark, scratch):
    df = spark.createDataFrame([("d1", "1 x", "msg_x", "corr_x")] * 3,
                               "device string, body string, message_id string, correlation_id string")
    deliver_commands(df, lambda: SpoolSender(f"{scratch}/spool"))
    assert spark.read.json(f"{scratch}/spool").count() == 3


def test_concurrent_sends_deliver_each_row_once(spark, sf001, scratch):
    outbox = batch.device_commands(spark, sf001)
    deliver_commands(outbox, lambda: SpoolSender(f"{scratch}/cmds"), max_in_flight=8)
    sent = spark.read.json(f"{scratch}/cmds").select("device", "body", "message_id", "correlation_id")
    want = outbox.select("device", "body", "message_id", "correlation_id")
    assert Counter(tuple(r) for r in sent.collect()) == Counter(tuple(r) for r in want.collect())
    posts = batch.alert_posts(spark, sf001)
    deliver_alert_posts(posts, lambda: DryRunTransport(f"{scratch}/posts"), "dry-run://alerts", "u", "p",
                        max_in_flight=8)
    bodies = [r["body"] for r in spark.read.json(f"{scratch}/posts").where("method = 'POST'").collect()]
    assert Counter(bodies) == Counter(r["body"] for r in posts.collect())


def test_concurrent_failure_fails_the_batch(spark, sf001, scratch):
    posts = batch.alert_posts(spark, sf001)
    with pytest.raises(Exception, match="status 500"):
        deliver_alert_posts(posts, lambda: RefusingTransport(f"{scratch}/r"), "dry-run://alerts", "u", "p",
                            max_in_flight=4)


def test_dry_run_spool_holds_no_credentials(spark, sf001, scratch):
    posts = batch.alert_posts(spark, sf001)
    # The password below is made up for the test.
    deliver_alert_posts(posts, lambda: DryRunTransport(f"{scratch}/s"), "dry-run://alerts", "ops",
                        "not-a-real-password")
    text = "".join(r["value"] for r in spark.read.text(f"{scratch}/s").collect())
    assert "not-a-real-password" not in text
    assert base64.b64encode(b"ops:not-a-real-password").decode() not in text


def test_session_and_task_caps(spark, sf001, scratch):
    from vibralert.plans.replay import REPLAY_PASSWORD, REPLAY_URL, REPLAY_USER
    from vibralert.sources.maintenance import ReplyLogTransport, attach_reply_log, lookup_thresholds

    requests = threshold_requests(tables.devices(spark, sf001))
    with_log = attach_reply_log(requests, tables.threshold_replies(spark, sf001))
    capped = lookup_thresholds(with_log, ReplyLogTransport, REPLAY_URL, REPLAY_USER, REPLAY_PASSWORD,
                               sessions=3)
    tasks = capped.select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks == 3
    joined = replay_replies(requests, tables.threshold_replies(spark, sf001))
    assert Counter(tuple(r) for r in capped.collect()) == Counter(tuple(r) for r in joined.collect())
    posts = batch.alert_posts(spark, sf001)
    deliver_alert_posts(posts, lambda: DryRunTransport(f"{scratch}/p"), "dry-run://alerts", "u", "p", tasks=2)
    sent = spark.read.json(f"{scratch}/p")
    assert sent.where("method = 'GET'").count() <= 2
    assert sent.where("method = 'POST'").count() == posts.count()
