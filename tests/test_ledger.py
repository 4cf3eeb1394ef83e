from collections import Counter

import pytest

from vibralert.sinks import ledger
from vibralert.sinks.delivery import SpoolSender
from vibralert.sources.maintenance import DryRunTransport

#: Made-up outbox in which some alerts are repeated.
OUTBOX = [(f"{i:02d}", f"device{i}", f"2 alert {i}", "m", "c") for i in range(40)] + [("07", "device7", "2 alert 7", "m", "c")]


class Failing(SpoolSender):
    """Refuses some devices (made up for the test)."""

    def __init__(self, folder, refused):
        super().__init__(folder)
        self.refused = refused

    def send(self, device, *message):
        if device in self.refused:
            raise ConnectionError("made-up failure")
        super().send(device, *message)


def test_only_missing_alerts_are_sent_again(spark, scratch, monkeypatch):
    monkeypatch.setattr(ledger, "SLICE", 15)
    outbox = spark.createDataFrame(OUTBOX, "alert_id string, device string, body string, message_id string, correlation_id string")

    def run(rows, refused=(), destination="commands"):
        sender = lambda: ledger.CommandCalls(Failing(f"{scratch}/{destination}", refused))
        ledger.deliver_missing(rows, f"{scratch}/ledger", destination, sender, tasks=3)

    def sent(destination="commands"):
        return Counter(row.device for row in spark.read.schema("device string").json(f"{scratch}/{destination}").collect())

    def known(destination="commands"):
        return {row.alert_id for row in ledger.acknowledged(spark, f"{scratch}/ledger").collect() if row.destination == destination}

    with pytest.raises(RuntimeError, match="made-up failure"):
        run(outbox, {"device11", "device30"})
    first = known()
    assert 0 < len(first) < 40 and not first & {"11", "30"}
    assert sent() == Counter(f"device{int(i)}" for i in first)  # in the log only after its own call, and each of them
    run(outbox.where("alert_id < '35'"))
    run(outbox)
    run(outbox)
    assert known() == {f"{i:02d}" for i in range(40)} and sent() == Counter(f"device{i}" for i in range(40))
    run(outbox, destination="other")  # each destination has its own
    assert len(known("other")) == 40


def test_an_outbox_is_worked_out_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(ledger, "SLICE", 15)
    seen = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    outbox = spark.createDataFrame(OUTBOX, "alert_id string, device string, body string, message_id string, correlation_id string")
    outbox = outbox.mapInPandas(counted, outbox.schema)
    ledger.deliver_missing(outbox, f"{scratch}/ledger", "commands", lambda: ledger.CommandCalls(SpoolSender(f"{scratch}/sent")))
    assert seen.value == len(OUTBOX) and ledger.acknowledged(spark, f"{scratch}/ledger").count() == 40


def test_refused_posts_fail_the_run(spark, scratch):
    from vibralert.sources.maintenance import Reply

    class Refusing(DryRunTransport):
        def send(self, method, url, headers, body=None, context=None):
            replies = super().send(method, url, headers, body, context)
            return [Reply(503, "")] if body == "no" else replies

    def run(body):
        calls = lambda: ledger.PostCalls(Refusing(f"{scratch}/posts"), "http://none", "user", "made-up")
        ledger.deliver_missing(spark.createDataFrame([("1", body)], "alert_id string, body string"), f"{scratch}/ledger", "alert_posts", calls)

    with pytest.raises(RuntimeError, match="status 503"):
        run("no")
    run("yes")
    run("no")  # acknowledged by now, so not sent
    assert ledger.attempts(spark, f"{scratch}/ledger").count() == 2
