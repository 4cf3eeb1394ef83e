"""Delivery from the outbox tables to external systems.

Delivery reads a written outbox, never the live stream, so a retried task or
a replayed micro-batch sends the same rows again (at least once); every row
carries ``alert_id`` so receivers can drop repeats.  Each send is waited for
before the task ends, and a failed send fails the task and so the batch.
"""

from collections import deque
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from vibralert.sinks.spool import SpoolFile
from vibralert.sources.maintenance import MaintenanceSession
from vibralert.workers import ship_library


class SpoolSender:
    """Device-command sender that writes each command to a spool folder.

    A dry run of command delivery, or a hand-off to a process that owns the
    device hub connection: one JSON-lines file per task, readable with
    ``spark.read.json``.
    """

    def __init__(self, spool_dir: str):
        self._spool = SpoolFile(spool_dir)

    @property
    def receipt(self):
        """Name of the file that holds the commands."""
        return self._spool.name

    def send(self, device: str, body: str, message_id: str, correlation_id: str):
        self._spool.write({"device": device, "body": body, "message_id": message_id,
                           "correlation_id": correlation_id})

    def close(self):
        self._spool.close()


class BoundedSends:
    """Runs sends of one task with at most ``max_in_flight`` outstanding.

    ``submit`` blocks while the limit is reached; ``finish`` waits for the
    rest.  The first failure is raised, so the task fails, and no send is
    left running when the task ends.
    """

    def __init__(self, max_in_flight: int):
        self.max_in_flight = max(1, int(max_in_flight))
        self._pool = ThreadPoolExecutor(self.max_in_flight) if self.max_in_flight > 1 else None
        self._pending = deque()

    def submit(self, fn, *args):
        if self._pool is None:
            fn(*args)
            return
        while len(self._pending) >= self.max_in_flight:
            self._pending.popleft().result()
        self._pending.append(self._pool.submit(fn, *args))

    def finish(self):
        try:
            while self._pending:
                self._pending.popleft().result()
        finally:
            if self._pool is not None:
                self._pool.shutdown(wait=True, cancel_futures=True)


def deliver_commands(outbox: DataFrame, sender_factory, max_in_flight: int = 1,
                     tasks=None) -> None:
    """Send every outbox command through a sender made per partition.

    ``sender_factory()`` returns an object with ``send(device, body,
    message_id, correlation_id)`` that returns once the send completed and
    raises on failure, and ``close()``.  The sender is opened only in
    partitions that have rows; with ``max_in_flight`` above 1 the sender must
    accept concurrent calls.  ``tasks`` caps how many tasks send at once
    (partitions are merged, without a shuffle).
    """
    ship_library(outbox.sparkSession)
    if tasks:
        outbox = outbox.coalesce(int(tasks))

    def send_partition(rows):
        sender = None
        sends = BoundedSends(max_in_flight)
        try:
            for row in rows:
                if sender is None:
                    sender = sender_factory()
                sends.submit(sender.send, row["device"], row["body"], row["message_id"],
                             row["correlation_id"])
            sends.finish()
        finally:
            if sender is not None:
                sender.close()

    outbox.select("device", "body", "message_id", "correlation_id").foreachPartition(send_partition)


def deliver_alert_posts(outbox: DataFrame, transport_factory, url: str, user: str,
                        password: str, max_in_flight: int = 1, tasks=None) -> None:
    """POST every outbox alert body to the maintenance system.

    One session per partition with rows: a token handshake first, then one
    POST per body, at most ``max_in_flight`` at a time.  Any reply status
    outside 2xx, or a transport error, fails the task and so the batch.
    ``tasks`` caps the number of sessions open at once (partitions are
    merged, without a shuffle).
    """
    ship_library(outbox.sparkSession)
    if tasks:
        outbox = outbox.coalesce(int(tasks))

    def post_one(session, alert, body):
        replies = session.post(body)
        status = replies[0].status if replies else 0
        if not 200 <= status < 300:
            raise RuntimeError(f"alert post {alert} refused with status {status}")

    def post_partition(rows):
        session = None
        sends = BoundedSends(max_in_flight)
        try:
            for row in rows:
                if session is None:
                    session = MaintenanceSession(transport_factory(), url, user, password)
                    session.handshake()
                sends.submit(post_one, session, row["alert_id"], row["body"])
            sends.finish()
        finally:
            if session is not None:
                session.close()

    outbox.select("alert_id", "body").foreachPartition(post_partition)
