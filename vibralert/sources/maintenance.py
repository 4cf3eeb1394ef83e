"""The maintenance system: threshold lookups and alert posts over REST.

A session authenticates with basic auth, fetches a CSRF token with a GET
carrying ``X-CSRF-TOKEN: Fetch`` and keeps that reply's cookies; every POST
then carries the credentials, the token and the cookies.  Lookups run on the
executors: ``lookup_thresholds`` maps each partition of the request table to
one session, so the work spreads over the cluster and each device is asked
once.  The network layer is a ``Transport``: ``HttpTransport`` talks HTTP,
``DryRunTransport`` only records what would be sent.
"""

import base64
import hashlib
import urllib.error
import urllib.request
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vibralert.sinks.spool import SpoolFile
from vibralert.workers import ship_library

LOOKUP_SCHEMA = "device_id string, request_body string, status int, body string, replied_at timestamp"


@dataclass
class Reply:
    status: int
    body: object = None
    headers: dict = field(default_factory=dict)
    replied_at: object = None


class HttpTransport:
    """Plain HTTP(S) with the standard library; one instance per task.

    A request that times out or finds no connection is sent up to ``attempts``
    times; after that it has no reply.
    """

    def __init__(self, timeout: float = 4.0, attempts: int = 3):
        self.timeout = timeout
        self.attempts = attempts

    def send(self, method: str, url: str, headers: dict, body=None, context=None) -> list:
        data = body.encode("utf-8") if body is not None else None
        request = urllib.request.Request(url, data=data, method=method, headers=headers)
        for _ in range(self.attempts):
            try:
                return self._once(request)
            except OSError:  # timeouts, refused and broken connections
                continue
        return []

    def _once(self, request) -> list:
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as resp:
                text = resp.read().decode("utf-8", errors="replace")
                return [Reply(resp.status, text, _header_dict(resp.headers), _now())]
        except urllib.error.HTTPError as err:
            text = err.read().decode("utf-8", errors="replace") if err.fp else None
            return [Reply(err.code, text, _header_dict(err.headers), _now())]

    def close(self):
        pass


def _header_dict(headers) -> dict:
    out = {}
    for key, value in headers.items():
        key = key.lower()
        out[key] = f"{out[key]}\n{value}" if key in out else value
    return out


def _now():
    return datetime.now(timezone.utc)


def fingerprint(secret: str) -> str:
    """A one-way stand-in for a credential in recorded requests."""
    return "sha256:" + hashlib.sha256(secret.encode("utf-8")).hexdigest()


class DryRunTransport:
    """Records every request to a spool folder and reports success.

    Nothing leaves the cluster: a handshake is answered with a placeholder
    token and session cookie, every POST with status 200.  Use it to rehearse
    a deployment or to audit what would be sent; the spool is JSON lines, one
    file per task, readable with ``spark.read.json``.  Credentials are never
    written: the ``Authorization`` header is recorded as its SHA-256
    fingerprint (see ``fingerprint``).
    """

    TOKEN = "dry-run-token"
    COOKIE = "session=dry-run"

    def __init__(self, spool_dir: str):
        self._spool = SpoolFile(spool_dir)

    def send(self, method: str, url: str, headers: dict, body=None, context=None) -> list:
        recorded = dict(headers)
        if "Authorization" in recorded:
            recorded["Authorization"] = fingerprint(recorded["Authorization"])
        self._spool.write({"method": method, "url": url, "headers": recorded, "body": body})
        if method == "GET":
            return [Reply(200, "", {"x-csrf-token": self.TOKEN, "set-cookie": self.COOKIE}, _now())]
        return [Reply(200, "", {}, _now())]

    def close(self):
        self._spool.close()


class MaintenanceSession:
    """One authenticated session: a token handshake, then POSTs."""

    def __init__(self, transport, url: str, user: str, password: str):
        self.transport = transport
        self.url = url
        secret = base64.b64encode(f"{user}:{password}".encode("utf-8")).decode("ascii")
        self._auth = f"Basic {secret}"
        self.token = None
        self.cookies = None

    def handshake(self):
        """GET with ``X-CSRF-TOKEN: Fetch``; keeps the token and the cookies."""
        replies = self.transport.send(
            "GET", self.url, {"Authorization": self._auth, "X-CSRF-TOKEN": "Fetch"}
        )
        reply = replies[0] if replies else Reply(0)
        if not 200 <= reply.status < 300:
            raise RuntimeError(f"token handshake with the maintenance system failed: {reply.status}")
        headers = {k.lower(): v for k, v in (reply.headers or {}).items()}
        self.token = headers.get("x-csrf-token")
        raw = headers.get("set-cookie") or ""
        self.cookies = "; ".join(c.split(";")[0].strip() for c in raw.split("\n") if c.strip())
        return self

    def post(self, body: str, url=None, context=None) -> list:
        """POST ``body`` as JSON with credentials, token and cookies; all replies."""
        if self.token is None and self.cookies is None:
            self.handshake()
        headers = {
            "Authorization": self._auth,
            "X-CSRF-TOKEN": self.token or "",
            "Content-Type": "application/json",
        }
        if self.cookies:
            headers["Cookie"] = self.cookies
        return self.transport.send("POST", url or self.url, headers, body, context)

    def close(self):
        self.transport.close()


def lookup_thresholds(requests: DataFrame, transport_factory, url: str, user: str,
                      password: str, sessions=None) -> DataFrame:
    """Ask the maintenance system for every request's thresholds, on the executors.

    ``requests`` has ``device_id`` and ``request_body`` (one row per distinct
    device) and may carry more columns for the transport.  Each partition
    opens one session (handshake only when it has a row) and POSTs each body
    once.  One output row per reply; a request with no reply gives one row
    with null status, body and time.  ``sessions`` fixes how many sessions
    (tasks) share the requests, to match what the system can serve; by default
    one for each core of the cluster.
    """
    ship_library(requests.sparkSession)
    sessions = sessions or requests.sparkSession.sparkContext.defaultParallelism
    requests = requests.repartition(int(sessions))

    def ask(batches):
        session = None
        try:
            for pdf in batches:
                out = []
                for row in pdf.to_dict("records"):
                    if session is None:
                        session = MaintenanceSession(transport_factory(), url, user, password)
                        session.handshake()
                    replies = session.post(row["request_body"], context=row)
                    if not replies:
                        out.append((row["device_id"], row["request_body"], None, None, None))
                    for reply in replies:
                        out.append((row["device_id"], row["request_body"], reply.status,
                                    reply.body, reply.replied_at))
                yield pd.DataFrame(out, columns=["device_id", "request_body", "status", "body",
                                                 "replied_at"]).astype({"status": "Int32"})
        finally:
            if session is not None:
                session.close()

    return requests.mapInPandas(ask, LOOKUP_SCHEMA)


class ReplyLogTransport:
    """Answers lookups from a recorded reply log instead of the live system.

    Each request row carries its device's recorded answers in column
    ``recorded`` (see ``attach_reply_log``); a POST returns exactly those, so a
    snapshot can be rebuilt from the answers the system gave at the time.
    The handshake is answered like the live system's, and POSTs without the
    session's credentials, token and cookie are refused with status 401.
    """

    TOKEN = "recorded-session"
    COOKIE = "session=recorded"

    def __init__(self):
        self._auth = None

    def send(self, method: str, url: str, headers: dict, body=None, context=None) -> list:
        if method == "GET":
            if headers.get("X-CSRF-TOKEN") != "Fetch" or "Authorization" not in headers:
                return [Reply(401, None, {}, _now())]
            self._auth = headers["Authorization"]
            return [Reply(200, "", {"x-csrf-token": self.TOKEN, "set-cookie": self.COOKIE}, _now())]
        if (headers.get("Authorization") != self._auth or headers.get("X-CSRF-TOKEN") != self.TOKEN
                or headers.get("Cookie") != self.COOKIE):
            return [Reply(401, None, {}, _now())]
        recorded = (context or {}).get("recorded")
        if recorded is None:
            return []
        return [Reply(int(r["status"]), r["body"], {}, r["replied_at"]) for r in recorded]

    def close(self):
        pass


def attach_reply_log(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Requests with column ``recorded``: the distinct recorded answers for
    exactly their device id (null when there are none).

    The answers are grouped per device; a device has a handful of distinct
    answers, and identical copies are removed before grouping.
    """
    answers = replies.select("device_id", "status", "body", "replied_at").distinct()
    per_device = answers.groupBy("device_id").agg(
        F.collect_list(F.struct("status", "body", "replied_at")).alias("recorded")
    )
    return requests.join(per_device, "device_id", "left")
