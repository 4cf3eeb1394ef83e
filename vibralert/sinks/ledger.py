"""Delivery with a lasting log, so that a run after a failure sends only what is missing.

The log is a table of attempts: one row for each call, written after it ended, with
its error if it failed.  What it lists without an error has been acknowledged and
isn't sent to that destination again.  What is missing is saved once, in slices, and
each slice's attempts are saved before the next begins, which bounds what is
repeated when a run is killed.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vibralert.sources.maintenance import MaintenanceSession
from vibralert.workers import ship_library
from vibralert.workspace import new_work_dir

ATTEMPTS = "destination string, alert_id string, error string, attempted_at timestamp"

# Alerts of one slice.
SLICE = 100_000


class CommandCalls:
    """Sends outbox commands through a sender (see ``sinks.delivery.deliver_commands``)."""

    def __init__(self, sender):
        self.sender = sender

    def send(self, row) -> None:
        self.sender.send(row.device, row.body, row.message_id, row.correlation_id)

    def close(self) -> None:
        self.sender.close()


class PostCalls:
    """Posts outbox alerts in a maintenance-system session; any status outside 2xx is a failure."""

    def __init__(self, transport, url: str, user: str, password: str):
        self.session = MaintenanceSession(transport, url, user, password)
        self.session.handshake()

    def send(self, row) -> None:
        replies = self.session.post(row.body)
        status = replies[0].status if replies else 0
        if not 200 <= status < 300:
            raise RuntimeError(f"refused with status {status}")

    def close(self) -> None:
        self.session.close()


def attempts(spark: SparkSession, ledger: str) -> DataFrame:
    """All calls so far; empty before the first."""
    try:
        return spark.read.schema(ATTEMPTS).parquet(ledger)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ATTEMPTS)


def acknowledged(spark: SparkSession, ledger: str) -> DataFrame:
    """(``destination``, ``alert_id``) of every call that succeeded."""
    return attempts(spark, ledger).where("error is null").select("destination", "alert_id").distinct()


def _attempted(destination: str, open_calls):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        calls = error = None
        try:
            for frame in frames:
                done = []
                for row in frame.itertuples(index=False):
                    if error:  # the system is in trouble: leave the rest for the next run
                        break
                    try:
                        calls = calls or open_calls()
                        calls.send(row)
                    except Exception as failure:
                        error = f"{type(failure).__name__}: {failure}"
                    done.append((destination, row.alert_id, error, pd.Timestamp.now("UTC")))
                yield pd.DataFrame(done, columns=["destination", "alert_id", "error", "attempted_at"])
        finally:
            if calls is not None:
                calls.close()

    return run


def deliver_missing(outbox: DataFrame, ledger: str, destination: str, open_calls, tasks=None) -> None:
    """Send each alert of ``outbox`` that ``ledger`` doesn't list as acknowledged by ``destination``.

    ``open_calls()`` returns an object with ``send(row)``, which raises on failure, and
    ``close()``; each task with rows opens one.  Rows equal in ``alert_id`` are repeats, one of
    which is sent.  The first failure ends its task's sends and, once the slice's
    attempts are saved, the run.  ``tasks`` is the number of tasks that send at once.
    """
    spark = outbox.sparkSession
    ship_library(spark)
    columns = F.struct(*[name for name in outbox.columns if name != "alert_id"])
    single = outbox.groupBy("alert_id").agg(F.min(columns).alias("row")).select("alert_id", "row.*")
    known = acknowledged(spark, ledger).where(F.col("destination") == destination)
    work = new_work_dir(spark, "missing")
    single.join(known, "alert_id", "left_anti").write.parquet(f"{work}/all")
    missing = spark.read.schema(single.schema).parquet(f"{work}/all")
    slices = missing.count() // SLICE + 1
    if slices > 1:
        number = F.pmod(F.xxhash64("alert_id"), F.lit(slices)).alias("slice")
        missing.select("*", number).repartition(slices, "slice").write.partitionBy("slice").parquet(f"{work}/slices")
        missing = spark.read.parquet(f"{work}/slices")
    for number in range(slices):
        # Each slice is read by itself, so a long outbox isn't gone through again for each of them.
        some = missing.where(F.col("slice") == number).drop("slice") if slices > 1 else missing
        some = some.repartition(int(tasks or spark.sparkContext.defaultParallelism), "alert_id")
        failure = F.when(F.col("error").isNotNull(), F.struct("attempted_at", "alert_id", "error"))
        seen = Observation()
        calls = some.mapInPandas(_attempted(destination, open_calls), ATTEMPTS).observe(seen, F.max(failure).alias("last"))
        calls.write.mode("append").parquet(ledger)
        last = seen.get.get("last")
        if last:
            raise RuntimeError(f"{destination} not delivered: alert {last['alert_id']}, {last['error']}")
