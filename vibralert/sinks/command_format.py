"""Device commands as a Spark output format.

``outbox.write.format("command-spool").option("path", folder)`` hands commands over
to the process that owns the device hub connection.  Each task writes a file of its
own.  Only when all have succeeded, a commit file lists them, so readers that go by
the commit files get every command of a write or none; a failed task aborts the write.

A hub with a client of its own is added as a subclass of ``CommandFormat`` that
names its format and opens a sender (see ``sinks.delivery.deliver_commands``).
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from vibralert.sinks.delivery import SpoolSender
from vibralert.sinks.spool import SpoolFile
from vibralert.workers import ship_library


@dataclass
class Sent(WriterCommitMessage):
    """What one task has sent: how many commands, and what its sender names as their receipt."""

    commands: int
    receipt: object


class CommandWriter(DataSourceWriter):
    def __init__(self, target: "CommandFormat"):
        self.target = target

    def write(self, rows: Iterator[Row]) -> Sent:
        sender, sent = None, 0
        try:
            for row in rows:
                sender = sender or self.target.open_sender()
                sender.send(row["device"], row["body"], row["message_id"], row["correlation_id"])
                sent += 1
        finally:
            if sender is not None:
                sender.close()
        return Sent(sent, getattr(sender, "receipt", None))

    def commit(self, messages: list) -> None:
        self.target.sent([message for message in messages if message and message.commands])

    def abort(self, messages: list) -> None:
        self.target.failed([message for message in messages if message and message.commands])


class CommandFormat(DataSource):
    """A write-only format for rows of the command outbox."""

    def writer(self, schema, overwrite: bool) -> CommandWriter:
        return CommandWriter(self)

    def open_sender(self):
        raise NotImplementedError

    def sent(self, tasks: list) -> None:
        """All tasks of a write have succeeded."""

    def failed(self, tasks: list) -> None:
        """A task has failed; ``tasks`` are those that had sent their commands by then."""


class CommandSpool(CommandFormat):
    """Commands as JSON lines in the folder ``path``; files in ``path/commits`` list the valid ones."""

    @classmethod
    def name(cls) -> str:
        return "command-spool"

    def open_sender(self) -> SpoolSender:
        return SpoolSender(f"{self.options['path'].rstrip('/')}/commands")

    def sent(self, tasks: list) -> None:
        commits = SpoolFile(f"{self.options['path'].rstrip('/')}/commits")
        for task in tasks:
            commits.write({"file": task.receipt, "commands": task.commands})
        commits.close()


def register_formats(spark: SparkSession, *more: type) -> None:
    """Make ``command-spool`` and further ``CommandFormat`` classes known to the session."""
    ship_library(spark)
    for source in (CommandSpool, *more):
        spark.dataSource.register(source)
