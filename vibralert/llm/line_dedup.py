"""Dropping lines that many documents share (licence notes, menus, banners).

Lines are compared by a key: white space at both ends removed, A-Z in lower
case.  An index of line keys is kept as levelled sorted runs.  Each batch of
documents adds one run at level 0, a table sorted by key with the number of the
batch's documents that hold it; when a level has ``FANOUT`` runs they are
merged into one run of the next level, so n batches leave about log(n) runs and
each key is rewritten as rarely.  The lines of a text are merge-anti-joined
with the runs: what finds no frequent key there stays.  The runs are saved, so a
later batch can be checked against all earlier ones without reading these again.

Keys are 128-bit hashes; the texts themselves are shuffled once, to join each
with the places of its remaining lines.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vibralert.llm.row_keys import row_key, staged
from vibralert.sinks.tables import folder_entries
from vibralert.sources.tables import table_path
from vibralert.workspace import new_work_dir

#: Runs of one level that are merged into one of the next.
FANOUT = 4
#: Batches that a stored table without arrival times is added in.
BATCHES = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE_SPACE = " \t\n\x0b\f\r"


def lines_of(text: Column) -> Column:
    """The lines of a text, split at line feeds; null or empty: one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """128-bit hash of a line without outer white space and A-Z case; null for a blank line."""
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    key = F.translate(trimmed, UPPER, LOWER)
    return F.when(trimmed != "", row_key(key))


def _span(name: str) -> tuple:
    """Level, first and last batch of a run, and its name."""
    return (*map(int, name.split("-")[1:4]), name)


class LineIndex:
    """Levelled sorted runs of (key, number of documents) under one shared folder.

    A run's name tells the first and last batch in it, so a saved index can be opened
    again: runs that a merged one covers are left out, and so is one whose writing broke off.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_work_dir(spark, "line-index")
        names = [name for name in folder_entries(spark, self.folder) or [] if name.startswith("run-")]
        whole = [_span(name) for name in names if "_SUCCESS" in folder_entries(spark, f"{self.folder}/{name}")]
        covers = lambda wide, run: wide[0] > run[0] and wide[1] <= run[1] and run[2] <= wide[2]
        live = [run for run in whole if not any(covers(wide, run) for wide in whole)]
        self.levels: list[list[tuple]] = [[] for _ in range(1 + max((run[0] for run in live), default=-1))]
        for run in sorted(live):
            self.levels[run[0]].append(run)
        self.batches = 1 + max((run[2] for run in live), default=-1)

    def _write(self, counts: DataFrame, level: int, first: int, last: int) -> None:
        name = f"run-{level}-{first}-{last}-{uuid.uuid4().hex}"
        counts.sortWithinPartitions("key").write.parquet(f"{self.folder}/{name}")
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(_span(name))

    def _merged(self, runs: list[tuple]) -> DataFrame:
        stored = self.spark.read.schema("key struct<a: long, b: long>, documents long").parquet(*(f"{self.folder}/{name}" for *_, name in runs))
        return stored.groupBy("key").agg(F.sum("documents").alias("documents"))

    def add(self, keys: DataFrame) -> None:
        """Add a batch; ``keys`` has one row per document with its line keys in ``keys``."""
        each = keys.select(F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
        self._write(each.groupBy("key").agg(F.count(F.lit(1)).alias("documents")), 0, self.batches, self.batches)
        self.batches += 1
        level = 0
        while len(self.levels[level]) >= FANOUT:
            runs, self.levels[level] = self.levels[level], []
            self._write(self._merged(runs), level + 1, runs[0][1], runs[-1][2])
            level += 1

    def frequent(self, min_documents: int) -> DataFrame:
        """Keys that at least ``min_documents`` documents of all batches hold."""
        runs = reduce(list.__add__, self.levels, [])
        return self._merged(runs).where(F.col("documents") >= min_documents).select("key")


def drop_known_lines(documents: DataFrame, index: LineIndex, min_documents: int = 10) -> DataFrame:
    """A new batch without the lines that it and all batches before it share; its own lines are added to ``index``.

    Results are those of ``drop_shared_lines``, with documents of earlier batches counted too.
    """
    hashed = _hashed(documents)
    index.add(hashed)
    return _without(documents, hashed, index.frequent(min_documents))


def _row_of(documents: DataFrame) -> Column:
    return row_key(*(F.col(name) for name in ("doc_id", "text") if name in documents.columns))


def _hashed(documents: DataFrame) -> DataFrame:
    """The line keys of every row, saved."""
    keys = F.transform(lines_of(F.col("text")), line_key)
    return staged(documents.select(_row_of(documents).alias("row"), keys.alias("keys")), "line-keys")


def _without(documents: DataFrame, hashed: DataFrame, shared: DataFrame) -> DataFrame:
    """``documents`` without the lines whose key is in ``shared``."""
    # A blank line has no key; its row's key stands in, which spreads blank lines and is in no run.
    lines = hashed.select("row", F.posexplode("keys").alias("place", "key")).withColumn("key", F.coalesce("key", "row"))
    # Read from a table, the frequent keys are shuffled like the lines, so adaptive execution can split a hot line.
    frequent = staged(shared, "shared-lines")
    staying = lines.join(frequent.hint("merge"), "key", "left_anti")
    places = staying.groupBy("row").agg(F.sort_array(F.collect_set("place")).alias("places"))

    names = [name for name in documents.columns if name not in ("n_lines", "n_dropped")]
    given = documents.select(F.struct(*(F.col(f"`{name}`") for name in names)).alias("document"), _row_of(documents).alias("row"))
    # The array of one element binds the split text once, not once for each remaining line.
    result = F.transform(
        F.array(lines_of(F.col("document.text"))),
        lambda parts: F.struct(
            F.size(parts).cast("long").alias("n_lines"),
            F.array_join(F.transform(F.coalesce("places", F.array().cast("array<int>")), lambda p: F.get(parts, p)), "\n").alias("text"),
        ),
    )[0]
    joined = given.join(places, "row", "left").withColumn("kept", result)
    columns = [F.col("kept.text") if name == "text" else F.col("document")[name].alias(name) for name in names]
    dropped = F.col("kept.n_lines") - F.coalesce(F.size("places"), F.lit(0))
    return joined.select(*columns, F.col("kept.n_lines"), dropped.alias("n_dropped"))


def drop_shared_lines(documents: DataFrame, min_documents: int = 10, batches: int = BATCHES) -> DataFrame:
    """``documents`` without the lines whose key at least ``min_documents`` rows hold.

    ``text`` gets the remaining lines, joined by line feeds, and two columns are
    added: ``n_lines`` (before dropping) and ``n_dropped``; input columns of these
    names are replaced.  Blank lines stay.  A null text is one empty line and
    becomes an empty text.  Repeated rows count as separate documents.
    """
    hashed = _hashed(documents)
    index = LineIndex(documents.sparkSession)
    for batch in range(batches):
        index.add(hashed.where(F.pmod("row.a", F.lit(batches)) == batch))
    return _without(documents, hashed, index.frequent(min_documents))


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: lines before dropping, lines dropped and the SHA-256 of what stays."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return drop_shared_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
