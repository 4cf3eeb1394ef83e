"""Destination tables.

Batch runs replace a table as a whole; stream micro-batches replace only
their own ``batch_id=<n>`` partition, so a replayed micro-batch rewrites its
rows instead of adding copies.  A folder is only ever replaced when it holds
nothing but a table Spark wrote (part files, commit markers, batch
partitions); anything else there is refused, never deleted.
"""

import fnmatch
import math
import uuid

from pyspark.sql import DataFrame, SparkSession

# Entry names a Spark-written Parquet table folder may contain.
TABLE_ENTRY_PATTERNS = ("part-*", ".part-*", "_SUCCESS", "._SUCCESS.crc", "_committed_*",
                        "_started_*", "batch_id=*", "_temporary")

# Rows of one file of a micro-batch, and the size that compaction aims at.
ROWS_PER_FILE = 1_000_000
TARGET_SIZE = 128 * 1024 * 1024

# Folders of a table that hold its merged copies and the markers of ``compact_table``.
MERGED, MARKERS = "_merged", "_live"


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its own terms."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _located(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def folder_entries(spark: SparkSession, path: str):
    """Names in folder ``path``, or None when it does not exist."""
    fs, hpath = _located(spark, path)
    if not fs.exists(hpath):
        return None
    if not fs.getFileStatus(hpath).isDirectory():
        return [hpath.getName()]
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is absent or holds only a Spark-written table."""
    names = folder_entries(spark, path)
    if names is None:
        return
    strangers = [n for n in names if not any(fnmatch.fnmatch(n, p) for p in TABLE_ENTRY_PATTERNS)]
    if strangers:
        raise ValueError(
            f"refusing to replace {path}: it holds {strangers[:3]}, not a table written here"
        )


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet at ``path``, replacing an earlier table there."""
    check_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return path


def write_batch(df: DataFrame, path: str, batch_id: int, rows=None) -> str:
    """Write one micro-batch's rows under ``path/batch_id=<n>``, replacing only them.

    With ``rows``, their number, they go into as few files as that needs.  A batch
    that ``compact_table`` has merged can't be written again.
    """
    path = path.rstrip("/")
    merged_to, _ = _merged(df.sparkSession, path)
    if batch_id <= merged_to:
        raise ValueError(f"{path} is merged up to batch {merged_to}, so batch {batch_id} can't be replaced; "
                         "a stream with a new checkpoint needs a new folder")
    target = f"{path}/batch_id={int(batch_id)}"
    check_replaceable(df.sparkSession, target)
    if rows is not None:
        # Only writing goes to so few tasks; with coalesce, they would also work out the rows.
        df = df.repartition(max(1, math.ceil(rows / ROWS_PER_FILE)))
    df.write.mode("overwrite").parquet(target)
    return target


def _merged(spark: SparkSession, path: str):
    """The last batch that a merged copy of the table holds, and the copy's folder; (-1, None) without one."""
    markers = folder_entries(spark, f"{path}/{MARKERS}") or []
    if not markers:
        return -1, None
    batch, folder = max((int(name.split("-")[0]), name.split("-")[1]) for name in markers if not name.startswith("."))
    return batch, f"{path}/{MERGED}/{folder}"


def live_folders(spark: SparkSession, path: str) -> list:
    """The folders whose files make up a destination table: a merged copy, then later micro-batches in order."""
    path = path.rstrip("/")
    merged_to, copy = _merged(spark, path)
    names = folder_entries(spark, path) or []
    batches = sorted(int(name.split("=")[1]) for name in names if name.startswith("batch_id="))
    later = [f"{path}/batch_id={batch}" for batch in batches if batch > merged_to]
    return ([copy] if copy else []) + later or [path]


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a destination table, without its split into micro-batches."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*live_folders(spark, path))


def _size(spark: SparkSession, folders) -> int:
    return sum(fs.getContentSummary(hpath).getLength() for fs, hpath in (_located(spark, folder) for folder in folders))


def compact_table(spark: SparkSession, path: str, target_size: int = TARGET_SIZE) -> dict:
    """Merge the files of a table's micro-batches; returns ``rows``, ``files_before`` and ``files_after``.

    The newest micro-batch stays as it is, since a stream may write it again after a
    failure; older ones are done with.  The table holds the same rows at any moment.  A run
    that is killed before its marker exists leaves nothing but an unused copy, so it can
    simply be started again, and a run that finds nothing to merge changes nothing.
    """
    path = path.rstrip("/")
    folders = live_folders(spark, path)
    table = read_table(spark, path)
    before = len(table.inputFiles())
    done = folders[:-1]
    size = _size(spark, done) if done else 0
    if done and len(spark.read.parquet(*done).inputFiles()) > math.ceil(size / target_size):
        files = max(1, math.ceil(size / target_size))
        while True:
            copy = uuid.uuid4().hex
            spark.read.parquet(*done).coalesce(files).write.parquet(f"{path}/{MERGED}/{copy}")
            # Many small files hold more overhead than rows; then fewer files do than their size suggested.
            fewer = max(1, math.ceil(_size(spark, [f"{path}/{MERGED}/{copy}"]) / target_size))
            if files <= fewer + 1:
                break
            files = fewer
        newest = int(folders[-1].rsplit("=", 1)[1])
        fs, marker = _located(spark, f"{path}/{MARKERS}/{newest - 1}-{copy}")
        fs.create(marker, False).close()
    table = read_table(spark, path)
    return {"rows": table.count(), "files_before": before, "files_after": len(table.inputFiles())}


def publish_to_kafka(records: DataFrame, topic: str, options: dict) -> None:
    """Publish ``key, value`` text records to a Kafka topic as UTF-8 bytes.

    ``options`` carries ``kafka.bootstrap.servers`` and any ``kafka.*``
    security settings (for example SASL_SSL with PLAIN credentials supplied by
    the caller).  The write fails as a whole when the producer reports an
    error.
    """
    binary = records.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value")
    binary.write.format("kafka").options(**options).option("topic", topic).save()
