"""Stored input tables of a monitoring deployment.

A folder holds one Parquet dataset per table: ``sensor_messages`` (message
records as the message source delivers them), ``hub_envelopes`` (wrapped
reading lines), ``devices`` (the registry export) and ``threshold_replies``
(recorded replies of the maintenance system).
"""

from pyspark.sql import DataFrame, SparkSession

from vibralert.schemas import MESSAGE_SCHEMA
from vibralert.sinks.tables import is_folder


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_files(spark: SparkSession, folder: str, name: str) -> dict:
    """Where a file stream finds a table's files: ``folder`` and ``file_glob``.

    A table is one Parquet file or, once it has grown, a folder of them.
    """
    path = table_path(folder, name)
    if is_folder(spark, path):
        return {"folder": path, "file_glob": "*"}
    return {"folder": folder, "file_glob": f"{name}.parquet"}


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored message records with the message source's fixed schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(folder, "sensor_messages"))


def envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "hub_envelopes"))


def devices(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "devices"))


def threshold_replies(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "threshold_replies"))


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input over the cluster's cores when it arrives in fewer
    partitions than there are cores.

    Parquet splits a file only at row-group boundaries, so a small archive of
    one large row group would otherwise be decoded by a single task.  Large
    inputs already have at least as many splits as cores and pass through
    untouched, without a shuffle, and so does every stream: its source says how
    many partitions a micro-batch has.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
