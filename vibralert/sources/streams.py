"""Message streams.

In production readings come from a Kafka topic (``source="kafka"``); the
Kafka source already yields the fixed record schema.  A folder of Parquet
files holding records of the same schema (an archive, or a landing folder
filled by a connector) can be replayed as a stream with ``source="files"``.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibralert.schemas import MESSAGE_SCHEMA

STARTING_POSITIONS = ("earliest", "latest")

# Without this option, the file source passes over files a week older than the newest.
ANY_AGE = "36500d"


def _topic_list(topics) -> list:
    if isinstance(topics, str):
        topics = topics.split(",")
    return [t for t in topics if t != ""]


def kafka_source_options(brokers: str, topics, starting: str = "latest",
                         fail_on_data_loss: bool = False, max_per_trigger=None,
                         options=None, min_partitions=None, group_id_prefix=None) -> dict:
    """Options of the Kafka source for a subscription.

    Readings are keyed by device, so a hot device fills one topic partition;
    ``min_partitions`` (for example the cluster's core count) lets Spark split
    large offset ranges of one topic partition over several tasks, and
    ``max_per_trigger`` bounds the records of one micro-batch.

    ``startingOffsets`` takes effect only for a query without a checkpoint;
    afterwards the checkpoint decides where reading resumes.  Consumer
    settings go under the ``kafka.`` prefix, e.g. ``kafka.security.protocol``,
    ``kafka.sasl.mechanism`` and ``kafka.sasl.jaas.config`` for an
    authenticated cluster; ``groupIdPrefix`` names the consumer group.
    """
    if starting not in STARTING_POSITIONS:
        raise ValueError(f"starting must be one of {STARTING_POSITIONS}, not {starting!r}")
    wanted = _topic_list(topics)
    if not brokers or not wanted:
        raise ValueError("brokers and at least one topic are required")
    out = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(wanted),
        "startingOffsets": starting,
        "failOnDataLoss": str(bool(fail_on_data_loss)).lower(),
    }
    if max_per_trigger:
        out["maxOffsetsPerTrigger"] = str(int(max_per_trigger))
    if min_partitions:
        out["minPartitions"] = str(int(min_partitions))
    if group_id_prefix:
        out["groupIdPrefix"] = group_id_prefix
    out.update(options or {})
    return out


def _backlog(records: DataFrame, checkpoint: str) -> list:
    """Files that the folder held when the stream first started.

    Their paths are saved beside ``checkpoint`` at that start and read again at
    every later one, so it doesn't matter how old an arriving file is or what
    it is called.
    """
    spark = records.sparkSession
    note = f"{checkpoint.rstrip('/')}-backlog"
    try:
        return [row["file"] for row in spark.read.schema("file string").parquet(note).collect()]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    records.select(F.col("_metadata.file_path").alias("file")).distinct().coalesce(1).write.parquet(note)
    return _backlog(records, checkpoint)


def message_stream(
    spark: SparkSession,
    topics="sensor_raw",
    starting: str = "latest",
    source: str = "kafka",
    brokers=None,
    folder=None,
    file_glob="*.parquet",
    fail_on_data_loss: bool = False,
    max_per_trigger=None,
    options=None,
    min_partitions=None,
    checkpoint=None,
) -> DataFrame:
    """A stream of message records of the listed topics (exact names).

    ``starting`` is ``earliest`` or ``latest``.  With Kafka it maps to
    ``startingOffsets``; ``fail_on_data_loss=False`` carries on past offsets
    that were deleted before they were read.  ``options`` passes further
    source options, e.g. ``kafka.security.protocol`` and ``kafka.sasl.*`` for
    an authenticated cluster.  A file replay has no positions, so ``latest``
    there skips the files that were in the folder when the stream first started.
    It needs ``checkpoint``, the folder of the query's checkpoint: these files are
    listed beside it, and every other file is read, whenever it was written and
    also if it arrives while the stream is stopped.  ``min_partitions`` spreads each
    micro-batch of a file replay over so many tasks.
    """
    if starting not in STARTING_POSITIONS:
        raise ValueError(f"starting must be one of {STARTING_POSITIONS}, not {starting!r}")
    wanted = _topic_list(topics)
    if not wanted:
        raise ValueError("no topic to subscribe to")
    if source == "kafka":
        opts = kafka_source_options(brokers, wanted, starting, fail_on_data_loss,
                                    max_per_trigger, options, min_partitions)
        stream = spark.readStream.format("kafka").options(**opts).load()
    elif source == "files":
        if not folder:
            raise ValueError("folder is required for the files source")
        given = {"pathGlobFilter": file_glob, "maxFileAge": ANY_AGE, **(options or {})}
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**given)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_per_trigger))
        stream = reader.parquet(folder)
        if starting == "latest":
            if not checkpoint:
                raise ValueError("a file replay from the latest position needs the query's checkpoint")
            present = spark.read.schema(MESSAGE_SCHEMA).options(**given).parquet(folder)
            # A condition on the path keeps these files from being opened at all.
            stream = stream.where(~F.col("_metadata.file_path").isin(_backlog(present, checkpoint)))
        if min_partitions:
            # By position, since dealing rows out in turn sorts them first.
            stream = stream.repartition(int(min_partitions), "partition", "offset")
    else:
        raise ValueError(f"unknown source {source!r}")
    return stream.where(F.col("topic").isin(wanted))


def line_stream(spark: SparkSession, folder: str, file_glob="*", fmt: str = "text",
                max_per_trigger=None) -> DataFrame:
    """A stream of text lines, one per row in column ``value``.

    ``fmt="text"`` reads plain text files; ``fmt="parquet"`` reads Parquet
    files whose ``value`` column holds the lines.
    """
    reader = spark.readStream.option("pathGlobFilter", file_glob)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_per_trigger))
    if fmt == "text":
        return reader.text(folder)
    if fmt == "parquet":
        return reader.schema("value string").parquet(folder).select("value")
    raise ValueError(f"unknown line format {fmt!r}")
