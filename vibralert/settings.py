"""Session settings suited to monitoring jobs on a large cluster.

Applied by the command line only where the cluster has not set them, so a
deployment's own configuration always wins.
"""

from pyspark.sql import SparkSession

RECOMMENDED = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed join
    # partitions (a hot device in the shuffle-join fallback), and switch joins
    # to broadcast when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Input splits of 256 MB keep decode tasks long enough to amortise start-up
    # and small enough to stay in memory with the parsed struct.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Times are handled as text; pin the zone used for broker timestamps.
    "spark.sql.session.timeZone": "UTC",
    # Arrow batches for the lookup's mapInPandas.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
}


def apply_recommended(spark: SparkSession) -> dict:
    """Set each recommended value the session does not set yet; returns what changed."""
    changed = {}
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
            changed[key] = value
    return changed
