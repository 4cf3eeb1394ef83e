"""Start-up job: the threshold profile snapshot.

The lookup runs once, before any reading is scored.  Its replies, the
accepted profiles and the refused devices are saved as tables; scoring only
ever reads the saved profile snapshot, so the maintenance system is never
asked again per micro-batch.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vibralert.operators.profiles import accepted_profiles, grade_profiles, refused_devices
from vibralert.schemas import PROFILE_SCHEMA
from vibralert.sinks.tables import write_table


@dataclass(frozen=True)
class ProfileSnapshot:
    """Saved outputs of one bootstrap run."""

    replies_path: object
    profiles_path: str
    rejects_path: object
    profile_rows: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "ProfileSnapshot":
        """A snapshot saved under ``folder`` (profiles, and replies and refusals
        when they were kept)."""
        folder = folder.rstrip("/")
        rows = spark.read.schema(PROFILE_SCHEMA).parquet(f"{folder}/profiles").count()
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()

        def present(name):
            path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
            return f"{folder}/{name}" if path.getFileSystem(conf).exists(path) else None

        return cls(present("threshold_lookup"), f"{folder}/profiles", present("profile_rejects"), rows)

    def profiles(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(PROFILE_SCHEMA).parquet(self.profiles_path)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.rejects_path)

    def replies(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.replies_path)


def save_profile_snapshot(spark: SparkSession, lookup: DataFrame, work_dir: str) -> ProfileSnapshot:
    """Save the lookup replies, then derive and save profiles and refusals.

    The replies are written first so the profile and refusal tables are both
    computed from the same saved answers, and a rerun over the same replies
    writes the same snapshot.  The graded registry (one row per device) is
    cached between the two writes.
    """
    replies_path = write_table(lookup, f"{work_dir}/threshold_lookup")
    saved = spark.read.parquet(replies_path)
    graded = grade_profiles(saved).cache()
    try:
        profiles_path = write_table(accepted_profiles(graded), f"{work_dir}/profiles")
        rejects_path = write_table(refused_devices(graded), f"{work_dir}/profile_rejects")
        rows = accepted_profiles(graded).count()
    finally:
        graded.unpersist()
    return ProfileSnapshot(replies_path, profiles_path, rejects_path, rows)


def save_profiles_only(spark: SparkSession, lookup: DataFrame, work_dir: str) -> ProfileSnapshot:
    """Save just the accepted profiles, for jobs that only grade readings.

    The lookup is read straight from its inputs; replies and refusals are
    not kept (``save_profile_snapshot`` keeps them).
    """
    graded = grade_profiles(lookup).cache()
    try:
        profiles_path = write_table(accepted_profiles(graded), f"{work_dir}/profiles")
        rows = accepted_profiles(graded).count()
    finally:
        graded.unpersist()
    return ProfileSnapshot(None, profiles_path, None, rows)
