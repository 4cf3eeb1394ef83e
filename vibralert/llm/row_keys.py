"""Identity of rows whose ids may be null or repeated, and staged tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vibralert.workspace import new_work_dir


def row_key(*columns: Column) -> Column:
    """A 128-bit key of a row's content: equal rows share it, null is a value like any other."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(11), *columns).alias("b"))


def staged(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written once to the shared folder and read back, so later steps don't compute it again."""
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
