"""Text forms of values, as the JVM prints them."""

from pyspark.sql import Column


def double_text(value: Column) -> Column:
    """A double in the JVM's standard text form (``0.0``, ``128.25``, ``1.0E-4``,
    ``1.0E7``, ``NaN``, ``Infinity``); Spark's string cast produces exactly it."""
    return value.cast("string")
