"""Condition monitoring for vibration sensors on Spark.

Readings of three angular (gyro) and three linear (acc) axes arrive as JSON
messages.  Each reading is decoded, validated, matched with its device's
threshold profile (a baseline and two alert limits per axis) and graded 0, 1
or 2 by how far it deviates.  Every valid reading is forwarded to a dashboard
feed; graded breaches become device commands, maintenance-system alert posts
and audit rows.  The same DataFrame transforms serve batch tables and
Structured Streaming micro-batches.

Where to start:

``vibralert.plans.batch``      every batch job as a function of (spark, folder)
``vibralert.plans.replay``     the streaming and delivery jobs over stored tables
``vibralert.streaming``        the fan-out writer and stream starters for Kafka
``vibralert.operators``        the DataFrame transforms the jobs are built from
``python -m vibralert``        backfill, bootstrap and monitor from the command line
"""

from vibralert.schemas import AXES

__all__ = ["AXES"]
