"""Fleet reports against plain Python, and the shared-profile stream against its batch job."""

import math
import re
from collections import Counter
from datetime import timedelta

import pytest
from vibralert.plans import batch, replay
from vibralert.sources import tables


def device_form(text):
    return re.sub(r"[:\-\s]", "", text).upper()


def at_share(number, values, share, slack=1e-4):
    below, above = sum(v < number for v in values), sum(v > number for v in values)
    return below <= (share + slack) * len(values) and above <= (1 - share + slack) * len(values)


def test_shared_profile_stream_equals_the_batch_alerts(spark, sf001):
    audit = replay.shared_profile_stream(spark, sf001)
    keys = [*batch.READING_KEYS, "level", "alert_id"]
    assert audit.where("diagnostic is null or log_line is null").count() == 0
    streamed = Counter(tuple(r) for r in audit.select(*keys).collect())
    assert streamed and streamed == Counter(tuple(r) for r in batch.shared_profile_alerts(spark, sf001).select(*keys).collect())


def test_shared_profile_stream_needs_the_launch_profile(spark, sf0001):
    with pytest.raises(ValueError):
        replay.shared_profile_stream(spark, sf0001, launch_device="no such device")
