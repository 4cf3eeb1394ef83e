import random
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from vibralert.operators.episodes import _leads_to, alert_episodes

START = datetime(2026, 3, 1, 22, tzinfo=timezone.utc)


def walked(rows, open_after, close_after):
    """The episodes of some readings, step by step."""
    steps = {}
    for device, taken, level in rows:
        if taken is not None and level is not None:
            steps.setdefault(device, {}).setdefault(taken, []).append(level)
    out = set()
    for device, times in steps.items():
        current, breaches, calm = None, [], 0
        for taken, level in sorted((t, max(levels)) for t, levels in times.items()):
            if level:
                breaches, calm = [*breaches, (taken, level)], 0
                if current is None and len(breaches) >= open_after:
                    current = breaches = breaches[-open_after:]
            else:
                calm += 1
                if current is None:
                    breaches = []
                elif calm == close_after:
                    out.add((device, breaches[0][0], breaches[-1][0], len(breaches), max(l for _, l in breaches), False))
                    current, breaches = None, []
        if current is not None:
            out.add((device, breaches[0][0], breaches[-1][0], len(breaches), max(l for _, l in breaches), True))
    return out


@pytest.mark.parametrize("open_after, close_after", [(3, 5), (1, 1), (4, 2)])
def test_episodes_equal_a_step_by_step_walk(spark, open_after, close_after):
    draw = random.Random(open_after)
    rows = [("a", None, 2), ("a", START, None), ("never", START, 1)]
    for device, chance in (("a", 0.5), ("b", 0.8), ("A", 0.2), ("", 0.6)):
        level = 0
        for step in range(150):  # half an hour apart, so many days begin within an episode or just before one
            level = draw.choice([0, 1, 2, 1]) if draw.random() < chance else level
            rows += [(device, START + timedelta(minutes=30 * step), level)] * draw.choice([1, 1, 2])
            if draw.random() < 0.1:
                rows.append((device, START + timedelta(minutes=30 * step), draw.randrange(3)))
    draw.shuffle(rows)
    graded = spark.createDataFrame(rows, "deviceId string, taken timestamp, level int")
    found = alert_episodes(graded, open_after, close_after).collect()
    utc = lambda t: t.astimezone(timezone.utc)
    assert {(r.deviceId, utc(r.started), utc(r.last_breach), r.breaches, r.peak, r.ongoing) for r in found} == walked(rows, open_after, close_after)
    assert len(found) == len(walked(rows, open_after, close_after)) > 3


def test_many_devices_share_a_call():
    steps = pd.DataFrame({"deviceId": ["b", "a", "a"], "day": [0, 1, 0], "taken": [5, 9, 3], "level": [1, 0, 2]})
    found = _leads_to(2, 1)(steps)
    assert found.to_numpy().tolist() == [["a", 0, [1, 2, 2], [3], [2]], ["a", 1, [0, 0, 0], [9], [0]], ["b", 0, [1, 2, 2], [5], [1]]]


def test_no_readings(spark):
    assert alert_episodes(spark.createDataFrame([], "deviceId string, taken timestamp, level int")).count() == 0
    with pytest.raises(ValueError):
        alert_episodes(spark.createDataFrame([], "deviceId string, taken timestamp, level int"), open_after=0)
