"""The outlook reports against numpy and plain Python over the stored readings."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np

from tests.test_time import python_device_time
from vibralert.plans import batch, outlook
from vibralert.schemas import AXES
from vibralert.sources import tables

DAY = 86_400


def test_joint_outliers_equal_numpy(spark, sf001):
    readings = defaultdict(list)
    for row in batch.severity_per_device(spark, sf001, also=AXES).collect():
        if all(math.isfinite(row[axis]) for axis in AXES):
            readings[row.deviceId].append(row)
    wanted = {}
    for rows in readings.values():
        values = np.array([[row[axis] for axis in AXES] for row in rows])
        if len(rows) < 2 or (values == values[0]).all(axis=0).any() or not np.linalg.det(np.corrcoef(values.T)) >= 1e-9:
            continue
        off = values - values.mean(axis=0)
        distances = np.einsum("ij,jk,ik->i", off, np.linalg.inv(np.cov(values.T)), off)
        wanted |= {(row.partition, row.offset): d for row, d in zip(rows, distances) if not row.level and d > outlook.UNUSUAL}
    found = outlook.joint_outliers(spark, sf001).collect()
    assert {(row.partition, row.offset) for row in found} == set(wanted) and len(wanted) > 10
    assert all(math.isclose(row.distance, wanted[row.partition, row.offset], rel_tol=1e-6) for row in found)


def test_forecast_equals_least_squares(spark, sf001):
    profiles = {row.deviceId: row for row in batch.threshold_profiles(spark, sf001).collect()}
    stored = tables.messages(spark, sf001)
    now = max(row.timestamp for row in stored.select("timestamp").collect())
    times = stored.where("topic = 'sensor_raw'").select("partition", "offset", "timestamp").distinct()
    first = {}
    for row in batch.valid_readings(spark, sf001).join(times, ["partition", "offset"]).collect():
        key = (row.deviceId, row.msgID, row.utcTime, *(str(row[axis]) for axis in AXES))
        if key not in first or row.timestamp < first[key].timestamp:
            first[key] = row
    points = defaultdict(list)
    for row in first.values():
        for axis in AXES if row.deviceId in profiles else ():
            apart = abs(row[axis] - profiles[row.deviceId][f"baseline_{axis}"])
            if math.isfinite(apart):
                points[row.deviceId, axis].append(((row.timestamp - now).total_seconds() / DAY, apart))
    wanted = {}
    for (device, axis), pairs in points.items():
        days, apart = np.array(pairs).T
        if days.max() - days.min() < 1:
            continue
        slope, trend = np.polyfit(days, apart, 1)
        ahead = []
        for limit in (profiles[device][f"limit{n}_{axis}"] for n in (1, 2)):
            reached = (limit - trend) / slope if slope > 0 else math.inf
            ahead.append(0.0 if trend >= limit else reached if reached <= 30 else None)
        if ahead != [None, None]:
            wanted[device, axis] = (trend, *ahead)
    found = {(row.deviceId, row.axis): row[2:] for row in outlook.limit_forecast(spark, sf001).collect()}
    assert set(found) == set(wanted) and wanted
    for key, values in found.items():
        assert all(a is b or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6) for a, b in zip(values, wanted[key]))


def test_site_incidents_equal_a_sweep(spark, sf001):
    hold = timedelta(minutes=10)
    sites = defaultdict(set)
    for row in tables.devices(spark, sf001).where("site is not null").collect():
        sites[row.site].add(row.device_id)
    times = tables.messages(spark, sf001).where("topic = 'sensor_raw'").select("partition", "offset", "timestamp").distinct()
    alarms = defaultdict(list)
    for row in batch.alerts(spark, sf001).join(times, ["partition", "offset"]).collect():
        taken = python_device_time(row.utcTime)
        if taken and abs(taken - row.timestamp.replace(tzinfo=None)) <= timedelta(hours=6):
            alarms[row.deviceId].append(taken)
    wanted = set()
    for site, members in sites.items():
        own = {device: sorted(alarms[device]) for device in {member.replace(":", "") for member in members} if device in alarms}
        edges = sorted({t + shift for taken in own.values() for t in taken for shift in (timedelta(0), hold)})
        current = None
        for at in edges:  # who is alarmed changes only at an edge
            active = {device for device, taken in own.items() if any(t <= at < t + hold for t in taken)}
            if len(active) >= max(3, len(members) / 10):
                current = current or [at, set(), 0]
                current[1] |= active
                current[2] = max(current[2], len(active))
            elif current:
                wanted.add((site, current[0], at, len(current[1]), current[2]))
                current = None
    found = [(r.site, r.started.replace(tzinfo=None), r.ended.replace(tzinfo=None), r.devices, r.peak)
             for r in outlook.site_incidents(spark, sf001).collect()]
    assert set(found) == wanted and len(found) == len(wanted) > 0
