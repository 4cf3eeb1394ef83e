import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vibralert.operators.scoring import grade_per_device, grade_shared
from vibralert.schemas import AXES

# The shared test profile: baseline, level-1 limit and level-2 limit per axis.
BASELINE = {"gyroX": 32.0, "gyroY": 0.0, "gyroZ": 0.0, "accX": 0.0, "accY": 0.0, "accZ": 1.0}
LIMIT1 = {"gyroX": 96.0, "gyroY": 24.0, "gyroZ": 12.0, "accX": 1.9375, "accY": 1.875, "accZ": 1.8125}
LIMIT2 = {"gyroX": 192.0, "gyroY": 24.5, "gyroZ": 12.375, "accX": 1.984375, "accY": 1.9375,
          "accZ": 1.859375}


def values(baseline=BASELINE, limit1=LIMIT1, limit2=LIMIT2):
    out = {}
    for role, src in (("baseline", baseline), ("limit1", limit1), ("limit2", limit2)):
        out.update({f"{role}_{a}": float(src[a]) for a in AXES})
    return out


def reading(**axes):
    row = dict(BASELINE)
    row.update({k: float(v) for k, v in axes.items()})
    return row


LEVEL_CASES = [
    (reading(gyroX=32), 0),
    (reading(gyroX=128), 0),
    (reading(gyroX=128.25), 1),
    (reading(gyroX=224), 1),
    (reading(gyroX=224.25), 2),
    (reading(gyroX=-160.25), 2),
    (reading(gyroX=128.25, accZ=3), 2),
    (reading(accZ=2.5), 0),
    (reading(gyroX=math.nan), 0),
    (reading(gyroX=math.nan, gyroY=24.25), 1),
    (reading(gyroY=math.inf), 2),
]


def grade(spark, rows, profile=None):
    schema = "id int, " + ", ".join(f"{a} double" for a in AXES)
    df = spark.createDataFrame([(i, *[r[a] for a in AXES]) for i, r in enumerate(rows)], schema)
    graded = grade_shared(df, profile or values(), ["id"])
    return [r.asDict() for r in graded.orderBy("id").collect()]


def test_level_cases(spark):
    got = [r["level"] for r in grade(spark, [c[0] for c in LEVEL_CASES])]
    assert got == [c[1] for c in LEVEL_CASES]


def test_level2_wins_when_limits_are_swapped(spark):
    base = {a: 0.0 for a in AXES}
    profile = values(base, {a: 10.0 for a in AXES}, {a: 5.0 for a in AXES})
    row = {a: 0.0 for a in AXES}
    row["gyroX"] = 7.0
    assert grade(spark, [row], profile)[0]["level"] == 2


def test_double_rounding_breaches(spark):
    base = {a: 0.0 for a in AXES}
    base["gyroX"] = 1.0
    lim1 = {a: 100.0 for a in AXES}
    lim1["gyroX"] = 0.1
    lim2 = {a: 100.0 for a in AXES}
    lim2["gyroX"] = 0.5
    row = {a: 0.0 for a in AXES}
    row["gyroX"] = 1.1
    out = grade(spark, [row], values(base, lim1, lim2))[0]
    assert out["gyroX_dev"] == abs(1.1 - 1.0) and out["level"] == 1


def python_level(row, profile):
    def breached(role):
        for a in AXES:
            dev = abs(row[a] - profile[f"baseline_{a}"])
            if not math.isnan(dev) and dev > profile[f"{role}_{a}"]:
                return True
        return False
    return 2 if breached("limit2") else 1 if breached("limit1") else 0


axis_value = st.one_of(st.floats(-300, 300, allow_nan=False), st.just(math.nan), st.just(math.inf),
                       st.sampled_from([0.0, 1.0, 32.0, 128.0, 224.0, 24.25, 1.1]))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.fixed_dictionaries({a: axis_value for a in AXES}), min_size=1, max_size=20),
       st.floats(0, 50))
def test_matches_plain_rule_and_raising_limits_never_raises(spark, rows, bump):
    profile = values()
    got = [r["level"] for r in grade(spark, rows, profile)]
    assert got == [python_level(r, profile) for r in rows]
    raised = dict(profile)
    for a in AXES:
        raised[f"limit1_{a}"] += bump
        raised[f"limit2_{a}"] += bump
    higher = [r["level"] for r in grade(spark, rows, raised)]
    assert all(h <= g for h, g in zip(higher, got))


def test_per_device_join_keeps_unprofiled_readings(spark):
    schema = "deviceId string, " + ", ".join(f"{a} double" for a in AXES)
    readings = spark.createDataFrame(
        [("AA01", 224.25, 0.0, 0.0, 0.0, 0.0, 1.0), ("aa01", 224.25, 0.0, 0.0, 0.0, 0.0, 1.0),
         ("BB02", 32.0, 0.0, 0.0, 0.0, 0.0, 1.0)], schema)
    prof = values()
    profiles = spark.createDataFrame(
        [("AA01", *[prof[k] for k in prof]), ("BB02", *[prof[k] for k in prof])],
        "deviceId string, " + ", ".join(f"{k} double" for k in prof))
    out = {r["deviceId"]: r["level"] for r in grade_per_device(readings, profiles, ["deviceId"]).collect()}
    assert out == {"AA01": 2, "aa01": None, "BB02": 0}


def test_scoring_plan_has_no_shuffle_and_no_python(spark):
    schema = "deviceId string, " + ", ".join(f"{a} double" for a in AXES)
    readings = spark.createDataFrame([("AA01", *[0.0] * 6)], schema)
    prof = values()
    profiles = spark.createDataFrame([("AA01", *[prof[k] for k in prof])],
                                     "deviceId string, " + ", ".join(f"{k} double" for k in prof))
    graded = grade_per_device(readings, profiles, ["deviceId"]).where(F.col("level") > 0)
    plan = graded._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Exchange hashpartitioning" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
