"""Alert episodes: one case per fault instead of one alert per reading.

While no episode is open, ``open_after`` breaching steps in a row open one; then
``close_after`` steps without a breach in a row close it.  That is a small automaton,
and what it does over a stretch of time can be written down for every state it may
start in.  So a busy device's steps are worked through day by day, many devices and days
at a time, as each call of Python costs more than the few steps of most days:

1. Each day reports where it leads from every state.
2. Per device, these few rows are followed in order, which gives each day's real start.
3. Each day is run once more from there, and pieces of one episode are put together.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vibralert.sinks.tables import write_table
from vibralert.workers import ship_library
from vibralert.workspace import new_work_dir

DAY_MICROS = 86_400_000_000

# Steps that are worked through in one call.
STEPS = 200_000

PIECES = "deviceId string, day long, piece int, started long, last_breach long, breaches long, peak int, open boolean"


def transitions(open_after: int, close_after: int) -> np.ndarray:
    """The state that follows each one, without (row 0) and with (row 1) a breach.

    States below ``open_after`` count the breaches in a row while no episode is open;
    from there on they count the steps without one while an episode is open.
    """
    states = open_after + close_after
    table = np.zeros((2, states), np.int64)
    table[1, :open_after] = np.arange(1, open_after + 1)
    table[1, open_after:] = open_after
    table[0, open_after:-1] = np.arange(open_after + 1, states)
    return table


def _by_key(rows: pd.DataFrame, *keys: str):
    """The rows of each key in turn, with its values; ``rows`` are sorted by the keys."""
    new = np.zeros(len(rows), bool)
    for key in keys:
        values = rows[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    cuts = [0, *np.flatnonzero(new).tolist(), len(rows)]
    for start, end in zip(cuts, cuts[1:]):
        if start < end:
            yield tuple(rows[key].iat[start] for key in keys), slice(start, end)


def _leads_to(open_after: int, close_after: int):
    table = [row.tolist() for row in transitions(open_after, close_after)]

    def run(steps: pd.DataFrame) -> pd.DataFrame:
        steps, out = steps.sort_values(["deviceId", "day", "taken"]), []
        taken, levels = steps["taken"].tolist(), steps["level"].tolist()
        for key, rows in _by_key(steps, "deviceId", "day"):
            ends = list(range(len(table[0])))
            for level in levels[rows]:
                after = table[level > 0]
                ends = [after[state] for state in ends]
            tail = slice(max(rows.start, rows.stop - open_after + 1), rows.stop)
            out.append((*key, ends, taken[tail], levels[tail]))
        return pd.DataFrame(out, columns=["deviceId", "day", "ends", "taken", "levels"])

    return run


def _followed(open_after: int):
    def run(days: pd.DataFrame) -> pd.DataFrame:
        days, out, device = days.sort_values(["deviceId", "day"]), [], None
        for day in days.itertuples(index=False):
            if day.deviceId != device:
                device, state, taken, levels = day.deviceId, 0, [], []
            out.append((day.deviceId, day.day, state, taken, levels))
            state = int(day.ends[state])
            keep = open_after - 1
            taken = (taken + list(day.taken))[-keep:] if keep else []
            levels = (levels + list(day.levels))[-keep:] if keep else []
        return pd.DataFrame(out, columns=["deviceId", "day", "state", "before", "before_levels"])

    return run


def _pieces(open_after: int, close_after: int):
    table = [row.tolist() for row in transitions(open_after, close_after)]

    def pieces_of(state: int, before: int, taken: list, levels: list):
        """The pieces of one day, whose own steps begin after the first ``before``."""
        piece = {"started": None, "last_breach": None, "breaches": 0, "peak": 0} if state >= open_after else None
        for at in range(before, len(taken)):
            was_open, state = state >= open_after, table[levels[at] > 0][state]
            if not was_open and state >= open_after:
                first = at - open_after + 1
                piece = {"started": taken[first], "last_breach": taken[at], "breaches": open_after, "peak": max(levels[first : at + 1])}
            elif was_open and levels[at] > 0:
                piece |= {"last_breach": taken[at], "breaches": piece["breaches"] + 1, "peak": max(piece["peak"], levels[at])}
            elif was_open and state < open_after:
                yield {**piece, "open": False}
                piece = None
        if piece:
            yield {**piece, "open": True}

    def run(steps: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
        steps, out = steps.sort_values(["deviceId", "day", "taken"]), []
        taken, levels = steps["taken"].tolist(), steps["level"].tolist()
        begins = {(start.deviceId, start.day): start for start in starts.itertuples(index=False)}
        for key, rows in _by_key(steps, "deviceId", "day"):
            # The breaches that were under way at midnight belong to an episode that they help to open.
            start = begins[key]
            found = pieces_of(int(start.state), len(start.before), [*start.before, *taken[rows]], [*start.before_levels, *levels[rows]])
            out += [{"deviceId": key[0], "day": key[1], "piece": number, **piece} for number, piece in enumerate(found)]
        out = pd.DataFrame(out, columns=["deviceId", "day", "piece", "started", "last_breach", "breaches", "peak", "open"])
        return out.astype({"started": "Int64", "last_breach": "Int64"})

    return run


def alert_episodes(graded: DataFrame, open_after: int = 3, close_after: int = 5) -> DataFrame:
    """``deviceId``, ``started``, ``last_breach``, ``breaches``, ``peak`` and ``ongoing`` of every episode.

    ``graded`` has ``deviceId``, ``level`` and ``taken``, the device time; rows without level
    or time are left out.  Readings of one device and time form one step with the
    highest level, so repeats change nothing, and arrival order doesn't matter.
    """
    if open_after < 1 or close_after < 1:
        raise ValueError("an episode needs at least one step to open and one to close")
    spark = graded.sparkSession
    ship_library(spark)
    taken = F.unix_micros("taken")
    steps = graded.where("level is not null and taken is not null").groupBy("deviceId", taken.alias("taken")).agg(F.max("level").cast("int").alias("level"))
    steps = steps.withColumn("day", F.floor(F.col("taken") / DAY_MICROS))
    steps = spark.read.parquet(write_table(steps, f"{new_work_dir(spark, 'episodes')}/steps"))
    calls = F.lit(steps.count() // STEPS + spark.sparkContext.defaultParallelism)
    some_days = F.pmod(F.xxhash64("deviceId", "day"), calls)
    days = steps.groupBy(some_days).applyInPandas(
        _leads_to(open_after, close_after), "deviceId string, day long, ends array<int>, taken array<long>, levels array<int>")
    starts = days.groupBy(F.pmod(F.xxhash64("deviceId"), calls)).applyInPandas(
        _followed(open_after), "deviceId string, day long, state int, before array<long>, before_levels array<int>")
    found = steps.groupBy(some_days).cogroup(starts.groupBy(some_days)).applyInPandas(_pieces(open_after, close_after), PIECES)
    # A piece without a start goes on with the episode before it.
    order = Window.partitionBy("deviceId").orderBy("day", "piece")
    numbered = found.withColumn("episode", F.count("started").over(order))
    whole = numbered.groupBy("deviceId", "episode").agg(
        F.min("started").alias("started"), F.max("last_breach").alias("last_breach"), F.sum("breaches").alias("breaches"),
        F.max("peak").alias("peak"), F.max_by("open", F.struct("day", "piece")).alias("ongoing"))
    return whole.select("deviceId", F.timestamp_micros("started").alias("started"), F.timestamp_micros("last_breach").alias("last_breach"),
                        "breaches", "peak", "ongoing")
