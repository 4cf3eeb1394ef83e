"""Joins in which a few keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is hot when more than one row in so many has it; there are always fewer hot keys than this.
SHARE = 1000


def join_counted(rows: DataFrame, facts: DataFrame, key: Column, spread: Column, merge: bool = False) -> DataFrame:
    """``rows`` with the column ``fact``: the row of ``facts`` that has their ``key``, else null.

    ``facts`` has one row for each ``key`` and says in ``held`` how many rows have
    it; it should be a saved table, as it is read several times.  The facts of hot keys are broadcast, at most ``SHARE`` of them whatever the
    input's size.  All other rows meet in a shuffle, where hot rows are dealt out by
    ``spread`` (a column that differs between rows) in place of their key.  With ``merge``,
    the other facts are never broadcast, however small their files are.
    """
    held = facts.agg(F.sum("held")).first()[0] or 0
    fact = F.struct(*facts.columns)
    hot = facts.where(F.col("held") * SHARE > held).select(F.col("key").alias("_key"), fact.alias("_hot"))
    rest = facts.where(F.col("held") * SHARE <= held).select(F.col("key").alias("_key"), F.lit(0).cast("long").alias("_deal"), fact.alias("_rest"))
    names = [F.col(f"`{name}`") for name in rows.columns]
    packed = rows.select(F.struct(*names).alias("_row"), key.alias("_key"), spread.alias("_spread"))
    packed = packed.join(F.broadcast(hot), "_key", "left")
    if rest.isEmpty():
        return packed.select("_row.*", F.col("_hot").alias("fact"))
    rest = rest.hint("merge") if merge else rest
    # No rest fact has a deal other than 0, so hot rows and rows without a key find nothing and spread.
    alone = F.col("_hot").isNotNull() | F.col("_key").isNull()
    deal = F.when(alone, F.xxhash64("_spread").bitwiseOR(F.lit(1))).otherwise(F.lit(0).cast("long"))
    joined = packed.withColumn("_deal", deal).join(rest, ["_key", "_deal"], "left")
    return joined.select("_row.*", F.coalesce("_hot", "_rest").alias("fact"))
