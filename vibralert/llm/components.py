"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vibralert.llm.row_keys import staged

#: Links that are joined up in one task.
GROUP = 1_000_000


def smallest_reached(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links ``one``-``two``, and the smallest node that it reaches by them."""
    nodes, ends = np.unique(np.concatenate([one, two]), return_inverse=True)
    one, two = ends[: len(one)], ends[len(one) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[one], label[two])
        lower = label.copy()
        for end in (one, two, label[one], label[two]):
            np.minimum.at(lower, end, least)
        lower = lower[lower]
        if (lower == label).all():
            return nodes, nodes[label]
        label = lower


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node it knows."""
    seen = links.union(links.select("b", "a")) if larger else links
    least = seen.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    joined = seen.join(least.hint("merge"), "a")  # never broadcast: there is a row for each node
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def _settled(links: DataFrame) -> bool:
    """True when every node is either a component's smallest one or has a single link, to that."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1)))
    each = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return each.where("up + down > 1").isEmpty()


def _united(table: pa.Table) -> pa.Table:
    """Of some links: each node with the smallest that it reaches by them, except for the smallest ones."""
    nodes, least = smallest_reached(table["a"].to_numpy(), table["b"].to_numpy())
    return pa.table({"a": nodes[nodes != least], "b": least[nodes != least]})


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) of every linked node; a component is named by its smallest node.

    ``links`` has two columns of integers.  They are dealt out by their larger node in
    groups of about ``GROUP``, and each group is joined up by itself.  If there are
    several, alternating large and small stars then move all links towards the
    smallest node, in a number of steps that grows with the logarithm of the graph.
    Each step groups before it joins, and neither links nor components ever gather in one place.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    state = staged(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")), "links")
    groups = state.count() // GROUP + 1
    group = F.pmod(F.xxhash64("a"), F.lit(groups)).alias("group")
    state = staged(state.groupBy(group).applyInArrow(_united, "a long, b long"), "links")
    while groups > 1 and not _settled(state):
        state = staged(_stars(_stars(state, True), False), "links")
    roots = state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
