"""Bounded samples of labelled documents, and tables of numbers added up over tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def learning_fold(folds: int, held_out: int, doc_id: str = "doc_id") -> Column:
    """True for rows that training may learn labels from; one fold of ids, by CRC-32, is held out."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds)) != held_out, F.lit(True))


def labelled_sample(labels: DataFrame, label: str, most: int, seed: int = 3) -> DataFrame:
    """At most ``most`` labelled ids as (``doc_id``, ``label``), chosen by a seeded hash; one label per id."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    return known.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(most)


def labelled_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """``text`` and ``label`` of the sampled ids; of repeated ids one text, so the sample's bound holds for rows too."""
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return rows.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("text", "label")


def _sum_of(dtype: str):
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.frombuffer(rows["numbers"].iloc[0], dtype).copy()
        for numbers in rows["numbers"].iloc[1:]:
            total += np.frombuffer(numbers, dtype)
        return pd.DataFrame({"piece": rows["piece"].iloc[:1], "task": rows["task"].iloc[:1], "numbers": [total.tobytes()]})

    return add


def added_up(parts: DataFrame, dtype: str) -> np.ndarray:
    """Sum of equally long arrays, one of each task, given in pieces (``piece``, ``task``, ``numbers``).

    Each piece is added up over 64 tasks at a time first, so no task holds the
    arrays of all.  The result has the size of one array, however large the input.
    """
    types = "piece int, task int, numbers binary"
    some = parts.withColumn("few", F.expr("task div 64")).groupBy("piece", "few")
    sums = some.applyInPandas(_sum_of(dtype), types).groupBy("piece").applyInPandas(_sum_of(dtype), types)
    rows = sorted(sums.collect(), key=lambda row: row["piece"])
    return np.concatenate([np.frombuffer(row["numbers"], dtype) for row in rows]) if rows else np.zeros(0, dtype)


def in_pieces(total: np.ndarray, pieces: int):
    """Rows of ``added_up``'s input from one task's array."""
    from pyspark import TaskContext

    context = TaskContext.get()
    task = context.partitionId() if context else 0
    numbers = np.split(total, pieces)
    return {"piece": list(range(pieces)), "task": [task] * pieces, "numbers": [n.tobytes() for n in numbers]}
