"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are first put on a grid of 1/1024, as whole numbers.  Collections repeat
many vectors, and on the grid equal ones are one row with its multiplicity:

1. Equal vectors are grouped and counted.
2. The covariance is fitted on the distinct vectors.  Each weighs as much as it
   has copies, or one if copies shouldn't count.  Sums are exact whole numbers, and
   vectors are centred before they are multiplied, one matrix product for each
   batch; tasks hand on a sum and a square matrix, never vectors.
3. Each distinct vector is projected on the leading eigenvectors once, and the
   result is joined back to all rows that hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vibralert.llm.hot_keys import join_counted
from vibralert.llm.row_keys import row_key, staged
from vibralert.llm.samples import added_up, in_pieces
from vibralert.sources.tables import table_path
from vibralert.workers import ship_library

#: Grid steps in a unit, and the number that stands for zero, so that codes of usual embeddings are positive.
STEPS, ZERO = 1024, 100_000
#: Entries further from zero than so many steps (about a million units) count as that far.
FURTHEST = 1 << 30


class Whitening(NamedTuple):
    """What was fitted on ``count`` vectors: sums of codes, leading eigenvalues and eigenvectors, total variance."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float

    def explained(self) -> list[float]:
        """The share of the variance that each component holds."""
        return [float(value / self.trace) for value in self.values]


def finite(vector: Column) -> Column:
    """True for vectors that are not null or empty and hold neither null nor non-finite entries."""
    entry = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, entry), F.lit(False))


def codes_of(vector: Column) -> Column:
    """A vector's entries as whole numbers of grid steps."""
    step = lambda c: F.floor(F.greatest(F.least(c.cast("double") * STEPS, F.lit(float(FURTHEST))), F.lit(-float(FURTHEST))))
    return F.transform(vector, lambda c: (step(c) + ZERO).cast("int"))


def deviations(codes: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``count * codes - sums`` exactly, as Python integers where 64 bits may not do."""
    near = sums // count
    codes = codes - near
    kind = object if (int(np.abs(codes).max(initial=0)) + 1) * count >= 1 << 62 else np.int64
    return codes.astype(kind) * count - (sums - near * count).astype(kind)


def _added(rows: DataFrame, width: int, dtype: str, work: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all batches of ``work(vectors, weights)``; ``rows`` has ``vector`` and ``weight``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                vectors = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(dtype)
                part = work(vectors, batch.column(1).to_numpy(zero_copy_only=False))
                total = part if total is None else total + part
        if total is not None:
            pieces = in_pieces(total.ravel(), total.shape[0] if total.ndim > 1 else 1)
            yield pa.RecordBatch.from_pydict(pieces, pa.schema([("piece", pa.int32()), ("task", pa.int32()), ("numbers", pa.binary())]))

    parts = rows.select("vector", "weight").mapInArrow(run, "piece int, task int, numbers binary")
    return added_up(parts, "float64" if dtype == "float64" else "int64")


def _covariance(rows: DataFrame, width: int, dtype: str, count: int, centre: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    def products(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = centre(vectors)
        return (centred * weights[:, None]).T @ centred

    # Products are floating-point numbers whatever the vectors are.
    as_float = lambda vectors, weights: products(vectors.astype(dtype), weights)
    return _added(rows, width, "float64", as_float).reshape(width, width) / count


def _projected(fit: Whitening, width: int):
    scale = fit.vectors / np.sqrt(fit.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)
            apart = deviations(codes, fit.count, fit.sums)
            if int(np.abs(apart).max(initial=0)) ** 2 * width >= 1 << 63:
                apart = apart.astype(object)
            squares = [int(s) if s < 10**38 else None for s in (apart * apart).sum(axis=1)]
            whitened = (apart.astype(np.float64) / fit.count) @ scale
            lists = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * whitened.shape[1], whitened.ravel())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, lists, pa.array(squares, pa.decimal128(38, 0))], names=["codes", "held", "weight", "vector", "deviation"])

    return run


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 8, count_copies: bool = True) -> tuple[DataFrame, Whitening | None]:
    """``vectors`` with the columns ``whitened`` and ``deviation``, and what was fitted.

    ``whitened`` has up to ``components`` numbers, by falling eigenvalue; directions
    without variance have none.  ``deviation`` is the sum over the entries of
    (count * code - sum)^2, exactly, and null from 10^38 on.  Input columns of these
    names are replaced, others stay.  Rows whose vector is null, empty or holds null or
    non-finite entries are left out, and so are vectors of other widths than the most
    common one (of equally common ones, the smallest).  Repeated rows all count, unless ``count_copies`` is false:
    then each distinct vector counts once.  Without any vector, or if all are equal,
    there is nothing to fit: the result has no rows and the second value is None.
    """
    ship_library(vectors.sparkSession)
    vectors = vectors.where(finite(F.col(f"`{column}`"))).drop("whitened", "deviation")
    codes = codes_of(F.col(f"`{column}`"))
    weight = F.count(F.lit(1)) if count_copies else F.lit(1).cast("long")
    distinct = vectors.select(codes.alias("codes")).groupBy("codes").agg(F.count(F.lit(1)).alias("held"), weight.alias("weight"))
    distinct = staged(distinct, "distinct-vectors")
    widths = distinct.groupBy(F.size("codes").alias("width")).agg(F.sum("weight").alias("count"), F.count(F.lit(1)).alias("distinct"))
    common = widths.orderBy(F.desc("count"), "width").first()
    nothing = vectors.where("false").withColumns({"whitened": F.array().cast("array<double>"), "deviation": F.lit(None).cast("decimal(38,0)")})
    if common is None or common["distinct"] < 2:
        return nothing, None
    width, count = common["width"], common["count"]
    distinct = distinct.where(F.size("codes") == width)

    rows = distinct.select(F.col("codes").alias("vector"), "weight")
    sums = _added(rows, width, "int64", lambda codes, weights: weights @ codes)
    covariance = _covariance(rows, width, "int64", count, lambda codes: deviations(codes, count, sums).astype(np.float64) / count)
    values, axes = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    leading = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > trace * width * 1e-14]
    fit = Whitening(count, sums, values[leading], axes[:, leading], trace, 0.0)

    types = "codes array<int>, held long, weight long, vector array<double>, deviation decimal(38,0)"
    done = staged(distinct.mapInArrow(_projected(fit, width), types), "whitened-vectors")
    mean = _added(done, len(leading), "float64", lambda vectors, weights: weights @ vectors) / count
    spread = _covariance(done, len(leading), "float64", count, lambda vectors: vectors - mean)
    fit = fit._replace(identity_error=float(np.abs(spread - np.eye(len(leading))).max()))

    facts = done.select(row_key(F.col("codes")).alias("key"), "held", F.col("vector").alias("whitened"), "deviation")
    names = [F.col(f"`{name}`") for name in vectors.columns]
    each = vectors.where(F.size(f"`{column}`") == width).select(F.struct(*names).alias("row"))
    vector = F.col("row")[column]
    joined = join_counted(each, facts, row_key(codes_of(vector)), F.xxhash64("row"))
    return joined.select("row.*", "fact.whitened", "fact.deviation"), fit


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every stored vector, one row for each.

    ``deviation`` is null where it needs more than 64 bits.
    """
    vectors = spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", "embedding")
    rows, fit = whiten(vectors)
    explained = fit.explained() if fit else []
    each = rows.select("vec_id", F.expr("try_cast(deviation as long)").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.count if fit else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(fit.identity_error if fit else 0.0).alias("identity_error"),
    )
