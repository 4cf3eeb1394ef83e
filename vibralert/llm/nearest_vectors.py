"""Nearest neighbours of query vectors by cross-polytope hashing.

Unit vectors are turned by pseudo-random rotations (random signs and fast
Hadamard transforms, three times) and assigned to the nearest signed axis; near
vectors often share it.  Each of several tables uses its own rotations.  Every
vector is stored in one bucket of each table, while a query also looks into the
buckets of its next nearest axes (multiprobe).  What it finds there is reranked
by exact distance.

The work is dealt out by table and bucket.  Large buckets are cut into parts of
bounded size and the queries go to each part, so many equal vectors never meet
in one task; a part returns only each query's best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vibralert.llm.row_keys import staged
from vibralert.sources.tables import table_path
from vibralert.workers import ship_library

#: Tables, each of which stores every vector once, and buckets that a query looks into in each of them.
TABLES, PROBES = 4, 32
#: With so many times more buckets, a query looks into that number to this power times more of them.
MORE_PROBES = 0.7
#: Rows that are handed on at a time when vectors are dealt to buckets.
SLICE = 20_000
#: Vectors of one bucket that are compared in one task at a time.
PART = 20_000
#: Buckets should hold about so many vectors; where those of one rotation hold more, a second one divides them.
BUCKET = 2_000


def turned(vectors: np.ndarray, table: int, turn: int) -> np.ndarray:
    """Pseudo-random rotation number ``turn`` of a table; the width becomes a power of two."""
    count, width = vectors.shape
    size = 1 << max(1, (width - 1).bit_length())
    out = np.zeros((count, size))
    out[:, :width] = vectors
    draw = np.random.default_rng([19, table, turn])
    for _ in range(3):
        out *= draw.choice([-1.0, 1.0], size)
        step = 1
        while step < size:  # fast Hadamard transform
            pairs = out.reshape(count, -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, size)
            step *= 2
        out /= np.sqrt(size)
    return out


def directions(count: int, width: int) -> int:
    """How many directions of a second rotation ``count`` vectors need, so that their buckets grow in small steps."""
    size = 1 << max(1, (width - 1).bit_length())
    return min(size, -(-count // (BUCKET * 4 * size))) if count > BUCKET * 2 * size else 0


def buckets(vectors: np.ndarray, table: int, second: int, probes: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``probes`` likeliest buckets of each unit vector, as (row, bucket).

    A bucket is the nearest signed axis of the first rotation and, if ``second`` isn't
    0, the nearest among the first ``second`` ones of another rotation.
    """
    count = len(vectors)
    found, costs = np.zeros((count, 1), np.int64), np.zeros((count, 1))
    for turn, used in ((0, None), (1, second))[: 2 if second else 1]:
        axes = turned(vectors, table, turn)[:, :used]
        signed = np.hstack([axes, -axes])
        best = np.argsort(-signed, axis=1, kind="stable")[:, :probes]
        lost = signed[np.arange(count), best[:, 0]][:, None] - np.take_along_axis(signed, best, axis=1)
        costs = (costs[:, :, None] + lost[:, None, :] ** 2).reshape(count, -1)
        found = (found[:, :, None] * signed.shape[1] + best[:, None, :]).reshape(count, -1)
        order = np.argsort(costs, axis=1, kind="stable")[:, :probes]
        costs, found = np.take_along_axis(costs, order, axis=1), np.take_along_axis(found, order, axis=1)
    return np.repeat(np.arange(count), found.shape[1]), found.ravel()


def usable(column: str):
    """Vectors that take part: not null, finite throughout and not all zero."""
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    vector = F.col(column)
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda v: v != 0), F.lit(False))


def _hashed(total: int, asking: bool):
    """Vectors with each bucket that they are stored in or, when ``asking``, look into."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, rows in batch.groupby(batch["vector"].map(len)):
                vectors = np.array(rows["vector"].tolist(), np.float64)
                largest = np.abs(vectors).max(axis=1, keepdims=True)
                unit = vectors / largest  # first by the largest component, so no square overflows
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                second = directions(total, width)
                probes = round(PROBES * max(1, 2 * second) ** MORE_PROBES) if asking else 1
                step = max(1, SLICE // probes)
                for at in range(0, len(rows), step):
                    some = rows.iloc[at : at + step]
                    for table in range(TABLES):
                        row, bucket = buckets(unit[at : at + step], table, second, probes)
                        out = some.iloc[row].assign(width=width, table=table, bucket=bucket)
                        yield out[["id", "vector", "width", "table", "bucket"]]

    return run


def _best_of(neighbours: int):
    """Exact distances between the queries and the stored vectors of one part; each query's best."""

    def run(key, queries: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(stored):
            ids = stored["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, vectors = ids[order], np.array(stored["vector"].tolist(), np.float64)[order]
            repeated = bool((ids[1:] == ids[:-1]).any())
            for query, vector in zip(queries["id"], queries["vector"]):
                score = np.sqrt(np.square(vectors - np.asarray(vector, np.float64)).sum(axis=1))
                others = np.flatnonzero(ids != query)
                best = others[np.argsort(score[others], kind="stable")]
                if repeated:  # of each id the nearest row, so copies take no places
                    best = best[np.sort(np.unique(ids[best], return_index=True)[1])]
                best = best[:neighbours]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return run


def nearest(queries: DataFrame, stored: DataFrame, neighbours: int = 10) -> DataFrame:
    """The ``neighbours`` nearest stored vectors found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``.  ``score`` is the Euclidean distance
    in double precision; of equal distances the smaller id comes first.  A row never
    finds its own id.  Null ids, and vectors that are null, zero or hold null or
    non-finite components, take no part; vectors only meet others of their width.
    Repeated ids count once.  Queries that find fewer than ``neighbours``
    vectors in their buckets are compared with all stored ones, part by part.
    """
    spark = stored.sparkSession
    ship_library(spark)
    single = all(rows.schema["embedding"].dataType.elementType.typeName() == "float" for rows in (stored, queries))
    vector = "array<float>" if single else "array<double>"  # single precision is stored as such and compared in double
    clean = lambda rows: rows.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast(vector).alias("vector")
    )
    stored, queries = clean(stored), clean(queries)
    count = stored.count()
    types = f"id long, vector {vector}, width int, table int, bucket long"
    kept = staged(stored.mapInPandas(_hashed(count, False), types), "vector-buckets")
    asked = queries.mapInPandas(_hashed(count, True), types)

    place = ["width", "table", "bucket"]
    parts = kept.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts"))
    cut = kept.join(parts, place).withColumn("part", F.pmod(F.xxhash64("id"), "parts")).drop("parts")
    sent = asked.join(parts, place).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    found = sent.groupBy(*place, "part").cogroup(cut.groupBy(*place, "part"))
    pairs = found.applyInPandas(_best_of(neighbours), "query_id long, vec_id long, score double")

    def best(pairs: DataFrame) -> DataFrame:
        distinct = pairs.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        return distinct.withColumn("rank", rank).where(F.col("rank") <= neighbours)

    result = staged(best(pairs).select("query_id", "rank", "vec_id", "score"), "neighbours")
    enough = result.groupBy("query_id").count().where(F.col("count") >= neighbours).select(F.col("query_id").alias("id"))
    short = staged(queries.join(enough, "id", "left_anti"), "short-queries")
    if short.isEmpty():
        return result
    number = count // PART + 1
    spread = stored.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(number)))
    copies = short.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long"))))
    keys = [F.size("vector").alias("width"), "part"]
    exact = copies.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInPandas(
        _best_of(neighbours), "query_id long, vec_id long, score double"
    )
    exact = best(exact).select("query_id", "rank", "vec_id", "score")
    return result.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").select(*exact.columns).union(exact)


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every stored vector whose id is divisible by 100."""
    vectors = spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", "embedding")
    return nearest(vectors.where(F.col("vec_id") % 100 == 0), vectors)
