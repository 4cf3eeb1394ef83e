"""Mixing document sources to target weights, by fitting subset sums.

Every source has a budget of words.  Whole passes over the source fill most of
it; the rest is filled by taking some documents once more, chosen so that their
lengths add up to the rest.  Only the number of documents of each exact length
matters for that, so documents are counted by length first.  An even share of
each length is taken, rounded by a seeded draw, then dynamic programming over the
lengths (a bounded knapsack) fits the last words.  Which documents of a length are
taken is decided by a seeded hash, so a rerun gives the same mix.
"""

from __future__ import annotations

import math
import random

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vibralert.llm.row_keys import row_key, staged
from vibralert.sources.tables import table_path
from vibralert.workers import ship_library

#: Weights of the sources in order of name, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source gives at most this many times its own words.
MOST_PASSES = 3
#: Documents of one source and length are ranked in so many separate parts.
PARTS = 256
#: So many of the shortest lengths, and documents of each, are decided anew until the last words fit.
FEW = (0, 1, 2, 4, 8, 16)


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: list[float], total: float, most: float = MOST_PASSES) -> list[float]:
    """Share ``total`` by weight; nobody gets over ``most`` times its size, and the excess is shared out again."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(total)
    while open_:
        weight = sum(weights[i] for i in sorted(open_))
        over = [i for i in sorted(open_) if left * weights[i] / weight > most * sizes[i]]
        if not over:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in over:
            targets[i] = float(most * sizes[i])
            open_.discard(i)
        left = max(0.0, total - sum(targets))
    return targets


def _fill(counts: dict[int, int], taken: dict[int, int], rest: int, order: list[int]) -> tuple[dict[int, int], int]:
    """Take further documents that add up to ``rest`` or just below; the new choice and the words still missing.

    A bounded knapsack, solved by bitsets: bit s says that some choice adds up to s.
    """
    taken = dict(taken)
    sums, steps, within = 1, [], (1 << (rest + 1)) - 1
    for size in order:
        free, pack = min(counts[size] - taken[size], rest // size), 1
        while free > 0 and not sums >> rest & 1:
            pack = min(pack, free)
            new = (sums << (size * pack)) & within & ~sums
            if new:
                steps.append((size, pack, new))
                sums |= new
            free, pack = free - pack, pack * 2
    best = sums.bit_length() - 1
    missing = rest - best
    for size, pack, new in reversed(steps):
        if new >> best & 1:
            taken[size] += pack
            best -= size * pack
    return taken, missing


def fit_lengths(counts: dict[int, int], budget: int, seed: int | str = 17) -> dict[int, int]:
    """How many documents of each length to take so that the lengths add up to ``budget`` or just below.

    ``counts``: documents of each length.  Every length gives its even share,
    rounded up or down by a seeded draw with the odds of the fraction, so a length
    that few documents have gets its chance too.  Each share is taken of what the
    longer ones left, which keeps the sum near the budget.  A knapsack fits the
    last words; where they don't fit, it decides a few of the shortest documents anew.
    """
    counts = {size: n for size, n in sorted(counts.items(), reverse=True) if 0 < size <= budget and n > 0}
    left = sum(size * n for size, n in counts.items())
    if budget >= left:
        return counts
    draw, taken, rest = random.Random(seed), {}, budget
    for size, n in counts.items():
        share, fraction = divmod(n * rest, left)
        share += draw.randrange(left) < fraction
        left -= size * n
        least = -((left - rest) // size)  # with fewer, the shorter ones could not fill the budget
        taken[size] = min(max(share, least), n, rest // size)
        rest -= size * taken[size]
    order = list(counts)
    draw.shuffle(order)
    for few in FEW:
        back = {size: min(few, taken[size]) for size in sorted(size for size in taken if taken[size])[:few]}
        others = {size: n - back.get(size, 0) for size, n in taken.items()}
        fitted, missing = _fill(counts, others, rest + sum(size * n for size, n in back.items()), order)
        if missing == budget % math.gcd(*counts):  # no choice comes nearer
            break
    return fitted


def _source_targets(sources: pd.DataFrame, weights: tuple[float, ...], share: float) -> pd.DataFrame:
    """One row per source in, the same rows with their targets out."""
    order = sorted(range(len(sources)), key=lambda i: (sources["missing"].iloc[i], sources["name"].iloc[i].encode("utf-8", "surrogatepass")))
    sources = sources.iloc[order].reset_index(drop=True).drop(columns="together")
    sizes = [int(s) for s in sources["source_size"]]
    sources["target"] = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes))
    return sources


def _fit_source(rows: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Of one source, a row per length in; whole passes and documents to take once more out."""
    target, size = float(rows["target"].iloc[0]), int(rows["source_size"].iloc[0])
    passes = min(MOST_PASSES, int(target // size)) if size else 0
    more = {}
    if size and passes < MOST_PASSES:
        counts = {int(s): int(n) for s, n in zip(rows["size"], rows["documents"])}
        own_seed = f"{seed} {bool(rows['missing'].iloc[0])} {rows['name'].iloc[0]!a}"
        more = fit_lengths(counts, round(target - passes * size), own_seed)
    rows["passes"], rows["once_more"] = passes, [more.get(int(s), 0) for s in rows["size"]]
    return rows[["missing", "name", "size", "source_size", "target", "passes", "once_more"]]


def choose_copies(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0, seed: int = 17
) -> DataFrame:
    """How often a mix takes each document: ``row``, ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``.

    ``share`` of all words is shared out over the sources by weight; sources are
    taken in order of name, null last, and the weights repeat.  ``copies`` is 0 to
    3; each source's taken words add up to its target or just below.  A null text
    has no words.  ``row`` identifies the row's id, source and text.  Rows equal in these
    are documents of their own: each comes as a row with its own ``copies``.
    """
    ship_library(documents.sparkSession)
    row = row_key(F.col("doc_id"), F.col("source"), F.col("text"))
    source = [F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name")]
    each = documents.select("doc_id", *source, row.alias("row"), word_count(F.col("text")).alias("words"))
    units = each.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("missing").alias("missing"), F.first("name").alias("name"),
        F.first("words").alias("size"), F.count(F.lit(1)).alias("repeats"),
    ).withColumn("repeat", F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats"))))
    turn = F.xxhash64(F.lit(seed), "row", "repeat")
    units = staged(units.withColumn("turn", turn).withColumn("part", F.pmod("turn", F.lit(PARTS))), "document-sizes")

    group = ["missing", "name"]
    parts = staged(units.groupBy(*group, "size", "part").agg(F.count(F.lit(1)).alias("documents")), "length-counts")
    lengths = parts.groupBy(*group, "size").agg(F.sum("documents").alias("documents"))
    sources = lengths.groupBy(*group).agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = sources.withColumn("together", F.lit(1)).groupBy("together").applyInPandas(
        lambda rows: _source_targets(rows, weights, share), "missing boolean, name string, source_size long, target double"
    )
    fitted = lengths.join(targets, group).groupBy(*group).applyInPandas(
        lambda rows: _fit_source(rows, seed), "missing boolean, name string, size long, source_size long, target double, passes long, once_more long"
    )
    before = F.coalesce(F.sum("documents").over(Window.partitionBy(*group, "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    quotas = parts.withColumn("before", before).join(fitted, [*group, "size"])
    quotas = quotas.select(*group, "size", "part", "source_size", "target", "passes", (F.col("once_more") - F.col("before")).alias("quota"))
    rank = F.row_number().over(Window.partitionBy(*group, "size", "part").orderBy("turn", "row", "repeat"))
    ranked = units.join(quotas, [*group, "size", "part"]).withColumn("rank", rank)
    copies = F.col("passes") + F.when(F.col("rank") <= F.col("quota"), 1).otherwise(0)
    return ranked.select("row", "doc_id", "size", "source_size", "target", copies.alias("copies"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0, seed: int = 17) -> DataFrame:
    """The mix itself: the rows of ``documents``, each as often as ``choose_copies`` says.

    Rows without words are left out.  All columns are kept, ``source``, ``text``
    and ``doc_id`` are needed.
    """
    chosen = choose_copies(documents, weights, share, seed).where("size > 0")
    totals = chosen.groupBy("row").agg(F.min("copies").alias("copies"), F.sum("copies").alias("total"), F.count(F.lit(1)).alias("repeats"))
    # Of equal rows, some may be taken once more than others.
    totals = staged(totals.select("row", "copies", (F.col("total") - F.col("copies") * F.col("repeats")).alias("more")), "document-copies")
    row = row_key(F.col("doc_id"), F.col("source"), F.col("text"))
    columns = [F.col(f"`{name}`") for name in documents.columns]
    given = documents.select(F.struct(*columns).alias("document"), row.alias("row"))
    repeated = given.join(totals.where("copies > 0"), "row")
    mix = repeated.select("document", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy")).select("document.*")
    uneven = totals.where("more > 0")
    if uneven.isEmpty():
        return mix
    number = F.row_number().over(Window.partitionBy("row").orderBy(F.lit(0)))
    return mix.union(given.join(uneven, "row").withColumn("number", number).where("number <= more").select("document.*"))


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: its words, its source's words and target, and the words the mix takes of it."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "source", "text")
    chosen = choose_copies(documents)
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
