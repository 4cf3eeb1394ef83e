"""Grouping near copies: an exact similarity join on word shingles.

A document is the set of its five-word shingles, and two documents are linked
when their Jaccard similarity is 0.8 or more.  Links follow from the product of
the sparse matrix of documents and shingles with its transpose, which counts
shared shingles.  It is never formed whole:

1. Documents with the same set are one node.
2. Each node enters the first columns of its row, in the order of their hashes.  How
   many follows from the size of the set, so that linked nodes share a known number
   of these columns.  They are dealt out in blocks, which find how many nodes hold each.
3. A node with fewer shared columns than that number has no links and is dropped: nearly
   all documents that have only a passage in common.  The others keep their rarest columns,
   as many as linked nodes need to share one.
4. Within such a column, nodes are joined while their sizes allow a link.  The
   components are clusters, outside of which no link exists.
5. In each cluster, blocks of the product add up overlaps, and pairs below the
   bound that their sizes set are dropped.  A large cluster is cut into parts that
   overlap a little, which connects nearly all of a large group of near copies.  Only
   nodes outside the cluster's largest group then meet all its other parts.  Each
   block returns one row per node, however many pairs are linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibralert.llm.components import components, smallest_reached
from vibralert.llm.hot_keys import join_counted
from vibralert.llm.row_keys import row_key, staged
from vibralert.llm.text_bytes import byte_view, lower_ascii, mix, small_slices, span_hashes, window_hashes, word_spans
from vibralert.sources.tables import table_path
from vibralert.workers import ship_library

WORDS, PERCENT = 5, 80
#: Linked sets share at least this share of the smaller one's size, in percent, among the first columns.
SHARED = 20
#: Bytes of text for one block of columns; nodes, and shingles of all nodes, in one part of a cluster.
BLOCK, PART, SHINGLES = 24_000_000, 1_000, 3_000_000
#: One node in so many is also compared within the next part of its cluster.
OVERLAP = 16
#: An entry of the first columns, and one whose column other nodes hold too.  Within a block, columns that
#: share a number count as one; ``needed`` leaves room for a few of them.
ENTRY = np.dtype([("column", np.uint32), ("size", np.uint32), ("node", np.int64)])
HELD = np.dtype([("column", np.uint32), ("held", np.uint32), ("size", np.uint32), ("block", np.uint32), ("node", np.int64)])
#: The blocks of the product that a set takes part in.
PLACES = "array<struct<home: long, part: long, slice: long>>"
#: Columns with at least so many nodes are multiplied as dense ones.
DENSE = 48


def shingle_sets(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 64-bit shingle hashes of each text, text by text, and the size of each set."""
    raw, offsets = byte_view(texts)
    starts, ends, row = word_spans(raw, offsets)
    hashes = span_hashes(lower_ascii(raw), starts, ends)
    windows = window_hashes(hashes, words)
    at = np.flatnonzero(row[: len(windows)] == row[words - 1 : words - 1 + len(windows)])
    found, owner = windows[at], row[at]
    count = np.bincount(row, minlength=len(offsets) - 1)
    short = np.flatnonzero((count > 0) & (count < words))  # all words of a short text are one shingle
    first = np.searchsorted(row, short)
    whole = np.array([mix(np.uint64(n) + mix(np.cumsum(mix(hashes[f : f + n] + np.uint64(7))))[-1:])[0] for f, n in zip(first, count[short])], np.uint64)
    found, owner = np.concatenate([found, whole]), np.concatenate([owner, short])
    order = np.argsort(found)
    # Numbers of 16 bits, which suffice for the texts of nearly every slice, are sorted in linear time.
    order = order[np.argsort(owner[order].astype(np.min_scalar_type(len(offsets))), kind="stable")]
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.bincount(owner[new], minlength=len(offsets) - 1)


def _digests(found: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number per set, the same for equal sets."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(found + np.uint64(3)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _text_of(part: pa.RecordBatch) -> pa.Array:
    return part.column(part.schema.get_field_index("text"))


def first_columns(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many columns of its row a set of each size enters."""
    return sizes - -(-sizes * percent // 100) + -(-sizes * SHARED // 100)


def needed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """The fewest of these columns that a set of each size shares with any set it is linked to, but for two."""
    smallest = -(-sizes * percent // 100)
    return np.maximum(1, -(-smallest * SHARED // 100) - 2)


def _packed(entries: np.ndarray, places: np.ndarray, like: pa.Schema) -> pa.Table:
    """The entries of each place as one binary value, in a table of the columns of ``like``."""
    order = np.argsort(places, kind="stable")
    entries, places = entries[order], places[order]
    cuts = np.flatnonzero(np.diff(places, prepend=-1))
    packed = [entries[start:end].tobytes() for start, end in zip(cuts, np.append(cuts[1:], len(places)))]
    return _filled({"place": places[cuts], "entries": packed}, like)


def _filled(columns: dict, like: pa.Schema) -> pa.Table:
    """A table of the columns of ``like``, null where none is given."""
    count = len(next(iter(columns.values())))
    return pa.table([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(count, f.type) for f in like], like)


def _incidence(blocks: int, percent: int):
    """Each row with its set size and node, and the first columns of new nodes, packed by block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in small_slices(batches, most_bytes=1 << 23):
            found, sizes = map(np.concatenate, zip(*(shingle_sets(_text_of(some)) for some in small_slices([part]))))
            nodes = _digests(found, sizes)
            own = [part.column(part.schema.get_field_index(name)) for name in ("doc_id", "row")]
            kinds = [("doc_id", own[0].type), *((name, pa.int64()) for name in ("row", "size", "node", "place", "joined")), ("entries", pa.binary())]
            like = pa.schema(kinds)
            # Rows travel with the entries, at places of their own, so the texts are read and cut into words once.
            places = -1 - own[1].to_numpy() % blocks
            yield from _filled({"doc_id": own[0], "row": own[1], "size": sizes, "node": nodes, "place": places}, like).to_batches()
            new = np.zeros(len(part), bool)
            for i, node in enumerate(nodes.tolist()):
                if node not in seen and sizes[i]:
                    seen.add(node)
                    new[i] = True
            owner = np.repeat(np.arange(len(part)), sizes)
            place = np.arange(len(found)) - (np.cumsum(sizes) - sizes)[owner]
            first = np.flatnonzero(new[owner] & (place < first_columns(sizes, percent)[owner]))
            found, owner = found[first], owner[first]
            entries = np.empty(len(found), ENTRY)
            entries["column"], entries["size"], entries["node"] = found & np.uint64(0xFFFFFFFF), sizes[owner], nodes[owner]
            yield from _packed(entries, (mix(found) % np.uint64(blocks)).astype(np.int64), like).to_batches()

    return run


def _passed_on(step):
    """A step over the entries of one place; rows of documents pass unchanged."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        place = key[0].as_py()
        return table if place < 0 else step(place, b"".join(table["entries"].to_pylist()), table.schema)

    return run


def _by_column(packed: bytes, kind: np.dtype, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Entries by column and size, each once, and whether each can be linked to the one before."""
    entries = np.frombuffer(packed, kind)
    entries = entries[np.lexsort((entries["node"], entries["size"], entries["column"]))]
    new = np.ones(len(entries), bool)
    new[1:] = (entries["column"][1:] != entries["column"][:-1]) | (entries["node"][1:] != entries["node"][:-1])
    entries = entries[new]
    near = np.zeros(len(entries), bool)
    sizes = entries["size"].astype(np.int64)
    near[1:] = (entries["column"][1:] == entries["column"][:-1]) & (100 * sizes[:-1] >= percent * sizes[1:])
    return entries, near


def _held(percent: int, blocks: int):
    """Of one block: the entries that may be linked to others, with how many nodes hold the column, packed by node."""

    def step(block: int, packed: bytes, like: pa.Schema) -> pa.Table:
        entries, near = _by_column(packed, ENTRY, percent)
        group = np.cumsum(~near) - 1
        held = np.bincount(group)[group]
        shared = held > 1
        out = np.empty(np.count_nonzero(shared), HELD)
        for name in ENTRY.names:
            out[name] = entries[name][shared]
        out["held"], out["block"] = held[shared], block
        return _packed(out, out["node"] % blocks, like)

    return _passed_on(step)


def _rarest(percent: int):
    """Of some nodes: the rarest columns of those that share enough, packed by block."""

    def step(place: int, packed: bytes, like: pa.Schema) -> pa.Table:
        entries = np.frombuffer(packed, HELD)
        entries = entries[np.lexsort((entries["column"], entries["block"], entries["held"], entries["node"]))]
        starts = np.flatnonzero(np.concatenate([[True], entries["node"][1:] != entries["node"][:-1]]))
        shared = np.diff(np.append(starts, len(entries)))
        kept = shared - needed(entries["size"][starts].astype(np.int64), percent) + 1
        entries = entries[np.arange(len(entries)) - np.repeat(starts, shared) < np.repeat(kept, shared)]
        return _packed(entries, entries["block"].astype(np.int64), like)

    return _passed_on(step)


def _joined(percent: int):
    """Of one block of columns: each node with the smallest that it is joined to."""

    def step(block: int, packed: bytes, like: pa.Schema) -> pa.Table:
        entries, near = _by_column(packed, HELD, percent)
        first = np.maximum.accumulate(np.where(near, 0, np.arange(len(entries))))
        nodes, least = smallest_reached(entries["node"], entries["node"][first])
        return _filled({"node": nodes[nodes != least], "joined": least[nodes != least]}, like)

    return _passed_on(step)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the numbers of shared elements, added up over blocks of columns."""
    count = len(sets)
    owner = np.repeat(np.arange(count), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = held[column] > 1
    owner = owner[common][np.argsort(column[common], kind="stable")]
    held = held[held > 1]
    starts = np.cumsum(held) - held
    total = np.zeros((count, count), np.float32)
    for size in np.unique(held[held < DENSE]):
        left, right = np.triu_indices(size, 1)
        for some in np.array_split(starts[held == size], max(1, (held == size).sum() * len(left) // 1_000_000)):
            members = owner[some[:, None] + np.arange(size)]
            total += np.bincount((members[:, left] * count + members[:, right]).ravel(), minlength=count * count).reshape(count, count)
    wide = np.flatnonzero(held >= DENSE)
    for some in np.array_split(wide, max(1, -(-len(wide) // 2048))):
        block = np.zeros((count, len(some)), np.float32)
        for i, column in enumerate(some):
            block[owner[starts[column] : starts[column] + held[column]], i] = 1
        total += np.triu(block @ block.T, 1)
    return total + total.T


def _linked(percent: int):
    """Of one block of the product: each node with the smallest node that its links reach within the block."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node")
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        links = np.eye(len(sets), dtype=bool)
        for i, shared in enumerate(overlaps(sets).astype(np.int32)):
            links[i] |= 100 * shared.astype(np.int64) >= percent * (sizes[i] + sizes - shared)
        nodes = rows["node"].to_numpy()
        one, two = np.nonzero(links)
        return pd.DataFrame(dict(zip("ab", smallest_reached(nodes[one], nodes[two]))))

    return run


def _sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in small_slices(batches):
        found, sizes = shingle_sets(_text_of(part))
        packed = [s.tobytes() for s in np.split(found, np.cumsum(sizes)[:-1])]
        names = ["node", "places"]
        columns = [part.column(part.schema.get_field_index(name)) for name in names]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(packed, pa.binary())], [*names, "shingles"])


def _product(texts: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) found in the blocks that ``nodes`` (``row``, ``node``, ``places``) are put in.

    Lists of places take far more memory than their files suggest, so ``nodes`` is never broadcast.
    """
    sets = texts.join(nodes.hint("shuffle_hash"), "row").select("node", "places", "text").mapInArrow(_sets_of, f"node long, places {PLACES}, shingles binary")
    blocks = sets.select(F.explode("places").alias("place"), "node", "shingles").groupBy("place")
    return blocks.applyInPandas(_linked(percent), "a long, b long")


def _linked_groups(texts: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(``node``, ``component``) of every linked node among ``nodes`` (``row``, ``node``, ``size``, ``cluster``, ``parts``).

    ``parts`` says into how many parts a cluster is cut; small ones, below 1, share blocks.
    """
    def place(home, part, piece):
        return F.struct(*(c.cast("long").alias(n) for c, n in ((home, "home"), (part, "part"), (piece, "slice"))))

    # Most texts are in no cluster, so all of them are shuffled only here, not for every product.
    texts = staged(texts.join(nodes.select("row").hint("shuffle_hash"), "row", "left_semi"), "clustered-texts")
    small = F.col("parts") <= 0.25
    sharing = nodes.where(small).agg(2 * F.greatest(F.count(F.lit(1)) / PART, F.sum("size") / SHINGLES)).first()[0] or 0
    cluster, parts = F.col("cluster"), F.ceil("parts")
    part = F.pmod(F.xxhash64("node"), parts)
    also = (parts > 1) & (F.pmod(F.xxhash64(F.lit(5), "node"), F.lit(OVERLAP)) == 0)
    own = place(cluster, part, F.lit(0))
    places = (F.when(small, F.array(place(F.pmod(F.xxhash64("cluster"), F.lit(math.ceil(sharing) + 1)), F.lit(0), F.lit(-1))))
              .when(also, F.array(own, place(cluster, F.pmod(part + 1, parts), F.lit(0)))).otherwise(F.array(own)))
    groups = components(_product(texts, nodes.select("row", "node", places.alias("places")), percent))

    # Nodes outside the largest group of a divided cluster may have links to any of its parts.
    divided = staged(nodes.where("parts > 1").join(groups.hint("merge"), "node", "left").withColumn("group", F.coalesce("component", "node")), "divided-clusters")
    if divided.isEmpty():
        return groups
    counts = divided.groupBy("cluster", "group").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("cluster").agg(F.max_by("group", F.struct("n", "group")).alias("largest"))
    # Sizes of linked sets are at most one step apart, so each pair meets in a band of two steps.
    step = F.floor(F.log("size") / (1.02 * math.log(100 / percent) + 0.001))
    banded = divided.join(largest, "cluster").select(
        "row", "node", "size", (F.col("group") != F.col("largest")).alias("outside"), F.explode(F.array(step, step + 1)).alias("band"), "cluster")
    banded = banded.withColumn("home", F.xxhash64("cluster", "band")).drop("cluster", "band")
    cut = lambda who: F.ceil(F.greatest(F.count_if(who) / PART, F.sum(F.when(who, F.col("size"))) / SHINGLES))
    bands = banded.groupBy("home").agg(cut(F.lit(True)).alias("parts"), cut(F.col("outside")).alias("slices")).where("slices > 0")
    parts, slices, zero = F.col("parts"), F.col("slices"), F.lit(0).cast("long")
    part, piece = F.pmod(F.xxhash64("node"), parts), F.pmod(F.xxhash64(F.lit(3), "node"), slices)
    as_member = F.transform(F.sequence(zero, slices - 1), lambda i: place(F.col("home"), part, i))
    as_outsider = F.transform(F.sequence(zero, parts - 1), lambda i: place(F.col("home"), i, piece))
    places = F.when(F.col("outside"), F.array_union(as_member, as_outsider)).otherwise(as_member)
    undecided = banded.join(bands.hint("merge"), "home").groupBy("row", "node").agg(F.flatten(F.collect_list(places)).alias("places"))
    undecided = staged(undecided, "undecided-nodes")
    if undecided.isEmpty():
        return groups
    return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_product(texts, undecided, percent)))


def group_near_copies(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``row`` and ``is_first`` for every row of ``documents``.

    ``component_id`` is the smallest id that links reach from the row.  A text with
    fewer than five words has all of them as one shingle; a text without words, or
    null, links with nothing and keeps its own id.  ``row`` is the key of the row's id
    and text, and ``is_first`` marks one row of each group.  Ids may be null or repeated; equal texts are linked all the same.
    """
    ship_library(documents.sparkSession)
    texts = documents.select("doc_id", row_key(F.col("doc_id"), F.col("text"))["a"].alias("row"), "text")
    # Tables of nodes grow with the documents: joins merge them, as the driver has no room to broadcast them.
    length = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = length // BLOCK + 8
    kind = documents.schema["doc_id"].dataType.simpleString()
    types = f"doc_id {kind}, row long, size long, node long, place long, joined long, entries binary"
    matrix = texts.mapInArrow(_incidence(blocks, percent), types)
    for step in (_held(percent, blocks), _rarest(percent), _joined(percent)):
        matrix = matrix.groupBy("place").applyInArrow(step, types)
    matrix = staged(matrix.drop("place", "entries"), "joined-nodes")
    rows = matrix.where("joined is null").drop("joined")

    # One row for each distinct set: how many rows hold it, and the first of them.
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row").alias("order")
    nodes = rows.where("size > 0").select("node", "size", order).groupBy("node")
    nodes = staged(nodes.agg(F.count(F.lit(1)).alias("held"), F.min("size").alias("size"), F.min("order").alias("least")), "distinct-sets")
    clusters = staged(components(matrix.where("joined is not null").select("node", "joined")).withColumnRenamed("component", "cluster"), "clusters")
    chosen = nodes.select("node", "size", F.col("least.row").alias("row")).join(clusters.hint("merge"), "node")
    parts = F.greatest(F.count(F.lit(1)) / PART, F.sum("size") / SHINGLES)
    chosen = staged(chosen.join(chosen.groupBy("cluster").agg(parts.alias("parts")).hint("merge"), "cluster"), "clustered-nodes")
    groups = _linked_groups(texts.select("row", "text"), chosen, percent)

    linked = nodes.join(groups.hint("merge"), "node", "left").withColumn("group", F.coalesce("component", "node")).where("component is not null or held > 1")
    linked = staged(linked.select("node", "held", "group", "least"), "linked-sets")
    firsts = linked.groupBy("group").agg(F.count(F.lit(1)).alias("held"), F.min("least").alias("least")).withColumnRenamed("group", "key")
    named = join_counted(linked.drop("least"), staged(firsts, "group-names"), F.col("group"), F.col("node"), merge=True)
    facts = staged(named.select(F.col("node").alias("key"), "held", F.col("fact.least").alias("least")), "set-names")
    found = join_counted(rows, facts, F.when(F.col("size") > 0, F.col("node")), F.col("row"), merge=True)
    least, alone = F.col("fact.least"), F.col("fact").isNull()
    return found.select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(alone, F.col("doc_id")).otherwise(least["doc_id"]).alias("component_id"),
        "row", (alone | (least["row"] == F.col("row"))).alias("is_first"),
    )


def drop_near_copies(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``documents`` without near copies: of each group, one row with the smallest id stays."""
    stays = group_near_copies(documents, percent).where("is_first").select("row").distinct()
    names = [F.col(f"`{name}`") for name in documents.columns]
    kept = documents.select(row_key(F.col("doc_id"), F.col("text"))["a"].alias("row"), F.struct(*names).alias("document"))
    return kept.join(stays.hint("shuffle_hash"), "row", "left_semi").dropDuplicates(["row"]).select("document.*")


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: the size of its shingle set and the group of near copies it belongs to."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return group_near_copies(documents).select("doc_id", "n_shingles", "component_id")
