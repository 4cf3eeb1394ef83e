"""Grouping spelling variants: each word with the frequent word it is a slip of.

Two words are near when one inserted, deleted or replaced character turns one into
the other.  They are found by permuterm rotations.  A word and a terminator form a
ring, which is read from every place:

- Reading all but one character gives the ring's prefixes that skip an edited
  character.  Words of equal length that differ in one place share one of these.
- Reading the whole ring of a shorter word gives the same text as reading the ring of
  a longer one without its extra character.

So all rotations are sorted, and near words lie in one range of equal texts.  Such a
range holds at most one word for each character of the alphabet.  A scan hands each
word the number of the others and the best of them, and no pairs are written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vibralert.llm.line_dedup import LOWER, UPPER
from vibralert.llm.row_keys import staged
from vibralert.llm.text_bytes import span_hashes
from vibralert.workers import ship_library

LETTERS = "[A-Za-zÀ-ÿ]+"
#: Ends a word on its ring; words that hold it take no part.
END = "\n"
#: Rotations longer than this are written as their first half and a hash of the whole, so a long word takes no more room.
LONGEST = 64
#: Rotations that are handed on at a time.
SLICE = 50_000


def words_in(text: Column) -> Column:
    """The maximal runs of Latin letters in a text, A-Z in lower case; null or empty: none."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LETTERS), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, UPPER, LOWER))


def _read(ring: str, starts: range, length: int) -> list[str]:
    """``length`` characters of the ring from each start."""
    if length <= LONGEST:
        return [ring[at : at + length] for at in starts]
    raw = np.frombuffer(ring.encode("utf-32-le"), np.uint8)
    at = 4 * np.arange(starts.start, starts.stop)
    return [ring[i : i + LONGEST // 2] + f"{mark:016x}" for i, mark in zip(starts, span_hashes(raw, at, at + 4 * length).tolist())]


def rotations(word: str) -> Iterator[tuple[list[str], list[bool], list[bool]]]:
    """In slices: rotations of a word, whether each skips a character, and whether the next character differs from that.

    Leaving out any character of a run of equal ones gives the same shorter word, so
    only the last of them may count it.
    """
    size, ring = len(word), word + END + word
    for first in range(0, size + 1, SLICE):
        whole = range(first, min(first + SLICE, size + 1))
        skipped = range(first, min(first + SLICE, size))
        texts = _read(ring, whole, size + 1) + _read(ring, range(skipped.start + 1, skipped.stop + 1), size)
        yield texts, [False] * len(whole) + [True] * len(skipped), [False] * len(whole) + [ring[i] != ring[i + 1] for i in skipped]


def _rotated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def packed() -> pa.RecordBatch:
        done = pa.RecordBatch.from_pydict({
            "place": pa.array(np.repeat(places, sizes), pa.int64()), "rotation": texts, "skips": pa.array(skips, pa.bool_()), "counts": pa.array(counts, pa.bool_())})
        for rows in (places, sizes, texts, skips, counts):
            rows.clear()
        return done

    places, sizes, texts, skips, counts = [], [], [], [], []
    for batch in batches:
        for place, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for some, skipping, counting in rotations(word):
                places.append(place)
                sizes.append(len(some))
                texts += some
                skips += skipping
                counts += counting
                if len(texts) >= SLICE:
                    yield packed()
    if texts:
        yield packed()


def near_words(ranked: DataFrame) -> DataFrame:
    """(``place``, ``n_near``, ``best``) of the words that have near ones; ``ranked`` has distinct words and their ``place``.

    ``best`` is the smallest place among a word's near words.
    """
    rows = ranked.select("place", "word").mapInArrow(_rotated, "place long, rotation string, skips boolean, counts boolean")
    same = Window.partitionBy("rotation")
    scan = same.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    skips, counts = F.col("skips").cast("long"), F.col("counts").cast("long")
    found = rows.select(
        "place", "skips", "counts", F.first("place").over(scan).alias("first"), F.nth_value("place", 2).over(scan).alias("second"),
        F.sum(skips).over(scan).alias("longer"), F.sum(counts).over(scan).alias("counted"), F.count(F.lit(1)).over(scan).alias("all"),
    ).where("second is not null")
    shorter = F.when(F.col("counts"), F.col("all") - F.col("longer")).otherwise(0)
    others = F.when(F.col("skips"), F.col("longer") - 1 + shorter).otherwise(F.col("counted"))
    best = F.when(F.col("place") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    return found.groupBy("place").agg(F.sum(others).alias("n_near"), F.min(best).alias("best"))


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every distinct word.

    ``words`` has one row for each occurrence, in the column ``word``; other columns are
    ignored.  Words with fewer than ``min_length`` characters or ``min_count`` occurrences (``n``) take no part,
    nor do null ones.  ``n_near`` counts a word's near words.  The most frequent of them
    (of equally frequent ones the first in code-point order) is its ``form`` if it is at
    least ``ratio`` times as frequent, which must be above 1; else ``form`` and
    ``form_n`` are null.  ``root`` is where following the forms ends, the word itself if it has none.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in a circle")
    ship_library(words.sparkSession)
    usable = (F.char_length("word") >= min_length) & ~F.contains("word", F.lit(END))
    counted = words.where(usable).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    # Places follow the order in which words are preferred as forms; saved, they stay the same for all that follows.
    ranked = staged(counted, "word-counts").orderBy(F.desc("n"), "word").withColumn("place", F.monotonically_increasing_id())
    ranked = staged(ranked, "ranked-words")
    forms = ranked.select(F.col("place").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = near_words(ranked).join(forms, "best")
    rows = ranked.join(near, "place", "left")
    frequent = F.col("form_n") >= F.col("n") * ratio
    chosen = [F.when(frequent, F.col(name)).alias(name) for name in ("form", "form_n")]
    up = F.when(frequent, F.col("best")).otherwise(F.col("place")).alias("up")
    rows = staged(rows.select("place", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *chosen, up), "near-words")

    # Frequency grows by the ratio with each form, which bounds the chain; each step doubles how far it was followed.
    highest = rows.agg(F.max("n")).first()[0] or 1
    paths = rows.where("up != place").select("place", "up")
    for _ in range(math.ceil(math.log2(1 + math.log(highest, ratio)))):
        further = paths.select(F.col("place").alias("up"), F.col("up").alias("next"))
        paths = staged(paths.join(further, "up", "left").select("place", F.coalesce("next", "up").alias("up")), "word-roots")
    roots = paths.join(ranked.select(F.col("place").alias("up"), F.col("word").alias("root")), "up").select("place", "root")
    return rows.join(roots, "place", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
