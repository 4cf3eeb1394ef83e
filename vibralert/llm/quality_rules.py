"""Rejecting documents whose statistics are outliers among documents like them.

Each text gets counts that describe its form (words, symbols, repeated lines
and passages).  Fixed rules reject texts that are nearly empty or repeat
themselves.  The others are compared with documents of the same language and
source: their transformed statistics form a vector, and the minimum covariance
determinant (MCD) gives the centre and spread of each group's ordinary majority.
They are blended with those of the whole language, which count for less the more
rows a group has, so small groups are judged by their own style too.  A document is rejected when its Mahalanobis distance from that centre is too
large.  MCD is fitted by concentration steps: estimate centre and spread from
the rows nearest so far, measure all rows again, repeat.  Each step is an
aggregation over all rows, so a large group costs no task more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibralert.llm.row_keys import row_key, staged
from vibralert.llm.text_bytes import byte_view, mix, small_slices, span_hashes, window_hashes, word_spans
from vibralert.sources.tables import table_path
from vibralert.workers import ship_library

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 20
#: Percentage of words in repeated windows above which a text is rejected.
MOST_REPEATED = 30
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_stutters"]
#: Smallest spread of each transformed statistic: smaller differences than this never make an outlier.
LEAST_SPREAD = {"symbols": 0.08, "stutters": 0.08, "word_length": 0.12, "upper": 0.06}
#: The language's centre and spread count as much as so many rows of a group.
LANGUAGE_ROWS = 100
#: Stands for all sources of a language; keys of sources are empty or start with "=".
ALL_SOURCES = "*"
#: Share of each group that counts as its ordinary majority.
MAJORITY = 0.75
#: The same quantile of the squared distance for normally distributed vectors of four statistics.
MAJORITY_DISTANCE = 5.385
#: Squared distance beyond which a document is rejected; one normal row in a million lies farther out.
MOST_DISTANCE = 33.4
STEPS = 3


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _found_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(equal to an earlier key, equal to any other key)."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:][same]] = True
    any_[order[1:][same]] = True
    any_[order[:-1][same]] = True
    return earlier, any_


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts in ``COUNTS`` for each text."""
    raw, offsets = byte_view(texts)
    rows = len(offsets) - 1
    starts, ends, row = word_spans(raw, offsets)
    letters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80, dtype=np.int64)])
    counts = {"n_words": np.bincount(row, minlength=rows)}
    counts["word_chars"] = np.bincount(row, letters[ends] - letters[starts], rows).astype(np.int64)
    symbols = np.zeros(256, bool)
    symbols[list(SYMBOLS.encode())] = True
    counts["n_symbols"] = _per_row(symbols[raw], offsets)
    counts["n_upper"] = _per_row((raw >= 65) & (raw <= 90), offsets)

    salt = mix(np.arange(rows, dtype=np.uint64) + np.uint64(1))
    breaks = np.flatnonzero(raw == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(raw)]
    line_ends = np.concatenate([line_starts[1:], [len(raw)]])[: len(line_starts)]
    line_ends = line_ends - ((line_ends > line_starts) & (raw[line_ends - 1] == 10) if len(line_ends) else 0)
    first_word = np.searchsorted(starts, line_starts)
    worded = np.zeros(len(line_starts), bool)
    inside = first_word < len(starts)
    worded[inside] = starts[first_word[inside]] < line_ends[inside]
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_row = np.searchsorted(offsets, line_starts, side="right") - 1
    earlier, _ = _found_before(span_hashes(raw, line_starts, line_ends) ^ salt[line_row])
    counts["n_dup_lines"] = np.bincount(line_row[earlier], minlength=rows)

    words = span_hashes(raw, starts, ends)
    again = np.flatnonzero((words[1:] == words[:-1]) & (row[1:] == row[:-1])) + 1
    counts["n_stutters"] = np.bincount(row[again], minlength=rows)
    windows = window_hashes(words, WINDOW)
    whole = row[: len(windows)] == row[WINDOW - 1 : WINDOW - 1 + len(windows)]
    at = np.flatnonzero(whole)
    _, twice = _found_before(windows[at] ^ salt[row[at]])
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, at[twice], 1)
    np.add.at(change, at[twice] + WINDOW, -1)
    covered = np.cumsum(change[:-1]) > 0
    counts["n_repeat_words"] = np.bincount(row[covered], minlength=rows)
    return counts


def _with_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in small_slices(batches):
        counts = text_statistics(part.column(part.schema.get_field_index("text")))
        others = [i for i, name in enumerate(part.schema.names) if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(part.column(i) for i in others), *(pa.array(counts[name], pa.int64()) for name in COUNTS)],
            [*(part.schema.names[i] for i in others), *COUNTS],
        )


def _features() -> dict:
    """The transformed statistics: roots and logarithms bring their ordinary values near a normal shape."""
    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "stutters": F.sqrt(F.col("n_stutters") / words),
        "word_length": F.log(letters / words),
        "upper": F.sqrt(F.col("n_upper") / letters),
    }


def _to_centres(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance from each group's sums."""
    names = list(LEAST_SPREAD)
    floor = np.diag(np.square(list(LEAST_SPREAD.values())))
    for groups in batches:
        centres, inverses = [], []
        for _, g in groups.iterrows():
            n = max(g["n"], 1)
            mean = np.array([g[a] for a in names]) / n
            square = np.array([[g[f"{min(a, b)}_{max(a, b)}"] for b in names] for a in names]) / n
            centres.append(mean)
            inverses.append(np.linalg.inv(square - np.outer(mean, mean) + floor).ravel())
        yield pd.DataFrame({"lang_key": groups["lang_key"], "source_key": groups["source_key"], "centre": centres, "inverse": inverses})


def _distance():
    """Squared Mahalanobis distance of a row joined with its group's centre."""
    names = list(LEAST_SPREAD)
    off = [F.col(name) - F.col("centre")[i] for i, name in enumerate(names)]
    terms = [off[i] * off[j] * F.col("inverse")[i * len(names) + j] for i in range(len(names)) for j in range(len(names))]
    return sum(terms[1:], terms[0])


def _fitted(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each group's ordinary majority, how far that majority reaches, and the group's size."""
    names, group = list(LEAST_SPREAD), ["lang_key", "source_key"]
    sums = [F.count(F.lit(1)).alias("n"), *(F.sum(a).alias(a) for a in names)]
    sums += [F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a in names for b in names if a <= b]
    types = "lang_key string, source_key string, centre array<double>, inverse array<double>"
    middles = rows.groupBy(*group).agg(*(F.percentile_approx(a, F.lit(0.5), F.lit(1000)).alias(a) for a in names))
    flat = [1.0 / spread**2 if i == j else 0.0 for i, spread in enumerate(LEAST_SPREAD.values()) for j in range(len(names))]
    centres = middles.select(*group, F.array(*names).alias("centre"), F.array(*map(F.lit, flat)).alias("inverse"))
    # What is joined with all rows is read from a table: its size is known, so the rows stay where they are.
    centres = staged(centres, "document-groups")
    for step in range(STEPS + 1):
        measured = rows.join(centres, group).withColumn("distance", _distance())
        reach = F.percentile_approx("distance", F.lit(MAJORITY), F.lit(1000)).alias("reach")
        reach = measured.groupBy(*group).agg(reach, F.count(F.lit(1)).alias("members"))
        reach = staged(reach, "document-groups")
        if step == STEPS:
            return staged(centres.join(reach, group), "document-groups")
        nearest = measured.join(reach, group).where("distance <= reach")
        centres = staged(nearest.groupBy(*group).agg(*sums).mapInPandas(_to_centres, types), "document-groups")


def _blend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each group, blended with its language's by the group's size.

    The covariance is that of the two mixed: it includes the way between their
    centres, so a group's own style is no outlier, however far it is from the language's.
    """
    size = len(LEAST_SPREAD)
    for groups in batches:
        centres, inverses = [], []
        for _, g in groups.iterrows():
            own = g["members"] / (g["members"] + LANGUAGE_ROWS)
            parts = []
            for name in ("", "language_"):
                spread = np.linalg.inv(np.reshape(g[f"{name}inverse"], (size, size)))
                parts.append((np.array(g[f"{name}centre"]), spread * max(g[f"{name}reach"] / MAJORITY_DISTANCE, 1.0)))
            (centre, spread), (language_centre, language_spread) = parts
            apart = centre - language_centre
            mixed = own * spread + (1 - own) * language_spread + own * (1 - own) * np.outer(apart, apart)
            centres.append(own * centre + (1 - own) * language_centre)
            inverses.append(np.linalg.inv(mixed).ravel())
        yield pd.DataFrame({"lang_key": groups["lang_key"], "source_key": groups["source_key"], "centre": centres, "inverse": inverses})


def _group_centres(rows: DataFrame) -> DataFrame:
    """What the rows of each language and source are measured by."""
    fitted = _fitted(rows.withColumn("source_key", F.explode(F.array("source_key", F.lit(ALL_SOURCES)))))
    whole = fitted.where(F.col("source_key") == ALL_SOURCES)
    whole = whole.select("lang_key", *(F.col(name).alias(f"language_{name}") for name in ("centre", "inverse", "reach")))
    types = "lang_key string, source_key string, centre array<double>, inverse array<double>"
    return staged(fitted.where(F.col("source_key") != ALL_SOURCES).join(whole, "lang_key").mapInPandas(_blend, types), "document-groups")


def judge(documents: DataFrame) -> DataFrame:
    """Every column of ``documents`` but ``text``, with its counts, ``base_failed``, ``distance`` and ``kept``.

    Needs ``text``, ``lang`` and ``source``; null languages and sources form groups
    of their own and a null text has no words.  ``kept`` is false for texts that
    fail a fixed rule and for outliers of their group.  Equal rows get equal
    results.  Input columns named like the added ones are replaced.
    """
    ship_library(documents.sparkSession)
    others = [name for name in documents.columns if name not in ("text", *COUNTS, "base_failed", "distance", "kept")]
    packed = F.struct(*(F.col(f"`{name}`") for name in others)).alias("document")
    given = documents.select(packed, "text", "lang", "source")
    types = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in given.drop("text").schema), *(f"{name} bigint" for name in COUNTS)])
    counted = given.mapInArrow(_with_statistics, types)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    keys = {"lang_key": F.concat(F.lit("="), "lang"), "source_key": F.concat(F.lit("="), "source")}
    keys = {name: F.coalesce(key, F.lit("")) for name, key in keys.items()}
    rows = staged(counted.withColumns({**_features(), **keys, "base_failed": failed}), "document-statistics")

    group = ["lang_key", "source_key"]
    centres = _group_centres(rows.where("not base_failed").select(*group, *LEAST_SPREAD))
    measured = rows.join(centres, group, "left").withColumn("distance", _distance())
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MOST_DISTANCE)
    return measured.select("document.*", *COUNTS, "base_failed", "distance", kept.alias("kept"))


def reject_outliers(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``judge`` keeps, with all their columns."""
    row = row_key(F.col("text"), F.col("lang"), F.col("source"), F.col("doc_id"))
    rejected = judge(documents.select("text", "lang", "source", row.alias("row"))).where("not kept").select("row").distinct()
    given = documents.select(F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("document"), row.alias("row"))
    return given.join(rejected.hint("shuffle_hash"), "row", "left_anti").select("document.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: its counts, whether a fixed rule fails it and whether it is kept."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "lang", "source", "text")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
    return judge(documents).select(*columns)
