"""From stored documents to training tokens, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all that the one before
it kept: documents with unusual statistics go, then lines that many documents
share, then near copies; sources are mixed to their target weights, and the mix
is encoded as sentence pieces.  Every stage's result is written to the shared
folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibralert.llm.line_dedup import drop_shared_lines
from vibralert.llm.mixing import mix_sources
from vibralert.llm.ngram_join import drop_near_copies
from vibralert.llm.piece_tokens import encode_texts
from vibralert.llm.quality_rules import reject_outliers
from vibralert.llm.row_keys import staged
from vibralert.sources.tables import table_path


def keep_ordinary(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return reject_outliers(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents without the lines that ten or more of them share."""
    shorter = drop_shared_lines(docs)
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shorter.select(*(F.col(f"`{name}`") for name in docs.columns))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document of the mix."""
    return encode_texts(docs.select("doc_id", "lang", "source", "text"))


STAGES = [
    ("quality rules", keep_ordinary),
    ("line dedup", drop_common_lines),
    ("near copies", keep_one_copy),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
