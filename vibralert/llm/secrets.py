"""Finding credentials in texts: by pattern, and by how random a string looks.

Patterns find the forms that credentials are usually written in.  Other long
strings are judged by two Markov models over characters, one of random strings
and one of ordinary identifiers: the log-likelihood ratio of the two, per
character, tells how much likelier a string is random.  Both models are
counted from labelled samples.  Everything runs as built-in expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vibralert.llm.row_keys import staged
from vibralert.sources.tables import table_path

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Credentials by form: kind, pattern, group that holds the value, least characters of the value,
#: and a pattern that finds something in every text with a value that long.
FORMS = [
    ("assign", ASSIGNED, 2, 6, ASSIGNED),
    ("access", r"AKIA[A-Z0-9]+", 0, 20, r"AKIA[A-Z0-9]{16,}"),
    ("hex", r"[0-9a-f]+", 0, 24, r"[0-9a-f]{24,}"),
]
#: Strings outside those forms that the models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Ordinary identifiers and long words, the samples of the second model.
IDENTIFIER = r"[A-Za-z][A-Za-z0-9_-]{7,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: Documents that give identifiers, and strings of each label, that training uses at most.
SAMPLE_DOCUMENTS, SAMPLE_STRINGS = 2_000, 50_000
#: Share of evenly random strings in the model of secrets, for alphabets that the samples lack.
EVEN = 0.3
#: Log-likelihood ratio per character from which a string counts as random.
LEAST_RATIO = 0.8
SPAN = "array<struct<start:bigint,kind_order:int,end:bigint,kind:string,value:string>>"


def find_spans(text: Column, kind: str, order: int, pattern: str, group: int = 0, least: int = 0, quick: str | None = None) -> Column:
    """Leftmost matches that don't overlap, with their places in code points, as an array of structs.

    ``least``: shorter values are dropped after matching, so they still use up their text.
    ``quick``: pattern that every text with a span matches, by default ``pattern``; other texts are passed over.
    """
    found = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
        F.split(text, pattern, -1).alias("between"),
    )

    def place(so_far: Column, i: Column, parts: Column) -> Column:
        start = so_far["at"] + F.length(F.get(parts["between"], i))
        end = start + F.length(F.get(parts["whole"], i))
        value = F.get(parts["value"], i)
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(kind).alias("kind"), value.alias("value"))
        more = F.when(F.length(value) >= least, F.array(span)).otherwise(F.array().cast(SPAN))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], more).alias("spans"))

    none = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("spans"))
    # Held in an array of one element, the matches are found once and not once per span.
    all_ = F.transform(
        F.array(found),
        lambda parts: F.aggregate(
            F.sequence(F.lit(0), F.size(parts["whole"]) - 1), none, lambda so_far, i: place(so_far, i, parts), lambda so_far: so_far["spans"]
        ),
    )[0]
    return F.when(text.rlike(quick or pattern), all_).otherwise(F.array().cast(SPAN))


def pair_counts(strings: DataFrame) -> dict[tuple[str, str], int]:
    """How often each character follows each other one in the column ``value``; other characters count as "?"."""
    value = F.regexp_replace("value", f"[^{ALPHABET}]", "?")
    pairs = strings.where(F.length("value") >= 2).select(
        F.explode(F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring(value, i, F.lit(2)))).alias("pair")
    )
    return {(row["pair"][0], row["pair"][1]): row["count"] for row in pairs.groupBy("pair").count().collect()}


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters, from samples of ``value`` and ``is_secret``.

    Pairs that a label rarely shows lean on how common their second character is
    there; a label without samples stands for evenly random strings.
    """
    letters = ALPHABET + "?"

    def chances(counts: dict[tuple[str, str], int]) -> list[float]:
        second = {b: sum(counts.get((a, b), 0) for a in letters) + 0.5 for b in letters}
        all_ = sum(second.values())
        first = {a: sum(counts.get((a, b), 0) for b in letters) for a in letters}
        return [(counts.get((a, b), 0) + 2 * second[b] / all_) / (first[a] + 2) for a in letters for b in letters]

    secret, ordinary = (chances(pair_counts(samples.where(F.col("is_secret") == label))) for label in (True, False))
    return [math.log(((1 - EVEN) * s + EVEN / len(letters)) / o) for s, o in zip(secret, ordinary)]


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's pairs of characters, over 0 where it rather looks random."""
    # Parsed from one literal, the table is a single constant of the plan.
    table = F.split(F.lit(" ".join(f"{r:.5f}" for r in ratios)), " ").cast("array<double>")
    size = len(ALPHABET) + 1

    def code(i: Column) -> Column:
        at = F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1)))
        return F.when(at > 0, at - 1).otherwise(size - 1)

    steps = F.sequence(F.lit(1), F.length(value) - 1)
    total = F.aggregate(steps, F.lit(0.0), lambda so_far, i: so_far + F.get(table, code(i) * size + code(i + 1)))
    return F.when(F.length(value) >= 2, total / (F.length(value) - 1)).otherwise(F.lit(0.0))


def labelled_samples(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Strings that a form marks as secret, and ordinary identifiers from texts without those; both bounded."""
    secret = spans.select(F.explode("base.value").alias("value")).distinct()
    text = F.col("text")
    for *_, quick in FORMS:
        text = F.regexp_replace(text, quick, " ")
    some = documents.select("text").orderBy(F.xxhash64("text"), "text").limit(SAMPLE_DOCUMENTS)
    ordinary = some.select(F.explode(F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0))).alias("value")).distinct()
    few = lambda strings: strings.orderBy(F.xxhash64("value"), "value").limit(SAMPLE_STRINGS)
    return few(secret).withColumn("is_secret", F.lit(True)).union(few(ordinary).withColumn("is_secret", F.lit(False)))


def find_secrets(documents: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """Every column of ``documents`` but ``text``, with ``base`` and ``spans``.

    ``base`` has the matches of ``FORMS``, ``spans`` also the strings that the
    models find random; each is an array of (start, kind, end, value), in order of
    start, counted in code points.  ``samples`` (``value``, ``is_secret``) trains the
    models; by default the matches of the forms and other identifiers of the
    documents do.  A null text is empty and has no spans.  Input columns named like
    the added ones are replaced.
    """
    documents = documents.drop("base", "spans", "candidates")
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*(find_spans(text, kind, i, *form) for i, (kind, *form) in enumerate(FORMS)))
    candidates = find_spans(text, "random", len(FORMS), CANDIDATE)
    others = [f"`{name}`" for name in documents.columns if name != "text"]
    spans = staged(documents.select(*others, F.array_sort(base).alias("base"), candidates.alias("candidates")), "secret-spans")
    ratios = train_ratios(samples if samples is not None else labelled_samples(documents, spans))

    def is_new(span: Column) -> Column:
        apart = ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        mixed = span["value"].rlike("[0-9]") & span["value"].rlike("[A-Za-z]")
        return apart & mixed & (randomness(span["value"], ratios) >= LEAST_RATIO)

    return spans.select(*others, "base", F.array_sort(F.concat("base", F.filter("candidates", is_new))).alias("spans"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: matches of each form and a digest of their places, and all spans."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return find_secrets(documents).select(
        "doc_id", *(of_kind(kind) for kind, *_ in FORMS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
