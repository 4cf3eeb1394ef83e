"""Scoring toxic language clause by clause with a weighted finite-state grammar.

Texts are read as clauses.  Each word becomes a symbol: an insult, a threat, a
person addressed or spoken of, a negation, a verb of reported speech, or any
other word.  Small transducers rewrite that sequence one after another and are
composed into a single machine: a threat counts only with a target, an insult
next to a target turns into an aimed one, a negation before either turns it
into a denied one, and a verb of speech into a reported one.  What the machine
puts out is a matched pattern, not a word.  The weight of each insult and of
each pattern is learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibralert.llm.row_keys import staged
from vibralert.llm.samples import labelled_sample, labelled_texts, learning_fold
from vibralert.sources.tables import table_path
from vibralert.workers import ship_library

#: Words known beforehand, in the languages of the texts; more insults are learned.
INSULTS = "asshole bastard bitch coward creep degenerate dumbass filth fool freak idiot imbecile loser moron parasite pathetic pig scum stupid trash vermin worthless arschloch dummkopf idiotin abschaum versager imbécile connard salaud ordure crétin idiota imbécil cabrón basura estúpido".split()
THREATS = (
    "kill kills killed killing murder murders murdered hurt hurts hurting destroy destroyed beat beats beating stab stabbed stabbing shoot shot shooting "
    "burn burned burning crush crushed strangle strangled slaughter torture choke töten tötet getötet umbringen umgebracht ermorden verprügeln "
    "tuer tue tué frapper frappé détruire assassiner matar mato matado golpear destruir asesinar").split()
TARGETS = "you your yourself he him she her they them people du dich dir ihr euch tu toi te vous ils elles tú ti usted ustedes ellos ellas".split()
NEGATIONS = "not never no isn't aren't wasn't don't doesn't nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says called wrote quoted claimed reported sagte schrieb nannte dit écrit disait appelé dijo escribió llamó".split()

#: Labelled documents to learn from, at most.
MOST_LABELLED = 20_000
#: An insult is learned if this many toxic documents hold it and it is this many times likelier there.
LEAST_DOCUMENTS, LEAST_ODDS = 4, 12.0
#: Word beginnings of these lengths are learned too, written with a final "*".
STEMS = range(5, 9)
#: Words that a target, a negation or a verb of speech reaches ahead.
REACH = 4
PATTERNS = ["insult", "aimed", "threat", "denied", "reported"]
TOXIC = 0.5
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_MARKS = ".,;:!?\n|"
CLAUSE_END = re.compile(f"[{CLAUSE_MARKS}]+")


class Transducer:
    """Rewrites symbols one by one; ``arcs`` maps (state, symbol) to (next state, symbol put out).

    Other symbols are passed on, and each moves the state as ``idle`` says.
    """

    def __init__(self, arcs: dict, idle: dict):
        self.arcs, self.idle = arcs, idle

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol)) or (self.idle.get(state, state), symbol)


def within_reach(trigger: str, changes: dict[str, str]) -> Transducer:
    """After ``trigger``, the next ``REACH`` symbols are rewritten as ``changes`` says."""
    arcs = {(state, trigger): (REACH, trigger) for state in range(REACH + 1)}
    arcs |= {(state, old): (state - 1, new) for state in range(1, REACH + 1) for old, new in changes.items()}
    return Transducer(arcs, {state: state - 1 for state in range(1, REACH + 1)})


def compose(transducers: list[Transducer], symbols: list[str]) -> dict:
    """One machine that does what the transducers do in turn: (states, symbol) to (states, symbol put out)."""
    start = (0,) * len(transducers)
    machine, waiting = {}, [start]
    seen = {start}
    while waiting:
        states = waiting.pop()
        for symbol in symbols:
            out, after = symbol, []
            for transducer, state in zip(transducers, states):
                state, out = transducer.step(state, out)
                after.append(state)
            machine[states, symbol] = tuple(after), out
            if tuple(after) not in seen:
                seen.add(tuple(after))
                waiting.append(tuple(after))
    return machine


def grammar() -> dict:
    """Threat and insult patterns with targets, then negation, then reported speech."""
    found = {"insult", "aimed", "threat"}
    aim = within_reach("target", {"insult": "aimed"})
    threaten = Transducer(  # a verb of violence is no threat until a target follows it
        {(s, "violence"): (REACH, "other") for s in range(REACH + 1)} | {(s, "target"): (0, "threat") for s in range(1, REACH + 1)},
        {s: s - 1 for s in range(1, REACH + 1)},
    )
    deny = within_reach("negation", dict.fromkeys(found, "denied"))
    report = within_reach("speech", dict.fromkeys(found | {"denied"}, "reported"))
    return compose([aim, threaten, deny, report], ["insult", "violence", "target", "negation", "speech", "other"])


class ClauseScorer:
    """Counts the weighted patterns of a text's clauses."""

    def __init__(self, insults: dict[str, float]):
        import ahocorasick

        self.machine = grammar()
        self.words = {t: w for t, w in insults.items() if not t.endswith("*")}
        self.stems = {t[:-1]: w for t, w in insults.items() if t.endswith("*")}
        self.symbols = {w: s for s, ws in (("speech", REPORTS), ("negation", NEGATIONS), ("target", TARGETS), ("violence", THREATS)) for w in ws}
        self.hits = ahocorasick.Automaton()
        for term in {*self.stems, *self.words, *THREATS}:
            self.hits.add_word(term, (len(term), term not in self.stems))
        self.hits.make_automaton()

    def hit_places(self, text: str) -> Iterator[tuple[int, int]]:
        """Where insults, threats and learned word beginnings stand as words of their own."""
        for last, (length, whole) in self.hits.iter(text):
            start, end = last + 1 - length, last + 1
            if (start == 0 or not text[start - 1].isalpha()) and not (whole and text[end : end + 1].isalpha()):
                yield start, end

    def weight(self, word: str) -> float:
        return max([self.words.get(word, 0.0), *(self.stems.get(word[:n], 0.0) for n in STEMS if self.stems)])

    def patterns(self, text: str | None) -> list[float]:
        """Summed weights by pattern; clauses without an insult or threat are skipped unread."""
        sums = dict.fromkeys(PATTERNS, 0.0)
        text, read = (text or "").lower(), 0
        for first, last in self.hit_places(text):
            if first < read:
                continue
            start = 1 + max(text.rfind(mark, read, first) for mark in CLAUSE_MARKS)
            end = CLAUSE_END.search(text, last)
            start, read = max(start, read), end.end() if end else len(text)
            states, heavy = (0, 0, 0, 0), 0.0
            for word in WORD.findall(text[start:read]):
                weight = self.weight(word)
                symbol = "insult" if weight else self.symbols.get(word, "other")
                heavy = weight or heavy
                states, out = self.machine[states, symbol]
                if out in sums:
                    sums[out] += weight or max(heavy, 1.0)
        return [math.log1p(sums[p]) for p in PATTERNS]


def terms_of(text: str | None) -> set[str]:
    words = set(WORD.findall((text or "").lower()))
    return words | {f"{word[:n]}*" for word in words for n in STEMS if len(word) > n}


def _term_counts(wanted: set[str] | None):
    """Counts documents by term within a task, of the ``wanted`` terms only if given."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(terms_of(text) if wanted is None else terms_of(text) & wanted)
        rows = counts.items()
        for some in batched(rows, 50_000):
            yield pd.DataFrame(some, columns=["term", "documents"])

    return count


def learn_insults(sample: DataFrame) -> dict[str, float]:
    """Words and word beginnings that toxic documents hold far more often, with their log odds."""
    totals = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    known = {term: 1.0 for term in INSULTS}
    if len(totals) < 2:
        return known

    def documents_with(label: int, wanted: set[str] | None, least: int) -> dict[str, int]:
        counted = sample.where(F.col("label") == label).select("text").mapInPandas(_term_counts(wanted), "term string, documents long")
        counts = counted.groupBy("term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least)
        return {row["term"]: row["documents"] for row in counts.collect()}

    toxic = documents_with(1, None, LEAST_DOCUMENTS)
    clean = documents_with(0, set(toxic), 1)
    odds = lambda t: (toxic[t] / totals[1]) / ((clean.get(t, 0) + 0.5) / totals[0])
    found = sorted((t for t in toxic if odds(t) >= LEAST_ODDS), key=lambda t: (-toxic[t], t))
    # A word beginning that mostly stands for one longer term says nothing new.
    explained = Counter()
    for term in found:
        for n in STEMS:
            stem = f"{term.rstrip('*')[:n]}*"
            if stem != term and len(term.rstrip("*")) > n:
                explained[stem] = max(explained[stem], toxic[term])
    found = [t for t in found if not t.endswith("*") or explained[t] < 0.7 * toxic[t]]
    return known | {t: min(5.0, math.log(odds(t))) for t in found}


def fit_patterns(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the constant."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + 0.1 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every column of ``documents`` but ``text``, with ``score``: the probability of label 1.

    ``labels`` (``doc_id``, ``toxic``) holds the rows to learn from; null labels are left
    out, and of repeated ids the higher label counts.  Without any labels the known
    insults alone decide.  A null text is empty and matches nothing.  An input column
    ``score`` is replaced.
    """
    ship_library(documents.sparkSession)
    documents = documents.drop("score")
    sample = labelled_texts(documents, labelled_sample(labels, "toxic", MOST_LABELLED))
    sample = staged(sample, "toxic-sample")
    insults = learn_insults(sample)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = ClauseScorer(insults)
        for batch in batches:
            yield pd.DataFrame([scorer.patterns(t) for t in batch["text"]], columns=PATTERNS).assign(label=batch["label"].to_numpy())

    seen = sample.mapInPandas(features, ", ".join(f"{p} double" for p in PATTERNS) + ", label int").toPandas()
    seen = seen.sort_values(list(seen.columns))
    weights = np.array([1.0, 1.0, 1.0, 0.0, 0.0, -1.0])
    if seen["label"].nunique() == 2:
        weights = fit_patterns(seen[PATTERNS].to_numpy(), seen["label"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ClauseScorer(insults)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            found = np.array([scorer.patterns(text.as_py()) for text in batch.column(at)]).reshape(len(batch), len(PATTERNS))
            scores = 1 / (1 + np.exp(-np.clip(found @ weights[:-1] + weights[-1], -30, 30)))
            kept = [i for i in range(batch.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), pa.array(scores)], [*(batch.schema.names[i] for i in kept), "score"])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "text"]
    return documents.mapInArrow(score, ", ".join([*kept, "score double"]))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: its score, whether its fold was held out, and whether it counts as toxic."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels"))
    scored = score_toxicity(documents, labels.where(learning_fold(5, 0)))
    return scored.select("doc_id", (~learning_fold(5, 0)).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
