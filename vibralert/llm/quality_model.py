"""Scoring documents for quality with word vectors and a small network.

Word vectors come from random indexing: every word has a fixed sparse random
vector, and its learned vector is the sum of the random vectors of its
neighbours over the whole corpus.  Words are hashed into a fixed number of
rows, so the table keeps its size on any corpus.  Beside each word its shape
("Aa", "a9", "a*") is indexed, which also describes words never seen before.
A document is the mean of its words' vectors plus how often words repeat.  A
two-layer network maps that to a probability, and a temperature fitted on rows
it was not trained on calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibralert.llm.row_keys import staged
from vibralert.llm.samples import added_up, in_pieces, labelled_sample, learning_fold
from vibralert.llm.text_bytes import byte_view, lower_ascii, mix, small_slices, span_hashes, word_spans
from vibralert.sources.tables import table_path
from vibralert.workers import ship_library

ROWS, DIMENSIONS, NEIGHBOURS, PIECES = 1 << 14, 32, (1, 2), 8
#: Numbers that describe one text.
POOLED = 2 * DIMENSIONS + len(NEIGHBOURS) + 2
#: Labelled documents that the network is trained on at most.
MOST_LABELLED = 40_000
HIDDEN, EPOCHS, BATCH, RATE = 24, 60, 256, 0.01
GOOD = 0.7
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:], _SHAPE[48:58] = 65, 97, 97, 57


def token_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Table rows of all words, of their shapes, the text of each word, and the number of texts."""
    raw, offsets = byte_view(texts)
    starts, ends, text = word_spans(raw, offsets)
    words = span_hashes(lower_ascii(raw), starts, ends)
    shape = _SHAPE[raw]
    changes = np.ones(len(raw), bool)
    changes[1:] = shape[1:] != shape[:-1]
    changes[starts] = True
    before = np.concatenate([[0], np.cumsum(changes)])
    shapes = span_hashes(shape[changes], before[starts], before[ends])
    short = lambda h: (h % np.uint64(ROWS)).astype(np.int64)
    return short(words), short(mix(shapes + np.uint64(5))), text, len(offsets) - 1


def random_index() -> tuple[np.ndarray, np.ndarray]:
    """Each row's two non-zero places and their signs."""
    draw = np.random.default_rng(11)
    return draw.integers(0, DIMENSIONS, (2, ROWS)), draw.choice([-1.0, 1.0], (2, ROWS))


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, signs = random_index()
    total = np.zeros(ROWS * DIMENSIONS)
    for part in small_slices(batches):
        words, shapes, text, _ = token_rows(part.column(part.schema.get_field_index("text")))
        for rows in (words, shapes):
            for step in NEIGHBOURS:
                together = text[step:] == text[:-step]
                left, right = rows[:-step][together], rows[step:][together]
                for word, near in ((left, right), (right, left)):
                    at = word * DIMENSIONS
                    for place, sign in zip(places, signs):
                        total += np.bincount(at + place[near], sign[near], len(total))
    yield pa.RecordBatch.from_pydict(in_pieces(total, PIECES), pa.schema([("piece", pa.int32()), ("task", pa.int32()), ("numbers", pa.binary())]))


def word_vectors(documents: DataFrame) -> np.ndarray:
    """The learned vectors of all table rows, each of length 1, from every text of ``documents``."""
    parts = documents.select("text").mapInArrow(_neighbour_sums, "piece int, task int, numbers binary")
    total = added_up(parts, "float64")
    vectors = total.reshape(ROWS, DIMENSIONS) if len(total) else np.zeros((ROWS, DIMENSIONS))
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One vector per text: mean word vector, mean shape vector, repeats and length."""
    words, shapes, text, count = token_rows(texts)
    sizes = np.bincount(text, minlength=count)
    least = np.maximum(sizes, 1)
    ends = np.cumsum(sizes)
    columns = []
    for rows in (words, shapes):
        sums = np.array([vectors[rows[end - size : end]].sum(axis=0) for size, end in zip(sizes, ends)])
        columns += list((sums / least[:, None]).T)
    for step in NEIGHBOURS:
        same = (words[step:] == words[:-step]) & (text[step:] == text[:-step])
        columns.append(np.bincount(text[step:][same], minlength=count) / least)
    # Probability that two words of the text are the same, beyond a word with itself.
    keys, times = np.unique(text * ROWS + words, return_counts=True)
    columns.append(np.bincount(keys // ROWS, times * (times - 1.0), count) / np.maximum(sizes * (sizes - 1.0), 1))
    columns.append(np.log1p(sizes))
    return np.stack(columns, 1).astype(np.float32)


class QualityNetwork:
    """Two layers, trained with Adam on the driver; probabilities are calibrated by a temperature."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, seed: int = 5):
        draw = np.random.default_rng(seed)
        order = draw.permutation(len(labels))
        inputs, labels = inputs[order].astype(np.float64), labels[order].astype(np.float64)
        self.rate = float((labels.sum() + 1) / (len(labels) + 2))
        self.weights = None
        if len(np.unique(labels)) < 2:
            return  # nothing to tell apart: the share of good documents is all that is known
        self.centre, self.spread = inputs.mean(0), inputs.std(0) + 1e-4
        inputs = self.scaled(inputs)
        kept = max(1, len(labels) // 5)
        held, learn = slice(0, kept), slice(kept, None)
        shapes = [(inputs.shape[1], HIDDEN), (HIDDEN,), (HIDDEN,), (1,)]
        self.weights = [draw.normal(0, 1 / np.sqrt(s[0]), s) for s in shapes]
        first, second = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
        x, y, step = inputs[learn], labels[learn], 0
        for _ in range(EPOCHS):
            for rows in np.array_split(draw.permutation(len(y)), max(1, len(y) // BATCH)):
                step += 1
                hidden = np.tanh(x[rows] @ self.weights[0] + self.weights[1])
                error = (_sigmoid(hidden @ self.weights[2] + self.weights[3]) - y[rows]) / max(1, len(rows))
                back = np.outer(error, self.weights[2]) * (1 - hidden**2)
                slopes = [x[rows].T @ back + 1e-4 * self.weights[0], back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
                for i, slope in enumerate(slopes):
                    first[i] = 0.9 * first[i] + 0.1 * slope
                    second[i] = 0.999 * second[i] + 0.001 * slope**2
                    self.weights[i] -= RATE * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        logits = self.logits(inputs[held])
        loss = lambda t: -np.mean(np.log(np.where(labels[held] == 1, _sigmoid(logits / t), _sigmoid(-logits / t)) + 1e-12))
        self.temperature = min(np.geomspace(0.5, 10, 40), key=loss)

    def scaled(self, inputs: np.ndarray) -> np.ndarray:
        return np.clip((inputs - self.centre) / self.spread, -10, 10)

    def logits(self, scaled: np.ndarray) -> np.ndarray:
        return np.tanh(scaled @ self.weights[0] + self.weights[1]) @ self.weights[2] + self.weights[3]

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(inputs), self.rate)
        return _sigmoid(self.logits(self.scaled(inputs.astype(np.float64))) / self.temperature)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -60, 60)))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every column of ``documents`` but ``text``, with ``score``: the probability of label 1.

    ``labels`` (``doc_id``, ``quality``) holds the rows to learn from; null labels are
    left out, and of repeated ids the higher label counts.  Only texts are inputs.
    An empty or null text is scored like any other.  An input column ``score`` is
    replaced.
    """
    ship_library(documents.sparkSession)
    documents = documents.drop("score", "vector")
    vectors = word_vectors(documents)
    others = [f for f in documents.schema if f.name != "text"]

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_slices(batches):
            found = pooled(part.column(part.schema.get_field_index("text")), vectors)
            names = [name for name in part.schema.names if name != "text"]
            columns = [part.column(part.schema.get_field_index(name)) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([v.tobytes() for v in found], pa.binary())], [*names, "vector"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    pooled_rows = staged(documents.mapInArrow(pool, f"{kept}, vector binary"), "document-vectors")
    sample = labelled_sample(labels, "quality", MOST_LABELLED)
    learned = pooled_rows.select("doc_id", "vector").join(F.broadcast(sample), "doc_id")
    learned = learned.groupBy("doc_id", "label").agg(F.min("vector").alias("vector")).toPandas().sort_values("doc_id")  # one row for each id
    inputs = np.frombuffer(b"".join(learned["vector"]), np.float32).reshape(-1, POOLED)
    network = QualityNetwork(inputs, learned["label"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = np.frombuffer(b"".join(batch.column(batch.num_columns - 1).to_pylist()), np.float32).reshape(-1, POOLED)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(network.probability(found))], [*batch.schema.names[:-1], "score"])

    return pooled_rows.mapInArrow(score, f"{kept}, score double")


def model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: its score, whether its fold was held out, and whether it counts as good."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels"))
    scored = score_quality(documents, labels.where(learning_fold(4, 2)))
    return scored.select("doc_id", (~learning_fold(4, 2)).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
