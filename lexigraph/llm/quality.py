"""Score text quality with random-indexing word vectors and a small network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.scratch import discard, stored
from lexigraph.llm.words import ALNUM, WHITE, slices, split_words
from lexigraph.session import ship_package

WIDTH = 32
ROW_BITS = 15
ROWS = 1 << ROW_BITS

_SIGN = ~ALNUM
_SIGN[list(WHITE)] = False
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
#: Terms that stand for a word's form: capitals throughout, equal to the word before.
SHOUTED, REPEATED = 0, 1


def index_vectors() -> np.ndarray:
    """A sparse random vector of -1, 0 and 1 for each row of the word table."""
    rng = np.random.default_rng(7)
    return (rng.choice(np.array([-1, 0, 1], np.float32), (ROWS, WIDTH), p=[0.1, 0.8, 0.1])).astype(np.float32)


def term_rows(data: np.ndarray, offsets: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """Rows of the word table for words and for other terms, with text bounds.

    Other terms are runs of signs and the marks of shouted and repeated words.
    """
    words = split_words(data, offsets, ALNUM, fold_case=True)
    signs = split_words(data, offsets, _SIGN)
    row = lambda keys: (keys >> np.uint64(64 - ROW_BITS)).astype(np.int32)
    texts = words.texts()
    again = np.flatnonzero((words.keys[1:] == words.keys[:-1]) & (texts[1:] == texts[:-1])) + 1
    long = words.ends - words.starts >= 2
    loud = np.flatnonzero(long & _UPPER[data[words.starts]] & _UPPER[data[np.minimum(words.starts + 1, len(data) - 1)]])
    owner = np.concatenate([signs.texts(), texts[again], texts[loud]])
    rows = np.concatenate([row(signs.keys), np.full(len(again), REPEATED, np.int32),
                           np.full(len(loud), SHOUTED, np.int32)])
    order = np.argsort(owner, kind="stable")
    n = len(offsets) - 1
    bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))])
    return (row(words.keys), words.bounds), (rows[order], bounds)


def _sums(table: np.ndarray, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each text's term vectors."""
    out = np.zeros((len(bounds) - 1, table.shape[1]), np.float32)
    step = 1 << 16
    for low in range(0, len(rows), step):
        high = min(low + step, len(rows))
        first = int(np.searchsorted(bounds, low, "right")) - 1
        last = int(np.searchsorted(bounds, high, "left"))
        cuts = np.maximum(bounds[first:last], low) - low
        filled = np.flatnonzero(np.diff(cuts, append=high - low))
        out[first + filled] += np.add.reduceat(table[rows[low:high]], cuts[filled], axis=0)
    return out


def features(table: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pooled vectors of each text: words, other terms per word, and its length."""
    (words, word_bounds), (others, other_bounds) = term_rows(data, offsets)
    n = np.diff(word_bounds).astype(np.float32)[:, None]
    per = 1 / np.maximum(n, 1)
    return np.hstack([_sums(table, words, word_bounds) * per,
                      _sums(table, others, other_bounds) * per, np.log1p(n)])


def context_sums(vectors: np.ndarray, data: np.ndarray, offsets: np.ndarray, reach: int = 2) -> np.ndarray:
    """Sum for each word row the index vectors of the words up to ``reach`` away."""
    (rows, bounds), _ = term_rows(data, offsets)
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    out = np.zeros((ROWS, WIDTH), np.float32)
    for low in range(0, len(rows), 1 << 17):
        part = slice(low, low + (1 << 17) + reach)
        own, text = rows[part], texts[part]
        near = np.zeros((len(own), WIDTH), np.float32)
        for step in range(1, reach + 1):
            same = (text[step:] == text[:-step])[:, None]
            near[step:] += vectors[own[:-step]] * same
            near[:-step] += vectors[own[step:]] * same
        order = np.argsort(own, kind="stable")
        first = np.flatnonzero(np.diff(own[order], prepend=-1))
        if len(first):
            out[own[order][first]] += np.add.reduceat(near[order], first, axis=0)
    return out


@dataclass
class QualityModel:
    """Word vectors and a network whose score is sigmoid(logit / temperature)."""

    table: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float = 1.0

    def logits(self, rows: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((rows - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(rows) / self.temperature, -30, 30)))


def fit_network(table: np.ndarray, rows: np.ndarray, good: np.ndarray, hidden: int = 32,
                epochs: int = 60) -> QualityModel:
    """Fit both layers with Adam, then the temperature on a tenth kept apart."""
    rng = np.random.default_rng(11)
    width = rows.shape[1]
    layers = [rng.normal(0, np.sqrt(2 / width), (width, hidden)), np.zeros(hidden),
              rng.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(())]
    if not len(rows):
        return QualityModel(table, np.zeros(width), np.ones(width), (*layers[:2], np.zeros(hidden), 0.0))
    model = QualityModel(table, rows.mean(0), rows.std(0) + 1e-3, tuple(layers))
    x, order = (rows - model.mean) / model.scale, rng.permutation(len(rows))
    apart, fit = order[:len(order) // 10], order[len(order) // 10:]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    step = 0
    for _ in range(epochs):
        rng.shuffle(fit)
        for low in range(0, len(fit), 256):
            part = fit[low:low + 256]
            w1, b1, w2, b2 = layers
            inner = np.maximum(x[part] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2, -30, 30))) - good[part]) / len(part)
            back = np.outer(error, w2) * (inner > 0)
            slopes = [x[part].T @ back + 1e-4 * w1, back.sum(0), inner.T @ error + 1e-4 * w2, error.sum()]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                layers[k] = layers[k] - 3e-3 * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    model.layers = tuple(layers)
    if len(apart):
        logits, sign = model.logits(rows[apart]), 2 * good[apart] - 1
        choices = np.geomspace(0.25, 8, 41)
        model.temperature = float(min(choices, key=lambda t: np.logaddexp(0, -sign * logits / t).mean()))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit word vectors and network on at most ``most_rows`` labelled documents.

    The labelled ids with the smallest hashes are taken, which is a sample
    that doesn't depend on row order.  Their texts stay on the executors: the
    driver gets word vectors of fixed size and a row of features for each.
    Null ids and labels are left out.  Without labels every score is 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sample = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good"))
              .orderBy(F.xxhash64("id"), "good").limit(most_rows))
    texts = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                   .join(F.broadcast(sample), "id").select("good", "text"), "labelled-texts")
    vectors = index_vectors()

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((ROWS, WIDTH), np.float32)
        for batch in batches:
            for _, data, offsets in slices(batch, "text", 1 << 22):
                total += context_sums(vectors, data, offsets)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    total = np.zeros((ROWS, WIDTH), np.float32)
    for row in texts.select("text").coalesce(4).mapInArrow(contexts, "sums binary").toLocalIterator():
        total += np.frombuffer(row["sums"], np.float32).reshape(total.shape)
    length = np.linalg.norm(total, axis=1, keepdims=True)
    table = np.where(length > 0, total / np.maximum(length, 1e-6), vectors / np.sqrt(0.2 * WIDTH)).astype(np.float32)
    table[[SHOUTED, REPEATED]] = np.eye(2, WIDTH, dtype=np.float32)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text", 1 << 22):
                yield pa.RecordBatch.from_arrays(
                    [rows.column("good"), pa.array(features(table, data, offsets).tolist(), pa.list_(pa.float32()))],
                    ["good", "row"])

    got = texts.mapInArrow(pooled, "good int, row array<float>").toArrow()
    discard(texts)
    rows = np.array(got["row"].combine_chunks().flatten(), np.float64).reshape(got.num_rows, 2 * WIDTH + 1)
    order = np.lexsort((rows.sum(1), rows[:, 0]))  # the same order whatever the partitions
    return fit_network(table, rows[order], np.asarray(got["good"], np.float64)[order])


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1, higher is better) of every document.

    The score depends on the whole text alone; null and empty texts get that
    of no words.  Every row is scored, also with a null or repeated id.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text", 1 << 22):
                score = shared.value.scores(features(shared.value.table, data, offsets))
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(score)], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col))
