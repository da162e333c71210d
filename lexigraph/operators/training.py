"""Two-layer classifiers over sparse document features, trained epoch by epoch.

Documents lie in shards of bounded size.  In every epoch each shard takes the
current state (weights and the optimizer's moments) and goes through its documents
in small batches; the states are averaged by their documents, first within each
task, and the next epoch goes on from there.  With a single shard this is
plain AdamW.  Only averaged states and counts reach the driver.

Features enter through a fixed number of inputs: each term goes to four of
them with signs drawn from a hash, which keeps distances between documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.history import walk_validation
from lexigraph.session import freed_shuffles, ship_package

#: A document's features: what each head of the graph layers gives each of its terms.
FEATURES = "array<struct<term_id:int,head:int,value:double>>"
INPUTS, PLACES = 2048, 4
#: Length of the input vectors.
LENGTH = 8.0
SHARD_DOCS = 2048
#: Values of the state that are averaged together.
PIECE = 1 << 16
#: Values of the state that an optimizer's step goes through together.
STRETCH = 1 << 14
#: Documents whose input vectors are made together.
TOGETHER = 256
SMOOTHING, DECAY, LAST_RATE = 0.1, 1e-4, 1e-5
SPLITS = ("train", "val")


@dataclass(frozen=True)
class Settings:
    """How to train; ``seed`` draws the first weights, the order and the dropout."""

    hidden_dim: int = 256
    dropout: float = 0.3
    learning_rate: float = 0.001
    batch_size: int = 16
    max_epochs: int = 50
    patience: int = 5
    seed: int = 42


def inputs(features: pa.Array) -> np.ndarray:
    """The input vectors of a column of features."""
    doc = np.repeat(np.arange(len(features)), features.value_lengths().fill_null(0).to_numpy())
    flat = features.flatten()
    return place_inputs(len(features), doc, *(flat.field(c).to_numpy() for c in ("term_id", "head", "value")))


def place_inputs(n: int, doc: np.ndarray, term: np.ndarray, head: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The input vectors of ``n`` documents, from the features of each."""
    key = (term.astype(np.uint64) * np.uint64(64) + head.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    key = (key ^ (key >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    key ^= key >> np.uint64(32)
    out = np.zeros(n * INPUTS)
    for place in range(PLACES):
        part = (key >> np.uint64(16 * place)).astype(np.int64) & 0xFFFF
        out += np.bincount(doc * INPUTS + (part >> 1) % INPUTS, value * (1 - 2 * (part & 1)), n * INPUTS)
    return (out * (LENGTH / math.sqrt(PLACES))).reshape(n, INPUTS)


@dataclass
class Network:
    """The weights of both layers in one vector."""

    values: np.ndarray
    hidden_dim: int
    n_classes: int

    @classmethod
    def start(cls, hidden_dim: int, n_classes: int, seed: int) -> Network:
        rng = np.random.default_rng(seed)
        first = rng.normal(0, math.sqrt(2 / INPUTS), INPUTS * hidden_dim)
        second = rng.normal(0, math.sqrt(2 / hidden_dim), hidden_dim * n_classes)
        return cls(np.concatenate([first, np.zeros(hidden_dim), second, np.zeros(n_classes)]), hidden_dim, n_classes)

    def layers(self, values: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """Views of the first layer's weights and biases and of the second's."""
        values, h, c = self.values if values is None else values, self.hidden_dim, self.n_classes
        ends = np.cumsum([INPUTS * h, h, h * c])
        first, bias, second, last = np.split(values, ends)
        return first.reshape(INPUTS, h), bias, second.reshape(h, c), last

    def log_probabilities(self, x: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.layers()
        return _log_softmax(np.maximum(x @ first + bias, 0) @ second + last)

    def gradient(self, x: np.ndarray, labels: np.ndarray, dropped: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
        """Of the smoothed loss, in ``out`` if given; ``dropped`` has the factors of the hidden values."""
        out = np.empty_like(self.values) if out is None else out
        first, bias, second, last = self.layers()
        raw = x @ first + bias
        hidden = np.maximum(raw, 0) * dropped
        error = np.exp(_log_softmax(hidden @ second + last)) - SMOOTHING / self.n_classes
        error[np.arange(len(labels)), labels] -= 1 - SMOOTHING
        error /= len(labels)
        back = (error @ second.T) * dropped * (raw > 0)
        weights, biases, last_weights, last_biases = self.layers(out)
        np.matmul(x.T, back, out=weights)
        biases[:], last_weights[:], last_biases[:] = back.sum(0), hidden.T @ error, error.sum(0)
        return out


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def learn(net: Network, moments: np.ndarray, steps: float, x: np.ndarray, labels: np.ndarray, settings: Settings,
          rate: float, rng: np.random.Generator) -> np.ndarray:
    """One pass over a shard's documents with AdamW: the new weights, moments and steps.

    Each step changes all weights, a stretch at a time that stays in the processor's cache.
    """
    own = Network(net.values.astype(np.float32), net.hidden_dim, net.n_classes)
    mean, square = moments.astype(np.float32)
    x, gradient = x.astype(np.float32, copy=False), np.empty_like(own.values)
    order = rng.permutation(len(labels))
    for low in range(0, len(order), settings.batch_size):
        batch = order[low:low + settings.batch_size]
        kept = (rng.random((len(batch), net.hidden_dim), np.float32) >= settings.dropout) / np.float32(1 - settings.dropout)
        own.gradient(x[batch], labels[batch], kept, gradient)
        gradient /= max(1.0, float(np.linalg.norm(gradient)))
        steps += 1
        for start in range(0, len(gradient), STRETCH):
            g, m, s, v = (values[start:start + STRETCH] for values in (gradient, mean, square, own.values))
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            change = m / (1 - 0.9 ** steps) / (np.sqrt(s / (1 - 0.999 ** steps)) + 1e-8)
            v -= rate * (change + DECAY * v)
    return np.concatenate([own.values, mean, square, [steps]])


def sharded(rows: DataFrame) -> DataFrame:
    """``(shard, docs)`` of the labelled rows of 'train' and 'val', some thousand documents in each shard.

    Every task gets as many shards as the others, or one more.
    """
    rows = rows.where(F.col("split").isin(*SPLITS) & F.col("label_id").isNotNull())
    shards = max(1, math.ceil(rows.count() / SHARD_DOCS))
    tasks = min(shards, 2 * rows.sparkSession.sparkContext.defaultParallelism)
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")).repartitionById(tasks, F.col("shard"))
    return dealt.groupBy("shard").agg(F.array_sort(F.collect_list(
        F.struct("doc_id", "split", "label_id", "features"))).alias("docs"))


ROWS = "piece int, split string, label int, pred int, n double, loss double, values array<float>"


def run_epoch(shards: DataFrame, net: Network, moments: np.ndarray, steps: float, settings: Settings,
              epoch: int) -> tuple[dict, np.ndarray]:
    """Judge the given state and train on from it, in one job.

    Returns ``{split: {(label, pred): (n, loss)}}`` of the given weights and the
    averaged state behind the epoch.
    """
    spark = shards.sparkSession
    turn = (math.cos(math.pi * (epoch - 1) / settings.max_epochs) + 1) / 2
    rate = LAST_RATE + (settings.learning_rate - LAST_RATE) * turn
    sent = spark.sparkContext.broadcast((net, moments))
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    arrow = to_arrow_schema(StructType.fromDDL(ROWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, moments = sent.value
        cells = {name: np.zeros((2, net.n_classes ** 2)) for name in SPLITS}
        total, size = np.zeros(3 * len(net.values) + 1), 0
        for batch in batches:
            for shard, docs in zip(batch.column("shard").to_pylist(), batch.column("docs")):
                docs = docs.values
                labels, train = docs.field("label_id").to_numpy(), pc.equal(docs.field("split"), "train").to_numpy(False)
                x = np.empty((len(labels), INPUTS), np.float32)
                for low in range(0, len(labels), TOGETHER):
                    part = slice(low, low + TOGETHER)
                    exact, own = inputs(docs.field("features")[part]), labels[part].astype(np.int64)
                    x[part] = exact
                    found = net.log_probabilities(exact)
                    loss = -(1 - SMOOTHING) * found[np.arange(len(own)), own] - SMOOTHING * found.mean(1)
                    place = own * net.n_classes + found.argmax(1)
                    for name, chosen in zip(SPLITS, (train[part], ~train[part])):
                        cells[name] += [np.bincount(place[chosen], values, net.n_classes ** 2) for values in (None, loss[chosen])]
                if train.any():
                    total += train.sum() * learn(net, moments, steps, x[train], labels[train], settings, rate,
                                                 np.random.default_rng([settings.seed, epoch, shard]))
                    size += int(train.sum())
        out = [{"piece": -1, "split": name, "label": cell // net.n_classes, "pred": cell % net.n_classes,
                "n": float(n[cell]), "loss": float(loss[cell])} for name, (n, loss) in cells.items() for cell in np.flatnonzero(n).tolist()]
        if size:
            state = (total / size).astype(np.float32)
            out += [{"piece": k, "n": float(size), "values": state[low:low + PIECE]}
                    for k, low in enumerate(range(0, len(state), PIECE))]
        yield pa.RecordBatch.from_pylist(out, schema=arrow)

    def gather(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            cells = table.group_by(["piece", "split", "label", "pred"]).aggregate([("n", "sum"), ("loss", "sum")])
            cells = cells.rename_columns(["piece", "split", "label", "pred", "n", "loss"])
            return cells.append_column("values", pa.nulls(len(cells), arrow.field("values").type)).cast(arrow)
        n = table.column("n").to_numpy()
        mean = np.zeros(len(table.column("values")[0]))
        for share, values in zip(n / n.sum(), table.column("values")):
            mean += share * values.values.to_numpy()
        return pa.Table.from_pylist([{"piece": key[0].as_py(), "n": n.sum(), "values": mean.astype(np.float32)}],
                                    schema=arrow)

    with freed_shuffles(spark):
        rows = shards.mapInArrow(run, ROWS).groupBy("piece").applyInArrow(gather, ROWS).toArrow().to_pylist()
    sent.destroy()
    cells: dict = {}
    for r in rows:
        if r["piece"] < 0:
            cells.setdefault(r["split"], {})[r["label"], r["pred"]] = r["n"], r["loss"]
    pieces = [np.array(r["values"], float) for r in sorted(rows, key=lambda r: r["piece"]) if r["piece"] >= 0]
    return cells, np.concatenate(pieces) if pieces else np.concatenate([net.values, *moments, [steps]])


def summary(cells: dict) -> tuple[float, float, float]:
    """Mean loss, accuracy and support-weighted F1 of ``{(label, pred): (n, loss)}``."""
    n = sum(count for count, _ in cells.values())
    truth, guess = {}, {}
    for (label, pred), (count, _) in cells.items():
        truth[label] = truth.get(label, 0) + count
        guess[pred] = guess.get(pred, 0) + count
    right = {label: cells.get((label, label), (0, 0))[0] for label in truth}
    f1 = sum(size * 2 * right[label] / (size + guess.get(label, 0)) for label, size in truth.items()) / n
    return sum(loss for _, loss in cells.values()) / n, sum(right.values()) / n, f1


@dataclass
class Fit:
    """The kept network, its epoch and ``(epoch, split, loss, accuracy, f1)`` rows."""

    network: Network
    epoch: int
    history: list[tuple]


def fit_classifier(rows: DataFrame, n_classes: int, settings: Settings) -> Fit:
    """Train on the 'train' rows ``(doc_id, split, label_id, features)``.

    An epoch goes on from the state of the one before, and its learning rate
    falls along a cosine.  Training stops after ``patience`` epochs that
    improve neither loss, accuracy nor F1 on 'val', and the last epoch that
    improved is kept; without 'val' rows the last one is.
    """
    ship_package(rows.sparkSession)
    shards = sharded(rows).persist()
    net = Network.start(settings.hidden_dim, n_classes, settings.seed)
    moments, steps, history = np.zeros((2, len(net.values))), 0.0, []
    kept, best = net, 0
    try:
        for epoch in range(1, settings.max_epochs + 2):
            # The job of one epoch judges the weights of the one before.
            cells, state = run_epoch(shards, net, moments, steps, settings, min(epoch, settings.max_epochs))
            if epoch > 1:
                history += [(epoch - 1, split, *summary(cells[split])) for split in SPLITS if split in cells]
                walk = walk_validation([h[2:] for h in history if h[1] == "val"], settings.patience)
                if not walk or walk[-1][0]:
                    kept, best = net, epoch - 1
                if walk and walk[-1][2]:
                    break
            steps = state[-1]
            values, *moments = np.split(state[:-1], 3)
            net, moments = Network(values, settings.hidden_dim, n_classes), np.stack(moments)
    finally:
        shards.unpersist()
    return Fit(kept, best, history)


def network_rows(net: Network) -> list[tuple[str, int, list[float]]]:
    """The weights as rows (layer, row, values); biases are the last row of each layer."""
    first, bias, second, last = net.layers()
    return [(name, row, values.tolist()) for name, layer in (("hidden", np.vstack([first, bias])),
                                                              ("classes", np.vstack([second, last])))
            for row, values in enumerate(layer)]


def read_network(weights: DataFrame) -> Network:
    """The network that :func:`network_rows` described; its size is that of the settings."""
    rows = sorted(map(tuple, weights.select("layer", "row", "values").collect()))
    classes, hidden = ([r[2] for r in rows if r[0] == name] for name in ("classes", "hidden"))
    return Network(np.concatenate([np.ravel(hidden), np.ravel(classes)]), len(hidden[0]), len(classes[0]))


def log_probabilities(features: DataFrame, net: Network) -> DataFrame:
    """``(doc_id, log_probs)`` of documents with features, rounded to nine decimals.

    Equal features give equal values, wherever they stand in a batch.
    """
    ship_package(features.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, SHARD_DOCS):
                part = batch.slice(low, SHARD_DOCS)
                found = np.round(net.log_probabilities(inputs(part.column("features"))), 9)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(list(found), pa.list_(pa.float64()))], ["doc_id", "log_probs"])

    kind = features.schema["doc_id"].dataType.simpleString()
    return features.select("doc_id", "features").mapInArrow(run, f"doc_id {kind}, log_probs array<double>")
