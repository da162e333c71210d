"""What graph layers make of a document's terms, as features of a classifier.

Graph layers without activations between them, followed by a mean pool,
multiply each node's feature by one number: the share of it that reaches the
pooled vector.  A document's features are thus one value per term (and per
attention head), and :mod:`lexigraph.operators.training` classifies by those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators import metrics as mt
from lexigraph.operators import vocab as vb
from lexigraph.operators.training import FEATURES
from lexigraph.session import ship_package

#: Layers of each kind: convolution, attention, neighbour mean.
LAYERS = {"gcn": 3, "gat": 2, "sage": 3}
SLOPE = 0.2


def head_scores(term: np.ndarray, head: int, side: int) -> np.ndarray:
    """A term's part in an attention head's scores, as source (0) or target (1).

    Every head has vectors of its own, drawn by hash from -2 to 2; the virtual
    node (term -1) has 0.
    """
    key = (term.astype(np.uint64) * np.uint64(128) + np.uint64(2 * head + side + 1)) * np.uint64(0x9E3779B97F4A7C15)
    key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.where(term < 0, 0.0, (key >> np.uint64(11)).astype(float) / 2 ** 51 - 2)


def layer_shares(kind: str, head: int, term: np.ndarray, src: np.ndarray, dst: np.ndarray, mult: np.ndarray,
                 pooled: np.ndarray) -> np.ndarray:
    """The share of each node's feature that all layers carry into ``pooled`` shares.

    With r the shares behind a layer and d_i the weight of the rows into node
    i, the shares before it are, for node j and its rows to i:

    * gcn: r_j / d_j + sum of mult · r_i / sqrt(d_i d_j)
    * gat: (loop_j · r_j) / d_j + sum of mult · e_ji · r_i / d_i, where e_ji =
      exp(LeakyReLU(source_j + target_i)) and loop_j = e_jj
    * sage: r_j + sum of mult · r_i / d_i

    Loops count as one loop per node (none for sage).
    """
    size = len(term)
    loop = np.full(size, 0.0 if kind == "sage" else 1.0)
    if kind == "gat":
        source, target = head_scores(term, head, 0), head_scores(term, head, 1)
        leaky = lambda s: np.exp(np.where(s > 0, s, SLOPE * s))
        loop, mult = leaky(source + target), mult * leaky(source[src] + target[dst])
    into = loop + np.bincount(dst, mult, size)
    kept = np.ones(size) if kind == "sage" else loop / into
    moved = mult / (np.sqrt(into[src] * into[dst]) if kind == "gcn" else into[dst])
    shares = pooled
    for _ in range(LAYERS[kind]):
        shares = kept * shares + np.bincount(src, moved * shares[dst], size)
    return shares


def graph_features(nodes: DataFrame, edges: DataFrame, kind: str, heads: int = 1) -> DataFrame:
    """``(doc_id, features)``: what each term adds to its graph's pooled vector.

    ``nodes`` and ``edges`` are those of
    :func:`lexigraph.operators.graphs.build_graphs`.  A row holds one graph,
    bounded by its document, so all layers run without another shuffle.  With
    attention every head has features of its own.  Features have length 1;
    documents without a known term are left out.
    """
    ship_package(nodes.sparkSession)
    heads = heads if kind == "gat" else 1
    node, edge = "struct<node:int,term_id:int,x:double>", "struct<src:int,dst:int,mult:int>"
    rows = nodes.select("doc_id", F.struct("node", "term_id", "x").cast(node).alias("n"), F.lit(None).cast(edge).alias("e"))
    links = edges.where("src <> dst").select(
        "doc_id", F.lit(None).cast(node).alias("n"), F.struct("src", "dst", "mult").cast(edge).alias("e"))
    graphs = rows.unionByName(links).groupBy("doc_id").agg(
        F.array_sort(F.collect_list("n")).alias("nodes"), F.array_sort(F.collect_list("e")).alias("edges"))
    graphs = graphs.where(F.exists("nodes", lambda n: n["term_id"].isNotNull()))
    key = graphs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                size = part.column("nodes").value_lengths().to_numpy().astype(np.int64)
                links = part.column("edges").value_lengths().to_numpy()
                nodes, edges = part.column("nodes").flatten(), part.column("edges").flatten()
                first = np.cumsum(size) - size
                base = np.repeat(first, links)
                src, dst = (edges.field(c).to_numpy() + base for c in ("src", "dst"))
                term = nodes.field("term_id").fill_null(-1).to_numpy().astype(np.int64)
                x, doc = nodes.field("x").to_numpy(), np.repeat(np.arange(len(size)), size)
                known = np.flatnonzero(term >= 0)
                values = np.stack([x * layer_shares(kind, head, term, src, dst, edges.field("mult").to_numpy(), 1.0 / size[doc])
                                   for head in range(heads)], 1)[known]
                length = np.sqrt(np.bincount(doc[known], (values * values).sum(1), len(size)))[doc[known], None]
                values = np.divide(values, length, out=np.zeros_like(values), where=length > 0)
                features = pa.StructArray.from_arrays(
                    [pa.array(np.repeat(term[known], heads).astype(np.int32)),
                     pa.array(np.tile(np.arange(heads, dtype=np.int32), len(known))), pa.array(values.ravel())],
                    ["term_id", "head", "value"])
                ends = np.concatenate([[0], np.cumsum(np.bincount(doc[known], minlength=len(size)) * heads)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), features)],
                    ["doc_id", "features"])

    return graphs.mapInArrow(run, f"doc_id {key}, features {FEATURES}")


def bag_features(bags: DataFrame, vocab: DataFrame, heads: int = 1) -> DataFrame:
    """``(doc_id, features)`` of graphs of one node that holds a text's term counts.

    ``bags`` is ``(doc_id, term_id, n)``; counts are weighed by the terms' rarity,
    as in the nodes of document graphs.  All heads see a lone node alike.
    """
    known = F.broadcast(vb.real_terms(vocab).select("term_id", "freq"))
    value = F.col("n") * F.log(F.col("V").cast("double") / (F.col("freq") + 1))
    rows = bags.join(known, "term_id").crossJoin(F.broadcast(vb.vocab_size(vocab))).withColumn("value", value)
    sums = rows.groupBy("doc_id").agg(F.sqrt(heads * F.sum(value * value)).alias("length"), F.array_sort(
        F.collect_list(F.struct("term_id", "value"))).alias("terms"))
    scaled = lambda t, head: F.struct(t["term_id"].alias("term_id"), head.alias("head"), F.when(
        F.col("length") > 0, t["value"] / F.col("length")).otherwise(0.0).alias("value"))
    return sums.select("doc_id", F.flatten(F.transform("terms", lambda t: F.transform(
        F.sequence(F.lit(0), F.lit(heads - 1)), lambda head: scaled(t, head)))).cast(FEATURES).alias("features"))


def scored(rows: DataFrame) -> DataFrame:
    """Rows with ``probabilities`` as the evaluation operators read them."""
    p = F.col("probabilities")
    return rows.select("run_id", "doc_id", "label_id", p,
                       (F.array_position(p, F.array_max(p)) - 1).cast("int").alias("pred_id"),
                       F.array_max(p).alias("confidence"))


def losses(rows: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """``(run_id, loss, accuracy, f1)`` of scored rows."""
    none = rows.select("run_id").distinct().withColumn("n_dropped", F.lit(0).cast("long"))
    return (mt.summary_metrics(rows, none).join(mt.log_loss(rows, smoothing).select("run_id", "loss"), "run_id")
            .select("run_id", "loss", "accuracy", "f1"))
def scored(rows: DataFrame) -> DataFrame:
    """Rows with ``probabilities`` as the evaluation operators read them."""
    p = F.col("probabilities")
    return rows.select("run_id", "doc_id", "label_id", p,
                       (F.array_position(p, F.array_max(p)) - 1).cast("int").alias("pred_id"),
                       F.array_max(p).alias("confidence"))


def losses(rows: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """``(run_id, loss, accuracy, f1)`` of scored rows."""
    none = rows.select("run_id").distinct().withColumn("n_dropped", F.lit(0).cast("long"))
    return (mt.summary_metrics(rows, none).join(mt.log_loss(rows, smoothing).select("run_id", "loss"), "run_id")
            .select("run_id", "loss", "accuracy", "f1"))
