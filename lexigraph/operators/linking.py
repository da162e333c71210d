"""Edges of whole blocks of documents, from the PMI of the term pairs that a block holds.

A block takes each term pair to the PMI table once, however many of its
documents hold the pair, and gets its PMI back.  From there on a document's
graph is put together where the document lies, so that neither node pairs nor
edges are ever shuffled or sorted as rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph import session
from lexigraph.session import ship_package

#: Word places that a block of documents holds, about.
PLACES = 400_000
#: Word places whose pairs are looked up in one pass where results are stored, and the most passes.
PASS_PLACES, PASSES = 8_000_000, 16
_SHIFT = 32
KINDS = pa.array(["pmi", "fallback", "virtual", "hub"])
PMI, FALLBACK, VIRTUAL, HUB = range(4)


@dataclass
class Links:
    """Linked node pairs ``a < b`` of a block: documents by place, nodes by number."""

    size: np.ndarray  # nodes of each document
    doc: np.ndarray
    a: np.ndarray
    b: np.ndarray
    term_a: np.ndarray
    term_b: np.ndarray
    d: np.ndarray
    pmi: np.ndarray

    def where(self, kept: np.ndarray) -> Links:
        return Links(self.size, *(getattr(self, name)[kept] for name in ("doc", "a", "b", "term_a", "term_b", "d", "pmi")))

    @property
    def weight(self) -> np.ndarray:
        return self.pmi / (self.d + 1)

    @property
    def codes(self) -> np.ndarray:
        """The unordered term pairs, each as one number."""
        return np.minimum(self.term_a, self.term_b) << _SHIFT | np.maximum(self.term_a, self.term_b)


def near_nodes(docs: pa.Table, w: int) -> Links:
    """Pairs of different nodes at most ``w`` places apart, with their least distance and no PMI yet.

    ``docs`` has each document's ``terms`` by node, their ``counts`` and all their ``places``.
    """
    terms, counts, places = (docs.column(c).combine_chunks() for c in ("terms", "counts", "places"))
    size = terms.value_lengths().to_numpy().astype(np.int64)
    term = terms.flatten().to_numpy().astype(np.int64)
    first = np.cumsum(size) - size
    doc = np.repeat(np.arange(len(size)), size)
    at = np.repeat(np.arange(len(term)), counts.flatten().to_numpy())
    pos = places.flatten().to_numpy().astype(np.int64)
    order = np.argsort(doc[at] << _SHIFT | pos)
    at, pos = at[order], pos[order]
    found = []
    for step in range(1, w + 1):  # places are unique, so no partner is further on than w
        x, y, d = at[:-step], at[step:], pos[step:] - pos[:-step]
        near = (doc[x] == doc[y]) & (d <= w) & (x != y)
        x, y = x[near], y[near]
        found.append((np.minimum(x, y) * len(term) + np.maximum(x, y)) * (w + 1) + d[near])
    found = np.sort(np.concatenate(found))
    pair, d = np.divmod(found, w + 1)
    nearest = np.append(True, pair[1:] != pair[:-1])[:len(pair)]
    a, b = np.divmod(pair[nearest], max(1, len(term)))
    return Links(size, doc[a], a - first[doc[a]], b - first[doc[a]], term[a], term[b], d[nearest], np.zeros(len(a)))


def on_links(nodes: DataFrame, pmi: DataFrame, w: int, min_pmi: float,
             work: Callable[[Links], tuple[np.ndarray, list]], columns: str, carry: Sequence[str] = (),
             path: str | None = None) -> DataFrame:
    """Rows ``(doc_id, *carry, *columns)`` that ``work`` makes of the linked pairs of each block.

    Linked are the pairs within ``w`` places whose PMI exceeds ``min_pmi``; a
    pair without a PMI row has 0.  ``work`` returns the document of each row, by
    its place in the block, and the columns as Arrow arrays.

    With ``path`` the rows are written to that new folder and read back.  Large
    corpora then take several passes, each over a part of the blocks, so that the
    pairs of only one part are on disk at a time.
    """
    spark = nodes.sparkSession
    ship_package(spark)
    total = nodes.agg(F.sum(F.size("positions"))).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / PLACES))
    keys = ["doc_id", *carry]
    docs = (nodes.groupBy("doc_id").agg(*[F.first(c).alias(c) for c in carry], F.sort_array(F.collect_list(
                F.struct("node", "term_id", F.size("positions").alias("count"), "positions"))).alias("nodes"))
            .select(*keys, F.col("nodes.term_id").alias("terms"), F.col("nodes.count").alias("counts"),
                    F.flatten("nodes.positions").alias("places"), F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block")))

    def pairs(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        codes = np.unique(near_nodes(table, w).codes)
        return pa.table({"block": pa.repeat(key[0], len(codes)), "pair": codes})

    def link(key: tuple[pa.Scalar, ...], table: pa.Table, known: pa.Table) -> pa.Table:
        links = near_nodes(table, w) if len(table) else None
        if links is None:
            return out.empty_table()
        codes, values = known.column("pair").to_numpy(), known.column("pmi").to_numpy()
        if len(codes):
            order = np.argsort(codes)
            codes, values = codes[order], values[order]
            own = links.codes
            place = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
            links.pmi = np.where(codes[place] == own, values[place], 0.0)
        owner, made = work(links.where(links.pmi > min_pmi))
        owner = pa.array(owner)
        return pa.Table.from_arrays([*(table.column(c).take(owner) for c in keys), *made], schema=out)

    schema = ", ".join([*(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keys), columns])
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    out = to_arrow_schema(StructType.fromDDL(schema))
    half = pmi.where("term_a < term_b")
    if min_pmi >= 0:  # else pairs without a PMI row are linked, and weaker ones must be told from them
        half = half.where(F.col("pmi") > min_pmi)
    half = half.select(
        F.shiftleft(F.col("term_a").cast("long"), _SHIFT).bitwiseOR(F.col("term_b").cast("long")).alias("pair"), "pmi")

    # The vocabulary's cap bounds the PMI table, so its part of a partition is hashed and no pairs are sorted.
    def linked(docs: DataFrame, blocks: int) -> DataFrame:
        docs = docs.repartition(blocks, "block")
        known = docs.groupBy("block").applyInArrow(pairs, "block int, pair long").join(half.hint("shuffle_hash"), "pair")
        return docs.groupBy("block").cogroup(known.select("block", "pair", "pmi").groupBy("block")).applyInArrow(link, schema)

    if path is None:
        return linked(docs, blocks)
    passes = min(PASSES, max(1, math.ceil(total / PASS_PLACES)))
    if passes > 1:
        docs = session.keep(docs.withColumn("pass", F.col("block") % passes), "pass")
    for number in range(passes):
        part = docs.where(F.col("pass") == number).drop("pass") if passes > 1 else docs
        with session.freed_shuffles(spark):
            linked(part, math.ceil(blocks / passes)).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


@dataclass
class Edges:
    """Edge rows of a block of documents."""

    doc: np.ndarray
    src: np.ndarray
    dst: np.ndarray
    kind: np.ndarray
    mult: np.ndarray
    weight: np.ndarray

    def columns(self) -> list[np.ndarray]:
        return [self.doc, self.src, self.dst, self.kind, self.mult, self.weight]

    def softmax(self, n_docs: int, among: np.ndarray) -> None:
        """Softmax the weights of the documents that ``among`` marks."""
        heavy = np.exp(self.weight)
        total = np.bincount(self.doc, self.mult * heavy, n_docs)
        self.weight = np.where(among[self.doc], heavy / total[self.doc], self.weight)


def _squares(doc: np.ndarray, size: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(doc, src, dst): each node of the documents with itself and with the ``most`` first others."""
    owner = np.repeat(doc, size)
    src = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    width = np.minimum(np.repeat(size, size), most + (src < most))
    far = src >= width  # the node itself comes behind the first others
    count = width + far
    row = np.repeat(np.arange(len(owner)), count)
    dst = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    dst = np.where(far[row] & (dst == width[row]), src[row], dst)
    return owner[row], src[row], dst


def pruned_edges(links: Links, budget: int, k: int) -> tuple[Edges, np.ndarray]:
    """Softmaxed PMI and fallback edges, of graphs over ``budget`` the ``k`` heaviest entries of each source.

    Also returns which documents were over the budget.
    """
    n_docs = len(links.size)
    count = np.bincount(links.doc, minlength=n_docs)
    linked = count > 0
    total = np.where(linked, 4 * count, links.size ** 2)
    over = total > budget
    both = lambda x, y: np.concatenate([x, y])
    edges = Edges(both(links.doc, links.doc), both(links.a, links.b), both(links.b, links.a), np.full(2 * len(links.a), PMI),
                  np.full(2 * len(links.a), 2), both(links.weight, links.weight))
    edges.softmax(n_docs, linked)
    # Without links all nodes are joined: loops weigh e / Z and other pairs 1 / Z after the softmax.
    parts = [edges.columns()]
    for chosen, most in ((~linked & ~over, budget), (~linked & over, k)):
        alone = np.flatnonzero(chosen)
        doc, src, dst = _squares(alone, links.size[alone], most)
        n = links.size[doc]
        parts.append([doc, src, dst, np.full(len(doc), FALLBACK), np.ones(len(doc), np.int64),
                      np.where(src == dst, math.e, 1.0) / (n * math.e + n * (n - 1))])
    edges = Edges(*map(np.concatenate, zip(*parts)))
    order = np.lexsort((edges.dst, np.where(over[edges.doc], -np.round(edges.weight, 9), 0.0), edges.src, edges.doc))
    edges = Edges(*(c[order] for c in edges.columns()))
    first = np.flatnonzero(np.append(True, (np.diff(edges.doc) != 0) | (np.diff(edges.src) != 0))[:len(order)])
    rank = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
    left = k - rank * edges.mult
    edges.mult = np.where(over[edges.doc], np.minimum(edges.mult, left), edges.mult)
    kept = edges.mult > 0
    return Edges(*(c[kept] for c in edges.columns())), over


def softmaxed_edges(links: Links) -> Edges:
    """Softmaxed PMI edges, and for each node of a document without any a row that stands for its fallback edges.

    In such a row ``dst`` is -1, ``mult`` the number of nodes and ``weight`` that of
    all but the loop, so that the square of large graphs is left to Spark.
    """
    n_docs = len(links.size)
    linked = np.bincount(links.doc, minlength=n_docs) > 0
    alone = np.flatnonzero(~linked)
    n = np.repeat(links.size[alone], links.size[alone])
    both = lambda x, y, z: np.concatenate([x, y, z])
    edges = Edges(*(both(*c) for c in (
        (links.doc, links.doc, np.repeat(alone, links.size[alone])),
        (links.a, links.b, np.arange(len(n)) - np.repeat(np.cumsum(links.size[alone]) - links.size[alone], links.size[alone])),
        (links.b, links.a, np.full(len(n), -1)),
        (np.full(len(links.a), PMI), np.full(len(links.a), PMI), np.full(len(n), FALLBACK)),
        (np.full(len(links.a), 2), np.full(len(links.a), 2), n),
        (links.weight, links.weight, 1 / (n * math.e + n * (n - 1))))))
    edges.softmax(n_docs, linked)
    return edges


def with_virtual_nodes(edges: Edges, size: np.ndarray, mode: str) -> Edges:
    """The edges and, for documents of several nodes, the loops of weight 0.5 and in mode 'hub' the spokes."""
    multi = np.flatnonzero(size > 1)
    n = size[multi]
    doc = np.repeat(multi, n + 1)
    node = np.arange(len(doc)) - np.repeat(np.cumsum(n + 1) - n - 1, n + 1)
    last = node == size[doc]
    parts = [edges.columns(), [doc, node, node, np.full(len(doc), VIRTUAL), np.where(last, node, 1), np.full(len(doc), 0.5)]]
    if mode == "hub":
        doc, node = doc[~last], node[~last]
        for src, dst in ((node, size[doc]), (size[doc], node)):
            parts.append([doc, src, dst, np.full(len(doc), HUB), np.ones(len(doc), np.int64), np.full(len(doc), 0.5)])
    return Edges(*map(np.concatenate, zip(*parts)))


def edge_arrays(edges: Edges) -> tuple[np.ndarray, list[pa.Array]]:
    """The edges as :func:`on_links` takes them, with columns src, dst, kind, mult and weight."""
    small = lambda values: pa.array(values.astype(np.int32))
    return edges.doc, [small(edges.src), small(edges.dst), KINDS.take(pa.array(edges.kind)), small(edges.mult), pa.array(edges.weight)]


def edge_lists(edges: Edges) -> tuple[np.ndarray, list[pa.Array]]:
    """As :func:`edge_arrays`, but with one row for each document: lists of src, dst and mult."""
    order = np.argsort(edges.doc, kind="stable")
    doc, count = np.unique(edges.doc, return_counts=True)
    ends = pa.array(np.append(0, np.cumsum(count)).astype(np.int32))
    return doc, [pa.ListArray.from_arrays(ends, pa.array(c[order].astype(np.int32))) for c in (edges.src, edges.dst, edges.mult)]


LIST_TYPES = "src array<int>, dst array<int>, mult array<int>"
EDGE_TYPES = "src int, dst int, kind string, mult int, weight double"
