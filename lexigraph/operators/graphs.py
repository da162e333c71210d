"""Per-document word graphs: nodes, features and edge tables.

Edges are rows ``(doc_id, src, dst, kind, mult, weight)``: ``mult`` is how
many identical entries the graph holds and ``weight`` the weight of one.
Nodes stay partitioned by ``doc_id``.  Edges are put together by blocks of
documents (:mod:`lexigraph.operators.linking`), which look up their term pairs
in the PMI table.  Vocabulary lookups are broadcast, as the vocabulary is
capped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.operators import linking as ln
from lexigraph.operators import vocab as vb
from lexigraph.sources.corpora import by_key

EDGE_COLUMNS = ["doc_id", "src", "dst", "kind", "mult", "weight"]


def graph_nodes(tokens: DataFrame, vocab: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``(doc_id, node, term_id, positions, count, n_tokens, *carry)``.

    One node per distinct real term of a document, numbered by first
    occurrence.  Positions index the token array, so unknown terms occupy
    positions.  ``carry`` names per-document columns of ``tokens`` (such as
    the label) to keep on every node.
    """
    keys = ["doc_id", "n_tokens", *carry]
    lists = by_key(vb.on_term_ids(tokens, vocab, _numbered_terms, "terms array<int>, starts array<int>, counts array<int>, "
                                  "places array<int>", keys), "doc_id")
    rows = lists.select(*keys, "places", F.posexplode(F.arrays_zip("terms", "starts", "counts")).alias("node", "n"))
    return rows.select("doc_id", "node", F.col("n.terms").alias("term_id"), F.slice("places", F.col("n.starts"), F.col("n.counts")).alias("positions"),
                       F.col("n.counts").alias("count"), "n_tokens", *carry)


def _numbered_terms(size: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """For each document its distinct terms by first place, where each one's places start, how many, and all places."""
    doc = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(ids)) - np.repeat(np.cumsum(size) - size, size)
    known = ids >= 0
    doc, place, ids = doc[known], place[known], ids[known]
    order = np.lexsort((ids, doc))  # stable, so places ascend
    new = np.append(True, (np.diff(doc[order]) != 0) | (np.diff(ids[order]) != 0))[:len(order)]
    start = np.flatnonzero(new)
    count = np.diff(start, append=len(order))
    by_first = np.argsort(order[start])
    start, count = start[by_first], count[by_first]
    before = np.cumsum(count) - count
    places = place[order[np.repeat(start - before, count) + np.arange(len(order))]]
    owner = doc[order[start]]
    ends = lambda of: pa.array(np.append(0, np.cumsum(np.bincount(of, minlength=len(size)))).astype(np.int32))
    nodes, all_places = ends(owner), ends(doc)
    first = before - all_places.to_numpy()[owner] + 1
    lists = [(nodes, ids[order[start]]), (nodes, first), (nodes, count), (all_places, places)]
    return np.arange(len(size)), [pa.ListArray.from_arrays(at, pa.array(values.astype(np.int32))) for at, values in lists]


def node_features(nodes: DataFrame, vocab: DataFrame, idf: DataFrame | None = None) -> DataFrame:
    """``(doc_id, node, term_id, x)`` with ``x = (count/n_tokens) · ln(V/(f+1))``.

    ``idf`` may instead give a ``(term_id, idf)`` table, such as document IDF.
    """
    tf = F.col("count").cast("double") / F.col("n_tokens")
    if idf is None:
        freq = F.broadcast(vb.real_terms(vocab).select("term_id", "freq"))
        size = F.broadcast(vb.vocab_size(vocab))
        rarity = F.log(F.col("V").cast("double") / (F.col("freq") + 1))
        joined = nodes.join(freq, "term_id").crossJoin(size)
    else:
        joined = nodes.join(F.broadcast(idf.select("term_id", "idf")), "term_id")
        rarity = F.col("idf")
    return joined.select("doc_id", "node", "term_id", (tf * rarity).alias("x"))


def scored_pairs(nodes: DataFrame, pmi: DataFrame, w: int = 5, min_pmi: float = 0.1,
                 carry: Sequence[str] = ()) -> DataFrame:
    """Linked node pairs with their PMI and edge weight ``pmi / (d + 1)``.

    A pair without a PMI row scores 0 (a negative threshold admits unseen
    pairs).  The rows lie with the block of their document.
    """
    def pairs(links: ln.Links):
        ends = [pa.array(getattr(links, c).astype(np.int32)) for c in ("a", "b", "d", "term_a", "term_b")]
        return links.doc, [*ends, pa.array(links.pmi), pa.array(links.weight)]

    return ln.on_links(nodes, pmi, w, min_pmi, pairs, "a int, b int, d int, term_a int, term_b int, pmi double, weight double", carry)


def link_counts(nodes: DataFrame, pmi: DataFrame, w: int = 5, min_pmi: float = 0.1) -> DataFrame:
    """``(doc_id, linked_pairs)``: the number of :func:`scored_pairs` of documents that have any."""
    def counts(links: ln.Links):
        doc, n = np.unique(links.doc, return_counts=True)
        return doc, [pa.array(n)]

    return ln.on_links(nodes, pmi, w, min_pmi, counts, "linked_pairs long")


def pmi_edges(nodes: DataFrame, pmi: DataFrame, w: int = 5, min_pmi: float = 0.1, keep=None) -> DataFrame:
    """Edges between nodes within distance ``w`` whose PMI exceeds ``min_pmi``.

    Weight ``pmi / (d + 1)``; each linked pair gives both directions with
    ``mult = 2``.  The pairs return to their documents, and ``keep`` (such as a
    persist) is applied to them, before they double.
    """
    scored = by_key(scored_pairs(nodes, pmi, w, min_pmi).select("doc_id", "a", "b", "weight"), "doc_id")
    scored = keep(scored) if keep else scored
    both = F.explode(F.array(
        F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
        F.struct(F.col("b").alias("src"), F.col("a").alias("dst"))))
    return (scored.select("doc_id", both.alias("e"), "weight")
            .select("doc_id", F.col("e.src").cast("int").alias("src"),
                    F.col("e.dst").cast("int").alias("dst"), F.lit("pmi").alias("kind"),
                    F.lit(2).alias("mult"), "weight"))


def node_counts(nodes: DataFrame) -> DataFrame:
    """``(doc_id, n)``: word nodes per document (documents with nodes only)."""
    return nodes.groupBy("doc_id").agg(F.count(F.lit(1)).cast("int").alias("n"))


def _square(counts: DataFrame) -> DataFrame:
    src = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    return (counts.select("doc_id", "n", src.alias("src"))
            .select("doc_id", "src", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("dst")))


def fallback_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """All ``n²`` ordered node pairs of documents with nodes but no edge.

    Loops weigh 1 and other pairs 0 (the cosine of one-hot features).
    """
    lonely = node_counts(nodes).join(edges.select("doc_id").distinct(), "doc_id", "left_anti")
    return (_square(lonely)
            .select("doc_id", F.col("src").cast("int"), F.col("dst").cast("int"),
                    F.lit("fallback").alias("kind"), F.lit(1).alias("mult"),
                    F.when(F.col("src") == F.col("dst"), 1.0).otherwise(0.0).alias("weight")))


def softmax_edges(edges: DataFrame) -> DataFrame:
    """``weight' = exp(weight) / Σ mult·exp(weight)`` over each document."""
    return edges.withColumn("weight", F.exp("weight") / _softmax_total()).select(*EDGE_COLUMNS)


def linked_edges(nodes: DataFrame, pmi: DataFrame, w: int = 5, min_pmi: float = 0.1) -> DataFrame:
    """The softmaxed PMI and fallback edges of all documents, put together where each document lies."""
    rows = ln.on_links(nodes, pmi, w, min_pmi, lambda links: ln.edge_arrays(ln.softmaxed_edges(links)), ln.EDGE_TYPES)
    whole = F.col("dst") < 0
    to = F.explode(F.when(whole, F.sequence(F.lit(0), F.col("mult") - 1)).otherwise(F.array("dst")))
    rows = rows.select("doc_id", "src", "dst", to.alias("to"), "kind", "mult", "weight")
    return rows.select("doc_id", "src", F.col("to").alias("dst"), "kind", F.when(whole, 1).otherwise(F.col("mult")).alias("mult"),
                       F.when(whole & (F.col("src") == F.col("to")), F.col("weight") * math.e).otherwise(F.col("weight")).alias("weight"))


def layer_edges(nodes: DataFrame, pmi: DataFrame, w: int = 5, min_pmi: float = 0.1, budget: int = 1500, k: int = 10,
                path: str | None = None) -> DataFrame:
    """``(doc_id, src, dst, mult)`` with lists of the edges that graph layers work on.

    They are pruned over ``budget`` by their softmaxed weights, and have the
    loops of virtual nodes.  With ``path`` they are written to that new folder.
    """
    def work(links: ln.Links):
        return ln.edge_lists(ln.with_virtual_nodes(ln.pruned_edges(links, budget, k)[0], links.size, "loops"))

    return ln.on_links(nodes, pmi, w, min_pmi, work, ln.LIST_TYPES, path=path)


def _softmax_total():
    return F.sum(F.col("mult") * F.exp("weight")).over(Window.partitionBy("doc_id"))


def entries(edges: DataFrame) -> DataFrame:
    """``(doc_id, entries)``: Σ mult per document."""
    return edges.groupBy("doc_id").agg(F.sum("mult").alias("entries"))


def sparsify_edges(edges: DataFrame, budget: int = 1500, k: int = 10) -> DataFrame:
    """Keep each source's ``k`` heaviest entries in documents over ``budget``.

    Rows are ranked by weight rounded to nine decimals (descending), then
    ``dst``; the row that crosses ``k`` keeps the remainder of its ``mult``.
    Documents within budget pass unchanged.  A ``_total`` column, when
    present, gives each document's entry count in place of Σ mult over its
    rows (used when only the candidate rows of a large graph are built).
    """
    if "_total" not in edges.columns:
        edges = edges.withColumn("_total", F.sum("mult").over(Window.partitionBy("doc_id")))
    return _prune(edges, budget, k).select(*EDGE_COLUMNS)


def _prune(edges: DataFrame, budget: int, k: int) -> DataFrame:
    """The edges with ``_total``, those of graphs over ``budget`` pruned, in one pass over all."""
    order = Window.partitionBy("doc_id", "src").orderBy(
        F.round("weight", 9).desc(), F.col("dst").asc(), F.col("kind").asc())
    before = F.coalesce(F.sum("mult").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    over = F.col("_total") > budget
    return (edges.withColumn("_before", F.when(over, before).otherwise(0))
            .filter(F.col("_before") < k)
            .withColumn("mult", F.when(over, F.least(F.col("mult"), F.lit(k) - F.col("_before")))
                        .otherwise(F.col("mult")).cast("int"))
            .select(*EDGE_COLUMNS, "_total"))


def virtual_node_edges(counts: DataFrame, mode: str = "loops") -> DataFrame:
    """Virtual-node rows for documents with ``n > 1`` word nodes.

    A loop of weight 0.5 on every word node, and one loop with ``mult = n``
    on the new node ``n``; the virtual node stays isolated but enters the
    pooled mean.  ``mode='hub'`` instead links the virtual node to every
    word node in both directions (weight 0.5), keeping the loops.
    """
    if mode not in ("loops", "hub"):
        raise ValueError(f"mode must be 'loops' or 'hub', not {mode!r}")
    multi = counts.filter(F.col("n") > 1)
    loops = (multi.select("doc_id", "n", F.explode(F.sequence(F.lit(0), F.col("n"))).alias("i"))
             .select("doc_id", F.col("i").cast("int").alias("src"),
                     F.col("i").cast("int").alias("dst"), F.lit("virtual").alias("kind"),
                     F.when(F.col("i") == F.col("n"), F.col("n")).otherwise(1)
                     .cast("int").alias("mult"),
                     F.lit(0.5).alias("weight")))
    if mode == "loops":
        return loops
    words = multi.select("doc_id", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"))
    spokes = F.explode(F.array(
        F.struct(F.col("i").alias("src"), F.col("n").alias("dst")),
        F.struct(F.col("n").alias("src"), F.col("i").alias("dst"))))
    hub = (words.select("doc_id", spokes.alias("e"))
           .select("doc_id", F.col("e.src").cast("int").alias("src"),
                   F.col("e.dst").cast("int").alias("dst"), F.lit("hub").alias("kind"),
                   F.lit(1).alias("mult"), F.lit(0.5).alias("weight")))
    return loops.unionByName(hub)


def vocab_idf(train_tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(term_id, idf)``: smoothed document IDF of the real vocabulary terms.

    An alternative rarity factor for :func:`node_features` that, unlike
    ``ln(V / (f + 1))``, stays positive however large the corpus grows.
    """
    idf = vb.document_idf(train_tokens)
    return (idf.join(F.broadcast(vb.real_terms(vocab).select("term", "term_id")), "term")
            .select("term_id", "idf"))


def virtual_nodes(counts: DataFrame) -> DataFrame:
    """Node rows ``(doc_id, node = n, term_id null, x = 0)`` for ``n > 1``."""
    return (counts.filter(F.col("n") > 1)
            .select("doc_id", F.col("n").alias("node"), F.lit(None).cast("int").alias("term_id"),
                    F.lit(0.0).alias("x")))


def add_virtual_nodes(nodes: DataFrame) -> DataFrame:
    """Featured nodes with the rows of :func:`virtual_nodes` beside their document's last one.

    Rows stay partitioned as they are.
    """
    own = F.struct("node", "term_id", "x")
    extra = F.struct(F.col("n").alias("node"), F.lit(None).cast("int").alias("term_id"), F.lit(0.0).alias("x"))
    counted = nodes.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("doc_id")).cast("int"))
    last = (F.col("n") > 1) & (F.col("node") == F.col("n") - 1)
    return counted.select("doc_id", F.inline(F.when(last, F.array(own, extra)).otherwise(F.array(own))))


def validate_graphs(counts: DataFrame, edges: DataFrame, docs: DataFrame):
    """Training-time graph checks.

    Returns ``(edges, dropped)``: documents without an edge row are dropped
    and counted in the one-row ``dropped``; endpoints above ``n - 1`` are
    clamped; a document with any null weight gets all weights 1.  ``counts``
    gives node counts; documents absent there have one placeholder node.
    """
    with_n = (edges.join(counts, "doc_id", "left")
              .withColumn("n", F.coalesce("n", F.lit(1))))
    any_null = F.max(F.col("weight").isNull().cast("int")).over(Window.partitionBy("doc_id"))
    top = F.col("n") - 1
    fixed = (with_n.withColumn("_null", any_null)
             .select("doc_id", F.least("src", top).cast("int").alias("src"),
                     F.least("dst", top).cast("int").alias("dst"), "kind", "mult",
                     F.when(F.col("_null") == 1, F.lit(1.0)).otherwise(F.col("weight"))
                     .alias("weight")))
    dropped = (docs.select("doc_id").join(edges.select("doc_id").distinct(), "doc_id", "left_anti")
               .agg(F.count(F.lit(1)).alias("dropped")))
    return fixed, dropped


def graph_preview(edges: DataFrame, nodes: DataFrame, vocab: DataFrame,
                  max_nodes: int = 20) -> DataFrame:
    """Undirected subgraph on each document's first ``max_nodes`` nodes.

    Parallel rows merge by their largest weight; node terms are attached.
    """
    kept = edges.filter((F.col("src") < max_nodes) & (F.col("dst") < max_nodes))
    und = (kept.groupBy("doc_id", F.least("src", "dst").alias("node_a"),
                        F.greatest("src", "dst").alias("node_b"))
           .agg(F.max("weight").alias("weight")))
    terms = nodes.filter(F.col("node") < max_nodes).join(
        F.broadcast(vocab.select("term_id", "term")), "term_id").select("doc_id", "node", "term")
    ta = terms.select("doc_id", F.col("node").alias("node_a"), F.col("term").alias("term_a"))
    tb = terms.select("doc_id", F.col("node").alias("node_b"), F.col("term").alias("term_b"))
    return (und.join(ta, ["doc_id", "node_a"], "left").join(tb, ["doc_id", "node_b"], "left")
            .select("doc_id", "node_a", "node_b", "term_a", "term_b", "weight"))


def linked_terms(nodes: DataFrame, edges: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(doc_id, node_a, node_b, term_a, term_b, x_a, x_b)`` for each linked pair ``node_a <= node_b``.

    ``nodes`` are those of :func:`build_graphs`; a virtual node has a null
    term.  Loops count, and rows in both directions or side by side merge.
    """
    pairs = edges.select("doc_id", F.least("src", "dst").alias("node_a"), F.greatest("src", "dst").alias("node_b")).distinct()
    named = nodes.join(F.broadcast(vocab.select("term_id", "term")), "term_id", "left")
    for side in ("a", "b"):
        pairs = pairs.join(named.select("doc_id", F.col("node").alias(f"node_{side}"), F.col("term").alias(f"term_{side}"),
                                        F.col("x").alias(f"x_{side}")), ["doc_id", f"node_{side}"])
    return pairs.select("doc_id", "node_a", "node_b", "term_a", "term_b", "x_a", "x_b")


def _fallback_candidates(counts: DataFrame, k: int) -> DataFrame:
    """Softmaxed fallback rows of cliques too large to build whole.

    In an ``n``-node clique loops weigh ``e / Z`` and other pairs ``1 / Z`` after
    the first softmax, ``Z = n·e + n(n−1)``.  Pruning keeps at most ``k``
    entries per source, ranked by weight then ``dst``, so only each loop and
    the ``k`` lowest other destinations can survive; only those are made.
    """
    z = F.col("n") * F.lit(math.e) + F.col("n") * (F.col("n") - 1)
    src = counts.select("doc_id", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("src"))
    low = F.filter(F.sequence(F.lit(0), F.least(F.col("n") - 1, F.lit(k))),
                   lambda d: d != F.col("src"))
    cands = F.array_union(F.array(F.col("src")), F.slice(low, 1, k))
    return (src.select("doc_id", "n", "src", F.explode(cands).alias("dst"))
            .select("doc_id", F.col("src").cast("int"), F.col("dst").cast("int"),
                    F.lit("fallback").alias("kind"), F.lit(1).alias("mult"),
                    F.when(F.col("src") == F.col("dst"), F.lit(math.e) / z)
                    .otherwise(F.lit(1.0) / z).alias("weight"),
                    (F.col("n") * F.col("n")).cast("long").alias("_total")))


def prunable_edges(counts: DataFrame, linked: DataFrame, budget: int = 1500, k: int = 10) -> DataFrame:
    """Softmaxed edges with each graph's ``_total`` entries, ready to prune.

    They are the PMI edges and the fallback edges of graphs without any.  Of
    fallback graphs over the budget only rows that :func:`sparsify_edges` can
    keep are built.
    """
    lonely = counts.join(linked.select("doc_id").distinct(), "doc_id", "left_anti")
    side = math.isqrt(budget)
    small = (_square(lonely.filter(F.col("n") <= side))
             .select("doc_id", F.col("src").cast("int"), F.col("dst").cast("int"),
                     F.lit("fallback").alias("kind"), F.lit(1).alias("mult"),
                     F.when(F.col("src") == F.col("dst"), 1.0).otherwise(0.0).alias("weight")))
    first = softmax_edges(linked.unionByName(small))
    first = first.withColumn("_total", F.sum("mult").over(Window.partitionBy("doc_id")))
    return first.unionByName(_fallback_candidates(lonely.filter(F.col("n") > side), k))


def build_graphs(tokens: DataFrame, vocab: DataFrame, pmi: DataFrame, w: int = 5,
                 min_pmi: float = 0.1, budget: int = 1500, k: int = 10, keep=None,
                 idf: DataFrame | None = None, virtual: str = "loops", path: str | None = None):
    """``(nodes, edges)`` of every document.

    PMI and fallback edges are softmaxed; graphs over ``budget`` entries are
    pruned and softmaxed again; graphs with more than one node get the
    virtual node and a last softmax.  A document without nodes gets one
    placeholder node and no edges.  ``keep`` (for example a persist or a
    checkpoint) is applied to the node table, which feeds several branches of
    the plan; edges are put together where their document lies.  ``idf`` replaces the
    node rarity factor (see :func:`vocab_idf`); ``virtual='hub'`` links the
    virtual node to every word node.  With ``path`` the edges are written to that
    new folder and read back.
    """
    if virtual not in ("loops", "hub"):
        raise ValueError(f"virtual must be 'loops' or 'hub', not {virtual!r}")
    nodes = graph_nodes(tokens, vocab)
    nodes = keep(nodes) if keep else nodes
    feats = node_features(nodes, vocab, idf)
    counts = node_counts(nodes)

    def work(links: ln.Links):
        edges, over = ln.pruned_edges(links, budget, k)
        edges.softmax(len(over), over)
        edges = ln.with_virtual_nodes(edges, links.size, virtual)
        edges.softmax(len(over), links.size > 1)
        return ln.edge_arrays(edges)

    edges = ln.on_links(nodes, pmi, w, min_pmi, work, ln.EDGE_TYPES, path=path)
    empty = (tokens.select("doc_id").join(counts, "doc_id", "left_anti")
             .select("doc_id", F.lit(0).alias("node"), F.lit(None).cast("int").alias("term_id"),
                     F.lit(0.0).alias("x")))
    all_nodes = feats.unionByName(virtual_nodes(counts)).unionByName(empty)
    return all_nodes, edges


def pack_graphs(nodes: DataFrame, edges: DataFrame, placed: DataFrame) -> DataFrame:
    """Join the graphs of each batch into one row of flat arrays.

    ``placed`` is ``(doc_id, label_id, split, batch, place)``; documents without
    an edge row must not be in it.  Returns ``(split, batch)`` with ``doc_ids``
    and ``labels`` per document in order of place; ``graph`` (the place of the
    node's document), ``term_ids`` and ``x`` per node; and ``src``, ``dst``,
    ``mult`` and ``weight`` per edge row, with ends as places in the node arrays.
    """
    own = nodes.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("node", "term_id", "x"))).alias("n"))
    links = edges.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("src", "dst", "mult", "weight"))).alias("e"))
    before = Window.partitionBy("split", "batch").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    rows = placed.join(own, "doc_id").join(links, "doc_id").withColumn(
        "first", F.coalesce(F.sum(F.size("n")).over(before), F.lit(0)).cast("int"))
    batches = rows.groupBy("split", "batch").agg(F.array_sort(F.collect_list(F.struct(
        "place", "doc_id", "label_id", "first", "n", "e"))).alias("g"))
    each = lambda of: F.flatten(F.transform("g", of))
    ends = lambda name: each(lambda g: F.transform(g["e"], lambda e: e[name] + g["first"])).alias(name)
    return batches.select(
        "split", "batch", F.col("g.doc_id").alias("doc_ids"), F.col("g.label_id").alias("labels"),
        each(lambda g, i: F.transform(g["n"], lambda _: i)).alias("graph"),
        each(lambda g: g["n"]["term_id"]).alias("term_ids"), each(lambda g: g["n"]["x"]).alias("x"),
        ends("src"), ends("dst"), each(lambda g: g["e"]["mult"]).alias("mult"), each(lambda g: g["e"]["weight"]).alias("weight"))


def unpack_graphs(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The node and edge rows, without the edges' kinds, that :func:`pack_graphs` joined."""
    doc = lambda at: F.get("doc_ids", F.get("graph", at))
    first = lambda at: F.array_position("graph", F.get("graph", at)).cast("int") - 1
    rows = batches.select("*", F.posexplode(F.arrays_zip("term_ids", "x")).alias("at", "n"))
    nodes = rows.select(doc(F.col("at")).alias("doc_id"), (F.col("at") - first(F.col("at"))).alias("node"), F.col("n.term_ids").alias("term_id"), "n.x")
    rows = batches.select("*", F.explode(F.arrays_zip("src", "dst", "mult", "weight")).alias("e"))
    start = first(F.col("e.src"))
    edges = rows.select(doc(F.col("e.src")).alias("doc_id"), (F.col("e.src") - start).alias("src"),
                        (F.col("e.dst") - start).alias("dst"), "e.mult", "e.weight")
    return nodes, edges
