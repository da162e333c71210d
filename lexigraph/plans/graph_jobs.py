"""Graph construction jobs over the forum corpus.

Vocabulary and PMI are fitted on training posts and applied to every post.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexigraph import session
from lexigraph.operators import graphs as gr
from lexigraph.operators import labels as lb
from lexigraph.operators import vocab as vb
from lexigraph.operators.ranking import ordered_rank, seeded_key
from lexigraph.plans.inputs import BUDGET, MAX_SIZE, MIN_FREQ, MIN_PMI, TOP_K, WINDOW, Inputs
from lexigraph.plans.sql_common import COOC_CTE, NODES_CTE


log = logging.getLogger(__name__)


class GraphInputs(Inputs):
    """Inputs plus the intermediate graph tables, each built once per job.

    The linked pairs feed several branches of a job's plan, so they are
    persisted on first use.  Nodes are quickly made again from tokens, whose
    shuffle a plan's branches share.
    """

    @cached_property
    def nodes(self) -> DataFrame:
        return gr.graph_nodes(self.tokens, self.vocab)

    @cached_property
    def linked(self) -> DataFrame:
        return gr.pmi_edges(self.nodes, self.pmi, WINDOW, MIN_PMI, session.reuse)

    @property
    def fallback(self) -> DataFrame:
        # Most posts have a link between neighbours already; only the others need all their pairs looked up.
        linked = gr.link_counts(self.nodes, self.pmi, 1, MIN_PMI)
        rest = self.keep(self.nodes.join(linked, "doc_id", "left_anti"))
        return gr.fallback_edges(rest, gr.link_counts(rest, self.pmi, WINDOW, MIN_PMI))

    @property
    def first_edges(self) -> DataFrame:
        return gr.linked_edges(self.nodes, self.pmi, WINDOW, MIN_PMI)

    @property
    def prunable(self) -> DataFrame:
        return gr.prunable_edges(gr.node_counts(self.nodes), self.linked, BUDGET, TOP_K)


def graph_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Word nodes of every post, numbered by first occurrence."""
    return GraphInputs(spark, root).nodes.select("doc_id", "node", "term_id", "positions", "count")


def node_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature value of every word node."""
    inp = GraphInputs(spark, root)
    return gr.node_features(inp.nodes, inp.vocab)


def pmi_edges(spark: SparkSession, root: str) -> DataFrame:
    """PMI-weighted edges between nearby word nodes."""
    inp = GraphInputs(spark, root)
    return gr.pmi_edges(inp.nodes, inp.pmi, WINDOW, MIN_PMI)


def fallback_edges(spark: SparkSession, root: str) -> DataFrame:
    """Full node-pair sets of posts with nodes but no PMI edge."""
    return GraphInputs(spark, root).fallback


def softmax_edges(spark: SparkSession, root: str) -> DataFrame:
    """PMI and fallback edges softmax-normalised per post."""
    return GraphInputs(spark, root).first_edges


def sparsify_edges(spark: SparkSession, root: str) -> DataFrame:
    """Softmaxed edges with over-budget graphs pruned to each source's top entries."""
    return gr.sparsify_edges(GraphInputs(spark, root).prunable, BUDGET, TOP_K)


def add_virtual_node(spark: SparkSession, root: str) -> DataFrame:
    """Virtual-node loops of posts with more than one word node.

    The node table with the virtual nodes appended and the new edge rows are
    written to a run folder; the returned rows are the new edges, read back.
    """
    nodes, edges = virtual_node_tables(spark, root)
    folder = session.run_folder(spark, "virtual-nodes")
    nodes.write.mode("overwrite").parquet(f"{folder}/nodes")
    edges.write.mode("overwrite").parquet(f"{folder}/edges")
    return spark.read.parquet(f"{folder}/edges")


def virtual_node_tables(spark: SparkSession, root: str):
    """``(nodes, edges)``: featured word nodes plus virtual nodes, and the virtual loops."""
    inp = GraphInputs(spark, root)
    nodes = inp.nodes
    counts = gr.node_counts(nodes)
    feats = gr.node_features(nodes, inp.vocab)
    return feats.unionByName(gr.virtual_nodes(counts)), gr.virtual_node_edges(counts)


def validate_graphs(spark: SparkSession, root: str) -> DataFrame:
    """Training-ready edges: empty graphs dropped, endpoints clamped, weights filled.

    The number of dropped graphs is written beside the edges and logged.
    """
    edges, dropped = validated_graphs(spark, root)
    folder = session.run_folder(spark, "validated")
    dropped.write.mode("overwrite").parquet(f"{folder}/dropped")
    log.info("validate_graphs dropped %d graphs without edges",
             spark.read.parquet(f"{folder}/dropped").first()["dropped"])
    return edges


def validated_graphs(spark: SparkSession, root: str):
    """``(edges, dropped)``: validated edges and the number of dropped graphs."""
    inp = GraphInputs(spark, root)
    # Every check goes by document, so the edges come from pairs that lie with their document.
    edges = gr.softmax_edges(inp.linked.unionByName(gr.fallback_edges(inp.nodes, inp.linked)))
    return gr.validate_graphs(gr.node_counts(inp.nodes), edges, inp.tokens)


def news_label_ids(inp: Inputs) -> DataFrame:
    """``(doc_id, label_id)``: groups numbered in ascending name order."""
    docs, _ = lb.index_labels(inp.news)
    return docs.select("doc_id", "label_id")


def pack_graph_batches(spark: SparkSession, root: str, batch_size: int = 16,
                       seed: int = 42) -> DataFrame:
    """Shuffled training batches with node offsets inside each batch.

    Every document with a node has an edge, as the fallback sees to, so the
    nodes alone tell which documents train.
    """
    inp = GraphInputs(spark, root)
    nodes = inp.nodes
    docs = (inp.news.filter(F.col("split") == "train").select("doc_id")
            .join(gr.node_counts(nodes), "doc_id")
            .join(news_label_ids(inp), "doc_id"))
    ranked = ordered_rank(docs.withColumn("_key", seeded_key("doc_id", seed)), ["_key", "doc_id"])
    batched = ranked.withColumn("batch", ((F.col("rank") - 1) / batch_size).cast("int"))
    win = Window.partitionBy("batch").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    return batched.select("doc_id", "batch",
                          F.coalesce(F.sum("n").over(win), F.lit(0)).cast("int").alias("offset"),
                          "n", "label_id")


def graph_preview(spark: SparkSession, root: str, max_nodes: int = 20) -> DataFrame:
    """Each post's first nodes as an undirected, term-labelled graph."""
    inp = GraphInputs(spark, root)
    return gr.graph_preview(inp.first_edges, inp.nodes, inp.vocab, max_nodes)


def graph_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per-post graph profile and which construction branches apply."""
    inp = GraphInputs(spark, root)
    nodes = inp.nodes
    # A linked pair has edges in both directions, and each counts twice.
    pairs = gr.link_counts(nodes, inp.pmi, WINDOW, MIN_PMI).withColumn("_pe", F.col("linked_pairs") * 4)
    n = gr.node_counts(nodes)
    out = (inp.tokens.select("doc_id", "n_tokens")
           .join(n, "doc_id", "left").join(pairs, "doc_id", "left"))
    nn = F.coalesce("n", F.lit(0))
    fallback = (nn > 0) & F.col("_pe").isNull()
    ent = F.when(fallback, nn.cast("long") * nn).otherwise(F.coalesce("_pe", F.lit(0)))
    return out.select("doc_id", F.col("n_tokens").cast("int"), nn.cast("int").alias("n_nodes"),
                      F.coalesce("linked_pairs", F.lit(0)).cast("long").alias("linked_pairs"),
                      ent.cast("long").alias("entries"), (ent > BUDGET).alias("over_budget"),
                      fallback.alias("fallback"), (nn > 1).alias("virtual"),
                      (nn == 0).alias("empty"))


def top_pmi_pairs_per_group(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The most strongly linked word pairs of each forum group.

    The group label rides along from tokenising, so the linked pairs need no
    join back to nodes or documents; term names come from the capped
    vocabulary by broadcast lookup.  Each linked pair counts once per post.
    """
    inp = GraphInputs(spark, root)
    nodes = session.reuse(gr.graph_nodes(inp.tokens, inp.vocab, carry=("label",)))
    pairs = gr.scored_pairs(nodes, inp.pmi, WINDOW, MIN_PMI, carry=("label",))
    terms = F.broadcast(vb.real_terms(inp.vocab).select("term_id", "term"))
    # Sums by term ids come first, so that names join to totals alone.
    pairs = (pairs.groupBy("label", F.least("term_a", "term_b").alias("term_a"),
                           F.greatest("term_a", "term_b").alias("term_b"))
             .agg(F.sum("weight").alias("total")))
    named = (pairs.join(terms.withColumnsRenamed({"term_id": "term_a", "term": "name_a"}), "term_a")
             .join(terms.withColumnsRenamed({"term_id": "term_b", "term": "name_b"}), "term_b"))
    totals = named.select("label", F.least("name_a", "name_b").alias("term_a"),
                          F.greatest("name_a", "name_b").alias("term_b"), "total")
    # Sums of doubles differ in their last bits with summation order, so
    # ranks compare totals rounded to nine decimals before the term names.
    win = Window.partitionBy("label").orderBy(F.round("total", 9).desc(), "term_a", "term_b")
    return (totals.withColumn("rank", F.row_number().over(win).cast("int"))
            .filter(F.col("rank") <= top)
            .select("label", "rank", "term_a", "term_b", "total"))


def fit_statistics(inp: Inputs, folder: str):
    """Fit and write vocabulary, co-occurrence (with T) and PMI (with V).

    Returns the three tables read back from ``folder``.  Parameters are
    stored beside them; writing replaces an earlier fit in the same folder.
    """
    vocab = inp.vocab
    vocab.write.mode("overwrite").parquet(f"{folder}/vocab")
    vocab = inp.spark.read.parquet(f"{folder}/vocab")
    cooc = vb.cooccurrence(inp.train_tokens, vocab, WINDOW)
    cooc.write.mode("overwrite").parquet(f"{folder}/cooc")
    cooc = inp.spark.read.parquet(f"{folder}/cooc")
    pmi = vb.pmi(cooc, vocab)
    pmi.write.mode("overwrite").parquet(f"{folder}/pmi")
    (vb.pair_total(cooc).crossJoin(vb.vocab_size(vocab))
     .select("T", "V", F.lit(MIN_FREQ).alias("min_freq"), F.lit(MAX_SIZE).alias("max_size"),
             F.lit(WINDOW).alias("window"))
     .write.mode("overwrite").parquet(f"{folder}/params"))
    return vocab, cooc, inp.spark.read.parquet(f"{folder}/pmi")


def fit_corpus_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Fitted statistics, saved for graph building, as named PMI rows."""
    inp = Inputs(spark, root)
    folder = session.run_folder(spark, "stats")
    vocab, cooc, pmi = fit_statistics(inp, folder)
    session.publish(spark, "stats", root, folder)
    terms = F.broadcast(vocab.select("term_id", "term"))
    return (pmi.join(cooc, ["term_a", "term_b"])
            .join(terms.withColumnsRenamed({"term_id": "term_a", "term": "name_a"}), "term_a")
            .join(terms.withColumnsRenamed({"term_id": "term_b", "term": "name_b"}), "term_b")
            .select(F.col("name_a").alias("term_a"), F.col("name_b").alias("term_b"), "n", "pmi"))


def build_document_graphs(spark: SparkSession, root: str) -> DataFrame:
    """Node and edge tables of every post, from statistics fitted on training posts."""
    inp = Inputs(spark, root)
    folder = session.run_folder(spark, "graphs")
    vocab, _, pmi = fit_statistics(inp, f"{folder}/stats")
    nodes, edges = gr.build_graphs(inp.tokens, vocab, pmi, WINDOW, MIN_PMI, BUDGET, TOP_K,
                                   path=f"{folder}/edges")
    with session.freed_shuffles(spark):
        nodes.write.mode("overwrite").parquet(f"{folder}/nodes")
    session.publish(spark, "graphs", root, folder)
    return edges


GRAPH_NODES_SQL = f"""WITH {NODES_CTE}
SELECT doc_id, node, term_id, positions::INTEGER[] AS positions, count FROM nodes"""

NODE_FEATURES_SQL = f"""WITH {NODES_CTE}
SELECT n.doc_id, n.node, n.term_id,
       (n.count / len(t.tokens)) * ln(v.V / (r.freq + 1)) AS x
FROM nodes n JOIN tok t USING (doc_id) JOIN real r USING (term_id), vsize v"""

PMI_EDGES_SQL = f"""WITH {NODES_CTE}
SELECT * FROM pmi_edges"""

FALLBACK_EDGES_SQL = f"""WITH {NODES_CTE}
SELECT * FROM fallback"""

SOFTMAX_EDGES_SQL = f"""WITH {NODES_CTE}
SELECT * FROM soft"""

SPARSIFY_EDGES_SQL = f"""WITH {NODES_CTE},
tot AS (SELECT *, sum(mult) OVER (PARTITION BY doc_id) AS total FROM soft),
ranked AS (
  SELECT *, coalesce(sum(mult) OVER (PARTITION BY doc_id, src
                       ORDER BY round(weight, 9) DESC, dst, kind
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM tot WHERE total > 1500)
SELECT doc_id, src, dst, kind, mult, weight FROM tot WHERE total <= 1500
UNION ALL
SELECT doc_id, src, dst, kind, least(mult, 10 - before)::INTEGER, weight FROM ranked
WHERE before < 10"""

ADD_VIRTUAL_NODE_SQL = f"""WITH {NODES_CTE}
SELECT doc_id, i::INTEGER AS src, i::INTEGER AS dst, 'virtual' AS kind,
       CASE WHEN i = n THEN n ELSE 1 END::INTEGER AS mult, 0.5 AS weight
FROM (SELECT doc_id, n, unnest(range(n + 1)) AS i FROM ncount WHERE n > 1)"""

GRAPH_STATISTICS_SQL = f"""WITH {NODES_CTE},
pe AS (SELECT doc_id, count(*) AS r, sum(mult) AS m FROM pmi_edges GROUP BY doc_id),
fe AS (SELECT doc_id, sum(mult) AS m FROM fallback GROUP BY doc_id)
SELECT t.doc_id, len(t.tokens)::INTEGER AS n_tokens, coalesce(c.n, 0)::INTEGER AS n_nodes,
       (coalesce(pe.r, 0) // 2)::BIGINT AS linked_pairs,
       (coalesce(pe.m, 0) + coalesce(fe.m, 0))::BIGINT AS entries,
       coalesce(pe.m, 0) + coalesce(fe.m, 0) > 1500 AS over_budget,
       fe.m IS NOT NULL AS fallback, coalesce(c.n, 0) > 1 AS virtual, coalesce(c.n, 0) = 0 AS empty
FROM tok t LEFT JOIN ncount c USING (doc_id) LEFT JOIN pe USING (doc_id)
     LEFT JOIN fe USING (doc_id)"""

TOP_PMI_PAIRS_PER_GROUP_SQL = f"""WITH {NODES_CTE},
named AS (
  SELECT e.doc_id, ra.term AS term_a, rb.term AS term_b, e.weight
  FROM pmi_edges e
  JOIN nodes na ON na.doc_id = e.doc_id AND na.node = e.src
  JOIN nodes nb ON nb.doc_id = e.doc_id AND nb.node = e.dst
  JOIN real ra ON ra.term_id = na.term_id JOIN real rb ON rb.term_id = nb.term_id
  WHERE ra.term < rb.term),
tot AS (SELECT t.label, term_a, term_b, sum(weight) AS total
        FROM named JOIN tok t USING (doc_id) GROUP BY ALL)
SELECT label, rank::INTEGER AS rank, term_a, term_b, total FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY round(total, 9) DESC, term_a, term_b) AS rank
  FROM tot) WHERE rank <= 20"""

GRAPH_PREVIEW_SQL = f"""WITH {NODES_CTE},
kept AS (SELECT doc_id, least(src, dst) AS node_a, greatest(src, dst) AS node_b, weight
         FROM soft WHERE src < 20 AND dst < 20),
und AS (SELECT doc_id, node_a, node_b, max(weight) AS weight FROM kept GROUP BY ALL),
terms AS (SELECT n.doc_id, n.node, r.term FROM nodes n JOIN real r USING (term_id))
SELECT u.doc_id, u.node_a, u.node_b, ta.term AS term_a, tb.term AS term_b, u.weight
FROM und u LEFT JOIN terms ta ON ta.doc_id = u.doc_id AND ta.node = u.node_a
LEFT JOIN terms tb ON tb.doc_id = u.doc_id AND tb.node = u.node_b"""

FIT_CORPUS_STATISTICS_SQL = f"""WITH {COOC_CTE}
SELECT ra.term AS term_a, rb.term AS term_b, c.n, p.pmi
FROM cooc c JOIN pmi p USING (term_a, term_b)
JOIN real ra ON ra.term_id = c.term_a JOIN real rb ON rb.term_id = c.term_b"""

VALIDATE_GRAPHS_SQL = f"""WITH {NODES_CTE}
SELECT s.doc_id, least(s.src, c.n - 1)::INTEGER AS src, least(s.dst, c.n - 1)::INTEGER AS dst,
       s.kind, s.mult,
       CASE WHEN bool_or(s.weight IS NULL) OVER (PARTITION BY s.doc_id) THEN 1.0
            ELSE s.weight END AS weight
FROM soft s JOIN ncount c USING (doc_id)"""

BUILD_DOCUMENT_GRAPHS_SQL = f"""WITH {NODES_CTE},
tot AS (SELECT *, sum(mult) OVER (PARTITION BY doc_id) AS total FROM soft),
ranked AS (
  SELECT *, coalesce(sum(mult) OVER (PARTITION BY doc_id, src
                       ORDER BY round(weight, 9) DESC, dst, kind
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM tot WHERE total > 1500),
pruned0 AS (SELECT doc_id, src, dst, kind, least(mult, 10 - before) AS mult, weight
            FROM ranked WHERE before < 10),
pruned AS (SELECT doc_id, src, dst, kind, mult,
                  exp(weight) / sum(mult * exp(weight)) OVER (PARTITION BY doc_id) AS weight
           FROM pruned0),
second AS (SELECT doc_id, src, dst, kind, mult, weight FROM tot WHERE total <= 1500
           UNION ALL SELECT * FROM pruned),
multi AS (SELECT doc_id, n FROM ncount WHERE n > 1),
virt AS (SELECT doc_id, i AS src, i AS dst, 'virtual' AS kind,
                CASE WHEN i = n THEN n ELSE 1 END AS mult, 0.5 AS weight
         FROM (SELECT doc_id, n, unnest(range(n + 1)) AS i FROM multi)),
boosted AS (SELECT doc_id, src, dst, kind, mult,
                   exp(weight) / sum(mult * exp(weight)) OVER (PARTITION BY doc_id) AS weight
            FROM (SELECT * FROM second WHERE doc_id IN (SELECT doc_id FROM multi)
                  UNION ALL SELECT * FROM virt))
SELECT doc_id, src::INTEGER AS src, dst::INTEGER AS dst, kind, mult::INTEGER AS mult, weight
FROM second WHERE doc_id NOT IN (SELECT doc_id FROM multi)
UNION ALL
SELECT doc_id, src::INTEGER, dst::INTEGER, kind, mult::INTEGER, weight FROM boosted"""

PACK_GRAPH_BATCHES_SQL = f"""WITH {NODES_CTE},
classes AS (SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_id
            FROM (SELECT DISTINCT label FROM news)),
docs AS (
  SELECT t.doc_id, c.n, cl.label_id,
         row_number() OVER (ORDER BY md5('42:' || t.doc_id::VARCHAR), t.doc_id) AS rank
  FROM tok t JOIN ncount c USING (doc_id) JOIN classes cl USING (label)
  WHERE t.split = 'train' AND t.doc_id IN (SELECT doc_id FROM soft))
SELECT doc_id, ((rank - 1) // 16)::INTEGER AS batch,
       coalesce(sum(n) OVER (PARTITION BY (rank - 1) // 16 ORDER BY rank
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::INTEGER AS offset,
       n::INTEGER AS n, label_id
FROM docs"""
