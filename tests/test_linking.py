"""Edges put together by blocks of documents, against the same steps on edge rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

from lexigraph import session
from lexigraph.operators import graphs as gr
from lexigraph.operators import linking as ln
from lexigraph.operators import vocab as vb

W, MIN_PMI, BUDGET, K = 3, 0.1, 40, 5


@pytest.fixture(scope="module")
def fitted(spark):
    """Random texts; those of the last documents hold words that never stand together elsewhere."""
    rng = random.Random(5)
    docs = [(i, [f"w{min(int(rng.expovariate(0.15)), 30)}" for _ in range(rng.randint(0, 40))]) for i in range(60)]
    docs += [(100 + n, [w for i in range(n) for w in (f"w{i}", *["none"] * W)]) for n in (1, 2, 5, 9)]
    tokens = spark.createDataFrame(docs, "doc_id long, tokens array<string>").withColumn("n_tokens", F.size("tokens"))
    vocab = vb.build_vocab(vb.term_counts(tokens.where("NOT array_contains(tokens, 'none')")), 2, 40)
    pmi = vb.pmi(vb.cooccurrence(tokens.where("doc_id < 100"), vocab, W), vocab)
    return tokens, session.keep(gr.graph_nodes(tokens, vocab)), session.keep(pmi)


def rows(df):
    return sorted((*r[:-1], round(r[-1], 10)) for r in df.select(*gr.EDGE_COLUMNS).collect())


def test_blocks_give_the_edges_of_the_row_operators(fitted):
    _, nodes, pmi = fitted
    linked = gr.pmi_edges(nodes, pmi, W, MIN_PMI)
    first = gr.softmax_edges(linked.unionByName(gr.fallback_edges(nodes, linked)))
    assert first.where("kind = 'fallback'").count() and first.where("kind = 'pmi'").count()
    assert rows(gr.linked_edges(nodes, pmi, W, MIN_PMI)) == rows(first)

    layer = gr.layer_edges(nodes, pmi, W, MIN_PMI, BUDGET, K)
    got = layer.select("doc_id", F.inline(F.arrays_zip("src", "dst", "mult")))
    want = gr.sparsify_edges(first, BUDGET, K).unionByName(gr.virtual_node_edges(gr.node_counts(nodes)))
    assert want.where("kind = 'pmi'").count() < linked.count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select("doc_id", "src", "dst", "mult").collect()))
    counts = {r.doc_id: r.linked_pairs for r in gr.link_counts(nodes, pmi, W, MIN_PMI).collect()}
    assert counts == {r.doc_id: r["count"] // 2 for r in linked.groupBy("doc_id").count().collect()}


def test_kept_tables_take_little_room(spark):
    rows = spark.range(200_000).selectExpr("id DIV 100 AS doc_id", "'pmi' AS kind", "2 AS mult", "0.5D AS weight")
    kept = session.keep(rows)
    files = [f.removeprefix("file:") for f in kept.inputFiles()]
    assert files and sum(os.path.getsize("/" + f.lstrip("/")) for f in files) < 200_000
    assert kept.count() == 200_000


def test_stored_edges_are_made_in_passes(spark, tmp_path, monkeypatch):
    """Each pass writes the edges of its documents; together they are those of a single pass."""
    tokens = spark.createDataFrame([(i, words(i), 8) for i in range(40)], "doc_id long, tokens array<string>, n_tokens int")
    vocab = session.keep(vb.build_vocab(vb.term_counts(tokens), 1))
    pmi = session.keep(vb.pmi(vb.cooccurrence(tokens, vocab), vocab))
    nodes = gr.graph_nodes(tokens, vocab)
    monkeypatch.setattr(ln, "PASS_PLACES", 100)
    rows = lambda df: sorted(map(str, df.collect()))
    stored = gr.layer_edges(nodes, pmi, path=f"{tmp_path}/edges")
    assert rows(stored) == rows(gr.layer_edges(nodes, pmi)) and stored.count() == 40
    assert len({os.path.basename(f).split("-")[2] for f in stored.inputFiles()}) > 1


def words(i: int) -> list[str]:
    return [f"w{(i * 7 + k * k) % 23}" for k in range(8)]


def test_only_posts_without_linked_neighbours_have_all_pairs_looked_up(spark, monkeypatch):
    from lexigraph.operators import graphs
    from lexigraph.plans.graph_jobs import GraphInputs
    places = {1: [(0, 0), (1, 1)], 2: [(0, 0), (1, 3)], 3: [(2, 0), (3, 1)]}  # term and place of each node
    inp = GraphInputs(spark, "")
    inp.nodes = spark.createDataFrame([(d, i, t, [p], 1, 4) for d, own in places.items() for i, (t, p) in enumerate(own)],
                                      "doc_id long, node int, term_id int, positions array<int>, count int, n_tokens int")
    inp.pmi = spark.createDataFrame([(0, 1, 2.0), (1, 0, 2.0)], "term_a int, term_b int, pmi double")
    seen, count = [], graphs.link_counts

    def counted(nodes, *rest):
        seen.append(sorted(r.doc_id for r in nodes.select("doc_id").distinct().collect()))
        return count(nodes, *rest)

    monkeypatch.setattr(graphs, "link_counts", counted)
    found = sorted((r.doc_id, r.src, r.dst, r.weight) for r in inp.fallback.collect())
    assert found == [(3, 0, 0, 1.0), (3, 0, 1, 0.0), (3, 1, 0, 0.0), (3, 1, 1, 1.0)]
    assert seen == [[1, 2, 3], [2, 3]]
