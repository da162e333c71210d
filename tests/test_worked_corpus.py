"""The five-document worked corpus: vocabulary, PMI, nodes and edges."""

import math

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from lexigraph.operators import graphs as gr
from lexigraph.operators import vocab as vb

TEXTS = [(1, "Red fox, red hen!"), (2, "The fox zzz qqq hen"), (3, "red owl"), (4, "Owl."),
         (5, "the a !!")]


@pytest.fixture(scope="module")
def fitted(spark):
    stops = StopWordsRemover.loadDefaultStopWords("english")
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").withColumn(
        "split", F.lit("train"))
    tokens = vb.tokenize(docs, stops).cache()
    vocab = vb.build_vocab(vb.term_counts(tokens), 2, 10_000).cache()
    cooc = vb.cooccurrence(tokens, vocab, 2).cache()
    pmi = vb.pmi(cooc, vocab).cache()
    return tokens, vocab, cooc, pmi


def test_vocabulary(fitted):
    _, vocab, _, _ = fitted
    got = {r.term: (r.term_id, r.freq) for r in vocab.collect()}
    assert got == {"red": (0, 3), "fox": (1, 2), "hen": (2, 2), "owl": (3, 2),
                   "<PAD>": (4, 0), "<UNK>": (5, 0)}


def test_cooccurrence_and_pmi(fitted):
    _, _, cooc, pmi = fitted
    assert cooc.agg(F.sum("n")).first()[0] == 14
    assert cooc.count() == 9
    want = {(0, 0): (2, 1.134980), (0, 1): (2, 1.540445), (0, 2): (1, 0.847298),
            (0, 3): (1, 0.847298), (1, 2): (2, 1.945910)}
    n = {(r.term_a, r.term_b): r.n for r in cooc.collect()}
    p = {(r.term_a, r.term_b): r.pmi for r in pmi.collect()}
    for (a, b), (cnt, score) in want.items():
        assert n[(a, b)] == n[(b, a)] == cnt
        assert p[(a, b)] == pytest.approx(score, abs=1e-6)
        assert p[(b, a)] == pytest.approx(score, abs=1e-6)


def test_nodes_and_final_edges(fitted):
    tokens, vocab, _, pmi = fitted
    nodes, edges = gr.build_graphs(tokens, vocab, pmi, w=2, min_pmi=0.1)
    x = {(r.doc_id, r.node): r.x for r in nodes.collect()}
    assert x[(1, 0)] == pytest.approx(0.0, abs=1e-9)
    assert x[(1, 1)] == pytest.approx(0.071921, abs=1e-6)
    assert x[(3, 1)] == pytest.approx(0.143841, abs=1e-6)
    assert x[(4, 0)] == pytest.approx(0.287682, abs=1e-6)
    assert x[(5, 0)] == 0.0 and (1, 3) in x and (4, 1) not in x
    w = {(r.doc_id, r.src, r.dst, r.kind): (r.mult, r.weight) for r in edges.collect()}
    assert w[(1, 0, 1, "pmi")] == (2, pytest.approx(0.048013, abs=1e-6))
    assert w[(1, 0, 2, "pmi")][1] == pytest.approx(0.046676, abs=1e-6)
    assert w[(1, 3, 3, "virtual")] == (3, pytest.approx(0.071883, abs=1e-6))
    assert w[(2, 0, 0, "fallback")][1] == pytest.approx(0.122502, abs=1e-6)
    assert w[(2, 0, 1, "fallback")][1] == pytest.approx(0.097229, abs=1e-6)
    assert w[(3, 0, 1, "pmi")][1] == pytest.approx(0.109456, abs=1e-6)
    assert w[(4, 0, 0, "fallback")] == (1, pytest.approx(1.0))
    assert not any(k[0] == 5 for k in w)
    totals = edges.groupBy("doc_id").agg(F.sum(F.col("mult") * F.col("weight")).alias("t"))
    assert all(math.isclose(r.t, 1.0, abs_tol=1e-9) for r in totals.collect())


def test_sparsify_small_budget(fitted):
    tokens, vocab, _, pmi = fitted
    nodes = gr.graph_nodes(tokens, vocab)
    linked = gr.pmi_edges(nodes, pmi, 2, 0.1)
    first = gr.softmax_edges(linked.unionByName(gr.fallback_edges(nodes, linked)))
    pruned = gr.sparsify_edges(first, budget=10, k=2).filter("doc_id = 1")
    assert sorted((r.src, r.dst, r.mult) for r in pruned.collect()) == [(0, 1, 2), (1, 0, 2),
                                                                        (2, 1, 2)]


def test_hub_virtual_node_and_document_idf(fitted):
    tokens, vocab, _, pmi = fitted
    nodes, edges = gr.build_graphs(tokens, vocab, pmi, w=2, min_pmi=0.1, virtual="hub",
                                   idf=gr.vocab_idf(tokens, vocab))
    hub = {(r.src, r.dst) for r in edges.filter("doc_id = 1 AND kind = 'hub'").collect()}
    assert hub == {(0, 3), (3, 0), (1, 3), (3, 1), (2, 3), (3, 2)}
    totals = edges.groupBy("doc_id").agg(F.sum(F.col("mult") * F.col("weight")).alias("t"))
    assert all(math.isclose(r.t, 1.0, abs_tol=1e-9) for r in totals.collect())
    # red appears in 2 of 5 documents: idf = ln(6 / 3) + 1; one of its 4 tokens in doc 1.
    x = {(r.doc_id, r.node): r.x for r in nodes.collect()}
    assert x[(1, 0)] == pytest.approx(0.5 * (math.log(2) + 1))


def test_large_fallback_graphs_prune_as_if_built_whole(spark):
    nodes = spark.createDataFrame([(d, i) for d, n in ((1, 3), (2, 7), (3, 12)) for i in range(n)],
                                  "doc_id long, node int")
    none = spark.createDataFrame([], "doc_id long, src int, dst int, kind string, mult int, weight double")
    whole = gr.sparsify_edges(gr.softmax_edges(gr.fallback_edges(nodes, none)), budget=20, k=4)
    small = gr.sparsify_edges(gr.prunable_edges(gr.node_counts(nodes), none, 20, 4), budget=20, k=4)
    rows = lambda df: sorted((*r[:5], round(r.weight, 12)) for r in df.collect())
    assert rows(small) == rows(whole)


def test_linked_pairs_are_gathered_by_document_before_they_double(spark, fitted):
    tokens, vocab, _, pmi = fitted
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables that are too large to broadcast
    try:
        edges = gr.softmax_edges(gr.pmi_edges(gr.graph_nodes(tokens, vocab), pmi, 2, 0.1))
        plan = edges._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.index("Generate explode") < plan.index("Exchange hashpartitioning")


def test_document_pairs_are_counted_without_a_shuffle(spark):
    """A task needs no more memory when it has more documents."""
    tokens = spark.createDataFrame([(1, ["a", "b", "x", "a"]), (2, []), (None, ["b", "b"])], "doc_id long, tokens array<string>")
    vocab = spark.createDataFrame([("a", 0, 2), ("b", 1, 3)], "term string, term_id int, freq long")
    found = vb.doc_cooccurrence(tokens, vocab, 3)
    assert sorted(map(tuple, found.collect()), key=str) == [
        (1, 0, 0, 2), (1, 0, 1, 2), (1, 1, 0, 2), (None, 1, 1, 2)]
    plan = found._jdf.queryExecution().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan
