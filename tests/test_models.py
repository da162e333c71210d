"""Graph classifiers: features against plain Python, training, and stored models."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexigraph.operators import graph_model as gm
from lexigraph.operators import training as tr
from lexigraph.plans import model_jobs as mj

NODES = "doc_id long, node int, term_id int, x double"
EDGES = "doc_id long, src int, dst int, kind string, mult int, weight double"


def forward(kind, head, terms, xs, edges):
    """The pooled vector after all layers, with one dimension for each node's feature."""
    n = len(xs)
    states = [[x if i == k else 0.0 for k in range(n)] for i, x in enumerate(xs)]

    def attention(j, i):
        if kind != "gat":
            return 1.0
        score = sum(float(gm.head_scores(np.array([terms[k]]), head, side)[0]) for side, k in enumerate((j, i)))
        return math.exp(score if score > 0 else gm.SLOPE * score)

    moves = [(s, d, m * attention(s, d)) for s, d, m, _ in edges if s != d]
    loops = [0.0 if kind == "sage" else attention(i, i) for i in range(n)]
    into = [loops[i] + sum(w for _, d, w in moves if d == i) for i in range(n)]
    for _ in range(gm.LAYERS[kind]):
        new = [[v * (1.0 if kind == "sage" else loops[i] / into[i]) for v in states[i]] for i in range(n)]
        for s, d, w in moves:
            c = w / (math.sqrt(into[s] * into[d]) if kind == "gcn" else into[d])
            new[d] = [a + c * b for a, b in zip(new[d], states[s])]
        states = new
    return [sum(column) / n for column in zip(*states)]


@pytest.mark.parametrize("kind, heads", [("gcn", 1), ("sage", 1), ("gat", 1), ("gat", 3)])
def test_features_equal_a_layer_by_layer_pass(spark, kind, heads):
    rng = random.Random(3)
    graphs = {d: ([rng.uniform(-1, 1) for _ in range(n)] + [0.0],
                  [(rng.randrange(n), rng.randrange(n), rng.randint(1, 3), rng.random()) for _ in range(3 * n)]
                  + [(n, n, n, 0.5)]) for d, n in enumerate((1, 2, 5, 9))}
    nodes = [(d, i, None if i == len(xs) - 1 else 10 + i, x) for d, (xs, _) in graphs.items() for i, x in enumerate(xs)]
    edges = [(d, s, t, "pmi", m, w) for d, (_, es) in graphs.items() for s, t, m, w in es]
    got = gm.graph_features(spark.createDataFrame(nodes + [(99, 0, None, 0.0)], NODES),
                            spark.createDataFrame(edges, EDGES), kind, heads)
    found = {r.doc_id: {(f.term_id, f.head): f.value for f in r.features} for r in got.collect()}
    assert found.keys() == graphs.keys()  # the document without terms has no features
    for d, (xs, es) in graphs.items():
        terms = [10 + i for i in range(len(xs) - 1)] + [-1]
        want = {(t, h): v for h in range(heads) for t, v in zip(terms[:-1], forward(kind, h, terms, xs, es))}
        length = math.sqrt(sum(v * v for v in want.values()))
        assert found[d] == pytest.approx({k: v / length for k, v in want.items()})


def test_gradient_equals_finite_differences():
    rng = np.random.default_rng(0)
    net = tr.Network.start(3, 4, 1)
    x, labels, dropped = rng.normal(size=(5, tr.INPUTS)), rng.integers(0, 4, 5), rng.integers(0, 2, (5, 3)) * 2.0

    def loss(values):
        first, bias, second, last = net.layers(values)
        found = tr._log_softmax(np.maximum(x @ first + bias, 0) * dropped @ second + last)
        return np.mean(-(1 - tr.SMOOTHING) * found[np.arange(5), labels] - tr.SMOOTHING * found.mean(1))

    got = net.gradient(x, labels, dropped)
    for k in [*rng.integers(0, len(got), 40), *range(len(got) - 20, len(got))]:
        step = np.zeros(len(got))
        step[k] = 1e-6
        assert got[k] == pytest.approx((loss(net.values + step) - loss(net.values - step)) / 2e-6, abs=1e-6)


@pytest.fixture(scope="module")
def examples(spark):
    """Made-up documents: class 0 has terms 0-4, class 1 terms 5-9, and class 2 never trains."""
    rng = random.Random(5)
    rows = [(d, d % 2, ("train", "train", "val", "val", "test", "test")[d % 6],
             [(t + 5 * (d % 2), 0, 0.5) for t in sorted(rng.sample(range(5), 3))]) for d in range(180)]
    return spark.createDataFrame(rows, f"doc_id long, label_id int, split string, features {tr.FEATURES}")


SETTINGS = tr.Settings(hidden_dim=8, dropout=0.1, learning_rate=0.003, batch_size=8, max_epochs=6, patience=2)


def test_training_goes_on_from_epoch_to_epoch(spark, examples):
    fit = tr.fit_classifier(examples, 3, SETTINGS)
    losses = [h[2] for h in fit.history if h[1] == "train"]
    assert len(losses) == 6 and losses == sorted(losses, reverse=True) and losses[-1] < losses[0] - 0.1
    assert tr.fit_classifier(examples.repartition(5), 3, SETTINGS).history == fit.history
    weights = spark.createDataFrame(tr.network_rows(fit.network), "layer string, row int, values array<double>")
    stored = tr.read_network(weights.repartition(3))
    assert np.array_equal(stored.values, fit.network.values)
    got = tr.log_probabilities(examples.where("split = 'val'"), stored).join(examples, "doc_id")
    assert all(r.log_probs.index(max(r.log_probs)) == r.label_id for r in got.collect())
    judged = gm.losses(gm.scored(got.select(F.lit(1).alias("run_id"), "doc_id", "label_id",
                                            F.transform("log_probs", F.exp).alias("probabilities")))).first()
    last = [h for h in fit.history if h[:2] == (fit.epoch, "val")][0]
    assert last[2:] == pytest.approx((judged.loss, judged.accuracy, judged.f1))


@pytest.mark.parametrize("change", [{"hidden_dim": 5}, {"dropout": 0.5}, {"learning_rate": 0.001}, {"batch_size": 3}, {"seed": 1}])
def test_every_setting_changes_the_training(examples, change):
    short = replace(SETTINGS, max_epochs=2)
    assert tr.fit_classifier(examples, 3, replace(short, **change)).history != tr.fit_classifier(examples, 3, short).history


def test_shards_are_averaged(spark, examples, monkeypatch):
    monkeypatch.setattr(tr, "SHARD_DOCS", 40)
    monkeypatch.setattr(tr, "PIECE", 1000)
    fit = tr.fit_classifier(examples, 3, SETTINGS)
    assert fit.history[-1][1] == "val" and fit.history[-1][3] > 0.9
    assert tr.fit_classifier(examples.where("split = 'train'"), 3, replace(SETTINGS, max_epochs=2)).epoch == 2


def test_tasks_get_equal_numbers_of_shards(spark, examples, monkeypatch):
    monkeypatch.setattr(tr, "SHARD_DOCS", 6)
    found = [r["count"] for r in tr.sharded(examples).groupBy(F.spark_partition_id()).count().collect()]
    assert len(found) == min(20, 2 * spark.sparkContext.defaultParallelism) and max(found) - min(found) <= 1


def test_steps_are_those_of_adamw():
    rng = np.random.default_rng(2)
    settings = tr.Settings(hidden_dim=3, dropout=0.0, batch_size=4)
    net = tr.Network.start(3, 2, 1)
    x, labels, rate = rng.normal(size=(4, tr.INPUTS)), np.array([0, 1, 1, 0]), 0.01
    moments = np.stack([rng.normal(size=len(net.values)), rng.random(len(net.values))]) * 0.01
    got = tr.learn(net, moments, np.float64(6), x, labels, settings, rate, rng)
    gradient = net.gradient(x, labels, np.ones((4, 3)))
    gradient /= max(1, np.linalg.norm(gradient))
    mean, square = 0.9 * moments[0] + 0.1 * gradient, 0.999 * moments[1] + 0.001 * gradient ** 2
    change = mean / (1 - 0.9 ** 7) / (np.sqrt(square / (1 - 0.999 ** 7)) + 1e-8)
    values = net.values - rate * (change + tr.DECAY * net.values)
    assert got == pytest.approx(np.concatenate([values, mean, square, [7]]), abs=2e-6)


def test_forum_model_is_right_on_held_out_posts_and_found_again(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scores = mj.score_gcn(spark, root)
    docs = mj.labelled_corpus(mj.Corpora(spark, root), "news")
    right = F.array_position("log_probs", F.array_max("log_probs")) - 1 == F.col("label_id")
    got = (scores.join(docs, "doc_id").where("split = 'test' AND log_probs IS NOT NULL")
           .agg(F.avg(right.cast("double"))).first()[0])
    assert scores.count() == docs.count() and got > 0.8


def test_models_follow_their_posts_and_settings(spark, data_dir, tmp_path):
    root = str(tmp_path)
    for name in ("news_posts", "stop_terms"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    cfg = mj.RunConfig(run_id=5, hidden_dim=8, max_epochs=1)
    first = mj.trained_folder(mj.Corpora(spark, root), cfg)
    assert mj.load_model(spark, f"{first}/model").config == cfg
    assert mj.trained_folder(mj.Corpora(spark.newSession(), root), cfg) == first
    assert mj.trained_folder(mj.Corpora(spark, root), replace(cfg, dropout=0.2)) != first
    post = spark.read.parquet(f"{root}/news_posts.parquet").limit(1).withColumn("post_id", F.lit(-1).cast("long"))
    post.write.mode("append").parquet(f"{root}/news_posts.parquet")
    assert mj.trained_folder(mj.Corpora(spark, root), cfg) != first


def test_review_runs_report_their_tests(spark, data_dir):
    rows = mj.train_graph_classifier_reviews(spark, f"{data_dir}/sf0.001").collect()
    assert {r.model_kind for r in rows} == {"gcn", "gat", "sage"}
    for r in rows:
        assert r.n_train > r.n_test > r.n_val > 0 and r.n_scored <= r.n_test
        assert r.recall == pytest.approx(r.accuracy)


def test_polarity_files_without_known_reviews(spark, data_dir, tmp_path):
    root = str(tmp_path)
    for name in ("review_rows", "stop_terms"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    runs = spark.read.parquet(f"{data_dir}/sf0.001/planned_runs.parquet").where("dataset = 'reviews' AND model_kind = 'gcn'")
    runs.withColumns({"max_epochs": F.lit(2), "hidden_dim": F.lit(8)}).write.parquet(f"{root}/planned_runs.parquet")
    reviews = spark.read.parquet(f"{root}/review_rows.parquet").where("label = 'positive' AND text RLIKE '^[ -~]{60,400}$'")
    texts = [r.text.encode() for r in reviews.orderBy("row_id").limit(12).collect()]
    # Made-up lines: two known reviews, ten changed ones, one without a label and one without a known word.
    lines = [(f"polarity/pos/{k}.txt", 1, t if k < 2 else t + b" xyzzy") for k, t in enumerate(texts)]
    lines += [("polarity/other.txt", 1, texts[3] + b" plugh"), ("polarity/neg/9.txt", 1, b"xyzzy")]
    results = []
    for swapped in (False, True):
        swap = {"pos": "neg", "neg": "pos"} if swapped else {"pos": "pos", "neg": "neg"}
        rows = [("/".join(swap.get(part, part) for part in path.split("/")), n, line) for path, n, line in lines]
        spark.createDataFrame(rows, "file_path string, line_no int, line_bytes binary").write.mode("overwrite").parquet(
            f"{root}/polarity_lines.parquet")
        results.append(mj.polarity_file_results(spark, root).first())
    first, second = results
    assert (first.n_known, first.n_docs) == (2, 11)
    assert 5 <= first.n_scored <= 10  # a text may lack the words that the few training reviews share
    assert first.accuracy == pytest.approx(1 - second.accuracy) and first.recall == pytest.approx(first.accuracy)
