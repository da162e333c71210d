"""Evaluation operators against the stored reports and hand-worked histories."""

import pytest
from pyspark.sql import functions as F

from lexigraph.operators import history as hs
from lexigraph.operators import metrics as mt


def expand(spark, counts):
    rows, i = [], 0
    for (t, p), n in counts.items():
        for _ in range(n):
            probs = [0.9, 0.1] if p == 0 else [0.2, 0.8]
            rows.append((1, i, t, probs))
            i += 1
    return spark.createDataFrame(rows, "run_id long, doc_id long, label_id int, "
                                       "probabilities array<double>").withColumn(
        "scored_at", F.current_timestamp())


@pytest.mark.parametrize("counts,acc,macro,weighted", [
    ({(0, 0): 67, (0, 1): 29, (1, 0): 50, (1, 1): 44}, 0.584211, 0.578027, 0.578565),
    ({(0, 0): 41, (0, 1): 55, (1, 0): 23, (1, 1): 71}, 0.589474, 0.578977, 0.578278),
])
def test_golden_reports(spark, counts, acc, macro, weighted):
    scored, _ = mt.scored_rows(expand(spark, counts))
    rep = {r.name: r for r in mt.classification_report(scored).collect()}
    assert rep["accuracy"].f1 == pytest.approx(acc, abs=1e-6)
    assert rep["macro avg"].f1 == pytest.approx(macro, abs=1e-6)
    assert rep["weighted avg"].f1 == pytest.approx(weighted, abs=1e-6)
    assert rep["micro avg"].f1 == pytest.approx(acc, abs=1e-6)


def test_confusion_grid_has_null_shares_for_absent_class(spark):
    rows = [(1, 0, 0, [0.7, 0.2, 0.1]), (1, 1, 1, [0.6, 0.3, 0.1]), (1, 2, 1, [0.1, 0.8, 0.1])]
    df = spark.createDataFrame(rows, "run_id long, doc_id long, label_id int, "
                                     "probabilities array<double>").withColumn(
        "scored_at", F.current_timestamp())
    scored, _ = mt.scored_rows(df)
    grid = mt.confusion_matrix(scored).collect()
    assert len(grid) == 9
    assert all(r.share is None for r in grid if r.label_id == 2)
    stats = {r["class"]: r for r in mt.class_stats(scored).collect()}
    assert stats[0].precision == 0.5 and stats[1].recall == 0.5 and 2 not in stats


def test_training_curves_example(spark):
    log = spark.createDataFrame(
        [(1, e, "val", l, a, a) for e, l, a in
         [(1, 0.9, 0.5), (2, 0.8, 0.6), (3, 0.85, 0.7), (4, 0.85, 0.7), (5, 0.85, 0.7),
          (6, 0.1, 0.9)]],
        "run_id long, epoch int, split string, loss double, accuracy double, f1 double")
    runs = spark.createDataFrame([(1, 2)], "run_id long, patience int")
    got = {r.epoch: (r.improved, r.selected, r.stopped)
           for r in hs.training_curves(log, runs).collect()}
    assert got == {1: (True, False, False), 2: (True, False, False), 3: (True, True, False),
                   4: (False, False, False), 5: (False, False, True)}
    flags = hs.walk_validation([(0.9, 0.5, 0.5), (0.8, 0.6, 0.6), (0.85, 0.7, 0.7),
                                (0.85, 0.7, 0.7), (0.85, 0.7, 0.7)], 2)
    assert [f[1] for f in flags].index(True) == 2 and flags[-1][2]


def test_latest_score_wins_and_ties_take_greater_probabilities(spark):
    rows = [(1, 1, 0, [0.4, 0.6], "2026-01-01 00:00:00"), (1, 1, 0, [0.7, 0.3], "2026-01-02 00:00:00"),
            (1, 1, 0, [0.8, 0.2], "2026-01-02 00:00:00"), (1, 2, None, [0.5, 0.5], "2026-01-01 00:00:00"),
            (1, 3, 1, [0.0, 0.0], "2026-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "run_id long, doc_id long, label_id int, "
                                     "probabilities array<double>, ts string") \
        .withColumn("scored_at", F.to_timestamp("ts")).drop("ts")
    scored, dropped = mt.scored_rows(df)
    assert [r.probabilities for r in scored.collect()] == [[0.8, 0.2]]
    assert dropped.first().n_dropped == 2


def test_spark_and_python_early_stopping_walks_agree(spark):
    import random
    rng = random.Random(4)
    rows, patience, expected = [], [], {}
    for run in range(40):
        p = rng.randint(1, 4)
        patience.append((run, p))
        hist = []
        for epoch in range(1, rng.randint(2, 15)):
            loss = rng.choice([float("nan"), None] + [round(rng.uniform(0.1, 1.0), 2)] * 6)
            acc = round(rng.uniform(0, 1), 2)
            f1 = rng.choice([None, round(rng.uniform(0, 1), 2)])
            rows.append((run, epoch, "val", loss, acc, f1))
            hist.append((loss, acc, f1))
        flags = hs.walk_validation(hist, p)
        expected.update({(run, e + 1): f for e, f in enumerate(flags)})
    log = spark.createDataFrame(rows, "run_id long, epoch int, split string, loss double, "
                                      "accuracy double, f1 double")
    runs = spark.createDataFrame(patience, "run_id long, patience int")
    got = {(r.run_id, r.epoch): (r.improved, r.selected, r.stopped)
           for r in hs.training_curves(log, runs).collect()}
    assert got == expected
