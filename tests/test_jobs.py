"""Jobs without a SQL statement: properties, round trips and hand-worked states."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from lexigraph.operators import history as hs
from lexigraph.plans import graph_jobs, model_jobs


def test_pack_graph_batches_properties(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    packed = graph_jobs.pack_graph_batches(spark, root).collect()
    again = graph_jobs.pack_graph_batches(spark, root).collect()
    assert sorted(packed) == sorted(again)
    batches = {}
    for r in packed:
        batches.setdefault(r.batch, []).append(r)
    sizes = sorted(len(v) for v in batches.values())
    assert all(s == 16 for s in sizes[1:]) and sizes[0] <= 16
    for rows in batches.values():
        rows.sort(key=lambda r: r.offset)
        offsets = np.cumsum([0] + [r.n for r in rows[:-1]])
        assert [r.offset for r in rows] == offsets.tolist()


def test_restart_state_from_history(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [(1, e, "val", l, a, a, t0) for e, l, a in
            [(1, 0.9, 0.5), (2, 0.8, 0.6), (3, 0.85, 0.7), (4, 0.85, 0.7)]]
    log = spark.createDataFrame(rows, "run_id long, epoch int, split string, loss double, "
                                      "accuracy double, f1 double, logged_at timestamp")
    runs = spark.createDataFrame([(1, 3, 0.001, 10)],
                                 "run_id long, patience int, learning_rate double, max_epochs int")
    r = model_jobs.restart_state(hs.merge_epoch_log(log), runs).first()
    assert (r.last_epoch, r.selected_epoch, r.stopped, r.since_improved) == (4, 3, False, 1)
    assert r.best_loss == 0.8 and r.best_accuracy == 0.7 and r.next_epoch == 5
    assert abs(r.next_learning_rate - (1e-5 + (0.001 - 1e-5) * (math.cos(math.pi * 0.4) + 1) / 2)) < 1e-12
    stopped = model_jobs.restart_state(hs.merge_epoch_log(log), runs.withColumn("patience", F.lit(1)))
    assert stopped.first().next_epoch is None


def test_results_of_runs_without_predictions(spark, data_dir, tmp_path):
    from lexigraph import tables
    from lexigraph.plans.merge_jobs import write_run_results
    for name in ("predictions", "model_runs", "epoch_log"):
        df = tables.load(spark, f"{data_dir}/sf0.001", name)
        (df.limit(0) if name == "predictions" else df).write.parquet(f"{tmp_path}/{name}.parquet")
    got = write_run_results(spark, str(tmp_path)).where("table <> 'history'").collect()
    assert got and all(r.n_rows == 0 for r in got)


def test_best_run_is_published_whole(spark, tmp_path):
    from lexigraph import session
    from lexigraph.plans.merge_jobs import publish_best_run
    t, later = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    # Run 1 is right once in two, run 2 always; document 3 has no label, 4 no usable score.
    preds = [(1, 1, 0, [0.9, 0.1], t), (1, 2, 0, [0.2, 0.8], t),
             (2, 1, 0, [0.1, 0.9], t), (2, 1, 0, [0.7, 0.3], later), (2, 1, 0, [0.7, 0.3], later),
             (2, 2, 1, [0.5, 0.5], t), (2, 2, 1, [0.4, 0.6], later), (2, 3, None, [0.5, 0.5], t),
             (2, 4, 1, [0.0, 0.0], t), (9, 5, 0, [1.0, 0.0], t)]
    spark.createDataFrame(preds, "run_id long, doc_id long, label_id int, probabilities array<double>, "
                                 "scored_at timestamp").write.parquet(f"{tmp_path}/predictions.parquet")
    spark.createDataFrame([(1, "news"), (2, "news"), (3, "reviews")], "run_id long, dataset string") \
        .write.parquet(f"{tmp_path}/model_runs.parquet")
    for _ in range(2):
        got = sorted(tuple(r) for r in publish_best_run(spark, str(tmp_path)).collect())
        assert got == [("news", 1, 2, 0, 0.7), ("news", 2, 2, 1, 0.6), ("news", 3, 2, 0, 0.5),
                       ("news", 4, 2, None, 0.0)]
    assert spark.read.parquet(session.published(spark, "best-run", str(tmp_path))).count() == 4
