"""Incremental merges and result writing over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph import session
from lexigraph.operators import history as hs
from lexigraph.operators import metrics as mt
from lexigraph.plans.eval_jobs import (CLASSIFICATION_REPORT_SQL, SCORED_CTE,
                                       TRAINING_CURVES_SQL)
from lexigraph.plans.inputs import Inputs
from lexigraph.plans.sql_common import STOPS_CTE, sql_tokens
from lexigraph.streaming.incremental import RunningTermCounts, day_batches, day_filter
from lexigraph.streaming.keyed import KeyedTable

PREDICTION_COLUMNS = ["run_id", "doc_id", "label_id", "probabilities", "scored_at"]


def prediction_table(spark: SparkSession, path: str) -> KeyedTable:
    """Current predictions keyed by (run_id, doc_id): latest scored_at, then the
    lexicographically greatest probabilities."""
    return KeyedTable(spark, path, ["run_id", "doc_id"], ["scored_at", "probabilities"], "max")


def upsert_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Merge predictions day by day, oldest first, into a table of one current row per key."""
    preds = Inputs(spark, root).table("predictions")
    target = prediction_table(spark, f"{session.run_folder(spark, 'predictions')}/current")
    for i, day in enumerate(day_batches(preds, "scored_at")):
        target.append(preds.filter(day_filter("scored_at", day)).select(*PREDICTION_COLUMNS), i)
    return target.current().select(*PREDICTION_COLUMNS)


def incremental_vocab_update(spark: SparkSession, root: str) -> DataFrame:
    """Merge each upload day's review tokens into running term counts."""
    inp = Inputs(spark, root)
    rows = inp.table("review_rows")
    session.checkpoint_root(spark)
    target = RunningTermCounts(spark, f"{session.run_folder(spark, 'vocab-updates')}")
    days = rows.where("loaded_at IS NOT NULL").withColumn("batch", F.to_date("loaded_at"))
    target.merge_all(days, inp.stops)
    return target.current()


RESULT_TABLES = ("predictions", "report", "history")


def write_results(scored: DataFrame, report: DataFrame, curves: DataFrame, runs: DataFrame,
                  path: str) -> None:
    """Write each run's tables under ``path/<table>/dataset=/model_kind=/run_id=``.

    Dynamic partition overwrite replaces exactly the runs being written, so
    writing a run again replaces its earlier output and leaves other runs.
    """
    keys = runs.select("run_id", "dataset", "model_kind")
    for name, df in zip(RESULT_TABLES, (scored, report, curves)):
        (df.join(keys, "run_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dataset", "model_kind", "run_id").parquet(f"{path}/{name}"))


def written_counts(spark: SparkSession, runs: DataFrame, path: str) -> DataFrame:
    """``(run_id, dataset, model_kind, table, n_rows)`` read back from ``path``."""
    counts = None
    for name in RESULT_TABLES:
        c = (spark.read.schema("run_id long").parquet(f"{path}/{name}").groupBy("run_id")
             .agg(F.count(F.lit(1)).alias("n_rows")).withColumn("table", F.lit(name)))
        counts = c if counts is None else counts.unionByName(c)
    names = F.explode(F.array(*[F.lit(n) for n in RESULT_TABLES]))
    grid = runs.select("run_id", "dataset", "model_kind", names.alias("table"))
    return (grid.join(counts, ["run_id", "table"], "left")
            .select("run_id", "dataset", "model_kind", "table",
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))


def best_runs(summary: DataFrame, runs: DataFrame) -> DataFrame:
    """``(dataset, run_id)``: each dataset's run with the highest F1 to four decimals.

    Ties go to the higher accuracy, then to the smaller run_id.
    """
    order = F.struct(F.round("f1", 4), F.round("accuracy", 4), -F.col("run_id"))
    return (summary.join(runs.select("run_id", "dataset"), "run_id")
            .groupBy("dataset").agg(F.max_by("run_id", order).alias("run_id")))


def publish_best_run(spark: SparkSession, root: str) -> DataFrame:
    """Publish the current predictions of each dataset's best run, unlabelled documents included.

    The table is written whole to a new folder, which then replaces the
    published one.
    """
    inp = Inputs(spark, root)
    preds = inp.table("predictions")
    best = best_runs(mt.summary_metrics(*mt.scored_rows(preds)), inp.table("model_runs"))
    latest = (preds.join(best, "run_id").groupBy("dataset", "doc_id", "run_id")
              .agg(F.max(F.struct("scored_at", "probabilities"))["probabilities"].alias("p")))
    top = F.coalesce(F.array_max("p"), F.lit(0.0))
    table = latest.select("dataset", "doc_id", "run_id",
                          F.when(top > 0, F.array_position("p", top) - 1).cast("int").alias("pred_id"),
                          top.alias("confidence"))
    folder = session.run_folder(spark, "best-run")
    table.write.parquet(folder)
    session.publish(spark, "best-run", root, folder)
    return spark.read.parquet(folder)


def write_run_results(spark: SparkSession, root: str) -> DataFrame:
    """Write every run's predictions, report and history; count what was written."""
    inp = Inputs(spark, root)
    runs = inp.table("model_runs")
    scored, _ = mt.scored_rows(inp.table("predictions"))
    report = mt.classification_report(scored)
    curves = hs.training_curves(hs.merge_epoch_log(inp.table("epoch_log")), runs)
    path = session.run_folder(spark, "results")
    write_results(scored, report, curves, runs, path)
    session.publish(spark, "results", root, path)
    return written_counts(spark, runs, path)


UPSERT_PREDICTIONS_SQL = """SELECT run_id, doc_id, label_id, probabilities, scored_at
FROM predictions
QUALIFY row_number() OVER (PARTITION BY run_id, doc_id
                           ORDER BY scored_at DESC, probabilities DESC,
                                    label_id DESC NULLS LAST) = 1"""

INCREMENTAL_VOCAB_UPDATE_SQL = f"""WITH {STOPS_CTE},
r AS (SELECT DISTINCT row_id, text FROM review_rows),
t AS (SELECT row_id, unnest({sql_tokens("coalesce(text, '')")}) AS term FROM r, stops)
SELECT term, count(*)::BIGINT AS freq, count(DISTINCT row_id)::BIGINT AS docs
FROM t GROUP BY term"""

WRITE_RUN_RESULTS_SQL = f"""WITH {SCORED_CTE},
rep AS ({CLASSIFICATION_REPORT_SQL}),
cur AS ({TRAINING_CURVES_SQL}),
counts AS (
  SELECT run_id, 'predictions' AS "table", count(*) AS n FROM scored GROUP BY run_id
  UNION ALL SELECT run_id, 'report', count(*) FROM rep GROUP BY run_id
  UNION ALL SELECT run_id, 'history', count(*) FROM cur GROUP BY run_id),
grid AS (SELECT run_id, dataset, model_kind, unnest(['predictions', 'report', 'history']) AS "table"
         FROM model_runs)
SELECT g.run_id, g.dataset, g.model_kind, g."table", coalesce(c.n, 0)::BIGINT AS n_rows
FROM grid g LEFT JOIN counts c USING (run_id, "table")"""
