"""Evaluation jobs over stored predictions and training logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators import history as hs
from lexigraph.operators import metrics as mt
from lexigraph.plans.inputs import Inputs
from lexigraph.plans.sql_common import SCORED_CTE


def _scored(spark: SparkSession, root: str):
    return mt.scored_rows(Inputs(spark, root).table("predictions"))


def summary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 per run."""
    scored, dropped = _scored(spark, root)
    return mt.summary_metrics(scored, dropped)


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class and summary rows of each run's classification report."""
    scored, _ = _scored(spark, root)
    return mt.classification_report(scored)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Full true-by-predicted grid per run with row shares."""
    scored, _ = _scored(spark, root)
    return mt.confusion_matrix(scored)


def log_loss(spark: SparkSession, root: str, eps: float = 0.0) -> DataFrame:
    """Mean (optionally label-smoothed) negative log-likelihood per run."""
    scored, _ = _scored(spark, root)
    return mt.log_loss(scored, eps)


def document_texts(inp: Inputs, ids: DataFrame | None = None) -> DataFrame:
    """``(doc_id, text)`` of forum posts and review rows, one row per id.

    With ``ids`` only those documents are looked up; the semi-join runs
    before texts are shuffled.
    """
    news = (inp.table("news_posts").dropDuplicates(["post_id"])
            .select(F.col("post_id").alias("doc_id"), F.col("raw_text").alias("text"),
                    F.lit(0).alias("_src")))
    reviews = (inp.table("review_rows").dropDuplicates(["row_id"])
               .select(F.col("row_id").alias("doc_id"), "text", F.lit(1).alias("_src")))
    both = news.unionByName(reviews)
    if ids is not None:
        both = both.join(ids.select("doc_id").distinct(), "doc_id", "left_semi")
    return (both.groupBy("doc_id").agg(F.min_by("text", "_src").alias("text")))


def prediction_audit(spark: SparkSession, root: str, errors_only: bool = False) -> DataFrame:
    """Every scored document with its text, classes and correctness."""
    inp = Inputs(spark, root)
    scored, _ = mt.scored_rows(inp.table("predictions"))
    return mt.prediction_audit(scored, document_texts(inp, scored), errors_only)


def sample_examples(spark: SparkSession, root: str) -> DataFrame:
    """First correct and first wrong document of each run."""
    scored, _ = _scored(spark, root)
    return mt.sample_examples(scored)


def compare_runs(spark: SparkSession, root: str) -> DataFrame:
    """The four headline metrics of every run side by side."""
    inp = Inputs(spark, root)
    scored, dropped = mt.scored_rows(inp.table("predictions"))
    return mt.compare_runs(mt.summary_metrics(scored, dropped), inp.table("model_runs"))


def merge_epoch_log(spark: SparkSession, root: str) -> DataFrame:
    """Clean per-epoch history from a log with restarts and repeats."""
    return hs.merge_epoch_log(Inputs(spark, root).table("epoch_log"))


def training_curves(spark: SparkSession, root: str) -> DataFrame:
    """Improved, selected and stopped flags of each run's validation epochs."""
    inp = Inputs(spark, root)
    return hs.training_curves(hs.merge_epoch_log(inp.table("epoch_log")), inp.table("model_runs"))


SUMMARY_METRICS_SQL = f"""WITH {SCORED_CTE}
SELECT c.run_id, sum(n_true)::BIGINT AS n_scored, coalesce(any_value(d.n_dropped), 0)::BIGINT AS n_dropped,
       sum(tp) / sum(n_true) AS accuracy, sum(prec * n_true) / sum(n_true) AS precision,
       sum(rec * n_true) / sum(n_true) AS recall, sum(f1 * n_true) / sum(n_true) AS f1
FROM cls c LEFT JOIN dropped d USING (run_id) GROUP BY c.run_id"""

CLASSIFICATION_REPORT_SQL = f"""WITH {SCORED_CTE},
agg AS (SELECT run_id, sum(n_true) AS n, sum(tp) / sum(n_true) AS acc,
               avg(prec) AS mp, avg(rec) AS mr, avg(f1) AS mf,
               sum(prec * n_true) / sum(n_true) AS wp, sum(rec * n_true) / sum(n_true) AS wr,
               sum(f1 * n_true) / sum(n_true) AS wf
        FROM cls GROUP BY run_id)
SELECT run_id, c::VARCHAR AS name, prec AS precision, rec AS recall, f1, n_true::BIGINT AS support FROM cls
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, acc, n::BIGINT FROM agg
UNION ALL SELECT run_id, 'micro avg', acc, acc, acc, n::BIGINT FROM agg
UNION ALL SELECT run_id, 'macro avg', mp, mr, mf, n::BIGINT FROM agg
UNION ALL SELECT run_id, 'weighted avg', wp, wr, wf, n::BIGINT FROM agg"""

CONFUSION_MATRIX_SQL = f"""WITH {SCORED_CTE},
w AS (SELECT run_id, max(len(probabilities)) AS C FROM scored GROUP BY run_id),
grid AS (SELECT run_id, unnest(range(C))::INTEGER AS label_id FROM w),
grid2 AS (SELECT g.run_id, g.label_id, unnest(range(w.C))::INTEGER AS pred_id
          FROM grid g JOIN w USING (run_id)),
cnt AS (SELECT run_id, label_id, pred_id, count(*) AS n FROM scored GROUP BY ALL),
cells AS (SELECT g.run_id, g.label_id, g.pred_id, coalesce(c.n, 0)::BIGINT AS n
          FROM grid2 g LEFT JOIN cnt c USING (run_id, label_id, pred_id))
SELECT run_id, label_id, pred_id, n,
       CASE WHEN sum(n) OVER (PARTITION BY run_id, label_id) > 0
            THEN n / sum(n) OVER (PARTITION BY run_id, label_id) END AS share
FROM cells"""

LOG_LOSS_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, count(*)::BIGINT AS n,
       avg(-ln(greatest(probabilities[label_id + 1], 1e-15))) AS loss
FROM scored GROUP BY run_id"""

PREDICTION_AUDIT_SQL = f"""WITH {SCORED_CTE},
texts AS (
  SELECT doc_id, arg_min(text, src) AS text FROM (
    SELECT DISTINCT post_id AS doc_id, raw_text AS text, 0 AS src FROM news_posts
    UNION ALL
    SELECT DISTINCT row_id, text, 1 FROM review_rows) GROUP BY doc_id)
SELECT s.run_id, s.doc_id, x.text, s.pred_id, s.label_id, s.pred_id = s.label_id AS correct
FROM scored s LEFT JOIN texts x USING (doc_id)"""

SAMPLE_EXAMPLES_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, pred_id = label_id AS correct, doc_id, pred_id, label_id, confidence
FROM scored
QUALIFY row_number() OVER (PARTITION BY run_id, pred_id = label_id ORDER BY doc_id) = 1"""

MERGE_EPOCH_LOG_SQL = """SELECT run_id, split, epoch, loss, accuracy, f1, logged_at
FROM (SELECT DISTINCT * FROM epoch_log)
QUALIFY row_number() OVER (PARTITION BY run_id, split, epoch
                           ORDER BY logged_at DESC, accuracy DESC,
                                    CASE WHEN isnan(loss) THEN 1 ELSE 0 END DESC,
                                    loss DESC NULLS LAST) = 1"""

TRAINING_CURVES_SQL = f"""WITH merged AS ({MERGE_EPOCH_LOG_SQL}),
v AS (
  SELECT m.run_id, m.epoch, m.loss, m.accuracy, m.f1, r.patience,
         CASE WHEN isnan(m.loss) THEN NULL ELSE m.loss END AS l,
         CASE WHEN isnan(m.accuracy) THEN NULL ELSE m.accuracy END AS a,
         CASE WHEN isnan(m.f1) THEN NULL ELSE m.f1 END AS f,
         row_number() OVER (PARTITION BY m.run_id ORDER BY m.epoch) AS i
  FROM merged m JOIN model_runs r USING (run_id)
  WHERE m.split = 'val' AND m.epoch IS NOT NULL),
imp AS (
  SELECT *,
    coalesce(l < coalesce(min(l) OVER prev, 'inf'::DOUBLE), false)
    OR coalesce(a > coalesce(max(a) OVER prev, 0.0), false)
    OR coalesce(f > coalesce(max(f) OVER prev, 0.0), false) AS improved
  FROM v
  WINDOW prev AS (PARTITION BY run_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
flags AS (
  SELECT *, i - coalesce(max(CASE WHEN improved THEN i END)
                         OVER (PARTITION BY run_id ORDER BY i ROWS UNBOUNDED PRECEDING), 0) AS streak
  FROM imp),
stops AS (SELECT run_id, min(CASE WHEN streak >= patience THEN i END) AS stop_i
          FROM flags GROUP BY run_id),
kept AS (SELECT f.*, s.stop_i FROM flags f JOIN stops s USING (run_id)
         WHERE s.stop_i IS NULL OR f.i <= s.stop_i)
SELECT run_id, epoch, loss, accuracy, f1, improved,
       coalesce(i = max(CASE WHEN improved THEN i END) OVER (PARTITION BY run_id), false) AS selected,
       coalesce(i = stop_i, false) AS stopped
FROM kept"""

COMPARE_RUNS_SQL = f"""WITH s AS ({SUMMARY_METRICS_SQL}),
named AS (SELECT s.*, r.model_kind || '_' || r.run_id::VARCHAR AS model
          FROM s JOIN model_runs r USING (run_id))
SELECT 'accuracy' AS metric, model, round(accuracy, 4) AS value FROM named
UNION ALL SELECT 'precision', model, round(precision, 4) FROM named
UNION ALL SELECT 'recall', model, round(recall, 4) FROM named
UNION ALL SELECT 'f1', model, round(f1, 4) FROM named"""


def top_confusions(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """The five commonest true-to-predicted errors of each run."""
    scored, _ = _scored(spark, root)
    return mt.top_confusions(scored, top)


TOP_CONFUSIONS_SQL = f"""WITH {SCORED_CTE},
e AS (SELECT run_id, label_id, pred_id, count(*) AS n FROM scored
      WHERE label_id <> pred_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY n DESC, label_id, pred_id) AS rank,
             n / sum(n) OVER (PARTITION BY run_id) AS share FROM e)
SELECT run_id, rank::INTEGER AS rank, label_id, pred_id, n::BIGINT AS n, share FROM r WHERE rank <= 5"""
