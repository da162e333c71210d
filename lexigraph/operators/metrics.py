"""Evaluation of scored documents: metrics, reports, confusion grids, losses.

``scored`` rows are ``(run_id, doc_id, label_id, probabilities, pred_id,
confidence)``.  All per-class work happens on tables of at most runs × classes
rows after one aggregation of the scored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def scored_rows(predictions: DataFrame):
    """Current score per (run_id, doc_id) and the rows that cannot be scored.

    The latest ``scored_at`` stands; ties go to the lexicographically greatest
    probability array.  ``pred_id`` is the index of the first largest
    probability.  Rows with a null label or all-zero probabilities are
    dropped.  Returns ``(scored, dropped(run_id, n_dropped))``.
    """
    latest = (predictions.groupBy("run_id", "doc_id")
              .agg(F.max(F.struct("scored_at", "probabilities", "label_id")).alias("r"))
              .select("run_id", "doc_id", "r.label_id", "r.probabilities", "r.scored_at"))
    p = F.col("probabilities")
    usable = F.col("label_id").isNotNull() & ~F.forall(p, lambda x: x == 0.0)
    marked = latest.withColumn("_ok", usable)
    scored = (marked.filter("_ok")
              .select("run_id", "doc_id", "label_id", "probabilities", "scored_at",
                      (F.array_position(p, F.array_max(p)) - 1).cast("int").alias("pred_id"),
                      F.array_max(p).alias("confidence")))
    dropped = marked.groupBy("run_id").agg(
        F.sum(F.when(F.col("_ok"), 0).otherwise(1)).cast("long").alias("n_dropped"))
    return scored, dropped


def class_stats(scored: DataFrame) -> DataFrame:
    """``(run_id, class, tp, n_true, n_pred, precision, recall, f1)``.

    Classes are the ids seen as truth or prediction in a run; a zero
    denominator gives 0.
    """
    truth = scored.groupBy("run_id", F.col("label_id").alias("class")).agg(
        F.count(F.lit(1)).alias("n_true"),
        F.sum((F.col("label_id") == F.col("pred_id")).cast("long")).alias("tp"))
    pred = scored.groupBy("run_id", F.col("pred_id").alias("class")).agg(
        F.count(F.lit(1)).alias("n_pred"))
    both = (truth.join(pred, ["run_id", "class"], "full")
            .select("run_id", "class",
                    F.coalesce("tp", F.lit(0)).alias("tp"),
                    F.coalesce("n_true", F.lit(0)).alias("n_true"),
                    F.coalesce("n_pred", F.lit(0)).alias("n_pred")))
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n_pred")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n_true")), F.lit(0.0))
    both = both.withColumn("precision", prec).withColumn("recall", rec)
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return both.withColumn("f1", f1)


def summary_metrics(scored: DataFrame, dropped: DataFrame) -> DataFrame:
    """Per run: accuracy and support-weighted precision, recall and F1."""
    stats = class_stats(scored)
    per_run = stats.groupBy("run_id").agg(
        F.sum("n_true").alias("n_scored"), F.sum("tp").alias("_tp"),
        F.sum(F.col("precision") * F.col("n_true")).alias("_p"),
        F.sum(F.col("recall") * F.col("n_true")).alias("_r"),
        F.sum(F.col("f1") * F.col("n_true")).alias("_f"))
    n = F.col("n_scored")
    return (per_run.join(dropped, "run_id", "left")
            .select("run_id", "n_scored",
                    F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
                    (F.col("_tp") / n).alias("accuracy"), (F.col("_p") / n).alias("precision"),
                    (F.col("_r") / n).alias("recall"), (F.col("_f") / n).alias("f1")))


def classification_report(scored: DataFrame) -> DataFrame:
    """Per run and class precision/recall/F1/support, plus summary rows."""
    stats = class_stats(scored)
    per_class = stats.select("run_id", F.col("class").cast("string").alias("name"),
                             "precision", "recall", "f1", F.col("n_true").alias("support"))
    agg = stats.groupBy("run_id").agg(
        F.sum("n_true").alias("n"), F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("n_true")).alias("wp"),
        F.sum(F.col("recall") * F.col("n_true")).alias("wr"),
        F.sum(F.col("f1") * F.col("n_true")).alias("wf"))
    acc = F.col("tp") / F.col("n")
    null = F.lit(None).cast("double")
    def row(name, p, r, f):
        return F.struct(F.lit(name).alias("name"), p.alias("precision"),
                        r.alias("recall"), f.alias("f1"))

    n = F.col("n")
    rows = F.explode(F.array(
        row("accuracy", null, null, acc),
        row("micro avg", acc, acc, acc),
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        row("weighted avg", F.col("wp") / n, F.col("wr") / n, F.col("wf") / n)))
    summary = agg.select("run_id", F.col("n").alias("support"), rows.alias("s")).select(
        "run_id", "s.name", "s.precision", "s.recall", "s.f1", "support")
    return per_class.unionByName(summary)


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Every (label_id, pred_id) cell of 0..C−1 per run, with row shares.

    ``C`` is the length of the run's probability arrays; a true class with no
    scored row has null shares.
    """
    width = scored.groupBy("run_id").agg(F.max(F.size("probabilities")).alias("C"))
    ids = F.sequence(F.lit(0), F.col("C") - 1)
    grid = (width.filter(F.col("C") > 0)
            .select("run_id", F.explode(ids).alias("label_id"), "C")
            .select("run_id", "label_id", F.explode(ids).alias("pred_id")))
    counts = scored.groupBy("run_id", "label_id", "pred_id").agg(F.count(F.lit(1)).alias("n"))
    cells = (grid.join(counts, ["run_id", "label_id", "pred_id"], "left")
             .withColumn("n", F.coalesce("n", F.lit(0)).cast("long")))
    row_total = F.sum("n").over(Window.partitionBy("run_id", "label_id"))
    return cells.select("run_id", F.col("label_id").cast("int"), F.col("pred_id").cast("int"),
                        "n", F.try_divide(F.col("n").cast("double"), row_total).alias("share"))


def log_loss(scored: DataFrame, eps: float = 0.0) -> DataFrame:
    """Mean label-smoothed negative log-likelihood per run.

    ``−(1−eps)·ln p[y] − (eps/C)·Σ ln p_c`` with probabilities floored at 1e-15.
    """
    p = F.col("probabilities")
    lp_true = F.log(F.greatest(F.get(p, F.col("label_id")), F.lit(1e-15)))
    lp_sum = F.aggregate(p, F.lit(0.0), lambda acc, x: acc + F.log(F.greatest(x, F.lit(1e-15))))
    loss = -(1.0 - eps) * lp_true - (F.lit(eps) / F.size(p)) * lp_sum
    return scored.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("loss"))


def prediction_audit(scored: DataFrame, texts: DataFrame, errors_only: bool = False) -> DataFrame:
    """Every scored document with its text and whether it was classified right.

    ``texts`` is ``(doc_id, text)`` with one row per id.
    """
    out = (scored.join(texts, "doc_id", "left")
           .select("run_id", "doc_id", "text", "pred_id", "label_id",
                   (F.col("pred_id") == F.col("label_id")).alias("correct")))
    return out.filter(~F.col("correct")) if errors_only else out


def sample_examples(scored: DataFrame) -> DataFrame:
    """Each run's first correct and first wrong document by doc_id."""
    correct = F.col("pred_id") == F.col("label_id")
    first = F.min(F.struct("doc_id", "pred_id", "label_id", "confidence"))
    return (scored.groupBy("run_id", correct.alias("correct")).agg(first.alias("s"))
            .select("run_id", "correct", "s.doc_id", "s.pred_id", "s.label_id", "s.confidence"))


METRICS = ("accuracy", "precision", "recall", "f1")


def compare_runs(summary: DataFrame, runs: DataFrame) -> DataFrame:
    """``(metric, model, value)``: each run's four metrics to four decimals."""
    named = summary.join(runs.select("run_id", "model_kind"), "run_id").withColumn(
        "model", F.concat_ws("_", "model_kind", F.col("run_id").cast("string")))
    stack = ", ".join(f"'{m}', {m}" for m in METRICS)
    return named.selectExpr("model", f"stack({len(METRICS)}, {stack}) as (metric, value)") \
        .select("metric", "model", F.round("value", 4).alias("value"))


def top_confusions(scored: DataFrame, top: int = 5) -> DataFrame:
    """``(run_id, rank, label_id, pred_id, n, share)``: each run's commonest errors.

    ``share`` is the part of the run's misclassified rows in that cell;
    ties go to the smaller label_id, then pred_id.
    """
    errors = (scored.filter(F.col("label_id") != F.col("pred_id"))
              .groupBy("run_id", "label_id", "pred_id").agg(F.count(F.lit(1)).alias("n")))
    per_run = Window.partitionBy("run_id")
    order = per_run.orderBy(F.col("n").desc(), "label_id", "pred_id")
    return (errors.withColumn("rank", F.row_number().over(order).cast("int"))
            .withColumn("share", F.col("n") / F.sum("n").over(per_run))
            .filter(F.col("rank") <= top)
            .select("run_id", "rank", "label_id", "pred_id", "n", "share"))
