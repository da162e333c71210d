"""Training histories: cleaning restarted logs and the early-stopping walk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_epoch_log(log: DataFrame) -> DataFrame:
    """One row per (run_id, split, epoch): the latest logged row.

    Exact copies count once; rows tied at the latest ``logged_at`` go to the
    larger accuracy, then the larger loss (NaN sorts largest).  A null epoch
    (the final test row) forms its own group.
    """
    best = F.max(F.struct("logged_at", "accuracy", "loss", "f1"))
    return (log.groupBy("run_id", "split", "epoch").agg(best.alias("r"))
            .select("run_id", "split", "epoch", "r.loss", "r.accuracy", "r.f1", "r.logged_at"))


def _clean(col: str):
    return F.when(F.isnan(col), None).otherwise(F.col(col))


def training_curves(history: DataFrame, patience: DataFrame) -> DataFrame:
    """Flag validation epochs as improved, selected and stopped.

    An epoch improves when its loss is below every earlier loss, or its
    accuracy or F1 above every earlier value (from ∞, 0, 0; NaN and null never
    count).  A run stops at the first epoch that ends ``patience``
    consecutive non-improving epochs; later epochs are dropped.  The last
    improving epoch up to the stop is selected.
    """
    val = (history.filter((F.col("split") == "val") & F.col("epoch").isNotNull())
           .join(patience.select("run_id", "patience"), "run_id"))
    run = Window.partitionBy("run_id").orderBy("epoch")
    before = run.rowsBetween(Window.unboundedPreceding, -1)
    upto = run.rowsBetween(Window.unboundedPreceding, 0)
    loss, acc, f1 = _clean("loss"), _clean("accuracy"), _clean("f1")
    improved = (
        (loss.isNotNull() & (loss < F.coalesce(F.min(loss).over(before), F.lit(float("inf")))))
        | (acc.isNotNull() & (acc > F.coalesce(F.max(acc).over(before), F.lit(0.0))))
        | (f1.isNotNull() & (f1 > F.coalesce(F.max(f1).over(before), F.lit(0.0)))))
    walked = (val.withColumn("improved", F.coalesce(improved, F.lit(False)))
              .withColumn("_i", F.row_number().over(run)))
    last_imp = F.coalesce(F.max(F.when(F.col("improved"), F.col("_i"))).over(upto), F.lit(0))
    walked = walked.withColumn("_streak", F.col("_i") - last_imp)
    whole = Window.partitionBy("run_id")
    walked = walked.withColumn(
        "_stop", F.min(F.when(F.col("_streak") >= F.col("patience"), F.col("_i"))).over(whole))
    kept = walked.filter(F.col("_stop").isNull() | (F.col("_i") <= F.col("_stop")))
    sel = F.max(F.when(F.col("improved"), F.col("_i"))).over(whole)
    return kept.select("run_id", "epoch", "loss", "accuracy", "f1", "improved",
                       F.coalesce(F.col("_i") == sel, F.lit(False)).alias("selected"),
                       F.coalesce(F.col("_i") == F.col("_stop"), F.lit(False)).alias("stopped"))


def walk_validation(history, patience: int):
    """The early-stopping walk over one run's validation epochs, in order.

    ``history`` holds ``(loss, accuracy, f1)`` per epoch; NaN and None never
    improve or count as best.  Returns ``(improved, selected, stopped)`` for
    each epoch up to and including the stop epoch.  Used where a run's
    history is already in one place, such as the state of a stream.
    """
    def ok(v):
        return v is not None and v == v

    best_loss, best_acc, best_f1 = float("inf"), 0.0, 0.0
    improved, streak, stop = [], 0, None
    for i, (loss, acc, f1) in enumerate(history):
        imp = ((ok(loss) and loss < best_loss) or (ok(acc) and acc > best_acc)
               or (ok(f1) and f1 > best_f1))
        if ok(loss):
            best_loss = min(best_loss, loss)
        if ok(acc):
            best_acc = max(best_acc, acc)
        if ok(f1):
            best_f1 = max(best_f1, f1)
        improved.append(imp)
        streak = 0 if imp else streak + 1
        if streak >= patience:
            stop = i
            break
    last = max((i for i, v in enumerate(improved) if v), default=None)
    return [(imp, i == last, i == stop) for i, imp in enumerate(improved)]
