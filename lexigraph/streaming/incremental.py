"""Batch-by-batch merges into running tables: term counts and current scores.

Both keep one partition per merged batch and replace that partition when a
batch is merged again, so a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lexigraph.functions import text as tx


class RunningTermCounts:
    """Term frequencies and document counts merged one upload batch at a time.

    ``seen`` remembers the row ids each batch claimed; a row id claimed by
    another batch is skipped, so a re-delivered row counts once across
    batches.  The claim of the batch being merged is left out of ``seen``,
    which makes replaying it reproduce its own partitions exactly.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/{name}")
        except AnalysisException:
            return None

    def merge(self, rows: DataFrame, batch: str, stops: Sequence[str] | None) -> None:
        """Merge review rows ``(row_id, text)`` of one batch named ``batch``."""
        fresh = rows.select("row_id", "text").dropDuplicates(["row_id"])
        seen = self._read("seen")
        if seen is not None:
            fresh = fresh.join(seen.filter(F.col("batch") != batch).select("row_id"),
                               "row_id", "left_anti")
        fresh = fresh.checkpoint()
        fresh.select("row_id").write.mode("overwrite").parquet(f"{self.path}/seen/batch={batch}")
        _term_counts(fresh, stops, []).write.mode("overwrite").parquet(f"{self.path}/counts/batch={batch}")

    def merge_all(self, rows: DataFrame, stops: Sequence[str] | None) -> None:
        """Merge the rows ``(batch, row_id, text)`` of many batches in one pass.

        The tables are as after merging the batches one by one in ascending
        order, but the claimed row ids are read once, not once for each batch.
        """
        fresh = rows.select(F.col("batch").cast("string").alias("batch"), "row_id", "text")
        seen = self._read("seen")
        if seen is not None:
            claims = seen.select("row_id", F.col("batch").cast("string").alias("_by"))
            fresh = fresh.join(claims, "row_id", "left").where("_by IS NULL OR _by = batch")
        fresh = (fresh.groupBy("row_id").agg(F.min(F.struct("batch", "text")).alias("r"))
                 .select("row_id", "r.batch", "r.text").checkpoint())
        for name, key, table in (("seen", "row_id", fresh.select("batch", "row_id")),
                                 ("counts", "term", _term_counts(fresh, stops, ["batch"]))):
            # By range, so that a batch is in few files, and a large one isn't left to one task.
            (table.repartitionByRange("batch", key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch").parquet(f"{self.path}/{name}"))

    def current(self) -> DataFrame:
        """``(term, freq, docs)`` over all merged batches."""
        try:
            counts = self.spark.read.schema("term string, freq long, docs long").parquet(f"{self.path}/counts")
        except AnalysisException:
            raise FileNotFoundError(f"nothing merged into {self.path}")
        return counts.groupBy("term").agg(F.sum("freq").cast("long").alias("freq"),
                                          F.sum("docs").cast("long").alias("docs"))


def _term_counts(rows: DataFrame, stops: Sequence[str] | None, by: Sequence[str]) -> DataFrame:
    per_doc = (rows.select(*by, "row_id", F.explode(tx.tokens(F.col("text"), stops)).alias("term"))
               .groupBy(*by, "term", "row_id").agg(F.count(F.lit(1)).alias("k")))
    return per_doc.groupBy(*by, "term").agg(F.sum("k").alias("freq"), F.count(F.lit(1)).alias("docs"))


def day_batches(df: DataFrame, ts: str) -> list:
    """The UTC dates of ``ts`` present in ``df``, oldest first.

    Batches are days, so this list is small; each batch is then read with a
    range filter on ``ts`` that reaches the Parquet scan.
    """
    return [r[0] for r in df.select(F.to_date(ts).alias("d")).distinct()
            .orderBy("d").collect()]


def day_filter(ts: str, day) -> F.Column:
    start = F.lit(day).cast("timestamp")
    return (F.col(ts) >= start) & (F.col(ts) < start + F.expr("INTERVAL 1 DAY"))
