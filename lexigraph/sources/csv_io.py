"""Labelled CSV files: writing a corpus and reading it (or any upload) back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_COLUMNS = ("text", "sentence", "review", "content")
LABEL_COLUMNS = ("label", "sentiment", "class")

CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_corpus_csv(docs: DataFrame, path: str) -> None:
    """Write ``(text, label)`` as a headered CSV folder with quoted fields."""
    (docs.select("text", "label").write.mode("overwrite").options(**CSV_OPTIONS)
     .option("quoteAll", "true").csv(path))


def read_labeled_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a labelled CSV folder, naming its text and label columns.

    Text is the first of text/sentence/review/content, else the first
    non-label column; the label is the first of label/sentiment/class, else
    the first other column, else the constant 0.  Other columns stay.
    Multi-line records make a file unsplittable, so ``multiline`` can be
    turned off for single-line uploads.
    """
    opts = dict(CSV_OPTIONS, multiLine=str(multiline).lower())
    raw = spark.read.options(**opts).csv(path)
    cols = raw.columns
    label = next((c for c in LABEL_COLUMNS if c in cols), None)
    text = next((c for c in TEXT_COLUMNS if c in cols), None)
    if text is None:
        text = next((c for c in cols if c != label), cols[0])
    if label is None:
        label = next((c for c in cols if c != text), None)
    renamed = raw.withColumnsRenamed({text: "text", **({label: "label"} if label else {})})
    if label is None:
        renamed = renamed.withColumn("label", F.lit(0))
    return renamed


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two frames hold the same multiset of rows (compared by shuffle)."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
