"""Ingestion of raw uploads into clean labelled corpora.

Each ingest reads its table with an explicit schema, counts re-delivered
copies of an id once, and writes the corpus (and, for reviews, a quarantine
of unusable rows) as Parquet before anything downstream splits it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions import text as tx
from lexigraph.operators.ranking import ordered_rank
from lexigraph.sources.corpora import normalized_label

REVIEW_CLASSES = ("negative", "positive")
# Whitespace that is stripped from raw class-file lines: space, tab, CR, LF,
# form feed, vertical tab, next line (U+0085) and no-break space (U+00A0).
LINE_WS = "[ \\t\\r\\n\\f\\x0B\\x85\\xA0]"


def review_rows_checked(rows: DataFrame) -> DataFrame:
    """One row per row_id with ``reason`` null when usable."""
    label = normalized_label(F.col("label"))
    reason = (F.when(F.col("text").isNull(), "null text")
              .when(tx.strip_ws(F.col("text")) == "", "blank text")
              .when(F.col("label").isNull(), "null label")
              .when(~label.isin(*REVIEW_CLASSES), "unknown label"))
    return rows.dropDuplicates(["row_id"]).withColumn("reason", reason)


def ingest_reviews(rows: DataFrame):
    """``(corpus, quarantine)`` of uploaded review rows.

    Usable rows have text that is non-empty after trimming Unicode whitespace
    and a label that normalises to negative or positive (ids 0 and 1).
    """
    checked = review_rows_checked(rows)
    label = normalized_label(F.col("label"))
    corpus = (checked.filter(F.col("reason").isNull())
              .select(F.col("row_id").alias("doc_id"), tx.strip_ws(F.col("text")).alias("text"),
                      label.alias("label"),
                      F.when(label == REVIEW_CLASSES[1], 1).otherwise(0).cast("int")
                      .alias("label_id"),
                      "site", "source_file"))
    quarantine = checked.filter(F.col("reason").isNotNull()).select(
        "row_id", "site", "source_file", "line_no", "text", "label", "reason")
    return corpus, quarantine


def ingest_polarity(lines: DataFrame) -> DataFrame:
    """One labelled document per non-blank Latin-1 line of the class files.

    ``doc_id`` is the line's rank by (file_path, line_no), from 0, so a rerun
    on the same input gives the same ids.
    """
    decoded = F.decode(F.col("line_bytes"), "ISO-8859-1")
    stripped = F.regexp_replace(decoded, f"^{LINE_WS}+|{LINE_WS}+$", "")
    label = (F.when(F.col("file_path").contains("/pos/"), "positive")
             .when(F.col("file_path").contains("/neg/"), "negative"))
    docs = (lines.select("file_path", "line_no", stripped.alias("text"))
            .filter(F.col("text") != "")
            .withColumn("label", label)
            .withColumn("label_id", F.when(F.col("label") == "positive", 1)
                        .when(F.col("label") == "negative", 0).cast("int")))
    ranked = ordered_rank(docs, ["file_path", "line_no"])
    return ranked.select((F.col("rank") - 1).alias("doc_id"), "file_path", "line_no",
                         "text", "label", "label_id")


def ingest_news(posts: DataFrame, subset: str = "all",
                groups: Sequence[str] | None = None) -> DataFrame:
    """Forum posts labelled by group with headers, footers and quotes removed.

    ``subset`` selects 'train', 'test' or 'all'; ``groups`` restricts groups.
    Both are plain filters that reach the Parquet scan.  ``label_id`` is the
    label's rank among the selected groups.
    """
    if subset not in ("all", "train", "test"):
        raise ValueError(f"subset must be 'all', 'train' or 'test', not {subset!r}")
    sel = posts
    if subset != "all":
        sel = sel.filter(F.col("subset") == subset)
    if groups is not None:
        sel = sel.filter(F.col("group_name").isin(list(groups)))
    docs = (sel.dropDuplicates(["post_id"])
            .select(F.col("post_id").alias("doc_id"),
                    tx.strip_message(F.col("raw_text")).alias("text"),
                    F.col("group_name").alias("label"), F.col("subset").alias("split")))
    from lexigraph.operators.labels import index_labels
    labelled, _ = index_labels(docs)
    return labelled.select("doc_id", "text", "label", "label_id", "split")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
