"""Labelled corpora and word lists assembled from the raw input tables.

A corpus is ``(doc_id long, text string, label, split)``.  Raw tables carry
re-delivered copies of a row; each id counts once.  De-duplicating by id is a
hash aggregate on the id, so the corpus leaves this module hash-partitioned
by ``doc_id`` and every later per-document step runs without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions import text as tx


def by_key(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key`` into the session's shuffle partitions.

    An explicit partition count keeps adaptive execution from merging the
    partitions of a small but CPU-heavy text table into one task; the same
    partitioning then serves the de-duplication and every per-document step.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, key)


def dedup(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` (copies of a key are identical)."""
    return by_key(df, key).dropDuplicates([key])


def news_corpus(posts: DataFrame) -> DataFrame:
    """Forum posts as a corpus: one row per post_id, null text as ''."""
    return (dedup(posts, "post_id")
            .select(F.col("post_id").alias("doc_id"),
                    tx.text_or_empty(F.col("raw_text")).alias("text"),
                    F.col("group_name").alias("label"),
                    F.col("subset").alias("split")))


def normalized_label(col):
    return F.lower(tx.strip_ws(col))


def review_corpus(rows: DataFrame) -> DataFrame:
    """Review rows as a corpus: one row per row_id with usable text and label.

    Rows whose text is null or blank, or whose label is null, are dropped;
    labels are trimmed and lower-cased.
    """
    return (dedup(rows, "row_id")
            .filter(~tx.is_blank(F.col("text")) & F.col("label").isNotNull())
            .select(F.col("row_id").alias("doc_id"), "text",
                    normalized_label(F.col("label")).alias("label"),
                    "site", "source_file", "loaded_at"))


def stop_terms_frame(stop_terms: DataFrame, list_name: str = "english") -> DataFrame:
    """Distinct normalised terms of one stop list."""
    return (stop_terms.filter(F.col("list_name") == list_name)
            .select(F.lower(tx.strip_ws(F.col("term"))).alias("term"))
            .filter(F.col("term") != "").distinct())


def stop_words(stop_terms: DataFrame, list_name: str = "english") -> list[str]:
    """The stop list as a sorted Python list.

    Stop lists are fixed word lists that don't grow with the corpus; inlining
    them lets the tokenizers run as one projection.
    """
    return sorted(r.term for r in stop_terms_frame(stop_terms, list_name).collect())


def request_texts(requests: DataFrame) -> DataFrame:
    """Inference requests, one row per request_id: its earliest delivery.

    Ties at the earliest ``received_at`` go to the smallest ``sent_at``,
    then the smallest text (null first).
    """
    best = F.min(F.struct("received_at", "sent_at", "text", "dataset"))
    return (requests.groupBy("request_id").agg(best.alias("r"))
            .select("request_id", "r.dataset", "r.text", "r.sent_at", "r.received_at"))


def lemma_table(lemma_forms: DataFrame) -> DataFrame:
    """Form to lemma with lower-cased forms; conflicts go to the smallest lemma."""
    return (lemma_forms.select(F.lower(F.col("form")).alias("form"), "lemma")
            .groupBy("form").agg(F.min("lemma").alias("lemma")))
