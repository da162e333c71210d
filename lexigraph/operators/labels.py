"""Label maps, corpus profiles, class weights and train/validation/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.functions import text as tx
from lexigraph.operators.ranking import ordered_rank, seeded_key


# Class tables up to this many labels are broadcast to the documents.
MAX_BROADCAST_CLASSES = 100_000


def index_labels(docs: DataFrame, max_broadcast: int = MAX_BROADCAST_CLASSES):
    """Dense ids in ascending label order.

    Returns ``(docs + label_id, classes(label, label_id))``.  The class table
    has one row per distinct label.  It is broadcast to the documents when it
    holds at most ``max_broadcast`` labels, so a label that covers a third of
    the corpus causes no skewed shuffle; a larger label space is joined by
    shuffle instead.
    """
    distinct = docs.select("label").distinct()
    n_classes = distinct.limit(max_broadcast + 1).count()
    if n_classes <= max_broadcast:
        classes = distinct.select(
            "label", (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("label_id"))
        return docs.join(F.broadcast(classes), "label"), classes
    from lexigraph.operators.ranking import ordered_rank
    classes = ordered_rank(distinct, ["label"]).select(
        "label", (F.col("rank") - 1).cast("int").alias("label_id"))
    return docs.join(classes, "label"), classes


def label_name(classes: DataFrame, ids: DataFrame, id_col: str = "label_id") -> DataFrame:
    """Attach ``label`` to ``ids``; an id with no class gives 'unknown'."""
    return (ids.join(classes.withColumnRenamed("label_id", id_col), id_col, "left")
            .withColumn("label", F.coalesce(F.col("label").cast("string"), F.lit("unknown"))))


def binarize_labels(docs: DataFrame) -> DataFrame:
    """0 for the label of the smallest doc_id and 1 for the other one.

    Only when exactly two distinct labels occur; otherwise ``label_bin`` is null.
    """
    facts = docs.agg(F.count_distinct("label").alias("_k"),
                     F.min_by("label", "doc_id").alias("_first"))
    return (docs.crossJoin(F.broadcast(facts))
            .select("doc_id", "label",
                    F.when(F.col("_k") == 2,
                           F.when(F.col("label") == F.col("_first"), 0).otherwise(1))
                    .cast("int").alias("label_bin")))


def corpus_stats(docs: DataFrame) -> DataFrame:
    """One row: documents, classes and mean/min/max words per document."""
    words = tx.word_count(F.col("text")).cast("long")
    return (docs.select("label", words.alias("w"))
            .agg(F.count(F.lit(1)).alias("n_docs"),
                 F.count_distinct("label").alias("n_classes"),
                 F.avg("w").alias("mean_words"), F.min("w").alias("min_words"),
                 F.max("w").alias("max_words")))


def class_distribution(docs: DataFrame) -> DataFrame:
    """``(label, n, pct)``: documents per label and their share in percent."""
    counts = docs.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return counts.select("label", "n", (F.col("n") * 100.0 / total).alias("pct"))


def class_weights(docs: DataFrame) -> DataFrame:
    """``(label_id, n, weight)`` with ``weight = N / (C · n_c)``."""
    counts = docs.groupBy("label_id").agg(F.count(F.lit(1)).alias("n"))
    every = Window.partitionBy(F.lit(0))
    return counts.select("label_id", "n",
                         (F.sum("n").over(every).cast("double")
                          / (F.count(F.lit(1)).over(every) * F.col("n"))).alias("weight"))


def _largest_remainder(counts: DataFrame, share: float, total_col: str, out: str) -> DataFrame:
    """Per-class quota ``out`` from ``share · n_c``, topped up to ``total_col``.

    Each class gets the floor of its share; the leftover slots go one each to
    the largest fractional remainders, ties to the lower label_id.
    """
    exact = F.col("_avail") * F.lit(float(share))
    with_floor = counts.withColumn("_base", F.floor(exact).cast("long")) \
        .withColumn("_frac", exact - F.floor(exact))
    every = Window.partitionBy(F.lit(0))
    left = F.col(total_col) - F.sum("_base").over(every)
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("_frac").desc(), F.col("label_id"))
    return (with_floor.withColumn("_left", left)
            .withColumn(out, F.col("_base") + F.when(F.row_number().over(order) <= F.col("_left"),
                                                     1).otherwise(0))
            .drop("_base", "_frac", "_left"))


def stratified_split(docs: DataFrame, test: float = 0.2, val: float = 0.1,
                     seed: int = 42) -> DataFrame:
    """``(doc_id, label_id, split)`` with exact, class-stratified set sizes.

    Test takes ``ceil(test·N)`` documents, shared among classes by largest
    remainder; validation takes ``ceil(val·M)`` of the ``M`` left the same way.
    Within a class, documents are taken in the order of a seeded hash of
    their id, so the result is repeatable and independent of partitioning.
    """
    counts = docs.groupBy("label_id").agg(F.count(F.lit(1)).alias("n_c"))
    every = Window.partitionBy(F.lit(0))
    counts = (counts.withColumn("_N", F.sum("n_c").over(every))
              .withColumn("_t_total", F.ceil(F.col("_N") * F.lit(float(test))).cast("long"))
              .withColumn("_avail", F.col("n_c")))
    counts = _largest_remainder(counts, test, "_t_total", "q_test")
    counts = (counts.withColumn("_avail", F.col("n_c") - F.col("q_test"))
              .withColumn("_v_total",
                          F.ceil((F.col("_N") - F.col("_t_total")) * F.lit(float(val))).cast("long")))
    counts = _largest_remainder(counts, val, "_v_total", "q_val").select("label_id", "q_test", "q_val")
    ranked = ordered_rank(docs.select("doc_id", "label_id", seeded_key("doc_id", seed).alias("_key")),
                          ["_key", "doc_id"], ["label_id"])
    return (ranked.join(counts, "label_id")
            .select("doc_id", "label_id",
                    F.when(F.col("rank") <= F.col("q_test"), "test")
                    .when(F.col("rank") <= F.col("q_test") + F.col("q_val"), "val")
                    .otherwise("train").alias("split")))


def random_split(docs: DataFrame, test: float = 0.2, val: float = 0.1,
                 seed: int = 42) -> DataFrame:
    """``(doc_id, split)`` with exact sizes and no stratification.

    ``m = floor(N·(1−test))`` documents are not test; ``floor(m·(1 − val/(1−test)))``
    of them train and the rest validate.
    """
    ranked = ordered_rank(docs.select("doc_id", seeded_key("doc_id", seed).alias("_key")),
                          ["_key", "doc_id"])
    n = F.broadcast(docs.agg(F.count(F.lit(1)).alias("_N")))
    m = F.floor(F.col("_N") * F.lit(1.0 - test))
    n_train = F.floor(m * F.lit(1.0 - val / (1.0 - test)))
    return (ranked.crossJoin(n)
            .select("doc_id", F.when(F.col("rank") <= n_train, "train")
                    .when(F.col("rank") <= m, "val").otherwise("test").alias("split")))


def positional_split(docs: DataFrame, n_train: int = 5485) -> DataFrame:
    """``(doc_id, split)``: the first ``n_train`` documents by id train."""
    ranked = ordered_rank(docs.select("doc_id"), ["doc_id"])
    return ranked.select("doc_id", F.when(F.col("rank") <= n_train, "train")
                         .otherwise("test").alias("split"))
