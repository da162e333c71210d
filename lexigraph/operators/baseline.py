"""Naive Bayes over word counts, the baseline that graph classifiers have to beat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators import vocab as vb

#: Scores this close to the best one tie with it.
TIE = 1e-9


def fit_word_counts(tokens: DataFrame, vocab: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit on ``(doc_id, label_id, tokens)``: the classes and the terms' weights.

    Classes are ``(label_id, prior, unseen)`` with the logarithms of a class's
    share of documents and of a term's share that the class never has.  Terms
    are ``(term, label_id, more)`` with what the term's count adds to ``unseen``.
    Every count is one more than found.  Both tables are small: classes, and
    vocabulary terms by class.
    """
    known = F.broadcast(vb.real_terms(vocab).select("term"))
    counts = tokens.select("label_id", F.explode("tokens").alias("term")).join(known, "term").groupBy(
        "label_id", "term").agg(F.count("*").alias("n"))
    sums = counts.groupBy("label_id").agg(F.sum("n").alias("s"))
    docs = tokens.groupBy("label_id").agg(F.count("*").alias("docs"))
    classes = (docs.join(sums, "label_id", "left").crossJoin(F.broadcast(docs.agg(F.sum("docs").alias("all_docs"))))
               .crossJoin(F.broadcast(vb.vocab_size(vocab)))
               .select("label_id", F.log(F.col("docs") / F.col("all_docs")).alias("prior"),
                       (-F.log((F.coalesce("s", F.lit(0)) + F.col("V")).cast("double"))).alias("unseen")))
    return classes, counts.select("term", "label_id", F.log((F.col("n") + 1).cast("double")).alias("more"))


def classify_word_counts(tokens: DataFrame, vocab: DataFrame, classes: DataFrame, terms: DataFrame) -> DataFrame:
    """``(doc_id, pred_id, confidence)`` of documents ``(doc_id, tokens)``.

    Of classes that tie the smallest id wins.  A document without a vocabulary
    term gets null.
    """
    known = F.broadcast(vb.real_terms(vocab).select("term"))
    held = tokens.select("doc_id", F.explode("tokens").alias("term")).join(known, "term").groupBy("doc_id", "term").agg(
        F.count("*").alias("k"))
    more = held.join(terms, "term").groupBy("doc_id", "label_id").agg(F.sum(F.col("k") * F.col("more")).alias("more"))
    scores = (held.groupBy("doc_id").agg(F.sum("k").alias("length")).crossJoin(F.broadcast(classes))
              .join(more, ["doc_id", "label_id"], "left")
              .select("doc_id", F.struct("label_id", (F.col("prior") + F.col("length") * F.col("unseen") + F.coalesce(
                  "more", F.lit(0.0))).alias("score")).alias("c")))
    by_doc = scores.groupBy("doc_id").agg(F.array_sort(F.collect_list("c")).alias("c")).withColumn(
        "most", F.array_max(F.transform("c", lambda c: c["score"])))
    first = F.get(F.filter("c", lambda c: c["score"] >= F.col("most") - TIE), F.lit(0))
    total = F.aggregate("c", F.lit(0.0), lambda s, c: s + F.exp(c["score"] - F.col("most")))
    found = by_doc.select("doc_id", first["label_id"].alias("pred_id"),
                          (F.exp(first["score"] - F.col("most")) / total).alias("confidence"))
    return tokens.select("doc_id").join(found, "doc_id", "left")
