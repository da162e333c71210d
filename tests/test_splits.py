"""Exact split sizes, stratification and repeatability."""

from pyspark.sql import functions as F

from lexigraph.operators import labels as lb


def corpus(spark, sizes):
    rows, i = [], 0
    for label_id, n in enumerate(sizes):
        for _ in range(n):
            rows.append((i * 7 + 3, label_id))
            i += 1
    return spark.createDataFrame(rows, "doc_id long, label_id int")


def sizes(df, by=("split",)):
    return {tuple(r[:-1]): r[-1] for r in df.groupBy(*by).count().collect()}


def test_stratified_split_sizes(spark):
    docs = corpus(spark, [50, 50])
    split = lb.stratified_split(docs, 0.2, 0.1, 42)
    assert sizes(split) == {("train",): 72, ("val",): 8, ("test",): 20}
    per_class = sizes(split, ("label_id", "split"))
    assert per_class[(0, "test")] == per_class[(1, "test")] == 10
    again = lb.stratified_split(docs.repartition(5), 0.2, 0.1, 42)
    assert sorted(split.collect()) == sorted(again.collect())


def test_stratified_split_largest_remainder(spark):
    split = lb.stratified_split(corpus(spark, [7, 3, 1]), 0.2, 0.1, 1)
    test = sizes(split.filter("split = 'test'"), ("label_id",))
    assert sum(test.values()) == 3 and test[(0,)] == 2 and test[(1,)] == 1


def test_random_and_positional_splits(spark):
    docs = corpus(spark, [60, 40])
    rnd = lb.random_split(docs, 0.2, 0.1, 42)
    assert sizes(rnd) == {("train",): 70, ("val",): 10, ("test",): 20}
    assert rnd.select("doc_id").distinct().count() == 100
    pos = lb.positional_split(docs, 30)
    first = [r.doc_id for r in pos.filter("split = 'train'").orderBy("doc_id").collect()]
    assert first == [r.doc_id for r in docs.orderBy("doc_id").limit(30).collect()]
    assert pos.filter(F.col("split") == "test").count() == 70


def test_class_weights_and_binarize(spark):
    docs = spark.createDataFrame([(1, "positive", 1), (2, "negative", 0), (3, "positive", 1),
                                  (4, "positive", 1)], "doc_id long, label string, label_id int")
    w = {r.label_id: r.weight for r in lb.class_weights(docs).collect()}
    assert w == {1: 4 / 6, 0: 2.0}
    b = {r.doc_id: r.label_bin for r in lb.binarize_labels(docs).collect()}
    assert b == {1: 0, 2: 1, 3: 0, 4: 0}
