"""Stages of the corpus pipeline on rows that share an id or have none."""

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


@pytest.fixture
def folder(spark, tmp_path):
    passage = " ".join(f"question{k}" for k in range(30))
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_only_the_judged_row_goes(spark, folder):
    text = lambda word: " ".join(f"{word}{k}" for k in range(30))
    docs = [(None, text("question")), (None, text("clean")), (None, text("copy")), (7, text("question")),
            (7, text("own")), (8, text("copy")), (8, text("other")), (9, text("last")), (9, text("last"))]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_copies(spark, df, folder)
    assert sorted(kept.collect(), key=str) == sorted([d for d in docs if d[1] != text("question")], key=str)
    single = corpus_pipeline.keep_one_of_each_group(spark, kept, folder)
    assert sorted(single.collect(), key=str) == sorted(
        [(None, text("clean")), (7, text("own")), (8, text("copy")), (8, text("other")), (9, text("last"))], key=str)


def test_every_stage_passes_clashing_columns_and_odd_rows(spark, folder):
    # Made-up labels: odd documents are good, even ones repeat a few words.
    good = lambda i: " ".join(f"w{(i * 31 + k * k) % 997}" for k in range(60))
    bad = lambda i: " ".join(f"w{i % 50}" for _ in range(60))
    docs = [(i, good(i) if i % 2 else bad(i), f"s{i % 3}", i, "x") for i in range(200)]
    docs += [(None, None, None, 1, "y"), (500, "", "s1", 2, "y"), (501, good(501), None, 3, None), (501, good(501), None, 3, None)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string, row int, _row string")
    df.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    kept = df
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, spark.createDataFrame(stage(spark, kept, folder).collect(), df.schema)
        assert kept.columns == df.columns and not kept.exceptAll(before).count(), name
    ids = {r.doc_id for r in kept.collect()}
    assert {i for i in range(200) if i % 2} <= ids and 501 in ids and len([i for i in ids if i and i < 200]) < 120
    digest = corpus_pipeline.run(spark, folder)
    assert digest.count() == kept.count()
