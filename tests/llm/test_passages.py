"""Removal of repeated passages against a plain version, on odd and crowded texts."""

import random

import plain
import pytest
from lexigraph.llm import passages


def result(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_covers_hold_every_difference():
    for period, cover in passages.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_odd_texts(odd_docs, odd_texts):
    assert result(passages.drop_repeated_passages(odd_docs)) == sorted(plain.repeated_passages(odd_texts), key=str)


@pytest.mark.parametrize("width", [1, 2, 6, 20])
def test_shared_and_overlapping_passages(spark, monkeypatch, width):
    # Few words and small blocks, so that windows repeat within texts, blocks and buckets and between them.
    monkeypatch.setattr(passages, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(passages, "BUCKET_BYTES", 5000)
    rng = random.Random(width)
    pool = [[rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(rng.randint(1, 60))] for _ in range(12)]
    texts = [" ".join(w for _ in range(rng.randint(0, 4)) for w in rng.choice(pool)[rng.randint(0, 9):])
             for _ in range(150)]
    docs = [(None if i == 7 else i * 37 % 151, text) for i, text in enumerate(texts)] + [(200, None), (201, "")]
    got = passages.drop_repeated_passages(spark.createDataFrame(docs, "doc_id int, text string"), width)
    assert result(got) == sorted(plain.repeated_passages(docs, width), key=str)


def test_equal_rows_keep_one_text(spark):
    text = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(None, text), (None, text), (3, text), (3, text)], "doc_id int, text string")
    assert [r["n_removed"] for r in passages.drop_repeated_passages(docs).orderBy("n_removed").collect()] == [0, 30, 30, 30]
    assert passages.drop_repeated_passages(docs.limit(0)).count() == 0
