"""Ranked search against a plain version, with ties, odd rows and small blocks."""

import random

import plain
import pytest
from lexigraph.llm import ranked_search


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("most", [1, 4, 50])
def test_scores_and_ranks(spark, odd_docs, odd_texts, monkeypatch, most):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 60)
    monkeypatch.setattr(ranked_search, "GROUP_TERMS", 25)
    items = [(1, " ".join(odd_texts[12][1].split()[20:45])), (2, "ONE"), (3, None), (4, odd_texts[15][1]), (5, ""),
             (6, "this line is in many texts"), (7, "nowhere"), (None, "one b c \u3000b")]
    index = ranked_search.build_index(odd_docs)
    got = ranked_search.search(index, spark.createDataFrame(items, "item_id int, text string"), most)
    assert rows(got) == sorted(plain.ranked_search(odd_texts, items, most), key=str)


def test_ties_across_many_segments(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "slices", lambda batch, column, most=0: slices(batch, column, 300))
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefghij", [2 ** k for k in range(10)], k=rng.choice([3, 9, 40]))) for _ in range(400)]
    docs = [(i * 7 % 401, text) for i, text in enumerate(texts + texts[:80])] + [(None, "a b")] * 3
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    items = [(str(k), " ".join(rng.sample("abcdefghijk", 4))) for k in range(30)]
    got = ranked_search.search(ranked_search.build_index(df), spark.createDataFrame(items, "item_id string, text string"), 20)
    assert rows(got) == sorted(plain.ranked_search(docs, items, 20), key=str)


slices = ranked_search.slices


def test_empty_tables(spark, odd_docs):
    items = spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert ranked_search.search(ranked_search.build_index(odd_docs.limit(0)), items).count() == 0
    assert ranked_search.search(ranked_search.build_index(odd_docs), items.limit(0)).count() == 0
