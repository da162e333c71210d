"""Groups of similar documents where many near copies are mostly too different."""

import random

import plain
import pytest
from lexigraph.llm import ngram_join


@pytest.mark.parametrize("edits, part", [(2, 7), (3, 40), (4, 250)])
def test_a_crowd_of_near_copies(spark, monkeypatch, edits, part):
    monkeypatch.setattr(ngram_join, "PART_SETS", part)
    rng = random.Random(edits)
    bases = [[f"w{rng.randrange(10**6)}" for _ in range(n)] for n in (150, 150, 60)]
    docs = []
    for i in range(500):
        own = list(bases[min(i % 7, 2)])
        for _ in range(rng.randint(0, 2 * edits)):
            own[rng.randrange(len(own))] = f"e{rng.randrange(60)}"
        docs.append((i * 37 % 501, " ".join(own)))
    got = ngram_join.similar_documents(spark.createDataFrame(docs, "doc_id int, text string"))
    want = sorted(plain.similar_documents(docs))
    assert len({component for *_, component in want}) > 5
    assert sorted(map(tuple, got.collect())) == want
