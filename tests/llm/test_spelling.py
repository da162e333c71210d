"""Spelling variants against a plain version that tries every edit."""

import random

import numpy as np
import plain
import pyarrow as pa
import pytest
from lexigraph.llm import spelling


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("share, min_chars", [(20_000, 5), (10, 5), (3, 8), (30, 2)])
def test_crowded_words(spark, monkeypatch, share, min_chars):
    # Few letters and low limits make grams common, so that they grow to every size.
    monkeypatch.setattr(spelling, "SHARE", share)
    rng = random.Random(share)
    words = ["".join(rng.choices("aabbcé", k=rng.randint(min_chars, min_chars + 4))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, [1 / (k + 1) for k in range(150)], k=120)).title() for _ in range(40)]
    texts += [None, "", "ÀÉÎÕÜ àéîõü ÷÷÷÷÷ ×××××", "naïve’naïve naïve\u00a0NAÏVE naive naive naive", "x" * 300 + " " + "x" * 299] * 3
    docs = list(enumerate(texts))
    got = spelling.spelling_variants(spark.createDataFrame(docs, "doc_id int, text string"), min_chars)
    assert rows(got) == sorted(plain.spelling_variants(docs, min_chars))


def test_odd_texts(odd_docs, odd_texts):
    assert rows(spelling.spelling_variants(odd_docs)) == sorted(plain.spelling_variants(odd_texts))
    assert spelling.spelling_variants(odd_docs.limit(0)).count() == 0


def test_grams_grow_while_common():
    grams = spelling.Grams(pa.array(["banana", "bandé"]), 4)
    common = np.sort(np.array([grams.keys[0][0], grams.keys[0][1], grams.keys[1][1]]))  # the mark with b; ba; ban
    gram, size, _ = spelling.cut(grams, common, np.array([5, 5, 5]))
    assert size[:7].tolist() == [3, 4, 2, 2, 2, 2, 2]
    assert size[8:14].tolist() == [3, 4, 2, 2, 2, 2]
    assert gram[0] == gram[8] and gram[1] != gram[9]
