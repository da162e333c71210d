"""The word-count baseline against plain Python."""

import math
import random
from collections import Counter

import pytest

from lexigraph.operators import baseline as bl
from lexigraph.operators import vocab as vb


def test_word_counts_classify_like_plain_naive_bayes(spark):
    rng = random.Random(11)
    words = [f"w{k}" for k in range(12)]
    docs = [(i, (i % 3) * 2, rng.choices(words, [1 + (k % 3 == i % 3) for k in range(12)], k=rng.randint(0, 9))) for i in range(60)]
    docs += [(60, 5, []), (61, 0, ["never"]), (62, 0, ["w0", "w1", "w2"] * 30)]
    schema = "doc_id long, label_id int, tokens array<string>"
    fitted, judged = docs[:50] + docs[60:61], docs[50:]
    train, test = spark.createDataFrame(fitted, schema), spark.createDataFrame(judged, schema)
    vocab = vb.build_vocab(vb.term_counts(train), 10, 9)
    real = {r.term for r in vb.real_terms(vocab).collect()}
    got = {r.doc_id: (r.pred_id, r.confidence) for r in bl.classify_word_counts(
        test, vocab, *bl.fit_word_counts(train, vocab)).collect()}

    size, counts = Counter(c for _, c, _ in fitted), {c: Counter() for _, c, _ in fitted}
    for _, c, own in fitted:
        counts[c].update(t for t in own if t in real)
    assert len(got) == len(judged)
    for i, _, own in judged:
        own = [t for t in own if t in real]
        if not own:
            assert got[i] == (None, None)
            continue
        scores = {c: math.log(n / len(fitted)) + sum(
            math.log((counts[c][t] + 1) / (sum(counts[c].values()) + len(real))) for t in own) for c, n in size.items()}
        most = max(scores.values())
        pred = min(c for c, s in scores.items() if s >= most - 1e-9)
        assert got[i][0] == pred
        assert got[i][1] == pytest.approx(math.exp(scores[pred] - most) / sum(math.exp(s - most) for s in scores.values()))
