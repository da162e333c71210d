"""Spark operators against plain-Python versions of the same rules."""

import random
import string
from collections import Counter

from pyspark.sql import functions as F

from lexigraph.operators import vocab as vb

STOPS = ["the", "and", "of"]
PIECES = ["Red", "fox", "the", "ÉTÉ", "ΣΟΦΟΣ", "e-mail", "«oui»", "(don't)", "a", "x1", "42!",
          "and", "İstanbul", "naïve", "--", "...", "of", "zz"]
SPACES = [" ", "  ", "\t", "\n", " ", " ", "\x1c"]


def python_tokens(text):
    pieces = (text or "").lower().split()
    stripped = [p.strip(string.punctuation) for p in pieces]
    return [t for t in stripped if len(t) >= 2 and t not in STOPS]


def random_docs(n, seed):
    rng = random.Random(seed)
    docs = []
    for i in range(n):
        words = [rng.choice(PIECES) for _ in range(rng.randint(0, 30))]
        text = "".join(w + rng.choice(SPACES) for w in words)
        docs.append((i, None if i % 17 == 0 else text))
    return docs


def test_tokenizer_matches_python(spark):
    docs = random_docs(200, 1)
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r.tokens for r in vb.tokenize(df, STOPS, keep=()).collect()}
    assert got == {i: python_tokens(t) for i, t in docs}


def test_cooccurrence_matches_python(spark):
    docs = random_docs(120, 2)
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("split", F.lit("train"))
    tokens = vb.tokenize(df, STOPS).cache()
    vocab = vb.build_vocab(vb.term_counts(tokens), 3, 6).cache()
    ids = {r.term: r.term_id for r in vb.real_terms(vocab).collect()}
    want, per_doc = Counter(), Counter()
    for i, text in docs:
        toks = python_tokens(text)
        known = [ids[t] for t in toks if t in ids]
        for a in range(len(known)):
            for b in range(a + 1, min(a + 6, len(known))):
                want[(known[a], known[b])] += 1
                want[(known[b], known[a])] += 1
        marked = [ids.get(t) for t in toks]
        for a in range(len(marked)):
            for b in range(a + 1, min(a + 6, len(marked))):
                if marked[a] is not None and marked[b] is not None:
                    per_doc[(i, marked[a], marked[b])] += 1
                    per_doc[(i, marked[b], marked[a])] += 1
    got = {(r.term_a, r.term_b): r.n for r in vb.cooccurrence(tokens, vocab, 5).collect()}
    assert got == dict(want)
    got_doc = {(r.doc_id, r.term_a, r.term_b): r.n
               for r in vb.doc_cooccurrence(tokens, vocab, 5).collect()}
    assert got_doc == dict(per_doc)
    assert len(ids) == 6


def test_vocabulary_list_and_map_forms(spark):
    listed = spark.createDataFrame([(["red", "fox", "<PAD>", "<UNK>"],)], "terms array<string>")
    mapped = spark.createDataFrame([({"red": 0, "fox": 1, "<PAD>": 2, "<UNK>": 3},)],
                                   "ids map<string,int>")
    a = sorted(vb.vocab_from_list(listed).collect())
    b = sorted(vb.vocab_from_map(mapped).collect())
    assert a == b
    assert {r.term: r.term_id for r in a} == {"red": 0, "fox": 1, "<PAD>": 2, "<UNK>": 3}
    tokens = spark.createDataFrame([(1, ["red", "owl"])], "doc_id long, tokens array<string>")
    ids = [r.term_id for r in vb.encode_tokens(tokens, vb.vocab_from_list(listed)).orderBy("pos").collect()]
    assert ids == [0, 3]
