"""Shared inputs of the jobs: corpora, stop list, tokens and fitted tables.

Each job builds its plan from these pieces.  The stop list (a fixed word
list) is read once; tokens and the fitted vocabulary, co-occurrence and PMI
tables are written to the shared folder on first use, since every
later step of a job reads them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph import session, tables
from lexigraph.operators import vocab as vb
from lexigraph.sources import corpora

# Parameters of the training command.
MIN_FREQ = 5
MAX_SIZE = 10_000
WINDOW = 5
MIN_PMI = 0.1
BUDGET = 1500
TOP_K = 10


class Inputs:
    """Lazily built DataFrames over one folder of input tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return tables.load(self.spark, self.root, name)

    @cached_property
    def stops(self) -> list[str]:
        return corpora.stop_words(self.table("stop_terms"))

    @cached_property
    def news(self) -> DataFrame:
        return corpora.news_corpus(self.table("news_posts"))

    @cached_property
    def reviews(self) -> DataFrame:
        return corpora.review_corpus(self.table("review_rows"))

    @cached_property
    def labelled_reviews(self) -> DataFrame:
        """Review corpus with ``label_id`` in ascending label order."""
        from lexigraph.operators import labels as lb
        docs, _ = lb.index_labels(self.reviews)
        return docs

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the shared folder and read it back.

        Tokens and fitted tables feed several branches of one plan; without
        this each branch would tokenize and fit again.
        """
        return session.keep(df)

    @cached_property
    def tokens(self) -> DataFrame:
        return self.keep(vb.tokenize(self.news, self.stops))

    @cached_property
    def train_tokens(self) -> DataFrame:
        return self.tokens.filter(F.col("split") == "train")

    @cached_property
    def vocab(self) -> DataFrame:
        return self.keep(vb.build_vocab(vb.term_counts(self.train_tokens), MIN_FREQ, MAX_SIZE))

    @cached_property
    def cooc(self) -> DataFrame:
        return self.keep(vb.cooccurrence(self.train_tokens, self.vocab, WINDOW))

    @cached_property
    def pmi(self) -> DataFrame:
        return self.keep(vb.pmi(self.cooc, self.vocab))
