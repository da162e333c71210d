"""Tokens, vocabulary, co-occurrence and PMI.

Fitted tables are small (the vocabulary is capped) or keyed by integer term
ids (co-occurrence, PMI), so the only shuffles are one by term, one by term
pair, and the per-document work that the corpus partitioning already serves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.functions import text as tx
from lexigraph.session import ship_package

PAD = "<PAD>"
UNK = "<UNK>"
#: Documents whose tokens are looked up together.
DOCS = 1000


def tokenize(docs: DataFrame, stops: Sequence[str] | None,
             keep: Sequence[str] = ("label", "split")) -> DataFrame:
    """``(doc_id, tokens, n_tokens, *keep)``: the graph tokenizer per document."""
    extra = [c for c in keep if c in docs.columns]
    out = docs.select("doc_id", tx.tokens(F.col("text"), stops).alias("tokens"), *extra)
    return out.withColumn("n_tokens", F.size("tokens"))


def term_counts(tokens: DataFrame) -> DataFrame:
    """``(term, freq)``: total occurrences of each term."""
    return (tokens.select(F.explode("tokens").alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("freq")))


def build_vocab(counts: DataFrame, min_freq: int = 5, max_size: int = 10_000) -> DataFrame:
    """``(term, term_id, freq)``: the V most frequent terms, then PAD and UNK.

    Ranked by frequency descending, then term by code point.  The table has at
    most ``max_size + 2`` rows, which is what makes it safe to broadcast.
    """
    order = [F.col("freq").desc(), F.col("term").asc()]
    top = counts.filter(F.col("freq") >= min_freq).orderBy(*order).limit(max_size)
    real = top.select("term", (F.row_number().over(Window.orderBy(*order)) - 1)
                      .cast("int").alias("term_id"), F.col("freq").cast("long"))
    size = real.agg(F.count(F.lit(1)).cast("int").alias("v"))
    special = size.select(F.explode(F.array(
        F.struct(F.lit(PAD).alias("term"), F.col("v").alias("term_id"),
                 F.lit(0).cast("long").alias("freq")),
        F.struct(F.lit(UNK).alias("term"), (F.col("v") + 1).alias("term_id"),
                 F.lit(0).cast("long").alias("freq")))).alias("s")).select("s.*")
    return real.unionByName(special)


def real_terms(vocab: DataFrame) -> DataFrame:
    """The V real vocabulary terms (padding and unknown excluded)."""
    return vocab.filter(~F.col("term").isin(PAD, UNK))


def vocab_size(vocab: DataFrame) -> DataFrame:
    """One row ``(V)``: the number of real terms."""
    return real_terms(vocab).agg(F.count(F.lit(1)).cast("int").alias("V"))


def on_term_ids(tokens: DataFrame, vocab: DataFrame, work: Callable[[np.ndarray, np.ndarray], tuple], columns: str,
                carry: Sequence[str] = ()) -> DataFrame:
    """Rows ``(*carry, *columns)`` that ``work`` makes of some documents' term ids.

    ``work`` takes the number of tokens of each document and the ids of all
    tokens in order, -1 for unknown terms.  It returns the document of each row,
    by its place, and the columns as Arrow arrays.  Documents stay where they
    lie; tasks get the vocabulary whole, as it is capped.
    """
    ship_package(tokens.sparkSession)
    real = real_terms(vocab).select("term", F.col("term_id").cast("long")).toArrow()
    terms, ids = (real.column(c).combine_chunks() for c in ("term", "term_id"))
    rows = tokens.select(*carry, "tokens")
    names = [*carry, *(c.split()[0] for c in columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, DOCS):
                part = batch.slice(low, DOCS)
                own = part.column("tokens")
                found = ids.take(pc.index_in(own.flatten(), value_set=terms)).fill_null(-1).to_numpy()
                owner, made = work(own.value_lengths().fill_null(0).to_numpy().astype(np.int64), found)
                owner = pa.array(owner)
                yield pa.RecordBatch.from_arrays([*(part.column(c).take(owner) for c in carry), *made], names)

    kinds = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in carry]
    return rows.mapInArrow(run, ", ".join([*kinds, columns]))


def _count_pairs(doc: np.ndarray, ids: np.ndarray, w: int) -> tuple[np.ndarray, ...]:
    """(doc, a, b, count) of the unordered pairs ``a <= b`` of known ids at distance 1..w."""
    docs, codes = [], []
    for k in range(1, w + 1):
        a, b = ids[:-k], ids[k:]
        near = (doc[:-k] == doc[k:]) & (a >= 0) & (b >= 0)
        docs.append(doc[:-k][near])
        codes.append((np.minimum(a, b) << 32 | np.maximum(a, b))[near])
    codes, place = np.unique(np.concatenate(codes), return_inverse=True)
    found, count = np.unique(np.concatenate(docs) * len(codes) + place, return_counts=True)
    doc, place = np.divmod(found, max(1, len(codes)))
    return doc, codes[place] >> 32, codes[place] & 0xFFFFFFFF, count


def _small(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.int32))


def cooccurrence(tokens: DataFrame, vocab: DataFrame, w: int = 5) -> DataFrame:
    """``(term_a, term_b, n)``: windowed co-occurrence over the corpus.

    Unknown terms are removed first, closing gaps.  Each unordered pair is
    counted once, first among documents that lie together, and mirrored afterwards.
    """
    def pairs(size: np.ndarray, ids: np.ndarray):
        known = ids[ids >= 0]
        doc = np.repeat(np.arange(len(size)), size)[ids >= 0]
        # Counts are of all these documents, so pairs are told apart by document only while they are found.
        codes = [(np.minimum(a, b) << 32 | np.maximum(a, b))[doc[:-k] == doc[k:]]
                 for k in range(1, w + 1) for a, b in [(known[:-k], known[k:])]]
        codes, count = np.unique(np.concatenate(codes), return_counts=True)
        return np.zeros(len(codes), np.int64), [_small(codes >> 32), _small(codes & 0xFFFFFFFF), pa.array(count)]

    counts = (on_term_ids(tokens, vocab, pairs, "a int, b int, c long")
              .groupBy("a", "b").agg(F.sum("c").alias("c")))

    def way(a: str, b: str, times: int = 1) -> Column:
        return F.struct(F.col(a).alias("term_a"), F.col(b).alias("term_b"), (F.col("c") * times).alias("n"))

    return counts.select(F.inline(F.when(F.col("a") == F.col("b"), F.array(way("a", "b", 2))).otherwise(
        F.array(way("a", "b"), way("b", "a")))))


def doc_cooccurrence(tokens: DataFrame, vocab: DataFrame, w: int = 5) -> DataFrame:
    """``(doc_id, term_a, term_b, n)``: per-document windowed counts.

    Unknown terms keep their positions and form no pair.  A document's pairs
    are counted where it lies, so no task holds more than some documents'.
    Symmetric counts come from unordered ones, where the diagonal counts twice.
    """
    def pairs(size: np.ndarray, ids: np.ndarray):
        doc, a, b, count = _count_pairs(np.repeat(np.arange(len(size)), size), ids, w)
        apart = a != b
        both = lambda x, y: np.concatenate([x, y[apart]])
        return both(doc, doc), [_small(both(a, b)), _small(both(b, a)), pa.array(both(np.where(apart, count, 2 * count), count))]

    return on_term_ids(tokens, vocab, pairs, "term_a int, term_b int, n long", ["doc_id"])


def pair_total(cooc: DataFrame) -> DataFrame:
    """One row ``(T)``: the sum of all co-occurrence counts."""
    return cooc.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("T"))


def pmi(cooc: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(term_a, term_b, pmi)`` with ``pmi = ln(n·T / (f_a·f_b))`` in double."""
    freq = real_terms(vocab).select("term_id", F.col("freq").cast("double").alias("f"))
    fa = F.broadcast(freq.select(F.col("term_id").alias("term_a"), F.col("f").alias("fa")))
    fb = F.broadcast(freq.select(F.col("term_id").alias("term_b"), F.col("f").alias("fb")))
    total = F.broadcast(pair_total(cooc))
    return (cooc.join(fa, "term_a").join(fb, "term_b").crossJoin(total)
            .select("term_a", "term_b",
                    F.log(F.col("n").cast("double") * F.col("T").cast("double")
                          / (F.col("fa") * F.col("fb"))).alias("pmi")))


def document_idf(tokens: DataFrame, unit: str = "word") -> DataFrame:
    """``(term, df, idf)`` with smoothed ``idf = ln((1+N)/(1+df)) + 1``.

    ``unit='char'`` counts single code points of the space-joined tokens.
    """
    if unit == "word":
        units = F.array_distinct("tokens")
    elif unit == "char":
        joined = F.array_join("tokens", " ")
        units = F.array_distinct(F.filter(F.split(joined, ""), lambda c: c != ""))
    else:
        raise ValueError(f"unit must be 'word' or 'char', not {unit!r}")
    n_docs = F.broadcast(tokens.agg(F.count(F.lit(1)).alias("N")))
    df = (tokens.select(F.explode(units).alias("term"))
          .groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    return (df.crossJoin(n_docs)
            .select("term", "df",
                    (F.log((F.col("N") + 1).cast("double") / (F.col("df") + 1)) + 1)
                    .alias("idf")))


def encode_tokens(tokens: DataFrame, vocab: DataFrame, max_length: int = 100,
                  unk_id: int | None = None) -> DataFrame:
    """``(doc_id, pos, term_id)`` for the first ``max_length`` tokens.

    Terms outside the vocabulary take the id of ``<UNK>`` (or ``unk_id``).
    """
    cut = tokens.select("doc_id", F.posexplode(F.slice("tokens", 1, max_length))
                        .alias("pos", "term"))
    real = F.broadcast(real_terms(vocab).select("term", "term_id"))
    if unk_id is None:
        unk = F.broadcast(vocab.filter(F.col("term") == UNK)
                          .select(F.col("term_id").alias("unk")))
        joined = cut.join(real, "term", "left").crossJoin(unk)
        fill = F.col("unk")
    else:
        joined = cut.join(real, "term", "left")
        fill = F.lit(unk_id)
    return joined.select("doc_id", F.col("pos").cast("int"),
                         F.coalesce(F.col("term_id"), fill).cast("int").alias("term_id"))


def bag_of_words(encoded: DataFrame) -> DataFrame:
    """``(doc_id, term_id, n)``: id counts per document."""
    return encoded.groupBy("doc_id", "term_id").agg(F.count(F.lit(1)).alias("n"))


def class_term_counts(tokens: DataFrame) -> DataFrame:
    """``(label, term, n, docs)``: occurrences and document counts per class."""
    per_doc = (tokens.select("doc_id", "label", F.explode("tokens").alias("term"))
               .groupBy("label", "term", "doc_id").agg(F.count(F.lit(1)).alias("k")))
    return per_doc.groupBy("label", "term").agg(
        F.sum("k").alias("n"), F.count(F.lit(1)).alias("docs"))


def lemmatize(docs: DataFrame, stops: Sequence[str] | None, lemmas: DataFrame) -> DataFrame:
    """``(doc_id, lemmas)``: letter/digit runs of the lower-cased text mapped to lemmas.

    Stop words are dropped, one-character tokens kept; a token without a
    lemma stays itself.  ``lemmas`` is ``(form, lemma)`` with one row per
    form; the join is left to the planner, which broadcasts it when small.
    """
    toks = docs.select("doc_id", tx.letter_digit_tokens(F.col("text"), stops).alias("t"))
    mapped = (toks.select("doc_id", F.posexplode("t").alias("pos", "form"))
              .join(lemmas.select("form", "lemma"), "form", "left")
              .groupBy("doc_id")
              .agg(F.array_sort(F.collect_list(F.struct("pos", F.coalesce("lemma", "form")
                                                         .alias("l")))).alias("s")))
    return (docs.select("doc_id").join(mapped, "doc_id", "left")
            .select("doc_id", F.coalesce(F.transform("s", lambda x: x["l"]),
                                         F.array().cast("array<string>")).alias("lemmas")))


def vocab_from_list(terms: DataFrame, column: str = "terms") -> DataFrame:
    """A vocabulary given as one ordered array of terms, as ``(term, term_id, freq)``.

    Ids are array positions; frequencies are unknown and set to 0.
    """
    return (terms.select(F.posexplode(column).alias("term_id", "term"))
            .select("term", F.col("term_id").cast("int"), F.lit(0).cast("long").alias("freq")))


def vocab_from_map(mapping: DataFrame, column: str = "ids") -> DataFrame:
    """A vocabulary given as one term-to-index map, as ``(term, term_id, freq)``."""
    return (mapping.select(F.explode(column).alias("term", "term_id"))
            .select("term", F.col("term_id").cast("int"), F.lit(0).cast("long").alias("freq")))
