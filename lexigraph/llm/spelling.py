"""Group spelling variants of a corpus's words with an index of variable-length grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.scratch import discard, stored
from lexigraph.llm.words import LATIN, Words, mix, slices, split_words
from lexigraph.session import ship_package

#: The longest gram, unless words may be shorter.
LONGEST = 5
#: A gram is extended if more than one word in so many has it, which bounds the dictionary.
SHARE = 20_000
#: Grams whose repeats are counted together before Spark adds them up.
COUNT_GRAMS = 1 << 22
_BASE = np.uint64(0x9E3779B97F4A7C15)


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Words]:
    """Texts with A-Z lower-cased, and their runs of a-z and the letters from U+00C0 to U+00FF."""
    data = data + (np.uint8(32) * ((data >= 65) & (data <= 90)))
    stray = (data >= 0x80) & (data < 0xC0)
    stray[1:] &= data[:-1] != 0xC3
    data[stray] = 32
    return data, split_words(data, offsets, LATIN)


def word_counts(docs: DataFrame, text_col: str, min_chars: int) -> DataFrame:
    """How often each word of at least ``min_chars`` letters occurs: (word, n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch, "text"):
                data, words = letter_runs(data, offsets)
                letters = np.concatenate([[0], np.cumsum(data != 0xC3)])
                long = letters[words.ends] - letters[words.starts] >= min_chars
                _, first, n = np.unique(words.keys[long], return_index=True, return_counts=True)
                order = np.argsort(first)
                starts, ends = words.starts[long][first[order]], words.ends[long][first[order]]
                edge = np.zeros(len(data) + 1, np.int8)
                edge[starts] += 1
                edge[ends] -= 1
                spelt = data[np.cumsum(edge[:-1], dtype=np.int8).astype(bool)]
                bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(spelt)),
                     pa.array(n[order])], ["word", "n"])

    texts = docs.select(F.col(text_col).alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Grams:
    """Grams of a column of words between end marks, at every place of every word.

    ``keys[k]`` has the hashes of the grams of k + 2 characters and ``fits``
    whether such a gram ends within its word.
    """

    def __init__(self, column: pa.Array, longest: int):
        self.sizes = pc.utf8_length(column).to_numpy().astype(np.int64)
        letters = np.frombuffer("".join(column.to_pylist()).encode("utf-32-le"), np.uint32)
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes + 2)])
        self.codes = np.full(self.bounds[-1] + longest, 2, np.uint64)
        self.codes[self.bounds[:-1]] = 1
        self.codes[np.arange(len(letters)) + np.repeat(2 * np.arange(len(self.sizes)) + 1, self.sizes)] = letters
        n = self.bounds[-1]
        self.left = np.repeat(self.bounds[1:], self.sizes + 2) - np.arange(n)
        self.keys, self.fits, run = [], [], self.codes[:n]
        for size in range(2, longest + 1):
            run = run * _BASE + self.codes[size - 1:n + size - 1]
            self.keys.append(mix(run + np.uint64(size)))
            self.fits.append(self.left >= size)


def common_grams(words: DataFrame, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, ascending, and counts of the grams that many words have.

    Grams are counted in groups of some million, each of which passes on those
    it meets twice or more.  The counts only steer how words are cut.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def repeated() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys[n > 1].view(np.int64)), pa.array(n[n > 1])], ["gram", "n"])

        for batch in batches:
            grams = Grams(batch.column("word"), longest)
            held += [keys[fits] for keys, fits in zip(grams.keys, grams.fits)]
            if sum(map(len, held)) >= COUNT_GRAMS:
                yield repeated()
                held = []
        if held:
            yield repeated()

    least = words.count() / SHARE
    found = (words.select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
             .where(F.col("n") > least).toArrow())
    keys = found.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found.column("n").to_numpy()[order]


def cut(grams: Grams, common: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each place's gram, its size and how common it is.

    A gram grows while the dictionary has it as common, up to the longest size
    or the end of the word, so it depends on nothing but its own characters.
    """
    def look_up(keys: np.ndarray) -> np.ndarray:
        if not len(common):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(common, keys), len(common) - 1)
        return np.where(common[at] == keys, counts[at], 0)

    gram, size = grams.keys[0].copy(), np.full(len(grams.keys[0]), 2)
    often = look_up(gram)
    for k in range(1, len(grams.keys)):
        grow = np.flatnonzero((often > 0) & (size == k + 1) & grams.fits[k])
        gram[grow], size[grow] = grams.keys[k][grow], k + 2
        often[grow] = look_up(gram[grow])
    return gram, size, often


def rare_grams(words: DataFrame, longest: int) -> DataFrame:
    """The grams under which each word is indexed: (word, n, size, gram, place).

    One edit changes only the grams that reach over its place.  With k the
    most that any edit of a word can change, a word one edit away shares one of
    its k + 1 rarest grams, and that is among the other word's too.
    """
    common = words.sparkSession.sparkContext.broadcast(common_grams(words, longest))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            grams = Grams(batch.column("word"), longest)
            gram, size, often = cut(grams, *common.value)
            real = grams.fits[0]
            start = np.flatnonzero(real)
            reach = np.cumsum(real - np.bincount(start + size[start], minlength=len(gram) + 1)[:-1])
            reach[grams.bounds[:-1]] = reach[grams.bounds[1:] - 1] = 0  # nothing edits the end marks
            changed = np.maximum.reduceat(reach, grams.bounds[:-1])
            word = np.repeat(np.arange(len(grams.sizes)), grams.sizes + 2)[start]
            order = np.lexsort((start, gram[start], often[start], word))
            rank = np.arange(len(start)) - (grams.bounds[:-1] - np.arange(len(grams.sizes)))[word]
            chosen = order[rank <= changed[word]]
            start, word = start[chosen], word[chosen]
            rows = pa.array(word)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word").take(rows), batch.column("n").take(rows), pa.array(grams.sizes[word].astype(np.int32)),
                 pa.array(gram[start].view(np.int64)), pa.array((start - grams.bounds[word]).astype(np.int32))],
                ["word", "n", "size", "gram", "place"])

    return words.mapInArrow(index, "word string, n long, size int, gram long, place int")


def near_words(words: DataFrame, longest: int) -> DataFrame:
    """All pairs of words one edit apart: (a, n_a, b, n_b), each once.

    Lists of the index are merged where a common gram stands at the same place
    from the start or the end of both words; what they share is then verified.
    """
    entries = stored(rare_grams(words, longest), "word-grams")
    one = entries.select("gram", F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("size").alias("size_a"),
                         F.explode(F.array(*[F.struct((F.col("size") + more).alias("size"), (F.col("place") + shift).alias("place"))
                                             for more, shift in ((0, 0), (1, 0), (1, 1))])).alias("at")
                         ).select("*", "at.*").drop("at")
    two = entries.withColumnsRenamed({"word": "b", "n": "n_b"})
    met = one.join(two, ["gram", "size", "place"]).where(
        ((F.col("size_a") < F.col("size")) | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    pairs = stored(met.select("a", "n_a", "b", "n_b").distinct(), "near-words")
    discard(entries)
    return pairs


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one: (word, root).

    Every step doubles the distance that all words have gone.
    """
    state = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while not state.where("moved").isEmpty():
        ahead = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(state.drop("moved").join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        discard(state)
        state = step
    return state.drop("moved")


def spelling_variants(docs: DataFrame, min_chars: int = 5, min_count: int = 3, ratio: int = 2,
                      text_col: str = "text") -> DataFrame:
    """Tell which words are probably variants of much commoner ones.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF of all texts,
    with A-Z lower-cased, of at least ``min_chars`` letters (5 or more) and
    ``min_count`` occurrences.  Two words are near if one edit (a letter
    inserted, deleted or replaced) parts them.

    Returns ``word``, ``form`` (the commonest near word, ties by code points,
    if it is at least ``ratio`` times as common; else null), ``root`` (where
    forms lead in the end; the word itself without one), ``n``, ``n_near`` and
    ``form_n``.  Null and empty texts have no words; other columns are ignored.
    """
    if min_chars < 2 or ratio < 2:
        raise ValueError("min_chars and ratio must be at least 2")
    ship_package(docs.sparkSession)
    words = stored(word_counts(docs, text_col, min_chars).where(F.col("n") >= min_count), "word-counts")
    pairs = near_words(words, min(LONGEST, min_chars))
    both = pairs.toDF("word", "n", "other", "other_n").union(pairs.select("b", "n_b", "a", "n_a"))
    near = both.groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best"))
    much = -F.col("best.n") >= ratio * F.col("n")
    near = stored(near.select("word", "n_near", F.when(much, F.col("best.word")).alias("form"),
                              F.when(much, -F.col("best.n")).alias("form_n")), "word-forms")
    roots = last_forms(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
