"""Find benchmark phrases in a corpus through a positional inverted index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.scratch import discard, stored
from lexigraph.llm.words import ALNUM, slices, split_words
from lexigraph.session import ship_package

INDEX_SCHEMA = ("segment long, ids array<{id}>, bounds array<int>, bits int, "
                "terms binary, ends binary, places binary")
MATCHES = "array<struct<item: string, start: int, end: int>>"


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index every word of every text: one row per segment of some megabytes.

    A segment holds its documents' ids and first word places (``bounds``) and
    the postings: ``terms`` has each distinct word's hash in ascending order,
    ``ends`` where its list ends, ``places`` all lists of word places, each
    ascending.  Segments are built where the texts are read, without a
    shuffle, and stored in the shared folder.  Words are runs of ASCII letters
    and digits and non-ASCII characters, with A-Z lower-cased; null has none.
    """
    from pyspark import TaskContext

    kind = docs.schema[id_col].dataType
    ship_package(docs.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, data, offsets in slices(batch, "text", 1 << 22):
                words = split_words(data, offsets, ALNUM, fold_case=True)
                # A word's place fills the low bits, so one plain sort orders terms and places.
                bits = max(1, len(words.keys).bit_length())
                low = np.uint64((1 << bits) - 1)
                packed = np.sort((words.keys & ~low) | np.arange(len(words.keys), dtype=np.uint64))
                term = packed >> np.uint64(bits)
                last = np.flatnonzero(np.append(term[1:] != term[:-1], True)) if len(term) else []
                last = np.asarray(last, np.int64)
                yield pa.RecordBatch.from_pydict({
                    "segment": [number], "ids": [rows.column("id").to_pylist()],
                    "bounds": [words.bounds.astype(np.int32)], "bits": pa.array([bits], pa.int32()),
                    "terms": [term[last].tobytes()], "ends": [(last + 1).astype(np.int32).tobytes()],
                    "places": [(packed & low).astype(np.int32).tobytes()]}, schema=arrow)
                number += 1

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    schema = StructType.fromDDL(INDEX_SCHEMA.format(id=kind.simpleString()))
    arrow = to_arrow_schema(schema)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return stored(texts.mapInArrow(index, schema), "phrase-index")


def item_words(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each item's word hashes in order: (name, words).  A null id reads as ''."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                words = split_words(data, offsets, ALNUM, fold_case=True)
                own = pa.ListArray.from_arrays(pa.array(words.bounds.astype(np.int32)), pa.array(words.keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays([rows.column("name"), own], ["name", "words"])

    named = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("name"), F.col(text_col).alias("text"))
    return named.mapInArrow(split, "name string, words array<long>").where(F.size("words") > 0)


def phrase_blocks(items: DataFrame, block_words: int = 1_000_000) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """Items of :func:`item_words` in blocks of bounded size: names, words and each item's first word.

    An item longer than a block forms one alone.
    """
    names, words, size = [], [], 0
    for name, own in items.toLocalIterator():
        if names and size + len(own) > block_words:
            yield names, np.concatenate(words), np.cumsum([0, *map(len, words)])
            names, words, size = [], [], 0
        names.append(name)
        words.append(np.array(own, np.int64).view(np.uint64))
        size += len(own)
    if names:
        yield names, np.concatenate(words), np.cumsum([0, *map(len, words)])


def windows(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and item of each window of ``width`` words.

    An item of fewer words is one window; one without words has none.
    """
    counts = np.diff(bounds)
    number = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    item = np.repeat(np.arange(len(counts)), number)
    first = np.concatenate([[0], np.cumsum(number)])[:-1]
    start = np.arange(len(item)) - first[item] + bounds[item]
    return start, np.minimum(counts, width)[item], item


def find_phrases(segment: dict, keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                 slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Places in a segment where phrases occur: (phrase, first word).

    The lists of a phrase's words, moved back by each word's offset, are
    intersected from the rarest word on.  With ``slop``, every word may stand
    up to that many places from where the rarest one puts it.
    """
    terms = np.frombuffer(segment["terms"], np.uint64)
    ends = np.frombuffer(segment["ends"], np.int32)
    places = np.frombuffer(segment["places"], np.int32)
    bounds = np.asarray(segment["bounds"], np.int64)
    if not len(terms) or not len(keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    wanted = keys >> np.uint64(segment["bits"])
    at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    high = ends[at].astype(np.int64)
    low = np.where(at > 0, ends[at - 1], 0).astype(np.int64)
    size = np.where(terms[at] == wanted, high - low, 0)
    absent = np.concatenate([[0], np.cumsum(size == 0)])
    found = []
    for phrase in np.flatnonzero(absent[starts + lengths] == absent[starts]):
        start, length = int(starts[phrase]), int(lengths[phrase])
        first = None
        for word in np.argsort(size[start:start + length], kind="stable"):
            own = places[low[start + word]:high[start + word]]
            if first is None:
                first = own.astype(np.int64) - word
                continue
            aim = first + word
            near = np.searchsorted(own, aim - slop)
            first = first[(near < len(own)) & (own[np.minimum(near, len(own) - 1)] <= aim + slop)]
            if not len(first):
                break
        if len(first):
            doc = np.searchsorted(bounds, np.maximum(first, 0), "right") - 1
            first = first[(first >= 0) & (first + length <= bounds[np.minimum(doc + 1, len(bounds) - 1)])]
            found.append((np.full(len(first), phrase), first))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def phrase_matches(index: DataFrame, items: DataFrame, width: int = 13, slop: int = 0,
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Look up every window of ``width`` item words in the index, and store what is found.

    Returns a row per indexed document: ``id``, ``n_words`` and ``matches``,
    the runs of words that an item's windows cover (item, start, end).  Items
    are searched in blocks of bounded size, each against the whole index; the
    driver holds the word hashes of one block at a time.
    """
    kind = index.schema["ids"].dataType.elementType.simpleString()
    columns = f"segment long, row int, id {kind}, n_words int, matches {MATCHES}"
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    arrow = to_arrow_schema(StructType.fromDDL(columns))

    def search(names, keys, bounds):
        starts, lengths, item = windows(bounds, width)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    segment = {c: batch.column(c)[row].as_py() for c in
                               ("segment", "ids", "bounds", "bits", "terms", "ends", "places")}
                    first_words = np.asarray(segment["bounds"], np.int64)
                    phrase, start = find_phrases(segment, keys, starts, lengths, slop)
                    doc = np.searchsorted(first_words, start, "right") - 1
                    begin, end = start - first_words[doc], start - first_words[doc] + lengths[phrase]
                    order = np.lexsort((begin, item[phrase], doc))
                    matches = [[] for _ in segment["ids"]]
                    for d, i, a, b in zip(doc[order].tolist(), item[phrase][order].tolist(),
                                          begin[order].tolist(), end[order].tolist()):
                        own = matches[d]
                        if own and own[-1]["item"] == names[i] and a <= own[-1]["end"]:
                            own[-1]["end"] = max(b, own[-1]["end"])
                        else:
                            own.append({"item": names[i], "start": a, "end": b})
                    n = len(segment["ids"])
                    yield pa.RecordBatch.from_pydict({
                        "segment": [segment["segment"]] * n, "row": list(range(n)),
                        "id": segment["ids"], "n_words": np.diff(first_words).astype(np.int32),
                        "matches": matches}, schema=arrow)
        return index.mapInArrow(run, columns)

    parts = [stored(search(*block), "phrase-matches") for block in phrase_blocks(item_words(items, item_id, item_text))]
    if not parts:
        parts = [stored(search([], np.empty(0, np.uint64), np.zeros(1, np.int64)), "phrase-matches")]
    out = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            out = out.union(part)
        out = out.groupBy("segment", "row").agg(
            F.first("id").alias("id"), F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("matches")).alias("matches"))
    return out.select("id", "n_words", "matches")


def contamination(docs: DataFrame, items: DataFrame, width: int = 13, one_in: int = 20,
                  id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """Tell which documents repeat benchmark items, and how much of them.

    Returns the id, ``n_words``, ``n_hit`` (words inside any matched window),
    ``items`` (sorted ids of the matched items, as text), ``matches`` and
    ``contaminated``: at least one word in ``one_in`` is hit.  Null and empty
    texts have no words and are clean.  Every row is judged on its own, also
    with a null or repeated id; items with a null id are searched under ''.
    """
    index = build_index(docs, id_col, text_col)
    found = phrase_matches(index, items, width, item_id=item_id, item_text=item_text)
    discard(index)
    places = F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["end"] - 1)))
    hit = F.when(F.size("matches") > 0, F.size(F.array_distinct(places))).otherwise(0)
    return found.select(
        F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"),
        hit.cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"]))).alias("items"),
        "matches").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))
