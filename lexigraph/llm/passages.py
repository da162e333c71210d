"""Remove passages that occur earlier in the corpus, found through shared anchors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.llm.words import NOT_WHITE, Words, shingles, split_words, text_bytes
from lexigraph.session import ship_package

#: Difference covers by period: every difference modulo the period lies between two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
#: Text of the documents that one task handles together, and of those whose anchors meet in one.
BLOCK_BYTES = 1 << 22
BUCKET_BYTES = 1 << 25


def period_of(width: int) -> int:
    """The longest period that leaves anchors at least a third of a window."""
    return max((p for p in COVERS if 3 * p <= 2 * width), default=1)


def _read(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, Words]:
    """A block's documents in order of id, then text (null ids last), cut into words."""
    table = table.sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
    data, offsets = text_bytes(table.column("text").chunk(0))
    return table, data, offsets, split_words(data, offsets, NOT_WHITE)


def runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words within a text."""
    keys, bounds = shingles(words, size)
    number = np.diff(bounds)
    start = np.arange(len(keys)) + np.repeat(words.bounds[:-1] - bounds[:-1], number)
    whole = np.repeat(words.counts >= size, number)
    return start[whole], keys[whole]


def _among(ascending: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys an ascending array holds."""
    at = np.searchsorted(ascending, keys)
    found = at < len(ascending)
    found[found] = ascending[at[found]] == keys[found]
    return found


def anchors(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the runs that start at a cover position of their text.

    Two equal windows of ``width`` words, wherever they start, hold an equal
    run at the same distance from their starts.
    """
    period = period_of(width)
    start, keys = runs(words, width - period + 1)
    text = np.searchsorted(words.bounds, start, "right") - 1
    chosen = np.isin((start - words.bounds[text]) % period, COVERS[period]) & (words.counts[text] >= width)
    return start[chosen], keys[chosen]


def repeated_windows(words: Words, width: int, elsewhere: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the windows around anchors met twice here, or also elsewhere."""
    start, keys = anchors(words, width)
    order = np.argsort(keys, kind="stable")
    again = keys[order][1:] == keys[order][:-1]
    common = np.isin(keys, elsewhere)
    common[order[1:][again]] = common[order[:-1][again]] = True
    near = np.zeros(len(words.keys) + 1, np.int64)
    near[start[common] + 1] = 1
    near = np.cumsum(near)
    first, windows = runs(words, width)
    chosen = near[first + period_of(width)] > near[first]
    return first[chosen], windows[chosen]


def keep_words(data: np.ndarray, offsets: np.ndarray, words: Words, kept: np.ndarray) -> pa.Array:
    """The texts made of their kept words, with one space between them."""
    text = words.texts()[kept]
    starts, ends = words.starts[kept], words.ends[kept]
    spaces = ends[:-1][text[1:] == text[:-1]]
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    chosen = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    out = np.where(chosen, data, np.uint8(32))
    chosen[spaces] = True
    size = np.concatenate([[0], np.cumsum(chosen)])[offsets]
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(size.astype(np.int32)),
                                       pa.py_buffer(out[chosen]))


def drop_repeated_passages(docs: DataFrame, width: int = 20, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Remove every word in a window of ``width`` words that also starts earlier.

    Earlier means in a document of smaller id, or before in the same one.
    White space separates words, which must be equal to the letter.

    1. Documents are dealt into blocks, and each block hashes short runs of
       words at the positions of a difference cover only.  These anchors are
       sorted into buckets, which tell each block which of them other blocks
       hold too.
    2. Around shared anchors, blocks extend to whole windows.  Each block
       sends a window once, and all but the earliest block learn that it is a
       repeat, so a passage that very many documents share stays cheap.
    3. Blocks drop the words of repeats, there or within the block.

    Returns the id, ``n_words``, ``n_removed`` and ``kept_text``, the other
    words with one space between them.  Null and empty texts have no words.
    Null ids come after all others.  Rows of equal id, or without one, go in a
    fixed order that depends on their texts; of equal rows one keeps its words.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks, buckets = math.ceil((size + 1) / BLOCK_BYTES), math.ceil((size + 1) / BUCKET_BYTES)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    kind = texts.schema["id"].dataType.simpleString()

    def send(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys = np.unique(anchors(_read(table)[3], width)[1])
        bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        bounds = np.searchsorted(bucket, np.arange(buckets + 1))
        filled = np.flatnonzero(np.diff(bounds))
        return pa.table({"bucket": filled, "block": np.full(len(filled), key[0].as_py()),
                         "keys": pa.array([keys[bounds[b]:bounds[b + 1]].tobytes() for b in filled], pa.binary())})

    def meet(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x, np.uint64) for x in table.column("keys").to_pylist()]
        every = np.sort(np.concatenate(lists))
        shared = np.unique(every[1:][every[1:] == every[:-1]])
        found = [own[_among(shared, own)].tobytes() for own in lists]
        return pa.table({"block": table.column("block"), "keys": pa.array(found, pa.binary())})

    def extend(key: tuple[pa.Scalar, ...], table: pa.Table, found: pa.Table) -> pa.Table:
        table, _, _, words = _read(table)
        elsewhere = np.frombuffer(b"".join(found.column("keys").to_pylist()), np.uint64)
        start, windows = repeated_windows(words, width, elsewhere)
        windows, first = np.unique(windows, return_index=True)
        text = np.searchsorted(words.bounds, start[first], "right") - 1
        return pa.table({"window": windows.view(np.int64), "id": table.column("id").take(pa.array(text)),
                         "block": np.full(len(windows), key[0].as_py())})

    def remove(key: tuple[pa.Scalar, ...], table: pa.Table, found: pa.Table) -> pa.Table:
        table, data, offsets, words = _read(table)
        start, windows = runs(words, width)
        order = np.argsort(windows, kind="stable")
        repeat = np.isin(windows, found.column("window").to_numpy().view(np.uint64))
        repeat[order[1:][windows[order][1:] == windows[order][:-1]]] = True
        cover = np.zeros(len(words.keys) + 1, np.int64)
        cover[start[repeat]] += 1
        cover[start[repeat] + width] -= 1
        kept = np.cumsum(cover[:-1]) == 0
        total = np.concatenate([[0], np.cumsum(kept)])
        return pa.table({"id": table.column("id"), "n_words": words.counts,
                         "n_removed": words.counts - np.diff(total[words.bounds]),
                         "kept_text": keep_words(data, offsets, words, kept)})

    grouped = texts.groupBy("block")
    shared = (grouped.applyInArrow(send, "bucket long, block long, keys binary")
              .groupBy("bucket").applyInArrow(meet, "block long, keys binary"))
    met = grouped.cogroup(shared.groupBy("block")).applyInArrow(extend, f"window long, id {kind}, block long")
    earliest = Window.partitionBy("window").orderBy(F.col("id").isNull(), "id", "block")
    later = met.withColumn("n", F.row_number().over(earliest)).where("n > 1").select("block", "window")
    out = grouped.cogroup(later.groupBy("block")).applyInArrow(
        remove, f"id {kind}, n_words long, n_removed long, kept_text string")
    return out.withColumnRenamed("id", id_col)
