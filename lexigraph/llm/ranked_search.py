"""Ranked lexical search over K2-treaps: quadtrees of terms by documents with the best impact of each cell."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.llm.scratch import discard, stored
from lexigraph.llm.words import ALNUM, slices, split_words
from lexigraph.session import ship_package

#: Terms of the queries that are held and sent to the executors at once.
BLOCK_TERMS = 1_000_000
#: Terms of the queries that descend a grid together.
GROUP_TERMS = 2_500
#: Impacts that one step of a cell's stored maximum covers; no impact reaches 256 steps.
STEP = 4096
#: Set bits of each mask of a cell's quarters.
ONES = np.array([bin(x).count("1") for x in range(16)], np.uint8)

SEGMENT = ("ids array<{id}>, sizes binary, terms binary, rows binary, texts binary, "
           "height int, masks binary, best binary, times binary")


@dataclass(frozen=True)
class LexicalIndex:
    """Stored segments, and how many texts with terms and terms in all they hold."""

    segments: DataFrame
    n_texts: int
    n_terms: int


def impacts(times: np.ndarray, sizes: np.ndarray, n_texts: int, n_terms: int) -> np.ndarray:
    """What a term that occurs so many times in a text of that size adds, before its weight."""
    longness = 50 + (50 * sizes * n_texts) // max(1, n_terms)
    return 1_000_000_000 * times // (1000 * times + 20 * longness)


def weight(n_texts: int, found_in: int) -> int:
    """How telling a term is that so many of the texts hold."""
    return math.floor(1000 * math.log((2 * n_texts + 2) / (2 * found_in + 1)))


def _spread(x: np.ndarray) -> np.ndarray:
    """Bits of numbers below 2^32 moved to the even places."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


def build_treap(rows: np.ndarray, columns: np.ndarray, values: np.ndarray,
                height: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The quadtree over a grid of side 2^height: (masks, best, order of the points).

    Cells lie level by level from the top.  Each inner cell has a mask of its
    filled quarters and the largest value below it, in steps rounded up; the
    points follow in the returned order.
    """
    codes = (_spread(rows.astype(np.uint64)) << np.uint64(1)) | _spread(columns.astype(np.uint64))
    order = np.argsort(codes)
    codes, most = codes[order], -(-values[order] // STEP)
    masks, best = [], []
    for _ in range(height):
        above = codes >> np.uint64(2)
        first = np.flatnonzero(np.append(True, above[1:] != above[:-1]))
        masks.append(np.bitwise_or.reduceat(np.uint8(1) << (codes & np.uint64(3)).astype(np.uint8), first))
        most = np.maximum.reduceat(most, first)
        best.append(most.astype(np.uint8))
        codes = above[first]
    return np.concatenate(masks[::-1]), np.concatenate(best[::-1]), order


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LexicalIndex:
    """Index every term of every text, one grid for each segment of some megabytes.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased.  A grid has a row for each term, the commonest first and
    those of equal frequency by first text, so that filled cells lie close
    together.  Segments are built where the texts are read, without a shuffle.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch, "text"):
                inside = ALNUM[data]
                opens = inside.copy()
                opens[1:] &= ~inside[:-1]
                first = offsets[:-1][np.diff(offsets) > 0]
                opens[first] = inside[first]
                total = np.concatenate([[0], np.cumsum(opens)])[offsets]
                yield pa.RecordBatch.from_pydict({"texts": [int((np.diff(total) > 0).sum())], "terms": [int(total[-1])]})

    totals = texts.select("text").mapInArrow(measure, "texts long, terms long").agg(
        F.coalesce(F.sum("texts"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    n_texts, n_terms = totals

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    schema = StructType.fromDDL(SEGMENT.format(id=texts.schema["id"].dataType.simpleString()))
    arrow = to_arrow_schema(schema)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text", 1 << 22):
                words = split_words(data, offsets, ALNUM, fold_case=True)
                if not len(words.keys):
                    continue
                sizes = words.counts
                terms, place = np.unique(words.keys, return_inverse=True)
                pairs, times = np.unique(place * len(sizes) + words.texts(), return_counts=True)
                term, text = np.divmod(pairs, len(sizes))
                held = np.bincount(term)
                order = np.lexsort((text[np.cumsum(held) - held], -held))
                row = np.empty(len(terms), np.int32)
                row[order] = np.arange(len(terms))
                height = max(len(terms) - 1, len(sizes) - 1, 1).bit_length()
                masks, best, leaves = build_treap(
                    row[term], text, impacts(times, sizes[text], n_texts, n_terms), height)
                yield pa.RecordBatch.from_pydict({
                    "ids": [rows.column("id").to_pylist()], "sizes": [sizes.astype(np.int32).tobytes()],
                    "terms": [terms.tobytes()], "rows": [row.tobytes()], "texts": [held.astype(np.int32).tobytes()],
                    "height": pa.array([height], pa.int32()), "masks": [masks.tobytes()], "best": [best.tobytes()],
                    "times": [times[leaves].astype(np.int32).tobytes()]}, schema=arrow)

    return LexicalIndex(stored(texts.mapInArrow(index, schema), "lexical-index"), n_texts, n_terms)


class Grid:
    """A segment's treap, ready for descents."""

    def __init__(self, segment: dict, n_texts: int, n_terms: int):
        self.sizes = np.frombuffer(segment["sizes"], np.int32).astype(np.int64)
        self.terms = np.frombuffer(segment["terms"], np.uint64)
        self.rows = np.frombuffer(segment["rows"], np.int32)
        self.height = segment["height"]
        self.masks = np.frombuffer(segment["masks"], np.uint8)
        self.best = np.frombuffer(segment["best"], np.uint8)
        self.times = np.frombuffer(segment["times"], np.int32)
        self.below = np.cumsum(ONES[self.masks], dtype=np.int64) - ONES[self.masks] + 1
        self.totals = n_texts, n_terms

    def lookup(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the terms the segment holds, and the rows of those."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        held = self.terms[at] == terms
        return held, self.rows[at[held]]

    def values(self, cells: np.ndarray, level: np.ndarray, column: np.ndarray) -> np.ndarray:
        """The largest impact in each cell, exact for single points."""
        out = np.empty(len(cells), np.int64)
        leaf = level == self.height
        out[~leaf] = self.best[cells[~leaf]].astype(np.int64) * STEP
        times = self.times[cells[leaf] - len(self.masks)].astype(np.int64)
        out[leaf] = impacts(times, self.sizes[column[leaf]], *self.totals)
        return out


@dataclass
class Ranges:
    """Ranges of documents with what each query could find there at most.

    ``n`` of the cells (``cell``, ``row``, ``weight``) in turn belong to each range.
    """

    query: np.ndarray
    level: np.ndarray
    column: np.ndarray
    bound: np.ndarray
    n: np.ndarray
    cell: np.ndarray
    row: np.ndarray
    weight: np.ndarray

    def where(self, chosen: np.ndarray) -> Ranges:
        cells = np.repeat(chosen, self.n)
        return Ranges(*(getattr(self, c)[chosen] for c in ("query", "level", "column", "bound", "n")),
                      *(getattr(self, c)[cells] for c in ("cell", "row", "weight")))

    def __add__(self, other: Ranges) -> Ranges:
        return Ranges(*(np.concatenate([a, b]) for a, b in zip(vars(self).values(), vars(other).values())))


def halve(grid: Grid, ranges: Ranges, half: int) -> Ranges:
    """The first or second half of each range, where any of its terms occurs."""
    owner = np.repeat(np.arange(len(ranges.n)), ranges.n)
    level = ranges.level[owner]
    quarter = 2 * ((ranges.row >> (grid.height - 1 - level)) & 1) + half
    mask = grid.masks[ranges.cell]
    held = (mask >> quarter) & 1 == 1
    owner, level, mask, quarter = owner[held], level[held], mask[held], quarter[held]
    cell = grid.below[ranges.cell[held]] + ONES[mask & ((1 << quarter) - 1)]
    column, weight = 2 * ranges.column + half, ranges.weight[held]
    n = np.bincount(owner, minlength=len(ranges.n))
    worth = weight * grid.values(cell, level + 1, column[owner])
    some = n > 0
    bound = np.add.reduceat(worth, (np.cumsum(n) - n)[some]) if len(worth) else worth
    return Ranges(ranges.query[some], ranges.level[some] + 1, column[some], bound, n[some],
                  cell, ranges.row[held], weight)


def _rank(query: np.ndarray, score: np.ndarray) -> np.ndarray:
    """The place of each score among those of its query, the highest first."""
    order = np.lexsort((-score, query))
    own = query[order]
    first = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.empty(0, np.int64)
    rank = np.empty(len(own), np.int64)
    rank[order] = np.arange(len(own)) - np.repeat(first, np.diff(first, append=len(own)))
    return rank


def descend(grid: Grid, query: np.ndarray, terms: np.ndarray, weights: np.ndarray, least: np.ndarray,
            most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents that may be among the ``most`` best: (query, score, document).

    ``query`` is ascending, with a term and weight each; ``least`` has the score
    that each query must reach and is raised on the way.  The rows of a query's
    terms descend together.  Ranges with the highest bounds go first, in
    waves of growing size, and those below the score to reach are dropped.
    """
    held, row = grid.lookup(terms)
    query, weights = query[held], weights[held]
    names, n = np.unique(query, return_counts=True)
    zero = np.zeros(len(names), np.int64)
    open_ = Ranges(names, zero, zero, np.full(len(names), np.iinfo(np.int64).max), n,
                   np.zeros(len(row), np.int64), row, weights)
    found = [np.empty((3, 0), np.int64)]
    wave = 16
    while len(open_.query):
        first = _rank(open_.query, open_.bound) < wave
        turn, rest = open_.where(first), open_.where(~first)
        for half in (0, 1):
            new = halve(grid, turn, half)
            done = new.level == grid.height
            found.append(np.stack([new.query[done], new.bound[done], new.column[done]]))
            rest += new.where(~done)
        every = np.concatenate(found, axis=1)
        every = every[:, (every[1] >= least[every[0]]) & (every[1] > 0)]
        last = _rank(every[0], every[1]) == most - 1
        least[every[0][last]] = every[1][last]
        found = [every[:, every[1] >= least[every[0]]]]
        open_ = rest.where((rest.bound >= least[rest.query]) & (rest.bound > 0))
        wave *= 2
    return tuple(found[0])


def query_terms(items: DataFrame, item_id: str, item_text: str) -> DataFrame:
    """Each item's distinct terms as hashes: (item, number, terms)."""
    kind = items.schema[item_id].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                words = split_words(data, offsets, ALNUM, fold_case=True)
                own = [np.unique(words.keys[a:b]).view(np.int64) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
                yield pa.RecordBatch.from_arrays([rows.column("item"), pa.array(own, pa.list_(pa.int64()))],
                                                 ["item", "terms"])

    named = items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text"))
    return stored(named.mapInArrow(split, f"item {kind}, terms array<long>").where(F.size("terms") > 0)
                  .withColumn("number", F.monotonically_increasing_id()), "query-terms")


def blocks(queries: DataFrame) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Queries in blocks of bounded size: (item and number, query of each term, terms)."""
    names, terms, size = [], [], 0
    for row in queries.select("item", "number", "terms").toLocalIterator():
        if names and size + len(row["terms"]) > BLOCK_TERMS:
            yield names, np.repeat(np.arange(len(terms)), list(map(len, terms))), np.concatenate(terms)
            names, terms, size = [], [], 0
        names.append((row["item"], row["number"]))
        terms.append(np.array(row["terms"], np.int64).view(np.uint64))
        size += len(row["terms"])
    if names:
        yield names, np.repeat(np.arange(len(terms)), list(map(len, terms))), np.concatenate(terms)


def texts_with(index: LexicalIndex, wanted: np.ndarray) -> np.ndarray:
    """How many texts hold each of the wanted terms, which are ascending."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for terms, texts in zip(batch.column("terms"), batch.column("texts")):
                terms, texts = np.frombuffer(terms.as_buffer(), np.uint64), np.frombuffer(texts.as_buffer(), np.int32)
                at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
                total += np.where(terms[at] == wanted, texts[at], 0)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "n"])

    out = np.zeros(len(wanted), np.int64)
    for place, n in index.segments.select("terms", "texts").mapInArrow(count, "place long, n long").groupBy(
            "place").agg(F.sum("n")).toLocalIterator():
        out[place] = n
    return out


def search(index: LexicalIndex, items: DataFrame, most: int = 50, item_id: str = "item_id",
           item_text: str = "text") -> DataFrame:
    """The ``most`` highest-scoring documents of each item: (item, rank, id, score).

    A document's score sums the weighted impacts of the item's distinct terms.
    Only scores above 0 count; equal scores go by ascending id, null last.
    Items are searched in blocks of bounded size.  Every task keeps the best
    of its segments, and the score that they reach cuts the later ones short.
    Items without terms find nothing; each row of a repeated item is ranked.
    """
    kind = index.segments.schema["ids"].dataType.elementType.simpleString()
    item_kind = items.schema[item_id].dataType.simpleString()
    columns = f"item {item_kind}, number long, id {kind}, score long"
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    arrow = to_arrow_schema(StructType.fromDDL(columns))
    totals = index.n_texts, index.n_terms

    def answer(names: list, query: np.ndarray, terms: np.ndarray) -> DataFrame:
        distinct, place = np.unique(terms, return_inverse=True)
        weights = np.array([weight(index.n_texts, n) for n in texts_with(index, distinct).tolist()])[place]
        cuts = np.searchsorted(query, np.unique(query[::GROUP_TERMS])).tolist() + [len(query)]
        asked = index.segments.sparkSession.sparkContext.broadcast((names, query, terms, weights, cuts))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, query, terms, weights, cuts = asked.value
            least = np.zeros(len(names), np.int64)
            top: dict[int, list] = {}
            for batch in batches:
                for number in range(batch.num_rows):
                    segment = batch.slice(number, 1).to_pylist()[0]
                    grid = Grid(segment, *totals)
                    for a, b in zip(cuts[:-1], cuts[1:]):
                        for q, score, text in zip(*(x.tolist() for x in descend(
                                grid, query[a:b], terms[a:b], weights[a:b], least, most))):
                            own = segment["ids"][text]
                            top.setdefault(q, []).append((-score, own is None, own))
                    for q, own in top.items():
                        if len(own) > most:
                            own.sort()
                            del own[most:]
                            least[q] = -own[-1][0]
            for q, own in top.items():
                yield pa.RecordBatch.from_pydict({
                    "item": [names[q][0]] * len(own), "number": [names[q][1]] * len(own),
                    "id": [x[2] for x in own], "score": [-x[0] for x in own]}, schema=arrow)

        return stored(index.segments.mapInArrow(run, columns), "search-results")

    queries = query_terms(items, item_id, item_text)
    found = index.segments.sparkSession.createDataFrame([], columns)
    for block in blocks(queries):
        found = found.unionByName(answer(*block))
    discard(queries)
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.col("id").isNull(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "item", "rank", "id", "score")
