"""Interleave sources so that every stretch of the mix has the target weights."""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.llm.scratch import stored


#: The schedule and its broadcast table have an entry for each source, up to so many.
MOST_SOURCES = 10_000
#: Blocks of the whole corpus.
BLOCKS = 20_000
#: The entry of the smallest sources where there are more.
SHARED = ("shared",)


def fair_schedule(shares: list[int], blocks: list[int] | None = None,
                  starts: Mapping[int, list[float]] | None = None) -> list[tuple[int, int]]:
    """A Pfair schedule: (source, its block number) for each slot.

    Source i has ``blocks[i]`` blocks and weight w = ``shares[i]`` / sum; by
    default there are as many blocks as shares.  Its j-th block is released at
    floor(j / w) and due at ceil((j + 1) / w); of the released blocks the one
    due first goes next.  Until the first source runs out, each is less than
    one block from its target at any time.  From then on the others share
    the slots by their weights.

    A source whose weight changes is in ``starts``, with the times that take the
    place of j / w for each of its blocks and for the end of the last.
    """
    blocks = shares if blocks is None else blocks
    starts = starts or {}
    period = sum(shares)

    def released(i: int, j: int) -> int:
        return math.floor(starts[i][j]) if i in starts else j * period // shares[i]

    def due(i: int, j: int) -> int:
        return math.ceil(starts[i][j + 1]) if i in starts else -(-(j + 1) * period // shares[i])

    waiting = [(0, i, 0) for i, n in enumerate(blocks) if n]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    slots, now = [], 0
    while waiting or ready:
        if not ready:
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            _, i, j = heapq.heappop(waiting)
            heapq.heappush(ready, (due(i, j), i, j))
        _, i, j = heapq.heappop(ready)
        slots.append((i, j))
        now += 1
        if j + 1 < blocks[i]:
            heapq.heappush(waiting, (released(i, j + 1), i, j + 1))
    return slots


def whole_shares(weights: list[float]) -> list[int]:
    """The weights as whole numbers in exactly the same proportions."""
    exact = [Fraction(w) for w in weights]
    scale = math.lcm(*(w.denominator for w in exact))
    return [int(w * scale) for w in exact]


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
                flatten: float = 0.5, block_bytes: int | None = None,
                cell_bytes: int = 1 << 26, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Give every document its slot in a mix with target source weights.

    Each source is cut into blocks of ``block_bytes`` of text, in an order
    that hashing its ids shuffles.  :func:`fair_schedule` places the blocks by
    their exact weights.  By default the corpus has ``BLOCKS`` blocks, however
    large it is, so the schedule that the driver makes doesn't grow.
    ``weights`` default to each source's bytes to the power ``flatten``;
    sources that they leave out get the smallest weight given.  Beyond
    ``MOST_SOURCES`` Spark mixes the smallest sources first: their documents go
    by when each source, at its own weight, comes to them.  The blocks of that
    mix are scheduled by the weights of the sources that still last in it.

    Returns the id, source, ``block``, ``slot``, ``place`` (bytes of the block
    before the document), ``on_target`` (whether all sources still last at
    that slot) and ``row_hash`` of id and text.  Sorting by slot, place and hash gives the mix; no document is
    dropped or repeated.  Null and empty texts take no bytes; a null source is
    a source; rows that repeat each take their own place.
    """
    spark = docs.sparkSession
    rows = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes"),
        F.xxhash64(id_col, text_col).alias("row_hash")), "mix-rows")
    sizes = stored(rows.groupBy("source").agg(F.sum("bytes").alias("bytes")), "mix-sources")
    many = sizes.count() > MOST_SOURCES
    largest = sizes.orderBy(F.desc("bytes"), "source").limit(MOST_SOURCES - 1) if many else sizes
    totals = {r["source"]: r["bytes"] for r in largest.collect()}
    kind = docs.schema[id_col].dataType.simpleString()
    out = (f"{id_col} {kind}, {source_col} string, block long, slot long, place long, on_target boolean, row_hash long")
    if not totals:
        return spark.createDataFrame([], out)
    given = weights
    if given is None:
        weights = {s: max(b, 1) ** flatten for s, b in totals.items()}
    else:
        weights = {s: given.get(s, min(given.values())) for s in totals}
    small = None
    if many:
        named = F.broadcast(spark.createDataFrame([(s,) for s in totals], "of string"))
        small = sizes.join(named, F.col("source").eqNullSafe(F.col("of")), "left_anti")
        weight = F.pow(F.greatest("bytes", F.lit(1)), F.lit(flatten))
        if given is not None:
            asked = spark.createDataFrame([(s, float(w)) for s, w in given.items()], "of string, weight double")
            small = small.join(asked, F.col("source").eqNullSafe(F.col("of")), "left")
            weight = F.coalesce("weight", F.lit(float(min(given.values()))))
        small = small.select(F.col("source").alias("of"), "bytes", weight.alias("weight"))
        totals[SHARED], weights[SHARED] = small.agg(F.sum("bytes"), F.sum("weight")).first()
    names = list(totals)
    block_bytes = block_bytes or max(1, sum(totals.values()) // BLOCKS)
    n_cells = {s: -(-b // cell_bytes) or 1 for s, b in totals.items()}
    entries = F.broadcast(spark.createDataFrame(
        [(s, i, n_cells[s]) for i, s in enumerate(names) if s != SHARED], "of string, entry int, cells int"))
    cells = rows.join(entries, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "source", "bytes", "row_hash", "entry", F.pmod("row_hash", "cells").cast("int").alias("cell"), F.lit(0.0).alias("time"))
    if many:
        # A slot is the time in which all sources together get one block.
        pace = sum(weights.values()) / block_bytes
        mixed = _by_time(rows, small, pace, max(n_cells[SHARED], int(spark.conf.get("spark.sql.shuffle.partitions"))))
        cells = cells.unionByName(mixed.withColumn("entry", F.lit(names.index(SHARED))))
    placed = _with_bytes_before(stored(cells, "mix-cells")).withColumn("block", F.floor(F.col("at") / block_bytes))

    n_blocks = [totals[s] // block_bytes + 1 for s in names]
    starts, lasting = {}, {}
    if many:
        shared = names.index(SHARED)
        own = stored(placed.where(F.col("entry") == shared).groupBy("source", "block").agg(F.min("time").alias("time")), "mix-starts")
        first = dict(own.groupBy("block").agg(F.min("time")).toArrow().to_pandas().itertuples(index=False))
        times = [0.0]
        for block in range(1, n_blocks[shared]):
            times.append(first.get(block, times[-1]))
        end = small.agg(F.max(F.col("bytes") / F.col("weight"))).first()[0] * pace
        starts[shared] = [*times, max(end, times[-1])]
        lasting[shared] = own.groupBy("source").agg(F.max("block").alias("last")).agg(F.min("last")).first()[0]
    slots: list[list[int]] = [[] for _ in names]
    for slot, (i, _) in enumerate(fair_schedule(whole_shares([weights[s] for s in names]), n_blocks, starts)):
        slots[i].append(slot)
    last = min(own[lasting.get(i, -1)] for i, own in enumerate(slots))
    plan = F.broadcast(spark.createDataFrame(list(enumerate(slots)), "entry int, slots array<int>"))
    return (placed.join(plan, "entry")
            .withColumn("slot", F.get("slots", F.col("block").cast("int")).cast("long"))
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "block", "slot",
                    (F.col("at") % block_bytes).alias("place"), (F.col("slot") <= last).alias("on_target"), "row_hash"))


def _by_time(rows: DataFrame, sources: DataFrame, pace: float, n_cells: int) -> DataFrame:
    """The rows of ``sources`` in cells by ``time``: the bytes of their source before them, by its weight, times ``pace``."""
    before = Window.partitionBy("source").orderBy("row_hash", "id").rowsBetween(Window.unboundedPreceding, -1)
    own = rows.join(sources.select("of", "weight"), F.col("source").eqNullSafe(F.col("of")))
    time = F.coalesce(F.sum("bytes").over(before), F.lit(0)) / F.col("weight") * pace
    return (own.select("id", "source", "bytes", "row_hash", time.alias("time"))
            .repartitionByRange(n_cells, "time", "row_hash").withColumn("cell", F.spark_partition_id()))


def _with_bytes_before(cells: DataFrame) -> DataFrame:
    """The rows with ``at``, the bytes of their entry before them, summed in its cells of bounded size and then over them."""
    before = Window.partitionBy("entry").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    firsts = cells.groupBy("entry", "cell").agg(F.sum("bytes").alias("n")).select(
        "entry", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    earlier = (Window.partitionBy("entry", "cell").orderBy("time", "row_hash", "id")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (cells.withColumn("earlier", F.sum("bytes").over(earlier)).join(firsts, ["entry", "cell"])
            .withColumn("at", F.col("first") + F.coalesce("earlier", F.lit(0))))


def in_mixed_order(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The same documents and columns, sorted as :func:`mix_sources` places them."""
    placed = (mix_sources(docs, id_col=id_col, text_col=text_col, **settings)
              .select(F.col("row_hash").alias("_hash"), F.struct("slot", "place").alias("_at"))
              .groupBy("_hash").agg(F.min("_at").alias("_at")))
    whole = docs.select(F.struct(*docs.columns).alias("_doc"), F.xxhash64(id_col, text_col).alias("_key"))
    return (whole.join(placed, F.col("_key") == F.col("_hash"))
            .orderBy("_at.slot", "_at.place", "_hash").select("_doc.*"))
