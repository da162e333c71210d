"""Assign indivisible groups of documents to shards of nearly equal bytes."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.llm.scratch import stored
from lexigraph.session import ship_package


def difference(loads: np.ndarray) -> np.ndarray:
    """Karmarkar-Karp differencing of partial partitions.

    ``loads`` has a row for each partial partition with its load per part.
    The two partitions of the largest spread are combined again and again, the
    heaviest parts of one with the lightest of the other.  Returns, for each
    row, the final part of each of its parts.
    """
    n, k = loads.shape
    work = np.concatenate([loads, np.zeros((max(n - 1, 0), k), loads.dtype)])
    order = np.argsort(-work[:n], axis=1, kind="stable")
    work[:n] = np.take_along_axis(work[:n], order, 1)
    heap = [(-int(row[0] - row[-1]), i) for i, row in enumerate(work[:n])]
    heapq.heapify(heap)
    children = []
    for new in range(n, 2 * n - 1):
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        total = work[a] + work[b][::-1]
        rank = np.argsort(-total, kind="stable")
        work[new] = total[rank]
        children.append((a, b, rank))
        heapq.heappush(heap, (-int(work[new][0] - work[new][-1]), new))
    part = np.zeros((len(work), k), np.int32)  # of each place, heaviest first
    if n:
        part[-1] = np.arange(k)
    for new in range(2 * n - 2, n - 1, -1):
        a, b, rank = children[new - n]
        own = np.empty(k, np.int32)
        own[rank] = part[new]
        part[a], part[b] = own, own[::-1]
    out = np.empty((n, k), np.int32)
    np.put_along_axis(out, order, part[:n], 1)
    return out


def _split_cells(n_shards: int):
    """Groups of one cell to local parts, with the cell's loads."""
    def split(table: pa.Table) -> pa.Table:
        table = table.sort_by([("bytes", "descending"), ("key", "ascending"), ("key2", "ascending")])
        size = table["bytes"].to_numpy()
        loads = np.zeros((len(size), n_shards), np.int64)
        loads[:, 0] = size
        part = difference(loads)[:, 0]
        return table.append_column("part", pa.array(part, pa.int32()))
    return split


def _merge_cells(table: pa.Table) -> pa.Table:
    """Partial partitions of one bundle to a common one."""
    table = table.sort_by([("cell", "ascending")])
    loads = np.array(table["loads"].to_pylist(), np.int64).reshape(len(table), -1)
    return pa.table({"cell": table["cell"], "bundle": table["bundle"],
                     "parts": pa.array(difference(loads).tolist(), pa.list_(pa.int32()))})


def balanced_groups(groups: DataFrame, n_shards: int, cell_groups: int = 20_000,
                    bundle: int = 1000) -> DataFrame:
    """Place groups (key, key2, bytes) on shards: the same columns and ``shard``.

    Each cell of about ``cell_groups`` groups is differenced in its own task.
    The cells' partial partitions are differenced in turn, ``bundle`` at a
    time, level by level until one is left, so no task or driver holds more.
    """
    spark = groups.sparkSession
    cells = max(1, -(-groups.count() // cell_groups))
    placed = stored(
        groups.withColumn("cell", F.pmod("key", F.lit(cells)))
        .groupBy("cell").applyInArrow(_split_cells(n_shards),
                                      "key long, key2 int, bytes long, cell long, part int"), "shard-cells")
    loads = F.array(*[F.sum(F.when(F.col("part") == p, F.col("bytes")).otherwise(0))
                      for p in range(n_shards)]).alias("loads")
    level = placed.groupBy("cell").agg(loads)
    paths = None  # cell of the lowest level -> cell of this level and its parts there
    while True:
        merged = stored(level.withColumn("bundle", F.floor(F.col("cell") / bundle))
                        .groupBy("bundle").applyInArrow(
                            _merge_cells, "cell long, bundle long, parts array<int>"), "shard-merge")
        if paths is None:
            paths = merged.select("cell", F.col("bundle").alias("top"), "parts")
        else:
            up = merged.select(F.col("cell").alias("top"), "bundle", F.col("parts").alias("up"))
            paths = paths.join(up, "top").select(
                "cell", F.col("bundle").alias("top"),
                F.transform("parts", lambda p: F.get("up", p)).alias("parts"))
        cells = -(-cells // bundle)
        if cells == 1:
            break
        level = (level.join(merged, "cell")
                 .select("bundle", F.arrays_zip("parts", "loads").alias("z"))
                 .select("bundle", F.inline("z"))
                 .groupBy(F.col("bundle").alias("cell"), "parts").agg(F.sum("loads").alias("load"))
                 .groupBy("cell").agg(F.transform(F.sort_array(F.collect_list(F.struct("parts", "load"))),
                                                  lambda x: x["load"]).alias("loads")))
    return placed.join(paths, "cell").select(
        "key", "key2", "bytes", F.get("parts", F.col("part")).alias("shard"))


def shard_documents(docs: DataFrame, n_shards: int = 40, overhead: int = 16,
                    cell_rows: int = 100_000, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Put documents on ``n_shards`` shards of nearly equal bytes.

    Equal texts are an indivisible group and share a shard; a document weighs
    its UTF-8 bytes plus ``overhead``.  No shard exceeds the mean by more than
    about the largest group allows.

    Returns the id, ``size``, ``text_crc32``, ``shard`` and ``slot``, a gapless
    number from 0 within the shard.  A null text counts as empty.  Repeated
    rows and null ids each take a slot of their own; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce(text_col, F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("_id"), (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"), F.hash(text).alias("key2")), "shard-rows")
    groups = rows.groupBy("key", "key2").agg(F.sum("size").alias("bytes"))
    shards = balanced_groups(groups, n_shards).select("key", "key2", "shard")

    # Rows are numbered in cells of bounded size, whatever group they belong to.
    cells = max(1, -(-rows.count() // cell_rows))
    placed = stored(rows.join(shards, ["key", "key2"]).select(
        "_id", "size", "text_crc32", "shard",
        F.pmod(F.xxhash64("_id", "key"), F.lit(cells)).alias("cell")), "shard-placed")
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    first = (placed.groupBy("shard", "cell").agg(F.count("*").alias("n"))
             .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("shard", "cell").orderBy("_id", "text_crc32", "size")
    return (placed.withColumn("rank", F.row_number().over(within)).join(first, ["shard", "cell"])
            .select(F.col("_id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("first") + F.col("rank") - 1).cast("long").alias("slot")))
