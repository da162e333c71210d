"""Exact Jaccard join of documents on word shingles through a token-group matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.llm.components import connected
from lexigraph.llm.scratch import discard, stored
from lexigraph.llm.words import NOT_WHITE, mix, shingles, slices, split_words
from lexigraph.session import ship_package

#: Cells of the frequency sketch, one byte each.
CELL_BITS = 24
#: Tokens whose repeats are counted together before Spark adds them up.
COUNT_TOKENS = 1 << 21
#: Frequency level from which a token's documents are first met in several parts.
HOT_LEVEL = 11
#: Texts to read again, up to which their hashed ids (8 bytes each) are broadcast.
MOST_BROADCAST_IDS = 1_000_000
#: Members of a group, and sets that visit it, which one task compares.
PART_SETS = 250


def text_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle keys, ascending."""
    keys, bounds = shingles(split_words(data, offsets, NOT_WHITE, fold_case=True), size)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = np.sort(keys[a:b])
        yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def _set_key(own: np.ndarray) -> int:
    return int(mix(own).sum(dtype=np.uint64).astype(np.int64)) if len(own) else 0


def frequency_levels(texts: DataFrame, size: int) -> np.ndarray:
    """How common shingles are: log2 of their repeats, by cell of their key.

    All texts are counted, in groups of some million shingles, each of which
    passes on those it meets twice or more.  The driver gets the commonest
    eighth of the cells at most.  The levels only order shingles, so their
    errors change no result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def repeated() -> pa.RecordBatch:
            keys = np.sort(np.concatenate(held))
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            times = np.diff(first, append=len(keys))
            many = times >= 2
            cells = (keys[first[many]] >> np.uint64(64 - CELL_BITS)).astype(np.int32)
            return pa.RecordBatch.from_arrays([pa.array(cells), pa.array(times[many])], ["cell", "n"])

        for batch in batches:
            for _, data, offsets in slices(batch, "text", 1 << 22):
                held += text_sets(data, offsets, size)
                n = sum(map(len, held))
                if n >= COUNT_TOKENS:
                    yield repeated()
                    held = []
        if held:
            yield repeated()

    cells = stored(texts.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(
        F.floor(F.log2(F.sum("n"))).cast("int").alias("level")).where(F.col("level") >= 3), "token-levels")
    room, least = (1 << CELL_BITS) // 8, 63
    for level, n in sorted(((r["level"], r["count"]) for r in cells.groupBy("level").count().collect()),
                           reverse=True):
        room -= n
        if room < 0:
            break
        least = level
    levels = np.zeros(1 << CELL_BITS, np.uint8)
    for batch in cells.where(F.col("level") >= least).toArrow().to_batches():
        levels[batch.column("cell").to_numpy()] = batch.column("level").to_numpy()
    return levels


def prefix_entries(texts: DataFrame, levels, size: int, percent: int) -> DataFrame:
    """Sets and their rare shingles: (set, n, id) and (set, n, token, place).

    Two sets of at least ``percent`` similarity share a shingle among the
    first n - ceil(percent n / 100) + 1 of each in any fixed order.  The order
    here puts common shingles last.  A set that a task meets again is entered
    once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        level = levels.value
        for batch in batches:
            for rows, data, offsets in slices(batch, "text", 1 << 22):
                keys, sizes, prefixes = [], [], []
                for own in text_sets(data, offsets, size):
                    key = _set_key(own)
                    keys.append(key)
                    sizes.append(len(own))
                    if len(own) and key not in seen:
                        seen.add(key)
                        rank = np.sort((level[own >> np.uint64(64 - CELL_BITS)].astype(np.uint64) << np.uint64(58))
                                       | (own >> np.uint64(6)))
                        prefixes.append(rank[:len(own) + 1 + (-percent * len(own) // 100)].astype(np.int64))
                    else:
                        prefixes.append(None)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int32()),
                     pa.array(prefixes, pa.list_(pa.int64()))], ["id", "set", "n", "prefix"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, set long, n int, prefix array<long>")


def _may_link(percent: int, *sides: str):
    """Whether two sets can be similar whose first common token has these places."""
    a, b = sides
    rest = F.least(F.col(f"{a}n") - F.col(f"{a}place"), F.col(f"{b}n") - F.col(f"{b}place"))
    return (100 + percent) * rest >= percent * (F.col(f"{a}n") + F.col(f"{b}n"))


def token_sets(wanted: DataFrame, sets: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The wanted sets in full: (set, tokens).

    One text of each set is read again, found by a hash of its id.
    """
    ids = stored(sets.join(wanted, "set").groupBy("set").agg(F.min(F.xxhash64("id")).alias("of")).select("of"), "join-ids")
    small = ids.count() <= MOST_BROADCAST_IDS
    chosen = texts.withColumn("of", F.xxhash64("id")).join(F.broadcast(ids) if small else ids, "of", "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch, "text", 1 << 22):
                own = list(text_sets(data, offsets, size))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_key(x) for x in own], pa.int64()),
                     pa.array([x.view(np.int64) for x in own], pa.list_(pa.int64()))], ["set", "tokens"])

    # Ids that repeat can give a set twice; that only repeats a comparison.
    out = stored(chosen.select("text").mapInArrow(run, "set long, tokens array<long>"), "join-sets")
    discard(ids)
    return out


def verify(pairs: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose exact similarity reaches ``percent``."""
    tokens = token_sets(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct(), sets, texts, size)
    left = tokens.select(F.col("set").alias("a"), F.col("tokens").alias("x"))
    right = tokens.select(F.col("set").alias("b"), F.col("tokens").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    links = stored(pairs.join(right, "b").join(left, "a")
                   .where((100 + percent) * shared >= percent * (F.size("x") + F.size("y")))
                   .select("a", "b").distinct(), "join-links")
    discard(tokens)
    return links


def _lists(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A column of token lists as one array and each list's length."""
    column = table.column("tokens")
    flat = [chunk.flatten().to_numpy() for chunk in column.chunks]
    return np.concatenate([np.empty(0, np.int64), *flat]), np.diff(
        np.cumsum([0, *(n for chunk in column.chunks for n in chunk.value_lengths().to_pylist())]))


def open_groups(opened: DataFrame, members: DataFrame, sets: DataFrame, texts: DataFrame,
                size: int, percent: int) -> DataFrame:
    """A link (a, b) for each set of one group that the other group has a similar set for.

    ``opened`` has pairs of groups (g1, g2) and ``members`` their sets.  The
    sets of the smaller group visit the larger one, which lists its members by
    token, so that a visit counts all overlaps at once and no pair is written
    out.  Both sides come in parts of bounded size.
    """
    tokens = token_sets(members.join(opened.select(F.explode(F.array("g1", "g2")).alias("group")).distinct(), "group")
                        .select("set").distinct(), sets, texts, size)
    counts = members.groupBy("group").count()
    pairs = (opened.join(counts.toDF("g1", "n1"), "g1").join(counts.toDF("g2", "n2"), "g2"))
    larger = F.col("n1") >= F.col("n2")
    pairs = pairs.select(F.when(larger, F.col("g1")).otherwise(F.col("g2")).alias("host"),
                         F.when(larger, F.col("g2")).otherwise(F.col("g1")).alias("group"),
                         F.ceil(F.greatest("n1", "n2") / PART_SETS).cast("int").alias("parts"),
                         F.least("n1", "n2").alias("n"))
    hosts = pairs.groupBy("host", "parts").agg(F.ceil(F.sum("n") / PART_SETS).cast("int").alias("turns"))
    parts = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    at_home = (hosts.join(members.withColumnRenamed("group", "host"), "host")
               .select("host", F.pmod(F.xxhash64("set"), "parts").cast("int").alias("part"), parts("turns").alias("turn"), "set"))
    visits = (pairs.join(hosts.select("host", "turns"), "host").join(members, "group")
              .select("host", parts("parts").alias("part"), F.pmod(F.xxhash64("set"), "turns").cast("int").alias("turn"), "set"))

    def meet(key: tuple[pa.Scalar, ...], home: pa.Table, guests: pa.Table) -> pa.Table:
        values, sizes = _lists(home)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], np.repeat(np.arange(len(sizes)), sizes)[order]
        wanted, lengths = _lists(guests)
        low, high = np.searchsorted(values, wanted, "left"), np.searchsorted(values, wanted, "right")
        links, end = [], np.cumsum(lengths)
        for guest, (a, b) in enumerate(zip((end - lengths).tolist(), end.tolist())):
            n = high[a:b] - low[a:b]
            places = np.arange(n.sum()) + np.repeat(low[a:b] - (np.cumsum(n) - n), n)
            shared = np.bincount(owner[places], minlength=len(sizes))
            similar = np.flatnonzero((100 + percent) * shared >= percent * (sizes + b - a))
            if len(similar):
                links.append((guest, similar[0]))
        guest, host = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": guests.column("set").take(pa.array(guest)), "b": home.column("set").take(pa.array(host))})

    key = ["host", "part", "turn"]
    # New names for the columns tell the two sides apart.
    home, guests = (side.join(tokens, "set").select(*key, "set", "tokens").toDF(*key, "set", "tokens").groupBy(*key)
                    for side in (at_home, visits))
    links = stored(home.cogroup(guests).applyInArrow(meet, "a long, b long"), "join-links")
    discard(tokens)
    return links


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Group documents that links of at least ``percent`` similarity connect.

    Similarity is the Jaccard index of the sets of distinct runs of ``size``
    words (white space separates words, A-Z count as a-z).  The join is exact:

    1. Each distinct set enters its rare tokens (:func:`prefix_entries`).
    2. Under each token, the set with the fewest rarer tokens is the centre.
       Verified links to centres form groups of similar documents.
    3. The token-group matrix has the union of each group's tokens, with the
       largest overlap that its members could still reach.  Groups whose
       bounds allow a link are opened, and the sets of one visit the other.

    Returns the id, ``n_shingles`` and ``component_id``, the smallest id that
    links reach.  Shorter texts are one run; null, empty and blank texts have
    none and stay alone, as do their null ids.  Repeated rows are linked.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    levels = spark.sparkContext.broadcast(frequency_levels(texts, size))
    entered = stored(prefix_entries(texts, levels, size, percent), "join-entries")
    sets = stored(entered.select("id", "set", "n"), "join-ids")

    # Centres; the sets of a very common token meet in parts first.
    level = F.shiftrightunsigned("token", 58)
    part = F.when(level >= HOT_LEVEL, F.pmod("set", F.pow(F.lit(2), level - HOT_LEVEL + 1).cast("long"))
                  ).otherwise(0)
    rows = entered.select("set", "n", F.posexplode("prefix").alias("place", "token")).withColumn("part", part)
    under = Window.partitionBy("token", "part").orderBy("place", "set")
    rows = stored(
        rows.select("*", F.lead("set").over(under).isNotNull().alias("more"),
                    *[F.first(c).over(under).alias(f"c_{c}") for c in ("set", "n", "place")])
        .where((level >= HOT_LEVEL) | F.col("more") | (F.col("set") != F.col("c_set"))), "join-tokens")
    discard(entered)
    top = Window.partitionBy("token").orderBy("place", "set")
    centres = (rows.where((level >= HOT_LEVEL) & (F.col("set") == F.col("c_set")))
               .select("token", "set", "n", "place",
                       *[F.first(c).over(top).alias(f"c_{c}") for c in ("set", "n", "place")]))
    # Each set is compared with the centre that it meets under most tokens.
    tried = stored(
        rows.select("set", "n", "place", "c_set", "c_n", "c_place")
        .union(centres.select("set", "n", "place", "c_set", "c_n", "c_place"))
        .where((F.col("set") != F.col("c_set")) & _may_link(percent, "", "c_"))
        .groupBy("set", "c_set").count().groupBy("set").agg(F.max(F.struct("count", "c_set")).alias("best"))
        .select(F.least("set", "best.c_set").alias("a"), F.greatest("set", "best.c_set").alias("b")).distinct(),
        "join-stars")
    links = verify(tried, sets, texts, size, percent)
    groups = connected(links)

    # The matrix: a group's tokens, each with the members' best remaining overlap.
    members = stored(rows.select("token", "set", "n", "place").distinct()
                     .join(groups.withColumnRenamed("node", "set"), "set", "left")
                     .withColumn("group", F.coalesce("component", "set")).drop("component"), "join-members")
    matrix = members.groupBy("token", "group").agg(
        F.min("n").alias("n"), F.max(F.col("n") - F.col("place")).alias("rest"))
    one = matrix.toDF("token", "g1", "n1", "rest1")
    two = matrix.toDF("token", "g2", "n2", "rest2")
    open_ = one.join(two, "token").where(
        (F.col("g1") < F.col("g2"))
        & ((100 + percent) * F.least("rest1", "rest2") >= percent * (F.col("n1") + F.col("n2")))
    ).select("g1", "g2")
    discard(rows)
    opened = stored(open_.distinct(), "join-opened")
    more = open_groups(opened, stored(members.select("set", "group").distinct(), "join-groups"), sets, texts, size, percent)
    discard(members)
    merged = connected(links.union(more)).withColumnRenamed("node", "set")

    labelled = sets.join(merged, "set", "left").withColumn("component", F.coalesce("component", "set"))
    smallest = labelled.where("n > 0").groupBy("component").agg(F.min("id").alias("least"))
    out = stored(labelled.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id")), "join-groups")
    discard(sets)
    return out
