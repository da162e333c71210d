"""Token ids in chunked, bit-plane shuffled and compressed files."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexigraph.llm.words import WHITE, slices, span_keys
from lexigraph.session import ship_package

#: ids per block; every plane of a block is compressed alone.
BLOCK_IDS = 1 << 16

FILE_SCHEMA = ("part int, segment int, ids array<{id}>, counts array<int>, bits int, "
               "blocks array<struct<first: int, n: int, planes: array<int>>>, data binary")

SPACES = WHITE.decode()

_IS_WHITE = np.zeros(256, bool)
_IS_WHITE[list(WHITE)] = True
#: 1: ASCII letter, 2: ASCII digit or sign, 0: other; and "|", which special tokens hold.
_KIND = np.array([1 if chr(b).isalpha() else 2 for b in range(128)] + [0] * 128, np.uint8)
_KIND[_IS_WHITE] = 0
_KIND[ord("|")] = 0


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Cut texts before white space that follows other characters, and after
    ASCII letters that a digit or a sign follows.

    Byte-level BPE never merges across such a place, so pieces can be encoded
    alone.  A place after a character that may be a Unicode space is left out.
    """
    white = _IS_WHITE[data]
    cut = white.copy()
    cut[1:] &= ~white[:-1]
    cut[2:] &= data[:-2] != 0xC2
    cut[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    kind = _KIND[data]
    cut[1:] |= (kind[:-1] == 1) & (kind[1:] == 2)
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Encode texts with a byte-level BPE file, each distinct piece of a batch once.

    The first ``most`` pieces met, among them the frequent ones, are kept for
    later batches.
    """

    def __init__(self, path: str, most: int = 200_000):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.most = most
        vocabulary = self.tokenizer.get_vocab()
        #: Bytes of each token; a byte-level vocabulary has one character for each.
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known: dict[int, int] = {}  # piece's hash: its entry
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces, and how many each has.

        Pieces that open with white space and end otherwise are encoded as one
        text, which the tokens' byte lengths cut again; the others go alone.
        """
        plain = np.fromiter((p[0] in SPACES and not p[-1].isspace() for p in pieces), bool, len(pieces))
        alone = [pieces[i] for i in np.flatnonzero(~plain).tolist()]
        joined = [p for p, is_plain in zip(pieces, plain.tolist()) if is_plain]
        whole, *rest = [np.asarray(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(
            ["".join(joined), *alone], add_special_tokens=False)]
        edges = np.cumsum(np.fromiter((len(p.encode()) for p in joined), np.int64, len(joined)))
        cuts = np.searchsorted(np.cumsum(self.lengths[whole]), edges) + 1
        sizes = np.empty(len(pieces), np.int64)
        sizes[plain] = np.diff(cuts, prepend=0)
        sizes[~plain] = [len(ids) for ids in rest]
        ids = np.empty(int(sizes.sum()), np.uint32)
        from_whole = np.repeat(plain, sizes)
        ids[from_whole] = whole
        ids[~from_whole] = np.concatenate(rest) if rest else []
        return ids, sizes

    def encode(self, data: np.ndarray, offsets: np.ndarray,
               end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, each text followed by ``end_id``; and ids per text."""
        starts = piece_starts(data, offsets)
        edges = np.append(starts, len(data))
        code, keys = pd.factorize(span_keys(data, starts, edges[1:]))
        entry = np.fromiter(map(self.known.get, keys.tolist(), repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(entry < 0)
        ids, ends = self.ids, self.ends
        if len(new):
            first = np.empty(len(keys), np.int64)
            first[code[::-1]] = np.arange(len(code))[::-1]
            raw = data.tobytes()
            flat, sizes = self._encode_pieces(
                [raw[a:b].decode() for a, b in zip(edges[first[new]].tolist(), edges[first[new] + 1].tolist())])
            entry[new] = np.arange(len(self.known), len(self.known) + len(new))
            ids = np.concatenate([ids, flat])
            ends = np.concatenate([ends, ends[-1] + np.cumsum(sizes)])
            room = min(len(new), self.most - len(self.known))
            if room > 0:
                self.known.update(zip(keys[new[:room]].tolist(), entry[new[:room]].tolist()))
                self.ends = ends[:len(self.known) + 1]
                self.ids = ids[:self.ends[-1]]
        entry = entry[code]
        size = ends[entry + 1] - ends[entry]
        total = np.concatenate([[0], np.cumsum(size)])
        text_ends = total[np.searchsorted(starts, offsets[1:])]
        out = ids[np.repeat(ends[entry] - total[:-1], size) + np.arange(total[-1])]
        return np.insert(out, text_ends, np.uint32(end_id)), np.diff(text_ends, prepend=0) + 1


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> TextEncoder:
    """The encoder that a Python worker keeps for all its tasks."""
    return TextEncoder(path)


def shuffle_planes(ids: np.ndarray, bits: int) -> list[bytes]:
    """Transpose 32-bit ids into byte planes (``bits`` 8) or bit planes (1)."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if bits == 8:
        return [p.tobytes() for p in planes]
    return [np.packbits(p >> np.uint8(b) & np.uint8(1)).tobytes() for p in planes for b in range(8)]


def join_planes(planes: list[bytes], n: int, bits: int) -> np.ndarray:
    """The ids that :func:`shuffle_planes` was given."""
    parts = [np.frombuffer(p, np.uint8) for p in planes]
    if bits == 1:
        flags = [np.unpackbits(p, count=n) for p in parts]
        parts = [sum(flags[8 * k + b] << np.uint8(b) for b in range(8)) for k in range(4)]
    return np.ascontiguousarray(np.stack(parts, 1)).view("<u4").ravel()


def pack_blocks(ids: np.ndarray, bits: int) -> tuple[list[dict], bytes]:
    """Compress fixed-size blocks of ids; the index has each plane's length."""
    press = zstandard.ZstdCompressor(level=1)
    index, data = [], []
    for first in range(0, len(ids), BLOCK_IDS):
        block = ids[first:first + BLOCK_IDS]
        planes = [press.compress(p) for p in shuffle_planes(block, bits)]
        index.append({"first": first, "n": len(block), "planes": [len(p) for p in planes]})
        data += planes
    return index, b"".join(data)


def unpack_blocks(index: list[dict], data: bytes, bits: int) -> np.ndarray:
    """All ids of a segment."""
    open_ = zstandard.ZstdDecompressor()
    out, at = [], 0
    for block in index:
        planes = []
        for size in block["planes"]:
            planes.append(open_.decompress(data[at:at + size]))
            at += size
        out.append(join_planes(planes, block["n"], bits))
    return np.concatenate(out) if out else np.empty(0, np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, order: list[Column | str] | None = None,
                      end_id: int = 0, bits: int = 8, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode texts in ascending ``order`` (the id by default) into files at ``path``.

    Documents are range-partitioned by the order and encoded where they land.
    A file row is a segment of whole documents: their ids and token counts,
    the index of its fixed-size blocks, and the compressed planes.  Null and
    empty texts give the end id alone; null ids come first; equal rows are
    each written.  ``tokenizer`` is a file that every executor can read.
    """
    from pyspark import TaskContext
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    ship_package(docs.sparkSession)
    schema = StructType.fromDDL(FILE_SCHEMA.format(id=docs.schema[id_col].dataType.simpleString()))
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment = worker_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows, data, offsets in slices(batch, "text", 1 << 21):
                ids, counts = encoder.encode(data, offsets, end_id)
                index, packed = pack_blocks(ids, bits)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "segment": pa.array([segment], pa.int32()),
                    "ids": [rows.column("id").to_pylist()], "counts": [counts.astype(np.int32)],
                    "bits": pa.array([bits], pa.int32()), "blocks": [index], "data": [packed]}, schema=arrow)
                segment += 1

    keys = [F.col(k) if isinstance(k, str) else k for k in order or [id_col]]
    named = [k.alias(f"k{i}") for i, k in enumerate(keys)]
    texts = docs.select(*named, F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ranked = [f"k{i}" for i in range(len(named))]
    texts = texts.repartitionByRange(*ranked).sortWithinPartitions(*ranked, F.xxhash64("text"))
    (texts.select("id", "text").mapInArrow(encode, schema)
     .write.option("compression", "uncompressed").parquet(path))


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id",
                     with_tokens: bool = False) -> DataFrame:
    """Decode token files: a row per document in the files' global order.

    Returns the id, ``start`` (ids before the document), ``n_tokens``,
    ``ids_crc32`` over its little-endian 32-bit ids and, if asked for,
    ``tokens``.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    ship_package(spark)
    files = spark.read.parquet(path)
    kind = files.schema["ids"].dataType.elementType.simpleString()
    out = (f"part int, segment int, id {kind}, start long, n_tokens long, ids_crc32 long"
           + ", tokens array<int>" * with_tokens)
    arrow = to_arrow_schema(StructType.fromDDL(out))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, segment, ids, counts, bits, blocks, data = (c[row].as_py() for c in batch.columns)
                tokens = unpack_blocks(blocks, data, bits)
                ends = np.cumsum(counts, dtype=np.int64)
                starts = ends - counts
                raw = memoryview(tokens.tobytes())
                columns = {
                    "part": [part] * len(ids), "segment": [segment] * len(ids), "id": ids,
                    "start": starts, "n_tokens": np.asarray(counts, np.int64),
                    "ids_crc32": [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts, ends)]}
                if with_tokens:
                    columns["tokens"] = [tokens[a:b].astype(np.int32) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_pydict(columns, schema=arrow)

    sizes = files.select("part", "segment", F.aggregate(
        "counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = lambda *keys: Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before("part")), none).alias("part_first"))
    firsts = sizes.select("part", "segment", F.coalesce(F.sum("n").over(
        Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)),
        none).alias("first")).join(parts, "part")
    return files.mapInArrow(decode, out).join(firsts, ["part", "segment"]).select(
        F.col("id").alias(id_col), (F.col("part_first") + F.col("first") + F.col("start")).alias("start"),
        "n_tokens", "ids_crc32", *["tokens"] * with_tokens)
