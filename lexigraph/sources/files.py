"""Readers of raw corpus files: one file per class, or one folder per class.

Both read bytes with the ``binaryFile`` source and decode them in Spark,
since the text source cannot decode Latin-1.  Document ids come from an
exact rank over (path, line), so rereading the same files gives the same
ids and no id depends on partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators.ranking import ordered_rank
from lexigraph.sources.ingest import LINE_WS


def read_class_files(spark: SparkSession, files: Mapping[str, str],
                     encoding: str = "ISO-8859-1") -> DataFrame:
    """``(doc_id, text, label, file_path, line_no)``: one document per line.

    ``files`` maps a label to a file (or glob).  Lines are decoded, stripped
    of outer whitespace, and blank lines dropped; repeated lines stay.
    """
    parts = []
    for label, path in files.items():
        raw = spark.read.format("binaryFile").load(path)
        parts.append(raw.select(F.col("path").alias("file_path"),
                                F.decode("content", encoding).alias("body"),
                                F.lit(label).alias("label")))
    docs = parts[0]
    for p in parts[1:]:
        docs = docs.unionByName(p)
    lines = (docs.select("file_path", "label",
                         F.posexplode(F.split("body", "\n")).alias("i", "line"))
             .select("file_path", "label", (F.col("i") + 1).cast("int").alias("line_no"),
                     F.regexp_replace("line", f"^{LINE_WS}+|{LINE_WS}+$", "").alias("text"))
             .filter(F.col("text") != ""))
    ranked = ordered_rank(lines, ["file_path", "line_no"])
    return ranked.select((F.col("rank") - 1).alias("doc_id"), "text", "label", "file_path",
                         "line_no")


def read_class_folders(spark: SparkSession, root: str, categories: Sequence[str] | None = None,
                       subset: str = "all", encoding: str = "ISO-8859-1") -> DataFrame:
    """``(doc_id, text, label, split, file_path)`` from ``root/<subset>/<label>/<file>``.

    ``subset`` is 'train', 'test' or 'all'; ``categories`` restricts labels.
    Both become path globs, so unselected folders are never listed.
    """
    if subset not in ("all", "train", "test"):
        raise ValueError(f"subset must be 'all', 'train' or 'test', not {subset!r}")
    sub = "{train,test}" if subset == "all" else subset
    cats = "*" if not categories else "{" + ",".join(categories) + "}"
    raw = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/{sub}/{cats}/*")
    docs = raw.select(F.col("path").alias("file_path"),
                      F.decode("content", encoding).alias("text"),
                      F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1).alias("label"),
                      F.regexp_extract("path", r"/([^/]+)/[^/]+/[^/]+$", 1).alias("split"))
    ranked = ordered_rank(docs, ["file_path"])
    return ranked.select((F.col("rank") - 1).alias("doc_id"), "text", "label", "split",
                         "file_path")
