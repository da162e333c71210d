"""Drop lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.scratch import row_key

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LINE_WHITE = " \t\n\x0b\x0c\r"


def line_keys(text: Column) -> Column:
    """The comparison key of each line: A-Z lower-cased, outer white space off."""
    lines = F.split(F.translate(text, UPPER, UPPER.lower()), "\n", -1)
    return F.transform(lines, lambda line: F.btrim(line, F.lit(LINE_WHITE)))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every line whose key occurs in at least ``min_docs`` documents.

    Lines are exploded to 96-bit hashes of their keys and counted once per
    document.  The places of frequent lines go back to their document, which
    keeps its other lines in order.  Keys under ``min_chars`` code points are
    never dropped.

    Returns the id, ``kept_text``, ``n_lines`` (before) and ``n_dropped``.  A
    null text counts as one empty line.  Every row counts as a document, also
    one whose id or text repeats or is null; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    keyed = docs.select("*", *row_key("_id", "_text"))
    hashes = F.transform(line_keys(F.col("_text")), lambda key: F.when(
        F.char_length(key) >= min_chars, F.struct(F.xxhash64(key).alias("a"), F.hash(key).alias("b"))))

    frequent = (docs.select(F.explode(F.array_distinct(hashes)).alias("line"))
                .where("line is not null").groupBy("line.a", "line.b")
                .agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).select("a", "b"))
    places = (keyed.select("_key", "_key2", F.posexplode(hashes).alias("place", "line"))
              .where("line is not null").select("_key", "_key2", "place", "line.a", "line.b"))
    dropped = (places.join(frequent, ["a", "b"]).groupBy("_key", "_key2")
               .agg(F.collect_set("place").alias("dropped")))

    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    joined = (keyed.select("_id", "_key", "_key2", F.split("_text", "\n", -1).alias("lines"))
              .join(dropped, ["_key", "_key2"], "left"))
    return joined.select(
        F.col("_id").alias(id_col),
        F.array_join(F.when(F.col("dropped").isNull(), F.col("lines"))
                     .otherwise(F.transform(kept, lambda at: F.get("lines", at))), "\n").alias("kept_text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
