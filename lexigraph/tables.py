"""Explicit schemas of the input tables and a loader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "news_posts": T.StructType([
        T.StructField("post_id", T.LongType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("subset", T.StringType()),
        T.StructField("raw_text", T.StringType()),
        T.StructField("posted_at", TS),
        T.StructField("fetched_at", TS),
    ]),
    "review_rows": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("loaded_at", TS),
    ]),
    "polarity_lines": T.StructType([
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line_bytes", T.BinaryType()),
    ]),
    "score_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("sent_at", TS),
        T.StructField("received_at", TS),
    ]),
    "model_runs": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("model_kind", T.StringType()),
        T.StructField("hidden_dim", T.IntegerType()),
        T.StructField("num_heads", T.IntegerType()),
        T.StructField("dropout", T.DoubleType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("max_epochs", T.IntegerType()),
        T.StructField("patience", T.IntegerType()),
        T.StructField("window", T.IntegerType()),
        T.StructField("min_freq", T.IntegerType()),
        T.StructField("min_pmi", T.DoubleType()),
        T.StructField("seed", T.IntegerType()),
        T.StructField("started_at", TS),
    ]),
    "epoch_log": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("logged_at", TS),
    ]),
    "predictions": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("label_id", T.IntegerType()),
        T.StructField("probabilities", T.ArrayType(T.DoubleType())),
        T.StructField("scored_at", TS),
    ]),
    "stop_terms": T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("list_name", T.StringType()),
    ]),
    "lemma_forms": T.StructType([
        T.StructField("form", T.StringType()),
        T.StructField("lemma", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its explicit schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream(spark: SparkSession, path: str, name: str,
           max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
