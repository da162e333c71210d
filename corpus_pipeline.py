"""Prepare a folder's documents for training: filter, deduplicate, mix, tokenise.

Each stage takes (spark, docs, folder) and returns the documents that it
keeps; the last one returns a digest of the token files it wrote.  Every
result is written as Parquet, and the next stage reads it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm.decontaminate import contamination
from lexigraph.llm.mixing import in_mixed_order
from lexigraph.llm.ngram_join import similar_documents
from lexigraph.llm.quality import fit_quality, score_quality
from lexigraph.llm.queries import LEAST_QUALITY, held_out, tokenizer_file
from lexigraph.llm.scratch import row_key
from lexigraph.llm.token_files import read_token_files, write_token_files
from lexigraph.session import run_folder
from lexigraph.tables import load


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document whole, as ``doc``, with its text and ``row``.

    ``row`` tells apart documents of different id or text.  It sorts by id, and
    rows without one come last.
    """
    return docs.select(F.struct(*docs.columns).alias("doc"), "text", F.struct(
        F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), *row_key("text")).alias("row"))


def _without(keyed: DataFrame, judged: DataFrame) -> DataFrame:
    """The keyed documents whose row isn't among those judged."""
    return keyed.join(judged.select("row").distinct(), "row", "left_anti")


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null and empty texts share one score; rows of the same id and text are
    kept or dropped together.
    """
    model = fit_quality(docs, load(spark, folder, "labels").where(~held_out()))
    keyed = _keyed(docs)
    scores = score_quality(keyed, model, id_col="row")
    return _without(keyed, scores.where(F.col("score") < LEAST_QUALITY)).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies.

    Ids that tie go by a hash of the text.  Documents without words have no
    copies, but of rows with the same id and text one stays.
    """
    keyed = _keyed(docs)
    groups = similar_documents(keyed, id_col="row")
    single = _without(keyed, groups.where(F.col("row") != F.col("component_id")))
    # Rows of the same id and text are a group too.
    repeated = groups.groupBy("row").count().where("count > 1")
    again = single.join(repeated.select("row"), "row", "left_semi").dropDuplicates(["row"])
    return _without(single, repeated).unionByName(again).select("doc.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark passages; null and empty texts stay."""
    keyed = _keyed(docs)
    found = contamination(keyed, load(spark, folder, "benchmark"), id_col="row")
    return _without(keyed, found.where("contaminated")).select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that holds the sources' target weights.

    It holds them until the first source runs out.  A null source is a source;
    empty texts take no room; repeated rows all stay.
    """
    return in_mixed_order(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files in the order of the rows read, and digest what they hold.

    Documents that don't come from Parquet files go in the order of their ids.
    Null and empty texts have the end token alone.
    """
    file = F.col("_metadata.file_name")
    order = [F.regexp_extract(file, r"^part-(\d+)", 1).cast("long"), file, F.col("_metadata.row_index")]
    try:
        docs.select(*order)
    except AnalysisException:
        order = None
    path = run_folder(spark, "pipeline-tokens")
    write_token_files(docs, path, tokenizer_file(), order)
    return read_token_files(spark, path)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("mixing sources", mix),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = load(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = run_folder(spark, f"pipeline-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
