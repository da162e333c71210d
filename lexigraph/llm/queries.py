"""Jobs that apply the text-corpus operators to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm.decontaminate import contamination
from lexigraph.llm.licenses import scan_licenses
from lexigraph.llm.line_dedup import drop_repeated_lines
from lexigraph.llm.mixing import mix_sources
from lexigraph.llm.ngram_join import similar_documents
from lexigraph.llm.passages import drop_repeated_passages
from lexigraph.llm.quality import fit_quality, score_quality
from lexigraph.llm.quality_rules import apply_rules
from lexigraph.llm.ranked_search import build_index, search
from lexigraph.llm.sanitize import KINDS, sanitize
from lexigraph.llm.sharding import shard_documents
from lexigraph.llm.token_files import read_token_files, write_token_files
from lexigraph.session import run_folder
from lexigraph.tables import load

#: Documents with a lower quality score are rejected.
LEAST_QUALITY = 0.3


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: str = "doc_id"):
    """The fifth of the documents that no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in a mix of sources weighted by the root of their size."""
    return mix_sources(load(spark, folder, "documents")).drop("row_hash")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, learnt from four fifths of the labels."""
    docs = load(spark, folder, "documents")
    model = fit_quality(docs, load(spark, folder, "labels").where(~held_out()))
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find licence notices in every document."""
    return scan_licenses(load(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Tell which documents repeat passages of the benchmark."""
    found = contamination(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by limits fitted to its language and source."""
    return apply_rules(load(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents on 40 shards of nearly equal bytes."""
    shards = shard_documents(load(spark, folder, "documents"), 40)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data, and words that give it away, in every document."""
    found = sanitize(load(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to compressed files and digest what they hold."""
    path = run_folder(spark, "tokens")
    write_token_files(load(spark, folder, "documents"), path, tokenizer_file())
    return read_token_files(spark, path)


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles agree to 80 percent."""
    return similar_documents(load(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the lines that ten documents or more share."""
    kept = drop_repeated_lines(load(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the words of all 20-word passages that occur earlier in the corpus."""
    kept = drop_repeated_passages(load(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 50 documents that match each benchmark item best by its terms."""
    found = search(build_index(load(spark, folder, "documents")), load(spark, folder, "benchmark"))
    return found.withColumnsRenamed({"item": "item_id", "id": "doc_id"})
