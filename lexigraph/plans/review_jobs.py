"""Jobs over the uploaded review corpus: labels, splits, ingest, export, dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph import session
from lexigraph.functions import text as tx
from lexigraph.operators import labels as lb
from lexigraph.plans.inputs import Inputs
from lexigraph.plans.sql_common import REVIEWS_CTE, SQL_WS, sql_lower
from lexigraph.sources import csv_io, ingest
from lexigraph.sources.corpora import normalized_label


def index_labels(spark: SparkSession, root: str) -> DataFrame:
    """Dense label ids in ascending label order for every review."""
    return Inputs(spark, root).labelled_reviews.select("doc_id", "label", "label_id")


def binarize_labels(spark: SparkSession, root: str) -> DataFrame:
    """Two-valued labels as 0/1 by order of first appearance."""
    return lb.binarize_labels(Inputs(spark, root).reviews)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Inverse-frequency class weights of the review corpus."""
    return lb.class_weights(Inputs(spark, root).labelled_reviews)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """72/8/20 class-stratified split of the review corpus."""
    return lb.stratified_split(Inputs(spark, root).labelled_reviews, 0.2, 0.1, 42)


def random_split(spark: SparkSession, root: str) -> DataFrame:
    """70/10/20 unstratified split of the review corpus."""
    return lb.random_split(Inputs(spark, root).labelled_reviews, 0.2, 0.1, 42)


def positional_split(spark: SparkSession, root: str, n_train: int = 5485) -> DataFrame:
    """The first n_train reviews by id train, the rest test."""
    return lb.positional_split(Inputs(spark, root).labelled_reviews, n_train)


def duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Normalised review texts shared by several row ids."""
    rows = Inputs(spark, root).table("review_rows").dropDuplicates(["row_id"])
    normed = (rows.filter(F.col("text").isNotNull())
              .select("row_id", tx.normalize(F.col("text")).alias("norm"),
                      normalized_label(F.col("label")).alias("label"))
              .filter(F.col("norm") != ""))
    return (normed.groupBy("norm")
            .agg(F.count(F.lit(1)).alias("n_ids"), F.min("row_id").alias("first_id"),
                 F.count_distinct("label").alias("n_labels"))
            .filter(F.col("n_ids") >= 2))


def split_packed_label(spark: SparkSession, root: str) -> DataFrame:
    """Review texts split at their first tab into text and label parts."""
    rows = Inputs(spark, root).table("review_rows").dropDuplicates(["row_id"])
    return tx.split_column(rows.select("row_id", "text"), "text", ["part1", "part2"], "\t")


def ingest_review_csv(spark: SparkSession, root: str) -> DataFrame:
    """Clean labelled review corpus; unusable rows go to a quarantine table."""
    corpus, quarantine = ingest.ingest_reviews(Inputs(spark, root).table("review_rows"))
    out = session.run_folder(spark, "reviews")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return ingest.write_table(corpus, f"{out}/corpus")


def export_corpus_csv(spark: SparkSession, root: str) -> DataFrame:
    """The review corpus written as headered CSV and read back."""
    corpus, _ = ingest.ingest_reviews(Inputs(spark, root).table("review_rows"))
    path = session.run_folder(spark, "corpus-csv")
    csv_io.write_corpus_csv(corpus, path)
    back = csv_io.read_labeled_csv(spark, path).select("text", "label")
    if not csv_io.same_rows(back, corpus.select("text", "label")):
        raise ValueError(f"the CSV folder {path} does not read back to the corpus")
    return back


def ingest_polarity_files(spark: SparkSession, root: str) -> DataFrame:
    """Labelled corpus from raw Latin-1 class-file lines."""
    docs = ingest.ingest_polarity(Inputs(spark, root).table("polarity_lines"))
    return ingest.write_table(docs, f"{session.run_folder(spark, 'polarity')}/corpus")


INDEX_LABELS_SQL = f"""WITH {REVIEWS_CTE}
SELECT doc_id, label, label_id FROM reviews JOIN classes USING (label)"""

BINARIZE_LABELS_SQL = f"""WITH {REVIEWS_CTE},
facts AS (SELECT count(DISTINCT label) AS k, arg_min(label, doc_id) AS first FROM reviews)
SELECT doc_id, label,
       CASE WHEN k = 2 THEN CASE WHEN label = first THEN 0 ELSE 1 END END::INTEGER AS label_bin
FROM reviews, facts"""

CLASS_WEIGHTS_SQL = f"""WITH {REVIEWS_CTE},
c AS (SELECT label_id, count(*) AS n FROM reviews JOIN classes USING (label) GROUP BY label_id)
SELECT label_id, n::BIGINT AS n, sum(n) OVER () / (count(*) OVER () * n) AS weight FROM c"""

POSITIONAL_SPLIT_SQL = f"""WITH {REVIEWS_CTE}
SELECT doc_id, CASE WHEN row_number() OVER (ORDER BY doc_id) <= 5485 THEN 'train'
                    ELSE 'test' END AS split
FROM reviews"""

DUPLICATE_TEXTS_SQL = f"""WITH r AS (
  SELECT DISTINCT row_id, trim(regexp_replace({sql_lower('text')}, '{SQL_WS}', ' ', 'g'), ' ') AS norm,
         lower(regexp_replace(label, '^{SQL_WS}|{SQL_WS}$', '', 'g')) AS label
  FROM review_rows WHERE text IS NOT NULL)
SELECT norm, count(*)::BIGINT AS n_ids, min(row_id) AS first_id,
       count(DISTINCT label)::BIGINT AS n_labels
FROM r WHERE norm <> '' GROUP BY norm HAVING count(*) >= 2"""

SPLIT_PACKED_LABEL_SQL = """SELECT DISTINCT row_id,
       CASE WHEN strpos(text, chr(9)) > 0 THEN substr(text, 1, strpos(text, chr(9)) - 1)
            ELSE text END AS part1,
       CASE WHEN strpos(text, chr(9)) > 0 THEN substr(text, strpos(text, chr(9)) + 1) END AS part2
FROM review_rows"""

INGEST_REVIEW_CSV_SQL = f"""WITH r AS (
  SELECT DISTINCT row_id, site, source_file,
         regexp_replace(text, '^{SQL_WS}|{SQL_WS}$', '', 'g') AS text,
         lower(regexp_replace(label, '^{SQL_WS}|{SQL_WS}$', '', 'g')) AS label
  FROM review_rows)
SELECT row_id AS doc_id, text, label,
       CASE WHEN label = 'positive' THEN 1 ELSE 0 END::INTEGER AS label_id, site, source_file
FROM r WHERE text <> '' AND label IN ('negative', 'positive')"""

EXPORT_CORPUS_CSV_SQL = f"""WITH c AS ({INGEST_REVIEW_CSV_SQL})
SELECT text, label FROM c"""


INGEST_POLARITY_FILES_SQL = r"""WITH decoded AS (
  SELECT file_path, line_no,
         array_to_string(list_transform(range(octet_length(line_bytes)),
           lambda i: chr(('0x' || substr(hex(line_bytes), 2 * i + 1, 2))::INTEGER)), '') AS raw
  FROM polarity_lines),
stripped AS (
  SELECT file_path, line_no,
         regexp_replace(raw, '^[ \t\r\n\x0c\x0b\x{85}\x{a0}]+|[ \t\r\n\x0c\x0b\x{85}\x{a0}]+$', '', 'g') AS text
  FROM decoded),
kept AS (SELECT * FROM stripped WHERE text <> '')
SELECT (row_number() OVER (ORDER BY file_path, line_no) - 1)::BIGINT AS doc_id, file_path, line_no, text,
       CASE WHEN contains(file_path, '/pos/') THEN 'positive'
            WHEN contains(file_path, '/neg/') THEN 'negative' END AS label,
       CASE WHEN contains(file_path, '/pos/') THEN 1
            WHEN contains(file_path, '/neg/') THEN 0 END::INTEGER AS label_id
FROM kept"""
