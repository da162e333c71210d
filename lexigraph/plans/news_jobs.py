"""Profiles, message cleaning and leakage checks of the forum corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph import session
from lexigraph.functions import text as tx
from lexigraph.operators import labels as lb
from lexigraph.plans.inputs import Inputs
from lexigraph.plans.sql_common import NEWS_CTE, SQL_WS, sql_lower
from lexigraph.sources import ingest


def corpus_stats(spark: SparkSession, root: str) -> DataFrame:
    """Documents, classes and words per document of the forum corpus."""
    return lb.corpus_stats(Inputs(spark, root).news)


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Posts per group and their percentage."""
    return lb.class_distribution(Inputs(spark, root).news)


def strip_message_parts(spark: SparkSession, root: str) -> DataFrame:
    """Posts without header, signature and quoted lines."""
    posts = Inputs(spark, root).table("news_posts").dropDuplicates(["post_id"])
    return posts.select("post_id", tx.strip_message(F.col("raw_text")).alias("text"))


def ingest_news_posts(spark: SparkSession, root: str, subset: str = "all",
                      groups: Sequence[str] | None = None) -> DataFrame:
    """Cleaned, labelled forum corpus for a subset and group selection."""
    docs = ingest.ingest_news(Inputs(spark, root).table("news_posts"), subset, groups)
    return ingest.write_table(docs, f"{session.run_folder(spark, 'news')}/corpus")


def split_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Test posts whose normalised text also occurs among training posts.

    Texts are matched on a SHA-256 digest of the normalised text, so the
    shuffles carry 32-byte keys rather than whole messages.  Training posts
    are aggregated per digest (and per digest and group) before the join,
    so a text repeated across many posts still meets each test post once.
    """
    posts = Inputs(spark, root).table("news_posts").dropDuplicates(["post_id"])
    norm = tx.normalize(F.col("raw_text"))
    keyed = (posts.filter(F.col("raw_text").isNotNull())
             .select("post_id", "group_name", "subset", norm.alias("norm"))
             .filter(F.col("norm") != "")
             .select("post_id", "group_name", "subset", F.sha2("norm", 256).alias("key")))
    train = keyed.filter(F.col("subset") == "train")
    test = keyed.filter(F.col("subset") == "test")
    per_key = train.groupBy("key").agg(F.count(F.lit(1)).alias("n_train"),
                                       F.min("post_id").alias("first_train_id"))
    same = train.select("key", "group_name").distinct().withColumn("_same", F.lit(True))
    return (test.join(per_key, "key")
            .join(same, ["key", "group_name"], "left")
            .select("post_id", "n_train", "first_train_id",
                    F.coalesce("_same", F.lit(False)).alias("same_group")))


NORMALIZED_POSTS = f"""posts AS (
  SELECT DISTINCT post_id, group_name, subset,
         trim(regexp_replace({sql_lower('raw_text')}, '{SQL_WS}', ' ', 'g'), ' ') AS norm
  FROM news_posts WHERE raw_text IS NOT NULL)"""

SPLIT_LEAKAGE_SQL = f"""WITH {NORMALIZED_POSTS},
tr AS (SELECT * FROM posts WHERE subset = 'train' AND norm <> ''),
te AS (SELECT * FROM posts WHERE subset = 'test' AND norm <> '')
SELECT te.post_id, count(*)::BIGINT AS n_train, min(tr.post_id) AS first_train_id,
       bool_or(tr.group_name = te.group_name) AS same_group
FROM te JOIN tr USING (norm) GROUP BY te.post_id"""

CORPUS_STATS_SQL = f"""WITH {NEWS_CTE},
w AS (SELECT label, len(list_filter(regexp_split_to_array(text, '{SQL_WS}'), lambda p: p <> '')) AS n
      FROM news)
SELECT count(*)::BIGINT AS n_docs, count(DISTINCT label)::BIGINT AS n_classes,
       avg(n) AS mean_words, min(n)::BIGINT AS min_words, max(n)::BIGINT AS max_words
FROM w"""

CLASS_DISTRIBUTION_SQL = f"""WITH {NEWS_CTE}
SELECT label, count(*)::BIGINT AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM news GROUP BY label"""

STRIP_MESSAGE_PARTS_SQL = f"""WITH p AS (
  SELECT DISTINCT post_id, coalesce(raw_text, '') AS raw FROM news_posts),
h AS (SELECT post_id,
             CASE WHEN strpos(raw, chr(10) || chr(10)) > 0
                  THEN substr(raw, strpos(raw, chr(10) || chr(10)) + 2) ELSE '' END AS body
      FROM p),
f AS (SELECT post_id, body,
             string_split(regexp_replace(body, '^{SQL_WS}|{SQL_WS}$', '', 'g'), chr(10)) AS lines
      FROM h),
g AS (SELECT post_id, body, lines,
             list_filter(range(1, len(lines) + 1),
                         lambda i: regexp_full_match(lines[i], '^(?:{SQL_WS})?-*(?:{SQL_WS})?$')) AS hits
      FROM f),
k AS (SELECT post_id,
             CASE WHEN len(hits) > 0 AND list_max(hits) > 1
                  THEN array_to_string(lines[1:list_max(hits) - 1], chr(10)) ELSE body END AS foot
      FROM g)
SELECT post_id,
       array_to_string(list_filter(string_split(foot, chr(10)),
         lambda l: NOT (contains(l, 'writes in') OR contains(l, 'writes:') OR contains(l, 'wrote:')
                   OR contains(l, 'says:') OR contains(l, 'said:') OR starts_with(l, 'In article')
                   OR starts_with(l, 'Quoted from') OR starts_with(l, '|')
                   OR starts_with(l, '>'))), chr(10)) AS text
FROM k"""

INGEST_NEWS_POSTS_SQL = f"""WITH stripped AS ({STRIP_MESSAGE_PARTS_SQL}),
posts AS (SELECT DISTINCT post_id, group_name, subset FROM news_posts)
SELECT p.post_id AS doc_id, s.text, p.group_name AS label,
       (dense_rank() OVER (ORDER BY p.group_name) - 1)::INTEGER AS label_id, p.subset AS split
FROM posts p JOIN stripped s USING (post_id)"""
