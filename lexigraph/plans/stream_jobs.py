"""Streaming and incremental jobs run to completion over the input tables.

Each job streams its table from the input folder (``availableNow``
trigger), merges every micro-batch into a keyed table under the shared
checkpoint folder and returns the current rows of that table.  Scheduled
continuously (``once=False``) the same plans follow new files as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexigraph import session
from lexigraph.plans.inputs import Inputs
from lexigraph.plans.eval_jobs import TRAINING_CURVES_SQL
from lexigraph.plans.sql_common import STOPS_CTE, sql_tokens
from lexigraph.streaming import jobs as sj


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    folder = session.run_folder(spark, name)
    return f"{folder}/table", f"{folder}/checkpoint"


def stream_request_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each inference request once, from its earliest delivery."""
    table, ckpt = _paths(spark, "requests")
    target = sj.request_table(spark, table)
    sj.request_dedup(sj.table_stream(spark, root, "score_requests"), target, ckpt).awaitTermination()
    return target.current().select("request_id", "dataset", "text", "sent_at", "received_at")


def stream_news_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Forum posts upserted by id as they are fetched."""
    table, ckpt = _paths(spark, "news-stream")
    target = sj.news_table(spark, table)
    sj.news_upsert(sj.table_stream(spark, root, "news_posts"), target, ckpt).awaitTermination()
    return target.current().select("post_id", "group_name", "subset", "posted_at", "text")


def stream_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of arriving requests per UTC day of sending."""
    table, ckpt = _paths(spark, "term-counts")
    stops = Inputs(spark, root).stops
    sj.daily_term_counts(sj.table_stream(spark, root, "score_requests"), stops,
                         sj.request_table(spark, f"{table}/requests"), f"{table}/counts",
                         ckpt).awaitTermination()
    return sj.current_term_counts(spark, f"{table}/counts")


def stream_training_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Each run's epoch count, selected epoch, stop flag and best loss."""
    table, ckpt = _paths(spark, "monitor")
    target = sj.monitor_table(spark, table)
    runs = Inputs(spark, root).table("model_runs")
    sj.training_monitor(sj.table_stream(spark, root, "epoch_log"), runs, target,
                        ckpt).awaitTermination()
    return target.current().select("run_id", "epochs", "selected_epoch", "stopped", "best_loss")


STREAM_REQUEST_DEDUP_SQL = """SELECT request_id, dataset, text, sent_at, received_at
FROM score_requests
QUALIFY row_number() OVER (PARTITION BY request_id
                           ORDER BY received_at, sent_at, text NULLS FIRST, dataset) = 1"""

STREAM_NEWS_INGEST_SQL = """SELECT DISTINCT post_id, group_name, subset, posted_at,
       coalesce(raw_text, '') AS text
FROM news_posts"""

STREAM_TERM_COUNTS_SQL = f"""WITH {STOPS_CTE},
req AS ({STREAM_REQUEST_DEDUP_SQL}),
t AS (SELECT CAST(sent_at AS DATE) AS day, unnest({sql_tokens("coalesce(text, '')")}) AS term
      FROM req, stops)
SELECT day, term, count(*)::BIGINT AS n FROM t GROUP BY day, term"""

STREAM_TRAINING_MONITOR_SQL = f"""WITH c AS ({TRAINING_CURVES_SQL})
SELECT run_id, count(*)::BIGINT AS epochs, max(CASE WHEN selected THEN epoch END) AS selected_epoch,
       bool_or(stopped) AS stopped,
       min(CASE WHEN NOT isnan(loss) THEN loss END) AS best_loss
FROM c GROUP BY run_id"""
