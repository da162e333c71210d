"""Streaming and incremental jobs: restart, replay and late rows."""

import datetime as dt

from lexigraph import tables
from lexigraph.streaming.incremental import RunningTermCounts

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def requests_df(spark, rows):
    return spark.createDataFrame(rows, tables.SCHEMAS["score_requests"])


def drop_file(spark, rows, folder):
    """Land one more Parquet file of requests in the stream's input folder."""
    requests_df(spark, rows).coalesce(1).write.mode("append").parquet(str(folder))


def test_running_term_counts_count_rows_once(spark, tmp_path):
    counts = RunningTermCounts(spark, str(tmp_path / "v"))
    day1 = spark.createDataFrame([(1, "alpha beta"), (2, "beta beta")], "row_id long, text string")
    day2 = spark.createDataFrame([(2, "beta beta"), (3, None), (4, "alpha")],
                                 "row_id long, text string")
    counts.merge(day1, "d1", None)
    counts.merge(day2, "d2", None)
    counts.merge(day1, "d1", None)
    got = {r.term: (r.freq, r.docs) for r in counts.current().collect()}
    assert got == {"alpha": (2, 2), "beta": (3, 2)}


def test_many_batches_merge_at_once_as_one_by_one(spark, tmp_path):
    both = spark.createDataFrame([("d1", 1, "alpha beta"), ("d1", 2, "beta beta"), ("d2", 2, "beta beta"), ("d2", 3, None),
                                  ("d2", 4, "alpha")], "batch string, row_id long, text string")
    at_once, single = (RunningTermCounts(spark, str(tmp_path / name)) for name in ("a", "s"))
    rows = lambda counts: sorted(map(tuple, counts.current().collect()))
    for day in ("d1", "d2"):
        single.merge(both.where(f"batch = '{day}'"), day, None)
    at_once.merge_all(both, None)
    assert rows(at_once) == rows(single) == [("alpha", 2, 2), ("beta", 3, 2)]
    at_once.merge_all(both, None)
    at_once.merge_all(both.where("batch = 'd2'"), None)
    at_once.merge(both.where("batch = 'd2'"), "d2", None)
    assert rows(at_once) == rows(single)
