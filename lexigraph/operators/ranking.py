"""Exact ranks without a single-partition window.

A window with no partition key (or one over a handful of classes) runs in
one task.  Instead rows are range-partitioned on the ordering, numbered
within each partition, and shifted by the row counts of earlier partitions,
which form a table of at most ``partitions × groups`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.session import checkpoint_root


def ordered_rank(df: DataFrame, order: Sequence[str], group: Sequence[str] = (),
                 partitions: int | None = None, name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based rank of each row by ``order`` within ``group``.

    ``order`` must be a total order (end it with a unique key).  The numbered
    frame is checkpointed once, so partition counts and row numbers come from
    the same materialisation even if tasks are retried.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    group, order = list(group), list(order)
    cols = group + order
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pid = F.spark_partition_id().cast("long")
    tagged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_pid", pid)
              .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(pid, 33))
              .checkpoint(eager=True))
    stats = tagged.groupBy("_pid", *group).agg(F.min("_idx").alias("_first"),
                                               F.count(F.lit(1)).alias("_cnt"))
    win = (Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))) \
        .orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_cnt").over(win), F.lit(0)))
    return (tagged.join(F.broadcast(stats), ["_pid", *group])
            .withColumn(name, (F.col("_off") + F.col("_idx") - F.col("_first") + 1).cast("long"))
            .drop("_pid", "_idx", "_first", "_cnt", "_off"))


def seeded_key(col: str, seed: int) -> F.Column:
    """A repeatable pseudo-random sort key: md5 of ``'seed:value'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(col).cast("string")))
