"""Tables that a job writes to the shared folder and reads again."""

from __future__ import annotations

from weakref import finalize

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.session import run_folder

#: Folders that this process wrote, by the id of the DataFrame that reads them.
_FOLDERS: dict[int, str] = {}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    What follows reads the files, so neither a lost executor nor a second use
    repeats the work behind them.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[id(out)] = path
    finalize(out, _FOLDERS.pop, id(out), None)
    return out


def discard(df: DataFrame) -> None:
    """Delete the files that :func:`stored` wrote for ``df`` in this run."""
    path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(id(df)))
    path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def row_key(*columns: str) -> list[Column]:
    """Two hashes, 96 bits together, that tell rows apart by ``columns``."""
    return [F.xxhash64(*columns).alias("_key"), F.hash(*columns).alias("_key2")]


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, also where a lambda uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
