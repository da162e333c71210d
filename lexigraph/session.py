"""Session construction and shared scratch folders.

Jobs that write tables (fitted statistics, results, stream state) place
them under the folder named by ``spark.checkpoint.dir``.  On a cluster that
folder must be shared storage; the session setting is always honoured and
only a local-mode session without the setting gets a private temporary
folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The status store keeps every finished query's plan; with long jobs of
    # many large plans that fills the driver's heap, so keep only recent ones.
    "spark.sql.ui.retainedExecutions": "50",
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "200",
    "spark.ui.retainedTasks": "10000",
}


def make_session(master: str | None = None, app: str = "lexigraph",
                 conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and lineage checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local-mode session without one gets a fresh temporary folder; any other
    session without one is an error, since a machine-local folder is not
    visible to executors on other hosts.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
        if root:
            root = os.path.dirname(root.rstrip("/"))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="lexigraph-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/lexigraph/{name}-{uuid.uuid4().hex[:12]}"


def _register(spark: SparkSession, job: str, tables: str) -> str:
    key = hashlib.sha256(tables.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark).rstrip('/')}/lexigraph/current/{job}-{key}"


def publish(spark: SparkSession, job: str, tables: str, folder: str) -> None:
    """Make ``folder`` the current result of a job over the input folder ``tables``.

    Folders of earlier runs stay readable; :func:`published` names the newest,
    in this session and in later ones with the same checkpoint root.
    """
    spark.createDataFrame([(folder, time.time_ns())], "folder string, at long").coalesce(1) \
        .write.mode("append").parquet(_register(spark, job, tables))


def published(spark: SparkSession, job: str, tables: str) -> str | None:
    """The folder that :func:`publish` named last for the job and its input."""
    try:
        rows = spark.read.schema("folder string, at long").parquet(_register(spark, job, tables))
    except AnalysisException:
        return None
    newest = rows.orderBy("at", ascending=False).first()
    return newest and newest["folder"]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``lexigraph`` importable in the executors' Python workers.

    Jobs that run NumPy or pandas code in Python workers (scoring, training,
    frequent-term summaries, stateful streams) need the package there.  It
    is zipped once per application on the driver and handed to
    ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import zipfile
    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="lexigraph-code-"), "lexigraph.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query run inside when it ends.

    Otherwise they stay until the driver's heap is collected, which for tables
    that are written and read back is long after their last use.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def keep(df, part: str | None = None):
    """Write ``df`` to a new folder under the checkpoint root and read it back.

    This cuts the lineage as a checkpoint does, but in compressed columns, which
    take a small part of a checkpoint's room.  Rows can lie apart by a column ``part``.
    """
    path = run_folder(df.sparkSession, "kept")
    with freed_shuffles(df.sparkSession):
        df.write.parquet(path, partitionBy=part)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reuse(df):
    """Persist ``df`` on the executors' disks for reuse within one job.

    Unlike :func:`keep` this writes nothing to the shared folder; a lost
    executor's blocks are recomputed from the lineage.  Disk-only storage
    keeps large intermediate tables off the executors' heaps.
    """
    from pyspark import StorageLevel
    return df.persist(StorageLevel.DISK_ONLY)
