"""Session helpers: the shared work folder and lineage cuts.

Intermediate tables go under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster), never under a
machine-local temporary folder. Only a local-mode session with no such setting
gets a private temporary folder, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(app: str = "folio", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, no UI, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, configured on the context if needed.

    Reads ``spark.checkpoint.dir``; when it is unset and the master is local,
    a private temporary folder is used instead. On a cluster an unset
    setting is an error, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running folio jobs on a cluster")
        configured = tempfile.mkdtemp(prefix="folio-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint folder for tables a job writes."""
    return f"{checkpoint_root(spark).rstrip('/')}/folio/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", **options: str) -> None:
    """Write ``df`` as a Parquet table, compressed with Zstandard.

    The shuffle files of the write are removed when it ends, not when the driver next collects garbage, so
    that a job of many writes needs no more disk than its tables and its largest write.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        df.write.mode(mode).options(**{"compression": "zstd"} | options).parquet(path)
    finally:
        conf.set(setting, before)


def _kept_table(df: DataFrame):
    """Write ``df`` under the checkpoint folder, to be removed at the latest when the application ends."""
    spark = df.sparkSession
    path = work_path(spark, "cut")
    write_table(df, path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    files.deleteOnExit(folder)
    return spark.read.parquet(path), lambda: files.delete(folder, True)


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    Used where a plan would otherwise repeat a subtree many times (iterations,
    values used by several branches). The table is computed once, in one job,
    lives on the shared file system (it survives the loss of an executor), and
    reading it back keeps column pruning and filter pushdown. The folder is
    removed when the application ends.
    """
    return _kept_table(df)[0]


@contextmanager
def cut_for_now(df: DataFrame) -> Iterator[DataFrame]:
    """``cut`` for wide rows that are read only within the ``with`` block, at whose end the folder is removed."""
    table, remove = _kept_table(df)
    try:
        yield table
    finally:
        remove()
