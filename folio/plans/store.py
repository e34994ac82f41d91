"""Persisting state between steps.

Plain Parquet tables cannot be updated in place, and a job cannot overwrite a
path it reads. Each step therefore writes a complete new state folder and
writes the library cursors last: a folder whose ``libraries`` table is
complete is committed, and a stopped run leaves only an uncommitted folder,
which readers ignore. One writer per state root is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from folio.plans.sync import State
from folio.session import write_table

TABLES = ["items", "collections", "history", "history_keys", "libraries"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def write_state(state: State, path: str) -> None:
    """Write every table of ``state`` under ``path``, cursors last."""
    for name in TABLES:
        write_table(getattr(state, name), f"{path}/{name}")


def is_committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/libraries/_SUCCESS")


def read_state(spark: SparkSession, path: str) -> State:
    def read(name):
        return spark.read.parquet(f"{path}/{name}")

    return State(
        items=read("items"),
        collections=read("collections"),
        libraries=read("libraries"),
        history=read("history"),
        history_keys=read("history_keys"),
    )


def step_folders(spark: SparkSession, root: str) -> list[str]:
    """Committed step folders under ``root``, oldest first (names sort by step)."""
    if not exists(spark, root):
        return []
    fs, hpath = _fs(spark, root)
    names = sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())
    return [f"{root}/{n}" for n in names if n.startswith("step-") and is_committed(spark, f"{root}/{n}")]


def latest_state(spark: SparkSession, root: str) -> tuple[State | None, int]:
    """The newest committed state under ``root`` and its step number (-1 if none)."""
    folders = step_folders(spark, root)
    if not folders:
        return None, -1
    newest = folders[-1]
    return read_state(spark, newest), int(newest.rsplit("/", 1)[1].split("-")[1])


def commit_step(spark: SparkSession, root: str, state: State, step: int) -> State:
    """Write ``state`` as step ``step`` under ``root`` and read it back."""
    path = f"{root}/step-{step:09d}-{uuid.uuid4().hex[:8]}"
    write_state(state, path)
    return read_state(spark, path)
