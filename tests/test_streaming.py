"""The streaming sync against the batch full load, with stops, restarts and replays."""

from __future__ import annotations

import os
import tempfile
import time
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from folio.operators.normalize import stored_schema_columns
from folio.plans import store
from folio.plans.workspace import workspace
from folio.streaming.sync_stream import run_sync_stream

from .helpers import bag

LIB = "user_or_group_prefix"


def write_marks(folder: str, name: str, rows: list[dict]) -> None:
    schema = pa.schema(
        [(LIB, pa.string()), ("pull_id", pa.int64()), ("library_version", pa.string()), ("landed_at", pa.timestamp("us"))]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def split_marks(spark, small_dir):
    """The completion marks in three files, each holding whole libraries."""
    ws = workspace(spark, small_dir)
    rows = [r.asDict() for r in ws.landed.pull_marks.collect()]
    folder = tempfile.mkdtemp(prefix="folio-marks-")
    for part in range(3):
        write_marks(folder, f"marks-{part}", [r for r in rows if zlib.crc32(r[LIB].encode()) % 3 == part])
    return ws, folder, rows


def stored(state, catalog):
    return bag(state.items.select(stored_schema_columns(catalog)).collect())


def test_stream_with_restart_equals_full_load(spark, split_marks):
    ws, marks, rows = split_marks
    root = tempfile.mkdtemp(prefix="folio-stream-")
    state_root, checkpoint = f"{root}/state", f"{root}/checkpoint"

    def run(**kw):
        return run_sync_stream(spark, ws.landed, ws.catalog, marks, state_root, checkpoint, max_files_per_trigger=1, **kw)

    first = run(stop_after_batches=1)
    assert first is not None
    assert len(store.step_folders(spark, state_root)) == 1

    final = run()
    expected = stored(ws.rebuild.state, ws.catalog)
    assert stored(final, ws.catalog) == expected
    steps = len(store.step_folders(spark, state_root))
    history_rows = final.history.count()

    # A rerun after completion finds no new file and changes nothing.
    again = run()
    assert len(store.step_folders(spark, state_root)) == steps
    assert stored(again, ws.catalog) == expected

    # A new file of repeated marks is a replay: a step that changes nothing and logs nothing.
    write_marks(marks, "repeats", rows[: max(1, len(rows) // 4)])
    replayed = run()
    assert stored(replayed, ws.catalog) == expected
    assert replayed.history.count() == history_rows


def test_pull_rate_windows_drop_late_marks(spark):
    import datetime as dt

    from folio.streaming.sync_stream import pull_rate_windows

    def mark(lib, pull, hh, mm):
        return {LIB: lib, "pull_id": pull, "library_version": str(pull), "landed_at": dt.datetime(2024, 5, 1, hh, mm)}

    folder = tempfile.mkdtemp(prefix="folio-rate-marks-")
    write_marks(folder, "a", [mark("/g/1", 1, 10, 0), mark("/g/1", 2, 10, 30), mark("/g/2", 3, 10, 10), mark("/g/1", 4, 13, 0)])
    # Late rows are judged by the watermark of the batch before: 11:00 (13:00 - 2 h) by the third
    # file, so its 09:30 mark is dropped; a repeated mark counts once.
    write_marks(folder, "b", [mark("/g/1", 6, 12, 15), mark("/g/1", 2, 10, 30)])
    write_marks(folder, "c", [mark("/g/1", 5, 9, 30), mark("/g/2", 7, 16, 30)])
    # The stream reads files in landing order (modification time): a, then b, then c.
    now = time.time()
    for offset, name in enumerate("abc"):
        os.utime(f"{folder}/{name}.parquet", (now - 60 + 10 * offset, now - 60 + 10 * offset))
    root = tempfile.mkdtemp(prefix="folio-rate-")
    out = pull_rate_windows(spark, folder, f"{root}/out", f"{root}/checkpoint", max_files_per_trigger=1)
    got = sorted((r[LIB], r.window_start.hour, r.window_end.hour, r.pulls) for r in out.collect())
    assert got == [("/g/1", 10, 11, 2), ("/g/1", 12, 13, 1), ("/g/1", 13, 14, 1), ("/g/2", 10, 11, 1), ("/g/2", 16, 17, 1)]


def test_pull_rate_windows_add_up_to_all_complete_pulls(spark, odd_dir):
    from folio.streaming import jobs as stream_jobs

    pulls = workspace(spark, odd_dir).landed.pull_marks.select("pull_id").distinct().count()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # has hours that occur twice, or not at all
    try:
        windows = stream_jobs.pull_rate_windows(spark, odd_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # The table is one file, so no mark is behind an earlier batch.
    assert sum(r.pulls for r in windows) == pulls


def test_live_counts_and_history_streams_match_the_full_load(spark, small_dir):
    from pyspark.sql import functions as F

    from folio.operators.views import history_view, live_items
    from folio.streaming import jobs as stream_jobs

    ws = workspace(spark, small_dir)
    state = ws.rebuild.state
    counts = live_items(state.items).groupBy(LIB).agg(F.count(F.lit(1)).alias("n"))
    expected = {
        r[LIB]: r.n or 0 for r in state.libraries.select(LIB).join(counts, LIB, "left").collect()
    }
    got = {r[LIB]: r.live_items for r in stream_jobs.live_counts_stream(spark, small_dir).collect()}
    assert got == expected

    cols = ["library", "action", "key", "version_from", "version_to"]
    streamed = bag(stream_jobs.history_stream(spark, small_dir).select(cols).collect())
    # One pass over all marks logs what the full load logs; only the sync time differs.
    full_load = bag(history_view(state.history, state.history_keys, state.libraries).select(cols).collect())
    assert streamed == full_load
