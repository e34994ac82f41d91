"""Streaming jobs over a folder of landed tables, each run until caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.operators.views import history_view
from folio.plans.workspace import workspace
from folio.session import work_path
from folio.sources.landed import table_glob
from folio.streaming import sync_stream as S


def _run(spark: SparkSession, source: str, on_batch=None):
    ws = workspace(spark, source)
    root = work_path(spark, "stream")
    state = S.run_sync_stream(
        spark,
        ws.landed,
        ws.catalog,
        table_glob(source, "pull_marks"),
        f"{root}/state",
        f"{root}/checkpoint",
        on_batch=on_batch,
    )
    return ws, root, state


def sync_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stored items after applying every completion mark as it streams in."""
    from folio.operators.normalize import stored_schema_columns

    ws, _, state = _run(spark, source)
    return state.items.select(stored_schema_columns(ws.catalog))


def history_stream(spark: SparkSession, source: str) -> DataFrame:
    """The change-history view, rewritten after every micro-batch of the sync stream."""
    view_path = work_path(spark, "history-view")

    def publish(state, batch_id, synced):
        history_view(state.history, state.history_keys, state.libraries).write.mode("overwrite").parquet(view_path)

    _run(spark, source, publish)
    return spark.read.parquet(view_path)


def live_counts_stream(spark: SparkSession, source: str) -> DataFrame:
    """Live items per library, rewritten after every micro-batch of the sync stream."""
    counts_path = work_path(spark, "live-counts")

    def publish(state, batch_id, synced):
        S.live_counts(state).write.mode("overwrite").parquet(counts_path)

    _run(spark, source, publish)
    return spark.read.parquet(counts_path)


def pull_rate_windows(spark: SparkSession, source: str) -> DataFrame:
    """Completed pulls per library per hour of landing, with a two-hour watermark."""
    root = work_path(spark, "pull-rate")
    return S.pull_rate_windows(spark, table_glob(source, "pull_marks"), f"{root}/out", f"{root}/checkpoint")
