"""Continuous sync with Structured Streaming.

Only the completion marks are streamed: a mark lands after all pages of its
pull, so a micro-batch never sees half a pull. Each micro-batch is one sync
step over the pulls it marks, applied onto the newest committed state and
committed as step ``batch_id``. State lives in the written tables, not in the
streaming state store:

* a batch that Spark re-runs after a failure finds its step already committed
  and does nothing;
* a repeated mark, or a pull at or below its library's cursor, is a replay
  and changes nothing;
* restarting from the checkpoint continues with the first batch not yet
  committed by the stream.

The marks of every batch are kept beside the state, and each batch applies
every seen pull above its library's cursor. A library rejected by validation
therefore has its pulls retried together with its later ones, as a less
frequent batch run would; a mark that lands after a newer pull of its
library was applied is below the cursor and is skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.plans import store
from folio.plans.sync import State, sync
from folio.sources.catalog import FieldCatalog
from folio.sources.landed import PULL_MARKS_SCHEMA, Landed

BatchHook = Callable[[State, int, dt.datetime], None]


def read_marks_stream(spark: SparkSession, marks_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Completion marks as a stream, with their fixed schema."""
    reader = spark.readStream.schema(PULL_MARKS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(marks_path)


def run_sync_stream(
    spark: SparkSession,
    landed: Landed,
    catalog: FieldCatalog,
    marks_path: str,
    state_root: str,
    checkpoint: str,
    libraries: DataFrame | None = None,
    on_batch: BatchHook | None = None,
    max_files_per_trigger: int | None = None,
    stop_after_batches: int | None = None,
) -> State | None:
    """Apply every mark available now, batch by batch; return the newest state.

    ``on_batch(state, batch_id, synced)`` runs after each committed step, for
    views kept current with the stream. ``stop_after_batches`` stops the
    query after that many batches (to resume later from the checkpoint).
    """
    seen = {"batches": 0}

    def apply(batch: DataFrame, batch_id: int) -> None:
        prior, last = store.latest_state(spark, state_root)
        if last >= batch_id:
            # The job stopped after this batch's commit, perhaps before its hook.
            if last == batch_id and on_batch is not None:
                on_batch(prior, batch_id, prior.history.agg(F.max("synced")).first()[0])
            return
        synced = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        batch.write.mode("overwrite").parquet(f"{state_root}/marks/batch-{batch_id:09d}")
        marks_so_far = spark.read.schema(PULL_MARKS_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{state_root}/marks")
        result = sync(spark, landed.with_marks(marks_so_far), catalog, prior, synced, libraries=libraries)
        state = store.commit_step(spark, state_root, result.state, batch_id)
        if on_batch is not None:
            on_batch(state, batch_id, synced)
        seen["batches"] += 1

    marks = read_marks_stream(spark, marks_path, max_files_per_trigger)
    query = (
        marks.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if stop_after_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and seen["batches"] < stop_after_batches:
            query.awaitTermination(0.2)
        query.stop()
    return store.latest_state(spark, state_root)[0]


def live_counts(state: State) -> DataFrame:
    """``(lib, live_items)`` for every library with a library row, 0 when none."""
    from folio.operators.views import live_items

    lib = "user_or_group_prefix"
    counts = live_items(state.items).groupBy(lib).agg(F.count(F.lit(1)).alias("n"))
    return state.libraries.select(lib).join(counts, lib, "left").select(
        lib, F.coalesce("n", F.lit(0)).cast("bigint").alias("live_items")
    )


def pull_rate_windows(
    spark: SparkSession,
    marks_path: str,
    output: str,
    checkpoint: str,
    window: str = "1 hour",
    lateness: str = "2 hours",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``(lib, window_start, window_end, pulls)``: completed pulls per library in event-time windows of ``landed_at``.

    Windows are reported as soon as they have a pull, the newest ones too. Each micro-batch writes the windows
    that it changed to its own folder under ``output``, and the newest row of a window stands, so a batch that
    runs again replaces what it wrote. Marks later than the watermark (``lateness`` behind the newest mark of
    earlier micro-batches, as Spark judges late rows) are dropped, and repeated marks count once.
    """
    lib = "user_or_group_prefix"
    # Watermarks need a zoned timestamp. In a session of its own, landed_at is read in UTC, which has no shifted hours.
    utc = spark.newSession()
    utc.conf.set("spark.sql.session.timeZone", "UTC")
    marks = (
        read_marks_stream(utc, marks_path, max_files_per_trigger)
        .withColumn("event_time", F.col("landed_at").cast("timestamp"))
        .withWatermark("event_time", lateness)
    )
    counts = (
        marks.groupBy(F.window("event_time", window).alias("w"), lib)
        .agg(F.size(F.collect_set("pull_id")).cast("bigint").alias("pulls"))
        .select(
            lib,
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "pulls",
        )
    )

    def replace_windows(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch)).write.mode("overwrite").parquet(f"{output}/changed-{batch:09d}")

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(replace_windows)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = counts.withColumn("batch", F.lit(0)).schema
    written = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(output)
    return written.groupBy(lib, "window_start", "window_end").agg(F.max_by("pulls", "batch").alias("pulls"))
