"""Pull-level change feeds: complete pulls, cursors, changed keys and tombstones.

Everything here is narrow: pulls are one row each, and the per-key feeds carry
only library, pull, key and version, so the wide item bodies are never
shuffled while deciding what changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.text import falsy_to_null, version_number
from folio.sources.landed import DELETED_PAYLOAD_SCHEMA

LIB = "user_or_group_prefix"


def complete_pulls(pull_marks: DataFrame) -> DataFrame:
    """One row per marked pull: ``(lib, pull_id, library_version, version, landed_at)``.

    Repeated marks are copies, so one per ``pull_id`` is kept. ``version`` is
    the version header as a number, null when it is not all digits.
    """
    return (
        pull_marks.dropDuplicates(["pull_id"])
        .select(LIB, "pull_id", "library_version", version_number("library_version").alias("version"), "landed_at")
    )


def time_literal(value: dt.datetime) -> Column:
    """``value`` as a zoneless time. Built from text, as a datetime literal would shift with the machine's time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def cursors_from_marks(pull_marks: DataFrame, before) -> DataFrame:
    """``(lib, cursor)``: the highest version among pulls marked before a time.

    Repeated marks are copies, so the time filter goes first, where the
    Parquet scan can apply it.
    """
    return (
        complete_pulls(pull_marks.where(F.col("landed_at") < time_literal(before)))
        .groupBy(LIB)
        .agg(F.max("version").alias("cursor"))
    )


def pulls_above_cursor(pulls: DataFrame, cursors: DataFrame | None) -> DataFrame:
    """Pulls whose version exceeds their library's cursor (0 when it has none).

    Adds ``cursor``; a pull at or below it is a replay and is left out.
    """
    if cursors is None:
        with_cursor = pulls.withColumn("cursor", F.lit(0).cast("bigint"))
    else:
        with_cursor = pulls.join(cursors.select(LIB, F.col("cursor").cast("bigint").alias("cursor")), LIB, "left").withColumn(
            "cursor", F.coalesce("cursor", F.lit(0).cast("bigint"))
        )
    return with_cursor.where(F.col("version") > F.col("cursor"))


def changed_keys(applied: DataFrame, version_maps: DataFrame) -> DataFrame:
    """``(lib, pull_id, key, version, pull_version, cursor)`` for each changed key.

    A key is changed in an applied pull when its versions map lists it with a
    version above the library's cursor. Repeated map rows are copies.
    """
    maps = version_maps.select("pull_id", "versions").join(
        applied.select(LIB, "pull_id", F.col("version").alias("pull_version"), "cursor"), "pull_id"
    )
    return (
        maps.dropDuplicates(["pull_id"])
        .select(LIB, "pull_id", "pull_version", "cursor", F.explode("versions").alias("key", "version"))
        .where(F.col("version") > F.col("cursor"))
        .select(LIB, "pull_id", "key", "version", "pull_version", "cursor")
    )


def deleted_items(deleted: str = "deleted"):
    """The ``items`` list of a deletion payload (JSON text), or null."""
    return F.from_json(F.col(deleted), DELETED_PAYLOAD_SCHEMA).getField("items")


def tombstone_keys(applied: DataFrame, deletion_logs: DataFrame) -> DataFrame:
    """``(lib, pull_id, key, pull_version)``: distinct item keys deleted by applied pulls."""
    logs = deletion_logs.select("pull_id", "deleted").join(
        applied.select(LIB, "pull_id", F.col("version").alias("pull_version")), "pull_id"
    )
    return (
        logs.dropDuplicates(["pull_id"])
        .select(LIB, "pull_id", "pull_version", F.explode(deleted_items()).alias("key"))
        .where(F.col("key").isNotNull())
        .dropDuplicates(["pull_id", "key"])
    )


def body_facts(item_records: DataFrame) -> DataFrame:
    """Narrow facts of each distinct body: ``(pull_id, key, item_type, deleted_raw, parent_raw)``."""
    return (
        item_records.where(F.col("data.key").isNotNull())
        .select(
            "pull_id",
            F.col("data.key").alias("key"),
            F.col("data.itemType").alias("item_type"),
            F.col("data.deleted").alias("deleted_raw"),
            F.col("data.parentItem").alias("parent_raw"),
        )
        .dropDuplicates(["pull_id", "key"])
    )


def limit_per_library(keys: DataFrame, n: int) -> DataFrame:
    """At most ``n`` keys per library, the smallest in code-point order; 0 keeps all.

    ``keys`` holds distinct ``(lib, key)``; adds ``skipped``, the number of the
    library's keys not kept. The rank filter sits right on its window, so Spark
    keeps only each map partition's ``n`` smallest keys per library before the
    shuffle (a window group limit); a large library never lands whole in one
    task. Library sizes come from a partially aggregated count.
    """
    sizes = keys.groupBy(LIB).agg(F.count(F.lit(1)).alias("total"))
    if n > 0:
        w = Window.partitionBy(LIB).orderBy("key")
        kept = keys.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n).drop("rn")
        skipped = F.greatest(F.col("total") - F.lit(n), F.lit(0))
    else:
        kept = keys
        skipped = F.lit(0)
    return kept.join(sizes, LIB).select(LIB, "key", skipped.cast("bigint").alias("skipped"))


def collection_snapshot(collection_records: DataFrame, pulls: DataFrame) -> DataFrame:
    """Collections sent by the given pulls: ``(lib, key, parent_collection, name)``.

    Rows of one key in one snapshot are identical, so one per key is kept;
    a falsy parent (null, '', '0', 'false') becomes null.
    """
    return (
        collection_records.select("pull_id", F.col("data.key").alias("key"), "data.parentCollection", "data.name")
        .join(pulls.select(LIB, "pull_id"), "pull_id")
        .where(F.col("key").isNotNull())
        .select(
            LIB,
            "key",
            falsy_to_null("parentCollection").alias("parent_collection"),
            F.col("name"),
        )
        .dropDuplicates([LIB, "key"])
    )


def newest_pull(pulls: DataFrame) -> DataFrame:
    """Each library's newest pull (highest version, then highest pull id)."""
    best = pulls.groupBy(LIB).agg(F.max(F.struct("version", "pull_id")).alias("b"))
    return best.select(LIB, F.col("b.version").alias("version"), F.col("b.pull_id").alias("pull_id"))


def missing_bodies(pulls: DataFrame, version_maps: DataFrame, item_records: DataFrame) -> DataFrame:
    """``(lib, pull_id, key, version)``: keys a pull lists whose body it never sent.

    The versions map of a pull names every item changed since the library's
    previous pull; a listed key with no item row in the same pull was lost on
    the way and keeps its old stored row until it is sent again.
    """
    listed = (
        version_maps.dropDuplicates(["pull_id"])
        .select("pull_id", F.explode("versions").alias("key", "version"))
        .join(pulls.select(LIB, "pull_id"), "pull_id")
    )
    arrived = item_records.where(F.col("data.key").isNotNull()).select("pull_id", F.col("data.key").alias("key"))
    return listed.join(arrived, ["pull_id", "key"], "left_anti").select(LIB, "pull_id", "key", "version")


def successive_pulls(pulls: DataFrame) -> DataFrame:
    """``(lib, pull_id, previous_pull)``: each numbered pull and the library's pull before it.

    Pulls are ordered by version, then pull id; the window holds one narrow
    row per pull of a library (its sync count), never item rows.
    """
    w = Window.partitionBy(LIB).orderBy("version", "pull_id")
    return pulls.where(F.col("version").isNotNull()).select(LIB, "pull_id", F.lag("pull_id").over(w).alias("previous_pull"))


def collection_changes(pulls: DataFrame, collection_records: DataFrame) -> DataFrame:
    """Collections added, removed, renamed or moved between successive snapshots.

    Every pull carries its library's full collection list. Each pull after a
    library's first is compared with the one before it on collection key:
    ``change`` is ``added``, ``removed``, ``renamed`` (name differs, nulls
    compared as values) or ``moved`` (parent differs, a falsy parent counting
    as none); a collection both renamed and moved gives a row for each.
    """
    snapshot = (
        collection_records.where(F.col("data.key").isNotNull())
        .select(
            "pull_id",
            F.col("data.key").alias("key"),
            F.col("data.name").alias("name"),
            falsy_to_null("data.parentCollection").alias("parent"),
        )
        .dropDuplicates(["pull_id", "key"])
    )
    pairs = successive_pulls(pulls).where(F.col("previous_pull").isNotNull())
    new = pairs.join(snapshot, "pull_id").select(
        LIB, "pull_id", "previous_pull", "key", F.col("name").alias("new_name"), F.col("parent").alias("new_parent"), F.lit(True).alias("in_new")
    )
    old = pairs.join(snapshot.withColumnRenamed("pull_id", "previous_pull"), "previous_pull").select(
        LIB, "pull_id", "previous_pull", "key", F.col("name").alias("old_name"), F.col("parent").alias("old_parent"), F.lit(True).alias("in_old")
    )
    both = new.join(old, [LIB, "pull_id", "previous_pull", "key"], "full")
    in_new, in_old = F.coalesce("in_new", F.lit(False)), F.coalesce("in_old", F.lit(False))
    changes = F.filter(
        F.array(
            F.when(in_new & ~in_old, F.lit("added")),
            F.when(in_old & ~in_new, F.lit("removed")),
            F.when(in_new & in_old & ~F.col("new_name").eqNullSafe(F.col("old_name")), F.lit("renamed")),
            F.when(in_new & in_old & ~F.col("new_parent").eqNullSafe(F.col("old_parent")), F.lit("moved")),
        ),
        lambda c: c.isNotNull(),
    )
    return both.select(
        LIB, "pull_id", "previous_pull", "key", F.explode(changes).alias("change"), "old_name", "new_name", "old_parent", "new_parent"
    )
