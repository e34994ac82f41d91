"""Items over time: every version ever received, what each edit changed, and how two states differ.

A version is one row with the library versions between which it was current, so any past state
is a filter: ``version_from <= v and (version_to is null or version_to > v)``. Intervals are
decided on narrow rows (library, key, pull, version); each wide body is joined once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.operators import changes as C
from folio.operators.normalize import STORED_CORE, body_columns, keyed_bodies, sent_bodies, stored_schema_columns
from folio.sources.catalog import FieldCatalog
from folio.sources.landed import Landed

LIB = "user_or_group_prefix"
VERSION_COLUMNS = [LIB, "key", "version_from", "version_to", "ended_by", "landed_at"]


def item_events(pulls: DataFrame, landed: Landed) -> DataFrame:
    """``(lib, key, pull_version, kind, pull_id)``: what happened to each key at each version.

    ``kind`` is 1 if a body arrived and 0 for a tombstone, which a body of the same version
    overrules. Of several pulls with one version, the highest id stands. ``pulls`` are complete
    ones with their ``version`` and ``cursor``.
    """
    sent = keyed_bodies(landed.item_records).select("pull_id", F.col("data.key").alias("key")).distinct()
    bodies = C.changed_keys(pulls, landed.version_maps).join(sent, ["pull_id", "key"], "left_semi")
    named = lambda rows, kind: rows.select(LIB, "key", "pull_version", F.struct(F.lit(kind).alias("kind"), "pull_id").alias("event"))
    events = named(bodies, 1).unionByName(named(C.tombstone_keys(pulls, landed.deletion_logs), 0))
    return events.groupBy(LIB, "key", "pull_version").agg(F.max("event").alias("event")).select(LIB, "key", "pull_version", "event.*")


def item_versions(pulls: DataFrame, landed: Landed, catalog: FieldCatalog) -> DataFrame:
    """``VERSION_COLUMNS`` and the other stored columns: one row per item and version with a body.

    ``version_to`` is the version of the item's next event and ``ended_by`` its kind, ``update`` or
    ``deletion``; both are null for the current row. ``deleted`` is the row's own trash flag.
    """
    following = F.lead(F.struct("pull_version", "kind")).over(Window.partitionBy(LIB, "key").orderBy("pull_version"))
    spans = item_events(pulls, landed).withColumn("next", following).where(F.col("kind") == 1)
    spans = spans.join(pulls.select("pull_id", "landed_at"), "pull_id").select(
        LIB,
        "pull_id",
        "key",
        F.col("pull_version").cast("int").alias("version_from"),
        F.col("next.pull_version").cast("int").alias("version_to"),
        F.when(F.col("next.kind") == 1, "update").when(F.col("next.kind") == 0, "deletion").alias("ended_by"),
        "landed_at",
    )
    rows = sent_bodies(landed.item_records, spans, body_columns(catalog))
    return rows.select(*VERSION_COLUMNS, *[c for c in stored_schema_columns(catalog) if c not in VERSION_COLUMNS])


def as_text(column: str, data_type: str) -> Column:
    """Values as text: lists as their entries joined by LF, flags as ``true`` or ``false``."""
    return F.array_join(column, "\n") if data_type.startswith("array") else F.col(column).cast("string")


def item_edits(versions: DataFrame) -> DataFrame:
    """``(lib, key, version, column, old_value, new_value)``: each column that an update changed.

    An item's successive versions are compared in one window over its rows, unless a deletion lies between them.
    """
    columns = [c for c in versions.columns if c not in VERSION_COLUMNS]
    types = dict(versions.dtypes)
    values = versions.select(*VERSION_COLUMNS, F.struct(*[as_text(c, types[c]).alias(c) for c in columns]).alias("old"))
    newer = F.lead("old").over(Window.partitionBy(LIB, "key").orderBy("version_from"))
    edits = values.withColumn("new", newer).where(F.col("ended_by") == "update")
    compared = F.array(*[F.struct(F.lit(c).alias("column"), F.col("old")[c].alias("old_value"), F.col("new")[c].alias("new_value")) for c in columns])
    changed = F.filter(compared, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return edits.select(LIB, "key", F.col("version_to").alias("version"), F.inline(changed))


def short_form(column: str, data_type: str) -> Column:
    """A value to be compared only: long text as its SHA-256 digest, which no short text can equal."""
    value = F.col(column)
    return F.when(F.length(value) > 40, F.sha2(value, 256)).otherwise(value) if data_type == "string" else value


def state_differences(kept: DataFrame, fresh: DataFrame) -> DataFrame:
    """``(lib, key, change, columns)``: how items would change if ``fresh`` replaced ``kept``.

    ``change`` is ``lost``, ``gained`` or ``changed``, the latter with its differing columns by name.
    Values are compared exactly, long texts by their digests, so that these need not be moved or sorted. Nulls are equal.
    A column that only one state has is null in the other.
    """
    columns = sorted({*kept.columns, *fresh.columns} - {LIB, "key"})
    packed = lambda rows, name: rows.select(LIB, "key", F.struct(*[(short_form(c, dict(rows.dtypes)[c]) if c in rows.columns else F.lit(None)).alias(c) for c in columns]).alias(name))
    both = packed(kept, "old").join(packed(fresh, "new"), [LIB, "key"], "full")
    differing = F.filter(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), c) for c in columns]), lambda c: c.isNotNull())
    change = F.when(F.col("new").isNull(), "lost").when(F.col("old").isNull(), "gained").when(F.size("differing") > 0, "changed")
    named = F.when(F.col("change") == "changed", F.col("differing")).otherwise(F.array().cast("array<string>"))
    rows = both.withColumn("differing", differing).withColumn("change", change).where(F.col("change").isNotNull())
    return rows.select(LIB, "key", "change", named.alias("columns"))
