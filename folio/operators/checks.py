"""Data-quality checks: torn and pending pulls, orphans, rule violations.

Each check returns the offending rows, so a sync can reject exactly the
libraries they belong to and report why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.text import all_digits, is_child_type

LIB = "user_or_group_prefix"

# Column limits of the stored tables, in characters.
KEY_LENGTH = 8
PREFIX_LENGTH = 20
TYPE_LENGTH = 20


def envelopes(*tables: DataFrame) -> DataFrame:
    """``(lib, pull_id, library_version)`` of every landed row of the tables."""
    parts = [t.select(LIB, "pull_id", "library_version") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def torn_pulls(*tables: DataFrame) -> DataFrame:
    """Pulls whose pages disagree on the version, or whose version is not a number.

    ``(lib, pull_id, versions)`` with the sorted distinct versions. The set per
    pull is combined map-side, so a pull with many pages stays cheap.
    """
    per_pull = envelopes(*tables).groupBy("pull_id").agg(
        F.min(LIB).alias(LIB),
        F.array_sort(F.collect_set("library_version")).alias("versions"),
        F.max(F.col("library_version").isNull().cast("int")).alias("has_null"),
    )
    single_ok = (F.size("versions") == 1) & all_digits(F.col("versions")[0]) & (F.col("has_null") == 0)
    return per_pull.where(~single_ok).select(LIB, "pull_id", "versions")


def pending_pulls(pull_marks: DataFrame, version_maps, deletion_logs, collection_records, item_records) -> DataFrame:
    """Pulls with landed pages but no completion mark: ``(lib, pull_id, item_rows)``."""
    pages = envelopes(version_maps, deletion_logs, collection_records).select(LIB, "pull_id", F.lit(0).alias("n"))
    items = item_records.select(LIB, "pull_id", F.lit(1).alias("n"))
    return (
        pages.unionByName(items)
        .join(pull_marks.select("pull_id"), "pull_id", "left_anti")
        .groupBy("pull_id")
        .agg(F.min(LIB).alias(LIB), F.sum("n").cast("bigint").alias("item_rows"))
        .select(LIB, "pull_id", "item_rows")
    )


def orphans(rows: DataFrame) -> DataFrame:
    """Rows whose ``parent_item`` names no row of the same library.

    ``rows`` needs ``(lib, key, parent_item)``; trashed parents count as present.
    """
    parents = rows.select(LIB, F.col("key").alias("parent_item")).distinct()
    return rows.where(F.col("parent_item").isNotNull()).join(parents, [LIB, "parent_item"], "left_anti").select(
        LIB, "key", "parent_item"
    )


def constraint_violations(rows: DataFrame, null_key_bodies: DataFrame | None = None) -> DataFrame:
    """``(lib, key, rule)`` per row and broken rule of the stored item table.

    Rules: ``key_length``, ``prefix_length``, ``type_length``,
    ``parent_length`` and ``parent_type`` on ``rows`` (lib, key, item_type,
    parent_item); ``null_key`` for each library in ``null_key_bodies``.
    """
    rules = [
        ("key_length", F.length("key") > KEY_LENGTH),
        ("prefix_length", F.length(LIB) > PREFIX_LENGTH),
        ("type_length", F.length("item_type") > TYPE_LENGTH),
        ("parent_length", F.length("parent_item") > KEY_LENGTH),
        ("parent_type", F.col("parent_item").isNotNull() & ~is_child_type("item_type")),
    ]
    broken = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    out = rows.select(LIB, "key", F.explode(F.filter(broken, lambda r: r.isNotNull())).alias("rule"))
    if null_key_bodies is not None:
        out = out.unionByName(
            null_key_bodies.select(LIB).distinct().select(LIB, F.lit(None).cast("string").alias("key"), F.lit("null_key").alias("rule"))
        )
    return out
