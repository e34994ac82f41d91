"""The published views and the joins they are built from.

The item views multiply each live item by its collections, manual tags and
automatic tags. Every join is done per item first (library name, notes,
collection paths) and the tag explosions come last, so the multiplied rows
are produced inside one task and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.text import is_child_type, mask_extra

LIB = "user_or_group_prefix"


def live_items(items: DataFrame) -> DataFrame:
    """Live bibliographic records: not trashed, typed, and not a note or attachment."""
    return items.where(~F.col("deleted") & F.col("item_type").isNotNull() & ~is_child_type("item_type"))


def join_library(items: DataFrame, libraries: DataFrame) -> DataFrame:
    """Items with their library's ``name``; items of an unknown library vanish."""
    return items.join(libraries.select(LIB, "name"), LIB)


def aggregate_notes(items: DataFrame) -> DataFrame:
    """``(lib, parent_item, notes)``: live child notes joined by LF in key order.

    Null bodies are skipped ('' stays an empty line); all-null gives null.
    """
    notes = items.where((F.col("item_type") == "note") & ~F.col("deleted") & F.col("parent_item").isNotNull())
    return notes.groupBy(LIB, "parent_item").agg(
        F.expr("listagg(abstract_note, '\\n') WITHIN GROUP (ORDER BY key)").alias("notes")
    )


def join_notes(items: DataFrame, notes: DataFrame) -> DataFrame:
    """Items with their direct notes (``notes``), null when none."""
    return items.join(notes.withColumnRenamed("parent_item", "key"), [LIB, "key"], "left")


def item_collections(items: DataFrame, collections: DataFrame) -> DataFrame:
    """``(lib, key, collection_key, collection)``: memberships in existing collections.

    Each distinct key of an item's ``collections`` that names a collection of
    its library gives one row; an item with no match gives one null row. The
    membership test is an equi join on exploded keys (not ``array_contains``,
    which would plan as a nested loop), then a left join back to the items.
    """
    members = items.select(LIB, "key", F.explode(F.array_distinct("collections")).alias("collection_key"))
    known = collections.select(LIB, F.col("key").alias("collection_key"), F.col("name").alias("collection"))
    matched = members.join(known, [LIB, "collection_key"])
    return items.select(LIB, "key").join(matched, [LIB, "key"], "left").select(LIB, "key", "collection_key", "collection")


def item_collection_paths(memberships: DataFrame, paths: DataFrame, libraries: DataFrame) -> DataFrame:
    """Memberships with ``parent_collections``: library name, then the collection's path.

    With no path (null, unreached, or no collection) it is the name alone; a
    null library name gives null.
    """
    with_path = memberships.join(
        paths.select(LIB, F.col("key").alias("collection_key"), "path"), [LIB, "collection_key"], "left"
    ).join(libraries.select(LIB, "name"), LIB, "left")
    return with_path.withColumn(
        "parent_collections", F.concat(F.col("name"), F.coalesce(F.col("path"), F.lit("")))
    )


def explode_tags(items: DataFrame) -> DataFrame:
    """One row per manual tag, repeats kept; none gives one null row."""
    return items.select(LIB, "key", F.explode_outer("tags").alias("tag"))


def explode_automatic_tags(items: DataFrame) -> DataFrame:
    """Manual tags crossed with automatic tags, each side at least one row."""
    return items.select(LIB, "key", F.explode_outer("tags").alias("tag"), "automatic_tags").select(
        LIB, "key", "tag", F.explode_outer("automatic_tags").alias("automatic_tag")
    )


def view_base(items: DataFrame, collections: DataFrame, libraries: DataFrame, paths: DataFrame) -> DataFrame:
    """Live items joined with library name, notes and collection rows."""
    live = live_items(items)
    # Notes and memberships are the hash tables here, so wide item rows are not sorted.
    notes = aggregate_notes(items).hint("shuffle_hash")
    members = item_collection_paths(item_collections(live, collections), paths, libraries).select(
        LIB, "key", "collection", "parent_collections"
    )
    return join_notes(join_library(live, libraries), notes).join(members.hint("shuffle_hash"), [LIB, "key"])


def _catalogue_tail(base: DataFrame) -> list[str]:
    fixed = {LIB, "key", "parent_item", "deleted", "item_type", "creators", "collections", "tags", "automatic_tags", "extra", "pull_id", "url_source"}
    return [c for c in base.columns if c not in fixed | {"name", "notes", "collection", "parent_collections"}]


def tagged_rows(base: DataFrame, with_key: bool = False) -> DataFrame:
    """One row per live item x existing collection x manual tag, with a list of automatic tags, from ``view_base``.

    ``each_automatic_tag`` and ``joined_automatic_tags`` make the two item views of it, row by row.
    """
    ident = [LIB, "key", "item_type"] if with_key else [LIB]
    return base.select(
        *ident,
        "name",
        F.array_join("creators", ", ").alias("creators"),
        "collection",
        "parent_collections",
        F.explode_outer("tags").alias("tag"),
        "automatic_tags",
        "notes",
        mask_extra("extra").alias("extra"),
        *_catalogue_tail(base),
    )


def each_automatic_tag(tagged: DataFrame, delimiter: str = ", ") -> DataFrame:
    """Rows of the item view: one per automatic tag, with all of them joined beside it."""
    at = tagged.columns.index("automatic_tags")
    joined = F.array_join("automatic_tags", delimiter).alias("all_automatic_tags")
    return tagged.select(*tagged.columns[:at], F.explode_outer("automatic_tags").alias("automatic_tag"), joined, *tagged.columns[at + 1 :])


def joined_automatic_tags(tagged: DataFrame, delimiter: str = ", ") -> DataFrame:
    """Rows of the bundled view: automatic tags as one text."""
    joined = F.array_join("automatic_tags", delimiter).alias("automatic_tag")
    return tagged.select(*[joined if c == "automatic_tags" else c for c in tagged.columns])


def items_view(base: DataFrame, delimiter: str = ", ", with_key: bool = False) -> DataFrame:
    """One row per live item x existing collection x manual tag x automatic tag, from ``view_base``."""
    return each_automatic_tag(tagged_rows(base, with_key), delimiter)


def items_view_changes(old: DataFrame, new: DataFrame, delimiter: str = ", ") -> DataFrame:
    """Rows of ``items_view`` that two view bases give in different numbers, with ``difference`` (new minus old copies).

    The bases are compared before tags multiply their rows, so rows of unchanged items are never built.
    Rows that agree in all but their tags are brought together first. Whatever tags make of them then
    stays in one task, so wide rows are shuffled once, and rows of one item are written side by side.
    Nulls are equal and differ from ''.
    """
    same = [LIB, "name", "creators", "collection", "parent_collections", "notes", "extra", *_catalogue_tail(new)]

    def copies(base: DataFrame, n: int) -> DataFrame:
        shown = base.withColumn("creators", F.array_join("creators", ", ")).withColumn("extra", mask_extra("extra"))
        return shown.select(*same, "tags", "automatic_tags", F.lit(n).cast("bigint").alias("difference"))

    def net(rows: DataFrame) -> DataFrame:
        return rows.groupBy([c for c in rows.columns if c != "difference"]).agg(F.sum("difference").alias("difference")).where("difference <> 0")

    changed = net(copies(old, -1).unionByName(copies(new, 1)).repartition(*same))
    at = same.index("notes")
    tagged = changed.select("difference", *same[:at], F.explode_outer("tags").alias("tag"), "automatic_tags", *same[at:])
    rows = each_automatic_tag(tagged, delimiter)
    return net(rows).select(rows.columns)


def bundled_view(base: DataFrame, delimiter: str = ", ", with_key: bool = False) -> DataFrame:
    """One row per live item x existing collection x manual tag, automatic tags joined, from ``view_base``."""
    return joined_automatic_tags(tagged_rows(base, with_key), delimiter)


def activity(history: DataFrame, history_keys: DataFrame) -> DataFrame:
    """``(lib, synced, action, key, version_from, version_to)``, distinct."""
    return (
        history_keys.join(history, [LIB, "synced"])
        .select(LIB, "synced", "action", "key", "version_from", "version_to")
        .distinct()
    )


def history_view(history: DataFrame, history_keys: DataFrame, libraries: DataFrame) -> DataFrame:
    """Logged modifications and deletions with the library's current name."""
    return (
        activity(history, history_keys)
        .join(libraries.select(LIB, F.col("name").alias("library")), LIB, "left")
        .select("synced", "library", "action", "key", "version_from", "version_to")
    )
