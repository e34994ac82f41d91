"""Reports over the stored state: counts, rankings, lookups and coverage.

All are grouped aggregations with map-side partial aggregation. Distinct item
counts first reduce to distinct ``(group, item)`` pairs, so a hot tag or
creator held by a large share of items is combined inside each task before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.text import doi_normal_form, first_year, title_normal_form

LIB = "user_or_group_prefix"


def _distinct_items_per(pairs: DataFrame, group: list[str], out: str = "items") -> DataFrame:
    """Distinct items per group: distinct (group, key) pairs first, then a count."""
    return pairs.select(*group, "key").distinct().groupBy(*group).agg(F.count(F.lit(1)).cast("bigint").alias(out))


def tag_counts(live: DataFrame, column: str = "tags", name: str = "tag") -> DataFrame:
    """``(lib, <name>, items)``: distinct live items carrying each tag string."""
    pairs = live.select(LIB, "key", F.explode(column).alias(name)).where(F.col(name).isNotNull())
    return _distinct_items_per(pairs, [LIB, name])


def item_type_counts(live: DataFrame) -> DataFrame:
    return live.groupBy(LIB, "item_type").agg(F.count(F.lit(1)).cast("bigint").alias("items"))


def creator_item_counts(live: DataFrame) -> DataFrame:
    pairs = live.select(LIB, "key", F.explode("creators").alias("creator")).where(F.col("creator").isNotNull())
    return _distinct_items_per(pairs, [LIB, "creator"])


def pair_counts(live: DataFrame, column: str, a: str, b: str) -> DataFrame:
    """Unordered pairs of distinct strings on one item with their shared item count.

    Pairs are built per item from its own distinct values (a self join on the
    exploded values of one item, kept to ``a < b``), so the work per item is
    the square of its own list, never of a whole group.
    """
    values = live.select(LIB, "key", F.explode(F.array_distinct(column)).alias("v")).where(F.col("v").isNotNull())
    left = values.select(LIB, "key", F.col("v").alias(a))
    right = values.select(LIB, "key", F.col("v").alias(b))
    pairs = left.join(right, [LIB, "key"]).where(F.col(a) < F.col(b))
    return pairs.groupBy(LIB, a, b).agg(F.count(F.lit(1)).cast("bigint").alias("items"))


def top_per_library(counts: DataFrame, value: str, n: int) -> DataFrame:
    """The ``n`` highest-count values per library; ties by value ascending."""
    w = Window.partitionBy(LIB).orderBy(F.col("items").desc(), F.col(value).asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        LIB, F.col("rank").cast("int"), value, "items"
    )


def items_with_tag(live: DataFrame, tag: str) -> DataFrame:
    """Live items whose manual or automatic tags hold exactly ``tag``."""
    return live.where(F.array_contains("tags", tag) | F.array_contains("automatic_tags", tag)).select(LIB, "key", "title")


def library_overview(items: DataFrame, live: DataFrame, collections: DataFrame, libraries: DataFrame) -> DataFrame:
    per_items = items.groupBy(LIB).agg(
        F.count_if((F.col("item_type") == "note") & ~F.col("deleted")).alias("notes"),
        F.count_if((F.col("item_type") == "attachment") & ~F.col("deleted")).alias("attachments"),
        F.count_if(F.col("deleted")).alias("trashed"),
    )
    per_live = live.groupBy(LIB).agg(F.count(F.lit(1)).alias("live_items"))
    per_coll = collections.groupBy(LIB).agg(F.count(F.lit(1)).alias("collections"))
    out = libraries.select(LIB, "name").join(per_live, LIB, "left").join(per_items, LIB, "left").join(per_coll, LIB, "left")
    counts = ["live_items", "notes", "attachments", "trashed", "collections"]
    return out.select(LIB, "name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def duplicate_groups(live: DataFrame, normal, source: str, out: str) -> DataFrame:
    """Normal forms held by at least two live items, with item and library counts."""
    keyed = live.select(LIB, "key", normal(source).alias(out)).where(F.col(out).isNotNull())
    return (
        keyed.groupBy(out)
        .agg(F.count(F.lit(1)).cast("bigint").alias("items"), F.count_distinct(LIB).cast("bigint").alias("libraries"))
        .where(F.col("items") >= 2)
    )


def duplicate_dois(live: DataFrame) -> DataFrame:
    return duplicate_groups(live, doi_normal_form, "doi", "doi")


def duplicate_titles(live: DataFrame) -> DataFrame:
    return duplicate_groups(live, title_normal_form, "title", "title")


def items_per_year(live: DataFrame) -> DataFrame:
    return live.groupBy(LIB, first_year("date").alias("year")).agg(F.count(F.lit(1)).cast("bigint").alias("items"))


def attachment_types(items: DataFrame) -> DataFrame:
    att = items.where((F.col("item_type") == "attachment") & ~F.col("deleted"))
    return att.groupBy(LIB, F.col("type").alias("content_type"), F.col("archive_location").alias("link_mode")).agg(
        F.count(F.lit(1)).cast("bigint").alias("attachments")
    )


def note_counts(items: DataFrame, live: DataFrame) -> DataFrame:
    children = items.where(F.col("item_type").isin("note", "attachment") & ~F.col("deleted") & F.col("parent_item").isNotNull())
    per_parent = children.groupBy(LIB, F.col("parent_item").alias("key")).agg(
        F.count_if(F.col("item_type") == "note").alias("notes"),
        F.count_if(F.col("item_type") == "attachment").alias("attachments"),
    )
    return live.select(LIB, "key").join(per_parent, [LIB, "key"], "left").select(
        LIB,
        "key",
        F.coalesce("notes", F.lit(0)).cast("bigint").alias("notes"),
        F.coalesce("attachments", F.lit(0)).cast("bigint").alias("attachments"),
    )


def dangling_memberships(live: DataFrame, collections: DataFrame) -> DataFrame:
    members = live.select(LIB, "key", F.explode(F.array_distinct("collections")).alias("collection_key")).where(
        F.col("collection_key").isNotNull()
    )
    known = collections.select(LIB, F.col("key").alias("collection_key"))
    dangling = members.join(known, [LIB, "collection_key"], "left_anti")
    return dangling.groupBy(LIB, "collection_key").agg(F.count(F.lit(1)).cast("bigint").alias("items"))


def text_search(live_with_notes: DataFrame, term: str) -> DataFrame:
    """Live items whose title, abstract or notes hold ``term`` as a whole word.

    Text and term are lower-cased; a match is bounded by the text's ends or by
    characters that are neither letters nor digits.
    """
    import re

    t = re.escape(term.lower())
    pattern = f"(?<![\\p{{L}}\\p{{N}}]){t}(?![\\p{{L}}\\p{{N}}])"
    hits = [
        F.when(F.lower(F.col("title")).rlike(pattern), F.lit("title")),
        F.when(F.lower(F.col("abstract_note")).rlike(pattern), F.lit("abstract")),
        F.when(F.lower(F.col("notes")).rlike(pattern), F.lit("notes")),
    ]
    fields = F.filter(F.array(*hits), lambda x: x.isNotNull())
    return live_with_notes.select(LIB, "key", fields.alias("fields")).where(F.size("fields") > 0)


def spelling_variants(live: DataFrame, column: str = "tags", name: str = "tag") -> DataFrame:
    """Strings of an array column spelled differently that fold to the same form.

    The folded form is the title normal form (NFKC, lower-cased, white space
    collapsed and trimmed). ``(lib, folded, <name>, items)``: one row per exact
    spelling whose folded form has at least two spellings in the library,
    with its count of distinct live items.
    """
    counts = tag_counts(live, column, name).withColumn("folded", title_normal_form(name)).where(F.col("folded").isNotNull())
    shared = counts.groupBy(LIB, "folded").agg(F.count(F.lit(1)).alias("spellings")).where(F.col("spellings") >= 2)
    return counts.join(shared.select(LIB, "folded"), [LIB, "folded"]).select(LIB, "folded", name, "items")


def tag_variants(live: DataFrame) -> DataFrame:
    """Manual tags spelled differently but equal after folding, per library."""
    return spelling_variants(live, "tags", "tag")


def creator_name_variants(live: DataFrame) -> DataFrame:
    """Formatted creator names written differently but equal after folding, per library."""
    return spelling_variants(live, "creators", "creator")


def trash_restores(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows trashed in one stored state and not trashed in a later one.

    ``(lib, key, item_type, children_still_trashed)``: the cascade never
    clears a flag, so children of a restored row stay trashed until they are
    sent again; the count says how many of its direct children still are.
    """
    was = before.where(F.col("deleted")).select(LIB, "key")
    restored = after.where(~F.col("deleted")).select(LIB, "key", "item_type").join(was, [LIB, "key"], "left_semi")
    stuck = (
        after.where(F.col("deleted") & F.col("parent_item").isNotNull())
        .groupBy(LIB, F.col("parent_item").alias("key"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return restored.join(stuck, [LIB, "key"], "left").select(
        LIB, "key", "item_type", F.coalesce("n", F.lit(0)).cast("bigint").alias("children_still_trashed")
    )
