"""One record for each work, from all copies of it, and tags that name nearly the same items.

Records without copies pass through. Copies are merged in one grouped pass, which takes the first filled value
of each column; Spark combines them before the shuffle, so a work with very many copies is a few rows for each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.text import empty_to_null, sort_utf16

LIB = "user_or_group_prefix"
#: Parts that a tag's items are dealt into, to find its first ones without sorting them.
PARTS = 1024


def _tidy(strings: Column) -> Column:
    """Each string once, sorted as tags are."""
    return sort_utf16(F.array_distinct(F.filter(F.coalesce(strings, F.array()), lambda s: s.isNotNull())))


def merge_duplicates(records: DataFrame, clusters: DataFrame, columns: list[str]) -> DataFrame:
    """One row per work: a cluster of ``clusters``, or a record in none, named by its first member.

    ``records`` has ``(lib, key)``, ``item_type``, ``notes``, lists of ``creators``, ``tags`` and ``automatic_tags``, and
    text ``columns``. Members go by library and key. ``item_type`` and ``columns`` take their first value that is neither null nor '',
    ``creators`` the first list with entries. Tags and libraries are united, and notes joined by LF.
    """
    work = clusters.select(LIB, "key", F.struct("cluster_prefix", "cluster_key").alias("work"))
    members = records.join(work, [LIB, "key"], "left")
    no_names = F.array().cast("array<string>")
    united = ["libraries", "tags", "automatic_tags"]
    order = [LIB, "key", "copies", "libraries", "item_type", "creators", "tags", "automatic_tags", "notes", *columns]
    filled = ["item_type", *columns]

    alone = members.where(F.col("work").isNull()).select(
        LIB, "key", F.lit(1).cast("long").alias("copies"), F.array(LIB).alias("libraries"), F.coalesce("creators", no_names).alias("creators"),
        *[_tidy(F.col(c)).alias(c) for c in united[1:]], "notes", *[empty_to_null(c).alias(c) for c in filled],
    )

    copies = members.where(F.col("work").isNotNull())
    place = F.struct(LIB, "key")
    merged = copies.groupBy("work").agg(
        F.count("*").alias("copies"),
        F.coalesce(F.min_by("creators", F.when(F.size("creators") > 0, place)), no_names).alias("creators"),
        F.expr(f"listagg(notes, '\\n') WITHIN GROUP (ORDER BY struct({LIB}, key))").alias("notes"),
        *[F.min_by(c, F.when(F.col(c) != "", place)).alias(c) for c in filled],
    )
    # Distinct strings first, so that a work's lists never hold one twice on the way.
    listed = [copies.select("work", F.lit(c).alias("list"), F.explode(F.array(LIB) if c == "libraries" else F.col(c)).alias("entry")) for c in united]
    entries = listed[0].union(listed[1]).union(listed[2]).distinct()
    lists = entries.groupBy("work").agg(*[F.collect_list(F.when(F.col("list") == c, F.col("entry"))).alias(c) for c in united])
    lists = lists.select("work", F.array_sort("libraries").alias("libraries"), *[_tidy(F.col(c)).alias(c) for c in united[1:]])
    together = merged.join(lists, "work").select(F.col("work.cluster_prefix").alias(LIB), F.col("work.cluster_key").alias("key"), "*").drop("work")
    return alone.select(order).unionByName(together.select(order))


def tags_on_the_same_items(items: DataFrame, percent: int = 80) -> DataFrame:
    """``(lib, tag_a, tag_b, items_a, items_b, shared, jaccard)``: tags of a library whose item sets nearly coincide.

    They share at least ``percent`` of the items that have either. Such sets have a common item among the first
    of both, in any order of items. Here the order is a hash, dealt into ``PARTS``, and only tags that meet
    in these first parts, with sizes and places that allow enough common items, are compared in full.
    """
    tagged = items.select(LIB, "key", F.array_distinct(F.filter("tags", lambda t: t.isNotNull())).alias("tags"))
    held = tagged.select(LIB, "key", F.explode("tags").alias("tag"), F.pmod(F.xxhash64("key"), F.lit(PARTS)).alias("part"))
    tag = Window.partitionBy(LIB, "tag")
    parts = held.groupBy(LIB, "tag", "part").agg(F.count("*").alias("here"))
    parts = parts.select(LIB, "tag", "part", F.sum("here").over(tag).alias("n"), (F.sum("here").over(tag.orderBy("part")) - F.col("here")).alias("before"))
    # A set may miss so many of its items and one more, and still have one in common among them.
    first = parts.where(F.col("before") * 100 <= F.col("n") * (100 - percent))

    met = held.join(first, [LIB, "tag", "part"])
    a, b = [met.select(LIB, "key", F.col("tag").alias(f"tag_{end}"), F.col("n").alias(f"items_{end}"), F.col("before").alias(f"before_{end}")) for end in "ab"]
    both = F.col("items_a") + F.col("items_b")
    most = F.least(F.col("items_a") - F.col("before_a"), F.col("items_b") - F.col("before_b"))
    candidates = a.join(b, [LIB, "key"]).where((F.col("tag_a") < F.col("tag_b")) & ((100 + percent) * most >= percent * both))
    candidates = candidates.select(LIB, "tag_a", "tag_b", "items_a", "items_b").distinct()

    owners = tagged.select(LIB, F.explode("tags").alias("tag_a"), "tags")
    common = owners.join(candidates, [LIB, "tag_a"]).where(F.array_contains("tags", F.col("tag_b")))
    counted = common.groupBy(LIB, "tag_a", "tag_b", "items_a", "items_b").agg(F.count("*").alias("shared"))
    either = both - F.col("shared")
    return counted.where(100 * F.col("shared") >= percent * either).select("*", (F.col("shared") / either).alias("jaccard"))
