"""Walking parent links: collection forests and item chains.

Parent links form forests with dirty edges (missing parents, cycles). Every
walk here advances one level per iteration with an equi join, so each level is
a distributed join; the frontier is cut from its lineage after each level so
plans stay small however deep the forest is. The number of iterations is the
depth of the deepest chain, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.session import cut

LIB = "user_or_group_prefix"


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def walk_down(nodes: DataFrame, start: DataFrame, step) -> DataFrame:
    """Breadth-first walk from ``start`` to children, level by level.

    ``nodes`` is ``(lib, key, parent, ...)`` and ``start`` the first level,
    whose rows have at least ``(lib, key)``. ``step(parent_level, children)``
    builds the next level from the children joined to their parent level
    (columns of the parent level are prefixed ``p_``). Returns every reached
    row. Nodes in cycles are never reached from outside them, so the walk ends.
    """
    levels = [cut(start)]
    level = levels[0]
    while True:
        parents = level.select([F.col(c).alias(c if c == LIB else f"p_{c}") for c in level.columns])
        joined = nodes.join(parents, (nodes[LIB] == parents[LIB]) & (nodes["parent"] == parents["p_key"])).drop(parents[LIB])
        level = cut(step(joined))
        if level.isEmpty():
            break
        levels.append(level)
    return _union_all(levels)


def collection_forest(collections: DataFrame) -> DataFrame:
    """``(lib, key, path, depth)`` for every collection reachable from a root.

    A root has a null parent, depth 1 and path ``', ' + name``; each child
    appends ``', ' + name`` to its parent's path, so a null name makes its
    path and all paths below it null (those collections are still reached).
    """
    nodes = collections.select(LIB, "key", F.col("parent_collection").alias("parent"), "name")
    roots = nodes.where(F.col("parent").isNull()).select(
        LIB, "key", F.concat(F.lit(", "), F.col("name")).alias("path"), F.lit(1).alias("depth")
    )
    return walk_down(
        nodes,
        roots,
        lambda j: j.select(
            LIB, "key", F.concat(F.col("p_path"), F.lit(", "), F.col("name")).alias("path"), (F.col("p_depth") + 1).alias("depth")
        ),
    )


def collection_paths(collections: DataFrame) -> DataFrame:
    return collection_forest(collections).select(LIB, "key", "path")


def collection_depths(collections: DataFrame) -> DataFrame:
    return collection_forest(collections).select(LIB, "key", F.col("depth").cast("int").alias("depth"))


def unreachable_collections(collections: DataFrame) -> DataFrame:
    """``(lib, key, reason)`` for collections no root reaches.

    Following parents from a collection ends at a root, or at a key that is not a stored collection
    (``missing_parent``), or never (``cycle``). Each round looks twice as far up, so a forest of depth n takes
    about log2(n) rounds, and every round's table has one narrow row per collection.
    """
    known = collections.select(LIB, F.col("key").alias("up"), F.lit(True).alias("stored"))
    end = F.when(F.col("up").isNull(), "root").when(F.col("stored").isNull(), "missing_parent")
    links = collections.select(LIB, "key", F.col("parent_collection").alias("up")).join(known, [LIB, "up"], "left")
    state = cut(links.select(LIB, "key", "up", end.alias("end")))
    before = -1
    while True:
        # Chains have no gaps: if no end was found at this distance, none is farther up.
        now = state.where("end is null").count()
        if now in (0, before):
            break
        before = now
        seen = state.join(_above(state, "up", "end"), [LIB, "up"], "left")
        state = cut(seen.select(LIB, "key", F.col("up_up").alias("up"), F.coalesce("end", "up_end").alias("end")))
    return state.select(LIB, "key", F.coalesce("end", F.lit("cycle")).alias("reason")).where("reason <> 'root'")


def ancestor_closure(nodes: DataFrame) -> DataFrame:
    """``(lib, node, anc, dist)``: every row reached by following parent links.

    ``nodes`` is ``(lib, key, parent)``. A link to a key with no row ends the
    chain, and a chain stops when it would revisit a row already on it, so
    cycles end. ``dist`` counts links; the node itself is not listed. Each round
    adds what the farthest row found so far had found, so rounds grow with the
    logarithm of the longest chain. No join is a broadcast: written tables are small on disk, but
    would go through the driver uncompressed in every round.
    """
    present = nodes.select(LIB, F.col("key").alias("parent")).distinct().hint("shuffle_hash")
    links = nodes.where("key <> parent").select(LIB, F.col("key").alias("node"), "parent").join(present, [LIB, "parent"], "left_semi")
    found = cut(links.select(LIB, "node", F.col("parent").alias("anc"), F.lit(1).alias("dist")))
    span = 1
    while True:
        farthest = found.where(F.col("dist") == span).select(LIB, "node", F.col("anc").alias("via"))
        above = found.select(LIB, F.col("node").alias("via"), "anc", (F.col("dist") + span).alias("dist"))
        more = farthest.join(above.hint("shuffle_hash"), [LIB, "via"]).where("node <> anc").select(LIB, "node", "anc", "dist")
        more = cut(more.join(found.hint("shuffle_hash"), [LIB, "node", "anc"], "left_anti"))
        if more.isEmpty():
            return found
        found = found.unionByName(more)
        span *= 2


def collection_closure(collections: DataFrame) -> DataFrame:
    return ancestor_closure(collections.select(LIB, "key", F.col("parent_collection").alias("parent")))


def _links(rows: DataFrame) -> DataFrame:
    """``(lib, key, up)``: rows with a parent among ``rows``."""
    known = rows.select(LIB, F.col("key").alias("up"))
    return rows.select(LIB, "key", F.col("parent_item").alias("up")).join(known, [LIB, "up"], "left_semi").select(LIB, "key", "up")


def _above(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` under the name ``up``, to be joined to those that point at them."""
    return rows.select(LIB, F.col("key").alias("up"), *[F.col(c).alias(f"up_{c}") for c in columns])


def trash_fixpoint(rows: DataFrame) -> DataFrame:
    """Trash cascade to a fixpoint: trashed when any ancestor row is.

    ``rows`` has ``(lib, key, parent_item, deleted)``; returns it with ``deleted`` set where the row or any row up its
    parent chain is trashed. Each round looks twice as far up, so a chain of n rows takes about log2(n) rounds,
    and every round's table has one narrow row per row.
    """
    links = _links(rows)
    state = cut(rows.select(LIB, "key", "deleted").join(links, [LIB, "key"], "left").withColumn("found", F.lit(False)))
    while True:
        seen = state.join(_above(state, "up", "deleted"), [LIB, "up"], "left")
        found = ~F.col("deleted") & F.coalesce("up_deleted", F.lit(False))
        state = cut(seen.select(LIB, "key", F.col("up_up").alias("up"), (F.col("deleted") | found).alias("deleted"), found.alias("found")))
        # Chains have no gaps: if no row found trash at this distance, none will farther up.
        if state.where("found").isEmpty():
            break
    return rows.drop("deleted").join(state.select(LIB, "key", "deleted"), [LIB, "key"]).select(rows.columns)


def rows_on_cycles(links: DataFrame) -> DataFrame:
    """``(lib, key)`` of rows that lead back to themselves, from ``(lib, key, up)``.

    Only they are still reached after any number of steps up. The number is doubled until no row drops out.
    """
    before = -1
    while True:
        reached = links.select(LIB, F.col("up").alias("key")).distinct()
        now = reached.count()
        if now in (0, before):
            return reached
        before = now
        links = cut(links.join(_above(links, "up"), [LIB, "up"]).select(LIB, "key", F.col("up_up").alias("up")))


def _tree_sizes(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``(lib, key, size, depth)``: rows in each row's tree, itself included, and links to the lowest one.

    After a round, sizes cover twice as many levels: a row's own, and those of the rows just below them.
    """
    state = rows.select(LIB, "key").join(links, [LIB, "key"], "left")
    state = cut(state.select(LIB, "key", "up", F.lit(1).cast("long").alias("size"), F.lit(0).alias("depth")))
    levels = 1
    while not state.where("up is not null").isEmpty():
        below = state.where("up is not null").groupBy(LIB, F.col("up").alias("key")).agg(F.sum("size").alias("more"), F.max("depth").alias("deeper"))
        grown = state.join(_above(state, "up"), [LIB, "up"], "left").join(below, [LIB, "key"], "left")
        size, depth = F.col("size") + F.coalesce("more", F.lit(0)), F.greatest("depth", F.col("deeper") + levels)
        state = cut(grown.select(LIB, "key", F.col("up_up").alias("up"), size.alias("size"), depth.alias("depth")))
        levels *= 2
    return state.drop("up")


def item_descendants(items: DataFrame) -> DataFrame:
    """``(lib, key, descendants, depth)`` for rows with at least one descendant.

    Rows on a cycle are below each other. They are counted apart: the trees below each are added up around the cycle.
    """
    links = cut(_links(items))
    cycles = cut(rows_on_cycles(links))
    trees = _tree_sizes(items, links.join(cycles, [LIB, "key"], "left_anti"))
    around = ancestor_closure(links.join(cycles, [LIB, "key"], "left_semi").withColumnRenamed("up", "parent"))
    joined = around.join(trees, (around["node"] == trees["key"]) & (around[LIB] == trees[LIB])).select(around[LIB], F.col("anc").alias("key"), "size", (F.col("depth") + F.col("dist")).alias("depth"))
    return (
        trees.unionByName(joined)
        .groupBy(LIB, "key")
        .agg((F.sum("size") - 1).alias("descendants"), F.max("depth").cast("int").alias("depth"))
        .where("descendants > 0")
    )
