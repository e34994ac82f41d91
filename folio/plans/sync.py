"""One sync step: landed complete pulls applied onto stored state.

The step works on all libraries at once. Deciding what changes (newest event
per key, the trash cascade, validation and rejection) happens on a narrow
projection of ``(library, key, pull, parent, flags)``; the wide item bodies are
shuffled once, when the winning bodies are joined in and normalised.

Order of a step:

1. purge libraries the key can no longer read, from every state table;
2. pulls above each library's cursor are applied, the rest are replays;
3. per library and key the newest event wins (highest pull version; an
   upsert beats a tombstone of the same version);
4. tombstones remove rows, upserts replace whole rows;
5. each changed library is validated (torn pulls, orphans, rule violations,
   a null name) and a failing library keeps its prior rows, collections and
   cursor;
6. the trash cascade runs over the stored rows;
7. collections of changed libraries are replaced by their newest snapshot,
   cursors advance and one history entry is logged per changed library.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.functions.text import empty_to_null, is_child_type, truthy_text
from folio.operators import changes as C
from folio.operators.checks import constraint_violations, orphans, torn_pulls
from folio.operators.normalize import body_columns, sent_bodies, stored_schema_columns, url_origin
from folio.sources.catalog import FieldCatalog, library_catalog
from folio.session import cut
from folio.sources.landed import Landed

LIB = "user_or_group_prefix"
# Columns kept on stored items besides the stored schema: the pull that sent
# the row and which identifier its url came from.
PROVENANCE = ["pull_id", "url_source"]

LIBRARIES_SCHEMA = T.StructType(
    [T.StructField(LIB, T.StringType()), T.StructField("name", T.StringType()), T.StructField("version", T.IntegerType())]
)
COLLECTIONS_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in (LIB, "key", "parent_collection", "name")]
)
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField(LIB, T.StringType()),
        T.StructField("synced", T.TimestampNTZType()),
        T.StructField("version_from", T.IntegerType()),
        T.StructField("version_to", T.IntegerType()),
    ]
)
HISTORY_KEYS_SCHEMA = T.StructType(
    [
        T.StructField(LIB, T.StringType()),
        T.StructField("synced", T.TimestampNTZType()),
        T.StructField("action", T.StringType()),
        T.StructField("key", T.StringType()),
    ]
)


def items_schema(catalog: FieldCatalog) -> T.StructType:
    arr = T.ArrayType(T.StringType())
    core = [
        T.StructField(LIB, T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("parent_item", T.StringType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("item_type", T.StringType()),
        T.StructField("creators", arr),
        T.StructField("collections", arr),
        T.StructField("tags", arr),
        T.StructField("automatic_tags", arr),
    ]
    provenance = [T.StructField("pull_id", T.LongType()), T.StructField("url_source", T.StringType())]
    return T.StructType(core + [T.StructField(c, T.StringType()) for c in catalog.columns] + provenance)


@dataclass
class State:
    """The stored tables.

    ``items`` is the wide item table; ``collections`` the collection forest;
    ``libraries`` the version cursor and name per library; ``history`` one
    entry per sync of a changed library and ``history_keys`` the keys it
    reported, one row per (entry, action, key) so that no entry has to hold a
    whole library's keys in one row.
    """

    items: DataFrame
    collections: DataFrame
    libraries: DataFrame
    history: DataFrame
    history_keys: DataFrame


def empty_state(spark: SparkSession, catalog: FieldCatalog) -> State:
    def empty(schema):
        return spark.createDataFrame([], schema)

    return State(
        items=empty(items_schema(catalog)),
        collections=empty(COLLECTIONS_SCHEMA),
        libraries=empty(LIBRARIES_SCHEMA),
        history=empty(HISTORY_SCHEMA),
        history_keys=empty(HISTORY_KEYS_SCHEMA),
    )


@dataclass
class StepResult:
    """A step's new state plus what it found along the way.

    ``candidate`` holds the narrow rows of every library before rejection,
    with ``own_deleted`` and the cascaded ``deleted``; ``orphans`` and
    ``violations`` are checked on it; ``rejected`` is ``(lib, reason, count)``
    and ``skipped`` the changed keys left out by a limit. ``changed`` is false if
    the new state is the prior one.
    """

    state: State
    candidate: DataFrame
    orphans: DataFrame
    violations: DataFrame
    rejected: DataFrame
    skipped: DataFrame
    applied: DataFrame
    changed: bool = True


def accessible_libraries(landed: Landed) -> DataFrame:
    return library_catalog(landed.api_account, landed.group_list)


def all_marked_libraries(landed: Landed) -> DataFrame:
    """Every library with a complete pull, named from the catalogue when listed."""
    libs = C.complete_pulls(landed.pull_marks).select(LIB).distinct()
    return libs.join(accessible_libraries(landed), LIB, "left").select(LIB, "name")


def with_catalogue(items: DataFrame, catalog: FieldCatalog) -> DataFrame:
    """Stored items with the columns of ``catalog``: new ones are null, and those of fields it no longer has stay."""
    fields = items_schema(catalog).fields
    gained = {f.name: F.lit(None).cast(f.dataType) for f in fields if f.name not in items.columns}
    known = [f.name for f in fields if f.name not in PROVENANCE]
    former = [c for c in items.columns if c not in known and c not in PROVENANCE]
    return items.withColumns(gained).select(*known, *former, *PROVENANCE)


def purge(state: State, libraries: DataFrame) -> State:
    """Keep only rows of the given libraries, in all tables together."""
    keep = F.broadcast(libraries.select(LIB).distinct())

    def semi(df):
        return df.join(keep, LIB, "left_semi")

    return State(
        semi(state.items), semi(state.collections), semi(state.libraries), semi(state.history), semi(state.history_keys)
    )


def cascade(rows: DataFrame, hops: int | None = 2) -> DataFrame:
    """Trash children of trashed rows, ``hops`` times (``None``: to a fixpoint).

    ``rows`` needs ``(lib, key, parent_item, deleted)``; each pass sets
    ``deleted`` where the row's parent in the same library is trashed, and a
    flag is never cleared. The fixpoint variant lives in
    ``folio.operators.hierarchy``; this one joins once per pass.
    """
    if hops is None:
        from folio.operators.hierarchy import trash_fixpoint

        return trash_fixpoint(rows)
    out = rows
    for _ in range(hops):
        trashed = out.where("deleted").select(LIB, F.col("key").alias("parent_item"), F.lit(True).alias("parent_trashed"))
        out = (
            out.join(trashed, [LIB, "parent_item"], "left")
            .withColumn("deleted", F.col("deleted") | F.coalesce("parent_trashed", F.lit(False)))
            .drop("parent_trashed")
        )
        out = cut(out)
    return out


def sync(
    spark: SparkSession,
    landed: Landed,
    catalog: FieldCatalog,
    prior: State | None,
    synced: dt.datetime,
    libraries: DataFrame | None = None,
    limit: int = 0,
    hops: int | None = 2,
) -> StepResult:
    """Apply every complete pull of a readable library above its cursor.

    ``libraries`` is the readable-library catalogue ``(lib, name)``, by
    default built from the account and group list. ``limit`` caps the changed
    items fetched per library (0: all). ``prior=None`` is empty state, which
    makes this a full load.
    """
    if libraries is None:
        libraries = accessible_libraries(landed)
    libraries = libraries.select(LIB, "name")
    rebuild = prior is None
    if prior is None:
        prior = empty_state(spark, catalog)
    stored = prior
    prior = purge(prior, libraries)
    prior = replace(prior, items=with_catalogue(prior.items, catalog))

    synced_lit = C.time_literal(synced)

    # 2. Pulls: complete, readable, above the cursor.
    pulls = C.complete_pulls(landed.pull_marks).join(libraries.select(LIB), LIB, "left_semi")
    cursors = None if rebuild else prior.libraries.select(LIB, F.col("version").alias("cursor"))
    applied = cut(C.pulls_above_cursor(pulls, cursors))
    unordered = pulls.where(F.col("version").isNull()).select(LIB, "pull_id")
    if not rebuild and applied.isEmpty() and unordered.isEmpty():
        return _unchanged(spark, stored, prior, applied)
    changed_libs = applied.select(LIB).distinct()

    # Torn pulls among those this step would read, including pulls whose
    # version is not a number and so can never be ordered. The library is
    # the completion mark's: a stray page may name another.
    considered = applied.select(LIB, "pull_id").unionByName(unordered)
    if not rebuild:
        landed = landed.of_pulls(considered)
    pages = (landed.pull_marks, landed.version_maps, landed.deletion_logs, landed.collection_records, landed.item_records)
    torn = (
        torn_pulls(*(t.join(considered.select("pull_id"), "pull_id", "left_semi") for t in pages))
        .drop(LIB)
        .join(considered, "pull_id")
    )
    applied_bodies = landed.item_records.join(applied.select("pull_id"), "pull_id", "left_semi")

    # 3. Events per key.
    changed = cut(C.changed_keys(applied, landed.version_maps))
    tombs = cut(C.tombstone_keys(applied, landed.deletion_logs))
    changed_distinct = changed.select(LIB, "key").distinct()
    limited = C.limit_per_library(changed_distinct, limit)
    skipped = limited.groupBy(LIB).agg(F.max("skipped").alias("skipped"))
    upsert_keys = changed.join(limited.select(LIB, "key"), [LIB, "key"], "left_semi") if limit > 0 else changed

    # An upsert is a changed key whose body arrived in the same pull.
    upserts = cut(
        upsert_keys.select(LIB, "pull_id", "key", "pull_version").join(C.body_facts(applied_bodies), ["pull_id", "key"])
    )
    events = upserts.select(LIB, "key", "pull_id", "pull_version", F.lit(1).alias("kind")).unionByName(
        tombs.select(LIB, "key", "pull_id", "pull_version", F.lit(0).alias("kind"))
    )
    winners = cut(
        events.groupBy(LIB, "key")
        .agg(F.max(F.struct("pull_version", "kind", "pull_id")).alias("w"))
        .select(LIB, "key", F.col("w.pull_id").alias("pull_id"), F.col("w.kind").alias("kind"))
    )

    # 4. Candidate narrow rows: prior rows not touched, plus upserted bodies.
    new_rows = (
        winners.where(F.col("kind") == 1)
        .join(upserts.drop(LIB), ["pull_id", "key"])
        .select(
            LIB,
            "key",
            "pull_id",
            F.when(is_child_type("item_type"), empty_to_null("parent_raw")).alias("parent_item"),
            "item_type",
            truthy_text("deleted_raw").alias("own_deleted"),
        )
        .withColumn("deleted", F.col("own_deleted"))
    )
    prior_narrow = prior.items.select(
        LIB, "key", F.lit(None).cast("bigint").alias("pull_id"), "parent_item", "item_type",
        F.col("deleted").alias("own_deleted"), "deleted",
    )
    kept_narrow = prior_narrow.join(winners.select(LIB, "key"), [LIB, "key"], "left_anti")
    candidate = cut(kept_narrow.unionByName(new_rows.select(kept_narrow.columns)))

    # 5. Validation of changed libraries.
    changed_candidate = candidate.join(changed_libs, LIB, "left_semi")
    found_orphans = orphans(changed_candidate)
    null_key_bodies = (
        landed.item_records.where(F.col("data.key").isNull())
        .select("pull_id")
        .join(applied.select(LIB, "pull_id"), "pull_id")
    )
    violations = constraint_violations(changed_candidate, null_key_bodies)
    null_names = considered.select(LIB).distinct().join(libraries.where(F.col("name").isNull()).select(LIB), LIB, "left_semi")
    rejected = (
        torn.groupBy(LIB).agg(F.count(F.lit(1)).alias("count")).withColumn("reason", F.lit("torn_pull"))
        .unionByName(found_orphans.groupBy(LIB).agg(F.count(F.lit(1)).alias("count")).withColumn("reason", F.lit("orphan")))
        .unionByName(violations.groupBy(LIB).agg(F.count(F.lit(1)).alias("count")).withColumn("reason", F.lit("constraint")))
        .unionByName(null_names.select(LIB, F.lit(1).cast("bigint").alias("count"), F.lit("null_name").alias("reason")))
        .select(LIB, "reason", F.col("count").cast("bigint").alias("count"))
    )
    rejected = cut(rejected)
    rejected_libs = rejected.select(LIB).distinct()
    accepted_libs = changed_libs.join(rejected_libs, LIB, "left_anti")
    if not rebuild and accepted_libs.isEmpty():
        # Every changed library is rejected: nothing is committed, the
        # cascade included, and the findings are reported.
        return replace(_unchanged(spark, stored, prior, applied), orphans=found_orphans, violations=violations, rejected=rejected)

    # 6. Trash cascade over every stored row of libraries that are not rejected.
    cascaded = cascade(candidate, hops)
    final_narrow = cut(cascaded.join(rejected_libs, LIB, "left_anti"))

    # Wide rows: untouched prior rows keep their values, except flags the
    # cascade newly sets; upserted rows are normalised from their bodies.
    accepted_winners = winners.join(accepted_libs, LIB, "left_semi").select(LIB, "key", F.lit(True).alias("replaced"))
    prior_kept = prior.items
    if not rebuild:
        promoted = final_narrow.where(F.col("pull_id").isNull() & F.col("deleted") & ~F.col("own_deleted")).select(
            LIB, "key", F.lit(False).alias("replaced")
        )
        # Narrow rows are the hash table here, so wide ones are not sorted.
        touched = cut(accepted_winners.unionByName(promoted)).hint("shuffle_hash")
        prior_kept = (
            prior_kept.join(touched, [LIB, "key"], "left")
            .where(~F.coalesce("replaced", F.lit(False)))
            .withColumn("deleted", F.col("deleted") | F.col("replaced").isNotNull())
            .drop("replaced")
        )
    # The library is the pull's (from its completion mark), not the page
    # envelope's: a stray page naming another library cannot move an item.
    new_flags = final_narrow.where(F.col("pull_id").isNotNull()).select(LIB, "pull_id", "key", F.col("deleted").alias("final_deleted"))
    sent_columns = [*body_columns(catalog), url_origin().alias("url_source")]
    winning_bodies = sent_bodies(landed.item_records, new_flags, sent_columns)
    new_items = winning_bodies.withColumn("deleted", F.col("final_deleted")).select(stored_schema_columns(catalog) + PROVENANCE)
    items = prior_kept.unionByName(new_items, allowMissingColumns=True)

    # 7. Collections, cursors and history of accepted changed libraries.
    accepted_pulls = applied.join(accepted_libs, LIB, "left_semi")
    newest = C.newest_pull(accepted_pulls)
    collections = prior.collections.join(accepted_libs, LIB, "left_anti").unionByName(
        C.collection_snapshot(landed.collection_records, newest)
    )
    advanced = newest.join(libraries, LIB).select(LIB, "name", F.col("version").cast("int").alias("version"))
    libs_out = prior.libraries.join(accepted_libs, LIB, "left_anti").unionByName(advanced)

    cursor_of = accepted_pulls.groupBy(LIB).agg(F.max("cursor").alias("cursor"), F.max("version").alias("version"))
    entries = cursor_of.select(
        LIB,
        synced_lit.alias("synced"),
        F.col("cursor").cast("int").alias("version_from"),
        F.col("version").cast("int").alias("version_to"),
    )
    modified = changed_distinct.join(accepted_libs, LIB, "left_semi").select(
        LIB, synced_lit.alias("synced"), F.lit("modified").alias("action"), "key"
    )
    removed = (
        tombs.select(LIB, "key").distinct().join(accepted_libs, LIB, "left_semi")
        .select(LIB, synced_lit.alias("synced"), F.lit("deleted").alias("action"), "key")
    )
    history = prior.history.unionByName(entries)
    history_keys = prior.history_keys.unionByName(modified).unionByName(removed)

    state = State(items=items, collections=collections, libraries=libs_out, history=history, history_keys=history_keys)
    return StepResult(
        state=state,
        candidate=cascaded.select(LIB, "key", "parent_item", "item_type", "own_deleted", "deleted"),
        orphans=found_orphans,
        violations=violations,
        rejected=rejected,
        skipped=skipped,
        applied=applied,
    )


def _unchanged(spark: SparkSession, stored: State, prior: State, applied: DataFrame) -> StepResult:
    """A step with nothing to apply: nothing is logged, and state changes only by revoked libraries and new columns."""
    revoked = stored.libraries.join(prior.libraries.select(LIB), LIB, "left_anti")
    narrow = prior.items.select(
        LIB, "key", "parent_item", "item_type", F.col("deleted").alias("own_deleted"), "deleted"
    )
    none = spark.createDataFrame([], f"{LIB} string, key string, parent_item string")
    return StepResult(
        state=prior,
        candidate=narrow,
        orphans=none,
        violations=spark.createDataFrame([], f"{LIB} string, key string, rule string"),
        rejected=spark.createDataFrame([], f"{LIB} string, reason string, count bigint"),
        skipped=spark.createDataFrame([], f"{LIB} string, skipped bigint"),
        applied=applied,
        changed=stored.items.columns != prior.items.columns or not revoked.isEmpty(),
    )
