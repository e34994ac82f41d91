"""Runnable jobs: each takes ``(spark, source)`` and returns a DataFrame.

``source`` is a folder of landed tables (see ``folio.sources.landed``). Jobs
over stored state share one ``Workspace`` per session and folder, so the full
load runs once however many reports read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.functions.text import (
    empty_to_null,
    falsy_to_null,
    mask_extra,
    parse_delimiter,
    version_number,
)
from folio.operators import analytics as A
from folio.operators import changes as C
from folio.operators import checks as K
from folio.operators import hierarchy as H
from folio.operators import normalize as N
from folio.operators import views as V
from folio.plans.recurring import publish_for_lookup, publish_views
from folio.plans.sync import State, cascade
from folio.plans.workspace import STEP_CUTOFF, workspace
from folio.session import cut
from folio.sinks.publish import materialize
from folio.sources.catalog import field_catalog as _field_catalog
from folio.sources.catalog import library_catalog as _library_catalog
from folio.sources.catalog import snake_case_columns as _snake_case_columns
from folio.sources.landed import read_landed

LIB = "user_or_group_prefix"

# Parameters of the standard reports.
TRIAL_LIMIT = 100
BUNDLE_DELIMITER = "CrLf"
VIEW_DELIMITER = "comma"
LOOKUP_TAG = "to read"
SEARCH_TERM = "anbelta"
LOOKUP_COLUMNS = " title,doi ,Title,,nosuch,tag"


def _ws(spark, source):
    return workspace(spark, source)


def _stored(ws, state: State | None = None) -> DataFrame:
    state = state or ws.rebuild.state
    return state.items


def _live(ws, state: State | None = None) -> DataFrame:
    return V.live_items(_stored(ws, state))


def _paths(ws, state: State) -> DataFrame:
    return H.collection_paths(state.collections)


# Catalogues and scans


def library_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Libraries the API key can read, with display names."""
    landed = read_landed(spark, source, catalogue_fields=[])
    return _library_catalog(landed.api_account, landed.group_list)


def field_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Canonical catalogue fields, their column names and first position."""
    return _field_catalog(read_landed(spark, source, catalogue_fields=[]).field_list)


def snake_case_columns(spark: SparkSession, source: str) -> DataFrame:
    """Every catalogue field with the column name it is stored under."""
    return _snake_case_columns(read_landed(spark, source, catalogue_fields=[]).field_list)


def scan_items(spark: SparkSession, source: str) -> DataFrame:
    """Landed item pages unwrapped, repeats and incomplete pulls kept."""
    items = read_landed(spark, source).item_records
    return items.select(
        LIB,
        "pull_id",
        "library_version",
        F.col("data.key").alias("key"),
        F.col("data.version").alias("version"),
        F.col("data.itemType").alias("item_type"),
        F.col("data.deleted").alias("deleted_raw"),
        F.col("data.parentItem").alias("parent_item"),
    )


def scan_collections(spark: SparkSession, source: str) -> DataFrame:
    """Landed collection pages as library, key, parent (falsy as null) and name."""
    cols = read_landed(spark, source, catalogue_fields=[]).collection_records
    return cols.select(
        LIB,
        "pull_id",
        F.col("data.key").alias("key"),
        falsy_to_null("data.parentCollection").alias("parent_collection"),
        F.col("data.name").alias("name"),
    )


# Pull-level feeds


def _early_cursors(landed):
    return C.cursors_from_marks(landed.pull_marks, STEP_CUTOFF)


def _pulls_after_early_cursor(landed):
    return C.pulls_above_cursor(C.complete_pulls(landed.pull_marks), _early_cursors(landed))


def changed_keys(spark: SparkSession, source: str) -> DataFrame:
    """Item keys changed since each library's cursor (pulls marked before mid-2024)."""
    landed = read_landed(spark, source, catalogue_fields=[])
    out = C.changed_keys(_pulls_after_early_cursor(landed), landed.version_maps)
    return out.select(LIB, "pull_id", "key", "version")


def tombstone_keys(spark: SparkSession, source: str) -> DataFrame:
    """Item keys deleted since each library's cursor."""
    landed = read_landed(spark, source, catalogue_fields=[])
    return C.tombstone_keys(_pulls_after_early_cursor(landed), landed.deletion_logs).select(LIB, "pull_id", "key")


def torn_pulls(spark: SparkSession, source: str) -> DataFrame:
    """Pulls whose pages disagree on the library version or carry no number."""
    l = read_landed(spark, source, catalogue_fields=[])
    return K.torn_pulls(l.pull_marks, l.version_maps, l.deletion_logs, l.collection_records, l.item_records)


def pending_pulls(spark: SparkSession, source: str) -> DataFrame:
    """Pulls with landed pages but no completion mark yet."""
    l = read_landed(spark, source, catalogue_fields=[])
    return K.pending_pulls(l.pull_marks, l.version_maps, l.deletion_logs, l.collection_records, l.item_records)


def stale_libraries(spark: SparkSession, source: str) -> DataFrame:
    """Readable libraries whose newest landed version differs from the cursor."""
    landed = read_landed(spark, source, catalogue_fields=[])
    remote = C.complete_pulls(landed.pull_marks).groupBy(LIB).agg(F.max("version").alias("remote"))
    libs = _library_catalog(landed.api_account, landed.group_list).select(LIB)
    out = libs.join(remote.where(F.col("remote").isNotNull()), LIB).join(_early_cursors(landed), LIB, "left")
    out = out.select(LIB, F.coalesce("cursor", F.lit(0)).cast("int").alias("cursor"), F.col("remote").cast("int"))
    return out.where(F.col("cursor") != F.col("remote"))


def limit_changes(spark: SparkSession, source: str) -> DataFrame:
    """Trial-run cap: the first 100 changed keys per library, with the count skipped."""
    landed = read_landed(spark, source, catalogue_fields=[])
    applied = C.pulls_above_cursor(C.complete_pulls(landed.pull_marks), None)
    keys = C.changed_keys(applied, landed.version_maps).select(LIB, "key").distinct()
    return C.limit_per_library(keys, TRIAL_LIMIT)


def _marked(landed):
    return C.complete_pulls(landed.pull_marks)


def _map_sizes(landed):
    return landed.version_maps.dropDuplicates(["pull_id"]).select("pull_id", F.size("versions").cast("bigint").alias("listed"))


def _tombstone_counts(landed):
    return landed.deletion_logs.dropDuplicates(["pull_id"]).select(
        "pull_id",
        F.size(F.coalesce(F.array_distinct(F.filter(C.deleted_items(), lambda k: k.isNotNull())), F.array())).cast("bigint").alias("tombstones"),
    )


def missing_bodies(spark: SparkSession, source: str) -> DataFrame:
    """Keys each complete pull lists in its version map but sent no body for."""
    landed = read_landed(spark, source, catalogue_fields=[])
    return C.missing_bodies(_marked(landed), landed.version_maps, landed.item_records)


def collection_changes(spark: SparkSession, source: str) -> DataFrame:
    """Collections added, removed, renamed or moved between a library's successive complete pulls."""
    landed = read_landed(spark, source, catalogue_fields=[])
    return C.collection_changes(_marked(landed), landed.collection_records)


def daily_activity(spark: SparkSession, source: str) -> DataFrame:
    """Per library and day: completed pulls, changed keys and tombstones landed."""
    landed = read_landed(spark, source, catalogue_fields=[])
    pulls = _marked(landed).join(_map_sizes(landed), "pull_id", "left").join(_tombstone_counts(landed), "pull_id", "left")
    return pulls.groupBy(LIB, F.to_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("pulls"),
        F.coalesce(F.sum("listed"), F.lit(0)).cast("bigint").alias("changed_keys"),
        F.coalesce(F.sum("tombstones"), F.lit(0)).cast("bigint").alias("tombstones"),
    )


def _listed_keys(landed):
    pulls = _marked(landed).select(LIB, "pull_id", "landed_at")
    maps = landed.version_maps.dropDuplicates(["pull_id"]).select("pull_id", F.explode(F.map_keys("versions")).alias("key"))
    return maps.join(pulls, "pull_id")


def key_churn(spark: SparkSession, source: str) -> DataFrame:
    """The hundred item keys changed in the most complete pulls."""
    landed = read_landed(spark, source, catalogue_fields=[])
    counts = _listed_keys(landed).groupBy(LIB, "key").agg(F.count_distinct("pull_id").cast("bigint").alias("changes"))
    top = counts.orderBy(F.col("changes").desc(), F.col(LIB).asc(), F.col("key").asc()).limit(100)
    w = Window.orderBy(F.col("changes").desc(), F.col(LIB).asc(), F.col("key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), LIB, "key", "changes")


def library_growth(spark: SparkSession, source: str) -> DataFrame:
    """Per library and month, item keys seen for the first time."""
    landed = read_landed(spark, source, catalogue_fields=[])
    first = _listed_keys(landed).groupBy(LIB, "key").agg(F.min("landed_at").alias("first"))
    return first.groupBy(LIB, F.trunc(F.to_date("first"), "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("new_keys")
    )


def pull_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Per complete pull: item bodies, listed keys, tombstones and collections."""
    landed = read_landed(spark, source, catalogue_fields=[])
    bodies = (
        landed.item_records.where(F.col("data.key").isNotNull())
        .select("pull_id", F.col("data.key").alias("key"))
        .distinct()
        .groupBy("pull_id")
        .agg(F.count(F.lit(1)).alias("bodies"))
    )
    colls = (
        landed.collection_records.where(F.col("data.key").isNotNull())
        .select("pull_id", F.col("data.key").alias("key"))
        .distinct()
        .groupBy("pull_id")
        .agg(F.count(F.lit(1)).alias("collections"))
    )
    out = (
        _marked(landed)
        .join(bodies, "pull_id", "left")
        .join(_map_sizes(landed), "pull_id", "left")
        .join(_tombstone_counts(landed), "pull_id", "left")
        .join(colls, "pull_id", "left")
    )
    counts = ["bodies", "listed", "tombstones", "collections"]
    return out.select(
        "pull_id", LIB, F.col("library_version").alias("version"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


# Normalisation of bodies


def _bodies(spark, source):
    ws = _ws(spark, source)
    return ws, N.keyed_bodies(ws.landed.item_records)


def normalize_items(spark: SparkSession, source: str) -> DataFrame:
    """Every distinct landed body as a row of the stored item schema."""
    ws, bodies = _bodies(spark, source)
    return N.normalize_items(bodies, ws.catalog).distinct()


def core_columns(spark: SparkSession, source: str) -> DataFrame:
    """Key, library, type, trash flag and collection list of each body."""
    return N.core_columns_of(_bodies(spark, source)[1]).distinct()


def split_tags(spark: SparkSession, source: str) -> DataFrame:
    """Manual and automatic tag lists of each body, sorted."""
    return N.split_tags_of(_bodies(spark, source)[1]).distinct()


def format_creators(spark: SparkSession, source: str) -> DataFrame:
    """Formatted creator names of each body (null on notes and attachments)."""
    return N.format_creators_of(_bodies(spark, source)[1]).distinct()


def project_fields(spark: SparkSession, source: str) -> DataFrame:
    """One column per canonical catalogue field, empty values as null."""
    ws, bodies = _bodies(spark, source)
    return N.project_fields_of(bodies, ws.catalog).distinct()


def resolve_aliases(spark: SparkSession, source: str) -> DataFrame:
    """Canonical fields of regular items with type-specific aliases folded in."""
    out = N.resolve_aliases_of(_bodies(spark, source)[1])
    order = ["title", "publication_title", "type", "publisher", "medium", "number", "volume", "pages", "date"]
    return out.select("pull_id", "key", *order).distinct()


def project_children(spark: SparkSession, source: str) -> DataFrame:
    """Notes and attachments with parent link and reused catalogue columns."""
    return N.project_children_of(_bodies(spark, source)[1]).distinct()


def extract_identifiers(spark: SparkSession, source: str) -> DataFrame:
    """PubMed and PubMed Central ids from the labelled lines of ``extra``."""
    return N.extract_identifiers_of(_bodies(spark, source)[1]).distinct()


def resolve_url(spark: SparkSession, source: str) -> DataFrame:
    """The url of each body, filled from PMCID, DOI or PMID when empty."""
    return N.resolve_url_of(_bodies(spark, source)[1]).distinct()


# Sync and state


def _stored_columns(ws) -> list[str]:
    return N.stored_schema_columns(ws.catalog)


def rebuild_state(spark: SparkSession, source: str) -> DataFrame:
    """Full load: the stored item table after syncing every library from zero."""
    ws = _ws(spark, source)
    return ws.rebuild.state.items.select(_stored_columns(ws))


def sync_step(spark: SparkSession, source: str) -> DataFrame:
    """Incremental sync: newer complete pulls applied onto the mid-2024 state, and its views published."""
    ws = _ws(spark, source)
    state = ws.second_step.state
    publish_views(state, ws.path("views/after-step"), parse_delimiter(VIEW_DELIMITER))
    return state.items.select(_stored_columns(ws))


def replace_collections(spark: SparkSession, source: str) -> DataFrame:
    """Stored collections after the full load."""
    return _ws(spark, source).rebuild.state.collections


def advance_cursors(spark: SparkSession, source: str) -> DataFrame:
    """Version cursor and name of each library after the full load."""
    return _ws(spark, source).rebuild.state.libraries.select(LIB, "name", "version")


def _history_entries(state: State) -> DataFrame:
    keys = state.history_keys.groupBy(LIB, "synced").agg(
        F.array_sort(F.collect_set(F.when(F.col("action") == "modified", F.col("key")))).alias("modified"),
        F.array_sort(F.collect_set(F.when(F.col("action") == "deleted", F.col("key")))).alias("deleted_items"),
    )
    empty = F.array().cast("array<string>")
    return state.history.join(keys, [LIB, "synced"], "left").select(
        LIB,
        "synced",
        "version_from",
        "version_to",
        F.coalesce("modified", empty).alias("modified"),
        F.coalesce("deleted_items", empty).alias("deleted_items"),
    )


def history_entries(spark: SparkSession, source: str) -> DataFrame:
    """History log of the full load: one entry per library, with its key lists."""
    return _history_entries(_ws(spark, source).rebuild.state)


def _views(ws, state: State, delimiter: str = ", ", with_key: bool = False):
    base = V.view_base(state.items, state.collections, state.libraries, _paths(ws, state))
    return V.items_view(base, delimiter, with_key), V.bundled_view(base, delimiter, with_key)


def sync_report(spark: SparkSession, source: str) -> DataFrame:
    """End-of-run counts: stored, non-trashed and rows of each item view."""
    ws = _ws(spark, source)
    state = ws.rebuild.state
    items_view, bundled = _views(ws, state)
    tally = ["total_items", "live_items", "items_view_rows", "bundled_view_rows"]

    def flags(total, live, view, bundle):
        return [F.lit(total).alias(tally[0]), live.alias(tally[1]), F.lit(view).alias(tally[2]), F.lit(bundle).alias(tally[3])]

    # One pass over a union of flagged rows: no join between the counts.
    rows = (
        state.items.select(*flags(1, (~F.col("deleted")).cast("int"), 0, 0))
        .unionByName(items_view.select(*flags(0, F.lit(0), 1, 0)))
        .unionByName(bundled.select(*flags(0, F.lit(0), 0, 1)))
    )
    return rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in tally])


def rejected_libraries(spark: SparkSession, source: str) -> DataFrame:
    """Libraries the full load left unchanged, with each reason and its count."""
    return _ws(spark, source).rebuild.step.rejected


def purge_revoked(spark: SparkSession, source: str) -> DataFrame:
    """Stored items left after dropping libraries the key can no longer read."""
    from folio.plans.sync import purge

    ws = _ws(spark, source)
    libs = _library_catalog(ws.landed.api_account, ws.landed.group_list)
    return purge(ws.rebuild_all_libraries.state, libs).items.select(LIB, "key")


def apply_tombstones(spark: SparkSession, source: str) -> DataFrame:
    """Mid-2024 state with the later tombstones applied (children stay)."""
    ws = _ws(spark, source)
    prior = ws.first_step.state
    tombs = C.tombstone_keys(_pulls_after_early_cursor(ws.landed), ws.landed.deletion_logs)
    return prior.items.join(tombs.select(LIB, "key"), [LIB, "key"], "left_anti").select(LIB, "key", "parent_item")


def cascade_trash(spark: SparkSession, source: str) -> DataFrame:
    """Each candidate row's own trash flag and the flag after two cascade passes."""
    return _ws(spark, source).rebuild.step.candidate.select(LIB, "key", "own_deleted", "deleted")


def upsert_items(spark: SparkSession, source: str) -> DataFrame:
    """Mid-2024 state with later changed bodies upserted (whole rows, last write wins)."""
    ws = _ws(spark, source)
    prior = ws.first_step.state
    cursors = prior.libraries.select(LIB, F.col("version").alias("cursor"))
    applied = C.pulls_above_cursor(C.complete_pulls(ws.landed.pull_marks), cursors)
    # The newest body of each key is chosen on narrow rows. Its library comes from the pull.
    changed = C.changed_keys(applied, ws.landed.version_maps).select(LIB, "pull_id", "key", "pull_version")
    sent = N.keyed_bodies(ws.landed.item_records).select("pull_id", F.col("data.key").alias("key"))
    newest = changed.join(sent, ["pull_id", "key"], "left_semi").groupBy(LIB, "key").agg(F.max(F.struct("pull_version", "pull_id")).alias("w"))
    newest = cut(newest.select(LIB, "key", F.col("w.pull_id").alias("pull_id")))
    columns = _stored_columns(ws)
    changes = N.sent_bodies(ws.landed.item_records, newest, N.body_columns(ws.catalog)).select(columns)
    return prior.items.select(columns).join(newest.hint("shuffle_hash"), [LIB, "key"], "left_anti").unionByName(changes)


def orphans(spark: SparkSession, source: str) -> DataFrame:
    """Candidate rows whose parent row is missing after the whole full load."""
    return _ws(spark, source).rebuild.step.orphans


def constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    """Candidate rows breaking the stored table's rules, one row per rule."""
    return _ws(spark, source).rebuild.step.violations


# History


def _activity_rows(spark, source, action: str | None) -> DataFrame:
    state = _ws(spark, source).second_step.state
    rows = V.activity(state.history, state.history_keys)
    if action is not None:
        rows = rows.where(F.col("action") == action).drop("action")
    return rows


def deleted_activity(spark: SparkSession, source: str) -> DataFrame:
    """One row per key a logged sync deleted."""
    return _activity_rows(spark, source, "deleted").select(LIB, "synced", "key", "version_from", "version_to")


def modified_activity(spark: SparkSession, source: str) -> DataFrame:
    """One row per key a logged sync reported changed."""
    return _activity_rows(spark, source, "modified").select(LIB, "synced", "key", "version_from", "version_to")


def activity(spark: SparkSession, source: str) -> DataFrame:
    """Distinct union of deleted and modified activity."""
    return _activity_rows(spark, source, None).select(LIB, "synced", "action", "key", "version_from", "version_to")


def publish_history_view(spark: SparkSession, source: str) -> DataFrame:
    """The change-history view over the incremental sync's log."""
    ws = _ws(spark, source)
    state = ws.second_step.state
    return materialize(V.history_view(state.history, state.history_keys, state.libraries), ws.path("views/history"))


# Views and their parts


def live_items(spark: SparkSession, source: str) -> DataFrame:
    """Live bibliographic records of the full load."""
    return _live(_ws(spark, source)).select(LIB, "key", "item_type")


def join_library(spark: SparkSession, source: str) -> DataFrame:
    """Stored items with their library's name."""
    ws = _ws(spark, source)
    state = ws.rebuild.state
    return V.join_library(state.items, state.libraries).select(LIB, "key", "name")


def item_collections(spark: SparkSession, source: str) -> DataFrame:
    """Each live item's memberships in existing collections of its library."""
    ws = _ws(spark, source)
    return V.item_collections(_live(ws), ws.rebuild.state.collections)


def collection_paths(spark: SparkSession, source: str) -> DataFrame:
    """Name path of every collection reachable from a root."""
    return H.collection_paths(_ws(spark, source).rebuild.state.collections)


def item_collection_paths(spark: SparkSession, source: str) -> DataFrame:
    """Each live item's collection rows with library name and collection path."""
    ws = _ws(spark, source)
    state = ws.rebuild.state
    members = V.item_collections(_live(ws), state.collections)
    return V.item_collection_paths(members, _paths(ws, state), state.libraries).select(
        LIB, "key", "collection_key", "parent_collections"
    )


def explode_tags(spark: SparkSession, source: str) -> DataFrame:
    """One row per manual tag of each live item (a null row when none)."""
    return V.explode_tags(_live(_ws(spark, source)))


def explode_automatic_tags(spark: SparkSession, source: str) -> DataFrame:
    """Manual tags crossed with automatic tags per live item."""
    return V.explode_automatic_tags(_live(_ws(spark, source)))


def aggregate_notes(spark: SparkSession, source: str) -> DataFrame:
    """Live child notes of each parent, joined in key order."""
    return V.aggregate_notes(_stored(_ws(spark, source)))


def join_notes(spark: SparkSession, source: str) -> DataFrame:
    """Each live item with its direct notes."""
    ws = _ws(spark, source)
    return V.join_notes(_live(ws), V.aggregate_notes(_stored(ws))).select(LIB, "key", "notes")


def mask_extra_text(spark: SparkSession, source: str) -> DataFrame:
    """Live items' ``extra`` blanked where it holds a colon."""
    return _live(_ws(spark, source)).select(LIB, "key", mask_extra("extra").alias("extra"))


def bundle_automatic_tags(spark: SparkSession, source: str) -> DataFrame:
    """Each stored item's automatic tags joined with the configured delimiter."""
    delimiter = parse_delimiter(BUNDLE_DELIMITER)
    return _stored(_ws(spark, source)).select(LIB, "key", F.array_join("automatic_tags", delimiter).alias("automatic_tag"))


def publish_items_view(spark: SparkSession, source: str) -> DataFrame:
    """Write the flattened item view and return it."""
    delimiter = parse_delimiter(VIEW_DELIMITER)
    ws = _ws(spark, source)
    return materialize(_views(ws, ws.rebuild.state, delimiter)[0], ws.path("views/items"))


def publish_bundled_view(spark: SparkSession, source: str) -> DataFrame:
    """Write the item view with automatic tags bundled and return it."""
    delimiter = parse_delimiter(VIEW_DELIMITER)
    ws = _ws(spark, source)
    return materialize(_views(ws, ws.rebuild.state, delimiter)[1], ws.path("views/items_bundled_autotags"))


def lookup_layout(spark: SparkSession, source: str) -> DataFrame:
    """Rewrite both item views clustered for lookups; report unknown columns."""
    ws = _ws(spark, source)
    delimiter = parse_delimiter(VIEW_DELIMITER)
    return publish_for_lookup(ws.rebuild.state, ws.path("views"), ws.path("lookup"), delimiter, LOOKUP_COLUMNS)[1]


# Reports over live items


def items_per_collection_tag(spark: SparkSession, source: str) -> DataFrame:
    """Live items per library, collection path and manual tag."""
    ws = _ws(spark, source)
    bundled = _views(ws, ws.rebuild.state, with_key=True)[1]
    return (
        bundled.select(LIB, "parent_collections", "tag", "key")
        .distinct()
        .groupBy(LIB, "parent_collections", "tag")
        .agg(F.count(F.lit(1)).cast("bigint").alias("items"))
    )


def tag_counts(spark: SparkSession, source: str) -> DataFrame:
    """Live items per manual tag and library."""
    return A.tag_counts(_live(_ws(spark, source)))


def automatic_tag_counts(spark: SparkSession, source: str) -> DataFrame:
    """Live items per automatic tag and library."""
    return A.tag_counts(_live(_ws(spark, source)), "automatic_tags", "automatic_tag")


def tag_variants(spark: SparkSession, source: str) -> DataFrame:
    """Manual tags of live items spelled differently but equal after folding."""
    return A.tag_variants(_live(_ws(spark, source)))


def creator_name_variants(spark: SparkSession, source: str) -> DataFrame:
    """Creator names of live items written differently but equal after folding."""
    return A.creator_name_variants(_live(_ws(spark, source)))


def trash_restores(spark: SparkSession, source: str) -> DataFrame:
    """Rows trashed after the first incremental step and restored by the second."""
    ws = _ws(spark, source)
    return A.trash_restores(ws.first_step.state.items, ws.second_step.state.items)


def item_type_counts(spark: SparkSession, source: str) -> DataFrame:
    """Live items per library and item type."""
    return A.item_type_counts(_live(_ws(spark, source)))


def creator_item_counts(spark: SparkSession, source: str) -> DataFrame:
    """Live items per formatted creator name and library."""
    return A.creator_item_counts(_live(_ws(spark, source)))


def coauthor_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of creators sharing live items, with the shared count."""
    return A.pair_counts(_live(_ws(spark, source)), "creators", "creator_a", "creator_b").select(
        LIB, "creator_a", "creator_b", "items"
    )


def top_tags_per_library(spark: SparkSession, source: str) -> DataFrame:
    """The ten manual tags on most live items in each library."""
    return A.top_per_library(A.tag_counts(_live(_ws(spark, source))), "tag", 10)


def tag_cooccurrence(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of manual tags used together on live items."""
    return A.pair_counts(_live(_ws(spark, source)), "tags", "tag_a", "tag_b").select(LIB, "tag_a", "tag_b", "items")


def items_with_tag(spark: SparkSession, source: str) -> DataFrame:
    """Live items carrying the tag 'to read', manual or automatic."""
    return A.items_with_tag(_live(_ws(spark, source)), LOOKUP_TAG)


def library_overview(spark: SparkSession, source: str) -> DataFrame:
    """Per-library counts of live records, notes, attachments, trash and collections."""
    ws = _ws(spark, source)
    state = ws.rebuild.state
    return A.library_overview(state.items, V.live_items(state.items), state.collections, state.libraries)


def duplicate_dois(spark: SparkSession, source: str) -> DataFrame:
    """DOIs held by several live records."""
    return A.duplicate_dois(_live(_ws(spark, source)))


def duplicate_titles(spark: SparkSession, source: str) -> DataFrame:
    """Titles shared by several live records after case and space folding."""
    return A.duplicate_titles(_live(_ws(spark, source)))


def identifier_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Per library, how each live item's url was obtained."""
    live = _live(_ws(spark, source))
    return live.groupBy(LIB, F.col("url_source").alias("source")).agg(F.count(F.lit(1)).cast("bigint").alias("items"))


def items_per_year(spark: SparkSession, source: str) -> DataFrame:
    """Live items per library and year found in the free-text date."""
    return A.items_per_year(_live(_ws(spark, source)))


def unfiled_items(spark: SparkSession, source: str) -> DataFrame:
    """Live items in no existing collection of their library."""
    ws = _ws(spark, source)
    live = _live(ws)
    members = V.item_collections(live, ws.rebuild.state.collections)
    unfiled = members.where(F.col("collection_key").isNull()).select(LIB, "key")
    return live.join(unfiled, [LIB, "key"], "left_semi").select(LIB, "key", "title")


def trash_report(spark: SparkSession, source: str) -> DataFrame:
    """Per library, rows trashed by their own flag and only through a parent."""
    ws = _ws(spark, source)
    rows = ws.rebuild.step.candidate.join(ws.rebuild.state.libraries.select(LIB), LIB, "left_semi")
    return rows.groupBy(LIB).agg(
        F.count(F.lit(1)).cast("bigint").alias("stored"),
        F.count_if("own_deleted").cast("bigint").alias("own"),
        F.count_if(F.col("deleted") & ~F.col("own_deleted")).cast("bigint").alias("cascaded"),
    )


def attachment_types(spark: SparkSession, source: str) -> DataFrame:
    """Non-trashed attachments per library, content type and link mode."""
    return A.attachment_types(_stored(_ws(spark, source)))


def text_search(spark: SparkSession, source: str, term: str = SEARCH_TERM) -> DataFrame:
    """Live items whose title, abstract or direct notes hold a word."""
    ws = _ws(spark, source)
    with_notes = V.join_notes(_live(ws), V.aggregate_notes(_stored(ws)))
    return A.text_search(with_notes, term)


def dangling_memberships(spark: SparkSession, source: str) -> DataFrame:
    """Collection keys on live items that name no stored collection."""
    ws = _ws(spark, source)
    return A.dangling_memberships(_live(ws), ws.rebuild.state.collections)


def note_counts(spark: SparkSession, source: str) -> DataFrame:
    """Direct child notes and attachments of each live item."""
    ws = _ws(spark, source)
    return A.note_counts(_stored(ws), _live(ws))


# Hierarchies


def collection_depths(spark: SparkSession, source: str) -> DataFrame:
    """Depth of every collection reachable from a root."""
    return H.collection_depths(_ws(spark, source).rebuild.state.collections)


def _subtree_counts(ws) -> DataFrame:
    # Hints keep the tables out of the driver: they are small on disk, but not once they are read for a broadcast.
    state = ws.rebuild.state
    live = _live(ws)
    members = live.select(LIB, "key", F.explode(F.array_distinct("collections")).alias("node")).where(F.col("node").isNotNull())
    colls = state.collections.select(LIB, F.col("key").alias("node"))
    members = members.join(colls.hint("shuffle_hash"), [LIB, "node"], "left_semi")
    direct = members.groupBy(LIB, "node").agg(F.count(F.lit(1)).alias("direct"))
    closure = H.collection_closure(state.collections).select(LIB, "node", "anc")
    lifted = members.join(closure.hint("shuffle_hash"), [LIB, "node"]).select(LIB, F.col("anc").alias("node"), "key")
    subtree = members.unionByName(lifted).distinct().groupBy(LIB, "node").agg(F.count(F.lit(1)).alias("subtree"))
    return (
        colls.join(direct.hint("shuffle_hash"), [LIB, "node"], "left")
        .join(subtree.hint("shuffle_hash"), [LIB, "node"], "left")
        .select(
            LIB,
            F.col("node").alias("key"),
            F.coalesce("direct", F.lit(0)).cast("bigint").alias("direct"),
            F.coalesce("subtree", F.lit(0)).cast("bigint").alias("subtree"),
        )
    )


def collection_subtree_counts(spark: SparkSession, source: str) -> DataFrame:
    """Live items filed in each collection directly and anywhere below it."""
    return _subtree_counts(_ws(spark, source))


def unreachable_collections(spark: SparkSession, source: str) -> DataFrame:
    """Collections no root reaches: under a missing parent or in a cycle."""
    return H.unreachable_collections(_ws(spark, source).rebuild.state.collections)


def cascade_trash_fixpoint(spark: SparkSession, source: str) -> DataFrame:
    """Trash flags with the cascade run until nothing changes."""
    cand = _ws(spark, source).rebuild.step.candidate
    rows = cand.select(LIB, "key", "parent_item", F.col("own_deleted").alias("deleted"))
    return cascade(rows, None).select(LIB, "key", "deleted")


def item_descendants(spark: SparkSession, source: str) -> DataFrame:
    """Rows with children: how many rows hang below and how deep."""
    return H.item_descendants(_stored(_ws(spark, source)))


# Approximate summaries and sampling


def tag_cardinality_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct manual tags per library (HyperLogLog++, 1% error)."""
    live = _live(_ws(spark, source))
    tags = live.select(LIB, F.explode("tags").alias("tag")).where(F.col("tag").isNotNull())
    return tags.groupBy(LIB).agg(F.approx_count_distinct("tag", 0.01).cast("double").alias("distinct_tags"))


def collection_size_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median, p90 and p99 of direct live-item counts per collection."""
    counts = _subtree_counts(_ws(spark, source))
    q = F.percentile_approx("direct", [0.5, 0.9, 0.99], 10000)
    return counts.groupBy(LIB).agg(q.alias("q")).select(
        LIB, *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def heavy_hitter_tags(spark: SparkSession, source: str) -> DataFrame:
    """Manual tags on at least one percent of all live items."""
    live = _live(_ws(spark, source))
    total = live.count()
    counts = (
        live.select(LIB, "key", F.explode(F.array_distinct("tags")).alias("tag"))
        .where(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    return counts.where(F.col("items") >= F.lit(0.01 * total)).select("tag", F.col("items").cast("double"))


def sample_items(spark: SparkSession, source: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A Bernoulli sample of live items, each kept with probability ``fraction``."""
    return _live(_ws(spark, source)).select(LIB, "key").sample(withReplacement=False, fraction=fraction, seed=seed)
