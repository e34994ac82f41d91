"""Records that are gone from their library, as they last stood."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.text import is_child_type
from folio.operators import views as V
from folio.operators.changes import collection_snapshot
from folio.operators.hierarchy import collection_paths
from folio.operators.versions import VERSION_COLUMNS
from folio.session import cut

LIB = "user_or_group_prefix"
FIRST_COLUMNS = [LIB, "key", "deleted_version", "item_type", "creators", "tags", "automatic_tags", "parent_collections", "notes"]


def gone_records(versions: DataFrame) -> DataFrame:
    """The last version of each bibliographic record that a deletion ended for good, with its ``deleted_version``."""
    newest = versions.groupBy(LIB, "key").agg(F.max(F.struct("version_from", "ended_by")).alias("newest")).select(LIB, "key", "newest.*")
    gone = versions.join(newest.where("ended_by = 'deletion'").drop("ended_by"), [LIB, "key", "version_from"])
    return gone.where(F.col("item_type").isNotNull() & ~is_child_type("item_type")).withColumn("deleted_version", F.col("version_to"))


def pull_before(pulls: DataFrame) -> DataFrame:
    """``(lib, deleted_version, pull_id)``: for each version that pulls brought, the library's newest pull below it."""
    below = Window.partitionBy(LIB).orderBy("version").rangeBetween(Window.unboundedPreceding, -1)
    before = pulls.select(LIB, F.col("version").cast("int").alias("deleted_version"), F.max(F.struct("version", "pull_id")).over(below)["pull_id"].alias("pull_id"))
    return before.where(F.col("pull_id").isNotNull()).distinct()


def recovered(versions: DataFrame, pulls: DataFrame, collection_records: DataFrame, libraries: DataFrame) -> DataFrame:
    """``FIRST_COLUMNS`` and the catalogue columns of each gone record, with the notes and collection paths it had just before.

    ``versions`` are all item versions and ``pulls`` the complete pulls they came from. A record's
    collections are those of the last pull before its deletion, so paths are walked once for each such pull.
    """
    gone = cut(gone_records(versions).join(pull_before(pulls), [LIB, "deleted_version"], "left"))

    parents = gone.select(LIB, F.col("key").alias("parent_item"), "deleted_version")
    current = (F.col("version_from") < F.col("deleted_version")) & (F.col("version_to").isNull() | (F.col("version_to") >= F.col("deleted_version")))
    notes = V.aggregate_notes(versions.where("item_type = 'note'").join(parents, [LIB, "parent_item"]).where(current))

    # Pulls take the place of libraries here, as each has collections of its own.
    of_pull = lambda rows, *columns: rows.select(F.col("pull_id").alias(LIB), *columns)
    used = gone.select(LIB, "pull_id").distinct().where(F.col("pull_id").isNotNull())
    collections = cut(collection_snapshot(collection_records, of_pull(used, "pull_id")))
    members = V.item_collections(of_pull(gone, "key", "collections"), collections).where(F.col("collection_key").isNotNull())
    paths = V.item_collection_paths(members, collection_paths(collections), of_pull(used.join(libraries, LIB), "name"))
    filed = paths.groupBy(F.col(LIB).alias("pull_id"), "key").agg(F.sort_array(F.collect_list("parent_collections")).alias("parent_collections"))

    rows = V.join_notes(gone, notes).join(filed, ["pull_id", "key"], "left")
    rows = rows.withColumn("parent_collections", F.coalesce("parent_collections", F.array().cast("array<string>")))
    catalogue = [c for c in versions.columns if c not in {*VERSION_COLUMNS, *FIRST_COLUMNS, "parent_item", "deleted", "collections"}]
    return rows.select(*FIRST_COLUMNS, *catalogue)
