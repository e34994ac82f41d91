"""Jobs over the items' whole past, and a preview of what a reset would do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.functions.text import parse_delimiter
from folio.operators import versions as V
from folio.operators.changes import complete_pulls
from folio.operators.hierarchy import collection_paths
from folio.operators.normalize import stored_schema_columns
from folio.operators.recovery import recovered
from folio.operators.views import items_view_changes as view_changes
from folio.operators.views import view_base
from folio.plans.workspace import workspace
from folio.sinks.publish import materialize

VIEW_DELIMITER = "comma"


def item_versions(spark: SparkSession, source: str) -> DataFrame:
    """Write every version of every item, with the library versions between which it was current."""
    return workspace(spark, source).item_versions


def item_edits(spark: SparkSession, source: str) -> DataFrame:
    """What each update of an item changed, column by column."""
    return V.item_edits(workspace(spark, source).item_versions)


def reset_preview(spark: SparkSession, source: str) -> DataFrame:
    """Items that a full load would add, remove or change against the incrementally kept state."""
    ws = workspace(spark, source)
    columns = stored_schema_columns(ws.catalog)
    return V.state_differences(ws.second_step.state.items.select(columns), ws.rebuild.state.items.select(columns))


def recover_deleted(spark: SparkSession, source: str) -> DataFrame:
    """Every record that is gone from its library, as it last stood, with its notes and collection paths of then."""
    ws = workspace(spark, source)
    libraries = ws.rebuild.state.libraries
    pulls = complete_pulls(ws.landed.pull_marks).where("version > 0").join(libraries.select("user_or_group_prefix"), "user_or_group_prefix", "left_semi")
    return recovered(ws.item_versions, pulls, ws.landed.collection_records, libraries)


def items_view_changes(spark: SparkSession, source: str) -> DataFrame:
    """Write the rows that the last incremental step added to the published item view or removed from it."""
    ws = workspace(spark, source)
    states = [ws.first_step.state, ws.second_step.state]
    bases = [view_base(s.items, s.collections, s.libraries, collection_paths(s.collections)) for s in states]
    return materialize(view_changes(*bases, parse_delimiter(VIEW_DELIMITER)), ws.path("views/items-changes"))
