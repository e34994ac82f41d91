"""Jobs that find duplicate records across libraries of the full load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.functions.text import doi_normal_form, title_normal_form
from folio.operators import dedup, merge
from folio.operators.views import aggregate_notes, join_notes, live_items
from folio.plans.workspace import workspace
from folio.sinks.publish import materialize

# Jaccard similarity at or above which two title word sets are near copies.
NEAR_THRESHOLD = 0.8
# Titles with fewer distinct words take no part in near-copy detection.
NEAR_MIN_WORDS = 4
# Share of common items, in percent, from which two tags may mean the same.
SAME_TAG_PERCENT = 80


def near_duplicate_titles(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of live records whose title word sets nearly coincide, across libraries."""
    live = live_items(workspace(spark, source).rebuild.state.items)
    return dedup.near_duplicates(live, NEAR_THRESHOLD, NEAR_MIN_WORDS)


def duplicate_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Clusters of live records linked by a shared normal DOI or title."""
    live = live_items(workspace(spark, source).rebuild.state.items)
    return dedup.duplicate_clusters(live, doi_normal_form, title_normal_form)


def merge_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Write one record per distinct work, merged from all its copies in any library."""
    ws = workspace(spark, source)
    items = ws.rebuild.state.items
    live = live_items(items)
    clusters = dedup.duplicate_clusters(live, doi_normal_form, title_normal_form)
    records = join_notes(live, aggregate_notes(items))
    return materialize(merge.merge_duplicates(records, clusters, list(ws.catalog.columns)), ws.path("works"))


def tag_merge_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of manual tags that sit on nearly the same live items of a library."""
    return merge.tags_on_the_same_items(live_items(workspace(spark, source).rebuild.state.items), SAME_TAG_PERCENT)
