"""A source folder of landed tables with the state derived from it.

Many reports read the same stored state. A ``Workspace`` runs the full load
(and the two-step incremental sync) once per session and source folder, writes
the resulting state tables under the session's checkpoint folder and serves
every report from those written tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators.changes import complete_pulls, pulls_above_cursor, time_literal
from folio.operators.versions import item_versions
from folio.plans import store
from folio.plans.sync import State, StepResult, all_marked_libraries, sync
from folio.session import cut, work_path
from folio.sinks.publish import materialize
from folio.sources.catalog import FieldCatalog
from folio.sources.landed import Landed, read_landed

# When the full load is said to have run.
REBUILD_SYNCED = dt.datetime(2025, 1, 1)
# The incremental sync: a first step over pulls marked before the cutoff
# (synced at the cutoff), then a step over everything (synced later).
STEP_CUTOFF = dt.datetime(2024, 7, 1)
STEP_SYNCED = dt.datetime(2025, 1, 1)


@dataclass
class Built:
    """A committed state and the step that produced it."""

    state: State
    step: StepResult


class Workspace:
    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self.landed: Landed = read_landed(spark, source)
        self.catalog: FieldCatalog = FieldCatalog.collect(self.landed.field_list)
        self.root = work_path(spark, "workspace")

    def _commit(self, name: str, result: StepResult, step: int = 0) -> Built:
        state = store.commit_step(self.spark, f"{self.root}/{name}", result.state, step)
        return Built(state, result)

    @cached_property
    def rebuild(self) -> Built:
        """Full load from empty state over every complete pull."""
        return self._commit("rebuild", sync(self.spark, self.landed, self.catalog, None, REBUILD_SYNCED))

    @cached_property
    def rebuild_all_libraries(self) -> Built:
        """Full load as if every library with a complete pull were readable."""
        libs = all_marked_libraries(self.landed)
        return self._commit(
            "rebuild-all", sync(self.spark, self.landed, self.catalog, None, REBUILD_SYNCED, libraries=libs)
        )

    @cached_property
    def item_versions(self) -> DataFrame:
        """Every version of the items of the libraries that the full load accepts."""
        accepted = self.rebuild.state.libraries.select("user_or_group_prefix")
        pulls = complete_pulls(self.landed.pull_marks).join(accepted, "user_or_group_prefix", "left_semi")
        versions = item_versions(cut(pulls_above_cursor(pulls, None)), self.landed, self.catalog)
        return materialize(versions, self.path("item-versions"))

    @cached_property
    def early_marks(self) -> DataFrame:
        return self.landed.pull_marks.where(F.col("landed_at") < time_literal(STEP_CUTOFF))

    @cached_property
    def first_step(self) -> Built:
        """State after the first incremental step: pulls marked before the cutoff."""
        early = self.landed.with_marks(self.early_marks)
        return self._commit("steps", sync(self.spark, early, self.catalog, None, STEP_CUTOFF), 0)

    @cached_property
    def second_step(self) -> Built:
        """State after the second step, applied onto the first."""
        prior = self.first_step.state
        return self._commit("steps", sync(self.spark, self.landed, self.catalog, prior, STEP_SYNCED), 1)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


_WORKSPACES: dict[tuple[str, str], Workspace] = {}


def workspace(spark: SparkSession, source: str) -> Workspace:
    """The session's workspace for a source folder, created on first use."""
    key = (spark.sparkContext.applicationId, source.rstrip("/"))
    ws = _WORKSPACES.get(key)
    if ws is None:
        ws = Workspace(spark, source)
        _WORKSPACES[key] = ws
    return ws


def forget_workspaces() -> None:
    """Drop cached workspaces so the next report recomputes its state."""
    _WORKSPACES.clear()
