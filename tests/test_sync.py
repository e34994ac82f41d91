"""Sync rules on a small hand-built set of landed tables.

The libraries, keys and titles below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from folio.operators.changes import time_literal
from folio.plans.sync import sync
from folio.sources.catalog import FieldCatalog
from folio.sources.landed import (
    ACCOUNT_SCHEMA,
    COLLECTION_RECORDS_SCHEMA,
    DELETION_LOGS_SCHEMA,
    FIELD_LIST_SCHEMA,
    GROUP_SCHEMA,
    PULL_MARKS_SCHEMA,
    VERSION_MAPS_SCHEMA,
    Landed,
    item_records_schema,
)

LIB = "user_or_group_prefix"
FIELDS = ["title", "DOI", "extra", "url"]
JAN, FEB, MAR = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5), dt.datetime(2024, 3, 5)


def body(key, item_type="journalArticle", **kw):
    return {"key": key, "version": 1, "itemType": item_type, **kw}


# (library, pull, version, landed or None, version map, deleted items, bodies, collections)
PULLS = [
    ("/users/1", 1, "10", JAN, {"A": 10, "B": 10, "N": 10, "C": 10},  [],
     [body("A", title="a1"), body("B", "book", title="b1"), body("N", "note", parentItem="A", note="<p>n</p>"),
      body("C", "attachment", parentItem="A")],
     [("R", None, "Root"), ("S", "R", "Sub")]),
    ("/users/1", 2, "12", FEB, {"A": 12, "B": 11}, ["C", "ZZZZZZZZ"],
     [body("A", title="a2", deleted="1")],  # B is listed but its body never arrives
     [("R", "false", "Root")]),
    ("/groups/7", 3, "5", JAN, {"K": 5, "L": 5, "M": 5, "P": 5}, [],
     [body("K", deleted="true"), body("L", "note", parentItem="K"), body("M", "note", parentItem="L"),
      body("P", "note", parentItem="M")],
     []),
    ("/groups/8", 4, "3", JAN, {"T": 3}, [], [body("T")], []),
    ("/groups/9", 5, "2", JAN, {"V": 2}, [], [body("V")], []),  # not readable
    ("/groups/10", 6, "2", JAN, {"X": 2}, [], [body("X", "note", parentItem="NOPE")], []),
    ("/users/1", 7, "20", None, {"A": 20}, [], [body("A", title="a3")], []),  # no completion mark
]


def landed_from(spark, pulls, torn=(4,), fields=FIELDS) -> Landed:
    marks, maps, logs, items, colls = [], [], [], [], []
    for lib, pull, version, landed, versions, deleted, bodies, collections in pulls:
        if landed is not None:
            marks.append((lib, pull, version, landed))
        page_version = str(int(version) + 1) if pull in torn else version
        maps.append((lib, pull, page_version, versions))
        logs.append((lib, pull, version, json.dumps({"collections": [], "items": deleted})))
        items += [(lib, pull, version, b) for b in bodies]
        colls += [(lib, pull, version, {"key": k, "version": 1, "name": n, "parentCollection": p}) for k, p, n in collections]
    account = [(1, "someone", {"user": {"library": True, "files": True, "notes": True, "write": False}, "groups": None})]
    groups = [(7, 1, {"name": "G7"}), (8, 1, {"name": "G8"}), (10, 1, {"name": "G10"})]
    return Landed(
        api_account=spark.createDataFrame(account, ACCOUNT_SCHEMA),
        group_list=spark.createDataFrame(groups, GROUP_SCHEMA),
        field_list=spark.createDataFrame(list(enumerate(fields)), FIELD_LIST_SCHEMA),
        pull_marks=spark.createDataFrame(marks, PULL_MARKS_SCHEMA),
        version_maps=spark.createDataFrame(maps, VERSION_MAPS_SCHEMA),
        deletion_logs=spark.createDataFrame(logs, DELETION_LOGS_SCHEMA),
        collection_records=spark.createDataFrame(colls, COLLECTION_RECORDS_SCHEMA),
        item_records=spark.createDataFrame(items, item_records_schema(fields)),
    )


@pytest.fixture(scope="module")
def full_load(spark):
    landed = landed_from(spark, PULLS)
    catalog = FieldCatalog.collect(landed.field_list)
    return landed, catalog, sync(spark, landed, catalog, None, dt.datetime(2025, 1, 1))


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_full_load_items(full_load):
    _, _, result = full_load
    assert rows(result.state.items, LIB, "key", "deleted", "title", "parent_item") == [
        ("/groups/7", "K", True, None, None),
        ("/groups/7", "L", True, None, "K"),
        ("/groups/7", "M", True, None, "L"),
        ("/groups/7", "P", False, None, "M"),  # a third level is beyond the two cascade passes
        ("/users/1", "A", True, "a2", None),
        ("/users/1", "B", False, "b1", None),
        ("/users/1", "N", True, None, "A"),
    ]


def test_full_load_cursors_collections_and_rejections(full_load):
    _, _, result = full_load
    assert rows(result.state.libraries, LIB, "name", "version") == [("/groups/7", "G7", 5), ("/users/1", "My Library", 12)]
    assert rows(result.state.collections, LIB, "key", "parent_collection", "name") == [("/users/1", "R", None, "Root")]
    assert rows(result.rejected, LIB, "reason") == [("/groups/10", "orphan"), ("/groups/8", "torn_pull")]


def test_full_load_history(full_load):
    _, _, result = full_load
    assert rows(result.state.history, LIB, "version_from", "version_to") == [("/groups/7", 0, 5), ("/users/1", 0, 12)]
    keys = result.state.history_keys.where(F.col(LIB) == "/users/1")
    assert rows(keys, "action", "key") == [
        ("deleted", "C"), ("deleted", "ZZZZZZZZ"),
        ("modified", "A"), ("modified", "B"), ("modified", "C"), ("modified", "N"),
    ]


def test_incremental_step_restores_upserts_and_replays(spark, full_load):
    landed, catalog, first = full_load
    later = PULLS + [
        # A restored; B tombstoned and re-sent in the same pull: the upsert wins.
        ("/users/1", 8, "15", MAR, {"A": 15, "B": 15}, ["B"], [body("A", title="a4", deleted="0"), body("B", title="b2")], []),
    ]
    landed2 = landed_from(spark, later)
    second = sync(spark, landed2, catalog, first.state, dt.datetime(2025, 2, 1))
    items = second.state.items.where(F.col(LIB) == "/users/1")
    assert rows(items, "key", "deleted", "title") == [
        ("A", False, "a4"),
        ("B", False, "b2"),
        ("N", True, None),  # the cascade never clears a flag
    ]
    assert rows(second.state.libraries, LIB, "version") == [("/groups/7", 5), ("/users/1", 15)]
    assert second.state.history.count() == 3

    # Nothing new above any cursor: state and history stay as they are.
    third = sync(spark, landed2, catalog, second.state, dt.datetime(2025, 3, 1))
    assert rows(third.state.items, LIB, "key", "deleted", "title") == rows(second.state.items, LIB, "key", "deleted", "title")
    assert third.state.history.count() == 3


def test_limit_caps_changed_items_per_library(spark):
    landed = landed_from(spark, PULLS)
    catalog = FieldCatalog.collect(landed.field_list)
    result = sync(spark, landed, catalog, None, dt.datetime(2025, 1, 1), limit=2)
    assert rows(result.skipped.where(F.col(LIB) == "/users/1"), LIB, "skipped") == [("/users/1", 2)]
    assert rows(result.state.items.where(F.col(LIB) == "/users/1"), "key") == [("A",), ("B",)]


def test_trash_restores_count_children_left_in_trash(spark, full_load):
    from folio.operators.analytics import trash_restores

    landed, catalog, first = full_load
    later = PULLS + [("/users/1", 8, "15", MAR, {"A": 15}, [], [body("A", title="a4", deleted="0")], [])]
    second = sync(spark, landed_from(spark, later), catalog, first.state, dt.datetime(2025, 2, 1))
    got = [tuple(r) for r in trash_restores(first.state.items, second.state.items).collect()]
    assert got == [("/users/1", "A", "journalArticle", 1)]


def test_unnumbered_and_torn_pulls_reject_the_library_of_their_mark(spark):
    unnumbered = [("/groups/8", 4, "W/1228", JAN, {"T": 3}, [], [body("T")], []) if p[1] == 4 else p for p in PULLS]
    landed = landed_from(spark, unnumbered, torn=())
    found = sync(spark, landed, FieldCatalog.collect(landed.field_list), None, FEB).rejected.where("reason = 'torn_pull'")
    assert [tuple(r) for r in found.collect()] == [("/groups/8", "torn_pull", 1)]

    # A page of the torn pull of one library names another.
    landed = landed_from(spark, PULLS)
    stray = spark.createDataFrame([("/groups/7", 4, "9", {"T": 3})], VERSION_MAPS_SCHEMA)
    landed = replace(landed, version_maps=landed.version_maps.unionByName(stray))
    result = sync(spark, landed, FieldCatalog.collect(landed.field_list), None, FEB)
    assert [tuple(r) for r in result.rejected.where("reason = 'torn_pull'").collect()] == [("/groups/8", "torn_pull", 1)]
    assert "/groups/7" in {r[LIB] for r in result.state.libraries.collect()}


def test_times_do_not_depend_on_the_machines_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/Los_Angeles")
    time.tzset()
    try:
        found = spark.range(1).select(time_literal(dt.datetime(2024, 7, 1)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert found == "2024-07-01 00:00:00"
