"""Recovered records and changes of the published item view.

The libraries, keys and titles below are made up for the test.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from folio.operators import hierarchy as H
from folio.operators import views as V
from folio.operators.changes import complete_pulls, pulls_above_cursor
from folio.operators.recovery import recovered
from folio.operators.versions import item_versions
from folio.plans import jobs, version_jobs
from folio.plans.workspace import workspace
from folio.session import cut
from folio.sources.catalog import FieldCatalog
from tests.helpers import plain
from tests.test_sync import FIELDS, body, landed_from
from tests.test_versions import DAYS
from tests.test_views import state

LIB = "user_or_group_prefix"


def pull(number, deleted, bodies, collections):
    return ("/users/1", number, str(number * 10), DAYS[number], {b["key"]: number * 10 for b in bodies}, deleted, bodies, collections)


PULLS = [
    pull(1, [], [body("A", title="old", collections=["S"]), body("N2", "note", parentItem="A", note="two"), body("N1", "note", parentItem="A", note="one"), body("N3", "note", parentItem="A", note="gone"), body("B", title="back")], [("R", None, "Root"), ("S", "R", "Sub")]),
    pull(2, ["N3", "B"], [body("A", title="last", deleted="1", collections=["S", "R", "S", "X"]), body("N4", "note", parentItem="A", note="trashed", deleted="1")], [("R", None, "New"), ("S", "R", "Sub")]),
    pull(3, ["A", "N1", "F"], [body("B", title="again"), body("N5", "note", parentItem="A", note="later")], [("R", None, "Later")]),  # notes that end with the record are its notes
    pull(4, ["N2"], [body("D", title="d", collections=["R"])], []),
    pull(5, ["D"], [], [("R", None, "Too late")]),
]


def test_gone_records_come_back_with_their_notes_and_paths_of_then(spark):
    landed = landed_from(spark, PULLS, torn=(), fields=[*FIELDS, "abstractNote"])
    pulls = pulls_above_cursor(complete_pulls(landed.pull_marks), None)
    versions = item_versions(pulls, landed, FieldCatalog.collect(landed.field_list))
    libraries = spark.createDataFrame([("/users/1", "Lib", 50)], f"{LIB} string, name string, version int")
    found = recovered(versions, pulls, landed.collection_records, libraries)
    assert sorted(map(plain, found.select("key", "deleted_version", "title", "notes", "parent_collections").collect())) == [
        ("A", 30, "last", "one\ntwo", ("Lib, New", "Lib, New, Sub")),
        ("D", 50, "d", None, ()),  # the pull before the deletion had no collections
    ]


def test_recovered_records_of_odd_tables_are_not_stored(spark, odd_dir):
    found = version_jobs.recover_deleted(spark, odd_dir)
    versions = [r.asDict() for r in version_jobs.item_versions(spark, odd_dir).select(LIB, "key", "version_from", "version_to", "ended_by", "item_type").collect()]
    last = {}
    for row in sorted(versions, key=lambda r: r["version_from"]):
        last[row[LIB], row["key"]] = row
    expected = {(*item, r["version_to"]) for item, r in last.items() if r["ended_by"] == "deletion" and r["item_type"] not in (None, "note", "attachment")}
    rows = [tuple(r) for r in found.select(LIB, "key", "deleted_version").collect()]
    assert rows and len(rows) == len(set(rows)) and set(rows) == expected
    assert found.join(workspace(spark, odd_dir).rebuild.state.items, [LIB, "key"], "left_semi").isEmpty()


def test_view_changes_turn_the_old_view_into_the_new_one(spark):
    items, collections, libraries, paths = state(spark)
    renamed = collections.withColumn("name", F.when(F.col("key") == "S", "Renamed").otherwise(F.col("name")))
    edited = items.withColumn("tags", F.when(F.col("key") == "A", F.array(F.lit("t2"), F.lit("t3"), F.lit("t3"))).otherwise(F.col("tags")))
    old = V.view_base(items, collections, libraries, paths)
    new = V.view_base(edited, renamed, libraries, H.collection_paths(renamed))
    count = lambda base: Counter(map(plain, V.items_view(base).collect()))
    before, after = count(old), count(new)
    expected = {row: after[row] - before[row] for row in before.keys() | after.keys() if after[row] != before[row]}
    changes = V.items_view_changes(old, new)
    assert changes.columns == ["difference", *V.items_view(new).columns]
    rows = [plain(r) for r in changes.collect()]
    assert expected and len(rows) == len(expected) and {r[1:]: r[0] for r in rows} == expected
    assert V.items_view_changes(old, old).isEmpty()


def test_view_changes_shuffle_wide_rows_once(spark):
    items, collections, libraries, paths = state(spark)
    old = cut(V.view_base(items, collections, libraries, paths))
    changes = V.items_view_changes(old, old.withColumn("tags", F.array(F.lit("t2"), F.lit("t3"))))
    assert changes.count() > 0
    assert changes._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_view_changes_of_odd_tables_add_up(spark, odd_dir):
    ws = workspace(spark, odd_dir)
    old, new = (jobs._views(ws, built.state)[0] for built in (ws.first_step, ws.second_step))
    net = Counter(map(plain, new.collect()))
    net.subtract(Counter(map(plain, old.collect())))
    found = {plain(r)[1:]: r.difference for r in version_jobs.items_view_changes(spark, odd_dir).collect()}
    assert found == {row: n for row, n in net.items() if n}
