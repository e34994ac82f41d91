"""Item versions, edits and state differences against a plain replay of events and hand-written rows.

The libraries, keys and titles below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections import defaultdict

from pyspark.sql import functions as F

from folio.operators import versions as V
from folio.operators.changes import complete_pulls, pulls_above_cursor
from folio.plans import version_jobs
from folio.plans.workspace import workspace
from folio.sources.catalog import FieldCatalog
from tests.test_sync import body, landed_from

LIB = "user_or_group_prefix"
DAYS = [dt.datetime(2024, 1, day) for day in range(1, 8)]


def pull(number, versions, deleted, bodies):
    return ("/users/1", number, str(number * 10), DAYS[number], versions, deleted, bodies, [])


PULLS = [
    pull(1, {"A": 10, "B": 10}, [], [body("A", title="one", tags=[{"tag": "x", "type": 0}]), body("B", title="b", deleted="1")]),
    pull(2, {"A": 20}, ["B"], [body("A", "book", title="one", tags=[])]),
    pull(3, {"A": 30, "B": 30}, ["A"], [body("A", "book", title="One", DOI=""), body("B", title="b again")]),  # a body overrules a tombstone
    pull(4, {"C": 40}, ["A"], []),  # the body of C never arrives
    pull(5, {"A": 50}, [], [body("A", title="back")]),
    pull(6, {}, ["A"], []),
]


def versions(spark):
    landed = landed_from(spark, PULLS, torn=())
    pulls = pulls_above_cursor(complete_pulls(landed.pull_marks), None)
    return V.item_versions(pulls, landed, FieldCatalog.collect(landed.field_list))


def test_each_version_ends_where_the_next_event_begins(spark):
    found = versions(spark).select("key", "version_from", "version_to", "ended_by", "landed_at", "deleted", "item_type", "title")
    assert sorted(map(tuple, found.collect())) == [
        ("A", 10, 20, "update", DAYS[1], False, "journalArticle", "one"),
        ("A", 20, 30, "update", DAYS[2], False, "book", "one"),
        ("A", 30, 40, "deletion", DAYS[3], False, "book", "One"),
        ("A", 50, 60, "deletion", DAYS[5], False, "journalArticle", "back"),
        ("B", 10, 20, "deletion", DAYS[1], True, "journalArticle", "b"),
        ("B", 30, None, None, DAYS[3], False, "journalArticle", "b again"),
    ]


def test_edits_name_changed_columns_and_skip_deletions(spark):
    found = V.item_edits(versions(spark)).select("key", "version", "column", "old_value", "new_value")
    assert sorted(map(tuple, found.collect())) == [
        ("A", 20, "item_type", "journalArticle", "book"),
        ("A", 20, "tags", "x", ""),
        ("A", 30, "title", "one", "One"),
    ]


def test_edits_tell_null_from_empty_and_keep_the_order_of_lists(spark):
    schema = f"{LIB} string, key string, version_from int, version_to int, ended_by string, landed_at timestamp_ntz, tags array<string>, deleted boolean, title string"
    rows = [("l", "k", 1, 2, "update", None, ["a", "b"], False, None), ("l", "k", 2, 3, "update", None, ["b", "a"], True, ""), ("l", "k", 3, None, None, None, ["b", "a"], True, "")]
    found = V.item_edits(spark.createDataFrame(rows, schema)).select("version", "column", "old_value", "new_value")
    assert sorted(map(tuple, found.collect())) == [(2, "deleted", "false", "true"), (2, "tags", "a\nb", "b\na"), (2, "title", None, "")]


def test_versions_of_odd_tables_match_a_replay(spark, odd_dir):
    ws = workspace(spark, odd_dir)
    accepted = {r[LIB] for r in ws.rebuild.state.libraries.collect()}
    marks = {r.pull_id: r for r in ws.landed.pull_marks.collect() if r[LIB] in accepted and r.library_version.isdigit()}
    listed = {r.pull_id: r.versions for r in ws.landed.version_maps.select("pull_id", "versions").collect() if r.pull_id in marks}
    events = defaultdict(dict)
    for r in ws.landed.deletion_logs.select("pull_id", "deleted").collect():
        if r.pull_id in marks:
            for key in json.loads(r.deleted).get("items") or []:
                events[marks[r.pull_id][LIB], key].setdefault(int(marks[r.pull_id].library_version), "deletion")
    for pull_id, key in ws.landed.item_records.select("pull_id", "data.key").distinct().collect():
        if pull_id in marks and (listed.get(pull_id, {}).get(key) or 0) > 0:
            events[marks[pull_id][LIB], key][int(marks[pull_id].library_version)] = "update"
    expected = set()
    for item, happened in events.items():
        order = sorted(happened)
        for at, after in zip(order, [*order[1:], None]):
            if happened[at] == "update":
                expected.add((*item, at, after, happened.get(after)))
    found = version_jobs.item_versions(spark, odd_dir)
    rows = [tuple(r) for r in found.select(LIB, "key", "version_from", "version_to", "ended_by").collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
    current = {tuple(r) for r in found.where(F.col("version_to").isNull()).select(LIB, "key").collect()}
    assert current == {tuple(r) for r in ws.rebuild.state.items.select(LIB, "key").collect()}


def test_state_differences_name_lost_gained_and_changed_rows(spark):
    schema = f"{LIB} string, key string, title string, tags array<string>, b string"
    old = [("l", "same", None, ["x", None], "1"), ("l", "gone", "t", [], "1"), ("l", "edited", "", ["a", "b"], "1"), ("l", "null", None, None, "1")]
    new = [("l", "same", None, ["x", None], "1"), ("l", "edited", None, ["b", "a"], "1"), ("m", "gone", "t", [], "1"), ("l", "null", None, [], "2")]
    found = V.state_differences(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema))
    assert sorted(map(tuple, found.collect())) == [
        ("l", "edited", "changed", ["tags", "title"]),
        ("l", "gone", "lost", []),
        ("l", "null", "changed", ["b", "tags"]),
        ("m", "gone", "gained", []),
    ]


def test_reset_preview_of_odd_tables_matches_a_plain_comparison(spark, odd_dir):
    ws = workspace(spark, odd_dir)
    found = {(r[LIB], r["key"]): (r["change"], r["columns"]) for r in version_jobs.reset_preview(spark, odd_dir).collect()}
    kept, fresh = [{(r[LIB], r["key"]): r.asDict() for r in built.state.items.drop("pull_id", "url_source").collect()} for built in (ws.second_step, ws.rebuild)]
    expected = {item: ("lost", []) for item in kept.keys() - fresh.keys()} | {item: ("gained", []) for item in fresh.keys() - kept.keys()}
    for item in kept.keys() & fresh.keys():
        if kept[item] != fresh[item]:
            expected[item] = ("changed", sorted(c for c in kept[item] if kept[item][c] != fresh[item][c]))
    assert found == expected


def test_long_texts_are_compared_by_digest(spark):
    long = "a" * 5000
    texts = spark.createDataFrame([(1, long), (2, long + "b"), (3, "a"), (4, None), (5, hashlib.sha256(long.encode()).hexdigest())], "n int, text string")
    forms = {r.n: r.text for r in texts.select("n", V.short_form("text", "string").alias("text")).collect()}
    assert len(set(forms.values())) == 5 and forms[3] == "a" and forms[4] is None
    assert max(len(text) for text in forms.values() if text) == 64
