"""Published item views on a small hand-built stored state."""

from __future__ import annotations

from collections import Counter

from folio.operators import hierarchy as H
from folio.operators import views as V

LIB = "user_or_group_prefix"
ITEM_COLUMNS = (
    f"{LIB} string, key string, parent_item string, deleted boolean, item_type string, creators array<string>, "
    "collections array<string>, tags array<string>, automatic_tags array<string>, title string, "
    "abstract_note string, extra string"
)
ITEMS = [
    ("/u/1", "A", None, False, "book", ["Doe, J", "Roe, R"], ["R", "R", "GONE", "S", "Q"], ["t1", "t2"], ["x", "y"], "Alpha", None, "PMID: 1"),
    ("/u/1", "B", None, False, "journalArticle", [], [], [], [], "Beta", None, "plain"),
    ("/u/1", "N2", "A", False, "note", None, [], [], [], None, "second", None),
    ("/u/1", "N1", "A", False, "note", None, [], [], [], None, "first", None),
    ("/u/1", "N3", "A", False, "note", None, [], [], [], None, None, None),  # no body: skipped
    ("/u/1", "N4", "A", True, "note", None, [], [], [], None, "trashed", None),
    ("/u/1", "G1", "N1", False, "note", None, [], [], [], None, "grandchild", None),
    ("/u/1", "F1", "A", False, "attachment", None, [], [], [], None, None, None),
    ("/u/1", "T", None, True, "book", [], ["R"], ["t1"], [], "Trashed", None, None),
    ("/u/2", "Z", None, False, "book", [], ["R"], ["t9"], [], "No library row", None, None),
]
COLLECTIONS = [("/u/1", "R", None, "Root"), ("/u/1", "S", "R", "Sub"), ("/u/1", "Q", "MISSING", "Lost")]
LIBRARIES = [("/u/1", "Lib", 3)]


def state(spark):
    items = spark.createDataFrame(ITEMS, ITEM_COLUMNS)
    collections = spark.createDataFrame(COLLECTIONS, f"{LIB} string, key string, parent_collection string, name string")
    libraries = spark.createDataFrame(LIBRARIES, f"{LIB} string, name string, version int")
    return items, collections, libraries, H.collection_paths(collections)


def expected_rows(bundled: bool):
    memberships = [("Root", "Lib, Root"), ("Sub", "Lib, Root, Sub"), ("Lost", "Lib")]
    rows = []
    for coll, path in memberships:
        for tag in ["t1", "t2"]:
            base = ("/u/1", "Lib", "Doe, J, Roe, R", coll, path, tag)
            if bundled:
                rows.append(base + ("x, y", "first\nsecond", "", "Alpha"))
            else:
                rows += [base + (auto, "x, y", "first\nsecond", "", "Alpha") for auto in ["x", "y"]]
    b = ("/u/1", "Lib", "", None, "Lib", None)
    rows.append(b + (("", None, "plain", "Beta") if bundled else (None, "", None, "plain", "Beta")))
    return Counter(rows)


def test_items_view_rows(spark):
    view = V.items_view(V.view_base(*state(spark)), delimiter=", ")
    cols = [LIB, "name", "creators", "collection", "parent_collections", "tag", "automatic_tag", "all_automatic_tags", "notes", "extra", "title"]
    assert view.columns[:10] == cols[:10]
    assert "key" not in view.columns and "item_type" not in view.columns
    assert Counter(tuple(r) for r in view.select(cols).collect()) == expected_rows(bundled=False)


def test_bundled_view_rows(spark):
    view = V.bundled_view(V.view_base(*state(spark)), delimiter=", ")
    cols = [LIB, "name", "creators", "collection", "parent_collections", "tag", "automatic_tag", "notes", "extra", "title"]
    assert view.columns[:9] == cols[:9]
    assert Counter(tuple(r) for r in view.select(cols).collect()) == expected_rows(bundled=True)


def test_view_with_key(spark):
    view = V.items_view(V.view_base(*state(spark)), delimiter="\r\n", with_key=True)
    assert view.columns[:3] == [LIB, "key", "item_type"]
    assert {r.all_automatic_tags for r in view.where("key = 'A'").collect()} == {"x\r\ny"}


def test_notes_reach_only_direct_parents(spark):
    items, *_ = state(spark)
    notes = {(r[LIB], r.parent_item): r.notes for r in V.aggregate_notes(items).collect()}
    assert notes == {("/u/1", "A"): "first\nsecond", ("/u/1", "N1"): "grandchild"}
