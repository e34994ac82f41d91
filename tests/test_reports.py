"""Reports over stored state checked against brute force in Python."""

from __future__ import annotations

import os
import unicodedata
from collections import defaultdict

from pyspark.sql import functions as F

from folio.operators import analytics as A
from folio.operators.views import live_items
from folio.plans.workspace import workspace

from .conftest import data_dir

LIB = "user_or_group_prefix"


def fold(tag):
    folded = " ".join(unicodedata.normalize("NFKC", tag).lower().split())
    return folded or None


def test_tag_variants_equal_brute_force(spark):
    live = live_items(workspace(spark, os.path.join(data_dir(), "sf0.01")).rebuild.state.items)
    items_per = defaultdict(set)
    for r in live.select(LIB, "key", "tags").collect():
        for t in r.tags or []:
            if t is not None:
                items_per[(r[LIB], t)].add(r.key)
    spellings = defaultdict(set)
    for (lib, tag) in items_per:
        if fold(tag) is not None:
            spellings[(lib, fold(tag))].add(tag)
    expected = {
        (lib, folded, tag, len(items_per[(lib, tag)]))
        for (lib, folded), tags in spellings.items()
        if len(tags) >= 2
        for tag in tags
    }
    got = {tuple(r) for r in A.tag_variants(live).collect()}
    assert expected, "the tables hold case and blank variants of tags"
    assert got == expected


def test_tag_variants_on_odd_rows(spark):
    # Made-up tags: case, padding, full-width and blank variants.
    rows = [
        ("/u/1", "A", ["Read", " read ", "ＲＥＡＤ", "", None, "other"]),
        ("/u/1", "B", ["read", "read"]),
        ("/u/2", "C", ["Read"]),
    ]
    live = spark.createDataFrame(rows, f"{LIB} string, key string, tags array<string>")
    got = sorted(tuple(r) for r in A.tag_variants(live).orderBy("tag").collect())
    assert got == [
        ("/u/1", "read", " read ", 1),
        ("/u/1", "read", "Read", 1),
        ("/u/1", "read", "read", 1),
        ("/u/1", "read", "ＲＥＡＤ", 1),
    ]
    assert A.tag_variants(live).where(F.col(LIB) == "/u/2").count() == 0


def stored_rows(spark):
    state = workspace(spark, os.path.join(data_dir(), "sf0.01")).rebuild.state
    items = [r.asDict() for r in state.items.select(LIB, "key", "parent_item", "deleted", "item_type", "creators", "collections", "tags", "title").collect()]
    collections = {(r[LIB], r.key) for r in state.collections.collect()}
    live = [r for r in items if not r["deleted"] and r["item_type"] is not None and r["item_type"] not in ("note", "attachment")]
    return items, collections, live


def counts_of(live, column):
    out = defaultdict(set)
    for r in live:
        for v in set(r[column] or []):
            if v is not None:
                out[(r[LIB], v)].add(r["key"])
    return {k: len(v) for k, v in out.items()}


def pair_counts(live, column):
    out = defaultdict(set)
    for r in live:
        values = sorted({v for v in (r[column] or []) if v is not None})
        for i, a in enumerate(values):
            for b in values[i + 1:]:
                out[(r[LIB], a, b)].add(r["key"])
    return {k: len(v) for k, v in out.items()}


def as_dict(df, n_key):
    return {tuple(r)[:n_key]: tuple(r)[n_key] for r in df.collect()}


def test_counts_and_pairs_equal_brute_force(spark):
    from folio.plans import jobs

    source = os.path.join(data_dir(), "sf0.01")
    _, _, live = stored_rows(spark)
    assert as_dict(jobs.tag_counts(spark, source), 2) == counts_of(live, "tags")
    assert as_dict(jobs.creator_item_counts(spark, source), 2) == counts_of(live, "creators")
    assert as_dict(jobs.coauthor_pairs(spark, source), 3) == pair_counts(live, "creators")
    assert as_dict(jobs.tag_cooccurrence(spark, source), 3) == pair_counts(live, "tags")


def test_top_tags_equal_brute_force(spark):
    from folio.plans import jobs

    source = os.path.join(data_dir(), "sf0.01")
    _, _, live = stored_rows(spark)
    per_lib = defaultdict(list)
    for (lib, tag), n in counts_of(live, "tags").items():
        per_lib[lib].append((-n, tag))
    expected = {
        (lib, rank, tag, -neg)
        for lib, entries in per_lib.items()
        for rank, (neg, tag) in enumerate(sorted(entries)[:10], start=1)
    }
    assert {tuple(r) for r in jobs.top_tags_per_library(spark, source).collect()} == expected


def test_membership_reports_equal_brute_force(spark):
    from folio.plans import jobs

    source = os.path.join(data_dir(), "sf0.01")
    items, collections, live = stored_rows(spark)
    unfiled = {
        (r[LIB], r["key"], r["title"]) for r in live if not any((r[LIB], c) in collections for c in (r["collections"] or []))
    }
    assert {tuple(r) for r in jobs.unfiled_items(spark, source).collect()} == unfiled
    dangling = defaultdict(set)
    for r in live:
        for c in set(r["collections"] or []):
            if (r[LIB], c) not in collections:
                dangling[(r[LIB], c)].add(r["key"])
    assert as_dict(jobs.dangling_memberships(spark, source), 2) == {k: len(v) for k, v in dangling.items()}


def test_note_counts_equal_brute_force(spark):
    from folio.plans import jobs

    source = os.path.join(data_dir(), "sf0.01")
    items, _, live = stored_rows(spark)
    expected = {(r[LIB], r["key"]): [0, 0] for r in live}
    for r in items:
        target = (r[LIB], r["parent_item"])
        if not r["deleted"] and r["item_type"] in ("note", "attachment") and target in expected:
            expected[target][0 if r["item_type"] == "note" else 1] += 1
    got = {(r[LIB], r.key): [r.notes, r.attachments] for r in jobs.note_counts(spark, source).collect()}
    assert got == expected


def word_hit(text, term):
    if text is None:
        return False
    text, term = text.lower(), term.lower()
    start = text.find(term)
    while start >= 0:
        end = start + len(term)
        before = text[start - 1] if start > 0 else ""
        after = text[end] if end < len(text) else ""
        if not before.isalnum() and not after.isalnum():
            return True
        start = text.find(term, start + 1)
    return False


def test_text_search_equal_brute_force(spark):
    from folio.plans import jobs

    source = os.path.join(data_dir(), "sf0.01")
    state = workspace(spark, source).rebuild.state
    rows = [r.asDict() for r in state.items.select(LIB, "key", "parent_item", "deleted", "item_type", "title", "abstract_note").collect()]
    notes = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["key"]):
        if r["item_type"] == "note" and not r["deleted"] and r["parent_item"] is not None and r["abstract_note"] is not None:
            notes[(r[LIB], r["parent_item"])].append(r["abstract_note"])
    live = [r for r in rows if not r["deleted"] and r["item_type"] is not None and r["item_type"] not in ("note", "attachment")]
    term = jobs.SEARCH_TERM
    expected = {}
    for r in live:
        text_notes = "\n".join(notes[(r[LIB], r["key"])]) if notes[(r[LIB], r["key"])] else None
        fields = tuple(
            name for name, text in (("title", r["title"]), ("abstract", r["abstract_note"]), ("notes", text_notes)) if word_hit(text, term)
        )
        if fields:
            expected[(r[LIB], r["key"])] = fields
    got = {(r[LIB], r.key): tuple(r.fields) for r in jobs.text_search(spark, source).collect()}
    assert expected
    assert got == expected


def test_subtree_counts_equal_brute_force(spark):
    from folio.plans import jobs

    source = os.path.join(data_dir(), "sf0.01")
    state = workspace(spark, source).rebuild.state
    parent = {(r[LIB], r.key): r.parent_collection for r in state.collections.collect()}
    _, _, live = stored_rows(spark)
    holders = defaultdict(set)
    for r in live:
        for c in set(r["collections"] or []):
            holders[(r[LIB], c)].add(r["key"])
    ancestors = {}
    for (lib, key) in parent:
        seen, cur = set(), parent[(lib, key)]
        while cur is not None and (lib, cur) in parent and (lib, cur) not in seen:
            seen.add((lib, cur))
            cur = parent[(lib, cur)]
        ancestors[(lib, key)] = seen
    expected = {}
    for node in parent:
        members = {node} | {x for x, anc in ancestors.items() if node in anc}
        items = set().union(*(holders[m] for m in members))
        expected[node] = (len(holders[node]), len(items))
    got = {(r[LIB], r.key): (r.direct, r.subtree) for r in jobs.collection_subtree_counts(spark, source).collect()}
    assert got == expected


def test_overview_types_and_years_equal_brute_force(spark):
    import re

    from folio.plans import jobs

    source = os.path.join(data_dir(), "sf0.01")
    state = workspace(spark, source).rebuild.state
    rows = [r.asDict() for r in state.items.select(LIB, "key", "deleted", "item_type", "type", "archive_location", "date").collect()]
    live = [r for r in rows if not r["deleted"] and r["item_type"] is not None and r["item_type"] not in ("note", "attachment")]
    colls = defaultdict(int)
    for r in state.collections.collect():
        colls[r[LIB]] += 1
    expected = {}
    for lib, name in ((r[LIB], r["name"]) for r in state.libraries.collect()):
        mine = [r for r in rows if r[LIB] == lib]
        expected[lib] = (
            name,
            sum(1 for r in live if r[LIB] == lib),
            sum(1 for r in mine if r["item_type"] == "note" and not r["deleted"]),
            sum(1 for r in mine if r["item_type"] == "attachment" and not r["deleted"]),
            sum(1 for r in mine if r["deleted"]),
            colls[lib],
        )
    got = {r[LIB]: tuple(r)[1:] for r in jobs.library_overview(spark, source).collect()}
    assert got == expected

    kinds = defaultdict(int)
    for r in rows:
        if r["item_type"] == "attachment" and not r["deleted"]:
            kinds[(r[LIB], r["type"], r["archive_location"])] += 1
    assert as_dict(jobs.attachment_types(spark, source), 3) == dict(kinds)

    years = defaultdict(int)
    for r in live:
        m = re.search(r"(?<![0-9])([0-9]{4})(?![0-9])", r["date"] or "")
        years[(r[LIB], int(m.group(1)) if m else None)] += 1
    assert as_dict(jobs.items_per_year(spark, source), 2) == dict(years)


def test_duplicate_dois_and_titles_on_odd_rows(spark):
    # Made-up records sharing DOIs and titles in different spellings.
    rows = [
        ("/u/1", "A", "10.1/X", "Same  Title"),
        ("/u/1", "B", "HTTPS://resolver.example.org/10.1/x", "same title"),
        ("/u/2", "C", "doi:10.1/x", " SAME TITLE "),
        ("/u/2", "D", "no identifier", ""),
        ("/u/2", "E", None, None),
        ("/u/3", "F", "10.2/y", "Other"),
    ]
    live = spark.createDataFrame(rows, f"{LIB} string, key string, doi string, title string")
    assert [tuple(r) for r in A.duplicate_dois(live).collect()] == [("10.1/x", 3, 2)]
    assert [tuple(r) for r in A.duplicate_titles(live).collect()] == [("same title", 3, 2)]


def test_creator_name_variants_equal_brute_force(spark):
    live = live_items(workspace(spark, os.path.join(data_dir(), "sf0.01")).rebuild.state.items)
    items_per = defaultdict(set)
    for r in live.select(LIB, "key", "creators").collect():
        for c in r.creators or []:
            if c is not None:
                items_per[(r[LIB], c)].add(r.key)
    spellings = defaultdict(set)
    for (lib, name) in items_per:
        if fold(name) is not None:
            spellings[(lib, fold(name))].add(name)
    expected = {
        (lib, folded, name, len(items_per[(lib, name)]))
        for (lib, folded), names in spellings.items()
        if len(names) >= 2
        for name in names
    }
    assert {tuple(r) for r in A.creator_name_variants(live).collect()} == expected
