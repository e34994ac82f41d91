"""Merging copies and matching tags, on small made-up items."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from folio.operators import merge
from folio.operators.views import live_items
from folio.plans import dedup_jobs
from folio.plans.workspace import workspace

LIB = "user_or_group_prefix"


def test_copies_become_one_record_with_the_first_filled_values(spark):
    schema = f"{LIB} string, key string, item_type string, creators array<string>, tags array<string>, automatic_tags array<string>, notes string, title string, doi string"
    records = [
        ("/g/2", "A", "book", ["Poe"], ["b", "a"], [], "second", "Late", "10.1/x"),
        ("/g/1", "Z", "case", [], ["b", "\U0001f600", "～"], ["auto"], None, "", None),
        ("/g/1", "ZZ", None, None, None, None, "first", "Title", ""),
        ("/g/3", "S", "book", None, ["t", "t", None], None, None, "", "10.2/y"),
    ]
    clusters = [(lib, key, "/g/1", "Z", 3) for lib, key, *_ in records[:3]]
    found = merge.merge_duplicates(
        spark.createDataFrame(records, schema), spark.createDataFrame(clusters, f"{LIB} string, key string, cluster_prefix string, cluster_key string, size long"), ["title", "doi"]
    )
    assert found.columns == [LIB, "key", "copies", "libraries", "item_type", "creators", "tags", "automatic_tags", "notes", "title", "doi"]
    assert sorted(map(tuple, found.collect())) == [
        ("/g/1", "Z", 3, ["/g/1", "/g/2"], "case", ["Poe"], ["a", "b", "\U0001f600", "～"], ["auto"], "first\nsecond", "Title", "10.1/x"),
        ("/g/3", "S", 1, ["/g/3"], "book", [], ["t"], [], None, None, "10.2/y"),
    ]


def test_every_live_item_is_in_one_work(spark, odd_dir):
    live = live_items(workspace(spark, odd_dir).rebuild.state.items)
    works = dedup_jobs.merge_duplicates(spark, odd_dir)
    assert works.agg(F.sum("copies")).first()[0] == live.count()
    assert works.select(LIB, "key").distinct().count() == works.count()


def all_pairs(rows):
    items = defaultdict(set)
    for lib, key, tags in rows:
        for tag in set(tags or []) - {None}:
            items[lib, tag].add(key)
    out = {}
    for (a, held_a), (b, held_b) in itertools.combinations(sorted(items.items()), 2):
        shared, either = len(held_a & held_b), len(held_a | held_b)
        if a[0] == b[0] and 5 * shared >= 4 * either:
            out[a[0], a[1], b[1]] = (len(held_a), len(held_b), shared, shared / either)
    return out


@pytest.mark.parametrize("parts", [1024, 4])
def test_tags_on_the_same_items_match_all_pairs(spark, monkeypatch, parts):
    monkeypatch.setattr(merge, "PARTS", parts)
    draw = random.Random(4)
    rows = [("l", f"five{i}", ["exact", "exactly"] if i else ["exact"]) for i in range(5)]  # 4 of 5 items in common
    for i in range(300):
        tags = ["big"] * (i % 2) + ["Big"] * (i % 2 and draw.random() < 0.95) + ["BIG"] * (i % 2 and draw.random() < 0.85)
        tags += [draw.choice("abc"), None, ""] if i % 7 else [f"own{i}", f"too{i}"]
        rows.append((draw.choice(["l", "m"]), f"k{i}", tags))
    rows += [("l", "none", None), ("l", "empty", [])]
    found = merge.tags_on_the_same_items(spark.createDataFrame(rows, f"{LIB} string, key string, tags array<string>"))
    assert {(r[0], r[1], r[2]): tuple(r[3:]) for r in found.collect()} == all_pairs(rows)


def test_tag_merge_candidates_match_all_pairs(spark, small_dir):
    source = os.path.join(os.path.dirname(small_dir), "odd")
    live = live_items(workspace(spark, source).rebuild.state.items)
    expected = all_pairs([tuple(r) for r in live.select(LIB, "key", "tags").collect()])
    found = dedup_jobs.tag_merge_candidates(spark, source)
    assert expected and {(r[0], r[1], r[2]): tuple(r[3:]) for r in found.collect()} == expected
