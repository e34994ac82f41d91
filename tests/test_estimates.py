"""Approximate reports against exact counts, and learned queries against held-out data."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from folio.plans import jobs
from folio.plans.workspace import workspace

from .conftest import data_dir

LIB = "user_or_group_prefix"


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="module")
def live(spark, mid_dir):
    from folio.operators.views import live_items

    return live_items(workspace(spark, mid_dir).rebuild.state.items).cache()


def test_tag_cardinality_within_five_percent(spark, mid_dir, live):
    exact = {
        r[LIB]: r.n
        for r in live.select(LIB, F.explode("tags").alias("t")).where("t is not null").groupBy(LIB)
        .agg(F.count_distinct("t").alias("n")).collect()
    }
    got = {r[LIB]: r.distinct_tags for r in jobs.tag_cardinality_approx(spark, mid_dir).collect()}
    assert got.keys() == exact.keys()
    for lib, n in exact.items():
        assert abs(got[lib] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, mid_dir, live):
    total = live.count()
    exact = {
        r.t: r.n
        for r in live.select(LIB, "key", F.explode(F.array_distinct("tags")).alias("t")).where("t is not null")
        .groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    got = {r.tag: r.items for r in jobs.heavy_hitter_tags(spark, mid_dir).collect()}
    for tag, n in exact.items():
        if n >= 0.01 * total:
            assert tag in got
        if n < 0.005 * total:
            assert tag not in got
    for tag, items in got.items():
        assert abs(items - exact[tag]) <= 0.001 * total


def test_collection_quantiles_rank_within_one_percent(spark, mid_dir):
    counts = jobs.collection_subtree_counts(spark, mid_dir)
    per_lib = {}
    for r in counts.select(LIB, "direct").collect():
        per_lib.setdefault(r[LIB], []).append(r.direct)
    got = {r[LIB]: (r.p50, r.p90, r.p99) for r in jobs.collection_size_quantiles(spark, mid_dir).collect()}
    assert got.keys() == per_lib.keys()
    for lib, values in per_lib.items():
        values.sort()
        n = len(values)
        for q, est in zip((0.5, 0.9, 0.99), got[lib]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n) + 1e-9


def test_sample_size_bounds(spark, mid_dir, live):
    n = live.count()
    got = jobs.sample_items(spark, mid_dir)
    assert got.count() == got.distinct().count()
    assert abs(got.count() - n / 100) <= 4 * math.sqrt(n / 100) + 1
    assert got.join(live.select(LIB, "key"), [LIB, "key"], "left_anti").count() == 0
