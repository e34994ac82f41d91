"""Hard negatives against a plain search of all pairs, on small made-up vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from folio.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id string, id string, score string"


def vectors():
    """Clusters with many equal vectors, so that scores tie, and odd rows."""
    draw = random.Random(11)
    centres = [[draw.gauss(0, 0.3) for _ in range(6)] for _ in range(5)]
    made = []
    for i in range(400):
        centre = draw.choice(centres)
        vector = centre if draw.random() < 0.4 else [x + draw.gauss(0, 0.1) for x in centre]
        made.append((i, vector, draw.choice([0, 0, 0, 1, 2]), "own", None, "own"))
    odd = [(400, None, 0), (410, [0.0] * 6, 0), (420, [1.0, None], 0), (430, [float("nan")] * 6, 1), (440, [float("inf")] + [0.0] * 5, 1)]
    odd += [(450, centres[0], None), (460, centres[1][:3], 1), (470, [], 2), (480, [3000.0] * 6, 2), (None, centres[0], 0), (490, centres[2], 9)]
    return [*made, made[0], made[7], *((*row, "own", None, "own") for row in odd)]


def plain(rows, positives=5, negatives=5):
    usable = {}
    for i, vector, label, *_ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = (label, [math.floor(256 * x) for x in vector])
    out = []
    for a in usable:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(usable[a][1], usable[i][1])), i) for i in usable if i != a)
        own = [(-s, i) for s, i in scored if usable[i][0] == usable[a][0]][:positives]
        for score, positive in own:
            window = [(-s, i) for s, i in scored if usable[i][0] != usable[a][0] and 80 * score <= -100 * s <= 100 * score]
            out += [(a, positive, rank, i, score, s) for rank, (s, i) in enumerate(window[:negatives], start=1)]
    return sorted(out)


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(vectors(), SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("sizes", [(1 << 14, 1 << 12, 256), (50, 16, 5)])
def test_negatives_match_a_search_of_all_pairs(table, monkeypatch, sizes):
    for name, size in zip(["ROWS", "ANCHORS", "HELD"], sizes):
        monkeypatch.setattr(hard_negatives, name, size)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    exact = [tuple(row) for row in table.collect()]  # components as stored, in single precision
    assert sorted(map(tuple, found.collect())) == plain(exact)
    assert found.count() > 200


def test_without_rows_or_anchors_nothing_is_found(table):
    for rows, anchors in ((table.limit(0), F.lit(True)), (table, F.lit(False))):
        assert hard_negatives.hard_negatives(rows, anchors).collect() == []
