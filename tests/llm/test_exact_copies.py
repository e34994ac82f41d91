"""Exact copies against plain grouping, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from folio.llm import exact_copies, quotient_filter

SCHEMA = "doc_id long, text string, keep_id string, fingerprint string, digest string"


def rows():
    """Copies with other white space, near copies, odd texts, a repeated row, null ids and columns named like results."""
    draw = random.Random(3)
    texts = [" ".join(draw.choice(["a", "B", "é", "cd"]) for _ in range(draw.randint(1, 3))) for _ in range(60)]
    texts += [None, "", " ", "\n\t ", " a", "a ", "a", "a b", "a b", "a\x0b\x0cb", "a\x1cb", "x " * 50_000, "x\n" * 50_000]
    made = [(i, text, "own", "own", None) for i, text in enumerate(texts)]
    return [*made, made[5], (None, "a b", "own", "own", None), (None, "only here", "own", "own", None)]


def plain(rows):
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "") for row in rows]
    ids = {}
    for row, text in zip(rows, normal):
        ids.setdefault(text, []).append(row[0])
    out = []
    for row, text in zip(rows, normal):
        keep = min((i for i in ids[text] if i is not None), default=None)
        out.append((row[0], keep, len(ids[text]), row[0] == keep, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("bits", [64, 2])
def test_copies_match_plain_grouping_also_when_fingerprints_collide(spark, bits):
    found = exact_copies.exact_copies(spark.createDataFrame(rows(), SCHEMA).repartition(4), fingerprint_bits=bits)
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows())


def test_no_documents_give_no_rows(spark):
    assert exact_copies.exact_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_ranges_of_fingerprints_are_merged_apart(spark):
    values = [(v,) for v in [*range(-500, 500), *range(-20, 20), 7, 2**63 - 1, -(2**63), -(2**63)]]
    values += [(v * 2**54,) for v in range(-500, 500)]
    found = exact_copies.repeated_fingerprints(spark.createDataFrame(values, "fingerprint long").repartition(5), range_size=100)
    every = [v for (v,) in values]
    assert {tuple(row) for row in found.collect()} == {(v, every.count(v)) for v in every if every.count(v) > 1}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), max_size=40), min_size=1, max_size=5))
def test_merged_filters_count_every_fingerprint(parts):
    filters = [quotient_filter.build(*quotient_filter.counted(np.array(part, np.uint64))) for part in parts]
    found, counts = quotient_filter.merged(filters)
    every = [v for part in parts for v in part]
    assert dict(zip(found.tolist(), counts.tolist())) == {v: every.count(v) for v in every}
    assert found.tolist() == sorted(set(every))
