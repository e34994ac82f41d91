"""How near-duplicate search hashes texts."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from folio.llm.neighbours import hashed_texts, shingle_sets


def test_hashing_many_texts_takes_little_memory():
    texts = pa.array([" ".join(f"w{i * k % 9973}" for i in range(2000)) for k in range(1, 400)])
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    tracemalloc.start()
    try:
        count = sum(len(sets) for _, sets in hashed_texts(batch, 5))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert count == len(texts)
    assert peak < 100e6


def test_parts_give_the_same_sets():
    texts = pa.array(["a b c d e f", None, "a b", "x " * 600_000, "a b c d e g"])
    found = [list(s) for _, sets in hashed_texts(pa.table({"text": texts}), 5) for s in sets]
    assert found == [list(s) for s in shingle_sets(texts, 5)]
