"""Benchmark passages in documents, also with some characters changed.

An item of m characters that appears with at most e edits shares m + 1 - q(e + 1) of its
character q-grams with the text, all within e + 1 neighbouring diagonals (text place minus
item place). So shared q-grams are counted in overlapping bands of diagonals, and only bands
with that many are aligned, within the band. Nothing within the edit budget is missed.
Items shorter than a q-gram have no edit budget and are looked up as they are.

Upper case counts as lower case, and each ASCII white-space character as a blank.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.words import slices

Q = 8
#: Edits allowed for each character of an item.
EDITS = 0.06
#: Characters of benchmark items that are searched for in one pass over the documents.
PASS_CHARACTERS = 8_000_000
SLOTS = 22
#: Bytes of text that are searched at once. The search takes about 60 times as much memory.
SEARCHED_BYTES = 1 << 20

BASE = 0x9E3779B97F4A7C15
#: By code point, its lower case if that is one character, and a blank for white space.
FOLDED = np.array([32 if 9 <= c <= 13 else ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(1 << 16)], np.uint32)


class Items(NamedTuple):
    keys: list[Any]
    texts: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray  # shared q-grams of each item
    slots: np.ndarray  # which hash slots the items' q-grams fill
    grams: np.ndarray  # sorted q-grams, with their item and place
    item: np.ndarray
    place: np.ndarray
    window: int  # every leak has ``least`` shared q-grams within some ``window`` characters
    least: int
    short: dict[int, dict[bytes, list[int]]]  # by length and characters, the items without a q-gram


def characters(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < len(FOLDED), FOLDED[np.minimum(codes, len(FOLDED) - 1)], codes)


def q_grams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the eight characters from each place on."""
    grams, power = codes.astype(np.uint64) + np.uint64(1), BASE
    for step in (1, 2, 4):
        grams = grams[:-step] * np.uint64(power) + grams[step:]
        power = power * power % (1 << 64)
    return grams


def short_grams(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` characters from each place on."""
    grams = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for k in range(size if len(grams) else 0):
        grams = grams * np.uint64(BASE) + codes[k : k + len(grams)] + np.uint64(1)
    return grams


def slot(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - SLOTS)).astype(np.int64)


def prepare(rows: list[tuple[Any, str]]) -> Items | None:
    """Items that aren't empty, blanks around them aside; None if there are none."""
    every = [(key, characters(text.strip())) for key, text in rows if text and text.strip()]
    if not every:
        return None
    found = [(key, codes) for key, codes in every if len(codes) >= Q]
    rest = [(key, codes) for key, codes in every if len(codes) < Q]
    short: dict[int, dict[bytes, list[int]]] = {}
    for k, (_, codes) in enumerate(rest, len(found)):
        short.setdefault(len(codes), {}).setdefault(codes.tobytes(), []).append(k)
    sizes = np.array([len(codes) for _, codes in found], np.int64)
    edits = np.floor(sizes * EDITS).astype(np.int64)
    needed = sizes + 1 - Q * (edits + 1)
    grams = np.concatenate([np.zeros(0, np.uint64), *(q_grams(codes) for _, codes in found)])
    order = np.argsort(grams, kind="stable")
    item = np.repeat(np.arange(len(found)), sizes - Q + 1)
    place = np.concatenate([np.zeros(0, np.int64), *(np.arange(n - Q + 1) for n in sizes)])
    slots = np.zeros(1 << SLOTS, bool)
    slots[slot(grams)] = True
    # Half of a leak's characters hold half of its shared q-grams, so the shortest item's length serves all.
    window = int(min(sizes + edits, default=Q))
    shares = [math.ceil(n / math.ceil((m + e) / window)) for n, m, e in zip(needed, sizes, edits, strict=True)]
    return Items([k for k, _ in found + rest], [c for _, c in found + rest], edits, needed, slots, grams[order], item[order], place[order], window, max(1, min(shares, default=1)), short)


def aligned(item: np.ndarray, text: np.ndarray, low: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a piece of ``text``, and where that piece ends, on the ``width`` diagonals from ``low`` on."""
    far = len(item) + width
    k = np.arange(width)
    inside = lambda row: (row + low + k >= 0) & (row + low + k <= len(text))
    cost = np.where(inside(0), 0, far)
    for row, code in enumerate(item, 1):
        at = row + low + k
        here = text[np.clip(at - 1, 0, len(text) - 1)]
        step = cost + ((here != code) | (at < 1))
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        step = np.where(inside(row), step, far)
        cost = np.minimum.accumulate(step - k) + k
    best = int(np.argmin(cost))
    return int(cost[best]), len(item) + low + best


def find_short(items: Items, codes: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """What ``find`` gives for the items without a q-gram. Text k has the ``codes`` from ``first[k]`` on."""
    found, done = [], {}
    for size, wanted in items.short.items():
        names = np.concatenate([short_grams(np.frombuffer(name, np.uint32), size) for name in wanted])
        at = np.flatnonzero(np.isin(short_grams(codes, size), names))
        text = np.searchsorted(first, at, "right") - 1
        inside = at + size <= first[text + 1]
        for a, t in zip(at[inside].tolist(), text[inside].tolist(), strict=True):
            for i in wanted.get(codes[a : a + size].tobytes(), ()):
                if a >= done.get((t, i), 0):
                    done[t, i] = a + size
                    start = a - int(first[t])
                    found.append((t, i, start, start + size, 0))
    return found


def find(items: Items, texts: list[str | None]) -> list[tuple[int, int, int, int, int]]:
    """(text, item, start, end, edits) of each leak, in characters. Of overlapping finds of an item, the first stands."""
    codes = characters("".join(t or "" for t in texts))
    first = np.concatenate([[0], np.cumsum([len(t or "") for t in texts])]).astype(np.int64)
    short = find_short(items, codes, first)
    if len(codes) < Q:
        return short
    grams = q_grams(codes)
    hit = items.slots[slot(grams)]
    upto = np.concatenate([[0], np.cumsum(hit)])
    at = np.flatnonzero(hit)
    # A hit counts only where some window around it is dense enough.
    dense = upto[np.minimum(np.arange(len(grams)) + items.window, len(grams))] - upto[:-1] >= items.least
    cover = np.concatenate([[0], np.cumsum(dense)])
    at = at[cover[at + 1] > cover[np.maximum(0, at + 1 - items.window)]]
    low, high = (np.searchsorted(items.grams, grams[at], side) for side in ("left", "right"))
    count = high - low
    posting = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    text_at, item = np.repeat(at, count), items.item[posting]
    text = np.searchsorted(first, text_at, "right") - 1
    diagonal = text_at - first[text] - items.place[posting]
    half = items.edits[item] + 1
    found, best_of = [], {}
    for shift in (0, 1):
        band = (diagonal + shift * half) // (2 * half)
        order = np.lexsort((band, item, text))
        name = np.stack([text[order], item[order], band[order]])
        new = np.flatnonzero(np.append(True, (name[:, 1:] != name[:, :-1]).any(axis=0))) if len(order) else np.zeros(0, np.int64)
        size = np.diff(np.append(new, len(order)))
        for k in np.flatnonzero(size >= items.needed[name[1, new]]) if len(new) else []:
            t, i, _ = (int(x) for x in name[:, new[k]])
            own = diagonal[order[new[k] : new[k] + size[k]]]
            best_of.setdefault((t, i), []).append((int(own.min()), int(own.max()), int(np.median(own))))
    for (t, i), bands in best_of.items():
        body, wanted, edits = codes[first[t] : first[t + 1]], items.texts[i], int(items.edits[i])
        done = -len(wanted) - edits - 1  # under every diagonal, also of an item whose beginning is missing
        for low_d, high_d, middle in sorted(bands):
            if low_d < done:
                continue
            if middle >= 0 and np.array_equal(body[middle : middle + len(wanted)], wanted):
                start, end, cost = middle, middle + len(wanted), 0
            else:
                cost, end = aligned(wanted, body, low_d - edits, high_d - low_d + 2 * edits + 1)
                if cost > edits:
                    continue
                before = body[max(0, end - len(wanted) - edits) : end][::-1]
                start = end - aligned(wanted[::-1], before, -edits, 2 * edits + 1)[1]
            found.append((t, i, start, end, cost))
            done = end
    return found + short


def passes(benchmark: DataFrame, key: str, text: str) -> Iterator[Items]:
    """The benchmark's items in parts of about ``PASS_CHARACTERS``, so that any number can be searched for."""
    rows = benchmark.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).where("text is not null")
    parts = math.ceil((rows.agg(F.sum(F.length("text"))).first()[0] or 0) / PASS_CHARACTERS)
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("key", "text"), F.lit(parts)) == part).orderBy("key", "text").collect()
        if items := prepare([tuple(r) for r in own]):
            yield items


def leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """A row for each benchmark item in a document: ``doc_id``, ``item_id``, ``start``, ``end`` (in characters) and ``edits``.

    Null and empty texts have none. Items under eight characters are found where they stand unchanged."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema[item_id].dataType.simpleString()}, start int, end int, edits int"

    def searched(items: Items) -> DataFrame:
        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, most=SEARCHED_BYTES):
                    found = find(items, part["text"].to_pylist())
                    yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array([f[0] for f in found], pa.int64())), pa.array([items.keys[f[1]] for f in found], key_type), *(pa.array([f[k] for f in found], pa.int32()) for k in (2, 3, 4))], ["doc_id", "item_id", "start", "end", "edits"])

        return rows.mapInArrow(search, schema)

    from pyspark.sql.pandas.types import to_arrow_type

    key_type = to_arrow_type(benchmark.schema[item_id].dataType)
    out = docs.sparkSession.createDataFrame([], schema)
    for items in passes(benchmark, item_id, text):
        out = out.union(searched(items))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has no benchmark item, with all their columns."""

    def cleaned(rows: DataFrame, items: Items) -> DataFrame:
        def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text, SEARCHED_BYTES):
                    keep = np.ones(part.num_rows, bool)
                    keep[[f[0] for f in find(items, part[text].to_pylist())]] = False
                    yield part.filter(pa.array(keep))

        return rows.mapInArrow(clean, rows.schema)

    for items in passes(benchmark, item_id, text):
        docs = cleaned(docs, items)
    return docs
