"""Remove passages that occur more than once, found by level-wise doubling.

Windows of half the wanted length come first. Only where two of them that repeat lie end
to end is the window of twice the length tested, and so on up to the wanted length. Few
windows reach the last level.

Texts are dealt into blocks by a hash. A block sends each part of the key space the hashes
of its candidate windows once, in sorted bytes, and gets back those that occur elsewhere.
So what is shuffled is a few bytes for each window, no text meets another text, and a
passage found in a third of all documents costs each counting task one key a block.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.words import from_planes, in_sorted, second_hashes, slices, to_planes, window_hashes, word_hashes, words_of

#: Bytes of a window's key below the last level. A clash there only costs a test at the next.
SHORT_KEY = 5


def levels(size: int, shortest: int) -> list[int]:
    """Window lengths, each at most twice the one before: halves of ``size`` down to ``shortest``."""
    out = [size]
    while (half := (out[-1] + 1) // 2) >= shortest and half < out[-1]:
        out.append(half)
    return out[::-1]


def keys_at(hashes: np.ndarray, first: np.ndarray, size: int, parts: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, key and part of each window. The part comes from a hash independent of the key."""
    at, key = window_hashes(hashes, first, size)
    _, other = window_hashes(second_hashes(hashes), first, size)
    return at, key >> np.uint64(64 - 8 * width), (other % np.uint64(parts)).astype(np.int64)


def blocked(docs: DataFrame, blocks: int, doc_id: str, text: str) -> DataFrame:
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))


def known_keys(answers: pa.Table, parts: int, width: int) -> dict[int, np.ndarray]:
    return {p: from_planes(k, width) for p, k in zip(answers["part"].to_pylist(), answers["keys"].to_pylist(), strict=True)}


def repeats(key: np.ndarray, part: np.ndarray, known: dict[int, np.ndarray]) -> np.ndarray:
    out = np.zeros(len(key), bool)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(max(known, default=-1) + 2))
    for p, keys in known.items():
        own = order[bounds[p] : bounds[p + 1]]
        out[own] = in_sorted(key[own], keys)
    return out


def without_repeats(docs: DataFrame, size: int = 35, shortest: int = 18, doc_id: str = "doc_id", text: str = "text", blocks: int | None = None) -> DataFrame:
    """Each row's id, its text without the words covered by a window of ``size`` words that also starts elsewhere, ``n_words`` and ``n_removed``.

    Elsewhere includes the same text and equal rows. All windows are judged on the texts as given.
    Kept words are joined by one space. A null or empty text, or one shorter than a window, keeps
    all its words. ``blocks`` (one for each shuffle partition, if not given) should grow with the
    corpus: a task holds one block's text, or one of as many parts of the keys. Each block
    sends each part one row."""
    blocks = blocks or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = blocked(docs, blocks, doc_id, text)
    sizes = levels(size, shortest)
    widths = [SHORT_KEY] * (len(sizes) - 1) + [8]
    message = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("again", pa.binary())])

    def candidates(table: pa.Table, level: int, known: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Keys and parts of all windows of a level whose first and last halves repeat."""
        found = []
        for rows in slices(table):
            words = words_of(rows["text"])
            hashes = word_hashes(words)
            at, key, part = keys_at(hashes, words.first, sizes[level], blocks, widths[level])
            if level:
                half, *names = keys_at(hashes, words.first, sizes[level - 1], blocks, widths[level - 1])
                again = np.zeros(len(hashes) + 1, bool)
                again[half] = repeats(*names, known)
                both = again[at] & again[at + sizes[level] - sizes[level - 1]]
                key, part = key[both], part[both]
            found.append((key, part))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))

    def ask(table: pa.Table, level: int, known: dict[int, np.ndarray]) -> pa.Table:
        key, part = candidates(table, level, known)
        order = np.lexsort((key, part))
        key, part = key[order], part[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (part[1:] != part[:-1])
        again = np.diff(np.append(np.flatnonzero(new), len(key))) > 1
        key, part = key[new], part[new]
        bounds = np.searchsorted(part, np.arange(blocks + 1))
        full = np.flatnonzero(np.diff(bounds))
        block = table["block"][0].as_py() if table.num_rows else 0
        spans = [(int(p), slice(bounds[p], bounds[p + 1])) for p in full]
        return pa.Table.from_pydict({"part": [p for p, _ in spans], "block": [block] * len(spans), "keys": [to_planes(key[s], widths[level]) for _, s in spans], "again": [np.packbits(again[s]).tobytes() for _, s in spans]}, message)

    def count(table: pa.Table, level: int) -> pa.Table:
        """To each block, those of its keys that occur twice or more."""
        keys = [from_planes(k, widths[level]) for k in table["keys"].to_pylist()]
        again = [k[np.unpackbits(np.frombuffer(a, np.uint8), count=len(k)).astype(bool)] for k, a in zip(keys, table["again"].to_pylist(), strict=True)]
        every = np.sort(np.concatenate(keys + again))
        twice = np.unique(every[1:][every[1:] == every[:-1]])
        kept = [k[in_sorted(k, twice)] for k in keys]
        rows = [(p, b, to_planes(k, widths[level])) for p, b, k in zip(table["part"].to_pylist(), table["block"].to_pylist(), kept, strict=True) if len(k)]
        return pa.Table.from_pydict({"part": [r[0] for r in rows], "block": [r[1] for r in rows], "keys": [r[2] for r in rows]}, pa.schema(list(message)[:3]))

    def clean(table: pa.Table, answers: pa.Table) -> pa.Table:
        known, out = known_keys(answers, blocks, widths[-1]), []
        for rows in slices(table):
            words = words_of(rows["text"])
            at, *names = keys_at(word_hashes(words), words.first, size, blocks, widths[-1])
            at = at[repeats(*names, known)]
            change = np.bincount(at, minlength=len(words.starts) + 1) - np.bincount(at + size, minlength=len(words.starts) + 1)
            keep = np.cumsum(change) == 0
            for value, a, b in zip(rows["text"].to_pylist(), words.first[:-1], words.first[1:], strict=True):
                own = keep[a:b]
                out.append((b" ".join(compress((value or "").encode().split(), own.tolist())).decode(), b - a, b - a - int(own.sum())))
        return pa.table([table["doc_id"], pa.array([x[0] for x in out], pa.string()), pa.array([x[1] for x in out], pa.int64()), pa.array([x[2] for x in out], pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    asked_as, answered_as = "part int, block int, keys binary, again binary", "part int, block int, keys binary"

    def asked(level: int, answers: DataFrame | None) -> DataFrame:
        if answers is None:
            return texts.groupBy("block").applyInArrow(lambda t: ask(t, level, {}), asked_as)
        return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(lambda t, a: ask(t, level, known_keys(a, blocks, widths[level - 1])), asked_as)

    def counted(level: int, keys: DataFrame) -> DataFrame:
        return keys.groupBy("part").applyInArrow(lambda t: count(t, level), answered_as)

    answers = None
    for level in range(len(sizes)):
        answers = counted(level, asked(level, answers))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(clean, f"doc_id {id_type}, text string, n_words long, n_removed long")
