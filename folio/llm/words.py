"""Words and word windows of many texts at once, as NumPy arrays.

A word is a maximal run of characters other than ASCII white space. Functions here
take an Arrow string column and work on its byte buffer, so no Python object is
made for a word. Words and windows are named by 64-bit hashes that depend on their
bytes alone, never on where they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time. A longer text is handled alone.
SLICE_BYTES = 4 << 20
#: The same for work whose arrays take about fifty times as much memory as the text.
SMALL_SLICE_BYTES = 1 << 20

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Words(NamedTuple):
    """Words of ``len(first) - 1`` texts: text i has words ``first[i]`` to ``first[i + 1] - 1``."""

    data: np.ndarray  # the texts' bytes, one after another
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray


def slices(batch: pa.RecordBatch | pa.Table, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in parts of at most ``most`` bytes of text (or one row)."""
    batches = batch.to_batches() if isinstance(batch, pa.Table) else [batch]
    for part in batches:
        at = np.concatenate([[0], np.cumsum(_lengths(part.column(column)))])
        row = 0
        while row < part.num_rows:
            stop = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
            yield part.slice(row, stop - row)
            row = stop


def _lengths(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64)


def text_bytes(texts: pa.Array, fold: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts joined, and where each begins. Nulls are empty; ``fold`` lowers A-Z."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if texts.offset or len(texts) == 0:
        texts = pa.concat_arrays([texts, pa.array([""], pa.large_string())]).slice(0, len(texts))
    at = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[at[0] : at[-1]] if raw is not None else np.zeros(0, np.uint8)
    if fold:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    return data, at - at[0]


def words_of(texts: pa.Array, fold: bool = False) -> Words:
    data, at = text_bytes(texts, fold)
    inside = np.concatenate([[False], ~SPACE[data], [False]])
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edge = at[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    opens[edge] = inside[1:-1][edge]
    closes[edge - 1] = inside[1:-1][edge - 1]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, at))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(bits: int, inverse: bool) -> np.ndarray:
    base = np.uint64(pow(int(BASE), -1, 1 << 64)) if inverse else BASE
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@lru_cache(maxsize=4)
def _byte_values(seed: int) -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(seed))


def _span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for each span, the same wherever the span stands."""
    bits = max(20, int(len(values)).bit_length())
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(bits, False)[: len(values)], dtype=np.uint64, out=total[1:])
    return (total[ends] - total[starts]) * _powers(bits, True)[starts]


def word_hashes(words: Words, seed: int = 0) -> np.ndarray:
    return mix(_span_sums(_byte_values(seed)[words.data], words.starts, words.ends))


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a window of ``size`` words begins within one text, and the hash of each such window."""
    last = np.repeat(first[1:], np.diff(first))
    at = np.flatnonzero(np.arange(len(hashes)) + size <= last)
    return at, mix(_span_sums(hashes, at, at + size) + np.uint64(size))


def text_of_word(first: np.ndarray) -> np.ndarray:
    """For each word, the number of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def second_hashes(hashes: np.ndarray) -> np.ndarray:
    """Other hashes of the same words, so that windows get a second hash independent of the first."""
    return mix(hashes ^ np.uint64(0xA0761D6478BD642F))


def to_planes(keys: np.ndarray, width: int = 8) -> bytes:
    """Sorted keys under ``256 ** width``, by byte planes: the upper planes compress well."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def from_planes(planes: bytes, width: int = 8) -> np.ndarray:
    out = np.zeros((len(planes) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, -1).T
    return out.view("<u8").ravel()


def in_sorted(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """For each key, whether the sorted array ``known`` has it."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys
