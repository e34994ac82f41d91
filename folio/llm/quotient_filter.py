"""Counting quotient filters over 64-bit fingerprints, as NumPy arrays.

A fingerprint's upper bits are its quotient, the rest its remainder. A filter keeps only remainders, sorted
by quotient: ``occupied`` marks the quotients that have any, and ``ends`` the last slot of each one's run. Both
together give every fingerprint back, so filters of any size merge without loss. Counts above one have counters.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from folio.llm.words import from_planes, to_planes

BITS = 64


class QuotientFilter(NamedTuple):
    quotient_bits: int
    occupied: bytes  # one bit a quotient
    ends: bytes  # one bit a slot
    counted: bytes  # one bit a slot: it has a counter
    remainders: bytes
    counters: bytes


def _bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _set_bits(packed: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8)))


def _width(quotient_bits: int) -> int:
    """Bytes of a remainder."""
    return (BITS - quotient_bits + 7) // 8


def counted(fingerprints: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct fingerprints (uint64), ascending, and how often each occurs."""
    if counts is None:
        found, counts = np.unique(fingerprints, return_counts=True)
        return found, counts.astype(np.int64)
    order = np.argsort(fingerprints, kind="stable")  # merges runs that are sorted already
    ordered = fingerprints[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)])
    return ordered[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def build(fingerprints: np.ndarray, counts: np.ndarray) -> QuotientFilter:
    """A filter of distinct, ascending fingerprints, with about one quotient a slot."""
    quotient_bits = max(1, int(len(fingerprints)).bit_length())
    shift = np.uint64(BITS - quotient_bits)
    quotients = fingerprints >> shift
    occupied = np.zeros(1 << quotient_bits, bool)
    occupied[quotients.astype(np.int64)] = True
    ends = np.concatenate([quotients[1:] != quotients[:-1], [True]])[: len(quotients)]
    remainders = fingerprints & ((np.uint64(1) << shift) - np.uint64(1))
    several = counts > 1
    return QuotientFilter(
        quotient_bits, _bits(occupied), _bits(ends), _bits(several), to_planes(remainders, _width(quotient_bits)), counts[several].tobytes()
    )


def read(stored: QuotientFilter) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of a filter, ascending, and their counts."""
    remainders = from_planes(stored.remainders, _width(stored.quotient_bits))
    runs = np.diff(_set_bits(stored.ends), prepend=-1)
    quotients = np.repeat(_set_bits(stored.occupied), runs).astype(np.uint64)
    counts = np.ones(len(remainders), np.int64)
    counts[_set_bits(stored.counted)] = np.frombuffer(stored.counters, np.int64)
    return (quotients << np.uint64(BITS - stored.quotient_bits)) | remainders, counts


def merged(filters: Iterable[QuotientFilter]) -> tuple[np.ndarray, np.ndarray]:
    """All fingerprints of several filters, ascending, and their counts added up."""
    parts = [read(f) for f in filters]
    return counted(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
