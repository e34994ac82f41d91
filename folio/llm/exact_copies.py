"""Exact copies of documents.

1. Each partition counts its texts' fingerprints in counting quotient filters, one for each range of fingerprints.
2. The filters of a range merge into the counts of all documents. Only fingerprints that occur more than once leave.
3. The texts behind those are grouped by their bytes, so texts that merely share a fingerprint stay apart.

Copies are counted before they are shuffled, in both groupings, so a text that a third of all rows hold is
a few rows for each partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm import quotient_filter as qf
from folio.session import cut

#: Fingerprints that one task merges.
RANGE_SIZE = 1 << 20
#: Fingerprints that a partition gathers before it counts them.
GATHERED = 1 << 20

FILTERS = "part long, quotient_bits long, occupied binary, ends binary, counted binary, remainders binary, counters binary"


def normalised(text: Column) -> Column:
    """Each run of ASCII white space as one space. Null is the empty text."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def repeated_fingerprints(rows: DataFrame, range_size: int = RANGE_SIZE) -> DataFrame:
    """``fingerprint`` and ``count`` of those that more than one of ``rows`` has."""
    range_bits = max(0, math.ceil(math.log2(max(1, rows.count()) / range_size)))

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        waiting: list[np.ndarray] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                waiting.append(batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64))
            if waiting and (batch is None or sum(map(len, waiting)) >= GATHERED):
                new, times = qf.counted(np.concatenate(waiting))
                seen, counts = qf.counted(np.concatenate([seen, new]), np.concatenate([counts, times]))
                waiting = []
        part = (seen >> np.uint64(64 - range_bits)).astype(np.int64) if range_bits else np.zeros(len(seen), np.int64)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        made = [(int(part[i]), *qf.build(seen[i:j], counts[i:j])) for i, j in zip(starts, np.append(starts, len(seen))[1:], strict=True)]
        yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in made], schema)

    def merge(filters: pa.Table) -> pa.Table:
        found, counts = qf.merged(qf.QuotientFilter(*row.values()) for row in filters.drop_columns("part").to_pylist())
        return pa.table({"fingerprint": found[counts > 1].view(np.int64), "count": counts[counts > 1]})

    names = ["part", *qf.QuotientFilter._fields]
    schema = pa.schema([(name, pa.int64() if name in ("part", "quotient_bits") else pa.binary()) for name in names])
    filters = rows.select("fingerprint").mapInArrow(fill, FILTERS)
    return filters.groupBy("part").applyInArrow(merge, "fingerprint long, count long")


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", fingerprint_bits: int = 64) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if their ``normalised`` forms are; null equals the empty text. ``keep_id`` is the smallest id of a
    group (null only if no row has an id), and rows with it are kept; repeated rows count each, and all of them are
    kept or none. Texts of any length are compared whole. No rows give none. Other columns of ``docs`` take no part.
    Fewer ``fingerprint_bits`` make more texts share fingerprints, which costs time and changes no result.
    """
    whole = docs.select(F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("text"))
    fingerprint = F.shiftleft(F.xxhash64("text"), 64 - fingerprint_bits) if fingerprint_bits < 64 else F.xxhash64("text")
    whole = whole.withColumn("fingerprint", fingerprint)
    digest = F.unhex(F.sha2("text", 256)).alias("digest")

    rows = cut(whole.select("doc_id", "fingerprint", digest))
    repeated = cut(repeated_fingerprints(rows).select("fingerprint"))
    groups = whole.join(repeated, "fingerprint", "left_semi").groupBy("fingerprint", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = cut(groups.select("fingerprint", digest, "keep_id", "group_size"))

    found = rows.join(groups, ["fingerprint", "digest"], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
