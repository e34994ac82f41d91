"""Hard negatives for contrastive training: rows of another label that are nearly as close to an anchor as its positives.

1. Anchors meet all rows in blocks, as exact integer matrix products. A block keeps an anchor's best rows of its own label.
2. The best of those are its positives. With their scores known, blocks keep the best rows of other labels in each
   positive's window of scores.
3. Secondary sort: both are packed into keys (anchor, descending score, positives first, id), which the shuffle sorts
   within partitions. One pass over a partition opens a window at each positive and gives it the negatives that
   follow. It remembers the open windows of one anchor, never its rows.

Blocks are sized by the number of vectors, and ids are dealt over them by hash, so labels of any size spread evenly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.session import cut

#: Rows and anchors that meet in one block, and anchors whose scores are held at a time.
ROWS, ANCHORS, HELD = 1 << 14, 1 << 12, 1 << 8
#: No score is larger, so that a hundred times a score fits 64 bits.
LARGEST_SCORE = 2**56

MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def whole_vectors(vectors: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """Rows of ``floor(scale * component)`` as float64. Shorter vectors end in zeros."""
    lists = vectors.combine_chunks()
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    most = np.floor(np.sqrt(LARGEST_SCORE / width))
    components = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.arange(width) < lengths[:, None]] = np.clip(np.floor(scale * components), -most, most)
    return out


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def best(found: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Marks each row's ``count`` highest allowed scores (all, if fewer), of equal ones the leftmost."""
    if found.shape[1] <= count:
        return allowed
    found = np.where(allowed, found, np.iinfo(np.int64).min)
    last = np.partition(found, -count, axis=1)[:, -count][:, None]
    above, level = found > last, found == last
    return allowed & (above | (level & (np.cumsum(level, axis=1) <= count - above.sum(axis=1, keepdims=True))))


def _met(rows: DataFrame, anchors: DataFrame, blocks: list[int], choose: Callable[..., np.ndarray], scale: int) -> DataFrame:
    """``anchor_id``, ``score`` and ``id`` of the pairs that ``choose`` marks in each block.

    It gets some anchors, their scores with the block's rows (by ascending id), and which of those rows have the
    anchor's label and which another.
    """
    row_blocks, anchor_blocks = blocks
    own = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    rows = rows.select("*", own(row_blocks).alias("r")).select("*", every(anchor_blocks).alias("a"))
    anchors = anchors.select("*", own(anchor_blocks).alias("a")).select("*", every(row_blocks).alias("r"))

    def meet(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        width = max(1, *(pc.max(pc.list_value_length(t["vector"])).as_py() or 0 for t in (anchors, rows)))
        queries, vectors = [whole_vectors(t["vector"], width, scale) for t in (anchors, rows)]
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.diff(ids[order], prepend=ids[order][:1] - 1) != 0]
        ids, labels, vectors = ids[order], labels[order], vectors[order]
        out = [(np.zeros(0, np.int64),) * 3]
        for low in range(0, len(anchors), HELD):
            part = anchors.slice(low, HELD)
            anchor_ids = part["id"].to_numpy()
            found = scores(queries[low : low + HELD], vectors)
            same = part["label"].to_numpy()[:, None] == labels
            i, j = np.nonzero(choose(part, found, same & (anchor_ids[:, None] != ids), ~same))
            out.append((anchor_ids[i], found[i, j], ids[j]))
        return pa.table([np.concatenate(column) for column in zip(*out)], ["anchor_id", "score", "id"])

    return anchors.groupBy("a", "r").cogroup(rows.groupBy("a", "r")).applyInArrow(meet, "anchor_id long, score long, id long")


def _mine(negatives: int, least: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads sorted keys and writes each positive's first ``negatives`` followers in its window."""
    names = [field.split()[0] for field in MINED.split(", ")]

    def mine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []  # of each open window: positive id, its score, negatives so far
        for batch in batches:
            out = []
            for anchor_id, score, is_negative, other in zip(*(batch[name].to_pylist() for name in ("anchor_id", "score", "is_negative", "id"))):
                if anchor_id != anchor:
                    anchor, windows = anchor_id, []
                if not is_negative:
                    windows.append([other, score, 0])
                    continue
                windows = [w for w in windows if w[2] < negatives and least * w[1] <= 100 * score]
                for window in windows:
                    window[2] += 1
                    out.append((anchor, window[0], window[2], other, window[1], score))
            columns = zip(*out) if out else [[]] * len(names)
            types = [pa.int32() if name == "rank" else pa.int64() for name in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return mine


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least: int = 80,
    scale: int = 256,
    row_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    A score is the inner product with the anchor, of components made whole by ``floor(scale * component)``. An anchor's
    ``positives`` are its highest-scoring other rows of the same label. Each gets the first ``negatives`` rows of
    other labels that score at least ``least`` percent of it and no more than it. Equal scores go by smaller id.
    All there are count, if fewer; an anchor without positives, and a positive without negatives, give no row.

    Rows with a null id or label, or with a vector that is null or holds a null or non-finite component, take no
    part. Of rows that repeat an id, the one with the smallest label, then vector, counts. Shorter vectors are filled
    up with zeros. Components too large for scores under 2^56 count as the largest that fit.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & finite)
    named = [F.col(row_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")]
    every = usable.select(named)
    anchors = usable.where(is_anchor).select(named).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own"))
    anchors = cut(anchors.select("id", "own.*"))
    blocks = [max(1, math.ceil(table.count() / size)) for table, size in ((every, ROWS), (anchors, ANCHORS))]

    nearest = _met(every, anchors, blocks, lambda part, found, same, other: best(found, same, positives), scale)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    nearest = cut(nearest.withColumn("place", place).where(F.col("place") <= positives).drop("place"))

    def in_a_window(part: pa.Table, found: np.ndarray, same: np.ndarray, other: np.ndarray) -> np.ndarray:
        windows = part["windows"].to_pylist()
        marked = np.zeros(found.shape, bool)
        for k in range(max(map(len, windows))):
            has = np.array([k < len(w) for w in windows])[:, None]
            top = np.array([w[k] if k < len(w) else 0 for w in windows])[:, None]
            marked |= best(found, other & has & (least * top <= 100 * found) & (found <= top), negatives)
        return marked

    windows = nearest.groupBy("anchor_id").agg(F.collect_set("score").alias("windows"))
    opened = anchors.join(windows, anchors.id == windows.anchor_id).drop("anchor_id")
    followers = _met(every, opened, blocks, in_a_window, scale)
    keys = nearest.withColumn("is_negative", F.lit(False)).unionByName(followers.withColumn("is_negative", F.lit(True)))
    keys = keys.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "is_negative", "id")
    return keys.mapInArrow(_mine(negatives, least), MINED)
