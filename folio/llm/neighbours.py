"""Near-duplicate documents by bottom-k sketches.

One hash function orders the word shingles of a text; the sketch is the k smallest hashes.
Texts with equal shingle sets are one class from the start. Then:

1. Inverted lists. Each run of three neighbouring values of a sketch is a key. Two sets with a
   similarity of 0.8 share at least one run but for a chance under one in ten million (0.85: in a
   billion), while a line that many documents share seldom gives them one. With fewer than k
   shingles they always share one; for that, the smallest sets also have runs of two.
2. Within a list, union sketches estimate the similarity of pairs. Pairs that may be similar put their classes into
   one family. Lists of the lowest runs come first; later ones only matter where they still hold several families.
3. Within a family, pairs are compared on full shingle sets. Classes that these links join are one group.

Only what joins classes counts, so pairs that are joined already are never compared again. Large lists and families are
first dealt into parts of ``TILE`` members at random, and a few members, the same for all parts, are in each. Through these,
one pass joins most of a dense group; then only those left outside its largest component meet the others, part by part. A
task compares two parts at most, whatever a group's size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.components import connected_components
from folio.llm.words import SMALL_SLICE_BYTES, mix, second_hashes, slices, window_hashes, word_hashes, words_of
from folio.session import cut

SKETCH = 48
RUN = 3
TILE = 512
#: One in so many members of a part is in all parts of its group.
COMMON = 4
#: Sets of up to so many shingles can be similar without a common run of three: four of five, split in the middle.
SMALL = 5
#: The order in which lists are read, by the lowest place of their run in a sketch. Most near copies meet in the first ones.
PLACES = ("place = 0", "place > 0")


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of ``size`` words, A-Z lowered. All words are one shingle if there are fewer."""
    words = words_of(texts, fold=True)
    hashes = word_hashes(words)
    at, found = window_hashes(hashes, words.first, size)
    bounds = np.searchsorted(at, words.first)
    sets = []
    for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        i, j = words.first[k], words.first[k + 1]
        if a == b and i < j:
            sets.append(window_hashes(hashes[i:j], np.array([0, j - i]), int(j - i))[1])
        else:
            sets.append(np.unique(found[a:b]))
    return sets


def hashed_texts(rows: pa.RecordBatch | pa.Table, size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """``rows`` in small parts, each with the ``shingle_sets`` of its ``text``."""
    for part in slices(rows, most=SMALL_SLICE_BYTES):
        yield part, shingle_sets(part["text"], size)


def sketches(docs: DataFrame, size: int, doc_id: str, text: str) -> DataFrame:
    """Per row: its id, number of shingles, two order-free hashes of the set, and the sketch, ascending as signed numbers."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in hashed_texts(batch, size):
                sums = [[int(np.sum(f(s), dtype=np.uint64).astype(np.int64)) for s in sets] for f in (mix, second_hashes)]
                low = [np.sort(s.view(np.int64))[:SKETCH] for s in sets]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["text_hash"], pa.array([len(s) for s in sets], pa.int64()), *(pa.array(x, pa.int64()) for x in sums), pa.array(low, pa.list_(pa.int64()))], ["doc_id", "text_hash", "n_shingles", "node", "check", "sketch"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"), F.xxhash64(text).alias("text_hash"))
    return rows.mapInArrow(sketch, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_hash long, n_shingles long, node long, check long, sketch array<long>")


def forest(linked: np.ndarray) -> np.ndarray:
    """For each of n members, the smallest member it is connected to. ``linked``: n x n, symmetric."""
    n = len(linked)
    label = np.arange(n)
    np.fill_diagonal(linked, True)
    while True:
        least = np.where(linked, label[None, :], n).min(axis=1)
        least = np.minimum(least, least[least])
        if (least == label).all():
            return label
        label = least


def shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets have in common, from the values that two or more have."""
    sizes = [len(s) for s in sets]
    _, value = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    keep = np.bincount(value)[value] > 1
    value, owner = np.unique(value[keep], return_inverse=True)[1], owner[keep]
    out = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]
    for low in range(0, int(value[-1]) + 1 if len(value) else 0, 4096):
        a, b = np.searchsorted(value, [low, low + 4096])
        has = np.zeros((len(sets), min(4096, int(value[-1]) + 1 - low)), np.float32)
        has[owner[a:b], value[a:b] - low] = 1
        out += has @ has.T
    return out


def least_estimate(percent: int) -> float:
    """Pairs are compared in full from this estimate on: five standard errors of a sketch under ``percent``."""
    share = percent / 100
    return share - 5 * math.sqrt(share * (1 - share) / SKETCH)


def may_be_similar(low: list[np.ndarray], percent: int) -> np.ndarray:
    """Pairs whose union sketches estimate ``least_estimate`` or more. Up to the smaller of two sketches' last values, both sets are known in full."""
    last = np.array([s[-1] if len(s) == SKETCH else np.iinfo(np.int64).max for s in low])
    upto = np.stack([np.searchsorted(s, last, "right") for s in low])  # [i, j]: values of i up to the last of j
    own = np.minimum(upto, np.diag(upto)[:, None])
    both = shared(low)
    return both >= least_estimate(percent) * (own + own.T - both)


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    size, both = np.array([len(s) for s in sets]), shared(sets)
    return 100 * both >= percent * (size[:, None] + size[None, :] - both)


Compare = Callable[[pa.Table], np.ndarray]


def tile_links(tiles: DataFrame, compare: Compare) -> DataFrame:
    """Links (a, b) between labels (``own``) of each ``tile``'s nodes, where ``compare`` links any of their nodes: each label to the smallest that it leads to."""
    buckets = 4 * int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("tile", "ascending"), ("own", "ascending")])
        tiles, labels = table["tile"].to_numpy(), table["own"].to_numpy()
        bounds = np.concatenate([[0], np.flatnonzero(tiles[1:] != tiles[:-1]) + 1, [len(tiles)]])
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, j in zip(bounds[:-1], bounds[1:], strict=True):
            own = labels[i:j]
            first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            if len(first) > 1:
                root = forest(compare(table.slice(i, j - i)) | (own[:, None] == own[None, :]))[first]
                a.append(own[first[root != first]])
                b.append(own[root[root != first]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return tiles.withColumn("bucket", F.pmod(F.col("tile"), F.lit(buckets))).groupBy("bucket").applyInArrow(link, "a long, b long")


def relabelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the smallest label that ``links`` give for their ``own``. Nodes of one label are joined; joined nodes may still have two."""
    smaller = links.groupBy(F.col("a").alias("own")).agg(F.min("b").alias("to"))
    return members.join(smaller, "own", "left").withColumn("own", F.coalesce("to", "own")).drop("to")


def with_outsiders(listed: DataFrame) -> DataFrame:
    """Groups that compare all that lists of joined nodes still have to.

    In a list, most nodes often have one label already, and the few others come back in other lists with the same label.
    So each label is a group of its nodes and of all others that share a list with it, and they meet once, not once a list.
    Lists whose nodes are joined are left out."""
    labels = listed.groupBy("group", "own").agg(F.count("*").alias("n")).groupBy("group")
    main = labels.agg(F.max_by("own", F.struct("n", "own")).alias("main"), F.count("*").alias("labels")).where("labels > 1").select(F.col("group").alias("list"), "main")
    others = listed.join(main, (F.col("group") == F.col("list")) & (F.col("own") != F.col("main")))
    others = cut(others.select(F.col("main").alias("group"), "node", "own").distinct())
    met = others.select(F.col("group").alias("own")).distinct()
    return others.unionByName(listed.select("node", "own").distinct().join(met, "own").withColumn("group", F.col("own")))


def joining_links(members: DataFrame, payload: DataFrame, compare: Compare) -> DataFrame:
    """Links (a, b) that join what all links that ``compare`` finds within a ``group`` of nodes join.

    ``members`` has ``group``, ``node`` and ``own``, a node that it is joined to already, or itself. ``payload`` is what
    ``compare`` reads of each node. It is always shuffled, so that small tables are planned like large ones."""
    parts = lambda count: F.ceil(count / TILE).cast("int")
    part = lambda count: F.pmod(F.xxhash64("node"), count).cast("int")
    compared = lambda tiles: cut(tile_links(tiles.join(payload.hint("merge"), "node"), compare))

    def unjoined(members: DataFrame) -> DataFrame:
        groups = members.groupBy("group").agg(F.count("*").alias("n"), F.min("own").alias("low"), F.max("own").alias("high")).where("low < high")
        return cut(members.join(groups.select("group", "n"), "group"))

    dealt, count = unjoined(members), parts(F.col("n"))
    # Nodes are hashes, so the lowest ones are a random choice; and labels are the lowest of what they join, so parts agree on them.
    common = F.col("node").cast("double") < -(2.0**63) + 2.0**64 / (COMMON * count)
    places = F.when(common, F.sequence(F.lit(0), count - 1)).otherwise(F.array(part(count)))
    tiles = dealt.select("group", "node", "own", F.explode(places).alias("part"))
    found = [compared(tiles.select("node", "own", F.xxhash64("group", "part").alias("tile")))]
    large = dealt.where(F.col("n") > TILE).drop("n")
    if large.isEmpty():
        return found[0]
    members = relabelled(large, found[0])

    # Nodes with a group's main label need no comparison with each other: their parts only meet those of the rest.
    left = unjoined(members)
    sizes = left.groupBy("group", "own").agg(F.count("*").alias("size")).groupBy("group")
    left = left.join(sizes.agg(F.max_by("own", F.struct("size", "own")).alias("main"), F.max("size").alias("main_size")), "group")
    main_parts, rest_parts = parts(F.col("main_size")), parts(F.col("n") - F.col("main_size"))
    meets = lambda count, pair: F.transform(F.sequence(F.lit(0), count - 1), pair)
    in_main = meets(rest_parts, lambda k: F.struct(part(main_parts).alias("i"), (-1 - k).alias("j")))
    in_rest = F.concat(
        meets(main_parts, lambda k: F.struct(k.alias("i"), (-1 - part(rest_parts)).alias("j"))),
        meets(rest_parts, lambda k: F.struct((-1 - F.least(k, part(rest_parts))).alias("i"), (-1 - F.greatest(k, part(rest_parts))).alias("j"))),
    )
    met = left.select("group", "node", "own", F.explode(F.when(F.col("own") == F.col("main"), in_main).otherwise(in_rest)).alias("at"))
    found.append(compared(met.select("node", "own", F.xxhash64("group", "at").alias("tile"))))
    return reduce(DataFrame.union, found)


def near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_hash`` (xxhash64 of the text), ``n_shingles``, ``component_id`` and ``kept``.

    Rows are linked if their shingle sets have ``percent`` of their union in common; the component id is the
    smallest document id that links lead to. A text without words, or null, is linked with nothing and kept.
    A null id counts as larger than all others. ``percent`` must be 80 or more."""
    rows = cut(sketches(docs, size, doc_id, text))
    filled = rows.where("n_shingles > 0")
    classes = cut(filled.groupBy("node", "check").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")).alias("first"), F.first("sketch").alias("sketch")))

    runs = lambda length: F.transform(F.sequence(F.lit(1), F.size("sketch") - length + 1), lambda i: F.xxhash64(F.slice("sketch", i, length)))
    every = F.when(F.size("sketch") <= SMALL, F.concat(runs(RUN), runs(RUN - 1))).otherwise(runs(RUN))
    keys = classes.where(F.size("sketch") > RUN).select("node", F.posexplode(every).alias("place", "group"))
    # Many runs of near copies list the same classes; one of them is enough.
    lists = keys.groupBy("group").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("all"), F.min("node").alias("least"), F.min("place").alias("place")).where("n > 1")
    lists = lists.groupBy("n", "all", "least").agg(F.min(F.struct("place", "group")).alias("list")).select("list.*")
    listed = cut(keys.drop("place").join(lists, "group"))
    sketched, maybe = classes.select("node", "sketch"), lambda t: may_be_similar([np.array(s) for s in t["sketch"].to_pylist()], percent)
    listed = listed.withColumn("own", F.col("node"))
    links = []
    for places in PLACES:
        members = listed.where(places).drop("place")
        links.append(joining_links(with_outsiders(members) if links else members, sketched, maybe))
        for _ in range(2):  # a label of the first deal may have got another in the second
            listed = relabelled(listed, links[-1])
    families = cut(connected_components(reduce(DataFrame.union, links)).select("node", F.col("component").alias("group"), F.col("node").alias("own")))

    named = classes.select("node", F.col("first.doc_id").alias("doc_id"), F.col("first.text_hash").alias("text_hash")).join(families.select("node"), "node")
    texts = docs.select(F.col(doc_id).alias("own_id"), F.col(text).cast("string").alias("text"))
    same = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("text") == F.col("text_hash"))
    # One text for each class: equal rows have the same.
    texts = cut(texts.join(named.hint("merge"), same).select("node", "text").groupBy("node").agg(F.first("text").alias("text")))
    exact = joining_links(families, texts, lambda t: similar([s for _, sets in hashed_texts(t, size) for s in sets], percent))

    joined = connected_components(exact)
    named = classes.join(joined, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "first")
    smallest = named.groupBy("component").agg(F.min("first").alias("least"))
    of_class = named.join(smallest, "component").select("node", F.col("least.doc_id").alias("component_id"), F.col("least.text_hash").alias("kept_hash"))
    out = rows.join(of_class, (rows.node == of_class.node) & (rows.n_shingles > 0), "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "text_hash", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
