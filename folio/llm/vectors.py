"""Approximate nearest neighbours by inner product, with balanced posting lists.

Centroids are fitted on a bounded sample; lists that hold far more of it than others are split
by their own k-means. Every vector is posted to the list of its nearest centroid, and a vector
near a boundary also to the next ones, up to ``COPIES`` lists. The centroids nearest to a vector
are found by best-first steps over a graph that links each centroid to its neighbours.

A query reads the lists whose centroids are at most ``reach`` times as far as the nearest one;
``reach`` is the smallest that finds ``RECALL`` of the sample's true neighbours. It asks the graph
for a few centroids, and for more only while all of them are within its reach. For a query that
lies on its centroid or near it, a usual distance stands for that of the nearest; and if the
nearest lists hold too few vectors, that of the list with which there are enough. So only a table
with too few gives too few. A query reads its nearest list first; from the others it takes only
what is as near as the last of those finds. Lists are cut into chunks, so that a task sees at most
``CHUNK`` vectors and as many queries, also where a third of all vectors are alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.session import cut

#: Vectors that centroids and reach are fitted on, at most. All vectors are posted.
SAMPLE = 16_000
SAMPLE_QUERIES = 300
MAX_LISTS = 2048
LIST_SIZE = 800
COPIES = 4
#: A list is split while it holds over twice its share of the sample, in so many passes at most.
SPLITS = 5
#: The centroids that a query asks the graph for at first.
FIRST_LISTS = 16
#: A boundary vector is posted to centroids up to this many times as far as its nearest.
BOUNDARY = 1.25
DEGREE = 16
CHUNK = 4096
RECALL = 0.98
#: The share of the sample's vectors that are nearer to their centroid than the usual distance.
NEARER = 0.5


class Index(NamedTuple):
    centroids: np.ndarray  # unit vectors
    links: np.ndarray  # each centroid's neighbours in the graph
    reach: float
    usual: float  # the least distance that ``reach`` is applied to


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def nearest_centroids(index: Index, x: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` centroids nearest to each unit vector, and their distances, by a beam search over the graph."""
    width = min(len(index.centroids), max(count, 2 * DEGREE))
    beam = np.tile(np.linspace(0, len(index.centroids) - 1, width).astype(np.int64), (len(x), 1))
    while True:
        seen = np.concatenate([beam, index.links[beam[:, :DEGREE]].reshape(len(x), -1)], axis=1)
        seen.sort(axis=1)
        near = np.einsum("ncd,nd->nc", index.centroids[seen], x)
        near[:, 1:][seen[:, 1:] == seen[:, :-1]] = -np.inf
        best = np.argsort(-near, axis=1, kind="stable")[:, :width]
        now = np.take_along_axis(seen, best, axis=1)
        if (now == beam).all():
            near = np.take_along_axis(near, best, axis=1)[:, :count]
            return now[:, :count], np.sqrt(np.maximum(0, 2 - 2 * near))
        beam = now


def means(x: np.ndarray, lists: int, draw: np.random.Generator) -> np.ndarray:
    """Up to ``lists`` centroids of unit vectors by spherical k-means; those that no vector is nearest to are left out."""
    centroids = x[draw.choice(len(x), min(lists, len(x)), replace=False)]
    for _ in range(10):
        own = np.argmax(x @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, x)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(size > 1e-6, sums / np.maximum(size, 1e-6), centroids)
    return centroids[np.unique(np.argmax(x @ centroids.T, axis=1))]


def balanced(x: np.ndarray, lists: int, draw: np.random.Generator) -> np.ndarray:
    """About ``lists`` centroids or somewhat more, none with over twice its share of the vectors unless these are alike."""
    centroids, share = means(x, lists, draw), len(x) / lists
    for _ in range(SPLITS):
        own = np.argmax(x @ centroids.T, axis=1)
        sizes = np.bincount(own, minlength=len(centroids))
        large = np.flatnonzero(sizes > 2 * share)
        parts = [means(x[own == k], int(np.ceil(sizes[k] / share)), draw) for k in large]
        if all(len(part) == 1 for part in parts):
            break
        centroids = np.concatenate([np.delete(centroids, large, axis=0), *parts])
    return centroids


def fit(sample: np.ndarray, lists: int, neighbours: int, seed: int = 0) -> Index:
    """Balanced centroids, their graph, and the reach that the sample's own neighbours ask for."""
    x = unit(sample.astype(np.float32))
    draw = np.random.default_rng(seed)
    centroids = balanced(x, lists, draw)
    links = np.argsort(-(centroids @ centroids.T), axis=1)[:, : DEGREE + 1]
    index = Index(centroids, links, 1.0, 0.0)

    queries = draw.choice(len(x), min(SAMPLE_QUERIES, len(x)), replace=False)
    near = sample[queries].astype(np.float64) @ sample.astype(np.float64).T
    near[np.arange(len(queries)), queries] = -np.inf
    true = np.argsort(-near, axis=1)[:, : min(neighbours, len(x) - 1)]
    away = np.sqrt(np.maximum(0, 2 - 2 * x[queries] @ centroids.T))
    usual = float(np.quantile(away.min(axis=1), NEARER))
    ratio = away / np.maximum(away.min(axis=1, keepdims=True), max(usual, 1e-6))
    needed = []
    for row, found in enumerate(true):
        lists_of, distance = nearest_centroids(index, x[found], min(COPIES, len(centroids)))
        posted = distance <= BOUNDARY * distance[:, :1] + 1e-6
        needed.append(np.where(posted, ratio[row][lists_of], np.inf).min(axis=1))
    needed = np.concatenate(needed) if needed and true.size else np.ones(1)
    return index._replace(reach=max(1.0, float(np.quantile(needed, RECALL)) * 1.001), usual=usual)


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without a null, NaN or infinite component."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda v: v != 0)


def ids_held(stored: DataFrame, index: Index) -> np.ndarray:
    """How many ids each list holds, if every id counts in one list only."""
    held = np.zeros(len(index.centroids), np.int64)
    for at, n in stored.groupBy("id").agg(F.min("list").alias("list")).groupBy("list").count().collect():
        held[at] = n
    return held


def lists_to_store(index: Index, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of the vectors go into which lists: row, place of the list by distance, list."""
    lists, away = nearest_centroids(index, x, min(COPIES, len(index.centroids)))
    row, place = np.nonzero(away <= BOUNDARY * away[:, :1] + 1e-6)
    return row, place, lists[row, place]


def lists_to_read(index: Index, x: np.ndarray, held: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which queries read which lists, as in ``lists_to_store``: ``wanted`` ids and a query's own are always within.

    Queries whose reach may go beyond the centroids that the graph gave ask it for twice as many."""
    found, left, width = [], np.arange(len(x)), min(FIRST_LISTS, len(index.centroids))
    while len(left):
        lists, away = nearest_centroids(index, x[left], width)
        enough = np.cumsum(held[lists], axis=1) > wanted
        last = np.where(enough.any(axis=1), enough.argmax(axis=1), width - 1)
        limit = index.reach * np.maximum(away[np.arange(len(left)), last], index.usual) + 1e-6
        done = enough.any(axis=1) & (away[:, -1] > limit) | (width == len(index.centroids))
        row, place = np.nonzero((away <= limit[:, None]) & done[:, None])
        found.append((left[row], place, lists[row, place]))
        left, width = left[~done], min(2 * width, len(index.centroids))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def posted(rows: DataFrame, index: Index, held: np.ndarray | None = None, wanted: int = 0) -> DataFrame:
    """``rows`` (id, vector) once for each list they are stored in or, given what lists hold, for each that a query for ``wanted`` ids reads. ``home`` marks the nearest."""

    def post(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                x = unit(np.stack([np.asarray(v, np.float32) for v in part["vector"].to_pylist()]))
                row, place, lists = lists_to_store(index, x) if held is None else lists_to_read(index, x, held, wanted)
                columns = [pa.array(lists, pa.int32()), part["id"].take(pa.array(row)), part["vector"].take(pa.array(row)), pa.array(place == 0)]
                yield pa.RecordBatch.from_arrays(columns, ["list", "id", "vector", "home"])

    return rows.mapInArrow(post, "list int, id long, vector array<double>, home boolean")


def best_of_chunk(vectors: pa.Table, queries: pa.Table, count: int) -> pa.Table:
    """Each query's ``count`` nearest vectors of a chunk, other than its own, that score ``least`` or more; ties to the smaller id."""
    ids, asked, bounds = vectors["id"].to_numpy(), queries["id"].to_numpy(), queries["least"].to_numpy()
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(ids) and len(asked):
        x, q = (np.stack(t["vector"].to_pylist()).astype(np.float64) for t in (vectors, queries))
        for k, vector in enumerate(q):
            near = np.where(ids == asked[k], -np.inf, x @ vector)
            least = np.partition(near, -count)[-count] if len(near) > count else -np.inf
            found = np.flatnonzero((near >= least - 1e-9 * max(1.0, abs(least))) & (near > -np.inf)) if np.isfinite(least) else np.flatnonzero(near > -np.inf)
            exact = np.einsum("nd,d->n", x[found], vector)  # equal vectors get equal scores
            found, exact = found[exact >= bounds[k]], exact[exact >= bounds[k]]
            first = np.lexsort((ids[found], -exact))[:count]
            out.append((np.full(len(first), asked[k]), ids[found][first], exact[first]))
    return pa.table([np.concatenate([o[i] for o in out]) for i in range(3)], ["query_id", "vec_id", "score"])


def search(stored: DataFrame, asked: DataFrame, count: int) -> DataFrame:
    """What ``best_of_chunk`` finds for each query in each chunk of the lists it reads."""
    counts = lambda posts, name: posts.groupBy("list").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias(name))
    chunks = F.broadcast(counts(stored, "parts").join(counts(asked, "groups"), "list"))  # a row for each list
    part, group = F.pmod(F.xxhash64("id"), "parts"), F.pmod(F.xxhash64("id"), "groups")
    every = lambda number: F.explode(F.sequence(F.lit(0).cast("long"), F.col(number).cast("long") - 1))
    stored = stored.join(chunks, "list").withColumn("part", part).withColumn("group", every("groups"))
    asked = asked.join(chunks, "list").withColumn("group", group).withColumn("part", every("parts"))
    keys = ["list", "part", "group"]
    # Both sides carry columns of ``chunks``; under new names they can be told apart.
    stored = stored.select(*[F.col(c).alias(c) for c in (*keys, "id", "vector")])
    asked = asked.select(*[F.col(c).alias(c) for c in (*keys, "id", "vector", "least")])
    return stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(lambda v, q: best_of_chunk(v, q, count), "query_id long, vec_id long, score double")


def best(found: DataFrame, count: int) -> DataFrame:
    """Each query's ``count`` nearest finds, with their ``rank``; a vector found in several lists counts once."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def nearest(vectors: DataFrame, is_query: Column, count: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row of ``vectors`` that ``is_query`` names, the ``count`` rows of other ids with the largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Rows with a null id or an unusable vector (see ``usable``), or one of another length than most, take
    no part; repeated equal rows count once. Scores are in double precision, ties go to the smaller id."""
    rows = vectors.withColumn("is_query", is_query).select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), "is_query")
    rows = cut(rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).dropDuplicates(["id", "vector"]))
    lengths = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    nothing = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if lengths is None:
        return nothing
    rows, n = rows.where(F.size("vector") == lengths["d"]), lengths["count"]
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()["vector"]
    index = fit(np.stack(sample), min(MAX_LISTS, max(1, round(n / LIST_SIZE), min(16, n // 8))), count)

    stored = cut(posted(rows.select("id", "vector"), index))
    asked = cut(posted(rows.where("is_query").select("id", "vector"), index, ids_held(stored, index), count))
    near = cut(best(search(stored, asked.where("home").withColumn("least", F.lit(float("-inf"))), count), count))
    least = near.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") == count, F.min("score")).alias("least"))
    others = asked.where("not home").join(least, "id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    found = near.select("query_id", "vec_id", "score").unionByName(search(stored, others, count))
    return best(found, count).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
