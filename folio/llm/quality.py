"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of ``PASSAGE`` words. Each passage is encoded by how often it
has each ASCII character (others count as one) and how much it repeats itself, then by a
learned layer. A gated attention weighs the passages, and the weighted sum of their codes
is scored. Only whole documents have labels, so the attention learns from them which
passages give a document away.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.words import SMALL_SLICE_BYTES, mix, slices, text_of_word, word_hashes, words_of

PASSAGE = 128
FEATURES = 131
#: Labelled documents that the model is fitted on, at most. They are drawn by a hash of their ids.
FITTED = 5000
CODE = 16


class Bags(NamedTuple):
    """Encoded passages: bag i has rows ``first[i]`` to ``first[i + 1] - 1``, at least one."""

    rows: np.ndarray
    first: np.ndarray


def encode(texts: pa.Array) -> Bags:
    """The passages of each text, from first word to last. An empty or null text has one of zeros."""
    words = words_of(texts)
    n_words = np.diff(words.first)
    first = np.concatenate([[0], np.cumsum(np.maximum(1, -(-n_words // PASSAGE)))])
    text = text_of_word(words.first)
    passage = first[text] + (np.arange(len(text)) - words.first[text]) // PASSAGE
    n = int(first[-1])
    size = words.ends - words.starts
    byte = np.repeat(words.starts - np.cumsum(size) + size, size) + np.arange(size.sum())
    letters = np.bincount(np.repeat(passage * 129, size) + np.minimum(words.data[byte], 128), minlength=n * 129).reshape(n, 129)
    count = np.bincount(passage, minlength=n)
    hashes = word_hashes(words)
    again = (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])
    named = mix(hashes + passage.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(named)
    own = named[order]
    repeated = np.bincount(passage[order][1:][own[1:] == own[:-1]], minlength=n)
    out = np.zeros((n, FEATURES), np.float32)
    out[:, :129] = np.sqrt(letters / np.maximum(1, letters.sum(axis=1, keepdims=True)))
    out[:, 129] = np.bincount(passage[1:][again], minlength=n) / np.maximum(1, count)
    out[:, 130] = repeated / np.maximum(1, count)
    return Bags(out, first)


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    layers: dict[str, np.ndarray]

    def score(self, bags: Bags) -> np.ndarray:
        return _forward(self.layers, (bags.rows - self.mean) / self.scale, bags.first)["score"]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(p: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    code = np.tanh(x @ p["encode"])
    content, gate = np.tanh(code @ p["content"]), _sigmoid(code @ p["gate"])
    weight = np.exp(np.clip((content * gate) @ p["attend"], -30, 30))
    weight /= np.repeat(np.add.reduceat(weight, first[:-1]), np.diff(first))
    bag = np.add.reduceat(code * weight[:, None], first[:-1])
    return {"code": code, "content": content, "gate": gate, "weight": weight, "bag": bag, "score": _sigmoid(bag @ p["out"] + p["bias"])}


def _gradient(p: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    s = _forward(p, x, first)
    spread = lambda v: np.repeat(v, np.diff(first), axis=0)
    error = (s["score"] - label) / len(label)
    bag = spread(error[:, None] * p["out"])
    pull = s["weight"] * (np.sum(bag * s["code"], axis=1) - spread(np.sum(error[:, None] * p["out"] * s["bag"], axis=1)))
    content = pull[:, None] * p["attend"] * s["gate"] * (1 - s["content"] ** 2)
    gate = pull[:, None] * p["attend"] * s["content"] * s["gate"] * (1 - s["gate"])
    code = (bag * s["weight"][:, None] + content @ p["content"].T + gate @ p["gate"].T) * (1 - s["code"] ** 2)
    return {"encode": x.T @ code, "content": s["code"].T @ content, "gate": s["code"].T @ gate, "attend": (s["content"] * s["gate"]).T @ pull, "out": s["bag"].T @ error, "bias": error.sum()}


def fit(bags: Bags, label: np.ndarray, steps: int = 400, rate: float = 0.02, decay: float = 1e-4, seed: int = 0) -> Model:
    """Fit by Adam on all bags at once. Without any bag, every score is one half."""
    draw = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, CODE), "content": (CODE, CODE), "gate": (CODE, CODE), "attend": (CODE,), "out": (CODE,)}
    p = {k: (draw.normal(size=s) / np.sqrt(s[0])).astype(np.float32) for k, s in shapes.items()} | {"bias": np.float32(0)}
    if not len(label):
        return Model(np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32), {k: v * 0 for k, v in p.items()})
    mean, scale = bags.rows.mean(axis=0), bags.rows.std(axis=0) + np.float32(0.01)
    x = (bags.rows - mean) / scale
    first_moment, second_moment = ({k: 0 * v for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, g in _gradient(p, x, bags.first, label).items():
            g = g + decay * p[k]
            first_moment[k] = 0.9 * first_moment[k] + 0.1 * g
            second_moment[k] = 0.99 * second_moment[k] + 0.01 * g * g
            p[k] = (p[k] - rate * (first_moment[k] / (1 - 0.9**step)) / (np.sqrt(second_moment[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return Model(mean, scale, p)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels the model never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, limit: int = FITTED, label: str = "quality") -> Model:
    """Fit on at most ``limit`` labelled documents outside the held-out fifth. Rows with a null id or label are left out; repeated labels are averaged."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.avg(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))

    def passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, most=SMALL_SLICE_BYTES):
                bags = encode(rows["text"])
                parts = [bags.rows[a:b].tobytes() for a, b in zip(bags.first[:-1], bags.first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["label"], pa.array(parts, pa.binary())], ["doc_id", "label", "rows"])

    rows = chosen.mapInArrow(passages, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, label double, rows binary").collect()
    rows.sort(key=lambda r: r["doc_id"])
    bags = [np.frombuffer(r["rows"], np.float32).reshape(-1, FEATURES) for r in rows]
    first = np.concatenate([[0], np.cumsum([len(b) for b in bags])]).astype(np.int64)
    return fit(Bags(np.concatenate(bags) if bags else np.zeros((0, FEATURES), np.float32), first), np.array([r["label"] for r in rows], np.float32))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``quality_score``, 0 to 1, from the text alone. A column of that name is replaced."""
    docs = docs.drop("quality_score")
    schema = docs.select("*", F.lit(0.0).alias("quality_score")).schema

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, most=SMALL_SLICE_BYTES):
                scores = pa.array(model.score(encode(rows["text"])).astype(np.float64))
                yield pa.RecordBatch.from_arrays([*rows.columns, scores], [*rows.schema.names, "quality_score"])

    return docs.mapInArrow(score, schema)
