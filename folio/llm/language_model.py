"""Score texts by a bigram model with deleted interpolation.

The chance of a word after another mixes three estimates: how often it followed that word,
how often it occurs at all, and one share for any word. How far each can be trusted depends on
how often the context was seen, so every bucket of context frequencies has its own weights.
Expectation-maximisation finds them on counts from which the event at hand is deleted.

Texts are dealt into blocks by a hash. A block sends each part of the key space its distinct
words and pairs once, as sorted hashes with their counts, and gets the corpus counts back in
the same order. No task holds all counts, and the most frequent word costs one key a block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.words import from_planes, mix, slices, to_planes, word_hashes, words_of
from folio.session import cut

#: The hash of the end of a text, which also stands before its first word.
END = np.uint64(0x5851F42D4C957F2D)
#: Bytes of a key, besides what its part says.
WIDTH = 6
STEPS_PER_DOUBLING = 4


class Tokens(NamedTuple):
    """All tokens of a block's texts: hashes of the word, and of the pair with the one before."""

    word: np.ndarray
    before: np.ndarray
    first: np.ndarray

    @property
    def pair(self) -> np.ndarray:
        return mix(self.before * np.uint64(0x9E3779B97F4A7C15) ^ self.word)


def tokens_of(rows: pa.Table) -> Tokens:
    word, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in slices(rows):
        words = words_of(part["text"], fold=True)
        word.append(np.insert(word_hashes(words), words.first[1:], END))
        sizes.append(np.diff(words.first) + 1)
    word = np.concatenate(word)
    before = np.concatenate([[END], word[:-1]]).astype(np.uint64)  # each text but the first follows an end
    return Tokens(word, before, np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64))


class Keys(NamedTuple):
    """Distinct keys in order of part and key, and which of them each token has."""

    part: np.ndarray
    key: np.ndarray
    token: np.ndarray


def distinct(hashes: np.ndarray, parts: int) -> Keys:
    """A key's low 16 bits choose its part; the others name it there."""
    values, token = np.unique(hashes, return_inverse=True)
    part = (values & np.uint64(0xFFFF)).astype(np.int64) % parts
    key = values >> np.uint64(16)
    order = np.lexsort((key, part))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return Keys(part[order], key[order], place[token])


def fit_weights(cells: np.ndarray, unseen: float, rounds: int = 60) -> np.ndarray:
    """Per context bucket, the weights of pair, word and uniform estimates by expectation-maximisation.

    ``cells`` has a row for each kind of event: bucket, pair estimate, word estimate, how many.
    Buckets without events get the weights of all others together."""
    weights = np.full((65, 3), 1 / 3)
    weights[0] = [0, 0.5, 0.5]
    if not len(cells):
        return weights
    bucket, many = cells[:, 0].astype(np.int64), cells[:, 3]
    chance = np.stack([cells[:, 1], cells[:, 2], np.full(len(cells), unseen)], axis=1)
    for _ in range(rounds):
        share = weights[bucket] * chance
        share *= (many / share.sum(axis=1))[:, None]
        total = np.stack([np.bincount(bucket, share[:, k], 65) for k in range(3)], axis=1)
        filled = total.sum(axis=1) > 0
        weights[filled] = total[filled] / total[filled].sum(axis=1, keepdims=True)
    other = total[1:].sum(axis=0)
    weights[~filled & (np.arange(65) > 0)] = other / other.sum() if other.sum() else weights[0]
    return weights


def bucket_of(count: np.ndarray) -> np.ndarray:
    """0 for a context never seen, else one more than the whole part of its binary logarithm."""
    return np.where(count > 0, np.floor(np.log2(np.maximum(count, 1))) + 1, 0).astype(np.int64)


def scores(docs: DataFrame, held_out_of: int = 5, held_out: int = 1, doc_id: str = "doc_id", text: str = "text", blocks: int | None = None) -> DataFrame:
    """Score every text, learning from those whose crc32 of the id leaves another remainder than ``held_out`` by ``held_out_of``.

    Per row: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (words alone, each count raised by a half) and ``score`` (the
    model's log10 probability). A null or empty text has its end alone; a null id is never held out.
    ``blocks`` (two for each shuffle partition, if not given) should grow with the corpus."""
    blocks = blocks or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % held_out_of == held_out, F.lit(False))
    texts = rows.withColumn("held_out", out).withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    kinds = ("word", "pair")
    question = pa.schema([("part", pa.int32()), ("block", pa.int32()), *((f"{k}_{x}", pa.binary()) for k in kinds for x in ("keys", "counts"))])
    reply = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("word", pa.binary()), ("pair", pa.binary()), ("seen", pa.int64()), ("tokens", pa.int64())])

    def ask(table: pa.Table) -> pa.Table:
        tokens = tokens_of(table)
        learned = np.repeat(~np.asarray(table["held_out"]), np.diff(tokens.first))
        asked = [{"part": p, "block": table["block"][0].as_py()} for p in range(blocks)]
        for kind in kinds:
            keys = distinct(getattr(tokens, kind), blocks)
            counts = np.bincount(keys.token[learned], minlength=len(keys.key))
            bounds = np.searchsorted(keys.part, np.arange(blocks + 1))
            for row, a, b in zip(asked, bounds[:-1], bounds[1:], strict=True):
                row[f"{kind}_keys"], row[f"{kind}_counts"] = to_planes(keys.key[a:b], WIDTH), to_planes(counts[a:b])
        return pa.Table.from_pylist(asked, question)

    def count(table: pa.Table) -> pa.Table:
        """Corpus counts in the order asked for; in a row without a block, how many words of the part were seen, and how often."""
        answers = {"part": table["part"].to_pylist() + [None], "block": table["block"].to_pylist() + [None]}
        for kind in kinds:
            keys = [from_planes(k, WIDTH) for k in table[f"{kind}_keys"].to_pylist()]
            names, place = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.zeros(len(names), np.int64)
            np.add.at(total, place, np.concatenate([from_planes(c) for c in table[f"{kind}_counts"].to_pylist()]).astype(np.int64))
            ends = np.cumsum([len(k) for k in keys])
            answers[kind] = [to_planes(total[place[b - len(k) : b]]) for k, b in zip(keys, ends, strict=True)] + [None]
            if kind == "word":
                none = [None] * len(keys)
                answers["seen"], answers["tokens"] = none + [int((total > 0).sum())], none + [int(total.sum())]
        return pa.Table.from_pydict(answers, reply)

    asked = texts.groupBy("block").applyInArrow(ask, "part int, block int, word_keys binary, word_counts binary, pair_keys binary, pair_counts binary")
    answers = cut(asked.groupBy("part").applyInArrow(count, "part int, block int, word binary, pair binary, seen long, tokens long"))
    seen, total = answers.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()

    def corpus_counts(tokens: Tokens, answer: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each token, its context and both together occur in the training texts."""
        answer = answer.sort_by("part")
        word, pair = (np.concatenate([from_planes(c) for c in answer[k].to_pylist()]).astype(np.int64)[distinct(getattr(tokens, k), blocks).token] for k in kinds)
        ends = word[tokens.word == END][0]
        return word, np.concatenate([[ends], word[:-1]]), pair

    def events(table: pa.Table, answer: pa.Table) -> pa.Table:
        """Events of training texts by bucket and rounded estimates, each without itself in the counts."""
        tokens = tokens_of(table)
        word, context, pair = (x - 1 for x in corpus_counts(tokens, answer))
        learned = np.repeat(~np.asarray(table["held_out"]), np.diff(tokens.first))
        word, context, pair = word[learned], context[learned], pair[learned]
        rounded = lambda n, of: np.where(n > 0, np.round(STEPS_PER_DOUBLING * np.log2(np.maximum(n, 1) / np.maximum(of, 1))), 1).astype(np.int64)
        # One number for each kind of event: both steps are from -252 to 1.
        kinds, many = np.unique((bucket_of(context) << 16) + (1 - rounded(pair, context) << 8) + 1 - rounded(word, total - 1), return_counts=True)
        return pa.table([kinds >> 16, 1 - (kinds >> 8 & 255), 1 - (kinds & 255), many], ["bucket", "pair", "word", "many"])

    found = answers.where("block is not null").select("part", "block", "word", "pair")
    cells = texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(events, "bucket long, pair long, word long, many long")
    cells = cells.groupBy("bucket", "pair", "word").agg(F.sum("many")).toPandas().to_numpy(np.float64)
    # A positive step stands for an estimate of 0.
    cells[:, 1:3] = np.where(cells[:, 1:3] > 0, 0, 2.0 ** (cells[:, 1:3] / STEPS_PER_DOUBLING))
    unseen = 1 / (seen + 1)
    weights = fit_weights(cells, unseen)

    def score(table: pa.Table, answer: pa.Table) -> pa.Table:
        tokens = tokens_of(table)
        word, context, pair = corpus_counts(tokens, answer)
        mixed = weights[bucket_of(context)]
        chance = mixed[:, 0] * pair / np.maximum(context, 1) + mixed[:, 1] * word / max(total, 1) + mixed[:, 2] * unseen
        base = np.log10((word + 0.5) / (total + 0.5 * (seen + 1)))
        per_text = lambda x: np.add.reduceat(x, tokens.first[:-1])
        return pa.table([table["doc_id"], table["held_out"], np.diff(tokens.first), per_text((word > 0).astype(np.int64)), np.full(table.num_rows, total), per_text(base), per_text(np.log10(chance))], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
