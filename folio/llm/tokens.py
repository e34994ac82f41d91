"""Token ids of documents in word-aligned blocks (Simple-8b), written and read by Spark.

A file is a Parquet table with one row per block of whole documents:

``shard``, ``at``   the writing partition, and how many of its ids stand before the block
``doc_ids``         the block's documents, in ascending order
``sizes``           ids of each document
``packed``          little-endian 64-bit words. The top 4 bits select how many ids of how
                    many bits fill the other 60, lowest first (see ``PACKINGS``)
``escapes``         values of 60 bits or more; selector 15 holds a value's place here

A block can be read alone: its ids' place among all ids is ``at`` plus those of the shards before.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from folio.llm.words import SMALL_SLICE_BYTES, slices

#: Selector: ids in a word, bits of each.
PACKINGS = {1: (1, 60), 2: (2, 30), 3: (3, 20), 4: (4, 15), 5: (5, 12), 6: (6, 10), 7: (7, 8), 8: (8, 7), 9: (10, 6), 10: (12, 5), 11: (15, 4), 12: (20, 3), 13: (30, 2), 14: (60, 1)}
ESCAPE = 15
#: A block is closed once it has so many ids.
BLOCK_IDS = 1 << 18
BLOCKS = "shard int, at long, doc_ids array<long>, sizes array<int>, packed binary, escapes array<long>"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit words for ids (unsigned, up to 64 bits), each with as many as fit, and the escapes."""
    n = len(ids)
    wide = np.concatenate([ids.astype(np.uint64), np.zeros(60, np.uint64)])  # past the end there is room for zeros
    limits = np.array([1 << bits for _, bits in reversed(PACKINGS.values())], np.uint64)
    # The last selector whose bits hold an id, then the least of these over ever wider windows.
    least = (len(limits) - np.searchsorted(limits, wide, "right")).astype(np.uint8)
    choice, width = np.zeros(n, np.uint8), 1
    for selector, (count, _) in PACKINGS.items():
        while width < count:
            more = min(width, count - width)
            least = np.minimum(least[:-more], least[more:])
            width += more
        np.copyto(choice, np.uint8(selector), where=least[:n] >= selector)
    heads, i, steps = [], 0, np.array([1, *[count for count, _ in PACKINGS.values()]], np.uint8)[choice].tobytes()
    while i < n:
        heads.append(i)
        i += steps[i]
    heads = np.asarray(heads, np.int64)
    chosen = choice[heads]
    escaped = np.flatnonzero(chosen == 0)
    chosen[escaped] = ESCAPE
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector, (count, bits) in PACKINGS.items():
        own = np.flatnonzero(chosen == selector)
        for k in range(count if len(own) else 0):
            words[own] |= wide[heads[own] + k] << np.uint64(bits * k)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, wide[heads[escaped]]


def unpack(words: np.ndarray, n: int, escapes: np.ndarray) -> np.ndarray:
    """The ``n`` ids that ``pack`` got; all words of one selector are decoded together."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    room = np.array([0, *[count for count, _ in PACKINGS.values()], 1])[selector]
    place = np.cumsum(room) - room
    out = np.zeros(n + 60, np.uint64)
    for k, (count, bits) in PACKINGS.items():
        own = np.flatnonzero(selector == k)
        for j in range(count if len(own) else 0):
            out[place[own] + j] = (words[own] >> np.uint64(bits * j)) & np.uint64((1 << bits) - 1)
    own = np.flatnonzero(selector == ESCAPE)
    out[place[own]] = escapes[(words[own] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return out[:n]


class Encoder:
    """Ids of whole texts, each distinct word encoded once.

    The tokenizer is a byte-level one in lower case that drops white space, splits letters
    from punctuation and marks the ends of words. So a plain Latin word is encoded in lower case
    and apart from the punctuation after it, and many such stems in one call. Other words are
    encoded as they are."""

    #: The stems are forgotten once there are so many.
    LIMIT = 600_000
    PLAIN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[.,!?;:|&*#$%]*)$"

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.bare = Tokenizer(self.tokenizer.model)
        self.bare.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(self.tokenizer.model.end_of_word_suffix)]] = True
        self.forget()

    def forget(self) -> None:
        """Start anew with the empty word, which has no ids."""
        self.place, self.ids, self.ends = {"": 0}, array("I"), array("i", [0, 0])

    def learn(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.place.update(zip(words, range(len(self.ends) - 1, len(self.ends) - 1 + len(words)), strict=True))
        self.ends.frombytes((len(self.ids) + np.cumsum(sizes)).astype(np.int32).tobytes())
        self.ids.frombytes(ids.astype(np.uint32).tobytes())

    def places(self, words: pa.Array, plain: bool) -> np.ndarray:
        """Where the ids of each word are kept. ``plain``: the words are Latin letters in lower case."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        new = [word for word in distinct if word not in self.place]
        if new and plain:
            ids = np.array(self.bare.encode_batch_fast([" ".join(new)])[0].ids, np.uint32)
            self.learn(new, ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1))
        elif new:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            self.learn(new, np.array(list(chain.from_iterable(found)), np.uint32), np.array([len(x) for x in found]))
        return np.fromiter(map(self.place.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each has. Nulls have none."""
        if len(self.place) > self.LIMIT:
            self.forget()
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        coded = words.flatten().dictionary_encode()
        parts = pc.extract_regex(coded.dictionary, self.PLAIN)
        plain = parts.is_valid().to_numpy(zero_copy_only=False)
        place = np.zeros((len(plain), 2), np.int64)  # of a word's stem, or of all of it, and of its tail
        place[plain, 0] = self.places(pc.utf8_lower(parts.drop_null().field("stem")), True)
        place[plain, 1] = self.places(parts.drop_null().field("tail"), False)
        place[~plain, 0] = self.places(coded.dictionary.filter(parts.is_null()), False)
        known = pa.ListArray.from_arrays(pa.array(np.frombuffer(self.ends, np.int32)), pa.array(np.frombuffer(self.ids, np.uint32)))
        halves = known.take(pa.array(place.ravel()))
        whole = pa.LargeListArray.from_arrays(halves.offsets.cast(pa.int64())[::2], halves.values).take(coded.indices)
        ends = whole.offsets.to_numpy()[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return whole.values.to_numpy(), np.diff(ends)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


def write_token_blocks(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts, ``end_id`` after each, into blocks in ascending order of ``doc_id``; returns the table as written.

    A null text is empty and has the end id alone. Null document ids come first, and rows with
    equal ids stay rows of their own, in the order of their texts. For the tokenizer, see ``Encoder``."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, shard, at = encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        held: list[tuple[int | None, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            nonlocal at, held
            sizes = np.array([len(x) for _, x in held])
            words, escapes = pack(np.concatenate([x for _, x in held]))
            out = {"shard": shard, "at": at, "doc_ids": [d for d, _ in held], "sizes": sizes.tolist(), "packed": words.astype("<u8").tobytes(), "escapes": escapes.astype(np.int64).tolist()}
            at, held = at + int(sizes.sum()), []
            return pa.RecordBatch.from_pylist([out], schema)

        n = 0
        for batch in batches:
            for part in slices(batch, most=SMALL_SLICE_BYTES):
                ids, sizes = tokens.encode(part["text"])
                ends = np.cumsum(sizes)
                for key, a, b in zip(part["doc_id"].to_pylist(), ends - sizes, ends, strict=True):
                    held.append((key, np.append(ids[a:b], np.uint32(end_id))))
                    n += len(held[-1][1])
                    if n >= BLOCK_IDS:
                        n = 0
                        yield block()
        if held:
            yield block()

    schema = pa.schema([("shard", pa.int32()), ("at", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("packed", pa.binary()), ("escapes", pa.list_(pa.int64()))])
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(encode, BLOCKS).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(BLOCKS).parquet(folder)


def token_index(blocks: DataFrame) -> DataFrame:
    """Per document of a token table, decoded from its blocks: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32`` of its ids as little-endian 32-bit numbers."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], np.int64)
                ids = unpack(np.frombuffer(row["packed"], "<u8"), int(sizes.sum()), np.array(row["escapes"], np.int64).astype(np.uint64)).astype("<u4")
                ends = np.cumsum(sizes)
                crcs = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends - sizes, ends, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + row["at"] + ends - sizes), pa.array(sizes), pa.array(crcs, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row for each partition of the writer.
    shards = blocks.groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long")
    placed = blocks.join(F.broadcast(shards.select("shard", before.alias("before"))), "shard")
    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
