"""How far the words of each source are from those of other sources in the same language.

1. Terms are counted by language and source, first within each slice of texts, then by Spark.
2. Sources are priced against each other in blocks of terms. In a block, each source has an indicator column for every
   count that occurs in it, one-hot over the terms. The product of these columns with their transpose is the joint table
   of all sources: how many terms have count a in one and b in the other. Each cell is priced once, times its number.
3. Terms that a source uses more than its language does are priced directly.

Every number is a whole one, so results don't depend on the order of work. Blocks hold a bounded number of terms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.words import slices, text_bytes
from folio.session import cut

#: Terms in a block, and in one matrix of indicator columns; indicator columns multiplied at a time.
BLOCK, TERMS, COLUMNS = 4096, 64, 2048
#: Shares are whole numbers out of this.
UNIT = 10**9

LETTER = np.arange(256)
LETTER = ((LETTER | 32 >= ord("a")) & (LETTER | 32 <= ord("z"))) | (LETTER >= 128)
#: What each byte of a text becomes: lower-case letters and all non-ASCII characters stay, the rest is white space.
FOLDED = np.where(LETTER, np.where(np.arange(256) < 128, np.arange(256) | 32, np.arange(256)), 32).astype(np.uint8)


def tallies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms of ``text`` by ``lang`` and ``source``: how often each occurs, and in how many documents, in some of the rows."""
    for batch in batches:
        for rows in slices(batch):
            data, at = text_bytes(rows["text"])
            folded = pa.LargeStringArray.from_buffers(len(rows), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(FOLDED[data]))
            lists = pc.ascii_split_whitespace(folded)
            terms = lists.flatten().dictionary_encode()
            found = np.asarray(pc.not_equal(terms.dictionary, "")).astype(bool)
            code = terms.indices.to_numpy()
            document = np.repeat(np.arange(len(rows)), pc.list_value_length(lists).to_numpy())
            document, code = document[found[code]], code[found[code]].astype(np.int64)

            # Once for each document and term, then for each group and term.
            width = max(1, len(terms.dictionary))
            pairs, times = np.unique(document * width + code, return_counts=True)
            lang, source = rows["lang"].dictionary_encode(), rows["source"].dictionary_encode()
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            cells, cell = np.unique(group[pairs // width] * width + pairs % width, return_inverse=True)
            counts = np.zeros(len(cells), np.int64)
            np.add.at(counts, cell, times)
            group, code = np.divmod(cells, width)
            yield pa.RecordBatch.from_arrays(
                [
                    lang.dictionary.take(pa.array(group // max(1, len(source.dictionary)))),
                    source.dictionary.take(pa.array(group % max(1, len(source.dictionary)))),
                    terms.dictionary.take(pa.array(code)).cast(pa.string()),
                    pa.array(counts),
                    pa.array(np.bincount(cell, minlength=len(cells)).astype(np.int64)),
                ],
                ["lang", "source", "term", "count", "documents"],
            )


def share(count: str, total: str, terms: str) -> Column:
    """``count`` of ``total`` with one added for each of the ``terms``, in parts of ``UNIT``, rounded down, plus one."""
    return F.expr(f"1 + (cast({count} + 1 as decimal(20, 0)) * {UNIT}) div cast({total} + {terms} as decimal(20, 0))")


def joint_prices(counts: np.ndarray, totals: list[int], terms: int) -> np.ndarray:
    """Sum over some terms (rows) of the price of each source (column) against each other one: p - q squared, divided by q, rounded down."""
    prices = np.zeros((counts.shape[1],) * 2, np.int64)
    levels = [np.unique(column, return_inverse=True) for column in counts.T]
    first = np.cumsum([0, *(len(values) for values, _ in levels)])
    owner = np.repeat(np.arange(counts.shape[1]), np.diff(first))
    shares = np.array([1 + UNIT * (count + 1) // (total + terms) for (values, _), total in zip(levels, totals, strict=True) for count in values.tolist()])
    columns = np.zeros((len(counts), first[-1]), np.float32)
    for start, (_, level) in zip(first, levels):
        columns[np.arange(len(counts)), start + level] = 1
    for a in range(0, first[-1], COLUMNS):
        for b in range(0, first[-1], COLUMNS):
            joint = columns[:, a : a + COLUMNS].T @ columns[:, b : b + COLUMNS]
            i, j = np.nonzero(joint)
            p, q = shares[a + i], shares[b + j]
            np.add.at(prices, (owner[a + i], owner[b + j]), (p - q) ** 2 // q * joint[i, j].astype(np.int64))
    return prices


def price_block(sources: pa.Table, terms: pa.Table) -> pa.Table:
    """``lang``, ``source``, ``item`` and ``value`` of each two sources over one block of terms."""
    names = sources["source"].combine_chunks()
    totals = sources["total"].to_pylist()
    used = terms["used"].combine_chunks()
    counts = np.zeros((len(used), len(names)), np.int64)
    source, count = used.flatten().flatten()
    counts[np.repeat(np.arange(len(used)), pc.list_value_length(used).to_numpy(zero_copy_only=False)), pc.index_in(source, names).to_numpy()] = count.to_numpy()
    counts = counts[np.argsort(counts.sum(axis=1), kind="stable")]  # rare terms share their counts, so they need few columns
    prices = np.zeros((len(names),) * 2, np.int64)
    for low in range(0, len(counts), TERMS):
        prices += joint_prices(counts[low : low + TERMS], totals, sources["terms"][0].as_py())
    i, j = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.repeat(sources["lang"][0], len(i)), "source": names.take(pa.array(i)), "item": names.take(pa.array(j)), "value": prices[i, j]})


def source_divergence(docs: DataFrame, least_documents: int = 3, most_terms: int = 200, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (by falling value, then by item).

    A term is a run of letters and non-ASCII characters, A-Z lowered; those in ``least_documents`` of a language's
    documents count. With p and q a term's shares (see ``share``), its price is (p - q)^2 / q, rounded down.
    Part ``pair`` sums the prices of all terms against each other source of the language. Part ``term`` lists
    the ``most_terms`` dearest terms that the source has and uses more than its whole language.

    Null texts, languages and sources are empty ones. Repeated rows count each. A source without terms has pairs
    too, and all are 0 in a language without terms. No documents give no rows. Other columns take no part.
    """
    blank = lambda name, to: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(to)
    docs = docs.select(blank(text, "text"), blank(lang, "lang"), blank(source, "source"))
    counts = docs.mapInArrow(tallies, "lang string, source string, term string, count long, documents long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    terms = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("all"), F.collect_list(F.struct("source", "count")).alias("used"))
    terms = cut(terms.where(F.col("documents") >= least_documents).drop("documents"))
    counts = terms.select("lang", "term", "all", F.inline("used"))

    own = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    whole = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_total"))
    groups = docs.select("lang", "source").distinct().join(own, ["lang", "source"], "left").join(whole, "lang", "left").na.fill(0)
    groups = cut(groups.withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK)).cast("int")))

    blocks = groups.select("lang", "blocks").distinct()
    blocked = terms.join(blocks, "lang").select("lang", "used", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"))
    everywhere = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    prices = everywhere.groupBy("lang", "block").cogroup(blocked.groupBy("lang", "block")).applyInArrow(price_block, "lang string, source string, item string, value long")
    pairs = prices.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    used = counts.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), share("count", "total", "terms").alias("p"), share("all", "lang_total", "terms").alias("q"))
    priced = used.where("p > q").select("lang", "source", "item", F.expr("((p - q) * (p - q)) div q").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs, dearest = pairs.withColumn("rank", rank), priced.withColumn("rank", rank).where(F.col("rank") <= most_terms)
    rows = pairs.withColumn("part", F.lit("pair")).unionByName(dearest.withColumn("part", F.lit("term")))
    return rows.select("lang", "source", "part", "item", "value", "rank")
