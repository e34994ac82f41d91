"""Mix document sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight. A source whose share
would repeat it more than ``max_epochs`` times is held at that many repetitions, and
what it can't take is dealt again by weight among the others, until none is above its
limit. Within a source, whole repetitions take every document; the fractional one takes
documents in a seeded random order until the target is met, the last of them in part.

The text is never shuffled: sources, and 4096 hash ranges within each, are summed
first, and each document then decides by its own hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.session import cut

WORD = r"[^\x20\x09-\x0D]+"
RANGES = 4096
#: Sources up to this number are sent to every executor; more are joined by a shuffle.
SMALL_SOURCES = 50_000
OWN = "_mix_"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``weights`` in turn to the sources in code-point order, null last.

    The order comes from a range partitioning, so that no task sees all sources."""
    order = F.col("source").asc_nulls_last()
    dealt = cut(sources.repartitionByRange(order).sortWithinPartitions(order).withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id() % F.lit(1 << 33)))
    before = dealt.groupBy("part").count().withColumn("before", F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    turn = ((F.col("before") + F.col("at")) % len(weights) + 1).cast("int")
    return dealt.join(F.broadcast(before.select("part", "before")), "part").withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)).drop("part", "at", "before")


def water_level(sources: DataFrame, total: float, max_epochs: float) -> float:
    """The words per unit of weight at which the sources, each held at its limit, add up to ``total``.

    Each step is one sum over the sources table; infinite if even all limits add up to less."""
    limit, level, held = F.col("source_size") * max_epochs, 0.0, -1
    while True:
        above = F.col("weight") * level > limit
        full, free, n = sources.agg(F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight"))), F.count_if(above)).first()
        if n == held or not free:
            return level if free else float("inf")
        level, held = max(0.0, total - (full or 0.0)) / free, n


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0, seed: int = 1, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with what the mix takes of each row, in columns named ``_mix_*``.

    ``size``: words of the text; ``source_size`` and ``target``: words of its source, and
    wanted of it; ``whole``: whole repetitions; ``extra``: words of one more, partial or full.
    The mix has ``share`` times the words of all documents. A null or empty text has no
    words and is taken as often as whole repetitions say; null is a source of its own;
    equal rows are taken alike. The result depends on the rows and ``seed`` alone."""
    own = docs.withColumn(f"{OWN}size", word_count(F.col(text))).withColumn(f"{OWN}hash", F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)))
    span = F.shiftright(F.col("hash"), 64 - 12) + RANGES // 2
    narrow = cut(own.select(F.col(source).cast("string").alias("source"), F.col(f"{OWN}size").alias("size"), F.col(f"{OWN}hash").alias("hash")).withColumn("span", span))
    spans = cut(narrow.groupBy("source", "span").agg(F.sum("size").alias("words")))
    sources = with_weights(spans.groupBy("source").agg(F.sum("words").alias("source_size")), weights)
    total, n_sources = sources.agg(F.sum("source_size"), F.count("*")).first()
    level = water_level(sources, share * (total or 0), max_epochs)
    target = F.least(F.col("weight") * F.lit(level), F.col("source_size") * F.lit(float(max_epochs)))
    wanted = F.round("target")
    whole = F.coalesce(F.floor(wanted / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    sources = sources.withColumn("target", target).withColumn("whole", whole).withColumn("left", wanted - F.col("whole") * F.col("source_size"))

    def reached(rows: DataFrame, order: str, size: str, left: str) -> DataFrame:
        """Per source, the first row in ``order`` up to which more than ``left`` words stand; ``rest``: what of ``left`` remains before it."""
        upto = F.sum(size).over(Window.partitionBy("source").orderBy(order))
        crossing = rows.withColumn("rest", F.col(left) - (upto - F.col(size))).where((F.col("rest") >= 0) & (F.col("rest") < F.col(size)))
        return crossing.groupBy("source").agg(F.min(F.struct(order, "rest")).alias("edge"))

    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    few = F.broadcast if n_sources <= SMALL_SOURCES else lambda x: x
    edges = reached(spans.alias("a").join(few(sources).alias("b"), same("a", "b")).select("a.source", "span", "words", "left"), "span", "words", "left")
    edges = cut(edges.select("source", "edge.span", "edge.rest"))
    inside = narrow.alias("a").join(few(edges).alias("b"), same("a", "b") & (F.col("a.span") == F.col("b.span"))).select("a.source", "hash", "size", "rest")
    last = reached(inside.groupBy("source", "hash", "rest").agg(F.sum("size").alias("size")), "hash", "size", "rest").select("source", "edge.hash", "edge.rest")
    plan = cut(sources.alias("a").join(last.alias("b"), same("a", "b"), "left").select(*[F.col(f"a.{c}").alias(OWN + c) for c in ("source", "source_size", "target", "whole")], F.col("hash").alias(f"{OWN}last"), F.col("rest").alias(f"{OWN}rest")))
    extra = F.when(F.col(f"{OWN}hash") < F.col(f"{OWN}last"), F.col(f"{OWN}size")).when(F.col(f"{OWN}hash") == F.col(f"{OWN}last"), F.least(F.col(f"{OWN}rest"), F.col(f"{OWN}size"))).otherwise(0)
    joined = own.join(few(plan), F.col(source).cast("string").eqNullSafe(F.col(f"{OWN}source")))
    return joined.withColumn(f"{OWN}extra", extra.cast("long")).drop(f"{OWN}source", f"{OWN}last", f"{OWN}rest", f"{OWN}hash")


def repeated(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents of a mix: a row for each whole repetition, and one with the first words of a partial one."""
    columns = [c for c in docs.columns if c not in {OWN + name for name in ("size", "source_size", "target", "whole", "extra")}]
    size, extra = F.col(f"{OWN}size"), F.col(f"{OWN}extra")
    full = F.col(f"{OWN}whole") + F.when((extra == size) & (size > 0), 1).otherwise(0)
    partial = (extra > 0) & (extra < size)
    copies = docs.withColumn(f"{OWN}copy", F.explode(F.sequence(F.lit(1), (full + partial.cast("int")).cast("int"), F.lit(1)))).where(full + partial.cast("int") > 0)
    words = F.split(F.col(text), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut_text = F.when(F.col(f"{OWN}copy") > full, F.array_join(F.slice(words, 1, extra.cast("int")), "")).otherwise(F.col(text))
    return copies.withColumn(text, cut_text).select(*columns)
