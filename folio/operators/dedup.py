"""Finding duplicate records across libraries.

``near_duplicates`` is an exact set-similarity join on title word sets. Two sets
with Jaccard at least ``t`` lack few of each other's words, so with words ordered
rarest first they share a whole group of words near the start (``word_groups``).
Sets meet only in such a group, not in a single word, which many titles may
have. Identical word sets are collapsed first, so a title repeated many times
is one set. Every candidate's Jaccard is then computed exactly.

``duplicate_clusters`` finds connected components of items linked through
shared keys (a normal DOI or title) by propagating the smallest member label
through key nodes, so a key shared by many items is one group-by, never a set
of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.text import title_normal_form
from folio.session import cut

LIB = "user_or_group_prefix"
#: A set gives at most about so many groups for each size of the other set.
GROUPS = 60


def title_word_sets(live: DataFrame, min_words: int = 4) -> DataFrame:
    """``(lib, key, words)``: distinct words of the normal title, sorted; small sets dropped."""
    words = F.array_sort(F.array_distinct(F.split(title_normal_form("title"), " ")))
    return live.select(LIB, "key", words.alias("words")).where(F.size("words") >= min_words)


def word_groups(words: list[int], threshold: float) -> set[int]:
    """Hashes of word groups, at least one of which is shared by any two sets with that Jaccard or more.

    ``words`` are in an order common to all sets. If the larger set has ``most`` words, both have at least
    ``common = ceil(threshold * most)`` of them in common. So the first ``n - common + held`` words of each set of
    ``n`` hold ``held`` common words, for any ``held`` up to ``common``. It is as high as ``GROUPS`` allows.
    """
    found, n = set(), len(words)
    for most in range(n, math.floor(n / threshold + 1e-9) + 1):
        common = math.ceil(threshold * most - 1e-9)
        held = 1
        while held < common and math.comb(most - common + held + 1, held + 1) <= GROUPS:
            held += 1
        found.update(hash((most, *group)) for group in combinations(words[: n - common + held], held))
    return found


def near_duplicates(live: DataFrame, threshold: float = 0.8, min_words: int = 4) -> DataFrame:
    """Pairs of live items whose title word sets have Jaccard >= ``threshold``.

    ``(prefix_a, key_a, prefix_b, key_b, jaccard)`` with ``(prefix_a, key_a)``
    ordered before ``(prefix_b, key_b)``.
    """
    members = cut(title_word_sets(live, min_words))
    sets = cut(members.groupBy("words").agg(F.count("*").alias("items")).select("words", F.size("words").alias("n"), F.monotonically_increasing_id().alias("set_id")))
    members = members.join(sets.select("words", "set_id"), "words")

    # Global word order: rarest first (document frequency over distinct sets).
    occurrences = sets.select("set_id", F.explode("words").alias("word"))
    freq = occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    ranked = occurrences.join(freq, "word").select("set_id", F.struct("df", F.xxhash64("word").alias("word")).alias("w"))
    ordered = ranked.groupBy("set_id").agg(F.array_sort(F.collect_list("w")).alias("ordered"))

    @F.pandas_udf("array<bigint>")
    def groups(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda words: list(word_groups(words.tolist(), threshold)))

    grouped = cut(ordered.select("set_id", F.explode(groups(F.col("ordered.word"))).alias("group")))
    left, right = grouped.withColumnRenamed("set_id", "set_a"), grouped.withColumnRenamed("set_id", "set_b")
    candidates = left.join(right, "group").where(F.col("set_a") < F.col("set_b")).select("set_a", "set_b").distinct()

    sa = sets.select(F.col("set_id").alias("set_a"), F.col("words").alias("wa"), F.col("n").alias("na"))
    sb = sets.select(F.col("set_id").alias("set_b"), F.col("words").alias("wb"), F.col("n").alias("nb"))
    inter = F.size(F.array_intersect("wa", "wb"))
    union = F.col("na") + F.col("nb") - inter
    scored = (
        candidates.join(sa, "set_a")
        .join(sb, "set_b")
        .select("set_a", "set_b", inter.alias("i"), union.alias("u"))
        .where(F.col("i") >= F.lit(threshold) * F.col("u") - F.lit(1e-9))
        .select("set_a", "set_b", (F.col("i") / F.col("u")).alias("jaccard"))
    )
    set_pairs = scored.unionByName(
        sets.select(F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"), F.lit(1.0).alias("jaccard"))
    )
    ma = members.select(F.col("set_id").alias("set_a"), F.col(LIB).alias("pa"), F.col("key").alias("ka"))
    mb = members.select(F.col("set_id").alias("set_b"), F.col(LIB).alias("pb"), F.col("key").alias("kb"))
    pairs = set_pairs.join(ma, "set_a").join(mb, "set_b").where(F.struct("pa", "ka") != F.struct("pb", "kb"))
    first = F.struct("pa", "ka") < F.struct("pb", "kb")
    return pairs.select(
        F.when(first, F.col("pa")).otherwise(F.col("pb")).alias("prefix_a"),
        F.when(first, F.col("ka")).otherwise(F.col("kb")).alias("key_a"),
        F.when(first, F.col("pb")).otherwise(F.col("pa")).alias("prefix_b"),
        F.when(first, F.col("kb")).otherwise(F.col("ka")).alias("key_b"),
        "jaccard",
    ).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Components of items joined through shared link keys.

    ``links`` is ``(lib, key, link)``: an item holding a link key. Returns
    ``(lib, key, cluster_prefix, cluster_key)`` where the cluster is named by
    its smallest member in ``(prefix, key)`` order. Each round moves the
    smallest label from items to link keys and back, until no label changes;
    rounds grow with the longest chain, and each is two group-bys. Joins are
    shuffled, as small tables broadcast in every round would all pass the driver.
    """
    links = cut(links.select(LIB, "key", "link").distinct())
    labels = cut(links.select(LIB, "key").distinct().withColumn("label", F.struct(F.col(LIB).alias("p"), F.col("key").alias("k"))))
    while True:
        per_link = links.join(labels.hint("shuffle_hash"), [LIB, "key"]).groupBy("link").agg(F.min("label").alias("via"))
        proposed = links.join(per_link.hint("shuffle_hash"), "link").groupBy(LIB, "key").agg(F.min("via").alias("via"))
        updated = cut(
            labels.join(proposed.hint("shuffle_hash"), [LIB, "key"], "left").select(
                LIB, "key", F.least("label", F.coalesce("via", "label")).alias("label"), (F.col("via") < F.col("label")).alias("moved")
            )
        )
        moved = updated.where(F.col("moved")).limit(1).count()
        labels = updated.drop("moved")
        if moved == 0:
            break
    return labels.select(LIB, "key", F.col("label.p").alias("cluster_prefix"), F.col("label.k").alias("cluster_key"))


def duplicate_clusters(live: DataFrame, doi_normal, title_normal) -> DataFrame:
    """Clusters of at least two live items linked by a shared normal DOI or title."""
    dois = live.select(LIB, "key", F.concat(F.lit("doi:"), doi_normal("doi")).alias("link"))
    titles = live.select(LIB, "key", F.concat(F.lit("title:"), title_normal("title")).alias("link"))
    links = dois.unionByName(titles).where(F.col("link").isNotNull())
    shared = links.groupBy("link").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") >= 2).select("link")
    linked = links.join(shared, "link", "left_semi")
    comps = connected_components(linked)
    sizes = comps.groupBy("cluster_prefix", "cluster_key").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return comps.join(sizes, ["cluster_prefix", "cluster_key"]).where(F.col("size") >= 2).select(
        LIB, "key", "cluster_prefix", "cluster_key", "size"
    )
