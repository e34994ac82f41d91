"""Duplicate detection checked against brute force on generated rows."""

from __future__ import annotations

import itertools
import random
import unicodedata

from folio.functions.text import doi_normal_form, title_normal_form
from folio.operators import dedup

LIB = "user_or_group_prefix"
VOCAB = ["alpha", "beta", "gamma", "delta", "eps", "zeta", "eta", "theta", "iota", "kappa", "Lambda", "MU"]


def make_titles(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        lib = f"/groups/{rnd.randint(1, 3)}"
        key = f"K{i:07d}"
        words = rnd.sample(VOCAB, rnd.randint(3, 7))
        if rnd.random() < 0.3 and rows:
            # a near copy of an earlier title: one word swapped or added
            base = rnd.choice(rows)[2] or "alpha beta gamma delta"
            words = base.split() + [rnd.choice(VOCAB)]
        rows.append((lib, key, "  ".join(words)))
    # odd rows: nulls, empties, repeats, a key shared by two libraries, width variants
    rows += [
        ("/groups/1", "N1", None),
        ("/groups/1", "N2", ""),
        ("/groups/9", "K0000000", rows[0][2]),
        ("/users/5", "W1", "ＡＬＰＨＡ beta gamma delta"),
        ("/users/5", "W2", "alpha BETA gamma delta"),
        ("/users/5", "W3", "alpha beta gamma delta"),
    ]
    return rows


def python_words(title):
    if title is None:
        return None
    norm = " ".join(unicodedata.normalize("NFKC", title).lower().split())
    return frozenset(norm.split(" ")) if norm else None


def brute_near(rows, threshold, min_words):
    sets = [((lib, key), python_words(t)) for lib, key, t in rows]
    sets = [(ident, s) for ident, s in sets if s is not None and len(s) >= min_words]
    out = {}
    for (a, sa), (b, sb) in itertools.combinations(sets, 2):
        j = len(sa & sb) / len(sa | sb)
        if j >= threshold:
            first, second = sorted([a, b])
            out[(*first, *second)] = j
    return out


def test_near_duplicates_equal_brute_force(spark):
    rows = make_titles(11, 160)
    live = spark.createDataFrame(rows, f"{LIB} string, key string, title string")
    got = {(r.prefix_a, r.key_a, r.prefix_b, r.key_b): r.jaccard for r in dedup.near_duplicates(live, 0.8, 4).collect()}
    expected = brute_near(rows, 0.8, 4)
    assert expected, "the generated rows should hold near copies"
    assert got.keys() == expected.keys()
    for pair, j in expected.items():
        assert abs(got[pair] - j) < 1e-12


def test_near_duplicates_other_threshold(spark):
    rows = make_titles(5, 120)
    live = spark.createDataFrame(rows, f"{LIB} string, key string, title string")
    got = {(r.prefix_a, r.key_a, r.prefix_b, r.key_b) for r in dedup.near_duplicates(live, 0.6, 3).collect()}
    assert got == set(brute_near(rows, 0.6, 3))


def components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return groups


def test_connected_components_follow_long_chains(spark):
    # a chain of 30 items linked pairwise, a star around one hot link, and singletons
    links = [(f"/g/{i % 3}", f"C{i:03d}", f"link{i // 2 if i % 2 == 0 else (i + 1) // 2}") for i in range(30)]
    links += [("/g/9", f"S{i:03d}", "hot") for i in range(40)]
    links += [("/g/8", "Z1", "alone"), ("/g/8", "Z1", "alone")]
    df = spark.createDataFrame(links, f"{LIB} string, key string, link string")
    got = {(r[LIB], r.key): (r.cluster_prefix, r.cluster_key) for r in dedup.connected_components(df).collect()}

    nodes = sorted({(p, k) for p, k, _ in links})
    by_link = {}
    for p, k, link in links:
        by_link.setdefault(link, []).append((p, k))
    edges = [(m[0], x) for m in by_link.values() for x in m[1:]]
    for members in components(nodes, edges).values():
        smallest = min(members)
        for m in members:
            assert got[m] == smallest


def test_components_send_no_tables_through_the_driver(spark, monkeypatch):
    plans, cut = [], dedup.cut
    monkeypatch.setattr(dedup, "cut", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or cut(df))
    links = spark.createDataFrame([("/u/1", "A", "x"), ("/u/1", "B", "x"), ("/u/1", "B", "y"), ("/u/2", "C", "y")], "user_or_group_prefix string, key string, link string")
    assert {r.cluster_key for r in dedup.connected_components(links).collect()} == {"A"}
    assert any("Join" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


def test_duplicate_clusters_link_by_doi_or_title(spark):
    rows = [
        ("/g/1", "A", "10.1/X", "Same Title"),
        ("/g/2", "B", "https://doi.org/10.1/x", "Other"),  # same DOI as A
        ("/g/2", "C", None, "same   title"),  # same title as A
        ("/g/3", "D", "", "Other"),  # same title as B
        ("/g/3", "E", "10.9/z", "Lonely"),
        ("/g/3", "F", None, None),
        ("/g/3", "G", "", ""),
        ("/g/4", "H", None, ""),
    ]
    live = spark.createDataFrame(rows, f"{LIB} string, key string, doi string, title string")
    got = sorted(tuple(r) for r in dedup.duplicate_clusters(live, doi_normal_form, title_normal_form).collect())
    assert got == [
        ("/g/1", "A", "/g/1", "A", 4),
        ("/g/2", "B", "/g/1", "A", 4),
        ("/g/2", "C", "/g/1", "A", 4),
        ("/g/3", "D", "/g/1", "A", 4),
    ]


def test_near_titles_share_a_group_of_words_and_others_do_not():
    draw = random.Random(5)
    for _ in range(2000):
        words = range(draw.choice([6, 12, 30]) * 2)
        a = set(draw.sample(words, len(words) // 2))
        b = a ^ set(draw.sample(words, draw.randint(0, 5)))
        if b and len(a & b) >= 0.8 * len(a | b):
            assert dedup.word_groups(sorted(a), 0.8) & dedup.word_groups(sorted(b), 0.8)
    common = [1, 2, 3]
    titles = [dedup.word_groups([*common, *range(n, n + 5)], 0.8) for n in range(10, 1000, 5)]
    assert len(set().union(*titles)) == sum(map(len, titles))
