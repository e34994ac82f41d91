"""Forest walks and trash cascades checked against brute-force walks."""

from __future__ import annotations

import random

from folio.operators import hierarchy as H
from folio.plans.sync import cascade
from folio.session import cut

LIB = "user_or_group_prefix"

COLLECTIONS = [
    # library, key, parent, name
    ("/g/1", "R1", None, "Root"),
    ("/g/1", "A", "R1", "A"),
    ("/g/1", "B", "A", " padded "),
    ("/g/1", "N", "R1", None),  # null name: reached, path null below it
    ("/g/1", "NC", "N", "under null"),
    ("/g/1", "M", "GONE", "missing parent"),
    ("/g/1", "MC", "M", "below missing"),
    ("/g/1", "C1", "C2", "cycle one"),
    ("/g/1", "C2", "C1", "cycle two"),
    ("/g/1", "CT", "C1", "below cycle"),
    ("/g/2", "A", None, "other library root"),
    ("/g/2", "X", "R1", "parent only in another library"),
] + [("/g/3", f"D{i:02d}", f"D{i - 1:02d}" if i else None, f"d{i}") for i in range(25)]


def collections_df(spark):
    return spark.createDataFrame(COLLECTIONS, f"{LIB} string, key string, parent_collection string, name string")


def brute_paths():
    by = {(lib, key): (parent, name) for lib, key, parent, name in COLLECTIONS}
    out = {}
    for (lib, key) in by:
        chain, cur, seen = [], (lib, key), set()
        while True:
            if cur in seen or cur not in by:
                chain = None
                break
            seen.add(cur)
            parent, name = by[cur]
            chain.append(name)
            if parent is None:
                break
            cur = (lib, parent)
        if chain is not None:
            names = list(reversed(chain))
            path = None if any(n is None for n in names) else "".join(", " + n for n in names)
            out[(lib, key)] = (path, len(names))
    return out


def test_collection_paths_and_depths(spark):
    forest = {(r[LIB], r.key): (r.path, r.depth) for r in H.collection_forest(collections_df(spark)).collect()}
    assert forest == brute_paths()
    assert forest[("/g/1", "B")] == (", Root, A,  padded ", 3)
    assert forest[("/g/3", "D24")][1] == 25


def test_unreachable_reasons(spark):
    got = {(r[LIB], r.key): r.reason for r in H.unreachable_collections(collections_df(spark)).collect()}
    assert got == {
        ("/g/1", "M"): "missing_parent",
        ("/g/1", "MC"): "missing_parent",
        ("/g/1", "C1"): "cycle",
        ("/g/1", "C2"): "cycle",
        ("/g/1", "CT"): "cycle",
        ("/g/2", "X"): "missing_parent",
    }


def tables_written(monkeypatch):
    """The tables that a walk writes, one for each round."""
    written, cut = [], H.cut
    monkeypatch.setattr(H, "cut", lambda df: written.append(df) or cut(df))
    return written


def test_unreachable_reasons_of_a_long_chain_take_few_rounds(spark, monkeypatch):
    chain = [("/g/1", f"K{i:03d}", f"K{i - 1:03d}" if i else "GONE", "k") for i in range(100)]
    written = tables_written(monkeypatch)
    got = H.unreachable_collections(spark.createDataFrame(chain, f"{LIB} string, key string, parent_collection string, name string"))
    assert {r.key: r.reason for r in got.collect()} == {key: "missing_parent" for _, key, _, _ in chain}
    assert len(written) < 12


def test_closure_of_a_long_chain_takes_few_rounds(spark, monkeypatch):
    chain = [("/g/1", f"K{i:03d}", f"K{i - 1:03d}" if i else None) for i in range(40)]
    loops = [("/g/1", "S", "S"), ("/g/1", "T", "S"), *[("/g/1", f"Y{i}", f"Y{(i + 1) % 5}") for i in range(5)]]
    written = tables_written(monkeypatch)
    got = H.ancestor_closure(spark.createDataFrame(chain + loops, f"{LIB} string, key string, parent string"))
    expected = {(f"K{i:03d}", f"K{j:03d}", i - j) for i in range(40) for j in range(i)} | {("T", "S", 1)}
    expected |= {(f"Y{i}", f"Y{(i + d) % 5}", d) for i in range(5) for d in range(1, 5)}
    assert sorted((r.node, r.anc, r.dist) for r in got.collect()) == sorted(expected)
    assert len(written) < 10


def random_items(seed, n):
    """Rows with parent links (some to missing keys, some in cycles) and own trash flags."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = f"I{i:04d}"
        parent = None
        roll = rnd.random()
        if i and roll < 0.6:
            parent = f"I{rnd.randrange(i):04d}"
        elif roll < 0.65:
            parent = "NOPE"
        rows.append(("/u/1", key, parent, rnd.random() < 0.1))
    # a three-row cycle with one trashed member, and a chain four deep
    rows += [("/u/1", "Y1", "Y3", False), ("/u/1", "Y2", "Y1", True), ("/u/1", "Y3", "Y2", False)]
    rows += [("/u/1", "T1", "Y1", False), ("/u/1", "T2", "T1", False), ("/u/1", "T3", "Y1", False)]  # trees below the cycle
    rows += [("/u/3", f"Q{i:03d}", f"Q{i - 1:03d}" if i else None, i == 3) for i in range(200)]
    rows += [("/u/2", "P0", None, True), ("/u/2", "P1", "P0", False), ("/u/2", "P2", "P1", False), ("/u/2", "P3", "P2", False)]
    return rows


def ancestors(rows):
    by = {(lib, key): (parent, deleted) for lib, key, parent, deleted in rows}
    out = {}
    for lib, key, _, _ in rows:
        chain, cur, seen = [], by[(lib, key)][0], {(lib, key)}
        while cur is not None and (lib, cur) in by and (lib, cur) not in seen:
            seen.add((lib, cur))
            chain.append((lib, cur))
            cur = by[(lib, cur)][0]
        out[(lib, key)] = chain
    return out, by


def items_df(spark, rows):
    return spark.createDataFrame(rows, f"{LIB} string, key string, parent_item string, deleted boolean")


def test_closure_sends_no_table_through_the_driver(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(H, "cut", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or cut(df))
    nodes = spark.createDataFrame([("l", "a", None), ("l", "b", "a"), ("l", "c", "b")], f"{LIB} string, key string, parent string")
    assert sorted(H.ancestor_closure(nodes).select("node", "anc", "dist").collect()) == [("b", "a", 1), ("c", "a", 2), ("c", "b", 1)]
    assert len(plans) > 1 and not any("Broadcast" in plan for plan in plans)


def test_trash_fixpoint_equals_walk(spark):
    rows = random_items(3, 150)
    anc, by = ancestors(rows)
    expected = {k: by[k][1] or any(by[a][1] for a in chain) for k, chain in anc.items()}
    got = {(r[LIB], r.key): r.deleted for r in H.trash_fixpoint(items_df(spark, rows)).collect()}
    assert got == expected
    assert got[("/u/2", "P3")] and got[("/u/1", "Y1")]


def test_two_pass_cascade_stops_at_grandparent(spark):
    rows = random_items(4, 150)
    anc, by = ancestors(rows)
    expected = {k: by[k][1] or any(by[a][1] for a in chain[:2]) for k, chain in anc.items()}
    got = {(r[LIB], r.key): r.deleted for r in cascade(items_df(spark, rows), 2).collect()}
    assert got == expected
    assert got[("/u/2", "P2")] and not got[("/u/2", "P3")]


def test_item_descendants_equal_walk(spark):
    rows = random_items(5, 120)
    anc, _ = ancestors(rows)
    expected = {}
    for node, chain in anc.items():
        for dist, a in enumerate(chain, start=1):
            count, depth = expected.get(a, (0, 0))
            expected[a] = (count + 1, max(depth, dist))
    got = {(r[LIB], r.key): (r.descendants, r.depth) for r in H.item_descendants(items_df(spark, rows)).collect()}
    assert got == expected
