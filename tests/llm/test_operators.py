"""Operators for training data against plain versions of what they compute, on small made-up rows.

Credentials, addresses and numbers in these texts are invented for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from folio.llm import language_model, leaks, mixing, neighbours, passages, pii, quality, secret_scan, tokens, vectors

SCHEMA = "doc_id long, text string, source string, start string"


def documents() -> list[tuple[int | None, str | None, str | None, str]]:
    """Random texts with copies, near copies, a shared passage, odd rows and a column that clashes with results."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice(["ab", "Ce", "é", "nd", "x,", "ist"]) for _ in range(draw.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = text(40)
    texts = [text(draw.randint(1, 120)) for _ in range(40)]
    texts += [texts[0], texts[0].upper(), texts[1] + " end", shared + "\n" + text(9), text(7) + "\t" + shared, shared]
    near = text(100).split()
    texts += [" ".join(near[:k] + ["other"] + near[k + 1 :]) for k in range(0, 90, 15)]
    texts += [None, "", "  \n", "one", "one", " ", "a " * 200, text(3000)]
    rows = [(i, t, draw.choice(["a", "b", "c", None]), "own") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, texts[2], None, "own"), (None, None, None, "own")]


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def key(row):
    return tuple((x is None, x) for x in row)


def words(text: str | None, fold: bool = False) -> list[bytes]:
    raw = (text or "").encode()
    return (raw.lower() if fold else raw).split()


def test_repeated_passages_match_a_count_of_all_windows(docs, rows):
    every = [words(r[1]) for r in rows]
    windows = Counter(tuple(w[i : i + 35]) for w in every for i in range(len(w) - 34))
    expected = []
    for (doc_id, *_), own in zip(rows, every, strict=True):
        keep = [True] * len(own)
        for i in range(len(own) - 34):
            if windows[tuple(own[i : i + 35])] > 1:
                keep[i : i + 35] = [False] * 35
        expected.append((doc_id, b" ".join(w for w, k in zip(own, keep, strict=True) if k).decode(), len(own), keep.count(False)))
    for shortest in (18, 5):
        found = [tuple(r) for r in passages.without_repeats(docs, 35, shortest).collect()]
        assert sorted(found, key=key) == sorted(expected, key=key)


def near_groups(rows, percent):
    """Document id, number of shingles and smallest linked id of each row, from all pairs."""
    sets = []
    for r in rows:
        own = words(r[1], fold=True)
        sets.append({tuple(own[i : i + 5]) for i in range(len(own) - 4)} or ({tuple(own)} if own else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = lambda i: min((r[0] for r, g in zip(rows, group, strict=True) if g == group[i] and r[0] is not None), default=None)
    return [(r[0], len(sets[i]), least(i)) for i, r in enumerate(rows)]


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicates_match_all_pairs(docs, rows, percent):
    found = neighbours.near_duplicates(docs, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found), key=key) == sorted(near_groups(rows, percent), key=key)


def test_large_groups_of_near_duplicates_match_all_pairs(spark, monkeypatch):
    # Made-up texts: a dense group, chains that lead away from it step by step, and texts near its edge.
    monkeypatch.setattr(neighbours, "TILE", 7)
    draw = random.Random(9)
    base = [f"w{i}" for i in range(90)]
    changed = lambda text, n: [f"new{draw.random()}" if i in n else w for i, w in enumerate(text)]
    texts = [changed(base, {draw.randrange(90)}) for _ in range(60)]
    texts += [changed(base, {10 * k for k in range(n)}) for n in (2, 2, 3, 3, 4, 5) for _ in range(5)]
    for start in range(0, 80, 20):
        texts.append(changed(texts[-1], {start, start + 1}))
    table = [(i, " ".join(text)) for i, text in enumerate(texts)]
    for percent in (85, 80):
        expected = near_groups(table, percent)
        found = neighbours.near_duplicates(spark.createDataFrame(table, "doc_id long, text string"), percent)
        assert sorted(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect())) == expected
        assert len({group for *_, group in expected}) > 3


def test_corpus_keeps_one_of_texts_with_four_fifths_in_common(spark):
    # Made-up words. Each short text has four shingles, and its copy one more; the long ones share 100 of 122.
    texts = [" ".join(f"w{k}x{i}" for i in range(8)) for k in range(40)]
    texts += [t + " end" for t in texts]
    long = [f"long{i}" for i in range(115)]
    texts += [" ".join(long), " ".join([*long[:104], *(f"new{i}" for i in range(11))])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, table, "").collect()
    assert sorted(r.doc_id for r in kept) == [*range(40), 80]


def test_corpus_keeps_columns_that_stages_use_too(spark):
    rows = [(1, "one two three", 7, 1.5), (1, "one two three", 7, 1.5), (2, "one  two three", 8, 2.5), (3, None, None, 3.5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _hash long, quality_score double")
    kept = corpus_pipeline.keep_one_of_each_group(spark, table, "").collect()
    assert sorted(map(tuple, kept)) == [rows[0], rows[3]]


def test_a_source_just_short_of_whole_repetitions_is_taken(spark):
    table = spark.createDataFrame([(1, "w " * 57, "a"), (2, "w " * 43, "b")], "doc_id long, text string, source string")
    taken = {r.source: r._mix_whole * r._mix_size + r._mix_extra for r in mixing.mixed(table).collect()}
    assert taken == {"a": 107, "b": 43}


def test_language_model_counts_and_beats_words_alone(docs, rows):
    found = language_model.scores(docs).collect()
    assert len(found) == len(rows)
    learned = Counter()
    import zlib

    for doc_id, text, *_ in rows:
        if doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 != 1:
            learned.update([*words(text, fold=True), None])
    total, seen = sum(learned.values()), len(learned)
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    for doc_id, text, *_ in rows[:-2]:
        own = [*words(text, fold=True), None]
        base = sum(np.log10((learned[w] + 0.5) / (total + 0.5 * (seen + 1))) for w in own)
        r = by_id[doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(learned[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base)
        assert r.score < 0
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


def test_language_model_scores_do_not_depend_on_blocks(docs):
    few, many = (sorted((r.score for r in language_model.scores(docs, blocks=n).collect())) for n in (2, 23))
    assert few == pytest.approx(many, rel=1e-9)


def test_mixture_weights_follow_the_evidence():
    cells = np.array([[1, 0.5, 0.001, 100.0], [5, 0.0, 0.2, 100.0]])
    weights = language_model.fit_weights(cells, 1e-6)
    assert weights.sum(axis=1) == pytest.approx(1)
    assert weights[1, 0] > 0.9 > 0.1 > weights[5, 0]


def test_source_mix_meets_targets(docs, rows):
    mixed = mixing.mixed(docs).cache()
    found = mixed.collect()
    assert len(found) == len(rows)
    size = Counter()
    for r in rows:
        size[r[2]] += len(words(r[1]))
    left, weights = dict(size), dict(zip(sorted(size, key=lambda s: (s is None, s)), (5, 2, 1, 5), strict=False))
    target, total = {}, 1.5 * sum(size.values())
    while True:  # hold sources at twice their size until none is above
        level = (total - sum(target.values())) / sum(weights[s] for s in left)
        over = [s for s in left if weights[s] * level > 2 * size[s]]
        if not over:
            break
        target |= {s: 2 * size[s] for s in over}
        left = {s: n for s, n in left.items() if s not in over}
    target |= {s: weights[s] * level for s in left}
    taken = Counter()
    for r in found:
        own = r._mix_whole * r._mix_size + r._mix_extra
        assert 0 <= own <= 2 * r._mix_size and r._mix_target == pytest.approx(target[r.source])
        taken[r.source] += own
    longest = max(len(words(r[1])) for r in rows[-3:])
    assert all(abs(taken[s] - target[s]) <= 1 + longest for s in size)
    texts = mixing.repeated(mixed)
    assert texts.columns == docs.columns
    assert sum(len(words(r.text)) for r in texts.collect()) == sum(taken.values())


@pytest.mark.parametrize("top", [1, 2**10, 2**17, 2**64])
def test_packed_ids_round_trip(top):
    draw = np.random.default_rng(top % 97)
    for n in (0, 1, 59, 60, 61, 1000):
        ids = draw.integers(0, top, n, np.uint64, endpoint=top < 2**64)
        packed, escapes = tokens.pack(ids)
        assert (tokens.unpack(packed, n, escapes) == ids).all()


def test_token_files_hold_what_the_tokenizer_gives(docs, rows, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, at, expected = Tokenizer.from_file(path), 0, []
    import zlib

    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    found = tokens.token_index(tokens.write_token_blocks(docs, str(tmp_path / "ids"), path, 2)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected


def test_personal_data_matches_plain_patterns():
    draw = random.Random(3)
    parts = ["@", "a.b", "é", "1", "23", "4111111111111111", ".", "-", " ", "+", "(", "300", "0", "x@y.z", "\U0001f600", "+1 555 123 4567"]
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and pii.luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 25)))
        expected = {(k, m.start(), m.end()) for k, (p, ok) in plain.items() for m in re.finditer(p, text) if ok(m[0])}
        assert {s for s in pii.find_personal_data(text) if s[0] in plain} == expected
    assert pii.find_personal_data("IBAN GB82 WEST 1234 5698 7654 32") == [("iban", 5, 32)]
    for after in (" BIC WESTGB22 NOW", " 100 EUR", " Please"):  # made up, as the number is
        assert ("iban", 5, 32) in pii.find_personal_data("IBAN GB82 WEST 1234 5698 7654 32" + after)
    assert pii.find_personal_data("IBAN GB82 WEST 1234 5698 7654 33 BIC") == []
    assert pii.find_personal_data(None) == []
    assert pii.find_personal_data("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]


def test_secrets_by_form_and_by_randomness(spark):
    made_up = hashlib.sha512(b"made up").hexdigest()
    coded = "q7Zt0Xw9LrVb3NfKc8Yh2Js5Pd1Gm4TaQe6U"
    texts = [None, "", f"é password: '{made_up[:30]}'", "token=short", f"AKIA{'Q7' * 8}", f"see {coded} there", "version_1_version_1_version_1_version_1_version_1", "AKIA1"]
    texts += [f"SETTING={coded}", f"http://x.example/?s={coded}&t=1", f"see {coded}== there"]
    found = secret_scan.secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).select("doc_id", secret_scan.joined("found").alias("spans")).collect()
    spans = {r.doc_id: r.spans for r in found}
    assert spans[2].startswith("assign:2:43,hex:13:43")
    assert spans[4].startswith("access:0:20")
    assert spans[5] == "random:4:40"
    assert [spans[i] for i in (0, 1, 3, 6, 7)] == [""] * 5
    assert [spans[i] for i in (8, 9, 10)] == ["random:8:44", "random:20:56", "random:4:42"]


def test_random_strings_are_told_from_names_and_paths(spark):
    """All strings are made up. Keys of letters alone count too."""
    draw = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    terms = "cache build model index worker token stream server release parse window report filter".split()
    key = lambda alphabet: "".join(draw.choice(alphabet) for _ in range(draw.randint(24, 44)))
    name = lambda mark: mark.join([*draw.choices(terms, k=4), str(draw.randint(1, 99))])
    texts = [key(letters + "0123456789+/") for _ in range(100)] + [key(letters) for _ in range(100)]
    texts += [name(mark) for mark in "-_/" for _ in range(100)] + [key("0123456789") for _ in range(100)]
    found = secret_scan.secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    reported = {r.doc_id for r in found.where(F.exists("found", lambda s: s["kind"] == 3)).collect()}
    assert len([k for k in reported if k < 100]) >= 95 and len([k for k in reported if 100 <= k < 200]) >= 85
    assert len([k for k in reported if k >= 200]) <= 4


def test_quality_on_held_out_documents(spark):
    draw = random.Random(1)
    clean = lambda n: " ".join(draw.choice(["the", "river", "bends", "slowly", "east", "and", "warm"]) for _ in range(n))
    rows = [(i, clean(150) + (" " + "BUY!! " * 40 if i % 3 == 0 else "") + clean(150), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame([*rows, (1000, None, 1), (1001, "", None)], "doc_id long, text string, quality int")
    scored = quality.scored(table, quality.train(table, table.select("doc_id", "quality"))).withColumn("out", quality.held_out(F.col("doc_id"))).collect()
    judged = [(r.quality_score >= 0.3) == bool(r.quality) for r in scored if r.out and r.doc_id < 1000]
    assert len(scored) == 302 and len(judged) > 30 and np.mean(judged) > 0.95
    assert all(0 <= r.quality_score <= 1 for r in scored)


def edit_distance_within(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        now = [i]
        for j, d in enumerate(text, 1):
            now.append(min(row[j] + 1, now[-1] + 1, row[j - 1] + (c != d)))
        row = now
    return min(row)


def test_leaks_match_edit_distances(spark):
    draw = random.Random(2)
    text = lambda n: "".join(draw.choice("abcde  fgh") for _ in range(n))
    items = [text(n).strip() for n in (30, 90, 150)]
    docs = [None, "", text(400)]
    for _ in range(60):
        own = list(draw.choice(items))
        for _ in range(draw.randint(0, 10)):
            own[draw.randrange(len(own))] = draw.choice(["z", "", "yy"])
        docs.append(text(80) + "".join(own).upper() + text(50))
    docs += [item[3:] + text(50) for item in items]
    docs += ["xAB", "a", "b", "zz"]
    short = {8: None, 9: "ab", 10: " zz ", 11: " "}
    found = leaks.leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id int, text string"), spark.createDataFrame([*enumerate(items), *short.items()], "item_id int, text string"))
    expected = {(d, i, n) for d, t in enumerate(docs) for i, item in enumerate(items) if (n := edit_distance_within(item, (t or "").lower())) <= len(item) * leaks.EDITS}
    expected |= {(d, i, 0) for d, t in enumerate(docs) for i in (9, 10) if short[i].strip() in (t or "").lower()}
    assert {(r.doc_id, r.item_id, r.edits) for r in found.collect()} == expected
    only_short = leaks.prepare([(9, "ab")])
    assert leaks.find(only_short, ["ABab", None, "a", "b", "one of the cabs"]) == [(0, 0, 0, 2, 0), (0, 0, 2, 4, 0), (4, 0, 12, 14, 0)]


def test_nearest_vectors_recall_and_ties(spark):
    draw = np.random.default_rng(4)
    data = draw.normal(size=(600, 8))
    data[100:140] = data[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(601, None), (602, [0.0] * 8), (603, [float("nan")] * 8), (None, rows[0][1]), (604, [1.0]), rows[5]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = vectors.nearest(table, table.vec_id % 20 == 0, 10).collect()
    hits = []
    for q in range(0, 600, 20):
        near = data @ data[q]
        near[q] = -np.inf
        true = np.lexsort((np.arange(600), -near))[:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(r.score == pytest.approx(data[q] @ data[r.vec_id]) for r in own)
        hits.append(len({r.vec_id for r in own} & set(true.tolist())) / 10)
    assert np.mean(hits) >= 0.9
    near = np.round(data @ data[100], 9)  # a longer vector than the equal ones can be nearer than they are
    true = [int(i) for i in np.lexsort((np.arange(600), -near)) if i != 100][:10]
    assert set(range(101, 109)) < set(true)
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 100), key=lambda r: r["rank"])] == true


def test_vector_lists_are_balanced_and_found_by_the_graph():
    draw = np.random.default_rng(8)
    dense = draw.normal(size=(3000, 8)) * 0.05 + [1, 0, 0, 0, 0, 0, 0, 0]
    index = vectors.fit(np.concatenate([dense, draw.normal(size=(1000, 8))]), 80, 10)
    x = vectors.unit(np.concatenate([dense, draw.normal(size=(1000, 8))]).astype(np.float32))
    held = np.bincount(np.argmax(x @ index.centroids.T, axis=1), minlength=len(index.centroids))
    assert len(index.centroids) < 200 and held.max() <= 3 * len(x) / 80
    row, _, lists = vectors.lists_to_read(index, x[::40], held, 20)
    away = np.sqrt(np.maximum(0, 2 - 2 * x[::40] @ index.centroids.T))
    wanted = {(k, int(c)) for k, near in enumerate(away) for c in np.flatnonzero(near <= index.reach * max(near.min(), index.usual))}
    assert len(wanted & set(zip(row.tolist(), lists.tolist(), strict=True))) >= 0.97 * len(wanted)


@pytest.mark.parametrize("size", [20, 300])
def test_far_off_vectors_get_all_their_neighbours(spark, size):
    data = np.random.default_rng(6).normal(size=(size, 6)) + [9, 0, 0, 0, 0, 0]
    data[:3] = [-9, 1, 0, 0, 0, 0]
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = vectors.nearest(table, table.vec_id < 5, 25).collect()
    assert Counter(r.query_id for r in found) == dict.fromkeys(range(5), min(25, size - 1))


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id int, text string")
    assert passages.without_repeats(none).count() == 0
    assert neighbours.near_duplicates(none).count() == 0
    assert language_model.scores(none).count() == 0
    assert mixing.mixed(none).count() == 0
    assert pii.personal_data(none).count() == 0
    assert secret_scan.secrets(none).count() == 0
    assert quality.scored(none, quality.train(none, spark.createDataFrame([], "doc_id long, quality int"))).count() == 0
    assert leaks.leaks(none, items).count() == 0
    assert vectors.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
