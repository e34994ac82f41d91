"""Divergence of sources against plain counting, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from folio.llm import divergence

SCHEMA = "text string, lang string, source string, value string, term string, count string"


def rows():
    """Texts with skewed words, several languages and sources, odd rows, and columns named like results."""
    draw = random.Random(2)
    words = ["The", "é", "Ärger", "ab", "ab1cd", "x-y", "日本", "_z_", "[k]", "`", " "] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(150)]
    text = lambda: " ".join(words[min(int(draw.paretovariate(0.7)) - 1, len(words) - 1)] for _ in range(draw.randint(0, 60)))
    made = [(text(), draw.choice(["en", "en", "de", None]), draw.choice(["a", "b", "ç", "", None])) for _ in range(200)]
    made += [(None, "en", "a"), ("", "en", "empty"), ("lonely words", "fr", "a"), ("", "fr", "b"), ("alone", "it", "a"), ("hot " * 60_000, "en", "a"), made[0], made[0]]
    return [(*row, "own", "own", "own") for row in made]


def plain(rows):
    counts, documents, groups = Counter(), Counter(), set()
    for text, lang, source, *_ in rows:
        text, lang, source = text or "", lang or "", source or ""
        groups.add((lang, source))
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts.update((lang, source, t) for t in terms)
        documents.update((lang, t) for t in set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = sorted(t for (l, t), n in documents.items() if l == lang and n >= 3)
        sources = sorted(s for l, s in groups if l == lang)
        count = {s: {t: counts[lang, s, t] for t in kept} for s in sources}
        count[None] = {t: sum(count[s][t] for s in sources) for t in kept}
        total = {s: sum(c.values()) for s, c in count.items()}
        p = {s: {t: 1 + 10**9 * (c[t] + 1) // (total[s] + len(kept)) for t in kept} for s, c in count.items()}
        price = lambda s, o, t: (p[s][t] - p[o][t]) ** 2 // p[o][t]
        for s in sources:
            pairs = [(-sum(price(s, o, t) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(-price(s, None, t), t.encode(), t) for t in kept if count[s][t] and p[s][t] > p[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, start=1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [(4096, 64, 2048), (20, 8, 5)])
def test_prices_match_plain_counting(spark, monkeypatch, sizes):
    for name, size in zip(["BLOCK", "TERMS", "COLUMNS"], sizes):
        monkeypatch.setattr(divergence, name, size)
    found = divergence.source_divergence(spark.createDataFrame(rows(), SCHEMA).repartition(3))
    assert sorted(map(tuple, found.collect())) == plain(rows())


def test_no_documents_give_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
