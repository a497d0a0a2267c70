"""The source audit against a plain version in whole numbers. All texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tradelens.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def plain_audit(rows, least, top):
    documents = [(lang or "", source or "", TERM.findall(lower(text or ""))) for text, lang, source in rows]
    out = []
    for lang in {d[0] for d in documents}:
        held = Counter(t for l, _, terms in documents if l == lang for t in set(terms))
        kept = [t for t, n in held.items() if n >= least]
        counts = defaultdict(Counter)
        for l, source, terms in documents:
            if l == lang:
                counts[source].update(t for t in terms if held[t] >= least)
        whole = sum(counts.values(), Counter())
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept}
        p, q = {s: share(c) for s, c in counts.items()}, share(whole)
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for source in counts:
            others = [(-sum(f(p[source][t], p[o][t]) for t in kept), o.encode()) for o in counts if o != source]
            own = [(-f(p[source][t], q[t]), t.encode()) for t in kept if counts[source][t] and p[source][t] > q[t]]
            for part, ranked in (("pair", sorted(others)), ("term", sorted(own)[:top])):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("entries", [7, 50_000])
def test_audit_matches_the_plain_version(spark, monkeypatch, entries):
    monkeypatch.setattr(divergence, "ENTRIES_PER_RANGE", entries)
    rng = random.Random(6)
    words = ["the", "The", "Of", "straße", "Ärger", "ärger", "x1y", "ab'cd", "日本", "zu"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(None, None, None), ("", "en", "none"), ("12 34", "en", "digits"), ("rare", "xx", "a"), ("seldom", "xx", None), ("one", "yy", "a")]
    for lang in ("en", None):
        for source in ("a", "b", "B", None, "é"):
            own = rng.sample(words, 12)
            rows += [(" ".join(rng.choices(own, k=rng.randrange(30))), lang, source) for _ in range(12)] * 2
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, count int, term string").repartition(4)
    got = sorted(map(tuple, divergence.source_divergence(docs, least_documents=4, top_terms=5).collect()))
    assert got == plain_audit(rows, 4, 5)


def test_shares_stay_exact_for_huge_counts():
    count, total, terms = 3 * 10**13, 7 * 10**13 + 1, 10**9
    assert divergence.share(np.array([count, 0]), total, terms).tolist() == [
        1 + 10**9 * (c + 2) // (total + 2 * terms) for c in (count, 0)
    ]


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
