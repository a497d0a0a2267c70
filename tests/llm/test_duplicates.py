"""Exact and near-duplicates against plain versions over small texts."""

import hashlib
import random
import re

import pytest

from tradelens.llm import near_duplicates as near
from tradelens.llm.components import connected_components
from tradelens.llm.exact_duplicates import drop_exact_duplicates, mark_exact_duplicates

random.seed(5)
WORDS = [a + b for a in "bcdfgl" for b in ("ana", "eno", "iru", "oto")]


def edited(text, n):
    words = text.split()
    for _ in range(n):
        words[random.randrange(len(words))] = random.choice(WORDS)
    return " ".join(words)


PROSE = [" ".join(random.choices(WORDS, k=60)) for _ in range(12)]
TEXTS = [None, "", " \n ", "one", "ONE", "one two", "One\t two"] + PROSE
TEXTS += [edited(random.choice(PROSE[:5]), n) for n in (1, 2, 3, 4) for _ in range(15)] + PROSE[:4] * 3


def test_exact_duplicates(docs_of):
    plain = lambda t: re.sub("[ \t-\r]+", " ", t or "")
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(plain(text), []).append(i)
    got = mark_exact_duplicates(docs_of(TEXTS)).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        group = groups[plain(TEXTS[r.doc_id])]
        digest = hashlib.sha256(plain(TEXTS[r.doc_id]).encode()).hexdigest()
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (group[0], len(group), r.doc_id == group[0], digest)


def test_dropping_exact_duplicates_keeps_columns_and_one_of_repeated_rows(spark, docs_of):
    docs = docs_of(["a", "a", "b"]).union(docs_of(["a"])).union(spark.sql("select null, 'b', 's', 1, 1"))
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(0, "a"), (2, "b")]


def plain_groups(texts, size, threshold):
    """Smallest reachable id of each text by comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"\S+", (text or "").lower())
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= threshold * len(x | y):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs_of, size):
    got = {r.doc_id: r.component_id for r in near.near_duplicates(docs_of(TEXTS), size=size).collect()}
    assert [got[i] for i in range(len(TEXTS))] == plain_groups(TEXTS, size, 80)


def test_crowded_buckets(docs_of, monkeypatch):
    monkeypatch.setattr(near, "CELL", 2)
    got = {r.doc_id: r.component_id for r in near.near_duplicates(docs_of(TEXTS), size=2).collect()}
    assert [got[i] for i in range(len(TEXTS))] == plain_groups(TEXTS, 2, 80)


def test_copies_among_many_pages_of_one_template(docs_of):
    words = lambda n: [f"w{random.randrange(10**9)}" for _ in range(n)]
    template, own = words(80), [words(11) for _ in range(600)]
    pages = own + [tail[:2] + words(9) for tail in own[:80]]
    got = {r.doc_id: r.component_id for r in near.near_duplicates(docs_of([" ".join(template + tail) for tail in pages]), size=2).collect()}
    assert got == {i: i % 600 for i in range(680)}


def test_dropping_near_duplicates(docs_of):
    kept = near.drop_near_duplicates(docs_of(TEXTS), size=2)
    groups = plain_groups(TEXTS, 2, 80)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, g in enumerate(groups) if i == g]
    assert near.drop_near_duplicates(docs_of([])).collect() == []


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}
