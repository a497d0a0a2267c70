"""Ranked search against scoring every document. All texts are made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from tradelens.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(docs, queries, best):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for t, d in held.items()}
    out = []
    for item, text in queries.items():
        scores = []
        for doc, c in counts:
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            scores += [(-score, -1 if doc is None else doc, doc)] if score > 0 else []
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:best], 1)]
    return out


@pytest.mark.parametrize("segment, whole", [(8192, 256), (64, 1), (150, 8)])
def test_ranks_match_scoring_every_document(spark, monkeypatch, segment, whole):
    monkeypatch.setattr(search, "SEGMENT_DOCUMENTS", segment)
    monkeypatch.setattr(search, "WHOLE_INTERVAL", whole)
    rng = random.Random(2)
    words = ["The", "the", "x1", "Ärger", "a-b", "日本"] + [f"w{i}" for i in range(40)]
    texts = [None, "", "!?", "word " * 3000] + [" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(350)]
    # Copies of one text tie for every query.
    texts += ["w1 w2 w3"] * 120
    docs = [(i * 7 % 1009, text) for i, text in enumerate(texts)] + [(None, "w1 w2"), (5, "w3"), (5, "w3")]
    queries = [(1, "w1 W2 w2 w3"), (2, "The Ärger, 日本 w5 w6 w7 w8"), (3, None), (4, "unknown"), (5, "w9"), (5, "w9"), (5, "w10")]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, terms string").repartition(3)
    items = spark.createDataFrame(queries, "item_id long, text string")
    got = sorted(map(tuple, search.best_documents(frame, items, best=20).collect()), key=lambda r: r[:2])
    assert got == plain_search(docs, {1: queries[0][1], 2: queries[1][1], 5: "w9 w10"}, 20)


def test_queries_in_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b"), (2, "b"), (3, "c d e")], "doc_id long, text string")
    items = spark.createDataFrame([(i, t) for i, t in enumerate("abcde")], "item_id long, text string")
    whole = sorted(map(tuple, search.best_documents(docs, items).collect()))
    monkeypatch.setattr(search, "QUERY_BLOCK", 2)
    assert sorted(map(tuple, search.best_documents(docs, items).collect())) == whole != []


def test_nothing_to_search(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.best_documents(docs, items).collect() == []
    assert search.best_documents(docs, items.limit(0)).collect() == []
