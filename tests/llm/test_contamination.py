"""Benchmark passages against a plain search by edit distance. All texts are made up for the test."""

import random

from tradelens.llm import contamination

BENCHMARK = "item_id long, text string"


def fewest_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_edit_distance_matches_the_plain_table():
    rng = random.Random(1)
    for _ in range(2000):
        item, text = (bytes(rng.choices(b"abc", k=rng.randrange(low, 14))) for low in (1, 0))
        assert contamination.infix_distance(item, text) == fewest_edits(item, text)


def test_found_passages_match_the_plain_search(spark, docs_of):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(150)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [text(n) for n in (14, 18, 25, 40)]
    damaged = lambda t, rate: "".join(rng.choice("xyz") if rng.random() < rate else c for c in t)
    texts = [f"{text(9)} {damaged(item, rate)} {text(rng.randrange(9))}" for item in items for rate in (0, 0.03, 0.08, 0.2, 0.3)]
    texts += [items[0], items[1][:-3], f"{items[2]} {items[3]} {items[2]}", text(60), None, "", "  "]
    got = {(r.doc_id, r.item_id): r.n_edits for r in contamination.benchmark_passages(docs_of(texts), spark.createDataFrame([*enumerate(items)], BENCHMARK)).collect()}
    want = {}
    for doc, whole in enumerate(texts):
        for item, wanted in enumerate(items):
            edits = fewest_edits(wanted, whole or "")
            if edits <= int(0.15 * len(wanted)):
                want[doc, item] = edits
    assert got == want and len(got) >= 14


def test_short_items_stand_as_whole_words(spark, docs_of):
    texts = ["He said: 42 is the answer!", "142 is the answer", "42 is the answers", "42  IS THE\nanswer", "42 is", "is the answer 42", None]
    items = [(1, "42 is the answer."), (2, "answer 42"), (3, "?!"), (4, None), (5, "42 is the answer")]
    docs, benchmark = docs_of(texts), spark.createDataFrame(items, BENCHMARK)
    found = {(r.doc_id, r.item_id, r.n_edits) for r in contamination.benchmark_passages(docs, benchmark).collect()}
    assert found == {(0, 1, 0), (0, 5, 0), (3, 1, 0), (3, 5, 0), (5, 2, 0)}
    assert {r.doc_id for r in contamination.drop_contaminated(docs, benchmark).collect()} == {1, 2, 4, 6}


def test_items_cut_into_blocks_and_empty_tables(spark, docs_of, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 10)
    texts = ["one two three four five six seven eight", "nine ten eleven twelve thirteen fourteen"]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], BENCHMARK)
    pairs = lambda docs, items: {(r.doc_id, r.item_id) for r in contamination.benchmark_passages(docs, items).collect()}
    long = " ".join([texts[1]] + ["word"] * 60_000 + [texts[0]])
    assert pairs(docs_of([*texts, long]), benchmark) == {(0, 0), (1, 1), (2, 0), (2, 1)}
    assert pairs(docs_of(texts).limit(0), benchmark) == pairs(docs_of(texts), benchmark.limit(0)) == set()
    assert contamination.drop_contaminated(docs_of(texts), benchmark.limit(0)).count() == 2
