"""Repeated substrings and sentences against plain versions."""

import random

import pytest

from tradelens.llm import substrings
from tradelens.llm.cuts import text_key, with_ranges
from tradelens.llm.sentence_spans import remove_repeated_sentences

random.seed(3)
BASE = ["".join(random.choices("abcdeé ", k=random.randrange(20, 400))) for _ in range(12)]
SHARED = "".join(random.choices("xyz ", k=70))
TEXTS = [None, "", "a" * 90] + BASE + [b[:150] + SHARED + b[100:] for b in BASE] + BASE[:3] + [SHARED[:45] + str(i) + SHARED[45:] for i in range(5)]
LENGTH = 40


def plain_cover(texts, keep_first):
    """For each text, whether each byte is covered by a repeated string."""
    data = [(t or "").encode() for t in texts]
    places = {}
    for i, d in enumerate(data):
        for j in range(len(d) - LENGTH + 1):
            places.setdefault(d[j : j + LENGTH], []).append((i, j))
    cover = [[False] * len(d) for d in data]
    for found in places.values():
        for i, j in found[1:] if keep_first else found if len(found) > 1 else []:
            cover[i][j : j + LENGTH] = [True] * LENGTH
    return cover


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("crowd", [1, 256])
def test_repeated_ranges(docs_of, monkeypatch, keep_first, crowd):
    monkeypatch.setattr(substrings, "CROWD", crowd)
    docs = docs_of(TEXTS).select("doc_id", "text")
    cover = [[False] * len((t or "").encode()) for t in TEXTS]
    for r in substrings.repeated_ranges(docs, LENGTH, keep_first).collect():
        cover[r.doc_id][r.start : r.end] = [True] * (r.end - r.start)
    assert cover == plain_cover(TEXTS, keep_first)


def test_every_row_keeps_its_own_ranges(docs_of):
    docs = docs_of(["ab", "cd"]).select("doc_id", "text")
    found = docs.where("doc_id = 1").selectExpr("doc_id", "0 as start", "1 as end").crossJoin(docs.where("doc_id = 1").select(text_key().alias("text_key")))
    assert {r.text: r.ranges and len(r.ranges) for r in with_ranges(docs, found).collect()} == {"ab": None, "cd": 1}


def test_repeated_sentences_stay_where_they_stand_first(docs_of):
    passage = "The old harbour lay quiet under the rain. Nobody had seen the lamps lit for nine winters, and the boats had long gone south with the last of the herring!"
    texts = [
        "It began like this. " + passage + " Then the wind rose.",
        "A common line.\n" + passage.upper().replace(" ", "  ") + "\nThe end came soon.",
        "A common line.\nThis text is clean and shares nothing else with any other one here.",
        None,
        "",
        "No end mark",
    ]
    got = {r.doc_id: r for r in remove_repeated_sentences(docs_of(texts)).collect()}
    assert got[1].text == "A common line.\nThe end came soon." and got[1].n_spans == 1
    assert [got[i].text for i in (0, 2, 3, 4, 5)] == [texts[0], texts[2], "", "", "No end mark"]
    assert remove_repeated_sentences(docs_of([])).collect() == []


def test_repeated_lines_ends_and_parts_of_long_lines_go(docs_of):
    words = lambda n: " ".join(f"w{random.randrange(10**9)}" for _ in range(n))
    line, passage, part = words(60), f"{words(20)}. {words(10)}. {words(5)}. ", words(100)
    own = [words(30) for _ in range(6)]
    texts = [f"{own[i]}.\n{line}\n{own[i + 1]}. {passage}{own[i + 2]}." for i in (0, 3)]
    texts += [f"{words(40)} {part} {words(40)}" for _ in range(2)] + ["so " * 60, "so " * 75]
    got = {r.doc_id: r.text for r in remove_repeated_sentences(docs_of(texts)).collect()}
    assert (got[0], got[1]) == (texts[0], f"{own[3]}.\n{own[4]}. {own[5]}.")
    assert got[2] == texts[2] and 80 <= len(got[3].split()) <= 80 + 2 * 8
    assert len(got[4].split()) < 50 and got[5] == ""
