"""Models by held-out accuracy and plain counts; mixing, contamination and licences by small cases."""

import math
import random
import tracemalloc

import numpy as np
import pytest

from tradelens.llm import contamination, gru, language_model
from tradelens.llm.licenses import full_texts, scan_licenses
from tradelens.llm.mixing import cycled_weights, mix_by_weight, serve_sources, source_targets
from tradelens.llm.quality import fit_quality, keep_good_quality, score_quality

random.seed(11)
CLEAN = "the river runs past old stone houses and a small green boat waits for morning light while people walk home".split()


def prose(n):
    return " ".join(random.choices(CLEAN, k=n))


def test_quality_on_held_out_rows(spark, docs_of):
    junk = lambda n: " ".join(w.upper() + "!!" for w in random.choices(CLEAN, k=n))
    texts = [(prose if i % 3 else junk)(random.randrange(5, 80)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    docs = docs_of(texts + [None, ""])
    model = fit_quality(docs, labels)
    got = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert len(got) == 402 and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.5) == (i % 3 > 0) for i in range(300, 400)) >= 97
    kept = keep_good_quality(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in got.items() if s >= 0.5}
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}


@pytest.mark.parametrize("frequent", [5, 1 << 18])
def test_document_likelihood(spark, docs_of, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    german = "der alte fluss geht an den steinen vorbei und ein boot wartet auf licht".split()
    texts = [" ".join(random.choices(german if i % 2 else CLEAN, k=60)) for i in range(400)] + [None, "", "Unseen THE"]
    docs = docs_of(texts)
    docs = docs.union(docs.where("doc_id = 402"))
    rows = docs.select("doc_id", language_model.held_out(docs.doc_id).alias("held")).collect()
    counts = {}
    for r in rows:
        for word in [] if r.held else [*(texts[r.doc_id] or "").lower().split(), None]:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    got = language_model.score_documents(docs).collect()
    assert len(got) == 404
    for r in got:
        tokens = [*(texts[r.doc_id] or "").lower().split(), None]
        base = sum(math.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    held = [r for r in got if r.held_out]
    if frequent > 5:
        assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_the_network_learns_from_every_document(docs_of):
    docs = docs_of([prose(20) for _ in range(6)])
    empty = np.zeros(0, np.int64)
    vocabulary = language_model.Vocabulary(empty, empty, empty, 6, 126, 20)
    start = gru.new_model(vocabulary.token_counts())
    for i in range(6):
        learnt = language_model.train_model(docs.where(docs.doc_id == i), vocabulary)
        assert not np.array_equal(learnt["word_bias"], start["word_bias"])


def test_long_texts_are_learnt_whole(monkeypatch):
    monkeypatch.setattr(gru, "PIECE", 8)
    assert gru._pieces(np.array([0, 20, 21, 29])).tolist() == [0, 8, 16, 20, 21, 29]
    tokens = np.tile([2, 3, 4, 5], 400)
    model = gru.new_model(np.ones(6))
    memory = {name: np.zeros_like(values) for name, values in model.items()}
    before = gru.score_texts(model, tokens, np.array([0, 1600]))
    for _ in range(60):
        gru.train_texts(model, memory, tokens, np.array([0, 1600]))
    assert gru.score_texts(model, tokens, np.array([0, 1600])) > before / 4


def test_choices_are_worked_out_in_small_arrays():
    rng = np.random.default_rng(3)
    states, targets = rng.normal(0, 1, (100_000, gru.HIDDEN)).astype(np.float32), np.sort(rng.integers(0, 1024, 100_000))
    model = gru.new_model(np.ones(1024))
    tracemalloc.start()
    found, _ = gru._outputs(model, states, targets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == pytest.approx(-math.log(1024), rel=1e-4)
    assert peak < states.nbytes / 2


def test_slopes_are_those_of_the_loss(monkeypatch):
    monkeypatch.setattr(gru, "CHUNK", 5)
    rng = np.random.default_rng(5)
    model = {name: values + rng.normal(0, 0.4, values.shape).astype(np.float32) for name, values in gru.new_model(np.ones(1024)).items()}
    tokens, bounds = rng.choice([0, 1, 2, 40, 1023], 40), np.array([0, 9, 10, 28, 40])
    memory = {name: np.zeros_like(values) for name, values in model.items()}
    gru.train_texts({name: values.copy() for name, values in model.items()}, memory, tokens, bounds)
    loss = lambda changed: -gru.score_texts(changed, tokens, bounds).sum() / len(tokens)
    for name in gru.NAMES:
        at = np.unravel_index(memory[name].argmax(), memory[name].shape)
        sides = []
        for by in (0.01, -0.01):
            changed = model | {name: model[name].copy()}
            changed[name][at] += by
            sides.append(loss(changed))
        assert abs(sides[0] - sides[1]) / 0.02 == pytest.approx(math.sqrt(memory[name][at]), rel=0.02)


def test_mix_gives_each_source_its_share(spark):
    sizes = [(i, s, random.randrange(0, 50)) for i, s in enumerate(random.choices(["a", "b", "c", None], [60, 10, 3, 5], k=3000))]
    docs = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    sources = cycled_weights(docs.groupBy("source").agg({"size": "sum"}).toDF("source", "source_size"))
    assert {r.source: r.weight for r in sources.collect()} == {"a": 1.0, "b": 2.0, "c": 3.0, None: 1.0}
    budget = sum(n for *_, n in sizes)
    targets = {r.source: r for r in source_targets(sources, budget, 3).collect()}
    assert sum(r.target for r in targets.values()) == pytest.approx(budget)
    assert all(r.target <= 3 * r.source_size + 1e-6 for r in targets.values())
    full = {r.source for r in targets.values() if r.target > 3 * r.source_size - 1e-6}
    levels = {round(r.target / r.weight, 6) for r in targets.values() if r.source not in full}
    assert full == {"b", "c", None} and len(levels) == 1
    for sort_rows in (10, 1_000_000):
        taken = {}
        for r in serve_sources(docs, sources, budget, 3, sort_rows=sort_rows).collect():
            assert 0 <= r.copies <= 3
            taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
        assert all(abs(taken[s] - r.target) <= 50 for s, r in targets.items())


def test_mixing_rows_keeps_columns(docs_of):
    docs = docs_of([prose(20) for _ in range(40)] + [None])
    mixed = mix_by_weight(docs)
    assert mixed.columns == docs.columns and abs(sum(len((r.text or "").split()) for r in mixed.collect()) - 800) <= 40
    assert mix_by_weight(docs.limit(0)).collect() == []


def test_edited_benchmark_passages_are_found(spark, docs_of):
    letters = "abcdefghijklmnop"
    words = ["".join(random.choices(letters, k=random.randrange(2, 9))) for _ in range(3000)]
    text = lambda n: " ".join(random.choices(words, k=n))
    items = [text(30) for _ in range(40)]
    edit = lambda t: "".join(random.choice(letters) if random.random() < 0.04 else c for c in t)
    docs = docs_of([f"{text(50)}. {edit(item).upper()}! {text(50)}" for item in items] + [text(200) for _ in range(40)] + [None, ""])
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.benchmark_passages(docs, benchmark).collect()}
    assert found <= {(i, i) for i in range(40)} and len(found) >= 38
    kept = contamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(82)) - {i for i, _ in found}


def test_short_and_heavily_edited_passages_are_found(spark, docs_of):
    text = lambda n: " ".join("".join(random.choices("abcdefghijklmnop", k=5)) for _ in range(n))
    items = [text(7) for _ in range(40)] + [text(16) for _ in range(40)]
    # Made-up damage: 14 of the 95 letters and spaces of each longer item are replaced.
    edit = lambda t: "".join("z" if i in places else c for places in [random.sample(range(len(t)), 14)] for i, c in enumerate(t))
    docs = docs_of([f"{text(n % 5 + 30)} {item if n < 40 else edit(item)} {text(30)}" for n, item in enumerate(items)])
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {r.doc_id for r in contamination.benchmark_passages(docs, benchmark).collect()}
    assert found >= set(range(40)) and len(found) >= 76


def test_licenses_are_inherited_from_the_nearest_folder(spark):
    files = [
        ("LICENSE", "Released under the MIT License."),
        ("a.py", "x = 1"),
        ("lib/b/c.py", None),
        ("lib/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("lib/b/d.py", "# Licensed under the Apache License, Version 2.0.\nx = 2"),
        ("lib/b/e.py", "a driver's licence is needed"),
        (None, "text"),
    ]
    got = {r.path: (r.license, r.inherited_from) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {
        "LICENSE": ("MIT", None),
        "a.py": ("MIT", ""),
        "lib/b/c.py": ("GPL-3.0", "lib"),
        "lib/COPYING": ("GPL-3.0", None),
        "lib/b/d.py": ("Apache-2.0", None),
        "lib/b/e.py": ("GPL-3.0", "lib"),
        None: (None, None),
    }


def test_whole_license_files_and_wrapped_notices(spark):
    # The owners' names are made up for the test.
    owner = "Copyright (c) 2020, Example Authors and Friends.\nAll rights reserved.\n\n"
    texts = {name: owner + text for name, (text,) in full_texts().items()}
    # Another common wording of the same licence.
    texts["BSD-3-Clause"] = texts["BSD-3-Clause"].replace("BSD 3-Clause License\n", "").replace("the copyright holder nor", "the Example Institute nor").replace("COPYRIGHT HOLDER OR", "EXAMPLE INSTITUTE OR")
    files = [row for name, text in texts.items() for row in ((f"{name}/LICENSE.txt", text), (f"{name}/src/a.py", "x = 1"))]
    files += [
        ("h/a.c", "/* This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version. */"),
        ("h/b.c", "// Copyright Example. All rights reserved.\n// Use of this source code is governed by a BSD-style license\n"),
        ("h/c.c", "// Copyright Example.\n// All rights reserved.\n"),
        ("h/c.c", "// Copyright Example.\n// All rights reserved.\n"),
        ("h/LICENSE", ""),
        ("h/COPYING", None),
    ]
    got = sorted((r.path, r.license) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect())
    want = [(path, path.split("/")[0]) for path, _ in files if path[:2] != "h/"]
    assert got == sorted(want + [("h/a.c", "GPL-3.0"), ("h/b.c", "BSD-3-Clause"), ("h/c.c", "proprietary"), ("h/c.c", "proprietary")] + [("h/LICENSE", None), ("h/COPYING", None)], key=lambda r: (r[0], r[1] or ""))
    assert scan_licenses(spark.createDataFrame([], "path string, text string, license int")).collect() == []
