"""Tokens and packing against the plain tokenizer and plain sums. All texts are made up for the test."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tradelens.llm.packing import WindowPlan, deal, pack_documents
from tradelens.llm.textbytes import text_blocks
from tradelens.llm.tokens import BlockTokenizer

ODD = [None, "", " ", "  a", "a ", "a  b", "a\n b", "it's 'tis 12,5 e.g. x", "a  b 　c", "ế ạ b日", "<|endoftext|> ok"]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_ids_equal_those_of_the_plain_tokenizer(plain):
    rng = random.Random(3)
    signs = [" ", " ", "a", "Word", "\n", "\t", " ", " ", "é", "1", "'", "s", "ạ", "!", "日", "\x1c", "\x85"]
    texts = ODD + ["".join(rng.choices(signs, k=rng.randrange(14))) for _ in range(3000)] + ["word " * 50_000]
    encoder = BlockTokenizer()
    for block in text_blocks(pa.array(texts), 2000):
        ids, bounds = encoder.encode(block, 1)
        for i in range(len(block)):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == plain(texts[block.first + i])


def test_windows_keep_the_mixture():
    rng = np.random.default_rng(4)
    for totals in ([50_000, 3, 1, 20_000, 7_777], [1], [64], [5, 6], rng.integers(1, 3000, 40).tolist()):
        plan, total = WindowPlan(totals, window=64, fan_out=4), sum(totals)
        filled = defaultdict(int)
        for queue, size in enumerate(totals):
            got = [(s, high - low) for s, _, low, high in plan.pieces(queue, 0, size)]
            assert sum(n for _, n in got) == size
            served = 0
            for sequence, n in got:
                served += n
                filled[sequence] += n
                assert abs(served - size * min(64 * (sequence + 1), total) / total) < 2 * len(totals)
        assert [filled[s] for s in sorted(filled)] == [64] * (total // 64) + [total % 64] * (total % 64 > 0)


def test_dealing_is_exact_with_huge_counts():
    amounts = np.array([10**13, 1, 3 * 10**12 + 7])
    sizes = np.full(7, amounts.sum() // 7)
    sizes[-1] += amounts.sum() - sizes.sum()
    dealt = deal(amounts, sizes)
    assert dealt[-1].tolist() == amounts.tolist() and (np.diff(dealt, axis=0) >= 0).all()
    assert np.diff(dealt.sum(1)).tolist() == sizes.tolist()


def test_every_id_is_packed_once(spark, plain):
    rng = random.Random(8)
    texts = ODD + [" ".join(rng.choices(["alpha", "beta", "gamma,", "12"], k=rng.choice([3, 40, 900]))) for _ in range(60)]
    rows = [(i // 2 if i < 6 else i, t, rng.choice(["a", "a", "a", "b", None]), "x", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, ids string, start int").repartition(5)
    pieces = pack_documents(docs, window=256).collect()
    sequences = defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        sequences[p.sequence_id].append((p.offset, p.length))
    for number, parts in sequences.items():
        ends = [0] + [o + n for o, n in sorted(parts)]
        assert [o for o, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] == 256 or number == len(sequences) - 1
    packed = sorted((p.doc_id, p.doc_tokens, i, t) for p in pieces for i, t in enumerate(p.ids, p.start))
    whole = [(r[0], plain(r[1])) for r in rows]
    assert packed == sorted((doc, len(ids), i, t) for doc, ids in whole for i, t in enumerate(ids))


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
