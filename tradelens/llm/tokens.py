"""Token ids of whole texts, each distinct word of a block of texts encoded once.

Byte-level tokenizers split a text into words, numbers and other signs before
they look up ids, and a space goes with what follows it. Texts can therefore
be cut before every single space between visible characters, and the pieces
encoded apart or in any order. Most pieces are words that repeat.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa

from tradelens.llm.textbytes import TextBlock, ranges

RANK_FILE = "byte_bpe_50k.tiktoken"
# How the tokenizer splits a text: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# First two bytes, in UTF-8, of the white space and separators beyond ASCII.
_WIDE_SPACES = ((0xC2, 0x85), (0xC2, 0xA0), (0xE1, 0x9A), (0xE2, 0x80), (0xE2, 0x81), (0xE3, 0x80))


def _visible(data: np.ndarray) -> np.ndarray:
    """Bytes that surely belong to no white space; characters near wide spaces count as white."""
    visible = data > 32
    pairs = (data[:-1].astype(np.uint16) << 8) | data[1:]
    wide = np.flatnonzero(np.isin(pairs, [a << 8 | b for a, b in _WIDE_SPACES]))
    for step in range(3):
        visible[np.minimum(wide + step, len(data) - 1)] = False
    return visible


def piece_starts(block: TextBlock) -> np.ndarray:
    """Where the separately encodable pieces of a block's texts start, empty texts left out."""
    data = block.data
    visible = _visible(data)
    cut = np.zeros(len(data), bool)
    cut[1:-1] = (data[1:-1] == 32) & visible[:-2] & visible[2:]
    starts = block.bounds[:-1]
    cut[starts[starts < len(data)]] = True
    # A space that ends or starts a text must not look across the text's edge.
    edges = block.bounds[1:-1]
    for spot in (edges - 1, edges):
        spot = spot[(spot >= 0) & (spot < len(data))]
        cut[spot[~np.isin(spot, starts)]] = False
    return np.flatnonzero(cut)


class BlockTokenizer:
    """Encodes blocks of texts with the rank file at ``path`` (default: in the folder TOKENIZER_DIR).

    Names of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str | None = None):
        import tiktoken

        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._bytes[list(ranks.values())] = [len(token) for token in ranks]

    def _encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, and where each piece's ids start and end, as rows of two.

        Pieces that start with one space and end visibly are encoded as one long text. The number of bytes behind each id tells where a piece ends.
        """
        _, offsets, data = pieces.buffers()
        ends = np.frombuffer(offsets, np.int32)[pieces.offset : pieces.offset + len(pieces) + 1]
        data = np.frombuffer(data, np.uint8)
        visible = _visible(data)
        first, last = ends[:-1], ends[1:] - 1
        plain = (last > first) & (data[first] == 32) & visible[np.minimum(first + 1, len(data) - 1)] & visible[last]
        words = pieces.filter(pa.array(plain)).buffers()[2]
        sizes = np.cumsum((last + 1 - first)[plain])
        text = words.to_pybytes()[: sizes[-1]].decode() if len(sizes) else ""
        ids = [self._encoding.encode_to_numpy(text).astype(np.int32)]
        after = np.searchsorted(np.cumsum(self._bytes[ids[0]]), sizes, "right")
        bounds = np.zeros((len(pieces), 2), np.int64)
        bounds[plain] = np.column_stack([np.append(0, after[:-1])[: len(after)], after])
        count = len(ids[0])
        for i in np.flatnonzero(~plain):
            ids.append(np.array(self._encoding.encode_ordinary(pieces[int(i)].as_py().decode()), np.int32))
            bounds[i] = count, count + len(ids[-1])
            count = bounds[i, 1]
        return np.concatenate(ids), bounds

    def encode(self, block: TextBlock, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block's texts, ``end_id`` after each, and the bounds of each text's ids."""
        if not len(block.data):
            return np.full(len(block), end_id, np.int32), np.arange(len(block) + 1)
        starts = piece_starts(block)
        offsets = np.append(starts, len(block.data)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(block.data)])
        distinct = pieces.dictionary_encode()
        ids, bounds = self._encode(distinct.dictionary)
        first, last = bounds[distinct.indices.to_numpy()].T
        of_text = np.append(0, np.cumsum(last - first))[np.searchsorted(starts, block.bounds)]
        return np.insert(ids[ranges(first, last - first)], of_text[1:], end_id), of_text + np.arange(len(block) + 1)
