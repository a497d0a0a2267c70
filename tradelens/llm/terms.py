"""Terms of many texts at once: runs of bytes of given kinds, as Arrow arrays and term numbers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tradelens.llm.textbytes import TextBlock

_BYTE = np.arange(256)
#: A-Z, a-z and every byte of a character beyond ASCII.
LETTERS = (_BYTE >= 128) | np.isin(_BYTE, [*range(65, 91), *range(97, 123)])
#: The same and 0-9.
LETTERS_AND_DIGITS = LETTERS | np.isin(_BYTE, range(48, 58))
_LOWER = _BYTE.astype(np.uint8)
_LOWER[65:91] += 32


@dataclass
class BlockTerms:
    """Distinct terms of a block, and for each distinct (text, term) how often it occurs.

    ``texts`` are rows of the block, ``terms`` places in ``names``. Both come in order of text.
    """

    names: pa.Array
    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def block_terms(block: TextBlock, kind: np.ndarray) -> BlockTerms:
    """Maximal runs of bytes of ``kind`` within each text, A-Z as a-z."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = kind[block.data]
    edge = np.zeros(len(block.data) + 1, bool)
    edge[block.bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    data = _LOWER[block.data[inside[1:-1]]]
    found = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
    names = found.dictionary.cast(pa.string())
    text = np.searchsorted(block.bounds, starts, "right") - 1
    size = max(len(names), 1)
    pairs, counts = np.unique(text * size + found.indices.to_numpy(), return_counts=True)
    return BlockTerms(names, pairs // size, pairs % size, counts)
