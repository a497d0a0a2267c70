"""Benchmark passages in documents, found although they were edited.

A random walk over a window of text (the CGK embedding) turns edits into
differing symbols at few steps. Keys of a few sampled steps therefore often
agree between a passage and its edited copy. Many such samples give every
window many chances, and a passage holds many windows. Each hit is confirmed by
the exact edit distance of the whole item.

Two filters spare most of the work. A window of a document is only embedded
if its first bytes begin some window of an item, and a hit is only confirmed
if enough short strings of the item are there, which never leaves out a true one.

The benchmark is a given set. It goes to the tasks in blocks of bounded size,
and each document is searched where it is read, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.textbytes import TextBlock, constants, mix, ranges, text_blocks

WINDOW = 32
#: Windows of documents are embedded only where so many bytes begin a window of some item unchanged.
#: Items under ``FEW_WINDOWS`` bytes have few windows, so fewer bytes of theirs are asked for.
SEED, SHORT_SEED = 8, 6
FEW_WINDOWS = 112
STEPS = 2 * WINDOW
#: With so many samples, 96% of made-up items of 95 bytes are found at 15% edited bytes, and more of longer ones.
WALKS = 12
SAMPLES = 6
SAMPLED = 14
#: An edit changes at most so many of an item's strings of this length, so the others must be there.
GRAM = 5
BLOCK_CHARS = 1 << 18
SLOT_BITS = 25

#: For each walk and step, whether it moves on after each byte.
_MOVES = (constants(WALKS * STEPS * 256, 21) >> np.uint64(63)).astype(np.int64).reshape(WALKS, STEPS, 256)
#: For each walk and sample, the steps whose symbols make its key.
_STEPS = np.argsort(constants(WALKS * SAMPLES * STEPS, 22).reshape(WALKS, SAMPLES, STEPS), axis=2)[:, :, :SAMPLED]


def folded(text: Column) -> Column:
    """Lower case, with anything but letters and digits as single spaces; null counts as empty."""
    return F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), "[^\\p{L}\\p{N}]+", " "))


def _keys(data: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
    """For each walk and sample, the keys of the windows of ``data`` that begin ``at``."""
    last = at + WINDOW - 1
    for walk in range(WALKS):
        keys, here = np.zeros((SAMPLES, len(at)), np.uint64), at.copy()
        for step in range(int(_STEPS[walk].max()) + 1):
            symbol = data.take(here)
            sampled = np.flatnonzero((_STEPS[walk] == step).any(1))
            wide = symbol.astype(np.uint64) if len(sampled) else symbol
            for sample in sampled:
                keys[sample] *= np.uint64(257)
                keys[sample] += wide
            here += _MOVES[walk, step].take(symbol)
            np.minimum(here, last, out=here)
        for sample in range(SAMPLES):
            yield mix(keys[sample] * np.uint64(WALKS * SAMPLES) + np.uint64(walk * SAMPLES + sample))


def _windows(block: TextBlock, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Begin of a whole window at every word of each text, and the text it belongs to."""
    starts, _, first = block.words()
    text = np.repeat(np.arange(len(block)), np.diff(first))
    fits = starts + size <= block.bounds[text + 1]
    return starts[fits], text[fits]


def _slots(hashes: np.ndarray) -> np.ndarray:
    """Place of each hash in a filter."""
    return hashes >> np.uint64(64 - SLOT_BITS)


def _seeds(block: TextBlock, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Filter places of the first bytes of each window, as many as long and as short items ask for."""
    prefix = block.prefix()
    return tuple(_slots(block.hashes(prefix, at, at + size)).view(np.int64) for size in (SEED, SHORT_SEED))


def _grams(data: np.ndarray) -> np.ndarray:
    """A 16-bit code of the ``GRAM`` bytes that begin at each place."""
    codes = np.zeros(max(len(data) - GRAM + 1, 0), np.uint32)
    for i in range(GRAM):
        codes = codes * np.uint32(0x9E3779B1) + data[i : i + len(codes)]
    return (codes * np.uint32(0x85EBCA6B)) >> np.uint32(16)


def infix_distance(item: bytes, region: bytes) -> int:
    """Fewest edits that turn ``item`` into some part of ``region``.

    Whole columns of the distance table are kept as bits of two integers:
    where it grows by one from row to row, and where it falls.
    """
    top, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    places: dict[int, int] = {}
    for i, symbol in enumerate(item):
        places[symbol] = places.get(symbol, 0) | 1 << i
    grows, falls, edits = full, 0, len(item)
    best = edits
    for symbol in region:
        same = places.get(symbol, 0)
        level = (((same & grows) + grows) ^ grows) | same
        up = falls | (full & ~(level | grows))
        down = grows & level
        if up & top:
            edits += 1
        elif down & top:
            edits -= 1
            best = min(best, edits)
        up, down, same = up << 1 & full, down << 1 & full, same | falls
        grows = down | (full & ~(same | up))
        falls = up & same
    return best


def _spans(found: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """Sorted (text, item, place) with adjoining places joined: text, item, first and last place."""
    span = None
    for row, item, place in found:
        if span and span[:2] == (row, item) and place <= span[3] + 1:
            span = (*span[:3], place)
        else:
            if span:
                yield span
            span = (row, item, place, place)
    if span:
        yield span


@dataclass
class PassageIndex:
    """Keys of all windows of a block of benchmark items."""

    items: tuple[bytes, ...]
    max_edits: float

    def __post_init__(self) -> None:
        block = next(text_blocks(pa.array(self.items, pa.binary()), 1 << 40))
        at, item = _windows(block)
        self.short: dict[int, dict[bytes, list[int]]] = {}
        for place, text in enumerate(self.items):
            if len(text) < WINDOW:
                self.short.setdefault(len(text), {}).setdefault(text, []).append(place)
        keys = np.concatenate(list(_keys(block.data, at)))
        order = np.argsort(keys, kind="stable")
        self.keys, first = np.unique(keys[order], return_index=True)
        self.first = np.append(first, len(keys))
        self.item = np.tile(item.astype(np.int32), WALKS * SAMPLES)[order]
        self.offset = np.tile((at - block.bounds[item]).astype(np.int32), WALKS * SAMPLES)[order]
        self.maybe = np.zeros(1 << SLOT_BITS, bool)
        self.maybe[_slots(self.keys)] = True
        self.seeds = np.zeros(1 << SLOT_BITS, bool)
        long, short = _seeds(block, at)
        few = np.diff(block.bounds)[item] < FEW_WINDOWS
        self.seeds[long[~few]] = self.seeds[short[few]] = True
        starts, sizes = block.bounds[:-1], np.diff(block.bounds)
        self.seeds[_slots(block.hashes(block.prefix(), starts, starts + sizes))[sizes < WINDOW]] = True
        self.grams = np.zeros((len(self.items), 1 << 16), bool)
        for grams, item in zip(self.grams, self.items):
            grams[_grams(np.frombuffer(item, np.uint8))] = True

    def _short(self, block: TextBlock) -> Iterator[tuple[int, int]]:
        """(text, place of the item) for items shorter than a window that stand in a text as whole words."""
        prefix = block.prefix() if self.short else None
        for size, wanted in self.short.items():
            at, text = _windows(block, size)
            whole = np.isin(at + size, block.bounds) | (block.data[np.minimum(at + size, len(block.data) - 1)] == 32)
            at, text = at[whole], text[whole]
            hit = self.seeds[_slots(block.hashes(prefix, at, at + size))]
            for begin, row in zip(at[hit], text[hit].tolist()):
                yield from ((row, item) for item in wanted.get(block.data[begin : begin + size].tobytes(), ()))

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(row, place of the item, edits) for each item that a text holds with few enough edits."""
        for block in text_blocks(column):
            at, text = _windows(block)
            long, short = _seeds(block, at)
            seeded = self.seeds.take(long) | self.seeds.take(short)
            at, text = at[seeded], text[seeded]
            found = set()
            for keys in _keys(block.data, at):
                hit = np.flatnonzero(self.maybe.take(_slots(keys).view(np.int64)))
                place = np.searchsorted(self.keys, keys[hit])
                same = self.keys.take(place, mode="clip") == keys[hit] if len(self.keys) else np.zeros(0, bool)
                hit, low, high = hit[same], self.first[place[same]], self.first[place[same] + 1]
                window, entry = np.repeat(hit, high - low), ranges(low, high - low)
                begin = at[window] - self.offset[entry]
                found.update(zip(text[window].tolist(), self.item[entry].tolist(), (begin // WINDOW).tolist()))
            grams = _grams(block.data)
            best: dict[tuple[int, int], int] = {}
            for row, item, first, last in _spans(sorted(found)):
                known, wanted = best.get((row, item)), self.items[item]
                allowed = int(self.max_edits * len(wanted))
                begin = max(int(block.bounds[row]), first * WINDOW - allowed)
                end = min(int(block.bounds[row + 1]), (last + 1) * WINDOW + len(wanted) + allowed)
                common = np.append(0, np.cumsum(self.grams[item][grams[begin : max(begin, end - GRAM + 1)]]))
                span = len(wanted) + allowed - GRAM + 1
                most = int((common[span:] - common[:-span]).max()) if len(common) > span else int(common[-1])
                if known == 0 or most < len(wanted) - GRAM + 1 - GRAM * allowed:
                    continue
                region = block.data[begin:end].tobytes()
                edits = 0 if wanted in region else infix_distance(wanted, region)
                if edits <= allowed and (known is None or edits < known):
                    best[row, item] = edits
            best.update({held: 0 for held in self._short(block)})
            for (row, item), edits in best.items():
                yield block.first + row, item, edits


@lru_cache(maxsize=1)
def _index(items: tuple[bytes, ...], max_edits: float) -> PassageIndex:
    """The index of a block of items, built once in each Python worker, as it is much larger than the items."""
    return PassageIndex(items, max_edits)


def benchmark_blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int, ...], tuple[bytes, ...]]]:
    """Ids and folded texts of all items (item_id, text) in blocks of about ``BLOCK_CHARS`` bytes; items without a letter or digit are left out."""
    ids, items, size = [], [], 0
    for row in benchmark.select("item_id", F.trim(folded(F.col("text"))).alias("text")).toLocalIterator():
        text = row.text.encode()
        if text:
            ids.append(row.item_id)
            items.append(text)
            size += len(text)
        if size >= BLOCK_CHARS:
            yield tuple(ids), tuple(items)
            ids, items, size = [], [], 0
    if items:
        yield tuple(ids), tuple(items)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.15) -> DataFrame:
    """(doc_id, item_id, n_edits, n_chars) for each benchmark item that a document holds.

    Letter case, punctuation and white space do not matter. An item counts as
    held when at most ``max_edits`` times its ``n_chars`` bytes were edited. Items
    under 32 bytes must stand unchanged and as whole words, as a text may hold something like them by chance.
    Null texts hold nothing. Repeated rows give repeated results.
    """
    schema = "doc_id long, item_id long, n_edits long, n_chars long"
    texts = docs.select(F.col("doc_id").cast("long"), folded(F.col("text")).alias("text"))

    def searching(ids: tuple[int, ...], items: tuple[bytes, ...]):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(_index(items, max_edits).search(batch.column("text")))
                rows = pa.array([row for row, _, _ in found], pa.int64())
                columns = [[ids[i] for _, i, _ in found], [edits for *_, edits in found], [len(items[i]) for _, i, _ in found]]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(rows), *[pa.array(c, pa.int64()) for c in columns]], ["doc_id", "item_id", "n_edits", "n_chars"])

        return search

    found = docs.sparkSession.createDataFrame([], schema)
    for ids, items in benchmark_blocks(benchmark):
        found = found.union(texts.mapInArrow(searching(ids, items), schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.15) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns kept; see :func:`benchmark_passages`."""

    def cleaning(items: tuple[bytes, ...]):
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                good = np.ones(len(batch), bool)
                good[[row for row, _, _ in _index(items, max_edits).search(batch.column("text"))]] = False
                yield batch.filter(pa.array(good))

        return clean

    rows = docs.select(F.struct("*").alias("row"), folded(F.col("text")).alias("text"))
    for _, items in benchmark_blocks(benchmark):
        rows = rows.mapInArrow(cleaning(items), rows.schema)
    return rows.select("row.*")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items held by any document, with their edits."""
    return benchmark_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
