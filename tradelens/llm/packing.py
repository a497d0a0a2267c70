"""Packing documents into fixed windows that all hold the same mixture of sources.

Each source is a queue of tokens. Deficit round-robin fills one window after the
other: a source earns its share of every window, gets the whole tokens it has
earned, and carries the rest over. As shares are those of all tokens, all
queues run dry in the last window, and only that one can need padding. To pack other
proportions, mix the documents first.

Carried deficits would make each window wait for the one before. Windows are therefore
dealt in a tree: round-robin first deals tokens to large groups of windows, then within
each group to smaller ones. A task works out the few groups that its own documents
fall into, from nothing but the sources' totals. Documents are never shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import stored
from tradelens.llm.textbytes import text_blocks
from tradelens.llm.tokens import BlockTokenizer

WINDOW = 2048
END_ID = 1
FAN_OUT = 512
_BLOCK_BYTES = 1 << 23
_KEPT_GROUPS = 64

PIECE_TYPES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"


def deal(amounts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Deficit round-robin: tokens of each queue (columns) dealt up to the start and end of each part (rows).

    ``amounts`` and ``sizes`` have the same sum. Each part is filled exactly, and what a queue
    has got never strays from its share by as much as one token per queue.
    """
    total = int(sizes.sum())
    exact = np.int64 if total * int(sizes.max(initial=0)) < 1 << 61 else object
    earned = amounts.astype(exact)
    credit = np.zeros(len(amounts), exact)
    dealt = np.zeros((len(sizes) + 1, len(amounts)), np.int64)
    for part, size in enumerate(sizes.tolist()):
        credit = credit + earned * size
        take = np.maximum(credit // total, 0)
        missing = size - int(take.sum())
        if missing:
            by_rest = np.argsort(take * total - credit, kind="stable")
            if missing > 0:
                take[by_rest[:missing]] += 1
            else:
                take[[q for q in by_rest[::-1] if take[q] > 0][:-missing]] -= 1
        credit = credit - take * total
        dealt[part + 1] = dealt[part] + take.astype(np.int64)
    return dealt


class WindowPlan:
    """Which tokens of each queue go to which window, worked out where it is asked for."""

    def __init__(self, totals: list[int], window: int = WINDOW, fan_out: int = FAN_OUT):
        self.totals, self.window, self.fan_out = np.array(totals, np.int64), window, fan_out
        self.top = 1
        while window * fan_out**self.top < sum(totals):
            self.top += 1
        self._groups: dict[tuple[int, int], np.ndarray] = {}

    def group(self, level: int, index: int) -> np.ndarray:
        """Tokens dealt to each queue before and after every part of a group, from the first window on.

        Parts of a group of level 1 are windows, those of level 2 are groups of level 1, and so on.
        """
        found = self._groups.get((level, index))
        if found is None:
            if level == self.top:
                low, high = np.zeros_like(self.totals), self.totals
            else:
                low, high = self.group(level + 1, index // self.fan_out)[index % self.fan_out :][:2]
            part, size = self.window * self.fan_out ** (level - 1), int((high - low).sum())
            sizes = np.diff(np.append(np.arange(0, size, part), size))
            if len(self._groups) >= _KEPT_GROUPS:
                self._groups.clear()
            found = self._groups[level, index] = low + deal(high - low, sizes)
        return found

    def pieces(self, queue: int, start: int, length: int) -> Iterator[tuple[int, int, int, int]]:
        """(sequence, offset, from, to) of each piece of the ``length`` tokens of a queue from ``start`` on."""
        at, end = start, start + length
        while at < end:
            index = 0
            for level in range(self.top, 0, -1):
                group = self.group(level, index)
                index = index * self.fan_out + int(np.searchsorted(group[:, queue], at, "right")) - 1
            row = index % self.fan_out
            while at < end and row + 1 < len(group):
                low, high = int(group[row, queue]), int(group[row + 1, queue])
                if high > at:
                    before = int((group[row + 1, :queue] - group[row, :queue]).sum())
                    to = min(high, end)
                    yield index, before + at - low, at - start, to - start
                    at = to
                row, index = row + 1, index + 1


def _tokenized(docs: DataFrame, tokenizer: str | None) -> DataFrame:
    """Token ids of each document, and where they start among those of its source and task."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, served = BlockTokenizer(tokenizer), {}
        for batch in batches:
            for block in text_blocks(batch["text"], _BLOCK_BYTES):
                ids, bounds = encoder.encode(block, END_ID)
                rows = batch.slice(block.first, len(block))
                starts = []
                for source, size in zip(rows["source"].to_pylist(), np.diff(bounds).tolist()):
                    starts.append(served.get(source, 0))
                    served[source] = starts[-1] + size
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["source"], rows["task"], pa.array(starts, pa.int64()), pa.array(np.diff(bounds), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))],
                    ["doc_id", "source", "task", "start", "tokens", "ids"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text", F.spark_partition_id().alias("task"))
    return rows.mapInArrow(encode, "doc_id long, source string, task int, start long, tokens long, ids array<int>")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, with_ids: bool = True) -> DataFrame:
    """All tokens of ``docs`` (doc_id, text, source) in windows of ``window``; one row per piece of a document.

    ``sequence_id`` and ``offset`` say where a piece goes, ``start`` and ``length`` which of its
    document's ``doc_tokens`` ids it holds, and ``ids`` the ids themselves (left out unless ``with_ids``).
    Every document ends with the id 1. A null or empty text is that id alone, null is a source of its own, and
    rows that repeat an id are packed one by one. Other columns are ignored. ``tokenizer`` is a rank file that every executor can
    read, by default the one in the folder TOKENIZER_DIR.

    The sources' totals, one number each, go through the driver.
    """
    tokens = stored(_tokenized(docs, tokenizer), "tokens")
    served = tokens.groupBy("source", "task").agg(F.sum("tokens").alias("size"))
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    served = stored(served.withColumn("earlier", F.coalesce(F.sum("size").over(earlier), F.lit(0))), "served")
    sources = served.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_first()).collect()
    totals, queues = [r["size"] for r in sources], {r["source"]: i for i, r in enumerate(sources)}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = WindowPlan(totals, window)
        for batch in batches:
            flat = batch["ids"].flatten()
            ids, first = flat.to_numpy(), 0
            rows, bounds = [], [0]
            columns = (batch[c].to_pylist() for c in ("doc_id", "source", "start", "tokens"))
            for doc, source, start, size in zip(*columns):
                for sequence, offset, low, high in plan.pieces(queues[source], start, size):
                    rows.append((doc, low, high - low, zlib.crc32(ids[first + low : first + high]), size, sequence, offset))
                    bounds.append(first + high)
                first += size
            pieces = [pa.array(c, pa.int64()) for c in zip(*rows)]
            if with_ids:
                pieces.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat))
            if rows:
                yield pa.RecordBatch.from_arrays(pieces, names)

    types = PIECE_TYPES if with_ids else PIECE_TYPES.rsplit(",", 1)[0]
    names = [field.split()[0] for field in types.split(", ")]
    placed = tokens.join(
        served.select(F.col("source").alias("of_source"), F.col("task").alias("of_task"), "earlier"),
        F.col("source").eqNullSafe(F.col("of_source")) & (F.col("task") == F.col("of_task")),
    )
    return placed.select("doc_id", "source", (F.col("start") + F.col("earlier")).alias("start"), "tokens", "ids").mapInArrow(cut, types)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens, each with the mixture of sources of the whole corpus."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), with_ids=False)
