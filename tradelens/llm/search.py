"""Ranked search: the documents that match each query best, found without scoring them all.

A segment is some thousand documents in order of id. Each query term has a
posting list there: the documents that hold it, and its impact on their
scores. A sparse table over the lists gives the greatest impact in any part of
a list at once. Summed over a query's terms, these maxima bound the score of every document of an interval.

The search starts from the whole segment and always opens the interval with
the greatest bound. It scores the document with the greatest impact there,
and splits the interval at it. It ends when no bound reaches the worst of
the best documents so far, which a task carries from segment to segment.
Short intervals are scored whole. Each task then hands on its best documents per query.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import stored
from tradelens.llm.terms import LETTERS_AND_DIGITS, block_terms
from tradelens.llm.textbytes import constants, ranges, text_blocks

BEST = 50
SEGMENT_DOCUMENTS = 8192
WHOLE_INTERVAL = 256
# Queries are searched together up to so many characters of text, which every task gets.
QUERY_BLOCK = 1 << 24
_TIE_BITS = 16
_NO_ID = -(1 << 63)


class Segment:
    """Posting lists of some documents, one after the other by term, with a sparse table of greatest impacts.

    Equal impacts are ordered by chance, so that copies of one text don't make lopsided splits.
    """

    def __init__(self, ids: np.ndarray, documents: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        self.ids, self.size = ids, len(ids)
        keys = terms * self.size + documents
        order = np.argsort(keys, kind="stable")
        self.keys, self.impacts = keys[order], impacts[order]
        chance = (constants(len(order), 5) >> np.uint64(64 - _TIE_BITS)).astype(np.int64)
        levels = [self.impacts << _TIE_BITS | chance]
        longest = int(np.bincount(terms).max(initial=1))
        while (2 << len(levels) - 1) <= longest:
            last, half = levels[-1], 1 << len(levels) - 1
            levels.append(np.maximum(last, np.append(last[half:], np.zeros(half, np.int64))))
        self.table = np.stack(levels)

    def bound(self, low: np.ndarray, high: np.ndarray) -> tuple[int, int]:
        """Sum of the greatest impacts in each ``low .. high - 1`` (none empty), and the place of the greatest of all."""
        level = np.frexp(high - low)[1] - 1
        best = np.maximum(self.table[level, low], self.table[level, high - (1 << level)])
        term = int(best.argmax())
        at = low[term] + int((self.table[0, low[term] : high[term]] == best[term]).argmax())
        return int((best >> _TIE_BITS).sum()), int(at)

    def search(self, terms: np.ndarray, best: "Best") -> None:
        """Offer ``best`` every document that could be among the best for ``terms``."""
        low, high = np.searchsorted(self.keys, [terms * self.size, (terms + 1) * self.size])
        waiting: list = []

        def wait(start: int, end: int, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
            some = high > low
            if some.any():
                terms, low, high = terms[some], low[some], high[some]
                bound, at = self.bound(low, high)
                if best.may_take(bound, self.ids[start]):
                    heapq.heappush(waiting, (-bound, start, end, terms, low, high, at))

        wait(0, self.size, terms, low, high)
        while waiting:
            bound, start, end, terms, low, high, at = heapq.heappop(waiting)
            if not best.may_take(-bound, self.ids[start]):
                continue
            if end - start <= WHOLE_INTERVAL:
                places = ranges(low, high - low)
                scores = np.bincount(self.keys[places] % self.size - start, self.impacts[places], end - start).astype(np.int64)
                best.offer(scores, self.ids[start:end])
                continue
            split = int(self.keys[at] % self.size)
            place = np.searchsorted(self.keys, terms * self.size + split)
            held = (place < high) & (self.keys[np.minimum(place, len(self.keys) - 1)] == terms * self.size + split)
            best.offer(self.impacts[place[held]].sum(keepdims=True), self.ids[split : split + 1])
            wait(start, split, terms, low, place)
            wait(split + 1, end, terms, place + held, high)


class Best:
    """The best ``size`` documents so far: greatest score first, then smallest id."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def may_take(self, score: int, least_id: int) -> bool:
        """Whether a document with at most this score and at least this id can still get in."""
        if len(self.ids) < self.size:
            return score > 0
        return score > self.scores[-1] or (score == self.scores[-1] and least_id <= self.ids[-1])

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores > 0 if len(self.ids) < self.size else scores >= self.scores[-1]
        if good.any():
            scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
            order = np.lexsort([ids, -scores])[: self.size]
            self.scores, self.ids = scores[order], ids[order]


def query_blocks(queries: DataFrame) -> Iterator[tuple[list, list[np.ndarray], pa.Array]]:
    """Queries (item_id, text) in blocks: their ids, the terms of each, and the names of all terms.

    Rows that share an id are one query. Only one block is in the driver at a time.
    """

    def block(rows: list) -> tuple[list, list[np.ndarray], pa.Array]:
        text = next(text_blocks(pa.array([r["text"] for r in rows], pa.large_string()), 1 << 62))
        found = block_terms(text, LETTERS_AND_DIGITS)
        bounds = np.searchsorted(found.texts, np.arange(len(rows) + 1))
        return [r["item_id"] for r in rows], [found.terms[a:b] for a, b in zip(bounds, bounds[1:])], found.names

    texts = queries.groupBy("item_id").agg(F.array_join(F.collect_set("text"), " ").alias("text"))
    rows, size = [], 0
    for row in texts.toLocalIterator():
        rows.append(row)
        size += len(row["text"])
        if size >= QUERY_BLOCK:
            yield block(rows)
            rows, size = [], 0
    if rows:
        yield block(rows)


def matches(docs: DataFrame, names: pa.Array) -> DataFrame:
    """Per document: its number of terms, and those of ``names`` it holds with their occurrences."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                found = block_terms(block, LETTERS_AND_DIGITS)
                number = pc.fill_null(pc.index_in(found.names, names), -1).to_numpy()[found.terms]
                asked = number >= 0
                bounds = pa.array(np.searchsorted(found.texts[asked], np.arange(len(block) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first, len(block)),
                     pa.array(np.bincount(found.texts, found.counts, len(block)).astype(np.int64)),
                     pa.ListArray.from_arrays(bounds, pa.array(number[asked], pa.int32())),
                     pa.ListArray.from_arrays(bounds, pa.array(found.counts[asked], pa.int32()))],
                    ["doc_id", "size", "terms", "counts"],
                )

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    return rows.mapInArrow(find, "doc_id long, size long, terms array<int>, counts array<int>")


def best_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of letters and digits, A-Z as a-z. A term weighs more the fewer documents hold it, and counts
    more the more often it occurs in a short document. Scores are whole numbers, so ranks do not depend on the order of
    summing; ties go to the smaller id, a null id first. Texts without terms match nothing, repeated rows are ranked one by one, and other columns are
    ignored. A query without matches has no rows.
    """
    found = None
    for ids, asked, names in query_blocks(queries):
        part = _search_block(stored(matches(docs, names), "matches"), ids, asked, len(names), best)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return found


def _search_block(held: DataFrame, ids: list, asked: list[np.ndarray], names: int, best: int) -> DataFrame:
    totals = held.agg(F.count_if(F.col("size") > 0).alias("documents"), F.sum("size").alias("terms")).first()
    documents, all_terms = totals["documents"], totals["terms"] or 1
    weights = np.zeros(names, np.int64)
    for row in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["count"] + 1)))

    def segment(batch: pa.RecordBatch) -> Segment:
        batch = batch.take(pc.sort_indices(batch["doc_id"]))
        terms, counts = batch["terms"].flatten().to_numpy().astype(np.int64), batch["counts"].flatten().to_numpy().astype(np.int64)
        document = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["terms"]).to_numpy())
        length = 50 + 50 * batch["size"].to_numpy() * documents // all_terms
        impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * length[document]))
        return Segment(batch["doc_id"].to_numpy(), document, terms, impacts)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = [Best(best) for _ in ids]
        for batch in batches:
            for start in range(0, len(batch), SEGMENT_DOCUMENTS):
                part = segment(batch.slice(start, SEGMENT_DOCUMENTS))
                for terms, result in zip(asked, results):
                    part.search(terms, result)
        items = np.repeat(np.arange(len(ids)), [len(r.ids) for r in results])
        if len(items):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()).take(pa.array(items)), pa.array(np.concatenate([r.ids for r in results])),
                 pa.array(np.concatenate([r.scores for r in results]))],
                ["item_id", "doc_id", "score"],
            )

    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id"))
    ranked = held.mapInArrow(search, "item_id long, doc_id long, score long").withColumn("rank", rank).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return best_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
