"""Removing long repeated substrings, by longest-previous-factor arrays.

A suffix array of a whole corpus fits on no machine, so texts are first cut
by content. Of all short pieces within ``length`` bytes, the one with the
smallest hash is their anchor. Equal strings have equal anchors, so only
stretches whose anchor occurs again can hold a repeated string. Each distinct
stretch around such an anchor goes to the task of that anchor, which sorts
its suffixes and reads earlier and later matches from the order.

Stretches that repeat as a whole are told by their hash. An anchor with very
many different stretches is not given to one task: its stretches are cut anew
by longer pieces, at last as long as the strings themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.cuts import text_key, texts_and_ranges, with_ranges, without
from tradelens.llm.storage import stored
from tradelens.llm.suffixes import previous_factors
from tradelens.llm.textbytes import TextBlock, mix, ranges, signed, text_blocks

CROWD = 256
GROUP_BYTES = 1 << 20
STRETCH = "doc_id long, text_key long, offset int, start int, n int, anchor long, content long"
TEXT = ["doc_id", "text_key", "offset"]
RANGE = "doc_id long, text_key long, start int, end int"


def _anchored(block: TextBlock, length: int, piece: int) -> tuple[np.ndarray, ...]:
    """Maximal runs of string starts with the same anchor: text, first start, number of starts, hashes of anchor and content."""
    sizes = np.maximum(np.diff(block.bounds) - length + 1, 0)
    starts = ranges(block.bounds[:-1], sizes)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    prefix = block.prefix()
    at = np.arange(len(block.data) - piece + 1)
    place = np.uint64((1 << int(len(block.data)).bit_length()) - 1)
    least = block.hashes(prefix, at, at + piece) & ~place | at.astype(np.uint64)
    width, window = 1, length - piece + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (window - width)], least[window - width :])
    anchor = (least[starts] & place).astype(np.int64)
    first = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(starts) != 1)))
    n = np.diff(np.append(first, len(starts)))
    begin, anchor = starts[first], anchor[first]
    text = np.searchsorted(block.bounds, begin, "right") - 1
    return text, begin, n, block.hashes(prefix, anchor, anchor + piece), block.hashes(prefix, begin, begin + n + length - 1)


def _stretches(length: int, piece: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                text, begin, n, anchor, content = _anchored(block, length, piece)
                if len(text):
                    rows = pa.array(text + block.first)
                    start = (begin - block.bounds[text]).astype(np.int32)
                    columns = [start, n.astype(np.int32), signed(anchor), signed(content)]
                    yield pa.RecordBatch.from_arrays(
                        [*[batch.column(c).take(rows) for c in TEXT], *map(pa.array, columns)],
                        [*TEXT, "start", "n", "anchor", "content"],
                    )

    return read


def _contexts(length: int):
    """The bytes of every wanted stretch, as a text of its own."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("wanted")
            rows = wanted.flatten()
            of = np.repeat(np.arange(len(batch)), wanted.value_lengths().to_numpy())
            texts = [t.as_py() for t in batch.column("text").cast(pa.large_binary())]
            start, n = rows.field("start").to_numpy(), rows.field("n").to_numpy()
            cut = [texts[i][s : s + k + length - 1] for i, s, k in zip(of, start, n)]
            offset = batch.column("offset").to_numpy()[of] + start
            of = pa.array(of)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(of), batch.column("text_key").take(of), pa.array(offset), *[rows.field(c) for c in ("n", "anchor", "crowd")], pa.array(cut, pa.binary())],
                [*TEXT, "n", "anchor", "crowd", "text"],
            )

    return read


def _matches(length: int, keep_first: bool):
    """Repeated strings within one group of anchors, as byte ranges."""

    def match(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("text_key", "ascending"), ("offset", "ascending")])
        data = np.frombuffer(b"".join(group.column("text").to_pylist()), np.uint8)
        n, start = group.column("n").to_numpy().astype(np.int64), group.column("offset").to_numpy()
        begin = np.cumsum(np.append(0, n[:-1] + length - 1))
        factors = previous_factors(data, ranges(begin, n), length)
        found = factors[:, 0] if keep_first else factors.max(1)
        hit = found >= length
        of = np.repeat(np.arange(len(n)), n)[hit]
        at = ranges(start.astype(np.int64), n)[hit]
        first = np.append(True, (np.diff(at) != 1) | (np.diff(of) != 0)) if len(at) else np.zeros(0, bool)
        last = np.append(first[1:], True) if len(at) else first
        rows = pa.array(of[first])
        return pa.table(
            {
                "doc_id": group.column("doc_id").take(rows),
                "text_key": group.column("text_key").take(rows),
                "start": at[first].astype(np.int32),
                "end": (at[last] + length).astype(np.int32),
            }
        )

    return match


def _repeated(texts: DataFrame, length: int, keep_first: bool, pieces: tuple[int, ...]) -> DataFrame:
    """Ranges of repeated strings among ``texts`` (doc_id, text_key, offset in the document, text)."""
    runs = texts.mapInArrow(_stretches(length, pieces[0]), STRETCH)
    shared = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n_anchor"), (F.min("content") != F.max("content")).alias("mixed")).where("n_anchor > 1")
    again = stored(runs.join(shared.drop("n_anchor"), "anchor"), "stretches")

    # Stretches that repeat from end to end.
    place = F.struct("doc_id", "text_key", "offset", "start")
    kinds = again.groupBy("anchor", "content", "mixed").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "text_key", "offset", "start", "n")).alias("first"))
    kinds = stored(kinds, "contents")
    whole = again.join(kinds.where("copies > 1").select("anchor", "content", "first"), ["anchor", "content"])
    if keep_first:
        whole = whole.where(~place.eqNullSafe(F.struct(*[f"first.{c}" for c in (*TEXT, "start")])))
    begin = F.col("offset") + F.col("start")
    found = whole.select("doc_id", "text_key", begin.alias("start"), (begin + F.col("n") + (length - 1)).alias("end"))

    # One stretch of each content, where an anchor has several.
    mixed = kinds.where("mixed")
    crowds = mixed.groupBy("anchor").agg((F.count(F.lit(1)) > CROWD).alias("crowd"))
    wanted = mixed.join(crowds, "anchor").groupBy(*[F.col(f"first.{c}").alias(f"of_{c}") for c in TEXT]).agg(
        F.collect_list(F.struct("first.start", "first.n", "anchor", "crowd")).alias("wanted")
    )
    same = F.col("doc_id").eqNullSafe(F.col("of_doc_id")) & (F.col("text_key") == F.col("of_text_key")) & (F.col("offset") == F.col("of_offset"))
    once = texts.join(wanted, same).select(*TEXT, "text", "wanted")
    cut = once.mapInArrow(_contexts(length), "doc_id long, text_key long, offset int, n int, anchor long, crowd boolean, text binary")
    contexts = stored(cut.dropDuplicates(TEXT), "contexts")
    sizes = {r.crowd: r.size for r in contexts.groupBy("crowd").agg(F.sum(F.length("text")).alias("size")).collect()}
    if False in sizes:
        part = F.pmod(F.xxhash64("anchor"), F.lit(sizes[False] // GROUP_BYTES + 1))
        found = found.union(contexts.where("not crowd").groupBy(part.alias("part")).applyInArrow(_matches(length, keep_first), RANGE))
    if True in sizes:
        found = found.union(_repeated(contexts.where("crowd").select(*TEXT, "text"), length, keep_first, pieces[1:]))
    return found


def repeated_ranges(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """(doc_id, text_key, start, end) of the bytes covered by a string of ``length`` bytes that starts elsewhere too.

    With ``keep_first``, only later copies count: those in a document with a
    larger doc_id (null first), or further on in the same text. Otherwise all
    copies do. Rows that repeat both id and text are one document for the
    choice of the first copy. Ranges may overlap. Texts shorter than
    ``length``, null ones included, have none. ``length`` is 20 or more.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), F.lit(0).alias("offset"), "text")
    return _repeated(texts, length, keep_first, (length * 2 // 5, length * 4 // 5, length))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (len(text), int((cut[:, 1] - cut[:, 0]).sum()), len(cut), hashlib.sha256(without(text, cut)).hexdigest())
            for text, cut in texts_and_ranges(batch)
        ]
        columns = list(zip(*rows)) or [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), *[pa.array(c, t) for c, t in zip(columns, kinds)]], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        )


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without any string of 200 bytes that also starts elsewhere."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    rows = with_ranges(docs, repeated_ranges(docs, keep_first=False)).withColumn("doc", F.col("doc.doc_id"))
    return rows.mapInArrow(_digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
