"""Removing passages that repeat across documents, by sliding spans of sentences.

The shortest run of enough words from each sentence on, and up to each
sentence, is hashed, and the hashes meet in one global aggregation. All
sentences that a repeated run covers go, except where it stands first. A
comma, semicolon or colon ends a sentence too, as a passage often begins or
stops within a long one. Long stretches without any mark are cut at words
that their neighbourhood alone decides, so copies are cut alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.cuts import text_key, texts_and_ranges, with_ranges, without
from tradelens.llm.repeats import maybe_repeated, repeated_keys
from tradelens.llm.textbytes import constants, mix, signed, text_blocks

SPAN = "doc_id long, text_key long, start int, end int, span long"
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?,;:")] = True
#: Of so many words in a row without a mark, one at least ends a sentence.
NEAR = 8


def _least_nearby(words: np.ndarray) -> np.ndarray:
    """Whether each word has the smallest hash of some :data:`NEAR` words in a row."""
    padded = np.pad(words, NEAR - 1, constant_values=np.iinfo(np.uint64).max)
    least = np.lib.stride_tricks.sliding_window_view(padded, NEAR).min(1)
    return np.lib.stride_tricks.sliding_window_view(least, NEAR).max(1) == words


def _spans(least_words: int, repeated: np.ndarray | None = None):
    """The spans of all texts; with ``repeated``, those that pass this filter."""
    step = int(constants(1, 8)[0]) | 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                starts, ends, first = block.words()
                if not len(starts):
                    continue
                words = block.hashes(block.prefix(fold=True), starts, ends)
                lines = np.append(0, np.cumsum(block.data == 10))
                following = np.append(starts[1:], len(block.data))
                # A sentence ends with its mark, at a line's end, or with the text.
                last = _STOPS[block.data[ends - 1]] | (lines[following] > lines[ends])
                last[first[1:][np.diff(first) > 0] - 1] = True
                sizes = np.diff(np.flatnonzero(last), prepend=-1)
                last |= np.repeat(sizes > least_words, sizes) & _least_nearby(words)
                stop = np.flatnonzero(last) + 1
                begin = np.append(0, stop[:-1])
                text = np.searchsorted(first, begin, "right") - 1
                # From each sentence on, and up to each, as many as the words need.
                each = np.arange(len(stop))
                since = np.append(each, np.searchsorted(begin, stop - least_words, "right") - 1)
                to = np.append(np.searchsorted(stop, begin + least_words), each)
                fits = (since >= 0) & (to < len(stop))
                since, to = since[fits], to[fits]
                since, to = np.divmod(np.unique((since * len(stop) + to)[text[since] == text[to]]), len(stop))
                begin, text, stop = begin[since], text[since], stop[to]
                power = np.cumprod(np.append(np.uint64(1), np.full(len(words), step, np.uint64)))
                back = np.cumprod(np.append(np.uint64(1), np.full(len(words), pow(step, -1, 1 << 64), np.uint64)))
                total = np.append(np.uint64(0), np.cumsum(words * power[:-1]))
                hashes = mix((total[stop] - total[begin]) * back[begin] + (stop - begin).astype(np.uint64))
                if repeated is not None:
                    kept = maybe_repeated(repeated, signed(hashes))
                    begin, text, stop, hashes = begin[kept], text[kept], stop[kept], hashes[kept]
                # The white space after a span goes with it.
                until = np.minimum(np.append(starts, len(block.data))[stop], block.bounds[text + 1])
                rows = pa.array(text + block.first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(rows),
                        batch.column("text_key").take(rows),
                        pa.array((starts[begin] - block.bounds[text]).astype(np.int32)),
                        pa.array((until - block.bounds[text]).astype(np.int32)),
                        pa.array(signed(hashes)),
                    ],
                    ["doc_id", "text_key", "start", "end", "span"],
                )

    return read


def repeated_sentence_spans(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """(doc_id, text_key, start, end) of each span that stands earlier in the corpus, in bytes of its text.

    A span has as many sentences as it takes to have ``least_words`` words,
    and one is enough if it has them. Letter case A-Z and white space do not matter. Earlier means a
    smaller doc_id (null first), or an earlier place in the same text. Rows
    that repeat id and text count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    repeated = repeated_keys(texts.mapInArrow(_spans(least_words), SPAN).select(F.col("span").alias("key")))
    spans = texts.mapInArrow(_spans(least_words, repeated), SPAN)
    place = F.struct("doc_id", "text_key", "start")
    repeated = spans.groupBy("span").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).where("n > 1")
    return spans.join(repeated, "span").where(~place.eqNullSafe(F.col("first"))).select("doc_id", "text_key", "start", "end")


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(without(text, ranges), int((ranges[:, 1] - ranges[:, 0]).sum()), len(ranges)) for text, ranges in texts_and_ranges(batch)]
        texts, removed, spans = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc", "n_removed", "n_spans", "kept_text"],
        )


def remove_repeated_sentences(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_removed (bytes), n_spans (removed stretches) and the text that stays.

    A null text counts as empty; further columns are ignored. See
    :func:`repeated_sentence_spans` for what repeats.
    """
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = with_ranges(plain, repeated_sentence_spans(plain, least_words)).withColumn("doc", F.col("doc.doc_id"))
    return rows.mapInArrow(_clean, "doc long, n_removed long, n_spans long, kept_text string").select(
        F.col("doc").alias("doc_id"), "n_removed", "n_spans", F.col("kept_text").alias("text")
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that stand in an earlier one."""
    return remove_repeated_sentences(spark.read.parquet(f"{root}/documents.parquet"))
