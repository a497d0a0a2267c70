"""Removing byte ranges from texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGES = "array<struct<start: int, end: int>>"


def text_key() -> Column:
    """Tells rows with the same id but other texts apart."""
    return F.xxhash64("text")


def with_ranges(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Every row of ``docs`` as (doc, text, ranges); ``found`` has doc_id, text_key, start and end."""
    ranges = found.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"))).alias("ranges"))
    rows = docs.select(F.struct("*").alias("doc"), "text", F.col("doc_id").alias("row_id"), text_key().alias("row_key"))
    same = F.col("row_id").eqNullSafe(F.col("doc_id")) & (F.col("row_key") == F.col("text_key"))
    return rows.join(ranges, same, "left").select("doc", "text", "ranges")


def merged(ranges: np.ndarray) -> np.ndarray:
    """Ranges (rows of start, end) joined where they overlap or touch."""
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    reach = np.maximum.accumulate(ranges[:, 1])
    first = np.append(True, ranges[1:, 0] > reach[:-1])
    return np.stack([ranges[first, 0], reach[np.append(first[1:], True)]], 1)


def texts_and_ranges(batch: pa.RecordBatch) -> Iterator[tuple[bytes, np.ndarray]]:
    """The UTF-8 text of each row of :func:`with_ranges` and its merged ranges; null counts as empty."""
    lists = batch.column("ranges")
    pairs = lists.flatten()
    pairs = np.stack([pairs.field("start").to_numpy(), pairs.field("end").to_numpy()], 1).astype(np.int64) if len(pairs) else np.zeros((0, 2), np.int64)
    at = 0
    for text, n in zip(batch.column("text").cast(pa.large_binary()), lists.value_lengths().fill_null(0).to_pylist()):
        own, at = pairs[at : at + n], at + n
        yield text.as_py() or b"", merged(own) if n else own


def without(text: bytes, ranges: np.ndarray) -> bytes:
    """``text`` without the merged ``ranges``."""
    at, kept = 0, []
    for start, end in ranges.tolist():
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]])
