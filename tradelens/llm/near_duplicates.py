"""Near-duplicates by min-max hashing of word shingles.

Each text becomes a signature: under every permutation of the shingle hashes
both the smallest and the largest value are kept, so a signature needs half
as many permutations as it has values. Bands of the signature put similar
sets into common buckets. Links are confirmed on the full shingle sets.

Sets that are equal are one class from the start, so exact copies cost
nothing. A bucket never emits all its pairs: members are compared with a few
of them first. Where a bucket still spans several components, these are
compared with each other in cells of bounded size. Signatures rule most unlike pairs out before full sets are read.

What large buckets leave apart is then searched without chance. Put in one
order, the rarest shingles first, two similar sets must have a common shingle
near the front of both, so only classes with such a shingle are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.components import connected_components
from tradelens.llm.repeats import maybe_repeated, repeated_keys
from tradelens.llm.storage import stored
from tradelens.llm.textbytes import TextBlock, constants, mix, signed, text_blocks

BAND_ROWS = 4
HEADS = 2
CELL = 16
SLOTS = 1 << 20
BLOCK = 1024
KEPT_BITS = 4
PER_WORD = 64 // KEPT_BITS
MEMBER = "class binary, sketch struct<n_shingles: long, bits: array<long>>, row struct<doc_id: long, text_key: long>, bucket long"
SKETCH = "doc_id long, text_key long, n_shingles long, class binary, bands array<long>, bits array<long>"


def shingle_sets(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` consecutive words of each text, one text after the other, and where each begins.

    A-Z count as a-z. A text with fewer words is one shingle, one without words has none.
    """
    starts, ends, first = block.words()
    words = block.hashes(block.prefix(fold=True), starts, ends)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    steps = constants(size, 2)
    runs = sum((padded[i : i + len(words)] * steps[i] for i in range(size)), np.zeros(len(words), np.uint64))
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            sets.append(np.unique(mix(runs[a : b - size + 1])))
        elif b > a:
            sets.append(mix((words[a:b] * steps[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(words[:0])
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _classes(sets: np.ndarray, begins: np.ndarray) -> list[bytes]:
    """A 16-byte name of each set that is not empty."""
    halves = [np.add.reduceat(mix(sets ^ c), begins) for c in constants(2, 3)]
    return [bytes(x) for x in np.ascontiguousarray(np.stack(halves, 1)).view("V16").ravel()]


def _bits(values: np.ndarray) -> np.ndarray:
    """A few bits of each value in a row, packed into words."""
    few = np.zeros((len(values), -(-values.shape[1] // PER_WORD) * PER_WORD), np.uint64)
    few[:, : values.shape[1]] = values >> np.uint64(64 - KEPT_BITS)
    return (few.reshape(len(values), -1, PER_WORD) << np.arange(0, 64, KEPT_BITS, dtype=np.uint64)).sum(2)


def _sketches(size: int, bands: int):
    turns = constants(bands * BAND_ROWS // 2, 4) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                sets, bounds = shingle_sets(block, size)
                n = np.diff(bounds)
                some = np.flatnonzero(n)
                names, keys, bits = [None] * len(n), [None] * len(n), [None] * len(n)
                if len(some):
                    begins = bounds[some]
                    for i, name in zip(some, _classes(sets, begins)):
                        names[i] = name
                    extremes = []
                    for turn in turns:
                        turned = sets * turn
                        extremes += [np.minimum.reduceat(turned, begins), np.maximum.reduceat(turned, begins)]
                    values = mix(np.stack(extremes, 1))
                    banded = values.reshape(len(some), bands, BAND_ROWS)
                    found = mix((banded * constants(BAND_ROWS, 5)).sum(2) + np.arange(bands, dtype=np.uint64))
                    for i, row, few in zip(some, signed(found), signed(_bits(values))):
                        keys[i], bits[i] = row, few
                rows = slice(block.first, block.first + len(block))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], batch.column("text_key")[rows], pa.array(n, pa.int64()), pa.array(names, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                    ["doc_id", "text_key", "n_shingles", "class", "bands", "bits"],
                )

    return sketch


def _shared_buckets(shared: np.ndarray):
    """A row for each bucket of a class that may hold another class."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = batch.column("bands")
            buckets = bands.flatten().to_numpy()
            kept = np.flatnonzero(maybe_repeated(shared, buckets))
            rows = pa.array(np.repeat(np.arange(len(batch)), bands.value_lengths().to_numpy())[kept])
            names = ["class", "sketch", "row"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name).take(rows) for name in names), pa.array(buckets[kept])], [*names, "bucket"])

    return read


def _full_sets(size: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                sets, bounds = shingle_sets(block, size)
                some = np.flatnonzero(np.diff(bounds))
                if len(some):
                    lists = pa.ListArray.from_arrays(pa.array(np.append(bounds[some], bounds[-1]), pa.int32()), pa.array(signed(sets)))
                    yield pa.RecordBatch.from_arrays([pa.array(_classes(sets, bounds[some]), pa.binary()), lists], ["class", "shingles"])

    return read


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The rows of ``pairs`` whose classes a and b have shingle sets that reach the threshold."""
    side = lambda name: sets.select(F.col("class").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return both.where(100 * common >= round(100 * threshold) * union).select(pairs.columns)


def _similar(a: str, b: str, threshold: float, bands: int) -> Column:
    """Whether two sets may reach the threshold, by their sketches (n_shingles, bits).

    Exact for the sizes. The signatures may differ by five standard deviations
    more than those of sets at the threshold, which loses less than one such pair in a million.
    """
    values = bands * BAND_ROWS
    spread = (values * (1 - threshold) * (threshold + 1 / KEPT_BITS)) ** 0.5 / 2
    most = KEPT_BITS * (values * (1 - threshold) / 2 + 5 * spread)
    words = range(-(-values // PER_WORD))
    differing = reduce(Column.__add__, [F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in words])
    sizes = [f"{a}.n_shingles", f"{b}.n_shingles"]
    return (100 * F.least(*sizes) >= round(100 * threshold) * F.greatest(*sizes)) & (differing <= most)


def _with_heads(members: DataFrame, threshold: float, bands: int) -> DataFrame:
    """Pairs (a, b) of each member of a bucket with the bucket's heads.

    Heads come first in one of a few orders that all buckets share, so buckets with common members mostly have common heads.
    """
    pairs = [
        members.where(_similar("sketch", f"{head}.sketch", threshold, bands)).select(F.least("class", f"{head}.class").alias("a"), F.greatest("class", f"{head}.class").alias("b"))
        for head in (f"head_{turn}" for turn in range(HEADS))
    ]
    return reduce(DataFrame.union, pairs).where("a != b").distinct()


def _open(members: DataFrame, component: DataFrame) -> DataFrame:
    """The members of buckets that span several components, each with its own."""
    placed = members.join(component, "class", "left").select("bucket", "n", "class", "sketch", F.coalesce("component", "class").alias("component"))
    split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return placed.join(split.select("bucket"), "bucket")


def _in_cells(members: DataFrame, component: DataFrame, threshold: float, bands: int) -> DataFrame:
    """Pairs (a, b) of classes that share a bucket and a cell but no component, with their components of_a and of_b."""
    cell = F.pmod(F.xxhash64("class", "bucket"), F.ceil(F.col("n") / CELL))
    celled = stored(_open(members, component).select("bucket", cell.alias("cell"), "class", "sketch", "component"), "cells")
    side = lambda name: celled.select("bucket", "cell", F.col("class").alias(name), F.col("component").alias(f"of_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    met = side("a").join(side("b"), ["bucket", "cell"]).where("a < b and of_a != of_b").where(_similar("sketch_a", "sketch_b", threshold, bands))
    return met.select("a", "b", "of_a", "of_b").distinct()


def _fronts(held: np.ndarray, percent: int):
    """The shingles of each set among which it shares one with every similar set, and how many stand from there on."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, keys, left = [], [], []
            for row, shingles in enumerate(batch.column("shingles")):
                values = shingles.values.to_numpy()
                n = held[values & (SLOTS - 1)]
                front = np.lexsort((values, n))[: len(values) - -(-percent * len(values) // 100) + 1]
                shared = np.flatnonzero(n[front] > 1)
                names.append(np.full(len(shared), row))
                keys.append(values[front[shared]])
                left.append(len(values) - shared)
            if names:
                columns = [batch.column("class").take(pa.array(np.concatenate(names))), pa.array(np.concatenate(keys)), pa.array(np.concatenate(left))]
                yield pa.RecordBatch.from_arrays(columns, ["class", "shingle", "left"])

    return read


def _by_rare_shingles(members: DataFrame, component: DataFrame, sets: DataFrame, threshold: float, bands: int) -> DataFrame:
    """Like :func:`_in_cells`, but every pair of the large buckets' classes that may reach the threshold.

    Shingles are ordered by how many sets hold them, counted in a table of fixed size. Any order finds all pairs; this one meets few others.
    """
    percent = round(100 * threshold)
    classes = stored(_open(members.where(F.col("n") > CELL), component).select("class", "sketch", "component").dropDuplicates(["class"]), "open")
    open_sets = stored(sets.join(classes.select("class"), "class", "left_semi"), "open-sets")
    slots = open_sets.select(F.explode("shingles").alias("shingle")).groupBy(F.col("shingle").bitwiseAND(SLOTS - 1).alias("slot")).count().toArrow()
    held = np.zeros(SLOTS, np.int64)
    held[slots.column("slot").to_numpy()] = slots.column("count").to_numpy()

    keys = stored(open_sets.mapInArrow(_fronts(held, percent), "class binary, shingle long, left long").join(classes, "class"), "fronts")
    # Most sets of a common key are often linked already. They need no comparison with each other.
    groups = keys.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"), F.min_by("component", F.xxhash64("class")).alias("main")
    )
    groups = groups.where("low != high").select("shingle", "main", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    keyed = keys.join(groups, "shingle")
    side = lambda name, block: keyed.select("shingle", "main", block.alias("block"), F.col("class").alias(name), F.col("component").alias(f"of_{name}"), F.col("left").alias(f"left_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    one = side("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("of_a != main")
    other = side("b", F.pmod(F.xxhash64("class"), F.col("blocks"))).withColumnRenamed("main", "main_b")
    common = (100 + percent) * F.least("left_a", "left_b") >= percent * (F.col("sketch_a.n_shingles") + F.col("sketch_b.n_shingles"))
    met = one.join(other, ["shingle", "block"]).where("of_a != of_b and (of_b = main_b or a < b)").where(common & _similar("sketch_a", "sketch_b", threshold, bands))
    return met.select("a", "b", "of_a", "of_b").distinct()


def near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8, bands: int = 24) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key, n_shingles, class and component_id.

    Two texts are linked when the Jaccard similarity of their sets of
    ``size``-word shingles is at least ``threshold`` (at most two decimals).
    ``component_id`` is the smallest doc_id that links lead to. Texts without
    words, null ones included, are linked with nothing. Rows without an id
    take part, but name a component only if none of its rows has an id. With
    24 bands of four values, a pair at similarity 0.8 misses every common
    bucket about three times in a million. All classes of a bucket that may
    be similar are compared until they are linked, however large it is.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    sketches = stored(keyed.mapInArrow(_sketches(size, bands), SKETCH), "sketches")
    named = sketches.where("class is not null")
    classes = named.groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.min(F.struct("doc_id", "text_key")).alias("row"), F.first("bands").alias("bands"), F.first(F.struct("n_shingles", "bits")).alias("sketch"))
    classes = stored(classes, "classes")

    filled = repeated_keys(classes.select(F.explode("bands").alias("key")))
    keys = classes.mapInArrow(_shared_buckets(filled), MEMBER)
    heads = [F.min_by(F.struct("class", "sketch"), F.xxhash64("class", F.lit(turn))).alias(f"head_{turn}") for turn in range(HEADS)]
    shared = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), *heads).where("n > 1")
    members = stored(keys.join(shared, "bucket"), "buckets")
    wanted = members.select(F.col("row.doc_id").alias("row_id"), F.col("row.text_key").alias("row_key")).distinct()
    texts = keyed.join(wanted, F.col("doc_id").eqNullSafe(F.col("row_id")) & (F.col("text_key") == F.col("row_key")), "left_semi")
    sets = texts.select("text").mapInArrow(_full_sets(size), "class binary, shingles array<long>")
    sets = stored(sets.dropDuplicates(["class"]), "shingles")

    component = connected_components(stored(_confirmed(_with_heads(members, threshold, bands), sets, threshold), "links")).withColumnRenamed("node", "class")
    for search in (
        lambda: _in_cells(members, component, threshold, bands),
        lambda: _by_rare_shingles(members, component, sets, threshold, bands),
    ):
        links = stored(_confirmed(search(), sets, threshold), "links")
        if links.isEmpty():
            continue
        joined = connected_components(links.select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))).withColumnRenamed("component", "joined")
        alone = classes.select("class").join(component, "class", "left").select("class", F.coalesce("component", "class").alias("component"))
        merged = alone.join(joined, F.col("component") == F.col("node"), "left").select("class", F.coalesce("joined", "component").alias("component"))
        component = stored(merged, "components")

    named_by = classes.join(component, "class", "left").select("class", "doc_id", F.coalesce("component", "class").alias("component"))
    smallest = named_by.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    label = stored(named_by.join(smallest, "component").select("class", "component_id"), "labels")
    return sketches.join(label, "class", "left").select(
        "doc_id", "text_key", "n_shingles", "class", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest doc_id; all columns kept.

    Rows without words stay. Rows that repeat both id and text count as one.
    """
    marked = near_duplicates(docs, size, threshold)
    kept = marked.where("class is null or doc_id <=> component_id").select("doc_id", "text_key").distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_key"))
    same = F.col("row_id").eqNullSafe(F.col("doc_id")) & (F.col("row_key") == F.col("text_key"))
    return rows.join(kept, same, "left_semi").select("doc.*")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: two-word shingles, similarity of 0.8 or more."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), size=2, threshold=0.8)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
