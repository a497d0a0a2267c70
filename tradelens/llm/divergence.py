"""How far the sources of each language differ in their words.

Every source of a language is a group with a count per term. Counts become smoothed
shares of a billion, and two groups differ by the sum over all terms of
``(p - q)^2 / (p + q)``, in whole numbers, so results do not depend on the order of summing.

Most terms are rare, so a group is kept as a sparse list of (term id, count),
sorted by id. For each unordered pair of groups the two lists are merged by
galloping: the shorter one's ids are searched in the longer one. Terms of
both, of one, and of neither are priced apart; the last need no list at all.
Lists are cut into ranges of terms, so a large vocabulary is shared out over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import stored
from tradelens.llm.terms import LETTERS, block_terms
from tradelens.llm.textbytes import text_blocks

SCALE = 1_000_000_000
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
ENTRIES_PER_RANGE = 50_000
_BLOCK_BYTES = 1 << 23


def _group_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, group and term: occurrences and documents. Each group also gets one row with an empty term."""
    for batch in batches:
        keys = pa.StructArray.from_arrays([batch["lang"], batch["source"]], ["lang", "source"]).to_pylist()
        number = {}
        of_row = np.array([number.setdefault((k["lang"], k["source"]), len(number)) for k in keys], np.int64)
        groups = list(number)
        for block in text_blocks(batch["text"], _BLOCK_BYTES):
            found = block_terms(block, LETTERS)
            here = of_row[block.first : block.first + len(block)]
            size = len(found.names) + 1
            pairs, place, docs = np.unique(here[found.texts] * size + found.terms, return_inverse=True, return_counts=True)
            counts = np.bincount(place, found.counts, len(pairs)).astype(np.int64)
            present = np.unique(here)
            group = np.concatenate([pairs // size, present])
            names = pa.concat_arrays([found.names.take(pa.array(pairs % size)), pa.array([""] * len(present), pa.string())])
            none = np.zeros(len(present), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([g[0] for g in groups]).take(pa.array(group)), pa.array([g[1] for g in groups]).take(pa.array(group)), names,
                 pa.array(np.append(counts, none)), pa.array(np.append(docs, none))],
                ["lang", "source", "term", "count", "docs"],
            )


def term_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Per group and kept term: its count there and in the whole language, and a term id.

    A language keeps the terms that at least ``least_documents`` of its documents
    hold. Every group also has one row with an empty term and no count.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = texts.mapInArrow(_group_terms, "lang string, source string, term string, count long, docs long")
    groups = counts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    # Rows are numbered after the shuffle, so the smallest number of a term is its own whatever task is repeated.
    numbered = groups.repartition("lang", "term").withColumn("row", F.monotonically_increasing_id())
    return numbered.select(
        "lang", "source", "term", "count", "row",
        F.sum("docs").over(of_term).alias("lang_docs"),
        F.sum("count").over(of_term).alias("lang_count"),
        F.min("row").over(of_term).alias("term_id"),
    ).where((F.col("term") == "") | (F.col("lang_docs") >= least_documents)).select(
        "lang", "source", "term", "term_id", "count", "lang_count", (F.col("row") == F.col("term_id")).alias("is_first")
    )


def share(count: np.ndarray, total: int, terms: int) -> np.ndarray:
    """``1 + floor(SCALE * (count + 2) / (total + 2 * terms))``, by long division so that large counts stay exact."""
    whole = total + 2 * terms
    quotient, rest = np.divmod(np.asarray(count, np.int64) + 2, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        quotient = quotient * 1000 + digits
    return quotient + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``floor((p - q)^2 / (p + q))`` in whole numbers."""
    return (p - q) ** 2 // (p + q)


def merge_pair(ids_a: np.ndarray, p: np.ndarray, p_none: int, ids_b: np.ndarray, q: np.ndarray, q_none: int) -> tuple[int, int]:
    """Difference over the terms that either list holds, and how many those are."""
    if len(ids_a) > len(ids_b):
        ids_a, p, p_none, ids_b, q, q_none = ids_b, q, q_none, ids_a, p, p_none
    place = np.searchsorted(ids_b, ids_a)
    found = np.zeros(len(ids_a), bool)
    inside = place < len(ids_b)
    found[inside] = ids_b[place[inside]] == ids_a[inside]
    only_b = np.ones(len(ids_b), bool)
    only_b[place[found]] = False
    value = difference(p[found], q[place[found]]).sum() + difference(p[~found], q_none).sum() + difference(q[only_b], p_none).sum()
    return int(value), len(ids_b) + int((~found).sum())


def _merge_range(table: pa.Table) -> pa.Table:
    """All pairs of sources over one range of a language's terms; every source has a row, if only without a term."""
    sources = table["source"].combine_chunks().dictionary_encode()
    order = np.lexsort([table["term_id"].to_numpy(), sources.indices.to_numpy()])
    ids, counts = table["term_id"].to_numpy()[order], table["count"].to_numpy()[order]
    bounds = np.searchsorted(sources.indices.to_numpy()[order], np.arange(len(sources.dictionary) + 1))
    lists = {}
    for source, low, high in zip(sources.dictionary.to_pylist(), bounds, bounds[1:]):
        total, terms = table["total"][int(order[low])].as_py(), table["terms"][int(order[low])].as_py()
        held = slice(low + int(np.searchsorted(ids[low:high], 0)), high)
        lists[source] = ids[held], share(counts[held], total, terms), int(share(0, total, terms))
    rows = [(table["lang"][0].as_py(), a, b, *merge_pair(*lists[a], *lists[b])) for a, b in combinations(sorted(lists), 2)]
    types = {"lang": pa.string(), "source": pa.string(), "other": pa.string(), "value": pa.int64(), "held": pa.int64()}
    return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(types.items())})


def _share(count: str, total: str) -> Column:
    """:func:`share` as a column, of ``terms`` terms."""
    return F.expr(f"1 + CAST({count} + 2 AS DECIMAL(20, 0)) * CAST({SCALE} AS DECIMAL(10, 0)) div ({total} + 2 * terms)")


def _difference(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _pair_values(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Difference of every two sources of a language, once from either side."""
    ranges = F.ceil(F.col("entries") / F.lit(ENTRIES_PER_RANGE)).cast("int")
    sized = groups.select("lang", "source", "total", "terms", F.greatest(ranges, F.lit(1)).alias("ranges"))
    entries = counts.where("term != ''").select("lang", "source", "term_id", "count").join(sized, ["lang", "source"])
    entries = entries.withColumn("range", F.pmod(F.xxhash64("term_id"), "ranges").cast("int"))
    empty = sized.select("*", F.lit(-1).cast("long").alias("term_id"), F.lit(0).cast("long").alias("count"),
                         F.explode(F.sequence(F.lit(0), F.col("ranges") - 1)).alias("range"))
    merged = entries.unionByName(empty).groupBy("lang", "range").applyInArrow(
        _merge_range, "lang string, source string, other string, value long, held long"
    )
    sums = merged.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"), F.sum("held").alias("held"))
    none = groups.select("lang", "source", "terms", F.when(F.col("terms") > 0, _share("0", "total")).alias("p"))
    other = none.select("lang", F.col("source").alias("other"), F.col("p").alias("q"))
    value = F.col("value") + (F.col("terms") - F.col("held")) * _difference("p", "q")
    priced = sums.join(none, ["lang", "source"]).join(other, ["lang", "other"]).select(
        "lang", "source", "other", F.when(F.col("terms") > 0, value).otherwise(F.lit(0)).alias("value")
    )
    sides = [F.struct(F.col(a).alias("source"), F.col(b).alias("item")) for a, b in (("source", "other"), ("other", "source"))]
    return priced.select("lang", F.explode(F.array(*sides)).alias("side"), "value").select("lang", "side.*", "value")


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Audit of ``docs`` (text, lang, source): how far each source is from the others, and which terms set it apart.

    Part ``pair`` lists, for each source of each language, all others by difference. Part ``term``
    lists the ``top_terms`` terms that the source uses more than its language does, by their part in that
    difference. Ties go to the smaller item. Nulls count as empty texts and names, repeated rows count again, and a source
    without a term is compared like any other. Other columns are ignored.
    """
    counts = stored(term_counts(docs, least_documents), "term-counts")
    of_lang = Window.partitionBy("lang")
    groups = counts.groupBy("lang", "source").agg(
        F.sum("count").alias("total"), F.count_if(F.expr("is_first AND term != ''")).alias("first"), F.count(F.lit(1)).alias("held")
    )
    groups = stored(groups.select(
        "lang", "source", "total", F.sum("total").over(of_lang).alias("lang_total"),
        F.sum("first").over(of_lang).alias("terms"), F.sum("held").over(of_lang).alias("entries"),
    ), "groups")
    pairs = _pair_values(counts, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    used = counts.where("term != '' AND count > 0").join(groups, ["lang", "source"])
    used = used.withColumn("p", _share("count", "total")).withColumn("q", _share("lang_count", "lang_total")).where("p > q")
    terms = used.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference("p", "q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(terms.select("*", rank).where(F.col("rank") <= top_terms))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the sources of each language, and the terms behind them."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
