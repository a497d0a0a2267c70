"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated up to
``max_repeats`` times. A document's virtual finish time is the number of
tokens its source has served up to its end, divided by the source's weight.
Serving all queues in order of virtual time until the budget is spent gives
each source tokens in proportion to its weight. A source that runs dry leaves
its share to the others.

Texts never move for this: the queues hold ids and sizes only. Queues and
the global order are cut into cells by position, so that a source with a
third of all rows is summed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import stored

CELLS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Add ``weight`` to one row per source: the given weights in turn by code point, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add ``target``: the budget by weight, at most ``max_repeats`` times source_size, the excess shared anew.

    ``sources`` has one row per source with source_size and weight. Sources
    are filled in order of size by weight. A source is full if an equal
    virtual time for it and all later ones would overfill it.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    by_fill = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(0, Window.unboundedFollowing)
    level = (F.lit(float(budget)) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        sources.withColumn("_level", level)
        .withColumn("_level", F.max(F.when(F.col("_level") < cap / F.col("weight"), F.col("_level"))).over(Window.partitionBy()))
        .withColumn("target", F.least(cap, F.coalesce(F.col("_level") * F.col("weight"), cap)))
        .drop("_level")
    )


def _queues(documents: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Every document with ``served``: the tokens of its source up to its end, in shuffled order.

    A source's queue is cut into cells by the shuffled order. Sums of whole
    cells come first, then a running total inside each cell.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id", "size")
    shuffled = documents.withColumn("draw", draw).withColumn("cell", F.shiftright("draw", 52))
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = shuffled.groupBy("source", "cell").agg(F.sum("size").alias("cell_size")).select(
        F.col("source").alias("cell_source"), F.col("cell").alias("cell_no"), F.coalesce(F.sum("cell_size").over(earlier), F.lit(0)).alias("earlier")
    )
    within = Window.partitionBy("source", "cell").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    of_source = sources.select(F.col("source").alias("of_source"), "source_size", "weight")
    return (
        shuffled.withColumn("in_cell", F.sum("size").over(within))
        .join(cells, F.col("source").eqNullSafe(F.col("cell_source")) & (F.col("cell") == F.col("cell_no")))
        .join(of_source, F.col("source").eqNullSafe(F.col("of_source")))
        .select("doc_id", "source", "size", "draw", "source_size", "weight", (F.col("in_cell") + F.col("earlier")).alias("served"))
    )


def _closing_time(line: DataFrame, budget: float, latest: float, sort_rows: int) -> float:
    """Virtual time at which a line of (time, size) has served ``budget`` tokens.

    The line is cut into ranges of time. Only the range in which the budget
    ends is sorted, after it has been cut again until it is short enough.
    """
    low, high, spent = 0.0, latest, 0
    while True:
        width = (high - low) / CELLS
        inside = line.where((F.col("time") >= low) & (F.col("time") < high))
        parts = inside.groupBy(F.floor((F.col("time") - low) / width).alias("part")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
        upto = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
        end = parts.withColumn("upto", F.sum("size").over(upto)).where(F.col("upto") + spent >= budget).orderBy("part").first()
        if end is None:
            return high
        low, high, spent = low + end["part"] * width, low + (end["part"] + 1) * width, spent + end["upto"] - end["size"]
        if end["n"] <= sort_rows or high - low <= 1e-9 * latest:
            break
    order = Window.orderBy("time", "size").rowsBetween(Window.unboundedPreceding, 0)
    rest = line.where((F.col("time") >= low) & (F.col("time") < high)).withColumn("upto", F.sum("size").over(order))
    return rest.where(F.col("upto") - F.col("size") / 2 + spent <= budget).agg(F.max("time")).first()[0] or low


def serve_sources(
    documents: DataFrame, sources: DataFrame, budget: float, max_repeats: int = 3, seed: int = 17, sort_rows: int = 1_000_000
) -> DataFrame:
    """Serve ``documents`` (doc_id, source, size) until ``budget``; the same rows with ``copies``, 0 to ``max_repeats``.

    ``sources`` has source, source_size and weight. The order is shuffled by
    a hash of id, size and seed, so reruns agree. Time is taken at the middle
    of a document, half its own share before its finish time, which leaves
    each source within half a document of its target.
    """
    queued = stored(_queues(documents, sources, seed), "queues")
    middle = F.col("served") - F.col("size") / 2
    time = lambda turn: (turn * F.col("source_size") + middle) / F.col("weight")
    line = queued.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))).select(time(F.col("turn")).alias("time"), "size")
    latest = queued.agg(F.max(F.col("source_size") / F.col("weight"))).first()[0]
    closing = _closing_time(line.where("size > 0"), budget, latest * max_repeats + 1.0, sort_rows) if latest else 0.0
    copies = sum((F.when(time(F.lit(turn)) <= closing, 1).otherwise(0) for turn in range(max_repeats)), F.lit(0))
    return queued.select("doc_id", "source", "size", "source_size", copies.alias("copies"))


def _sized(docs: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = stored(cycled_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "sources")
    return sized, sources, sources.agg(F.sum("source_size")).first()[0] or 0


def mix_by_weight(docs: DataFrame, max_repeats: int = 3) -> DataFrame:
    """``docs`` mixed at weights 1, 2, 3 in turn, as many words as before: one row for each copy taken.

    All columns are kept. A null source is a source of its own, a null text
    has no words, and rows that repeat an id are served as one with the most
    copies of any of them. Rows without an id are served like others.
    """
    sized, sources, budget = _sized(docs)
    taken = serve_sources(sized, sources, budget, max_repeats).where("copies > 0")
    taken = taken.groupBy("doc_id", "source", "size").agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("doc"), word_count(F.col("text")).alias("words"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & F.col("doc.source").eqNullSafe(F.col("source")) & (F.col("words") == F.col("size"))
    return rows.join(taken, same).select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix at weights 1, 2, 3 in turn takes from each document.

    The mix has as many words as all documents together. No source gives more
    than three times its size.
    """
    sized, sources, budget = _sized(spark.read.parquet(f"{root}/documents.parquet"))
    targets = source_targets(sources, budget, 3).select(F.col("source").alias("of_source"), "target")
    served = serve_sources(sized, sources, budget, 3)
    return served.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
