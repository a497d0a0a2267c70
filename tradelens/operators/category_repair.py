"""Repair of missing and unknown categories on order lines from the item's other lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.dimensions import latest_category_groups


def _category_key(c: F.Column) -> F.Column:
    """Lower case, without leading and trailing white space."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def known_categories(stored: DataFrame, category_clusters: DataFrame) -> DataFrame:
    """``stored`` (a ``level1_category`` column) with ``is_exact`` and the current ``category`` it means.

    A category of the newest mapping load stands for itself. Any other spelling
    means the current category with the same letters, the smallest if
    several. The mapping is small, so both lookups are small joins.
    """
    current = latest_category_groups(category_clusters).select("cat").distinct()
    exact = current.select(F.col("cat").alias("level1_category"), F.lit(True).alias("_exact"))
    similar = current.groupBy(_category_key(F.col("cat")).alias("_key")).agg(F.min("cat").alias("_similar"))
    return (
        stored.withColumn("_key", _category_key(F.col("level1_category")))
        .join(exact, "level1_category", "left")
        .join(similar, "_key", "left")
        .withColumn("is_exact", F.col("_exact").isNotNull())
        .withColumn("category", F.when(F.col("is_exact"), F.col("level1_category")).otherwise(F.col("_similar")))
        .drop("_key", "_exact", "_similar")
    )


def item_category_repair(order_lines: DataFrame, category_clusters: DataFrame) -> DataFrame:
    """Per item: the category most of its lines carry, and how many lines it would repair.

    Lines are first counted per item and stored spelling, so that a popular item
    is a handful of rows before the lookups and the vote. Ties go to the
    smallest category by code point. Lines to repair are those whose stored
    category is null or unknown to the current mapping.
    """
    counted = order_lines.groupBy("item_id", "level1_category").agg(F.count(F.lit(1)).alias("lines"))
    votes = (
        known_categories(counted, category_clusters)
        .groupBy("item_id", "category")
        .agg(F.sum("lines").alias("lines"), F.sum(F.when(~F.col("is_exact"), F.col("lines")).otherwise(0)).alias("inexact"))
    )
    candidate = F.when(
        F.col("category").isNotNull(), F.struct((-F.col("lines")).alias("_order"), F.col("category"), F.col("lines"))
    )
    return (
        votes.groupBy("item_id")
        .agg(F.min(candidate).alias("best"), F.sum("lines").alias("lines"), F.sum("inexact").alias("inexact"))
        .select(
            "item_id",
            "best.category",
            "lines",
            F.coalesce("best.lines", F.lit(0)).cast("long").alias("supporting_lines"),
            F.when(F.col("best").isNotNull(), F.col("inexact")).otherwise(F.lit(0)).cast("long").alias("repaired_lines"),
        )
    )


def repaired_order_lines(order_lines: DataFrame, category_clusters: DataFrame, repairs: DataFrame) -> DataFrame:
    """All order lines, columns unchanged; lines without a current category get their item's.

    ``repairs`` is the result of :func:`item_category_repair`. Only items with something to repair
    take part in the join.
    """
    current = latest_category_groups(category_clusters).select(F.col("cat").alias("level1_category")).distinct()
    to_repair = repairs.where(F.col("repaired_lines") > 0).select("item_id", F.col("category").alias("_repair"))
    joined = order_lines.join(current.withColumn("_exact", F.lit(True)), "level1_category", "left").join(
        to_repair, "item_id", "left"
    )
    category = F.when(F.col("_exact"), F.col("level1_category")).otherwise(F.coalesce("_repair", "level1_category"))
    return joined.withColumn("level1_category", category).select(*order_lines.columns)
