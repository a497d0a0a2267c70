"""Items bought in the same order: companions for recommendations and bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.config import ReportParams
from tradelens.operators.dimensions import lines_in_window
from tradelens.operators.ranking import top_k_per_group

# Items of one order that one task pairs with the whole order.
ITEMS_PER_SLICE = 256


def order_items(order_lines: DataFrame, params: ReportParams) -> DataFrame:
    """Distinct (order, item) pairs of the net lines of the window."""
    return lines_in_window(order_lines, params).where(F.col("is_net_order") == 1).select("order_id", "item_id").distinct()


def _item_pairs(items: DataFrame, slice_size: int) -> DataFrame:
    """Orders holding both items, for each pair of items with ``left_id < right_id``.

    Items of an order meet in a join on the order. A large order is cut into
    slices of about ``slice_size`` items: each slice is joined with the whole order
    under a key of its own, so the pairs of one huge order are made by many tasks. The
    join's output is summed per pair before the shuffle, whose key is the
    pair, so a popular item's pairs are spread as well.
    """
    sizes = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    slices = F.ceil(F.col("size") / F.lit(slice_size)).cast("int")
    shared = items.join(sizes, "order_id").withColumn("slices", slices)
    left = shared.select(
        "order_id", F.pmod(F.xxhash64("item_id"), F.col("slices")).cast("int").alias("slice"), F.col("item_id").alias("left_id")
    )
    right = shared.select(
        "order_id", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("item_id").alias("right_id")
    )
    return (
        left.join(right, ["order_id", "slice"])
        .where(F.col("left_id") < F.col("right_id"))
        .groupBy("left_id", "right_id")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )


def items_bought_together(
    order_lines: DataFrame, params: ReportParams, k: int = 10, slice_size: int = ITEMS_PER_SLICE
) -> DataFrame:
    """For each item, the ``k`` items that share the most orders with it, with their lift.

    Lift compares the shared orders with what chance would give if both items
    were bought independently: above 1, they attract each other. Ties go to
    the companion with fewer orders, then the smaller id. Items that were
    only bought alone are absent.
    """
    items = order_items(order_lines, params)
    item_orders = items.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_orders"))
    all_orders = items.select(F.count_distinct("order_id")).scalar()
    pairs = _item_pairs(items, slice_size)
    sides = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("left_id").alias("item_id"), F.col("right_id").alias("companion_id")),
                F.struct(F.col("right_id").alias("item_id"), F.col("left_id").alias("companion_id")),
            )
        ).alias("side"),
        "orders_together",
    ).select("side.*", "orders_together")
    companions = item_orders.select(
        F.col("item_id").alias("companion_id"), F.col("item_orders").alias("companion_orders")
    )
    ranked = top_k_per_group(
        sides.join(companions, "companion_id"),
        ["item_id"],
        [F.col("orders_together").desc(), F.col("companion_orders").asc(), F.col("companion_id").asc()],
        k,
    )
    both = F.col("item_orders").cast("double") * F.col("companion_orders").cast("double")
    return ranked.join(item_orders, "item_id").select(
        "item_id",
        F.col("rank").cast("int").alias("rank"),
        "companion_id",
        "orders_together",
        "item_orders",
        "companion_orders",
        (F.col("orders_together").cast("double") * all_orders.cast("double") / both).alias("lift"),
    )
