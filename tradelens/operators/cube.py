"""Growth by main category, seller type and free shipping, with every subtotal."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.dates import year_month
from tradelens.functions.money import as_double
from tradelens.functions.rules import is_counted_order
from tradelens.operators.category_repair import known_categories
from tradelens.operators.dimensions import eligible_fsv_promotions

DIMENSIONS = ("main_category", "seller_type", "free_shipping")


def main_categories(order_lines: DataFrame, category_clusters: DataFrame) -> DataFrame:
    """(order_id, main_category): the current category of most of an order's lines, ties to the smallest name.

    Orders whose lines have no current category are left out.
    """
    counted = order_lines.groupBy("order_id", "level1_category").agg(F.count(F.lit(1)).alias("lines"))
    votes = known_categories(counted, category_clusters).where("category is not null")
    votes = votes.groupBy("order_id", "category").agg(F.sum("lines").alias("lines"))
    most = F.min(F.struct((-F.col("lines")).alias("order"), "category"))
    return votes.groupBy("order_id").agg(most["category"].alias("main_category"))


def growth_cube(
    ledger: DataFrame, order_lines: DataFrame, shop_days: DataFrame, category_clusters: DataFrame, fsv_promotions: DataFrame
) -> DataFrame:
    """Orders, buyers, GMV and contribution per month and combination of :data:`DIMENSIONS`.

    ``ledger`` is an order profit ledger that keeps ``fsv_promotion_id`` and
    ``is_bi_excluded``. Each order has one value of each dimension, so orders,
    GMV and contribution of the parts add up to each subtotal. A null dimension
    stands for all of its values. Amounts are added as decimals.
    """
    sellers = shop_days.groupBy("shop_id", "grass_date").agg(
        F.max(F.col("is_cb_shop") == 1).alias("_cb"), F.max(F.col("is_official_shop") == 1).alias("_official")
    )
    funded = eligible_fsv_promotions(fsv_promotions).where("promotion_key is not null")
    funded = funded.select(F.col("promotion_key").alias("fsv_promotion_id"), F.lit(True).alias("_funded")).distinct()
    orders = (
        ledger.join(main_categories(order_lines, category_clusters), "order_id", "left")
        .join(sellers, ["shop_id", "grass_date"], "left")
        .join(funded, "fsv_promotion_id", "left")
        .select(
            *year_month("grass_date"),
            F.coalesce("main_category", F.lit("unknown")).alias("main_category"),
            F.when(F.col("_cb"), "CB").when(F.col("_official"), "official").otherwise("other").alias("seller_type"),
            F.when(F.col("_funded"), "FSS").when(F.col("fsv_promotion_id").isNotNull(), "other").otherwise("none").alias("free_shipping"),
            "buyer_id",
            is_counted_order("is_bi_excluded").alias("_counted"),
            *[F.col(c).cast("decimal(28,4)").alias(c) for c in ("gmv", "contribution")],
        )
    )
    parts = orders.groupBy("year", "month", "buyer_id", *DIMENSIONS).agg(
        F.count_if("_counted").alias("orders"), F.sum("gmv").alias("gmv"), F.sum("contribution").alias("contribution")
    )
    return _with_subtotals(parts)


def _with_subtotals(parts: DataFrame) -> DataFrame:
    """Sums and distinct buyers of all combinations and subtotals, from one row per month, buyer and combination.

    A buyer's few combinations of a month meet in one row, which tells the
    subtotals that the buyer belongs to. Each then counts the buyer once, so
    no task has to remember the buyers of its subtotals.
    """
    kept = [some for n in range(len(DIMENSIONS) + 1) for some in combinations(DIMENSIONS, n)]

    def subtotals(part: Column) -> Column:
        whole = F.lit(None).cast("string")
        return F.array(*[F.struct(*[(part[d] if d in some else whole).alias(d) for d in DIMENSIONS]) for some in kept])

    def rows(part: Column) -> Column:
        amounts = [part[c].alias(c) for c in ("orders", "gmv", "contribution")]
        return F.transform(subtotals(part), lambda s: F.struct(s.alias("of"), F.lit(0).alias("buyers"), *amounts))

    def one_buyer(subtotal: Column) -> Column:
        nothing = [F.lit(None).cast(parts.schema[c].dataType).alias(c) for c in ("orders", "gmv", "contribution")]
        return F.struct(subtotal.alias("of"), F.col("buyer_id").isNotNull().cast("int").alias("buyers"), *nothing)

    own = parts.groupBy("year", "month", "buyer_id").agg(
        F.collect_list(F.struct(*DIMENSIONS, "orders", "gmv", "contribution")).alias("parts")
    )
    buyers = F.transform(F.array_distinct(F.flatten(F.transform("parts", subtotals))), one_buyer)
    every = own.select("year", "month", F.explode(F.concat(F.flatten(F.transform("parts", rows)), buyers)).alias("row"))
    return every.groupBy("year", "month", *[F.col("row.of")[d].alias(d) for d in DIMENSIONS]).agg(
        F.sum("row.orders").alias("orders"),
        F.sum("row.buyers").alias("buyers"),
        as_double(F.sum("row.gmv")).alias("gmv"),
        as_double(F.sum("row.contribution")).alias("contribution"),
    )
