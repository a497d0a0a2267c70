"""Approximate and sampled views for fast dashboards and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.config import ReportParams
from tradelens.functions.dates import year_month
from tradelens.functions.rules import is_counted_order
from tradelens.operators.dimensions import lines_in_window, orders_in_window
from tradelens.operators.ranking import top_k_per_group


def approx_distinct_buyers_monthly(order_headers: DataFrame, params: ReportParams, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimates of distinct buyers and sellers per month."""
    orders = orders_in_window(order_headers, params)
    return orders.groupBy(*year_month("grass_date")).agg(
        F.approx_count_distinct("buyer_id", rsd).cast("double").alias("buyers_estimate"),
        F.approx_count_distinct("shop_id", rsd).cast("double").alias("sellers_estimate"),
    )


def approx_order_value_quantiles(
    order_headers: DataFrame, params: ReportParams, accuracy: int = 100_000
) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile of counted order value per month."""
    orders = orders_in_window(order_headers, params).where(is_counted_order("is_bi_excluded"))
    q = F.percentile_approx(F.col("gmv_usd").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return orders.groupBy(*year_month("grass_date")).agg(q.alias("_q")).select(
        "year", "month",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_heavy_hitter_shops(order_lines: DataFrame, params: ReportParams, min_share: float = 0.01) -> DataFrame:
    """Shops holding at least ``min_share`` of a month's order lines, with their share.

    Line counts per shop and month are exact (a map-side-combined count), so
    the shares carry no estimation error at all.
    """
    lines = lines_in_window(order_lines, params)
    per_shop = lines.groupBy(*year_month("grass_date"), "shop_id").agg(F.count(F.lit(1)).alias("_n"))
    per_month = per_shop.groupBy("year", "month").agg(F.sum("_n").alias("_total"))
    shares = per_shop.join(per_month, ["year", "month"]).withColumn("line_share", F.col("_n") / F.col("_total"))
    return shares.where(F.col("line_share") >= F.lit(min_share)).select("year", "month", "shop_id", "line_share")


def stratified_order_sample(order_headers: DataFrame, params: ReportParams, k: int = 100, seed: int = 42) -> DataFrame:
    """Up to ``k`` counted orders per month, drawn uniformly without replacement.

    Each order gets a pseudo-random key hashed from the seed and its id, so
    the sample is reproducible and independent of partitioning; the k smallest
    keys per month form the sample.
    """
    orders = orders_in_window(order_headers, params).where(is_counted_order("is_bi_excluded"))
    keyed = orders.select(
        *year_month("grass_date"), "order_id", "shop_id", "gmv_usd",
        F.xxhash64(F.lit(seed), F.col("order_id")).alias("_key"),
    )
    sample = top_k_per_group(keyed, ["year", "month"], [F.col("_key").asc(), F.col("order_id").asc()], k)
    return sample.select("year", "month", "order_id", "shop_id", "gmv_usd")
