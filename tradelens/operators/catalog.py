"""Catalog and promotion views: top categories and items, mappings, promotion loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.config import ReportParams
from tradelens.functions.dates import year_month
from tradelens.functions.money import as_double, safe_ratio
from tradelens.functions.rules import is_counted_order
from tradelens.operators.dimensions import (
    eligible_fsv_promotions,
    latest_category_groups,
    latest_snapshot,
    lines_in_window,
    orders_in_window,
)
from tradelens.operators.ranking import top_k_per_group


def _net_category_lines(order_lines: DataFrame, params: ReportParams) -> DataFrame:
    return lines_in_window(order_lines, params).where(
        (F.col("is_net_order") == 1) & F.col("level1_category").isNotNull()
    )


def top_categories_by_lines(order_lines: DataFrame, params: ReportParams, k: int = 5) -> DataFrame:
    """The k categories (as stored) with the most net lines per month."""
    counts = _net_category_lines(order_lines, params).groupBy(*year_month("grass_date"), "level1_category").agg(
        F.count(F.lit(1)).alias("line_count")
    )
    ranked = top_k_per_group(
        counts, ["year", "month"], [F.col("line_count").desc(), F.col("level1_category").asc()], k
    )
    return ranked.select("year", "month", F.col("rank").cast("int"), "level1_category", "line_count")


def top_items_by_lines(order_lines: DataFrame, params: ReportParams, k: int = 10) -> DataFrame:
    """The k items with the most net lines in each category over the window."""
    counts = _net_category_lines(order_lines, params).groupBy("level1_category", "item_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.min("item_name").alias("item_name")
    )
    ranked = top_k_per_group(counts, ["level1_category"], [F.col("line_count").desc(), F.col("item_id").asc()], k)
    return ranked.select("level1_category", F.col("rank").cast("int"), "item_id", "item_name", "line_count")


def _trim_ws(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def unmapped_categories(order_lines: DataFrame, category_clusters: DataFrame, params: ReportParams) -> DataFrame:
    """Categories on lines of the window that the current mapping does not know, with a suggestion."""
    current = latest_category_groups(category_clusters).select("cat").distinct()
    per_category = lines_in_window(order_lines, params).groupBy("level1_category").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders")
    )
    unknown = per_category.join(
        current, per_category["level1_category"] == current["cat"], "left_anti"
    )
    suggestions = current.groupBy(F.lower(_trim_ws(F.col("cat"))).alias("_key")).agg(
        F.min("cat").alias("suggested_cat")
    )
    keyed = unknown.withColumn("_key", F.lower(_trim_ws(F.col("level1_category"))))
    return keyed.join(suggestions, "_key", "left").select(
        "level1_category", "lines", "orders", "suggested_cat"
    )


def category_mapping_history(category_clusters: DataFrame) -> DataFrame:
    """Each (category, cluster) pair across loads: first and last load, load count, current or not."""
    newest = category_clusters.select(F.max("ingestion_timestamp")).scalar()
    return category_clusters.groupBy("cat", "group_cat").agg(
        F.min("ingestion_timestamp").alias("first_load"),
        F.max("ingestion_timestamp").alias("last_load"),
        F.count_distinct("ingestion_timestamp").alias("load_count"),
        (F.max("ingestion_timestamp") == newest).alias("is_current"),
    )


def promotion_snapshot_diff(fsv_promotions: DataFrame) -> DataFrame:
    """Promotions added, removed or changed between the previous and the newest load."""
    newest = fsv_promotions.select(F.max("ingestion_timestamp")).scalar()
    previous = fsv_promotions.where(F.col("ingestion_timestamp") < newest).select(F.max("ingestion_timestamp")).scalar()
    cols = ["promotionid", "fsv_type", "promotion_name"]
    new = fsv_promotions.where(F.col("ingestion_timestamp") == newest).select(*cols).distinct().alias("n")
    old = fsv_promotions.where(F.col("ingestion_timestamp") == previous).select(*cols).distinct().alias("o")
    joined = new.join(old, F.col("n.promotionid") == F.col("o.promotionid"), "full_outer")
    change = (
        F.when(F.col("o.promotionid").isNull(), F.lit("added"))
        .when(F.col("n.promotionid").isNull(), F.lit("removed"))
        .when(
            ~F.col("n.fsv_type").eqNullSafe(F.col("o.fsv_type"))
            | ~F.col("n.promotion_name").eqNullSafe(F.col("o.promotion_name")),
            F.lit("changed"),
        )
    )
    return joined.select(
        F.coalesce(F.col("n.promotionid"), F.col("o.promotionid")).alias("promotionid"),
        change.alias("change"),
        F.col("o.fsv_type").alias("old_fsv_type"),
        F.col("n.fsv_type").alias("new_fsv_type"),
    ).where(F.col("change").isNotNull())


def promotion_usage_monthly(order_headers: DataFrame, fsv_promotions: DataFrame, params: ReportParams) -> DataFrame:
    """Monthly orders and GMV per free-shipping promotion, with its platform funding; order ids are unique."""
    orders = orders_in_window(order_headers, params).where(F.col("fsv_promotion_id").isNotNull())
    counted = is_counted_order("is_bi_excluded")
    monthly = orders.groupBy(*year_month("grass_date"), "fsv_promotion_id").agg(
        F.count("order_id").alias("orders"),
        as_double(F.sum(F.when(counted, F.col("gmv_usd")).otherwise(F.lit(0)))).alias("gmv"),
    )
    keys = (
        eligible_fsv_promotions(fsv_promotions)
        .where(F.col("promotion_key").isNotNull())
        .select(F.col("promotion_key").alias("fsv_promotion_id"))
        .distinct()
        .withColumn("eligible", F.lit(True))
    )
    return monthly.join(keys, "fsv_promotion_id", "left").select(
        "year", "month", "fsv_promotion_id", "orders", "gmv", F.coalesce("eligible", F.lit(False)).alias("eligible")
    )


__all__ = [
    "category_mapping_history",
    "latest_snapshot",
    "promotion_snapshot_diff",
    "promotion_usage_monthly",
    "top_categories_by_lines",
    "top_items_by_lines",
    "unmapped_categories",
]


def category_net_rate_monthly(order_lines: DataFrame, params: ReportParams) -> DataFrame:
    """Per month and top category: lines, lines of net orders and lines excluded from fee revenue.

    Categories are grouped as stored (a null category is its own group). The
    rates show where cancellations, returns and exclusions concentrate.
    """
    lines = lines_in_window(order_lines, params)
    monthly = lines.groupBy(*year_month("grass_date"), "level1_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("is_net_order") == 1, F.lit(1))).alias("net_lines"),
        F.count(F.when(F.col("bi_exclude_reason").isNotNull(), F.lit(1))).alias("excluded_lines"),
    )
    return monthly.select(
        "year", "month", "level1_category", "lines", "net_lines", "excluded_lines",
        safe_ratio("net_lines", "lines").alias("net_rate"),
        safe_ratio("excluded_lines", "lines").alias("excluded_rate"),
    )
