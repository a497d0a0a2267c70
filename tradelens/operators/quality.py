"""Data-quality views: what the reports silently drop, repeat or double count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.config import ReportParams
from tradelens.functions.dates import is_valid_datetime_text
from tradelens.functions.money import as_double, zero_if_null
from tradelens.operators.dimensions import regional_fx_rates
from tradelens.operators.finance import qualifying_ads
from tradelens.sources.tables import SCHEMAS


def duplicate_order_lines(order_lines: DataFrame) -> DataFrame:
    """Groups of order lines equal in every column (nulls equal), with their copy count."""
    cols = [f.name for f in SCHEMAS["order_lines"].fields]
    return order_lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def orphan_logistics_events(logistics_events: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Logistics events of unknown orders, summarised per order id."""
    known = order_headers.select(F.col("order_id").alias("orderid")).distinct()
    orphans = logistics_events.join(known, "orderid", "left_anti")
    return orphans.groupBy("orderid").agg(
        F.count_distinct("log_id").alias("events"),
        F.min("ctime").alias("first_ctime"),
        F.max("ctime").alias("last_ctime"),
    )


def cluster_overlap_shop_days(clusters: DataFrame) -> DataFrame:
    """Shop-days in two or more seller clusters, with the sorted cluster names."""
    return (
        clusters.groupBy("grass_date", "shop_id")
        .agg(F.count(F.lit(1)).alias("clusters"), F.sort_array(F.collect_list("cluster")).alias("cluster_list"))
        .where(F.col("clusters") >= 2)
    )


def legacy_cost_conflicts(shipping_costs_2020: DataFrame) -> DataFrame:
    """Orders with two or more different legacy shipping costs."""
    return (
        shipping_costs_2020.groupBy("orderid")
        .agg(
            F.count(F.lit(1)).alias("cost_rows"),
            F.count_distinct("scheduled_net_cpo").alias("distinct_costs"),
            F.min("scheduled_net_cpo").alias("min_cost"),
            F.max("scheduled_net_cpo").alias("max_cost"),
        )
        .where(F.col("distinct_costs") >= 2)
    )


def order_time_validation(order_headers: DataFrame) -> DataFrame:
    """Orders whose creation time is missing or not a valid ``YYYY-MM-DD HH:MM:SS`` instant."""
    c = F.col("create_datetime")
    reason = F.when(c.isNull(), F.lit("missing")).when(~is_valid_datetime_text(c), F.lit("invalid"))
    return order_headers.select("order_id", "create_datetime", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def missing_fx_days(ad_spend_daily: DataFrame, fx_rates: DataFrame, params: ReportParams) -> DataFrame:
    """Days with qualifying ad spend but no exchange rate of the report region."""
    daily = qualifying_ads(ad_spend_daily, params).groupBy("grass_date").agg(
        F.count(F.lit(1)).alias("ad_rows"),
        as_double(F.sum(zero_if_null("ads_expenditure_amt_local"))).alias("spend_local"),
    )
    rated = regional_fx_rates(fx_rates, params).select("grass_date").distinct()
    return daily.join(rated, "grass_date", "left_anti")
