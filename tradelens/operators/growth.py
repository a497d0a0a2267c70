"""Growth views derived from the monthly reports."""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.config import ReportParams
from tradelens.functions.dates import month_index, month_start_of_index
from tradelens.functions.money import as_double, growth_rate, safe_ratio
from tradelens.functions.rules import is_counted_order
from tradelens.operators.dimensions import orders_in_window


def growth_month_over_month(platform: DataFrame) -> DataFrame:
    """Orders, GMV and buyers against the previous calendar month; one row per month, so one window holds them all."""
    last_month = Window.orderBy(month_index("year", "month")).rangeBetween(-1, -1)
    measures = ("orders", "gmv", "buyers")
    return platform.select(
        "year", "month", *measures, *[growth_rate(m, F.max(m).over(last_month)).alias(f"{m}_growth") for m in measures]
    )


def growth_year_over_year_by_cluster(cluster: DataFrame) -> DataFrame:
    """GMV and orders per cluster and month against the same month a year earlier."""
    last_year = Window.partitionBy("cluster", "month").orderBy("year").rangeBetween(-1, -1)
    measures = ("gmv", "orders")
    return cluster.select(
        "year", "month", "cluster", *measures, *[F.max(m).over(last_year).alias(f"{m}_prev_year") for m in measures]
    ).select("*", *[growth_rate(m, f"{m}_prev_year").alias(f"{m}_yoy") for m in measures])


def cumulative_gmv_by_cluster(cluster: DataFrame) -> DataFrame:
    """Running GMV and order totals per cluster, month by month (one cluster's months per window)."""
    w = Window.partitionBy("cluster").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return cluster.select(
        "year", "month", "cluster", "gmv",
        F.sum("gmv").over(w).alias("cumulative_gmv"),
        F.sum("orders").over(w).alias("cumulative_orders"),
    )


def take_rate_monthly(platform: DataFrame) -> DataFrame:
    """Seller fee revenue net of tax as a share of GMV, per month."""
    fees = ("commission_fee", "service_fee", "handling_fee")
    all_null = F.col(fees[0]).isNull() & F.col(fees[1]).isNull() & F.col(fees[2]).isNull()
    fee_revenue = F.when(~all_null, sum(F.coalesce(F.col(c), F.lit(0.0)) for c in fees))
    return platform.select("year", "month", fee_revenue.alias("fee_revenue"), "gmv").withColumn(
        "take_rate", safe_ratio("fee_revenue", "gmv")
    )


def _nz(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def _fee_revenue() -> F.Column:
    return _nz("commission_fee") + _nz("service_fee") + _nz("handling_fee")


def _subsidy_cost() -> F.Column:
    return _nz("voucher_cost") + _nz("coin_cost") + _nz("rebate_cost") + _nz("logistics_cost")


def subsidy_ratio_monthly(platform: DataFrame) -> DataFrame:
    """Platform subsidy cost as a share of GMV, and revenue net of subsidies, per month."""
    subsidy = _subsidy_cost()
    revenue = _fee_revenue() + _nz("paid_ads_rev")
    return platform.select(
        "year", "month", subsidy.alias("subsidy_cost"), "gmv",
        safe_ratio(subsidy, F.col("gmv")).alias("subsidy_ratio"),
        (revenue - subsidy).alias("net_revenue"),
    )


def cluster_unit_economics(cluster: DataFrame) -> DataFrame:
    """Per month and seller cluster: fee and ad revenue, subsidy cost, their rates of GMV and the net margin.

    Missing finance amounts count as 0. Clusters overlap (a shop-day may sit
    in several), so rows do not add up to the platform; compare clusters with
    each other through the rates.
    """
    fees, ads, subsidy = _fee_revenue(), _nz("paid_ads_rev"), _subsidy_cost()
    net = fees + ads - subsidy
    gmv = F.col("gmv")
    return cluster.select(
        "year", "month", "cluster", "gmv",
        fees.alias("fee_revenue"),
        ads.alias("ads_revenue"),
        subsidy.alias("subsidy_cost"),
        safe_ratio(fees, gmv).alias("take_rate"),
        safe_ratio(ads, gmv).alias("ads_rate"),
        safe_ratio(subsidy, gmv).alias("subsidy_ratio"),
        net.alias("net_revenue"),
        safe_ratio(net, gmv).alias("net_margin"),
    )


def gmv_growth_drivers(order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """Each month's GMV growth over a year, split into buyers, orders per buyer and GMV per order.

    GMV is the product of the three. With the logarithmic mean of both GMVs as
    weight, each factor's share is weight times the log of its growth, and
    the shares add up to the change exactly. If the window ends inside a month, the month a year
    earlier is cut after the same day, so equal spans are compared.
    """
    p = params.resolved()
    end = p.window_end
    cut_month = end.year * 12 + end.month - 1 - 12
    ends_inside = end.day < calendar.monthrange(end.year, end.month)[1]
    orders = orders_in_window(order_headers, p).where(is_counted_order("is_bi_excluded"))
    idx = month_index(F.year("grass_date"), F.month("grass_date"))
    compared = (idx != cut_month) | (F.dayofmonth("grass_date") <= end.day) if ends_inside else F.lit(True)
    per_buyer = orders.groupBy(idx.alias("idx"), "buyer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("gmv_usd").alias("gmv"),
        F.count_if(compared).alias("compared_orders"),
        F.sum(F.when(compared, F.col("gmv_usd")).otherwise(F.lit(0))).alias("compared_gmv"),
    )
    months = per_buyer.groupBy("idx").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("orders").alias("orders"),
        as_double(F.sum("gmv")).alias("gmv"),
        F.count_if(F.col("compared_orders") > 0).alias("buyers_before"),
        F.sum("compared_orders").alias("orders_before"),
        as_double(F.sum("compared_gmv")).alias("gmv_before"),
    )
    now = months.select("idx", "buyers", "orders", "gmv")
    before = months.where(F.col("orders_before") > 0).select(
        (F.col("idx") + 12).alias("idx"), "buyers_before", "orders_before", "gmv_before"
    )
    both = now.join(before, "idx").withColumn("gmv_change", F.col("gmv") - F.col("gmv_before"))
    sold = (F.col("gmv") > 0) & (F.col("gmv_before") > 0)
    weight = F.when(F.col("gmv") == F.col("gmv_before"), F.col("gmv")).otherwise(
        F.col("gmv_change") / F.log1p(F.col("gmv_change") / F.col("gmv_before"))
    )

    def driver(value: F.Column, value_before: F.Column) -> F.Column:
        return F.when(sold, weight * F.ln(value / value_before))

    return both.select(
        *month_start_of_index("idx"),
        "gmv",
        "gmv_before",
        "gmv_change",
        driver(F.col("buyers"), F.col("buyers_before")).alias("from_buyers"),
        driver(F.col("orders") / F.col("buyers"), F.col("orders_before") / F.col("buyers_before")).alias("from_frequency"),
        driver(F.col("gmv") / F.col("orders"), F.col("gmv_before") / F.col("orders_before")).alias("from_order_value"),
    )
