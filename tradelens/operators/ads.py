"""Advertising views: return on ad spend and conversion at the latest known rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.config import ReportParams
from tradelens.functions.dates import year_month
from tradelens.functions.money import as_double, safe_ratio, zero_if_null
from tradelens.functions.rules import is_counted_order
from tradelens.operators.dimensions import orders_in_window, regional_fx_rates
from tradelens.operators.finance import qualifying_ads


def ads_roas_by_shop_month(
    ad_spend_daily: DataFrame, fx_rates: DataFrame, order_headers: DataFrame, params: ReportParams
) -> DataFrame:
    """Per shop and month with qualifying ads: ad revenue in USD net of tax, GMV and their ratio."""
    p = params.resolved()
    ads = qualifying_ads(ad_spend_daily, p).join(regional_fx_rates(fx_rates, p), "grass_date", "left")
    monthly = ads.groupBy("shop_id", *year_month("grass_date")).agg(
        F.sum(zero_if_null("ads_expenditure_amt_local")).alias("_spend"),
        F.avg("exchange_rate").alias("_rate"),
    )
    counted = orders_in_window(order_headers, p).where(is_counted_order("is_bi_excluded"))
    gmv = counted.groupBy("shop_id", *year_month("grass_date")).agg(F.sum("gmv_usd").alias("_gmv"))
    joined = monthly.join(gmv, ["shop_id", "year", "month"], "left")
    revenue = safe_ratio("_spend", "_rate") / F.lit(p.tax_divisor)
    return joined.select(
        "shop_id", "year", "month",
        revenue.alias("paid_ads_rev"),
        F.coalesce(as_double("_gmv"), F.lit(0.0)).alias("gmv"),
    ).withColumn("roas", safe_ratio("gmv", "paid_ads_rev"))


def ads_revenue_asof_rate(ad_spend_daily: DataFrame, fx_rates: DataFrame, params: ReportParams) -> DataFrame:
    """Daily ad revenue converted at the latest regional rate known on or before the day.

    Both sides are at most one row per calendar day, so the as-of lookup is a
    forward fill over the merged, date-ordered days (bounded by the calendar,
    not by data volume) instead of a range join.
    """
    p = params.resolved()
    daily = qualifying_ads(ad_spend_daily, p).groupBy("grass_date").agg(
        F.sum(zero_if_null("ads_expenditure_amt_local")).alias("_spend")
    )
    rates = fx_rates.where(
        (F.col("grass_region") == F.lit(p.fx_region)) & (F.col("grass_date") <= F.lit(p.window_end))
    ).select(
        "grass_date", F.col("grass_date").alias("_rate_date"), F.col("exchange_rate").alias("_rate")
    )
    merged = daily.join(rates, "grass_date", "full_outer")
    w = Window.orderBy("grass_date").rowsBetween(Window.unboundedPreceding, 0)
    filled = merged.select(
        "grass_date",
        "_spend",
        F.last("_rate_date", ignorenulls=True).over(w).alias("rate_date"),
        F.last("_rate", ignorenulls=True).over(w).alias("exchange_rate"),
    )
    return filled.where(F.col("_spend").isNotNull()).select(
        "grass_date", "rate_date", "exchange_rate",
        (safe_ratio("_spend", "exchange_rate") / F.lit(p.tax_divisor)).alias("paid_ads_rev"),
    )
