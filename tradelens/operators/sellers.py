"""Seller views: activity and churn, streaks, cross-border periods, scorecards, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.config import ReportParams
from tradelens.functions.dates import day_between, month_index, month_start_of_index, year_month
from tradelens.functions.money import as_double, net_of_tax, safe_ratio, zero_if_null
from tradelens.functions.rules import is_counted_order
from tradelens.operators.dimensions import lines_in_window, orders_in_window
from tradelens.operators.finance import qualifying_ads
from tradelens.operators.ranking import top_k_per_group


def seller_activity_churn(order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """Per month from the first to the last: active, new, retained and churned sellers."""
    orders = orders_in_window(order_headers, params)
    active = orders.select("shop_id", month_index(F.year("grass_date"), F.month("grass_date")).alias("m")).distinct()
    first = active.groupBy("shop_id").agg(F.min("m").alias("first_m"))
    per_month = (
        active.join(first, "shop_id")
        .groupBy("m")
        .agg(
            F.count(F.lit(1)).alias("active_sellers"),
            F.sum(F.when(F.col("m") == F.col("first_m"), 1).otherwise(0)).cast("long").alias("new_sellers"),
        )
    )
    nxt = active.select("shop_id", (F.col("m") - 1).alias("m"))
    retained = active.join(nxt, ["shop_id", "m"]).groupBy((F.col("m") + 1).alias("m")).agg(
        F.count(F.lit(1)).alias("retained_sellers")
    )
    bounds = active.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("m"))
    prev_active = per_month.select((F.col("m") + 1).alias("m"), F.col("active_sellers").alias("prev_active"))
    joined = (
        spine.join(per_month, "m", "left")
        .join(retained, "m", "left")
        .join(prev_active, "m", "left")
    )
    zero = F.lit(0).cast("long")
    return joined.select(
        *month_start_of_index("m"),
        F.coalesce("active_sellers", zero).alias("active_sellers"),
        F.coalesce("new_sellers", zero).alias("new_sellers"),
        F.coalesce("retained_sellers", zero).alias("retained_sellers"),
        (F.coalesce("prev_active", zero) - F.coalesce("retained_sellers", zero)).alias("churned_sellers"),
    )


def seller_cohort_gmv(order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """Per first-order month cohort of sellers and month since: how new sellers ramp up and stay.

    A seller joins the cohort of the first month with any order in the window
    (null shops left out). For each later month with activity the row gives
    the cohort's active sellers and their share of the cohort, and the
    counted orders and GMV of those sellers, each order once. Orders are
    summed to shop-months first, so a hot shop is one row per month before
    the cohort is found; the first month comes from a window over each shop's
    months, which holds at most one row per calendar month.
    """
    orders = orders_in_window(order_headers, params).where(F.col("shop_id").isNotNull())
    counted = is_counted_order("is_bi_excluded")
    shop_months = orders.groupBy(
        "shop_id", month_index(F.year("grass_date"), F.month("grass_date")).alias("m")
    ).agg(
        F.count(F.when(counted, F.lit(1))).alias("_orders"),
        F.sum(F.when(counted, F.col("gmv_usd")).otherwise(F.lit(0))).alias("_gmv"),
    )
    with_cohort = shop_months.withColumn("cohort", F.min("m").over(Window.partitionBy("shop_id")))
    cells = with_cohort.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_sellers"),
        F.sum("_orders").alias("orders"),
        as_double(F.sum("_gmv")).alias("gmv"),
    )
    # One row per cohort and month offset: bounded by the calendar, not by the data.
    size = F.sum(F.when(F.col("months_since") == 0, F.col("active_sellers"))).over(Window.partitionBy("cohort"))
    cohort_ym = month_start_of_index("cohort")
    return cells.withColumn("cohort_size", size).select(
        cohort_ym[0].alias("cohort_year"),
        cohort_ym[1].alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "active_sellers",
        "cohort_size",
        (F.col("active_sellers") / F.col("cohort_size")).alias("active_share"),
        "orders",
        "gmv",
        safe_ratio("gmv", "active_sellers").alias("gmv_per_active_seller"),
    )


def shop_activity_streaks(order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """Maximal runs of consecutive order days per shop.

    Orders are first reduced to distinct shop-days, so a shop's window holds at
    most one row per calendar day however many orders it has.
    """
    days = orders_in_window(order_headers, params).select("shop_id", "grass_date").distinct()
    w = Window.partitionBy("shop_id").orderBy("grass_date")
    islands = days.withColumn("_island", F.date_sub("grass_date", F.row_number().over(w)))
    return islands.groupBy("shop_id", "_island").agg(
        F.min("grass_date").alias("streak_start"), F.max("grass_date").alias("streak_end")
    ).select(
        "shop_id", "streak_start", "streak_end",
        (F.date_diff("streak_end", "streak_start") + 1).cast("int").alias("days"),
    )


def shop_cb_status_periods(shop_days: DataFrame) -> DataFrame:
    """Validity periods of each shop's cross-border flag over its listed days (null is a value)."""
    rows = shop_days.select("shop_id", "grass_date", "is_cb_shop").distinct()
    by_shop = Window.partitionBy("shop_id").orderBy("grass_date")
    by_value = Window.partitionBy("shop_id", "is_cb_shop").orderBy("grass_date")
    islands = rows.withColumn("_island", F.row_number().over(by_shop) - F.row_number().over(by_value))
    return islands.groupBy("shop_id", "is_cb_shop", "_island").agg(
        F.min("grass_date").alias("valid_from"),
        F.max("grass_date").alias("valid_to"),
        F.count(F.lit(1)).alias("days"),
    ).select("shop_id", "valid_from", "valid_to", "is_cb_shop", "days")


def shop_monthly_scorecard(
    order_headers: DataFrame, order_lines: DataFrame, ad_spend_daily: DataFrame, params: ReportParams
) -> DataFrame:
    """Per shop and month with orders: orders, GMV, buyers, commission net of tax, local ad spend."""
    p = params.resolved()
    counted = is_counted_order("is_bi_excluded")
    orders = orders_in_window(order_headers, p).groupBy("shop_id", *year_month("grass_date")).agg(
        F.count(F.when(counted, F.col("order_id"))).alias("orders"),
        as_double(F.sum(F.when(counted, F.col("gmv_usd")).otherwise(F.lit(0)))).alias("gmv"),
        F.count_distinct("buyer_id").alias("buyers"),
    )
    commission = (
        lines_in_window(order_lines, p)
        .where((F.col("is_net_order") == 1) & F.col("bi_exclude_reason").isNull())
        .groupBy("shop_id", *year_month("grass_date"))
        .agg(F.sum(zero_if_null("commission_fee_usd")).alias("_commission"))
    )
    ads = qualifying_ads(ad_spend_daily, p).groupBy("shop_id", *year_month("grass_date")).agg(
        as_double(F.sum(zero_if_null("ads_expenditure_amt_local"))).alias("_spend")
    )
    keys = ["shop_id", "year", "month"]
    joined = orders.join(commission, keys, "left").join(ads, keys, "left")
    return joined.select(
        *keys, "orders", "gmv", "buyers",
        F.coalesce(net_of_tax("_commission", p.tax_divisor), F.lit(0.0)).alias("commission_fee"),
        F.coalesce("_spend", F.lit(0.0)).alias("ad_spend_local"),
    )


def shop_fee_rate_monthly(order_headers: DataFrame, order_lines: DataFrame, params: ReportParams) -> DataFrame:
    """Per shop and month: seller fees net of tax as a share of the shop's counted GMV.

    Fees follow the fee revenue rule (lines of net orders that are not
    excluded); GMV counts each order header once. Both sides are reduced to
    shop-months before a full outer join, so a shop-month that has only fees
    or only GMV keeps its row (its missing side is 0 and the rate null when
    there is no GMV).
    """
    p = params.resolved()
    keys = ["shop_id", "year", "month"]
    gmv = (
        orders_in_window(order_headers, p)
        .where(is_counted_order("is_bi_excluded"))
        .groupBy("shop_id", *year_month("grass_date"))
        .agg(F.sum("gmv_usd").alias("_gmv"))
    )
    fees = (
        lines_in_window(order_lines, p)
        .where((F.col("is_net_order") == 1) & F.col("bi_exclude_reason").isNull())
        .groupBy("shop_id", *year_month("grass_date"))
        .agg(
            F.sum(zero_if_null("commission_fee_usd")).alias("_commission"),
            F.sum(zero_if_null("service_fee_usd")).alias("_service"),
            F.sum(zero_if_null("seller_txn_fee_usd")).alias("_handling"),
        )
    )
    joined = gmv.join(fees, keys, "full")
    fee_cols = {
        "commission_fee": F.coalesce(net_of_tax("_commission", p.tax_divisor), F.lit(0.0)),
        "service_fee": F.coalesce(net_of_tax("_service", p.tax_divisor), F.lit(0.0)),
        "handling_fee": F.coalesce(net_of_tax("_handling", p.tax_divisor), F.lit(0.0)),
    }
    total = fee_cols["commission_fee"] + fee_cols["service_fee"] + fee_cols["handling_fee"]
    return joined.select(
        *keys,
        F.coalesce(as_double("_gmv"), F.lit(0.0)).alias("gmv"),
        *[c.alias(name) for name, c in fee_cols.items()],
        total.alias("total_fee"),
        safe_ratio(total, "_gmv").alias("fee_rate"),
    )


def top_shops_by_gmv(order_headers: DataFrame, params: ReportParams, k: int = 10) -> DataFrame:
    """The k shops with the highest counted GMV per month (ties by smaller shop id)."""
    orders = orders_in_window(order_headers, params).where(is_counted_order("is_bi_excluded"))
    monthly = orders.groupBy(*year_month("grass_date"), "shop_id").agg(F.sum("gmv_usd").alias("_gmv"))
    ranked = top_k_per_group(monthly, ["year", "month"], [F.col("_gmv").desc(), F.col("shop_id").asc()], k)
    return ranked.select("year", "month", F.col("rank").cast("int"), "shop_id", as_double("_gmv").alias("gmv"))


def gmv_concentration_monthly(order_headers: DataFrame, params: ReportParams, k: int = 10) -> DataFrame:
    """How concentrated counted GMV is among shops, per month.

    Shops are those with a counted order in the month (null shops left out);
    a shop's GMV is the sum of its counted orders' GMV, each order once, with
    missing amounts as 0. The Herfindahl index is the sum of squared GMV
    shares, ``sum(g^2) / sum(g)^2``, computed by plain aggregation; its
    inverse is the number of equal shops that would give the same index. The
    top-``k`` share uses the per-task group limit, so only ``k`` rows per task
    and month reach the shuffle however many shops a month has.
    """
    orders = (
        orders_in_window(order_headers, params)
        .where(is_counted_order("is_bi_excluded") & F.col("shop_id").isNotNull())
    )
    monthly = orders.groupBy(*year_month("grass_date"), "shop_id").agg(
        F.coalesce(as_double(F.sum("gmv_usd")), F.lit(0.0)).alias("_gmv")
    )
    totals = monthly.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("shops"),
        F.sum("_gmv").alias("gmv"),
        F.sum(F.col("_gmv") * F.col("_gmv")).alias("_sq"),
    )
    top = (
        top_k_per_group(monthly, ["year", "month"], [F.col("_gmv").desc(), F.col("shop_id").asc()], k)
        .groupBy("year", "month")
        .agg(F.sum("_gmv").alias("_top"))
    )
    hhi = safe_ratio(F.col("_sq"), F.col("gmv") * F.col("gmv"))
    return totals.join(top, ["year", "month"], "inner").select(
        "year",
        "month",
        "shops",
        "gmv",
        hhi.alias("hhi"),
        safe_ratio(F.lit(1.0), hhi).alias("equivalent_shops"),
        safe_ratio("_top", "gmv").alias("top_shops_gmv_share"),
    )


def cb_share_monthly(order_headers: DataFrame, shop_days: DataFrame, params: ReportParams) -> DataFrame:
    """Monthly share of counted GMV sold by shops flagged cross-border on the order day."""
    p = params.resolved()
    orders = orders_in_window(order_headers, p).where(is_counted_order("is_bi_excluded"))
    cb_days = (
        shop_days.where((F.col("is_cb_shop") == 1) & day_between("grass_date", p.start_date, p.window_end))
        .select("shop_id", "grass_date")
        .distinct()
        .withColumn("_cb", F.lit(True))
    )
    by_day = orders.groupBy("shop_id", "grass_date").agg(F.sum("gmv_usd").alias("gmv_usd"))
    joined = by_day.join(cb_days, ["shop_id", "grass_date"], "left")
    monthly = joined.groupBy(*year_month("grass_date")).agg(
        F.sum("gmv_usd").alias("_total"),
        F.sum(F.when(F.col("_cb"), F.col("gmv_usd")).otherwise(F.lit(0))).alias("_cb_gmv"),
    )
    return monthly.select(
        "year", "month", as_double("_total").alias("gmv_total"), as_double("_cb_gmv").alias("gmv_cb"),
        safe_ratio("_cb_gmv", "_total").alias("cb_share"),
    )


def official_shop_share_monthly(order_headers: DataFrame, shop_days: DataFrame, params: ReportParams) -> DataFrame:
    """Monthly counted orders and GMV of official brand shops against all shops.

    An order is from an official shop when the shop's row for the order day
    has ``is_official_shop = 1``; a missing shop-day counts as not official.
    Orders are summed to shop-days before the join, so a busy shop is one row a day.
    """
    p = params.resolved()
    orders = orders_in_window(order_headers, p).where(is_counted_order("is_bi_excluded"))
    official_days = (
        shop_days.where((F.col("is_official_shop") == 1) & day_between("grass_date", p.start_date, p.window_end))
        .select("shop_id", "grass_date")
        .distinct()
        .withColumn("_official", F.lit(True))
    )
    official = F.coalesce(F.col("_official"), F.lit(False))
    by_day = orders.groupBy("shop_id", "grass_date").agg(F.sum("gmv_usd").alias("gmv_usd"), F.count(F.lit(1)).alias("n"))
    monthly = by_day.join(official_days, ["shop_id", "grass_date"], "left").groupBy(*year_month("grass_date")).agg(
        F.sum("n").alias("orders_total"),
        F.sum(F.when(official, F.col("n")).otherwise(F.lit(0))).alias("orders_official"),
        F.sum("gmv_usd").alias("_total"),
        F.sum(F.when(official, F.col("gmv_usd")).otherwise(F.lit(0))).alias("_official_gmv"),
    )
    return monthly.select(
        "year", "month", "orders_total", "orders_official",
        as_double("_total").alias("gmv_total"), as_double("_official_gmv").alias("gmv_official"),
        safe_ratio("_official_gmv", "_total").alias("official_gmv_share"),
    )
