"""Finance measures: ad revenue, fee revenue and platform incentive cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.config import EXEMPT_VOUCHER_PREFIX, FALLBACK_CLUSTER, ReportParams
from tradelens.functions.dates import day_between, year_month
from tradelens.functions.money import as_double, net_of_tax, safe_ratio, zero_if_null
from tradelens.functions.rules import is_exempt_voucher, is_qualifying_ad, platform_share
from tradelens.operators.dimensions import lines_in_window, regional_fx_rates

SUBSIDY_COLUMNS = (
    "pv_rebate_by_platform_amt_usd",
    "sv_rebate_by_platform_amt_usd",
    "pv_coin_earn_by_platform_amt_usd",
    "sv_coin_earn_by_platform_amt_usd",
    "item_rebate_by_platform_amt_usd",
)
FEE_COLUMNS = ("commission_fee_usd", "service_fee_usd", "seller_txn_fee_usd")
FEE_OUTPUTS = {"commission_fee_usd": "commission_fee", "service_fee_usd": "service_fee", "seller_txn_fee_usd": "handling_fee"}


def qualifying_ads(ad_spend_daily: DataFrame, params: ReportParams) -> DataFrame:
    """Ad rows of the window that are active or have performance; repeats count."""
    p = params.resolved()
    return ad_spend_daily.where(day_between("grass_date", p.start_date, p.window_end)).where(
        is_qualifying_ad("is_ads_active", "has_performance")
    )


def _ads_by_shop_day(ad_spend_daily: DataFrame, fx_rates: DataFrame, params: ReportParams) -> DataFrame:
    """Qualifying spend per shop-day with the pieces of the row-weighted mean rate.

    Every row of a day shares that day's rate, so the mean over rows equals
    ``rate_sum / rated_rows``, which adds up exactly across shop-days.
    """
    spend = qualifying_ads(ad_spend_daily, params).groupBy("grass_date", "shop_id").agg(
        F.sum(zero_if_null("ads_expenditure_amt_local")).alias("spend"),
        F.count(F.lit(1)).alias("ad_rows"),
    )
    rates = regional_fx_rates(fx_rates, params)
    joined = spend.join(rates, "grass_date", "left")
    has_rate = F.col("exchange_rate").isNotNull()
    return joined.select(
        "grass_date",
        "shop_id",
        "spend",
        F.when(has_rate, F.col("ad_rows")).otherwise(F.lit(0)).alias("rated_rows"),
        F.when(has_rate, F.col("exchange_rate").cast("decimal(24,10)") * F.col("ad_rows").cast("decimal(12,0)")).otherwise(F.lit(0)).alias("rate_sum"),
    )


def _paid_ads_rev(spend: F.Column, rate_sum: F.Column, rated_rows: F.Column, divisor: float) -> F.Column:
    mean_rate = F.try_divide(rate_sum.cast("double"), rated_rows.cast("double"))
    return safe_ratio(spend, mean_rate) / F.lit(float(divisor))


def ads_revenue_daily(ad_spend_daily: DataFrame, fx_rates: DataFrame, params: ReportParams) -> DataFrame:
    """Daily paid ad revenue in USD net of tax: spend / the day's mean matched rate / 1.1."""
    p = params.resolved()
    daily = _ads_by_shop_day(ad_spend_daily, fx_rates, p).groupBy("grass_date").agg(
        F.sum("spend").alias("spend"), F.sum("rate_sum").alias("rate_sum"), F.sum("rated_rows").alias("rated_rows")
    )
    return daily.select(
        "grass_date", _paid_ads_rev(F.col("spend"), F.col("rate_sum"), F.col("rated_rows"), p.tax_divisor).alias("paid_ads_rev")
    )


def ads_revenue_by_cluster(
    ad_spend_daily: DataFrame, fx_rates: DataFrame, clusters: DataFrame, params: ReportParams
) -> DataFrame:
    """Monthly ad revenue per seller cluster, at the month-and-cluster mean matched rate.

    Spend is reduced to shop-days before the fan-out to clusters; a shop-day
    with no cluster (no item sold) is 'Others'. Spend of days without a rate
    still counts, converted at the other rows' mean rate.
    """
    p = params.resolved()
    per_shop_day = _ads_by_shop_day(ad_spend_daily, fx_rates, p)
    fanned = per_shop_day.join(clusters, ["grass_date", "shop_id"], "left").withColumn(
        "cluster", F.coalesce(F.col("cluster"), F.lit(FALLBACK_CLUSTER))
    )
    monthly = fanned.groupBy(*year_month("grass_date"), "cluster").agg(
        F.sum("spend").alias("spend"), F.sum("rate_sum").alias("rate_sum"), F.sum("rated_rows").alias("rated_rows")
    )
    return monthly.select(
        "year",
        "month",
        "cluster",
        _paid_ads_rev(F.col("spend"), F.col("rate_sum"), F.col("rated_rows"), p.tax_divisor).alias("paid_ads_rev"),
    )


def fee_revenue_daily(order_lines: DataFrame, params: ReportParams) -> DataFrame:
    """Daily seller fees net of tax over raw, non-excluded lines; fees of net orders only."""
    p = params.resolved()
    lines = lines_in_window(order_lines, p).where(F.col("bi_exclude_reason").isNull())
    net = F.col("is_net_order") == 1
    return lines.groupBy("grass_date").agg(
        *[
            net_of_tax(F.sum(F.when(net, F.col(c)).otherwise(F.lit(0))), p.tax_divisor).alias(FEE_OUTPUTS[c])
            for c in FEE_COLUMNS
        ]
    ).select("grass_date", "commission_fee", "service_fee", "handling_fee")


def net_items_platform(order_lines: DataFrame, params: ReportParams) -> DataFrame:
    """Net lines of the window, distinct on day, order, voucher code and the five subsidies."""
    return (
        lines_in_window(order_lines, params)
        .where(F.col("is_net_order") == 1)
        .select("grass_date", "order_id", "pv_voucher_code", *SUBSIDY_COLUMNS)
        .distinct()
    )


def net_items_cluster(order_lines: DataFrame, params: ReportParams) -> DataFrame:
    """Net lines of the window, distinct on day, order, shop, exclusion, code, fees, subsidies."""
    return (
        lines_in_window(order_lines, params)
        .where(F.col("is_net_order") == 1)
        .select(
            "grass_date", "order_id", "shop_id", "bi_exclude_reason", "pv_voucher_code",
            *FEE_COLUMNS, *SUBSIDY_COLUMNS,
        )
        .distinct()
    )


def line_costs() -> list[F.Column]:
    """Platform-funded voucher, coin and rebate cost of a net line."""
    return [
        platform_share(
            "pv_voucher_code", "pv_rebate_by_platform_amt_usd", "sv_rebate_by_platform_amt_usd"
        ).alias("voucher_cost"),
        platform_share(
            "pv_voucher_code", "pv_coin_earn_by_platform_amt_usd", "sv_coin_earn_by_platform_amt_usd"
        ).alias("coin_cost"),
        zero_if_null("item_rebate_by_platform_amt_usd").alias("rebate_cost"),
    ]


def incentive_cost_lines(order_lines: DataFrame, params: ReportParams) -> DataFrame:
    """Each deduplicated net line with its platform voucher, coin and rebate cost."""
    return net_items_platform(order_lines, params).select("*", *line_costs())


def incentive_cost_daily(order_lines: DataFrame, params: ReportParams) -> DataFrame:
    """Daily platform incentive cost over lines deduplicated as in the platform report."""
    lines = incentive_cost_lines(order_lines, params)
    return lines.groupBy("grass_date").agg(
        *[as_double(F.sum(c)).alias(c) for c in ("voucher_cost", "coin_cost", "rebate_cost")]
    )


def voucher_class(code: F.Column | str) -> F.Column:
    """'SPGC' for platform-exempt codes, 'none' for a missing code, else 'other'."""
    c = F.col(code) if isinstance(code, str) else code
    return (
        F.when(c.isNull(), F.lit("none"))
        .when(is_exempt_voucher(c), F.lit(EXEMPT_VOUCHER_PREFIX))
        .otherwise(F.lit("other"))
    )


def voucher_code_usage_monthly(order_lines: DataFrame, params: ReportParams) -> DataFrame:
    """Monthly net lines, distinct orders and platform voucher cost per voucher-code class.

    Every net line of the window counts (repeats included). Lines are first
    reduced per order within (month, class), a well-spread key that
    combines map-side, so the distinct-order count needs no second
    distinct aggregation over raw lines.
    """
    lines = lines_in_window(order_lines, params).where(F.col("is_net_order") == 1)
    per_order = (
        lines.select(
            *year_month("grass_date"),
            voucher_class("pv_voucher_code").alias("code_class"),
            "order_id",
            platform_share(
                "pv_voucher_code", "pv_rebate_by_platform_amt_usd", "sv_rebate_by_platform_amt_usd"
            ).alias("voucher_cost"),
        )
        .groupBy("year", "month", "code_class", "order_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("voucher_cost").alias("voucher_cost"))
    )
    return per_order.groupBy("year", "month", "code_class").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        as_double(F.sum("voucher_cost")).alias("voucher_cost"),
    )


def fees_and_costs_by_cluster(order_lines: DataFrame, clusters: DataFrame, params: ReportParams) -> DataFrame:
    """Monthly fees net of tax and incentive cost per seller cluster.

    Deduplicated lines are summed to shop-days first (exact decimals), then
    fanned out to clusters, so the one-to-many join sees one row per shop-day.
    """
    p = params.resolved()
    items = net_items_cluster(order_lines, p)
    kept = F.col("bi_exclude_reason").isNull()
    per_line = items.select(
        "grass_date",
        "shop_id",
        *[F.when(kept, zero_if_null(c)).otherwise(F.lit(0)).alias(FEE_OUTPUTS[c]) for c in FEE_COLUMNS],
        *line_costs(),
    )
    measures = ("commission_fee", "service_fee", "handling_fee", "voucher_cost", "coin_cost", "rebate_cost")
    shop_day = per_line.groupBy("grass_date", "shop_id").agg(*[F.sum(m).alias(m) for m in measures])
    fanned = shop_day.join(clusters, ["grass_date", "shop_id"], "left").withColumn(
        "cluster", F.coalesce(F.col("cluster"), F.lit(FALLBACK_CLUSTER))
    )
    monthly = fanned.groupBy(*year_month("grass_date"), "cluster").agg(*[F.sum(m).alias(m) for m in measures])
    return monthly.select(
        "year",
        "month",
        "cluster",
        *[net_of_tax(m, p.tax_divisor).alias(m) for m in ("commission_fee", "service_fee", "handling_fee")],
        *[as_double(m).alias(m) for m in ("voucher_cost", "coin_cost", "rebate_cost")],
    )


FINANCE_MEASURES = (
    "voucher_cost", "coin_cost", "rebate_cost", "service_fee", "handling_fee", "commission_fee", "paid_ads_rev",
)


def finance_monthly(
    incentive_daily: DataFrame, fees_daily: DataFrame, ads_daily: DataFrame
) -> DataFrame:
    """Monthly incentive cost, fees and ad revenue over the days that have incentive cost.

    Fees and ads of days without incentive cost are dropped; missing values
    count as 0. All inputs are at most one row per day. Days are summed as
    decimals, so the order of summing changes nothing.
    """
    days = incentive_daily.join(fees_daily, "grass_date", "left").join(ads_daily, "grass_date", "left")
    return days.groupBy(*year_month("grass_date")).agg(
        *[as_double(F.sum(zero_if_null(F.col(m).cast("decimal(34,16)")))).alias(m) for m in FINANCE_MEASURES]
    )


def finance_by_cluster(costs_by_cluster: DataFrame, ads_by_cluster: DataFrame) -> DataFrame:
    """Fees and costs per month and cluster with ad revenue attached, zero-filled."""
    joined = costs_by_cluster.join(ads_by_cluster, ["year", "month", "cluster"], "left")
    return joined.select(
        "year", "month", "cluster",
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in FINANCE_MEASURES],
    )
