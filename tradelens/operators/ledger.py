"""Order-level profit: a ledger with one row per order, and what it explains.

The monthly reports give totals. The ledger gives the orders behind them: the
fees an order earned, the subsidies and shipping the platform paid for it, and
what is left. :func:`shipping_cost_waterfall` accounts for the shipping costs
that never reach the reports, and :func:`acquisition_payback` follows buyers
from their first order on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.config import ReportParams
from tradelens.functions.dates import day_between, text_day, year_month
from tradelens.functions.money import as_double, net_of_tax, safe_ratio, zero_if_null
from tradelens.functions.rules import carrier_is_subsidised, is_counted_order
from tradelens.operators.dimensions import eligible_fsv_promotions, orders_in_window
from tradelens.operators.finance import FEE_COLUMNS, line_costs, net_items_cluster
from tradelens.operators.logistics import attach_pickup_flags, order_shipping_cost

LEDGER_COLUMNS = (
    "order_id", "shop_id", "buyer_id", "grass_date", "gmv", "fee_revenue", "incentive_cost", "logistics_cost", "contribution",
)
FOLLOW_UP_DAYS = 180


def order_line_amounts(order_lines: DataFrame, params: ReportParams) -> DataFrame:
    """Per order id of the net lines: gross fees and platform incentive cost, as exact decimals.

    Lines are those of the cluster report: of the window, net, and distinct on
    day, order, shop, exclusion, voucher code, fees and subsidies. Fees of
    excluded lines count as 0.
    """
    kept = F.col("bi_exclude_reason").isNull()
    fees = sum((zero_if_null(c) for c in FEE_COLUMNS[1:]), zero_if_null(FEE_COLUMNS[0]))
    voucher, coin, rebate = line_costs()
    lines = net_items_cluster(order_lines, params).select(
        "order_id",
        F.when(kept, fees).otherwise(F.lit(0)).alias("gross_fees"),
        (voucher + coin + rebate).alias("incentive_cost"),
    )
    return lines.groupBy("order_id").agg(
        F.sum("gross_fees").alias("gross_fees"), F.sum("incentive_cost").alias("incentive_cost")
    )


def order_profit_ledger(
    order_headers: DataFrame, line_amounts: DataFrame, shipments: DataFrame, params: ReportParams, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per order of the window, any status: GMV, fees, subsidies, shipping and contribution.

    ``line_amounts`` comes from :func:`order_line_amounts`, ``shipments`` from
    ``logistics.subsidised_shipments``. Both are reduced to one row per order
    before they meet the orders, so an order's GMV counts once however many
    lines and shipments it has. Missing amounts count as 0. ``created`` is kept
    for readers who need the order of a buyer's purchases within a day, and so
    are the header columns named in ``keep``.
    """
    shipping = (
        shipments.where(F.col("is_pick_up") == 1)
        .groupBy("order_id")
        .agg(F.sum(zero_if_null("scheduled_net_cpo")).alias("logistics_cost"))
    )
    orders = orders_in_window(order_headers, params).select(
        "order_id",
        "shop_id",
        "buyer_id",
        "grass_date",
        F.col("create_datetime").alias("created"),
        as_double(F.when(is_counted_order("is_bi_excluded"), zero_if_null("gmv_usd")).otherwise(F.lit(0))).alias("gmv"),
        *keep,
    )
    joined = orders.join(line_amounts, "order_id", "left").join(shipping, "order_id", "left")
    amounts = joined.select(
        *orders.columns,
        net_of_tax(zero_if_null("gross_fees"), params.tax_divisor).alias("fee_revenue"),
        as_double(zero_if_null("incentive_cost")).alias("incentive_cost"),
        as_double(zero_if_null("logistics_cost")).alias("logistics_cost"),
    )
    contribution = F.col("fee_revenue") - F.col("incentive_cost") - F.col("logistics_cost")
    return amounts.withColumn("contribution", F.round(contribution, 4))


def lines_without_order(order_headers: DataFrame, line_amounts: DataFrame, params: ReportParams) -> DataFrame:
    """Fees and incentive cost of net lines whose order the ledger does not hold, per order id.

    These amounts are in the monthly reports but can't be traced to an order:
    the order is missing, or its own creation time is invalid or outside the window.
    """
    known = orders_in_window(order_headers, params).select("order_id")
    return line_amounts.join(known, "order_id", "left_anti").select(
        "order_id",
        net_of_tax("gross_fees", params.tax_divisor).alias("fee_revenue"),
        as_double("incentive_cost").alias("incentive_cost"),
    )


def shipping_cost_waterfall(tables, params: ReportParams) -> DataFrame:
    """How much of each shipping cost table reaches the growth reports, and why the rest does not.

    Every cost gets the first reason that holds: ``no_order``,
    ``outside_period``, ``no_promotion``, ``carrier`` or ``not_picked_up``; what
    is left is ``reported``. Costs are the units that the reports add up: the
    sum per order of the current table, and the distinct order and cost pairs
    of the legacy one.
    """
    p = params.resolved()
    cost_type = "decimal(28,2)"
    current = order_shipping_cost(tables.shipping_costs, ("scheduled_net_cpo",)).select(
        F.lit("current").alias("source"), "orderid", F.col("scheduled_net_cpo").cast(cost_type).alias("net_cost")
    )
    legacy = (
        tables.shipping_costs_2020.select("orderid", "scheduled_net_cpo")
        .distinct()
        .select(F.lit("legacy").alias("source"), "orderid", F.col("scheduled_net_cpo").cast(cost_type).alias("net_cost"))
    )
    costs = current.unionByName(legacy)
    promoted = (
        eligible_fsv_promotions(tables.fsv_promotions)
        .where(F.col("promotion_key").isNotNull())
        .select(F.col("promotion_key").alias("fsv_promotion_id"), F.lit(True).alias("_promoted"))
        .distinct()
    )
    orders = tables.order_headers.select(
        "order_id", "create_datetime", "fsv_promotion_id", "shipping_carrier", "order_be_status"
    )
    matched = costs.join(orders, costs["orderid"] == orders["order_id"], "left").withColumnRenamed("orderid", "cost_order")
    flagged = attach_pickup_flags(matched, tables.logistics_events, p).join(promoted, "fsv_promotion_id", "left")
    day = text_day("create_datetime")
    in_period = (day <= F.lit(p.window_end)) & F.when(
        F.col("source") == "current", day >= F.lit(p.current_cost_start)
    ).otherwise(day_between(day, p.legacy_cost_start, p.legacy_cost_end))
    outcome = (
        F.when(F.col("order_id").isNull(), "no_order")
        .when(~F.coalesce(in_period, F.lit(False)), "outside_period")
        .when(F.col("_promoted").isNull(), "no_promotion")
        .when(~carrier_is_subsidised("shipping_carrier", p.excluded_carriers), "carrier")
        .when(F.col("is_pick_up") == 0, "not_picked_up")
        .otherwise("reported")
    )
    per_order = (
        flagged.groupBy("source", outcome.alias("outcome"), "cost_order").agg(F.sum(zero_if_null("net_cost")).alias("cost"))
    )
    return per_order.groupBy("source", "outcome").agg(
        F.count(F.lit(1)).alias("orders"), as_double(F.sum("cost")).alias("cost")
    )


def acquisition_payback(ledger: DataFrame, params: ReportParams, days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Whether subsidies on first orders pay back within ``days``, per month of the first order.

    Buyers whose first order carried incentive or shipping cost stand beside
    those whose first order had none. A buyer's first order is the earliest
    created, ties by order id; later orders are the buyer's others within
    ``days`` of it. ``complete`` marks months whose buyers were all followed to
    the end, so a young month isn't mistaken for a poor one.
    """
    p = params.resolved()
    by_time = Window.partitionBy("buyer_id").orderBy("created", "order_id")
    subsidy = F.col("incentive_cost").cast("decimal(20,2)") + F.col("logistics_cost").cast("decimal(20,2)")
    first = F.first(F.struct("order_id", "grass_date", subsidy.alias("subsidy"))).over(by_time)
    orders = ledger.select("buyer_id", "order_id", "grass_date", "contribution", first.alias("first"))
    is_later = (F.col("order_id") != F.col("first.order_id")) & (
        F.col("grass_date") <= F.date_add("first.grass_date", days)
    )
    buyers = orders.groupBy("buyer_id").agg(
        F.min("first.grass_date").alias("first_day"),
        F.min("first.subsidy").alias("subsidy"),
        F.count_if(is_later).alias("later_orders"),
        F.sum(F.when(is_later, F.col("contribution").cast("decimal(24,4)")).otherwise(F.lit(0))).alias("later"),
    )
    months = buyers.groupBy(*year_month("first_day"), (F.col("subsidy") > 0).alias("subsidised")).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("later_orders") > 0).alias("repeat_buyers"),
        as_double(F.sum("subsidy")).alias("first_subsidy"),
        as_double(F.sum("later")).alias("later_contribution"),
        F.last_day(F.min("first_day")).alias("_month_end"),
    )
    return months.select(
        "year", "month", "subsidised", "buyers", "repeat_buyers", "first_subsidy", "later_contribution",
        F.when(F.col("subsidised"), safe_ratio("later_contribution", "first_subsidy")).alias("payback"),
        (F.date_add("_month_end", days) < F.lit(p.as_of)).alias("complete"),
    )
