"""Shipping cost that carriers have not billed yet, estimated from the orders they have billed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.config import ReportParams
from tradelens.functions.dates import year_month
from tradelens.functions.money import as_double, safe_ratio, zero_if_null
from tradelens.functions.text import channel_key
from tradelens.operators.logistics import order_shipping_cost, promoted_orders


def orders_owed_shipping(tables, params: ReportParams) -> DataFrame:
    """Picked-up subsidised orders of the current cost period, with their net cost, null until it is billed."""
    p = params.resolved()
    orders = promoted_orders(tables, p, p.current_cost_start, p.window_end).where("is_pick_up = 1")
    cost = order_shipping_cost(tables.shipping_costs, ("scheduled_net_cpo",))
    return orders.join(cost, orders["order_id"] == cost["orderid"], "left").select(
        "order_id", "shop_id", "grass_date", "shipping_carrier", F.col("scheduled_net_cpo").alias("net_cost")
    )


def shipping_cost_accruals(owed: DataFrame) -> DataFrame:
    """Per month and carrier: billed cost, and an estimate for the orders without a bill.

    An unbilled order is expected to cost what the carrier's billed orders of
    the month cost on average, or all billed orders of the month if the carrier
    has none. ``owed`` comes from :func:`orders_owed_shipping`. Orders are
    summed per stored spelling of the carrier before spellings are joined up.
    """
    per_spelling = owed.groupBy(*year_month("grass_date"), "shipping_carrier").agg(
        F.count("net_cost").alias("billed_orders"),
        F.count_if(F.col("net_cost").isNull()).alias("unbilled_orders"),
        F.sum(zero_if_null("net_cost")).alias("billed_cost"),
    )
    sums = [F.sum(c).alias(c) for c in ("billed_orders", "unbilled_orders", "billed_cost")]
    monthly = per_spelling.withColumn("carrier_key", channel_key(F.col("shipping_carrier"))).groupBy("year", "month", "carrier_key").agg(*sums)
    month = Window.partitionBy("year", "month")  # a few carriers each
    of_month = safe_ratio(F.sum("billed_cost").over(month), F.sum("billed_orders").over(month))
    mean = F.coalesce(safe_ratio("billed_cost", "billed_orders"), of_month)
    return monthly.withColumn("mean_cost", mean).select(
        "year", "month", "carrier_key", "billed_orders", "unbilled_orders",
        as_double("billed_cost").alias("billed_cost"),
        "mean_cost",
        F.when(F.col("unbilled_orders") == 0, 0.0).otherwise(F.col("unbilled_orders") * F.col("mean_cost")).alias("accrued_cost"),
    )
