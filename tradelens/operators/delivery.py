"""Delivery views: pickup lead times, the logistics funnel, carrier mix and carrier cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.config import (
    STATUS_DELIVERED,
    STATUS_PICKED_UP,
    STATUS_PICKUP_FAILED,
    STATUS_SCHEDULED,
    ReportParams,
)
from tradelens.functions.dates import year_month
from tradelens.functions.money import as_double, safe_ratio, zero_if_null
from tradelens.functions.rules import is_counted_order, pickup_flag, strip_spaces
from tradelens.functions.text import channel_key
from tradelens.operators.dimensions import orders_in_window


def pickup_lead_time(logistics_events: DataFrame) -> DataFrame:
    """Hours from the first scheduling to the first pickup, per order with both."""
    s = F.col("new_status")
    events = logistics_events.where(s.isin(STATUS_SCHEDULED, STATUS_PICKED_UP))
    firsts = events.groupBy("orderid").agg(
        F.min(F.when(s == STATUS_SCHEDULED, F.col("ctime"))).alias("scheduled_at"),
        F.min(F.when(s == STATUS_PICKED_UP, F.col("ctime"))).alias("picked_up_at"),
    )
    return firsts.where(F.col("scheduled_at").isNotNull() & F.col("picked_up_at").isNotNull()).select(
        "orderid",
        "scheduled_at",
        "picked_up_at",
        (F.timestamp_diff("MICROSECOND", F.col("scheduled_at"), F.col("picked_up_at")) / F.lit(3_600_000_000.0)).alias(
            "lead_hours"
        ),
    )


def logistics_status_funnel(order_headers: DataFrame, logistics_events: DataFrame, params: ReportParams) -> DataFrame:
    """Monthly orders scheduled, picked up, failed, delivered and counted as picked up."""
    statuses = (STATUS_SCHEDULED, STATUS_PICKED_UP, STATUS_PICKUP_FAILED, STATUS_DELIVERED)
    s = F.col("new_status")
    flags = logistics_events.where(s.isin(*statuses)).groupBy("orderid").agg(
        *[F.bool_or(s == code).alias(f"_s{code}") for code in statuses]
    )
    orders = orders_in_window(order_headers, params).select("order_id", "grass_date", "order_be_status")
    joined = orders.join(flags, orders["order_id"] == flags["orderid"], "left")
    reached = {code: F.coalesce(F.col(f"_s{code}"), F.lit(False)) for code in statuses}
    counted = pickup_flag(
        reached[STATUS_PICKED_UP], reached[STATUS_SCHEDULED], reached[STATUS_PICKUP_FAILED],
        "order_be_status", params.live_statuses,
    )

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return joined.groupBy(*year_month("grass_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        n(reached[STATUS_SCHEDULED]).alias("scheduled"),
        n(reached[STATUS_PICKED_UP]).alias("picked_up"),
        n(reached[STATUS_PICKUP_FAILED]).alias("failed"),
        n(reached[STATUS_DELIVERED]).alias("delivered"),
        n(counted == 1).alias("pickup_counted"),
    )


def carrier_mix_monthly(order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """Monthly orders and GMV per shipping channel under one normalised spelling.

    Orders are first aggregated per raw spelling (each order has one row and
    one carrier), so the Python normalisation runs once per month and
    spelling, not once per order. Order ids are unique, so plain counts do.
    """
    orders = orders_in_window(order_headers, params)
    excluded = F.coalesce(strip_spaces("shipping_carrier").isin(*params.excluded_carriers), F.lit(False))
    counted = is_counted_order("is_bi_excluded")
    per_spelling = orders.groupBy(*year_month("grass_date"), "shipping_carrier").agg(
        F.count("order_id").alias("orders"),
        F.sum(F.when(counted, F.col("gmv_usd")).otherwise(F.lit(0))).alias("gmv"),
        F.count_if(excluded).alias("report_excluded"),
    )
    keyed = per_spelling.withColumn("carrier_key", channel_key(F.col("shipping_carrier")))
    return keyed.groupBy("year", "month", "carrier_key").agg(
        F.sum("orders").alias("orders"),
        as_double(F.sum("gmv")).alias("gmv"),
        F.sum("report_excluded").alias("report_excluded"),
    )


def logistics_cost_by_carrier_monthly(
    shipments: DataFrame, order_headers: DataFrame, params: ReportParams
) -> DataFrame:
    """Monthly subsidised shipments, picked-up orders and logistics cost per carrier."""
    p = params.resolved()
    rows = shipments.where(F.col("grass_date") < F.lit(p.as_of))
    carriers = order_headers.select("order_id", strip_spaces("shipping_carrier").alias("carrier"))
    joined = rows.join(carriers, "order_id", "left")
    picked = F.col("is_pick_up") == 1
    return joined.groupBy(*year_month("grass_date"), "carrier").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(picked, F.col("order_id"))).alias("picked_up_orders"),
        as_double(F.sum(F.when(picked, zero_if_null("scheduled_net_cpo")).otherwise(F.lit(0)))).alias("logistics_cost"),
    )


def promotion_shipping_roi(shipments: DataFrame, order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """Per month and free-shipping promotion: subsidised orders, their GMV and the shipping cost paid.

    Shipment rows are first reduced to one row per order (picked-up cost
    summed, null as 0, as in the reports' logistics cost), so each order's
    GMV counts once; the order's promotion and GMV come from its header.
    ``cost_to_gmv`` is the cost per unit of counted GMV.
    """
    p = params.resolved()
    picked = F.col("is_pick_up") == 1
    per_order = (
        shipments.where(F.col("grass_date") < F.lit(p.as_of))
        .groupBy("order_id", "grass_date")
        .agg(
            F.max(F.when(picked, F.lit(1)).otherwise(F.lit(0))).alias("_picked"),
            F.sum(F.when(picked, zero_if_null("scheduled_net_cpo")).otherwise(F.lit(0))).alias("_cost"),
        )
    )
    headers = order_headers.select("order_id", "fsv_promotion_id", "is_bi_excluded", "gmv_usd")
    counted = is_counted_order("is_bi_excluded")
    monthly = per_order.join(headers, "order_id", "inner").groupBy(*year_month("grass_date"), "fsv_promotion_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_picked").alias("picked_up_orders"),
        F.sum(F.when(counted, F.col("gmv_usd")).otherwise(F.lit(0))).alias("_gmv"),
        F.sum("_cost").alias("_cost"),
    )
    return monthly.select(
        "year", "month", "fsv_promotion_id", "orders", F.col("picked_up_orders").cast("bigint"),
        as_double("_gmv").alias("gmv"), as_double("_cost").alias("shipping_cost"),
        safe_ratio("_cost", "_gmv").alias("cost_to_gmv"),
    )
