"""Logistics: milestones, pickup flags, shipping cost and subsidised shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.config import (
    STATUS_PICKED_UP,
    STATUS_PICKUP_FAILED,
    STATUS_SCHEDULED,
    ReportParams,
)
from tradelens.functions.dates import day_between, text_day, text_window_prefilter
from tradelens.functions.rules import carrier_is_subsidised, pickup_flag
from tradelens.operators.dimensions import eligible_fsv_promotions

COST_MEASURES = (
    "scheduled_net_cpo",
    "true_cost_usd",
    "cashback",
    "be_esf_usd",
    "seller_rebate",
    "scheduled_bpsf_usd",
    "return_charged",
)
_FLAGS = ("ever_scheduled", "ever_picked_up", "ever_failed")


def _reached(status: int) -> F.Column:
    return F.bool_or(F.coalesce(F.col("new_status") == status, F.lit(False)))


def order_milestones(logistics_events: DataFrame) -> DataFrame:
    """Per order id of the log: ever scheduled, ever picked up, ever failed pickup.

    Milestones mean "ever seen": event order, times and repeats do not matter,
    so this is one map-side-combined aggregation by order.
    """
    return logistics_events.groupBy("orderid").agg(
        _reached(STATUS_SCHEDULED).alias("ever_scheduled"),
        _reached(STATUS_PICKED_UP).alias("ever_picked_up"),
        _reached(STATUS_PICKUP_FAILED).alias("ever_failed"),
    )


def attach_pickup_flags(orders: DataFrame, logistics_events: DataFrame, params: ReportParams) -> DataFrame:
    """Add the three milestone flags and ``is_pick_up`` to order rows.

    Only events of the three milestone statuses are read (pushed to the scan);
    orders without such events get false flags.
    """
    milestones = order_milestones(
        logistics_events.where(
            F.col("new_status").isin(STATUS_SCHEDULED, STATUS_PICKED_UP, STATUS_PICKUP_FAILED)
        ).select("orderid", "new_status")
    )
    joined = orders.join(milestones, orders["order_id"] == milestones["orderid"], "left").drop("orderid")
    for flag in _FLAGS:
        joined = joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return joined.withColumn(
        "is_pick_up",
        pickup_flag(
            "ever_picked_up", "ever_scheduled", "ever_failed", "order_be_status", params.live_statuses
        ),
    )


def order_pickup_flags(order_headers: DataFrame, logistics_events: DataFrame, params: ReportParams) -> DataFrame:
    """Per order: milestone flags and whether it counts as picked up."""
    orders = order_headers.select("order_id", "order_be_status")
    return attach_pickup_flags(orders, logistics_events, params).select(
        "order_id", *_FLAGS, "is_pick_up"
    )


def order_shipping_cost(shipping_costs: DataFrame, measures: tuple[str, ...] = COST_MEASURES) -> DataFrame:
    """Current-period cost lines summed per order, exactly, for the given measures."""
    return shipping_costs.groupBy("orderid").agg(*[F.sum(m).alias(m) for m in measures])


def promoted_orders(tables, params: ReportParams, start, end, in_period: F.Column | None = None) -> DataFrame:
    """Orders of [start, end] with a platform-funded promotion and a subsidised carrier.

    ``in_period`` narrows the days further, e.g. to several disjoint periods
    inside [start, end] that are read in one pass.
    """
    orders = (
        tables.order_headers.where(text_window_prefilter("create_datetime", start, end))
        .withColumn("grass_date", text_day("create_datetime"))
        .where(day_between("grass_date", start, end))
    )
    if in_period is not None:
        orders = orders.where(in_period)
    orders = orders.where(carrier_is_subsidised("shipping_carrier", params.excluded_carriers)).select(
        "order_id", "shop_id", "grass_date", "fsv_promotion_id", "order_be_status", "shipping_carrier"
    )
    keys = (
        eligible_fsv_promotions(tables.fsv_promotions)
        .where(F.col("promotion_key").isNotNull())
        .select("promotion_key")
        .distinct()
    )
    promoted = orders.join(keys, orders["fsv_promotion_id"] == keys["promotion_key"], "left_semi")
    return attach_pickup_flags(promoted, tables.logistics_events, params)


def shipments_current_period(tables, params: ReportParams) -> DataFrame:
    """Subsidised orders from the current cost period start to yesterday, cost summed per order.

    Orders are unique by id and costs are summed to one row per order, so the
    rows are distinct without a further shuffle.
    """
    p = params.resolved()
    orders = promoted_orders(tables, p, p.current_cost_start, p.window_end)
    cost = order_shipping_cost(tables.shipping_costs, ("scheduled_net_cpo",))
    return orders.join(cost, orders["order_id"] == cost["orderid"], "inner").select(
        F.col("shop_id").alias("shopid"), "grass_date", "order_id", "is_pick_up", "scheduled_net_cpo"
    )


def shipments_legacy_period(tables, params: ReportParams) -> DataFrame:
    """Subsidised orders of the legacy period, one row per distinct legacy cost."""
    p = params.resolved()
    orders = promoted_orders(tables, p, p.legacy_cost_start, p.legacy_cost_end)
    cost = tables.shipping_costs_2020.select("orderid", "scheduled_net_cpo")
    return (
        orders.join(cost, orders["order_id"] == cost["orderid"], "inner")
        .select(
            F.col("shop_id").alias("shopid"), "grass_date", "order_id", "is_pick_up", "scheduled_net_cpo"
        )
        .distinct()
    )


def subsidised_shipments(tables, params: ReportParams) -> DataFrame:
    """Union of the two cost periods without duplicate rows.

    When the periods do not overlap, both are read in one pass: one scan of
    the orders, one promotion lookup and one milestone aggregation of the
    logistics log. Each order then joins the costs of its own period: the
    current costs summed per order, or the legacy costs reduced to distinct
    (order, cost) pairs. Order attributes depend on the order id alone, so
    distinct pairs give exactly the distinct legacy rows, and no row can
    belong to both periods. Overlapping periods fall back to the union of
    the two period queries with a de-duplication.
    """
    p = params.resolved()
    cost_type = "decimal(28,2)"
    if p.legacy_cost_end >= p.current_cost_start:
        current = shipments_current_period(tables, p)
        legacy = shipments_legacy_period(tables, p)
        return current.withColumn("scheduled_net_cpo", F.col("scheduled_net_cpo").cast(cost_type)).unionByName(
            legacy.withColumn("scheduled_net_cpo", F.col("scheduled_net_cpo").cast(cost_type))
        ).distinct()
    in_current = day_between("grass_date", p.current_cost_start, p.window_end)
    in_legacy = day_between("grass_date", p.legacy_cost_start, p.legacy_cost_end)
    orders = promoted_orders(
        tables, p, min(p.legacy_cost_start, p.current_cost_start), max(p.legacy_cost_end, p.window_end),
        in_period=in_current | in_legacy,
    ).withColumn("_current", in_current)
    current_cost = order_shipping_cost(tables.shipping_costs, ("scheduled_net_cpo",)).select(
        "orderid", F.col("scheduled_net_cpo").cast(cost_type).alias("scheduled_net_cpo"), F.lit(True).alias("_current")
    )
    legacy_cost = (
        tables.shipping_costs_2020.select("orderid", F.col("scheduled_net_cpo").cast(cost_type).alias("scheduled_net_cpo"))
        .distinct()
        .withColumn("_current", F.lit(False))
    )
    costs = current_cost.unionByName(legacy_cost)
    joined = orders.join(
        costs, (orders["order_id"] == costs["orderid"]) & (orders["_current"] == costs["_current"]), "inner"
    )
    return joined.select(
        F.col("shop_id").alias("shopid"), "grass_date", "order_id", "is_pick_up", costs["scheduled_net_cpo"]
    )
