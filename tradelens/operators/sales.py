"""Sales measures: orders, GMV, active sellers and buyers, order days, logistics cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.config import FALLBACK_CLUSTER, ReportParams
from tradelens.functions.dates import year_month
from tradelens.functions.money import as_double, safe_ratio, zero_if_null
from tradelens.functions.rules import is_counted_order
from tradelens.operators.dimensions import orders_in_window
from tradelens.operators.ranking import top_k_per_group


def order_facts(order_headers: DataFrame, shipments: DataFrame, params: ReportParams) -> DataFrame:
    """Order-grain facts of the window, with each order's subsidised shipments folded in.

    The reports pair every order with each of its shipment rows, so GMV counts
    once per row. Instead of fanning orders out, shipments are reduced to one
    row per order (row count and picked-up cost) and joined one-to-one:

    * ``counted_order_id``: the order id when the order counts, else null;
      order headers hold each order id once, so counting these ids counts
      distinct orders without a distinct aggregation;
    * ``gmv_pairs``: GMV times the number of pairs, when the order counts, else 0;
    * ``logistics_cost``: sum of picked-up net shipping cost (null as 0).
    """
    per_order = shipments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum(
            F.when(F.col("is_pick_up") == 1, zero_if_null("scheduled_net_cpo")).otherwise(F.lit(0))
        ).alias("picked_cost"),
    )
    orders = orders_in_window(order_headers, params).select(
        "order_id", "shop_id", "buyer_id", "grass_date", "is_bi_excluded", "gmv_usd"
    )
    joined = orders.join(per_order, "order_id", "left")
    counted = is_counted_order("is_bi_excluded")
    pairs = F.coalesce(F.col("pairs"), F.lit(1)).cast("int")
    return joined.select(
        "grass_date",
        "shop_id",
        "buyer_id",
        "order_id",
        F.when(counted, F.col("order_id")).alias("counted_order_id"),
        F.when(counted, F.col("gmv_usd") * pairs).otherwise(F.lit(0)).alias("gmv_pairs"),
        F.coalesce(F.col("picked_cost"), F.lit(0)).alias("logistics_cost"),
    )


def sales_monthly(facts: DataFrame) -> DataFrame:
    """Platform sales per month from :func:`order_facts`."""
    return (
        facts.groupBy(*year_month("grass_date"))
        .agg(
            F.count_distinct("grass_date").alias("domonth"),
            F.count("counted_order_id").alias("orders"),
            as_double(F.sum("gmv_pairs")).alias("gmv"),
            F.count_distinct("shop_id").alias("sellers"),
            F.count_distinct("buyer_id").alias("buyers"),
            as_double(F.sum("logistics_cost")).alias("logistics_cost"),
        )
    )


def _with_cluster(df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Repeat shop-day rows once per seller cluster; unmatched rows are 'Others'."""
    return df.join(clusters, ["grass_date", "shop_id"], "left").withColumn(
        "cluster", F.coalesce(F.col("cluster"), F.lit(FALLBACK_CLUSTER))
    )


def sales_by_cluster(facts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Sales per month and seller cluster; overlapping clusters each get the full amounts.

    Orders are pre-aggregated to shop-days before the cluster fan-out, since an
    order belongs to exactly one shop-day: order counts and sums add up exactly
    over shop-days. Buyers need their own path of distinct (shop, day, buyer).
    Either way the one-to-many join sees one row per shop-day (or shop-day
    buyer), never the raw order stream of a hot shop.
    """
    shop_day = facts.groupBy("grass_date", "shop_id").agg(
        F.count("counted_order_id").alias("orders"),
        F.sum("gmv_pairs").alias("gmv"),
        F.sum("logistics_cost").alias("logistics_cost"),
    )
    measures = (
        _with_cluster(shop_day, clusters)
        .groupBy(*year_month("grass_date"), "cluster")
        .agg(
            F.count_distinct("grass_date").alias("domonth"),
            F.sum("orders").alias("orders"),
            as_double(F.sum("gmv")).alias("gmv"),
            F.count_distinct("shop_id").alias("sellers"),
            as_double(F.sum("logistics_cost")).alias("logistics_cost"),
        )
    )
    buyers = (
        _with_cluster(facts.select("grass_date", "shop_id", "buyer_id").distinct(), clusters)
        .groupBy(*year_month("grass_date"), "cluster")
        .agg(F.count_distinct("buyer_id").alias("buyers"))
    )
    return measures.join(buyers, ["year", "month", "cluster"], "inner").select(
        "year", "month", "cluster", "domonth", "orders", "gmv", "sellers", "buyers", "logistics_cost"
    )


def buyer_cluster_overlap_monthly(order_headers: DataFrame, clusters: DataFrame, params: ReportParams) -> DataFrame:
    """Per month: distinct buyers against the sum of per-cluster buyers.

    The cluster report counts a buyer once in every cluster they bought from,
    so its buyers add up to more than the platform's. This gives, per month,
    the platform's buyers, the per-cluster sum, buyers in two or more clusters
    and their share. Buyers are counted as the reports count them: any order
    status, null buyers left out. Orders are reduced to distinct (day, shop,
    buyer) before the cluster join, and (month, buyer, cluster) pairs are
    deduplicated before the per-buyer count, so no step sees a hot shop's or a
    heavy buyer's raw orders.
    """
    shop_day_buyers = (
        orders_in_window(order_headers, params)
        .where(F.col("buyer_id").isNotNull())
        .select("grass_date", "shop_id", "buyer_id")
        .distinct()
    )
    buyer_clusters = (
        _with_cluster(shop_day_buyers, clusters).select(*year_month("grass_date"), "buyer_id", "cluster").distinct()
    )
    per_buyer = buyer_clusters.groupBy("year", "month", "buyer_id").agg(F.count(F.lit(1)).alias("_clusters"))
    return (
        per_buyer.groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.sum("_clusters").alias("cluster_buyer_sum"),
            F.count(F.when(F.col("_clusters") >= 2, F.lit(1))).alias("multi_cluster_buyers"),
        )
        .select(
            "year",
            "month",
            "buyers",
            "cluster_buyer_sum",
            "multi_cluster_buyers",
            (F.col("multi_cluster_buyers") / F.col("buyers")).alias("multi_cluster_share"),
        )
    )


# Order value bands in USD: (lower bound, label). An order falls in the band with the
# largest lower bound not above its GMV; negative GMV is "below 0", missing GMV "unknown".
ORDER_VALUE_BANDS = (
    (0.0, "0-5"),
    (5.0, "5-10"),
    (10.0, "10-25"),
    (25.0, "25-50"),
    (50.0, "50-100"),
    (100.0, "100-250"),
    (250.0, "250 and over"),
)


def order_value_bands_monthly(order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """Counted orders and GMV per month and order value band, with the band's share of the month's orders.

    Each order counts once in the band of its own GMV. The band is a column
    expression, so the whole count is one map-side combined aggregation; the
    share window runs over the aggregated rows (bands times months).
    """
    orders = orders_in_window(order_headers, params).where(is_counted_order("is_bi_excluded"))
    gmv = as_double("gmv_usd")
    start = F.when(gmv.isNull(), F.lit(None).cast("double")).when(gmv < 0, F.lit(None).cast("double"))
    label = F.when(gmv.isNull(), F.lit("unknown")).when(gmv < 0, F.lit("below 0"))
    for lower, name in reversed(ORDER_VALUE_BANDS):
        start = start.when(gmv >= lower, F.lit(lower))
        label = label.when(gmv >= lower, F.lit(name))
    bands = orders.groupBy(*year_month("grass_date"), start.alias("band_start_usd"), label.alias("band")).agg(
        F.count(F.lit(1)).alias("orders"),
        as_double(F.sum("gmv_usd")).alias("gmv"),
    )
    month_orders = F.sum("orders").over(Window.partitionBy("year", "month"))
    return bands.select(
        "year", "month", "band", "band_start_usd", "orders", "gmv",
        (F.col("orders") / month_orders).alias("order_share"),
    )


def daily_platform_kpis(order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """Orders, GMV, active sellers and buyers per day from order headers alone."""
    orders = orders_in_window(order_headers, params)
    counted = is_counted_order("is_bi_excluded")
    return orders.groupBy("grass_date").agg(
        F.count(F.when(counted, F.col("order_id"))).alias("orders"),
        as_double(F.sum(F.when(counted, F.col("gmv_usd")).otherwise(F.lit(0)))).alias("gmv"),
        F.count_distinct("shop_id").alias("sellers"),
        F.count_distinct("buyer_id").alias("buyers"),
    )


def order_status_mix_monthly(order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """Counted orders and GMV per month and final status, with each status's share of the month.

    A missing status is reported as 'unknown'. The month total comes from a
    window over the already aggregated (month, status) rows, a few per month.
    """
    orders = orders_in_window(order_headers, params).where(is_counted_order("is_bi_excluded"))
    status = F.coalesce(F.col("order_be_status"), F.lit("unknown")).alias("order_status")
    mix = orders.groupBy(*year_month("grass_date"), status).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("gmv_usd").alias("_gmv")
    )
    month = Window.partitionBy("year", "month")
    return mix.select(
        "year", "month", "order_status", "orders", as_double("_gmv").alias("gmv"),
        safe_ratio(F.col("orders"), F.sum("orders").over(month)).alias("order_share"),
        safe_ratio(F.col("_gmv"), F.sum("_gmv").over(month)).alias("gmv_share"),
    )


def cluster_shop_drilldown(facts: DataFrame, clusters: DataFrame, k: int = 10) -> DataFrame:
    """The k shops with the most GMV in each month and cluster, with their share of the cluster.

    Amounts follow the cluster report: GMV counts once per shipment pair and
    a shop-day in several clusters counts in each, so the shares are of the
    report's own cluster totals. Cluster totals are an aggregate joined back
    (one row per month and cluster), not a window over every shop of a
    cluster, and the top-k limit is applied per task before the shuffle.
    """
    shop_day = facts.groupBy("grass_date", "shop_id").agg(
        F.count("counted_order_id").alias("orders"), F.sum("gmv_pairs").alias("gmv")
    )
    per_shop = (
        _with_cluster(shop_day, clusters)
        .groupBy(*year_month("grass_date"), "cluster", "shop_id")
        .agg(F.sum("orders").alias("orders"), F.sum("gmv").alias("gmv"))
    )
    totals = per_shop.groupBy("year", "month", "cluster").agg(
        F.sum("orders").alias("_cluster_orders"), F.sum("gmv").alias("_cluster_gmv")
    )
    top = top_k_per_group(
        per_shop, ["year", "month", "cluster"], [F.col("gmv").desc(), F.col("shop_id").asc()], k
    )
    return top.join(totals, ["year", "month", "cluster"], "inner").select(
        "year", "month", "cluster", F.col("rank").cast("int"), "shop_id", "orders",
        as_double("gmv").alias("gmv"),
        safe_ratio("gmv", "_cluster_gmv").alias("gmv_share"),
        safe_ratio("orders", "_cluster_orders").alias("orders_share"),
    )
