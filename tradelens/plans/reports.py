"""The two monthly growth reports: whole platform and per seller cluster.

Both reports read all history from the start date up to the day before
``as_of``. The platform report takes fees from raw lines, subsidies from
lines deduplicated on eight columns and converts ad spend per day; the
cluster report takes both from lines deduplicated on thirteen columns,
converts ad spend per month and cluster, and lets overlapping clusters each
carry a shop-day's full amounts. Their totals therefore differ by design;
:func:`report_reconciliation` shows by how much.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.config import ReportParams
from tradelens.operators import finance, logistics, sales
from tradelens.operators.dimensions import shop_day_clusters
from tradelens.plans.workspace import checkpoint_root, run_folder

PLATFORM_COLUMNS = (
    "year", "month", "domonth", "orders", "gmv", "sellers", "buyers",
    "voucher_cost", "coin_cost", "rebate_cost", "logistics_cost",
    "service_fee", "handling_fee", "commission_fee", "paid_ads_rev",
)
CLUSTER_COLUMNS = PLATFORM_COLUMNS[:3] + ("cluster",) + PLATFORM_COLUMNS[3:]
RECONCILED_MEASURES = (
    "orders", "gmv", "sellers", "buyers", "logistics_cost", "voucher_cost", "coin_cost",
    "rebate_cost", "service_fee", "handling_fee", "commission_fee", "paid_ads_rev",
)
CLUSTER_TABLE_SCHEMA = "shop_id bigint, cluster string, grass_date date"


def stored_shop_day_clusters(tables, params: ReportParams, work_dir: str | None = None) -> DataFrame:
    """Build the seller clusters and store them as a table partitioned by day.

    The stored table can be reused by later runs and by jobs that only touch
    some days; readers prune to the days they need. Rows are shuffled by day
    before the write, so each day folder gets one file rather than one per
    writing task; a day holds at most a few rows per active shop.
    """
    spark = tables.spark
    path = f"{run_folder(spark, 'shop_day_clusters', work_dir)}/table"
    clusters = shop_day_clusters(tables.order_lines, tables.shop_days, tables.category_clusters, params)
    clusters.repartition("grass_date").write.mode("errorifexists").partitionBy("grass_date").parquet(path)
    return spark.read.schema(CLUSTER_TABLE_SCHEMA).parquet(path).select("grass_date", "shop_id", "cluster")


def reusable_shop_day_clusters(tables, params: ReportParams) -> DataFrame:
    """Seller clusters computed once per run for the three report steps that read them.

    A reliable checkpoint in the shared checkpoint folder cuts the lineage: the
    item-table scan and de-duplication behind the clusters run a single time,
    and a lost executor never forces their recomputation.
    """
    spark = tables.spark
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    clusters = shop_day_clusters(tables.order_lines, tables.shop_days, tables.category_clusters, params)
    return clusters.checkpoint(eager=True)


def platform_growth_report(
    tables, params: ReportParams | None = None, shipments: DataFrame | None = None
) -> DataFrame:
    """Monthly growth, revenue and cost of the whole marketplace.

    One row per month with orders in the window; the seven finance columns are
    null for a month without finance rows. ``shipments`` may be given to reuse
    stored subsidised shipments.
    """
    p = (params or ReportParams()).resolved()
    if shipments is None:
        shipments = logistics.subsidised_shipments(tables, p)
    monthly_sales = sales.sales_monthly(sales.order_facts(tables.order_headers, shipments, p))
    monthly_finance = finance.finance_monthly(
        finance.incentive_cost_daily(tables.order_lines, p),
        finance.fee_revenue_daily(tables.order_lines, p),
        finance.ads_revenue_daily(tables.ad_spend_daily, tables.fx_rates, p),
    )
    return monthly_sales.join(monthly_finance, ["year", "month"], "left").select(*PLATFORM_COLUMNS)


def cluster_growth_report(
    tables,
    params: ReportParams | None = None,
    clusters: DataFrame | None = None,
    shipments: DataFrame | None = None,
) -> DataFrame:
    """Monthly growth, revenue and cost per seller cluster (CB, category group or Others).

    ``clusters`` may be given to reuse stored seller clusters (for example
    :func:`stored_shop_day_clusters`); otherwise they are built once for this run.
    ``shipments`` may be given to reuse stored subsidised shipments.
    """
    p = (params or ReportParams()).resolved()
    if clusters is None:
        clusters = reusable_shop_day_clusters(tables, p)
    if shipments is None:
        shipments = logistics.subsidised_shipments(tables, p)
    cluster_sales = sales.sales_by_cluster(sales.order_facts(tables.order_headers, shipments, p), clusters)
    cluster_finance = finance.finance_by_cluster(
        finance.fees_and_costs_by_cluster(tables.order_lines, clusters, p),
        finance.ads_revenue_by_cluster(tables.ad_spend_daily, tables.fx_rates, clusters, p),
    )
    return cluster_sales.join(cluster_finance, ["year", "month", "cluster"], "left").select(*CLUSTER_COLUMNS)


def report_reconciliation(platform: DataFrame, cluster: DataFrame) -> DataFrame:
    """Per month and measure: platform value, cluster sum and their difference."""
    stack = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in RECONCILED_MEASURES)
    n = len(RECONCILED_MEASURES)
    platform_long = platform.selectExpr("year", "month", f"stack({n}, {stack}) AS (measure, platform_value)")
    cluster_long = (
        cluster.selectExpr("year", "month", f"stack({n}, {stack}) AS (measure, value)")
        .groupBy("year", "month", "measure")
        .agg(F.sum("value").alias("cluster_sum"))
    )
    return platform_long.join(cluster_long, ["year", "month", "measure"], "left").select(
        "year",
        "month",
        "measure",
        "platform_value",
        "cluster_sum",
        (F.col("cluster_sum") - F.col("platform_value")).alias("difference"),
    )
