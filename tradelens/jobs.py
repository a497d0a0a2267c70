"""Runnable jobs: one function per query, taking a session and a table root.

Each job reads the marketplace tables stored under ``root`` and returns the
query's DataFrame. Most do so without running it; the cluster, ranking, stream,
pipeline and model jobs run steps first. Report parameters default to the
standard run (``as_of`` = 2021-09-22); pass ``params`` to change them, e.g.
``ReportParams()`` for a run as of today.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tradelens.config import ReportParams, standard_params
from tradelens.operators import (
    accruals,
    ads,
    approx,
    baskets,
    buyers,
    catalog,
    category_repair,
    cube,
    delivery,
    dimensions,
    finance,
    growth,
    ledger,
    logistics,
    models,
    quality,
    sales,
    seller_churn,
    sellers,
    timeseries,
)
from tradelens.plans import nightly, refresh, reports, restatement
from tradelens.plans.workspace import run_folder
from tradelens.sources import ingest, upsert
from tradelens.sources.tables import Tables
from tradelens.streaming import streams
from tradelens.streaming.sinks import read_keyed_table

LOG = logging.getLogger(__name__)


def _setup(spark: SparkSession, root: str, params: ReportParams | None) -> tuple[Tables, ReportParams]:
    return Tables(spark, root), (params or standard_params()).resolved()


# Dimensions ---------------------------------------------------------------

def latest_category_groups(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """The current category-to-cluster mapping."""
    t, _ = _setup(spark, root, params)
    return dimensions.latest_category_groups(t.category_clusters)


def regional_fx_rates(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Daily exchange rates of the report region."""
    t, p = _setup(spark, root, params)
    return dimensions.regional_fx_rates(t.fx_rates, p)


def eligible_fsv_promotions(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Platform-funded free-shipping promotions of the newest load."""
    t, _ = _setup(spark, root, params)
    return dimensions.eligible_fsv_promotions(t.fsv_promotions)


def shop_day_clusters(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Seller clusters of each shop-day, stored as a day-partitioned table."""
    t, p = _setup(spark, root, params)
    return reports.stored_shop_day_clusters(t, p)


# Logistics ----------------------------------------------------------------

def order_milestones(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Per-order logistics milestone flags."""
    t, _ = _setup(spark, root, params)
    return logistics.order_milestones(t.logistics_events)


def order_pickup_flags(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Per-order pickup flag for logistics cost."""
    t, p = _setup(spark, root, params)
    return logistics.order_pickup_flags(t.order_headers, t.logistics_events, p)


def order_shipping_cost(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Current-period shipping cost per order."""
    t, _ = _setup(spark, root, params)
    return logistics.order_shipping_cost(t.shipping_costs)


def shipments_current_period(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Subsidised shipments of the current cost period."""
    t, p = _setup(spark, root, params)
    return logistics.shipments_current_period(t, p)


def shipments_legacy_period(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Subsidised shipments of the legacy cost period."""
    t, p = _setup(spark, root, params)
    return logistics.shipments_legacy_period(t, p)


def subsidised_shipments(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Subsidised shipments of both cost periods."""
    t, p = _setup(spark, root, params)
    return logistics.subsidised_shipments(t, p)


# Sales --------------------------------------------------------------------

def sales_monthly(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Monthly platform sales measures."""
    t, p = _setup(spark, root, params)
    return sales.sales_monthly(sales.order_facts(t.order_headers, logistics.subsidised_shipments(t, p), p))


def sales_by_cluster(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Monthly sales measures per seller cluster."""
    t, p = _setup(spark, root, params)
    facts = sales.order_facts(t.order_headers, logistics.subsidised_shipments(t, p), p)
    return sales.sales_by_cluster(facts, reports.reusable_shop_day_clusters(t, p))


def cluster_shop_drilldown(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Top ten shops by GMV per month and seller cluster, with their cluster share."""
    t, p = _setup(spark, root, params)
    facts = sales.order_facts(t.order_headers, logistics.subsidised_shipments(t, p), p)
    return sales.cluster_shop_drilldown(facts, reports.reusable_shop_day_clusters(t, p))


def buyer_cluster_overlap_monthly(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Buyers per month against the sum of per-cluster buyers, and buyers in several clusters."""
    t, p = _setup(spark, root, params)
    return sales.buyer_cluster_overlap_monthly(t.order_headers, reports.reusable_shop_day_clusters(t, p), p)


def order_value_bands_monthly(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Counted orders and GMV per month and order value band."""
    t, p = _setup(spark, root, params)
    return sales.order_value_bands_monthly(t.order_headers, p)


def daily_platform_kpis(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Daily orders, GMV, sellers and buyers."""
    t, p = _setup(spark, root, params)
    return sales.daily_platform_kpis(t.order_headers, p)


# Finance ------------------------------------------------------------------

def ads_revenue_daily(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Daily ad revenue in USD net of tax."""
    t, p = _setup(spark, root, params)
    return finance.ads_revenue_daily(t.ad_spend_daily, t.fx_rates, p)


def ads_revenue_by_cluster(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Monthly ad revenue per seller cluster."""
    t, p = _setup(spark, root, params)
    return finance.ads_revenue_by_cluster(t.ad_spend_daily, t.fx_rates, reports.reusable_shop_day_clusters(t, p), p)


def fee_revenue_daily(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Daily seller fee revenue net of tax."""
    t, p = _setup(spark, root, params)
    return finance.fee_revenue_daily(t.order_lines, p)


def net_items_platform(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Net lines deduplicated as in the platform report."""
    t, p = _setup(spark, root, params)
    return finance.net_items_platform(t.order_lines, p)


def net_items_cluster(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Net lines deduplicated as in the cluster report."""
    t, p = _setup(spark, root, params)
    return finance.net_items_cluster(t.order_lines, p)


def incentive_cost_lines(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Platform incentive cost per deduplicated net line."""
    t, p = _setup(spark, root, params)
    return finance.incentive_cost_lines(t.order_lines, p)


def incentive_cost_daily(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Daily platform incentive cost."""
    t, p = _setup(spark, root, params)
    return finance.incentive_cost_daily(t.order_lines, p)


def voucher_code_usage_monthly(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Monthly voucher-code use and platform voucher cost per code class."""
    t, p = _setup(spark, root, params)
    return finance.voucher_code_usage_monthly(t.order_lines, p)


def fees_and_costs_by_cluster(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Monthly fees and incentive cost per seller cluster."""
    t, p = _setup(spark, root, params)
    return finance.fees_and_costs_by_cluster(t.order_lines, reports.reusable_shop_day_clusters(t, p), p)


def finance_monthly(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Monthly incentive cost, fees and ad revenue of the platform."""
    t, p = _setup(spark, root, params)
    return finance.finance_monthly(
        finance.incentive_cost_daily(t.order_lines, p),
        finance.fee_revenue_daily(t.order_lines, p),
        finance.ads_revenue_daily(t.ad_spend_daily, t.fx_rates, p),
    )


def finance_by_cluster(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Monthly incentive cost, fees and ad revenue per seller cluster."""
    t, p = _setup(spark, root, params)
    clusters = reports.reusable_shop_day_clusters(t, p)
    return finance.finance_by_cluster(
        finance.fees_and_costs_by_cluster(t.order_lines, clusters, p),
        finance.ads_revenue_by_cluster(t.ad_spend_daily, t.fx_rates, clusters, p),
    )


# Reports ------------------------------------------------------------------

def platform_growth_report(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """The monthly growth report of the whole marketplace."""
    t, p = _setup(spark, root, params)
    return reports.platform_growth_report(t, p)


def cluster_growth_report(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """The monthly growth report per seller cluster."""
    t, p = _setup(spark, root, params)
    return reports.cluster_growth_report(t, p)


def report_reconciliation(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Cluster report summed over clusters against the platform report."""
    t, p = _setup(spark, root, params)
    return reports.report_reconciliation(reports.platform_growth_report(t, p), reports.cluster_growth_report(t, p))


# Growth views -------------------------------------------------------------

def growth_month_over_month(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Month-over-month growth of the platform report."""
    t, p = _setup(spark, root, params)
    return growth.growth_month_over_month(reports.platform_growth_report(t, p))


def growth_year_over_year_by_cluster(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Year-over-year growth per cluster of the cluster report."""
    t, p = _setup(spark, root, params)
    return growth.growth_year_over_year_by_cluster(reports.cluster_growth_report(t, p))


def cumulative_gmv_by_cluster(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Running GMV and orders per cluster."""
    t, p = _setup(spark, root, params)
    return growth.cumulative_gmv_by_cluster(reports.cluster_growth_report(t, p))


def cluster_unit_economics(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Revenue, subsidy and margin rates of GMV per month and seller cluster."""
    t, p = _setup(spark, root, params)
    return growth.cluster_unit_economics(reports.cluster_growth_report(t, p))


def take_rate_monthly(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Monthly take rate of the platform."""
    t, p = _setup(spark, root, params)
    return growth.take_rate_monthly(reports.platform_growth_report(t, p))


def subsidy_ratio_monthly(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Monthly subsidy ratio and net revenue of the platform."""
    t, p = _setup(spark, root, params)
    return growth.subsidy_ratio_monthly(reports.platform_growth_report(t, p))


# Buyers and sellers -------------------------------------------------------

def buyer_cohort_retention(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Buyer retention by first-order month."""
    t, p = _setup(spark, root, params)
    return buyers.buyer_cohort_retention(t.order_headers, p)


def new_vs_returning_buyers(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """New and returning buyers per month."""
    t, p = _setup(spark, root, params)
    return buyers.new_vs_returning_buyers(t.order_headers, p)


def new_buyer_gmv_monthly(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Counted orders and GMV of new against returning buyers per month."""
    t, p = _setup(spark, root, params)
    return buyers.new_buyer_gmv_monthly(t.order_headers, p)


def buyer_repeat_interval(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Days from first to second counted order per first-order cohort."""
    t, p = _setup(spark, root, params)
    return buyers.buyer_repeat_interval(t.order_headers, p)


def buyer_rfm_segments(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Recency, frequency and monetary quintiles of buyers."""
    t, p = _setup(spark, root, params)
    return buyers.buyer_rfm_segments(t.order_headers, p)


def seller_cohort_gmv(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Active sellers, orders and GMV of each first-order month cohort by month since."""
    t, p = _setup(spark, root, params)
    return sellers.seller_cohort_gmv(t.order_headers, p)


def gmv_concentration_monthly(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Herfindahl index, equivalent shop count and top-ten share of shop GMV per month."""
    t, p = _setup(spark, root, params)
    return sellers.gmv_concentration_monthly(t.order_headers, p)


def seller_activity_churn(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Active, new, retained and churned sellers per month."""
    t, p = _setup(spark, root, params)
    return sellers.seller_activity_churn(t.order_headers, p)


def shop_activity_streaks(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Runs of consecutive order days per shop."""
    t, p = _setup(spark, root, params)
    return sellers.shop_activity_streaks(t.order_headers, p)


def shop_cb_status_periods(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Validity periods of each shop's cross-border flag."""
    t, _ = _setup(spark, root, params)
    return sellers.shop_cb_status_periods(t.shop_days)


def shop_monthly_scorecard(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Per-shop monthly scorecard."""
    t, p = _setup(spark, root, params)
    return sellers.shop_monthly_scorecard(t.order_headers, t.order_lines, t.ad_spend_daily, p)


def shop_fee_rate_monthly(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Per-shop monthly seller fees net of tax as a share of GMV."""
    t, p = _setup(spark, root, params)
    return sellers.shop_fee_rate_monthly(t.order_headers, t.order_lines, p)


def top_shops_by_gmv(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Top ten shops by GMV per month."""
    t, p = _setup(spark, root, params)
    return sellers.top_shops_by_gmv(t.order_headers, p)


def cb_share_monthly(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Cross-border share of GMV per month."""
    t, p = _setup(spark, root, params)
    return sellers.cb_share_monthly(t.order_headers, t.shop_days, p)


def official_shop_share_monthly(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Official brand shops' share of orders and GMV per month."""
    t, p = _setup(spark, root, params)
    return sellers.official_shop_share_monthly(t.order_headers, t.shop_days, p)


def order_status_mix_monthly(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Counted orders and GMV per month and final status."""
    t, p = _setup(spark, root, params)
    return sales.order_status_mix_monthly(t.order_headers, p)


# Catalog and promotions ---------------------------------------------------

def top_categories_by_lines(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Top five categories by net lines per month."""
    t, p = _setup(spark, root, params)
    return catalog.top_categories_by_lines(t.order_lines, p)


def top_items_by_lines(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Top ten items by net lines per category."""
    t, p = _setup(spark, root, params)
    return catalog.top_items_by_lines(t.order_lines, p)


def category_net_rate_monthly(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Net and excluded line rates per month and category."""
    t, p = _setup(spark, root, params)
    return catalog.category_net_rate_monthly(t.order_lines, p)


def unmapped_categories(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Line categories the current mapping does not know."""
    t, p = _setup(spark, root, params)
    return catalog.unmapped_categories(t.order_lines, t.category_clusters, p)


def category_mapping_history(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """History of category-to-cluster mappings."""
    t, _ = _setup(spark, root, params)
    return catalog.category_mapping_history(t.category_clusters)


def promotion_snapshot_diff(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Promotion changes between the last two loads."""
    t, _ = _setup(spark, root, params)
    return catalog.promotion_snapshot_diff(t.fsv_promotions)


def promotion_usage_monthly(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Monthly orders and GMV per free-shipping promotion."""
    t, p = _setup(spark, root, params)
    return catalog.promotion_usage_monthly(t.order_headers, t.fsv_promotions, p)


# Data quality -------------------------------------------------------------

def duplicate_order_lines(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Order lines repeated exactly."""
    t, _ = _setup(spark, root, params)
    return quality.duplicate_order_lines(t.order_lines)


def orphan_logistics_events(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Logistics events of unknown orders."""
    t, _ = _setup(spark, root, params)
    return quality.orphan_logistics_events(t.logistics_events, t.order_headers)


def cluster_overlap_shop_days(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Shop-days in several seller clusters."""
    t, p = _setup(spark, root, params)
    return quality.cluster_overlap_shop_days(
        dimensions.shop_day_clusters(t.order_lines, t.shop_days, t.category_clusters, p)
    )


def legacy_cost_conflicts(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Orders with conflicting legacy shipping costs."""
    t, _ = _setup(spark, root, params)
    return quality.legacy_cost_conflicts(t.shipping_costs_2020)


def order_time_validation(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Orders with a missing or invalid creation time."""
    t, _ = _setup(spark, root, params)
    return quality.order_time_validation(t.order_headers)


def missing_fx_days(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Ad days without an exchange rate."""
    t, p = _setup(spark, root, params)
    return quality.missing_fx_days(t.ad_spend_daily, t.fx_rates, p)


# Delivery -----------------------------------------------------------------

def pickup_lead_time(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Hours from scheduling to pickup per order."""
    t, _ = _setup(spark, root, params)
    return delivery.pickup_lead_time(t.logistics_events)


def logistics_status_funnel(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Monthly logistics funnel."""
    t, p = _setup(spark, root, params)
    return delivery.logistics_status_funnel(t.order_headers, t.logistics_events, p)


def carrier_mix_monthly(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Monthly orders and GMV per normalised shipping channel."""
    t, p = _setup(spark, root, params)
    return delivery.carrier_mix_monthly(t.order_headers, p)


def logistics_cost_by_carrier_monthly(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Monthly subsidised shipping cost per carrier."""
    t, p = _setup(spark, root, params)
    return delivery.logistics_cost_by_carrier_monthly(logistics.subsidised_shipments(t, p), t.order_headers, p)


def promotion_shipping_roi(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Subsidised shipping cost against GMV per promotion and month."""
    t, p = _setup(spark, root, params)
    return delivery.promotion_shipping_roi(logistics.subsidised_shipments(t, p), t.order_headers, p)


# Advertising --------------------------------------------------------------

def ads_roas_by_shop_month(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Return on ad spend per shop and month."""
    t, p = _setup(spark, root, params)
    return ads.ads_roas_by_shop_month(t.ad_spend_daily, t.fx_rates, t.order_headers, p)


def ads_revenue_asof_rate(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Daily ad revenue at the latest known rate."""
    t, p = _setup(spark, root, params)
    return ads.ads_revenue_asof_rate(t.ad_spend_daily, t.fx_rates, p)


# Order profit -------------------------------------------------------------

def _line_amounts(tables: Tables, p: ReportParams) -> DataFrame:
    """Fees and incentive cost per order id, stored once for the readers that need them."""
    path = f"{run_folder(tables.spark, 'order_line_amounts')}/table"
    ledger.order_line_amounts(tables.order_lines, p).write.parquet(path)
    return tables.spark.read.parquet(path)


def order_profit_ledger(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Fees, subsidies, shipping and contribution of every order.

    Amounts of lines without an order are listed in a table of their own, whose place is logged.
    """
    t, p = _setup(spark, root, params)
    amounts = _line_amounts(t, p)
    unmatched = f"{run_folder(spark, 'lines_without_order')}/table"
    ledger.lines_without_order(t.order_headers, amounts, p).write.parquet(unmatched)
    LOG.info("order_profit_ledger: net lines without an order are listed in %s", unmatched)
    return ledger.order_profit_ledger(t.order_headers, amounts, logistics.subsidised_shipments(t, p), p).select(
        *ledger.LEDGER_COLUMNS
    )


def lines_without_order(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Fees and incentive costs that no order of the ledger accounts for."""
    t, p = _setup(spark, root, params)
    return ledger.lines_without_order(t.order_headers, ledger.order_line_amounts(t.order_lines, p), p)


def shipping_cost_waterfall(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Shipping costs by whether, and why not, they reach the reports."""
    t, p = _setup(spark, root, params)
    return ledger.shipping_cost_waterfall(t, p)


def subsidised_acquisition_payback(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """What buyers contribute after a subsidised first order, against the others."""
    t, p = _setup(spark, root, params)
    orders = ledger.order_profit_ledger(
        t.order_headers, ledger.order_line_amounts(t.order_lines, p), logistics.subsidised_shipments(t, p), p
    )
    return ledger.acquisition_payback(orders, p)


def gmv_growth_drivers(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """GMV growth over a year by driver."""
    t, p = _setup(spark, root, params)
    return growth.gmv_growth_drivers(t.order_headers, p)


def growth_cube(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Monthly orders, buyers, GMV and contribution by category, seller type and free shipping, with subtotals."""
    t, p = _setup(spark, root, params)
    amounts = ledger.order_line_amounts(t.order_lines, p)
    orders = ledger.order_profit_ledger(
        t.order_headers, amounts, logistics.subsidised_shipments(t, p), p, keep=("fsv_promotion_id", "is_bi_excluded")
    )
    return cube.growth_cube(orders, t.order_lines, t.shop_days, t.category_clusters, t.fsv_promotions)


def report_restatement(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """What the newest category and promotion loads changed in the cluster report."""
    t, p = _setup(spark, root, params)
    return restatement.report_restatement(t, p)


def shipping_cost_accruals(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Estimated shipping cost not billed yet; the orders behind it are written to a logged place."""
    t, p = _setup(spark, root, params)
    folder = run_folder(spark, "shipping_cost_accruals")
    accruals.orders_owed_shipping(t, p).write.parquet(f"{folder}/orders")
    owed = spark.read.parquet(f"{folder}/orders")
    owed.where("net_cost is null").drop("net_cost").write.parquet(f"{folder}/unbilled_orders.parquet")
    LOG.info("shipping_cost_accruals: unbilled orders are in %s/unbilled_orders.parquet", folder)
    return accruals.shipping_cost_accruals(owed)


# Items --------------------------------------------------------------------

def items_bought_together(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """The ten most frequent companions of each item."""
    t, p = _setup(spark, root, params)
    return baskets.items_bought_together(t.order_lines, p)


def item_category_repair(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """The category each item's lines should carry; the repaired lines are written too, to a logged place."""
    t, _ = _setup(spark, root, params)
    folder = run_folder(spark, "item_category_repair")
    category_repair.item_category_repair(t.order_lines, t.category_clusters).write.parquet(f"{folder}/items")
    repairs = spark.read.parquet(f"{folder}/items")
    lines = category_repair.repaired_order_lines(t.order_lines, t.category_clusters, repairs)
    lines.write.parquet(f"{folder}/order_lines.parquet")
    LOG.info("item_category_repair: repaired order lines are in %s/order_lines.parquet", folder)
    return repairs


# Time series --------------------------------------------------------------

def weekday_order_profile(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Orders and GMV by day of the week per year."""
    t, p = _setup(spark, root, params)
    return timeseries.weekday_order_profile(t.order_headers, p)


def hourly_order_profile(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Orders and GMV by hour of day per year."""
    t, p = _setup(spark, root, params)
    return timeseries.hourly_order_profile(t.order_headers, p)


def sale_day_uplift(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """GMV uplift of double-date sale days."""
    t, p = _setup(spark, root, params)
    return timeseries.sale_day_uplift(t.order_headers, p)


def daily_gmv_anomalies(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Days with anomalous GMV."""
    t, p = _setup(spark, root, params)
    return timeseries.daily_gmv_anomalies(t.order_headers, p)


# Approximate and sampled --------------------------------------------------

def approx_distinct_buyers_monthly(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Estimated distinct buyers and sellers per month."""
    t, p = _setup(spark, root, params)
    return approx.approx_distinct_buyers_monthly(t.order_headers, p)


def approx_order_value_quantiles(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Estimated order value percentiles per month."""
    t, p = _setup(spark, root, params)
    return approx.approx_order_value_quantiles(t.order_headers, p)


def approx_heavy_hitter_shops(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Shops with at least 1% of a month's lines."""
    t, p = _setup(spark, root, params)
    return approx.approx_heavy_hitter_shops(t.order_lines, p)


def stratified_order_sample(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Up to 100 sampled counted orders per month."""
    t, p = _setup(spark, root, params)
    return approx.stratified_order_sample(t.order_headers, p)


# Streaming ----------------------------------------------------------------

def table_stream_source(root: str, name: str) -> str:
    """A stream source path matching exactly the table's file or folder under ``root``.

    File stream sources need a folder or a glob; a one-character class turns
    the table path into a glob that matches only itself.
    """
    leaf = f"{name}.parquet"
    return f"{root.rstrip('/')}/[{leaf[0]}]{leaf[1:]}"


def _stream_paths(spark: SparkSession, root: str, table: str, purpose: str) -> streams.StreamPaths:
    folder = run_folder(spark, purpose)
    return streams.StreamPaths(
        source=table_stream_source(root, table), output=f"{folder}/table", checkpoint=f"{folder}/checkpoint"
    )


def streaming_logistics_dedup(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Distinct logistics events appended once by a stream."""
    paths = _stream_paths(spark, root, "logistics_events", "logistics_dedup")
    streams.logistics_dedup_stream(spark, paths)
    return streams.read_clean_logistics_events(spark, paths.output)


def logistics_milestones_stream(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Per-order milestone times kept current by a stream."""
    paths = _stream_paths(spark, root, "logistics_events", "logistics_milestones")
    streams.logistics_milestones_stream(spark, paths)
    return read_keyed_table(spark, paths.output).select(
        "orderid", "first_scheduled_at", "first_picked_up_at", "first_failed_at", "last_status", "events"
    )


def streaming_daily_order_totals(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Daily order totals kept current by a stream."""
    _, p = _setup(spark, root, params)
    paths = _stream_paths(spark, root, "order_headers", "daily_order_totals")
    streams.daily_order_totals_stream(spark, paths, p)
    return streams.read_daily_order_totals(spark, paths.output)


def streaming_ads_spend_daily(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Per-shop daily ad spend kept current by a stream."""
    paths = _stream_paths(spark, root, "ad_spend_daily", "ads_spend_daily")
    streams.ads_spend_daily_stream(spark, paths)
    return read_keyed_table(spark, paths.output).select(
        "grass_date", "shop_id", "adverts", "spend_local", "impressions", "active_adverts"
    )


def streaming_pickup_overdue(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Orders whose pickup is more than 48 hours overdue, from a stream of logistics events."""
    paths = _stream_paths(spark, root, "logistics_events", "pickup_times")
    streams.pickup_times_stream(spark, paths)
    return streams.read_overdue_pickups(spark, paths.output)


# Pipelines ----------------------------------------------------------------

def order_lines_ingest(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Validated ingest of the order-line files into a day-partitioned clean table."""
    folder = run_folder(spark, "order_lines_ingest")
    source = table_stream_source(root, "order_lines")
    report = ingest.ingest_order_lines(
        spark, source, f"{folder}/clean", f"{folder}/quarantine", f"{folder}/checkpoint",
        check_source=f"{root.rstrip('/')}/order_lines.parquet",
    )
    LOG.info("order_lines_ingest: %s", report)
    return ingest.read_clean_order_lines(spark, f"{folder}/clean")


def order_headers_upsert(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Order headers merged into an empty orders table keyed by order id."""
    t, _ = _setup(spark, root, params)
    folder = run_folder(spark, "order_headers_upsert")
    report = upsert.merge_order_headers(spark, t.order_headers, f"{folder}/orders", f"{folder}/quarantine")
    LOG.info("order_headers_upsert: %s", report)
    return upsert.read_orders_table(spark, f"{folder}/orders")


def growth_report_refresh(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """The stored cluster report after a refresh run."""
    t, p = _setup(spark, root, params)
    folder = run_folder(spark, "growth_report_refresh")
    report = refresh.refresh_cluster_report(t, f"{folder}/report", p)
    LOG.info("growth_report_refresh: %s", report)
    return refresh.read_stored_report(spark, f"{folder}/report")


def growth_reports_nightly(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Both growth reports, checked, computed and published in one run."""
    t, p = _setup(spark, root, params)
    published = f"{run_folder(spark, 'growth_reports')}/reports"
    for check in nightly.run_nightly_reports(t, published, p):
        LOG.info("growth_reports_nightly: %s", check)
    return nightly.read_published(spark, published, p.as_of)


# Models -------------------------------------------------------------------

def pickup_failure_model(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Failed-pickup risk of orders from the current cost period (AUC logged)."""
    t, p = _setup(spark, root, params)
    result = models.pickup_failure_model(t.order_headers, t.logistics_events, p)
    LOG.info("pickup_failure_model: %s = %.4f", result.metric_name, result.metric)
    return result.scores


def buyer_value_model(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Predicted GMV per buyer over the last 180 days before as_of (rank correlation logged)."""
    t, p = _setup(spark, root, params)
    result = models.buyer_value_model(t.order_headers, p)
    LOG.info("buyer_value_model: %s = %.4f", result.metric_name, result.metric)
    return result.scores


def seller_churn_model(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Risk that a recently active seller stops selling for 90 days (AUC logged)."""
    t, p = _setup(spark, root, params)
    path = f"{run_folder(spark, 'shop_days_sold')}/table"
    seller_churn.shop_days_sold(t.order_headers, p).write.parquet(path)
    result = seller_churn.seller_churn_model(spark.read.parquet(path), p)
    LOG.info("seller_churn_model: %s = %.4f", result.metric_name, result.metric)
    return result.scores


def gmv_forecast_by_cluster(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Three-month GMV and order forecast per cluster."""
    t, p = _setup(spark, root, params)
    return models.gmv_forecast_by_cluster(reports.cluster_growth_report(t, p), p)


def shop_segments_kmeans(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """K-means segments of shops."""
    t, p = _setup(spark, root, params)
    return models.shop_segments_kmeans(t.order_headers, t.order_lines, t.ad_spend_daily, p)
