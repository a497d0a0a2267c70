"""Model quality bars on held-out data, and physical-plan properties of the reports."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tradelens import Tables
from tradelens.config import standard_params
from tradelens.operators import sales, sellers
from tradelens.plans.reports import cluster_growth_report, platform_growth_report, reusable_shop_day_clusters


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.01"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [platform_growth_report, cluster_growth_report])
def test_report_plans_stay_in_the_jvm_and_never_cross_join(tables, report):
    plan = _plan(report(tables, standard_params()))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_window_filter_reaches_the_parquet_scan(tables):
    plan = _plan(platform_growth_report(tables, standard_params()))
    assert "GreaterThanOrEqual(create_datetime,2015-01-01)" in plan
    assert "LessThan(create_date" in plan


def test_as_of_defaults_to_today():
    from tradelens import ReportParams

    assert ReportParams().resolved().as_of == dt.date.today()


@pytest.mark.parametrize(
    "change",
    [{}, {"legacy_cost_start": dt.date(2020, 9, 1), "legacy_cost_end": dt.date(2021, 2, 28)}],
    ids=["disjoint periods", "overlapping periods"],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_subsidised_shipments_equal_the_distinct_union_of_both_periods(spark, data_dir, folder, change):
    from dataclasses import replace

    from tradelens.operators import logistics

    t = Tables(spark, os.path.join(data_dir, folder))
    p = replace(standard_params(), **change).resolved()
    cost = F.col("scheduled_net_cpo").cast("decimal(28,2)")
    expected = (
        logistics.shipments_current_period(t, p).withColumn("scheduled_net_cpo", cost)
        .unionByName(logistics.shipments_legacy_period(t, p).withColumn("scheduled_net_cpo", cost))
        .distinct()
    )
    got = logistics.subsidised_shipments(t, p)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_buyer_overlap_explains_the_cluster_buyer_gap(tables):
    p = standard_params()
    overlap = {
        (r["year"], r["month"]): r
        for r in sales.buyer_cluster_overlap_monthly(
            tables.order_headers, reusable_shop_day_clusters(tables, p), p
        ).collect()
    }
    platform = {(r["year"], r["month"]): r["buyers"] for r in platform_growth_report(tables, p).collect()}
    cluster_sums = (
        cluster_growth_report(tables, p).groupBy("year", "month").agg(F.sum("buyers").alias("s")).collect()
    )
    assert {k: r["buyers"] for k, r in overlap.items()} == {k: v for k, v in platform.items() if v}
    assert {k: r["cluster_buyer_sum"] for k, r in overlap.items()} == {
        (r["year"], r["month"]): r["s"] for r in cluster_sums if r["s"]
    }
    for r in overlap.values():
        # Each buyer in several clusters is counted at least once more in the cluster sum.
        assert r["cluster_buyer_sum"] - r["buyers"] >= r["multi_cluster_buyers"]
        assert (r["multi_cluster_buyers"] == 0) == (r["cluster_buyer_sum"] == r["buyers"])


def test_seller_cohort_sizes_are_the_new_sellers_of_each_month(tables):
    p = standard_params()
    cohorts = {
        (r["cohort_year"], r["cohort_month"]): r["cohort_size"]
        for r in sellers.seller_cohort_gmv(tables.order_headers, p).where(F.col("months_since") == 0).collect()
    }
    churn = {
        (r["year"], r["month"]): r["new_sellers"]
        for r in sellers.seller_activity_churn(tables.order_headers, p).where(F.col("new_sellers") > 0).collect()
    }
    assert cohorts == churn
