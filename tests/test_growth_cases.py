"""Views of the monthly reports over small reports with gaps, nulls and zeros, worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tradelens.functions.rules import numeric_id
from tradelens.operators import growth

MONEY = "commission_fee double, service_fee double, handling_fee double, paid_ads_rev double, voucher_cost double, coin_cost double, rebate_cost double, logistics_cost double"


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_month_over_month_skips_a_missing_month(spark):
    report = spark.createDataFrame(
        [(2020, 11, 10, 100.0, 4), (2020, 12, 15, 50.0, 4), (2021, 1, 30, 0.0, 1), (2021, 2, 3, 9.0, 1), (2021, 4, 7, 8.0, 2)],
        "year int, month int, orders long, gmv double, buyers long",
    )
    got = rows(growth.growth_month_over_month(report), "year", "month")
    assert [r[5:] for r in got] == [
        (None, None, None), (0.5, -0.5, 0.0), (1.0, -1.0, -0.75), (pytest.approx(-0.9), None, 0.0), (None, None, None),
    ]


def test_year_over_year_needs_the_year_before(spark):
    report = spark.createDataFrame(
        [(2018, 5, "A", 10.0, 2), (2020, 5, "A", 30.0, 6), (2021, 5, "A", 60.0, 3), (2021, 5, "B", 1.0, 1), (2021, 6, "A", 5.0, 5)],
        "year int, month int, cluster string, gmv double, orders long",
    )
    got = rows(growth.growth_year_over_year_by_cluster(report).where("gmv_prev_year is not null"), "year")
    assert got == [(2021, 5, "A", 60.0, 3, 30.0, 6, 1.0, -0.5)]
    total = rows(growth.cumulative_gmv_by_cluster(report), "cluster", "year", "month")
    assert [r[4:] for r in total] == [(10.0, 2), (40.0, 8), (100.0, 11), (105.0, 16), (1.0, 1)]


def test_rates_with_missing_finance(spark):
    report = spark.createDataFrame(
        [(2021, 1, "A", 200.0, 4.0, None, 6.0, 10.0, 1.0, 2.0, None, 7.0), (2021, 2, "A", 0.0, *[None] * 7, 5.0)],
        f"year int, month int, cluster string, gmv double, {MONEY}",
    )
    assert [r[2:] for r in rows(growth.take_rate_monthly(report), "month")] == [(10.0, 200.0, 0.05), (None, 0.0, None)]
    assert [r[2:] for r in rows(growth.subsidy_ratio_monthly(report), "month")] == [(10.0, 200.0, 0.05, 10.0), (5.0, 0.0, None, -5.0)]
    assert [r[4:] for r in rows(growth.cluster_unit_economics(report), "month")] == [
        (10.0, 10.0, 10.0, 0.05, 0.05, 0.05, 10.0, 0.05), (0.0, 0.0, 5.0, None, None, None, -5.0, None),
    ]


def test_an_id_with_a_line_break_is_no_number(spark):
    ids = spark.createDataFrame([("37\n",), ("0037",), ("x",)], "id string")
    assert [r[0] for r in ids.select(numeric_id(F.col("id"))).collect()] == [None, 37, None]
