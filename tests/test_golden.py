"""A hand-worked case for both reports (the expected rows were computed by hand).

All rows below are made up for the test.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from tradelens import ReportParams, Tables
from tradelens.plans.reports import cluster_growth_report, platform_growth_report
from tradelens.sources.tables import SCHEMAS

AS_OF = dt.date(2021, 2, 1)


def _t(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


@pytest.fixture(scope="module")
def tables(spark):
    d = dt.date
    orders = [
        (1, 10, 100, "2021-01-05 09:00:00", "COMPLETED", 7, "Standard", 0, D("100")),
        (2, 10, 101, "2021-01-06 23:59:59", "INVALID", 7, "Standard", 1, D("50")),
        (3, 20, 100, "2021-01-06 10:00:00", "PAID", 7, " Nhanh ", 0, D("30")),
        (4, 30, 102, "2020-12-31 12:00:00", "CANCELLED", 7, "Standard", 0, D("20")),
        (5, 10, 100, "2021-02-01 00:00:00", "PAID", 7, "Standard", 0, D("999")),
    ]
    when = {o[0]: (o[1], o[3]) for o in orders}

    def line(order, cat, net, reason, code, *amounts):
        shop, created = when[order]
        return (order, shop, created, 1, "item", cat, net, reason, code,
                *[None if a is None else D(str(a)) for a in amounts])

    lines = [
        line(1, "Phones", 1, None, "SPGC1", 11, 2.2, 1.1, 5, 1, 4, 2, 3),
        line(1, "Shirts", 1, None, "SPGC1", 22, 2.2, 1.1, 5, 1, 4, 2, 3),
        line(2, "Phones", 1, "test", None, 11, 0, 0, 2, None, 1, None, None),
        line(3, "Phones", 1, None, "XSPGC", 5.5, None, 0, 1, 1, 0, 0, 0),
        line(3, "Phones", 1, None, "XSPGC", 5.5, None, 0, 1, 1, 0, 0, 0),
    ]
    frames = {
        "order_headers": orders,
        "order_lines": lines,
        "shop_days": [(10, d(2021, 1, 5), 0, 0), (20, d(2021, 1, 6), 1, 0)],
        "category_clusters": [("Phones", "Stale", 1), ("Phones", "Electronics", 2), ("Shirts", "Fashion", 2)],
        "logistics_events": [(1, 1, 0, 2, _t("2021-01-06 00:00:00")), (2, 2, 0, 1, _t("2021-01-07 00:00:00")),
                             (3, 4, 0, 1, _t("2021-01-01 00:00:00"))],
        "fsv_promotions": [("8", "FSS", "a", 1), ("7", "FSS", "b", 2), ("x", "FSS", "c", 2)],
        "shipping_costs": [(o, D(str(c)), *[D("0")] * 6) for o, c in [(1, 1.5), (1, 0.5), (2, 9), (3, 9)]],
        "shipping_costs_2020": [(4, D("3")), (4, D("3")), (4, D("4"))],
        "fx_rates": [(d(2021, 1, 5), "VN", 20000.0), (d(2021, 1, 6), "VN", 25000.0),
                     (d(2021, 1, 7), "VN", 20000.0), (d(2021, 1, 5), "XX", 1.0)],
        "ad_spend_daily": [(1, 10, d(2021, 1, 5), D("220000"), 1, 0, 5), (2, 10, d(2021, 1, 6), D("550000"), 0, 1, 5),
                           (3, 10, d(2021, 1, 7), D("22000"), 1, 1, 5), (4, 20, d(2021, 1, 6), D("99000"), 0, 0, 5)],
    }
    return Tables(spark, None, **{k: spark.createDataFrame(v, SCHEMAS[k]) for k, v in frames.items()})


def _check(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if b is None or a is None:
                assert a is None and b is None, (g, w)
            elif isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-6, abs=1e-6), (g, w)
            else:
                assert a == b, (g, w)


def test_cluster_report_golden(tables):
    rows = cluster_growth_report(tables, ReportParams(as_of=AS_OF)).orderBy("year", "month", "cluster").collect()
    n = None
    _check([tuple(r) for r in rows], [
        (2020, 12, 1, "Others", 1, 40.0, 1, 1, n, n, n, 7.0, n, n, n, n),
        (2021, 1, 1, "CB", 1, 30.0, 1, 1, 2.0, 0.0, 0.0, 0.0, 0.0, 0.0, 5.0, 0.0),
        (2021, 1, 2, "Electronics", 1, 100.0, 1, 2, 4.0, 5.0, 6.0, 2.0, 4.0, 2.0, 30.0, 770000 / 22500 / 1.1),
        (2021, 1, 1, "Fashion", 1, 100.0, 1, 1, 2.0, 4.0, 6.0, 2.0, 4.0, 2.0, 30.0, 10.0),
    ])


def test_platform_report_golden(tables):
    rows = platform_growth_report(tables, ReportParams(as_of=AS_OF)).orderBy("year", "month").collect()
    n = None
    _check([tuple(r) for r in rows], [
        (2020, 12, 1, 1, 40.0, 1, 1, n, n, n, 7.0, n, n, n, n),
        (2021, 1, 2, 2, 130.0, 2, 2, 5.0, 3.0, 3.0, 2.0, 4.0, 2.0, 40.0, 30.0),
    ])


def test_report_is_independent_of_partitioning(spark, tables):
    params = ReportParams(as_of=AS_OF)
    base = sorted(map(tuple, platform_growth_report(tables, params).collect()))
    spread = tables.with_tables(**{n: getattr(tables, n).repartition(7) for n in ("order_headers", "order_lines")})
    assert sorted(map(tuple, platform_growth_report(spread, params).collect())) == base
