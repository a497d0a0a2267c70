"""The order profit ledger, what is built on it, and the nightly job, over a small marketplace worked out by hand.

All rows are made up for the test.
"""

import datetime as dt
import pathlib
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.test_golden import AS_OF, tables
from tradelens import ReportParams
from tradelens.operators import ledger, logistics, sales
from tradelens.plans import nightly
from tradelens.plans.reports import cluster_growth_report, platform_growth_report
from tradelens.sources.tables import SCHEMAS

PARAMS = ReportParams(as_of=AS_OF)


def _ledger(t):
    amounts = ledger.order_line_amounts(t.order_lines, PARAMS)
    return ledger.order_profit_ledger(t.order_headers, amounts, logistics.subsidised_shipments(t, PARAMS), PARAMS)


def _with_lines(spark, t, *lines):
    return t.with_tables(order_lines=t.order_lines.unionByName(spark.createDataFrame(list(lines), SCHEMAS["order_lines"])))


def test_ledger_has_one_row_per_order(tables):
    got = [tuple(r)[:1] + tuple(r)[5:] for r in _ledger(tables).orderBy("order_id").collect()]
    assert [r[0] for r in got] == [1, 2, 3, 4]
    assert [r[1:] for r in got] == [
        pytest.approx((100.0, 36.0, 12.0, 2.0, 22.0)),
        pytest.approx((0.0, 0.0, 3.0, 0.0, -3.0)),
        pytest.approx((30.0, 5.0, 2.0, 0.0, 3.0)),
        pytest.approx((20.0, 0.0, 0.0, 7.0, -7.0)),
    ]


def test_ledger_shipping_adds_up_to_the_monthly_sales(tables):
    facts = sales.order_facts(tables.order_headers, logistics.subsidised_shipments(tables, PARAMS), PARAMS)
    monthly = sales.sales_monthly(facts).agg(F.sum("logistics_cost")).first()[0]
    assert _ledger(tables).agg(F.sum("logistics_cost")).first()[0] == pytest.approx(monthly) == 9.0


def test_lines_without_an_order_are_listed(spark, tables):
    # Order 99 does not exist, and order 5 was created after the window.
    lost = (99, 10, "2021-01-09 10:00:00", 1, "item", "Phones", 1, None, None, D("11"), None, None, D("1"), None, None, None, None)
    t = _with_lines(spark, tables, lost, (5, 10, "2021-01-31 10:00:00", *lost[3:]))
    amounts = ledger.order_line_amounts(t.order_lines, PARAMS)
    got = ledger.lines_without_order(t.order_headers, amounts, PARAMS).orderBy("order_id").collect()
    assert [r[0] for r in got] == [5, 99]
    assert [tuple(r)[1:] for r in got] == [pytest.approx((10.0, 1.0))] * 2


def test_every_shipping_cost_has_one_outcome(spark, tables):
    more = [(77, D("5"), *[D("0")] * 6), (5, None, *[D("0")] * 6), (4, D("2"), *[D("0")] * 6)]
    costs = tables.shipping_costs.unionByName(spark.createDataFrame(more, SCHEMAS["shipping_costs"]))
    old = tables.shipping_costs_2020.unionByName(spark.createDataFrame([(1, D("6"))], SCHEMAS["shipping_costs_2020"]))
    t = tables.with_tables(shipping_costs=costs, shipping_costs_2020=old)
    got = {(r.source, r.outcome): (r.orders, r.cost) for r in ledger.shipping_cost_waterfall(t, PARAMS).collect()}
    assert got == {
        ("current", "reported"): (1, 2.0),
        ("current", "not_picked_up"): (1, 9.0),
        ("current", "carrier"): (1, 9.0),
        ("current", "no_order"): (1, 5.0),
        ("current", "outside_period"): (2, 2.0),
        ("legacy", "reported"): (1, 7.0),
        ("legacy", "outside_period"): (1, 6.0),
    }


def test_payback_follows_buyers_from_their_first_order(tables):
    got = [tuple(r) for r in ledger.acquisition_payback(_ledger(tables), PARAMS).orderBy("year", "month").collect()]
    assert got == [
        (2020, 12, True, 1, 0, 7.0, 0.0, 0.0, False),
        (2021, 1, True, 2, 1, 17.0, 3.0, pytest.approx(3 / 17), False),
    ]


def test_payback_window_and_ties(spark):
    day = dt.date
    rows = [
        # Buyer 1 orders twice in one second: order 11 is the first. The third order is on day 180, the fourth after it.
        (12, 1, day(2020, 1, 31), "2020-01-31 08:00:00", 0.0, 0.0, 4.0), (11, 1, day(2020, 1, 31), "2020-01-31 08:00:00", 0.0, 0.0, 1.0),
        (13, 1, day(2020, 7, 29), "2020-07-29 08:00:00", 9.0, 0.0, 2.0), (14, 1, day(2020, 7, 30), "2020-07-30 08:00:00", 0.0, 0.0, 100.0),
        # A shipping refund makes buyer 2's subsidy negative.
        (21, 2, day(2020, 1, 1), "2020-01-01 08:00:00", 1.0, -2.0, 1.0),
    ]
    types = "order_id long, buyer_id long, grass_date date, created string, incentive_cost double, logistics_cost double, contribution double"
    got = lambda as_of: [tuple(r) for r in ledger.acquisition_payback(spark.createDataFrame(rows, types), ReportParams(as_of=as_of)).collect()]
    assert got(day(2020, 7, 30)) == [(2020, 1, False, 2, 1, -1.0, 6.0, None, True)]
    assert got(day(2020, 7, 29))[0][-1] is False


def test_nightly_run_publishes_both_reports_or_none(spark, tables):
    bad = [(90, 10, 1, None, "PAID", None, "Standard", 0, D("1")), (91, 10, 1, "0000-00-00 00:00:00", "PAID", None, "Standard", 0, D("1"))]
    headers = tables.order_headers.unionByName(spark.createDataFrame(bad, SCHEMAS["order_headers"]))
    t = tables.with_tables(order_headers=headers)
    work = tempfile.mkdtemp(prefix="tradelens-nightly-")
    published = f"{work}/published"

    def report():
        return sorted(map(str, nightly.read_published(spark, published, AS_OF).collect()))

    checks = nightly.run_nightly_reports(t, published, PARAMS, work)
    assert checks == [nightly.TableCheck("order_lines", 5, 5, 0), nightly.TableCheck("order_headers", 7, 5, 2)]
    columns = nightly.REPORT_COLUMNS
    want = [
        {**r.asDict(), "report": name, "cluster": r.asDict().get("cluster")}
        for name, plan in (("cluster", cluster_growth_report), ("platform", platform_growth_report))
        for r in plan(tables, PARAMS).collect()
    ]
    first = report()
    assert len(first) == len(want) == 6
    got = {(r.report, r.year, r.month, r.cluster): tuple(r) for r in nightly.read_published(spark, published, AS_OF).collect()}
    assert got == {(r["report"], r["year"], r["month"], r["cluster"]): tuple(r[c] for c in columns) for r in want}
    # A run that fails half way publishes nothing; a further run in another row order repeats the rows.
    broken = t.ad_spend_daily.withColumn("shop_id", F.raise_error(F.lit("unreadable")).cast("long"))
    with pytest.raises(Exception, match="unreadable"):
        nightly.run_nightly_reports(t.with_tables(ad_spend_daily=broken), published, PARAMS, work)
    assert report() == first
    nightly.run_nightly_reports(t.with_tables(order_headers=headers.repartition(5)), published, PARAMS, work)
    assert report() == first


def test_clean_rows_of_some_days_and_the_quarantine(spark):
    times = ["2021-01-31 23:59:59", "2021-02-01 00:00:00", "2021-02-03 12:00:00", "2021-02-04 00:00:00", "2021-02-30 10:00:00", None]
    lines = [(i, 1, c, 1, "item", *[None] * 12) for i, c in enumerate(times)]
    path = tempfile.mkdtemp(prefix="tradelens-clean-") + "/lines"
    nightly.store_checked(spark.createDataFrame(lines, SCHEMAS["order_lines"]), path)
    # The other month's file is made unreadable for the test, so reading it would fail.
    for file in pathlib.Path(path).glob("status=clean/month=2021-01/*.parquet"):
        file.write_bytes(b"no parquet")
        file.with_name(f".{file.name}.crc").unlink()
    few = nightly.read_clean(spark, path, "order_lines", dt.date(2021, 2, 1), dt.date(2021, 2, 3))
    assert sorted(r.order_id for r in few.collect()) == [1, 2]
    bad = nightly.read_quarantine(spark, path, "order_lines").collect()
    assert sorted((r.order_id, r.reason) for r in bad) == [(4, "invalid create_datetime"), (5, "missing create_datetime")]
