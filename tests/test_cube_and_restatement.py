"""The growth cube, restatements and shipping accruals: what must add up, and small cases worked out by hand.

All added rows are made up for the test.
"""

import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.test_golden import AS_OF, tables
from tradelens import ReportParams, jobs
from tradelens.operators import accruals, cube
from tradelens.plans.restatement import report_restatement, without_newest_load
from tradelens.sources.tables import SCHEMAS

PARAMS = ReportParams(as_of=AS_OF)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cube_parts_add_up(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = jobs.growth_cube(spark, root).collect()
    keys = [tuple(r)[:5] for r in rows]
    assert len(set(keys)) == len(keys)
    got = {k: tuple(r)[5:] for k, r in zip(keys, rows)}
    for at in (2, 3, 4):
        parts = {}
        for key, (orders, buyers, gmv, contribution) in got.items():
            if key[at] is not None:
                whole = parts.setdefault((*key[:at], None, *key[at + 1 :]), [0, 0, 0.0, 0.0])
                for i, n in enumerate((orders, buyers, gmv, contribution)):
                    whole[i] += n
        for key, (orders, buyers, gmv, contribution) in parts.items():
            assert got[key][0] == orders and got[key][1] <= buyers
            assert got[key][2:] == pytest.approx((gmv, contribution), abs=1e-3)
    kpis = jobs.order_profit_ledger(spark, root).agg(F.sum("gmv"), F.sum("contribution")).first()
    months = [v for k, v in got.items() if k[2:] == (None, None, None)]
    assert (sum(m[2] for m in months), sum(m[3] for m in months)) == pytest.approx(tuple(kpis), abs=1e-2)


def test_subtotals_count_a_buyer_once_without_remembering_buyers(spark):
    rows = [(2021, 3, 7, "A", "CB", "none", 1), (2021, 3, 7, "A", "other", "none", 2), (2021, 3, 7, "B", "other", "FSS", 0),
            (2021, 3, 8, "A", "other", "none", 1), (2021, 3, None, "B", "CB", "FSS", 1)]
    amounts = {"gmv": F.lit(D("1.5")), "contribution": F.lit(D("0.5"))}
    parts = spark.createDataFrame(rows, ["year", "month", "buyer_id", *cube.DIMENSIONS, "orders"]).withColumns(amounts)
    result = cube._with_subtotals(parts)
    got = {tuple(r)[2:5]: tuple(r)[5:] for r in result.collect()}
    assert got[None, None, None] == (5, 2, 7.5, 2.5) and got["A", None, None] == (4, 2, 4.5, 1.5)
    assert got["A", "other", None] == (3, 2, 3.0, 1.0) and got["B", None, "FSS"] == (1, 1, 3.0, 1.0)
    assert got["B", "CB", "FSS"] == (1, 0, 1.5, 0.5) and got[None, "other", None] == (3, 2, 4.5, 1.5)


def test_cube_does_not_group_orders_by_buyer_and_subtotal(spark, data_dir):
    plan = jobs.growth_cube(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan


def test_accruals_follow_the_bills(spark, tables):
    found = lambda t: [tuple(r)[3:] for r in accruals.shipping_cost_accruals(accruals.orders_owed_shipping(t, PARAMS)).collect()]
    billed = accruals.orders_owed_shipping(tables, PARAMS).where("net_cost is not null").collect()
    assert len(billed) == 1 and found(tables) == [(1, 0, 2.0, 2.0, 0.0)]
    # A second order like the billed one, first without its cost and then with it.
    first = tables.order_headers.where(F.col("order_id") == billed[0].order_id)
    more = tables.with_tables(order_headers=tables.order_headers.unionByName(first.withColumn("order_id", F.lit(70).cast("long"))))
    events = more.logistics_events.where(F.col("orderid") == billed[0].order_id).withColumn("orderid", F.lit(70).cast("long"))
    more = more.with_tables(logistics_events=more.logistics_events.unionByName(events))
    assert found(more) == [(1, 1, 2.0, 2.0, 2.0)]
    costs = more.shipping_costs.unionByName(spark.createDataFrame([(70, D("6"), *[None] * 6)], SCHEMAS["shipping_costs"]))
    assert found(more.with_tables(shipping_costs=costs)) == [(2, 0, 8.0, 4.0, 0.0)]


def test_restatement_splits_the_change(spark, tables):
    p = tables.fsv_promotions
    single = tables.with_tables(category_clusters=_newest(tables.category_clusters), fsv_promotions=_newest(p))
    rows = report_restatement(single, PARAMS).collect()
    assert rows and all(r.value_before == r.value_after and r.from_categories == r.from_promotions == 0 for r in rows)
    # The newest load renames every cluster and funds no promotion.
    renamed = single.category_clusters.select("cat", F.lit("New").alias("group_cat"), (F.col("ingestion_timestamp") + 9).alias("ingestion_timestamp"))
    unfunded = single.fsv_promotions.withColumn("fsv_type", F.lit("none")).withColumn("ingestion_timestamp", F.col("ingestion_timestamp") + 9)
    changed = single.with_tables(
        category_clusters=single.category_clusters.unionByName(renamed.select(single.category_clusters.columns)),
        fsv_promotions=single.fsv_promotions.unionByName(unfunded),
    )
    assert without_newest_load(changed.fsv_promotions).count() == single.fsv_promotions.count()
    rows = report_restatement(changed, PARAMS).collect()
    assert {r.cluster for r in rows} >= {"New"}
    for r in rows:
        assert r.from_categories + r.from_promotions == pytest.approx((r.value_after or 0) - (r.value_before or 0), abs=2e-4)
        assert r.measure == "logistics_cost" or r.measure == "gmv" or r.from_promotions == 0
    assert any(r.from_promotions < 0 for r in rows if r.measure == "logistics_cost")


def _newest(df):
    return df.where(F.col("ingestion_timestamp") == df.agg(F.max("ingestion_timestamp")).first()[0])
