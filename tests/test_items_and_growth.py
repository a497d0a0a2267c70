"""Item companions, category repair, growth drivers and seller churn over small made-up tables."""

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tradelens import ReportParams
from tradelens.operators import baskets, category_repair, growth, seller_churn
from tradelens.sources.tables import SCHEMAS

PARAMS = ReportParams(as_of=dt.date(2021, 9, 22))


def _line(order, item, category=None, net=1, created="2021-03-01 10:00:00"):
    return (order, 1, created, item, "item", category, net, *[None] * 10)


def _orders(spark, rows):
    full = [(i, shop, buyer, f"{day} 10:00:00", "PAID", None, "Standard", excluded, D(str(gmv)))
            for i, (shop, buyer, day, gmv, excluded) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["order_headers"])


def test_companions_match_brute_force_when_large_orders_are_sliced(spark):
    rng = random.Random(5)
    orders = {o: {rng.randrange(30) for _ in range(rng.choice([1, 2, 3, 25]))} for o in range(40)}
    rows = [_line(o, i) for o, items in orders.items() for i in items for _ in range(1 + i % 2)]
    rows += [_line(100, 1, net=0), _line(100, 2, net=0), _line(101, 3, created="2021-09-22 00:00:00")]
    lines = spark.createDataFrame(rows, SCHEMAS["order_lines"])
    alone = Counter(i for items in orders.values() for i in items)
    pairs = Counter(p for items in orders.values() for p in itertools.permutations(items, 2))
    want = []
    for item in alone:
        ranked = sorted((-n, alone[b], b) for (a, b), n in pairs.items() if a == item)[:4]
        want += [(item, r, b, -n, alone[item], m, pytest.approx(-n * len(orders) / (alone[item] * m)))
                 for r, (n, m, b) in enumerate(ranked, 1)]
    for slice_size in (3, 256):
        got = sorted(map(tuple, baskets.items_bought_together(lines, PARAMS, k=4, slice_size=slice_size).collect()))
        assert got == sorted(want, key=lambda r: r[:2])


def test_items_only_bought_alone_have_no_companions(spark):
    lines = spark.createDataFrame([_line(1, 7), _line(1, 7), _line(2, 8)], SCHEMAS["order_lines"])
    assert baskets.items_bought_together(lines, PARAMS).collect() == []


def test_category_votes_and_written_lines(spark):
    clusters = spark.createDataFrame(
        [("Phones", "E", 2), ("PHONES", "E", 2), ("Shirts", "F", 2), ("Bags", "F", 2), ("Old", "X", 1)], SCHEMAS["category_clusters"]
    )
    lines = spark.createDataFrame([
        # Item 1: two spellings of phones against one shirt; the null line is repaired, the shirt keeps its category.
        _line(1, 1, " phones "), _line(2, 1, "PHONES"), _line(3, 1, "Shirts"), _line(4, 1, None),
        # Item 2: a tie goes to the smaller name. Item 3: no line has a current category.
        _line(5, 2, "Shirts"), _line(6, 2, "Bags"), _line(7, 2, "Old"), _line(8, 3, "Old"), _line(9, 3, None),
    ], SCHEMAS["order_lines"])
    repairs = category_repair.item_category_repair(lines, clusters)
    assert sorted(map(tuple, repairs.collect())) == [(1, "PHONES", 4, 2, 2), (2, "Bags", 3, 1, 1), (3, None, 2, 0, 0)]
    written = category_repair.repaired_order_lines(lines, clusters, repairs)
    assert written.columns == lines.columns
    assert {r.order_id: r.level1_category for r in written.collect()} == {
        1: "PHONES", 2: "PHONES", 3: "Shirts", 4: "PHONES", 5: "Shirts", 6: "Bags", 7: "Bags", 8: "Old", 9: None,
    }


def test_growth_drivers_add_up_and_compare_equal_spans(spark):
    rows = [
        (1, 1, "2020-03-05", 10, 0), (1, 2, "2020-03-06", 30, 0), (1, 1, "2021-03-05", 25, 0), (1, 1, "2021-03-06", 35, 0), (1, 3, "2021-03-07", 40, 0),
        (1, 1, "2021-03-07", 999, 1),
        # September 2021 ends on the 21st, so later days of September 2020 are not compared.
        (1, 1, "2020-09-21", 50, 0), (1, 2, "2020-09-22", 70, 0), (1, 1, "2021-09-21", 50, 0),
        # No value a year earlier, and no month a year earlier.
        (1, 1, "2020-05-01", 0, 0), (1, 1, "2021-05-01", 10, 0), (1, 1, "2021-06-01", 10, 0),
    ]
    got = {(r.year, r.month): tuple(r)[2:] for r in growth.gmv_growth_drivers(_orders(spark, rows), PARAMS).collect()}
    assert set(got) == {(2021, 3), (2021, 5), (2021, 9)}
    march = got[2021, 3]
    assert march[:3] == (100.0, 40.0, 60.0) and sum(march[3:]) == pytest.approx(60.0)
    assert march[3] == pytest.approx(0.0) and march[4] > 0 and march[5] > 0
    assert got[2021, 5] == (10.0, 0.0, 10.0, None, None, None)
    assert got[2021, 9] == (50.0, 50.0, 0.0, 0.0, 0.0, 0.0)


def test_churn_score_does_not_look_ahead(spark):
    rng = random.Random(9)
    start = dt.date(2019, 1, 1)
    rows = []
    for shop in range(60):
        gap, last = rng.choice([5, 15, 40]), rng.randrange(300, 990)
        rows += [(shop, 1, start + dt.timedelta(days=d), 5, 0) for d in range(rng.randrange(gap), last, gap)]
    cutoff = PARAMS.as_of - dt.timedelta(days=90)
    days = seller_churn.shop_days_sold(_orders(spark, rows), PARAMS)
    full = seller_churn.seller_churn_model(days, PARAMS)
    cut = seller_churn.seller_churn_model(days.where(F.col("grass_date") < F.lit(cutoff)), PARAMS)
    scores = lambda result: {r.shop_id: r.churn_score for r in result.scores.collect()}
    active = {s for s, _, d, _, _ in rows if cutoff - dt.timedelta(days=90) <= d < cutoff}
    assert scores(full) == pytest.approx(scores(cut)) and set(scores(full)) == active
    assert all(0 <= v <= 1 for v in scores(full).values())


def test_churn_score_without_history(spark):
    recent = _orders(spark, [(1, 1, "2021-06-23", 5, 0), (2, 1, "2021-06-01", 5, 0)])
    got = {r.shop_id: r.churn_score for r in seller_churn.seller_churn_model(seller_churn.shop_days_sold(recent, PARAMS), PARAMS).scores.collect()}
    assert got == {1: pytest.approx(1 / 90), 2: pytest.approx(23 / 90)}
    empty = seller_churn.shop_days_sold(_orders(spark, [(1, 1, "2014-06-23", 5, 0)]), PARAMS)
    assert seller_churn.seller_churn_model(empty, PARAMS).scores.collect() == []
