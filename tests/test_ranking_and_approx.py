"""Distributed ranking against brute force; approximate and sampled queries against exact answers."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import duckdb_over
from tradelens import jobs
from tradelens.operators.ranking import global_positions, top_k_per_group


def test_global_positions_match_a_sort(spark):
    rng = random.Random(3)
    # A hot leading value holding about a third of the rows, plus nulls.
    rows = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, k int, v double")
    order = [F.col("k").asc_nulls_first(), F.col("v").desc(), F.col("id").asc()]
    got = {r["id"]: r["pos"] for r in global_positions(df, order, "pos", ranges=5).collect()}
    expected = sorted(rows, key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, -r[2], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expected)}


def test_top_k_per_group_keeps_k_unique_ranks(spark):
    rows = [(g, i, i % 7) for g in range(4) for i in range(50)]
    df = spark.createDataFrame(rows, "g int, id int, v int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 5).collect()
    for g in range(4):
        ranks = sorted((r["rank"], r["id"]) for r in got if r["g"] == g)
        want = sorted([(v, i) for (gg, i, v) in rows if gg == g], key=lambda t: (-t[0], t[1]))[:5]
        assert [i for _, i in ranks] == [i for _, i in want]


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


WINDOW_ORDERS = """
WITH o AS (
  SELECT *, CASE WHEN regexp_full_match(create_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  AND try_strptime(create_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
             THEN CAST(substr(create_datetime, 1, 10) AS DATE) END AS d
  FROM order_headers)
SELECT * FROM o WHERE d BETWEEN DATE '2015-01-01' AND DATE '2021-09-21'
"""


def test_approx_distinct_within_two_percent(spark, root):
    got = {(r["year"], r["month"]): r for r in jobs.approx_distinct_buyers_monthly(spark, root).collect()}
    exact = duckdb_over(root).execute(
        f"SELECT year(d), month(d), count(DISTINCT buyer_id), count(DISTINCT shop_id) FROM ({WINDOW_ORDERS}) GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(exact)
    for y, m, buyers, sellers in exact:
        assert abs(got[(y, m)]["buyers_estimate"] - buyers) <= 0.02 * buyers
        assert abs(got[(y, m)]["sellers_estimate"] - sellers) <= 0.02 * sellers


def test_approx_quantiles_within_one_percent(spark, root):
    got = {(r["year"], r["month"]): r for r in jobs.approx_order_value_quantiles(spark, root).collect()}
    values = {}
    for y, m, v in duckdb_over(root).execute(
        f"SELECT year(d), month(d), CAST(gmv_usd AS DOUBLE) FROM ({WINDOW_ORDERS}) WHERE is_bi_excluded = 0"
    ).fetchall():
        values.setdefault((y, m), []).append(v)
    assert set(got) == set(values)
    for key, vs in values.items():
        vs.sort()
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = vs[max(math.ceil(q * len(vs)), 1) - 1]
            assert abs(got[key][col] - exact) <= 0.01 * abs(exact) + 1e-9


def test_stratified_sample_is_uniform_sized_and_reproducible(spark, root):
    sample = jobs.stratified_order_sample(spark, root).collect()
    again = jobs.stratified_order_sample(spark, root).collect()
    assert sorted(r["order_id"] for r in sample) == sorted(r["order_id"] for r in again)
    eligible = duckdb_over(root).execute(
        f"SELECT year(d), month(d), order_id, shop_id, gmv_usd FROM ({WINDOW_ORDERS}) WHERE is_bi_excluded = 0"
    ).fetchall()
    by_month = {}
    for y, m, oid, shop, gmv in eligible:
        by_month.setdefault((y, m), {})[oid] = (shop, gmv)
    counts = {}
    for r in sample:
        counts[(r["year"], r["month"])] = counts.get((r["year"], r["month"]), 0) + 1
        assert by_month[(r["year"], r["month"])][r["order_id"]] == (r["shop_id"], r["gmv_usd"])
    assert len({r["order_id"] for r in sample}) == len(sample)
    for key, members in by_month.items():
        assert counts.get(key, 0) == min(100, len(members))
