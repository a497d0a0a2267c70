"""Ingest, upsert and refresh: reruns change nothing, later data replaces earlier data.

Rows built here are made up for the test.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tradelens import ReportParams, Tables
from tradelens.plans.refresh import read_stored_report, refresh_cluster_report
from tradelens.plans.reports import cluster_growth_report
from tradelens.sources.ingest import SchemaMismatchError, ingest_order_lines, read_clean_order_lines
from tradelens.sources.tables import SCHEMAS
from tradelens.sources.upsert import merge_order_headers, read_orders_table

MONEY = pa.decimal128(18, 2)
LINE_TYPES = pa.schema(
    [("order_id", pa.int64()), ("shop_id", pa.int64()), ("create_datetime", pa.string()), ("item_id", pa.int64()),
     ("item_name", pa.string()), ("level1_category", pa.string()), ("is_net_order", pa.int32()),
     ("bi_exclude_reason", pa.string()), ("pv_voucher_code", pa.string())]
    + [(f.name, MONEY) for f in SCHEMAS["order_lines"].fields[9:]]
)


def _line(oid, shop, created):
    return (oid, shop, created, 7, "Mug", "Kitchen", 1, None, None, *[D("1.00")] * 8)


def _land(folder, name, rows, schema=LINE_TYPES):
    cols = list(zip(*rows))
    pq.write_table(pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)}, schema=schema),
                   os.path.join(folder, name))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="tradelens-pipe-")


def test_ingest_quarantines_and_reruns_change_nothing(spark, work):
    src = os.path.join(work, "in")
    os.makedirs(src)
    _land(src, "a.parquet", [_line(1, 5, "2021-01-01 10:00:00"), _line(1, 5, "2021-01-01 10:00:00"),
                             _line(2, None, "2021-01-02 10:00:00"), _line(3, 5, "2021-02-30 10:00:00"),
                             _line(None, 5, "2021-01-03 10:00:00"), _line(4, 6, None)])
    args = (spark, src, f"{work}/clean", f"{work}/quarantine", f"{work}/ck")
    first = ingest_order_lines(*args)
    assert (first.rows_read, first.clean_rows, first.quarantined_rows) == (6, 2, 4)
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{work}/quarantine").collect())
    assert reasons == ["invalid create_datetime", "missing create_datetime", "missing order_id", "missing shop_id"]
    again = ingest_order_lines(*args)
    assert (again.rows_read, again.clean_rows, again.quarantined_rows) == (0, 2, 4)
    _land(src, "b.parquet", [_line(9, 5, "2021-01-05 10:00:00")])
    more = ingest_order_lines(*args)
    assert (more.rows_read, more.clean_rows, more.quarantined_rows) == (1, 3, 4)
    clean = read_clean_order_lines(spark, f"{work}/clean")
    assert clean.columns[-1] == "grass_date" and len(clean.columns) == 18
    assert sorted(r["grass_date"] for r in clean.collect())[-1] == dt.date(2021, 1, 5)


def test_ingest_fails_on_a_type_mismatch(spark, work):
    src = os.path.join(work, "bad")
    os.makedirs(src)
    wrong = pa.schema([pa.field("is_net_order", pa.string()) if f.name == "is_net_order" else f for f in LINE_TYPES])
    row = list(_line(1, 5, "2021-01-01 10:00:00"))
    row[6] = "yes"
    _land(src, "a.parquet", [tuple(row)], wrong)
    with pytest.raises(SchemaMismatchError):
        ingest_order_lines(spark, src, f"{work}/clean", f"{work}/q", f"{work}/ck")


def _orders(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["order_headers"])


def test_upsert_inserts_replaces_and_ignores_repeats(spark, work):
    batch = [(1, 5, 9, "2021-01-01 10:00:00", "PAID", None, "X", 0, D("1.00")),
             (2, 5, 9, "2021-01-02 10:00:00", "PAID", None, "X", 0, D("2.00")),
             (3, 5, 9, "0000-00-00 00:00:00", "PAID", None, "X", 0, D("3.00")),
             (4, 5, 9, None, "PAID", None, "X", 0, D("4.00"))]
    table, quarantine = f"{work}/orders", f"{work}/quarantine"
    first = merge_order_headers(spark, _orders(spark, batch), table, quarantine)
    assert (first.changed_orders, first.quarantined_rows) == (2, 2)
    repeat = merge_order_headers(spark, _orders(spark, batch), table, quarantine)
    assert repeat.changed_orders == 0 and repeat.version == first.version
    later = [(2, 5, 9, "2021-01-02 10:00:00", "COMPLETED", None, "X", 0, D("2.50")),
             (5, 6, 9, "2021-01-03 10:00:00", "PAID", None, "X", 1, D("5.00"))]
    third = merge_order_headers(spark, _orders(spark, later), table, quarantine)
    assert third.changed_orders == 2 and third.version == first.version + 1
    rows = {r["order_id"]: r for r in read_orders_table(spark, table).collect()}
    assert sorted(rows) == [1, 2, 5]
    assert rows[2]["order_be_status"] == "COMPLETED" and rows[2]["gmv_usd"] == D("2.50")
    assert rows[1]["grass_date"] == dt.date(2021, 1, 1)


def test_upsert_rewrites_only_the_months_of_changed_orders(spark, work):
    order = lambda oid, created, gmv: (oid, 5, 9, created, "PAID", None, None, 0, D(gmv))
    merge = lambda *rows: merge_order_headers(spark, _orders(spark, rows), f"{work}/orders", f"{work}/quarantine")
    days = lambda: {r["order_id"]: str(r["grass_date"]) for r in read_orders_table(spark, f"{work}/orders").collect()}
    march, april = order(1, "2021-03-01 10:00:00", "1.00"), order(2, "2021-04-01 10:00:00", "2.00")
    assert merge(march, april, order(3, "2021-05-01 10:00:00", "3.00")).months_rewritten == 3
    # March is unchanged, so only April is written again.
    assert merge(march, order(2, "2021-04-01 10:00:00", "2.50")).months_rewritten == 1
    # The only order of March moves to May: both months change and March is empty.
    assert merge(order(1, "2021-05-02 10:00:00", "1.00")).months_rewritten == 2
    assert days() == {1: "2021-05-02", 2: "2021-04-01", 3: "2021-05-01"}


def test_refresh_rewrites_only_changed_months(spark, data_dir, work):
    root = os.path.join(data_dir, "sf0.001")
    params = ReportParams(as_of=dt.date(2021, 9, 22))
    tables = Tables(spark, root)
    first = refresh_cluster_report(tables, f"{work}/report", params)
    assert first.months_rewritten == first.months_total
    expected = sorted(map(tuple, cluster_growth_report(tables, params).collect()))
    assert sorted(map(tuple, read_stored_report(spark, f"{work}/report").collect())) == expected
    again = refresh_cluster_report(tables, f"{work}/report", params)
    assert again.months_rewritten == 0 and again.version == first.version + 1
    # Late rows: hold back half of one month's orders, as if they had not landed yet.
    late = F.col("create_datetime").startswith("2020-03") & (F.col("order_id") % 2 == 1)
    trimmed = tables.with_tables(order_headers=tables.order_headers.where(~late))
    changed = refresh_cluster_report(trimmed, f"{work}/report", params)
    assert 1 <= changed.months_rewritten < changed.months_total and changed.months_removed == 0
    restored = refresh_cluster_report(tables, f"{work}/report", params)
    assert restored.months_rewritten == changed.months_rewritten
    assert sorted(map(tuple, read_stored_report(spark, f"{work}/report").collect())) == expected
