"""Streaming jobs over files that land in several batches, with late and re-sent rows and a restart.

All rows are made up for the test.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tradelens import ReportParams
from tradelens.sources.ingest import ingest_order_lines
from tradelens.sources.partitions import PartitionedTable
from tradelens.sources.tables import SCHEMAS
from tradelens.streaming import streams
from tradelens.streaming.sinks import KeyedTable, read_keyed_table

ORDER_TYPES = pa.schema([
    ("order_id", pa.int64()), ("shop_id", pa.int64()), ("buyer_id", pa.int64()), ("create_datetime", pa.string()),
    ("order_be_status", pa.string()), ("fsv_promotion_id", pa.int64()), ("shipping_carrier", pa.string()),
    ("is_bi_excluded", pa.int32()), ("gmv_usd", pa.decimal128(18, 2)),
])
EVENT_TYPES = pa.schema([
    ("log_id", pa.int64()), ("orderid", pa.int64()), ("old_status", pa.int32()), ("new_status", pa.int32()),
    ("ctime", pa.timestamp("us")),
])
AD_TYPES = pa.schema([
    ("ad_id", pa.int64()), ("shop_id", pa.int64()), ("grass_date", pa.date32()),
    ("ads_expenditure_amt_local", pa.decimal128(18, 2)), ("is_ads_active", pa.int32()),
    ("has_performance", pa.int32()), ("impression_cnt", pa.int64()),
])


def _land(folder, name, rows, schema):
    columns = list(zip(*rows))
    table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, columns)}, schema=schema)
    pq.write_table(table, os.path.join(folder, name))


def _order(oid, day, hour, excluded, gmv):
    return (oid, 1, oid % 3, f"{day} {hour:02d}:00:00", "COMPLETED", None, "Standard", excluded, D(gmv))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="tradelens-stream-")


def test_daily_order_totals_with_late_rows_and_restart(spark, work):
    src = os.path.join(work, "in")
    os.makedirs(src)
    paths = streams.StreamPaths(src, os.path.join(work, "out"), os.path.join(work, "ck"))
    params = ReportParams(as_of=dt.date(2021, 9, 22))
    first = [_order(1, "2021-03-01", 9, 0, "10.00"), _order(2, "2021-03-01", 10, 1, "5.00"),
             _order(3, "2021-03-02", 11, 0, "7.50")]
    later = [_order(4, "2021-03-05", 8, 0, "1.25"), _order(5, "2021-09-22", 8, 0, "100.00")]
    _land(src, "a.parquet", first, ORDER_TYPES)
    _land(src, "b.parquet", later, ORDER_TYPES)
    streams.daily_order_totals_stream(spark, paths, params, max_files_per_trigger=1)
    # A late order for an earlier day, a re-sent order and an invalid time land after the restart.
    late = [_order(6, "2021-03-01", 23, 0, "2.00"), _order(3, "2021-03-02", 11, 0, "7.50"),
            (7, 1, 1, "2021-03-01 25:00:00", "PAID", None, "Standard", 0, D("9.00"))]
    _land(src, "c.parquet", late, ORDER_TYPES)
    streams.daily_order_totals_stream(spark, paths, params, max_files_per_trigger=1)
    got = {r["grass_date"]: (r["orders"], r["gmv"], r["all_orders"]) for r in streams.read_daily_order_totals(spark, paths.output).collect()}
    assert got == {
        dt.date(2021, 3, 1): (2, 12.0, 3),
        dt.date(2021, 3, 2): (1, 7.5, 1),
        dt.date(2021, 3, 5): (1, 1.25, 1),
    }


def test_logistics_dedup_and_milestones_survive_restart(spark, work):
    src = os.path.join(work, "in")
    os.makedirs(src)
    t = dt.datetime
    first = [(1, 100, 0, 1, t(2021, 3, 1, 8)), (2, 100, 1, 2, t(2021, 3, 1, 12)), (3, 200, 0, 1, t(2021, 3, 2, 9))]
    second = [(2, 100, 1, 2, t(2021, 3, 1, 12)), (4, 200, 1, 4, t(2021, 3, 3, 9)), (5, 100, 2, 5, t(2021, 3, 4, 9))]
    late = [(6, 200, 0, 1, t(2021, 2, 27, 9)), (4, 200, 1, 4, t(2021, 3, 3, 9))]
    _land(src, "a.parquet", first, EVENT_TYPES)
    _land(src, "b.parquet", second, EVENT_TYPES)
    dedup = streams.StreamPaths(src, os.path.join(work, "clean"), os.path.join(work, "ck1"))
    miles = streams.StreamPaths(src, os.path.join(work, "miles"), os.path.join(work, "ck2"))
    streams.logistics_dedup_stream(spark, dedup, max_files_per_trigger=1)
    streams.logistics_milestones_stream(spark, miles, max_files_per_trigger=1)
    _land(src, "c.parquet", late, EVENT_TYPES)
    streams.logistics_dedup_stream(spark, dedup, max_files_per_trigger=1)
    streams.logistics_milestones_stream(spark, miles, max_files_per_trigger=1)
    clean = streams.read_clean_logistics_events(spark, dedup.output).collect()
    assert sorted(r["log_id"] for r in clean) == [1, 2, 3, 4, 5, 6]
    got = {r["orderid"]: r for r in read_keyed_table(spark, miles.output).collect()}
    assert got[100]["first_scheduled_at"] == t(2021, 3, 1, 8) and got[100]["first_picked_up_at"] == t(2021, 3, 1, 12)
    assert got[100]["last_status"] == 5 and got[100]["events"] == 3
    assert got[200]["first_scheduled_at"] == t(2021, 2, 27, 9) and got[200]["first_failed_at"] == t(2021, 3, 3, 9)
    assert got[200]["last_status"] == 4 and got[200]["events"] == 3


def test_ads_spend_drops_repeated_advert_days_whenever_they_arrive(spark, work):
    src = os.path.join(work, "in")
    os.makedirs(src)
    d = dt.date(2021, 3, 1)
    first = [(1, 9, d, D("1000.00"), 1, 0, 10), (2, 9, d, None, 0, 1, 5)]
    second = [(1, 9, d, D("1000.00"), 1, 0, 10), (3, 9, d, D("500.00"), 1, 1, 1), (1, 9, dt.date(2021, 3, 2), D("1.00"), 0, 0, 2)]
    _land(src, "a.parquet", first, AD_TYPES)
    paths = streams.StreamPaths(src, os.path.join(work, "out"), os.path.join(work, "ck"))
    streams.ads_spend_daily_stream(spark, paths, max_files_per_trigger=1)
    _land(src, "b.parquet", second, AD_TYPES)
    streams.ads_spend_daily_stream(spark, paths, max_files_per_trigger=1)
    got = {(r["grass_date"], r["shop_id"]): tuple(r)[2:] for r in read_keyed_table(spark, paths.output).collect()}
    assert got == {(d, 9): (3, 1500.0, 16, 2), (dt.date(2021, 3, 2), 9): (1, 1.0, 2, 0)}


def test_events_years_late_are_kept_in_any_batches(spark, work):
    day = lambda year: dt.datetime(year, 5, 1)
    files = [[(1, 10, 0, 1, day(2021))], [(2, 11, 0, 1, day(2019)), (1, 10, 0, 1, day(2021))], [(3, 10, 0, 2, day(2018))]]
    found = []
    for name, per_batch in (("one", None), ("each", 1)):
        src = os.path.join(work, name, "in")
        os.makedirs(src)
        for i, rows in enumerate(files):
            _land(src, f"{i}.parquet", rows, EVENT_TYPES)
        paths = streams.StreamPaths(src, os.path.join(work, name, "out"), os.path.join(work, name, "ck"))
        streams.logistics_dedup_stream(spark, paths, max_files_per_trigger=per_batch)
        found.append(sorted(r.log_id for r in streams.read_clean_logistics_events(spark, paths.output).collect()))
    assert found == [[1, 2, 3]] * 2


def test_tables_by_day_get_few_files(spark, work):
    src, days = os.path.join(work, "in"), [dt.datetime(2021, 5, 1 + i) for i in range(4)]
    os.makedirs(src)
    _land(src, "a.parquet", [(i, i, 0, 1, days[i % 4]) for i in range(400)], EVENT_TYPES)
    paths = streams.StreamPaths(src, os.path.join(work, "out"), os.path.join(work, "ck"))
    streams.logistics_dedup_stream(spark, paths)
    assert streams.read_clean_logistics_events(spark, paths.output).count() == 400
    lines = os.path.join(work, "lines")
    row = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["order_lines"].fields])
    made = spark.range(0, 400, 1, 8).select("id", row.alias("r")).select("id", "r.*").withColumns(
        {"order_id": F.col("id"), "shop_id": F.col("id"), "create_datetime": F.concat(F.lit("2021-05-0"), F.col("id") % 4 + 1, F.lit(" 08:00:00"))}
    )
    made.drop("id").write.parquet(lines)
    clean = os.path.join(work, "clean")
    assert ingest_order_lines(spark, lines, clean, os.path.join(work, "bad"), os.path.join(work, "ck2")).clean_rows == 400
    for table in (paths.output, clean):
        files = spark.read.parquet(table).select(F.input_file_name()).distinct().count()
        assert 4 <= files <= 4 * streams.WRITERS_PER_DAY


def test_overdue_pickups_appear_and_are_withdrawn(spark, work):
    src = os.path.join(work, "in")
    os.makedirs(src)
    paths = streams.StreamPaths(src, os.path.join(work, "out"), os.path.join(work, "ck"))
    t = dt.datetime

    def overdue():
        streams.pickup_times_stream(spark, paths, max_files_per_trigger=1)
        return {r[0]: tuple(r)[1:] for r in streams.read_overdue_pickups(spark, paths.output).collect()}

    # Order 10 is never picked up, 20 exactly at its deadline, 30 an hour after it; 40 only fails; 50 is cancelled.
    _land(src, "a.parquet", [
        (1, 10, 0, 1, t(2021, 3, 1, 8)), (2, 20, 0, 1, t(2021, 3, 1, 8)), (3, 20, 1, 2, t(2021, 3, 3, 8)),
        (4, 30, 0, 1, t(2021, 3, 1, 8)), (5, 40, 0, 1, t(2021, 3, 1, 7)), (6, 40, 1, 4, t(2021, 3, 2, 7)),
        (7, 50, 0, 1, t(2021, 3, 1, 7)), (8, 50, 1, 8, t(2021, 3, 2, 7)),
    ], EVENT_TYPES)
    assert set(overdue()) == {40}
    # Another order's event moves the clock past the deadlines of 10 and 30.
    _land(src, "b.parquet", [(9, 30, 1, 2, t(2021, 3, 3, 9)), (9, 30, 1, 2, t(2021, 3, 3, 9)), (10, 60, 0, 1, t(2021, 3, 4))], EVENT_TYPES)
    got = overdue()
    assert set(got) == {10, 30, 40}
    assert got[30] == (t(2021, 3, 1, 8), t(2021, 3, 3, 8), t(2021, 3, 3, 9)) and got[10][2] is None
    # Late events: 10 was picked up in time after all, and 20 had been scheduled a day earlier.
    _land(src, "c.parquet", [(11, 10, 1, 2, t(2021, 3, 2, 8)), (12, 20, 0, 1, t(2021, 2, 28, 8))], EVENT_TYPES)
    assert set(overdue()) == {20, 30, 40}
    assert set(overdue()) == {20, 30, 40}


def test_keyed_table_survives_a_stop_while_partitions_are_replaced(spark, work, monkeypatch):
    table = KeyedTable(work, ["id"], F.col("id") % 2)
    rows = lambda *r: spark.createDataFrame(list(r), "id long, v string")
    table.merge_batch(rows((1, "a"), (2, "a"), (3, "a")), 0)

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        whole = PartitionedTable._write
        patched.setattr(PartitionedTable, "_write", lambda self, df, name, mode: stop() if mode == "dynamic" else whole(self, df, name, mode))
        table.merge_batch(rows((1, "b")), 1)
    # The stop left a partition empty, as when its old files were removed and the new ones not yet in place.
    spark.createDataFrame([], "id long, v string").write.mode("overwrite").parquet(os.path.join(work, "table", "_part=1"))
    restarted = KeyedTable(work, ["id"], F.col("id") % 2)
    restarted.merge_batch(rows((1, "b")), 1)
    restarted.merge_batch(rows((4, "c")), 2)
    assert sorted(map(tuple, read_keyed_table(spark, work).collect())) == [(1, "b"), (2, "a"), (3, "a"), (4, "c")]
