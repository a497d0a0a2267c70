"""Business rules on small hand-built rows, each checked against a plain-Python statement."""

import datetime as dt
import itertools
import unicodedata

import pytest
from pyspark.sql import functions as F

from tradelens.config import EXCLUDED_CARRIERS, LIVE_ORDER_STATUSES
from tradelens.functions.dates import is_valid_datetime_text, text_day, text_window_prefilter
from tradelens.functions.rules import carrier_is_subsidised, numeric_id, pickup_flag, platform_share
from tradelens.functions.text import channel_key, normalise_channel_name


def test_text_day_accepts_only_real_fixed_width_times(spark):
    cases = {
        "2020-01-01 00:00:00": dt.date(2020, 1, 1),
        "2020-12-31 23:59:59": dt.date(2020, 12, 31),
        "2020-02-29 12:00:00": dt.date(2020, 2, 29),
        "2021-02-29 12:00:00": None,
        "0000-00-00 00:00:00": None,
        " 2020-01-01 00:00:00": None,
        "2020-01-01 00:00:00 ": None,
        "2020-1-01 00:00:00": None,
        "2020-01-01 24:00:00": None,
        "2020-01-01T00:00:00": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r["c"]: r["d"] for r in df.select("c", text_day("c").alias("d")).collect()}
    assert got == cases


def test_window_prefilter_never_drops_a_valid_time_inside_the_window(spark):
    start, end = dt.date(2020, 1, 1), dt.date(2020, 1, 31)
    texts = ["2019-12-31 23:59:59", "2020-01-01 00:00:00", "2020-01-31 23:59:59", "2020-02-01 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    rows = df.select(
        "c", text_window_prefilter("c", start, end).alias("pre"), text_day("c").between(start, end).alias("exact")
    ).collect()
    for r in rows:
        assert r["pre"] == r["exact"]


def _expected_pickup(picked, scheduled, failed, status):
    if picked:
        return 1
    if scheduled and not failed and status is not None and status != "INVALID":
        return 1
    if status in LIVE_ORDER_STATUSES:
        return 1
    return 0


def test_pickup_flag_truth_table(spark):
    statuses = [*LIVE_ORDER_STATUSES, "INVALID", "CANCELLED", "RETURNED", "paid", None]
    rows = [(p, s, f, st) for p, s, f in itertools.product([True, False], repeat=3) for st in statuses]
    df = spark.createDataFrame(rows, "picked boolean, scheduled boolean, failed boolean, status string")
    got = df.select("*", pickup_flag("picked", "scheduled", "failed", "status").alias("flag")).collect()
    assert len(got) == 8 * len(statuses)
    for r in got:
        assert r["flag"] == _expected_pickup(r["picked"], r["scheduled"], r["failed"], r["status"])


def test_voucher_rule_exempts_only_the_exact_prefix(spark):
    rows = [("SPGC10", 5.0, 1.0, 1.0), ("spgc10k", 5.0, 1.0, 6.0), ("XSPGC20", 5.0, 1.0, 6.0),
            (" SPGC20", 5.0, 1.0, 6.0), (None, 5.0, 1.0, 6.0), ("SPGC", None, None, 0.0), ("", None, 2.0, 2.0)]
    df = spark.createDataFrame(rows, "code string, pv double, sv double, want double")
    for r in df.select("want", platform_share("code", "pv", "sv").alias("got")).collect():
        assert r["got"] == r["want"]


def test_carrier_filter_is_exact_after_stripping_spaces(spark):
    decomposed = unicodedata.normalize("NFD", "TiếtKiệm")
    rows = [(" Nhanh ", False), ("Nhanh", False), ("Nhanh\t", True), ("NHANH", True), ("TiếtKiệm", False),
            ("Tiết Kiệm", True), (decomposed, True), ("HỏaTốc", False), (None, False), ("Giao Chuẩn", True)]
    df = spark.createDataFrame(rows, "carrier string, want boolean")
    for r in df.select("want", carrier_is_subsidised("carrier", EXCLUDED_CARRIERS).alias("got")).collect():
        assert r["got"] == r["want"]


def test_excluded_carrier_names_are_composed_unicode():
    assert all(unicodedata.is_normalized("NFC", name) for name in EXCLUDED_CARRIERS)


@pytest.mark.parametrize(
    "text, want",
    [("037", 37), ("1", 1), ("n/a", None), ("", None), ("PROMO-77", None), ("12.5", None), ("1e2", None), (" 7", None)],
)
def test_numeric_id(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(numeric_id("t").alias("k")).first()["k"]
    assert got == want


def test_channel_key_merges_spellings(spark):
    names = ["Nhanh", " Nhanh ", "Nhanh\t", "NHANH", "Tiết Kiệm", "TiếtKiệm", unicodedata.normalize("NFD", "Tiết Kiệm"), None, "  "]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r["k"] for r in df.select(channel_key(F.col("n")).alias("k")).collect()]
    assert got == [normalise_channel_name(n) for n in names]
    assert len(set(got)) == 3
    assert normalise_channel_name(None) == "unknown" and normalise_channel_name(" \t") == "unknown"


def test_valid_datetime_flag_matches_day(spark):
    df = spark.createDataFrame([("2020-01-01 00:00:00",), ("bad",), (None,)], "c string")
    rows = df.select(is_valid_datetime_text("c").alias("v"), text_day("c").alias("d")).collect()
    assert [r["v"] is True for r in rows] == [r["d"] is not None for r in rows]


@pytest.mark.parametrize(
    "start, end, days",
    [(dt.date(2020, 2, 27), dt.date(2020, 3, 1), 4), (dt.date(2021, 1, 1), dt.date(2021, 1, 1), 1),
     (dt.date(2021, 1, 2), dt.date(2021, 1, 1), 0)],
    ids=["leap day", "one day", "empty window"],
)
def test_date_spine_has_every_day_once_and_nothing_for_an_empty_window(spark, start, end, days):
    from tradelens.operators.dimensions import date_spine

    got = [r.grass_date for r in date_spine(spark, start, end).collect()]
    assert sorted(got) == [start + dt.timedelta(days=i) for i in range(days)]
    assert date_spine(spark, start, end).schema["grass_date"].dataType.typeName() == "date"


def test_order_value_bands_place_each_order_by_its_own_gmv(spark):
    from decimal import Decimal as D

    from tradelens.config import standard_params
    from tradelens.operators.sales import order_value_bands_monthly
    from tradelens.sources.tables import SCHEMAS

    # Made-up orders: exact band edges, a negative and a missing GMV, one excluded order.
    gmvs = [D("0.00"), D("4.99"), D("5.00"), D("249.99"), D("250.00"), D("-1.00"), None]
    rows = [(i, 1, 2, "2021-03-04 10:00:00", "COMPLETED", None, "X", 0, g) for i, g in enumerate(gmvs)]
    rows.append((99, 1, 2, "2021-03-04 10:00:00", "COMPLETED", None, "X", 1, D("7.00")))
    headers = spark.createDataFrame(rows, SCHEMAS["order_headers"])
    result = order_value_bands_monthly(headers, standard_params()).collect()
    got = {r["band"]: (r["band_start_usd"], r["orders"]) for r in result}
    assert got == {
        "0-5": (0.0, 2), "5-10": (5.0, 1), "100-250": (100.0, 1), "250 and over": (250.0, 1),
        "below 0": (None, 1), "unknown": (None, 1),
    }
