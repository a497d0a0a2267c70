"""Dimensions: snapshot tables, seller clusters, exchange rates, promotions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.config import (
    CROSS_BORDER_CLUSTER,
    FALLBACK_CLUSTER,
    PLATFORM_FUNDED_FSV_TYPE,
    ReportParams,
)
from tradelens.functions.dates import day_between, text_day, text_window_prefilter
from tradelens.functions.rules import numeric_id


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, as ``grass_date``; no rows when end < start.

    The spine is bounded by the calendar, not by data, so one generated row
    exploded into days is enough.
    """
    if end < start:
        return spark.range(0).select(F.lit(start).alias("grass_date"))
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("grass_date"))


def latest_snapshot(df: DataFrame, ts_col: str = "ingestion_timestamp") -> DataFrame:
    """Every row of the newest load: ``ts`` equals the table-wide maximum.

    The maximum is table-wide (not per key), so keys missing from the newest
    load disappear and tied rows are all kept.
    """
    newest = df.select(F.max(ts_col)).scalar()
    return df.where(F.col(ts_col) == newest)


def latest_category_groups(category_clusters: DataFrame) -> DataFrame:
    """The current category-to-cluster mapping, all rows of the newest load."""
    return latest_snapshot(category_clusters).select("cat", "group_cat", "ingestion_timestamp")


def lines_in_window(order_lines: DataFrame, params: ReportParams) -> DataFrame:
    """Order lines whose creation day lies in the window, with ``grass_date``.

    A text-range prefilter lets the Parquet scan skip row groups outside the
    window; the exact check then drops malformed times.
    """
    p = params.resolved()
    return (
        order_lines.where(text_window_prefilter("create_datetime", p.start_date, p.window_end))
        .withColumn("grass_date", text_day("create_datetime"))
        .where(day_between("grass_date", p.start_date, p.window_end))
    )


def orders_in_window(order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """Order headers whose creation day lies in the window, with ``grass_date``."""
    p = params.resolved()
    return (
        order_headers.where(text_window_prefilter("create_datetime", p.start_date, p.window_end))
        .withColumn("grass_date", text_day("create_datetime"))
        .where(day_between("grass_date", p.start_date, p.window_end))
    )


def shop_day_clusters(
    order_lines: DataFrame,
    shop_days: DataFrame,
    category_clusters: DataFrame,
    params: ReportParams,
) -> DataFrame:
    """Seller clusters of each shop on each day it sold: (grass_date, shop_id, cluster).

    A shop flagged cross-border that day is 'CB'; otherwise each current
    mapping row of a category it sold gives its group, and a category with no
    group or no mapping gives 'Others'. A shop-day may have several clusters.

    Lines are first reduced to distinct (day, shop, category), so a hot shop
    collapses to a handful of rows per day before any join.
    """
    p = params.resolved()
    sold = lines_in_window(order_lines, p).select("grass_date", "shop_id", "level1_category").distinct()
    cross_border = (
        shop_days.where((F.col("is_cb_shop") == 1) & day_between("grass_date", p.start_date, p.window_end))
        .select("shop_id", "grass_date")
        .distinct()
        .withColumn("is_cb", F.lit(True))
    )
    mapping = (
        latest_category_groups(category_clusters).select(
            F.col("cat").alias("level1_category"), "group_cat"
        )
    )
    labelled = sold.join(cross_border, ["shop_id", "grass_date"], "left").join(
        mapping, "level1_category", "left"
    )
    cluster = F.when(F.col("is_cb"), F.lit(CROSS_BORDER_CLUSTER)).otherwise(
        F.coalesce(F.col("group_cat"), F.lit(FALLBACK_CLUSTER))
    )
    return labelled.select("grass_date", "shop_id", cluster.alias("cluster")).distinct()


def regional_fx_rates(fx_rates: DataFrame, params: ReportParams) -> DataFrame:
    """Daily rates of one region from the start of history on; gaps stay missing."""
    p = params.resolved()
    return fx_rates.where(
        (F.col("grass_region") == F.lit(p.fx_region)) & (F.col("grass_date") >= F.lit(p.start_date))
    ).select("grass_date", "exchange_rate")


def eligible_fsv_promotions(fsv_promotions: DataFrame) -> DataFrame:
    """Newest-load promotions whose type contains 'FSS', with their numeric key."""
    return (
        latest_snapshot(fsv_promotions)
        .where(F.col("fsv_type").contains(PLATFORM_FUNDED_FSV_TYPE))
        .select(
            "promotionid",
            "fsv_type",
            "promotion_name",
            "ingestion_timestamp",
            numeric_id(F.col("promotionid")).alias("promotion_key"),
        )
    )
