"""Daily and hourly time series: hour-of-day profile, sale-day uplift, GMV anomalies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.config import ReportParams
from tradelens.functions.dates import text_hour
from tradelens.functions.money import as_double, safe_ratio
from tradelens.functions.rules import is_counted_order
from tradelens.operators.dimensions import date_spine, orders_in_window


def hourly_order_profile(order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """Orders and counted GMV per year and hour of day, with each hour's share of the year."""
    orders = orders_in_window(order_headers, params).withColumn("hour", text_hour("create_datetime"))
    counted = is_counted_order("is_bi_excluded")
    hourly = orders.groupBy(F.year("grass_date").alias("year"), "hour").agg(
        F.count(F.lit(1)).alias("orders"),
        as_double(F.sum(F.when(counted, F.col("gmv_usd")).otherwise(F.lit(0)))).alias("gmv"),
    )
    per_year = Window.partitionBy("year")
    return hourly.withColumn("order_share", F.col("orders") / F.sum("orders").over(per_year))


def weekday_order_profile(order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """Orders and counted GMV per year and day of the week, with each weekday's share of the year.

    Weekdays follow ISO numbering (1 = Monday to 7 = Sunday) and carry their
    English name. Orders of any status count, as in the hourly profile.
    """
    orders = orders_in_window(order_headers, params)
    counted = is_counted_order("is_bi_excluded")
    daily = orders.groupBy(
        F.year("grass_date").alias("year"),
        (F.weekday("grass_date") + 1).alias("iso_weekday"),
        F.date_format("grass_date", "EEEE").alias("weekday"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        as_double(F.sum(F.when(counted, F.col("gmv_usd")).otherwise(F.lit(0)))).alias("gmv"),
    )
    per_year = Window.partitionBy("year")
    return daily.withColumn("order_share", F.col("orders") / F.sum("orders").over(per_year))


def daily_gmv(order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """Counted GMV of every day of the window, 0 for days without counted orders."""
    p = params.resolved()
    days = date_spine(order_headers.sparkSession, p.start_date, p.window_end)
    orders = orders_in_window(order_headers, p).where(is_counted_order("is_bi_excluded"))
    gmv = orders.groupBy("grass_date").agg(F.sum("gmv_usd").alias("_gmv"))
    return days.join(gmv, "grass_date", "left").select(
        "grass_date", F.coalesce(as_double("_gmv"), F.lit(0.0)).alias("gmv")
    )


def _offsets(lo: int, hi: int, skip_zero: bool) -> F.Column:
    values = [i for i in range(lo, hi + 1) if not (skip_zero and i == 0)]
    return F.array(*[F.lit(i) for i in values])


def sale_day_uplift(order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """GMV of each double-date sale day against the mean of the 7 days either side.

    Each sale day is paired with its 14 neighbour days by an equi-join on the
    date, so no window spans the whole history.
    """
    p = params.resolved()
    days = daily_gmv(order_headers, p)
    sale = days.where((F.month("grass_date") >= 9) & (F.dayofmonth("grass_date") == F.month("grass_date")))
    around = sale.select(
        F.col("grass_date").alias("sale_day"),
        F.explode(_offsets(-7, 7, skip_zero=True)).alias("_k"),
    ).withColumn("grass_date", F.date_add("sale_day", F.col("_k")))
    baseline = around.join(days, "grass_date", "inner").groupBy("sale_day").agg(
        F.avg("gmv").alias("baseline_gmv")
    )
    joined = sale.join(baseline, sale["grass_date"] == baseline["sale_day"], "left")
    return joined.select(
        "grass_date", "gmv", "baseline_gmv",
        (safe_ratio("gmv", "baseline_gmv") - F.lit(1.0)).alias("uplift"),
    )


def daily_gmv_anomalies(
    order_headers: DataFrame, params: ReportParams, lookback: int = 28, threshold: float = 3.0
) -> DataFrame:
    """Days whose counted GMV is ``threshold`` or more standard deviations from the previous days."""
    p = params.resolved()
    days = daily_gmv(order_headers, p)
    first = p.start_date + dt.timedelta(days=lookback)
    targets = days.where(F.col("grass_date") >= F.lit(first))
    history = targets.select(
        F.col("grass_date").alias("target_day"),
        F.explode(_offsets(1, lookback, skip_zero=False)).alias("_k"),
    ).withColumn("grass_date", F.date_sub("target_day", F.col("_k")))
    stats = history.join(days, "grass_date", "inner").groupBy("target_day").agg(
        F.avg("gmv").alias("baseline_mean"), F.stddev_pop("gmv").alias("baseline_std")
    )
    joined = targets.join(stats, targets["grass_date"] == stats["target_day"], "inner")
    z = F.try_divide(F.col("gmv") - F.col("baseline_mean"), F.when(F.col("baseline_std") != 0, F.col("baseline_std")))
    return joined.select("grass_date", "gmv", "baseline_mean", "baseline_std", z.alias("z_score")).where(
        F.abs(F.col("z_score")) >= F.lit(threshold)
    )
