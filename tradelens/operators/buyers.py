"""Buyer behaviour: cohorts, new versus returning buyers, repeat intervals, RFM segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.config import ReportParams
from tradelens.functions.dates import month_index, month_start_of_index
from tradelens.functions.money import as_double
from tradelens.functions.rules import is_counted_order
from tradelens.operators.dimensions import orders_in_window
from tradelens.operators.ranking import global_positions


def buyer_months(order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """Distinct (buyer_id, month index) of the window's orders, any status."""
    orders = orders_in_window(order_headers, params)
    return orders.select(
        "buyer_id", month_index(F.year("grass_date"), F.month("grass_date")).alias("m")
    ).distinct()


def buyer_cohort_retention(order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """Share of each first-order-month cohort that orders again k months later."""
    active = buyer_months(order_headers, params)
    first = active.groupBy("buyer_id").agg(F.min("m").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(first, "buyer_id")
        .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    cohort_ym = month_start_of_index("cohort")
    # One row per cohort month of the window, so the broadcast side is bounded by the calendar.
    return counts.join(F.broadcast(sizes), "cohort").select(
        cohort_ym[0].alias("cohort_year"),
        cohort_ym[1].alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "buyers",
        "cohort_size",
        (F.col("buyers") / F.col("cohort_size")).alias("retention"),
    )


def new_vs_returning_buyers(order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """Per month: active buyers, first-time buyers and returning buyers."""
    active = buyer_months(order_headers, params)
    first = active.groupBy("buyer_id").agg(F.min("m").alias("first_m"))
    per_month = (
        active.join(first, "buyer_id")
        .groupBy("m")
        .agg(
            F.count(F.lit(1)).alias("active_buyers"),
            F.sum(F.when(F.col("m") == F.col("first_m"), 1).otherwise(0)).cast("long").alias("new_buyers"),
        )
    )
    return per_month.select(
        *month_start_of_index("m"),
        "active_buyers",
        "new_buyers",
        (F.col("active_buyers") - F.col("new_buyers")).alias("returning_buyers"),
    )


def new_buyer_gmv_monthly(order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """Per month: counted orders and GMV of new buyers against returning buyers.

    A buyer is new in the first month of the window in which they placed any
    order, as in :func:`new_vs_returning_buyers`; null buyers are left out.
    Orders and GMV count only counted orders, each order once. Orders are
    summed to buyer-months first, so a heavy buyer is one row per month, and
    the first month comes from a window over each buyer's months rather than
    from a join back to the orders.
    """
    orders = orders_in_window(order_headers, params).where(F.col("buyer_id").isNotNull())
    counted = is_counted_order("is_bi_excluded")
    buyer_months = orders.groupBy(
        "buyer_id", month_index(F.year("grass_date"), F.month("grass_date")).alias("m")
    ).agg(
        F.count(F.when(counted, F.lit(1))).alias("_orders"),
        F.sum(F.when(counted, F.col("gmv_usd")).otherwise(F.lit(0))).alias("_gmv"),
    )
    is_new = F.col("m") == F.min("m").over(Window.partitionBy("buyer_id"))
    flagged = buyer_months.withColumn("_new", is_new)

    def part(flag: bool, measure: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("_new") == F.lit(flag), measure)), F.lit(0))

    per_month = flagged.groupBy("m").agg(
        part(True, F.lit(1)).cast("long").alias("new_buyers"),
        part(False, F.lit(1)).cast("long").alias("returning_buyers"),
        part(True, F.col("_orders")).cast("long").alias("new_buyer_orders"),
        part(False, F.col("_orders")).cast("long").alias("returning_buyer_orders"),
        as_double(part(True, F.col("_gmv"))).alias("new_buyer_gmv"),
        as_double(part(False, F.col("_gmv"))).alias("returning_buyer_gmv"),
    )
    total = F.col("new_buyer_gmv") + F.col("returning_buyer_gmv")
    return per_month.select(
        *month_start_of_index("m"),
        "new_buyers",
        "returning_buyers",
        "new_buyer_orders",
        "returning_buyer_orders",
        "new_buyer_gmv",
        "returning_buyer_gmv",
        F.try_divide(F.col("new_buyer_gmv"), total).alias("new_buyer_gmv_share"),
    )


# Days from a buyer's first to second counted order, as histogram buckets:
# (first day of the bucket, label). A buyer with no second order falls in NO_REPEAT.
REPEAT_BUCKETS = (
    (0, "same day"),
    (1, "1-7 days"),
    (8, "8-30 days"),
    (31, "31-90 days"),
    (91, "91-180 days"),
    (181, "181-365 days"),
    (366, "over 365 days"),
)
NO_REPEAT = "no repeat"


def first_repeat_gaps(order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """Per buyer: first counted order day and days until the second counted order.

    Orders are first reduced to buyer-days, so the per-buyer window that finds
    the next day holds at most one row per calendar day however many orders a
    heavy buyer places. Two orders on the first day make a gap of 0.
    ``gap_days`` is null for buyers with a single counted order.
    """
    orders = orders_in_window(order_headers, params).where(is_counted_order("is_bi_excluded"))
    buyer_days = orders.groupBy("buyer_id", "grass_date").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("buyer_id").orderBy("grass_date")
    firsts = (
        buyer_days.withColumn("_next", F.lead("grass_date").over(w))
        .withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") == 1)
    )
    second = F.when(F.col("_n") >= 2, F.col("grass_date")).otherwise(F.col("_next"))
    return firsts.select(
        "buyer_id",
        F.col("grass_date").alias("first_day"),
        F.date_diff(second, F.col("grass_date")).alias("gap_days"),
    )


def _repeat_bucket(gap: F.Column) -> tuple[F.Column, F.Column]:
    start = F.when(gap.isNull(), F.lit(None).cast("int"))
    label = F.when(gap.isNull(), F.lit(NO_REPEAT))
    for lower, name in reversed(REPEAT_BUCKETS):
        start = start.when(gap >= lower, F.lit(lower))
        label = label.when(gap >= lower, F.lit(name))
    return start, label


def buyer_repeat_interval(order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """Per first-order month cohort: how long buyers take to place a second order.

    One row per cohort and interval bucket with buyers in it, the bucket's
    buyers, the cohort's size and their share. Recent cohorts have had less
    time to repeat; the window end cuts their intervals short.
    """
    gaps = first_repeat_gaps(order_headers, params)
    start, label = _repeat_bucket(F.col("gap_days"))
    counts = gaps.groupBy(
        month_index(F.year("first_day"), F.month("first_day")).alias("cohort"),
        start.alias("bucket_start_days"),
        label.alias("interval_bucket"),
    ).agg(F.count(F.lit(1)).alias("buyers"))
    size = F.sum("buyers").over(Window.partitionBy("cohort"))
    cohort_ym = month_start_of_index("cohort")
    return counts.select(
        cohort_ym[0].alias("cohort_year"),
        cohort_ym[1].alias("cohort_month"),
        "interval_bucket",
        F.col("bucket_start_days").cast("int").alias("bucket_start_days"),
        "buyers",
        size.alias("cohort_size"),
        (F.col("buyers") / size).alias("share"),
    )


def buyer_rfm_summary(order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """Recency (days before as_of), frequency and monetary value of counted orders per buyer.

    Order headers hold each order once, so frequency is a plain row count.
    """
    p = params.resolved()
    orders = orders_in_window(order_headers, p).where(is_counted_order("is_bi_excluded"))
    return orders.groupBy("buyer_id").agg(
        F.date_diff(F.lit(p.as_of), F.max("grass_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        as_double(F.sum("gmv_usd")).alias("monetary"),
    )


def _quintile(position: str, n: int) -> F.Column:
    return (F.lit(5) - F.floor(F.lit(5) * (F.col(position) - 1) / F.lit(n))).cast("int")


def buyer_rfm_segments(order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """Recency, frequency and monetary quintile scores (5 best) for every counted buyer.

    Scores come from each buyer's exact position in the best-first order of all
    buyers (ties by buyer id), computed by distributed ranking rather than one
    window over every buyer.
    """
    summary = buyer_rfm_summary(order_headers, params)
    n = summary.count()
    if n == 0:
        return summary.select(
            "buyer_id", F.col("recency_days").cast("int"), "frequency", "monetary",
            *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")],
        )
    scored = summary
    for score, order in (
        ("r_score", [F.col("recency_days").asc(), F.col("buyer_id").asc()]),
        ("f_score", [F.col("frequency").desc(), F.col("buyer_id").asc()]),
        ("m_score", [F.col("monetary").desc(), F.col("buyer_id").asc()]),
    ):
        scored = global_positions(scored, order, "_pos").withColumn(score, _quintile("_pos", n)).drop("_pos")
    return scored.select(
        "buyer_id", F.col("recency_days").cast("int").alias("recency_days"), "frequency", "monetary",
        "r_score", "f_score", "m_score",
    )
