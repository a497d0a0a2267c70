"""The nightly reporting job: from raw tables to both growth reports in one run.

Order lines and headers are checked once and stored; rows whose creation time
is missing or invalid go to quarantine with the reason. Seller clusters and
subsidised shipments are built once from the stored rows, and every report
step reads them. Both reports are then published together, as one file that
appears whole or not at all, so a failed run leaves the last reports as they are.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.config import ReportParams
from tradelens.functions.dates import is_valid_datetime_text
from tradelens.operators.dimensions import latest_snapshot, shop_day_clusters
from tradelens.operators.logistics import subsidised_shipments
from tradelens.plans.reports import CLUSTER_COLUMNS, PLATFORM_COLUMNS, cluster_growth_report, platform_growth_report
from tradelens.plans.workspace import run_folder
from tradelens.sources.tables import SCHEMAS

CHECKED_TABLES = ("order_lines", "order_headers")
REPORT_COLUMNS = ("report", "year", "month", "cluster", "domonth") + PLATFORM_COLUMNS[3:]
CLEAN, QUARANTINED = "clean", "quarantined"


@dataclass(frozen=True)
class TableCheck:
    """Rows of one table that a run read, kept and quarantined."""

    table: str
    rows_read: int
    rows_kept: int
    rows_quarantined: int


def creation_time_problem(create_datetime: Column | str = "create_datetime") -> Column:
    """Why a row's creation time can't be used, or null when it can."""
    c = F.col(create_datetime) if isinstance(create_datetime, str) else create_datetime
    return F.when(c.isNull(), "missing create_datetime").when(~is_valid_datetime_text(c), "invalid create_datetime")


def store_checked(df: DataFrame, path: str) -> None:
    """Store all rows in one pass, clean and quarantined ones apart, the clean ones by month.

    Rows are gathered by day and written in order of time, so that a reader of a few days opens
    the files of their months and skips what lies outside by the files' statistics. The rebalance hint
    lets Spark split a busy day over several files and join quiet ones.
    """
    created = F.col("create_datetime")
    checked = df.withColumn("reason", creation_time_problem(created)).select(
        "*",
        F.when(F.col("reason").isNull(), CLEAN).otherwise(QUARANTINED).alias("status"),
        F.when(F.col("reason").isNull(), F.substring(created, 1, 7)).alias("month"),
        F.when(F.col("reason").isNull(), F.substring(created, 1, 10)).alias("_day"),
    )
    (
        checked.hint("rebalance", "_day")
        .drop("_day")
        .sortWithinPartitions("status", "month", "create_datetime")
        .write.partitionBy("status", "month")
        .parquet(path)
    )


def _read_checked(spark: SparkSession, path: str, table: str) -> DataFrame:
    extra = [T.StructField(c, T.StringType()) for c in ("reason", "status", "month")]
    return spark.read.schema(T.StructType([*SCHEMAS[table].fields, *extra])).parquet(path)


def read_clean(spark: SparkSession, path: str, table: str, start: dt.date, end: dt.date) -> DataFrame:
    """Clean rows created from ``start`` to ``end``; only files of those months are read."""
    rows = _read_checked(spark, path, table).where(
        (F.col("status") == CLEAN) & F.col("month").between(start.isoformat()[:7], end.isoformat()[:7])
    )
    until = (end + dt.timedelta(days=1)).isoformat()
    in_days = (F.col("create_datetime") >= start.isoformat()) & (F.col("create_datetime") < until)
    return rows.where(in_days).select(*SCHEMAS[table].names)


def read_quarantine(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Quarantined rows with their reason."""
    return _read_checked(spark, path, table).where(F.col("status") == QUARANTINED).drop("status", "month")


def _count_checked(spark: SparkSession, path: str, table: str) -> TableCheck:
    """Row counts per status, read from the stored files' metadata."""
    counts = {r["status"]: r["count"] for r in _read_checked(spark, path, table).groupBy("status").count().collect()}
    kept, quarantined = counts.get(CLEAN, 0), counts.get(QUARANTINED, 0)
    return TableCheck(table, kept + quarantined, kept, quarantined)


def publish_reports(cluster: DataFrame, platform: DataFrame, path: str, as_of: dt.date) -> None:
    """Add both reports to the published table as one new load of ``as_of``.

    A report has a row per month and cluster, so one small file holds both. It is renamed into place at the end
    of the write: readers see both reports of a run or neither.
    """
    both = cluster.select(F.lit("cluster").alias("report"), *CLUSTER_COLUMNS).unionByName(
        platform.select(F.lit("platform").alias("report"), F.lit(None).cast("string").alias("cluster"), *PLATFORM_COLUMNS)
    )
    load = both.select(
        *REPORT_COLUMNS, F.lit(as_of).alias("as_of"), F.lit(time.time_ns() // 1000).alias("published_at")
    )
    load.repartition(1).write.mode("append").partitionBy("as_of", "published_at").parquet(path)


def read_published(spark: SparkSession, path: str, as_of: dt.date) -> DataFrame:
    """The newest published reports of ``as_of``."""
    loads = spark.read.parquet(path).where(F.col("as_of") == F.lit(as_of))
    return latest_snapshot(loads, "published_at").select(*REPORT_COLUMNS)


def run_nightly_reports(tables, published: str, params: ReportParams, work_dir: str | None = None) -> list[TableCheck]:
    """Check, store and report; returns the row counts of the checked tables.

    ``published`` is the table of published reports, kept from run to run. Everything else
    goes to a new folder of this run under ``work_dir`` (default: the checkpoint folder).
    """
    spark, p = tables.spark, params.resolved()
    folder = run_folder(spark, "nightly", work_dir)
    for table in CHECKED_TABLES:
        store_checked(getattr(tables, table), f"{folder}/{table}")
    clean = tables.with_tables(
        **{t: read_clean(spark, f"{folder}/{t}", t, p.start_date, p.window_end) for t in CHECKED_TABLES}
    )
    steps = {
        "seller_clusters": shop_day_clusters(clean.order_lines, clean.shop_days, clean.category_clusters, p),
        "shipments": subsidised_shipments(clean, p),
    }
    for name, step in steps.items():
        step.write.parquet(f"{folder}/{name}")
    clusters, shipments = (spark.read.parquet(f"{folder}/{name}") for name in steps)
    publish_reports(
        cluster_growth_report(clean, p, clusters=clusters, shipments=shipments),
        platform_growth_report(clean, p, shipments=shipments),
        published,
        p.as_of,
    )
    return [_count_checked(spark, f"{folder}/{t}", t) for t in CHECKED_TABLES]
