"""Keeping a stored per-cluster growth report current.

Each run recomputes the report over all history (every month's figures can
move when late rows land or a dimension snapshot changes), fingerprints each
month's rows, and rewrites only the months whose fingerprint changed. A run that
fails before that leaves the table as it was, and one that is stopped while months are
replaced is finished by the next. Every run records its ``as_of`` and the
row and file counts of the inputs it read.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.config import ReportParams
from tradelens.plans.reports import CLUSTER_COLUMNS, cluster_growth_report
from tradelens.sources.partitions import PartitionedTable, read_or_empty
from tradelens.sources.tables import TABLE_NAMES

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("domonth", T.LongType()),
        T.StructField("cluster", T.StringType()),
        T.StructField("orders", T.LongType()),
        T.StructField("gmv", T.DoubleType()),
        T.StructField("sellers", T.LongType()),
        T.StructField("buyers", T.LongType()),
    ]
    + [
        T.StructField(c, T.DoubleType())
        for c in (
            "voucher_cost", "coin_cost", "rebate_cost", "logistics_cost",
            "service_fee", "handling_fee", "commission_fee", "paid_ads_rev",
        )
    ]
)

RUN_SCHEMA = "run long, as_of date, inputs string, months_rewritten long"


@dataclass(frozen=True)
class RefreshReport:
    """Outcome of one refresh run."""

    version: int
    months_rewritten: int
    months_removed: int
    months_total: int


def input_versions(tables) -> dict:
    """Row and file counts of the inputs, recorded with each run."""
    versions = {}
    for name in TABLE_NAMES:
        df = getattr(tables, name)
        versions[name] = {"rows": df.count(), "files": len(df.inputFiles())}
    return versions


def _report_table(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(spark, root, REPORT_SCHEMA, ["year", "month"], "cluster")


def _fingerprints(report: DataFrame) -> dict[tuple[int, int], tuple[int, int]]:
    """Row count and hash of each month's rows, whatever their order."""
    months = report.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*CLUSTER_COLUMNS)).alias("h"))
    return {(r["year"], r["month"]): (r["n"], r["h"]) for r in months.collect()}


def refresh_cluster_report(tables, table_root: str, params: ReportParams | None = None) -> RefreshReport:
    """Bring the stored cluster report at ``table_root`` up to date for ``params.as_of``."""
    p = (params or ReportParams()).resolved()
    report = cluster_growth_report(tables, p).select(*CLUSTER_COLUMNS).checkpoint(eager=True)
    table = _report_table(tables.spark, table_root)
    table.finish()
    new, old = _fingerprints(report), _fingerprints(table.read())
    changed = [month for month, mark in new.items() if old.get(month) != mark]
    removed = [month for month in old if month not in new]
    if changed or removed:
        months = tables.spark.createDataFrame(changed + removed, "year int, month int")
        table.replace(report.join(months, ["year", "month"], "left_semi"), (table.version() or 0) + 1, emptied=months)
    run = read_or_empty(tables.spark, f"{table_root}/runs", RUN_SCHEMA).count() + 1
    log = [(run, p.as_of, json.dumps(input_versions(tables), sort_keys=True), len(changed))]
    tables.spark.createDataFrame(log, RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table_root}/runs")
    return RefreshReport(run, len(changed), len(removed), len(new))


def read_stored_report(spark, table_root: str) -> DataFrame:
    """The stored cluster report, columns as in the report."""
    return _report_table(spark, table_root).read().select(*CLUSTER_COLUMNS)
