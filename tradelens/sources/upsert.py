"""Merging batches of order headers into a current orders table keyed by order id.

The table is partitioned by the month of creation. As a batch mostly holds recent orders, a merge rewrites
only the few months that hold new or changed orders, and a batch that changes
nothing publishes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.dates import is_valid_datetime_text, text_day
from tradelens.sources.partitions import PartitionedTable
from tradelens.sources.tables import SCHEMAS

ORDER_COLUMNS = [f.name for f in SCHEMAS["order_headers"].fields]
STORED_SCHEMA = T.StructType(
    SCHEMAS["order_headers"].fields
    + [T.StructField("grass_date", T.DateType()), T.StructField("year_month", T.IntegerType())]
)


@dataclass(frozen=True)
class MergeReport:
    """Outcome of one merge."""

    changed_orders: int
    quarantined_rows: int
    months_rewritten: int
    version: int | None


def _fingerprint(df: DataFrame) -> str:
    row = df.select(F.bit_xor(F.xxhash64(*df.columns)).alias("h"), F.count(F.lit(1)).alias("n")).first()
    return f"{row['n']}-{(row['h'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def _months(df: DataFrame) -> list[int]:
    return [r["year_month"] for r in df.select("year_month").distinct().collect()]


def _orders_table(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(spark, root, STORED_SCHEMA, ["year_month"], "create_datetime")


def merge_order_headers(spark: SparkSession, batch: DataFrame, table_root: str, quarantine_root: str) -> MergeReport:
    """Insert new orders and overwrite changed ones; quarantine rows without a valid time.

    An order whose creation time moves to another month leaves its old month.
    """
    batch = batch.select(*ORDER_COLUMNS)
    valid = F.coalesce(is_valid_datetime_text("create_datetime"), F.lit(False))
    rejected = batch.where(~valid).withColumn(
        "reason", F.when(F.col("create_datetime").isNull(), F.lit("missing")).otherwise(F.lit("invalid"))
    )
    quarantined = rejected.count()
    if quarantined:
        rejected.write.mode("overwrite").parquet(f"{quarantine_root}/batch={_fingerprint(batch)}")

    others = [c for c in ORDER_COLUMNS if c != "order_id"]
    accepted = (
        batch.where(valid)
        .groupBy("order_id")
        .agg(F.max(F.struct(*others)).alias("_r"))
        .select("order_id", *[F.col(f"_r.{c}").alias(c) for c in others])
        .withColumn("grass_date", text_day("create_datetime"))
        .withColumn("year_month", F.year("grass_date") * 100 + F.month("grass_date"))
    )
    table = _orders_table(spark, table_root)
    table.finish()
    current = table.read()
    # Only ids and months of the whole table are read; full rows only of months that hold orders of the batch.
    known = current.select("order_id", "year_month").join(accepted.select("order_id"), "order_id", "left_semi").cache()
    stored = current.where(F.col("year_month").isin(_months(known))).select(
        F.col("order_id"), F.struct(*others).alias("stored")
    )
    changed = (
        accepted.join(stored, "order_id", "left")
        .where(F.col("stored").isNull() | ~F.struct(*others).eqNullSafe(F.col("stored")))
        .drop("stored")
        .cache()
    )
    changed_orders = changed.count()
    version, touched = table.version(), []
    if changed_orders:
        left = known.join(changed.select("order_id"), "order_id", "left_semi")
        months = changed.select("year_month").union(left.select("year_month")).distinct()
        touched = _months(months)
        kept = current.where(F.col("year_month").isin(touched)).join(changed.select("order_id"), "order_id", "left_anti")
        version = (version or 0) + 1
        table.replace(kept.unionByName(changed), version, emptied=months)
    changed.unpersist()
    known.unpersist()
    return MergeReport(changed_orders, quarantined, len(touched), version)


def read_orders_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The current orders table: nine order columns and ``grass_date``."""
    return _orders_table(spark, table_root).read().select(*ORDER_COLUMNS, "grass_date")
