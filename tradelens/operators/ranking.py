"""Ranking without gathering a group into one task.

* :func:`top_k_per_group` ranks inside groups and keeps the first ``k``; Spark
  applies the limit per task before the shuffle (window group limit), so a
  hot group ships at most ``k`` rows per task.
* :func:`global_positions` numbers all rows of a DataFrame in one total
  order. Rows are range-partitioned on the order (boundaries come from a
  sample, so no task holds more than its share even when many rows tie on a
  leading column), numbered inside each range, and offset by the sizes of the
  ranges before them. Only one row per range reaches the offset step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.plans.workspace import checkpoint_root


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k inside each group by ``order`` (unique ranks; order must break ties)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_positions(
    df: DataFrame, order: Sequence[Column], position_col: str = "position", ranges: int | None = None
) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end with a unique key). The numbered
    ranges are checkpointed once so the sizes and the positions come from the
    same partitioning.
    """
    spark = df.sparkSession
    n_ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    ranged = df.repartitionByRange(n_ranges, *order).withColumn("_range", F.spark_partition_id())
    numbered = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ).checkpoint(eager=True)
    sizes = numbered.groupBy("_range").agg(F.max("_local").alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_range", "_offset")
    return (
        numbered.join(F.broadcast(offsets), "_range")
        .withColumn(position_col, F.col("_offset") + F.col("_local"))
        .drop("_range", "_local", "_offset")
    )
