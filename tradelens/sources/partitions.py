"""Parquet tables of which a run replaces only the partitions it changes.

Spark's dynamic partition overwrite does the replacing. As it moves one partition
after the other into place, a run stopped at that moment could leave some of
them half replaced. The new partitions are therefore written to a staging
table first, and copied from there. The next run finishes a copy that was stopped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = T.StructType([T.StructField("version", T.LongType())])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class PartitionedTable:
    """The table under ``root``, partitioned by ``partitions``; ``key`` is a column that is never null."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partitions: list[str], key: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.partitions, self.key = partitions, key

    def _number(self, name: str) -> int | None:
        row = read_or_empty(self.spark, f"{self.root}/{name}", _VERSION).first()
        return None if row is None else row["version"]

    def _note(self, name: str, version: int) -> None:
        numbers = self.spark.range(version, version + 1, 1, 1).toDF("version")
        numbers.write.mode("overwrite").parquet(f"{self.root}/{name}")

    def _write(self, rows: DataFrame, name: str, overwrite: str) -> None:
        """Write partitions, few files each and large ones split; ``static`` replaces the whole table."""
        rows.hint("rebalance", *self.partitions).write.mode("overwrite").option("partitionOverwriteMode", overwrite).partitionBy(
            *self.partitions
        ).parquet(f"{self.root}/{name}")

    def version(self) -> int | None:
        """Number of the last replacement, or None before the first."""
        return self._number("staged_version")

    def read(self) -> DataFrame:
        """The current rows."""
        return read_or_empty(self.spark, f"{self.root}/table", self.schema).where(F.col(self.key).isNotNull())

    def finish(self) -> None:
        """Copy the staged partitions over the table, unless that was done."""
        staged = self.version()
        if staged is not None and staged != self._number("table_version"):
            self._write(read_or_empty(self.spark, f"{self.root}/staged", self.schema), "table", "dynamic")
            self._note("table_version", staged)

    def replace(self, rows: DataFrame, version: int, emptied: DataFrame | None = None) -> None:
        """Replace the partitions of ``rows``; those of ``emptied`` (partition columns) lose all rows but the new ones.

        An emptied partition keeps one row without a key, which :meth:`read` leaves out.
        """
        if emptied is not None:
            rows = rows.unionByName(emptied.select(*self.partitions), allowMissingColumns=True)
        self._write(rows.select(*self.schema.names), "staged", "static")
        self._note("staged_version", version)
        self.finish()
