"""A keyed table for streams: one row per key, brought up to date by every micro-batch.

The table is partitioned by a number computed from the key, such as its month or
a range of ids. A micro-batch rewrites only the partitions of the keys it
changes, with Spark's dynamic partition overwrite.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.sources.partitions import PartitionedTable

PARTITION = "_part"


class KeyedTable:
    """A table with one row per key, kept current by ``foreachBatch``.

    ``partition`` computes a key's partition number. ``merge`` takes the stored rows of
    the touched partitions and the batch's rows and returns the new rows; by
    default a batch's row replaces the stored one of its key.

    A stream that was stopped while partitions were replaced replays its batch, and the table finishes the copy.
    """

    def __init__(
        self,
        path: str,
        keys: Sequence[str],
        partition: Column,
        merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ):
        self.path = path
        self.keys = list(keys)
        self.partition = partition
        self.merge = merge or self._replace

    def _replace(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        return stored.join(changes.select(*self.keys), self.keys, "left_anti").unionByName(changes)

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch; merging the same batch again changes nothing."""
        schema = T.StructType([*batch.schema.fields, T.StructField(PARTITION, T.LongType())])
        table = PartitionedTable(batch.sparkSession, self.path, schema, [PARTITION], self.keys[0])
        table.finish()
        if table.version() == batch_id:
            return
        changes = batch.withColumn(PARTITION, self.partition.cast("long")).persist()
        touched = [r[0] for r in changes.select(PARTITION).distinct().collect()]
        table.replace(self.merge(table.read().where(F.col(PARTITION).isin(touched)), changes), batch_id)
        changes.unpersist()


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """Current rows of a :class:`KeyedTable`."""
    return spark.read.parquet(f"{path.rstrip('/')}/table").drop(PARTITION)
