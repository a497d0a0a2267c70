"""Intermediate tables of one run, in storage that every executor can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, or its warehouse where none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as a table of this run and read back, so that a lost executor repeats no earlier work."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/tradelens/{purpose}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
