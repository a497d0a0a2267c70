"""Validated ingest of raw order-line files into a day-partitioned clean table.

Files are read as a stream with the declared schema, so each file is taken
exactly once: the stream's checkpoint remembers which files it has read and
the file sinks commit each micro-batch atomically. Rerunning over the same
files finds nothing new and changes neither table; a stopped run resumes
where it left off.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions.dates import is_valid_datetime_text, text_day
from tradelens.sources.tables import SCHEMAS
from tradelens.streaming.streams import gathered_by_day, read_table_stream


class SchemaMismatchError(ValueError):
    """Raised when input files do not carry the declared column types."""


@dataclass(frozen=True)
class IngestReport:
    """Rows read by this run and rows held by the clean and quarantine tables."""

    rows_read: int
    clean_rows: int
    quarantined_rows: int


def check_declared_schema(spark: SparkSession, source: str, table: str) -> None:
    """Fail when the files lack a declared column or store it with another type."""
    found = {f.name: f.dataType for f in spark.read.parquet(source).schema.fields}
    problems = [
        f"{f.name}: declared {f.dataType.simpleString()}, found "
        + (found[f.name].simpleString() if f.name in found else "nothing")
        for f in SCHEMAS[table].fields
        if found.get(f.name) != f.dataType
    ]
    if problems:
        raise SchemaMismatchError(f"{table} files at {source} do not match the declared schema: " + "; ".join(problems))


def order_line_rejection(create_datetime: str = "create_datetime") -> Column:
    """Why an order line cannot enter the clean table, or null when it can."""
    c = F.col(create_datetime)
    return (
        F.when(F.col("order_id").isNull(), F.lit("missing order_id"))
        .when(F.col("shop_id").isNull(), F.lit("missing shop_id"))
        .when(c.isNull(), F.lit("missing create_datetime"))
        .when(~is_valid_datetime_text(c), F.lit("invalid create_datetime"))
    )


def ingest_order_lines(
    spark: SparkSession,
    source: str,
    clean_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    check_source: str | None = None,
) -> IngestReport:
    """Move new order-line files into the clean table (by ``grass_date``) or the quarantine.

    ``source`` is a folder or glob of Parquet files; ``check_source`` (default
    ``source``) is where the declared schema is verified before anything runs.
    """
    check_declared_schema(spark, check_source or source, "order_lines")
    before = _stored_rows(spark, clean_path) + _stored_rows(spark, quarantine_path)
    columns = [f.name for f in SCHEMAS["order_lines"].fields]
    lines = read_table_stream(spark, "order_lines", source).withColumn("reason", order_line_rejection())
    clean = lines.where(F.col("reason").isNull()).select(*columns, text_day("create_datetime").alias("grass_date"))
    rejected = lines.where(F.col("reason").isNotNull()).select(*columns, "reason")
    clean_query = (
        gathered_by_day(clean, "grass_date", "order_id").writeStream.format("parquet")
        .option("path", clean_path)
        .option("checkpointLocation", f"{checkpoint_root}/clean")
        .partitionBy("grass_date")
        .trigger(availableNow=True)
        .start()
    )
    clean_query.awaitTermination()
    rejected_query = (
        rejected.writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint_root}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    rejected_query.awaitTermination()
    clean_rows, quarantined_rows = _stored_rows(spark, clean_path), _stored_rows(spark, quarantine_path)
    return IngestReport(clean_rows + quarantined_rows - before, clean_rows, quarantined_rows)


def _stored_rows(spark: SparkSession, path: str) -> int:
    """Rows of a table that may not exist yet, or hold no file."""
    try:
        return spark.read.schema(SCHEMAS["order_lines"]).parquet(path).count()
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def read_clean_order_lines(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean order-line table (committed files only)."""
    schema = T.StructType([*SCHEMAS["order_lines"].fields, T.StructField("grass_date", T.DateType())])
    return spark.read.schema(schema).parquet(clean_path)
