"""Streaming upkeep of logistics, order and ad tables.

Every job reads its table as a stream of Parquet files with the declared
schema, keeps state in the checkpoint folder it is given (so a restart
resumes without loss or double counting) and runs until the files present
have been processed (``availableNow``), which suits scheduled runs; pass
``trigger={"processingTime": "1 minute"}`` for a continuously running job.

No row is too late: duplicates are told by the ids seen so far, so results do
not depend on how files fall into batches. The ids are state that grows with
the table; keep it on disk with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelens.config import (
    STATUS_CANCELLED,
    STATUS_PICKED_UP,
    STATUS_PICKUP_FAILED,
    STATUS_SCHEDULED,
    ReportParams,
)
from tradelens.functions.dates import day_between, text_day
from tradelens.functions.money import as_double, zero_if_null
from tradelens.functions.rules import is_counted_order
from tradelens.sources.tables import SCHEMAS
from tradelens.streaming.sinks import PARTITION, KeyedTable, read_keyed_table

# Orders per partition of tables keyed by order id; new orders touch the last partitions only.
ORDERS_PER_PARTITION = 5_000_000
# Tasks, and so files, that share a day of one micro-batch; a batch of a single day still has several writers.
WRITERS_PER_DAY = 2


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job reads, writes and keeps its progress."""

    source: str
    output: str
    checkpoint: str


def read_table_stream(spark: SparkSession, table: str, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files as a stream, in arrival (file) order, with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def gathered_by_day(rows: DataFrame, day: str, key: str) -> DataFrame:
    """``rows`` dealt out by day, so that a micro-batch writes a few files per day and not one per task and day."""
    return rows.repartition(day, F.pmod(F.xxhash64(key), F.lit(WRITERS_PER_DAY)))


def _order_range() -> Column:
    return F.floor(F.col("orderid") / F.lit(ORDERS_PER_PARTITION))


def _month() -> Column:
    return F.year("grass_date") * 100 + F.month("grass_date")


def _run(writer, trigger: dict | None) -> StreamingQuery:
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if not trigger:
        query.awaitTermination()
    return query


def deduplicated_logistics_events(events: DataFrame) -> DataFrame:
    """Drop re-sent events (equal log_id), however late any of them arrives."""
    return events.dropDuplicates(["log_id"])


def logistics_dedup_stream(
    spark: SparkSession, paths: StreamPaths, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append each distinct logistics event once to a table partitioned by event day.

    The file sink commits each micro-batch atomically through its metadata
    log, so a restart neither loses nor repeats an event.
    """
    events = read_table_stream(spark, "logistics_events", paths.source, max_files_per_trigger)
    clean = deduplicated_logistics_events(events).select(
        "log_id", "orderid", "old_status", "new_status", "ctime", F.to_date("ctime").alias("event_day")
    )
    writer = (
        gathered_by_day(clean, "event_day", "log_id").writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .partitionBy("event_day")
        .outputMode("append")
    )
    return _run(writer, trigger)


def read_clean_logistics_events(spark: SparkSession, output: str) -> DataFrame:
    """The clean event table written by :func:`logistics_dedup_stream`."""
    return spark.read.parquet(output).select("log_id", "orderid", "old_status", "new_status", "ctime")


def logistics_milestones_stream(
    spark: SparkSession, paths: StreamPaths, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep per-order first milestone times, last status and event count current."""
    events = deduplicated_logistics_events(
        read_table_stream(spark, "logistics_events", paths.source, max_files_per_trigger)
    )
    s = F.col("new_status")

    def first(status: int):
        return F.min(F.when(s == status, F.col("ctime")))

    per_order = events.groupBy("orderid").agg(
        first(STATUS_SCHEDULED).alias("first_scheduled_at"),
        first(STATUS_PICKED_UP).alias("first_picked_up_at"),
        first(STATUS_PICKUP_FAILED).alias("first_failed_at"),
        F.max_by("new_status", F.struct("ctime", "log_id")).alias("last_status"),
        F.count(F.lit(1)).alias("events"),
    )
    sink = KeyedTable(paths.output, ["orderid"], _order_range())
    writer = (
        per_order.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(sink.merge_batch)
    )
    return _run(writer, trigger)


def daily_order_totals_stream(
    spark: SparkSession,
    paths: StreamPaths,
    params: ReportParams,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep daily order counts and GMV current, including orders that arrive late.

    Re-sent orders (equal order_id) count once. The state
    of the daily totals is one row per calendar day.
    """
    p = params.resolved()
    orders = read_table_stream(spark, "order_headers", paths.source, max_files_per_trigger)
    dated = (
        orders.withColumn("grass_date", text_day("create_datetime"))
        .where(day_between("grass_date", p.start_date, p.window_end))
        .dropDuplicates(["order_id"])
    )
    counted = is_counted_order("is_bi_excluded")
    totals = dated.groupBy("grass_date").agg(
        F.sum(F.when(counted, 1).otherwise(0)).cast("long").alias("orders"),
        F.sum(F.when(counted, F.col("gmv_usd")).otherwise(F.lit(0))).alias("gmv"),
        F.count(F.lit(1)).alias("all_orders"),
    )
    sink = KeyedTable(paths.output, ["grass_date"], _month())
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(sink.merge_batch)
    )
    return _run(writer, trigger)


def read_daily_order_totals(spark: SparkSession, output: str) -> DataFrame:
    """Current daily totals kept by :func:`daily_order_totals_stream`."""
    return read_keyed_table(spark, output).select("grass_date", "orders", as_double("gmv").alias("gmv"), "all_orders")


def ads_spend_daily_stream(
    spark: SparkSession, paths: StreamPaths, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep per-shop, per-day ad spend, adverts and impressions current.

    Repeated advert-days are dropped whenever they arrive, so the de-duplication
    state holds every advert-day seen; a RocksDB state store keeps that on disk.
    """
    ads = read_table_stream(spark, "ad_spend_daily", paths.source, max_files_per_trigger)
    distinct = ads.dropDuplicates(["ad_id", "grass_date"])
    per_shop_day = distinct.groupBy("grass_date", "shop_id").agg(
        F.count(F.lit(1)).alias("adverts"),
        as_double(F.sum(zero_if_null("ads_expenditure_amt_local"))).alias("spend_local"),
        F.sum("impression_cnt").alias("impressions"),
        F.sum(F.when(F.col("is_ads_active") == 1, 1).otherwise(0)).cast("long").alias("active_adverts"),
    )
    sink = KeyedTable(paths.output, ["grass_date", "shop_id"], _month())
    writer = (
        per_shop_day.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(sink.merge_batch)
    )
    return _run(writer, trigger)


def _earliest(status: Column) -> Column:
    return F.min(F.when(status, F.col("ctime")))


def _merge_pickups(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Earliest and latest times of stored and new rows per order; adding rows twice changes nothing."""
    return stored.unionByName(changes).groupBy("orderid", PARTITION).agg(
        *[F.min(c).alias(c) for c in ("scheduled_at", "picked_up_at", "cleared_at")], F.max("latest_at").alias("latest_at")
    )


def pickup_times_stream(
    spark: SparkSession, paths: StreamPaths, trigger: dict | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep, per order, when it was first scheduled, first picked up and first cleared (picked up or cancelled).

    Only earliest and latest times are kept, so re-sent events change
    nothing, late events count as if they had come in time, and the stream needs no
    state beside its table.
    """
    events = read_table_stream(spark, "logistics_events", paths.source, max_files_per_trigger)
    s = F.col("new_status")
    table = KeyedTable(paths.output, ["orderid"], _order_range(), _merge_pickups)

    def merge(batch: DataFrame, batch_id: int) -> None:
        per_order = batch.groupBy("orderid").agg(
            _earliest(s == STATUS_SCHEDULED).alias("scheduled_at"),
            _earliest(s == STATUS_PICKED_UP).alias("picked_up_at"),
            _earliest(s.isin(STATUS_PICKED_UP, STATUS_CANCELLED)).alias("cleared_at"),
            F.max("ctime").alias("latest_at"),
        )
        table.merge_batch(per_order, batch_id)

    writer = events.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(merge)
    return _run(writer, trigger)


def read_overdue_pickups(spark: SparkSession, output: str, hours: int = 48) -> DataFrame:
    """Orders scheduled but neither picked up nor cancelled within ``hours``, as of the latest event seen.

    The clock is the newest event of any order: an order appears as soon as its deadline passes, without an event of its own,
    and leaves again when a late event shows that it was cleared in time.
    """
    orders = read_keyed_table(spark, output)
    now = orders.select(F.max("latest_at")).scalar()
    deadline = F.col("scheduled_at") + F.make_dt_interval(hours=F.lit(hours))
    late = orders.withColumn("deadline_at", deadline).where(
        (F.col("deadline_at") < now) & (F.col("cleared_at").isNull() | (F.col("cleared_at") > F.col("deadline_at")))
    )
    return late.select("orderid", "scheduled_at", "deadline_at", "picked_up_at")
