"""Declared schemas of the ten marketplace tables and a lazy table loader.

Tables are read with their declared schema, so a file whose column types
differ fails at read time instead of silently changing results, and the
Parquet scan only reads the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "order_headers": _schema(
        ("order_id", T.LongType()),
        ("shop_id", T.LongType()),
        ("buyer_id", T.LongType()),
        ("create_datetime", T.StringType()),
        ("order_be_status", T.StringType()),
        ("fsv_promotion_id", T.LongType()),
        ("shipping_carrier", T.StringType()),
        ("is_bi_excluded", T.IntegerType()),
        ("gmv_usd", _MONEY),
    ),
    "order_lines": _schema(
        ("order_id", T.LongType()),
        ("shop_id", T.LongType()),
        ("create_datetime", T.StringType()),
        ("item_id", T.LongType()),
        ("item_name", T.StringType()),
        ("level1_category", T.StringType()),
        ("is_net_order", T.IntegerType()),
        ("bi_exclude_reason", T.StringType()),
        ("pv_voucher_code", T.StringType()),
        ("commission_fee_usd", _MONEY),
        ("service_fee_usd", _MONEY),
        ("seller_txn_fee_usd", _MONEY),
        ("pv_rebate_by_platform_amt_usd", _MONEY),
        ("sv_rebate_by_platform_amt_usd", _MONEY),
        ("pv_coin_earn_by_platform_amt_usd", _MONEY),
        ("sv_coin_earn_by_platform_amt_usd", _MONEY),
        ("item_rebate_by_platform_amt_usd", _MONEY),
    ),
    "shop_days": _schema(
        ("shop_id", T.LongType()),
        ("grass_date", T.DateType()),
        ("is_cb_shop", T.IntegerType()),
        ("is_official_shop", T.IntegerType()),
    ),
    "category_clusters": _schema(
        ("cat", T.StringType()),
        ("group_cat", T.StringType()),
        ("ingestion_timestamp", T.LongType()),
    ),
    "fsv_promotions": _schema(
        ("promotionid", T.StringType()),
        ("fsv_type", T.StringType()),
        ("promotion_name", T.StringType()),
        ("ingestion_timestamp", T.LongType()),
    ),
    "logistics_events": _schema(
        ("log_id", T.LongType()),
        ("orderid", T.LongType()),
        ("old_status", T.IntegerType()),
        ("new_status", T.IntegerType()),
        ("ctime", T.TimestampNTZType()),
    ),
    "shipping_costs": _schema(
        ("orderid", T.LongType()),
        ("scheduled_net_cpo", _MONEY),
        ("true_cost_usd", _MONEY),
        ("cashback", _MONEY),
        ("be_esf_usd", _MONEY),
        ("seller_rebate", _MONEY),
        ("scheduled_bpsf_usd", _MONEY),
        ("return_charged", _MONEY),
    ),
    "shipping_costs_2020": _schema(
        ("orderid", T.LongType()),
        ("scheduled_net_cpo", _MONEY),
    ),
    "fx_rates": _schema(
        ("grass_date", T.DateType()),
        ("grass_region", T.StringType()),
        ("exchange_rate", T.DoubleType()),
    ),
    "ad_spend_daily": _schema(
        ("ad_id", T.LongType()),
        ("shop_id", T.LongType()),
        ("grass_date", T.DateType()),
        ("ads_expenditure_amt_local", _MONEY),
        ("is_ads_active", T.IntegerType()),
        ("has_performance", T.IntegerType()),
        ("impression_cnt", T.LongType()),
    ),
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one marketplace table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """The marketplace tables of one storage root, loaded on first use.

    Attribute access (``tables.order_lines``) returns the DataFrame. Tables may
    also be supplied directly, which is how tests and streaming jobs hand in
    DataFrames that did not come from files.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self.root is None:
                raise KeyError(f"table {name!r} was not supplied and no root is set")
            frames[name] = read_table(self.spark, self.root, name)
        return frames[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy in which the given tables are replaced."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, **merged)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """All marketplace tables stored under ``root``."""
    return Tables(spark, root)
