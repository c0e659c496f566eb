"""Readers for exports: directories with two Parquet tables per feed, one of bronze rows and one of delivered files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillhouse.schemas import (
    BRONZE_PRODUCT_SCHEMA,
    BRONZE_SALE_SCHEMA,
    BRONZE_STORE_SCHEMA,
    DELIVERY_SCHEMA,
    FEEDS,
    CORRECTION_SCHEMA,
    RetailTables,
)
from tillhouse.sources.lake import BronzeLayer
from tillhouse.sources.landing import land_files
from tillhouse.sources.location import Location

_BRONZE_TABLES = {
    "transactions": ("pos_transactions", BRONZE_SALE_SCHEMA),
    "products": ("products", BRONZE_PRODUCT_SCHEMA),
    "stores": ("stores", BRONZE_STORE_SCHEMA),
}
_DELIVERY_TABLES = {
    "transactions": "pos_files",
    "products": "product_files",
    "stores": "store_files",
}


def read_bronze_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read one feed's bronze rows from `data_dir`, which is a lake, a lake's bronze directory or an export."""
    base_dir = Location(spark, data_dir)
    for bronze_dir in (base_dir / "bronze", base_dir):
        if (bronze_dir / feed).exists():
            return getattr(BronzeLayer(bronze_dir), feed).read()
    return _read_export_table(base_dir, *_BRONZE_TABLES[feed])


def read_bronze(spark: SparkSession, data_dir: str) -> RetailTables:
    """Read the bronze rows of all three feeds."""
    return RetailTables(*(read_bronze_feed(spark, data_dir, feed) for feed in FEEDS))


def read_deliveries(
    spark: SparkSession, data_dir: str, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Read an export's delivered files, one per row, with the feed name in a `feed` column."""
    export_dir = Location(spark, data_dir)
    feed_dfs = [
        _read_export_table(
            export_dir, _DELIVERY_TABLES[feed], DELIVERY_SCHEMA
        ).withColumn("feed", lit(feed))
        for feed in feeds
    ]
    return reduce(DataFrame.unionByName, feed_dfs)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual corrections to quarantined sales."""
    return _read_export_table(
        Location(spark, data_dir), "quarantine_mends", CORRECTION_SCHEMA
    )


def land_export(
    data_dir: str, raw_dir: Location, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Write an export's delivered files to the raw directory and return a listing of them."""
    return land_files(read_deliveries(raw_dir.spark, data_dir, feeds), raw_dir)


def _read_export_table(
    export_dir: Location, table_name: str, schema: StructType
) -> DataFrame:
    return export_dir.spark.read.schema(schema).parquet(
        (export_dir / f"{table_name}.parquet").path
    )
