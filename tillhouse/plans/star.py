"""Star schema for the clean sales: a fact table with surrogate keys to the date, store and product dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    explode,
    last_day,
    lit,
    month,
    sequence,
    weekday,
    year,
)

from tillhouse.functions.times import month_start
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.ordered import running_totals

# Surrogate key of the unknown member, used for null dates and products missing from the catalogue.
UNKNOWN = -1

SURROGATE_KEYS = {
    "dim_date": "date_key",
    "dim_store": "store_key",
    "dim_product": "product_key",
}


def build_store_dimension(stores: DataFrame) -> DataFrame:
    """Build one row per store, with surrogate keys assigned in `store_id` order."""
    return _add_surrogate_key(stores.drop("ingestion_ts"), "store_id", "store_key")


def build_product_dimension(products: DataFrame) -> DataFrame:
    """Build one row per product, with surrogate keys assigned in `product_id` order, plus the unknown member."""
    catalogue = products.select(
        "product_id", "category", col("unit_price").alias("list_price")
    )
    dimension = _add_unknown_member(
        _add_surrogate_key(catalogue, "product_id", "product_key"), "product_key"
    )
    return dimension.withColumn("product_known", col("product_key") != UNKNOWN)


def build_date_dimension(fact: DataFrame) -> DataFrame:
    """Build one row per day of each month that has sales, plus the unknown member."""
    months = fact.select(
        month_start("transaction_date").alias("sales_month")
    ).distinct()
    days = months.withColumn(
        "calendar_date", explode(sequence("sales_month", last_day("sales_month")))
    )
    attributes = {
        "date_key": _date_key("calendar_date"),
        "iso_weekday": weekday("calendar_date") + 1,
    }
    return _add_unknown_member(days.withColumns(attributes), "date_key")


def build_sales_fact(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one row per sale with its dimension keys. `product_id` is kept, as it may not be in the catalogue."""
    joined = skew_safe_join(sales, stores.select("store_id", "store_key"), "store_id")
    joined = skew_safe_join(
        joined, products.select("product_id", "product_key"), "product_id"
    )
    return joined.select(
        "transaction_id",
        coalesce(_date_key("transaction_date"), lit(UNKNOWN)).alias("date_key"),
        "store_key",
        coalesce("product_key", lit(UNKNOWN)).alias("product_key"),
        "transaction_date",
        "product_id",
        "customer_id",
        "quantity",
        "gross_amount",
        "net_amount",
    )


def join_dimensions(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Join the fact table to its dimensions, producing the denormalized view a reporting tool sees."""
    for name, key in SURROGATE_KEYS.items():
        fact = skew_safe_join(fact, dimensions[name].drop("product_id"), key, "inner")
    return fact


def find_key_violations(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Find fact or dimension keys that don't match exactly one dimension row. `members` is the match count."""
    keys = fact.unpivot(
        [], list(SURROGATE_KEYS.values()), "dimension", "key"
    ).withColumn("members", lit(0))
    for name, key in SURROGATE_KEYS.items():
        keys = keys.union(dimensions[name].select(lit(key), key, lit(1)))
    return (
        keys.groupBy("dimension", "key")
        .agg(F.sum("members").alias("members"))
        .filter(col("members") != 1)
    )


def _date_key(date_col: str) -> Column:
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def _add_surrogate_key(
    dimension: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    return running_totals(
        dimension.dropna(subset=natural_key),
        [],
        [natural_key],
        **{surrogate_key: lit(1)},
    )


def _add_unknown_member(dimension: DataFrame, surrogate_key: str) -> DataFrame:
    unknown = dimension.sparkSession.range(1, numPartitions=1).select(
        lit(UNKNOWN).alias(surrogate_key)
    )
    return unknown.unionByName(dimension, allowMissingColumns=True)
