"""Gold layer: the four data marts, and the sales filters and joins shared by marts and reports."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    lit,
)

from tillhouse.functions.money import mean_amount
from tillhouse.functions.times import month_start
from tillhouse.operators.joins import skew_safe_join
from tillhouse.schemas import GUEST, RetailTables


def filter_dated(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null `transaction_date`."""
    return df.filter(col("transaction_date").isNotNull())


def filter_before_date(df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the rows whose `transaction_date` is non-null and earlier than `cutoff_date`."""
    return df.filter(col("transaction_date") < lit(cutoff_date))


def sales_month() -> Column:
    """Return `transaction_date` truncated to the first of the month, aliased as `sales_month`."""
    return month_start("transaction_date").alias("sales_month")


def exclude_guests(sales: DataFrame) -> DataFrame:
    """Filter out sales made to guest customers."""
    return sales.filter(col("customer_id") != GUEST)


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add each product's `category`, which is null for products missing from the catalogue."""
    return skew_safe_join(df, products.select("product_id", "category"), "product_id")


def with_region(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add each store's `region`."""
    return skew_safe_join(df, stores.select("store_id", "region"), "store_id")


def daily_store_sales(silver: RetailTables) -> DataFrame:
    """Aggregate sales by date and store. The average ignores null amounts; all guests count as one customer."""
    return silver.transactions.groupBy("transaction_date", "store_id").agg(
        count("*").alias("transaction_count"),
        F.sum("quantity").alias("units_sold"),
        F.sum("net_amount").alias("net_revenue"),
        mean_amount("net_amount").alias("avg_order_value"),
        count_distinct("customer_id").alias("unique_customers"),
    )


def category_performance(silver: RetailTables) -> DataFrame:
    """Aggregate revenue and units sold by date and category."""
    return (
        with_category(silver.transactions, silver.products)
        .groupBy("transaction_date", "category")
        .agg(
            F.sum("net_amount").alias("net_revenue"),
            F.sum("quantity").alias("units_sold"),
        )
    )


def customer_summary(silver: RetailTables) -> DataFrame:
    """Compute lifetime metrics for each customer, excluding guests."""
    return aggregate_customer_metrics(silver.transactions)


def aggregate_customer_metrics(sales: DataFrame, *period_cols: Column) -> DataFrame:
    """Aggregate the `customer_summary` metrics by customer and any `period_cols`."""
    return (
        exclude_guests(sales)
        .groupBy("customer_id", *period_cols)
        .agg(
            count("*").alias("lifetime_orders"),
            F.sum("net_amount").alias("lifetime_value"),
            F.max("transaction_date").alias("last_purchase_date"),
            F.min("transaction_date").alias("first_purchase_date"),
        )
    )


def region_performance(silver: RetailTables) -> DataFrame:
    """Aggregate revenue and transactions by date and region, pre-aggregating by store to keep the join small."""
    return (
        with_region(daily_store_sales(silver), silver.stores)
        .groupBy("transaction_date", "region")
        .agg(
            *(F.sum(name).alias(name) for name in ("net_revenue", "transaction_count"))
        )
    )


MARTS: dict[str, Callable[[RetailTables], DataFrame]] = {
    "daily_store_sales": daily_store_sales,
    "category_performance": category_performance,
    "customer_summary": customer_summary,
    "region_performance": region_performance,
}
DATED_MARTS = ("daily_store_sales", "category_performance", "region_performance")

# Clean sales columns required to build the marts.
MART_INPUT_COLUMNS = [
    "transaction_date",
    "store_id",
    "product_id",
    "customer_id",
    "quantity",
    "net_amount",
]

# Main output columns of `union_marts`.
STACKED_MART_COLUMNS = [
    "mart",
    "transaction_date",
    "entity",
    "transaction_count",
    "units_sold",
    "net_revenue",
]

_STACKED_COLUMN_ALIASES = {
    "store_id": "entity",
    "category": "entity",
    "customer_id": "entity",
    "region": "entity",
    "lifetime_orders": "transaction_count",
    "lifetime_value": "net_revenue",
}


def union_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the marts into one DataFrame with `mart` and `entity` columns. Missing metrics are null."""
    mart_dfs = [
        df.withColumnsRenamed(_STACKED_COLUMN_ALIASES).withColumn("mart", lit(name))
        for name, df in marts.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), mart_dfs
    )


def check_previous_day(
    daily_sales: DataFrame, run_dates: Collection[date]
) -> DataFrame:
    """Check that the daily store mart has rows for the day before each `run_date`. Only those days are read."""
    checked_dates = sorted({run_date - timedelta(1) for run_date in run_dates})
    date_col = col("transaction_date")
    daily_counts = (
        daily_sales.filter(date_col.isin(checked_dates))
        .groupBy(date_col.alias("checked_date"))
        .count()
    )
    row_count = coalesce("count", lit(0))
    return (
        daily_sales.sparkSession.range(1)
        .select(explode(lit(checked_dates)).alias("checked_date"))
        .join(daily_counts, "checked_date", "left")
        .withColumn("run_date", date_add("checked_date", 1))
        .select(
            "run_date",
            "checked_date",
            row_count.alias("row_count"),
            (row_count > 0).alias("passed"),
        )
    )
