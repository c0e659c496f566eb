"""Sales reports by store, region and month."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    inline,
    lit,
    nullif,
    rank,
    struct,
    trim,
    unix_date,
    upper,
    when,
    zeroifnull,
)

from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.times import month_start
from tillhouse.operators.joins import repartition_by_row_count, join_as_of
from tillhouse.plans.gold import filter_dated, sales_month, with_category, with_region
from tillhouse.schemas import RetailTables
from tillhouse.sources.scratch import materialize

_CUBE_DIMENSIONS = {
    "all_months": "sales_month",
    "all_regions": "region",
    "all_categories": "category",
}


def build_sales_cube(silver: RetailTables) -> DataFrame:
    """Build a sales cube over month, region and category, with all subtotals and exact distinct customer counts.

    A plain cube with a distinct count shuffles eight copies of its input. Instead, sums are rolled up from the
    finest grain. For the distinct counts, each customer's few cells are co-located, then expanded and
    deduplicated locally, in partitions small enough not to spill. The resulting rows are additive.
    """
    dimensions = list(_CUBE_DIMENSIONS.values())
    measures = ["transaction_count", "units_sold", "net_revenue", "unique_customers"]
    grouping_sets = [
        struct(*(lit(flag).alias(name) for name, flag in zip(_CUBE_DIMENSIONS, flags)))
        for flags in product([False, True], repeat=len(dimensions))
    ]

    def expand_grouping_sets(df: DataFrame) -> DataFrame:
        expanded = df.select("*", inline(array(*grouping_sets)))
        return expanded.withColumns(
            {
                dimension: when(~col(flag), col(dimension))
                for flag, dimension in _CUBE_DIMENSIONS.items()
            }
        )

    sales = silver.transactions.select("*", sales_month())
    sales = with_category(with_region(sales, silver.stores), silver.products)
    sales = materialize(
        sales.select("customer_id", *dimensions, "quantity", "net_amount")
    )
    base_totals = sales.groupBy(dimensions).agg(
        count("*").alias("transaction_count"),
        F.sum("quantity").alias("units_sold"),
        F.sum("net_amount").alias("net_revenue"),
    )
    customer_cells = sales.select("customer_id", *dimensions).distinct()
    distinct_customers = expand_grouping_sets(
        repartition_by_row_count(
            customer_cells, ["customer_id"], len(grouping_sets) * sales.count()
        )
    ).distinct()
    return (
        expand_grouping_sets(base_totals)
        .unionByName(
            distinct_customers.withColumn("unique_customers", lit(1)),
            allowMissingColumns=True,
        )
        .groupBy(*_CUBE_DIMENSIONS, *dimensions)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def compute_payment_shares(sales: DataFrame) -> DataFrame:
    """Aggregate each store's monthly sales by payment method, ignoring case and surrounding spaces."""
    normalized_method = coalesce(
        nullif(upper(trim("payment_method")), lit("")), lit("UNKNOWN")
    )
    partition_cols = ["sales_month", "store_id"]
    sales_by_method = (
        filter_dated(sales)
        .groupBy(sales_month(), "store_id", normalized_method.alias("method"))
        .agg(
            count("*").alias("transaction_count"),
            sum_or_zero("net_amount").alias("net_revenue"),
        )
    )
    total_transactions = F.sum("transaction_count").over(
        Window.partitionBy(partition_cols)
    )
    return sales_by_method.withColumn(
        "transaction_share", col("transaction_count") / total_transactions
    )


def compute_rolling_revenue(daily_sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute each store's revenue over the last 7 and 28 calendar days and month to date, and its regional rank."""
    epoch_day = unix_date("transaction_date")
    store_window = Window.partitionBy("store_id").orderBy(epoch_day)
    windows = {
        "revenue_7d": store_window.rangeBetween(-6, 0),
        "revenue_28d": store_window.rangeBetween(-27, 0),
        "revenue_mtd": Window.partitionBy(
            "store_id", month_start("transaction_date")
        ).orderBy(epoch_day),
    }
    revenue_cols = [
        F.sum(zeroifnull("net_revenue")).over(window).alias(name)
        for name, window in windows.items()
    ]
    region_rank = rank().over(
        Window.partitionBy("transaction_date", "region").orderBy(desc("revenue_28d"))
    )
    return (
        with_region(filter_dated(daily_sales), stores)
        .select("transaction_date", "store_id", "region", *revenue_cols)
        .withColumn("region_rank", region_rank)
    )


def aggregate_by_historical_region(
    sales: DataFrame, region_history: DataFrame
) -> DataFrame:
    """Aggregate daily sales by point-in-time region; `moved_count` counts sales whose store is now in another region."""
    latest_first_window = Window.partitionBy("store_id").orderBy(desc("version_no"))
    flagged_history = region_history.withColumn(
        "moved", ~col("region").eqNullSafe(first("region").over(latest_first_window))
    )
    return (
        join_as_of(sales, flagged_history, "store_id", "transaction_ts")
        .groupBy("transaction_date", "region")
        .agg(
            count("*").alias("transaction_count"),
            F.sum("net_amount").alias("net_revenue"),
            count_if("moved").alias("moved_count"),
        )
    )
