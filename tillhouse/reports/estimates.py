"""Sketch-based estimates of non-additive metrics that can't be rolled up from the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.plans.gold import filter_dated, sales_month, with_category, with_region
from tillhouse.schemas import RetailTables

# A HyperLogLog sketch of 2^14 registers takes 16 kB at most and has a standard error of 0.8 percent.
_SKETCH_BITS = 14

# A KLL sketch of this size takes about 100 kB and has a rank error under 0.07 percent at 99 percent confidence.
_QUANTILE_SKETCH_SIZE = 4096
_MERGE_BUCKETS = 1024

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def customer_sketches(sales: DataFrame) -> DataFrame:
    """Compute the transaction count and a HyperLogLog sketch of customer IDs per day and store."""
    # Hash the ID first, because the sketch would otherwise ignore empty IDs.
    customer_sketch = hll_sketch_agg(xxhash64("customer_id"), _SKETCH_BITS)
    by_store_day = filter_dated(sales).groupBy("transaction_date", "store_id")
    return by_store_day.agg(
        count("*").alias("transaction_count"), customer_sketch.alias("customers")
    )


def unique_customers(sketches: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimate distinct customers per month and region, per month and overall, from `customer_sketches`."""
    merged_sketch = hll_union_agg("customers")
    transaction_count = F.sum("transaction_count").alias("transaction_count")
    month_region_sketches = (
        with_region(sketches, stores)
        .groupBy(sales_month(), "region")
        .agg(merged_sketch.alias("customers"), transaction_count)
    )
    measures = (
        hll_sketch_estimate(merged_sketch).alias("unique_customers"),
        transaction_count,
    )
    grain = (
        when(grouping("region") == 1, "month").otherwise("month_region").alias("grain")
    )
    monthly_groups = month_region_sketches.groupingSets(
        [["sales_month", "region"], ["sales_month"]], "sales_month", "region"
    )
    grand_total = month_region_sketches.agg(
        lit("all").alias("grain"), *measures
    ).fillna(0)
    all_grains = monthly_groups.agg(grain, *measures).unionByName(
        grand_total, allowMissingColumns=True
    )
    return all_grains.select(
        "grain", "sales_month", "region", "unique_customers", "transaction_count"
    )


def estimate_amount_quantiles(silver: RetailTables) -> DataFrame:
    """Estimate the median and upper quantiles of the sale amount per category; each is an observed value.

    Partial sketches are merged in buckets first, so no single task receives all of a category's sketches.
    KLL sketches are randomized, so results may differ between runs within the error bound.
    """
    sketch = kll_sketch_agg_double(
        col("net_amount").cast("double"), _QUANTILE_SKETCH_SIZE
    )
    quantiles = {
        name: kll_sketch_get_quantile_double("sketch", lit(rank))
        for name, rank in _QUANTILES.items()
    }
    return (
        with_category(silver.transactions, silver.products)
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("category", "lane")
        .agg(sketch.alias("sketch"))
        .groupBy("category")
        .agg(kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("transaction_count", kll_sketch_get_n_double("sketch"))
        .filter(col("transaction_count") > 0)
        .withColumns(quantiles)
        .drop("sketch")
    )
