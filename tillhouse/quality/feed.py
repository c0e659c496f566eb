"""Audits of the bronze sales rows as ingested, including duplicates and superseded versions."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField

from tillhouse.functions.money import finite_or_null
from tillhouse.functions.times import parse_sale_time, utc_date
from tillhouse.operators.joins import skew_safe_join
from tillhouse.plans.silver import filter_non_null_id
from tillhouse.schemas import SALE_SCHEMA, RetailTables

_MERGE_BUCKETS = 1024


def find_duplicate_deliveries(transactions: DataFrame) -> DataFrame:
    """Find the sales that were delivered more than once and classify the duplicates.

    `kind` is 'conflict' if the latest load has differing values, 'corrected' if only earlier loads differ,
    and 'resent' otherwise. Each step aggregates partially before its shuffle, so a placeholder ID causes no skew.
    """
    delivery_count = F.sum("deliveries").alias("deliveries")
    first_ts = F.min("first_ingestion_ts").alias("first_ingestion_ts")
    payloads = (
        filter_non_null_id(transactions)
        .groupBy(SALE_SCHEMA.names)
        .agg(
            F.count("*").alias("deliveries"),
            F.min("ingestion_ts").alias("first_ingestion_ts"),
            F.max("ingestion_ts").alias("last_seen"),
        )
    )
    loads = payloads.groupBy("transaction_id", "last_seen").agg(
        delivery_count, first_ts, F.count("*").alias("payloads")
    )
    kind = when(max_by("payloads", "last_seen") > 1, "conflict").when(
        F.sum("payloads") > 1, "corrected"
    )
    sales = loads.groupBy("transaction_id").agg(
        delivery_count,
        F.sum("payloads").alias("distinct_payloads"),
        first_ts,
        F.max("last_seen").alias("last_ingestion_ts"),
        kind.otherwise("resent").alias("kind"),
    )
    return sales.filter(col("deliveries") > 1)


def count_faults(bronze: RetailTables) -> DataFrame:
    """Count the rows that fail each data quality check, by load date and raw store ID."""
    df = bronze.transactions
    for dimension, key in (
        (bronze.products, "product_id"),
        (bronze.stores, "store_id"),
    ):
        df = skew_safe_join(
            df,
            dimension.select(key).distinct().withColumn(f"listed_{key}", lit(True)),
            key,
        )
    checks = {
        "null_id": isnull("transaction_id"),
        "bad_quantity": isnull("quantity") | (col("quantity") <= 0),
        "null_product": isnull("product_id"),
        "unknown_product": isnotnull("product_id") & isnull("listed_product_id"),
        "unknown_store": isnotnull("store_id") & isnull("listed_store_id"),
        "missing_price": finite_or_null(col("unit_price")).isNull(),
        "bad_discount": isnull("discount_pct") | ~col("discount_pct").between(0, 100),
        "bad_time": parse_sale_time(col("transaction_ts")).isNull(),
    }
    return df.groupBy(utc_date("ingestion_ts").alias("load_date"), "store_id").agg(
        F.count("*").alias("row_count"),
        *(count_if(predicate).alias(name) for name, predicate in checks.items()),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: null count, exact distinct count, most frequent value, maximum length and numeric range.

    A single scan and shuffle computes the value counts for all columns.
    """

    def to_struct(field: StructField, value: Column) -> Column:
        text, number = (
            (lit(None), value)
            if isinstance(field.dataType, NumericType)
            else (value, lit(None))
        )
        name = lit(field.name).alias("column_name")
        return struct(
            name,
            text.cast("string").alias("text"),
            number.cast("double").alias("number"),
        )

    unpivoted = df.select(
        inline(array(*(to_struct(field, col(field.name)) for field in df.schema)))
    )
    # Add a zero count per column so that every column is reported even if the input is empty.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        inline(array(*(to_struct(field, lit(None)) for field in df.schema))), lit(0)
    )
    count = col("count")
    text = col("text")
    number = col("number")
    is_null = text.isNull() & number.isNull()
    return (
        unpivoted.groupBy(unpivoted.columns)
        .count()
        .union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(is_null, count)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(when(is_null, 0).otherwise(count)).alias("top_count"),
            F.min(when(text.isNotNull(), struct(-count, text)))["text"].alias(
                "top_value"
            ),
            F.max(length(text)).alias("max_length"),
            F.min(finite_or_null(number)).alias("min_number"),
            F.max(finite_or_null(number)).alias("max_number"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, min_share: float = 0.004, max_error: float = 0.0005
) -> DataFrame:
    """Find the values in each string column, including null, with an estimated row share of at least `min_share`.

    A single scan builds a frequent-items sketch per column without shuffling the input rows. A sketch tracking m
    items has a count error of at most 3.5 / m of all rows, so m is sized to keep that below `max_error`. Per-task
    sketches are merged in buckets first, so that no single task receives them all. The final merge uses a
    grouping key because Spark cannot combine an empty set of sketches.
    """
    top_k = ceil(1 / (min_share - max_error))
    max_items_tracked = ceil(3.5 / max_error)

    def build_top_k_exprs(suffix: str, size: int) -> list[Column]:
        return [
            expr(f"approx_top_k_{suffix}(`{name}`, {size})").alias(name)
            for name in df.columns
        ]

    bucket = spark_partition_id() % _MERGE_BUCKETS
    sketches = (
        df.withColumn("_lane", bucket)
        .groupBy("_lane")
        .agg(
            F.count("*").alias("total_rows"),
            *build_top_k_exprs("accumulate", max_items_tracked),
        )
        .groupBy(col("total_rows") > 0)
        .agg(
            F.sum("total_rows").alias("total_rows"),
            *build_top_k_exprs("combine", max_items_tracked),
        )
        .select("total_rows", *build_top_k_exprs("estimate", top_k))
    )
    return (
        sketches.unpivot("total_rows", df.columns, "column_name", "top")
        .select(
            "column_name",
            inline("top").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(col("estimated_rows") >= min_share * col("total_rows"))
    )
