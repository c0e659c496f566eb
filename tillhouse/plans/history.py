"""Type 2 slowly changing dimensions (SCD2) for products and stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct, when

from tillhouse.operators.ranking import latest_per_key


def build_product_history(products: DataFrame) -> DataFrame:
    """Build the SCD2 history of each product's category and price from all catalogue loads."""
    return _build_scd2_versions(products, "product_id", ["category", "unit_price"])


def build_store_history(stores: DataFrame) -> DataFrame:
    """Build the SCD2 history of each store's name and region from all store loads."""
    return _build_scd2_versions(stores, "store_id", ["store_name", "region"])


def build_store_region_history(stores: DataFrame) -> DataFrame:
    """Build the SCD2 history of each store's region. The first version has a null (unbounded) `valid_from`."""
    versions = _build_scd2_versions(stores, "store_id", ["region"])
    return versions.withColumn(
        "valid_from", when(col("version_no") > 1, col("valid_from"))
    )


def _build_scd2_versions(
    df: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Create a version for each load that changes a tracked column, valid until the next change.

    Rows are first deduplicated by key and load, so each window partition has at most one row per load.
    """
    window = Window.partitionBy(key).orderBy("ingestion_ts")
    tracked_values = struct(*tracked_cols)
    changes = (
        latest_per_key(df.dropna(subset=key), [key, "ingestion_ts"], "ingestion_ts")
        .withColumn(
            "unchanged", tracked_values.eqNullSafe(lag(tracked_values).over(window))
        )
        .filter(~col("unchanged"))
    )
    return changes.select(
        key,
        row_number().over(window).alias("version_no"),
        *tracked_cols,
        col("ingestion_ts").alias("valid_from"),
        lead("ingestion_ts").over(window).alias("valid_to"),
    ).withColumn("is_current", col("valid_to").isNull())
