"""Publish the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.plans import star
from tillhouse.schemas import RetailTables
from tillhouse.session import run_concurrently
from tillhouse.sources.location import Location
from tillhouse.sources.table import Partitioning, Table


def publish_star_schema(
    silver: RetailTables, folder: Location
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write the fact and dimension tables and return them as read back from storage.

    Fails unless every foreign key in the fact table matches exactly one dimension row.
    """

    def write_and_read(
        name: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> DataFrame:
        table = Table(folder / name, partitioning)
        table.overwrite(df)
        return table.read()

    dimensions = run_concurrently(
        folder.spark,
        {
            "dim_store": lambda: write_and_read(
                "dim_store", star.build_store_dimension(silver.stores)
            ),
            "dim_product": lambda: write_and_read(
                "dim_product", star.build_product_dimension(silver.products)
            ),
        },
    )
    sales_df = star.build_sales_fact(
        silver.transactions, dimensions["dim_store"], dimensions["dim_product"]
    )
    fact_df = write_and_read(
        "fact_sales", sales_df, Partitioning.monthly("transaction_date")
    )
    dimensions["dim_date"] = write_and_read(
        "dim_date", star.build_date_dimension(fact_df)
    )
    violation = star.find_key_violations(fact_df, dimensions).first()
    if violation:
        raise RuntimeError(
            f"{violation.dimension} {violation.key} finds {violation.members} dimension rows"
        )
    return fact_df, dimensions
