"""Query wrappers for the maintenance jobs. Each seeds a lake from `data_dir`, runs a job and returns a report.

The lake is written to `output_dir`, or to scratch space if it is not set.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nullif

from tillhouse.defaults import AS_OF
from tillhouse.functions.money import cast_decimals_to_double, sum_or_zero
from tillhouse.jobs.gold import run_gold
from tillhouse.jobs.silver import run_silver
from tillhouse.schemas import GUEST
from tillhouse.session import run_concurrently, tuned
from tillhouse.sources.export import read_bronze, read_corrections
from tillhouse.sources.lake import Lake, open_lake
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table
from tillhouse.upkeep.erasure import MARTS_WITH_CUSTOMERS, erase_customers
from tillhouse.upkeep.migration import migrate, get_source_tables
from tillhouse.upkeep.release import CORRECTION_AUDIT_COLUMNS, release_corrected_rows


@tuned
def quarantine_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Release manually corrected sales from quarantine and report the status of each quarantined row."""
    silver = open_lake(spark, output_dir).silver
    run_silver(read_bronze(spark, data_dir), silver, AS_OF)
    sale_columns = [
        "store_id",
        "product_id",
        "quantity",
        "unit_price",
        "customer_id",
        "net_amount",
        "transaction_date",
    ]
    status_columns = [
        "rejected.transaction_id",
        "rejected.source_file",
        "status",
        *CORRECTION_AUDIT_COLUMNS,
    ]
    result_df = release_corrected_rows(silver, read_corrections(spark, data_dir))
    return cast_decimals_to_double(
        result_df.select(*status_columns, *(f"sale.{name}" for name in sale_columns))
    )


@tuned
def customer_erasure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Erase customers last seen before `cutoff` and report the number of changed rows in each table."""
    lake = open_lake(spark, output_dir)
    _write_bronze_and_silver(data_dir, lake)
    run_gold(lake.silver.read(), lake.gold, MARTS_WITH_CUSTOMERS)
    daily_sales_mart, customer_mart = (
        lake.gold.marts[name] for name in MARTS_WITH_CUSTOMERS
    )
    compare_columns = ["transaction_date", "store_id", "unique_customers"]
    daily_sales_before_df = materialize(daily_sales_mart.read().select(compare_columns))
    customer_count_before = customer_mart.read().count()
    changed_counts = erase_customers(lake, cutoff)

    def build_report(name: str, table: Table, changed_count: int) -> DataFrame:
        df = table.read()
        non_guest_count = count_distinct(nullif("customer_id", lit(GUEST)))
        return df.select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(changed_count).cast("long").alias("changed_rows"),
            (
                sum_or_zero("unique_customers")
                if table is daily_sales_mart
                else non_guest_count
            ).alias("customer_count"),
        )

    reports = [
        build_report(
            "pos_transactions", lake.bronze.transactions, changed_counts["bronze"]
        ),
        build_report(
            "silver_transactions",
            lake.silver.transactions,
            changed_counts["transactions"],
        ),
        build_report(
            "silver_quarantine", lake.silver.quarantine, changed_counts["quarantine"]
        ),
        build_report(
            "orphan_store_transactions", lake.silver.orphans, changed_counts["orphans"]
        ),
        build_report(
            "gold_daily_store_sales",
            daily_sales_mart,
            daily_sales_before_df.subtract(
                daily_sales_mart.read().select(compare_columns)
            ).count(),
        ),
        build_report(
            "gold_customer_summary",
            customer_mart,
            customer_count_before - customer_mart.read().count(),
        ),
    ]
    return reduce(DataFrame.union, reports)


@tuned
def lake_format_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_format: str = "parquet",
    target_format: str = "orc",
) -> DataFrame:
    """Migrate a lake to another file format, build the marts there, and return each table's control totals."""
    folder = open_lake(spark, output_dir).folder
    source = Lake(folder / "source", file_format=source_format)
    target = Lake(folder / "target", file_format=target_format)
    _write_bronze_and_silver(data_dir, source)
    migrate(source, target)
    tables = get_source_tables(target) | {
        f"gold/{name}": mart for name, mart in target.gold.marts.items()
    }
    return reduce(
        DataFrame.union,
        (_compute_control_totals(name, table.read()) for name, table in tables.items()),
    )


def _write_bronze_and_silver(data_dir: str, lake: Lake) -> None:
    bronze = read_bronze(lake.folder.spark, data_dir)
    steps = {
        feed: partial(getattr(lake.bronze, feed).overwrite, df)
        for feed, df in bronze._asdict().items()
    }
    run_concurrently(
        lake.folder.spark,
        {**steps, "silver": partial(run_silver, bronze, lake.silver, AS_OF)},
    )


def _compute_control_totals(name: str, df: DataFrame) -> DataFrame:
    def get_first_existing_column(*columns: str) -> Column:
        return next(
            (col(column) for column in columns if column in df.columns), lit(None)
        )

    layer, table_name = name.split("/")
    return df.select(
        lit(layer).alias("layer"),
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        F.sum(get_first_existing_column("quantity", "units_sold"))
        .cast("long")
        .alias("total_units"),
        F.sum(get_first_existing_column("net_amount", "net_revenue", "lifetime_value"))
        .cast("double")
        .alias("total_revenue"),
        F.max(get_first_existing_column("ingestion_ts").cast("timestamp")).alias(
            "last_ingestion_ts"
        ),
    )
