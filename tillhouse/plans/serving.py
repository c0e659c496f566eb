"""Serving layer: enforce the key, length and numeric range constraints of a relational database on the marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, DecimalType, VarcharType

from tillhouse.functions.money import sum_or_zero
from tillhouse.plans.gold import union_marts
from tillhouse.schemas import SERVING_TABLES, ServingTable


def get_rejected_rows(mart: DataFrame, table: ServingTable) -> DataFrame:
    """Return the mart rows that violate the table's constraints, unmodified, with a `violations` array."""
    return mart.filter(_has_violation(table)).withColumn(
        "violations", _build_violations_array(table)
    )


def get_accepted_rows(mart: DataFrame, table: ServingTable) -> DataFrame:
    """Return the valid rows cast to the table's schema. Amounts are rounded to cents, half away from zero."""
    columns = [col(field.name).try_cast(field.dataType) for field in table.spark_schema]
    return mart.filter(~_has_violation(table)).select(columns)


def list_violations(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row for each mart row and column that violates a serving table constraint."""
    rejected_rows = union_marts(
        {
            name: get_rejected_rows(mart, SERVING_TABLES[name])
            for name, mart in marts.items()
        }
    )
    return rejected_rows.select(
        "mart", "transaction_date", "entity", inline("violations")
    )


def reconcile_revenue(
    sales: DataFrame, serving_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the revenue missing from each dated serving table, for every date in the clean sales."""
    silver_totals = (
        sales.groupBy("transaction_date")
        .agg(sum_or_zero("net_amount").alias("clean_revenue"))
        .withColumn("mart", explode(lit(list(serving_dfs))))
    )
    amount_type = DecimalType(20, 2)
    daily_totals = (
        silver_totals.unionByName(union_marts(serving_dfs), allowMissingColumns=True)
        .groupBy("mart", "transaction_date")
        .agg(
            F.sum("clean_revenue").cast(amount_type).alias("silver_revenue"),
            sum_or_zero("net_revenue").cast(amount_type).alias("served_revenue"),
            count("entity").alias("served_rows"),
        )
    )
    diff = (col("silver_revenue") - col("served_revenue")).cast(amount_type)
    return daily_totals.dropna(subset="silver_revenue").withColumns(
        {"missing_revenue": diff, "balanced": diff == 0}
    )


def _check_column(name: str, dtype: DataType, table: ServingTable) -> Column:
    value = col(name)
    null_check = when(value.isNull(), "null_key" if name in table.key else None)
    if isinstance(dtype, VarcharType):
        return null_check.when(length(value) > dtype.length, "too_long")
    return null_check.when(value.try_cast(dtype).isNull(), "out_of_range")


def _has_violation(table: ServingTable) -> Column:
    return coalesce(
        *(_check_column(name, dtype, table) for name, dtype in table.columns.items())
    ).isNotNull()


def _build_violations_array(table: ServingTable) -> Column:
    checks = [
        struct(
            lit(name).alias("column_name"),
            _check_column(name, dtype, table).alias("violation"),
        )
        for name, dtype in table.columns.items()
    ]
    return F.filter(array(*checks), lambda check: check["violation"].isNotNull())
