"""Schemas for the source feeds and serving tables, plus constants and types shared by all layers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VarcharType,
)


def _schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# Schemas of the three feeds. Column order matches the files delivered by the source systems.
SALE_SCHEMA = _schema(
    transaction_id=StringType(),
    store_id=StringType(),
    product_id=StringType(),
    quantity=IntegerType(),
    unit_price=DoubleType(),
    discount_pct=IntegerType(),
    transaction_ts=StringType(),
    payment_method=StringType(),
    customer_id=StringType(),
)
PRODUCT_SCHEMA = _schema(
    product_id=StringType(), category=StringType(), unit_price=DoubleType()
)
STORE_SCHEMA = _schema(
    store_id=StringType(),
    store_name=StringType(),
    region=StringType(),
    opened_date=StringType(),
)

BRONZE_SALE_SCHEMA = _schema(
    *SALE_SCHEMA,
    source_file=StringType(),
    ingestion_ts=TimestampType(),
    ingestion_date=StringType(),
)
BRONZE_PRODUCT_SCHEMA = _schema(*PRODUCT_SCHEMA, ingestion_ts=TimestampType())
BRONZE_STORE_SCHEMA = _schema(*STORE_SCHEMA, ingestion_ts=TimestampType())

# A manually corrected version of a quarantined sale.
CORRECTION_SCHEMA = _schema(
    *SALE_SCHEMA,
    ingestion_ts=TimestampType(),
    mend_id=LongType(),
    mended_by=StringType(),
    mended_ts=TimestampType(),
)

# One delivered file: its path relative to the raw directory, arrival time and full text content.
DELIVERY_SCHEMA = _schema(
    file_path=StringType(), landed_ts=TimestampType(), content=StringType()
)

# Placeholder customer ID for sales without an identified customer.
GUEST = "GUEST"


class RetailTables(NamedTuple):
    """The sales fact table and its two dimension tables, all from the same layer."""

    transactions: DataFrame
    products: DataFrame
    stores: DataFrame


FEEDS = RetailTables._fields


class ServingTable(NamedTuple):
    """A serving database table definition: name, primary key and column types."""

    name: str
    key: list[str]
    columns: dict[str, DataType]

    @property
    def spark_schema(self) -> StructType:
        """Return the DataFrame schema, with VARCHAR columns mapped to `StringType`."""
        string_columns = {
            name: StringType()
            for name, data_type in self.columns.items()
            if isinstance(data_type, VarcharType)
        }
        return _schema(**{**self.columns, **string_columns})


_COUNT = IntegerType()
_REVENUE = DecimalType(14, 2)

# The serving tables that analysts' reports are written against, one per mart.
SERVING_TABLES = {
    table.name: table
    for table in (
        ServingTable(
            "daily_store_sales",
            ["transaction_date", "store_id"],
            {
                "transaction_date": DateType(),
                "store_id": VarcharType(10),
                "transaction_count": _COUNT,
                "units_sold": _COUNT,
                "net_revenue": _REVENUE,
                "avg_order_value": DecimalType(10, 2),
                "unique_customers": _COUNT,
            },
        ),
        ServingTable(
            "category_performance",
            ["transaction_date", "category"],
            {
                "transaction_date": DateType(),
                "category": VarcharType(50),
                "net_revenue": _REVENUE,
                "units_sold": _COUNT,
            },
        ),
        ServingTable(
            "customer_summary",
            ["customer_id"],
            {
                "customer_id": VarcharType(20),
                "lifetime_orders": _COUNT,
                "lifetime_value": _REVENUE,
                "first_purchase_date": DateType(),
                "last_purchase_date": DateType(),
            },
        ),
        ServingTable(
            "region_performance",
            ["transaction_date", "region"],
            {
                "transaction_date": DateType(),
                "region": VarcharType(20),
                "net_revenue": _REVENUE,
                "transaction_count": _COUNT,
            },
        ),
    )
}
