"""Helpers for building small synthetic test inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from math import isclose
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.plans.silver import build_silver_tables
from tillhouse.schemas import (
    BRONZE_PRODUCT_SCHEMA,
    BRONZE_SALE_SCHEMA,
    BRONZE_STORE_SCHEMA,
    DELIVERY_SCHEMA,
    CORRECTION_SCHEMA,
    SALE_SCHEMA,
    RetailTables,
)

EXPORT_SCHEMAS = {
    "pos_transactions": BRONZE_SALE_SCHEMA,
    "products": BRONZE_PRODUCT_SCHEMA,
    "stores": BRONZE_STORE_SCHEMA,
    "pos_files": DELIVERY_SCHEMA,
    "product_files": DELIVERY_SCHEMA,
    "store_files": DELIVERY_SCHEMA,
    "quarantine_mends": CORRECTION_SCHEMA,
}
SALES_HEADER = ",".join(SALE_SCHEMA.names)
DIMENSION_FILES = {
    "products/products.json": '[{"product_id": "P1", "category": "Toys", "unit_price": 10}]',
    "stores/stores.csv": "store_id,store_name,region,opened_date\nS1,One,North,2020-01-01\nS2,Two,South,2020-01-01",
}
_SALE_ID_COUNTER = count(1000)
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class SimulatedCrash(Exception):
    """Raised to simulate an arbitrary failure that interrupts a job."""


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def sale(transaction_id, loaded="2025-03-02", **changes):
    """Return a valid bronze sales row, with optional column overrides."""
    return {
        "transaction_id": transaction_id,
        "store_id": "S1",
        "product_id": "P1",
        "quantity": 1,
        "unit_price": 10.0,
        "discount_pct": 0,
        "transaction_ts": "2025-03-01T12:00:00",
        "payment_method": "CARD",
        "customer_id": "C1",
        "source_file": "till.csv",
        "ingestion_ts": parse_utc(loaded),
        "ingestion_date": loaded[:10],
        **changes,
    }


def make_sales_on_days(*days, times=1, **changes):
    """Return `times` sales at noon on each of the given days, each with a unique transaction ID."""
    return [
        sale(f"T{next(_SALE_ID_COUNTER)}", transaction_ts=f"{day}T12:00:00", **changes)
        for day in days * times
    ]


def product(product_id, category="Toys", unit_price=10.0, loaded="2025-01-01"):
    return {
        "product_id": product_id,
        "category": category,
        "unit_price": unit_price,
        "ingestion_ts": parse_utc(loaded),
    }


def store(store_id, region="North", opened_date="2020-01-01", loaded="2025-01-01"):
    identifiers = {"store_id": store_id, "store_name": f"Shop {store_id}"}
    return {
        **identifiers,
        "region": region,
        "opened_date": opened_date,
        "ingestion_ts": parse_utc(loaded),
    }


def make_landed_file(file_path, content, landed_at="2026-01-05"):
    return {
        "file_path": file_path,
        "landed_ts": parse_utc(landed_at),
        "content": content,
    }


def make_sales_csv(sales):
    """Serialize sales rows as the contents of a POS CSV file."""
    lines = [
        ",".join(
            "" if row[name] is None else str(row[name]) for name in SALE_SCHEMA.names
        )
        for row in sales
    ]
    return "\n".join([SALES_HEADER, *lines])


def create_arrow_table(records, schema):
    rows = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(spark, records, schema=BRONZE_SALE_SCHEMA):
    """Create a DataFrame from dicts or tuples. The schema may be a StructType or a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


def create_bronze_tables(spark, sales, products=None, stores=None):
    return RetailTables(
        create_df(spark, sales),
        create_df(
            spark,
            [product("P1")] if products is None else products,
            BRONZE_PRODUCT_SCHEMA,
        ),
        create_df(
            spark,
            [store("S1"), store("S2", "South")] if stores is None else stores,
            BRONZE_STORE_SCHEMA,
        ),
    )


def create_silver_tables(spark, sales, products=None, stores=None):
    return build_silver_tables(create_bronze_tables(spark, sales, products, stores))


def write_export(export_dir, **tables):
    """Write the export tables as Parquet and return the directory path. Omitted tables are written empty."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in EXPORT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            export_dir / f"{name}.parquet",
        )
    return str(export_dir)


def write_raw(lake, files):
    """Write files, given as a mapping of relative path to text, to the lake's raw directory."""
    for path, text in files.items():
        target = Path(lake.raw.path, path)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(text.encode())


def list_data_files(table):
    """Return the relative paths of a table's data files. Spark generates new file names on every rewrite."""
    return {
        str(path.relative_to(table.folder.path))
        for path in Path(table.folder.path).rglob("*.parquet")
    }


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in EXPORT_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def values(df, *columns):
    """Collect the given columns (default: all) into a Counter of row tuples, or of scalars for a single column."""
    table = (df.select(*columns) if columns else df).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return Counter(column_values[0] if len(column_values) == 1 else zip(*column_values))


def collect_by_key(df, key, *columns):
    """Collect a dict mapping a unique key to the given column's value, or to a tuple for multiple columns."""
    records = list(values(df, key, *columns).elements())
    values_by_key = {
        record[0]: record[1] if len(columns) == 1 else record[1:] for record in records
    }
    assert len(values_by_key) == len(records), f"{key} is not unique"
    return values_by_key


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and small floating-point differences."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        if actual_row != expected_row:
            assert {
                **actual_row,
                **{
                    name: expected_row[name]
                    for name in actual_row
                    if _is_close(actual_row[name], expected_row[name])
                },
            } == expected_row


def _is_close(left, right):
    if not isinstance(left, float) or not isinstance(right, float):
        return False
    return isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or repr(left) == repr(right)


@contextmanager
def crashing(owner, step, surfaces_as=SimulatedCrash):
    """Patch a function or method to raise SimulatedCrash, and assert that the block calls it and raises `surfaces_as`."""
    with patch.object(
        owner, step, side_effect=SimulatedCrash
    ) as mock_step, pytest.raises(surfaces_as) as exc_info:
        yield exc_info
    assert mock_step.called


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it emits them, to simulate executor loss."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of a task")

    return df.mapInArrow(yield_then_fail, df.schema)


def get_final_plan(df):
    """Execute a DataFrame and return its final adaptive (AQE) physical plan, including subqueries."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )
