"""Test serving table loads to a directory and over JDBC to the embedded Derby database bundled with Spark."""

from collections import Counter
from datetime import date
from decimal import Decimal
from uuid import uuid4

import pytest

from tests.support import (
    crashing,
    create_df,
    collect_by_key,
    sale,
    create_silver_tables,
    store,
    values,
)
from tillhouse.jobs.gold import run_gold
from tillhouse.jobs.serving import load_serving, upsert_serving
from tillhouse.plans.serving import reconcile_revenue
from tillhouse.schemas import SERVING_TABLES
from tillhouse.sources.lake import open_lake
from tillhouse.sources.table import Table
from tillhouse.sources.targets import open_target

DAY = date(2025, 3, 1)
STORE_MART = "daily_store_sales"
STORES = [store(store_id) for store_id in ("S1", "S2", "S3", "S4", "S5", "ELEVEN-LONG")]
PUBLISHED_SALES = [
    sale("T1"),
    sale("T2", store_id="S2", transaction_ts="2025-03-20T10:00:00"),
    sale("T3", store_id="S3"),
    sale("T4", store_id="ELEVEN-LONG"),
    sale("T5", store_id="S5", quantity=2**31 - 1, customer_id=None),
]
RESTATED_SALES = [
    sale("T1"),
    sale("T3", store_id="S3", quantity=2),
    sale("T6", store_id="S4"),
]


def derby(spark):
    return open_target(spark, f"jdbc:derby:memory:{uuid4().hex};create=true")


@pytest.fixture(params=["folder", "jdbc"])
def target(spark, tmp_path, request):
    return (
        derby(spark)
        if request.param == "jdbc"
        else open_target(spark, str(tmp_path / "serving"))
    )


@pytest.fixture(scope="module")
def published(spark):
    gold = open_lake(spark).gold
    run_gold(create_silver_tables(spark, PUBLISHED_SALES, stores=STORES), gold)
    return gold


@pytest.fixture(scope="module")
def restated(spark):
    gold = open_lake(spark).gold
    run_gold(
        create_silver_tables(spark, RESTATED_SALES, stores=STORES), gold, [STORE_MART]
    )
    return gold


def test_load_rejects_schema_violations_and_maps_columns_by_name(
    spark, published, target
):
    for _ in range(2):
        assert load_serving(published, target)[STORE_MART] == 2
    loaded_df = target.read(SERVING_TABLES[STORE_MART])
    assert values(loaded_df, "store_id") == Counter(["S1", "S2", "S3"])
    violations_df = (
        published.held_back(STORE_MART)
        .read()
        .selectExpr("store_id", "inline(violations)")
    )
    assert values(violations_df) == Counter(
        [
            ("ELEVEN-LONG", "store_id", "too_long"),
            ("S5", "avg_order_value", "out_of_range"),
        ]
    )
    customers_df = target.read(SERVING_TABLES["customer_summary"])
    assert values(customers_df, "first_purchase_date", "last_purchase_date") == Counter(
        [(DAY, date(2025, 3, 20))]
    )

    reconciliation_df = reconcile_revenue(
        create_silver_tables(spark, PUBLISHED_SALES, stores=STORES).transactions,
        {STORE_MART: loaded_df},
    )
    assert collect_by_key(reconciliation_df, "transaction_date", "missing_revenue") == {
        DAY: 10 * 2**31,
        date(2025, 3, 20): 0,
    }


def test_upsert_writes_only_changes_and_matches_full_load(published, restated, target):
    load_serving(published, target, [STORE_MART])
    actions = collect_by_key(
        upsert_serving(restated, target, STORE_MART), "store_id", "action"
    )
    assert actions == {"S2": "delete", "S3": "update", "S4": "insert"}
    assert upsert_serving(restated, target, STORE_MART).isEmpty()

    upserted_rows = values(target.read(SERVING_TABLES[STORE_MART]))
    load_serving(restated, target, [STORE_MART])
    assert upserted_rows == values(target.read(SERVING_TABLES[STORE_MART]))


def test_interrupted_directory_upsert_completes_on_retry(
    spark, published, restated, tmp_path
):
    target = open_target(spark, str(tmp_path))
    load_serving(published, target, [STORE_MART])
    with crashing(Table, "_clear"):
        upsert_serving(restated, target, STORE_MART)
    upsert_serving(restated, target, STORE_MART)
    assert collect_by_key(
        target.read(SERVING_TABLES[STORE_MART]), "store_id", "units_sold"
    ) == {"S1": 1, "S3": 2, "S4": 1}


def test_jdbc_replace_deduplicates_identical_rows_and_preserves_data_on_failure(spark):
    database = derby(spark)
    table = SERVING_TABLES["region_performance"]
    row = (DAY, "North", Decimal("1.00"), 1)
    conflicting_row = (DAY, "North", Decimal("2.00"), 2)
    database.replace(table, create_df(spark, [row, row], table.spark_schema))
    with pytest.raises(Exception, match="duplicate key"):
        database.replace(
            table, create_df(spark, [row, conflicting_row], table.spark_schema)
        )
    assert values(database.read(table)) == Counter([row])
