"""Test the gold marts, freshness check and star schema."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests.support import collect_by_key, sale, create_silver_tables, values
from tillhouse.jobs.gold import run_freshness_check, run_gold
from tillhouse.jobs.star import publish_star_schema
from tillhouse.plans import star

FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (1, 2, 3))
SALES = [
    sale("T1", quantity=2),
    sale("T2", customer_id=None),
    sale("T3", customer_id=None, discount_pct=None),
    sale("T4", store_id="S2", product_id="P404", transaction_ts=None),
]


@pytest.fixture(scope="module")
def silver(spark):
    return create_silver_tables(spark, SALES)


def test_run_gold_writes_marts_and_returns_control_totals(silver, lake):
    totals = run_gold(silver, lake.gold)
    marts = {name: set(values(df)) for name, df in lake.gold.read().items()}
    assert marts == {
        "daily_store_sales": {
            (FIRST, "S1", 3, 4, 30, 15.0, 2),
            (None, "S2", 1, 1, 10, 10.0, 1),
        },
        "category_performance": {(FIRST, "Toys", 30, 4), (None, None, 10, 1)},
        "customer_summary": {("C1", 2, 30, FIRST, FIRST)},
        "region_performance": {(FIRST, "North", 30, 3), (None, "South", 10, 1)},
    }
    assert totals["region_performance"] == {
        "row_count": 2,
        "total_revenue": Decimal(40),
    }
    assert totals["customer_summary"] == {"row_count": 1, "total_revenue": Decimal(30)}


def test_freshness_alert_persists_until_missing_sales_arrive(spark, silver, lake):
    run_gold(silver, lake.gold, ["daily_store_sales"])
    for _ in range(2):
        assert collect_by_key(
            run_freshness_check(lake.gold, [SECOND, THIRD]), "run_date", "passed"
        ) == {SECOND: True, THIRD: False}
        assert collect_by_key(lake.gold.alerts.read(), "run_date", "message") == {
            THIRD: "no store sales for 2025-03-02"
        }

    run_gold(
        create_silver_tables(spark, [sale("T5", transaction_ts="2025-03-02T09:00:00")]),
        lake.gold,
        ["daily_store_sales"],
    )
    run_freshness_check(lake.gold, [THIRD])
    assert lake.gold.alerts.read().isEmpty()


def test_star_schema_resolves_unknown_members_and_detects_key_violations(silver, lake):
    fact_df, dimensions = publish_star_schema(silver, lake.gold.folder)
    resolved = collect_by_key(
        star.join_dimensions(fact_df, dimensions),
        "transaction_id",
        "date_key",
        "iso_weekday",
        "product_known",
    )
    assert resolved == dict.fromkeys(["T1", "T2", "T3"], (20250301, 6, True)) | {
        "T4": (star.UNKNOWN, None, False)
    }

    first_store_df = dimensions["dim_store"].filter("store_id = 'S1'")
    violations_df = star.find_key_violations(
        fact_df, dimensions | {"dim_store": first_store_df.union(first_store_df)}
    )
    assert values(violations_df) == Counter([("store_key", 1, 2), ("store_key", 2, 0)])
