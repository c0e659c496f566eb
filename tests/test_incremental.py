"""Test that incremental jobs match a full refresh, update only changed data, are idempotent and recover from crashes."""

from collections import Counter
from datetime import date
from unittest.mock import patch

import pytest

from tests.support import (
    DIMENSION_FILES,
    SimulatedCrash,
    create_bronze_tables,
    crashing,
    create_df,
    collect_by_key,
    product,
    sale,
    make_sales_csv,
    store,
    parse_utc,
    values,
    write_raw,
)
from tillhouse.incremental import refresh
from tillhouse.incremental.dimensions import replay_orphans, upsert_catalogue
from tillhouse.jobs.gold import run_gold
from tillhouse.jobs.silver import refresh_products, run_silver
from tillhouse.plans.gold import MARTS
from tillhouse.plans.silver import build_silver_tables
from tillhouse.schemas import BRONZE_PRODUCT_SCHEMA, BRONZE_STORE_SCHEMA
from tillhouse.sources.location import Location

RUN_DATE, LATER = date(2025, 3, 20), "2025-03-21"
NEW_STORE_FILES = {
    "stores/new.csv": "store_id,store_name,region,opened_date\nS9,New,West,2025-03-01"
}


def on_day(day):
    return {"transaction_ts": f"2025-03-{day:02}T12:00:00"}


HISTORY = [
    sale("untouched", **on_day(1)),
    sale("moved", **on_day(2)),
    sale("voided", customer_id="C2", **on_day(3)),
    sale("strayed", transaction_ts=None),
    sale("void stays", "2025-03-30", quantity=0),
    sale("found", store_id="S9"),
]
BATCH = [
    sale("new", LATER, **on_day(5)),
    sale("moved", LATER, store_id="S2", customer_id="C3", **on_day(6)),
    sale("voided", LATER, quantity=0),
    sale("strayed", LATER, store_id="S9"),
    sale("void stays", LATER),
    sale("found", LATER, **on_day(5)),
    sale(None, LATER),
]


def assert_marts_match_silver(lake, silver):
    for name, build_mart in MARTS.items():
        assert values(lake.gold.marts[name].read()) == values(build_mart(silver)), name


@pytest.fixture
def increment(lake):
    def run(day, sales, extra_files=None):
        write_raw(
            lake,
            {f"transactions/{day}.csv": make_sales_csv(sales), **(extra_files or {})},
        )
        return refresh.run_increment(lake.raw, lake, parse_utc(f"2025-03-{day}T02:00"))

    return run


def test_next_increment_recovers_from_failed_run(lake, increment):
    increment(
        10,
        [sale("T1", **on_day(1)), sale("T2", **on_day(2)), sale("T3", store_id="S9")],
        DIMENSION_FILES,
    )
    with crashing(refresh, "refresh_marts"):
        increment(11, [sale("T2", quantity=0), sale(None)])
    assert increment(12, [sale("T4", **on_day(4))], NEW_STORE_FILES) == {
        "changed_sales": 3,
        "refreshed_days": 3,
    }
    assert increment(12, [sale("T4", **on_day(4))]) == {
        "changed_sales": 0,
        "refreshed_days": 0,
    }

    assert values(lake.silver.transactions.read(), "transaction_id") == Counter(
        ["T1", "T3", "T4"]
    )
    assert values(lake.silver.quarantine.read(), "transaction_id") == Counter(
        ["T2", None]
    )
    assert_marts_match_silver(lake, build_silver_tables(lake.bronze.read()))
    with pytest.raises(ValueError, match="has been merged already"):
        increment(11, [])


def test_orphan_is_not_lost_when_increment_fails_during_release(lake, increment):
    increment(10, [sale("T1"), sale("T2", store_id="S9")], DIMENSION_FILES)
    with crashing(lake.silver.transactions, "replace_keys"):
        increment(11, [], NEW_STORE_FILES)
    increment(12, [])
    assert values(lake.silver.transactions.read(), "transaction_id") == Counter(
        ["T1", "T2"]
    )
    assert lake.silver.orphans.read().isEmpty()


def test_upsert_catalogue_is_idempotent(spark, lake):
    refresh_products(
        create_df(
            spark, map(product, ["same", "cleared", "dropped"]), BRONZE_PRODUCT_SCHEMA
        ),
        lake.silver,
    )
    products = [
        product("same", loaded=LATER),
        product("cleared", None, None, LATER),
        product("new", loaded=LATER),
    ]
    updates_df = create_df(spark, [*products, product(None)], BRONZE_PRODUCT_SCHEMA)
    actions = collect_by_key(
        upsert_catalogue(lake.silver, updates_df), "product_id", "action"
    )
    assert actions == {
        "same": "unchanged",
        "cleared": "updated",
        "dropped": "not_delivered",
        "new": "inserted",
    }
    stored_rows = values(lake.silver.products.read())
    assert ("cleared", None, None, parse_utc(LATER)) in stored_rows and len(
        stored_rows
    ) == 4

    assert set(values(upsert_catalogue(lake.silver, updates_df), "action")) == {
        "unchanged",
        "not_delivered",
    }
    assert values(lake.silver.products.read()) == stored_rows


def test_orphan_is_released_exactly_once_after_interrupted_replay(spark, lake):
    sales = [
        sale("clean"),
        sale("released", store_id="S8"),
        sale("held", store_id="S9"),
    ]
    run_silver(create_bronze_tables(spark, sales), lake.silver, RUN_DATE)
    stores_df = create_df(spark, [store("S8")], BRONZE_STORE_SCHEMA)
    with crashing(lake.silver.orphans, "replace_keys"):
        replay_orphans(lake.silver, stores_df)

    statuses = collect_by_key(
        replay_orphans(lake.silver, stores_df), "transaction_id", "status"
    )
    assert statuses == {"released": "released", "held": "held"}
    assert collect_by_key(
        replay_orphans(lake.silver, stores_df), "transaction_id", "status"
    ) == {"held": "held"}
    assert values(lake.silver.transactions.read(), "transaction_id") == Counter(
        ["clean", "released"]
    )
    assert values(lake.silver.stores.read(), "store_id") == Counter(["S1", "S2", "S8"])


UPDATED_DIMENSION_FILES = {
    "products/second.json": '[{"product_id": "P1", "category": "Toys", "unit_price": 8}]',
    "stores/second.csv": "store_id,store_name,region,opened_date\nS2,Two,North,2020-01-01",
}


def test_latest_dimensions_apply_without_duplicates_after_failed_watermark_write(
    lake, increment
):
    increment(10, [sale("T1", **on_day(1)), sale(None)], DIMENSION_FILES)
    original_replace = Location._replace_by

    def crash_on_watermark_write(location, staging_location):
        if location.path.endswith("merged_through"):
            raise SimulatedCrash
        original_replace(location, staging_location)

    with patch.object(Location, "_replace_by", crash_on_watermark_write), pytest.raises(
        SimulatedCrash
    ):
        increment(
            11,
            [sale("T2", store_id="S2", unit_price=None, **on_day(2))],
            UPDATED_DIMENSION_FILES,
        )
    increment(12, [])
    region_revenue = collect_by_key(
        lake.gold.marts["region_performance"].read(),
        "transaction_date",
        "region",
        "net_revenue",
    )
    assert region_revenue == {
        date(2025, 3, 1): ("North", 10),
        date(2025, 3, 2): ("North", 8),
    }
    assert lake.silver.quarantine.read().count() == 1
