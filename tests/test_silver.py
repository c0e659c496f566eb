"""Test the individual cleaning rules and the silver stage that applies them."""

from collections import Counter
from datetime import date
from decimal import Decimal

from tests.awkward import build_edge_case_tables
from tests.support import (
    create_bronze_tables,
    list_data_files,
    create_df,
    collect_by_key,
    product,
    sale,
    create_silver_tables,
    store,
    parse_utc,
    values,
)
from tillhouse.jobs.silver import add_to_quarantine, run_silver
from tillhouse.plans.silver import (
    REASON_INVALID,
    REASON_UNKNOWN_STORE,
    failed_rules,
    get_quarantined_rows,
    filter_non_null_id,
)

RUN_DATE = date(2025, 3, 9)


def test_amounts_are_derived_from_quantity_price_and_discount(spark):
    sales = [
        sale("plain", quantity=2, unit_price=100.0, discount_pct=10),
        sale("half a cent", unit_price=1.005),
        sale("no discount", discount_pct=None),
    ]
    assert collect_by_key(
        create_silver_tables(spark, sales).transactions,
        "transaction_id",
        "gross_amount",
        "net_amount",
    ) == {
        "plain": (200.0, Decimal("180.00")),
        "half a cent": (1.005, Decimal("1.01")),
        "no discount": (10.0, None),
    }


def test_deduplication_keeps_latest_record_and_quarantines_voided_sales(spark):
    sales = [sale("corrected", quantity=9), sale("corrected", "2025-03-03", quantity=2)]
    sales += [sale("voided"), sale("voided", "2025-03-03", quantity=0)]
    sales += [sale("mended", quantity=-1), sale("mended", "2025-03-03")]
    assert collect_by_key(
        create_silver_tables(spark, sales).transactions, "transaction_id", "quantity"
    ) == {"corrected": 2, "mended": 1}
    assert collect_by_key(
        get_quarantined_rows(create_df(spark, sales)),
        "transaction_id",
        "rejection_reason",
    ) == {"voided": REASON_INVALID}


def test_quarantine_lists_all_failed_rules_and_keeps_all_null_id_rows(spark):
    sales = [
        sale(None),
        sale(None),
        sale("T1", quantity=None, store_id=None),
        sale("T2", quantity=-1, product_id=None),
    ]
    assert values(
        get_quarantined_rows(create_df(spark, [*sales, sale("T3")])).select(
            failed_rules()
        )
    ) == Counter(
        [
            "null_id",
            "null_id",
            "null_quantity,null_store",
            "non_positive_quantity,null_product",
        ]
    )


def test_missing_price_is_filled_from_latest_catalogue_record(spark):
    products = [
        product("P1", unit_price=3.0),
        product("P1", unit_price=2.0, loaded="2025-02-01"),
    ]
    sales = [
        sale("given"),
        sale("null", unit_price=None),
        sale("nan", unit_price=float("nan")),
    ]
    sales.append(sale("unlisted", product_id="P404", unit_price=None))
    actual = collect_by_key(
        create_silver_tables(spark, sales, products).transactions,
        "transaction_id",
        "unit_price",
    )
    assert actual == {"given": 10.0, "null": 2.0, "nan": 2.0, "unlisted": None}


def test_store_join_drops_unmatched_sales_without_duplicating_rows(spark):
    sales = [
        sale("listed"),
        sale("other case", store_id="s1"),
        sale("padded", store_id="S1 "),
    ]
    silver = create_silver_tables(
        spark, sales, stores=[store("S1"), store("S1", "South"), store(None)]
    )
    assert values(silver.transactions, "transaction_id") == Counter(["listed"])


def test_null_customer_defaults_to_guest_and_invalid_timestamp_becomes_null(spark):
    sales = [
        sale("T1", customer_id=None, transaction_ts="soon"),
        sale("T2", transaction_ts="2025-03-01T20:00:00-08:00"),
    ]
    actual = collect_by_key(
        create_silver_tables(spark, sales).transactions,
        "customer_id",
        "transaction_ts",
        "transaction_date",
    )
    assert actual == {
        "GUEST": (None, None),
        "C1": (parse_utc("2025-03-02T04:00"), date(2025, 3, 2)),
    }


def test_run_silver_reconciles_row_counts_and_is_idempotent(spark, lake):
    sales = [
        sale("T1"),
        sale("T1"),
        sale("T2", transaction_ts=None, discount_pct=None),
        sale("T3", quantity=0),
    ]
    bronze = create_bronze_tables(
        spark, [*sales, sale(None), sale("T4", store_id="S9")]
    )
    for _ in range(2):
        assert run_silver(bronze, lake.silver, RUN_DATE) == {
            "raw_count": 6,
            "clean_count": 2,
            "quarantined_count": 2,
            "duplicate_count": 1,
            "orphan_count": 1,
            "null_net_count": 1,
            "null_date_count": 1,
            "product_count": 1,
            "store_count": 2,
        }
    assert values(lake.silver.transactions.read(), "transaction_id") == Counter(
        ["T1", "T2"]
    )
    assert values(lake.silver.quarantine.read(), "transaction_id") == Counter(
        ["T3", None]
    )
    assert collect_by_key(
        lake.silver.orphans.read(), "transaction_id", "rejection_reason"
    ) == {"T4": REASON_UNKNOWN_STORE}
    assert lake.silver.transactions.has_partition(date(2025, 3, 1))


def test_each_sale_is_written_to_exactly_one_table_regardless_of_row_order(spark, lake):
    tables, results = build_edge_case_tables(), []
    sales = tables["pos_transactions"]
    output_tables = [
        lake.silver.transactions,
        lake.silver.quarantine,
        lake.silver.orphans,
    ]
    for ordered_sales in (sales, sales[::-1]):
        run_silver(
            create_bronze_tables(
                spark, ordered_sales, tables["products"], tables["stores"]
            ),
            lake.silver,
            RUN_DATE,
        )
        id_counts = sum(
            (
                values(filter_non_null_id(table.read()), "transaction_id")
                for table in output_tables
            ),
            Counter(),
        )
        assert id_counts == Counter({row["transaction_id"] for row in sales} - {None})
        results.append(values(lake.silver.transactions.read()))
    assert results[0] == results[1]


def test_quarantine_schema_evolves_without_rewriting_earlier_partitions(spark, lake):
    rejected_df = get_quarantined_rows(create_df(spark, [sale("T1", quantity=0)]))
    earlier_run_date = date(2025, 3, 2)
    add_to_quarantine(lake.silver, rejected_df, earlier_run_date, name_rules=False)
    original_files = list_data_files(lake.silver.quarantine)
    add_to_quarantine(lake.silver, rejected_df, RUN_DATE)
    actual = collect_by_key(lake.silver.quarantine.read(), "run_date", "failed_rules")
    assert actual == {earlier_run_date: None, RUN_DATE: "non_positive_quantity"}

    assert add_to_quarantine(lake.silver, rejected_df.limit(0), RUN_DATE) == 0
    assert values(lake.silver.quarantine.read(), "run_date") == Counter(
        [earlier_run_date]
    )
    assert original_files <= list_data_files(lake.silver.quarantine)
