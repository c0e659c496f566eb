"""Tests for quarantine release, erasure, compaction and migration on synthetic lakes, including reruns and crashes."""

import json
from collections import Counter
from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest

from tests.support import (
    create_bronze_tables,
    crashing,
    list_data_files,
    create_df,
    collect_by_key,
    product,
    sale,
    store,
    parse_utc,
    values,
    write_export,
)
from tillhouse.cli import main
from tillhouse.jobs.gold import run_gold
from tillhouse.jobs.silver import run_silver
from tillhouse.schemas import CORRECTION_SCHEMA
from tillhouse.sources.lake import open_lake
from tillhouse.sources.location import Location
from tillhouse.sources.table import Partitioning, Table
from tillhouse.upkeep import compaction
from tillhouse.upkeep.erasure import MARTS_WITH_CUSTOMERS, erase_customers
from tillhouse.upkeep.queries import lake_format_migration
from tillhouse.upkeep.release import release_corrected_rows

RUN_DATE = date(2025, 3, 20)


def make_correction(
    correction_id, transaction_id, corrected_at="2025-03-05", **overrides
):
    return sale(
        transaction_id,
        mend_id=correction_id,
        mended_by="clerk",
        mended_ts=parse_utc(corrected_at),
        **overrides
    )


def test_latest_correction_is_released_exactly_once_after_crash(spark, lake):
    invalid_sales = [
        sale(transaction_id, quantity=0)
        for transaction_id in ("fixed", "worse", "strayed", "other load", None)
    ]
    run_silver(
        create_bronze_tables(spark, [sale("clean"), *invalid_sales]),
        lake.silver,
        RUN_DATE,
    )
    corrections = [
        make_correction(1, "fixed", quantity=9),
        make_correction(
            2, "fixed", quantity=3, unit_price=float("nan"), customer_id=None
        ),
        make_correction(4, "worse"),
        make_correction(3, "worse", "2025-03-06", product_id=None),
        make_correction(5, "strayed", store_id="s1"),
        make_correction(6, "other load", loaded="2025-03-03"),
        make_correction(7, None),
        make_correction(8, "clean", quantity=5),
    ]
    corrections = create_df(spark, corrections, CORRECTION_SCHEMA)
    with crashing(lake.silver.quarantine, "replace_keys"):
        release_corrected_rows(lake.silver, corrections)
    assert collect_by_key(
        release_corrected_rows(lake.silver, corrections),
        "rejected.transaction_id",
        "status",
        "mend_id",
    ) == {
        "fixed": ("released", 2),
        "worse": ("still_invalid", 3),
        "strayed": ("unknown_store", 5),
        "other load": ("unmended", None),
        None: ("unmended", None),
    }
    assert "released" not in values(
        release_corrected_rows(lake.silver, corrections), "status"
    )
    sales = collect_by_key(
        lake.silver.transactions.read(), "transaction_id", "net_amount", "customer_id"
    )
    assert sales == {"clean": (10, "C1"), "fixed": (30, "GUEST")}
    assert values(lake.silver.quarantine.read(), "transaction_id") == Counter(
        ["worse", "strayed", "other load", None]
    )
    assert values(
        lake.silver.releases.read(), "transaction_id", "quantity", "mended_by"
    ) == Counter([("fixed", 0, "clerk")])


def test_erasure_fails_on_unmanaged_copy_and_rerun_removes_expired_ids(spark, tmp_path):
    lake = open_lake(spark, str(tmp_path / "lake"))
    sales = [
        sale("T1"),
        sale("T2", customer_id=None),
        sale("T3", quantity=0),
        sale("T4", store_id="S9"),
    ]
    bronze = create_bronze_tables(
        spark,
        [
            *sales,
            sale("T5", customer_id="C2"),
            sale(None, "2025-07-01", customer_id="C2"),
        ],
    )
    lake.bronze.transactions.overwrite(bronze.transactions)
    run_silver(bronze, lake.silver, RUN_DATE)
    run_gold(lake.silver.read(), lake.gold, MARTS_WITH_CUSTOMERS)
    unmanaged_table = Table(lake.folder / "stray")
    unmanaged_table.overwrite(bronze.transactions)
    with pytest.raises(RuntimeError, match="still named in .*stray"):
        erase_customers(lake, parse_utc("2025-07-01"))

    unmanaged_table.overwrite(bronze.products)
    assert erase_customers(lake, parse_utc("2025-07-01"))["bronze"] == 3
    assert values(lake.bronze.transactions.read(), "customer_id") == {None: 4, "C2": 2}
    assert values(lake.silver.transactions.read(), "customer_id") == {
        "GUEST": 2,
        "C2": 1,
    }
    assert values(lake.silver.quarantine.read(), "customer_id") == {None: 1, "C2": 1}
    assert values(lake.gold.marts["customer_summary"].read(), "customer_id") == {
        "C2": 1
    }
    assert values(
        lake.gold.marts["daily_store_sales"].read(), "net_revenue", "unique_customers"
    ) == {(Decimal(30), 2): 1}


def test_compaction_minimizes_file_count(spark, tmp_path, capsys):
    table = Table(Location(spark, tmp_path / "table"), Partitioning("part"))
    for rows in [[(1, "many"), (None, "many"), (7, None)]] * 3 + [
        [(2, "many"), (3, "few")]
    ]:
        table.append(create_df(spark, rows, "n int, part string"))
    rows = values(table.read())
    files_before = list_data_files(table)
    with patch.object(compaction, "_in_full_files", lambda *_: table.read().limit(1)):
        with pytest.raises(RuntimeError, match="differs from its source"):
            compaction.compact(table.folder, 3)
    assert list_data_files(table) == files_before

    with crashing(Location, "move_to"):
        compaction.compact(table.folder, 3)
    main(["compact", table.folder.path, "--rows-per-file", "3"])
    assert json.loads(capsys.readouterr().out) == {"files_before": 5, "files_after": 5}
    assert values(table.read()) == rows
    assert {path.split("/")[0] for path in files_before & list_data_files(table)} == {
        "part=few"
    }
    assert max(values(table.read(), "_metadata.file_path").values()) == 3


def test_migration_preserves_values_in_new_file_format(spark, tmp_path):
    ingestion_ts = "2025-03-02T00:00:00.000001"
    sales = [
        sale("T1", ingestion_ts, quantity=2, payment_method=""),
        *[sale(None, unit_price=float("nan"))] * 2,
    ]
    export_dir = write_export(
        tmp_path / "export",
        pos_transactions=sales,
        products=[product("P1")],
        stores=[store("S1")],
    )
    totals = {
        row[:2]: row[2:]
        for row in values(lake_format_migration(spark, export_dir, str(tmp_path)))
    }
    assert len(totals) == 11
    assert totals["bronze", "transactions"] == (3, 4, None, parse_utc(ingestion_ts))
    assert totals["silver", "transactions"] == (1, 2, 20.0, parse_utc(ingestion_ts))
    assert totals["gold", "customer_summary"] == (1, None, 20.0, None)
    assert list(
        tmp_path.glob("target/silver/transactions/transaction_date=2025-03-01/*.orc")
    )
    assert not list((tmp_path / "target").rglob("*.parquet"))
