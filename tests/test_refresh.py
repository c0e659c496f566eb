"""Test end-to-end pipeline runs on synthetic raw files through the CLI."""

import json
from collections import Counter
from datetime import date
from uuid import uuid4

import pytest

from tests.support import (
    DIMENSION_FILES,
    collect_by_key,
    sale,
    make_sales_csv,
    parse_utc,
    values,
    write_raw,
)
from tillhouse.cli import main

RUN_TIME = parse_utc("2025-03-02T02:00")
SALES = [
    sale("T1"),
    sale("T1"),
    sale("T2", store_id="S2", quantity=3),
    sale("T3", quantity=0),
]


@pytest.fixture
def landed(lake):
    write_raw(
        lake,
        {
            **DIMENSION_FILES,
            "transactions/date=2025-03-01/till.csv": make_sales_csv(SALES),
        },
    )
    return lake


@pytest.fixture
def command(spark, capsys):
    def run(*args):
        main([getattr(arg, "path", arg) for arg in args])
        return json.loads(capsys.readouterr().out or "null")

    return run


def test_nightly_accepts_format_and_jdbc_options_from_cli(spark, landed, command):
    # These are dummy credentials for an in-memory database local to this process.
    url = f"jdbc:derby:memory:{uuid4().hex}"
    options = {"create": "true", "user": "till", "password": "made-up"}
    (landed.folder / "jdbc.json").write_text(json.dumps(options))
    jdbc_args = "--jdbc-options", landed.folder / "jdbc.json", "--schema", "sales"
    command(
        "nightly",
        landed.raw,
        landed.folder,
        url,
        "--run-time",
        "2025-03-02T02:00",
        "--format",
        "orc",
        *jdbc_args,
    )
    assert spark.read.jdbc(url, "sales.daily_store_sales").count() == 2
    assert spark.read.orc(landed.silver.transactions.folder.path).count() == 2


def test_nightly_does_not_publish_when_freshness_check_fails(landed, command):
    with pytest.raises(SystemExit, match="nothing was published"):
        command(
            "nightly",
            landed.raw,
            landed.folder,
            landed.serving,
            "--run-time",
            "2025-03-09T02:00",
        )
    assert not landed.serving.exists()
    assert values(landed.gold.alerts.read(), "checked_date") == Counter(
        [date(2025, 3, 8)]
    )


def test_cli_runs_individual_stages(spark, landed, command):
    bronze_dir = landed.bronze.folder
    silver_dir = landed.silver.folder
    gold_dir = landed.gold.folder
    assert command("bronze", landed.raw, bronze_dir, "--by-header") == {
        "transactions": 4,
        "products": 1,
        "stores": 2,
    }
    assert (
        command("silver", bronze_dir, silver_dir, "--run-date", "2025-03-02")[
            "clean_count"
        ]
        == 2
    )
    assert command("gold", silver_dir, gold_dir)["region_performance"] == {
        "row_count": 2,
        "total_revenue": "40.00",
    }
    assert command("gate", gold_dir, "--run-date", "2025-03-02")["passed"]
    with pytest.raises(SystemExit, match="no store sales for 2025-03-02"):
        command("gate", gold_dir, "--run-date", "2025-03-03")
    assert not any(command("serve", gold_dir, landed.serving)["held_back"].values())

    command("backfill", silver_dir, gold_dir, "2025-03-01", "2025-03-02")
    assert not any(
        command("serve", gold_dir, landed.serving, "--changes-only").values()
    )

    assert command("catalogue", landed.raw, landed.folder) == {"unchanged": 1}
    assert command("stores", landed.raw, landed.folder) == {}

    report_dir = landed.folder / "report"
    command(
        "query",
        "top_categories_30d",
        landed.folder,
        "--as-of",
        "2025-03-31",
        "--save",
        report_dir,
    )
    assert values(spark.read.parquet(report_dir.path)) == Counter([("Toys", 40.0, 1)])


def test_cli_runs_streaming_jobs(landed, command):
    for file_stem, sales in {
        "first": [sale("T4")],
        "second": [sale("T2", quantity=0)],
    }.items():
        write_raw(landed, {f"transactions/{file_stem}.csv": make_sales_csv(sales)})
        command("ingest", landed.raw, landed.folder)
        command("stream", "marts", landed.folder)
    assert collect_by_key(
        landed.gold.marts["region_performance"].read(), "region", "transaction_count"
    ) == {"North": 2}
