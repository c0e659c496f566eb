"""Erasure of long-inactive customers' ids from a lake. Their sales are retained as guest sales."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.times import in_utc
from tillhouse.jobs.gold import run_gold
from tillhouse.operators.joins import sparse_join, semi_join_keys
from tillhouse.plans.gold import exclude_guests
from tillhouse.schemas import GUEST
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import get_scratch_space
from tillhouse.sources.table import Table

MARTS_WITH_CUSTOMERS = ("daily_store_sales", "customer_summary")


def erase_customers(lake: Lake, cutoff: datetime) -> dict[str, int]:
    """Erase customers whose bronze rows were all ingested before `cutoff`, and return changed row counts per table.

    Bronze is erased last, and only once no other data file in the lake contains an expired id, so a retry after
    a failure finds the same ids. If copies this job does not manage, such as streaming tables, still contain
    expired ids, it raises an error naming the files.
    """
    spark = lake.folder.spark
    bronze_table = lake.bronze.transactions
    silver = lake.silver
    if (bronze_table.folder / "_spark_metadata").exists():
        raise ValueError(
            f"a stream appends to {bronze_table.folder.path}; its files can't be rewritten"
        )
    tables = {
        "transactions": (silver.transactions, GUEST),
        "changes": (silver.changes, GUEST),
        "quarantine": (silver.quarantine, None),
        "current_quarantine": (silver.current_quarantine, None),
        "orphans": (silver.orphans, None),
        "releases": (silver.releases, None),
    }
    bronze_table.recover()
    last_loads_df = (
        exclude_guests(bronze_table.read())
        .groupBy("customer_id")
        .agg(F.max("ingestion_ts").alias("last_load"))
    )
    with get_scratch_space(spark) as scratch:
        expired_df = scratch.keep(
            last_loads_df.filter(col("last_load") < lit(in_utc(cutoff))).select(
                "customer_id"
            )
        )
        steps = {
            name: partial(_erase_from_table, table, expired_df, replacement_id)
            for name, (table, replacement_id) in tables.items()
            if table.exists()
        }
        changed_counts = run_concurrently(spark, steps)
        run_gold(
            silver.read(),
            lake.gold,
            [name for name in MARTS_WITH_CUSTOMERS if lake.gold.marts[name].exists()],
        )
        _verify_erasure(
            lake,
            expired_df,
            [name for name in lake.folder.matching("*") if name != "bronze"],
        )
        changed_counts["bronze"] = _erase_from_table(bronze_table, expired_df, None)
        _verify_erasure(lake, expired_df, ["bronze"])
    return changed_counts


def _erase_from_table(table: Table, expired: DataFrame, stand_in: str | None) -> int:
    """Replace expired ids with `stand_in`. Overwriting the whole table also removes files left by failed writes."""
    table.recover()
    df = table.read()
    changed_count = semi_join_keys(df.select("customer_id"), expired).count()
    flagged_df = sparse_join(
        df, expired.withColumn("_expired", lit(True)), ["customer_id"]
    )
    masked_id = when(col("_expired"), lit(stand_in)).otherwise(col("customer_id"))
    table.overwrite(flagged_df.withColumn("customer_id", masked_id).select(df.columns))
    return changed_count


def _verify_erasure(lake: Lake, expired: DataFrame, folders: list[str]) -> None:
    """Raise if any data file under `folders` contains an expired id, whether or not it belongs to a table."""
    file_format = lake.bronze.transactions.stored_format
    paths = [(lake.folder / name).path for name in folders]
    reader = lake.folder.spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=f"*.{file_format}"
    )
    ids_df = reader.load(paths, file_format, "customer_id string").select(
        "customer_id", "_metadata.file_path"
    )
    if (
        violations := semi_join_keys(ids_df, expired)
        .select("file_path")
        .distinct()
        .take(5)
    ):
        raise RuntimeError(
            f"expired customers are still named in {', '.join(row.file_path for row in violations)}"
        )
