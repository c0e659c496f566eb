"""Publish the marts to the serving tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.changes import change_kind, compare
from tillhouse.plans.serving import get_accepted_rows, get_rejected_rows
from tillhouse.schemas import SERVING_TABLES
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import GoldLayer
from tillhouse.sources.scratch import materialize
from tillhouse.sources.targets import ServingTarget


def load_serving(
    gold: GoldLayer, target: ServingTarget, marts: Iterable[str] = SERVING_TABLES
) -> dict[str, int]:
    """Overwrite the serving tables with the stored marts and return the rejected row count for each mart.

    Rows that violate table constraints are never truncated; they are kept in the lake with their rejection reasons.
    """

    def load_mart(name: str) -> int:
        mart_df = gold.marts[name].read()
        table = SERVING_TABLES[name]
        rejected_metrics = gold.held_back(name).overwrite(
            get_rejected_rows(mart_df, table)
        )
        target.replace(table, get_accepted_rows(mart_df, table))
        return rejected_metrics["row_count"]

    return run_concurrently(
        gold.folder.spark, {name: partial(load_mart, name) for name in marts}
    )


def upsert_serving(gold: GoldLayer, target: ServingTarget, mart_name: str) -> DataFrame:
    """Sync an already loaded serving table with its mart by applying only inserts, updates and deletes.

    Returns the changed keys with their `action` and their `old` and `new` measures.
    """
    mart_df = gold.marts[mart_name].read()
    table = SERVING_TABLES[mart_name]
    gold.held_back(mart_name).overwrite(get_rejected_rows(mart_df, table))
    action = change_kind(
        only_new="insert", only_old="delete", different="update", equal=None
    )
    comparison_df = compare(
        target.read(table), get_accepted_rows(mart_df, table), table.key
    )
    changes_df = materialize(
        comparison_df.withColumn("action", action).dropna(subset="action")
    )
    is_delete = col("action") == "delete"
    target.apply(
        table,
        changes_df.filter(~is_delete).select(*table.key, "new.*"),
        changes_df.filter(is_delete).select(*table.key),
    )
    return changes_df
