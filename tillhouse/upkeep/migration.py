"""Migration of a lake to another file format."""

from __future__ import annotations

from functools import partial

from tillhouse.jobs.gold import run_gold
from tillhouse.operators.changes import require_same_rows
from tillhouse.schemas import FEEDS
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import Table


def get_source_tables(lake: Lake) -> dict[str, Table]:
    """Return the main bronze and silver tables, keyed by `layer/name`."""
    names_by_layer = {"bronze": FEEDS, "silver": (*FEEDS, "quarantine")}
    return {
        f"{layer}/{name}": getattr(getattr(lake, layer), name)
        for layer in names_by_layer
        for name in names_by_layer[layer]
    }


def migrate(source: Lake, target: Lake) -> dict[str, int]:
    """Copy the bronze and silver tables to `target`, build the marts there, and return each table's row count.

    Tables are written in the file format of `target`, and the job fails if any copy differs from its source.
    """

    def copy_and_verify(source_table: Table, target_table: Table) -> dict:
        metrics = target_table.copy_from(source_table)
        require_same_rows(source_table.read(), target_table.read())
        return metrics

    target_tables = get_source_tables(target)
    steps = {
        name: partial(copy_and_verify, table, target_tables[name])
        for name, table in get_source_tables(source).items()
    }
    if source.silver.orphans.exists():
        steps["silver/orphans"] = partial(
            copy_and_verify, source.silver.orphans, target.silver.orphans
        )
    metrics_by_table = run_concurrently(source.folder.spark, steps)
    metrics_by_table |= {
        f"gold/{name}": metrics
        for name, metrics in run_gold(target.silver.read(), target.gold).items()
    }
    return {name: metrics["row_count"] for name, metrics in metrics_by_table.items()}
