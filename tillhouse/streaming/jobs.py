"""Registry of the streaming jobs that consume a lake's bronze sales table, keyed by CLI name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql.streaming import DataStreamWriter

from tillhouse.schemas import RetailTables
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.feed import (
    count_traffic,
    deduplicate_deliveries,
    monitor_reject_rates,
)
from tillhouse.streaming.silver import maintain_marts
from tillhouse.streaming.visits import maintain_visits

STREAMING_JOBS: dict[str, Callable[[RetailTables, Lake], DataStreamWriter]] = {
    "marts": maintain_marts,
    "records": lambda bronze, lake: deduplicate_deliveries(
        bronze.transactions, lake.live.distinct_records
    ),
    "alerts": lambda bronze, lake: monitor_reject_rates(
        bronze.transactions, lake.live.reject_rate_alerts
    ),
    "traffic": lambda bronze, lake: count_traffic(
        bronze.transactions, lake.live.store_traffic
    ),
    "visits": lambda bronze, lake: maintain_visits(bronze.transactions, lake.live),
}


def build_streaming_job(lake: Lake, name: str) -> DataStreamWriter:
    """Build the named job from the bronze sales stream and a snapshot of the dimensions taken at startup."""
    bronze = lake.bronze
    # Materialize the dimensions: every micro-batch reads them, and a later load replaces their files.
    products_df = materialize(bronze.products.read())
    stores_df = materialize(bronze.stores.read())
    return STREAMING_JOBS[name](
        RetailTables(bronze.transactions.read_stream(), products_df, stores_df), lake
    )
