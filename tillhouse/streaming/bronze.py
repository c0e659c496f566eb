"""Streaming ingestion of sales files into the bronze layer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql.streaming import DataStreamWriter

from tillhouse.plans.bronze import add_sales_ingestion_columns
from tillhouse.schemas import SALE_SCHEMA
from tillhouse.sources.hidden import list_hidden_paths, copy_hidden_files
from tillhouse.sources.lake import BronzeLayer
from tillhouse.sources.location import Location
from tillhouse.sources.raw import stream_csv


def ingest_files(
    raw: Location,
    bronze: BronzeLayer,
    run_time: datetime | None = None,
    files_per_batch: int = 100_000,
) -> DataStreamWriter:
    """Append each sales file to the bronze table, exactly once across restarts.

    The stream's checkpoint is the durable record of ingested files. The ingestion timestamp is `run_time`
    if given, otherwise the time of the micro-batch that loads the file.
    """
    copy_hidden_sales_files(raw, bronze)
    sales_df = stream_csv(
        raw, "transactions", SALE_SCHEMA, files_per_batch, bronze.unhidden_files
    )
    return bronze.transactions.append_stream(
        add_sales_ingestion_columns(sales_df, run_time)
    )


def copy_hidden_sales_files(raw: Location, bronze: BronzeLayer) -> None:
    """Copy hidden sales files to where the stream can read them. Call periodically while the stream is running."""
    folder = raw / "transactions"
    copy_hidden_files(folder, list_hidden_paths(folder), bronze.unhidden_files)
