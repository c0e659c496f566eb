"""Runners for the streaming jobs. Each job is a configured writer that can run continuously or catch up and stop."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.sources.table import Table


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a job from its checkpoint, process all available input, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def run_continuously(
    writer: DataStreamWriter,
    trigger_interval: str,
    on_poll: Callable[[], None] | None = None,
) -> None:
    """Resume a job from its checkpoint and run it with a processing-time trigger, such as '5 minutes'.

    `on_poll` is called once a minute while the job is running.
    """
    query = writer.trigger(processingTime=trigger_interval).start()
    while not query.awaitTermination(60):
        if on_poll:
            on_poll()


def split_into_periods(
    df: DataFrame, timestamp_column: str, num_periods: int
) -> list[DataFrame]:
    """Split `df` into `num_periods` consecutive, equal-length ranges of `timestamp_column`, which must be non-null."""
    micros = unix_micros(timestamp_column)
    min_micros, max_micros = df.select(
        zeroifnull(F.min(micros)), zeroifnull(F.max(micros))
    ).first()
    boundaries = [
        timestamp_micros(
            lit(min_micros + (max_micros + 1 - min_micros) * i // num_periods)
        )
        for i in range(num_periods + 1)
    ]
    return [
        df.filter((col(timestamp_column) >= start) & (col(timestamp_column) < end))
        for start, end in pairwise(boundaries)
    ]


def replay(
    batches: list[DataFrame],
    bronze_table: Table,
    job: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Replay historical rows through a streaming job to backfill its tables and state.

    Each batch is written, without a shuffle, to `bronze_table`, which the job reads as a stream. The job stops
    after each batch and resumes from its checkpoint for the next. Batches already in the table are not
    written again, so an interrupted replay is safe to rerun.
    """
    bronze_table.recover()
    for batch_id, batch_df in enumerate(batches):
        if not (bronze_table.exists() and bronze_table.has_partition(batch_id)):
            bronze_table.replace_batch(batch_id, batch_df)
        run_available_now(job(bronze_table.read_stream().select(batch_df.columns)))
