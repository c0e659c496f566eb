"""Audits of the raw sales files, catching errors that go unnoticed when columns are loaded by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat_ws,
    count,
    get,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from tillhouse.functions.cells import is_blank, split_cells, try_cast_cell
from tillhouse.operators.joins import skew_safe_join
from tillhouse.schemas import SALE_SCHEMA
from tillhouse.sources.scratch import materialize


def check_headers(files: DataFrame, headers: DataFrame) -> DataFrame:
    """Validate each file's header against `SALE_SCHEMA`. `headers` is the output of `read_headers`."""
    actual_cols = col("names")
    expected_cols = lit(SALE_SCHEMA.names)
    missing_cols = array_except(expected_cols, actual_cols)
    status = (
        when(actual_cols.isNull(), "empty")
        .when(size(missing_cols) > 0, "missing_columns")
        .when(size(actual_cols) > len(SALE_SCHEMA), "extra_columns")
        .when(actual_cols != expected_cols, "reordered")
        .otherwise("ok")
    )
    return files.join(headers, "file_path", "left").select(
        "file_path",
        status.alias("status"),
        concat_ws(",", missing_cols).alias("missing_names"),
        concat_ws(
            ",", F.filter(actual_cols, lambda name: ~name.isin(SALE_SCHEMA.names))
        ).alias("extra_names"),
        zeroifnull("data_lines").alias("data_lines"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines in `lines` (see `read_lines`) that don't match `SALE_SCHEMA`, with their line numbers.

    The files are read once. Valid lines are aggregated to a count per block before the shuffle, and those
    counts are used to compute each malformed line's number within its file.
    """
    is_non_blank = ~is_blank(col("line"))
    error = when(
        is_non_blank & col("problem").isNotNull(),
        struct("seq", "line", "cell_count", "problem"),
    )
    line_counts = materialize(
        lines.withColumn("cells", split_cells(col("line")))
        .withColumns(
            {
                "cell_count": size("cells"),
                "problem": _classify_header_problem(col("cells")),
            }
        )
        .groupBy("file_path", "block", error.alias("fault"))
        .agg(
            count("*").alias("lines"),
            F.min("seq").alias("first_seq"),
            F.min(when(is_non_blank, col("seq"))).alias("first_filled"),
        )
    )
    preceding_blocks = (
        Window.partitionBy("file_path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        line_counts.groupBy("file_path", "block")
        .agg(
            F.sum("lines").alias("lines"),
            *(F.min(name).alias(name) for name in ("first_seq", "first_filled")),
        )
        .select(
            "file_path",
            "block",
            (
                zeroifnull(F.sum("lines").over(preceding_blocks)) + 1 - col("first_seq")
            ).alias("seq_to_line_no"),
            when(
                count("first_filled").over(preceding_blocks) == 0, col("first_filled")
            ).alias("header_seq"),
        )
    )
    errors = skew_safe_join(
        line_counts.dropna(subset="fault"),
        block_offsets,
        ["file_path", "block"],
        "inner",
    )
    return errors.filter(~col("fault.seq").eqNullSafe(col("header_seq"))).select(
        "file_path",
        (col("fault.seq") + col("seq_to_line_no")).cast("int").alias("line_no"),
        col("fault.line").alias("raw_line"),
        "fault.cell_count",
        "fault.problem",
    )


def _classify_header_problem(cells: Column) -> Column:
    problem = when(size(cells) < len(SALE_SCHEMA), "too_few_cells").when(
        size(cells) > len(SALE_SCHEMA), "too_many_cells"
    )
    for index, field in enumerate(SALE_SCHEMA):
        if isinstance(field.dataType, NumericType):
            cell = get(cells, index)
            problem = problem.when(
                (cell != "") & try_cast_cell(cell, field.dataType).isNull(),
                f"bad_{field.name}",
            )
    return problem
