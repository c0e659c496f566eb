"""CSV line and cell parsing. Shared by ingestion and auditing so both agree on which cells are invalid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegerType

# A cast alone would also accept strings such as "NaN", "1d" and "0x1p3".
_NUMBER_PATTERNS = {
    IntegerType(): r"^[+-]?\d+\z",
    DoubleType(): r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?\z",
}
_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'


def try_cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to its declared type, returning null if it is empty or invalid."""
    if data_type not in _NUMBER_PATTERNS:
        return when(cell != "", cell)
    return when(cell.rlike(_NUMBER_PATTERNS[data_type]), cell.try_cast(data_type))


def is_blank(line: Column) -> Column:
    """Return whether a line contains only whitespace and control characters."""
    return ~line.rlike(r"[^\x00-\x20]")


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells, stripping enclosing double quotes and preserving quoted commas."""
    cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_CELL_PATTERN}|[^,]*),")
    )
    return when(line.contains('"'), transform(cells, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.rlike(rf"^{_QUOTED_CELL_PATTERN}\z"), unquoted).otherwise(cell)


def header_names(line: Column) -> Column:
    """Return the trimmed, lowercased column names from a header line."""
    return transform(split_cells(line), lambda name: lower(trim(name)))
