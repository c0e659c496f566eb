"""Optimizer barrier that prevents an expensive expression from being evaluated multiple times per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expression so it is not inlined. Pass the result directly to `select` or `withColumn`.

    The optimizer inlines a plain expression into every downstream filter and lambda that references its column.
    It does not inline generators, so the expression is wrapped in one that yields a single row.
    """
    return explode_outer(array(expr))
