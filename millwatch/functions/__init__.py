"""Column expressions shared by the operators.

Functions in this package's submodules take and return Spark SQL strings, so they can be composed with each other and
used in ``selectExpr`` and ``where``. All of the resulting expressions run in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, transform


def exprs(*sql_exprs: str) -> list[Column]:
    """Convert SQL expressions to Columns for ``groupBy`` and ``agg``."""
    return [expr(sql_expr) for sql_expr in sql_exprs]


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it for each array element."""
    return transform(array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name
