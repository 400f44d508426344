"""Shared helpers for building column expressions."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, from_json, lit, stack, when
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def array_literal(
    values: list[Any], array_type: str | DataType = "array<string>"
) -> Column:
    """Build a typed array literal from a single JSON string to avoid a JVM call per element."""
    return from_json(lit(json.dumps(values)), array_type)


def max_aggregates(*names: str) -> list[Column]:
    """Return a ``max`` aggregate for each column, ignoring nulls and keeping the column name."""
    return [F.max(name).alias(name) for name in names]


def unpivot_values(values: dict[str, ColumnOrName]) -> Column:
    """Build a ``stack`` expression that produces one (label, value) row per entry."""
    exprs = [
        expr
        for label, value in values.items()
        for expr in (lit(label), as_column(value))
    ]
    return stack(lit(len(values)), *exprs)


def concat_flag_names(conditions: dict[str, Column]) -> Column:
    """Return the names of the true conditions as a comma-separated string, in input order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def coalesce_zero(column: ColumnOrName) -> Column:
    """Replace null with zero, e.g. for counts after an outer join."""
    return coalesce(column, lit(0))
