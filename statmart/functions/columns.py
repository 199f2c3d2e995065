"""Helpers for building expressions over many columns.

The census tables have up to 234 columns. Each helper builds a single expression for all of them,
which keeps the cost of building a plan independent of the table's width.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quote_name(name: str) -> str:
    """Quote an identifier for use in Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Quote a string literal for Spark SQL, escaping it to also prevent ``${variable}`` substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def columns_except(names: Iterable[str]) -> Column:
    """Select all columns except the named ones, preserving column order."""
    return F.expr(f"* EXCEPT ({', '.join(map(quote_name, names))})")


def pack_columns(names: Iterable[str], template: str = "{}") -> Column:
    """Pack the named columns into an array, applying an SQL `template` such as ``sum({})`` to each."""
    return F.expr(
        f"array({', '.join(template.format(quote_name(name)) for name in names)})"
    )


def string_array_literal(values: Iterable[str | None]) -> Column:
    """Build an ``array<string>`` literal."""
    literals = ("NULL" if value is None else quote_text(value) for value in values)
    return F.expr(f"CAST(array({', '.join(literals)}) AS array<string>)")


def row_sum(names: Sequence[str]) -> Column:
    """Sum the named columns row-wise, ignoring nulls. Returns null if all are null."""
    total = F.expr(" + ".join(f"coalesce({quote_name(name)}, 0)" for name in names))
    return F.when(F.coalesce(*names).isNotNull(), total)
