"""Surrogate keys and code-to-label mappings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmart.functions.columns import ColumnLike, as_column


def surrogate_key(*columns: ColumnLike) -> Column:
    """Build a non-null MD5 hex key that matches exactly when all columns match under null-safe equality.

    Each value is length-prefixed, so its content cannot be mistaken for a field delimiter or the
    null marker.
    """
    strings = [as_column(column).cast("string") for column in columns]
    length_prefixed = [
        F.coalesce(F.concat(F.length(text), F.lit(":"), text), F.lit("-"))
        for text in strings
    ]
    return F.md5(F.concat(*length_prefixed))


def label_codes(
    code: ColumnLike, labels: Mapping, fallback: Column | None = None
) -> Column:
    """Map codes to labels. Unmapped and null codes return `fallback`, or null if none is given."""
    code = as_column(code)
    (first_code, first_label), *remaining = labels.items()
    case_expr = F.when(code == first_code, first_label)
    for other_code, label in remaining:
        case_expr = case_expr.when(code == other_code, label)
    return case_expr if fallback is None else case_expr.otherwise(fallback)
