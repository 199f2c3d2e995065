"""Track which measures are non-null using 64-bit bitmasks.

Masks are combined with `bit_or`, so an aggregation can track a hundred measures in sixteen bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmart.functions.columns import ColumnLike, as_column, quote_name

_BITS_PER_MASK = 63


def non_null_bitmasks(measures: Sequence[str]) -> Column:
    """Aggregate to an array of bitmasks with one bit per measure, set if the group has any non-null value for it."""
    masks = []
    for start in range(0, len(measures), _BITS_PER_MASK):
        names = map(quote_name, measures[start : start + _BITS_PER_MASK])
        masks.append(
            " | ".join(
                f"if({name} IS NULL, 0L, {1 << bit}L)" for bit, name in enumerate(names)
            )
        )
    return F.array(*(F.bit_or(F.expr(mask)) for mask in masks))


def any_bit_set(masks: ColumnLike) -> Column:
    """Check whether any bit is set in the masks."""
    return F.array_max(masks) > 0


def filter_by_bitmasks(items: Column, masks: ColumnLike) -> Column:
    """Filter an array with one item per measure, keeping the items whose bit is set."""

    def is_bit_set(_: Column, index: Column) -> Column:
        return (
            F.bit_get(
                as_column(masks)[F.floor(index / _BITS_PER_MASK)],
                index % _BITS_PER_MASK,
            )
            == 1
        )

    return F.filter(items, is_bit_set)
