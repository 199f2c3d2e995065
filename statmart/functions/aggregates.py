"""Two-phase aggregates for charts, so that partial aggregation can run before a wide table is unpivoted."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmart.functions.columns import pack_columns, quote_name


@dataclass(frozen=True)
class Aggregate:
    """An SQL aggregate `function` with `partial` and `merge` templates. A partial is null if there are no values."""

    function: str
    partial: str
    merge: str

    @classmethod
    def named(cls, function: str) -> Aggregate:
        """Look up an aggregate by its case-insensitive name."""
        by_name = {aggregate.function: aggregate for aggregate in _AGGREGATES}
        if function.lower() not in by_name:
            raise ValueError(
                f"no aggregate {function!r}; the aggregates are {list(by_name)}"
            )
        return by_name[function.lower()]

    def of(self, column: str) -> Column:
        """Aggregate a column in a single phase."""
        return F.call_function(self.function, column)

    def partials(self, measures: Iterable[str]) -> Column:
        """Return an array with the partial aggregate of each measure."""
        return pack_columns(measures, self.partial)

    def merged(self, column: str) -> Column:
        """Merge a column of partial aggregates into the final result."""
        return F.expr(self.merge.format(quote_name(column)))


_AGGREGATES = (
    Aggregate("sum", "sum({0})", "sum({0})"),
    Aggregate("min", "min({0})", "min({0})"),
    Aggregate("max", "max({0})", "max({0})"),
    Aggregate("count", "nullif(count({0}), 0)", "coalesce(sum({0}), 0)"),
    Aggregate(
        "avg",
        "if(count({0}) > 0, array(sum({0}), count({0})), NULL)",
        "sum({0}[0]) / sum({0}[1])",
    ),
)
