"""Shared dashboard components: filters with defaults and charts of ranked aggregates."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.functions.aggregates import Aggregate
from statmart.functions.text import as_label
from statmart.operators.ranking import get_top_rows
from statmart.operators.reshape import union_with_label
from statmart.operators.selection import Selection, search_rows, selected_values

PAGE_SIZE = 100


@dataclass(frozen=True)
class Filter:
    """A filter on one column. Its options are restricted by the values selected in its `parent` filter."""

    column: str
    default: tuple = ()
    single_choice: bool = False
    parent: str | None = None


@dataclass(frozen=True)
class Chart:
    """A chart definition: group by `keys` and keep the first `limit` groups with their `total`.

    Groups are sorted by `sort_by`, with the keys as tiebreakers. `pinned` values override the
    selection for those filters.
    """

    keys: tuple[str, ...]
    limit: int
    sort_by: tuple[str, ...] = ("-total",)
    pinned: Selection = field(default_factory=dict)

    @property
    def order(self) -> list[str]:
        return list(dict.fromkeys([*self.sort_by, *self.keys]))

    def label(self) -> Column:
        """Concatenate the key columns into a `label` column, which is null if the chart has no keys."""
        label_expr = (
            F.concat_ws(" | ", *map(as_label, self.keys))
            if self.keys
            else F.lit(None).cast("string")
        )
        return label_expr.alias("label")


class Dashboard(ABC):
    """Base class for querying a dataset through a set of filters.

    A selection specifies only the filters that differ from their defaults; an empty list clears a filter.
    `total` is the sum of the values, unless `aggregate` is ``min``, ``max``, ``count`` or ``avg``.
    """

    filters: tuple[Filter, ...]

    def __init__(self, aggregate: str = "sum"):
        self.aggregate = Aggregate.named(aggregate)

    @abstractmethod
    def sums(self, keys: Sequence[str], active_filters: Selection) -> DataFrame:
        """Compute `total` by `keys` over the rows matching `active_filters`. Null keys form their own group."""

    def active_filters(self, selection: Selection | None = None) -> dict[str, tuple]:
        """Validate the selection, apply defaults and return the values of each non-empty filter."""
        selection = selection or {}
        filters_by_column = {spec.column: spec for spec in self.filters}
        if unknown := sorted(set(selection) - set(filters_by_column)):
            raise ValueError(
                f"no filter on {unknown}; the filters are {list(filters_by_column)}"
            )
        filter_values = {
            name: selected_values(selection.get(name, spec.default))
            for name, spec in filters_by_column.items()
        }
        for name, values in filter_values.items():
            if filters_by_column[name].single_choice and len(values) > 1:
                raise ValueError(f"the filter on {name} takes one value, got {values}")
        return {name: tuple(values) for name, values in filter_values.items() if values}

    def option_scopes(self, selection: Selection | None = None) -> dict[str, Selection]:
        """Map each filter to the parent selection that restricts its options."""
        active_filters = self.active_filters(selection)
        return {
            spec.column: (
                {spec.parent: active_filters[spec.parent]}
                if spec.parent in active_filters
                else {}
            )
            for spec in self.filters
        }

    def totals(
        self, keys: Sequence[str], selection: Selection | None = None
    ) -> DataFrame:
        """Compute `total` by `keys` for a selection, with no row limit."""
        return self.sums(keys, self.active_filters(selection))

    def chart(
        self,
        chart: Chart,
        selection: Selection | None = None,
        search: str | None = None,
        per: Sequence[str] = (),
    ) -> DataFrame:
        """Return the chart's rows with `ordinal`, the key columns and `total`.

        `search` keeps only groups where a key contains that text. With `per`, a separate chart is
        computed for each combination of values in those columns.
        """
        keys = list(dict.fromkeys([*per, *chart.keys]))
        totals_df = self.totals(keys, {**(selection or {}), **chart.pinned})
        matched_df = search_rows(totals_df, chart.keys, search)
        return get_top_rows(
            matched_df, [key for key in chart.order if key not in per], chart.limit, per
        )

    def charts_for_each(
        self, column: str, charts: Mapping[str, Chart], selection: Selection
    ) -> dict[str, DataFrame]:
        """Compute each chart per value of `column`, with a common schema: `column`, `ordinal`, `label`, `total`."""
        return {
            name: self.chart(chart, selection, per=[column]).select(
                column, "ordinal", chart.label(), "total"
            )
            for name, chart in charts.items()
        }


def over(preset: Selection, selection: Selection | None) -> Selection:
    """Merge a job's `preset` filters with the caller's `selection`, which takes precedence."""
    return {**preset, **(selection or {})}


def concat_ordered(column: str, separator: str = ", ") -> Column:
    """Concatenate a group's values in `ordinal` order, treating nulls as empty. Apply a row limit first."""
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("ordinal", as_label(column).alias("text")))
    )
    return F.array_join(sorted_entries["text"], separator)


def build_chart_table(
    column: str,
    heading_name: str,
    captions_df: DataFrame,
    chart_dfs: Mapping[str, DataFrame],
) -> DataFrame:
    """Union the captions with the results of `charts_for_each`, dropping rows where `column` is null."""
    first_ordinal = F.lit(1).cast("long").alias("ordinal")
    null_total = F.lit(None).cast("double").alias("total")
    headings_df = captions_df.select(
        column, first_ordinal, F.col("caption").alias("label"), null_total
    )
    combined_df = union_with_label({heading_name: headings_df, **chart_dfs}, "chart")
    return combined_df.filter(F.col(column).isNotNull()).select(
        column, "chart", "ordinal", "label", "total"
    )
