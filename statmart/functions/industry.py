"""The SCIAN industry classification, in which each code is prefixed by its parent's code."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmart.functions.columns import ColumnLike, as_column
from statmart.functions.keys import label_codes

SECTOR_DIGITS = 2


@dataclass(frozen=True)
class Classification:
    """A prefix hierarchy: two digits for the top level and one more for each level below it.

    `composites` maps the prefixes of sectors that span several two-digit codes to their shared code.
    """

    levels: tuple[str, ...]
    composites: Mapping[str, str]

    def sector_code(self, code: ColumnLike) -> Column:
        """Return the top-level sector code of an activity."""
        prefix = F.substring(code, 1, SECTOR_DIGITS)
        return label_codes(prefix, self.composites, fallback=prefix)

    def code_at(self, code: ColumnLike, level: str) -> Column:
        """Truncate an activity code to `level`."""
        depth = self.levels.index(level)
        return (
            F.substring(code, 1, SECTOR_DIGITS + depth)
            if depth
            else self.sector_code(code)
        )

    def ancestor_code(
        self, code: ColumnLike, code_level: ColumnLike, level: str
    ) -> Column:
        """Return the activity's code at `level`, or null if `code_level` is above `level` or unknown."""
        levels_at_or_below = self.levels[self.levels.index(level) :]
        return F.when(
            as_column(code_level).isin(*levels_at_or_below), self.code_at(code, level)
        )

    def parent_code(self, code: ColumnLike, code_level: ColumnLike) -> Column:
        """Return the parent code, or null for sectors and unknown levels."""
        parent_codes = {
            level: self.code_at(code, parent)
            for parent, level in zip(self.levels, self.levels[1:])
        }
        return label_codes(code_level, parent_codes)

    @property
    def level_labels(self) -> dict[str, str]:
        """Display labels that sort from the top level down, such as ``1. Sector``."""
        return {
            level: f"{depth}. {level.capitalize()}"
            for depth, level in enumerate(self.levels, 1)
        }


# Manufacturing (31-33) and transport (48-49) each span several two-digit prefixes.
SCIAN = Classification(
    levels=("sector", "subsector", "rama", "subrama", "clase"),
    composites={
        "31": "31-33",
        "32": "31-33",
        "33": "31-33",
        "48": "48-49",
        "49": "48-49",
    },
)

COMPACT_SCIAN = Classification(
    levels=("sector", "subsector", "rama"),
    composites={"31": "31-33", "32": "31-33", "33": "31-33"},
)
