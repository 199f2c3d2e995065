"""Parsing of the date formats used in the gazette."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmart.functions.columns import ColumnLike
from statmart.functions.text import trim

_DAY_FIRST_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
_YEAR_FIRST_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: ColumnLike) -> Column:
    """Parse the trimmed text as YYYY-MM-DD or DD/MM/YYYY. Returns null for other formats and invalid dates."""
    iso_text = F.regexp_replace(trim(text), _DAY_FIRST_PATTERN, "$3-$2-$1")
    return F.regexp_extract(iso_text, _YEAR_FIRST_PATTERN, 0).try_cast("date")
