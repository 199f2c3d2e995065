"""Text cleaning and parsing for official publications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmart.functions.columns import ColumnLike, as_column, quote_name

# Unicode space separators (category Zs), which exclude tabs and line breaks.
UNICODE_SPACES = "".join(
    map(chr, [0x0020, 0x00A0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000])
)

# ASCII replacements for Spanish letters with diacritics, as used in the accepted spellings of names.
ACCENT_REPLACEMENTS = {
    "á": "a",
    "é": "e",
    "í": "i",
    "ó": "o",
    "ú": "u",
    "ü": "u",
    "ñ": "ni",
}

_WHITESPACE_PATTERN = r"[ \t\n\f\r]"


def trim(text: ColumnLike) -> Column:
    """Strip leading and trailing Unicode space separators.

    Spark's built-in `trim` only handles U+0020 but is several times faster. It is used as a fast path
    for ASCII values when `text` is a column name, where the ASCII check is cheap.
    """
    if isinstance(text, Column):
        return F.btrim(text, F.lit(UNICODE_SPACES))
    name = quote_name(text)
    return F.expr(
        f"if({_is_ascii(text)}, trim({name}), btrim({name}, '{UNICODE_SPACES}'))"
    )


def blank_to_null(text: ColumnLike) -> Column:
    """Trim the text and convert empty strings to null."""
    trimmed = trim(text)
    return F.when(trimmed != "", trimmed)


def collapse_spaces(text: ColumnLike) -> Column:
    """Replace each run of spaces, tabs, form feeds and line breaks with a single space."""
    return F.regexp_replace(text, f"{_WHITESPACE_PATTERN}+", " ")


def strip_footnote_marker(text: ColumnLike) -> Column:
    """Remove leading footnote asterisks and the whitespace after them."""
    return F.regexp_replace(text, rf"\A\*+{_WHITESPACE_PATTERN}*", "")


def fold_accents(text: ColumnLike, first_only: bool = True) -> Column:
    """Replace lowercase accented letters using `ACCENT_REPLACEMENTS`.

    The published keys replace only the first occurrence of each letter, so ``más allá`` becomes
    ``mas allá``. Pass ``first_only=False`` to replace all occurrences.
    """
    folded = as_column(text)
    for accented, replacement in ACCENT_REPLACEMENTS.items():
        folded = F.array_join(
            F.split(folded, accented, 2 if first_only else -1), replacement
        )
    return folded


def normalize_name(column: str) -> Column:
    """Normalize a published name for matching against the accepted spellings."""
    cleaned = strip_footnote_marker(F.lower(collapse_spaces(trim(column))))
    return F.when(F.expr(_is_ascii(column)), cleaned).otherwise(fold_accents(cleaned))


def short_description(text: ColumnLike, stops: str = "(:") -> Column:
    """Return the trimmed text before the first occurrence of any delimiter in `stops`. The result may be empty."""
    for delimiter in stops:
        text = F.substring_index(text, delimiter, 1)
    return trim(text)


def extract_unit(text: ColumnLike) -> Column:
    """Extract the trimmed text inside the first non-empty parentheses, or null if missing or blank."""
    return blank_to_null(F.regexp_extract(text, r"\(([^)]+)\)", 1))


def contains_ignoring_case(text: ColumnLike, phrase: str) -> Column:
    """Check whether the text contains `phrase`, ignoring case. Matching is accent-sensitive, with no wildcards."""
    return F.contains(F.lower(text), F.lower(F.lit(phrase)))


def as_label(value: ColumnLike) -> Column:
    """Cast a value to a display string, replacing null with an empty string."""
    return F.coalesce(as_column(value).cast("string"), F.lit(""))


def _is_ascii(column: str) -> str:
    return f"length({quote_name(column)}) = octet_length({quote_name(column)})"
