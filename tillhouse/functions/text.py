"""String cleaning and transformation functions."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    concat,
    get,
    initcap,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    translate,
    trim,
    try_divide,
    upper,
)

from tillhouse.functions import ColumnOrName, is_true


def trim_lower(text: ColumnOrName) -> Column:
    return lower(trim(text))


def trim_upper(text: ColumnOrName) -> Column:
    return upper(trim(text))


def trim_title(text: ColumnOrName) -> Column:
    """Trim and title-case space-separated words. Letters after a hyphen are lowercased."""
    return initcap(trim(text))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and return null if the result is empty."""
    return nullif(trim(text), lit(""))


def strip_white_space(text: ColumnOrName) -> Column:
    """Strip surrounding whitespace, including tabs and newlines. ``trim`` removes only spaces."""
    return btrim(text, lit(string.whitespace))


def tokens(text: ColumnOrName) -> Column:
    """Split the text into tokens on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def extract_digits(text: ColumnOrName) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def is_one_of(text: ColumnOrName, values: Sequence[str]) -> Column:
    """Check case-insensitive membership in ``values``, which must be lowercase. Return false for null."""
    return is_true(lower(text).isin(*values))


def sentence_case(text: ColumnOrName) -> Column:
    return concat(upper(left(text, lit(1))), lower(substr(text, lit(2))))


def swap_ascii_case(text: ColumnOrName) -> Column:
    return translate(text, string.ascii_letters, string.ascii_letters.swapcase())


def replace_first(text: ColumnOrName, old: str, new: str, count: int = 1) -> Column:
    """Replace only the first ``count`` occurrences of ``old``."""
    escaped_pattern = "".join(char if char.isalnum() else f"\\{char}" for char in old)
    return array_join(split(text, escaped_pattern, count + 1), new)


def count_occurrences(text: ColumnOrName, substring: Column) -> Column:
    """Count non-overlapping occurrences of ``substring``. Return null if it is empty."""
    removed_length = length(text) - length(replace(text, substring))
    return try_divide(removed_length, length(substring)).cast("int")


def first_unique_char(text: ColumnOrName) -> Column:
    """Return the first character that occurs exactly once, or null if there is none."""
    distinct_chars = array_distinct(split(text, ""))
    return get(
        F.filter(distinct_chars, lambda char: count_occurrences(text, char) == 1), 0
    )


def clean_string_array(
    values: ColumnOrName, clean_fn: Callable[[Column], Column]
) -> Column:
    """Apply ``clean_fn`` to each element and drop null or empty results, preserving order and duplicates."""
    return F.filter(transform(values, clean_fn), lambda value: value != "")
