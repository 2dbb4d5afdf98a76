"""String expressions for tickers and statement labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    upper,
    when,
)

from tickerloom.functions import ColumnOrName, as_column, reusable

# Leading or trailing Unicode whitespace, including tabs, line breaks and non-breaking spaces.
_SURROUNDING_WHITESPACE_PATTERN = r"(?U)^\s+|\s+\z"


@reusable
def strip_white_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only plain spaces.

    Nearly all strings start and end with a visible ASCII character, and those skip the regex.
    """
    text = as_column(text)
    is_trimmed = _starts_with_visible_ascii(text) & _starts_with_visible_ascii(
        text.substr(-1, 1)
    )
    return when(is_trimmed, text).otherwise(
        regexp_replace(text, _SURROUNDING_WHITESPACE_PATTERN, "")
    )


@reusable
def has_content(text: ColumnOrName) -> Column:
    """Check whether a string contains a non-whitespace character; null for null input."""
    text = as_column(text)
    return _starts_with_visible_ascii(text) | text.rlike(r"(?U)\S")


def _starts_with_visible_ascii(text: Column) -> Column:
    return text.between("!", "~")


def normalize_ticker(text: ColumnOrName) -> Column:
    """Trim and uppercase a ticker for use as a join key across feeds. A blank ticker becomes an empty string."""
    return upper(strip_white_space(text))


def add_label_suffix(label: ColumnOrName, occurrence: ColumnOrName) -> Column:
    """Append the occurrence number to disambiguate duplicate labels: ``cost`` and 2 give ``cost_2``."""
    return concat_ws("_", label, occurrence)


def label_stem(label: ColumnOrName) -> Column:
    """Return the part of a label before the first underscore."""
    return substring_index(label, "_", 1)


def label_suffix(label: ColumnOrName) -> Column:
    """Return the part after the first underscore as an integer, or -1 if it is not one to nine digits."""
    digits = regexp_extract(label, r"^[^_]*_([0-9]{1,9})\z", 1)
    return coalesce(digits.try_cast("int"), lit(-1))
