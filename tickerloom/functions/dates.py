"""Column expressions for trading dates and fetch timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    regexp_replace,
    substring_index,
    timestamp_add,
    when,
)

from tickerloom.functions import ColumnOrName, as_column, reusable

# Date formats used in exports and previews.
EXPORT_DATE_FORMAT = "dd-MM-yyyy"
PREVIEW_DATE_FORMAT = "dd/MM/yyyy"


def extract_date_string(timestamp_text: ColumnOrName) -> Column:
    """Return the date part of an ISO timestamp string."""
    return substring_index(timestamp_text, "T", 1)


@reusable
def parse_day(timestamp_text: ColumnOrName) -> Column:
    """Parse the date from an ISO date or timestamp string; null unless it is a valid yyyy-MM-dd date."""
    is_well_formed = as_column(timestamp_text).rlike(
        r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(T|\z)"
    )
    return when(is_well_formed, extract_date_string(timestamp_text).try_cast("date"))


def parse_export_date(text: ColumnOrName) -> Column:
    """Parse a date in ``EXPORT_DATE_FORMAT`` (03-04-2021 is 3 April); null if it is invalid."""
    pattern = r"^([0-9]{2})-([0-9]{2})-([0-9]{4})\z"
    return when(
        as_column(text).rlike(pattern),
        parse_day(regexp_replace(text, pattern, "$3-$2-$1")),
    )


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` converts through the session time zone and would shift hours that fall in a daylight saving gap.
    """
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return timestamp_add("HOUR", hour(timestamp), midnight)
