"""Arithmetic with explicit null, NaN and infinity handling, and number parsing and formatting."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_number,
    lit,
    log1p,
    lpad,
    nanvl,
    rint,
    signum,
    try_divide,
    when,
)

from tickerloom.functions import ColumnOrName, as_column, reusable

# A cast alone would also accept NaN, Infinity and Java literals such as 12d.
_DECIMAL_NUMBER_PATTERN = (
    r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
)

# Volumes use a fixed-width field: nine digits, two commas and a sign.
_VOLUME_WIDTH = 12
_VOLUME_OVERFLOW = "###,###,###"


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. The sources use NaN for missing values."""
    return nanvl(value, lit(None))


def is_finite(value: ColumnOrName) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


@reusable
def within(value: ColumnOrName, bounds: range) -> Column:
    """Check whether an integer is within a Python range."""
    return as_column(value).between(bounds.start, bounds.stop - 1)


def round_half_even(value: ColumnOrName, places: int = 2) -> Column:
    """Scale, round half to even and scale back, all in doubles: 0.125 gives 0.12 and 1.015 gives 1.01.

    ``round`` and ``bround`` use the decimal representation and would give 1.02. Adding zero normalizes negative zero.
    """
    scale = 10.0**places
    return rint(as_column(value) * scale) / scale + 0.0


def divide(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide, returning infinity with the numerator's sign for a nonzero value over zero, and null for 0/0.

    Keeping the infinity distinguishes a zero divisor (no interest to cover) from a missing one (interest unknown).
    """
    numerator = as_column(numerator)
    divisor = as_column(divisor)
    return nan_to_null(
        when(divisor == 0, numerator * math.inf).otherwise(
            try_divide(numerator, divisor)
        )
    )


def divide_or_null(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide, returning null for a zero divisor or a NaN operand."""
    return nan_to_null(try_divide(numerator, divisor))


def growth_factor(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``value / base``, or null unless ``base`` is positive."""
    return when(as_column(base) > 0, divide_or_null(value, base))


def signed_log(value: ColumnOrName) -> Column:
    """Apply a signed ``log1p`` transform, which compresses magnitudes while preserving sign and order."""
    return signum(value) * log1p(F.abs(value))


@reusable
def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double; null for anything else, such as ``n/a`` or ``12,5``."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_NUMBER_PATTERN), text.try_cast("double"))


@reusable
def parse_volume(text: ColumnOrName) -> Column:
    """Parse a decimal string as a bigint, rounding half away from zero; null if it is malformed or overflows."""
    text = as_column(text)
    return when(
        text.rlike(_DECIMAL_NUMBER_PATTERN),
        text.try_cast("decimal(38,0)").try_cast("bigint"),
    )


def is_digits(text: ColumnOrName) -> Column:
    """Check whether a string contains only digits, ignoring leading and trailing spaces."""
    return as_column(text).cast("string").rlike(r"^ *[0-9]+ *\z")


@reusable
def parse_year(text: ColumnOrName) -> Column:
    """Parse a stored year as an integer; null for formats such as ``2020.0`` and ``FY2020``."""
    return when(is_digits(text), as_column(text).try_cast("int"))


def format_volume(volume: ColumnOrName) -> Column:
    """Format a volume as a right-aligned integer with thousands separators, or as ``#`` marks beyond nine digits."""
    rounded = rint(volume)
    digits = when(F.abs(rounded) >= 1e9, _VOLUME_OVERFLOW).otherwise(
        format_number(F.abs(rounded), 0)
    )
    return lpad(
        concat(when(rounded < 0, "-").otherwise(""), digits), _VOLUME_WIDTH, " "
    )
