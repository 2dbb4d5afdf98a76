"""Column expressions for validating, parsing and serializing JSON response bodies."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    json_array_length,
    lit,
    octet_length,
    regexp_replace,
    to_json,
    transform,
    when,
)

from tickerloom.functions import ColumnOrName, as_column, reusable

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(text: ColumnOrName) -> Column:
    """Check whether the entire string is a single valid JSON value; false for null.

    Spark's parsers stop after the first value and ignore trailing content, so the string is wrapped in an envelope
    whose last field parses only if everything before it is valid. The body itself is skipped, not materialized.
    """
    text = as_column(text)
    size = octet_length(text)
    envelope = concat(
        lit('{"body":'), text, lit(',"size":'), size.cast("string"), lit("}")
    )
    is_fully_parsed = (
        from_json(envelope, "size int", _STRICT_JSON_OPTIONS)["size"] == size
    )
    # Input such as [1],"a":2 would parse as two fields of the envelope, but not as a single array element.
    is_single_element = json_array_length(concat(lit("["), text, lit("]"))) == 1
    return coalesce(is_fully_parsed & is_single_element, lit(False))


def is_json_array(json_text: ColumnOrName) -> Column:
    """Check whether valid JSON is an array. The prefix check lets most bodies skip the decoding a regex requires."""
    text = as_column(json_text)
    return text.startswith("[") | text.rlike(r"^\s*\[")


def is_empty_array(json_text: ColumnOrName) -> Column:
    """Check whether valid JSON is an empty array."""
    text = as_column(json_text)
    return ~text.startswith("[{") & text.rlike(r"^\s*\[\s*\]")


def array_length(text: ColumnOrName) -> Column:
    """Return the number of elements if the entire string is a valid JSON array, otherwise null."""
    return when(is_valid_json(text), json_array_length(text))


@reusable
def parse_array(json_array: ColumnOrName, element: str) -> Column:
    """Parse a JSON array into an array of structs with the DDL schema ``element``.

    A non-object element would fail the whole array. Such arrays fall back to per-element parsing, which preserves
    the remaining elements and their positions.
    """
    parsed_per_element = transform(
        from_json(json_array, "array<string>"), lambda text: from_json(text, element)
    )
    return coalesce(from_json(json_array, f"array<{element}>"), parsed_per_element)


def parse_objects(json_array: ColumnOrName, fields: Sequence[str]) -> Column:
    """Parse a JSON array with all ``fields`` as strings, so that a type mismatch affects only that value."""
    return parse_array(
        json_array, f"struct<{', '.join(f'`{field}`:string' for field in fields)}>"
    )


def quote_numeric_fields(json_text: ColumnOrName, fields: Sequence[str]) -> Column:
    """Quote the numeric values of ``fields``, because the parser would otherwise normalize 12.50 to 12.5."""
    fields_pattern = "|".join(re.escape(field) for field in fields)
    return regexp_replace(
        json_text, rf'("(?:{fields_pattern})"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"'
    )


@reusable
def python_literal_to_json(text: ColumnOrName) -> Column:
    """Replace Python constants in a list repr with null. Spark parses its single quotes, but not its constants."""
    text = as_column(text)
    return when(
        text.contains("'"), regexp_replace(text, r"\b(None|nan|True|False)\b", "null")
    ).otherwise(text)


def to_json_document(value: ColumnOrName) -> Column:
    """Serialize to JSON, keeping null fields and leaving non-ASCII characters unescaped."""
    return to_json(value, {"ignoreNullFields": "false"})
