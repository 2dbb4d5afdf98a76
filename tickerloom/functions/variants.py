"""Path extraction and type inspection for JSON documents stored as Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    isnull,
    lit,
    schema_of_variant,
    substring,
    try_element_at,
    try_variant_get,
    when,
)

from tickerloom.functions import ColumnOrName, as_column

JSON_NULL = "json_null"
BOOLEAN = "boolean"
NUMBER = "number"
STRING = "string"
ARRAY = "array"
OBJECT = "object"
ABSENT = "absent"

# By default Spark rejects objects with duplicate keys; with this setting the last value wins. It must be set when
# the DataFrame that parses the JSON is built.
PARSING_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# JSON types keyed by the prefix of the Spark type name. All other Spark types inferred from JSON are numeric.
_JSON_TYPES_BY_PREFIX = {
    "VOID": JSON_NULL,
    "BOOL": BOOLEAN,
    "STRI": STRING,
    "ARRA": ARRAY,
    "OBJE": OBJECT,
}


def get_at_path(document: ColumnOrName, path: str) -> Column:
    """Return the value at a case-sensitive path such as ``values[0].value`` or ``["odd.key"]``; null if missing."""
    return try_variant_get(
        document, f"${path}" if path[:1] in ("[", "") else f"$.{path}", "variant"
    )


def get_json_type(value: ColumnOrName) -> Column:
    """Return the JSON type of a value, or ``ABSENT`` for SQL null. Strings are ``STRING`` regardless of content."""
    type_map = create_map(
        *[lit(text) for entry in _JSON_TYPES_BY_PREFIX.items() for text in entry]
    )
    mapped_type = try_element_at(type_map, substring(schema_of_variant(value), 1, 4))
    return when(isnull(value), ABSENT).otherwise(coalesce(mapped_type, lit(NUMBER)))


def get_value_if_type(json_type: str, value: ColumnOrName) -> Column:
    """Extract a boolean, number or string if the value has that JSON type, otherwise null. Types are never coerced."""
    sql_type = {BOOLEAN: "boolean", NUMBER: "double", STRING: "string"}[json_type]
    return when(get_json_type(value) == json_type, as_column(value).cast(sql_type))
