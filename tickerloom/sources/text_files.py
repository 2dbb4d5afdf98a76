"""Readers and writers for CSV and JSON feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    count,
    expr,
    from_csv,
    inline,
    lit,
    size,
    split,
    transform,
)
from pyspark.sql.streaming import DataStreamReader

from tickerloom.functions import quoted
from tickerloom.functions.text import strip_white_space
from tickerloom.operators.frames import ColumnTypes, to_ddl, lookup_join
from tickerloom.runtime import materialize

Reader = DataFrameReader | DataStreamReader

# A Unicode noncharacter, which should never occur in text. Used as a sentinel to disable options that cannot be empty.
_NONCHARACTER = chr(0xFDD0)

# RFC 4180 quoting with no whitespace trimming. An explicit line separator preserves carriage returns inside values.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": _NONCHARACTER,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Null is written as an empty field and an empty string as "". The reader needs another null marker to distinguish them.
_CSV_READ_OPTIONS = {
    **_LOSSLESS_CSV_OPTIONS,
    "multiLine": True,
    "nullValue": _NONCHARACTER,
}

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

# Broadcasting the paths and column positions of this many files takes a few dozen megabytes.
MAX_BROADCAST_FILES = 100_000


def write_csv(rows: DataFrame, folder: str) -> None:
    """Append rows to ``folder`` as CSV files with a header. The output round-trips losslessly through ``read_csv``."""
    rows.write.mode("append").options(**_LOSSLESS_CSV_OPTIONS).csv(folder)


def read_csv(reader: Reader, folder: str, columns: ColumnTypes) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a header mismatch or a malformed row."""
    reader = reader.schema(to_ddl(columns)).options(**_CSV_READ_OPTIONS)
    return reader.csv(folder, enforceSchema=False, mode="FAILFAST")


def write_json(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to ``folder`` as JSON Lines, partitioned by the ``partition_by`` columns."""
    rows.write.mode("append").options(**_LOSSLESS_JSON_OPTIONS).partitionBy(
        *partition_by
    ).json(folder)


def read_json(reader: Reader, folder: str, columns: ColumnTypes) -> DataFrame:
    """Read JSON Lines with an explicit schema. Filters on partition columns prune partitions."""
    return (
        reader.schema(to_ddl(columns))
        .options(**_LOSSLESS_JSON_OPTIONS)
        .json(folder, mode="FAILFAST")
        .select(*columns)
    )


def read_two_level_csv(
    spark: SparkSession, folder: str, columns: ColumnTypes
) -> DataFrame:
    """Read CSV files with a two-row header: group names, then column names that may be padded with whitespace.

    Columns are resolved against each file's own header, so files may have reordered, extra or missing columns.
    The header is the line containing the first three declared column names. Integers may be formatted like ``2021.0``.
    The read fails on a missing header or an unparseable number.
    """
    markers = list(columns)[:3]
    is_header = (
        size(
            array_except(
                lit(markers), transform("cells", lambda cell: strip_white_space(cell))
            )
        )
        == 0
    )

    # Scan the raw lines after the group names for candidate headers. Their commas give an upper bound on the column count.
    raw_lines = spark.read.csv(
        folder, "value string", sep=_NONCHARACTER, quote="", header=True
    )
    candidates = raw_lines.filter(
        " AND ".join(f"contains(value, {marker!r})" for marker in markers)
    )
    candidates = materialize(
        candidates.selectExpr("_metadata.file_path AS file", "value AS line"),
        "csv-headers",
    )
    num_headers, max_columns = candidates.agg(
        count("*"), F.max(size(split("line", ",")))
    ).first()
    cell_schema = {f"cell_{index}": "string" for index in range(max_columns or 1)}
    cells_expr = f"array({', '.join(cell_schema)}) AS cells"
    positions_sql = ", ".join(
        f"int(array_position(names, {name!r})) - 1" for name in columns
    )
    layouts = (
        candidates.select(
            "file",
            inline(array(from_csv("line", to_ddl(cell_schema), {"escape": '"'}))),
        )
        .selectExpr("file", cells_expr)
        .filter(is_header)
        .select(
            "file",
            transform("cells", lambda cell: strip_white_space(cell)).alias("names"),
        )
        .groupBy("file")
        .agg(expr(f"min(array({positions_sql})) AS places"))
    )

    lines = (
        spark.read.schema(to_ddl(cell_schema)).options(**_CSV_READ_OPTIONS).csv(folder)
    )
    lines = lines.selectExpr("_metadata.file_path AS file", cells_expr)
    records = lines.filter(~(array_join("cells", ",").contains(markers[0]) & is_header))
    joined = lookup_join(
        records,
        layouts,
        "file",
        "left",
        spread_by=["cells"],
        is_small=num_headers <= MAX_BROADCAST_FILES,
    )
    validated = joined.withColumn(
        "places",
        expr("coalesce(places, raise_error(concat('no header line in ', file)))"),
    )
    return validated.selectExpr(
        *[
            _build_cast_expr(index, *column)
            for index, column in enumerate(columns.items())
        ]
    )


def _build_cast_expr(index: int, name: str, sql_type: str) -> str:
    cell_expr = f"get(cells, places[{index}])"
    if sql_type == "string":
        return f"{cell_expr} AS {quoted(name)}"
    decimal_expr = f"try_cast({cell_expr} AS decimal(38, 18))"
    number_expr = (
        f"IF({decimal_expr} % 1 = 0, {decimal_expr}, NULL)"
        if sql_type in ("int", "bigint")
        else cell_expr
    )
    error_expr = (
        f"raise_error(concat('unreadable ', {name!r}, ' in ', file, ': ', {cell_expr}))"
    )
    fallback_expr = f"IF({cell_expr} RLIKE '[^ \\t\\r]', {error_expr}, NULL)"
    return f"coalesce(try_cast({number_expr} AS {sql_type}), {fallback_expr}) AS {quoted(name)}"
