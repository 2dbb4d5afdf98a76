"""Convert financial statements between layouts.

- A *sheet* is one statement for one ticker and period, with an ``amounts`` map from template line ordinal to value.
  This compact layout is used for shuffles.
- *Lines* are the long format, with one row per template line of a sheet.
- A *panel* is the wide format, with one row per ticker and period and one column per item. The warehouse stores panels.
- A *matrix* is the display format, with one row per ticker and template line and one column per year.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    regexp_replace,
    size,
    sort_array,
    struct,
)

from tickerloom.functions import quoted
from tickerloom.functions.documents import to_json_document
from tickerloom.templates import Templates

ANNUAL_KEY = ("ticker", "year")


def to_panel(sheets: DataFrame, templates: Templates, statement: str) -> DataFrame:
    """Convert the sheets of one ``statement`` to a panel with one column per template item."""
    amount_exprs = [
        f"amounts[{line.ordinal}] AS {quoted(line.item)}"
        for line in templates.lines(statement)
    ]
    return sheets.filter(col("statement") == statement).selectExpr(
        *ANNUAL_KEY, *amount_exprs
    )


def from_panel(panel: DataFrame, templates: Templates, statement: str) -> DataFrame:
    """Convert each panel row to a sheet of the given ``statement``."""
    lines = [line for line in templates.lines(statement) if line.item in panel.columns]
    map_args = ", ".join(f"{line.ordinal}, {quoted(line.item)}" for line in lines)
    return panel.selectExpr(
        *ANNUAL_KEY, f"{statement!r} AS statement", f"map({map_args}) AS amounts"
    )


def to_lines(sheets: DataFrame, templates: Templates) -> DataFrame:
    """Explode each sheet into one ``ordinal, item, label, value`` row per template line. Missing values are null."""
    keys = [name for name in sheets.columns if name != "amounts"]
    return sheets.select("*", templates.explode_lines()).selectExpr(
        *keys, "ordinal", "item", "label", "amounts[ordinal] AS value"
    )


def to_matrix(sheets: DataFrame, templates: Templates, years: range) -> DataFrame:
    """Pivot sheets to the full template per ticker and statement, with a column such as ``y2020`` for each year.

    Years are collected before the amount maps are exploded, so individual lines are never shuffled.
    """
    amounts_by_year = sheets.groupBy("ticker", "statement").agg(
        map_from_entries(collect_list(struct("year", "amounts"))).alias("by_year")
    )
    return amounts_by_year.select("*", templates.explode_lines()).selectExpr(
        *("ticker", "statement", "ordinal", "item", "label", "is_heading", "heading"),
        *[f"by_year[{year}][ordinal] AS y{year}" for year in years],
    )


def to_documents(panel: DataFrame, templates: Templates, statement: str) -> DataFrame:
    """Serialise a panel to one JSON document per ticker in the source format: an array of lines with values by year."""
    items = templates.items(statement)
    null_count_sql = " + ".join(
        f"CAST({quoted(item)} IS NULL AS int)" for item in items
    )
    per_ticker = panel.groupBy("ticker").agg(
        sort_array(collect_list(struct("year", *items))).alias("history"),
        expr(f"CAST(sum({null_count_sql}) AS int) AS null_values"),
    )
    lines = [
        struct(
            lit(line.ordinal).alias("id"),
            lit(line.label).alias("name"),
            expr(
                f"transform(history, row -> struct(row.year AS year, row.{quoted(line.item)} AS value)) AS values"
            ),
        )
        for line in templates.lines(statement)
    ]
    # JSON has no infinity, so Spark writes it as a string. Use 1e999, which overflows a double and parses as infinity.
    data = regexp_replace(
        to_json_document(array(*lines)),
        '"value":"(?<sign>-?)Infinity"',
        '"value":${sign}1e999',
    )
    return per_ticker.select(
        "ticker", size("history").alias("years"), "null_values", data.alias("data")
    )
