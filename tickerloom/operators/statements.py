"""Flatten the nested JSON of annual statement responses and map it to the statement templates.

A response is an array of lines, each with a label and a value per year. The only shuffle selects each ticker's latest
responses. It partitions by ticker alone, so all downstream steps run in the same stage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    explode_outer,
    expr,
    inline_outer,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    row_number,
    struct,
    transform,
    when,
)

from tickerloom.functions import ColumnOrName, first_matching_label
from tickerloom.functions.arrays import mean_by_key, mean_by_key_sql
from tickerloom.functions.documents import (
    parse_array,
    parse_objects,
    python_literal_to_json,
)
from tickerloom.functions.text import strip_white_space
from tickerloom.operators.frames import with_column_evaluated_once
from tickerloom.operators.responses import usable
from tickerloom.operators.tickers import distinct_tickers
from tickerloom.templates import (
    BALANCE,
    CASH_DIRECT,
    CASH_FLOWS,
    CASH_INDIRECT,
    REPORT_TYPES,
    Templates,
)

ANNUAL_STATEMENTS = tuple(REPORT_TYPES)


def filter_annual_responses(
    responses: DataFrame, statements: Sequence[str] = ANNUAL_STATEMENTS
) -> DataFrame:
    """Return the responses for the given annual ``statements``, including unusable ones."""
    report_types = [REPORT_TYPES[statement] for statement in statements]
    annual_responses = responses.filter(
        col("report_type").isin(report_types) & (col("quarter") == 0)
    )
    return annual_responses.drop("year", "quarter", "fetched_at")


def select_latest_documents(
    usable_responses: DataFrame, statements: Sequence[str] = ANNUAL_STATEMENTS
) -> DataFrame:
    """Return the latest response per ticker and report type as ``ticker, report_type, ingest_seq, data``."""
    document = struct("report_type", "ingest_seq", "data")
    latest_documents = [
        max_by(
            document,
            expr(f"IF(report_type = {REPORT_TYPES[statement]}, ingest_seq, NULL)"),
        )
        for statement in statements
    ]
    per_ticker = usable_responses.groupBy("ticker").agg(
        array(*latest_documents).alias("documents")
    )
    return per_ticker.select("ticker", inline_outer("documents")).filter(
        "ingest_seq IS NOT NULL"
    )


def get_latest_usable_documents(
    responses: DataFrame, statements: Sequence[str] = ANNUAL_STATEMENTS
) -> DataFrame:
    """Return each ticker's latest usable response for each of the annual ``statements``."""
    return select_latest_documents(
        usable(filter_annual_responses(responses, statements)), statements
    )


def explode_document_lines(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode documents into one row per line, with its 1-based ``position``, ``label`` and unparsed ``values``."""
    lines = posexplode(parse_objects("data", ["name", "values"])).alias("index", "line")
    return documents.select(*keys, lines).select(
        *keys,
        expr("index + 1 AS position"),
        strip_white_space("line.name").alias("label"),
        "line.values",
    )


def parse_entries(values: ColumnOrName, period_fields: Sequence[str]) -> Column:
    """Parse a line's values (a JSON array or Python list literal) into structs of ``period_fields`` and ``value``."""
    entry_schema = (
        f"struct<{', '.join(f'{name}:int' for name in period_fields)}, value:double>"
    )
    return parse_array(python_literal_to_json(values), entry_schema)


def explode_values_by_year(lines: DataFrame) -> DataFrame:
    """Explode each line's ``values`` into one row per ``year`` with its ``value``, averaging duplicate years."""
    other_columns = [name for name in lines.columns if name != "values"]
    return (
        lines.select(*other_columns, parse_entries("values", ["year"]).alias("entries"))
        .select(*other_columns, mean_by_key("entries", "year").alias("entries"))
        .select(*other_columns, explode_outer("entries").alias("entry"))
        .select(*other_columns, "entry.year", "entry.value")
        .filter("year IS NOT NULL")
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten documents to one row per labelled line and year.

    All columns except ``data`` are kept and form the document key. ``occurrence`` is the 0-based index of a line among
    the lines of its document that have the same label.
    """
    keys = [name for name in documents.columns if name != "data"]
    label_window = Window.partitionBy(*keys, "label").orderBy("position")
    labeled_lines = explode_document_lines(documents, keys).filter("label IS NOT NULL")
    return explode_values_by_year(
        labeled_lines.withColumn("occurrence", row_number().over(label_window) - 1)
    )


def map_to_templates(
    documents: DataFrame, templates: Templates, items: Sequence[str] | None = None
) -> DataFrame:
    """Return one sheet per document and year, with its ``ingest_seq`` and the amounts of ``items`` (default: all).

    Labels that repeat in the template are matched by label and occurrence, and all others by label alone. Lines that
    match the same item are averaged. Each document is mapped within its own row, so its values are never sorted,
    grouped or shuffled.
    """

    def parse_line(line: Column) -> Column:
        entries = parse_entries(line["values"], ["year"])
        return struct(
            strip_white_space(line["name"]).alias("label"), entries.alias("entries")
        )

    lines = transform(parse_objects("data", ["name", "values"]), parse_line)
    parsed = with_column_evaluated_once(
        documents, "lines", F.filter(lines, lambda line: line["label"].isNotNull())
    )
    joined = parsed.drop("data").join(
        templates.ordinals(documents.sparkSession, items), "report_type", "left"
    )
    ordinals_sql = """
        transform(lines, (line, index) -> coalesce(
            by_label[line.label],
            by_occurrence[line.label][index - size(array_remove(slice(lines.label, 1, index), line.label))]))
    """
    cells_sql = f"""
        flatten(zip_with(lines, {ordinals_sql}, (line, ordinal) -> coalesce(
            transform({mean_by_key_sql("line.entries", "year")}, entry ->
                struct(entry.year AS year, ordinal AS ordinal, entry.value AS value)),
            array())))
    """
    years_sql = """
        transform(array_distinct(cells.year), wanted -> struct(
            wanted AS year,
            exists(cells, cell -> cell.year <=> wanted AND cell.value IS NOT NULL) AS has_values,
            transform(filter(cells, cell -> cell.year = wanted AND cell.ordinal IS NOT NULL), cell ->
                struct(cell.ordinal AS ordinal, cell.value AS value)) AS matched))
    """
    by_year = with_column_evaluated_once(joined, "cells", expr(cells_sql)).select(
        "*", inline_outer(expr(years_sql))
    )
    amounts = map_from_entries(mean_by_key("matched", "ordinal")).alias("amounts")
    sheets = _filter_reported_years(by_year.filter("year IS NOT NULL"))
    return sheets.select("ticker", "statement", "year", "ingest_seq", amounts)


def extract_items(
    documents: DataFrame, templates: Templates, items: Sequence[str]
) -> DataFrame:
    """Return the rows of ``map_to_templates`` with ``items`` as columns. Adding 0.0 normalises negative zero."""

    def item_column(item: str) -> Column:
        lines = [
            line
            for name in ANNUAL_STATEMENTS
            for line in templates.lines(name)
            if line.item == item
        ]
        candidates = [
            when(col("statement") == line.statement, col("amounts")[line.ordinal])
            for line in lines
        ]
        return (coalesce(*candidates, lit(None).cast("double")) + 0.0).alias(item)

    return map_to_templates(documents, templates, items).select(
        "ticker", "statement", "year", *map(item_column, items)
    )


def _filter_reported_years(years: DataFrame) -> DataFrame:
    """Add the ``statement`` column and drop all-null balance sheet years, which the source emits as padding."""
    return years.withColumn("statement", statement_name()).filter(
        f"statement <> '{BALANCE}' OR has_values"
    )


def statement_name() -> Column:
    """Map ``report_type`` to its statement name."""
    return first_matching_label(
        {name: expr(f"report_type = {code}") for name, code in REPORT_TYPES.items()}
    )


def prefer_indirect_cash_flow(df: DataFrame) -> DataFrame:
    """Drop direct-method cash flow rows for tickers that also have an indirect-method statement."""
    has_indirect = bool_or(col("statement") == CASH_INDIRECT).over(
        Window.partitionBy("ticker")
    )
    return (
        df.withColumn("has_indirect", has_indirect)
        .filter(f"statement <> '{CASH_DIRECT}' OR NOT has_indirect")
        .drop("has_indirect")
    )


def route_cash_flow(responses: DataFrame, templates: Templates) -> DataFrame:
    """Return the cash flow method that selects each ticker's target table, and the method inferred from its labels.

    The two differ when the source returns a direct-method report for an indirect-method request.
    """
    label = col("label")
    reports = (
        flatten_documents(get_latest_usable_documents(responses, CASH_FLOWS))
        .groupBy("ticker", statement_name().alias("statement"))
        .agg(
            bool_or(label == templates.label(CASH_DIRECT, "sales_receipts")).alias(
                "has_receipts"
            ),
            bool_or(label == templates.label(CASH_INDIRECT, "adjustments")).alias(
                "has_adjustments"
            ),
            count_distinct("year").alias("years"),
        )
    )
    tickers = distinct_tickers(
        responses.filter(
            col("report_type").isin([REPORT_TYPES[name] for name in CASH_FLOWS])
        )
    )
    return tickers.join(
        prefer_indirect_cash_flow(reports), "ticker", "left"
    ).selectExpr(
        "ticker",
        f"CASE statement WHEN '{CASH_INDIRECT}' THEN 'indirect' WHEN '{CASH_DIRECT}' THEN 'direct' ELSE 'none' END"
        " AS method",
        "CASE WHEN has_receipts THEN 'direct' WHEN has_adjustments THEN 'indirect' ELSE 'unknown' END"
        " AS method_by_labels",
        "CAST(coalesce(years, 0) AS int) AS years",
    )
