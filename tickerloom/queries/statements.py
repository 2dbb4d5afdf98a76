"""Annual statement queries: parse responses into line items, conform them to templates and load tables."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import (
    hierarchy,
    labels,
    sheets,
    statement_quality,
    statements,
)
from tickerloom.operators.frames import union_all
from tickerloom.operators.merge import keep_last
from tickerloom.plans import cleaning, datasets
from tickerloom.plans import statements as jobs
from tickerloom.queries.data import DataInput, get_added_rows, open_seeded_context
from tickerloom.runtime import materialize
from tickerloom.sources.feeds import STATEMENT_RESPONSES
from tickerloom.templates import BALANCE, INCOME
from tickerloom.warehouse import tables


def flatten_statements(spark: SparkSession, data: DataInput) -> DataFrame:
    """Flatten each ticker's latest valid annual responses to one row per line and year, numbering duplicate labels from 0."""
    lines_df = datasets.get_statement_lines(open_seeded_context(spark, data))
    return lines_df.select(
        "ticker", "report_type", "position", "year", "label", "occurrence", "value"
    )


def current_responses(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return each annual statement's source response, its line count, and whether a newer payload was invalid."""
    request_keys = ["ticker", "report_type"]
    with datasets.statement_candidates(
        open_seeded_context(spark, data)
    ) as candidates_df:
        line_counts_df = candidates_df.selectExpr(
            *request_keys, "ingest_seq", "json_array_length(data) AS lines", "fell_back"
        )
        return materialize(keep_last(line_counts_df, request_keys), "current-responses")


def conform_statements(spark: SparkSession, data: DataInput) -> DataFrame:
    """Conform balance sheets and cash flows to one row per ticker, year and template line, with nulls for missing lines."""
    context = open_seeded_context(spark, data)
    lines_df = sheets.to_lines(
        datasets.build_statement_sheets(context), context.landing.templates
    )
    return lines_df.select("ticker", "statement", "year", "ordinal", "item", "value")


def income_lines(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return the latest income statement for each ticker and completed year, with one row per template line."""
    context = open_seeded_context(spark, data)
    return sheets.to_lines(
        datasets.build_income_sheets(context), context.landing.templates
    ).drop("statement")


def statement_matrix(spark: SparkSession, data: DataInput) -> DataFrame:
    """Pivot each ticker's statements for display, with template lines as rows and years as columns."""
    context = open_seeded_context(spark, data)
    sheet_dfs = (
        datasets.build_statement_sheets(context),
        datasets.build_income_sheets(context),
    )
    matrices = [
        sheets.to_matrix(sheet_df, context.landing.templates, context.settings.years)
        for sheet_df in sheet_dfs
    ]
    return union_all(matrices).drop("is_heading", "heading")


def serialize_statements(spark: SparkSession, data: DataInput) -> DataFrame:
    """Serialize each ticker's income statements to one JSON document, with counts of years and missing values."""
    context = open_seeded_context(spark, data)
    return sheets.to_documents(
        datasets.get_income_panel(context), context.landing.templates, INCOME
    )


def route_cash_flow(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return each ticker's cash-flow method based on its valid reports, and the method inferred from their labels."""
    landing = open_seeded_context(spark, data).landing
    return statements.route_cash_flow(
        landing.read(STATEMENT_RESPONSES), landing.templates
    )


def first_non_null(spark: SparkSession, data: DataInput) -> DataFrame:
    """Coalesce lines with duplicate labels to their first non-null value per year."""
    return labels.first_non_null(
        datasets.get_statement_lines(open_seeded_context(spark, data))
    )


def natural_label_sort(spark: SparkSession, data: DataInput) -> DataFrame:
    """Number duplicate labels in each balance sheet and rank its lines in natural sort order (text, then number)."""
    context = open_seeded_context(spark, data)
    duplicate_labels = context.landing.templates.repeated_labels(BALANCE)
    return labels.rank_in_natural_order(
        datasets.get_statement_lines(context, [BALANCE]), duplicate_labels
    )


def unknown_labels(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return labels missing from the templates, each with its dropped value count and closest template line."""
    context = open_seeded_context(spark, data)
    return labels.find_unknown_labels(
        datasets.get_statement_lines(context), context.landing.templates
    )


def statement_hierarchy(spark: SparkSession, data: DataInput) -> DataFrame:
    """Resolve the end of each statement line's parent chain and classify the chain as rooted, broken or cyclic."""
    return hierarchy.resolve_parents(
        datasets.statement_documents(open_seeded_context(spark, data))
    )


def statement_rollup(spark: SparkSession, data: DataInput) -> DataFrame:
    """Reconcile each reported subtotal with the sum of its detail lines."""
    return hierarchy.roll_up(
        datasets.statement_documents(open_seeded_context(spark, data))
    )


def accounting_identities(spark: SparkSession, data: DataInput) -> DataFrame:
    """Check accounting identities within and across balance sheets and cash flows, with one row per year and identity."""
    context = open_seeded_context(spark, data)
    items = statement_quality.IDENTITY_ITEMS
    return statement_quality.check_accounting_identities(
        datasets.build_statement_panel(context, statements.ANNUAL_STATEMENTS, items)
    )


def statement_restatements(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return the annual values that changed between consecutive valid responses."""
    responses_df = open_seeded_context(spark, data).landing.read(STATEMENT_RESPONSES)
    versions_df = materialize(
        statement_quality.get_response_versions(responses_df), "statement-versions"
    )
    return statement_quality.find_restatements(responses_df, versions_df)


def balance_sheet_load(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run the balance sheet load for companies that have none and return the inserted rows."""
    return get_added_rows(jobs.load_balance_sheets(open_seeded_context(spark, data)))


def income_statement_load(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run the income statement load for companies that have none and return the inserted rows."""
    return get_added_rows(jobs.load_income_statements(open_seeded_context(spark, data)))


def cash_flow_indirect_load(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run the indirect cash-flow load for companies with no cash-flow statement and return the inserted rows."""
    return get_added_rows(
        jobs.load_indirect_cash_flows(open_seeded_context(spark, data))
    )


def cash_flow_direct_load(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run the direct cash-flow load for companies whose indirect report fails and return the inserted rows."""
    return get_added_rows(jobs.load_direct_cash_flows(open_seeded_context(spark, data)))


def replace_by_ticker(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run cleaning and refreshing the income table and return the companies' resulting rows with their provenance."""
    context = open_seeded_context(spark, data)
    cleaning.clean_tables(context, [tables.INCOME])
    return (
        jobs.refresh_income_statements(context, any_spelling=False)
        .rows.filter("ticker IS NOT NULL")
        .drop("statement")
    )


def balance_sheet_refresh(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run a refresh of the balance sheet table and return all resulting rows with their amounts and provenance."""
    return jobs.refresh_balance_sheets(open_seeded_context(spark, data)).rows.drop(
        "statement"
    )


def cash_flow_refresh(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run a refresh of both cash-flow tables and return all resulting rows with their amounts and provenance."""
    return jobs.refresh_cash_flows(open_seeded_context(spark, data)).rows
