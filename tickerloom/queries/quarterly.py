"""Quarterly income statement queries: fetch status, archiving and analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import quarterly
from tickerloom.plans import archives, datasets
from tickerloom.queries.data import (
    PREVIOUS_LOAD,
    DataInput,
    open_seeded_context,
    open_empty_context,
    split_by_fetch_date,
)
from tickerloom.sources.feeds import STATEMENT_RESPONSES
from tickerloom.templates import INCOME


def quarter_grid(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return the fetch status for each company and quarter: available, unavailable or not yet requested."""
    context = open_seeded_context(spark, data)
    responses_df = context.landing.read(STATEMENT_RESPONSES)
    return quarterly.compute_fetch_progress(
        datasets.get_company_tickers(context),
        responses_df,
        context.settings.quarterly_years,
    )


def quarterly_income_archive(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run a load of the raw quarterly responses, atomic per company, and return the resulting archive."""
    return archives.archive_quarters(open_seeded_context(spark, data)).rows


def upsert_quarterly_touch(
    spark: SparkSession, data: DataInput, previous_load: date = PREVIOUS_LOAD
) -> DataFrame:
    """Dry-run an upsert of the responses fetched since ``previous_load`` into an archive of the earlier responses."""
    context = open_empty_context(spark, data)
    initial_df, incremental_df = split_by_fetch_date(
        context.landing.read(STATEMENT_RESPONSES), previous_load
    )
    archives.merge_refetched_quarters(context, initial_df)
    return archives.merge_refetched_quarters(context, incremental_df).rows


def quarterly_income_panel(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return one row per archived quarter, with the income line items as columns."""
    return datasets.build_quarterly_panel(open_seeded_context(spark, data))


def trailing_four_quarters(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compute trailing twelve-month (TTM) revenue and profit, and the year-on-year revenue change, per quarter."""
    return quarterly.compute_ttm_metrics(
        datasets.build_quarterly_panel(open_seeded_context(spark, data))
    )


def quarterly_annual_reconciliation(spark: SparkSession, data: DataInput) -> DataFrame:
    """Reconcile the sum of each company's four quarters with its annual income statement, per line item."""
    context = open_seeded_context(spark, data)
    items = context.landing.templates.items(INCOME)
    return quarterly.reconcile_with_annual(
        datasets.build_quarterly_panel(context),
        datasets.get_income_panel(context),
        items,
    )
