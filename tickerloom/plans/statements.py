"""Load and refresh jobs for the four annual statement tables.

A load appends rows for companies that have none yet and returns the added rows. They are committed atomically with the
failure list, so an interrupted run leaves no partial writes and a rerun picks up exactly the missing companies.
A refresh replaces the rows of every company that has a statement in the feeds and leaves all other rows unchanged.
In both cases, if a row violates an enforced constraint, all incoming rows for that company are rejected and the failure
is recorded. The other companies are still written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from tickerloom.operators.frames import union_tagged
from tickerloom.operators.merge import replace_companies
from tickerloom.operators.responses import add_failure_reasons
from tickerloom.operators.sheets import to_panel
from tickerloom.operators.statements import filter_annual_responses
from tickerloom.plans import datasets
from tickerloom.plans.constraints import screened
from tickerloom.plans.context import Context, JobResult
from tickerloom.plans.pending import find_pending
from tickerloom.plans.quarantine import record_failed_tickers
from tickerloom.runtime import staged
from tickerloom.sources import feeds
from tickerloom.templates import CASH_FLOWS
from tickerloom.warehouse.store import Transaction
from tickerloom.warehouse.tables import (
    BALANCE,
    CASH_DIRECT,
    CASH_FLOW_TABLES,
    CASH_INDIRECT,
    INCOME,
    Table,
)


def load_balance_sheets(context: Context) -> JobResult:
    """Load balance sheets for companies that have none."""
    with (
        context.warehouse.change() as txn,
        find_pending(context, txn, BALANCE) as pending,
        datasets.newest_sheets(context, [BALANCE.label], pending.tickers) as sheets_df,
        screened(txn, BALANCE, sheets_df) as (valid_df, rejected_df),
    ):
        added_df = _append_sheets(context, txn, BALANCE, valid_df)
        errors_df = _add_statement_failure_reasons(
            context, pending.without(added_df, rejected_df), [BALANCE.label]
        )
        failed_count = record_failed_tickers(
            txn, "load_balance_sheets", errors_df, rejected_df
        )
    return pending.result(added_df, failed_tickers=failed_count)


def load_income_statements(context: Context) -> JobResult:
    """Load income statements for companies that have none."""
    years = context.settings.finished_years
    error = lit(f"the income feed has no year from {years.start} to {years.stop - 1}")
    with (
        context.warehouse.change() as txn,
        find_pending(context, txn, INCOME) as pending,
    ):
        with screened(
            txn, INCOME, datasets.get_income_panel(pending.context, pending.tickers)
        ) as (valid_df, rejected_df):
            added_df = txn.append(_with_item_columns(pending.context, INCOME), valid_df)
            errors_df = pending.without(added_df, rejected_df).withColumn(
                "error", error
            )
            failed_count = record_failed_tickers(
                txn, "load_income_statements", errors_df, rejected_df
            )
    return pending.result(added_df, failed_tickers=failed_count)


def load_indirect_cash_flows(context: Context) -> JobResult:
    """Load indirect cash flows for companies with no cash flow rows. The rest are left to the direct load."""
    with (
        context.warehouse.change() as txn,
        find_pending(context, txn, *CASH_FLOW_TABLES) as pending,
        datasets.newest_sheets(
            context, [CASH_INDIRECT.label], pending.tickers
        ) as sheets_df,
        screened(txn, CASH_INDIRECT, sheets_df) as (valid_df, rejected_df),
    ):
        added_df = _append_sheets(context, txn, CASH_INDIRECT, valid_df)
        failed_count = record_failed_tickers(
            txn, "load_indirect_cash_flows", rejected_df
        )
    return pending.result(added_df, failed_tickers=failed_count)


def load_direct_cash_flows(context: Context) -> JobResult:
    """Load direct cash flows for companies with no cash flow rows and no usable indirect report.

    The same rows are added whether this runs before or after the indirect load, so it is never a fallback for a
    rejected indirect report.
    """
    with (
        context.warehouse.change() as txn,
        find_pending(context, txn, *CASH_FLOW_TABLES) as pending,
        datasets.newest_sheets(context, CASH_FLOWS, pending.tickers) as latest_df,
        staged(latest_df) as sheets_df,
        screened(
            txn, CASH_DIRECT, sheets_df.filter(col("statement") == CASH_DIRECT.label)
        ) as (valid_df, rejected_df),
    ):
        added_df = _append_sheets(context, txn, CASH_DIRECT, valid_df)
        errors_df = _add_statement_failure_reasons(
            context, pending.without(sheets_df), CASH_FLOWS
        )
        failed_count = record_failed_tickers(
            txn, "load_direct_cash_flows", errors_df, rejected_df
        )
    return pending.result(added_df, failed_tickers=failed_count)


def refresh_income_statements(context: Context, any_spelling: bool = True) -> JobResult:
    """Replace all income rows for each company in the feed.

    With ``any_spelling``, rows stored under any variant of the ticker are replaced; otherwise, only those stored
    under the normalized ticker.
    """
    sheets_df = datasets.build_income_sheets(
        context, datasets.get_company_tickers(context)
    )
    return _refresh_statement_tables(
        context, "refresh_income_statements", [INCOME], sheets_df, any_spelling
    )


def refresh_balance_sheets(context: Context) -> JobResult:
    """Replace all balance sheet rows for each company with a usable response, picking up restatements."""
    with datasets.newest_sheets(
        context, [BALANCE.label], datasets.get_company_tickers(context)
    ) as sheets_df:
        return _refresh_statement_tables(
            context, "refresh_balance_sheets", [BALANCE], sheets_df
        )


def refresh_cash_flows(context: Context) -> JobResult:
    """Replace the cash flow rows for each company with a usable response, switching tables if its method changed."""
    with datasets.newest_sheets(
        context, CASH_FLOWS, datasets.get_company_tickers(context)
    ) as sheets_df:
        return _refresh_statement_tables(
            context, "refresh_cash_flows", CASH_FLOW_TABLES, sheets_df
        )


def _refresh_statement_tables(
    context: Context,
    job_name: str,
    tables: Sequence[Table],
    sheets_df: DataFrame,
    any_spelling: bool = True,
) -> JobResult:
    """Refresh ``tables`` and return the ``statement``, key, ``amounts`` and ``origin`` of every resulting row."""
    refreshed_dfs = {}
    with (
        context.warehouse.change() as txn,
        staged(sheets_df) as staged_df,
        screened(txn, tables[0], staged_df) as (valid_df, rejected_df),
    ):
        for table in tables:
            existing_df, templates = (
                txn.read(table).withColumn("origin", lit("stored")),
                context.landing.templates,
            )
            aligned_cols = {
                "year": col("year").cast(existing_df.schema["year"].dataType),
                "origin": lit("feed"),
            }
            incoming_df = txn.with_row_seq(
                table, to_panel(valid_df, templates, table.label)
            ).withColumns(aligned_cols)
            merged_df = txn.replace(
                _with_item_columns(context, table),
                replace_companies(existing_df, incoming_df, valid_df, any_spelling),
            )
            amounts = array(*templates.items(table.label)).alias("amounts")
            refreshed_dfs[table.label] = merged_df.select(*table.key, amounts, "origin")
        failed_count = record_failed_tickers(txn, job_name, rejected_df)
    return JobResult(
        union_tagged("statement", refreshed_dfs), {"failed_tickers": failed_count}
    )


def _with_item_columns(context: Context, table: Table) -> Table:
    return table.with_columns(
        dict.fromkeys(context.landing.templates.items(table.label), "double")
    )


def _append_sheets(
    context: Context, txn: Transaction, table: Table, sheets_df: DataFrame
) -> DataFrame:
    return txn.append(
        _with_item_columns(context, table),
        to_panel(sheets_df, context.landing.templates, table.label),
    )


def _add_statement_failure_reasons(
    context: Context, failed_df: DataFrame, statements: Sequence[str]
) -> DataFrame:
    return add_failure_reasons(
        failed_df,
        filter_annual_responses(
            context.landing.scan(feeds.STATEMENT_RESPONSES), statements
        ),
    )
