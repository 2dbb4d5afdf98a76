"""Jobs that clean the companies table and the annual tables in place."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from tickerloom.operators import cleaning
from tickerloom.operators.frames import union_all, union_tagged
from tickerloom.plans import datasets
from tickerloom.plans.context import Context, JobResult
from tickerloom.runtime import run_concurrently
from tickerloom.warehouse.store import Snapshot
from tickerloom.warehouse.tables import (
    ANNUAL_TABLES,
    COMPANIES,
    PRICES,
    QUARTERLY,
    RATIOS,
    Table,
)

CLEANED_TABLES = (COMPANIES, *ANNUAL_TABLES)

_AUDIT_COLUMNS = (
    "rows_before",
    "bad_year_rows",
    "duplicate_rows",
    "rows_after",
    "ratios_nulled",
)


def apply_cleaning_rules(table: Table, df: DataFrame, years: range) -> DataFrame:
    """Clean ``df`` using the rules for ``table``, which must be one of ``CLEANED_TABLES``."""
    if table == COMPANIES:
        return cleaning.clean_companies(df)
    if table == RATIOS:
        return cleaning.clean_ratios(df, years)
    return cleaning.clean_statement(df, years)


def clean_tables(context: Context, tables: Sequence[Table] = CLEANED_TABLES) -> None:
    """Clean and overwrite the given tables in one transaction, skipping any that do not exist.

    Ticker normalization cascades to price bars and archived quarters if their foreign key is enforced.
    """

    def clean_table(table: Table) -> None:
        existing = txn.read(table)
        txn.replace(
            table, apply_cleaning_rules(table, existing, context.settings.years)
        )
        child_tables = [
            child
            for child in (QUARTERLY, PRICES)
            if table == COMPANIES and txn.rules(child)
        ]
        if (
            child_tables
            and not existing.filter(cleaning.needs_ticker_normalization()).isEmpty()
        ):
            for child in child_tables:
                unnormalized = txn.read(child).filter(
                    cleaning.needs_ticker_normalization()
                )
                txn.merge(
                    child,
                    unnormalized,
                    lambda df, _, key=child.key: cleaning.normalize_tickers(df, key),
                )

    with context.warehouse.change() as txn:
        run_concurrently(
            context.spark,
            *[partial(clean_table, table) for table in tables if txn.exists(table)],
        )


def clean_warehouse(context: Context) -> JobResult:
    """Clean all tables and return a per-table audit of row counts: before, dropped by reason, and after.

    Dropped rows are counted on the old snapshot and remaining rows on the new one, so the totals can be cross-checked.
    """
    before = context.warehouse.snapshot()
    clean_tables(context)
    after = context.warehouse.snapshot()

    counts_after = union_tagged(
        "table_name",
        {
            table.label: after.read(table).agg(count("*").alias("rows_after"))
            for table in CLEANED_TABLES
        },
    )
    audit_counts = union_all(
        [counts_after, *_count_cleaning_losses(before, context.settings.years)]
    )
    totals = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in _AUDIT_COLUMNS]
    return JobResult(audit_counts.groupBy("table_name").agg(*totals))


def _count_cleaning_losses(snapshot: Snapshot, years: range) -> list[DataFrame]:
    company_counts = snapshot.read(COMPANIES).agg(
        lit(COMPANIES.label).alias("table_name"),
        count("*").alias("rows_before"),
        (count("*") - count_distinct(cleaning.normalized_ticker())).alias(
            "duplicate_rows"
        ),
    )
    nulled_counts = cleaning.normalize_and_deduplicate(
        snapshot.read(RATIOS), years
    ).agg(
        lit(RATIOS.label).alias("table_name"),
        F.sum(cleaning.invalid_ratio_count(years.start)).alias("ratios_nulled"),
    )
    return [
        company_counts,
        cleaning.count_dropped_rows(
            datasets.get_annual_keys(snapshot), years, by="table_name"
        ),
        nulled_counts,
    ]
