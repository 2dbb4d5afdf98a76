"""Warehouse-level queries: setup, load planning, cleaning, constraint enforcement and rebuilds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tickerloom.functions import quoted
from tickerloom.operators.frames import union_all
from tickerloom.plans import (
    cleaning,
    companies,
    constraints,
    inserts,
    onboarding,
    pending,
    rebuild,
    setup,
)
from tickerloom.plans.context import Context
from tickerloom.queries.data import (
    PREVIOUS_LOAD,
    DataInput,
    in_catalog,
    open_seeded_context,
    open_empty_context,
)
from tickerloom.warehouse import tables


def warehouse_setup(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run setup: create the tables, import companies and prices, then rerun setup. Return the tables' final state."""
    with in_catalog(open_empty_context(spark, data)) as context:
        return _run_setup(context, open_seeded_context(spark, data))


def sql_onboarding(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run onboarding the listed symbols via SQL inserts. Report which were stored, with quarter and bar counts."""
    with in_catalog(open_empty_context(spark, data)) as context:
        _run_setup(context, open_seeded_context(spark, data))
        return onboarding.onboard_symbols(context, PREVIOUS_LOAD).rows


def warehouse_rebuild(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run a full warehouse rebuild from the landed feeds and return the size and year range of its eight tables."""
    return rebuild.rebuild_warehouse(open_empty_context(spark, data)).rows


def company_universe(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run updating the companies table from the listing and return the resulting rows with the action for each."""
    return companies.update_companies(open_seeded_context(spark, data)).rows


def cascade_delete(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run deleting delisted companies and their facts. Return before and after row counts per table and ticker."""
    return companies.remove_delisted(open_seeded_context(spark, data)).rows


def guarded_insert(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run inserting the raw listing, bars and quarters and return each row's outcome under the table constraints."""
    return inserts.insert_landed_rows(open_seeded_context(spark, data)).rows


def pending_tickers(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return, for each loader, the companies that have no rows yet."""
    return pending.plan_next_run(open_seeded_context(spark, data))


def clean_companies(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run cleaning the companies table and return the cleaned rows."""
    return _clean_and_read_tables(spark, data, tables.COMPANIES)[0]


def clean_ratios(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run cleaning the ratio table and return the cleaned rows."""
    return _clean_and_read_tables(spark, data, tables.RATIOS)[0]


def clean_statements(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run cleaning the four statement tables and return their union, with the line items in one array column."""

    def pack_amounts(table: tables.Table, df: DataFrame) -> DataFrame:
        items_sql = ", ".join(
            quoted(name) for name in df.columns if name not in table.columns
        )
        amounts = expr(f"array({items_sql})").cast("array<double>").alias("amounts")
        return df.select(
            "row_seq", lit(table.label).alias("statement"), "ticker", "year", amounts
        )

    return union_all(
        map(
            pack_amounts,
            tables.STATEMENT_TABLES,
            _clean_and_read_tables(spark, data, *tables.STATEMENT_TABLES),
        )
    )


def clean_warehouse(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run cleaning all tables and return an audit report covering every row."""
    return cleaning.clean_warehouse(open_seeded_context(spark, data)).rows


def apply_constraints(spark: SparkSession, data: DataInput) -> DataFrame:
    """Check whether constraints can be enforced on the cleaned annual tables, with one row per table and constraint."""
    context = open_seeded_context(spark, data)
    cleaning.clean_tables(context)
    return constraints.apply_constraints(context).rows


def _clean_and_read_tables(
    spark: SparkSession, data: DataInput, *chosen: tables.Table
) -> list[DataFrame]:
    context = open_seeded_context(spark, data)
    cleaning.clean_tables(context, chosen)
    return [context.warehouse.read(table) for table in chosen]


def _run_setup(target: Context, source: Context) -> DataFrame:
    setup.set_up_warehouse(target)
    setup.import_tables(
        source.warehouse, target.warehouse, [tables.COMPANIES, tables.PRICES]
    )
    return setup.set_up_warehouse(target).rows
