"""Warehouse initialization: create tables or import them from an existing warehouse."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql.functions import count, lit

from tickerloom.operators.frames import union_all
from tickerloom.plans.constraints import validate_table
from tickerloom.plans.context import Context, JobResult
from tickerloom.runtime import run_concurrently
from tickerloom.warehouse.store import Transaction, TableReader, Warehouse
from tickerloom.warehouse.tables import COMPANIES, CORE_TABLES, PRICES, QUARTERLY, Table

# The annual tables are created by their first load, because their columns come from the templates.
FIXED_TABLES = (COMPANIES, QUARTERLY, PRICES)


def set_up_warehouse(context: Context) -> JobResult:
    """Create the fixed-schema tables if they do not exist and enforce their constraints.

    Existing rows are unchanged. Returns one row per table with its columns, primary key and row count.
    """
    with context.warehouse.change() as txn:
        enforce_fixed_rules(txn, FIXED_TABLES)

    snapshot = context.warehouse.snapshot()
    return JobResult(
        union_all(
            snapshot.read(table).agg(
                lit(table.namespace).alias("namespace"),
                lit(table.short_name).alias("table_name"),
                lit(",".join(snapshot.tables[table.name].table.columns)).alias(
                    "column_names"
                ),
                lit(",".join(table.key)).alias("key_columns"),
                count("*").alias("row_count"),
            )
            for table in FIXED_TABLES
        )
    )


def enforce_fixed_rules(txn: Transaction, tables: Sequence[Table]) -> None:
    """Enforce constraints on a subset of ``FIXED_TABLES``. Raises ``RuleViolationError`` if any row violates one."""
    run_concurrently(
        txn.spark, *[partial(validate_table, txn, table) for table in tables]
    )
    for table in tables:
        txn.enforce(table, table.rules)


def import_tables(
    source: TableReader, target: Warehouse, tables: Sequence[Table] = CORE_TABLES
) -> None:
    """Atomically copy the ``tables`` that exist in ``source`` to ``target`` unchanged, overwriting existing data.

    Any ``FIXED_TABLES`` among them must satisfy their constraints, which remain enforced after the import.
    """

    def copy_table(table: Table) -> None:
        source_df = source.read(table)
        txn.replace(table.with_columns(dict(source_df.dtypes)), source_df)

    source_tables = list(filter(source.exists, tables))
    with target.change() as txn:
        run_concurrently(
            target.spark, *[partial(copy_table, table) for table in source_tables]
        )
        enforce_fixed_rules(
            txn, [table for table in source_tables if table in FIXED_TABLES]
        )
