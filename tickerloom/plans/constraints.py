"""Constraint validation and enforcement for warehouse tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, lit

from tickerloom.functions.numbers import parse_year
from tickerloom.operators.checks import (
    find_violating_tickers,
    require_rules,
    find_rule_violations,
)
from tickerloom.operators.frames import empty_frame, union_tagged
from tickerloom.operators.merge import find_new_rows
from tickerloom.plans import datasets
from tickerloom.plans.context import Context, JobResult
from tickerloom.runtime import run_concurrently, staged
from tickerloom.warehouse.store import Snapshot
from tickerloom.warehouse.tables import (
    ANNUAL_RULES,
    ANNUAL_TABLES,
    COMPANIES,
    CORE_TABLES,
    RULE_VIOLATIONS,
    Table,
)


class ScreeningResult(NamedTuple):
    """Rows that pass a table's constraints, and the ``ticker``, ``problem`` and ``error`` of each rejection."""

    accepted: DataFrame
    refused: DataFrame


def apply_constraints(context: Context) -> JobResult:
    """Check the cleaned annual tables' unique key, foreign key and year constraints, and enforce them only if all pass.

    Once they are enforced, the warehouse rejects any transaction that violates one. Violations are written to
    ``ops.rule_violations``; table data is not modified. Returns one row per table and rule.
    """
    with context.warehouse.change() as txn:
        annual_keys = datasets.get_annual_keys(txn).withColumn(
            "year", parse_year("year")
        )
        invalid_rows = find_rule_violations(
            annual_keys,
            ["table_name", "ticker", "year"],
            txn.read(COMPANIES),
            context.settings.years,
        )
        violations = txn.replace(RULE_VIOLATIONS, invalid_rows.hint("rebalance"))
        violation_count = violations.count()
        if violation_count == 0:
            for table in ANNUAL_TABLES:
                txn.enforce(table, ANNUAL_RULES)

    row_counts = {
        table.label: txn.read(table, table.key).agg(count("*").alias("rows_checked"))
        for table in ANNUAL_TABLES
    }
    counts_by_rule = violations.groupBy("table_name", "rule").agg(
        count("*").alias("violations")
    )
    report = (
        union_tagged("table_name", row_counts)
        .withColumn("rule", explode(lit(list(ANNUAL_RULES))))
        .join(counts_by_rule, ["table_name", "rule"], "left")
        .fillna({"violations": 0})
        .withColumn("enforced", lit(violation_count == 0))
    )
    return JobResult(report, {"violations": violation_count})


@contextmanager
def screened(
    snapshot: Snapshot, table: Table, rows: DataFrame
) -> Iterator[ScreeningResult]:
    """Reject all ``rows`` of any ticker that violates an enforced constraint, so that it cannot fail the whole batch.

    The input must have one row per key. If no constraints are enforced, all rows are accepted and nothing is staged.
    """
    if not (rules := snapshot.rules(table)):
        yield ScreeningResult(
            rows,
            empty_frame(
                snapshot.spark, dict.fromkeys(("ticker", "problem", "error"), "string")
            ),
        )
        return
    with (
        staged(rows) as incoming,
        staged(
            find_violating_tickers(
                incoming, rules, snapshot.read(COMPANIES), snapshot.settings.years
            )
        ) as rejected,
    ):
        yield ScreeningResult(
            (
                incoming
                if rejected.isEmpty()
                else find_new_rows(rejected, incoming, ["ticker"])
            ),
            rejected,
        )


def validate_table(snapshot: Snapshot, table: Table) -> None:
    """Raise ``RuleViolationError`` if a table violates a constraint. Skips enforced ones, which every write checks."""
    if snapshot.exists(table) and (
        rules := [rule for rule in table.rules if rule not in snapshot.rules(table)]
    ):
        companies = snapshot.read(COMPANIES)
        years = snapshot.settings.years
        require_rules(
            table.name, snapshot.read(table), table.key, rules, companies, years
        )


def validate_warehouse(context: Context) -> None:
    """Raise ``RuleViolationError`` if any core table has duplicate keys, unknown companies or out-of-range periods."""
    snapshot = context.warehouse.snapshot()
    run_concurrently(
        context.spark,
        *[partial(validate_table, snapshot, table) for table in CORE_TABLES],
    )
