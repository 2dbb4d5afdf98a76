"""Full warehouse rebuild from the landed feeds."""

import json
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickerloom.operators.frames import union_tagged
from tickerloom.plans import (
    archives,
    cleaning,
    companies,
    constraints,
    prices,
    setup,
    updates,
)
from tickerloom.plans.context import Context, JobResult
from tickerloom.runtime import run_concurrently
from tickerloom.warehouse.store import Snapshot
from tickerloom.warehouse.tables import CORE_TABLES, Table

log = logging.getLogger(__name__)

Job = Callable[[Context], JobResult]

_SETUP_JOBS = (setup.set_up_warehouse, companies.update_companies)
# Each loader chain depends only on the company list and writes its own tables, so the chains can run concurrently.
_LOADER_CHAINS = (
    *updates.ANNUAL_LOADERS.values(),
    (archives.archive_quarters,),
    (prices.backfill_prices, prices.catch_up_prices, prices.apply_polls),
)
_FINALIZATION_JOBS = (cleaning.clean_warehouse, constraints.apply_constraints)


def rebuild_warehouse(context: Context) -> JobResult:
    """Run the setup, load and finalization jobs, then validate all tables and return their summary.

    Completion markers are stored per job and run date, so an interrupted run resumes after the completed jobs.
    """
    counts = _run_in_order(context, _SETUP_JOBS)
    for chain_counts in run_concurrently(
        context.spark,
        *[partial(_run_in_order, context, chain) for chain in _LOADER_CHAINS],
    ):
        counts |= chain_counts
    counts |= _run_in_order(context, _FINALIZATION_JOBS)
    constraints.validate_warehouse(context)
    return JobResult(summarize_tables(context.warehouse.snapshot()), counts)


def _run_in_order(context: Context, jobs: Sequence[Job]) -> dict[str, float | None]:
    run_date = context.settings.run_date.isoformat()
    counts = {}
    for job in jobs:
        job_name = job.__name__
        marker_path = f"_finished/{run_date}/{job_name}"
        if context.warehouse.root.exists(marker_path):
            log.info("%s has already finished for %s", job_name, run_date)
            continue
        result = job(context)
        context.warehouse.root.write_new_text(marker_path, json.dumps(result.counts))
        log.info("%s finished: %s", job_name, result.counts)
        counts |= {
            f"{job_name}.{metric}": count for metric, count in result.counts.items()
        }
    return counts


def summarize_tables(snapshot: Snapshot) -> DataFrame:
    """Return the row count, distinct ticker count and year range of each core table."""

    def summarize_table(table: Table) -> DataFrame:
        year_expr = (
            "year"
            if "year" in table.key
            else "year(date)" if "date" in table.key else "CAST(NULL AS int)"
        )
        return snapshot.read(table).agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT ticker) AS tickers"),
            expr(f"CAST(min({year_expr}) AS int) AS first_year"),
            expr(f"CAST(max({year_expr}) AS int) AS last_year"),
        )

    return union_tagged(
        "table_name", {table.label: summarize_table(table) for table in CORE_TABLES}
    )
