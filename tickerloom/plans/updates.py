"""The regular run on a stored warehouse: new companies, and the annual figures of those that have none."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickerloom.operators.frames import union_all, union_tagged
from tickerloom.operators.tickers import distinct_tickers, with_normalized_ticker
from tickerloom.plans import companies, ratios, statements
from tickerloom.plans.context import Context, JobResult
from tickerloom.plans.pending import LOADER_TARGETS
from tickerloom.runtime import run_concurrently
from tickerloom.warehouse.store import Snapshot
from tickerloom.warehouse.tables import COMPANIES, failed_tickers

# The jobs of each loader, in order. Loaders need only the company list and write tables of their own.
ANNUAL_LOADERS = {
    "balance": (statements.load_balance_sheets,),
    "income": (statements.load_income_statements,),
    "cash_flow": (
        statements.load_indirect_cash_flows,
        statements.load_direct_cash_flows,
    ),
    "ratio": (ratios.load_ratios,),
}


def update_fundamentals(context: Context) -> JobResult:
    """Update the company list and run the annual loads. Each job is all or nothing, so a rerun completes a stopped run.

    Returns, per loader and company, its number of rows and the ``outcome``: present before, loaded, no_data, or the
    rule for which it was refused whole.
    """

    def run(loader: str) -> None:
        for job in ANNUAL_LOADERS[loader]:
            job(context)

    before = context.warehouse.snapshot()
    companies.update_companies(context)
    run_concurrently(
        context.spark, *[partial(run, loader) for loader in ANNUAL_LOADERS]
    )
    after = context.warehouse.snapshot()

    evidence = union_tagged(
        "loader",
        {
            loader: _collect_outcome_sources(before, after, loader)
            for loader in ANNUAL_LOADERS
        },
    )
    account = evidence.groupBy("loader", "ticker").agg(
        expr(
            "IF(bool_or(source = 'before'), 'present', coalesce(min(problem), 'loaded')) AS outcome"
        ),
        expr("count_if(source = 'after') AS row_count"),
        expr("bool_or(source = 'companies') AS is_company"),
    )
    return JobResult(account.filter("is_company").drop("is_company"))


def _collect_outcome_sources(
    before: Snapshot, after: Snapshot, loader: str
) -> DataFrame:
    """Every mention of a ticker that bears on a loader's outcome, with its ``source``."""

    def stored(snapshot: Snapshot) -> DataFrame:
        return with_normalized_ticker(
            union_all(
                snapshot.read(table, ["ticker"]) for table in LOADER_TARGETS[loader]
            )
        )

    failures = [
        after.read(failed_tickers(job.__name__), ["ticker", "problem"])
        for job in ANNUAL_LOADERS[loader]
    ]
    sources = {
        "before": stored(before),
        "after": stored(after),
        "companies": distinct_tickers(after.read(COMPANIES)),
    }
    return union_tagged("source", {**sources, "failures": union_all(failures)})
