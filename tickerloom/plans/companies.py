"""Jobs that maintain the companies table by upserting listed companies and deleting delisted ones."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickerloom.operators.frames import lookup_join, union_all
from tickerloom.operators.merge import upsert
from tickerloom.operators.tickers import (
    MAX_BROADCAST_TICKERS,
    find_delisted_companies,
    filter_eligible_listing,
)
from tickerloom.plans import datasets
from tickerloom.plans.context import Context, JobResult
from tickerloom.plans.quarantine import quarantine_rows
from tickerloom.runtime import run_concurrently, staged
from tickerloom.sources import feeds
from tickerloom.warehouse.store import Transaction, Snapshot
from tickerloom.warehouse.tables import COMPANIES, CORE_TABLES, REJECTED_LISTING, Table


def update_companies(context: Context) -> JobResult:
    """Upsert non-financial companies listed on the main exchanges into the companies table. No rows are deleted.

    Listing rows that exceed a length limit are quarantined. Returns the full table with each row's merge ``action``.
    """
    listing = context.landing.read(feeds.LISTING)
    eligible = filter_eligible_listing(
        listing,
        datasets.get_listed_tickers(context),
        context.settings.excluded_company_types,
    )
    incoming = eligible.filter("problem IS NULL").select(*COMPANIES.columns)
    with context.warehouse.change() as txn:
        merged, quarantined_count = run_concurrently(
            context.spark,
            lambda: txn.replace(
                COMPANIES, upsert(txn.read(COMPANIES), incoming, COMPANIES.key)
            ),
            lambda: quarantine_rows(
                txn, REJECTED_LISTING, eligible.filter("problem IS NOT NULL")
            ),
        )
    return JobResult(merged, {"quarantined_rows": quarantined_count})


def remove_delisted(context: Context) -> JobResult:
    """Delete companies delisted from the main exchanges, along with their facts and documents, in one transaction.

    Only partitions containing a delisted company are rewritten. The ``ops`` tables are logs and are left unchanged.
    Returns the row counts before and after deletion for each core table and ticker.
    """
    with context.warehouse.change() as txn:
        before = context.warehouse.snapshot()
        with staged(
            find_delisted_companies(
                before.read(COMPANIES), datasets.get_listed_tickers(context)
            )
        ) as delisted:
            count = delisted.count()
            fact_tables = filter(_is_fact_table, before.all_tables()) if count else []
            run_concurrently(
                context.spark,
                *[
                    partial(_delete_tickers, txn, table, delisted, count)
                    for table in fact_tables
                ],
            )

    ticker_rows = _collect_table_tickers(before, "before").unionByName(
        _collect_table_tickers(context.warehouse.snapshot(), "after")
    )
    audit_counts = ticker_rows.groupBy("table_name", "ticker").agg(
        expr("count_if(moment = 'before') AS rows_before"),
        expr("count_if(moment = 'after') AS rows_after"),
    )
    return JobResult(audit_counts, {"removed_companies": count})


def _is_fact_table(table: Table) -> bool:
    return "ticker" in table.columns and table.namespace != "ops"


def _delete_tickers(
    change: Transaction, table: Table, tickers: DataFrame, count: int
) -> None:
    """Delete all rows for ``tickers``. The join handles skew, as one ticker or null may dominate an uncleaned table."""

    def join_tickers(df: DataFrame, how: str) -> DataFrame:
        salt_columns = ["row_seq"] if "row_seq" in df.columns else table.key
        return lookup_join(
            df,
            tickers,
            "ticker",
            how,
            salt_columns,
            is_small=count <= MAX_BROADCAST_TICKERS,
        )

    change.merge(
        table,
        join_tickers(change.read(table), "left_semi"),
        lambda existing, _: join_tickers(existing, "left_anti"),
    )


def _collect_table_tickers(snapshot: Snapshot, phase: str) -> DataFrame:
    return union_all(
        snapshot.read(table, ["ticker"]).selectExpr(
            f"{table.label!r} AS table_name", "ticker", f"{phase!r} AS moment"
        )
        for table in CORE_TABLES
    ).filter("ticker IS NOT NULL")
