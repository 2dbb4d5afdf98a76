"""Jobs that archive raw documents: quarterly income statements and each ticker's latest price document."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tickerloom.functions.numbers import within
from tickerloom.operators import quarterly, quotes
from tickerloom.operators.checks import VALID_QUARTERS
from tickerloom.operators.merge import KEPT, keep_last, upsert
from tickerloom.operators.responses import deduplicate_usable_responses, usable
from tickerloom.plans.constraints import screened
from tickerloom.plans.context import Context, JobResult
from tickerloom.plans.ledger import ResponseBacklog
from tickerloom.plans.pending import find_pending
from tickerloom.plans.quarantine import quarantine_responses, record_failed_tickers
from tickerloom.runtime import run_concurrently, staged
from tickerloom.sources import feeds
from tickerloom.warehouse.store import Transaction, TableReader
from tickerloom.warehouse.tables import (
    FAILED_STATEMENT_RESPONSES,
    PRICE_DOCUMENTS,
    QUARTERLY,
    Table,
)

MOST_BATCHES = 256


def archive_quarters(context: Context) -> JobResult:
    """Archive quarterly responses for companies not yet archived, atomically per company. Returns the archive.

    These companies have no existing rows, so the upsert reduces to an append and no stored document is rewritten.
    """
    with (
        context.warehouse.change() as txn,
        find_pending(context, txn, QUARTERLY) as pending,
    ):
        responses = pending.context.landing.read(feeds.STATEMENT_RESPONSES)
        with (
            staged(
                quarterly.validate_quarters(
                    responses, pending.tickers, context.settings.quarterly_years
                )
            ) as validated,
            screened(txn, QUARTERLY, quarterly.get_accepted_quarters(validated)) as (
                accepted,
                rejected,
            ),
        ):
            txn.append(QUARTERLY, accepted)
            failed_count = record_failed_tickers(
                txn,
                "archive_quarters",
                quarterly.get_rejected_tickers(validated),
                rejected,
            )
    return pending.result(
        context.warehouse.read(QUARTERLY), failed_tickers=failed_count
    )


def merge_refetched_quarters(
    context: Context, responses: DataFrame | None = None
) -> JobResult:
    """Upsert usable quarterly ``responses`` (default: all landed responses) into the archive, updating the load time.

    Responses for out-of-range periods are quarantined, and tickers that violate the archive's constraints are recorded
    as failed. Returns the archive with each row's merge ``action``.
    """
    responses = (
        context.landing.read(feeds.STATEMENT_RESPONSES)
        if responses is None
        else responses
    )
    quarterly_responses = quarterly.filter_quarterly_responses(responses)
    in_range = coalesce(
        within("year", context.settings.years) & within("quarter", VALID_QUARTERS),
        lit(False),
    )
    latest = quarterly.to_archive_rows(
        keep_last(usable(quarterly_responses.filter(in_range)), QUARTERLY.key)
    )
    out_of_range = usable(quarterly_responses.filter(~in_range)).withColumn(
        "problem", lit("period_out_of_range")
    )
    with (
        context.warehouse.change() as txn,
        staged(latest) as batch,
        screened(txn, QUARTERLY, batch) as (accepted, rejected),
    ):
        merged, *_ = run_concurrently(
            context.spark,
            lambda: txn.merge(QUARTERLY, accepted, partial(upsert, keys=QUARTERLY.key)),
            lambda: quarantine_responses(txn, FAILED_STATEMENT_RESPONSES, out_of_range),
            lambda: record_failed_tickers(txn, "merge_refetched_quarters", rejected),
        )
    return JobResult(merged.fillna({"action": KEPT}))


def merge_price_documents(
    context: Context, responses: DataFrame | None = None
) -> JobResult:
    """Merge backfill ``responses`` (default: all landed responses) into the table of latest price documents per ticker.

    Each ticker retains the load time of its first document. Processed responses are tracked, so batches may overlap, be
    replayed or arrive out of order. Returns the table.
    """
    responses = (
        context.landing.scan(feeds.QUOTE_RESPONSES) if responses is None else responses
    )
    with context.warehouse.change() as txn:
        backfills = quotes.filter_by_request(responses, quotes.BACKFILL)
        backlog = ResponseBacklog(txn, "merge_price_documents", backfills)
        versions = quotes.aggregate_document_versions(
            deduplicate_usable_responses(backlog.select(backfills))
        )
        run_concurrently(
            context.spark,
            lambda: append_versions(txn, PRICE_DOCUMENTS, versions),
            backlog.mark_applied,
        )
    return JobResult(
        read_price_documents(context.warehouse), {"new_responses": backlog.count}
    )


def read_price_documents(reader: TableReader) -> DataFrame:
    """Return one row per ticker with its latest price document, first load time and version count."""
    return PRICE_DOCUMENTS.combined(reader.read(PRICE_DOCUMENTS))


def append_versions(txn: Transaction, table: Table, rows: DataFrame) -> None:
    """Append a batch to a merge-on-read table, so that the write cost depends only on the batch size.

    Once the table exceeds ``MOST_BATCHES`` batches, it is compacted to drop superseded versions.
    """
    txn.append(table, rows)
    if len(txn.tables[table.name].folders) > MOST_BATCHES:
        txn.replace(table, table.combined(txn.read(table)))
