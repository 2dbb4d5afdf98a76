"""Backfill and incrementally update the price table.

Every job returns the full table with a status on each row. Inserts only append files, and upserts rewrite only the
affected partitions (days or older periods). The daily jobs read only unprocessed files and record each bar's source
response, so that an older response never overwrites a newer one. When the foreign key is enforced, bars whose ticker is
spelled differently in the companies table are rejected, reported and deferred to a later run.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickerloom.operators import quotes
from tickerloom.operators.merge import (
    KEPT,
    find_new_rows,
    keep_first,
    keep_last,
    upsert,
)
from tickerloom.operators.prices import BAR_KEY, BAR_VALUES, get_last_dates
from tickerloom.operators.responses import add_failure_reasons, validate_responses
from tickerloom.operators.tickers import filter_by_tickers
from tickerloom.plans import datasets
from tickerloom.plans.constraints import screened
from tickerloom.plans.context import Context, JobResult
from tickerloom.plans.ledger import PendingPriceInputs
from tickerloom.plans.pending import find_pending
from tickerloom.plans.quarantine import quarantine_rows, record_failed_tickers
from tickerloom.runtime import cached, run_concurrently, staged
from tickerloom.sources.feeds import QUOTE_RESPONSES
from tickerloom.warehouse.store import Transaction, Snapshot
from tickerloom.warehouse.tables import (
    FAILED_QUOTE_RESPONSES,
    PRICES,
    PRICES_WITH_LINEAGE,
    UNDATED_QUOTES,
    Table,
)


def backfill_prices(context: Context) -> JobResult:
    """Backfill companies that have no bars, using their latest usable response. ``added`` flags new rows."""
    in_range = col("date").between(
        context.settings.backfill_start, context.settings.run_date
    )
    with (
        context.warehouse.change() as change,
        find_pending(context, change, PRICES) as pending,
        screened(change, PRICES, pending.tickers) as (accepted, rejected),
    ):
        existing = change.read(PRICES)
        responses = quotes.filter_by_request(
            pending.context.landing.read(QUOTE_RESPONSES), quotes.BACKFILL
        )
        failed_responses = validate_responses(pending.only_theirs(responses)).filter(
            "problem IS NOT NULL"
        )
        latest_responses = filter_by_tickers(
            quotes.get_latest_backfill_responses(responses), accepted
        )
        with cached(
            quotes.deduplicate_daily_quotes(quotes.parse_quotes(latest_responses))
        ) as parsed:
            added, *_ = run_concurrently(
                context.spark,
                lambda: change.append(
                    PRICES, parsed.filter(in_range).select(*PRICES.columns)
                ),
                lambda: quarantine_rows(
                    change, UNDATED_QUOTES, quotes.filter_undated_quotes(parsed)
                ),
                lambda: quarantine_rows(
                    change, FAILED_QUOTE_RESPONSES, failed_responses
                ),
            )
        errors = add_failure_reasons(pending.without(added, rejected), responses)
        failed_count = record_failed_tickers(
            change, "backfill_prices", errors, rejected
        )
    return pending.result(
        _union_with_added_flag(existing, added), failed_tickers=failed_count
    )


def fill_price_holes(context: Context) -> JobResult:
    """Insert the first ingested quote for each company and date missing from the table. ``added`` flags new rows."""
    bars = quotes.parse_bars(context.landing.read(QUOTE_RESPONSES))
    first_quotes = keep_first(bars, BAR_KEY, quotes.INGEST_ORDER)
    with (
        context.warehouse.change() as change,
        priced_companies(context, change, "fill_price_holes") as companies,
    ):
        existing = change.read(PRICES)
        missing_bars = filter_by_tickers(
            find_new_rows(existing, first_quotes, BAR_KEY), companies
        )
        added = change.append(PRICES, missing_bars.select(*PRICES.columns))
    return JobResult(_union_with_added_flag(existing, added))


def catch_up_prices(context: Context) -> JobResult:
    """Upsert catch-up quotes from the table's latest date to the run date. ``action`` holds each row's merge outcome.

    This job reads the ``volume`` key of a quote and never writes ``low``; ``catch_up_each_ticker`` loads full bars.
    Nothing is written if the table is empty (the backfill handles that case) or already up to date.
    """
    run_date = context.settings.run_date
    with context.warehouse.change() as change:
        watermark = get_last_stored_date(change)
        if watermark is None or watermark >= run_date:
            return JobResult(change.read(PRICES).withColumn("action", lit(KEPT)))
        with priced_companies(context, change, "catch_up_prices") as companies:
            watermarks = companies.withColumn("last_date", lit(watermark))
            value_columns = [name for name in BAR_VALUES if name != "low"]
            return _run_catch_up(
                context,
                change,
                "catch_up_prices",
                watermarks,
                value_columns,
                quotes.CATCH_UP_VOLUME_KEY,
                watermark,
            )


def catch_up_each_ticker(context: Context) -> JobResult:
    """Upsert full bars from each ticker's own latest date, so that lagging tickers are not left with gaps."""
    with (
        context.warehouse.change() as change,
        staged(get_last_dates(change.read(PRICES))) as watermarks,
    ):
        if watermarks.filter(col("last_date") < context.settings.run_date).isEmpty():
            return JobResult(change.read(PRICES).withColumn("action", lit(KEPT)))
        return _run_catch_up(
            context,
            change,
            "catch_up_each_ticker",
            watermarks,
            BAR_VALUES,
            quotes.VOLUME_KEY,
        )


def apply_polls(context: Context) -> JobResult:
    """Upsert intraday polls: insert a full bar for a new date, and update only close and volume for an existing one.

    Polls may arrive out of order: open, high and low come from the earliest poll, and close and volume from the latest.
    ``polls`` counts the responses that this run applied to each row.
    """
    update_conditions = dict.fromkeys(
        ("open", "high", "low", "opened_by"), "new.opened_by < old.opened_by"
    )
    upsert_polls = partial(
        upsert,
        keys=BAR_KEY,
        version="ingest_seq",
        only_if={**update_conditions, "polls": "true"},
    )
    with (
        context.warehouse.change() as change,
        priced_companies(context, change, "apply_polls") as companies,
    ):
        inputs = PendingPriceInputs(change, context.landing, "apply_polls")
        polled_bars = quotes.parse_polled_bars(
            inputs.responses, complete_only=True
        ).select(inputs.waiting.columns)
        daily_bars = quotes.aggregate_polls(polled_bars.union(inputs.waiting))
        with staged(
            daily_bars.join(companies.withColumn("is_due", lit(True)), "ticker", "left")
        ) as incoming:
            bars = incoming.filter("is_due").drop("is_due")
            merged, updated_count, _ = run_concurrently(
                context.spark,
                lambda: change.merge(PRICES_WITH_LINEAGE, bars, upsert_polls),
                bars.select("ticker").distinct().count,
                lambda: inputs.close(
                    quotes.to_first_and_last_polls(incoming.filter("is_due IS NULL"))
                ),
            )
    return JobResult(
        merged.fillna({"polls": 0}),
        {"updated_tickers": updated_count, "new_files": len(inputs.files)},
    )


@contextmanager
def priced_companies(
    context: Context, change: Transaction, job: str
) -> Iterator[DataFrame]:
    """Yield the normalized company tickers that the price table accepts, recording the rest as failures of ``job``."""
    with screened(change, PRICES, datasets.get_company_tickers(context)) as (
        accepted,
        rejected,
    ):
        if change.rules(PRICES):
            record_failed_tickers(change, job, rejected)
        yield accepted


def upsert_bars(change: Transaction, table: Table, bars: DataFrame) -> DataFrame:
    """Upsert one bar per key unless the stored one has a greater ``ingest_seq``. Returns the table with ``action``."""
    with staged(bars) as batch:
        return change.merge(
            table, batch, partial(upsert, keys=BAR_KEY, version="ingest_seq")
        )


def get_last_stored_date(snapshot: Snapshot) -> date | None:
    """Return the latest date in the price table, reading only its last partition."""
    last_partition = sorted(snapshot.partitions(PRICES))[-1:]
    return (
        snapshot.read_partitions(PRICES, last_partition).agg(F.max("date")).first()[0]
    )


def _run_catch_up(
    context: Context,
    change: Transaction,
    job: str,
    watermarks: DataFrame,
    value_columns: Sequence[str],
    volume_key: str,
    min_date: date = date.min,
) -> JobResult:
    """Upsert the latest catch-up quote per day, from each ticker's ``last_date`` in ``watermarks`` to the run date.

    Bars after the run date are deferred, as are bars for tickers that are up to date or have no watermark. Bars before
    ``min_date`` are dropped.
    """
    inputs = PendingPriceInputs(change, context.landing, job)
    run_date = context.settings.run_date
    parsed = quotes.parse_bars(
        quotes.filter_by_request(inputs.responses, quotes.CATCH_UP), volume_key
    )
    incoming = (
        parsed.select(inputs.waiting.columns)
        .union(inputs.waiting)
        .filter(f"date >= DATE '{min_date}'")
    )
    latest = keep_last(incoming, BAR_KEY, quotes.INGEST_ORDER).join(
        watermarks, "ticker", "left"
    )
    is_due = ((col("last_date") < run_date) & (col("date") <= run_date)).eqNullSafe(
        True
    )
    with staged(latest.filter("date >= last_date OR last_date IS NULL")) as bars:
        updates = bars.filter(is_due).select(
            *BAR_KEY,
            *value_columns,
            "ingest_seq",
            lit(None).cast("long").alias("opened_by"),
        )
        merged, _ = run_concurrently(
            context.spark,
            lambda: change.merge(
                PRICES_WITH_LINEAGE,
                updates,
                partial(upsert, keys=BAR_KEY, version="ingest_seq"),
            ),
            lambda: inputs.close(bars.filter(~is_due)),
        )
    return JobResult(merged.fillna({"action": KEPT}), {"new_files": len(inputs.files)})


def _union_with_added_flag(existing: DataFrame, added: DataFrame) -> DataFrame:
    return existing.withColumn("added", lit(False)).unionByName(
        added.withColumn("added", lit(True))
    )
