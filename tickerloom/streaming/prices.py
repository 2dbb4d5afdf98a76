"""Streaming jobs that maintain the price table, the latest-quote board and the yearly closes."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, year

from tickerloom.operators import prices, quotes
from tickerloom.operators.frames import union_all
from tickerloom.operators.merge import KEPT, find_new_rows, keep_last, upsert
from tickerloom.operators.prices import BAR_KEY, BAR_VALUES
from tickerloom.operators.responses import validate_responses
from tickerloom.operators.tickers import filter_by_tickers
from tickerloom.plans.context import Context
from tickerloom.plans.prices import upsert_bars, priced_companies
from tickerloom.plans.quarantine import quarantine_responses
from tickerloom.runtime import cached, run_concurrently, staged
from tickerloom.sources.feeds import PRICE_FEED, QUOTE_RESPONSES
from tickerloom.streaming.runner import StreamJob
from tickerloom.warehouse.tables import (
    PRICE_PARTITION_EXPR,
    FAILED_QUOTE_RESPONSES,
    PRICES_WITH_LINEAGE,
    Table,
)

# The latest poll for each of a ticker's two most recent polled dates. Older polls can never appear on the quote board.
_POLL_COLUMNS = {
    "ticker": "string",
    "date": "date",
    "close": "double",
    "volume": "bigint",
    "ingest_seq": "bigint",
}
LATEST_POLLS = Table(
    "live.newest_polls",
    "newest_polls",
    {**_POLL_COLUMNS, "position": "int"},
    key=("ticker", "position"),
)

# Retain the full history: if a correction nulls a year's last close, the yearly close falls back to the previous day.
DAILY_CLOSES = Table(
    "live.daily_closes",
    "daily_closes",
    {"ticker": "string", "date": "date", "close": "double", "ingest_seq": "bigint"},
    key=BAR_KEY,
    partition_by=PRICE_PARTITION_EXPR,
)
YEARLY_CLOSES = Table(
    "live.yearly_closes",
    "yearly_closes",
    {"ticker": "string", "year": "int", "date": "date", "close": "double"},
    key=("ticker", "year"),
    partition_by="year",
)


def merge_quotes(context: Context, responses: DataFrame) -> None:
    """Upsert a batch's bars for tracked companies into the price table and quarantine failed responses."""
    with (
        context.warehouse.change() as txn,
        cached(validate_responses(responses)) as validated,
        priced_companies(context, txn, "price_upsert") as companies,
    ):
        dated_quotes = quotes.filter_dated_quotes(
            quotes.parse_quotes(validated.filter("problem IS NULL"))
        )
        deduped = keep_last(dated_quotes, BAR_KEY, quotes.INGEST_ORDER).withColumn(
            "opened_by", lit(None).cast("long")
        )
        latest_bars = deduped.select(*PRICES_WITH_LINEAGE.columns)
        run_concurrently(
            context.spark,
            lambda: upsert_bars(
                txn, PRICES_WITH_LINEAGE, filter_by_tickers(latest_bars, companies)
            ),
            lambda: quarantine_responses(txn, FAILED_QUOTE_RESPONSES, validated),
        )


def read_prices(context: Context) -> DataFrame:
    """Return the price table with the ``ingest_seq`` of each bar's source response."""
    return context.warehouse.read(
        PRICES_WITH_LINEAGE, [*BAR_KEY, *BAR_VALUES, "ingest_seq"]
    )


def update_board(context: Context, responses: DataFrame) -> None:
    """Merge a batch's same-day polls with the stored polls, keeping the latest for each ticker's two most recent dates."""
    polls = (
        quotes.parse_polled_bars(responses)
        .filter("close IS NOT NULL")
        .select(*_POLL_COLUMNS)
    )
    with context.warehouse.change() as txn:
        latest_per_day = keep_last(
            polls.unionByName(txn.read(LATEST_POLLS, list(_POLL_COLUMNS))), BAR_KEY
        )
        txn.replace(LATEST_POLLS, prices.get_latest_bars(latest_per_day, count=2))


def read_board(context: Context) -> DataFrame:
    """Return one row per polled ticker with its latest close and volume and the previous polled date's close."""
    latest = [
        expr(f"max({name}) FILTER (WHERE position = 1) AS {name}")
        for name in ("date", "close", "volume")
    ]
    previous = [
        expr(f"max({name}) FILTER (WHERE position = 2) AS previous_{name}")
        for name in ("date", "close")
    ]
    return (
        context.warehouse.read(LATEST_POLLS).groupBy("ticker").agg(*latest, *previous)
    )


def update_yearly_closes(context: Context, feed: DataFrame) -> None:
    """Upsert a batch of bars and corrections into the daily closes and recompute the affected yearly closes.

    Daily history is read only for tickers whose yearly close was corrected to null in this batch.
    """
    settings = context.settings
    closes = prices.build_daily_bars(
        feed, settings.history_start, settings.run_date
    ).select(*DAILY_CLOSES.columns)
    with context.warehouse.change() as txn:
        merged = upsert_bars(txn, DAILY_CLOSES, closes)
        changed = merged.filter(col("action") != KEPT).select(
            *BAR_KEY, "close", year("date").alias("year")
        )
        existing = (
            txn.read(YEARLY_CLOSES)
            .dropna()
            .join(changed, list(YEARLY_CLOSES.key), "left_semi")
        )
        candidates = [changed, find_new_rows(changed, existing, BAR_KEY)]
        retracted = existing.join(
            changed.filter("close IS NULL"), list(BAR_KEY), "left_semi"
        )
        if years := txn.partitions_touched(YEARLY_CLOSES, retracted):
            history = txn.read(DAILY_CLOSES).filter(
                col("date") >= date(int(min(years)), 1, 1)
            )
            candidates.append(
                history.withColumn("year", year("date")).join(
                    retracted, ["ticker", "year"], "left_semi"
                )
            )
        with staged(prices.get_last_closes_by_year(union_all(candidates))) as updates:
            txn.merge(YEARLY_CLOSES, updates, partial(upsert, keys=YEARLY_CLOSES.key))


def read_yearly_closes(context: Context) -> DataFrame:
    """Return the last close per ticker and year, with a flag for whether the year is complete."""
    return prices.mark_finished_years(context.warehouse.read(YEARLY_CLOSES))


PRICE_UPSERT = StreamJob("price_upsert", QUOTE_RESPONSES, merge_quotes, read_prices)
LATEST_QUOTE = StreamJob("latest_quote", QUOTE_RESPONSES, update_board, read_board)
YEAR_END_CLOSE = StreamJob(
    "year_end_close", PRICE_FEED, update_yearly_closes, read_yearly_closes
)
