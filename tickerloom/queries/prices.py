"""Daily price queries over landed quotes, the stored history and the secondary price source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format

from tickerloom.functions.dates import EXPORT_DATE_FORMAT
from tickerloom.operators import indicators, price_quality, prices, quotes
from tickerloom.operators.prices import BAR_KEY, BAR_VALUES
from tickerloom.plans import archives, datasets, quarantine
from tickerloom.plans import prices as jobs
from tickerloom.queries.data import (
    PREVIOUS_LOAD,
    DataInput,
    open_seeded_context,
    split_by_fetch_date,
)
from tickerloom.sources.feeds import PRICE_FEED, QUOTE_RESPONSES
from tickerloom.warehouse.tables import COMPANIES, PRICES


def flatten_quotes(spark: SparkSession, data: DataInput) -> DataFrame:
    """Flatten landed quotes into typed bars, quarantining those without a valid date."""
    return quarantine.screen_quotes(open_seeded_context(spark, data)).rows


def quote_lookup(
    spark: SparkSession, data: DataInput, day: date = date(2024, 12, 5)
) -> DataFrame:
    """Return the raw price fields for ``day`` from the landed documents."""
    return quotes.get_raw_quotes_for_day(
        open_seeded_context(spark, data).landing.scan(QUOTE_RESPONSES), day
    )


def preview_quotes(spark: SparkSession, data: DataInput, count: int = 5) -> DataFrame:
    """Return the first quotes in each ticker's history document, with volume and date formatted for display."""
    return quotes.preview(
        quotes.get_latest_backfill_responses(
            open_seeded_context(spark, data).landing.read(QUOTE_RESPONSES)
        ),
        count,
    )


def latest_prices(spark: SparkSession, data: DataInput, count: int = 2000) -> DataFrame:
    """Return each company's latest stored opening prices; ``position`` 1 is the most recent."""
    prices_df = open_seeded_context(spark, data).warehouse.read(PRICES)
    return prices.get_latest_bars(prices_df, count).select(
        "ticker", "position", "date", "open"
    )


def price_indicators(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compute moving averages, relative strength and the 52-week range for each stored trading day."""
    return indicators.with_indicators(
        open_seeded_context(spark, data).warehouse.read(PRICES)
    )


def price_history(
    spark: SparkSession,
    data: DataInput,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return one bar per ticker and day from the price feed, by default from the history start to the run date."""
    context = open_seeded_context(spark, data)
    feed_df = context.landing.read(PRICE_FEED)
    settings = context.settings
    bars_df = prices.build_daily_bars(
        feed_df, start or settings.history_start, end or settings.run_date
    )
    return bars_df.select(
        *BAR_KEY,
        *BAR_VALUES,
        date_format("date", EXPORT_DATE_FORMAT).alias("date_text")
    )


def year_end_close(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return each ticker's last close per year, excluding its latest year."""
    return prices.get_year_end_closes(
        datasets.price_history(open_seeded_context(spark, data))
    )


def monthly_bars(spark: SparkSession, data: DataInput) -> DataFrame:
    """Resample the price feed to monthly bars, with the month-on-month change."""
    return prices.monthly_bars(datasets.price_history(open_seeded_context(spark, data)))


def approx_active_tickers(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return the approximate distinct count of traded tickers per month and year in the raw price feed."""
    context = open_seeded_context(spark, data)
    settings = context.settings
    return prices.active_tickers(
        context.landing.read(PRICE_FEED), settings.history_start, settings.run_date
    )


def suspect_bars(spark: SparkSession, data: DataInput) -> DataFrame:
    """Find internally inconsistent bars in the price feed, returning one row per violation."""
    return price_quality.suspect_bars(
        datasets.price_history(open_seeded_context(spark, data))
    )


def price_gaps(spark: SparkSession, data: DataInput) -> DataFrame:
    """Find trading-day gaps in the stored history, with the secondary source's bar count for each gap."""
    context = open_seeded_context(spark, data)
    return price_quality.find_price_gaps(
        context.warehouse.read(PRICES), datasets.price_history(context)
    )


def price_source_reconciliation(spark: SparkSession, data: DataInput) -> DataFrame:
    """Reconcile stored closing prices with the secondary source, per ticker and year."""
    context = open_seeded_context(spark, data)
    return price_quality.reconcile_sources(
        context.warehouse.read(PRICES), datasets.price_history(context)
    )


def price_high_water_mark(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return the high-water mark for incremental price loads and each company's lag behind it."""
    context = open_seeded_context(spark, data)
    warehouse = context.warehouse
    return prices.get_high_water_marks(
        warehouse.read(COMPANIES), warehouse.read(PRICES), context.settings.run_date
    )


def price_backfill(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run a backfill for companies without prices and return the price table with new rows flagged."""
    return jobs.backfill_prices(open_seeded_context(spark, data)).rows.select(
        *BAR_KEY, *BAR_VALUES, "added"
    )


def insert_ignore_prices(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run an insert of missing bars from all landed quotes and return the price table with new rows flagged."""
    return jobs.fill_price_holes(open_seeded_context(spark, data)).rows.select(
        *BAR_KEY, *BAR_VALUES, "added"
    )


def price_catch_up(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run an incremental load from the table's latest date and return the price table with each row's action."""
    return jobs.catch_up_prices(open_seeded_context(spark, data)).rows.select(
        *BAR_KEY, *BAR_VALUES, "action"
    )


def price_catch_up_per_ticker(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run an incremental load from each ticker's latest date and return the price table with each row's action."""
    return jobs.catch_up_each_ticker(open_seeded_context(spark, data)).rows.select(
        *BAR_KEY, *BAR_VALUES, "action"
    )


def price_update_today(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run an update from the intraday polls and return the price table with each row's poll count."""
    return jobs.apply_polls(open_seeded_context(spark, data)).rows.select(
        *BAR_KEY, *BAR_VALUES, "polls"
    )


def upsert_payload_keep_ts(
    spark: SparkSession, data: DataInput, previous_load: date = PREVIOUS_LOAD
) -> DataFrame:
    """Dry-run a two-batch upsert and return each ticker's latest history document with the original insert time."""
    context = open_seeded_context(spark, data)
    initial_df, incremental_df = split_by_fetch_date(
        context.landing.scan(QUOTE_RESPONSES), previous_load
    )
    archives.merge_price_documents(context, initial_df)
    return archives.merge_price_documents(context, incremental_df).rows.select(
        "ticker", "data", "inserted_at", "versions"
    )
