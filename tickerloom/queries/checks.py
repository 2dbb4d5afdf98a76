"""Data integrity checks for the stored tables and for the feeds before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.operators import checks
from tickerloom.operators.frames import union_all, union_tagged
from tickerloom.operators.quarterly import filter_quarterly_responses
from tickerloom.operators.tickers import LISTING_LENGTH_LIMITS
from tickerloom.plans import datasets, quarantine
from tickerloom.queries.data import DataInput, open_seeded_context
from tickerloom.sources.feeds import (
    LISTING,
    PRICE_FEED,
    QUOTE_RESPONSES,
    STATEMENT_RESPONSES,
)
from tickerloom.warehouse.tables import COMPANIES, QUARTERLY


def check_primary_key(spark: SparkSession, data: DataInput) -> DataFrame:
    """Find null and duplicate keys in the annual tables and the price feed, without normalizing them."""
    context = open_seeded_context(spark, data)
    annual_keys_df = datasets.get_annual_keys(context.warehouse).selectExpr(
        "table_name", "ticker", "year AS period"
    )
    bar_keys_df = context.landing.scan(PRICE_FEED).selectExpr(
        f"{PRICE_FEED.name!r} AS table_name", "ticker", "CAST(time AS date) AS period"
    )
    violation_dfs = [
        checks.find_invalid_keys(df, df.columns) for df in (annual_keys_df, bar_keys_df)
    ]
    return union_all(
        df.withColumn("period", col("period").cast("string")) for df in violation_dfs
    )


def check_foreign_key(spark: SparkSession, data: DataInput) -> DataFrame:
    """Find orphan tickers in the annual tables and feeds, flagging those that match a company once normalized."""
    context = open_seeded_context(spark, data)
    feeds = (STATEMENT_RESPONSES, QUOTE_RESPONSES, PRICE_FEED)
    landed_df = union_tagged(
        "table_name",
        {feed.name: context.landing.scan(feed).select("ticker") for feed in feeds},
    )
    stored_df = datasets.get_annual_keys(context.warehouse).select(
        "table_name", "ticker"
    )
    return checks.find_orphans(
        stored_df.unionByName(landed_df), context.warehouse.read(COMPANIES)
    )


def check_ranges(spark: SparkSession, data: DataInput) -> DataFrame:
    """Find stored rows and quarterly responses whose year or quarter is unparseable or out of range."""
    context = open_seeded_context(spark, data)
    stored_df = datasets.get_annual_keys(context.warehouse).withColumnRenamed(
        "row_seq", "row_id"
    )
    landed_df = filter_quarterly_responses(
        context.landing.scan(STATEMENT_RESPONSES)
    ).selectExpr(
        f"{QUARTERLY.label!r} AS table_name",
        "ingest_seq AS row_id",
        "ticker",
        "year",
        "quarter",
    )
    years = context.settings.years
    violation_dfs = [
        checks.find_out_of_range_periods(stored_df, years),
        checks.find_out_of_range_periods(landed_df, years).distinct(),
    ]
    return union_all(violation_dfs).select(
        "table_name", "row_id", "rule", "ticker", "found"
    )


def check_required_and_length(spark: SparkSession, data: DataInput) -> DataFrame:
    """Find feed values that violate the warehouse's required-column or length constraints."""
    landing = open_seeded_context(spark, data).landing
    ticker_limit = {"ticker": LISTING_LENGTH_LIMITS["symbol"]}
    quarterly_df = filter_quarterly_responses(landing.scan(STATEMENT_RESPONSES))
    return union_tagged(
        "table_name",
        {
            LISTING.name: checks.find_invalid_values(
                landing.scan(LISTING), ["symbol"], LISTING_LENGTH_LIMITS
            ),
            STATEMENT_RESPONSES.name: checks.find_invalid_values(
                quarterly_df, QUARTERLY.key, ticker_limit
            ),
            PRICE_FEED.name: checks.find_invalid_values(
                landing.scan(PRICE_FEED), ["ticker", "time"], ticker_limit
            ),
        },
    )


def load_failures(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run the quarantine job and return each unusable response's failure reason and whether a retry succeeded."""
    return quarantine.quarantine_failed_responses(open_seeded_context(spark, data)).rows
