"""Dry runs of the streaming jobs on a replay of the landed feed. Each returns the state after the last micro-batch."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.queries.data import DataInput, open_seeded_context
from tickerloom.streaming import health, prices, statements
from tickerloom.streaming.runner import StreamJob, replay_feed

DEFAULT_BATCHES = 3


def stream_price_upsert(
    spark: SparkSession, data: DataInput, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return the price table after upserting all quote responses, with each bar's source response."""
    return _run_stream_job(spark, data, prices.PRICE_UPSERT, batches)


def stream_latest_quote(
    spark: SparkSession, data: DataInput, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return each ticker's latest polled quote and its quote from the previous polled day."""
    return _run_stream_job(spark, data, prices.LATEST_QUOTE, batches)


def stream_year_end_close(
    spark: SparkSession, data: DataInput, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return each ticker's last close per year after corrections, and whether the year is complete."""
    return _run_stream_job(spark, data, prices.YEAR_END_CLOSE, batches)


def stream_statement_refresh(
    spark: SparkSession, data: DataInput, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return the template lines of each ticker's latest balance sheet and cash flow, with their source response."""
    return _run_stream_job(spark, data, statements.STATEMENT_REFRESH, batches)


def stream_feed_health(
    spark: SparkSession, data: DataInput, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return the quote source's response, failure and quote counts by hour and request type."""
    return _run_stream_job(spark, data, health.HOURLY_HEALTH, batches)


def _run_stream_job(
    spark: SparkSession, data: DataInput, job: StreamJob, batches: int
) -> DataFrame:
    context = open_seeded_context(spark, data)
    return job.catch_up(context, replay_feed(context.landing, job.feed, batches))
