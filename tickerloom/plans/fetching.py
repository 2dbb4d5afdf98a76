"""Fetch responses from the remote sources into the landing area for the loaders to read."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    localtimestamp,
    monotonically_increasing_id,
)

from tickerloom.operators.frames import to_ddl
from tickerloom.operators.quarterly import quarter_grid
from tickerloom.operators.quotes import BACKFILL, CATCH_UP, TODAY
from tickerloom.operators.tickers import find_missing_tickers
from tickerloom.plans import datasets
from tickerloom.plans.context import Context, JobResult
from tickerloom.plans.prices import get_last_stored_date
from tickerloom.sources.feeds import QUOTE_RESPONSES, STATEMENT_RESPONSES, Feed
from tickerloom.sources.fetchers import Fetcher
from tickerloom.sources.landing import LandingArea
from tickerloom.templates import QUARTERLY_REPORT_TYPE, REPORT_TYPES
from tickerloom.warehouse import tables

ANNUAL, QUARTERLY = "annual", "quarterly"
FETCH_KINDS = (ANNUAL, QUARTERLY, BACKFILL, CATCH_UP, TODAY)


def fetch_pending_responses(context: Context, kind: str, fetcher: Fetcher) -> JobResult:
    """Fetch responses for only the companies and dates that the loader for ``kind`` still needs.

    ``kind`` must be one of ``FETCH_KINDS``. Returns the landed responses.
    """
    landing = context.landing
    settings = context.settings
    snapshot = context.warehouse.snapshot()
    run_date = settings.run_date
    all_tickers = datasets.get_company_tickers(context)

    def find_missing(*targets: tables.Table) -> DataFrame:
        return find_missing_tickers(
            snapshot.read(tables.COMPANIES), *map(snapshot.read, targets)
        )

    if kind == ANNUAL:
        pending_tickers = (
            find_missing(tables.BALANCE)
            .union(find_missing(*tables.CASH_FLOW_TABLES))
            .distinct()
        )
        landed = fetch_annual_statements(
            landing, pending_tickers, run_date.year, fetcher
        )
    elif kind == QUARTERLY:
        landed = fetch_quarters(
            landing, find_missing(tables.QUARTERLY), settings.quarterly_years, fetcher
        )
    elif kind == BACKFILL:
        landed = fetch_quotes(
            landing,
            find_missing(tables.PRICES),
            settings.backfill_start,
            run_date,
            fetcher,
            kind,
        )
    elif kind == CATCH_UP:
        watermark = get_last_stored_date(snapshot) or run_date
        landed = fetch_quotes(
            landing,
            all_tickers.filter(lit(watermark < run_date)),
            watermark,
            run_date,
            fetcher,
            kind,
        )
    elif kind == TODAY:
        landed = fetch_quotes(landing, all_tickers, run_date, run_date, fetcher, kind)
    else:
        raise ValueError(f"{kind} is none of {', '.join(FETCH_KINDS)}")
    totals = landed.selectExpr(
        "count(*) AS requests", "count_if(NOT answered) AS unanswered"
    ).first()
    return JobResult(landed, totals.asDict())


def fetch_quotes(
    landing: LandingArea,
    tickers: DataFrame,
    start: date,
    end: date,
    fetcher: Fetcher,
    request_type: str,
) -> DataFrame:
    """Fetch quotes from ``start`` to ``end``, one request per ticker, and land them tagged with ``request_type``."""
    requests = tickers.select(
        "ticker", lit(start).alias("start_date"), lit(end).alias("end_date")
    )
    return _land_responses(
        landing,
        QUOTE_RESPONSES,
        fetcher(requests).withColumn("request", lit(request_type)),
    )


def fetch_annual_statements(
    landing: LandingArea, tickers: DataFrame, year: int, fetcher: Fetcher
) -> DataFrame:
    """Fetch each ticker's balance sheet and both cash flow statements up to ``year``, and land the responses."""
    report_type = explode(lit(list(REPORT_TYPES.values()))).alias("report_type")
    requests = tickers.select(
        "ticker", report_type, lit(year).alias("year"), lit(0).alias("quarter")
    )
    return _land_responses(landing, STATEMENT_RESPONSES, fetcher(requests))


def fetch_quarters(
    landing: LandingArea, tickers: DataFrame, years: range, fetcher: Fetcher
) -> DataFrame:
    """Fetch each ticker's income statement for every quarter of ``years``, and land the responses."""
    requests = quarter_grid(
        tickers.select("ticker", lit(QUARTERLY_REPORT_TYPE).alias("report_type")), years
    )
    return _land_responses(landing, STATEMENT_RESPONSES, fetcher(requests))


def _land_responses(
    landing: LandingArea, feed: Feed, responses: DataFrame
) -> DataFrame:
    """Append ``responses`` to the feed with ``ingest_seq`` values above its current maximum, then read them back."""
    last_seq = landing.last_ingest_seq(feed)
    columns = {**feed.columns, "answered": "boolean"}
    metadata = {
        "ingest_seq": monotonically_increasing_id() + last_seq + 1,
        "fetched_at": localtimestamp(),
    }
    landing.land(feed, responses.withColumns(metadata).select(*columns))
    return (
        landing.spark.read.schema(to_ddl(columns))
        .parquet(landing.path(feed))
        .filter(col("ingest_seq") > last_seq)
    )
