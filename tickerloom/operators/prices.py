"""Daily bars: deduplicating the raw feed, merging into the stored history, and resampling."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    date_format,
    datediff,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    max_by,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    year,
)

from tickerloom.functions import first_matching_label
from tickerloom.functions.numbers import growth_factor
from tickerloom.operators.tickers import with_normalized_ticker

BAR_KEY = ("ticker", "date")
PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "volume")

# Sketches are exact up to 2^14 tickers and have a standard error of 0.8 percent above that.
_SKETCH_SIZE_BITS = 14


def filter_price_feed(feed: DataFrame, start: date, end: date) -> DataFrame:
    """Filter the feed to ``start`` through ``end`` inclusive, normalize tickers and derive ``date`` from ``time``."""
    time_filter = f"time >= TIMESTAMP_NTZ '{start}' AND time < TIMESTAMP_NTZ '{end + timedelta(days=1)}'"
    return with_normalized_ticker(feed.filter(time_filter)).selectExpr(
        "*", "CAST(time AS date) AS date"
    )


def build_daily_bars(feed: DataFrame, start: date, end: date) -> DataFrame:
    """Return the last ingested feed row per ticker and day, with its ``ingest_seq`` and NaN prices replaced by null.

    Aggregating each column separately allows a hash aggregation with fixed-width buffers. All columns still come from
    the same row, because rows with the same ``ingest_seq`` are exact duplicates.
    """
    return (
        filter_price_feed(feed, start, end)
        .groupBy(*BAR_KEY)
        .agg(
            *[
                expr(f"nanvl(max_by({name}, ingest_seq), NULL) AS {name}")
                for name in PRICES
            ],
            expr("max_by(volume, ingest_seq) AS volume"),
            expr("max(ingest_seq) AS ingest_seq"),
        )
    )


def get_last_dates(bars: DataFrame) -> DataFrame:
    """Return each ticker's latest bar date as ``last_date``."""
    return bars.groupBy("ticker").agg(F.max("date").alias("last_date"))


def get_high_water_marks(
    companies: DataFrame, bars: DataFrame, run_date: date
) -> DataFrame:
    """Compare each company's latest stored date with ``mark``, the high-water mark of the whole table."""
    last_date = col("last_date")
    state_conditions = {
        "empty": last_date.isNull(),
        "current": last_date >= run_date,
        "lagging": last_date < col("mark"),
        "due": lit(True),
    }
    return (
        companies.select("ticker")
        .join(get_last_dates(bars), "ticker", "left")
        .withColumn("mark", bars.agg(F.max("date")).scalar())
        .withColumns(
            {
                "days_behind": datediff("mark", "last_date"),
                "state": first_matching_label(state_conditions),
            }
        )
    )


def get_latest_bars(bars: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` bars per ticker, with ``position`` 1 for the most recent."""
    position = row_number().over(Window.partitionBy("ticker").orderBy(desc("date")))
    return bars.withColumn("position", position).filter(col("position") <= count)


def get_last_closes_by_year(bars: DataFrame) -> DataFrame:
    """Return the last non-null ``close`` and its ``date`` per ticker and year, or nulls if all its closes are null."""
    date_with_close = expr("IF(close IS NOT NULL, date, NULL)")
    return bars.groupBy("ticker", year("date").alias("year")).agg(
        F.max(date_with_close).alias("date"),
        max_by("close", date_with_close).alias("close"),
    )


def mark_finished_years(closes: DataFrame) -> DataFrame:
    """Flag ``get_last_closes_by_year`` rows as ``finished`` if the ticker has a later year, then drop null closes."""
    is_finished = col("year") < F.max("year").over(Window.partitionBy("ticker"))
    return closes.withColumn("finished", is_finished).filter("close IS NOT NULL")


def get_year_end_closes(bars: DataFrame, current_year: int | None = None) -> DataFrame:
    """Return the last close of each finished year per ticker.

    By default, each ticker's latest year is treated as unfinished, even for a company delisted long ago. If
    ``current_year`` is given, every year before it is treated as finished.
    """
    if current_year is not None:
        return get_last_closes_by_year(bars).filter(
            (col("year") < current_year) & isnotnull("close")
        )
    return (
        mark_finished_years(get_last_closes_by_year(bars))
        .filter("finished")
        .drop("finished")
    )


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Resample to one bar per ticker and calendar month, with the ratio of its close to the previous month's close."""
    monthly_bars = bars.groupBy("ticker", trunc("date", "month").alias("month")).agg(
        expr("min_by(open, IF(open IS NOT NULL, date, NULL)) AS open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        expr("max_by(close, IF(close IS NOT NULL, date, NULL)) AS close"),
        F.sum("volume").alias("volume"),
        F.count("*").cast("int").alias("days"),
    )
    ticker_window = Window.partitionBy("ticker").orderBy("month")
    is_consecutive_month = lag("month").over(ticker_window) == add_months("month", -1)
    return monthly_bars.withColumn(
        "close_factor",
        when(
            is_consecutive_month,
            growth_factor("close", lag("close").over(ticker_window)),
        ),
    )


def active_tickers(feed: DataFrame, start: date, end: date) -> DataFrame:
    """Count feed rows with positive volume and estimate their distinct tickers, per month and per year.

    The feed is scanned once to build monthly theta sketches, which are unioned into yearly ones. Unlike a HyperLogLog
    sketch's running estimate, a theta sketch's estimate does not depend on row order or partitioning.
    """
    monthly_sketches = (
        filter_price_feed(feed.filter("volume > 0"), start, end)
        .groupBy(trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("feed_rows"),
            theta_sketch_agg("ticker", _SKETCH_SIZE_BITS).alias("sketch"),
        )
    )
    periods = array(date_format("month", "yyyy-MM"), date_format("month", "yyyy"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_SIZE_BITS)).alias(
                "active_tickers"
            ),
        )
    )
