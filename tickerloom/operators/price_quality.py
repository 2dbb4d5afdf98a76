"""Data quality checks for price bars: invalid values, gaps and reconciliation against a secondary source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    posexplode,
    sort_array,
    year,
)

from tickerloom.functions import all_matching_labels
from tickerloom.functions.numbers import is_finite
from tickerloom.operators.prices import BAR_KEY, BAR_VALUES
from tickerloom.operators.timeseries import join_as_of

_BAR_PROBLEMS = {
    "missing_close": "close IS NULL",
    "not_positive": "least(open, high, low, close) <= 0",
    "high_below_low": "high < low",
    "close_outside_range": "close > high OR close < low",
    "negative_volume": "volume < 0",
}


def suspect_bars(bars: DataFrame) -> DataFrame:
    """Return one row per bar and failed validation rule."""
    problems = all_matching_labels(
        {name: expr(condition) for name, condition in _BAR_PROBLEMS.items()}
    )
    return bars.filter(" OR ".join(_BAR_PROBLEMS.values())).select(
        *BAR_KEY, explode(problems).alias("problem"), *BAR_VALUES
    )


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Return the bars that have a finite close and fail no validation rule."""
    return bars.filter(is_finite("close")).filter(
        f"({' OR '.join(_BAR_PROBLEMS.values())}) IS NOT TRUE"
    )


def build_trading_calendar(bars: DataFrame) -> DataFrame:
    """Return each date on which any ticker has a bar, with its ``day_number`` and the previous and next trading days.

    The result has at most one row per calendar day regardless of the number of tickers, so it is safe to broadcast.
    """
    trading_days = (
        bars.select("date")
        .distinct()
        .agg(sort_array(collect_list("date")).alias("days"))
    )
    numbered_days = trading_days.select(
        "days", posexplode("days").alias("day_number", "date")
    )
    return broadcast(
        numbered_days.selectExpr(
            "date",
            "day_number",
            "get(days, day_number - 1) AS day_before",
            "get(days, day_number + 1) AS day_after",
        )
    )


def find_price_gaps(stored_bars: DataFrame, feed_bars: DataFrame) -> DataFrame:
    """Find runs of missing trading days between stored bars, and count the feed bars available to backfill each."""
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    gaps = (
        stored_bars.select(*BAR_KEY)
        .join(build_trading_calendar(stored_bars), "date")
        .select(
            "ticker",
            lag("day_after").over(ticker_window).alias("first_missing"),
            col("day_before").alias("last_missing"),
            (col("day_number") - lag("day_number").over(ticker_window) - 1).alias(
                "missing_days"
            ),
        )
        .filter("missing_days > 0")
    )
    backfill_counts = (
        join_as_of(feed_bars.select(*BAR_KEY), gaps, col("date"), col("first_missing"))
        .filter("date <= last_missing")
        .groupBy("ticker", "first_missing")
        .agg(count("*").alias("feed_bars"))
    )
    return gaps.join(backfill_counts, ["ticker", "first_missing"], "left").fillna(
        {"feed_bars": 0}
    )


def reconcile_sources(stored_bars: DataFrame, feed_bars: DataFrame) -> DataFrame:
    """Reconcile stored and feed closes per stored ticker and year, over the date range of the stored table."""
    min_date = stored_bars.agg(F.min("date")).scalar()
    max_date = stored_bars.agg(F.max("date")).scalar()
    stored_closes = stored_bars.selectExpr(
        *BAR_KEY, "nanvl(close, NULL) AS stored_close", "true AS in_stored"
    )
    feed_closes = feed_bars.filter(col("date").between(min_date, max_date)).selectExpr(
        *BAR_KEY, "close AS feed_close", "true AS in_feed"
    )
    yearly_stats = (
        stored_closes.join(feed_closes, list(BAR_KEY), "full")
        .groupBy("ticker", year("date").alias("year"))
        .agg(
            expr(
                "count_if(in_stored AND in_feed AND stored_close <=> feed_close) AS same_close"
            ),
            expr(
                "count_if(in_stored AND in_feed AND NOT stored_close <=> feed_close) AS other_close"
            ),
            expr("count_if(in_feed IS NULL) AS only_stored"),
            expr("count_if(in_stored IS NULL) AS only_feed"),
            expr(
                "max(IF(stored_close = feed_close, 0D, abs(stored_close - feed_close))) AS max_gap"
            ),
        )
    )
    stored_days = F.sum(expr("same_close + other_close + only_stored")).over(
        Window.partitionBy("ticker")
    )
    return (
        yearly_stats.withColumn("stored_days", stored_days)
        .filter("stored_days > 0")
        .drop("stored_days")
    )
