"""Return analytics: risk metrics per ticker, industry indices, and forward returns by ratio quintile.

Input bars must come from ``price_quality.filter_valid_bars``, so closes are finite and positive. A ticker has at most
one bar per day, so window partitions over a ticker or an industry's daily rows are bounded by the trading calendar.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    covar_samp,
    explode,
    expr,
    first,
    isnotnull,
    lag,
    log,
    max_by,
    month,
    product,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    var_samp,
    when,
    year,
)

from tickerloom.operators.ordering import (
    compute_medians,
    compute_value_ranks,
    with_ranks,
)
from tickerloom.operators.price_quality import build_trading_calendar
from tickerloom.operators.sheets import ANNUAL_KEY

TRADING_DAYS_PER_YEAR = 252
MIN_RETURNS = 20
INDEX_BASE = 100
_MIN_MARKET_VARIANCE = 1e-18
# Annual statements are published by the end of this month in the following year.
_PUBLICATION_MONTH = 6


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Compute each bar's ``log_return``, which is null if the ticker has no bar on the previous trading day."""
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    is_consecutive = lag("date").over(ticker_window) == col("day_before")
    log_return = when(
        is_consecutive, log(col("close") / lag("close").over(ticker_window))
    )
    return bars.join(build_trading_calendar(bars), "date").select(
        "ticker", "date", "close", log_return.alias("log_return")
    )


def compute_yearly_risk(returns: DataFrame) -> DataFrame:
    """Compute risk metrics per ticker and year from the output of ``compute_daily_returns``.

    ``volatility`` is annualised and ``beta`` is measured against the equal-weighted market return. ``trough_factor`` is
    the lowest ratio of the close to its running peak within the year, i.e. one minus the maximum drawdown.
    """
    market_returns = returns.groupBy("date").agg(
        avg("log_return").alias("market_return")
    )
    running_peak = F.max("close").over(Window.partitionBy(*ANNUAL_KEY).orderBy("date"))
    market_variance = var_samp(when(isnotnull("log_return"), col("market_return")))
    has_min_returns = count("log_return") >= MIN_RETURNS
    beta = covar_samp("log_return", "market_return") / market_variance
    return (
        returns.join(broadcast(market_returns), "date")
        .withColumn("year", year("date"))
        .withColumn("of_peak", col("close") / running_peak)
        .groupBy(*ANNUAL_KEY)
        .agg(
            count("log_return").alias("observations"),
            when(
                has_min_returns,
                stddev_samp("log_return") * math.sqrt(TRADING_DAYS_PER_YEAR),
            ).alias("volatility"),
            when(
                has_min_returns & (market_variance >= _MIN_MARKET_VARIANCE), beta
            ).alias("beta"),
            F.min("of_peak").alias("trough_factor"),
        )
    )


def compute_industry_index(
    bars: DataFrame, shares: DataFrame, price_unit: float
) -> DataFrame:
    """Compute a daily cap-weighted index per industry. ``shares`` has ticker, industry_name, year and shares.

    A company is a constituent from the day after its first bar through its last bar, using its forward-filled close and
    the share count of its latest prior year. Each day's ``factor`` values the same constituents and share counts at
    current and previous prices, so listings, delistings and share issues do not affect the ``level``.
    """
    calendar = build_trading_calendar(bars)
    ticker_window = Window.partitionBy("ticker").orderBy("day_number")
    history = collect_list(struct("year", "shares")).alias("history")
    share_histories = shares.groupBy("ticker", "industry_name").agg(history)
    price_intervals = bars.join(calendar, "date").select(
        *("ticker", "close", col("day_number").alias("last_day")),
        (lag("day_number").over(ticker_window) + 1).alias("first_day"),
        lag("close").over(ticker_window).alias("previous"),
    )
    daily_constituents = (
        price_intervals.dropna()
        .join(share_histories, "ticker")
        .withColumn("day_number", explode(sequence("first_day", "last_day")))
        .join(calendar, "day_number")
        .withColumn("price", expr("IF(day_number = last_day, close, previous)"))
        .withColumn(
            "shares",
            expr(
                "array_max(filter(history, issued -> issued.year < year(date))).shares"
            ),
        )
    )
    current_cap, previous_cap = (
        F.sum(col(price) * price_unit * col("shares"))
        for price in ("price", "previous")
    )
    daily_totals = daily_constituents.groupBy("industry_name", "date").agg(
        count("shares").alias("members"),
        current_cap.alias("market_cap"),
        try_divide(current_cap, previous_cap).alias("factor"),
    )
    level = INDEX_BASE * product("factor").over(
        Window.partitionBy("industry_name").orderBy("date")
    )
    return daily_totals.filter("members > 0").withColumn("level", level)


def compute_post_publication_returns(bars: DataFrame) -> DataFrame:
    """Compute the one-year forward return ``factor`` per ticker and fiscal ``year``, from the publication cutoff."""
    bars_to_cutoff = bars.filter(month("date") <= _PUBLICATION_MONTH).withColumn(
        "year", year("date") - 1
    )
    prices = bars_to_cutoff.groupBy(*ANNUAL_KEY).agg(
        max_by("close", "date").alias("price")
    )
    next_price = first("price").over(
        Window.partitionBy("ticker").orderBy("year").rangeBetween(1, 1)
    )
    return prices.select(
        *ANNUAL_KEY, (next_price / col("price")).alias("factor")
    ).dropna()


def with_quintiles(ratio_values: DataFrame) -> DataFrame:
    """Assign each row a 1-based quintile (``fifth``) within its ratio and year. Ties share a quintile."""
    ranked = with_ranks(ratio_values, ["ratio", "year"], spread_by=["ticker"])
    return ranked.selectExpr(
        "ratio", "year", "int(1 + 5 * below div total) AS fifth", "factor"
    )


def compute_quintile_returns(quintiles: DataFrame) -> DataFrame:
    """Compute each quintile's mean and exact median return factor, and its mean relative to the overall mean."""
    keys = ["ratio", "year", "fifth"]
    ratio_window = Window.partitionBy("ratio", "year")
    means = quintiles.groupBy(keys).agg(
        count("*").alias("tickers"), avg("factor").alias("mean_factor")
    )
    overall_mean = F.sum(col("tickers") * col("mean_factor")).over(
        ratio_window
    ) / F.sum("tickers").over(ratio_window)
    return (
        means.join(
            compute_medians(
                compute_value_ranks(quintiles, keys, "factor"), keys, "factor"
            ),
            keys,
        )
        .withColumnRenamed("median", "median_factor")
        .withColumn("relative_factor", col("mean_factor") / overall_mean)
    )
