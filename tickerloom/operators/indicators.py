"""Technical indicators on daily closes. All share one shuffle by ticker, and each ticker has one row per day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    expr,
    greatest,
    lag,
    least,
    lit,
    row_number,
    unix_date,
    when,
)

from tickerloom.functions.numbers import is_finite
from tickerloom.operators.prices import BAR_KEY

SIMPLE_SPANS = (20, 200)
EXPONENTIAL_SPANS = (12, 26)
STRENGTH_SPAN = 14
YEAR_DAYS = 364

# This block size keeps the exponential weights well within the range of a double, avoiding overflow and underflow.
_BLOCK_ROWS = 256


def with_indicators(bars: DataFrame) -> DataFrame:
    """Compute moving averages, RSI and the 52-week range for every bar with a finite, positive close.

    Other bars are dropped, and gaps are not filled. Each SMA is null until its window is full, and each EMA is seeded
    with the ticker's first close. RSI uses Wilder's smoothing of gains and losses, and is null for the first 14 rows
    and until the price first changes.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("day")
    close = col("close")
    indexed_bars = (
        bars.filter(is_finite("close") & (close > 0))
        .select(*BAR_KEY, "close", unix_date("date").alias("day"))
        .withColumns(
            {
                "index": row_number().over(ticker_window) - 1,
                "rise": close - lag("close").over(ticker_window),
            }
        )
    )
    # Express each average as a sum of terms that decay by a constant factor per row.
    index = col("index")
    decay = 1 - 1 / STRENGTH_SPAN
    recurrences = {}
    for span in EXPONENTIAL_SPANS:
        alpha = 2 / (span + 1)
        recurrences[f"ema_{span}"] = (
            when(index == 0, close).otherwise(close * alpha),
            1 - alpha,
        )
    for name, price_change in {"gain": col("rise"), "loss": -col("rise")}.items():
        # Scale up the warm-up period's price changes so that they are equally weighted in the first average.
        warmup_scale = F.pow(lit(decay), least(index - STRENGTH_SPAN, lit(0)))
        recurrences[name] = (
            greatest(price_change, lit(0.0)) / STRENGTH_SPAN * warmup_scale,
            decay,
        )

    window_52w = ticker_window.rangeBetween(1 - YEAR_DAYS, 0)
    return with_exponential_sums(indexed_bars, recurrences).select(
        *(*BAR_KEY, "close"),
        *[
            when(
                index >= span - 1,
                avg("close").over(ticker_window.rowsBetween(1 - span, 0)),
            ).alias(f"sma_{span}")
            for span in SIMPLE_SPANS
        ],
        *[f"ema_{span}" for span in EXPONENTIAL_SPANS],
        when(index >= STRENGTH_SPAN, expr("try_divide(100 * gain, gain + loss)")).alias(
            f"rsi_{STRENGTH_SPAN}"
        ),
        F.max("close").over(window_52w).alias("high_52w"),
        F.min("close").over(window_52w).alias("low_52w"),
    )


def with_exponential_sums(
    df: DataFrame, recurrences: dict[str, tuple[Column, float]]
) -> DataFrame:
    """Add a column per (term, decay) pair with ``sum = decay * previous sum + term`` over a ticker's 0-based ``index``.

    SQL has no recurrences, so each block of rows uses a running sum of terms scaled by powers of the decay, plus a
    carry-over aggregated from the few totals of earlier blocks. The full history is included regardless of length.
    """
    block_offset = col("index") % _BLOCK_ROWS
    block_window = Window.partitionBy("ticker", "block").orderBy("index")
    preceding_window = (
        Window.partitionBy("ticker")
        .orderBy("block", "index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_within_block(term: Column, decay: float) -> Column:
        return F.sum(term * F.pow(lit(decay), -block_offset)).over(
            block_window
        ) * F.pow(lit(decay), block_offset)

    def add_carryover(name: str, decay: float) -> Column:
        block_totals = collect_list(
            when(block_offset == _BLOCK_ROWS - 1, col(name))
        ).over(preceding_window)
        carryover = aggregate(
            block_totals, lit(0.0), lambda acc, total: acc * decay**_BLOCK_ROWS + total
        )
        return col(name) + carryover * F.pow(lit(decay), block_offset + 1)

    return (
        df.withColumn("block", col("index") - block_offset)
        .withColumns(
            {
                name: sum_within_block(term, decay)
                for name, (term, decay) in recurrences.items()
            }
        )
        .withColumns(
            {
                name: add_carryover(name, decay)
                for name, (_, decay) in recurrences.items()
            }
        )
        .drop("block")
    )
