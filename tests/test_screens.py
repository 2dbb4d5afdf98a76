"""Test technical indicators against reference recurrences and strength scores against hand-calculated results. All data is synthetic."""

import math
import random
from datetime import date, timedelta
from statistics import fmean

import numpy as np

from tests.market import create_df, collect_sorted_rows
from tickerloom.operators.indicators import with_indicators
from tickerloom.operators.strength import compute_strength_scores


def reference_recurrence(series: list[tuple[date, float]]) -> list[tuple]:
    closes = []
    rows = []
    avg_gain = 0.0
    avg_loss = 0.0
    fast_ema = slow_ema = series[0][1]
    for day, close in series:
        change = close - closes[-1] if closes else 0
        closes.append(close)
        fast_ema = fast_ema + (close - fast_ema) * 2 / 13
        slow_ema = slow_ema + (close - slow_ema) * 2 / 27
        prev_weight = 14 if len(closes) <= 15 else 13
        avg_gain = (prev_weight * avg_gain + max(change, 0)) / 14
        avg_loss = (prev_weight * avg_loss + max(-change, 0)) / 14
        rsi = (
            100 * avg_gain / (avg_gain + avg_loss)
            if len(closes) >= 15 and avg_gain + avg_loss
            else None
        )
        closes_52w = [
            value for bar_date, value in series if 0 <= (day - bar_date).days < 364
        ]
        moving_averages = [
            fmean(closes[-span:]) if len(closes) >= span else None for span in (20, 200)
        ]
        rows.append(
            (
                close,
                *moving_averages,
                fast_ema,
                slow_ema,
                rsi,
                max(closes_52w),
                min(closes_52w),
            )
        )
    return rows


def test_indicators_match_reference_recurrences_over_full_history(spark):
    rng = random.Random(1)
    days = [
        date(2015, 1, 1) + timedelta(offset)
        for offset in sorted(rng.sample(range(3000), 1400))
    ]
    closes_by_ticker = {
        "FLAT": [5.0] * 30,
        "MOVES": [rng.uniform(1, 90) for _ in days],
        "STALLS": [3.0, 9.0, 4.0] + [4.0] * 900,
    }
    bars = [
        (ticker, day, close)
        for ticker, closes in closes_by_ticker.items()
        for day, close in zip(days, closes)
    ]
    invalid_closes = [None, 0.0, -1.0, math.nan, math.inf]
    invalid_bars = [
        ("MOVES", date(2014, 1, day), close)
        for day, close in enumerate(invalid_closes, 1)
    ]
    actual = collect_sorted_rows(
        with_indicators(
            create_df(
                spark, "ticker string, date date, close double", bars + invalid_bars
            )
        )
    )
    expected = [
        row
        for closes in closes_by_ticker.values()
        for row in reference_recurrence([*zip(days, closes)])
    ]
    np.testing.assert_allclose(
        np.array([row[2:] for row in actual], float),
        np.array(expected, float),
        rtol=1e-11,
    )


def test_strength_scores_compare_only_consecutive_years(spark):
    metric_columns = "net_profit cfo total_assets net_revenue cogs current_assets current_liabilities debt shares".split()
    rows = [
        ("AAA", 2020, 10, 10, 100, 50, -30, 20, 10, 30, 7),
        ("AAA", 2021, 30, 31, 200, 100, -50, 20, 0, 60, 8),
        ("AAA", 2023, -1, None, 200, 100, -10, 90, 10, 0, 1),
    ]
    schema = {
        "ticker": "string",
        "year": "int",
        **dict.fromkeys(metric_columns, "double"),
    }
    assert collect_sorted_rows(
        compute_strength_scores(create_df(spark, schema, rows))
    ) == [
        ("AAA", 2020, True, True, False, *[None] * 6, 3, 2),
        ("AAA", 2021, True, True, True, True, True, False, None, True, False, 8, 6),
        ("AAA", 2023, False, *[None] * 8, 1, 0),
    ]
