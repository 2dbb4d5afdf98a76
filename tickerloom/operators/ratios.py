"""Column expressions for 30 financial ratios, grouped into seven families and evaluated over the joined inputs.

The order of operations in each formula is part of its definition, because it affects the last digit. Infinities and
default zeros are kept here; ``operators.cleaning`` replaces the meaningless ones with nulls.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from enum import Flag, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, year

from tickerloom.functions import ColumnOrName, as_column, reusable
from tickerloom.functions.numbers import (
    divide,
    divide_or_null,
    nan_to_null,
    round_half_even,
)
from tickerloom.operators.ratio_inputs import is_reported, market_cap
from tickerloom.operators.sheets import ANNUAL_KEY
from tickerloom.operators.timeseries import join_as_of

DAYS_PER_YEAR = 365


class RatioSource(Flag):
    """Data sources that a ratio can require in addition to the vendor-supplied metrics."""

    INCOME = auto()
    BALANCE = auto()
    CASH_FLOW = auto()
    PRICES = auto()
    ALL = INCOME | BALANCE | CASH_FLOW | PRICES


@dataclass(frozen=True)
class RatioFamily:
    """A group of related ratio formulas, keyed by name, and the data sources they require."""

    formulas: Callable[[], dict[str, Column]]
    inputs: RatioSource


def _rounded_quotient(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    return round_half_even(divide(numerator, denominator), places)


def _to_percent(fraction: ColumnOrName) -> Column:
    return round_half_even(as_column(fraction) * 100)


def _zero_if_reported(value: Column) -> Column:
    """Replace null with 0 in years that have statements, e.g. for a ratio undefined in a company's first year."""
    return coalesce(value, when(is_reported(), 0.0))


def _return_on_capital(profit: ColumnOrName, average_capital: ColumnOrName) -> Column:
    return _zero_if_reported(_rounded_quotient(profit, average_capital, places=4)) * 100


def _valuation_ratios() -> dict[str, Column]:
    market_value = market_cap()
    return {
        "eps": _rounded_quotient("parent_profit", "shares"),
        "bvps": _rounded_quotient("owners_equity", "shares"),
        "pe": _rounded_quotient(market_value, "parent_profit"),
        "pb": _rounded_quotient(market_value, "owners_equity"),
        "ps": _rounded_quotient(market_value, "net_revenue"),
        "ev_ebitda": round_half_even("ev_ebitda"),
    }


def _profitability_ratios() -> dict[str, Column]:
    return {
        "ebit_margin": _to_percent(divide("ebit", "net_revenue")),
        "gross_margin": _to_percent("gross_margin"),
        "net_margin": _to_percent("net_margin"),
        "roaa": _return_on_capital("net_profit", "avg_total_assets"),
        "roea": _return_on_capital("parent_profit", "avg_total_equity"),
        "roce": _return_on_capital(
            "ebit", col("avg_total_assets") - col("avg_current_liabilities")
        ),
    }


def _growth_ratios() -> dict[str, Column]:
    return {
        "revenue_growth": _to_percent("revenue_change"),
        "net_income_growth": _to_percent("profit_change"),
    }


def _liquidity_ratios() -> dict[str, Column]:
    return {
        "current_ratio": round_half_even("current_ratio"),
        "quick_ratio": _rounded_quotient(
            col("current_assets") - col("inventory"), "current_liabilities"
        ),
        "interest_coverage_ratio": _rounded_quotient("ebit", "interest"),
    }


def _efficiency_ratios() -> dict[str, Column]:
    payable_turnover = -divide("cogs", "avg_payables")
    payable_days = _rounded_quotient(lit(DAYS_PER_YEAR), payable_turnover)
    cash_cycle = coalesce(nan_to_null(col("dio") + col("dso") - payable_days), lit(0.0))
    return {
        "days_sales_outstanding": round_half_even("dso"),
        "days_inventory_outstanding": round_half_even("dio"),
        "inventory_turnover": round_half_even("inventory_turnover"),
        "total_asset_turnover": round_half_even("asset_turnover"),
        "days_payable_outstanding": _zero_if_reported(payable_days),
        "payable_turnover": _zero_if_reported(round_half_even(payable_turnover)),
        "cash_conversion_cycle": when(
            col("has_inventory_days"), round_half_even(cash_cycle, places=0)
        ),
    }


def _leverage_ratios() -> dict[str, Column]:
    return {
        "debt_to_equity_ratio": _to_percent("debt_to_equity"),
        "debt_to_assets_ratio": _to_percent(divide("debt", "total_assets")),
    }


def _cash_flow_ratios() -> dict[str, Column]:
    return {
        "operating_cash_flow_to_revenue_ratio": _to_percent(
            _rounded_quotient("cfo", "net_revenue", places=4)
        ),
        "operating_cash_flow_to_total_assets_ratio": _to_percent(
            _rounded_quotient("cfo", "total_assets", places=4)
        ),
        "operating_cash_flow_to_equity_ratio": _to_percent(
            _rounded_quotient("cfo", "owners_equity", places=4)
        ),
        "operating_cash_flow_per_share": _rounded_quotient("cfo", "shares"),
    }


VALUATION = RatioFamily(
    _valuation_ratios, RatioSource.INCOME | RatioSource.BALANCE | RatioSource.PRICES
)
PROFITABILITY = RatioFamily(
    _profitability_ratios, RatioSource.INCOME | RatioSource.BALANCE
)
GROWTH = RatioFamily(_growth_ratios, RatioSource.INCOME)
LIQUIDITY = RatioFamily(_liquidity_ratios, RatioSource.INCOME | RatioSource.BALANCE)
EFFICIENCY = RatioFamily(_efficiency_ratios, RatioSource.INCOME | RatioSource.BALANCE)
LEVERAGE = RatioFamily(_leverage_ratios, RatioSource.BALANCE)
CASH_FLOW = RatioFamily(
    _cash_flow_ratios, RatioSource.INCOME | RatioSource.BALANCE | RatioSource.CASH_FLOW
)

RATIO_FAMILIES = (
    VALUATION,
    PROFITABILITY,
    GROWTH,
    LIQUIDITY,
    EFFICIENCY,
    LEVERAGE,
    CASH_FLOW,
)


def compute_ratios(
    inputs: DataFrame, families: Iterable[RatioFamily] = RATIO_FAMILIES
) -> DataFrame:
    """Compute the given ratio families for each row of ``inputs`` in a single projection. NaN results become null."""
    return inputs.select(
        *ANNUAL_KEY, *[ratio for family in families for ratio in _ratio_columns(family)]
    )


@reusable
def _ratio_columns(family: RatioFamily) -> tuple[Column, ...]:
    return tuple(
        nan_to_null(formula).alias(name) for name, formula in family.formulas().items()
    )


def daily_valuation(
    bars: DataFrame, financials: DataFrame, par_value: float, price_unit: float
) -> DataFrame:
    """Compute market cap and valuation multiples for each bar, using the latest prior year's annual ``financials``."""
    fundamentals = financials.select(
        "ticker",
        col("year").alias("fiscal_year"),
        (col("charter_capital") / par_value).alias("shares"),
        "parent_profit",
        "owners_equity",
        "net_revenue",
    )
    prices = bars.select(
        "ticker", "date", (col("close") * price_unit).alias("share_price")
    )
    joined = join_as_of(prices, fundamentals, year("date"), col("fiscal_year") + 1)
    return joined.withColumn("market_cap", market_cap()).select(
        "ticker",
        "date",
        "fiscal_year",
        "market_cap",
        divide_or_null("market_cap", "parent_profit").alias("pe"),
        divide_or_null("market_cap", "owners_equity").alias("pb"),
        divide_or_null("market_cap", "net_revenue").alias("ps"),
    )
