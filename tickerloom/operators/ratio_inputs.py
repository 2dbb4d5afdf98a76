"""Build the inputs for financial ratios from each source and join them on ticker and year.

Averages and growth rates are computed before the join, over all years of a statement. Computing them afterwards would
skip the years for which the vendor has no data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tickerloom.functions.numbers import nan_to_null
from tickerloom.operators.sheets import ANNUAL_KEY
from tickerloom.operators.timeseries import with_average_balances, with_growth
from tickerloom.templates import BALANCE

AVERAGED_ITEMS = ("total_assets", "total_equity", "current_liabilities", "payables")
DEBT_ITEMS = ("st_debt", "current_lt_debt", "lt_debt", "convertible_bonds")
BALANCE_ITEMS = (
    "charter_capital",
    "owners_equity",
    "current_assets",
    "inventory",
    *AVERAGED_ITEMS,
    *DEBT_ITEMS,
)
INCOME_ITEMS = (
    "net_revenue",
    "cogs",
    "interest_expense",
    "pretax_profit",
    "net_profit",
    "parent_profit",
)
CASH_FLOW_ITEMS = ("cfo",)


def build_statement_inputs(panel: DataFrame, par_value: float) -> DataFrame:
    """Aggregate a panel of balance sheets and cash flow statements into one row per ticker and year in a single pass.

    The result has their line items, average balances over the years that have a balance sheet, the number of
    ``shares`` and the interest-bearing ``debt``.
    """
    is_balance = f"statement = '{BALANCE}'"
    annual_items = panel.groupBy(*ANNUAL_KEY).agg(
        expr(f"bool_or(true) FILTER (WHERE {is_balance}) AS has_balance"),
        *[
            expr(f"max({item}) FILTER (WHERE {is_balance}) AS {item}")
            for item in BALANCE_ITEMS
        ],
        *[
            expr(f"max({item}) FILTER (WHERE NOT {is_balance}) AS {item}")
            for item in CASH_FLOW_ITEMS
        ],
    )
    return with_average_balances(
        annual_items, AVERAGED_ITEMS, series=["ticker", "has_balance"]
    ).withColumns(
        {
            "shares": col("charter_capital") / par_value,
            "debt": expr("(st_debt + current_lt_debt) + (lt_debt + convertible_bonds)"),
        }
    )


def build_income_inputs(income: DataFrame) -> DataFrame:
    """Return income statement items with growth rates, ``interest`` as a positive amount, and ``ebit``."""
    growth_columns = {"revenue_change": "net_revenue", "profit_change": "parent_profit"}
    interest = -col("interest_expense")
    return with_growth(
        income.select(*ANNUAL_KEY, *INCOME_ITEMS), growth_columns
    ).withColumns(
        {
            "interest": interest + 0.0,
            "ebit": col("pretax_profit") + interest,
            "has_income": lit(True),
        }
    )


def build_price_inputs(year_end_closes: DataFrame, price_unit: float) -> DataFrame:
    """Return the year-end ``close`` as quoted, and as ``share_price`` in the reporting currency."""
    return year_end_closes.select(
        *ANNUAL_KEY, "close", (col("close") * price_unit).alias("share_price")
    )


def join_annual_panels(base_df: DataFrame, *panels: DataFrame) -> DataFrame:
    """Left join each panel to ``base_df`` on ticker and year."""
    for panel in panels:
        base_df = base_df.join(panel, list(ANNUAL_KEY), "left")
    return base_df


def market_cap() -> Column:
    """Return the market capitalisation in the reporting currency."""
    return nan_to_null(col("share_price") * col("shares"))


def is_reported() -> Column:
    """Return whether the company has an income statement or a balance sheet for the year."""
    return coalesce("has_income", "has_balance", lit(False))
