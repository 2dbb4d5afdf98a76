"""Financial strength screen based on the Piotroski F-score: nine pass/fail tests across the three statements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, first

from tickerloom.functions.numbers import growth_factor, nan_to_null
from tickerloom.operators.sheets import ANNUAL_KEY

_SINGLE_YEAR_TESTS = {
    "profitable": "net_profit > 0",
    "cash_positive": "cfo > 0",
    "cash_backed": "cfo > net_profit",
}


def compute_strength_scores(inputs: DataFrame) -> DataFrame:
    """Run the nine tests on each row of ratio inputs, counting those evaluated (``tested``) and passed (``score``).

    Six tests compare against the immediately preceding year. A test is null if an input is missing or a denominator is
    not positive.
    """
    increasing_metrics = {
        "return_up": growth_factor("net_profit", "total_assets"),
        "margin_up": growth_factor(col("net_revenue") + col("cogs"), "net_revenue"),
        "turnover_up": growth_factor("net_revenue", "total_assets"),
        "liquidity_up": growth_factor("current_assets", "current_liabilities"),
    }
    non_increasing_metrics = {
        "debt_held": growth_factor("debt", "total_assets"),
        "shares_held": nan_to_null("shares"),
    }
    prior_year_window = (
        Window.partitionBy("ticker")
        .orderBy(col("year").cast("long"))
        .rangeBetween(-1, -1)
    )
    tests = {
        **{name: expr(condition) for name, condition in _SINGLE_YEAR_TESTS.items()},
        **{
            name: metric > first(metric).over(prior_year_window)
            for name, metric in increasing_metrics.items()
        },
        **{
            name: metric <= first(metric).over(prior_year_window)
            for name, metric in non_increasing_metrics.items()
        },
    }
    return inputs.select(
        *ANNUAL_KEY, *[result.alias(name) for name, result in tests.items()]
    ).selectExpr(
        "*",
        " + ".join(f"int({name} IS NOT NULL)" for name in tests) + " AS tested",
        " + ".join(f"int({name} IS TRUE)" for name in tests) + " AS score",
    )
