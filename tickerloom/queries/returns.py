"""Stock and industry risk and return metrics, computed from valid bars in the price feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.operators import industries, returns
from tickerloom.operators.cleaning import RATIO_NAMES
from tickerloom.operators.price_quality import filter_valid_bars
from tickerloom.operators.sheets import ANNUAL_KEY
from tickerloom.plans import datasets
from tickerloom.plans.context import Context
from tickerloom.queries.data import DataInput, open_seeded_context
from tickerloom.runtime import materialize
from tickerloom.templates import BALANCE


def price_risk(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compute volatility, market beta and maximum drawdown per ticker and year."""
    return returns.compute_yearly_risk(
        returns.compute_daily_returns(
            _materialize_closes(open_seeded_context(spark, data))
        )
    )


def industry_price_index(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compute a chain-linked daily price index for each industry, weighted by market cap."""
    context = open_seeded_context(spark, data)
    capital_df = datasets.build_statement_panel(
        context, [BALANCE], ["charter_capital"]
    ).filter("charter_capital > 0")
    shares_df = capital_df.withColumn(
        "shares", col("charter_capital") / context.settings.par_value
    )
    constituents_df = industries.with_industry(
        shares_df, datasets.get_cleaned_companies(context)
    )
    return returns.compute_industry_index(
        _materialize_closes(context), constituents_df, context.settings.price_unit
    )


def ratio_backtest(spark: SparkSession, data: DataInput) -> DataFrame:
    """Group companies into quintiles by each stored ratio and compute each quintile's post-publication return."""
    context = open_seeded_context(spark, data)
    return_factors_df = returns.compute_post_publication_returns(
        filter_valid_bars(datasets.price_history(context))
    )
    ratios_df = datasets.clean_ratios(context).join(return_factors_df, list(ANNUAL_KEY))
    unpivoted_df = materialize(
        industries.unpivot_ratios(ratios_df, [*ANNUAL_KEY, "factor"], RATIO_NAMES),
        "ratio-values",
    )
    return returns.compute_quintile_returns(
        materialize(returns.with_quintiles(unpivoted_df), "ratio-fifths")
    )


def _materialize_closes(context: Context) -> DataFrame:
    """Materialize valid closing prices so the trading calendar and the returns do not each reaggregate the feed."""
    return materialize(
        filter_valid_bars(datasets.price_history(context)).select(
            "ticker", "date", "close"
        ),
        "sound-closes",
    )
