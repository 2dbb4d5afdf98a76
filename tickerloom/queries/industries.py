"""Market and industry analytics, including machine learning queries."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import industries
from tickerloom.operators.cleaning import RATIO_NAMES
from tickerloom.operators.ratio_inputs import market_cap
from tickerloom.operators.ratios import RatioSource
from tickerloom.operators.sheets import ANNUAL_KEY
from tickerloom.plans import datasets, learning
from tickerloom.queries.data import DataInput, open_seeded_context
from tickerloom.runtime import materialize, new_scratch_path
from tickerloom.sources.feeds import LISTING


def industry_ratio_benchmarks(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return each company's stored ratios per year, with the industry peer median and its rank among peers."""
    context = open_seeded_context(spark, data)
    ratios_df = industries.with_industry(
        datasets.clean_ratios(context), datasets.get_cleaned_companies(context)
    )
    unpivoted_df = materialize(
        industries.unpivot_ratios(
            ratios_df, [*ANNUAL_KEY, "industry_name"], RATIO_NAMES
        ),
        "ratio-values",
    )
    return industries.compute_peer_benchmarks(
        materialize(industries.rank_among_peers(unpivoted_df), "ratio-ranks")
    )


def industry_leaders(spark: SparkSession, data: DataInput, count: int = 5) -> DataFrame:
    """Return the top companies by market cap per industry and year, with their share of the industry total."""
    context = open_seeded_context(spark, data)
    inputs_df = datasets.build_aligned_inputs(
        context, RatioSource.BALANCE | RatioSource.PRICES
    )
    # Materialize once so the ranking and the industry totals do not each reparse the statements.
    market_caps_df = materialize(
        inputs_df.select("ticker", "year", market_cap().alias("market_cap")),
        "market-values",
    )
    return industries.top_by_market_cap(
        industries.with_industry(
            market_caps_df, datasets.get_cleaned_companies(context)
        ),
        count,
    )


def industry_totals(spark: SparkSession, data: DataInput) -> DataFrame:
    """Aggregate revenue, profit and loss-making companies per year, market-wide and at each classification level."""
    context = open_seeded_context(spark, data)
    income_df = datasets.get_income_panel(context).select(
        "ticker", "year", "net_revenue", "parent_profit"
    )
    return industries.compute_classification_totals(
        income_df, context.landing.read(LISTING)
    )


def approx_ratio_quantiles(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compute approximate market-wide quantiles of each stored ratio per year, for use as screening thresholds."""
    return industries.compute_ratio_quantiles(
        datasets.clean_ratios(open_seeded_context(spark, data)), RATIO_NAMES
    )


def loss_forecast(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return each company's predicted loss probability and actual outcome for the last completed year."""
    return learning.forecast_losses(
        open_seeded_context(spark, data), new_scratch_path(spark, "loss-model")
    ).rows


def peer_clusters(spark: SparkSession, data: DataInput) -> DataFrame:
    """Cluster companies into peer groups by profitability, leverage, efficiency and valuation."""
    return learning.cluster_peers(
        open_seeded_context(spark, data), new_scratch_path(spark, "peer-centres")
    ).rows


def ratio_anomalies(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return each company-year's anomaly score relative to its industry and the ratio most likely to be wrong."""
    return learning.find_ratio_anomalies(
        open_seeded_context(spark, data), new_scratch_path(spark, "ratio-profiles")
    ).rows
