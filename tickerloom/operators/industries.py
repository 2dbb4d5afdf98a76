"""Industry peer comparisons. Industry sizes can be heavily skewed, so no industry is sorted in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, row_number

from tickerloom.operators.frames import salted_join
from tickerloom.operators.merge import keep_last
from tickerloom.operators.ordering import compute_medians, with_ranks
from tickerloom.operators.sheets import ANNUAL_KEY
from tickerloom.operators.tickers import with_normalized_ticker

# Industry classification levels, from coarsest to finest.
INDUSTRY_LEVELS = ("icb_name2", "icb_name3", "icb_name4")

_PEER_GROUP_KEY = ["industry_name", "year", "ratio"]
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 10_000


def with_industry(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``industry_name``, dropping rows for companies with no known industry."""
    return df.join(
        companies.filter("industry_name IS NOT NULL").select("ticker", "industry_name"),
        "ticker",
    )


def unpivot_ratios(
    ratios: DataFrame, keys: Sequence[str], ratio_names: Sequence[str]
) -> DataFrame:
    """Unpivot the named ratios into rows of ``keys``, ``ratio`` and ``value``, dropping null values."""
    return ratios.unpivot(list(keys), list(ratio_names), "ratio", "value").filter(
        "value IS NOT NULL"
    )


def rank_among_peers(ratio_values: DataFrame) -> DataFrame:
    """Rank the output of ``unpivot_ratios`` within each industry, year and ratio."""
    return with_ranks(ratio_values, _PEER_GROUP_KEY, spread_by=["ticker"])


def compute_peer_benchmarks(ranks: DataFrame) -> DataFrame:
    """Return the peer count, exact peer median and descending rank for each row of ``rank_among_peers``."""
    return salted_join(
        ranks,
        compute_medians(ranks, _PEER_GROUP_KEY),
        _PEER_GROUP_KEY,
        "inner",
        spread_by=["ticker"],
    ).selectExpr(
        *(*ANNUAL_KEY, "ratio", "industry_name", "value"),
        "total AS peers",
        "median AS peer_median",
        "total - below - ties + 1 AS peer_rank",
    )


def top_by_market_cap(valuations: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` companies by ``market_cap`` per industry and year, with their share of the industry total.

    Filtering on the row number lets Spark limit each task to ``top_n`` rows per group before the shuffle.
    """
    group_keys = ["industry_name", "year"]
    positive_caps = valuations.filter("market_cap > 0")
    position = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("market_cap"), "ticker")
    )
    industry_totals = positive_caps.groupBy(*group_keys).agg(
        F.sum("market_cap").alias("industry_value")
    )
    return (
        positive_caps.withColumn("position", position)
        .filter(col("position") <= top_n)
        .join(industry_totals, group_keys)
        .selectExpr(
            *group_keys,
            "position",
            "ticker",
            "market_cap",
            "market_cap / industry_value AS industry_share",
        )
    )


def compute_classification_totals(income: DataFrame, listing: DataFrame) -> DataFrame:
    """Compute yearly totals for the whole market (``depth`` 0) and for each classification level."""
    classifications = with_normalized_ticker(
        listing.selectExpr("symbol AS ticker", "ingest_seq", *INDUSTRY_LEVELS)
    )
    grouping_sets = [
        ["year", *INDUSTRY_LEVELS[:depth]] for depth in range(len(INDUSTRY_LEVELS) + 1)
    ]
    depth_sql = " + ".join(f"int(1 - grouping({level}))" for level in INDUSTRY_LEVELS)
    return (
        income.join(keep_last(classifications, ["ticker"]), "ticker", "left")
        .groupingSets(grouping_sets, "year", *INDUSTRY_LEVELS)
        .agg(
            expr(depth_sql).alias("depth"),
            count("*").alias("tickers"),
            count_if(col("parent_profit") < 0).alias("loss_makers"),
            F.sum("net_revenue").alias("net_revenue"),
            F.sum("parent_profit").alias("parent_profit"),
        )
        .select(
            "year",
            "depth",
            *INDUSTRY_LEVELS,
            "tickers",
            "loss_makers",
            "net_revenue",
            "parent_profit",
        )
    )


def compute_ratio_quantiles(ratios: DataFrame, ratio_names: Sequence[str]) -> DataFrame:
    """Compute the non-null count and approximate quantiles per year and ratio, using mergeable summaries."""
    probabilities_sql = ", ".join(map(str, _QUANTILES.values()))
    summaries = [
        expr(
            f"struct(count({name}) AS observations,"
            f" percentile_approx({name}, array({probabilities_sql}), {_QUANTILE_ACCURACY}) AS quantiles) AS {name}"
        )
        for name in ratio_names
    ]
    return (
        ratios.groupBy("year")
        .agg(*summaries)
        .unpivot("year", list(ratio_names), "ratio", "summary")
        .filter("summary.observations > 0")
        .selectExpr(
            *("year", "ratio", "summary.observations"),
            *[
                f"summary.quantiles[{index}] AS {name}"
                for index, name in enumerate(_QUANTILES)
            ],
        )
    )
