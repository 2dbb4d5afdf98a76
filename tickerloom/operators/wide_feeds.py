"""Operators for the two wide-format feeds (one column per metric): annual income statements and vendor ratios."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr

from tickerloom.functions import quoted
from tickerloom.functions.numbers import is_finite, within
from tickerloom.operators.merge import keep_last
from tickerloom.operators.sheets import ANNUAL_KEY
from tickerloom.operators.tickers import with_normalized_ticker
from tickerloom.templates import INCOME, Templates

# Metrics that the warehouse loads from the vendor instead of computing them.
SELECTED_VENDOR_METRICS = (
    "ev_ebitda",
    "gross_margin",
    "net_margin",
    "current_ratio",
    "dso",
    "dio",
    "inventory_turnover",
    "asset_turnover",
    "debt_to_equity",
)

_VENDOR_METADATA_COLUMNS = ("ingest_seq", "ticker", "year", "period")


def income_panel(feed: DataFrame, templates: Templates, years: range) -> DataFrame:
    """Return the latest income statement per ticker and year, with one column per template item and NaN set to null."""
    item_exprs = [
        f"nanvl({quoted(line.source_column)}, NULL) AS {quoted(line.item)}"
        for line in templates.lines(INCOME)
    ]
    renamed = with_normalized_ticker(feed.filter(within("year", years))).selectExpr(
        *ANNUAL_KEY, "ingest_seq", *item_exprs
    )
    return keep_last(renamed, ANNUAL_KEY).drop("ingest_seq")


def get_vendor_metric_columns(feed: DataFrame) -> list[str]:
    """Return the names of the vendor feed's metric columns."""
    return [name for name in feed.columns if name not in _VENDOR_METADATA_COLUMNS]


def unpivot_vendor_ratios(feed: DataFrame) -> DataFrame:
    """Unpivot the feed to one row per distinct source row and metric, replacing NaN with null."""
    unpivoted = feed.distinct().unpivot(
        ["ingest_seq", *ANNUAL_KEY], get_vendor_metric_columns(feed), "metric", "value"
    )
    return unpivoted.selectExpr(
        "ingest_seq", "metric", *ANNUAL_KEY, "nanvl(value, NULL) AS value"
    )


def average_vendor_metrics(feed: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Average each metric per ticker and year across the vendor's deduplicated revisions."""
    revisions = with_normalized_ticker(feed.filter("year IS NOT NULL")).select(
        "ingest_seq", *ANNUAL_KEY, *metrics
    )
    avg_exprs = [expr(f"avg(nanvl({name}, NULL)) AS {name}") for name in metrics]
    return revisions.distinct().groupBy(*ANNUAL_KEY).agg(*avg_exprs)


def select_vendor_ratios(feed: DataFrame, skipped_years: range) -> DataFrame:
    """Return the selected metrics for each ticker and year with any vendor value. Ratios are computed for these years.

    ``has_inventory_days`` also covers the skipped years. If it is false, the company has no cash conversion cycle.
    """
    has_any_metric = " OR ".join(
        f"nanvl({name}, NULL) IS NOT NULL" for name in get_vendor_metric_columns(feed)
    )
    return (
        average_vendor_metrics(feed.filter(has_any_metric), SELECTED_VENDOR_METRICS)
        .withColumn(
            "has_inventory_days", count("dio").over(Window.partitionBy("ticker")) > 0
        )
        .filter(~within("year", skipped_years))
    )


def reconcile_with_vendor(
    ratios: DataFrame, feed: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Return each metric's computed value, vendor value and their quotient, dropping rows where it is undefined."""
    computed_ratios = ratios.alias("ours")
    vendor_ratios = average_vendor_metrics(feed, metrics).alias("theirs")
    stack_args = ", ".join(f"{name!r}, ours.{name}, theirs.{name}" for name in metrics)
    return (
        computed_ratios.join(vendor_ratios, list(ANNUAL_KEY))
        .selectExpr(
            *ANNUAL_KEY,
            f"stack({len(metrics)}, {stack_args}) AS (metric, computed, supplied)",
        )
        .filter(is_finite("computed") & is_finite("supplied") & (col("supplied") != 0))
        .withColumn("quotient", col("computed") / col("supplied"))
    )
