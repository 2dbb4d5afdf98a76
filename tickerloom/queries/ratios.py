"""Financial ratio queries: inputs, the seven ratio families and the ratio table."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import ratios, sheets, wide_feeds
from tickerloom.operators.ratio_inputs import AVERAGED_ITEMS, is_reported, market_cap
from tickerloom.operators.strength import compute_strength_scores
from tickerloom.operators.timeseries import with_average_balances
from tickerloom.plans import datasets
from tickerloom.plans import ratios as jobs
from tickerloom.queries.data import (
    DataInput,
    get_added_rows,
    open_seeded_context,
    open_empty_context,
)
from tickerloom.sources.feeds import VENDOR_RATIOS
from tickerloom.templates import BALANCE
from tickerloom.warehouse import tables


def supplied_ratios(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return the nine vendor metrics per ticker and year. These rows determine which years get ratios."""
    return datasets.get_vendor_ratios(open_seeded_context(spark, data))


def average_balances(spark: SparkSession, data: DataInput) -> DataFrame:
    """Average the opening and closing balances for use as denominators in the return and turnover ratios."""
    balance_df = datasets.build_statement_panel(
        open_seeded_context(spark, data), [BALANCE], AVERAGED_ITEMS
    )
    return with_average_balances(balance_df, AVERAGED_ITEMS).drop(
        "statement", *AVERAGED_ITEMS
    )


def ratio_inputs(spark: SparkSession, data: DataInput) -> DataFrame:
    """Return statement items and year-end prices aligned on ticker and year, with the shared derived inputs."""
    return _select_shared_inputs(
        datasets.build_aligned_inputs(open_seeded_context(spark, data))
    )


def stored_ratio_inputs(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run a write of the bucketed panels and join them without a shuffle to produce the ``ratio_inputs`` rows."""
    return _select_shared_inputs(
        jobs.store_panels(open_empty_context(spark, data)).rows
    )


def strength_screen(spark: SparkSession, data: DataInput) -> DataFrame:
    """Evaluate nine pass/fail financial strength tests per ticker and year, and count the passes."""
    statements = (
        ratios.RatioSource.INCOME
        | ratios.RatioSource.BALANCE
        | ratios.RatioSource.CASH_FLOW
    )
    return compute_strength_scores(
        datasets.build_aligned_inputs(open_seeded_context(spark, data), statements)
    )


def valuation_ratios(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compute earnings per share, book value per share and price multiples."""
    return _compute_ratio_family(spark, data, ratios.VALUATION)


def profitability_ratios(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compute margins and the returns on average assets, equity and capital employed, as percentages."""
    return _compute_ratio_family(spark, data, ratios.PROFITABILITY)


def growth_ratios(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compute year-on-year percentage growth in net revenue and profit attributable to the parent."""
    return _compute_ratio_family(spark, data, ratios.GROWTH)


def liquidity_ratios(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compute the current, quick and interest coverage ratios."""
    return _compute_ratio_family(spark, data, ratios.LIQUIDITY)


def efficiency_ratios(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compute turnover ratios, days outstanding and the cash conversion cycle."""
    return _compute_ratio_family(spark, data, ratios.EFFICIENCY)


def leverage_ratios(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compute the debt-to-equity and debt-to-assets ratios, as percentages."""
    return _compute_ratio_family(spark, data, ratios.LEVERAGE)


def cash_flow_ratios(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compute operating cash flow per share and as a percentage of revenue, assets and equity."""
    return _compute_ratio_family(spark, data, ratios.CASH_FLOW)


def financial_ratios(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compute all 30 ratios per ticker and year directly from the feeds, without cleaning or writing them."""
    return ratios.compute_ratios(
        datasets.build_aligned_inputs(open_seeded_context(spark, data))
    )


def financial_ratios_load(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run a load of ratios for companies that have none and return the added rows, uncleaned."""
    return get_added_rows(jobs.load_ratios(open_seeded_context(spark, data)))


def ratio_refresh(spark: SparkSession, data: DataInput) -> DataFrame:
    """Dry-run a refresh of the ratio table and return the cleaned ratios for every company."""
    return jobs.refresh_ratios(open_seeded_context(spark, data)).rows.drop("row_seq")


def ratio_report_layout(spark: SparkSession, data: DataInput) -> DataFrame:
    """Clean and pivot each ticker's stored ratios into a report, with ratios grouped by heading and years across."""
    return datasets.build_ratio_reports(open_seeded_context(spark, data))


def vendor_ratio_reconciliation(spark: SparkSession, data: DataInput) -> DataFrame:
    """Reconcile computed per-share metrics and multiples with the vendor's; a quotient of 1 means they match."""
    context = open_seeded_context(spark, data)
    vendor_df = context.landing.read(VENDOR_RATIOS)
    return wide_feeds.reconcile_with_vendor(
        valuation_ratios(spark, context), vendor_df, ["eps", "bvps", "pe", "pb", "ps"]
    )


def daily_valuation(spark: SparkSession, data: DataInput) -> DataFrame:
    """Compute market cap and multiples per stored trading day, using the latest fundamentals from an earlier year."""
    context = open_seeded_context(spark, data)
    balance_df = datasets.build_statement_panel(
        context, [BALANCE], ["charter_capital", "owners_equity"]
    )
    fundamentals_df = balance_df.join(
        datasets.get_income_panel(context), list(sheets.ANNUAL_KEY)
    )
    bars_df = context.warehouse.read(tables.PRICES)
    settings = context.settings
    return ratios.daily_valuation(
        bars_df, fundamentals_df, settings.par_value, settings.price_unit
    )


def _select_shared_inputs(aligned_df: DataFrame) -> DataFrame:
    return aligned_df.select(
        *("ticker", "year"),
        *(
            "charter_capital",
            "owners_equity",
            "total_assets",
            "current_assets",
            "inventory",
            "current_liabilities",
        ),
        *(
            "net_revenue",
            "cogs",
            "pretax_profit",
            "net_profit",
            "parent_profit",
            "cfo",
            "close",
            "shares",
        ),
        market_cap().alias("market_cap"),
        *("interest", "ebit", "debt"),
        is_reported().alias("reported"),
    )


def _compute_ratio_family(
    spark: SparkSession, data: DataInput, family: ratios.RatioFamily
) -> DataFrame:
    return ratios.compute_ratios(
        datasets.build_aligned_inputs(open_seeded_context(spark, data), family.inputs),
        [family],
    )
