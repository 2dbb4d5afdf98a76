"""Quarterly income statements: fetch tracking, validation for archiving, and metrics derived from the archive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    first,
    format_string,
    inline_outer,
    isnull,
    lit,
    when,
)

from tickerloom.functions import first_matching_label, quoted
from tickerloom.functions.documents import parse_objects
from tickerloom.functions.numbers import growth_factor, within
from tickerloom.functions.text import strip_white_space
from tickerloom.operators.checks import VALID_QUARTERS
from tickerloom.operators.merge import keep_last
from tickerloom.operators.responses import with_problem
from tickerloom.operators.sheets import ANNUAL_KEY
from tickerloom.operators.statement_quality import amounts_within_tolerance
from tickerloom.operators.statements import parse_entries
from tickerloom.operators.tickers import filter_by_tickers, with_normalized_ticker
from tickerloom.templates import INCOME, QUARTERLY_REPORT_TYPE, Templates

QUARTER_KEY = ("ticker", "year", "quarter")

# These problems leave a quarter's status unknown. Any other problem means the source confirmed that it has no report.
_FATAL_PROBLEMS = ("no_answer", "malformed")


def filter_quarterly_responses(responses: DataFrame) -> DataFrame:
    """Return the raw responses to quarterly income statement requests."""
    return responses.filter(f"report_type = {QUARTERLY_REPORT_TYPE}")


def filter_to_quarter_grid(responses: DataFrame, years: range) -> DataFrame:
    """Return the quarterly responses, including failed ones, that have a ticker and a valid quarter in ``years``."""
    return with_normalized_ticker(
        filter_quarterly_responses(responses).filter(
            within("year", years) & within("quarter", VALID_QUARTERS)
        )
    )


def quarter_grid(tickers: DataFrame, years: range) -> DataFrame:
    """Return one row per ticker and quarter in ``years``."""
    return tickers.withColumn("year", explode(lit(list(years)))).withColumn(
        "quarter", explode(lit(list(VALID_QUARTERS)))
    )


def compute_fetch_progress(
    tickers: DataFrame, responses: DataFrame, years: range
) -> DataFrame:
    """Return the number of fetch ``attempts`` and the ``state`` for each ticker and quarter in ``years``."""
    attempts = (
        with_problem(filter_to_quarter_grid(responses, years))
        .groupBy(*QUARTER_KEY)
        .agg(
            count_distinct("ingest_seq").alias("attempts"),
            bool_or(isnull("problem")).alias("succeeded"),
        )
    )
    return (
        quarter_grid(tickers, years)
        .join(attempts, list(QUARTER_KEY), "left")
        .selectExpr(
            *QUARTER_KEY,
            "coalesce(attempts, 0) AS attempts",
            "CASE WHEN succeeded THEN 'available' WHEN NOT succeeded THEN 'unavailable' ELSE 'not_asked' END AS state",
        )
    )


def validate_quarters(
    responses: DataFrame, tickers: DataFrame, years: range
) -> DataFrame:
    """Return the latest response per quarter for ``tickers``, with its ``problem`` and the ticker-level ``error``.

    Archiving is all-or-nothing per ticker. ``error`` identifies its first quarter with a fatal problem, or is null.
    """
    latest_responses = keep_last(
        filter_to_quarter_grid(responses, years).drop("report_type"), QUARTER_KEY
    )
    fatal_error = when(
        col("problem").isin(*_FATAL_PROBLEMS),
        format_string("%d Q%d: %s", "year", "quarter", "problem"),
    )
    first_fatal_error = F.min(fatal_error).over(Window.partitionBy("ticker"))
    return with_problem(filter_by_tickers(latest_responses, tickers)).withColumn(
        "error", first_fatal_error
    )


def get_accepted_quarters(validated_quarters: DataFrame) -> DataFrame:
    """Return archive rows for the valid quarters of tickers that have no ``error``."""
    return to_archive_rows(
        validated_quarters.filter("error IS NULL AND problem IS NULL")
    )


def get_rejected_tickers(validated_quarters: DataFrame) -> DataFrame:
    """Return the tickers that failed validation, with their ``error``."""
    return (
        validated_quarters.filter("error IS NOT NULL")
        .select("ticker", "error")
        .distinct()
    )


def to_archive_rows(responses: DataFrame) -> DataFrame:
    """Project responses to the archive schema, keeping the raw body and using the fetch time as ``inserted_at``."""
    return responses.selectExpr(*QUARTER_KEY, "data", "fetched_at AS inserted_at")


def build_income_panel(archive: DataFrame, templates: Templates) -> DataFrame:
    """Pivot the archive to one row per quarter and one column per income item, ignoring entries for other periods."""
    income_template = (
        templates.lookup(archive.sparkSession)
        .filter(col("statement") == INCOME)
        .select("label", "ordinal")
    )
    line_values = (
        archive.select(
            *QUARTER_KEY, inline_outer(parse_objects("data", ["name", "values"]))
        )
        .withColumn("label", strip_white_space("name"))
        .join(income_template, "label", "left")
        .select(
            *QUARTER_KEY,
            "ordinal",
            explode_outer(parse_entries("values", ["year", "quarter"])).alias("entry"),
        )
        .withColumn(
            "value",
            expr(
                "IF(entry.year = year AND entry.quarter = quarter, entry.value, NULL)"
            ),
        )
    )
    return line_values.groupBy(*QUARTER_KEY).agg(
        *[
            expr(
                f"avg(value) FILTER (WHERE ordinal = {line.ordinal}) AS {quoted(line.item)}"
            )
            for line in templates.lines(INCOME)
        ]
    )


def compute_ttm_metrics(panel: DataFrame) -> DataFrame:
    """Compute trailing twelve-month (TTM) revenue and profit, and the year-over-year revenue growth factor.

    TTM values require all four quarters. The window frames are ranges of calendar quarters, so a missing quarter is
    never replaced by an older one.
    """
    quarter_window = Window.partitionBy("ticker").orderBy("quarter_number")
    ttm_window = quarter_window.rangeBetween(-3, 0)
    prior_year_window = quarter_window.rangeBetween(-4, -4)

    def sum_ttm(item: str) -> Column:
        return when(
            count(item).over(ttm_window) == len(VALID_QUARTERS),
            F.sum(item).over(ttm_window),
        )

    return panel.withColumn("quarter_number", expr("year * 4 + quarter")).select(
        *QUARTER_KEY,
        sum_ttm("net_revenue").alias("trailing_revenue"),
        sum_ttm("parent_profit").alias("trailing_profit"),
        growth_factor(
            "net_revenue", first("net_revenue").over(prior_year_window)
        ).alias("revenue_factor"),
    )


def reconcile_with_annual(
    quarterly: DataFrame, annual: DataFrame, items: list[str]
) -> DataFrame:
    """Check whether the four quarters sum to the annual figure for each ticker, year and item in both panels."""
    quoted_items = [quoted(item) for item in items]
    yearly_totals = quarterly.groupBy(*ANNUAL_KEY).agg(
        expr(
            f"array({', '.join(f'int(count({name}))' for name in quoted_items)}) AS counts"
        ),
        expr(f"array({', '.join(f'sum({name})' for name in quoted_items)}) AS sums"),
    )
    stack_args = ", ".join(
        f"{item!r}, {quoted(item)}, counts[{index}], sums[{index}]"
        for index, item in enumerate(items)
    )
    state_conditions = {
        "incomplete": (col("quarters") < len(VALID_QUARTERS)) | isnull("annual"),
        "agrees": amounts_within_tolerance("quarter_sum", "annual"),
        "differs": lit(True),
    }
    return (
        annual.join(yearly_totals, list(ANNUAL_KEY))
        .selectExpr(
            *ANNUAL_KEY,
            f"stack({len(items)}, {stack_args}) AS (item, annual, quarters, quarter_sum)",
        )
        .withColumn("state", first_matching_label(state_conditions))
    )
