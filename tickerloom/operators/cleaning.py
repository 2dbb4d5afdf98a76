"""Clean stored tables: normalize keys, deduplicate rows and replace invalid values with nulls.

Every operator in this module is idempotent.
"""

from collections.abc import Sequence
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lower, trim, upper, when

from tickerloom.functions import quoted
from tickerloom.functions.numbers import parse_year, within
from tickerloom.operators.merge import keep_first, keep_last
from tickerloom.operators.sheets import ANNUAL_KEY


class ZeroPolicy(Enum):
    """How to interpret a stored zero in a ratio column."""

    UNKNOWN = auto()
    # The ratio depends on the previous year, which is unavailable for the warehouse's first year.
    UNKNOWN_IN_FIRST_YEAR = auto()
    GENUINE = auto()


# The stored ratios in column order.
ZERO_POLICIES = {
    "eps": ZeroPolicy.UNKNOWN,
    "bvps": ZeroPolicy.UNKNOWN,
    "pe": ZeroPolicy.UNKNOWN,
    "pb": ZeroPolicy.UNKNOWN,
    "ps": ZeroPolicy.UNKNOWN,
    "ev_ebitda": ZeroPolicy.UNKNOWN,
    "ebit_margin": ZeroPolicy.UNKNOWN,
    "gross_margin": ZeroPolicy.UNKNOWN,
    "net_margin": ZeroPolicy.UNKNOWN,
    "roaa": ZeroPolicy.UNKNOWN_IN_FIRST_YEAR,
    "roea": ZeroPolicy.UNKNOWN_IN_FIRST_YEAR,
    "roce": ZeroPolicy.UNKNOWN_IN_FIRST_YEAR,
    "revenue_growth": ZeroPolicy.UNKNOWN_IN_FIRST_YEAR,
    "net_income_growth": ZeroPolicy.UNKNOWN_IN_FIRST_YEAR,
    "current_ratio": ZeroPolicy.UNKNOWN,
    "quick_ratio": ZeroPolicy.UNKNOWN,
    "interest_coverage_ratio": ZeroPolicy.UNKNOWN,
    "days_sales_outstanding": ZeroPolicy.GENUINE,
    "days_inventory_outstanding": ZeroPolicy.GENUINE,
    "inventory_turnover": ZeroPolicy.GENUINE,
    "total_asset_turnover": ZeroPolicy.GENUINE,
    "days_payable_outstanding": ZeroPolicy.UNKNOWN_IN_FIRST_YEAR,
    "payable_turnover": ZeroPolicy.UNKNOWN_IN_FIRST_YEAR,
    "cash_conversion_cycle": ZeroPolicy.UNKNOWN_IN_FIRST_YEAR,
    "debt_to_equity_ratio": ZeroPolicy.GENUINE,
    "debt_to_assets_ratio": ZeroPolicy.GENUINE,
    "operating_cash_flow_to_revenue_ratio": ZeroPolicy.UNKNOWN,
    "operating_cash_flow_to_total_assets_ratio": ZeroPolicy.UNKNOWN,
    "operating_cash_flow_to_equity_ratio": ZeroPolicy.UNKNOWN,
    "operating_cash_flow_per_share": ZeroPolicy.UNKNOWN,
}
RATIO_NAMES = tuple(ZERO_POLICIES)


def normalized_ticker() -> Column:
    """Return the ticker uppercased and trimmed of spaces. Other whitespace is preserved for manual review."""
    return upper(trim("ticker"))


def needs_ticker_normalization() -> Column:
    return col("ticker") != normalized_ticker()


def normalize_tickers(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Normalize tickers and deduplicate by ``key``, preferring an already normalized ticker, then the smallest one."""
    normalized_df = df.withColumns(
        {
            "ticker": normalized_ticker(),
            "was_respelled": needs_ticker_normalization(),
            "spelling": col("ticker"),
        }
    )
    return keep_first(normalized_df, key, ["was_respelled", "spelling"]).select(
        df.columns
    )


def clean_companies(companies: DataFrame) -> DataFrame:
    """Lowercase and trim company and industry names, then apply ``normalize_tickers``."""
    name_columns = {
        name: lower(trim(name)) for name in ("company_name", "industry_name")
    }
    return normalize_tickers(
        companies.select("ticker", *name_columns).withColumns(name_columns), ["ticker"]
    )


def with_normalized_key(df: DataFrame, years: range) -> DataFrame:
    """Normalize the key of an annual table. A year that is unparseable or outside ``years`` becomes null.

    Rows with a null ticker are never duplicates of each other, so ``unnamed_row`` gives each a unique key.
    """
    year = parse_year("year")
    return df.withColumns(
        {
            "ticker": normalized_ticker(),
            "year": when(within(year, years), year),
            "unnamed_row": expr("IF(ticker IS NULL, row_seq, NULL)"),
        }
    )


def normalize_and_deduplicate(df: DataFrame, years: range) -> DataFrame:
    """Keep the last stored row per valid key. Keys are normalized first, so ``aaa`` and ``AAA`` are duplicates."""
    valid_df = with_normalized_key(df, years).filter("year IS NOT NULL")
    return keep_last(valid_df, [*ANNUAL_KEY, "unnamed_row"], ["row_seq"]).selectExpr(
        *map(quoted, df.columns)
    )


def count_dropped_rows(df: DataFrame, years: range, by: str) -> DataFrame:
    """Count the invalid-year and duplicate rows that ``normalize_and_deduplicate`` drops, grouped by column ``by``."""
    key_counts_df = (
        with_normalized_key(df, years)
        .groupBy(by, *ANNUAL_KEY, "unnamed_row")
        .agg(count("*").alias("copies"))
    )
    return key_counts_df.groupBy(by).agg(
        expr("sum(copies) AS rows_before"),
        expr("sum(IF(year IS NULL, copies, 0)) AS bad_year_rows"),
        expr("sum(IF(year IS NULL, 0, copies - 1)) AS duplicate_rows"),
    )


def clean_statement(statement_df: DataFrame, years: range) -> DataFrame:
    """Normalize and deduplicate a stored statement table, and replace NaN amounts with nulls."""
    select_exprs = [
        (
            f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
            if sql_type == "double"
            else quoted(name)
        )
        for name, sql_type in statement_df.dtypes
    ]
    return normalize_and_deduplicate(statement_df, years).selectExpr(*select_exprs)


def clean_ratio_values(ratios_df: DataFrame, first_year: int) -> DataFrame:
    """Replace NaN, infinities and zeros that mean "unknown" with nulls, in a single pass over all ratios."""
    return ratios_df.selectExpr(
        *[
            (
                f"IF({_invalid_ratio_sql(name, first_year)}, NULL, {name}) AS {name}"
                if name in ZERO_POLICIES
                else quoted(name)
            )
            for name in ratios_df.columns
        ]
    )


def invalid_ratio_count(first_year: int) -> Column:
    """Return the number of ratios in a row that ``clean_ratio_values`` replaces with null."""
    return expr(
        " + ".join(
            f"IF({_invalid_ratio_sql(name, first_year)}, 1, 0)" for name in RATIO_NAMES
        )
    )


def clean_ratios(ratios_df: DataFrame, years: range) -> DataFrame:
    """Normalize and deduplicate the stored ratio table, and replace invalid values with nulls."""
    return clean_ratio_values(normalize_and_deduplicate(ratios_df, years), years.start)


def _invalid_ratio_sql(ratio: str, first_year: int) -> str:
    zero_is_unknown = {
        ZeroPolicy.UNKNOWN: "true",
        ZeroPolicy.UNKNOWN_IN_FIRST_YEAR: f"year = {first_year}",
        ZeroPolicy.GENUINE: "false",
    }
    return f"isnan({ratio}) OR abs({ratio}) = double('inf') OR ({ratio} = 0 AND {zero_is_unknown[ZERO_POLICIES[ratio]]})"
