"""Tests for the ratio formulas, covering a worked example and edge cases."""

import math
from datetime import date, datetime

import pytest

from tests.market import (
    MarketFixture,
    make_annual_response,
    create_df,
    collect_sorted_rows,
    statement,
)
from tickerloom.operators.cleaning import RATIO_NAMES
from tickerloom.operators.prices import get_year_end_closes
from tickerloom.plans.ratios import load_ratios, refresh_ratios
from tickerloom.sources import feeds
from tickerloom.warehouse import tables

BALANCE = {
    "charter_capital": (1_000_000, 1_000_000),
    "owners_equity": (1_500_000, 1_750_000),
    "total_equity": (1_520_000, 1_780_000),
    "total_assets": (3_000_000, 3_400_000),
    "current_assets": (900_000, 1_100_000),
    "inventory": (300_000, 350_000),
    "current_liabilities": (600_000, 800_000),
    "payables": (200_000, 300_000),
    "st_debt": (100_000, 120_000),
    "current_lt_debt": (20_000, 30_000),
    "lt_debt": (400_000, 450_000),
    "convertible_bonds": (0, 80_000),
}
INCOME = {
    "net_sales": (2_000_000, 2_500_000),
    "cogs": (-1_200_000, -1_500_000),
    "loan_interest": (-50_000, -40_000),
    "profit_before_tax": (250_000, 360_000),
    "net_result": (200_000, 288_000),
    "parent_share": (180_000, 270_000),
}
VENDOR_RATIO_VALUES = {
    "ev_ebitda": (6.123, 7.456),
    "gross_margin": (0.4, 0.4),
    "net_margin": (0.1, 0.1152),
    "current_ratio": (1.5, 1.375),
    "dso": (30.4, 28.6),
    "dio": (91.25, 79.083),
    "inventory_turnover": (4.0, 4.6154),
    "asset_turnover": (0.667, 0.781),
    "debt_to_equity": (0.3467, 0.3886),
}
# Calculated by hand for 2019 and 2020.
EXPECTED_RATIOS = {
    "eps": (1800, 2700),
    "bvps": (15000, 17500),
    "pe": (10, 12),
    "pb": (1.2, 1.85),
    "ps": (0.9, 1.3),
    "ev_ebitda": (6.12, 7.46),
    "ebit_margin": (15, 16),
    "gross_margin": (40, 40),
    "net_margin": (10, 11.52),
    "roaa": (0, 9),
    "roea": (0, 16.36),
    "roce": (0, 16),
    "revenue_growth": (0, 25),
    "net_income_growth": (0, 50),
    "current_ratio": (1.5, 1.38),
    "quick_ratio": (1, 0.94),
    "interest_coverage_ratio": (6, 10),
    "days_sales_outstanding": (30.4, 28.6),
    "days_inventory_outstanding": (91.25, 79.08),
    "inventory_turnover": (4, 4.62),
    "total_asset_turnover": (0.67, 0.78),
    "days_payable_outstanding": (0, 60.83),
    "payable_turnover": (0, 6),
    "cash_conversion_cycle": (0, 47),
    "debt_to_equity_ratio": (34.67, 38.86),
    "debt_to_assets_ratio": (17.33, 20),
    "operating_cash_flow_to_revenue_ratio": (11, 12.4),
    "operating_cash_flow_to_total_assets_ratio": (7.33, 9.12),
    "operating_cash_flow_to_equity_ratio": (14.67, 17.71),
    "operating_cash_flow_per_share": (2200, 3100),
}


def land_company(market, ticker, years, balance=None, income=None, supplied=None):
    """Write a company's financials to the landing zone. Each input maps an item to one value per year."""

    def build_yearly_rows(values_by_item):
        return [
            {
                "ticker": ticker,
                "year": year,
                **{k: v[n] for k, v in values_by_item.items()},
            }
            for n, year in enumerate(years)
        ]

    market.land(
        feeds.VENDOR_RATIOS, *build_yearly_rows(supplied or {"pe": [1.0] * len(years)})
    )
    if income:
        market.land(feeds.INCOME_WIDE, *build_yearly_rows(income))
    if balance:
        body = statement(
            *[(item, dict(zip(years, values))) for item, values in balance.items()]
        )
        market.land(feeds.STATEMENT_RESPONSES, make_annual_response(ticker, 1, body))


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> MarketFixture:
    market = MarketFixture(spark, tmp_path_factory.mktemp("ratios"))
    land_company(market, "WORKED", [2019, 2020], BALANCE, INCOME, VENDOR_RATIO_VALUES)
    market.land(
        feeds.STATEMENT_RESPONSES,
        make_annual_response(
            "WORKED", 3, statement(("cfo", {2019: 220_000, 2020: 310_000}))
        ),
    )
    closes = {
        "2019-12-31": 18.0,
        "2020-12-30": 32.4,
        "2020-12-31": math.nan,
        "2021-03-01": 40.0,
    }
    bars = [
        {"ticker": "WORKED", "time": datetime.fromisoformat(day), "close": close}
        for day, close in closes.items()
    ]
    market.land(feeds.PRICE_FEED, *bars)
    years = [2020, 2021, 2022]
    land_company(
        market,
        "GROWTH",
        years,
        income={"net_sales": [100, None, 150], "parent_share": [-100, -50, -50]},
    )
    land_company(
        market,
        "GAP",
        years,
        {"total_assets": [100, None, 300]},
        {"net_result": [20, 20, 20]},
    )
    land_company(
        market,
        "ZEROS",
        [2020, 2021],
        {
            "payables": [0, 0],
            "total_assets": [9, 9],
            "st_debt": [1, 1],
            "lt_debt": [1, 1],
            "current_lt_debt": [1, 1],
        },
        {
            "net_sales": [0, 100],
            "cogs": [-5, -5],
            "loan_interest": [0, 0],
            "profit_before_tax": [7, -7],
        },
    )
    land_company(
        market,
        "BARE",
        [2012, 2015, 2021],
        supplied={"dio": [None, 5.0, None], "pe": [1.0, None, 1.0]},
    )
    market.list_companies("WORKED", " growth", "GAP", "ZEROS", "BARE", "ABSENT")
    return market


def collect_by_ticker_and_year(result) -> dict:
    return {(row.ticker, row.year): row for row in result.rows.collect()}


@pytest.fixture(scope="module")
def raw(loaded) -> dict:
    return collect_by_ticker_and_year(load_ratios(loaded.context))


@pytest.fixture(scope="module")
def cleaned(loaded, raw) -> dict:
    return collect_by_ticker_and_year(refresh_ratios(loaded.context))


@pytest.mark.parametrize("ratio", RATIO_NAMES)
def test_ratio_matches_worked_example(raw, cleaned, ratio):
    assert (raw["WORKED", 2019][ratio], raw["WORKED", 2020][ratio]) == pytest.approx(
        EXPECTED_RATIOS[ratio], rel=1e-14
    )
    assert cleaned["WORKED", 2019][ratio] == (raw["WORKED", 2019][ratio] or None)


def test_growth_forward_fills_gaps_and_uses_signed_base(raw):
    assert [raw["GROWTH", year].revenue_growth for year in (2020, 2021, 2022)] == [
        0,
        0,
        50,
    ]
    assert raw["GROWTH", 2021].net_income_growth == -50


def test_averages_use_last_non_null_prior_year(raw):
    assert raw["GAP", 2022].roaa == 10


def test_cleaning_keeps_imputed_zero_when_history_starts_later(cleaned):
    assert cleaned["GAP", 2020].roaa == 0


def test_division_by_zero_is_infinite_before_cleaning_and_null_after(raw, cleaned):
    row = raw["ZEROS", 2021]
    assert (row.revenue_growth, row.payable_turnover, row.days_payable_outstanding) == (
        math.inf,
        math.inf,
        0,
    )
    assert (
        raw["ZEROS", 2020].interest_coverage_ratio,
        row.interest_coverage_ratio,
    ) == (math.inf, -math.inf)
    row = cleaned["ZEROS", 2021]
    assert (row.revenue_growth, row.payable_turnover, row.days_payable_outstanding) == (
        None,
        None,
        0,
    )


def test_debt_ratio_is_null_if_any_debt_item_is_missing(raw):
    assert raw["ZEROS", 2021].debt_to_assets_ratio is None


def test_company_without_statements_keeps_vendor_years(raw, cleaned):
    assert sorted(year for ticker, year in raw if ticker == "BARE") == [2012, 2021]
    assert [year for ticker, year in cleaned if ticker == "BARE"] == [2021]
    assert raw["BARE", 2021].roaa is None


def test_cash_conversion_cycle_requires_inventory_days_in_at_least_one_year(raw):
    assert (
        raw["BARE", 2021].cash_conversion_cycle,
        raw["ZEROS", 2021].cash_conversion_cycle,
    ) == (0, None)


def test_ticker_missing_from_vendor_feed_is_recorded_as_failed(loaded, raw):
    assert loaded.stored(tables.failed_tickers("load_ratios"), "ticker") == [
        ("ABSENT",)
    ]


def test_year_end_closes_include_delisted_company_when_current_year_is_set(spark):
    bars_df = create_df(
        spark,
        "ticker string, date date, close double",
        [("OLD", date(2020, 6, 1), 5.0)],
    )
    assert collect_sorted_rows(get_year_end_closes(bars_df)) == []
    assert collect_sorted_rows(get_year_end_closes(bars_df, current_year=2025)) == [
        ("OLD", 2020, date(2020, 6, 1), 5.0)
    ]
