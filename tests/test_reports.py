"""Tests for reports and data quality checks against hand-calculated results. All rows and malformed bodies are synthetic."""

import math
import statistics
from datetime import date, timedelta

import pytest

from tests.market import (
    make_annual_response,
    make_bar,
    make_quarterly_response,
    quote,
    make_quote_response,
    collect_sorted_rows,
    statement,
    make_tick,
)
from tickerloom.queries.index import all_queries
from tickerloom.sources.feeds import (
    INCOME_WIDE,
    LISTING,
    PRICE_FEED,
    QUOTE_RESPONSES,
    STATEMENT_RESPONSES,
    VENDOR_RATIOS,
)
from tickerloom.warehouse import tables

UNCLEANED_RATIOS = tables.RATIOS.with_columns({"year": "string"})


@pytest.fixture
def query(spark, market):
    return lambda name: all_queries()[name](spark, market.context)


def store_ratios(market, *rows: tuple, table: tables.Table = tables.RATIOS) -> None:
    """Store (ticker, year, P/E) rows with a zero-based ``row_seq``."""
    market.store(
        table,
        *[
            dict(zip(("row_seq", "ticker", "year", "pe"), (n, *row)))
            for n, row in enumerate(rows)
        ],
    )


def land_capital(market, ticker: str, shares_by_year: dict) -> None:
    capital = {year: shares * 10_000 for year, shares in shares_by_year.items()}
    market.land(
        STATEMENT_RESPONSES,
        make_annual_response(
            ticker,
            1,
            statement(("charter_capital", capital), ("owners_equity", capital)),
        ),
    )


def test_preview_shows_first_five_quotes_of_latest_valid_response(market, query):
    volumes = [2.5, -1234567.5, 999_999_999.5, 1, "n/a", 6]
    days = [
        "2024-04-03T00:00:00",
        "2024-04-02",
        "2024-04-01",
        None,
        "2024-03-28",
        "2024-03-27",
    ]
    latest_valid_response = make_quote_response(
        " aaa",
        "backfill",
        *[quote(day, 1, totalVolume=volume) for day, volume in zip(days, volumes)],
    )
    market.land(
        QUOTE_RESPONSES,
        make_quote_response("AAA", "backfill", quote("2020-01-02", 9)),
        latest_valid_response,
        make_quote_response("AAA", "backfill"),
    )
    assert collect_sorted_rows(
        query("preview_quotes"), "position", "volume_text", "date_text"
    ) == [
        (1, "           2", "03/04/2024"),
        (2, "  -1,234,568", "02/04/2024"),
        (3, " ###,###,###", "01/04/2024"),
        (5, None, "28/03/2024"),
    ]


def test_duplicate_labels_coalesce_to_first_non_null_per_year_including_zero(
    market, query
):
    body = statement(
        ("x", {2020: 0, 2021: None, 2022: None}),
        ("X", {2020: 9}),
        ("x", {2020: 5, 2021: 6, 2022: None}),
    )
    market.land(STATEMENT_RESPONSES, make_annual_response("AAA", 1, body))
    assert collect_sorted_rows(
        query("first_non_null"), "label", "year", "value", "position", "lines"
    ) == [
        ("X", 2020, 9, 2, 1),
        ("x", 2020, 0, 1, 2),
        ("x", 2021, 6, 3, 2),
        ("x", 2022, None, None, 2),
    ]


def test_statement_matrix_has_all_template_lines_and_only_stored_years(market, query):
    market.land(
        STATEMENT_RESPONSES,
        make_annual_response("AAA", 3, statement(("cfo", {2018: 1, 2019: 2, 2025: 3}))),
    )
    assert collect_sorted_rows(query("statement_matrix")) == [
        ("AAA", "cash_direct", 1, "sales_receipts", "sales_receipts", *[None] * 7),
        ("AAA", "cash_direct", 2, "cfo", "cfo", 2, *[None] * 5, 3),
    ]


def test_ratio_report_groups_cleaned_values_under_headings(market, query):
    store_ratios(
        market, ("aaa", 2019, 1.25), ("AAA", 2020, math.inf), (None, 2019, 9.0)
    )
    assert collect_sorted_rows(
        query("ratio_report_layout"),
        "ticker",
        "ordinal",
        "label",
        "is_heading",
        "heading",
        "y2019",
        "y2020",
    ) == [
        ("AAA", 1, "Định giá", True, "valuation", None, None),
        ("AAA", 2, "P/E", False, "valuation", 1.25, None),
        ("AAA", 3, "Sinh lời", True, "returns", None, None),
        ("AAA", 4, "ROAA, %", False, "returns", None, None),
    ]


def test_accounting_identities_have_one_vnd_tolerance_and_require_all_items(
    market, query
):
    balance = {
        "total_assets": 10,
        "total_funding": 11,
        "current_assets": 4,
        "long_term_assets": 8,
        "liabilities": 5,
    }
    cash_flow = {"cfo": 3, "cfi": -1, "cff": 0, "net_cash_flow": 2, "closing_cash": 7}
    items_by_type = {1: balance | {"cash_and_equivalents": 9}, 4: cash_flow}
    lines_by_type = {
        report_type: [(item, {2020: value}) for item, value in items.items()]
        for report_type, items in items_by_type.items()
    }
    market.land(
        STATEMENT_RESPONSES,
        *[
            make_annual_response("AAA", report_type, statement(*lines))
            for report_type, lines in lines_by_type.items()
        ],
    )
    assert collect_sorted_rows(
        query("accounting_identities"), "rule", "stated", "expected", "holds"
    ) == [
        ("asset_parts", 10, 12, False),
        ("balanced", 10, 11, True),
        ("cash_agrees", 7, 9, False),
        ("cash_parts", 2, 2, True),
    ]


def test_quarter_grid_counts_distinct_attempts_per_quarter(market, query):
    market.list_companies("AAA", " aaa", " ")
    failed_response = make_quarterly_response("AAA", 2020, 2, data="[]", ingest_seq=99)
    responses = [
        make_quarterly_response("AAA", 2020, 1),
        make_quarterly_response("aaa", 2020, 1, status=500),
        failed_response,
        failed_response,
        make_quarterly_response("AAA", 2019, 4),
    ]
    market.land(STATEMENT_RESPONSES, *responses)
    states = [row[3:] for row in collect_sorted_rows(query("quarter_grid"))]
    assert states == [(2, "available"), (1, "unavailable"), *[(0, "not_asked")] * 22]


def test_reconciliation_requires_four_quarters_summing_to_annual_value(market, query):
    market.list_companies("AAA")
    market.land(
        INCOME_WIDE,
        *[{"ticker": "AAA", "year": 2020 + n, "net_sales": 5.0 + n} for n in range(4)],
    )
    periods = [
        (year, quarter) for year in (2020, 2021, 2022) for quarter in range(1, 5)
    ][:-1]
    market.land(
        STATEMENT_RESPONSES,
        *[make_quarterly_response("AAA", *period) for period in periods],
    )
    revenue_df = (
        query("quarterly_annual_reconciliation")
        .filter("item = 'net_revenue'")
        .drop("ticker", "item")
    )
    assert collect_sorted_rows(revenue_df) == [
        (2020, 5, 4, 4, "agrees"),
        (2021, 6, 4, 4, "differs"),
        (2022, 7, 3, 3, "incomplete"),
    ]


def test_computed_ratios_are_compared_with_mean_of_nonzero_vendor_values(market, query):
    land_capital(market, "AAA", {2020: 10})
    market.land(INCOME_WIDE, {"ticker": "AAA", "year": 2020, "parent_share": 30.0})
    vendor_rows = [{"eps": 1.0, "bvps": 0.0, "pe": 5.0, "ingest_seq": 99}] * 2 + [
        {"eps": 3.0},
        {"eps": math.nan},
    ]
    market.land(
        VENDOR_RATIOS, *[{"ticker": "aaa", "year": 2020, **row} for row in vendor_rows]
    )
    assert collect_sorted_rows(query("vendor_ratio_reconciliation")) == [
        ("AAA", 2020, "eps", 3, 2, 1.5)
    ]


def test_daily_valuation_uses_latest_complete_prior_year(market, query):
    land_capital(market, "AAA", {2020: 10, 2022: 99})
    market.land(
        INCOME_WIDE,
        {"ticker": "AAA", "year": 2020, "parent_share": -500.0, "net_sales": 0.0},
    )
    market.store(
        tables.PRICES,
        make_bar("AAA", "2020-12-31", 2.0),
        make_bar("AAA", "2024-01-02", 2.0),
    )
    assert collect_sorted_rows(query("daily_valuation").drop("ticker", "date")) == [
        (None,) * 5,
        (2020, 20_000, -40, 0.2, None),
    ]


def test_monthly_bars_ignore_nulls_and_compare_only_consecutive_months(market, query):
    market.land(
        PRICE_FEED,
        make_tick("AAA", "2024-01-02", 4.0, high=5.0, volume=1),
        make_tick("AAA", "2024-01-03", math.nan, open=3.0, low=2.0, volume=2),
        make_tick("AAA", "2024-02-29", 6.0),
        make_tick("AAA", "2024-04-01", 7.0),
    )
    assert collect_sorted_rows(query("monthly_bars").drop("ticker")) == [
        (date(2024, 1, 1), 3, 5, 2, 4, 3, 2, None),
        (date(2024, 2, 1), None, None, None, 6, None, 1, 1.5),
        (date(2024, 4, 1), None, None, None, 7, None, 1, None),
    ]


def test_invalid_bars_are_reported_once_per_violation(market, query):
    bars = {
        "A": (None, {"open": 0.0}),
        "B": (2.0, {"high": 1.0, "low": 3.0}),
        "C": (2.0, {"low": 3.0, "volume": -1}),
    }
    market.land(
        PRICE_FEED,
        *[
            make_tick(ticker, "2024-01-02", close, **extra_fields)
            for ticker, (close, extra_fields) in bars.items()
        ],
    )
    market.land(PRICE_FEED, make_tick("SOUND", "2024-01-02", 1.0, high=1.0, volume=0))
    assert collect_sorted_rows(query("suspect_bars"), "ticker", "problem") == [
        *[("A", "missing_close"), ("A", "not_positive")],
        *[("B", "close_outside_range"), ("B", "high_below_low")],
        *[("C", "close_outside_range"), ("C", "negative_volume")],
    ]


def test_price_reconciliation_is_limited_to_stored_tickers_and_date_range(
    market, query
):
    stored_closes = {2: 1.0, 3: math.nan, 4: 1.0, 5: 1.0, 9: 1.0}
    feed_closes = {1: 1.0, 2: 1.0, 3: None, 4: 3.5, 5: None, 8: 1.0}
    market.store(
        tables.PRICES,
        *[
            make_bar("AAA", f"2024-01-0{day}", close)
            for day, close in stored_closes.items()
        ],
    )
    market.land(
        PRICE_FEED,
        *[
            make_tick(ticker, f"2024-01-0{day}", close)
            for day, close in feed_closes.items()
            for ticker in ("aaa", "B")
        ],
    )
    assert collect_sorted_rows(query("price_source_reconciliation")) == [
        ("AAA", 2024, 2, 2, 1, 1, 2.5)
    ]


def test_high_water_mark_is_max_date_across_all_tickers(market, query):
    market.list_companies("DUE", "LAG", "lag")
    market.store(
        tables.PRICES,
        make_bar("DUE", "2025-10-24", None),
        make_bar("LAG", "2025-10-20", 1.0),
    )
    columns = ("ticker", "days_behind", "state")
    assert collect_sorted_rows(query("price_high_water_mark"), *columns) == [
        ("DUE", 0, "due"),
        ("LAG", 4, "lagging"),
        ("lag", None, "empty"),
    ]
    market.store(
        tables.PRICES,
        make_bar("DUE", "2025-11-05", 1.0),
        make_bar("LAG", "2025-11-04", 1.0),
    )
    assert collect_sorted_rows(query("price_high_water_mark"), *columns)[:2] == [
        ("DUE", 0, "current"),
        ("LAG", 1, "current"),
    ]


def test_primary_key_check_compares_keys_without_normalization(market, query):
    keys = [
        ("A", "2020"),
        ("A", "2020"),
        ("a", "2020"),
        ("A", " 2020"),
        ("", ""),
        (None, None),
        (None, None),
    ]
    store_ratios(market, *keys, table=UNCLEANED_RATIOS)
    market.land(
        PRICE_FEED,
        *[
            make_tick("A", time, 1.0)
            for time in ("2024-01-02 01:00", "2024-01-02 23:00", None)
        ],
    )
    assert collect_sorted_rows(query("check_primary_key")) == [
        ("price_feed", "A", None, 1, "null_key"),
        ("price_feed", "A", "2024-01-02", 2, "duplicate"),
        ("ratio", None, None, 2, "null_key"),
        ("ratio", "A", "2020", 2, "duplicate"),
    ]


def test_foreign_key_check_counts_orphans_and_flags_those_fixable_by_normalization(
    market, query
):
    market.list_companies(" aaa")
    store_ratios(market, (" aaa",), ("AAA\t",), ("AAA\t",), (None,))
    market.land(QUOTE_RESPONSES, make_quote_response("", "today"))
    assert collect_sorted_rows(query("check_foreign_key")) == [
        ("quote_payloads", "", 1, False),
        ("ratio", "AAA\t", 2, True),
    ]


def test_range_check_flags_unparseable_and_out_of_range_periods_but_ignores_nulls(
    market, query
):
    store_ratios(
        market,
        *[("A", year) for year in (" 2025 ", None, "2020.0", "2018", "9" * 20)],
        table=UNCLEANED_RATIOS,
    )
    market.land(
        STATEMENT_RESPONSES,
        *[make_quarterly_response("a", 2026, 0, status=500, ingest_seq=99)] * 2,
        make_quarterly_response("A", None, None),
    )
    assert collect_sorted_rows(query("check_ranges")) == [
        ("quarterly", 99, "quarter_range", "a", "0"),
        ("quarterly", 99, "year_range", "a", "2026"),
        ("ratio", 2, "year_unreadable", "A", "2020.0"),
        ("ratio", 3, "year_range", "A", "2018"),
        ("ratio", 4, "year_range", "A", "9" * 20),
    ]


def test_length_check_counts_code_points_and_required_check_accepts_empty_string(
    market, query
):
    rocket = "\N{ROCKET}"
    market.land(
        LISTING,
        {"symbol": rocket * 10},
        {"symbol": ""},
        *[{"icb_name3": rocket * 201, "ingest_seq": 99}] * 2,
    )
    market.land(
        STATEMENT_RESPONSES,
        make_annual_response(None, 1, None),
        make_quarterly_response(" " * 11, 2020, None),
    )
    assert collect_sorted_rows(
        query("check_required_and_length").drop("ingest_seq")
    ) == [
        ("listing", "icb_name3", "too_long", 201),
        ("listing", "symbol", "required", None),
        ("statement_payloads", "quarter", "required", None),
        ("statement_payloads", "ticker", "too_long", 11),
    ]


def test_benchmarks_rank_ties_equally_and_interpolate_median_for_even_peer_count(
    market, query
):
    market.store(
        tables.COMPANIES,
        *[{"ticker": ticker, "industry_name": " Ships"} for ticker in "ABCDE"],
        {"ticker": "F"},
    )
    store_ratios(
        market,
        *[
            (ticker, 2020, pe)
            for ticker, pe in zip("ABCDEF", (8.0, 8.0, 3.0, -1.0, 0.0, 99.0))
        ],
    )
    assert collect_sorted_rows(
        query("industry_ratio_benchmarks"),
        "ticker",
        "peers",
        "peer_median",
        "peer_rank",
    ) == [(ticker, 4, 5.5, rank) for ticker, rank in zip("ABCD", (1, 1, 3, 4))]


def test_industry_leaders_returns_top_five_with_share_of_industry_total(market, query):
    for ticker, shares in zip("GFEDCBA", (5, 1, 1, 1, 1, 1, -3)):
        land_capital(market, ticker, {2020: shares})
        market.land(
            PRICE_FEED,
            make_tick(ticker, "2020-12-31", 2.0),
            make_tick(ticker, "2021-01-04", 9.0),
        )
        market.land(VENDOR_RATIOS, {"ticker": ticker, "year": 2020, "pe": 1.0})
    market.store(
        tables.COMPANIES,
        *[{"ticker": ticker, "industry_name": "ships"} for ticker in "ABCDEFG"],
    )
    assert collect_sorted_rows(
        query("industry_leaders").drop("industry_name", "year")
    ) == [
        (1, "G", 10_000, 0.5),
        *[(position, ticker, 2000, 0.1) for position, ticker in enumerate("BCDE", 2)],
    ]


def test_industry_totals_keep_unlisted_companies_as_null_group_at_each_rollup_level(
    market, query
):
    market.land(
        LISTING,
        {"symbol": "A", "icb_name2": "old"},
        {"symbol": " a", "icb_name2": "x", "icb_name3": "y"},
    )
    income_rows = [
        {"ticker": "A", "net_sales": 5.0, "parent_share": -1.0},
        {"ticker": "B", "parent_share": 3.0},
    ]
    market.land(INCOME_WIDE, *[{"year": 2020, **row} for row in income_rows])
    listed_totals = (1, 1, 5, -1)
    unlisted_group = (None, None, None, 1, 0, None, 3)
    assert collect_sorted_rows(query("industry_totals").drop("year")) == [
        (0, None, None, None, 2, 1, 5, 2),
        *[(1, *unlisted_group), (1, "x", None, None, *listed_totals)],
        *[(2, *unlisted_group), (2, "x", "y", None, *listed_totals)],
        *[(3, *unlisted_group), (3, "x", "y", None, *listed_totals)],
    ]


def test_replace_by_ticker_drops_years_missing_from_feed(market, query):
    market.list_companies("AAA")
    keys = [("aaa", 2019), ("AAA", 2020), (" bbb", 2020), (None, 2020)]
    market.store(
        tables.INCOME,
        *[
            {"row_seq": n, "ticker": ticker, "year": year}
            for n, (ticker, year) in enumerate(keys)
        ],
    )
    market.land(
        INCOME_WIDE,
        *[{"ticker": ticker, "year": 2021, "cogs": -2.0} for ticker in ("AAA", "BBB")],
    )
    assert collect_sorted_rows(query("replace_by_ticker")) == [
        ("AAA", 2021, [None, -2, *[None] * 6], "feed"),
        ("BBB", 2020, [None] * 8, "stored"),
    ]


def test_beta_is_two_when_stock_returns_are_twice_market_returns(market, query):
    days = [str(date(2024, 1, 1) + timedelta(n)) for n in range(21)]
    market.land(
        PRICE_FEED,
        *[make_tick("SWING", day, 2.0 - n % 2) for n, day in enumerate(days)],
    )
    market.land(
        PRICE_FEED,
        *[make_tick("FLAT", day, 5.0) for day in days],
        *[make_tick("RARE", day, 1.0) for day in days[::2]],
    )
    expected_volatility = statistics.stdev(
        [math.log(2), -math.log(2)] * 10
    ) * math.sqrt(252)
    assert collect_sorted_rows(query("price_risk")) == [
        ("FLAT", 2024, 20, 0, 0, 1),
        ("RARE", 2024, 0, None, None, 1),
        ("SWING", 2024, 20, pytest.approx(expected_volatility), pytest.approx(2), 0.5),
    ]


def test_industry_index_tracks_prices_and_ignores_share_issues_and_delistings(
    market, query
):
    market.store(
        tables.COMPANIES,
        *[{"ticker": ticker, "industry_name": "ships"} for ticker in "AB"],
    )
    land_capital(market, "A", {2022: 1, 2023: 5})
    land_capital(market, "B", {2020: 1, 2023: 0})
    closes = {
        "2023-12-28": 1.0,
        "2023-12-29": 3.0,
        "2024-01-02": 3.0,
        "2024-01-03": 3.0,
    }
    market.land(
        PRICE_FEED, *[make_tick("A", day, close) for day, close in closes.items()]
    )
    market.land(
        PRICE_FEED,
        make_tick("B", "2023-12-28", 1.0),
        make_tick("B", "2024-01-02", 1.0),
        make_tick("B", "2024-01-03", -1.0),
    )
    assert collect_sorted_rows(query("industry_price_index").drop("industry_name")) == [
        (date(2023, 12, 29), 2, 4000, 2, 200),
        (date(2024, 1, 2), 2, 16_000, 1, 200),
        (date(2024, 1, 3), 1, 15_000, 1, 200),
    ]


def test_backtest_buys_after_publication_and_keeps_ties_in_same_quintile(market, query):
    store_ratios(
        market,
        *[(ticker, 2020, pe) for ticker, pe in zip("ABCD", (4.0, 4.0, 9.0, 1.0))],
    )
    for ticker, exit_price in zip("ABC", (2.0, 4.0, 12.0)):
        market.land(
            PRICE_FEED,
            make_tick(ticker, "2021-06-30", 2.0),
            make_tick(ticker, "2021-07-01", 99.0),
            make_tick(ticker, "2022-01-03", exit_price),
        )
    assert collect_sorted_rows(query("ratio_backtest")) == [
        ("pe", 2020, 1, 2, 1.5, 1.5, 0.5),
        ("pe", 2020, 4, 1, 6, 6, 2),
    ]
