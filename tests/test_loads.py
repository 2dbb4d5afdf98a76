"""Tests for the company, statement, archive and rebuild jobs. All responses are synthetic."""

from datetime import datetime

import pytest

from tests.market import (
    MarketFixture,
    make_annual_response,
    make_bar,
    make_quarterly_response,
    quote,
    make_quote_response,
    collect_sorted_rows,
    statement,
)
from tickerloom.operators.checks import RuleViolationError
from tickerloom.plans import (
    archives,
    cleaning,
    companies,
    constraints,
    datasets,
    documents,
    pending,
    rebuild,
    statements,
    updates,
)
from tickerloom.queries import quarterly
from tickerloom.sources import feeds
from tickerloom.streaming.prices import LATEST_POLLS
from tickerloom.warehouse import tables


def land_exchange_members(market: MarketFixture, *symbols: str) -> None:
    market.land(
        feeds.EXCHANGE_MEMBERS,
        *[{"exchange": "HOSE", "symbol": symbol} for symbol in symbols],
    )


def test_update_companies_upserts_listed_non_financial_companies(market):
    market.store(
        tables.COMPANIES, {"ticker": "AAA", "company_name": "old"}, {"ticker": "GONE"}
    )
    land_exchange_members(market, "AAA", "aaa", "BANK", "NEW ", None)
    market.land(feeds.EXCHANGE_MEMBERS, {"exchange": "UPCOM", "symbol": "SMALL"})
    market.land(
        feeds.LISTING,
        {"symbol": " aaa\t", "organ_name": None, "com_type_code": "CT"},
        {"symbol": "NEW", "organ_name": "fits", "com_type_code": None},
        {"symbol": "NEW", "organ_name": "x" * 301},
        {"symbol": "BANK", "com_type_code": "NH"},
        {"symbol": "SMALL"},
    )
    merged_df = companies.update_companies(market.context).rows
    assert collect_sorted_rows(merged_df, "ticker", "company_name", "action") == [
        ("AAA", None, "updated"),
        ("GONE", None, "kept"),
        ("NEW", "fits", "inserted"),
    ]
    assert companies.update_companies(market.context).counts == {"quarantined_rows": 0}
    assert market.stored(tables.COMPANIES) == collect_sorted_rows(
        merged_df.drop("action")
    )
    assert market.stored(tables.REJECTED_LISTING, "ticker", "problem") == [
        ("NEW", "organ_name_too_long")
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 1])
def test_remove_delisted_cascades_only_to_delisted_company_rows(
    market, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(companies, "MAX_BROADCAST_TICKERS", broadcast_limit)
    market.list_companies(" aaa", "GONE")
    land_exchange_members(market, "AAA")
    market.store(
        tables.PRICES,
        make_bar(" aaa", "2025-01-02", 1.0),
        make_bar("GONE", "2024-01-02", 1.0),
    )
    market.store(tables.QUARTERLY, {"ticker": "GONE", "year": 2024, "quarter": 1})
    market.store(
        tables.RATIOS,
        *[{"ticker": ticker, "year": 2020} for ticker in ("GONE", "gone", None)],
    )
    market.store(tables.INCOME, {"ticker": " aaa", "year": 2020})
    for table in (tables.PRICE_DOCUMENTS, LATEST_POLLS):
        market.store(table, {"ticker": "GONE"}, {"ticker": "AAA"})
    folders_before = market.folders(tables.PRICES) | market.folders(tables.INCOME)

    assert companies.remove_delisted(market.context).counts == {"removed_companies": 1}
    assert (
        market.folders(tables.PRICES) | market.folders(tables.INCOME) < folders_before
    )
    assert (
        market.stored(tables.PRICE_DOCUMENTS, "ticker")
        == market.stored(LATEST_POLLS, "ticker")
        == [("AAA",)]
    )
    assert (
        market.stored(tables.COMPANIES, "ticker")
        == market.stored(tables.PRICES, "ticker")
        == [(" aaa",)]
    )
    assert market.stored(tables.QUARTERLY) == []
    assert market.stored(tables.RATIOS, "ticker") == [(None,), ("gone",)]


def test_remove_delisted_deletes_only_delisted_company_documents(market):
    market.list_companies("AAA", "GONE")
    land_exchange_members(market, "AAA")
    first_fetched_at = datetime(2025, 1, 1)
    second_fetched_at = datetime(2025, 2, 2)
    for close, fetched_at in enumerate((first_fetched_at, second_fetched_at)):
        for ticker in ("AAA", "GONE"):
            market.land(
                feeds.QUOTE_RESPONSES,
                make_quote_response(
                    ticker, "backfill", {"priceClose": close}, fetched_at=fetched_at
                ),
            )
            market.land(
                feeds.STATEMENT_RESPONSES,
                make_quarterly_response(
                    ticker, 2024, 1, data=f"[{close}]", fetched_at=fetched_at
                ),
            )
        archives.merge_price_documents(market.context)
    archives.merge_refetched_quarters(market.context)
    documents.store_quarterly_documents(market.context)

    companies.remove_delisted(market.context)
    remaining_df = archives.read_price_documents(market.warehouse)
    assert collect_sorted_rows(remaining_df, "ticker", "data", "inserted_at") == [
        ("AAA", '[{"priceClose": 1}]', first_fetched_at)
    ]
    assert market.stored(tables.QUARTERLY) == [
        ("AAA", 2024, 1, "[1]", second_fetched_at)
    ]
    assert collect_sorted_rows(
        market.sql("SELECT ticker, to_json(document) FROM @documents.quarterly")
    ) == [("AAA", "[1]")]


def test_failed_ticker_is_recorded_and_retried_on_next_run(market):
    market.list_companies("AAA", "BBB", "CCC")
    body = statement(("inventory", {2020: 1}))
    market.land(
        feeds.STATEMENT_RESPONSES,
        make_annual_response("AAA", 1, body),
        make_annual_response("BBB", 1, body, status=429, ingest_seq=77),
    )
    failures_table = tables.failed_tickers("load_balance_sheets")
    assert collect_sorted_rows(
        statements.load_balance_sheets(market.context).rows, "ticker"
    ) == [("AAA",)]
    assert market.stored(failures_table, "error") == [
        ("no response has landed",),
        ("response 77 has status 429",),
    ]

    restated_body = statement(("inventory", {2021: 2}))
    market.land(
        feeds.STATEMENT_RESPONSES,
        make_annual_response("AAA", 1, restated_body),
        make_annual_response("BBB", 1, body, ingest_seq=78),
    )
    assert collect_sorted_rows(
        statements.load_balance_sheets(market.context).rows, "ticker"
    ) == [("BBB",)]
    assert market.stored(failures_table, "ticker") == [("CCC",)]
    assert collect_sorted_rows(
        pending.plan_next_run(market.context).filter("loader = 'balance'")
    ) == [("balance", "CCC", 1, 2)]

    statements.refresh_balance_sheets(market.context)
    assert market.stored(tables.BALANCE, "ticker", "year", "inventory") == [
        ("AAA", 2021, 2),
        ("BBB", 2020, 1),
    ]


@pytest.mark.parametrize("limit", [0, 1])
def test_pending_tickers_are_broadcast_only_within_limit_and_always_loaded(
    market, monkeypatch, limit
):
    monkeypatch.setattr(pending, "MAX_BROADCAST_TICKERS", limit)
    market.list_companies("AAA")
    market.land(
        feeds.INCOME_WIDE,
        *[{"ticker": ticker, "year": 2020} for ticker in (" aaa", "OTHER")],
    )
    with pending.find_pending(
        market.context, market.warehouse.snapshot(), tables.INCOME
    ) as pending_load:
        assert pending_load.context.landing.read(feeds.INCOME_WIDE).count() == (
            1 if limit else 2
        )
    assert collect_sorted_rows(
        statements.load_income_statements(market.context).rows, "ticker"
    ) == [("AAA",)]


def land_fundamentals(market: MarketFixture, ticker: str, *years: int) -> None:
    body = statement(
        ("inventory", dict.fromkeys(years, 1)), ("cfo", dict.fromkeys(years, 2))
    )
    market.land(
        feeds.STATEMENT_RESPONSES,
        *[make_annual_response(ticker, report_type, body) for report_type in (1, 3)],
    )
    for feed in (feeds.INCOME_WIDE, feeds.VENDOR_RATIOS):
        market.land(
            feed, *[{"ticker": ticker, "year": year, "pe": 1.0} for year in years]
        )


def test_constraint_violation_rejects_entire_ticker_and_loads_others(market):
    market.list_companies("GOOD", "OLD", "TAB\t", "MIXED")
    constraints.apply_constraints(market.context)
    for ticker, years in {
        "GOOD": (2019, 2020),
        "OLD": (2012, 2020),
        "TAB": (2020,),
        "MIXED": (2020,),
    }.items():
        land_fundamentals(market, ticker, *years)
    market.land(
        feeds.STATEMENT_RESPONSES,
        make_annual_response("MIXED", 4, statement(("cfo", {2018: 1, 2020: 1}))),
    )

    outcomes = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(updates.update_fundamentals(market.context).rows)
    }
    assert {
        ticker: [outcomes[loader, ticker] for loader in updates.ANNUAL_LOADERS]
        for _, ticker in outcomes
    } == {
        "GOOD": [("loaded", 2)] * 4,
        "OLD": [("year_range", 0), ("loaded", 1), ("year_range", 0), ("year_range", 0)],
        "TAB": [("foreign_key", 0)] * 4,
        "MIXED": [("loaded", 1), ("loaded", 1), ("year_range", 0), ("loaded", 1)],
    }
    assert market.stored(
        tables.failed_tickers("load_balance_sheets"), "ticker", "error"
    ) == [
        ("OLD", "the year 2012 is outside 2019 to 2025"),
        ("TAB", "no company is spelled exactly so"),
    ]


def test_refresh_preserves_rows_of_other_tickers(market):
    market.list_companies("AAA", "BBB")
    keys = [
        (" aaa\t", 2020),
        ("AAA", 2019),
        ("BBB", 2018),
        ("BBB", 2018),
        ("bbb ", None),
        (None, 2020),
    ]
    market.store(
        tables.BALANCE,
        *[
            {"row_seq": n, "ticker": ticker, "year": year}
            for n, (ticker, year) in enumerate(keys)
        ],
    )
    rows_before = market.stored(tables.BALANCE)
    market.land(
        feeds.STATEMENT_RESPONSES,
        make_annual_response("AAA", 1, statement(("inventory", {2018: 7}))),
    )
    statements.refresh_balance_sheets(market.context)
    *other_rows, refreshed_row = market.stored(
        tables.BALANCE, "row_seq", "ticker", "year", "inventory"
    )
    assert other_rows == [(*row, None) for row in rows_before[2:]] and refreshed_row[
        1:
    ] == ("AAA", 2018, 7)


def test_rejected_refresh_preserves_existing_rows(market):
    market.list_companies("AAA")
    market.store(tables.CASH_DIRECT, {"row_seq": 1, "ticker": "AAA", "year": 2020})
    constraints.apply_constraints(market.context)
    market.land(
        feeds.STATEMENT_RESPONSES,
        make_annual_response("AAA", 4, statement(("cfo", {2018: 1, 2021: 1}))),
    )
    result = statements.refresh_cash_flows(market.context)
    assert collect_sorted_rows(result.rows, "statement", "year", "origin") == [
        ("cash_direct", 2020, "stored")
    ]
    assert result.counts == {"failed_tickers": 1}


def test_company_is_routed_to_one_cash_flow_table_by_current_method(market):
    market.list_companies("AAA", "BBB", "CCC")
    body = statement(("cfo", {2020: 1}))
    market.land(
        feeds.STATEMENT_RESPONSES,
        make_annual_response("AAA", 3, body),
        make_annual_response("AAA", 4, body),
        make_annual_response("BBB", 3, body),
    )
    assert statements.load_direct_cash_flows(market.context).counts == {
        "pending_tickers": 3,
        "failed_tickers": 1,
    }
    statements.load_indirect_cash_flows(market.context)
    assert market.stored(tables.CASH_INDIRECT, "ticker") == [("AAA",)]
    assert market.stored(tables.CASH_DIRECT, "ticker") == [("BBB",)]

    market.land(feeds.STATEMENT_RESPONSES, make_annual_response("BBB", 4, body))
    statements.refresh_cash_flows(market.context)
    assert market.stored(tables.CASH_INDIRECT, "ticker") == [("AAA",), ("BBB",)]
    assert market.stored(tables.CASH_DIRECT) == []


def test_archive_quarters_is_atomic_per_company(market):
    market.list_companies("AAA", "BAD")
    market.land(
        feeds.STATEMENT_RESPONSES,
        make_quarterly_response("AAA", 2024, 1, data="[cut"),
        *[make_quarterly_response(ticker, 2024, 1) for ticker in ("AAA", "BAD")],
        make_quarterly_response("AAA", 2024, 2, status=500),
        make_quarterly_response("AAA", 2024, 3, data='{"message":"later"}'),
        make_quarterly_response("AAA", 2019, 4, status=None),
        make_quarterly_response("BAD", 2024, 2, data="<html>"),
    )
    archive_df = archives.archive_quarters(market.context).rows
    assert collect_sorted_rows(archive_df, "ticker", "quarter") == [("AAA", 1)]
    assert market.stored(
        tables.failed_tickers("archive_quarters"), "ticker", "error"
    ) == [("BAD", "2024 Q2: malformed")]

    market.land(
        feeds.STATEMENT_RESPONSES,
        make_quarterly_response("BAD", 2024, 2),
        make_quarterly_response("AAA", 2024, 2),
    )
    archive_df = archives.archive_quarters(market.context).rows
    assert collect_sorted_rows(archive_df, "ticker", "quarter") == [
        ("AAA", 1),
        ("BAD", 1),
        ("BAD", 2),
    ]


def test_merge_refetched_quarters_updates_load_time_and_rejects_invalid_periods(market):
    old_load_time = datetime(2025, 1, 1)
    new_load_time = datetime(2025, 11, 3)
    market.store(
        tables.QUARTERLY,
        *[
            {"ticker": "AAA", "year": year, "quarter": 1, "inserted_at": old_load_time}
            for year in (2023, 2024)
        ],
    )
    periods = [(2024, 1), (2024, 2), (2024, 5), (2026, 1), (None, 1)]
    market.land(
        feeds.STATEMENT_RESPONSES,
        *[
            make_quarterly_response("AAA", *period, fetched_at=new_load_time)
            for period in periods
        ],
    )
    archive_df = archives.merge_refetched_quarters(market.context).rows
    assert collect_sorted_rows(
        archive_df, "year", "quarter", "inserted_at", "action"
    ) == [
        (2023, 1, old_load_time, "kept"),
        (2024, 1, new_load_time, "updated"),
        (2024, 2, new_load_time, "inserted"),
    ]
    assert (
        market.stored(tables.FAILED_STATEMENT_RESPONSES, "problem")
        == [("period_out_of_range",)] * 3
    )


def test_ttm_sums_span_year_boundaries_but_not_missing_quarters(spark, market):
    market.list_companies("AAA")
    periods = [(2023, 2), (2023, 3), (2023, 4), (2024, 1), (2024, 3)]
    market.land(
        feeds.STATEMENT_RESPONSES,
        *[
            make_quarterly_response("AAA", *period, n)
            for n, period in enumerate(periods, 1)
        ],
    )
    ttm_df = quarterly.trailing_four_quarters(spark, market.context).filter(
        "year = 2024"
    )
    assert collect_sorted_rows(
        ttm_df, "quarter", "trailing_revenue", "revenue_factor"
    ) == [(1, 10, None), (3, None, 2.5)]


def test_cleaning_reconciles_row_counts_and_skips_missing_tables(market):
    market.store(
        tables.COMPANIES,
        {"ticker": " aaa", "company_name": "no"},
        {"ticker": "AAA", "company_name": " ĐÁ "},
    )
    rows = [
        ("AAA", "2019", 0.0),
        ("aaa ", " 2019", 0.0),
        ("AAA", "FY2020", 1.0),
        (None, "2020", 0.0),
        (None, "2020", 0.0),
    ]
    market.store(
        tables.RATIOS.with_columns({"year": "string"}),
        *[
            {"row_seq": n, "ticker": ticker, "year": year, "roaa": roaa}
            for n, (ticker, year, roaa) in enumerate(rows)
        ],
    )
    summary_df = cleaning.clean_warehouse(market.context).rows
    assert collect_sorted_rows(summary_df.filter("rows_before > 0")) == [
        ("companies", 2, 0, 1, 1, 0),
        ("ratio", 5, 1, 1, 3, 1),
    ]
    assert market.stored(tables.COMPANIES, "company_name") == [("đá",)]
    assert market.stored(tables.RATIOS, "row_seq", "year", "roaa") == [
        (1, 2019, None),
        (3, 2020, 0),
        (4, 2020, 0),
    ]
    assert not market.warehouse.exists(tables.BALANCE)

    rerun_summary_df = cleaning.clean_warehouse(market.context).rows
    assert (
        rerun_summary_df.filter(
            "rows_before = rows_after AND ratios_nulled = 0"
        ).count()
        == 6
    )


def test_validate_warehouse_raises_on_foreign_key_violation(market):
    market.list_companies("AAA")
    market.store(tables.PRICES, make_bar("BBB", "2025-01-02", 1.0))
    with pytest.raises(
        RuleViolationError, match="daily_price_history breaks foreign_key"
    ):
        constraints.validate_warehouse(market.context)


def test_interrupted_rebuild_resumes_and_next_update_is_incremental(
    market, monkeypatch
):
    land_exchange_members(market, "AAA")
    market.land(feeds.LISTING, {"symbol": "AAA"})
    market.land(feeds.INCOME_WIDE, {"ticker": "AAA", "year": 2020, "net_sales": 1.0})
    market.land(
        feeds.VENDOR_RATIOS,
        *[{"ticker": "AAA", "year": year, "pe": 1.0} for year in (2012, 2020)],
    )
    market.land(
        feeds.STATEMENT_RESPONSES,
        make_annual_response("AAA", 1, statement(("inventory", {2020: 1}))),
        make_quarterly_response("AAA", 2021, 1),
    )
    market.land(
        feeds.QUOTE_RESPONSES,
        make_quote_response("AAA", "backfill", quote("2024-01-02", 1)),
        make_quote_response("AAA", "catch_up", quote("2025-01-02", 2)),
    )

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(datasets, "newest_panels", raise_interrupted)
        rebuild.rebuild_warehouse(market.context)
    assert not market.warehouse.exists(tables.RATIOS)

    resumed_result = rebuild.rebuild_warehouse(market.context)
    assert {name.partition(".")[0] for name in resumed_result.counts} == {
        "load_ratios",
        "apply_constraints",
    }
    assert collect_sorted_rows(resumed_result.rows) == [
        ("balance", 1, 1, 2020, 2020),
        ("cash_direct", 0, 0, None, None),
        ("cash_indirect", 0, 0, None, None),
        ("companies", 1, 1, None, None),
        ("daily_prices", 2, 1, 2024, 2025),
        ("income", 1, 1, 2020, 2020),
        ("quarterly", 1, 1, 2021, 2021),
        ("ratio", 1, 1, 2020, 2020),
    ]

    keys_before = collect_sorted_rows(
        datasets.get_annual_keys(market.warehouse), "row_seq", "ticker"
    )
    land_exchange_members(market, "BBB")
    market.land(feeds.LISTING, {"symbol": "BBB"})
    land_fundamentals(market, "BBB", 2020, 2021)
    summary_df = updates.update_fundamentals(market.context).rows
    assert collect_sorted_rows(summary_df.groupBy("ticker", "outcome").count()) == [
        ("AAA", "no_data", 1),
        ("AAA", "present", 3),
        ("BBB", "loaded", 4),
    ]
    keys_after = collect_sorted_rows(
        datasets.get_annual_keys(market.warehouse), "row_seq", "ticker"
    )
    assert (
        keys_after[:3] == keys_before and len(dict(keys_after)) == len(keys_after) == 11
    )
