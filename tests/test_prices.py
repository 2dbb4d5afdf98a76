"""Tests for the price jobs. All responses, including malformed ones, are synthetic."""

import math
from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.market import (
    make_bar,
    quote,
    make_quote_response,
    collect_sorted_rows,
    corrupt_file_preserving_metadata,
)
from tickerloom.plans import archives, cleaning, ledger, prices, quarantine, setup
from tickerloom.queries import prices as queries
from tickerloom.settings import Settings
from tickerloom.sources.feeds import PRICE_FEED, QUOTE_RESPONSES
from tickerloom.warehouse import tables
from tickerloom.warehouse.tables import PRICE_PERIOD_SETTING


def collect_by_ticker_and_date(df, *columns) -> dict:
    return {
        (row[0], str(row[1])): row[2:]
        for row in collect_sorted_rows(df, "ticker", "date", *columns)
    }


def test_backfill_loads_pending_companies_and_quarantines_invalid_records(market):
    market.list_companies(" new", "OLD", "DOWN")
    market.store(tables.PRICES, make_bar("OLD", "2025-01-02", 1.0))
    history = [
        quote("2025-11-05", 9),
        quote("2024-01-02", 2),
        quote("2024-01-02", 3),
        quote("2019-12-31", 9),
    ]
    market.land(
        QUOTE_RESPONSES,
        make_quote_response("NEW", "backfill", quote("2023-01-02", 9)),
        make_quote_response("new", "backfill", *history, quote("2024-02-30", 9)),
        make_quote_response("DOWN", "backfill", *history, status=503),
        make_quote_response("OLD", "backfill", *history),
    )
    first_run = prices.backfill_prices(market.context)
    assert collect_by_ticker_and_date(first_run.rows, "close", "added") == {
        ("NEW", "2024-01-02"): (2, True),
        ("OLD", "2025-01-02"): (1, False),
    }
    assert first_run.counts == {"pending_tickers": 2, "failed_tickers": 1}

    assert prices.backfill_prices(market.context).rows.filter("added").count() == 0
    assert market.stored(tables.UNDATED_QUOTES, "ticker", "position") == [("NEW", 5)]
    assert market.stored(tables.FAILED_QUOTE_RESPONSES, "ticker", "problem") == [
        ("DOWN", "http_error")
    ]
    ((ticker, error),) = market.stored(
        tables.failed_tickers("backfill_prices"), "ticker", "error"
    )
    assert ticker == "DOWN" and "503" in error


def test_catch_up_starts_at_high_water_mark_and_preserves_low_price(market):
    market.list_companies("AAA", "LAG")
    market.store(
        tables.PRICES,
        make_bar("AAA", "2025-10-24", 1.0),
        make_bar("LAG", "2024-10-01", 1.0),
    )
    quotes = [
        quote("2025-10-23", 5),
        quote("2025-10-24", 4),
        quote("2025-10-24", None, volume=7),
        quote("2025-10-27", 3),
    ]
    market.land(
        QUOTE_RESPONSES,
        make_quote_response("AAA", "catch_up", *quotes),
        make_quote_response("LAG", "catch_up", quote("2025-01-02", 2)),
    )
    folders_before = market.warehouse.snapshot().tables[tables.PRICES.name].folders

    assert collect_by_ticker_and_date(
        prices.catch_up_prices(market.context).rows, "low", "close", "volume", "action"
    ) == {
        ("AAA", "2025-10-24"): (1, None, 7, "updated"),
        ("AAA", "2025-10-27"): (None, 3, None, "inserted"),
        ("LAG", "2024-10-01"): (1, 1, None, "kept"),
    }
    unchanged_folders = set(folders_before) & set(
        market.warehouse.snapshot().tables[tables.PRICES.name].folders
    )
    assert [folder.rpartition("=")[2] for folder in unchanged_folders] == ["2024-10-01"]

    rows_after_first_run = market.stored(tables.PRICES)
    prices.catch_up_prices(market.context)
    assert market.stored(tables.PRICES) == rows_after_first_run
    caught_up_df = prices.catch_up_each_ticker(market.context).rows
    assert collect_by_ticker_and_date(caught_up_df, "low", "action")[
        "LAG", "2025-01-02"
    ] == (2, "inserted")


def test_price_table_retains_original_partition_granularity(spark, market):
    market.list_companies("AAA")
    spark.conf.set(PRICE_PERIOD_SETTING, "quarter")
    try:
        market.store(
            tables.PRICES,
            make_bar("AAA", "2025-09-30", 1.0),
            make_bar("AAA", "2025-10-24", 1.0),
        )
    finally:
        spark.conf.unset(PRICE_PERIOD_SETTING)
    market.land(
        QUOTE_RESPONSES,
        make_quote_response(
            "AAA", "catch_up", quote("2025-10-23", 9), quote("2025-11-03", 2)
        ),
    )
    assert collect_sorted_rows(
        prices.catch_up_prices(market.context).rows, "close"
    ) == [(1,), (1,), (2,)]
    assert market.warehouse.snapshot().partitions(tables.PRICES) == {
        "2025-07-01",
        "2025-10-24",
        "2025-11-03",
    }


def test_catch_up_is_noop_for_empty_or_up_to_date_table(market):
    market.list_companies("AAA")
    market.land(
        QUOTE_RESPONSES, make_quote_response("AAA", "catch_up", quote("2025-10-24", 2))
    )
    assert prices.catch_up_prices(market.context).rows.count() == 0
    assert not market.warehouse.exists(tables.PRICES)

    market.store(tables.PRICES, make_bar("AAA", "2025-10-24", 1.0))
    tables_before = market.warehouse.snapshot().tables
    same_day_context = replace(market.context, settings=Settings(date(2025, 10, 24)))
    for job in (prices.catch_up_prices, prices.catch_up_each_ticker):
        assert collect_sorted_rows(job(same_day_context).rows, "close", "action") == [
            (1, "kept")
        ]
    assert market.warehouse.snapshot().tables == tables_before


def test_polls_update_only_close_and_volume(market):
    market.list_companies("AAA", "BBB")
    market.store(tables.PRICES, make_bar("AAA", "2025-11-04", 1.0))
    incomplete_quote = {"date": "2025-11-04", "priceClose": 9}
    market.land(
        QUOTE_RESPONSES,
        make_quote_response(
            "AAA", "today", quote("2025-11-04", 2), quote("2025-11-03", 9)
        ),
        *[make_quote_response("BBB", "today", quote("2025-11-04", 3), ingest_seq=100)]
        * 2,
        make_quote_response(
            "BBB", "today", quote("2025-11-04", None, totalVolume=5), ingest_seq=101
        ),
        make_quote_response("BBB", "today", incomplete_quote, ingest_seq=102),
        make_quote_response("STRANGER", "today", quote("2025-11-04", 9)),
    )
    result = prices.apply_polls(market.context)
    assert collect_sorted_rows(
        result.rows, "ticker", "open", "close", "volume", "polls"
    ) == [
        ("AAA", 1, 2, 100, 1),
        ("BBB", 3, None, 5, 2),
    ]
    assert result.counts == {"updated_tickers": 2, "new_files": 2}
    assert prices.apply_polls(market.context).counts == {
        "updated_tickers": 0,
        "new_files": 0,
    }
    assert market.stored(tables.PRICES) == collect_sorted_rows(
        result.rows, *tables.PRICES_WITH_LINEAGE.columns
    )


def test_daily_update_reads_only_new_files_and_rewrites_only_affected_partition(market):
    market.list_companies("AAA")
    market.store(
        tables.PRICES,
        *[
            make_bar("AAA", day, 1.0)
            for day in ("2025-01-02", "2025-10-31", "2025-11-04")
        ],
    )
    market.land(
        QUOTE_RESPONSES,
        make_quote_response("NEW", "today", quote("2025-11-04", 4)),
        make_quote_response("AAA", "today", quote("2025-11-03", 2)),
    )
    prices.apply_polls(market.context)
    folders_before = market.folders(tables.PRICES)
    for path in market.folder.glob("quote_payloads.parquet/*"):
        corrupt_file_preserving_metadata(path)

    market.list_companies("NEW")
    market.land(
        QUOTE_RESPONSES, make_quote_response("AAA", "today", quote("2025-11-04", 3))
    )
    result = prices.apply_polls(market.context)
    assert result.counts["new_files"] == 1 and collect_sorted_rows(
        result.rows.filter("polls > 0"), "close"
    ) == [(3,), (4,)]
    assert [
        folder.rpartition("=")[2]
        for folder in folders_before ^ market.folders(tables.PRICES)
    ] == ["2025-11-04"] * 2


def test_future_dated_quote_is_deferred_to_later_run(market):
    market.list_companies("AAA")
    market.store(tables.PRICES, make_bar("AAA", "2025-10-31", 1.0))
    market.land(
        QUOTE_RESPONSES,
        make_quote_response(
            "AAA", "catch_up", quote("2025-11-05", 3), quote("2025-11-03", 2)
        ),
    )
    assert collect_sorted_rows(
        prices.catch_up_prices(market.context).rows, "close"
    ) == [(1,), (2,)]
    later_context = replace(market.context, settings=Settings(date(2025, 11, 6)))
    assert collect_sorted_rows(prices.catch_up_prices(later_context).rows, "close") == [
        (1,),
        (2,),
        (3,),
    ]
    assert prices.catch_up_prices(later_context).counts == {"new_files": 0}


def test_unnormalized_ticker_does_not_block_price_job_and_loads_after_cleaning(market):
    setup.set_up_warehouse(market.context)
    market.list_companies(" aaa", "BBB")
    market.store(tables.PRICES, make_bar(" aaa", "2025-01-02", 1.0))
    market.land(
        QUOTE_RESPONSES,
        *[
            make_quote_response(ticker, "today", quote("2025-11-04", 2))
            for ticker in ("AAA", "BBB")
        ],
    )
    assert collect_sorted_rows(prices.apply_polls(market.context).rows, "ticker") == [
        (" aaa",),
        ("BBB",),
    ]
    assert market.stored(tables.failed_tickers("apply_polls"), "ticker", "problem") == [
        ("AAA", "foreign_key")
    ]

    cleaning.clean_tables(market.context)
    assert collect_sorted_rows(
        prices.apply_polls(market.context).rows, "ticker", "close"
    ) == [("AAA", 1), ("AAA", 2), ("BBB", 2)]


def test_gap_filling_does_not_overwrite_existing_bars(market):
    market.list_companies("AAA")
    market.store(tables.PRICES, make_bar("AAA", "2025-01-02", None))
    market.land(
        QUOTE_RESPONSES,
        make_quote_response(
            "AAA",
            "today",
            quote("2025-01-02", 9),
            quote("2025-01-03", 2),
            quote("2025-01-03", 9),
        ),
        make_quote_response("AAA", "catch_up", quote("2025-01-03", 9)),
    )
    assert collect_sorted_rows(
        prices.fill_price_holes(market.context).rows, "close", "added"
    ) == [(None, False), (2, True)]
    assert prices.fill_price_holes(market.context).rows.filter("added").count() == 0


@pytest.mark.parametrize("broadcast_limit", [0, 9])
def test_price_documents_do_not_depend_on_batching(
    market, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(ledger, "MAX_BROADCAST_RESPONSES", broadcast_limit)
    responses = [
        make_quote_response(
            "AAA",
            "backfill",
            quote("2025-01-02", seq),
            ingest_seq=seq,
            fetched_at=datetime(2025, 10, 9 - seq),
        )
        for seq in (1, 2, 2, 3)
    ]
    market.land(QUOTE_RESPONSES, *responses)
    responses_df = market.context.landing.read(QUOTE_RESPONSES)
    for batch_filter in ("ingest_seq >= 2", "ingest_seq <= 2", "true"):
        merged_df = archives.merge_price_documents(
            market.context, responses_df.filter(batch_filter)
        ).rows
    assert collect_sorted_rows(merged_df, "data", "inserted_at", "versions") == [
        (responses[-1]["data"], datetime(2025, 10, 8), 3)
    ]


def test_failures_are_classified_counted_and_quarantined_once(market):
    valid_response = make_quote_response("AAA", "today", quote("2025-11-04", 1))
    market.land(
        QUOTE_RESPONSES,
        {**valid_response, "status": None},
        valid_response,
        *[{**valid_response, "data": body} for body in ("", "null", "[]")],
        {**valid_response, "ticker": "\t", "status": 500},
        {**valid_response, "ticker": "BBB", "status": 429},
    )
    for _ in range(2):
        result = quarantine.quarantine_failed_responses(market.context)
    assert [
        row[1:]
        for row in collect_sorted_rows(result.rows, "ingest_seq", "reason", "recovered")
    ] == [
        ("no_answer", True),
        *[
            (reason, False)
            for reason in ("malformed", "not_array", "empty", "no_ticker", "http_error")
        ],
    ]
    assert result.counts == {
        "failed_tickers_in_statements": 0,
        "failed_tickers_in_quotes": 2,
    }
    assert len(market.stored(tables.FAILED_QUOTE_RESPONSES, "data")) == 6


def test_quote_lookup_preserves_raw_number_text_and_matches_escaped_dates(
    spark, market
):
    body = '[{"date":"2024-12-04"},{"priceLow":12.50,"date":"2024\\u002d12-05T00:00:00","priceHigh":"n/a"}]'
    market.land(QUOTE_RESPONSES, make_quote_response("AAA", "today", data=body))
    matches_df = queries.quote_lookup(spark, market.context)
    assert collect_sorted_rows(
        matches_df, "position", "low_text", "high_text", "open_text"
    ) == [(2, "12.50", "n/a", None)]


def test_price_gaps_count_feed_bars_on_any_date_within_gap(spark, market):
    market.store(
        tables.PRICES,
        *[make_bar("BUSY", f"2025-01-{day:02}", 1.0) for day in (2, 4, 6, 8)],
        *[make_bar("RARE", f"2025-01-{day:02}", math.nan) for day in (2, 8)],
    )
    market.land(
        PRICE_FEED,
        *[
            {"ticker": "RARE", "time": datetime(2025, 1, day, 15)}
            for day in (3, 4, 4, 5, 7)
        ],
    )
    assert collect_sorted_rows(queries.price_gaps(spark, market.context)) == [
        ("RARE", date(2025, 1, 4), date(2025, 1, 6), 2, 2)
    ]


def test_dry_run_returns_result_without_modifying_warehouse(spark, market):
    market.list_companies("AAA")
    market.store(
        tables.PRICES,
        make_bar("AAA", "2024-10-24", 1.0),
        make_bar("AAA", "2025-10-24", 1.0),
    )
    market.land(
        QUOTE_RESPONSES, make_quote_response("AAA", "catch_up", quote("2025-10-24", 2))
    )
    assert collect_sorted_rows(
        queries.price_catch_up(spark, market.context), "close", "action"
    ) == [(1, "kept"), (2, "updated")]
    assert market.stored(tables.PRICES, "close") == [(1,), (1,)]
