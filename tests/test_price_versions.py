"""Tests that an older response never overwrites a newer one, regardless of batching. All quotes are synthetic."""

import random
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.market import create_arrow_table, make_bar, quote, make_quote_response
from tickerloom.plans import prices, setup
from tickerloom.settings import Settings
from tickerloom.sources.feeds import QUOTE_RESPONSES
from tickerloom.warehouse.tables import PRICES


def context_for_day(market, day: int):
    return replace(market.context, settings=Settings(date(2025, 11, day)))


@pytest.mark.parametrize("job", [prices.catch_up_prices, prices.catch_up_each_ticker])
def test_next_day_run_preserves_price_correction(market, job):
    market.list_companies("AAA")
    market.store(PRICES, make_bar("AAA", "2025-11-03", 1.0))
    market.land(
        QUOTE_RESPONSES,
        make_quote_response(
            "AAA",
            "catch_up",
            quote("2025-11-05", 11),
            quote("2025-11-04", 10),
            ingest_seq=100,
        ),
        make_quote_response("AAA", "catch_up", quote("2025-11-04", 20), ingest_seq=101),
    )
    job(context_for_day(market, 4))
    market.land(
        QUOTE_RESPONSES,
        make_quote_response("AAA", "catch_up", quote("2025-11-04", 9), ingest_seq=99),
    )
    job(context_for_day(market, 5))
    assert [close for _, close in market.stored(PRICES, "date", "close")] == [1, 20, 11]


def test_late_arriving_older_poll_updates_open_but_not_close(market):
    market.list_companies("AAA")
    for ingest_seq, price in [(101, 20), (100, 10)]:
        market.land(
            QUOTE_RESPONSES,
            make_quote_response(
                "AAA", "today", quote("2025-11-04", price), ingest_seq=ingest_seq
            ),
        )
        prices.apply_polls(market.context)
    assert market.stored(PRICES, "open", "low", "close") == [(10, 10, 20)]


def test_polls_are_reapplied_after_table_restore(market):
    market.list_companies("AAA")
    market.store(PRICES, make_bar("AAA", "2025-11-03", 1.0))
    backup = market.warehouse.snapshot()
    market.land(
        QUOTE_RESPONSES, make_quote_response("AAA", "today", quote("2025-11-04", 2))
    )
    prices.apply_polls(market.context)
    setup.import_tables(backup, market.warehouse, [PRICES])
    assert market.stored(PRICES, "close") == [(1,)]
    prices.apply_polls(market.context)
    assert market.stored(PRICES, "close") == [(1,), (2,)]


def test_overwritten_landing_file_is_reprocessed(market):
    market.list_companies("AAA")
    polls = [
        make_quote_response(
            "AAA", "today", quote("2025-11-04", seq), ingest_seq=seq, status=200
        )
        for seq in (1, 2)
    ]
    for count in (1, 2):
        path = market.folder / "quote_payloads.parquet" / "all polls %20.parquet"
        pq.write_table(create_arrow_table(QUOTE_RESPONSES.columns, polls[:count]), path)
        prices.apply_polls(market.context)
        assert market.stored(PRICES, "close") == [(count,)]


@pytest.mark.parametrize(
    "job, request_kind",
    [
        (prices.apply_polls, "today"),
        (prices.catch_up_prices, "catch_up"),
        (prices.catch_up_each_ticker, "catch_up"),
    ],
)
def test_incremental_runs_match_single_run(market, job, request_kind):
    """Land responses in random order and, for polls, list each ticker before a random run.

    Each price equals the ingest_seq of its source response.
    """
    rng = random.Random(job.__name__)
    run_days = (4, 5, 6)
    is_poll = request_kind == "today"
    tickers = [f"T{number}" for number in range(60)]
    listing_days = {
        ticker: rng.choice(run_days) if is_poll else run_days[0] for ticker in tickers
    }
    market.store(PRICES, *[make_bar(ticker, "2025-11-03", 0.0) for ticker in tickers])
    responses_by_run = {run_day: [] for run_day in run_days}
    seqs_by_key = {}
    for ingest_seq in range(1, 500):
        ticker, run_day = rng.choice(tickers), rng.choice(run_days)
        # A catch-up never loads dates before the last stored day (the high-water mark).
        days = (
            rng.sample(range(3, 7), 1)
            if is_poll
            else rng.sample(range(run_day - 1, 7), 2)
        )
        response = make_quote_response(
            ticker,
            request_kind,
            *[quote(f"2025-11-0{day}", ingest_seq) for day in days],
        )
        for delivery_day in {
            run_day,
            rng.choice([candidate for candidate in run_days if candidate >= run_day]),
        }:
            responses_by_run[delivery_day].append(response | {"ingest_seq": ingest_seq})
        for day in days:
            seqs_by_key.setdefault((ticker, date(2025, 11, day)), []).append(ingest_seq)

    for run_day in run_days:
        market.list_companies(
            *[ticker for ticker in tickers if listing_days[ticker] == run_day]
        )
        market.land(QUOTE_RESPONSES, *responses_by_run[run_day])
        job(context_for_day(market, run_day))

    expected = {(ticker, date(2025, 11, 3)): (0, 0) for ticker in tickers}
    for key, seqs in seqs_by_key.items():
        expected[key] = (expected.get(key, seqs)[0] if is_poll else seqs[-1]), seqs[-1]
    assert {
        row[:2]: row[2:]
        for row in market.stored(PRICES, "ticker", "date", "open", "close")
    } == expected
