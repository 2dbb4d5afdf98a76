"""Tests for streaming jobs with late, duplicate and replayed input. All responses are synthetic."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.market import (
    make_annual_response,
    make_bar,
    quote,
    make_quote_response,
    collect_sorted_rows,
    statement,
    make_tick,
)
from tickerloom.plans import archives
from tickerloom.plans.context import Context
from tickerloom.sources.feeds import PRICE_FEED, QUOTE_RESPONSES, STATEMENT_RESPONSES
from tickerloom.sources.landing import LandingArea
from tickerloom.streaming.health import HOURLY_HEALTH
from tickerloom.streaming.prices import LATEST_QUOTE, PRICE_UPSERT, YEAR_END_CLOSE
from tickerloom.streaming.runner import replay_feed
from tickerloom.streaming.statements import CURRENT_STATEMENTS, STATEMENT_REFRESH
from tickerloom.warehouse import tables


def assert_replay_is_idempotent(market, job) -> None:
    rows_before = collect_sorted_rows(job.read_result(market.context))
    job.apply_batch(market.context, market.context.landing.scan(job.feed))
    assert collect_sorted_rows(job.read_result(market.context)) == rows_before


def test_late_response_does_not_overwrite_newer_data(market):
    market.list_companies("AAA")
    market.store(
        tables.PRICES,
        make_bar("AAA", "2024-01-02", 1.0),
        make_bar("AAA", "2025-01-02", 1.0),
    )
    market.land(
        QUOTE_RESPONSES,
        make_quote_response(
            "AAA",
            "today",
            quote("2025-01-02", 8),
            quote("2025-01-02", None),
            ingest_seq=200,
        ),
    )
    PRICE_UPSERT.catch_up(market.context)

    late_response = make_quote_response(
        "AAA",
        "backfill",
        quote("2025-01-02", 9),
        quote("2025-01-03", 3),
        ingest_seq=100,
    )
    market.land(
        QUOTE_RESPONSES, late_response, make_quote_response("AAA", "today", status=500)
    )
    assert collect_sorted_rows(
        PRICE_UPSERT.catch_up(market.context), "ingest_seq", "close"
    ) == [(None, 1), (100, 3), (200, None)]
    assert_replay_is_idempotent(market, PRICE_UPSERT)
    assert market.stored(tables.FAILED_QUOTE_RESPONSES, "problem") == [("http_error",)]


def test_latest_quote_keeps_two_most_recent_days(market):
    def make_response(day, close, ingest_seq):
        return make_quote_response(
            "AAA", "today", quote(f"2025-11-0{day}", close), ingest_seq=ingest_seq
        )

    market.land(
        QUOTE_RESPONSES,
        make_response(4, 40, 5),
        make_response(4, None, 6),
        make_response(1, 10, 1),
    )
    LATEST_QUOTE.catch_up(market.context)
    market.land(
        QUOTE_RESPONSES,
        make_response(4, 39, 4),
        make_response(3, 30, 9),
        make_response(2, 20, 10),
    )
    assert collect_sorted_rows(LATEST_QUOTE.catch_up(market.context)) == [
        ("AAA", date(2025, 11, 4), 40, 100, date(2025, 11, 3), 30)
    ]
    assert_replay_is_idempotent(market, LATEST_QUOTE)


def test_null_correction_falls_back_to_previous_close(market):
    market.land(
        PRICE_FEED,
        make_tick("AAA", "2023-03-28", 1.0),
        make_tick("AAA", "2023-12-29", 2.0),
    )
    assert collect_sorted_rows(
        YEAR_END_CLOSE.catch_up(market.context), "close", "finished"
    ) == [(2, False)]
    market.land(
        PRICE_FEED,
        make_tick("AAA", "2023-12-29", None),
        make_tick("AAA", "2024-01-02", None),
    )
    assert collect_sorted_rows(
        YEAR_END_CLOSE.catch_up(market.context), "close", "finished"
    ) == [(1, True)]
    assert_replay_is_idempotent(market, YEAR_END_CLOSE)


def test_statement_refresh_uses_latest_valid_response(market):
    def land_and_refresh(*responses):
        market.land(STATEMENT_RESPONSES, *responses)
        return collect_sorted_rows(
            STATEMENT_REFRESH.catch_up(market.context).filter("item = 'cfo'"),
            "statement",
            "year",
            "ingest_seq",
        )

    def make_cash_flow(report_type, ingest_seq, *years, **envelope):
        return make_annual_response(
            "AAA",
            report_type,
            statement(("cfo", dict.fromkeys(years, 1))),
            ingest_seq=ingest_seq,
            **envelope,
        )

    assert land_and_refresh(
        make_cash_flow(4, 20, 2020), make_cash_flow(3, 30, 2019)
    ) == [("cash_indirect", 2020, 20)]
    assert land_and_refresh(
        make_cash_flow(4, 25, 2021), make_cash_flow(4, 40, 2022, status=503)
    ) == [("cash_indirect", 2021, 25)]
    assert land_and_refresh(make_cash_flow(4, 50)) == [("cash_direct", 2019, 30)]
    assert land_and_refresh(make_cash_flow(4, 45, 2023)) == [("cash_direct", 2019, 30)]
    assert_replay_is_idempotent(market, STATEMENT_REFRESH)
    assert market.stored(tables.FAILED_STATEMENT_RESPONSES, "ingest_seq") == [(40,)]


def test_health_counts_are_correct_after_failure_between_commit_and_checkpoint(market):
    valid_response = make_quote_response(
        "AAA", "today", quote("2025-11-01", 1), quote(None, 1), ingest_seq=100
    )
    market.land(
        QUOTE_RESPONSES,
        valid_response,
        valid_response,
        make_quote_response(None, "today"),
        make_quote_response("AAA", "today", status=404),
    )

    def commit_then_fail(context, batch_df):
        HOURLY_HEALTH.apply_batch(context, batch_df)
        raise InterruptedError

    with pytest.raises(StreamingQueryException):
        replace(HOURLY_HEALTH, apply_batch=commit_then_fail).catch_up(market.context)
    market.land(
        QUOTE_RESPONSES,
        valid_response,
        make_quote_response(
            "AAA", "today", data="null", fetched_at=datetime(2020, 1, 1, 5, 59)
        ),
    )
    assert collect_sorted_rows(HOURLY_HEALTH.catch_up(market.context)) == [
        (datetime(2020, 1, 1, 5), "today", 1, 0, 0, 1, 0),
        (datetime(2025, 11, 1, 9), "today", 3, 1, 1, 1, 2),
    ]


def test_restart_reads_only_new_files(market):
    batch_sizes = []
    counting_job = replace(
        LATEST_QUOTE,
        apply_batch=lambda _, batch_df: batch_sizes.append(batch_df.count()),
    )
    for response_count in (3, 2):
        market.land(
            QUOTE_RESPONSES, *[make_quote_response("AAA", "today")] * response_count
        )
        counting_job.catch_up(market.context)
    assert batch_sizes == [3, 2]


def test_replay_streams_directory_or_single_file_in_place(spark, market, data_root):
    for _ in range(5):
        market.land(QUOTE_RESPONSES, *[make_quote_response("AAA", "today")] * 20)
    for landing, expected_batch_count in [
        (market.context.landing, 3),
        (LandingArea(spark, str(data_root / "sf0.001")), 1),
    ]:
        batches = []
        collecting_job = replace(
            LATEST_QUOTE,
            apply_batch=lambda _, batch_df, collected=batches: collected.append(
                batch_df.collect()
            ),
        )
        file_paths_df = replay_feed(landing, QUOTE_RESPONSES, batches=3).select(
            "_metadata.file_path"
        )
        collecting_job.catch_up(
            Context.trial(landing, None, market.context.settings), file_paths_df
        )
        assert (
            len(batches) == expected_batch_count
            and sum(map(len, batches)) == landing.scan(QUOTE_RESPONSES).count()
        )
        assert landing.root.location in batches[-1][0].file_path


def test_statement_batches_are_append_only_until_compaction(market, monkeypatch):
    monkeypatch.setattr(archives, "MOST_BATCHES", 2)
    folder_and_row_counts = []
    for value in range(3):
        market.land(
            STATEMENT_RESPONSES,
            make_annual_response("AAA", 4, statement(("cfo", {2020: value}))),
        )
        assert collect_sorted_rows(
            STATEMENT_REFRESH.catch_up(market.context).dropna(), "value"
        ) == [(value,)]
        folder_and_row_counts.append(
            (
                len(market.folders(CURRENT_STATEMENTS)),
                market.warehouse.read(CURRENT_STATEMENTS).count(),
            )
        )
    assert folder_and_row_counts == [(1, 1), (2, 2), (1, 1)]
