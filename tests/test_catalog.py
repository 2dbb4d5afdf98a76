"""Tests for SQL access to warehouse tables: inserts, length limits, defaults and views. All rows are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from tests.market import (
    SETTINGS,
    make_annual_response,
    make_bar,
    create_df,
    make_quarterly_response,
    quote,
    make_quote_response,
    collect_sorted_rows,
    statement,
    make_tick,
)
from tickerloom.operators.checks import RuleViolationError
from tickerloom.plans import archives, companies, inserts, onboarding, prices, setup
from tickerloom.sources import feeds
from tickerloom.streaming.statements import STATEMENT_REFRESH
from tickerloom.warehouse import tables
from tickerloom.warehouse.store import Warehouse

INSERT_COMPANY_SQL = "INSERT INTO @analysis_data.companies_list (ticker) VALUES "
INSERT_BAR_SQL = "INSERT INTO @raw.daily_price_history (ticker, date, close) VALUES "


@pytest.fixture
def market(market):
    setup.set_up_warehouse(market.context)
    return market


def test_insert_sets_load_timestamp_and_is_visible_to_jobs_and_later_sessions(
    spark, market
):
    market.sql(
        "INSERT INTO @raw.ic_quarter (ticker, year, quarter) VALUES ('AAA', 2024, 1)"
    )
    ((ticker, inserted_at),) = market.stored(tables.QUARTERLY, "ticker", "inserted_at")
    assert (
        ticker == "AAA"
        and abs(
            inserted_at - spark.sql("SELECT localtimestamp()").first()[0]
        ).total_seconds()
        < 600
    )

    new_catalog = Warehouse(spark, market.warehouse.root.location, SETTINGS).attach(
        "later_"
    )
    assert collect_sorted_rows(
        spark.table(new_catalog.name_of(tables.QUARTERLY)), "inserted_at"
    ) == [(inserted_at,)]


@pytest.mark.parametrize(
    "column, limit", [("ticker", 10), ("company_name", 300), ("industry_name", 200)]
)
def test_rejects_entire_insert_when_value_exceeds_code_point_limit(
    market, column, limit
):
    insert_sql = f"INSERT INTO @analysis_data.companies_list ({column}) SELECT repeat('\N{ROCKET}', int(id)) FROM range"
    market.sql(f"{insert_sql}({limit}, {limit + 1})")
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        market.sql(f"{insert_sql}(1, {limit + 2})")
    assert market.stored(tables.COMPANIES, column) == [("\N{ROCKET}" * limit,)]


def test_interleaved_sql_and_job_writes_are_mutually_visible(market):
    market.sql(INSERT_COMPANY_SQL + "('AAA')")
    market.sql(
        INSERT_BAR_SQL + "('AAA', DATE '2021-05-03', 1), ('AAA', DATE '2025-11-04', 2)"
    )
    market.land(
        feeds.QUOTE_RESPONSES,
        make_quote_response("AAA", "today", quote("2025-11-04", 3)),
    )
    prices.apply_polls(market.context)
    market.sql(INSERT_BAR_SQL + "('AAA', DATE '2025-11-05', 4)")
    companies.update_companies(market.context)
    market.sql(INSERT_COMPANY_SQL + "('BBB')")

    for table_name in ("daily_price_history", "daily_price_history_pruned"):
        assert collect_sorted_rows(
            market.sql(f"SELECT close FROM @raw.{table_name}")
        ) == [(1,), (3,), (4,)]
    assert market.stored(tables.PRICES, "close") == [(1,), (3,), (4,)]
    assert collect_sorted_rows(
        market.sql("SELECT ticker FROM @analysis_data.companies_list")
    ) == [("AAA",), ("BBB",)]


def test_concurrent_insert_is_preserved_and_failed_job_commits_nothing(spark, market):
    with market.warehouse.change() as transaction:
        companies_df = transaction.read(tables.COMPANIES)
        market.sql(INSERT_COMPANY_SQL + "('LATE')")
        transaction.replace(
            tables.COMPANIES,
            companies_df.unionByName(
                create_df(spark, "ticker string", [("JOB",)]), True
            ),
        )
    with pytest.raises(RuleViolationError, match="primary_key"):
        market.list_companies("LATE", "NEVER")
    assert collect_sorted_rows(
        market.sql("SELECT ticker FROM @analysis_data.companies_list")
    ) == [("JOB",), ("LATE",)]


@pytest.mark.parametrize("broadcast_tickers", [inserts.MAX_BROADCAST_TICKERS, 0])
def test_review_quarantines_inserted_rows_that_violate_constraints(
    market, monkeypatch, broadcast_tickers
):
    monkeypatch.setattr(inserts, "MAX_BROADCAST_TICKERS", broadcast_tickers)
    market.list_companies("AAA")
    market.store(tables.PRICES, make_bar("AAA", "2025-01-02", 1.0))
    market.sql(INSERT_COMPANY_SQL + "('AAA'), ('NEW')")
    market.sql(
        INSERT_BAR_SQL
        + "('AAA', DATE '2025-01-02', 2), ('NEW', DATE '2025-01-02', 3), ('NEW', NULL, 4)"
    )
    market.sql(
        INSERT_BAR_SQL + "('NEW', DATE '2025-01-02', 5), ('WHO', DATE '2025-01-02', 6)"
    )

    rejected_df = inserts.review_sql_inserts(market.context).rows
    assert collect_sorted_rows(
        rejected_df.selectExpr("get_json_object(content, '$.close')", "outcome")
    ) == [
        *((None, "duplicate"), ("2.0", "duplicate"), ("4.0", "required")),
        *(("5.0", "duplicate"), ("6.0", "foreign_key")),
    ]
    assert collect_sorted_rows(
        inserts.count_rejections_by_ticker(rejected_df).filter("ticker = 'AAA'"),
        "table_name",
        "refused_rows",
    ) == [
        ("companies", 1),
        ("daily_prices", 1),
    ]
    assert collect_sorted_rows(
        market.sql("SELECT close FROM @raw.daily_price_history WHERE part IS NOT NULL")
    ) == [(1,), (3,)]
    assert inserts.review_sql_inserts(market.context).counts == {"quarantined_rows": 0}
    assert (
        len(market.stored(tables.REJECTED_SQL_ROWS)) == 5
        and len(market.stored(tables.PRICES)) == 2
    )


def test_views_of_versioned_tables_return_one_row_per_key(market):
    for day in (1, 2):
        market.land(
            feeds.QUOTE_RESPONSES,
            make_quote_response(
                "AAA", "backfill", day, fetched_at=datetime(2025, 1, day)
            ),
        )
        market.land(
            feeds.STATEMENT_RESPONSES,
            make_annual_response(
                "AAA", 4, statement(("cfo", {2020: day})), ingest_seq=day
            ),
        )
        archives.merge_price_documents(market.context)
        STATEMENT_REFRESH.catch_up(market.context)
        documents_df = market.sql(
            "SELECT ticker, data, inserted_at, versions FROM @raw.daily_price_documents"
        )
        assert collect_sorted_rows(documents_df) == [
            ("AAA", f"[{day}]", datetime(2025, 1, 1), day)
        ]
        assert collect_sorted_rows(
            market.sql("SELECT ticker, ingest_seq FROM @live.statements")
        ) == [("AAA", day)]


def test_onboarding_falls_back_to_valid_listing_and_is_idempotent(market):
    market.store(tables.COMPANIES, {"ticker": "OLD", "company_name": "kept"})
    market.land(
        feeds.LISTING,
        {"symbol": "OLD", "organ_name": "changed"},
        {"symbol": "NEW", "organ_name": "x" * 301},
        {"symbol": " new\t", "organ_name": " fits ", "icb_name3": None},
        {"symbol": "ELEVENCHARS", "organ_name": "refused"},
    )
    for ticker in ("NEW", "new", "OLD", "ELEVENCHARS"):
        market.land(feeds.STATEMENT_RESPONSES, make_quarterly_response(ticker, 2024, 1))
        market.land(
            feeds.PRICE_FEED,
            make_tick(ticker, "2025-01-02", 1.0),
            make_tick(ticker, "2025-01-03", 1.0),
        )

    rejected_row = ("ELEVENCHARS", False, True, None, None, 0, 0, 0)
    added_row = ("NEW", True, True, "fits", None, 1, 1, 2)
    assert collect_sorted_rows(onboarding.onboard_symbols(market.context).rows) == [
        rejected_row,
        added_row,
    ]
    tables_after_first_run = [market.stored(table) for table in setup.FIXED_TABLES]
    assert tables_after_first_run[0] == [("NEW", "fits", None), ("OLD", "kept", None)]
    assert collect_sorted_rows(onboarding.onboard_symbols(market.context).rows) == [
        rejected_row
    ]
    assert [
        market.stored(table) for table in setup.FIXED_TABLES
    ] == tables_after_first_run


def test_attach_does_not_overwrite_unrelated_table_with_same_name(spark, market):
    spark.sql("CREATE NAMESPACE taken_raw")
    spark.range(3).write.saveAsTable("taken_raw.ic_quarter")
    with pytest.raises(ValueError, match="someone else's table"):
        market.warehouse.attach("taken_")
    assert spark.table("taken_raw.ic_quarter").count() == 3
