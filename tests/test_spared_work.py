"""Tests that jobs avoid parsing unused bodies, replicating non-skewed keys and running extra count actions.

All responses, including malformed ones, are synthetic.
"""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, raise_error, when, xxhash64
from pyspark.sql.classic.dataframe import DataFrame

from tests.market import (
    MarketFixture,
    make_annual_response,
    get_explain_output,
    create_df,
    quote,
    make_quote_response,
    collect_sorted_rows,
    statement,
)
from tickerloom.operators import frames, responses
from tickerloom.plans import (
    companies,
    datasets,
    newest,
    pending,
    prices,
    quarantine,
    ratios,
    statements,
)
from tickerloom.queries.statements import current_responses
from tickerloom.runtime import materialize, session_settings
from tickerloom.sources import feeds

MUST_NOT_PARSE_BODY = '["must not be parsed"]'
SOUND = statement(
    ("inventory", {2020: 1}),
    ("charter_capital", {2020: 10_000}),
    ("owners_equity", {2020: 5}),
)


@pytest.fixture
def tripwire(monkeypatch):
    """Patch response validation to fail the job if it evaluates ``MUST_NOT_PARSE_BODY``."""
    original_validator = responses._problem
    raise_on_sentinel = when(
        col("data") == MUST_NOT_PARSE_BODY, raise_error("a body was parsed in vain")
    )
    monkeypatch.setattr(
        responses, "_problem", lambda: raise_on_sentinel.otherwise(original_validator())
    )


@pytest.fixture
def large_market(spark, tmp_path, monkeypatch) -> MarketFixture:
    """Return a market fixture with broadcast thresholds disabled to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(pending, "MAX_BROADCAST_TICKERS", 0)
    monkeypatch.setattr(newest, "MAX_BROADCAST_REQUESTS", 0)
    return MarketFixture(session, tmp_path)


@pytest.mark.parametrize(
    "job", [ratios.load_ratios, prices.backfill_prices, statements.load_balance_sheets]
)
def test_non_pending_bodies_are_not_parsed_above_broadcast_threshold(
    large_market, tripwire, job
):
    market = large_market
    other_tickers = [f"T{number}" for number in range(40)]
    market.list_companies("AAA")
    market.land(
        feeds.VENDOR_RATIOS,
        *[
            {"ticker": ticker, "year": 2020, "pe": 1.0}
            for ticker in ["AAA", *other_tickers]
        ],
    )
    market.land(
        feeds.STATEMENT_RESPONSES,
        make_annual_response(" aaa", 1, SOUND),
        *[
            make_annual_response(ticker, 1, MUST_NOT_PARSE_BODY)
            for ticker in other_tickers
        ],
    )
    backfill_response = make_quote_response("aaa\t", "backfill", quote("2020-01-02", 1))
    market.land(
        feeds.QUOTE_RESPONSES,
        backfill_response,
        *[
            make_quote_response(ticker, "backfill", data=MUST_NOT_PARSE_BODY)
            for ticker in other_tickers
        ],
    )
    assert collect_sorted_rows(job(market.context).rows, "ticker") == [("AAA",)]
    assert (
        market.spark.conf.get(
            "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold"
        )
        != "4g"
    )


def test_older_bodies_are_validated_only_if_latest_is_invalid(market, tripwire):
    market.list_companies("AAA", "BBB")
    market.land(
        feeds.STATEMENT_RESPONSES,
        *[make_annual_response("AAA", 1, MUST_NOT_PARSE_BODY)] * 30,
        make_annual_response("BBB", 1, SOUND),
    )
    market.land(
        feeds.STATEMENT_RESPONSES,
        make_annual_response("AAA", 1, SOUND),
        make_annual_response("BBB", 1, "[cut"),
    )
    market.land(
        feeds.STATEMENT_RESPONSES,
        make_annual_response("AAA", 1, MUST_NOT_PARSE_BODY, status=500),
    )
    assert collect_sorted_rows(
        statements.load_balance_sheets(market.context).rows, "ticker"
    ) == [("AAA",), ("BBB",)]


@pytest.mark.parametrize(
    "job", [ratios.load_ratios, ratios.refresh_ratios, ratios.store_panels]
)
def test_ratio_jobs_do_not_validate_superseded_bodies(market, tripwire, job):
    market.list_companies("AAA", "BBB")
    market.land(
        feeds.VENDOR_RATIOS,
        *[{"ticker": ticker, "year": 2020, "pe": 1.0} for ticker in ("AAA", "BBB")],
    )
    market.land(
        feeds.STATEMENT_RESPONSES,
        *[
            make_annual_response("AAA", report_type, MUST_NOT_PARSE_BODY)
            for report_type in (1, 4)
        ],
        make_annual_response("BBB", 1, SOUND),
    )
    market.land(
        feeds.STATEMENT_RESPONSES,
        *[make_annual_response("AAA", report_type, SOUND) for report_type in (1, 4)],
        make_annual_response("BBB", 1, "[cut"),
    )
    metric_column = "owners_equity" if job is ratios.store_panels else "bvps"
    assert collect_sorted_rows(job(market.context).rows, "ticker", metric_column) == [
        ("AAA", 5),
        ("BBB", 5),
    ]


@pytest.mark.parametrize("size", ["market", "large_market"])
def test_late_materialization_matches_full_validation_across_file_formats(
    request, size
):
    market = request.getfixturevalue(size)
    rng = random.Random(1)
    feed = feeds.STATEMENT_RESPONSES
    response_rows = [
        make_annual_response(
            f"t{rng.randrange(25)}",
            rng.choice([1, 3, 4]),
            rng.choice([SOUND, "[]", "[cut", None]),
            ingest_seq=n,
        )
        | {"status": rng.choice([200, 200, 200, 500, None])}
        for n in range(400)
    ]
    for file_format in ("parquet", "parquet", "json", "csv"):
        market.context.landing.land(
            feed,
            create_df(market.spark, feed.columns, rng.choices(response_rows, k=150)),
            file_format,
        )
    actual = collect_sorted_rows(
        current_responses(market.spark, market.context),
        "ticker",
        "report_type",
        "ingest_seq",
        "fell_back",
    )
    assert [row[:3] for row in actual] == collect_sorted_rows(
        datasets.statement_documents(market.context).drop("data")
    )
    assert {row[3] for row in actual} == {True, False}


def test_selected_rows_use_bloom_filter_above_broadcast_threshold(large_market):
    large_market.land(feeds.STATEMENT_RESPONSES, make_annual_response("AAA", 1, SOUND))
    located_df = large_market.context.landing.locate(
        feeds.STATEMENT_RESPONSES
    ).withColumn("file_hash", xxhash64("file"))
    with session_settings(large_market.spark, frames.RUNTIME_FILTER_SETTINGS):
        selected_df = newest._read_selected_rows(
            located_df,
            materialize(located_df, "test"),
            count=1,
            files=[located_df.first().file],
        )
        assert (
            "might_contain" in get_explain_output(selected_df)
            and selected_df.count() == 1
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_replicates_only_hot_keys(spark, monkeypatch, how):
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 100)
    skewed_df = spark.range(1500).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS k"
    )
    lookup_df = spark.range(-1, 700).selectExpr("id AS k", "-id AS v")
    assert collect_sorted_rows(
        frames.salted_join(skewed_df, lookup_df, "k", how, ["id"])
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "k", how))

    salted_df, replicated_df = frames.salt_join_sides(
        skewed_df, lookup_df, ["k"], ["id"]
    )
    assert (
        replicated_df.count() == 701 + 4
        and max(Counter(collect_sorted_rows(salted_df, "k", "salt")).values()) < 130
    )


def test_failures_are_counted_during_write_without_extra_actions(market, monkeypatch):
    market.land(
        feeds.QUOTE_RESPONSES,
        *[
            make_quote_response(t, kind, status=500)
            for t in ("A", "a", "B", None)
            for kind in "xy"
        ],
    )
    market.land(
        feeds.STATEMENT_RESPONSES,
        make_annual_response("C", 1, "[cut"),
        make_annual_response("D", 1, SOUND),
    )
    market.land(feeds.EXCHANGE_MEMBERS, {"exchange": "HOSE", "symbol": "LONG"})
    market.land(feeds.LISTING, {"symbol": "LONG", "organ_name": "x" * 301})
    errors_df = create_df(
        market.spark,
        "ticker string, error string",
        [("A", "made up"), ("B", "made up")],
    )
    for action in ("count", "collect", "toArrow"):
        monkeypatch.setattr(DataFrame, action, None)

    counts = quarantine.quarantine_failed_responses(market.context).counts
    assert counts == {"failed_tickers_in_statements": 1, "failed_tickers_in_quotes": 2}
    assert companies.update_companies(market.context).counts == {"quarantined_rows": 1}
    with market.warehouse.change() as change:
        assert [
            quarantine.record_failed_tickers(change, "job", df)
            for df in (errors_df, errors_df.limit(0))
        ] == [2, 0]
