"""Tests for the Spark data source that reads quotes. All responses are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import datasource
from pyspark.sql.functions import spark_partition_id

from tests.market import (
    get_explain_output,
    create_df,
    make_quote_response,
    collect_sorted_rows,
    corrupt_file_preserving_metadata,
)
from tickerloom.plans import fetching
from tickerloom.sources.feeds import QUOTE_RESPONSES
from tickerloom.sources.fetchers import make_replay_fetcher
from tickerloom.sources.quote_source import (
    Bounds,
    QuoteReader,
    read_quote_source,
    record_responses,
)

ROWS = [
    make_quote_response(
        f"T{n % 80:02}",
        "today",
        n,
        ingest_seq=n,
        start_date=date(2025, 1, 1 + n % 3),
        end_date=date(2025, 1, 9),
    )
    for n in range(480)
]


@pytest.fixture
def address(spark, tmp_path) -> str:
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return record_responses(
        create_df(session, QUOTE_RESPONSES.columns, ROWS),
        str(tmp_path / "recorded quotes"),
    )


def test_filter_pushdown_matches_spark_filtering_of_latest_responses(spark, address):
    source_df = read_quote_source(spark, address)
    expected_df = create_df(spark, QUOTE_RESPONSES.columns, ROWS[240:])
    assert source_df.select(spark_partition_id()).distinct().count() == 8
    for condition in [
        "ticker > 'T10' AND ticker <= 'T31' AND start_date < DATE '2025-01-03'",
        "ticker IN ('T05', 'T77', 'none', NULL) AND ingest_seq % 2 = 1",
        "ticker = 'ZZZ'",
        "ticker LIKE '%7' OR NOT start_date = DATE '2025-01-01'",
        "true",
    ]:
        assert collect_sorted_rows(source_df.filter(condition)) == collect_sorted_rows(
            expected_df.filter(condition)
        ), condition


def test_ticker_filter_prunes_files_of_other_ranges(spark, address, tmp_path):
    for path in tmp_path.glob("recorded quotes/responses/*.parquet"):
        if "T42" not in pq.read_table(path)["ticker"].to_pylist():
            corrupt_file_preserving_metadata(path)
    filtered_df = read_quote_source(spark, address).filter(
        "ticker = 'T42' AND start_date >= DATE '2025-01-03'"
    )
    assert collect_sorted_rows(filtered_df, "ingest_seq") == [(362,)]
    assert "EqualTo(ticker,T42)" in get_explain_output(
        filtered_df
    ) and "GreaterThanOrEqual(start_date,2025-01-03)" in get_explain_output(filtered_df)


def test_partitions_are_disjoint_ticker_ranges_with_pushed_date_bounds(address):
    reader = QuoteReader("tickerloom.sources.quote_source:Recordings", address)
    day = date(2025, 1, 2)
    exclusive_filter = datasource.LessThan(("ticker",), "T30")
    unsupported_filter = datasource.EqualTo(("status",), 200)
    assert reader.pushFilters(
        [datasource.EqualTo(("start_date",), day), exclusive_filter, unsupported_filter]
    ) == [exclusive_filter, unsupported_filter]
    partitions = reader.partitions()
    assert 2 < len(partitions) < 6 and {
        partition.start_date for partition in partitions
    } == {Bounds(day, day)}
    assert all(
        left.ticker.high < right.ticker.low
        for left, right in zip(partitions, partitions[1:])
    )
    assert (
        sum(len(batch) for partition in partitions for batch in reader.read(partition))
        == 31
    )


def test_fetch_quotes_replays_responses_from_source(spark, market, address):
    tickers_df = create_df(spark, "ticker string", [("T01",), ("NEW",)])
    date_range = (date(2025, 1, 2), date(2025, 1, 9))
    fetcher = make_replay_fetcher(read_quote_source(spark, address))
    landed_df = fetching.fetch_quotes(
        market.context.landing, tickers_df, *date_range, fetcher, "today"
    )
    assert collect_sorted_rows(landed_df, "ticker", "answered", "data") == [
        ("NEW", False, None),
        ("T01", True, "[241]"),
    ]
