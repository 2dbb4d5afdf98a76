"""Tests for lossless file, export and database round trips, and for fetching. All values are synthetic."""

import math
import random
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.market import (
    SETTINGS,
    TEMPLATE_LINES,
    make_annual_response,
    make_bar,
    create_df,
    quote,
    make_quote_response,
    collect_sorted_rows,
    statement,
)
from tickerloom.plans import documents, fetching, prices, setup
from tickerloom.sources import feeds, text_files
from tickerloom.sources.database import (
    SETTINGS_PREFIX,
    Database,
    get_configured_database,
    create_embedded_database,
)
from tickerloom.sources.fetchers import make_live_fetcher, make_replay_fetcher
from tickerloom.sources.labelled_database import (
    LabelledDatabase,
    rename_labels_to_items,
)
from tickerloom.sources.landing import FORMATS, LandingArea
from tickerloom.streaming.prices import LATEST_QUOTE
from tickerloom.templates import TemplateLine, Templates
from tickerloom.warehouse import tables
from tickerloom.warehouse.store import Warehouse


def test_csv_preserves_special_characters_and_distinguishes_null_from_empty(
    spark, tmp_path
):
    rng = random.Random(1)
    special_chars = "\",\\\n\r \t#'0đ\N{COMBINING ACUTE ACCENT}\N{ROCKET}\0"
    texts = [None, "", '""', "\\N", "null", "007", "a\r\nb"]
    texts += [
        "".join(rng.choices(special_chars, k=rng.randint(1, 5))) for _ in range(3000)
    ]
    columns = {"number": "bigint", "first": "string", "last": "string"}
    df = create_df(
        spark,
        columns,
        [(number, text, texts[number - 1]) for number, text in enumerate(texts)],
    )
    text_files.write_csv(df, str(tmp_path / "rows"))
    assert collect_sorted_rows(
        text_files.read_csv(spark.read, str(tmp_path / "rows"), columns)
    ) == collect_sorted_rows(df)


def test_json_landing_preserves_microseconds_and_prunes_partitions(
    spark, market, tmp_path
):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    market.land(
        feeds.STATEMENT_RESPONSES,
        make_annual_response("", 1, '["đ\n', fetched_at=dst_gap_timestamp),
        make_annual_response(None, 4, None),
    )
    responses_df = market.context.landing.scan(feeds.STATEMENT_RESPONSES)
    landing = LandingArea(spark, str(tmp_path / "json"))
    landing.land(feeds.STATEMENT_RESPONSES, responses_df, "json")

    corrupt_partition = tmp_path / "json" / "statement_payloads.json" / "report_type=2"
    corrupt_partition.mkdir()
    (corrupt_partition / "part.json").write_text("not JSON")
    assert collect_sorted_rows(
        landing.scan(feeds.STATEMENT_RESPONSES).filter("report_type IN (1, 4)")
    ) == collect_sorted_rows(responses_df)


def test_two_level_csv_resolves_headers_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Meta,Meta,Meta,Value\n ingest_seq , ticker,year , pe \n1, aa ,2021.0,1.5\n2,"",,NaN\n'
    )
    (tmp_path / "b.csv").write_text(
        "Value,,Meta,,\npe,extra,year,ticker,ingest_seq\n,9,2020,year,9007199254740993\n"
    )
    columns = {
        "ingest_seq": "bigint",
        "ticker": "string",
        "year": "int",
        "pe": "double",
        "pb": "double",
    }
    result_df = text_files.read_two_level_csv(spark, str(tmp_path), columns)
    assert collect_sorted_rows(result_df.replace(math.nan, -1.0)) == [
        (1, " aa ", 2021, 1.5, None),
        (2, "", None, -1.0, None),
        (9007199254740993, "year", 2020, None, None),
    ]


def test_two_level_csv_raises_on_missing_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ingest_seq,ticker,year\n1,AAA,2020\n")
    columns = {"ingest_seq": "bigint", "ticker": "string", "year": "int"}
    with pytest.raises(PySparkException, match="no header line"):
        text_files.read_two_level_csv(spark, str(tmp_path), columns).collect()


@pytest.mark.parametrize("broadcast_limit", [0, 1])
def test_two_level_csv_reads_metric_in_200th_column(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(text_files, "MAX_BROADCAST_FILES", broadcast_limit)
    (tmp_path / "a.csv").write_text(
        f'Groups\ningest_seq,ticker,year,{"x," * 195}"y, z",pe\n1,AAA,2020,{"0," * 196}7.5\n'
    )
    columns = {
        "ingest_seq": "bigint",
        "ticker": "string",
        "year": "int",
        "pe": "double",
    }
    assert collect_sorted_rows(
        text_files.read_two_level_csv(spark, str(tmp_path), columns)
    ) == [(1, "AAA", 2020, 7.5)]


@pytest.mark.parametrize("cells, name", [("2021.5,1", "year"), ("2021,n/a", "pe")])
def test_two_level_csv_raises_on_unparseable_number(spark, tmp_path, cells, name):
    (tmp_path / "a.csv").write_text(
        f"Groups\ningest_seq,ticker,year,pe\n1,AAA,{cells}\n"
    )
    columns = {
        "ingest_seq": "bigint",
        "ticker": "string",
        "year": "int",
        "pe": "double",
    }
    with pytest.raises(PySparkException, match=f"unreadable {name}"):
        text_files.read_two_level_csv(spark, str(tmp_path), columns).collect()


def test_reads_all_rows_of_mixed_format_feed(spark, market):
    landing = market.context.landing
    feed = feeds.QUOTE_RESPONSES
    for ingest_seq, file_format in enumerate(FORMATS):
        response = make_quote_response(
            file_format,
            "today",
            quote("2025-11-04", 1),
            ingest_seq=ingest_seq,
            status=200,
        )
        landing.land(feed, create_df(spark, feed.columns, [response]), file_format)
    assert collect_sorted_rows(landing.read(feed), "ingest_seq", "ticker") == list(
        enumerate(FORMATS)
    )
    assert LATEST_QUOTE.catch_up(market.context).count() == 3


def test_rejects_ambiguous_truncated_label(spark):
    templates = Templates(
        TemplateLine("balance", n, f"item_{n}", "x" * 63 + str(n)) for n in (1, 2)
    )
    with pytest.raises(ValueError, match="item_1, item_2"):
        rename_labels_to_items(spark.range(1).toDF("x" * 63), templates, "balance")


def test_replace_table_retries_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    row_counts = [(6,), (3,)]
    monkeypatch.setattr(Database, "_ask", lambda *_: row_counts.pop(0))
    database = create_embedded_database(spark, str(tmp_path / "database"))
    database.replace_table("numbers", spark.range(3))
    assert row_counts == [] and database.read_table(spark, "numbers").count() == 3


def test_imports_database_with_labelled_columns(spark, market, tmp_path):
    long_label = "1. " + "đ" * 40
    templates = Templates(
        [*TEMPLATE_LINES, TemplateLine("balance", 99, "goodwill", long_label)]
    )
    database = create_embedded_database(spark, str(tmp_path / "database"))
    source_rows = {
        tables.COMPANIES.name: {
            "Ticker": "AAA",
            "Company Name": "a",
            "Industry Name": "b",
        },
        tables.BALANCE.name: {
            "year": "2020",
            "cost_1": 2.0,
            long_label[:33]: 3.0,
            "Other": 4.0,
            "Ticker": "AAA",
        },
    }
    for table_name, row in source_rows.items():
        df = spark.range(1).select(
            *[lit(value).alias(key) for key, value in row.items()]
        )
        database.replace_table(table_name, df, {"Ticker": "VARCHAR(10)"})

    source = LabelledDatabase(
        spark, database, templates, [tables.COMPANIES, tables.BALANCE]
    )
    setup.import_tables(source, market.warehouse)
    assert market.stored(tables.COMPANIES) == [("AAA", "a", "b")]
    assert market.stored(
        tables.BALANCE, "year", "tangible_cost", "leased_cost", "goodwill"
    ) == [("2020", None, 2, 3)]


def test_database_uses_session_config_and_hides_password_in_repr(spark):
    assert get_configured_database(spark) is None
    session = spark.newSession()
    # The URL and password are dummy values.
    session.conf.set(f"{SETTINGS_PREFIX}url", "jdbc:example://host/prices")
    session.conf.set(f"{SETTINGS_PREFIX}password", "made-up")
    database = get_configured_database(session)
    assert (database.url, database.options) == (
        "jdbc:example://host/prices",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)


def test_write_parallelism_scales_with_shard_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set(tables.SHARDS_SETTING, "1")

    def write_and_count_files(row_count: int) -> int:
        df = session.range(row_count, numPartitions=16).selectExpr(
            "md5(string(id)) AS ticker"
        )
        with Warehouse(session, str(tmp_path), SETTINGS).change() as txn:
            return len(txn.replace(documents.PRICE_JSON, df).inputFiles())

    assert write_and_count_files(100) == 1 and write_and_count_files(50_000) == 16


@pytest.mark.parametrize("connections", [1, 3])
def test_failed_request_does_not_affect_other_tickers(spark, connections):
    def fake_request(ticker):
        if ticker == "T7":
            raise TimeoutError
        return 200, ticker.lower()

    responses_df = make_live_fetcher(fake_request, connections)(
        spark.range(100).selectExpr("concat('T', id) AS ticker")
    )
    expected = [("T7", False, None, None)] + [
        (f"T{n}", True, 200, f"t{n}") for n in range(100) if n != 7
    ]
    assert collect_sorted_rows(responses_df) == sorted(expected)


def test_fetched_responses_are_available_to_loaders(market):
    market.list_companies("AAA", "OLD")
    market.store(tables.PRICES, make_bar("OLD", "2025-10-24", 1.0))
    market.land(
        feeds.QUOTE_RESPONSES,
        make_quote_response(
            "AAA", "backfill", quote("2022-01-03", 9), ingest_seq=2**40
        ),
    )

    def fake_request(ticker, start_date, end_date):
        return 200, f'[{{"date":"{start_date}","priceClose":2}}]'

    fetch_result = fetching.fetch_pending_responses(
        market.context, "backfill", make_live_fetcher(fake_request, connections=1)
    )
    assert fetch_result.counts == {"requests": 1, "unanswered": 0}
    added_df = prices.backfill_prices(market.context).rows.filter("added")
    assert collect_sorted_rows(added_df, "ticker", "date") == [
        ("AAA", date(2020, 1, 1))
    ]


@pytest.mark.parametrize(
    "kind, requests", [("annual", 6), ("quarterly", 48), ("catch_up", 0), ("today", 2)]
)
def test_each_fetch_kind_requests_pending_data(market, kind, requests):
    market.list_companies("AAA", "BBB")
    feed = (
        feeds.STATEMENT_RESPONSES
        if kind in (fetching.ANNUAL, fetching.QUARTERLY)
        else feeds.QUOTE_RESPONSES
    )
    fetch_result = fetching.fetch_pending_responses(
        market.context, kind, make_replay_fetcher(market.context.landing.scan(feed))
    )
    assert fetch_result.counts == {"requests": requests, "unanswered": requests}
