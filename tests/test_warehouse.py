"""Tests for atomic writes, constraint enforcement and trial (dry-run) warehouses."""

import re
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import current_date, lower, raise_error

from tests.market import (
    make_bar,
    get_explain_output,
    create_df,
    make_quarterly_response,
    collect_sorted_rows,
    make_tick,
)
from tickerloom.operators.checks import RuleViolationError
from tickerloom.plans import constraints, inserts, setup
from tickerloom.plans.context import Context
from tickerloom.runtime import new_scratch_path, session_settings, staged
from tickerloom.sources import feeds
from tickerloom.warehouse import tables


def test_missing_table_reads_as_empty_with_declared_schema(market):
    empty_df = market.warehouse.read(tables.PRICES)
    assert empty_df.count() == 0 and dict(empty_df.dtypes) == tables.PRICES.columns


def test_failed_transaction_commits_no_writes(spark, market):
    market.list_companies("AAA")
    failing_df = spark.range(4).select(
        raise_error("lost").cast("string").alias("ticker"), current_date().alias("date")
    )
    with pytest.raises(PySparkException), market.warehouse.change() as txn:
        txn.replace(tables.COMPANIES, create_df(spark, "ticker string", [("BBB",)]))
        txn.append(tables.PRICES, failing_df)
    assert market.stored(tables.COMPANIES, "ticker") == [("AAA",)]
    assert not market.warehouse.exists(tables.PRICES)


def test_rejects_row_with_null_key_or_invalid_quarter(market):
    invalid_rows = [
        (tables.PRICES, {"ticker": "AAA"}),
        (tables.QUARTERLY, {"ticker": "AAA", "year": 2024, "quarter": 5}),
    ]
    for table, row in invalid_rows:
        with pytest.raises(PySparkException, match="fails the check"):
            market.store(table, row)


def test_files_are_sorted_by_key(spark, market):
    prices_df = spark.range(2000).selectExpr(
        "string(id * 7 % 10) AS ticker", "DATE '2025-01-01' - int(id) AS date"
    )
    with market.warehouse.change() as txn:
        written_df = txn.append(tables.PRICES, prices_df.repartition(2))
    for path in written_df.inputFiles():
        keys = pq.ParquetFile(urlparse(path).path).read(columns=list(tables.PRICES.key))
        assert keys == keys.sort_by([(name, "ascending") for name in tables.PRICES.key])


def test_reads_are_snapshot_isolated(market):
    market.list_companies("AAA")
    snapshot_df = market.warehouse.read(tables.COMPANIES, ["ticker"])
    with market.warehouse.change() as txn:
        txn.replace(
            tables.COMPANIES, snapshot_df.select(lower("ticker").alias("ticker"))
        )
    assert (
        collect_sorted_rows(snapshot_df),
        market.stored(tables.COMPANIES, "ticker"),
    ) == ([("AAA",)], [("aaa",)])


def test_concurrent_transactions_on_different_tables_both_commit(spark, market):
    with market.warehouse.change() as txn:
        txn.append(tables.COMPANIES, create_df(spark, "ticker string", [("AAA",)]))
        market.store(tables.PRICES, make_bar("AAA", "2025-01-02", 1.0))
    assert market.stored(tables.COMPANIES, "ticker") == [("AAA",)]
    assert len(market.stored(tables.PRICES)) == 1


def test_setup_is_idempotent_and_inserted_at_is_populated(market):
    setup.set_up_warehouse(market.context)
    market.list_companies("AAA")
    with market.warehouse.change() as txn:
        txn.append(
            tables.QUARTERLY,
            create_df(
                market.spark, "ticker string, year int, quarter int", [("AAA", 2024, 1)]
            ),
        )
    tables_before = market.warehouse.snapshot().tables
    summary_df = setup.set_up_warehouse(market.context).rows
    assert market.warehouse.snapshot().tables == tables_before
    assert collect_sorted_rows(summary_df.filter("row_count > 0"), "table_name") == [
        ("companies_list",),
        ("ic_quarter",),
    ]
    assert market.stored(tables.QUARTERLY, "inserted_at")[0][0].year >= 2025


def test_constraints_are_enabled_atomically_across_tables(market):
    market.list_companies("AAA")
    market.store(tables.INCOME, {"row_seq": 1, "ticker": "AAA", "year": 2020})
    keys = [("AAA", 2020), ("AAA", 2020), (None, 2020), ("aaa", 2021), ("AAA", 2030)]
    market.store(
        tables.RATIOS,
        *[
            {"row_seq": n, "ticker": ticker, "year": year}
            for n, (ticker, year) in enumerate(keys)
        ],
    )

    report_df = constraints.apply_constraints(market.context).rows
    assert report_df.filter("NOT enforced").count() == 15
    assert market.stored(tables.RULE_VIOLATIONS, "row_seq", "rule") == [
        *[(row_seq, "primary_key") for row_seq in range(3)],
        (3, "foreign_key"),
        (4, "year_range"),
    ]
    assert not any(map(market.warehouse.snapshot().rules, tables.ANNUAL_TABLES))


def test_enforced_constraints_reject_invalid_writes(spark, market):
    market.list_companies("AAA")
    market.store(tables.INCOME, {"ticker": "AAA", "year": 2020})
    for _ in range(2):
        assert (
            constraints.apply_constraints(market.context)
            .rows.filter("enforced")
            .count()
            == 15
        )
    assert market.warehouse.snapshot().rules(tables.BALANCE) == sorted(
        constraints.ANNUAL_RULES
    )

    for rule, ticker, year in [
        ("primary_key", "AAA", 2020),
        ("foreign_key", "BBB", 2020),
        ("year_range", "AAA", 2026),
    ]:
        with pytest.raises(RuleViolationError, match=rule):
            market.store(tables.INCOME, {"ticker": ticker, "year": year})
    with pytest.raises(
        RuleViolationError, match="foreign_key"
    ), market.warehouse.change() as txn:
        txn.replace(tables.COMPANIES, create_df(spark, "ticker string", [("BBB",)]))

    market.store(tables.INCOME, {"ticker": "AAA", "year": 2021})
    assert market.stored(tables.INCOME, "year") == [(2020,), (2021,)]


def test_setup_enforces_key_length_and_range_constraints_on_fixed_schema_tables(market):
    setup.set_up_warehouse(market.context)
    market.list_companies("AAA")
    market.store(tables.PRICES, make_bar("AAA", "2025-01-02", 1.0))
    for rule, table, row in [
        ("primary_key", tables.PRICES, make_bar("AAA", "2025-01-02", 2.0)),
        ("foreign_key", tables.PRICES, make_bar("BBB", "2025-11-03", 1.0)),
        ("year_range", tables.QUARTERLY, {"ticker": "AAA", "year": 1900, "quarter": 1}),
        ("text_length", tables.COMPANIES, {"ticker": "X" * 30}),
        ("primary_key", tables.COMPANIES, {"ticker": "AAA"}),
    ]:
        with pytest.raises(RuleViolationError, match=rule):
            market.store(table, row)
    assert market.stored(tables.PRICES, "close") == [(1,)]


def test_import_rejects_text_exceeding_max_length(market):
    market.store(tables.COMPANIES, {"ticker": "AAA", "industry_name": "x" * 201})
    target = Context.trial(
        market.context.landing, None, market.context.settings
    ).warehouse
    with pytest.raises(RuleViolationError, match="text_length"):
        setup.import_tables(market.warehouse, target)
    assert not target.exists(tables.COMPANIES)


def test_landed_rows_are_inserted_or_rejected_individually(market):
    market.list_companies("AAA")
    market.store(tables.PRICES, make_bar("AAA", "2025-01-02", 1.0))
    symbols = [
        {"symbol": "new", "organ_name": "x" * 301},
        *({"symbol": name} for name in ("new", "new", "AAA", None, "")),
    ]
    market.land(feeds.LISTING, *symbols)
    ticks = [
        ("AAA", "2025-01-02 15:00"),
        ("new", "2025-01-02"),
        ("new", "2025-01-02 09:00"),
        ("NEW", "2025-01-02"),
    ]
    market.land(
        feeds.PRICE_FEED,
        *[
            make_tick(*key, float(n))
            for n, key in enumerate([*ticks, ("X" * 11, None)], 2)
        ],
    )
    periods = [("AAA", 2018, 1), ("ZZZ", 2020, 5), ("new", 2019, 4)]
    market.land(
        feeds.STATEMENT_RESPONSES,
        *[make_quarterly_response(*key) for key in periods],
        make_quarterly_response("AAA", 2020, 1, status=500),
    )

    outcomes = [
        outcome
        for _, outcome in collect_sorted_rows(
            inserts.insert_landed_rows(market.context).rows, "ingest_seq", "outcome"
        )
    ]
    assert outcomes == [
        *("too_long", "inserted", "duplicate", "duplicate", "required", "inserted"),
        *("duplicate", "inserted", "duplicate", "foreign_key", "required"),
        *("out_of_range", "out_of_range", "inserted"),
    ]
    assert len(market.stored(tables.REJECTED_INSERTS)) == 10
    assert (
        inserts.insert_landed_rows(market.context)
        .rows.filter("outcome = 'inserted'")
        .count()
        == 0
    )
    assert market.stored(tables.PRICES, "ticker", "close") == [("AAA", 1), ("new", 3)]
    with pytest.raises(RuleViolationError, match="primary_key"):
        market.store(tables.QUARTERLY, {"ticker": "new", "year": 2019, "quarter": 4})


def test_single_day_filter_prunes_partitions(spark, market):
    market.store(
        tables.PRICES,
        *[
            make_bar("AAA", day, 1.0)
            for day in ("2024-03-05", "2025-11-03", "2025-11-04")
        ],
    )
    for prices_df in (
        market.warehouse.read(tables.PRICES),
        market.sql("TABLE @raw.daily_price_history_pruned"),
    ):
        for day, partition in [
            ("2024-03-05", "2024-03-01"),
            ("2025-11-03", "2025-11-03"),
        ]:
            filtered_df = prices_df.filter(f"date = DATE '{day}'")
            assert (
                re.search(
                    rf"PartitionFilters: \[.*part#\d+ = {partition}",
                    get_explain_output(filtered_df),
                )
                and filtered_df.count() == 1
            )


def test_trial_warehouse_inherits_seed_rows_without_modifying_seed(spark, market):
    market.store(
        tables.PRICES,
        make_bar("AAA", "2023-01-02", 1.0),
        make_bar("AAA", "2024-01-02", 2.0),
    )
    trial_warehouse = Context.trial(
        market.context.landing, market.warehouse.snapshot(), market.context.settings
    ).warehouse
    with trial_warehouse.change() as txn:
        txn.append(
            tables.PRICES,
            create_df(
                spark, tables.PRICES.columns, [make_bar("BBB", "2023-01-02", 3.0)]
            ),
        )
    assert collect_sorted_rows(trial_warehouse.read(tables.PRICES), "close") == [
        (1,),
        (2,),
        (3,),
    ]
    with trial_warehouse.change() as txn:
        updates_df = create_df(
            spark, tables.PRICES.columns, [make_bar("CCC", "2024-01-02", 4.0)]
        )
        txn.merge(
            tables.PRICES,
            updates_df,
            lambda existing_df, new_df: existing_df.filter("close <> 2").unionByName(
                new_df
            ),
        )
    assert collect_sorted_rows(trial_warehouse.read(tables.PRICES), "close") == [
        (1,),
        (3,),
        (4,),
    ]
    assert market.stored(tables.PRICES, "close") == [(1,), (2,)]


def test_tables_can_be_queried_in_sql(market):
    setup.set_up_warehouse(market.context)
    market.list_companies("AAA")
    market.store(
        tables.PRICES,
        make_bar("AAA", "2024-01-02", 1.0),
        make_bar("AAA", "2025-01-02", 2.0),
    )
    market.store(
        tables.PRICES.with_columns({"ingest_seq": "bigint"}),
        {**make_bar("AAA", "2025-01-03", 3.0), "ingest_seq": 7},
    )
    latest_prices_sql = "SELECT date, ingest_seq FROM @raw.daily_price_history WHERE ticker = 'AAA' ORDER BY date DESC LIMIT 2"
    assert collect_sorted_rows(market.sql(latest_prices_sql)) == [
        (date(2025, 1, 2), None),
        (date(2025, 1, 3), 7),
    ]
    assert market.sql("TABLE @analysis_data.companies_list").count() == 1
    assert market.sql("TABLE @raw.ic_quarter").count() == 0


def test_annual_append_assigns_row_seq_without_table_scan(spark, market):
    market.store(tables.BALANCE, {"row_seq": 7000, "ticker": "AAA", "year": 2020})
    with market.warehouse.change() as txn:
        numbered_df = txn.with_row_seq(tables.INCOME, spark.range(1))
    assert (
        "Scan parquet" not in get_explain_output(numbered_df)
        and numbered_df.first().row_seq > 7000
    )


def test_session_setting_is_restored_after_last_overlapping_context_exits(spark):
    config_key = "spark.sql.variant.allowDuplicateKeys"
    first, second = (session_settings(spark, {config_key: "true"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key) == "false"


def test_staged_files_are_cleaned_up_on_exception(spark):
    with pytest.raises(InterruptedError), staged(spark.range(3)) as staged_df:
        staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
        assert staging_dir.is_dir()
        raise InterruptedError
    assert not staging_dir.exists() and staging_dir.parent.exists()


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    scratch_path = new_scratch_path(spark, "test")
    assert scratch_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path != new_scratch_path(spark, "test")
