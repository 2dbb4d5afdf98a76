"""Tests for ratio inputs stored as bucketed panels. All figures are synthetic."""

import pytest

from tests.market import (
    make_annual_response,
    get_explain_output,
    create_df,
    collect_sorted_rows,
    corrupt_file_preserving_metadata,
    statement,
    make_tick,
)
from tickerloom.plans import ratios
from tickerloom.queries.ratios import stored_ratio_inputs
from tickerloom.sources import feeds
from tickerloom.warehouse.panels import BUCKETS_SETTING, PanelStore
from tickerloom.warehouse.tables import RATIOS


def test_bucketed_panels_join_without_shuffle(spark, data_root):
    plan = get_explain_output(stored_ratio_inputs(spark, str(data_root / "sf0.001")))
    assert "Exchange" not in plan and plan.count("Bucketed: true") == 4


def test_new_session_reads_latest_committed_version_with_original_bucket_count(
    spark, tmp_path
):
    session = spark.newSession()
    panel_store = PanelStore(session, str(tmp_path))
    keys = [(f"T{number}", 2020 + number % 3) for number in range(90)]
    for num_buckets, name, value in [(3, "left", 1), (5, "right", 2), (7, "right", 3)]:
        session.conf.set(BUCKETS_SETTING, num_buckets)
        panel_store.write(
            name,
            create_df(
                session,
                f"ticker string, year int, v{value} int",
                [(*key, value) for key in keys],
            ),
        )
    (tmp_path / "3-buckets" / "right" / "000009").mkdir()
    for table in session.catalog.listTables("panels"):
        if table.name.startswith(("left", "right")):
            session.sql(f"DROP TABLE panels.{table.name}")

    joined_df = panel_store.read("left").join(
        panel_store.read("right").hint("merge"), ["ticker", "year"]
    )
    assert collect_sorted_rows(joined_df) == sorted(
        (*key, 1, 3) for key in keys
    ) and "Exchange" not in get_explain_output(joined_df)
    assert len(panel_store.read("right").inputFiles()) == 3
    with pytest.raises(FileNotFoundError, match="no panel"):
        panel_store.read("other")


def test_reprice_ratios_matches_full_refresh_without_reading_statements(market):
    market.list_companies("AAA")
    market.land(
        feeds.VENDOR_RATIOS,
        *[{"ticker": ticker, "year": 2020, "pe": 1.0} for ticker in ("AAA", "OTHER")],
    )
    market.land(
        feeds.INCOME_WIDE, {"ticker": "AAA", "year": 2020, "parent_share": 1000.0}
    )
    market.land(
        feeds.STATEMENT_RESPONSES,
        make_annual_response("AAA", 1, statement(("charter_capital", {2020: 20_000}))),
    )
    market.land(
        feeds.PRICE_FEED,
        make_tick("AAA", "2020-12-30", 3.0),
        make_tick("AAA", "2021-01-04", 9.0),
    )
    ratios.store_panels(market.context)

    market.land(feeds.PRICE_FEED, make_tick("AAA", "2020-12-31", 4.0))
    expected = collect_sorted_rows(
        ratios.refresh_ratios(market.context).rows.drop("row_seq")
    )
    for path in market.folder.glob("statement_payloads.parquet/*"):
        corrupt_file_preserving_metadata(path)
    assert (
        collect_sorted_rows(ratios.reprice_ratios(market.context).rows.drop("row_seq"))
        == expected
    )
    assert market.stored(RATIOS, "ticker", "pe") == [("AAA", 8)]
