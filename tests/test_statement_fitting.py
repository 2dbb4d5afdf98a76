"""Tests for mapping statements to their templates within a single row. All responses are synthetic."""

from tests.market import (
    make_annual_response,
    get_explain_output,
    collect_sorted_rows,
    statement,
)
from tickerloom.operators.sheets import to_panel
from tickerloom.plans import datasets
from tickerloom.sources import feeds
from tickerloom.templates import BALANCE


def test_sheets_plan_has_no_sort_aggregate_window_or_hash_shuffle(market):
    market.list_companies("AAA")
    body = statement(
        ("inventory", {2019: None, 2020: 1}), ("inventory", {2020: 4, 2021: 7})
    )
    market.land(
        feeds.STATEMENT_RESPONSES,
        *[make_annual_response("AAA", 1, body, ingest_seq=1)] * 2
    )
    with datasets.newest_sheets(
        market.context, [BALANCE], datasets.get_company_tickers(market.context)
    ) as sheets_df:
        panel_df = to_panel(sheets_df, market.context.landing.templates, BALANCE)
        assert collect_sorted_rows(panel_df, "year", "inventory") == [
            (2020, 2.5),
            (2021, 7),
        ]
        assert not [
            plan_node
            for plan_node in ("Sort", "Aggregate", "Window", "hashpartitioning")
            if plan_node in get_explain_output(sheets_df)
        ]
