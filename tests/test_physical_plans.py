"""Tests for the physical plan properties that queries need to scale on a large cluster."""

import re

import pytest

from tests.market import get_explain_output
from tickerloom.queries import industries
from tickerloom.queries.index import all_queries

REPORTS = """
    accounting_identities approx_active_tickers approx_ratio_quantiles check_foreign_key check_primary_key check_ranges
    check_required_and_length conform_statements daily_valuation financial_ratios first_non_null income_lines
    industry_leaders industry_ratio_benchmarks industry_totals latest_prices monthly_bars natural_label_sort
    pending_tickers preview_quotes price_gaps price_high_water_mark price_source_reconciliation quarter_grid
    quarterly_annual_reconciliation quote_lookup ratio_report_layout route_cash_flow serialize_statements
    statement_hierarchy statement_matrix statement_restatements statement_rollup suspect_bars trailing_four_quarters
    unknown_labels vendor_ratio_reconciliation price_risk industry_price_index ratio_backtest price_indicators
    strength_screen
""".split()


@pytest.fixture(scope="module")
def plan_of(spark, data_root):
    """Return a function that explains a query under large-input settings: many file splits and no auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")

    def explain(name: str, condition: str = "true") -> str:
        return get_explain_output(
            all_queries()[name](session, str(data_root / "sf0.01")).where(condition)
        )

    return explain


def count_nodes(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_cross_joins_and_unpartitioned_windows(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]+ (ASC|DESC))", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "conform_statements",
        "average_balances",
        "statement_rollup",
        "accounting_identities",
        "price_history",
    ],
)
def test_feed_is_scanned_once_and_shuffled_once_after_partial_aggregation(
    plan_of, name
):
    plan = plan_of(name)
    assert (count_nodes(plan, "Scan parquet"), count_nodes(plan, "Exchange")) == (1, 1)
    assert "partial_max_by" in plan


def test_response_body_is_validated_once(plan_of):
    assert plan_of("conform_statements").count("from_json(StructField(size") == 1


def test_financial_ratios_scan_each_feed_once_and_broadcast_only_templates(plan_of):
    plan = plan_of("financial_ratios")
    assert (
        count_nodes(plan, "BroadcastExchange")
        == count_nodes(plan, "LocalTableScan")
        == 1
    )
    assert (
        count_nodes(plan, "Scan parquet") == 4
        and plan.count("statement_payloads.parquet") == 1
    )


def test_benchmarks_scan_stored_ratios_once(plan_of, monkeypatch):
    plans = []
    original_materialize = industries.materialize
    monkeypatch.setattr(
        industries,
        "materialize",
        lambda df, name: plans.append(get_explain_output(df))
        or original_materialize(df, name),
    )
    plans.append(plan_of("industry_ratio_benchmarks"))
    assert "".join(plans).count("stored_ratios.parquet") == 1


def test_ratio_family_scans_only_required_feeds(plan_of):
    assert set(re.findall(r"(\w+)\.parquet", plan_of("leverage_ratios"))) == {
        "vendor_ratios",
        "statement_payloads",
    }


def test_filters_and_projections_are_pushed_down(plan_of):
    year_end_close_plan = plan_of("year_end_close")
    assert "GreaterThanOrEqual(time,2019-01-01" in year_end_close_plan
    assert (
        "ReadSchema: struct<ingest_seq:bigint,ticker:string,time:timestamp_ntz,close:double>"
        in year_end_close_plan
    )
    assert "EqualTo(report_type,1)" in plan_of("average_balances")
    assert "EqualTo(ticker,AAA)" in plan_of("latest_prices", "ticker = 'AAA'")


def test_industry_leaders_apply_window_group_limit_before_shuffle(plan_of):
    assert "row_number(), 5, Partial" in plan_of("industry_leaders")
