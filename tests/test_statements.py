"""Tests for statement parsing, templates and hierarchies. All response bodies, valid or malformed, are synthetic."""

import json
import random

import pytest

from tests.market import (
    TEMPLATES,
    make_annual_response,
    create_df,
    collect_sorted_rows,
    statement,
)
from tickerloom.operators import hierarchy
from tickerloom.queries import statements as queries
from tickerloom.sources.feeds import INCOME_WIDE, STATEMENT_RESPONSES
from tickerloom.templates import MAX_TEMPLATE_LINES, Templates


def collect_known_values(market):
    conformed = queries.conform_statements(market.spark, market.context).filter(
        "value IS NOT NULL"
    )
    return collect_sorted_rows(
        conformed, "ticker", "statement", "year", "item", "value"
    )


def test_uses_latest_valid_response(market):
    def make_body(value):
        return statement(("inventory", {2020: value}))

    market.land(
        STATEMENT_RESPONSES,
        make_annual_response(" aaa\t", 1, make_body(2.0), ingest_seq=20),
        make_annual_response(" aaa\t", 1, make_body(2.0), ingest_seq=20),
        make_annual_response("AAA", 1, make_body(1.0), ingest_seq=10),
        make_annual_response("AAA", 1, make_body(3.0), ingest_seq=30, status=500),
        make_annual_response("AAA", 1, make_body(4.0)[:-2], ingest_seq=40),
        make_annual_response("AAA", 1, "[ ]", ingest_seq=50),
        make_annual_response("AAA", 1, make_body(5.0), ingest_seq=60, quarter=None),
        make_annual_response(" ", 1, make_body(6.0)),
    )
    assert collect_known_values(market) == [("AAA", "balance", 2020, "inventory", 2.0)]


def test_duplicate_labels_are_numbered_by_position_regardless_of_years(market):
    lines = [
        ("cost", {}),
        ("inventory", {2020: 10}),
        (" cost\n", {2020: 7}),
        ("inventory", {2020: 20}),
        ("cost", {2020: 9}),
    ]
    market.land(
        STATEMENT_RESPONSES,
        make_annual_response("AAA", 1, statement(*lines, ("Inventory", {2020: 99}))),
    )
    assert collect_known_values(market) == [
        ("AAA", "balance", 2020, "inventory", 15.0),
        ("AAA", "balance", 2020, "leased_cost", 7.0),
    ]


def test_malformed_lines_and_entries_do_not_affect_valid_ones(spark, market):
    entries = [
        {"year": 2020, "value": 1},
        {"year": None, "value": 5},
        {"year": 2020, "value": 2},
        {"year": 2021},
        7,
    ]
    body = [
        {"name": None, "values": [{"year": 2020, "value": 1}]},
        "text",
        {"name": "a", "values": entries},
        {
            "name": "b",
            "values": "[{'year': 2020, 'value': None}, {'year': 2021, 'value': -1.5}]",
        },
        {"name": "c", "values": None},
        {"name": "d", "values": "[{'year'"},
        {
            "name": "e",
            "values": [{"year": 2020, "value": "n/a"}, {"year": 2021, "value": 3}],
        },
    ]
    market.land(STATEMENT_RESPONSES, make_annual_response("AAA", 4, json.dumps(body)))
    assert collect_sorted_rows(
        queries.flatten_statements(spark, market.context), "position", "year", "value"
    ) == [
        (3, 2020, 1.5),
        (3, 2021, None),
        (4, 2020, None),
        (4, 2021, -1.5),
        (7, 2020, None),
        (7, 2021, 3.0),
    ]


def test_only_balance_sheets_drop_years_without_values(spark, market):
    body = statement(("cfo", {2019: None, 2020: None}), ("unknown", {2020: 1}))
    market.land(
        STATEMENT_RESPONSES,
        make_annual_response("AAA", 1, body),
        make_annual_response("AAA", 4, body),
    )
    counts_df = (
        queries.conform_statements(spark, market.context)
        .groupBy("statement", "year")
        .count()
    )
    balance_line_count = len(TEMPLATES.lines("balance"))
    assert collect_sorted_rows(counts_df) == [
        ("balance", 2020, balance_line_count),
        ("cash_indirect", 2019, 6),
        ("cash_indirect", 2020, 6),
    ]


def test_cash_flow_falls_back_to_direct_only_without_indirect_rows(spark, market):
    direct = statement(("sales_receipts", {2020: 3}))
    indirect = statement(("adjustments", {2020: 4, 2021: 4}))
    market.land(
        STATEMENT_RESPONSES,
        *[
            make_annual_response(ticker, 3, direct)
            for ticker in ("BOTH", "EMPTY", "HOLLOW")
        ],
        make_annual_response("BOTH", 4, indirect),
        make_annual_response("EMPTY", 4, "[]"),
        make_annual_response("HOLLOW", 4, statement(("cfo", {}))),
        make_annual_response("MIXED", 4, direct),
        make_annual_response("NONE", 4, None, status=None),
    )
    assert collect_sorted_rows(queries.route_cash_flow(spark, market.context)) == [
        ("BOTH", "indirect", "indirect", 2),
        ("EMPTY", "direct", "direct", 1),
        ("HOLLOW", "direct", "direct", 1),
        ("MIXED", "indirect", "direct", 1),
        ("NONE", "none", "unknown", 0),
    ]


def test_restatements_compare_each_response_with_previous_valid_response(spark, market):
    first = statement(("a", {2019: 1, 2020: 1, 2021: None}))
    second = statement(("a", {2020: None, 2021: None, 2022: 5}))
    market.land(
        STATEMENT_RESPONSES,
        make_annual_response("AAA", 1, first, ingest_seq=1),
        make_annual_response("AAA", 1, first, ingest_seq=2),
        make_annual_response("AAA", 1, second, ingest_seq=3, status=429),
        *[make_annual_response("aaa", 1, second, ingest_seq=4)] * 2,
        make_annual_response("AAA", 4, first, ingest_seq=5),
        make_annual_response("AAA", 1, first, ingest_seq=6),
    )
    restatements_df = queries.statement_restatements(spark, market.context)
    assert collect_sorted_rows(
        restatements_df, "previous_seq", "ingest_seq", "year", "old_value", "new_value"
    ) == [
        (2, 4, 2020, 1.0, None),
        (4, 6, 2020, None, 1.0),
    ]


def test_unknown_label_edit_distance_uses_code_points(spark, market):
    market.land(
        STATEMENT_RESPONSES,
        make_annual_response(
            "AAA", 1, statement(("cốst", {2020: 1, 2021: None}), ("cost", {2020: 1}))
        ),
    )
    assert collect_sorted_rows(queries.unknown_labels(spark, market.context)) == [
        (1, "cốst", 1, 1, "tangible_cost", 1)
    ]


def test_labels_sort_by_text_then_numeric_suffix(spark, market):
    labels = ["x_10", "cost", "x", "x_2", "cost", "X"]
    market.land(
        STATEMENT_RESPONSES,
        make_annual_response(
            "AAA", 1, statement(*[(label, {2020: 1}) for label in labels])
        ),
    )
    ranked = collect_sorted_rows(
        queries.natural_label_sort(spark, market.context), "sort_rank", "numbered_label"
    )
    assert [label for _, label in ranked] == [
        "X",
        "cost_0",
        "cost_1",
        "x",
        "x_2",
        "x_10",
    ]


def test_serialized_statements_round_trip_to_income_lines(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    documents = queries.serialize_statements(spark, data_dir).collect()
    parsed = sorted(
        (row.ticker, entry["year"], line["id"], line["name"], entry["value"])
        for row in documents
        for line in json.loads(row.data)
        for entry in line["values"]
    )
    assert parsed == collect_sorted_rows(
        queries.income_lines(spark, data_dir),
        "ticker",
        "year",
        "ordinal",
        "label",
        "value",
    )
    assert all(
        "\\u" not in row.data and row.null_values == row.data.count(":null")
        for row in documents
    )


def test_serialization_sorts_years_and_preserves_nulls_and_infinities(spark, market):
    sales_by_year = [(2021, float("nan")), (2019, float("-inf")), (2020, 0.1)]
    market.land(
        INCOME_WIDE,
        *[
            {"ticker": "AAA", "year": year, "net_sales": value}
            for year, value in sales_by_year
        ],
    )
    (row,) = queries.serialize_statements(spark, market.context).collect()
    assert row.years == 3
    assert [entry["value"] for entry in json.loads(row.data)[0]["values"]] == [
        float("-inf"),
        0.1,
        None,
    ]


def walk_ancestors(lines: list[dict], position: int) -> tuple[str, list[int]]:
    """Follow parent links iteratively and return the line's state and the positions of it and its ancestors."""
    ids = [line["id"] for line in lines]
    path = [position]
    while (parent_id := lines[path[-1] - 1]["parentID"]) not in (None, -1):
        if parent_id not in ids:
            return "broken", path
        if ids.index(parent_id) + 1 in path:
            return "circular", path
        path.append(ids.index(parent_id) + 1)
    return "rooted", path


@pytest.fixture(scope="module")
def trees() -> dict[str, list[dict]]:
    """Generate random trees with cycles and duplicate, null or missing ids, plus one chain 300 lines deep."""
    rng = random.Random(7)

    def make_line(line_id, parent_id):
        values = [{"year": 2020, "value": rng.choice([None, 1, 2, 40])}] * rng.randint(
            0, 2
        )
        return {
            "id": line_id,
            "parentID": parent_id,
            "name": rng.choice(["a", "b", "c", None]),
            "values": values,
        }

    def make_tree(size):
        return [
            make_line(
                rng.choice([None, -1, *range(size)]),
                rng.choice([None, -1, *range(size)]),
            )
            for _ in range(size)
        ]

    return {"DEEP": [make_line(n, n - 1) for n in range(300)]} | {
        f"T{n}": make_tree(1 + n % 17) for n in range(150)
    }


def create_responses_df(spark, trees):
    return create_df(
        spark,
        "ticker string, report_type int, data string",
        [(ticker, 1, json.dumps(body)) for ticker, body in trees.items()],
    )


def test_resolve_parents_matches_reference_implementation(spark, trees):
    expected = []
    for ticker, lines in trees.items():
        for position, line in enumerate(lines, 1):
            state, path = walk_ancestors(lines, position)
            root_and_depth = (
                (None, None) if state == "circular" else (path[-1], len(path) - 1)
            )
            expected.append((ticker, 1, position, line["id"], state, *root_and_depth))
    assert collect_sorted_rows(
        hierarchy.resolve_parents(create_responses_df(spark, trees))
    ) == sorted(expected)


def test_subtotals_match_reference_implementation(spark, trees):
    expected = []
    for ticker, lines in trees.items():
        traversals = {
            position: walk_ancestors(lines, position)
            for position in range(1, len(lines) + 1)
        }
        ancestors = {
            position: path[1:]
            for position, (state, path) in traversals.items()
            if state != "circular"
        }
        subtotals = {ancestor for path in ancestors.values() for ancestor in path}
        values = {
            n: line["values"][0]["value"]
            for n, line in enumerate(lines, 1)
            if line["name"] and line["values"]
        }
        for position in subtotals & set(values):
            leaf_values = [
                values.get(leaf)
                for leaf, path in ancestors.items()
                if position in path and leaf not in subtotals
            ]
            non_null_values = [value for value in leaf_values if value is not None]
            expected.append(
                (
                    ticker,
                    position,
                    values[position],
                    len(non_null_values),
                    sum(non_null_values) if non_null_values else None,
                )
            )
    rollup_df = hierarchy.roll_up(create_responses_df(spark, trees))
    assert collect_sorted_rows(
        rollup_df, "ticker", "position", "stated", "leaves", "leaf_sum"
    ) == sorted(expected)


def test_rejects_templates_too_large_to_broadcast(spark):
    lines_df = spark.range(MAX_TEMPLATE_LINES + 1).selectExpr(
        *(
            "'balance' AS statement",
            "int(id) AS ordinal",
            "string(id) AS item",
            "string(id) AS label",
        ),
        *("0 AS occurrence", "false AS is_heading", "'' AS source_column"),
    )
    with pytest.raises(ValueError, match="more than"):
        Templates.from_frame(lines_df)
