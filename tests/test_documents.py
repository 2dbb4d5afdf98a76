"""Tests for JSON document storage, path queries and field profiling. All bodies are synthetic."""

import json
import random
from collections import Counter
from datetime import datetime

import pytest

from tests.market import (
    make_annual_response,
    get_explain_output,
    make_quarterly_response,
    make_quote_response,
    collect_sorted_rows,
    corrupt_file_preserving_metadata,
)
from tickerloom.operators.documents import Condition, Question
from tickerloom.plans import documents
from tickerloom.plans.documents import PRICE_JSON
from tickerloom.sources.feeds import QUOTE_RESPONSES, STATEMENT_RESPONSES

BODY = r"""[
    {"n": 5, "note": null, "deep": {"list": [{"x": "đ\"q"}]}, "odd.key": true},
    {"n": "7", "Note": 1, "deep": []},
    {"n": 1, "n": 2.5e1, "note": {"a": 1}},
    [12], null
]"""


def test_selects_and_filters_any_path_without_reading_feed(market):
    market.land(QUOTE_RESPONSES, make_quote_response(" aaa", "backfill", data=BODY))
    documents.store_price_documents(market.context)
    for path in market.folder.glob("quote_payloads.parquet/*"):
        corrupt_file_preserving_metadata(path)

    def run_query(paths: list[str], *conditions: tuple):
        return documents.ask(
            market.warehouse,
            PRICE_JSON,
            Question(paths, [Condition(*args) for args in conditions]),
        )

    def find_positions(*conditions: tuple) -> list[int]:
        return [
            position
            for (position,) in collect_sorted_rows(
                run_query(["n"], *conditions), "position"
            )
        ]

    first_element_df = run_query(
        ["n", "note", "deep", "deep.list", "deep.list[0].x", '["odd.key"]', "N"],
        ("n", "=", 5),
    )
    assert [row[2:] for row in collect_sorted_rows(first_element_df)] == [
        ("N", "absent", None, None),
        ('["odd.key"]', "boolean", None, None),
        ("deep", "object", None, None),
        ("deep.list", "array", None, None),
        ("deep.list[0].x", "string", None, 'đ"q'),
        ("n", "number", 5, None),
        ("note", "json_null", None, None),
    ]
    assert (
        find_positions(("n", ">=", 5)),
        find_positions(("n", "=", "7")),
        find_positions(("[0]", "<", 13)),
    ) == ([1, 3], [2], [4])
    assert (find_positions(("note",)), find_positions(("note", "missing"))) == (
        [1, 3],
        [2, 4, 5],
    )
    assert (
        find_positions(("note", "=", None)),
        find_positions(("note", "!=", None), ("n", "=", 25)),
    ) == ([1], [3])
    assert find_positions(('["odd.key"]', "=", True)) == [1]
    assert not any(
        operator in get_explain_output(first_element_df)
        for operator in ("Exchange", "from_json", "parseJson")
    )
    with pytest.raises(ValueError, match="cannot test"):
        run_query(["n"], ("n", "<", None))


def test_sql_returns_one_price_document_per_ticker_regardless_of_batch_order(market):
    market.land(
        QUOTE_RESPONSES,
        *[
            make_quote_response(
                "AAA",
                "backfill",
                {"v": n},
                ingest_seq=n,
                fetched_at=datetime(2025, 1, 9 - n),
            )
            for n in (1, 2, 3)
        ],
        make_quote_response("AAA", "backfill", data="[cut", ingest_seq=4),
    )
    responses_df = market.context.landing.read(QUOTE_RESPONSES)
    for batch_filter, expected_version, expected_day in [
        ("= 2", 2, 7),
        (">= 3", 3, 7),
        ("<= 2", 3, 8),
    ]:
        documents.store_price_documents(
            market.context, responses_df.filter(f"ingest_seq {batch_filter}")
        )
        stored_df = market.sql(
            "SELECT ticker, variant_get(document, '$[0].v', 'int'), inserted_at FROM @documents.prices"
        )
        assert collect_sorted_rows(stored_df) == [
            ("AAA", expected_version, datetime(2025, 1, expected_day))
        ]


def test_batch_upserts_quarterly_document_and_load_timestamp(market):
    for day, periods in [
        (1, [(2023, 4), (2024, 1), (2018, 1)]),
        (2, [(2024, 1), (2024, 5)]),
    ]:
        batch = [
            make_quarterly_response(
                "AAA", *period, day, fetched_at=datetime(2025, 1, day)
            )
            for period in periods
        ]
        market.land(STATEMENT_RESPONSES, *batch)
        documents.store_quarterly_documents(market.context)
    value_expr = "variant_get(document, '$[0].values[0].value', 'int')"
    stored_df = market.sql(
        f"SELECT year, {value_expr}, day(inserted_at), typeof(document) FROM @documents.quarterly"
    )
    assert collect_sorted_rows(stored_df) == [
        (2023, 1, 1, "variant"),
        (2024, 2, 2, "variant"),
    ]


def generate_random_json(rng: random.Random, depth: int):
    if depth == 0 or rng.random() < 0.2:
        return rng.choice([None, True, 0, -1.5, 10**30, "", "[1]", "null", [], {}])
    children = [generate_random_json(rng, depth - 1) for _ in range(rng.randint(1, 2))]
    return (
        children
        if rng.random() < 0.5
        else dict(zip(rng.sample(["a", "A", "a.a", "", "đ\n", "[]"], 2), children))
    )


def iter_json_values(value, path: str = "$"):
    type_names = {
        type(None): "json_null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    yield path, type_names.get(type(value), "number")
    if isinstance(value, list | dict):
        for key, child in (
            value.items()
            if isinstance(value, dict)
            else ((None, child) for child in value)
        ):
            yield from iter_json_values(
                child, f"{path}[]" if key is None else f"{path}.{key}"
            )


def test_field_profile_matches_recursive_traversal_at_any_depth(market):
    rng = random.Random(1)
    bodies = [
        json.dumps(generate_random_json(rng, rng.randint(0, 12))) for _ in range(80)
    ] + ['{"k": [1], "k": 2}', " 7 "]
    valid_responses = [
        make_quote_response(
            None, "today", data=body, fetched_at=datetime(2000 + i, 1, 1), ingest_seq=i
        )
        for i, body in enumerate(bodies)
    ]
    malformed_responses = [
        make_quote_response("AAA", "today", data=body, ingest_seq=-n)
        for n, body in enumerate([None, "", "[1] x", "{"], 1)
    ]
    market.land(
        QUOTE_RESPONSES,
        *valid_responses,
        *valid_responses[:9],
        *malformed_responses,
        make_quote_response("AAA", "today", 1, status=500, ingest_seq=999),
    )
    market.land(
        STATEMENT_RESPONSES,
        make_annual_response(
            "AAA", 4, "null", fetched_at=datetime(2025, 1, 1), ingest_seq=1
        ),
    )

    counts_by_fetch_time = {
        response["fetched_at"]: Counter(iter_json_values(json.loads(response["data"])))
        for response in valid_responses
    }
    expected = [
        (
            "statements",
            "4",
            "$",
            "json_null",
            1,
            1,
            datetime(2025, 1, 1),
            datetime(2025, 1, 1),
        )
    ]
    for path_and_type, occurrences in sum(
        counts_by_fetch_time.values(), Counter()
    ).items():
        fetch_times = [
            fetched_at
            for fetched_at, counts in counts_by_fetch_time.items()
            if path_and_type in counts
        ]
        expected.append(
            (
                "quotes",
                "today",
                *path_and_type,
                occurrences,
                len(fetch_times),
                min(fetch_times),
                max(fetch_times),
            )
        )
    assert collect_sorted_rows(documents.profile_fields(market.context).rows) == sorted(
        expected
    )
