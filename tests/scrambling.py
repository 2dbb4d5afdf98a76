"""Helpers for writing empty and fuzzed copies of the sample data. All corruption of values and JSON bodies is synthetic."""

import json
import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.market import ALL_FEEDS
from tickerloom.sources.feeds import LINE_TEMPLATES

TABLES = [
    *(feed.name for feed in ALL_FEEDS),
    "companies",
    "daily_prices",
    "stored_statements",
    "stored_ratios",
]

# The sources guarantee that these columns are valid, so they are never fuzzed.
_ENVELOPE_COLUMNS = {
    "ingest_seq",
    "report_type",
    "fetched_at",
    "request",
    "start_date",
    "end_date",
}
_NON_NULL_COLUMNS = {
    "companies": {"ticker"},
    "daily_prices": {"ticker", "date"},
    "stored_statements": {"row_seq", "statement", "amounts"},
    "stored_ratios": {"row_seq"},
}


def write_empty_copy(source_dir: Path, target_dir: Path) -> None:
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            table if name == LINE_TEMPLATES.name else table.slice(0, 0),
            target_dir / f"{name}.parquet",
        )


def write_fuzzed_copy(source_dir: Path, target_dir: Path, seed: int = 11) -> None:
    """Copy the sample data, replacing about 10% of values with nulls or edge cases.

    Feeds also get duplicate rows, including one heavily repeated row to introduce skew.
    """
    rng = random.Random(seed)
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows, is_feed = table.to_pylist(), "ingest_seq" in table.column_names
        if is_feed:
            rows = list({row["ingest_seq"]: row for row in rows}.values())
        protected_columns = (
            table.column_names
            if name == LINE_TEMPLATES.name
            else _NON_NULL_COLUMNS.get(name, _ENVELOPE_COLUMNS)
        )
        for field in (
            field for field in table.schema if field.name not in protected_columns
        ):
            for row in rows:
                row[field.name] = _fuzz_value(field, row[field.name], rng)
        if is_feed:
            rows += rng.choices(rows, k=len(rows) // 10) + [rows[3]] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _fuzz_value(field: pa.Field, value, rng: random.Random):
    random_value = rng.random()
    if random_value < 0.04:
        return None
    if random_value < 0.10:
        return rng.choice(_get_edge_case_values(field, value))
    return (
        _fuzz_body(value, rng)
        if random_value < 0.30 and field.name == "data"
        else value
    )


def _get_edge_case_values(field: pa.Field, value) -> list:
    if field.type == pa.float64():
        return [0.0, 0.0, math.nan, -1.0, 0.125, 1.015]
    if field.name in ("ticker", "symbol"):
        return [
            "",
            " ",
            "\t",
            "đá",
            f"\N{EM SPACE}{value}\N{LINE SEPARATOR}".lower(),
            "X" * 12,
            'a"b,\\',
            "HOT",
        ]
    if field.name == "year" and field.type == pa.string():
        return ["0", "2020\n", " 2021 ", "9" * 12, "", "+2020", "02022"]
    if field.name == "data":
        return [
            "[{}]",
            "[null]",
            "[1,2]",
            "[[]]",
            '"text"',
            "12",
            f"{value} x",
            f"{value}]",
            f" {value}\n",
        ]
    edge_cases_by_column = {
        "year": [0, -1, 2020, 2021, 2026, 2**31 - 1],
        "quarter": [-1, 0, 1, 9],
        "time": [
            datetime(2018, 12, 31, 23, 59, 59),
            datetime(2025, 11, 4, 23, 59, 59),
            datetime(2025, 3, 9, 2, 30),
        ],
        "volume": [0, -5, 2**40],
    }
    return edge_cases_by_column.get(field.name, [value])


def _fuzz_body(body: str | None, rng: random.Random) -> str | None:
    try:
        elements = json.loads(body or "")
    except ValueError:
        return body
    if not isinstance(elements, list) or not elements:
        return body
    for element in rng.choices(elements, k=4):
        if isinstance(element.get("values"), list) and element["values"]:
            overrides = {
                rng.choice(["value", "value", "year"]): rng.choice([None, 0, 2021])
            }
            element["values"].append(rng.choice(element["values"]) | overrides)
            element["parentID"] = rng.choice(
                [element["parentID"], element["id"], None, 5]
            )
            elements += [element] * rng.randint(0, 1)
        else:
            element[rng.choice(list(element))] = rng.choice(
                [None, True, "NaN", "1e2", 2.5, {"a": 1}, "2024-12-05"]
            )
    elements.insert(
        rng.randrange(len(elements) + 1), rng.choice([None, 3, "x", [], {}])
    )
    return json.dumps(
        elements, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
