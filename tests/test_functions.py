"""Edge-case tests for column expressions. All malformed numbers, dates and JSON strings are synthetic."""

import json
import math
import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.market import create_df
from tickerloom.functions import dates, documents, numbers, text
from tickerloom.functions.arrays import mean_by_key

INF = math.inf


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Yield a helper that asserts an expression over column ``x`` maps each input to its expected output.

    The fixture is parametrized to run with ANSI mode on and off.
    """

    def check_cases(expression, cases: dict, sql_type: str = "string") -> None:
        input_df = create_df(spark, f"number int, x {sql_type}", enumerate(cases))
        results = (
            input_df.repartition(2)
            .select("number", expression)
            .orderBy("number")
            .collect()
        )
        assert dict(zip(cases, [result for _, result in results])) == cases

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield check_cases
    spark.conf.unset("spark.sql.ansi.enabled")


def test_ticker_normalization_trims_unicode_whitespace(check):
    padded = "\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}a b\x85\N{LINE SEPARATOR}"
    check(
        text.normalize_ticker("x"),
        {
            " aaa\t": "AAA",
            "đab\n": "ĐAB",
            padded: "A B",
            "~a~": "~A~",
            "": "",
            None: None,
        },
    )
    check(
        text.has_content("x"),
        {"a": True, " đ": True, "~z": True, "": False, "\t\xa0": False, None: None},
    )


def test_extracts_label_suffix_and_stem(check):
    check(
        text.label_suffix("x"),
        {
            "x": -1,
            "x_2": 2,
            "x_010": 10,
            "x_1_2": -1,
            "x_": -1,
            "x_1234567890": -1,
            "x_2\n": -1,
        },
    )
    check(text.label_stem("x"), {"x": "x", "x_1_2": "x", "_3": ""})


def test_round_half_even_rounds_scaled_double_like_numpy(check):
    check(
        numbers.round_half_even("x"),
        {0.125: 0.12, 1.015: 1.01, 0.375: 0.38, -INF: -INF, None: None},
        "double",
    )
    thousandths = np.arange(-3000, 3000) / 1000
    check(
        numbers.round_half_even("x"),
        dict(zip(thousandths.tolist(), thousandths.round(2).tolist())),
        "double",
    )


def test_round_half_even_normalizes_negative_zero(check):
    check(numbers.round_half_even("x").cast("string"), {-0.001: "0.0"}, "double")


def test_division_by_zero_uses_sign_of_numerator(check):
    for zero in (0.0, -0.0):
        check(
            numbers.divide("x", lit(zero)),
            {2.0: INF, -2.0: -INF, 0.0: None, None: None},
            "double",
        )
    check(numbers.divide("x", lit(INF)), {2.0: 0.0, INF: None}, "double")
    check(
        numbers.growth_factor(lit(3.0), "x"),
        {2.0: 1.5, 0.0: None, -1.0: None},
        "double",
    )


def test_numeric_parsers_accept_only_decimal_numbers(check):
    invalid_cases = dict.fromkeys(
        ["n/a", "12,5", "", "NaN", "Infinity", "12d", "0x1p3", None]
    )
    check(
        numbers.parse_decimal("x"),
        {"12.50": 12.5, "-1e2": -100.0, ".5": 0.5, **invalid_cases},
    )
    volume_cases = {
        "1234.5": 1235,
        "-2.5": -3,
        "1.4034E10": 14_034_000_000,
        "9007199254740993": 9007199254740993,
    }
    check(
        numbers.parse_volume("x"),
        {**volume_cases, "1e30": None, "1e300": None, **invalid_cases},
    )


def test_parse_year_accepts_only_digits(check):
    invalid_cases = dict.fromkeys(
        ["2020.0", "FY2020", "2020\n", "\t2020", "+2020", "", "9" * 20, None]
    )
    check(numbers.parse_year("x"), {" 2020 ": 2020, "02021": 2021, **invalid_cases})


def test_format_volume_pads_to_twelve_characters(check):
    unpadded_cases = {
        0.0: "0",
        -0.4: "0",
        2.5: "2",
        1234.5: "1,234",
        -1500.0: "-1,500",
        999_999_999.0: "999,999,999",
    }
    unpadded_cases |= {999_999_999.5: "###,###,###", -5e9: "-###,###,###"}
    check(
        numbers.format_volume("x"),
        {None: None}
        | {volume: formatted.rjust(12) for volume, formatted in unpadded_cases.items()},
        "double",
    )


def test_parse_day_accepts_only_valid_iso_dates(check):
    invalid_cases = dict.fromkeys(
        [
            "2025-02-30T00:00:00",
            "04/11/2025",
            "2025-1-4",
            "2025-11-04 10:00",
            "0000-01-01",
            "",
            None,
        ]
    )
    check(
        dates.parse_day("x"),
        {
            "2024-02-29T23:59:00": date(2024, 2, 29),
            "2025-11-04": date(2025, 11, 4),
            **invalid_cases,
        },
    )


def test_truncate_to_hour_preserves_hour_in_dst_gap(check):
    check(
        dates.truncate_to_hour("x").cast("string"),
        {datetime(2025, 3, 9, 2, 30): "2025-03-09 02:00:00"},
        "timestamp_ntz",
    )


def test_json_validation_rejects_malformed_input_and_trailing_content(check):
    valid = [
        '[{"a":1}]',
        " [ ] ",
        "null",
        '{"a":[1],"b":2}',
        '[1,"x",null]',
        '[{"a":1,"a":2}]',
        '"đ"',
        '[{"size":1}]',
    ]
    trailing = [
        '[{"a":1}] x',
        '[{"a":1}]]',
        '[{"a":1}]}',
        '[{"a":1}][{"a":2}]',
        "[1],[2]",
        '[1],"a":2',
        "[1],",
    ]
    malformed = [
        '[{"a":[{"b":1}]',
        "[",
        "",
        " ",
        "<html>",
        "[{'a':1}]",
        "[NaN]",
        "[1,]",
        '["\t"]',
        None,
    ]
    check(
        documents.is_valid_json("x"),
        dict.fromkeys(valid, True) | dict.fromkeys(trailing + malformed, False),
    )
    check(
        documents.array_length("x"),
        {"[1,[2,3]]": 2, "\n[]": 0, "{}": None, "[1] x": None},
    )


def test_parse_objects_preserves_positions_with_non_object_elements(check):
    check(
        documents.parse_objects("x", ["a"])["a"],
        {'[{"a":1},2,null,[3],{"a":"x"}]': ["1", None, None, None, "x"]},
    )


def test_quote_numeric_fields_preserves_number_formatting(check):
    raw_values = documents.parse_objects(
        documents.quote_numeric_fields("x", ["a"]), ["a"]
    )["a"]
    body = r'[{"a" : 12.50},{"a":1E3},{"a":"n/a"},{"a":null},{"b":"\"a\":1"}]'
    check(raw_values, {body: ["12.50", "1E3", "n/a", None, None]})


def test_mean_by_key_averages_values_of_duplicate_keys(spark):
    pairs = [
        {"k": k, "value": value}
        for k, value in [
            (1, 10.0),
            (2, None),
            (1, None),
            (1, 20.0),
            (2, None),
            (3, 0.0),
        ]
    ]
    means = (
        create_df(spark, "x array<struct<k:int,value:double>>", [(pairs,)])
        .select(mean_by_key("x", "k"))
        .first()[0]
    )
    assert list(map(tuple, means)) == [(1, 15.0), (2, None), (3, 0.0)]


def test_is_valid_json_matches_strict_parser_on_fuzzed_input(check):
    def is_strict_json(body: str) -> bool:
        try:
            json.loads(body, parse_constant=int)
        except ValueError:
            return False
        return True

    rng = random.Random(1)
    fragments = [
        '[{"a":1}]',
        '[{"a":1}]',
        '{"b":[]}',
        ',"k":',
        '"size":9',
        "1",
        "null",
        "NaN",
        "'x'",
        '"é"',
        *' \n[]{},:"',
    ]
    bodies = [
        "".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(20_000)
    ] + ['[{"a":1}],"k":[{"a":1}]']
    check(documents.is_valid_json("x"), {body: is_strict_json(body) for body in bodies})
