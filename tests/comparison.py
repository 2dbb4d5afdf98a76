"""Helpers for comparing query results against their reference SQL."""

import math
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_duckdb_sql(data_dir: Path, sql: str):
    """Run DuckDB SQL over the Parquet tables in ``data_dir`` and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: Path, sql: str) -> None:
    """Assert equal columns, types and rows. Doubles use a tolerance because summation order is nondeterministic."""
    actual = result_df.toArrow()
    expected = run_duckdb_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_comparisons(
    spark, data_dir: Path, queries: dict[str, Callable], sql_by_name: dict[str, str]
) -> dict[str, Future]:
    """Compare each SQL statement with the query of the same name and return the completed futures.

    Comparisons run concurrently because a single small query leaves most cores idle.
    """

    def compare(name: str) -> None:
        assert_matches_sql(
            queries[name](spark, str(data_dir)), data_dir, sql_by_name[name]
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(compare, name) for name in sql_by_name}


def _sorted_rows(table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    non_double_indices = [
        index
        for index, dtype in enumerate(table.schema.types)
        if "double" not in str(dtype)
    ]
    return sorted(
        rows,
        key=lambda row: (
            [(row[index] is not None, row[index]) for index in non_double_indices],
            repr(row),
        ),
    )


def _values_match(one, other) -> bool:
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return (
            math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-14)
            or math.isnan(one)
            and math.isnan(other)
        )
    return one == other
