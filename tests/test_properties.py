"""Property-based tests comparing generic operators with brute-force reference implementations."""

import statistics

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.market import SETTINGS, TEMPLATES, create_df, collect_sorted_rows
from tickerloom.operators import cleaning, merge, ordering, sheets, timeseries

fast_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)

cells = st.none() | st.integers(0, 9)
keyed_rows = st.dictionaries(st.integers(0, 12), st.tuples(cells, cells), max_size=10)
tickers = st.sampled_from(["A", "B", "C"])


def flatten_keyed_rows(rows: dict) -> list[tuple]:
    return sorted((key, *values) for key, values in rows.items())


@fast_settings
@given(target=keyed_rows, source=keyed_rows)
def test_upsert_updates_selected_columns_including_nulls_and_is_idempotent(
    spark, target, source
):
    expected = dict(target)
    for key, (a, b) in source.items():
        expected[key] = (target[key][0], b) if key in target else (a, b)
    actions = {
        key: "kept" if key not in source else "updated" if key in target else "inserted"
        for key in expected
    }

    batch_df = create_df(spark, "k int, a int, b int", flatten_keyed_rows(source))
    upserted_df = merge.upsert(
        create_df(spark, "k int, a int, b int", flatten_keyed_rows(target)),
        batch_df,
        ["k"],
        update=["b"],
    )
    assert collect_sorted_rows(upserted_df) == [
        (*row, actions[row[0]]) for row in flatten_keyed_rows(expected)
    ]
    assert collect_sorted_rows(
        merge.upsert(upserted_df.drop("action"), batch_df, ["k"], update=["b"]).drop(
            "action"
        )
    ) == flatten_keyed_rows(expected)


@fast_settings
@given(
    versions=st.permutations(range(3)),
    keys=st.lists(st.sets(st.integers(0, 5)), min_size=3, max_size=3),
)
def test_versioned_upsert_is_independent_of_batch_order(spark, versions, keys):
    target_df = create_df(spark, "k int, version int", [(0, None)])
    for version in versions:
        batch_df = create_df(
            spark, "k int, version int", [(key, version) for key in keys[version]]
        )
        target_df = merge.upsert(target_df, batch_df, ["k"], version="version").drop(
            "action"
        )
    assert dict(collect_sorted_rows(target_df)) == {0: None} | {
        key: version for version in range(3) for key in keys[version]
    }


@fast_settings
@given(
    rows=st.lists(
        st.tuples(
            tickers,
            st.sampled_from([0.0, -0.0, 1.0, 1.001, -1.0]) | st.floats(-1e300, 1e300),
        ),
        min_size=12,
        max_size=40,
    )
)
def test_ranks_and_medians_are_exact(spark, rows):
    groups = {
        key: [value for row_key, value in rows if row_key == key] for key, _ in rows
    }
    ranks_df = ordering.compute_value_ranks(
        create_df(spark, "k string, value double", rows), ["k"]
    )
    assert collect_sorted_rows(ranks_df) == sorted(
        (
            key,
            value,
            sum(other < value for other in values),
            values.count(value),
            len(values),
        )
        for key, values in groups.items()
        for value in set(values)
    )
    assert dict(collect_sorted_rows(ordering.compute_medians(ranks_df, ["k"]))) == {
        key: statistics.median(v) for key, v in groups.items()
    }


@fast_settings
@given(rows=st.dictionaries(st.integers(-(2**62), 2**62), tickers, max_size=30))
def test_with_previous_row_crosses_block_boundaries(spark, rows):
    lagged_df = ordering.with_previous_row(
        create_df(spark, "seq bigint, k string", rows.items()), ["k"], "seq"
    )
    expected = {
        seq: max((s for s in rows if s < seq and rows[s] == key), default=None)
        for seq, key in rows.items()
    }
    assert dict(collect_sorted_rows(lagged_df, "seq", "previous.seq")) == expected


def test_with_previous_row_handles_skewed_key(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id * id AS seq", "IF(id % 100 = 99, id, -1) AS k", "id"
    )
    lagged_df = ordering.with_previous_row(skewed_df, ["k"], "seq", ["id"])
    expected = "CASE WHEN k = -1 AND id > 0 THEN id - IF(id % 100 = 0, 2, 1) END"
    assert lagged_df.filter(f"previous.id <=> {expected}").count() == 30_000


@fast_settings
@given(
    events=st.lists(st.tuples(tickers, st.integers(0, 9)), max_size=15),
    states=st.dictionaries(st.tuples(tickers, st.integers(0, 9)), cells, max_size=10),
)
def test_as_of_join_matches_latest_state_even_if_value_is_null(spark, events, states):
    def get_latest_state(ticker, time):
        since = max(
            (
                start
                for state_ticker, start in states
                if state_ticker == ticker and start <= time
            ),
            default=None,
        )
        return since, states.get((ticker, since))

    states_df = create_df(
        spark,
        "ticker string, since int, value int",
        [(*key, value) for key, value in states.items()],
    )
    joined_df = timeseries.join_as_of(
        create_df(spark, "ticker string, time int", events),
        states_df,
        col("time"),
        col("since"),
    )
    assert collect_sorted_rows(joined_df) == [
        (*event, *get_latest_state(*event)) for event in sorted(events)
    ]


@fast_settings
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["AAA", " aaa", "", "B\t", None]),
            st.sampled_from(["2019", " 2020", "2020", "2020.0", "2018", "2026", None]),
            st.sampled_from([0.0, 1.5, float("nan"), float("-inf"), None]),
        ),
        min_size=8,
        max_size=25,
    )
)
def test_clean_ratios_is_idempotent(spark, rows):
    stored_rows = [
        (row_seq, ticker, year, value, value)
        for row_seq, (ticker, year, value) in enumerate(rows)
    ]
    ratios_df = create_df(
        spark,
        "row_seq bigint, ticker string, year string, eps double, roaa double",
        stored_rows,
    )
    cleaned_df = cleaning.clean_ratios(ratios_df, SETTINGS.years)
    assert collect_sorted_rows(
        cleaning.clean_ratios(cleaned_df, SETTINGS.years)
    ) == collect_sorted_rows(cleaned_df)


@fast_settings
@given(
    rows=st.dictionaries(
        st.tuples(tickers, st.integers(2019, 2025)), st.tuples(cells, cells), max_size=8
    )
)
def test_panel_round_trips_through_sheets(spark, rows):
    schema = "ticker string, year int, sales_receipts double, cfo double"
    panel_df = create_df(
        spark, schema, [(*key, *values) for key, values in rows.items()]
    )
    round_trip_df = sheets.to_panel(
        sheets.from_panel(panel_df, TEMPLATES, "cash_direct"), TEMPLATES, "cash_direct"
    )
    assert collect_sorted_rows(round_trip_df) == collect_sorted_rows(panel_df)
