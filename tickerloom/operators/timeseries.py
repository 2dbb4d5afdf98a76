"""Per-ticker time series operators. Inputs have one row per ticker and period, so window partitions are bounded."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, last, lit, struct

from tickerloom.functions.numbers import divide
from tickerloom.operators.frames import union_all


def with_average_balances(
    panel: DataFrame, items: Sequence[str], series: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Add ``previous_year`` and an ``avg_<item>`` column per item: the mean of the previous and current balances.

    The previous year is the closest earlier year in the ``series`` partition. The mean is null if either balance is null.
    """
    year_window = Window.partitionBy(*series).orderBy("year")
    averages = {
        f"avg_{item}": (lag(item).over(year_window) + col(item)) / 2 for item in items
    }
    return panel.withColumns(
        {"previous_year": lag("year").over(year_window), **averages}
    )


def with_growth(panel: DataFrame, growth_columns: Mapping[str, str]) -> DataFrame:
    """Add each ticker's year-over-year growth as a fraction. ``growth_columns`` maps output columns to source items.

    Nulls are forward-filled and undefined growth is 0. The denominator keeps its sign, so a loss that halves has a
    growth rate of -0.5.
    """
    year_window = Window.partitionBy("ticker").orderBy("year")

    def compute_growth(item: str) -> Column:
        previous = last(item, ignorenulls=True).over(
            year_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(divide(coalesce(item, previous), previous) - 1, lit(0.0))

    return panel.withColumns(
        {name: compute_growth(item) for name, item in growth_columns.items()}
    )


def join_as_of(
    events: DataFrame, states: DataFrame, event_time: Column, valid_from: Column
) -> DataFrame:
    """Join each event to its ticker's latest state as of ``event_time``. Unmatched events get null state columns.

    Both inputs are unioned into one timeline and states are forward-filled, so each event matches at most one state.
    """
    state_columns = [name for name in states.columns if name != "ticker"]
    timeline = union_all(
        [
            events.select("*", event_time.alias("moment"), lit(True).alias("is_event")),
            states.select(
                "ticker",
                valid_from.alias("moment"),
                lit(False).alias("is_event"),
                struct(*state_columns).alias("state"),
            ),
        ]
    )
    fill_window = (
        Window.partitionBy("ticker")
        .orderBy("moment", "is_event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn("state", last("state", ignorenulls=True).over(fill_window))
        .filter("is_event")
        .select(*events.columns, "state.*")
    )
