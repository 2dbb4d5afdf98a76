"""Order-dependent operators that never sort an unbounded group in a single task.

Unlike a plain window, they range-partition the sort key, process each range separately, and combine the results using
a summary with one row per range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lag,
    max_by,
    percentile_approx,
    struct,
)

from tickerloom.functions.numbers import signed_log
from tickerloom.operators.frames import salt

# Log-scale bands are about 1.6 percent wide, so fewer than 100,000 cover the full range of doubles.
_BANDS_PER_LOG_UNIT = 64
_SEQUENCE_BLOCKS = 512


def compute_value_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = "value",
    apart: Sequence[str] = (),
) -> DataFrame:
    """Compute exact ranks, with one row per group, distinct value and combination of any ``apart`` columns.

    ``below`` counts the group's rows with a smaller value, ``ties`` those with an equal value and ``total`` all rows.
    Keys and values must be non-null.
    """
    band = floor(signed_log(value_col) * _BANDS_PER_LOG_UNIT)
    value_counts = (
        df.groupBy(*keys, value_col, *apart)
        .agg(count("*").alias("size"))
        .withColumn("band", band)
    )

    group_window = Window.partitionBy(*keys)
    band_offsets = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum("size").alias("size"))
        .select(
            *keys,
            "band",
            (F.sum("size").over(group_window.orderBy("band")) - col("size")).alias(
                "below_band"
            ),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    band_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    ties = F.sum("size").over(
        band_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    below = col("below_band") + F.sum("size").over(band_window) - ties
    return value_counts.join(band_offsets, [*keys, "band"]).select(
        *keys, value_col, *apart, below.alias("below"), ties.alias("ties"), "total"
    )


def with_ranks(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Add the ``compute_value_ranks`` columns for ``value``. ``df`` is scanned three times, so materialize it first.

    A frequent value such as zero would be a hot join key, so the join is salted by the ``spread_by`` columns. Rank
    rows are generated only for the salts that occur.
    """
    salted_df = df.withColumn("salt", salt(spread_by))
    return salted_df.join(
        compute_value_ranks(salted_df, keys, apart=["salt"]), [*keys, "value", "salt"]
    ).drop("salt")


def compute_medians(
    ranks: DataFrame, keys: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Compute the exact ``median`` per group of ranked rows: the middle value, or the mean of the two middle values."""
    middle_rows = ranks.filter("2 * below <= total AND 2 * (below + ties) >= total")
    return middle_rows.groupBy(*keys).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median")
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_col: str, lag_columns: Sequence[str] = ()
) -> DataFrame:
    """Add a ``previous`` struct with ``order_col`` and ``lag_columns`` from the key's preceding row, or null if none.

    ``order_col`` must be an integer column that is unique within a key. ``df`` is scanned three times, so pass a
    narrow, materialized table.
    """
    probabilities = [i / _SEQUENCE_BLOCKS for i in range(1, _SEQUENCE_BLOCKS)]
    quantiles = percentile_approx(
        order_col, expr(f"array({', '.join(f'{p}D' for p in probabilities)})")
    )
    bounds_sql = ", ".join(
        f"{bound}L" for bound in sorted(set(df.agg(quantiles).first()[0] or [0]))
    )
    bucketed_df = df.select(
        "*",
        expr(
            f"size(filter(array({bounds_sql}), bound -> bound < {order_col})) AS block"
        ),
        struct(order_col, *lag_columns).alias("this"),
    )
    boundary_rows = (
        bucketed_df.groupBy(*keys, "block")
        .agg(max_by("this", order_col).alias("last"))
        .select(
            *keys,
            "block",
            lag("last")
            .over(Window.partitionBy(*keys).orderBy("block"))
            .alias("before_block"),
        )
    )
    previous_in_block = lag("this").over(
        Window.partitionBy(*keys, "block").orderBy(order_col)
    )
    return bucketed_df.join(boundary_rows, [*keys, "block"]).select(
        *df.columns, coalesce(previous_in_block, "before_block").alias("previous")
    )
