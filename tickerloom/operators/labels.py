"""Label operations on flattened statements: deduplication, natural sorting and detection of unknown labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    min_by,
    row_number,
    struct,
    when,
)

from tickerloom.functions.text import label_stem, label_suffix, add_label_suffix
from tickerloom.templates import Templates


def first_non_null(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by label, keeping the first non-null value per year and that line's position."""
    position_with_value = expr("IF(value IS NOT NULL, position, NULL)")
    return lines.groupBy("ticker", "report_type", "label", "year").agg(
        min_by("value", position_with_value).alias("value"),
        F.min(position_with_value).alias("position"),
        count("*").cast("int").alias("lines"),
    )


def rank_in_natural_order(
    lines: DataFrame, repeated_labels: Sequence[str]
) -> DataFrame:
    """Number the ``repeated_labels`` of one statement and rank its lines in natural order (``x_2`` before ``x_10``)."""
    label = col("label")
    numbered_label = when(
        label.isin(list(repeated_labels)), add_label_suffix(label, "occurrence")
    ).otherwise(label)
    natural_sort_window = Window.partitionBy("ticker").orderBy(
        "stem", "suffix", "position"
    )
    return (
        lines.select("ticker", "position", numbered_label.alias("numbered_label"))
        .distinct()
        .withColumns(
            {
                "stem": label_stem("numbered_label"),
                "suffix": label_suffix("numbered_label"),
            }
        )
        .withColumn("sort_rank", row_number().over(natural_sort_window))
    )


def find_unknown_labels(lines: DataFrame, templates: Templates) -> DataFrame:
    """Return labels missing from their template, with the number of values lost and the closest template item.

    Levenshtein distances are computed once per distinct label, against the fixed set of lines in its template.
    """
    template_lines = templates.lookup(lines.sparkSession)
    candidates = template_lines.groupBy("report_type").agg(
        collect_list(struct("label", "ordinal", "item")).alias("choices")
    )
    nearest_match_sql = """
        array_min(transform(choices, choice ->
            struct(levenshtein(label, choice.label) AS distance, choice.ordinal, choice.item AS nearest_item)))
    """
    return (
        lines.join(template_lines, ["report_type", "label"], "left_anti")
        .groupBy("report_type", "label")
        .agg(
            count_distinct("ticker").alias("tickers"),
            count("value").alias("values_lost"),
        )
        .join(broadcast(candidates), "report_type", "left")
        .withColumn("nearest", expr(nearest_match_sql))
        .selectExpr(
            "report_type",
            "label",
            "tickers",
            "values_lost",
            "nearest.nearest_item",
            "nearest.distance",
        )
    )
