"""Inspect schemaless JSON documents: query arbitrary paths and flatten all paths for profiling."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    map_keys,
    struct,
    when,
)

from tickerloom.functions import variants
from tickerloom.functions.variants import (
    ARRAY,
    BOOLEAN,
    NUMBER,
    OBJECT,
    STRING,
    get_at_path,
    get_json_type,
    get_value_if_type,
)

EXISTS, MISSING = "exists", "missing"
COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


@dataclass(frozen=True)
class Condition:
    """A predicate on a JSON path: ``exists``, ``missing``, or a comparison with a ``value`` of the same JSON type."""

    path: str
    test: str = EXISTS
    value: bool | float | str | None = None

    def holds_for(self, element_column: str) -> Column:
        path_value = get_at_path(element_column, self.path)
        if self.test in (EXISTS, MISSING):
            return isnull(path_value) == (self.test == MISSING)
        if (
            self.test not in COMPARISONS
            or self.value is None
            and self.test not in ("=", "!=")
        ):
            raise ValueError(
                f"cannot test whether {self.path} {self.test} {self.value!r}"
            )
        if self.value is None:
            return isnotnull(path_value) & COMPARISONS[self.test](
                get_json_type(path_value), variants.JSON_NULL
            )
        json_type = {bool: BOOLEAN, str: STRING}.get(type(self.value), NUMBER)
        return COMPARISONS[self.test](
            get_value_if_type(json_type, path_value), self.value
        )


@dataclass(frozen=True)
class Question:
    """A query that selects ``paths`` from each element of a document's array that matches all ``conditions``."""

    paths: Sequence[str]
    conditions: Sequence[Condition] = ()


def query_documents(
    documents_df: DataFrame, key: Sequence[str], query: Question
) -> DataFrame:
    """Return one row per ``document``, matching element and path, with the value's JSON type in ``kind``.

    ``position`` is the 1-based element index. ``number_value`` is set for numbers and ``text_value`` for strings; they
    are null otherwise. No parsing or shuffle is needed.
    """
    elements_df = documents_df.selectExpr(
        *key, "posexplode(try_cast(document AS array<variant>)) AS (index, element)"
    )
    for condition in query.conditions:
        elements_df = elements_df.filter(condition.holds_for("element"))
    unique_paths = dict.fromkeys(query.paths)
    path_structs = [
        struct(lit(path).alias("path"), get_at_path("element", path).alias("value"))
        for path in unique_paths
    ]
    return elements_df.select(
        *key, (col("index") + 1).alias("position"), inline(array(*path_structs))
    ).select(
        *(*key, "position", "path"),
        get_json_type("value").alias("kind"),
        get_value_if_type(NUMBER, "value").alias("number_value"),
        get_value_if_type(STRING, "value").alias("text_value"),
    )


def flatten_paths(values_df: DataFrame, max_depth: int) -> DataFrame:
    """Flatten each ``value`` up to ``max_depth`` levels, returning the ``path`` and ``kind`` of every node.

    Array elements append ``[]`` to the path, and object members a dot and their key. Nodes one level deeper are
    returned with a null kind, for another pass to flatten. Other columns are passed through, and nothing is shuffled.
    """
    passthrough_columns = [
        name for name in values_df.columns if name not in ("path", "kind", "value")
    ]
    nodes_df = values_df.withColumn("kind", lit(None).cast("string"))
    container_types = {"elements": "array<variant>", "members": "map<string, variant>"}
    node_type = (
        when(isnotnull("elements"), ARRAY)
        .when(isnotnull("members"), OBJECT)
        .otherwise(get_json_type("value"))
    )
    # Prepend a null so that the parent row is retained as child 0, without its value.
    children_sql = "concat(array(CAST(NULL AS variant)), coalesce(elements, map_values(members), array()))"
    for _ in range(max_depth):
        nodes_df = (
            nodes_df.withColumns(
                {
                    name: col("value").try_cast(sql_type)
                    for name, sql_type in container_types.items()
                }
            )
            .withColumns(
                {"kind": coalesce("kind", node_type), "keys": map_keys("members")}
            )
            .selectExpr(
                *passthrough_columns,
                "path",
                "kind",
                "keys",
                f"posexplode_outer({children_sql}) AS (child, value)",
            )
            .selectExpr(
                *passthrough_columns,
                "IF(child = 0, path, path || coalesce('.' || get(keys, child - 1), '[]')) AS path",
                "IF(child = 0, kind, NULL) AS kind",
                "value",
            )
        )
    return nodes_df
