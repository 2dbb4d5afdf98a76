"""Resolve the parent-child hierarchy of statement lines and recompute subtotals from leaf lines.

Each tree is contained in a single response, so it is resolved within that row using array functions. This requires no
depth limit, iteration or shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickerloom.functions.documents import parse_objects
from tickerloom.operators.frames import with_column_evaluated_once
from tickerloom.operators.statement_quality import amounts_within_tolerance
from tickerloom.operators.statements import explode_values_by_year

_DOCUMENT_KEY = ("ticker", "report_type")

# Position of each line's parent: null if it has no parent, 0 if its parentID matches no line.
_PARENT_POSITIONS_SQL = "transform(lines.parentID, parent -> int(array_position(ids, nullif(try_cast(parent AS int), -1))))"

# Pointer jumping: each pass replaces a line's pointer with its target's pointer, doubling the distance covered.
# After log2(n) passes, every line points to a parentless line unless it is in or descends from a cycle.
_CHAIN_ENDS_SQL = """
    aggregate(
        sequence(0, int(log2(size(parents)))),
        transform(parents, (parent, index) ->
            struct(IF(parent > 0, parent, index + 1) AS position, IF(parent > 0, 1, 0) AS steps)),
        (reached, pass) -> transform(reached, line ->
            struct(reached[line.position - 1].position AS position,
                   line.steps + reached[line.position - 1].steps AS steps)))
"""

# Ancestor positions of each leaf line; null for non-leaf lines and for lines whose parent chain contains a cycle.
_LEAF_ANCESTORS_SQL = """
    transform(ends, (chain, index) ->
        IF(coalesce(parents[chain.position - 1], 0) = 0 AND array_position(parents, index + 1) = 0,
           aggregate(
               array_repeat(0, chain.steps),
               array(index + 1),
               (path, step) -> array_append(path, parents[element_at(path, -1) - 1]),
               path -> slice(path, 2, chain.steps)),
           NULL))
"""


def resolve_parents(documents: DataFrame) -> DataFrame:
    """Return the position of each line's topmost ancestor and the line's depth.

    ``state`` is ``rooted`` if the parent chain ends at a root, ``broken`` if it ends at a line whose parent is
    missing, and ``circular`` if it contains a cycle.
    """
    chains_sql = """
        transform(ends, (chain, index) -> struct(
            index + 1 AS position,
            ids[index] AS line_id,
            CASE WHEN parents[chain.position - 1] IS NULL THEN 'rooted'
                 WHEN parents[chain.position - 1] = 0 THEN 'broken'
                 ELSE 'circular' END AS state,
            chain AS chain))
    """
    return (
        _with_tree(documents, ["id", "parentID"])
        .selectExpr(*_DOCUMENT_KEY, f"inline({chains_sql})")
        .selectExpr(
            *(*_DOCUMENT_KEY, "position", "line_id", "state"),
            "IF(state = 'circular', NULL, chain.position) AS top_position",
            "IF(state = 'circular', NULL, chain.steps) AS depth",
        )
    )


def roll_up(documents: DataFrame) -> DataFrame:
    """Compare each subtotal's ``stated`` value per year with the sum of its leaf descendants at any depth."""
    lines_with_ancestors_sql = """
        transform(lines, (line, index) -> struct(
            index + 1 AS position,
            line.name AS name,
            line.values AS values,
            ancestors[index] AS ancestors,
            coalesce(parents[ends[index].position - 1], 0) > 0 AS circular))
    """
    tree = _with_tree(documents, ["id", "parentID", "name", "values"])
    lines = (
        with_column_evaluated_once(tree, "ancestors", expr(_LEAF_ANCESTORS_SQL))
        .selectExpr(*_DOCUMENT_KEY, f"inline({lines_with_ancestors_sql})")
        .filter("name IS NOT NULL AND NOT circular")
        .select(*_DOCUMENT_KEY, "position", "ancestors", "values")
    )
    # Explode each leaf to one row per ancestor; a subtotal keeps its stated value at its own position.
    contributions = explode_values_by_year(lines).selectExpr(
        *(*_DOCUMENT_KEY, "year", "value"),
        "ancestors IS NOT NULL AS from_leaf",
        "explode(coalesce(ancestors, array(position))) AS position",
    )
    return (
        contributions.groupBy(*_DOCUMENT_KEY, "position", "year")
        .agg(
            expr("bool_or(NOT from_leaf) AS is_stated"),
            expr("max(value) FILTER (WHERE NOT from_leaf) AS stated"),
            expr("int(count(value) FILTER (WHERE from_leaf)) AS leaves"),
            expr("sum(value) FILTER (WHERE from_leaf) AS leaf_sum"),
        )
        .filter("is_stated")
        .drop("is_stated")
        .withColumn("agrees", amounts_within_tolerance("stated", "leaf_sum"))
    )


def _with_tree(documents: DataFrame, fields: list[str]) -> DataFrame:
    """Add the array columns ``lines``, ``ids``, ``parents`` and ``ends``, each with one element per line."""
    array_columns = {
        "lines": parse_objects("data", fields),
        "ids": expr("transform(lines.id, id -> try_cast(id AS int))"),
        "parents": expr(_PARENT_POSITIONS_SQL),
        "ends": expr(_CHAIN_ENDS_SQL),
    }
    for name, column in array_columns.items():
        documents = with_column_evaluated_once(documents, name, column)
    return documents
