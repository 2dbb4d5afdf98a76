"""Column expressions composed entirely of Spark built-in functions.

None of them raises on bad data or depends on ANSI mode or the session time zone.
"""

from collections.abc import Callable, Hashable
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, when

ColumnOrName = Column | str
_Built = TypeVar("_Built")


def reusable(build: Callable[..., _Built]) -> Callable[..., _Built]:
    """Memoize an expression builder per Spark application, keyed on its arguments if they are all hashable.

    Each operator in an expression costs a dozen JVM calls, and a stream rebuilds the same plan for every micro-batch.
    """
    cached_build = cache(lambda _spark_context, *args: build(*args))

    @wraps(build)
    def wrapper(*args) -> _Built:
        if all(isinstance(arg, Hashable) for arg in args):
            return cached_build(SparkContext.getOrCreate(), *args)
        return build(*args)

    return wrapper


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def first_matching_label(cases: dict[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    (name, condition), *remaining_cases = cases.items()
    case_expr = when(condition, name)
    for name, condition in remaining_cases:
        case_expr = case_expr.when(condition, name)
    return case_expr


def all_matching_labels(cases: dict[str, Column]) -> Column:
    """Return an array with the labels of all true conditions."""
    return array_compact(
        array(*[when(condition, name) for name, condition in cases.items()])
    )
