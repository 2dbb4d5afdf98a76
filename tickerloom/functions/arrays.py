"""Column expressions for small array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def mean_by_key(pairs: str, key: str) -> Column:
    """Deduplicate an array column of ``struct<key, value>`` by key, averaging each key's non-null values.

    Duplicate keys are rare, and arrays without any are returned unchanged. This is much cheaper than exploding every
    array and grouping the rows.
    """
    return expr(mean_by_key_sql(pairs, key))


def mean_by_key_sql(pairs: str, key: str) -> str:
    """Return ``mean_by_key`` as a SQL expression string, for use inside a SQL lambda."""
    return f"""
        IF(size(array_distinct({pairs}.{key})) < size({pairs}),
           transform(array_distinct({pairs}.{key}), wanted -> struct(
               wanted AS {key},
               aggregate(
                   filter({pairs}, pair -> pair.{key} = wanted AND pair.value IS NOT NULL),
                   struct(0D AS total, 0 AS count),
                   (sums, pair) -> struct(sums.total + pair.value AS total, sums.count + 1 AS count),
                   sums -> try_divide(sums.total, sums.count)) AS value)),
           {pairs})
    """
