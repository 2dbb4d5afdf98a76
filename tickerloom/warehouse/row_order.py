"""Generate ``row_seq``, an insertion-order sequence number that is unique across the annual tables."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, monotonically_increasing_id

from tickerloom.warehouse.tables import ANNUAL_TABLES, Table

_ANNUAL_TABLE_NAMES = [table.name for table in ANNUAL_TABLES]


def generate_row_seq(table: Table, after: Column) -> Column:
    """Generate a unique sequence number greater than ``after`` for each row, without a shuffle.

    Each table uses a distinct offset modulo the number of tables, so concurrent loads cannot generate the same number.
    """
    start_index = call_function("div", after, lit(len(_ANNUAL_TABLE_NAMES))) + 1
    return (start_index + monotonically_increasing_id()) * len(
        _ANNUAL_TABLE_NAMES
    ) + _ANNUAL_TABLE_NAMES.index(table.name)
