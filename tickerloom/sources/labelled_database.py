"""Migrate a warehouse from a relational database that uses display labels as column names."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickerloom.functions import quoted
from tickerloom.sources.database import Database
from tickerloom.templates import Templates
from tickerloom.warehouse.row_order import generate_row_seq
from tickerloom.warehouse.tables import STATEMENT_TABLES, Table

# Display names that cannot be mapped to column names by lowercasing and replacing spaces with underscores.
_COLUMN_NAME_OVERRIDES = {"insert at": "inserted_at"}

# PostgreSQL truncates identifiers to this many bytes, and many labels exceed the limit.
_MAX_IDENTIFIER_BYTES = 63


class LabelledDatabase:
    """Reads the given ``tables`` from a database by their warehouse names and maps them to the warehouse schemas."""

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        templates: Templates,
        tables: Sequence[Table],
    ):
        self._spark = spark
        self._database = database
        self._templates = templates
        self._names = {table.name for table in tables}

    def exists(self, table: Table) -> bool:
        return table.name in self._names

    def read(self, table: Table, columns: Sequence[str] = ()) -> DataFrame:
        """Read a table, dropping unknown columns (such as ratio headings) and filling missing columns with nulls.

        ``year`` keeps its source type until the table is cleaned. A generated ``row_seq`` follows the read order.
        """
        df = self._database.read_table(self._spark, table.name)
        df = rename_labels_to_items(df, self._templates, table.label)
        items = self._templates.items(table.label) if table in STATEMENT_TABLES else []
        source_types = dict(df.dtypes)
        target_types = {**table.columns, **dict.fromkeys(items, "double")}
        if source_types.get("year") == "string":
            target_types["year"] = "string"
        column_exprs = {name: col(quoted(name)) for name in source_types}
        if "row_seq" in table.columns:
            column_exprs.setdefault("row_seq", generate_row_seq(table, after=lit(0)))
        return df.select(
            *[
                column_exprs.get(name, lit(None)).cast(target_types[name]).alias(name)
                for name in columns or target_types
            ]
        )


def rename_labels_to_items(
    df: DataFrame, templates: Templates, statement: str
) -> DataFrame:
    """Rename columns from statement labels to item names. Duplicate labels have a numeric suffix, as in ``cost_1``.

    Also matches labels truncated to the database's identifier limit. Raises ``ValueError`` if a column is ambiguous.
    """
    duplicate_labels = templates.repeated_labels(statement)
    items_by_label = defaultdict(set)
    for line in templates.lines(statement):
        label = (
            f"{line.label}_{line.occurrence}"
            if line.label in duplicate_labels
            else line.label
        )
        for label_variant in (
            label,
            label.encode()[:_MAX_IDENTIFIER_BYTES].decode(errors="ignore"),
        ):
            items_by_label[label_variant].add(line.item)

    def resolve_column_name(name: str) -> str:
        if len(items_by_label[name]) > 1:
            raise ValueError(
                f"the column {name!r} could be any of {', '.join(sorted(items_by_label[name]))}"
            )
        return min(
            items_by_label[name],
            default=_COLUMN_NAME_OVERRIDES.get(name, name.lower().replace(" ", "_")),
        )

    return df.toDF(*map(resolve_column_name, df.columns))
