"""Financial statement templates, which map labels to standard line items and define their display order."""

import json
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    get,
    inline,
    inline_outer,
    lit,
    when,
)

BALANCE = "balance"
INCOME = "income"
CASH_INDIRECT = "cash_indirect"
CASH_DIRECT = "cash_direct"
RATIO = "ratio"

CASH_FLOWS = (CASH_INDIRECT, CASH_DIRECT)

# The source's report type codes for each annual statement and for quarterly income.
REPORT_TYPES = {BALANCE: 1, CASH_DIRECT: 3, CASH_INDIRECT: 4}
QUARTERLY_REPORT_TYPE = 2

# Templates are configuration: they define column names and are broadcast, so their size is capped.
MAX_TEMPLATE_LINES = 10_000

_ORDINALS_SCHEMA = pa.schema(
    {
        "report_type": pa.int32(),
        "by_label": pa.map_(pa.string(), pa.int32()),
        "by_occurrence": pa.map_(pa.string(), pa.map_(pa.int32(), pa.int32())),
    }
)
_LOOKUP_SCHEMA = pa.schema(
    {
        "statement": pa.string(),
        "ordinal": pa.int32(),
        "item": pa.string(),
        "label": pa.string(),
        "occurrence": pa.int32(),
        "report_type": pa.int32(),
        "repeated": pa.bool_(),
    }
)
_LINE_TYPE = (
    "struct<ordinal:int, item:string, label:string, is_heading:boolean, heading:string>"
)


@dataclass(frozen=True, order=True)
class TemplateLine:
    """A standard line item. ``occurrence`` is the number of earlier lines in the statement with the same label."""

    statement: str
    ordinal: int
    item: str
    label: str
    occurrence: int = 0
    is_heading: bool = False
    source_column: str = ""


class Templates:
    """The templates for all statement types."""

    def __init__(self, lines: Iterable[TemplateLine]):
        self._lines = sorted(lines)

    @classmethod
    def from_frame(cls, lines: DataFrame) -> "Templates":
        """Load templates from a DataFrame with the ``TemplateLine`` fields. Raises ``ValueError`` if it is too large."""
        rows = lines.select(*TemplateLine.__annotations__).take(MAX_TEMPLATE_LINES + 1)
        if len(rows) > MAX_TEMPLATE_LINES:
            raise ValueError(f"the templates have more than {MAX_TEMPLATE_LINES} lines")
        return cls(TemplateLine(*row) for row in rows)

    def lines(self, statement: str) -> list[TemplateLine]:
        """Return a statement's lines in display order."""
        return [line for line in self._lines if line.statement == statement]

    def items(self, statement: str) -> list[str]:
        return [line.item for line in self.lines(statement)]

    def label(self, statement: str, item: str) -> str:
        return {line.item: line.label for line in self.lines(statement)}[item]

    def repeated_labels(self, statement: str) -> list[str]:
        """Return labels that appear on multiple lines, such as the cost of each class of fixed assets."""
        label_counts = Counter(line.label for line in self.lines(statement))
        return [label for label, count in label_counts.items() if count > 1]

    def lookup(self, spark: SparkSession) -> DataFrame:
        """Return all lines as a broadcast lookup table, with ``report_type`` and a ``repeated`` flag for duplicate labels."""
        label_counts = Counter((line.statement, line.label) for line in self._lines)
        rows = []
        for line in self._lines:
            is_repeated = label_counts[line.statement, line.label] > 1
            rows.append(
                vars(line)
                | {
                    "report_type": REPORT_TYPES.get(line.statement),
                    "repeated": is_repeated,
                }
            )
        return broadcast(
            spark.createDataFrame(pa.Table.from_pylist(rows, _LOOKUP_SCHEMA))
        )

    def ordinals(
        self, spark: SparkSession, items: Collection[str] | None = None
    ) -> DataFrame:
        """Return a broadcast lookup table of line ordinals per ``report_type``, optionally restricted to ``items``.

        ``by_label`` maps unique labels to ordinals; ``by_occurrence`` maps repeated labels to an ordinal per occurrence.
        """
        rows = []
        for statement, report_type in REPORT_TYPES.items():
            lines = [
                line
                for line in self.lines(statement)
                if items is None or line.item in items
            ]
            by_occurrence = {
                label: {
                    line.occurrence: line.ordinal
                    for line in lines
                    if line.label == label
                }
                for label in self.repeated_labels(statement)
            }
            by_label = {
                line.label: line.ordinal
                for line in lines
                if line.label not in by_occurrence
            }
            rows.append(
                {
                    "report_type": report_type,
                    "by_label": by_label,
                    "by_occurrence": by_occurrence,
                }
            )
        return broadcast(
            spark.createDataFrame(pa.Table.from_pylist(rows, _ORDINALS_SCHEMA))
        )

    def item_at(self, statement: Column, ordinal: Column, label: Column) -> Column:
        """Return the statement's item at ``ordinal``, or null if there is no such line or its label does not match."""
        by_ordinal = defaultdict(dict)
        for line in self._lines:
            by_ordinal[line.statement][line.ordinal] = vars(line)
        line_arrays = {
            name: [lines.get(index) for index in range(max(lines) + 1)]
            for name, lines in by_ordinal.items()
        }
        template_line = get(_build_lines_literal(line_arrays)[statement], ordinal)
        return when(template_line["label"] == label, template_line["item"])

    def explode_lines(self, keep_others: bool = False) -> Column:
        """Explode each row's ``statement`` into its template lines, each tagged with the item of its section ``heading``.

        With ``keep_others``, this is an outer explode: a row without a statement is kept as a single row with nulls.
        """
        by_statement, headings = defaultdict(list), {}
        for line in self._lines:
            if line.is_heading:
                headings[line.statement] = line.item
            by_statement[line.statement].append(
                vars(line) | {"heading": headings.get(line.statement)}
            )
        return (inline_outer if keep_others else inline)(
            _build_lines_literal(by_statement)[col("statement")]
        )


def _build_lines_literal(by_statement: dict[str, list]) -> Column:
    return from_json(lit(json.dumps(by_statement)), f"map<string, array<{_LINE_TYPE}>>")
