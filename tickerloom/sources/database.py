"""Read and write relational database tables over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    from_json,
    isnull,
    lit,
    size,
    struct,
    to_json,
    when,
)

from tickerloom.functions import quoted
from tickerloom.functions.numbers import is_finite

SETTINGS_PREFIX = "spark.tickerloom.jdbc."

# Many databases reject NaN and infinity. These values are stored as nulls and encoded as JSON in this extra column.
NON_FINITE_COLUMN = "non_finite"

_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A caller-configured JDBC database. ``options`` are JDBC options, such as user and password.

    ``connections`` is the maximum number of concurrent connections. ``quote`` is the identifier quote character.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000
    quote: str = '"'

    def replace_table(
        self, name: str, df: DataFrame, column_types: Mapping[str, str] | None = None
    ) -> None:
        """Overwrite a table with ``df``. ``column_types`` overrides the SQL types of the given columns.

        Each task commits independently, so a task lost just after committing would insert duplicates on retry. The row
        count is therefore verified afterwards, and the table is rewritten on a mismatch.
        """
        column_types, encoded_df = column_types or {}, _encode_non_finite(df)
        options = dict(
            self._connection(),
            dbtable=name,
            batchsize=self.batch_size,
            numPartitions=self.connections,
        )
        if column_types:
            column_definitions = (
                f"{quoted(column)} {sql_type}"
                for column, sql_type in column_types.items()
            )
            options["createTableColumnTypes"] = ", ".join(column_definitions)

        # Spark binds nulls with the column's default JDBC type, which a database may reject, so omit them from the insert.
        null_columns = array_compact(
            array(*(when(isnull(quoted(column)), column) for column in column_types))
        )
        null_pattern_counts = df.groupBy(null_columns).count().collect()
        expected_count = sum(count for _, count in null_pattern_counts)
        for _ in range(_MAX_WRITE_ATTEMPTS):
            encoded_df.filter(size(null_columns) == 0).write.save(
                format="jdbc", mode="overwrite", **options
            )
            for omitted_columns in (
                columns for columns, _ in null_pattern_counts if columns
            ):
                encoded_df.filter(null_columns == lit(omitted_columns)).drop(
                    *omitted_columns
                ).write.save(format="jdbc", mode="append", **options)
            if (
                self._ask(df.sparkSession, f"SELECT COUNT(*) AS total FROM {name}")[0]
                == expected_count
            ):
                return
        raise RuntimeError(
            f"{name} does not hold the {expected_count} rows that were written to it"
        )

    def read_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table in parallel, range-partitioned by its date column if present, otherwise by ticker."""
        options = {
            **self._connection(),
            "dbtable": name,
            "fetchsize": str(self.batch_size),
        }
        df = spark.read.load(format="jdbc", **options)
        columns_by_lowercase = {column.lower(): column for column in df.columns}
        if date_column := columns_by_lowercase.get("date"):
            column = self._identifier(date_column)
            min_date, max_date = self._ask(
                spark, f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {name}"
            )
            if min_date is not None:
                partition_options = {
                    "partitionColumn": date_column,
                    "lowerBound": str(min_date),
                    "upperBound": str(max_date),
                }
                df = spark.read.load(
                    format="jdbc",
                    **options,
                    **partition_options,
                    numPartitions=self.connections,
                )
        elif ticker_column := columns_by_lowercase.get("ticker"):
            df = spark.read.jdbc(
                self.url,
                name,
                predicates=self._letter_ranges(ticker_column),
                properties=options,
            )
        return _decode_non_finite(df)

    def _letter_ranges(self, name: str) -> list[str]:
        """Build partition predicates split at uppercase letters. Each row matches exactly one; nulls match the first."""
        column = self._identifier(name)
        num_partitions = min(self.connections, len(ascii_uppercase))
        boundaries = [
            ascii_uppercase[len(ascii_uppercase) * index // num_partitions]
            for index in range(1, num_partitions)
        ]
        bound_predicates = [
            "1 = 0",
            *(
                f"{column} IS NULL OR {column} < '{boundary}'"
                for boundary in boundaries
            ),
            "1 = 1",
        ]
        return [
            f"NOT ({lower}) AND ({upper})"
            for lower, upper in pairwise(bound_predicates)
        ]

    def _identifier(self, name: str) -> str:
        return f"{self.quote}{name}{self.quote}"

    def _ask(self, spark: SparkSession, aggregate_query: str) -> Row:
        """Push an aggregate query down to the database and return its single result row."""
        return (
            spark.read.format("jdbc")
            .options(**self._connection(), query=aggregate_query)
            .load()
            .collect()[0]
        )

    def _connection(self) -> dict[str, str]:
        return {"url": self.url, "preferTimestampNTZ": "true", **self.options}


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured in the session (``spark.tickerloom.jdbc.url``, ``.user``, etc.), if any."""
    options = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    return Database(options.pop("url"), options) if "url" in options else None


def create_embedded_database(spark: SparkSession, directory: str) -> Database:
    """Create an embedded Derby database in the driver JVM, for dry runs in local mode."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"executors in other processes cannot open an embedded database; set {SETTINGS_PREFIX}url"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    path = directory.removeprefix("file:")
    return Database(
        f"jdbc:derby:{path};create=true",
        {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
    )


def _get_double_columns(df: DataFrame) -> dict[str, Column]:
    return {
        name: col(quoted(name)) for name, sql_type in df.dtypes if sql_type == "double"
    }


def _encode_non_finite(df: DataFrame) -> DataFrame:
    if not (double_columns := _get_double_columns(df)):
        return df
    non_finite_values = [
        when(~is_finite(value), value.cast("string")).alias(name)
        for name, value in double_columns.items()
    ]
    non_finite_json = when(
        coalesce(*non_finite_values).isNotNull(), to_json(struct(*non_finite_values))
    )
    finite_values = {
        name: when(is_finite(value), value) for name, value in double_columns.items()
    }
    return df.withColumns({**finite_values, NON_FINITE_COLUMN: non_finite_json})


def _decode_non_finite(df: DataFrame) -> DataFrame:
    if NON_FINITE_COLUMN not in df.columns:
        return df
    non_finite_map = from_json(NON_FINITE_COLUMN, "map<string,string>")
    decoded_columns = {
        name: coalesce(value, non_finite_map[name].cast("double"))
        for name, value in _get_double_columns(df).items()
    }
    return df.withColumns(decoded_columns).drop(NON_FINITE_COLUMN)
