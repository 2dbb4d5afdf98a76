"""Register warehouse tables in the Spark catalog for SQL queries and inserts.

Each is an external Parquet table whose partitions are its committed directories. Spark enforces ``VARCHAR`` limits and
applies ``DEFAULT`` values. An insert must list its columns and omit the partition columns, whose defaults route the rows
to a directory that the jobs also read.
"""

import hashlib
import uuid

from pyspark.sql import SparkSession

from tickerloom.filesystem import Folder
from tickerloom.functions import quoted
from tickerloom.operators.checks import LENGTH_LIMITS, TEXT_LENGTH
from tickerloom.operators.frames import to_ddl, empty_frame
from tickerloom.warehouse.manifest import StoredTable
from tickerloom.warehouse.tables import Table

# Spark partition columns: the ID of the load that wrote the directory, and the value of ``Table.partition_by``.
LOAD, PARTITION = "load_id", "part"
_STATE_KEY = "tickerloom_state"


class Catalog:
    """Registers tables under their own names. A namespace ``prefix`` lets multiple warehouses share one catalog."""

    def __init__(self, spark: SparkSession, root: Folder, prefix: str = ""):
        self.spark = spark
        self.root = root
        self.prefix = prefix

    def name_of(self, table: Table, suffix: str = "") -> str:
        return f"{quoted(self.prefix + table.namespace)}.{quoted(table.short_name + suffix)}"

    def declare(self, snapshot: StoredTable) -> None:
        """Create or refresh a catalog entry. It is staged under a temporary name, so readers never see a partial table.

        A versioned table is registered as ``name_versions``, with a view ``name`` that merges the versions.
        A partitioned table gets a view ``name_pruned``, where filters on date, year or ticker prune partitions.
        Raises ``ValueError`` if the name belongs to a table that was not registered by this class.
        """
        table, sql = snapshot.table, self.spark.sql
        name = self.name_of(table, "_versions" if table.combine else "")
        temp_name = self.name_of(table, f"_{uuid.uuid4().hex}")
        state_hash = hashlib.sha256(
            repr((self.root.location, snapshot)).encode()
        ).hexdigest()
        if self.spark.catalog.tableExists(name):
            registered_hash = dict(sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
                _STATE_KEY
            )
            if registered_hash is None:
                raise ValueError(
                    f"{name} is someone else's table; choose a prefix for the warehouse's namespaces"
                )
            if registered_hash == state_hash:
                return

        # Once a job has ingested the inserted rows, subsequent inserts go to a new directory.
        active_load_id = f"sql-{len(snapshot.taken_in)}"
        partition_cols = {LOAD: f"string DEFAULT {active_load_id!r}"}
        if table.partition_by:
            partition_df = empty_frame(self.spark, table.columns).selectExpr(
                f"{table.partition_by} AS {PARTITION}"
            )
            partition_cols |= partition_df.dtypes
        # Give the namespace its own directory so that dropping it from the catalog does not delete any table data.
        namespace_dir = self.root.uri(f"_namespaces/{self.prefix}{table.namespace}")
        sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.prefix + table.namespace)} LOCATION {namespace_dir!r}"
        )
        sql(
            f"CREATE EXTERNAL TABLE {temp_name} ({to_ddl(_build_column_definitions(table) | partition_cols)}) USING parquet"
            f" PARTITIONED BY ({', '.join(partition_cols)}) LOCATION {self.root.uri(table.home)!r}"
            f" TBLPROPERTIES (key = {','.join(table.key)!r}, {_STATE_KEY} = {state_hash!r})"
        )
        insert_dirs = {
            file.rpartition("/")[0]
            for file in list_inserted_files(self.root, table, active_load_id)
        }
        if partition_dirs := [*snapshot.folders, *insert_dirs]:
            sql(
                f"ALTER TABLE {temp_name} ADD {' '.join(map(_partition_spec, partition_dirs))}"
            )
        sql(f"DROP TABLE IF EXISTS {name}")
        sql(f"ALTER TABLE {temp_name} RENAME TO {name}")
        if table.combine:
            columns = ", ".join(
                f"{table.combine.get(column, column)} AS {column}"
                for column in table.columns
            )
            sql(
                f"CREATE OR REPLACE VIEW {self.name_of(table)} AS SELECT {columns} FROM {name} GROUP BY ALL"
            )
        elif table.partition_by:
            select_prefix = f"SELECT {', '.join(map(quoted, table.columns))} FROM {name} WHERE {PARTITION}"
            view_query = f"{select_prefix} = {table.partition_by} UNION ALL {select_prefix} IS NULL"
            sql(
                f"CREATE OR REPLACE VIEW {self.name_of(table, '_pruned')} AS {view_query}"
            )


def list_inserted_files(
    root: Folder, table: Table, load_glob: str = "sql-*"
) -> list[str]:
    """List the files added to a table by SQL inserts, as paths relative to the warehouse root."""
    return root.relative_paths(
        f"{table.home}/{LOAD}={load_glob}/{f'{PARTITION}=*/' if table.partition_by else ''}part-*"
    )


def _build_column_definitions(table: Table) -> dict[str, str]:
    limits = LENGTH_LIMITS if TEXT_LENGTH in table.rules else {}
    types = {
        name: f"varchar({limits[name]})" if name in limits else sql_type
        for name, sql_type in table.columns.items()
    }
    return types | {
        name: f"{types[name]} DEFAULT {value}" for name, value in table.defaults.items()
    }


def _partition_spec(folder: str) -> str:
    pairs = (segment.split("=") for segment in folder.split("/")[2:])
    values = (
        f"{name} = {'NULL' if value == '__HIVE_DEFAULT_PARTITION__' else repr(value)}"
        for name, value in pairs
    )
    return f"PARTITION ({', '.join(values)})"
