"""Atomic updates to plain Parquet tables using the write-audit-publish pattern.

A job writes its output to new directories, validates it against the enforced constraints, and commits it atomically
with a new manifest. Committed files are never modified or deleted, so a job can read the table it is overwriting, and
an interrupted job leaves the tables unchanged. As with any Parquet table, only one job may write to a table at a time.
"""

import threading
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import cache, partial
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit

from tickerloom.filesystem import Folder
from tickerloom.operators.checks import FOREIGN_KEY, require_rules
from tickerloom.operators.frames import to_ddl, empty_frame, union_all
from tickerloom.runtime import run_concurrently
from tickerloom.settings import Settings
from tickerloom.warehouse.catalog import LOAD, PARTITION, Catalog, list_inserted_files
from tickerloom.warehouse.manifest import StoredTable, load_manifest, save_manifest
from tickerloom.warehouse.row_order import generate_row_seq
from tickerloom.warehouse.tables import ANNUAL_TABLES, COMPANIES, CORE_TABLES, Table

_SEED = "seed"


class TableReader(Protocol):
    """Interface for reading stored tables."""

    def exists(self, table: Table) -> bool: ...

    def read(self, table: Table, columns: Sequence[str] = ()) -> DataFrame: ...


class Snapshot:
    """A view of the tables in one manifest, including unmanaged ("loose") rows from SQL inserts or the seed."""

    def __init__(self, warehouse: "Warehouse", tables: dict[str, StoredTable]):
        self.spark = warehouse.spark
        self.root = warehouse.root
        self.settings = warehouse.settings
        self.seed, self.tables = warehouse.seed, tables
        self._inserted = cache(
            lambda name: list_inserted_files(self.root, self.tables[name].table)
        )

    def exists(self, table: Table) -> bool:
        return table.name in self.tables or bool(self._loose_inputs(table))

    def read(self, table: Table, columns: Sequence[str] = ()) -> DataFrame:
        """Read a table, optionally selecting ``columns``. Return an empty DataFrame if the table does not exist."""
        if table.name not in self.tables and self.exists(table):
            return self.seed.read(table, columns)
        df = union_all([self._scan(self._stored(table)), *self._loose_rows(table)])
        return df.select(*columns) if columns else df

    def read_partitions(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions and all unmanaged rows, without scanning other partitions."""
        pruned = _filter_partitions(self._stored(table), partitions, wanted=True)
        return union_all([self._scan(pruned), *self._loose_rows(table)])

    def read_apart(self, table: Table) -> tuple[DataFrame, list[DataFrame]]:
        """Return a table's job-written rows and unmanaged rows separately."""
        return self._scan(self._stored(table)), self._loose_rows(table)

    def rules(self, table: Table) -> list[str]:
        """Return the constraints enforced on a table."""
        if table.name in self.tables:
            return self.tables[table.name].rules
        return self.seed.rules(table) if isinstance(self.seed, Snapshot) else []

    def all_tables(self) -> list[Table]:
        manifest_tables = {name: stored.table for name, stored in self.tables.items()}
        return [
            *(
                manifest_tables
                | {table.name: table for table in CORE_TABLES if self.exists(table)}
            ).values()
        ]

    def partitions(self, table: Table) -> set[str]:
        """Return the values of the partitions written by jobs."""
        return set(map(_parse_partition_value, self._stored(table).folders))

    def partitions_touched(self, table: Table, rows: DataFrame) -> set[str]:
        """Return the distinct partition values (periods or shards) of ``rows``, using "" for an unpartitioned table."""
        partitions_df = rows.selectExpr(
            f"string({self._stored(table).table.partition_by or repr('')})"
        ).distinct()
        return {value for (value,) in partitions_df.collect()}

    def _stored(self, table: Table) -> StoredTable:
        """Return the table's manifest entry, or an initial one. Newly declared columns read as null in older files."""
        if stored := self.tables.get(table.name):
            return replace(
                stored,
                table=stored.table.with_columns(
                    {**table.columns, **stored.table.columns}
                ),
            )
        seed_columns = dict(self.seed.read(table).dtypes) if self.exists(table) else {}
        new_table = table.with_columns(seed_columns).at_session_grain(
            self.spark, self.settings.run_date
        )
        return StoredTable(new_table, rules=self.rules(table))

    def _loose_inputs(self, table: Table) -> list[str]:
        seed_inputs = (
            [_SEED] if self.seed is not None and self.seed.exists(table) else []
        )
        if stored := self.tables.get(table.name):
            return sorted(
                {*seed_inputs, *self._inserted(table.name)} - {*stored.taken_in}
            )
        return seed_inputs

    def _loose_rows(self, table: Table) -> list[DataFrame]:
        inputs = self._loose_inputs(table)
        dfs = [self.seed.read(table)] if _SEED in inputs else []
        if files := [self.root.path(name) for name in inputs if name != _SEED]:
            dfs.append(
                self.spark.read.schema(
                    to_ddl(self._stored(table).table.columns)
                ).parquet(*files)
            )
        return dfs

    def _scan(self, stored: StoredTable) -> DataFrame:
        """Read the entry's files. The partition predicate enables partition pruning for date or ticker filters."""
        table = stored.table
        if not stored.folders:
            return empty_frame(self.spark, table.columns)
        reader = self.spark.read.schema(to_ddl({**table.columns, LOAD: "string"}))
        df = reader.option("basePath", self.root.path(table.home)).parquet(
            *map(self.root.path, stored.folders)
        )
        filtered_df = (
            df.filter(f"{PARTITION} = {table.partition_by}")
            if table.partition_by
            else df
        )
        return filtered_df.drop(LOAD, PARTITION)


class Transaction(Snapshot):
    """A set of writes that are committed atomically. Reads within a transaction see its uncommitted writes.

    Each write returns a DataFrame backed by the written files. Extra columns, such as an upsert's ``action``, are
    kept in that DataFrame but not added to the table schema. Threads may write to different tables concurrently.
    """

    def append(
        self, table: Table, rows: DataFrame, for_loose_rows: bool = False
    ) -> DataFrame:
        """Append rows cast to the stored types, optionally replacing the unmanaged rows. Return the appended rows."""
        return self._write(
            self._without_loose_rows(table) if for_loose_rows else self._stored(table),
            rows,
        )

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, adopting their column types. Return the written rows."""
        stored = self._without_loose_rows(table)
        retyped = stored.table.with_columns(
            {name: dtype for name, dtype in rows.dtypes if name in stored.table.columns}
        )
        return self._write(
            replace(stored, table=retyped, folders=[], origin=uuid.uuid4().hex), rows
        )

    def merge(
        self,
        table: Table,
        source: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Overwrite the partitions affected by ``source`` with ``merge_fn(target, source)``. Return the full table.

        Unmanaged rows are also written to their partitions. Other partitions are neither read nor rewritten, and an
        empty source writes nothing. The source is evaluated twice, so stage it first if it is expensive to compute.
        """
        if not (affected_partitions := self.partitions_touched(table, source)):
            return union_all(
                [
                    target_df := self.read(table),
                    merge_fn(target_df, source).filter("false"),
                ]
            )
        merged_df = merge_fn(self.read_partitions(table, affected_partitions), source)
        unaffected = _filter_partitions(
            self._without_loose_rows(table), affected_partitions, wanted=False
        )
        return union_all([self._scan(unaffected), self._write(unaffected, merged_df)])

    def enforce(self, table: Table, rules: Collection[str]) -> None:
        """Enforce constraints on all later transactions. The caller must have validated the existing rows."""
        stored = self._stored(table)
        self.tables[table.name] = replace(stored, rules=sorted({*stored.rules, *rules}))

    def with_row_seq(self, table: Table, rows: DataFrame) -> DataFrame:
        """Assign new annual rows a ``row_seq`` above the current maximum. Only tables with unmanaged rows are read."""
        max_seq = lit(
            max((stored.last_row_seq for stored in [*self.tables.values()]), default=0)
        )
        if seq_dfs := [
            self.read(annual, ["row_seq"])
            for annual in ANNUAL_TABLES
            if self._loose_inputs(annual)
        ]:
            max_seq = greatest(
                max_seq, union_all(seq_dfs).selectExpr("max(row_seq)").scalar()
            )
        return rows.withColumn("row_seq", generate_row_seq(table, max_seq))

    def audit(self, before: Snapshot) -> None:
        """Validate new files against the constraints enforced in ``before``, reading only the keys of existing rows.

        Full tables are scanned only to recheck foreign keys when a ticker has been removed from the companies table.
        """
        companies_df, checks = self.read(COMPANIES), []
        validate = partial(
            require_rules, companies=companies_df, years=self.settings.years
        )
        child_tables = [
            table for table in CORE_TABLES if FOREIGN_KEY in before.rules(table)
        ]
        if child_tables and self.tables.get(COMPANIES.name) != before.tables.get(
            COMPANIES.name
        ):
            if (
                not before.read(COMPANIES)
                .join(companies_df, "ticker", "left_anti")
                .isEmpty()
            ):
                checks += [
                    partial(validate, t.name, self.read(t), t.key, [FOREIGN_KEY])
                    for t in child_tables
                ]
        for table in filter(before.rules, CORE_TABLES):
            stored = self._stored(table)
            committed_folders = {*before._stored(table).folders}
            if new_folders := sorted({*stored.folders} - committed_folders):
                retained = replace(
                    stored, folders=sorted({*stored.folders} & committed_folders)
                )
                pruned_df = self._scan(
                    _filter_partitions(
                        retained,
                        {*map(_parse_partition_value, new_folders)},
                        wanted=True,
                    )
                )
                existing_df = union_all([pruned_df, *self._loose_rows(table)])
                new_df = self._scan(replace(stored, folders=new_folders))
                checks.append(
                    partial(
                        validate,
                        table.name,
                        new_df,
                        table.key,
                        before.rules(table),
                        others=existing_df,
                    )
                )
        run_concurrently(self.spark, *checks)

    def _without_loose_rows(self, table: Table) -> StoredTable:
        stored = self._stored(table)
        return replace(stored, taken_in=stored.taken_in + self._loose_inputs(table))

    def _write(self, stored: StoredTable, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a new directory and set the table's manifest entry to ``stored`` plus that directory."""
        table, observation = stored.table, Observation()
        if table.partition_by:
            # Rebalancing coalesces small partitions and splits large ones, so task and file counts scale with the data.
            rows = (
                rows.withColumn(PARTITION, expr(table.partition_by))
                .hint("rebalance", PARTITION)
                .drop(PARTITION)
            )
        if has_row_seq := "row_seq" in table.columns:
            rows = rows if "row_seq" in rows.columns else self.with_row_seq(table, rows)
            rows = rows.observe(
                observation,
                greatest(F.max("row_seq"), lit(stored.last_row_seq)).alias(
                    "last_row_seq"
                ),
            )
        rows = table.conform(rows)
        folder = f"{table.home}/{LOAD}={uuid.uuid4().hex}"
        # Sort by key so that single-ticker queries can skip most row groups.
        if table.partition_by:
            sorted_df = rows.withColumn(
                PARTITION, expr(table.partition_by)
            ).sortWithinPartitions(PARTITION, *table.key)
            sorted_df.write.partitionBy(PARTITION).parquet(self.root.path(folder))
            folders = [
                f"{folder}/{name}"
                for name in self.root.names(f"{folder}/{PARTITION}=*")
            ]
        else:
            rows.sortWithinPartitions(*table.key).write.parquet(self.root.path(folder))
            folders = [folder]
        metrics = observation.get if has_row_seq else {}
        self.tables[table.name] = replace(
            stored, folders=stored.folders + folders, **metrics
        )
        return self._scan(StoredTable(table.with_columns(dict(rows.dtypes)), folders))


class Warehouse:
    """A collection of tables under one root location. ``settings`` supplies the bounds for year range constraints.

    For a trial run, the tables start with the rows of a read-only ``seed``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        settings: Settings,
        seed: TableReader | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, location)
        self.settings = settings
        self.seed = seed
        self.catalog: Catalog | None = None
        self._publishing = threading.Lock()

    def attach(self, prefix: str = "") -> Catalog:
        """Register the tables in the Spark catalog so that SQL statements and jobs see each other's writes."""
        self.catalog = Catalog(self.spark, self.root, prefix)
        for stored in load_manifest(self.root).values():
            self.catalog.declare(stored)
        return self.catalog

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current tables, isolated from later job commits."""
        return Snapshot(self, load_manifest(self.root))

    def exists(self, table: Table) -> bool:
        return self.snapshot().exists(table)

    def read(self, table: Table, columns: Sequence[str] = ()) -> DataFrame:
        return self.snapshot().read(table, columns)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that is audited and committed atomically if the block exits without an error."""
        before = self.snapshot()
        txn = Transaction(self, dict(before.tables))
        yield txn
        if changed := {
            name: stored
            for name, stored in txn.tables.items()
            if stored != before.tables.get(name)
        }:
            txn.audit(before)
            with self._publishing:
                save_manifest(self.root, load_manifest(self.root) | changed)
                for stored in changed.values() if self.catalog else ():
                    self.catalog.declare(stored)


def _parse_partition_value(folder: str) -> str:
    return folder.partition(f"/{PARTITION}=")[2]


def _filter_partitions(
    stored: StoredTable, partitions: Collection[str], wanted: bool
) -> StoredTable:
    """Return a copy of ``stored`` restricted to ``partitions``, or excluding them if ``wanted`` is false."""
    return replace(
        stored,
        folders=[
            name
            for name in stored.folders
            if (_parse_partition_value(name) in partitions) == wanted
        ],
    )
