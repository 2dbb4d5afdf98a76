"""Ratio inputs stored as bucketed, sorted tables that join on ticker and year without a shuffle.

Parsing statements dominates the cost of computing ratios, and statements change once a year. Each source's panel is stored
separately, so new prices or a new formula require only the affected panel and a bucketed join.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerloom.filesystem import Folder
from tickerloom.operators.frames import to_ddl
from tickerloom.operators.sheets import ANNUAL_KEY

# Also sets the number of files per panel and of join tasks. All panels in a location use the first one's bucket count.
BUCKETS_SETTING = "spark.tickerloom.panelBuckets"
DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class PanelStore:
    """Versioned panels under one location. Each write creates a new directory; reads use the latest complete version."""

    spark: SparkSession
    location: str

    @property
    def buckets(self) -> int:
        existing = Folder(self.spark, self.location).last_name("*-buckets")
        return int(
            existing.partition("-")[0]
            if existing
            else self.spark.conf.get(BUCKETS_SETTING, None) or DEFAULT_BUCKETS
        )

    def write(self, name: str, panel: DataFrame) -> None:
        """Write a panel as one file per bucket. The panel must have one row per ticker and year."""
        versions = self._versions(name)
        version_dir = versions.path(f"{int(versions.last_name('[0-9]*') or 0) + 1:06d}")
        # Repartitioning and bucketing use the same hash, so each task writes exactly one bucket.
        writer = panel.repartition(self.buckets, *ANNUAL_KEY).write.bucketBy(
            self.buckets, *ANNUAL_KEY
        )
        writer.sortBy(*ANNUAL_KEY).saveAsTable(
            self._table_at(version_dir), "parquet", path=version_dir
        )

    def read(self, name: str) -> DataFrame:
        """Read a panel, registering its table if needed because Spark gets bucketing metadata only from the catalog."""
        versions = self._versions(name)
        if not (success_markers := versions.relative_paths("*/_SUCCESS")):
            raise FileNotFoundError(f"{self.location} has no panel {name}")
        version_dir = versions.path(max(success_markers).partition("/")[0])
        bucket_key = ", ".join(ANNUAL_KEY)
        if not self.spark.catalog.tableExists(
            table_name := self._table_at(version_dir)
        ):
            schema_ddl = to_ddl(dict(self.spark.read.parquet(version_dir).dtypes))
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) USING parquet"
                f" CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {self.buckets} BUCKETS LOCATION {version_dir!r}"
            )
        return self.spark.table(table_name)

    def _versions(self, name: str) -> Folder:
        return Folder(
            self.spark,
            Folder(self.spark, self.location).uri(f"{self.buckets}-buckets/{name}"),
        )

    def _table_at(self, version_dir: str) -> str:
        namespace_dir = Folder(self.spark, self.location).uri("_namespace")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS panels LOCATION {namespace_dir!r}"
        )
        return f"panels.{version_dir.split('/')[-2]}_{hashlib.sha256(version_dir.encode()).hexdigest()[:16]}"
