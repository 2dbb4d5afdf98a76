"""Job context and result types."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tickerloom.runtime import new_scratch_path
from tickerloom.settings import Settings
from tickerloom.sources.landing import LandingArea
from tickerloom.warehouse.store import TableReader, Warehouse


@dataclass(frozen=True)
class Context:
    """The landing area, warehouse and settings for a job run."""

    landing: LandingArea
    warehouse: Warehouse
    settings: Settings

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        landing_path: str,
        warehouse_path: str,
        settings: Settings,
    ) -> "Context":
        """Create a context for the landing area and warehouse at the given paths."""
        return cls(
            LandingArea(spark, landing_path),
            Warehouse(spark, warehouse_path, settings),
            settings,
        )

    @classmethod
    def trial(
        cls, landing: LandingArea, seed: TableReader | None, settings: Settings
    ) -> "Context":
        """Create a context with a scratch warehouse that is initialized from ``seed``, or empty if ``seed`` is None."""
        spark = landing.spark
        return cls(
            landing,
            Warehouse(spark, new_scratch_path(spark, "trial"), settings, seed),
            settings,
        )

    @property
    def spark(self) -> SparkSession:
        return self.landing.spark


@dataclass(frozen=True)
class JobResult:
    """A job's output rows, read back after the write, and its summary counts for monitoring."""

    rows: DataFrame
    counts: dict[str, float | None] = field(default_factory=dict)
