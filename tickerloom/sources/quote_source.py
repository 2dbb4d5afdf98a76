"""Spark data source for quote responses, with ticker range partitioning and filter pushdown.

``read_quote_source`` returns a DataFrame of responses. Filters on ``ticker``, ``start_date`` and ``end_date`` are pushed
down to a client, which fetches one ticker range per task. The ticker list is never collected to the driver. The bundled
client reads recorded responses; a client for a remote source must implement the same two methods.
"""

import pkgutil
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Protocol
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickerloom.filesystem import Folder
from tickerloom.operators.frames import to_ddl
from tickerloom.operators.merge import keep_last
from tickerloom.operators.tickers import with_normalized_ticker
from tickerloom.runtime import save, distribute_library
from tickerloom.sources.feeds import QUOTE_RESPONSES

REQUEST_COLUMNS = ("ticker", "start_date", "end_date")

# A response body can reach 200 KB. Small row groups let a selective ticker filter skip most of a file.
_RESPONSES_PER_BATCH = 256
_ROW_GROUP_BYTES = 8 << 20


@dataclass(frozen=True)
class Bounds:
    """A column predicate: the inclusive range ``low`` to ``high``, optionally restricted to the values in ``among``."""

    low: str | date | None = None
    high: str | date | None = None
    among: frozenset | None = None

    def __and__(self, other: "Bounds") -> "Bounds":
        def merge_limits(combine, *limits):
            return (
                combine(*limits)
                if None not in limits
                else next((x for x in limits if x is not None), None)
            )

        allowed_values = merge_limits(frozenset.intersection, self.among, other.among)
        return Bounds(
            merge_limits(max, self.low, other.low),
            merge_limits(min, self.high, other.high),
            allowed_values,
        )

    def overlaps(self, low: str, high: str) -> bool:
        overlap = self & Bounds(low, high)
        return any(
            overlap.low <= value <= overlap.high
            for value in ([overlap.low] if self.among is None else self.among)
        )


@dataclass
class Request(datasource.InputPartition):
    """The input partition for one task, defined by bounds on each of the ``REQUEST_COLUMNS``."""

    ticker: Bounds = field(default_factory=Bounds)
    start_date: Bounds = field(default_factory=Bounds)
    end_date: Bounds = field(default_factory=Bounds)

    def within(self, column: str, bounds: Bounds) -> "Request":
        return replace(self, **{column: getattr(self, column) & bounds})


class Client(Protocol):
    """A quote source client, instantiated from an address during planning and again in each task."""

    def ticker_ranges(self) -> Iterable[tuple[str, str]]:
        """Return the first and last ticker of each partition. Ranges must not overlap."""

    def responses(self, request: Request) -> Iterator[pa.RecordBatch | tuple]:
        """Yield exactly the responses within the request's bounds, using the quote feed schema."""


class Recordings:
    """A ``Client`` that reads from a directory written by ``record_responses``."""

    def __init__(self, address: str):
        self._storage, self._folder = FileSystem.from_uri(
            quote(address.replace("s3a://", "s3://"), safe=":/@")
        )
        self._files = (
            ds.dataset(f"{self._folder}/ranges", filesystem=self._storage)
            .to_table()
            .to_pylist()
        )

    def ticker_ranges(self) -> list[tuple[str, str]]:
        return sorted((file["first"], file["last"]) for file in self._files)

    def responses(self, request: Request) -> Iterator[pa.RecordBatch]:
        predicate = pc.scalar(True)
        for name in REQUEST_COLUMNS:
            column = pc.field(name)
            bounds = getattr(request, name)
            predicate &= pc.scalar(True) if bounds.low is None else column >= bounds.low
            predicate &= (
                pc.scalar(True) if bounds.high is None else column <= bounds.high
            )
            predicate &= (
                column.isin([*bounds.among])
                if bounds.among
                else pc.scalar(bounds.among is None)
            )
        for file in self._files:
            if request.ticker.overlaps(file["first"], file["last"]):
                dataset = ds.dataset(
                    f"{self._folder}/responses/{unquote(file['name'])}",
                    filesystem=self._storage,
                )
                yield from dataset.to_batches(
                    [*QUOTE_RESPONSES.columns],
                    predicate,
                    batch_size=_RESPONSES_PER_BATCH,
                )


class QuoteSource(datasource.DataSource):
    """The ``quote_responses`` format. Takes the options ``client`` (as ``module:Class``) and ``address``."""

    @classmethod
    def name(cls) -> str:
        return "quote_responses"

    def schema(self) -> str:
        return to_ddl(QUOTE_RESPONSES.columns)

    def reader(self, schema) -> "QuoteReader":
        return QuoteReader(self.options["client"], self.options["address"])


class QuoteReader(datasource.DataSourceReader):
    def __init__(self, client: str, address: str):
        self._client = client
        self._address = address
        self._request = Request()

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        """Push filters into the request as inclusive bounds and return the residual filters for Spark to apply."""
        residual_filters = []
        for predicate in filters:
            if bounds := _filter_to_bounds(predicate):
                self._request = self._request.within(predicate.attribute[0], bounds)
            if not bounds or isinstance(
                predicate, datasource.GreaterThan | datasource.LessThan
            ):
                residual_filters.append(predicate)
        return residual_filters

    def partitions(self) -> Sequence[Request]:
        """Return one request per ticker range left after pruning. Spark requires at least one partition."""
        ranges = [
            Bounds(*span)
            for span in self._connect().ticker_ranges()
            if self._request.ticker.overlaps(*span)
        ]
        return [
            self._request.within("ticker", bounds)
            for bounds in ranges or [Bounds(among=frozenset())]
        ]

    def read(self, partition: Request) -> Iterator[pa.RecordBatch | tuple]:
        if partition.ticker.among != frozenset():
            yield from self._connect().responses(partition)

    def _connect(self) -> Client:
        return pkgutil.resolve_name(self._client)(self._address)


def read_quote_source(
    spark: SparkSession, address: str, client: str = f"{__name__}:Recordings"
) -> DataFrame:
    """Read quote responses from ``address``. Also registers the data source and enables filter pushdown.

    Spark retains only the filters most recently pushed into a loaded source. The constant filter here forces a fresh
    pushdown for every query, but a query that scans the source twice must call this function once per scan.
    """
    distribute_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(QuoteSource)
    return spark.read.load(
        format=QuoteSource.name(), client=client, address=address
    ).filter("ticker IS NOT NULL")


def record_responses(responses: DataFrame, output_dir: str) -> str:
    """Write the latest response per request to a new ``output_dir``, range-partitioned by ticker, and return its URI."""
    root = Folder(responses.sparkSession, output_dir)
    latest_df = keep_last(with_normalized_ticker(responses), REQUEST_COLUMNS).select(
        *QUOTE_RESPONSES.columns
    )
    sorted_df = latest_df.repartitionByRange("ticker").sortWithinPartitions(
        *REQUEST_COLUMNS
    )
    sorted_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        root.path("responses")
    )
    recorded_df = responses.sparkSession.read.schema(latest_df.schema).parquet(
        root.path("responses")
    )
    range_aggs = [F.min("ticker").alias("first"), F.max("ticker").alias("last")]
    save(
        recorded_df.groupBy(col("_metadata.file_name").alias("name")).agg(*range_aggs),
        root.path("ranges"),
    )
    return root.uri("")


def _filter_to_bounds(predicate: datasource.Filter) -> Bounds | None:
    if getattr(predicate, "attribute", None) not in [
        (name,) for name in REQUEST_COLUMNS
    ]:
        return None
    match predicate:
        case datasource.EqualTo(value=value):
            return Bounds(value, value)
        case datasource.In(value=values):
            return Bounds(among=frozenset(values) - {None})
        case datasource.GreaterThan(value=value) | datasource.GreaterThanOrEqual(
            value=value
        ):
            return Bounds(low=value)
        case datasource.LessThan(value=value) | datasource.LessThanOrEqual(value=value):
            return Bounds(high=value)
    return None
