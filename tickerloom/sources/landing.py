"""The landing area: a single directory that stores every feed in its raw form."""

from collections.abc import Sequence
from copy import copy
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tickerloom.filesystem import Folder
from tickerloom.functions.text import normalize_ticker
from tickerloom.operators.frames import to_ddl, ensure_min_parallelism, union_all
from tickerloom.sources import text_files
from tickerloom.sources.feeds import LINE_TEMPLATES, VENDOR_RATIOS, Feed
from tickerloom.templates import Templates

FORMATS = ("parquet", "json", "csv")
FILES_PER_BATCH = 2_000


class LandingArea:
    """Feeds under a root path. Each is the union of its ``name.parquet``, ``.json`` and ``.csv`` files or directories."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)
        self._wanted: DataFrame | None = None
        self._last_day: date | None = None

    def narrowed_to(self, tickers_df: DataFrame) -> "LandingArea":
        """Return a copy whose ``read`` filters the scan to these tickers. The caller must ensure they fit in a broadcast."""
        filtered_area = copy(self)
        filtered_area._wanted = broadcast(tickers_df.selectExpr("ticker AS wanted"))
        return filtered_area

    def as_of(self, cutoff_date: date) -> "LandingArea":
        """Return a copy that excludes responses fetched after ``cutoff_date``."""
        filtered_area = copy(self)
        filtered_area._last_day = cutoff_date
        return filtered_area

    @cached_property
    def templates(self) -> Templates:
        """The landed templates, cached on first access."""
        return Templates.from_frame(self.read(LINE_TEMPLATES))

    def path(self, feed: Feed, file_format: str = "parquet") -> str:
        return self.root.path(f"{feed.name}.{file_format}")

    def formats_of(self, feed: Feed) -> list[str]:
        """Return the file formats in which a feed has landed."""
        return [
            file_format
            for file_format in FORMATS
            if self.root.exists(f"{feed.name}.{file_format}")
        ]

    def is_bare_file(self, feed: Feed, file_format: str = "parquet") -> bool:
        """Return whether a feed is a single file rather than a directory."""
        return self.root.is_file(f"{feed.name}.{file_format}")

    def scan(self, feed: Feed) -> DataFrame:
        """Read a feed in all its formats using its declared schema, without repartitioning."""
        return union_all(
            self._scan(feed, file_format) for file_format in self._landed_formats(feed)
        )

    def locate(self, feed: Feed) -> DataFrame:
        """Scan a feed, adding each row's source ``file`` and ``row`` index. Filtering on ``file`` prunes other files.

        Text formats have no row index, so they use ``ingest_seq`` instead.
        """

        def scan_with_metadata(file_format: str) -> DataFrame:
            row_index_column = (
                "_metadata.row_index" if file_format == "parquet" else "ingest_seq"
            )
            return self._scan(feed, file_format).selectExpr(
                "*", "_metadata.file_path AS file", f"{row_index_column} AS row"
            )

        return union_all(map(scan_with_metadata, self._landed_formats(feed)))

    def files(self, feed: Feed) -> DataFrame:
        """List a feed's current files as ``file``, ``size`` and ``modified``, without opening them."""
        paths = [
            self.path(feed, file_format) for file_format in self._landed_formats(feed)
        ]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return files_df.selectExpr(
            "_metadata.file_path AS file",
            "length AS size",
            "modificationTime AS modified",
        )

    def read(self, feed: Feed, files: Sequence[str] | None = None) -> DataFrame:
        """Read a feed, or only the given ``files``, using its declared schema and partitioned for parallel processing."""
        if files is None:
            df = scan_df = self.scan(feed)
        else:
            df = scan_df = (
                self.locate(feed).filter(col("file").isin(files)).drop("file", "row")
            )
        if self._wanted is not None and "ticker" in feed.columns:
            df = df.join(
                self._wanted, normalize_ticker("ticker") == col("wanted"), "left_semi"
            )
        return ensure_min_parallelism(df, scan_df) if feed.has_documents else df

    def stream(self, feed: Feed, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream files as they arrive in a feed's directories. A backlog is processed over multiple micro-batches."""

        def read_stream(file_format: str) -> DataFrame:
            # Spark's file stream source accepts only directories and globs, so use a glob for a single file.
            path = self.path(
                feed,
                (
                    f"{{{file_format}}}"
                    if self.is_bare_file(feed, file_format)
                    else file_format
                ),
            )
            reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
            return self._open(reader, feed, file_format, path)

        return union_all(map(read_stream, self._landed_formats(feed)))

    def land(self, feed: Feed, df: DataFrame, file_format: str = "parquet") -> None:
        """Append rows to a feed. Statement responses written as JSON are partitioned by report type."""
        path = self.path(feed, file_format)
        if file_format == "json":
            text_files.write_json(
                df, path, ["report_type"] if "report_type" in feed.columns else []
            )
        elif file_format == "csv":
            text_files.write_csv(df, path)
        else:
            df.write.mode("append").parquet(path)

    def last_ingest_seq(self, feed: Feed) -> int:
        """Return a feed's maximum ``ingest_seq``, or 0 if nothing has landed."""
        if not self.formats_of(feed):
            return 0
        return self.scan(feed).agg(F.max("ingest_seq")).first()[0] or 0

    def _scan(self, feed: Feed, file_format: str) -> DataFrame:
        df = self._open(
            self.spark.read, feed, file_format, self.path(feed, file_format)
        )
        if self._last_day and "fetched_at" in feed.columns:
            return df.filter(
                f"fetched_at < TIMESTAMP_NTZ '{self._last_day + timedelta(days=1)}'"
            )
        return df

    def _landed_formats(self, feed: Feed) -> list[str]:
        if formats := self.formats_of(feed):
            return formats
        raise FileNotFoundError(
            f"the feed {feed.name} has not landed in {self.root.location}"
        )

    def _open(
        self, reader: text_files.Reader, feed: Feed, file_format: str, path: str
    ) -> DataFrame:
        if file_format == "parquet":
            return reader.schema(to_ddl(feed.columns)).parquet(path)
        if file_format == "json":
            return text_files.read_json(reader, path, feed.columns)
        if feed == VENDOR_RATIOS:
            return text_files.read_two_level_csv(self.spark, path, feed.columns)
        return text_files.read_csv(reader, path, feed.columns)
