"""Job runtime helpers: session setup, shared scratch space, caching and concurrent writes."""

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from tickerloom.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Performance tuning for these jobs. These settings do not affect results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Parsing 1 MB of compressed JSON takes about a second, so even small shuffles benefit from using all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A response body can reach 200 KB, so the default batches of several thousand rows could use 1 GB per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.inMemoryColumnarStorage.batchSize": "512",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams and the rebuild run the same plans repeatedly; the default of 100 would evict their generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_contexts_with_library = weakref.WeakSet()
_settings_lock = threading.Lock()
_setting_users = Counter()
_former_settings = {}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with ``SESSION_SETTINGS`` and ``settings`` overrides. ``spark-submit`` sets master and resources."""
    return (
        SparkSession.builder.appName("tickerloom")
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block. Blocks that set the same values may overlap, even across threads."""
    with _settings_lock:
        for name, value in settings.items():
            _former_settings.setdefault((spark, name), spark.conf.get(name))
            _setting_users[spark, name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name in settings:
                _setting_users[spark, name] -= 1
                if not _setting_users[spark, name]:
                    del _setting_users[spark, name]
                    spark.conf.set(name, _former_settings.pop((spark, name)))


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the session's checkpoint directory, which all executors can access.

    The checkpoint directory is optional only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerloom-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def distribute_library(spark: SparkSession) -> None:
    """Ship this library as a zip in shared scratch space, so executors can import it without installing it."""
    if spark.sparkContext in _contexts_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("tickerloom", resources.files("tickerloom"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    root, _, name = f"{new_scratch_path(spark, 'library')}.zip".rpartition("/")
    Folder(spark, root).write_new_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{root}/{name}")
    _contexts_with_library.add(spark.sparkContext)


def observe_counts(
    rows: DataFrame, **conditions: Column
) -> tuple[DataFrame, Observation]:
    """Return ``rows`` with an ``Observation`` that counts total rows and matches per condition during a single write.

    Apply it after the last shuffle. Spark counts each task in a job's final stage once, regardless of retries.
    """
    observation = Observation()
    metrics = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return rows.observe(observation, count("*").alias("rows"), *metrics), observation


def save(rows: DataFrame, folder: str, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and return a DataFrame that reads from it."""
    rows.write.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Save ``rows`` to scratch space, so they are computed once and survive executor loss."""
    return save(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def staged(rows: DataFrame, compression: str | None = None) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a staging directory that is deleted when the ``with`` block exits.

    Unlike data cached after a shuffle, staged data is partitioned according to its size, so a small batch on a large
    cluster does not produce thousands of small files.
    """
    staging_dir = Folder(
        rows.sparkSession, new_scratch_path(rows.sparkSession, "staged")
    )
    try:
        yield save(rows, staging_dir.location, compression)
    finally:
        staging_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first error.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
