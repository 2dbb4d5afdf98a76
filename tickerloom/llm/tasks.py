"""Helpers for vectorised code in Spark tasks: size-bounded text slices, count aggregation and training samples."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tickerloom.llm.words import lengths_to_offsets, run_bounds
from tickerloom.runtime import distribute_library

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 128
_BLOCK_CELLS = 4096
_TABLES_PER_SUBTOTAL = 1024


def slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return consecutive ``(start, end)`` row ranges, each holding at most ``SLICE_BYTES`` plus one text."""
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    return pairwise(
        run_bounds(lengths_to_offsets(row_sizes)[:-1] // SLICE_BYTES).tolist()
    )


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches``, bounded by the byte size of the ``text`` column."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"]):
            yield batch[start:end]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to size-bounded slices of ``text`` as an Arrow UDF. It must return one value per row."""
    distribute_library(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[start:end]).cast(arrow_type)
            for start, end in slice_bounds(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply_to_slices, result_type)(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def map_batches(
    rows: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields each batch as a tuple of columns in ``schema`` order."""
    distribute_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return rows.mapInArrow(apply_to_batches, schema)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select the id and text columns as ``doc_id`` (long) and ``text`` (string)."""
    return documents.select(
        col(id_column).cast("long").alias("doc_id"),
        col(text_column).cast("string").alias("text"),
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array whose element ``i`` holds the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def aggregate_batch_counts(
    rows: DataFrame, add: Callable[[np.ndarray, pa.RecordBatch], None], cells: int
) -> np.ndarray:
    """Aggregate all rows into an array of ``cells`` integers, which ``add(accumulator, batch)`` updates in place.

    Each task fills its own accumulator. These are summed block by block in a two-level tree aggregation, first within
    task groups and then across them. Even with a million tasks, each key receives only about a thousand blocks, and
    only the final totals are collected to the driver.
    """
    schema = "start long, counts binary"
    count_partition = partial(
        _compute_partial_counts, add=add, cells=cells, group_size=_TABLES_PER_SUBTOTAL
    )
    partials_df = map_batches(rows, count_partition, f"task_group int, {schema}")
    subtotals_df = map_batches(
        partials_df.repartition("task_group", "start"), _sum_blocks, schema
    )
    totals = np.zeros(cells, np.int64)
    for start, counts in map_batches(
        subtotals_df.repartition("start"), _sum_blocks, schema
    ).collect():
        totals[start : start + _BLOCK_CELLS] = np.frombuffer(counts, np.int64)
    return totals


def aggregate_text_counts(
    texts_df: DataFrame, add: Callable[[np.ndarray, pa.Array], None], cells: int
) -> np.ndarray:
    """Run ``aggregate_batch_counts``, passing ``add`` size-bounded slices of the ``text`` column."""

    def add_slices(accumulator: np.ndarray, batch: pa.RecordBatch) -> None:
        for batch_slice in iter_text_slices([batch]):
            add(accumulator, batch_slice["text"])

    return aggregate_batch_counts(texts_df.select("text"), add_slices, cells)


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch], add: Callable, cells: int, group_size: int
) -> Iterator[tuple]:
    accumulator = np.zeros(cells, np.int64)
    task_group = TaskContext.get().partitionId() // group_size
    for batch in batches:
        add(accumulator, batch)
    for start in range(0, cells, _BLOCK_CELLS):
        if (block := accumulator[start : start + _BLOCK_CELLS]).any():
            yield [task_group], [start], [block.tobytes()]


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, counts in zip(batch["start"].to_pylist(), batch["counts"]):
            totals[start] = totals.get(start, 0) + np.frombuffer(
                counts.as_buffer(), np.int64
            )
    for start, total in totals.items():
        yield [start], [total.tobytes()]


def is_hash_sampled(column: str, min_size: int, total: int) -> Column:
    """Return a predicate that hash-samples about ``min_size`` to ``2 * min_size`` of a column's ``total`` values.

    All values are kept if there are fewer. Use this to downsample before a top-k, which sends every task's local top k
    rows to a single partition.
    """
    return pmod(xxhash64(column), lit(max(total // min_size, 1))) == 0


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    size: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` (0 or 1) for at most ``size`` labelled ids, sampled by id hash.

    Null ids and null labels are dropped. An id with several labels gets the maximum. The sampled ids are broadcast
    to avoid shuffling the documents. Duplicate documents are preserved.
    """
    typed_df = labels.select(col(id_column).cast("long"), col(label_column).cast("int"))
    non_null_df = typed_df.toDF("doc_id", "label").dropna()
    sampled_df = (
        non_null_df.where(
            is_hash_sampled(
                "doc_id",
                2 * size,
                non_null_df.agg(approx_count_distinct("doc_id")).first()[0],
            )
        )
        .groupBy("doc_id")
        .agg((F.max("label") > 0).cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    return select_id_and_text(documents, id_column, text_column).join(
        broadcast(sampled_df), "doc_id"
    )


def collect_examples(
    sample_df: DataFrame, features: Column, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the feature matrix and labels of a ``sample_labelled_documents`` result.

    There is one row per id, in a deterministic pseudo-random order.
    """
    examples = (
        sample_df.select("doc_id", "label", features.alias("features"))
        .groupBy(F.hash("doc_id").alias("order"), "doc_id", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by([("order", "ascending"), ("doc_id", "ascending")])
    )
    return (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, num_features),
        examples["label"].to_numpy(),
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one fixed-size list per row."""
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])
