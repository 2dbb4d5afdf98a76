"""SimHash near-deduplication: group documents whose fingerprints are within a small Hamming distance."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
)

from tickerloom.llm.components import connected_components
from tickerloom.llm.hamming import find_hamming_edges
from tickerloom.llm.hot_keys import shared_ids, split_by_id, salted_join
from tickerloom.llm.tasks import select_id_and_text, apply_text_udf
from tickerloom.llm.words import lengths_to_offsets, concat_ranges, split_words
from tickerloom.runtime import materialize

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Broadcast up to this many duplicate ids (a few dozen megabytes) to avoid shuffling the text.
MAX_BROADCAST_COPIES = 2_000_000
_SHINGLE_BATCH_SIZE = 1 << 16
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a signed long.

    Text is split on ASCII whitespace and ASCII-lowercased. A bit is set if it is set in the XXH64 hash of more than
    half of the space-joined shingles, counting duplicates. A text with fewer than ``shingle_words`` words forms a
    single shingle. Null and blank texts hash to zero.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``documents``.

    ``component_id`` is the smallest id in the row's connected component, where edges join fingerprints within Hamming
    distance ``max_distance``. Only distinct fingerprints are searched, so exact duplicates add no search cost.

    Null and empty texts are duplicates of each other, and long texts are not truncated. Duplicate rows are preserved.
    Rows with a null id are matched like any other; ``component_id`` is null only if every id in the component is null.
    Empty input returns no rows. Other columns are ignored, regardless of name.
    """
    rows, fingerprint_groups = _find_groups(
        documents, shingle_words, max_distance, id_column, text_column
    )
    joined = salted_join(
        rows,
        fingerprint_groups.drop("count"),
        ["fingerprint"],
        spread_by=["number"],
        sizes=fingerprint_groups,
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns.

    If ids are duplicated or null, ties are broken by sorting on all columns. Identical rows therefore collapse to one
    row, as do all null and empty texts. Other columns may have any name.
    """
    rows, fingerprint_groups = _find_groups(
        documents, shingle_words, max_distance, id_column, text_column
    )
    representatives = fingerprint_groups.filter("first_id <=> component_id")

    def keep_representatives(df: DataFrame) -> DataFrame:
        return df.join(
            representatives,
            df[id_column].cast("long") == representatives["component_id"],
            "left_semi",
        )

    if (ambiguous_ids := shared_ids(rows)).isEmpty():
        duplicates = materialize(
            rows.join(
                representatives, col("doc_id") == col("component_id"), "left_anti"
            ),
            "copies",
        )
        drop_ids = (
            broadcast(duplicates.select("doc_id"))
            if duplicates.count() <= MAX_BROADCAST_COPIES
            else duplicates
        )
        return documents.join(
            drop_ids,
            documents[id_column].cast("long") == drop_ids["doc_id"],
            "left_anti",
        )

    unique_id_rows, ambiguous_id_rows = split_by_id(documents, id_column, ambiguous_ids)
    first_row = min_by("row", to_json("row")).alias("row")
    candidates = ambiguous_id_rows.select(
        col(id_column).cast("long").alias("doc_id"),
        simhash(text_column, shingle_words).alias("fingerprint"),
        struct("*").alias("row"),
    )
    candidates = (
        candidates.groupBy("doc_id", "fingerprint")
        .agg(first_row)
        .join(representatives, "fingerprint")
    )
    deduplicated = (
        candidates.filter("doc_id <=> component_id")
        .groupBy("root")
        .agg(first_row)
        .select("row.*")
    )
    return keep_representatives(unique_id_rows).union(deduplicated)


def _find_groups(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Return two materialized DataFrames: each row's ``doc_id``, ``fingerprint`` and unique ``number``, and each
    ``fingerprint``'s row ``count``, smallest id (``first_id``), ``root`` fingerprint and ``component_id``.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    rows = texts.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    rows = materialize(
        rows.withColumn("number", monotonically_increasing_id()), "fingerprints"
    )
    fingerprints = rows.groupBy("fingerprint").agg(
        count("*").alias("count"), F.min("doc_id").alias("first_id")
    )
    fingerprints = materialize(fingerprints, "distinct-fingerprints")

    roots = connected_components(
        find_hamming_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    with_roots = materialize(with_roots, "rooted-fingerprints")
    components = with_roots.groupBy("root").agg(
        count("*").alias("count"), F.min("first_id").alias("component_id")
    )
    fingerprint_groups = salted_join(
        with_roots,
        components.drop("count"),
        ["root"],
        spread_by=["fingerprint"],
        sizes=components,
    )
    return rows, materialize(fingerprint_groups, "fingerprint-classes")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, counts = _hash_shingles(texts, shingle_words)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
    bit_counts = [
        np.bincount(bin_offsets + byte_column, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte_column in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the count per text. Whitespace is normalised so each shingle is a byte slice."""
    words = split_words(pc.ascii_lower(texts))
    widths = words.ends - words.starts + 1
    offsets = lengths_to_offsets(widths)
    normalised = np.frombuffer(words.data, np.uint8)[
        concat_ranges(words.starts, widths)
    ]
    normalised[offsets[1:] - 1] = ord(" ")
    data = normalised.tobytes()

    shingle_sizes = np.minimum(words.counts, shingle_words)
    counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], counts)
    starts = offsets[first_words]
    ends = offsets[first_words + np.repeat(shingle_sizes, counts)] - 1
    hashes = np.empty(len(first_words), "<u8")
    for batch_start in range(0, len(first_words), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = [
            data[start:end]
            for start, end in zip(
                starts[batch_slice].tolist(), ends[batch_slice].tolist()
            )
        ]
        hashes[batch_slice] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)),
            np.uint64,
            len(shingles),
        )
    return hashes, counts
