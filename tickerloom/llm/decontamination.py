"""Benchmark decontamination: find short test items in long documents using MinHash containment search.

A small benchmark is broadcast as an index to avoid shuffling the corpus. For a large benchmark, the sketches stay on
the executors and are joined. Both strategies use the voting scheme in ``containment`` and verify each candidate exactly.
"""

from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    inline,
    octet_length,
    size,
    struct,
    xxhash64,
)

from tickerloom.llm.containment import (
    NUM_HASH_FUNCTIONS,
    LEAKS_SCHEMA,
    ContainmentConfig,
    ItemIndex,
)
from tickerloom.llm.hot_keys import salted_join
from tickerloom.llm.prefilter import bloom_prefilter
from tickerloom.llm.sketch_join import text_digest, find_leaks_by_digest
from tickerloom.llm.tasks import select_id_and_text, apply_text_udf
from tickerloom.runtime import materialize

# Caps the broadcast of contaminated text digests at a few dozen megabytes.
MAX_BROADCAST_DIGESTS = 500_000
# Size of an item's sketch, excluding its text.
_SKETCH_BYTES = 8 * NUM_HASH_FUNCTIONS


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and ``containment`` for every leak.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are case-insensitive alphanumeric runs, or single
    characters in scripts written without spaces. Null and empty texts never match, and long texts are not truncated.
    The threshold is inclusive. Benchmark items are deduplicated, duplicate documents are each reported, and null IDs
    are preserved. Empty input produces no rows. Other columns are ignored, regardless of name.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    items = _deduplicate_items(benchmark)
    if _is_broadcastable(items, containment):
        matches = texts.select(
            "doc_id", inline(_find_leaks_by_broadcast(col("text"), items, containment))
        )
    else:
        leaks = find_leaks_by_digest(texts, items, containment)
        candidate_docs = bloom_prefilter(
            texts.select("doc_id", text_digest("text").alias("digest")), leaks, "digest"
        )
        matches = salted_join(
            materialize(candidate_docs, "contaminated"), leaks, ["digest"], ["doc_id"]
        ).drop("digest")
    return matches.withColumn(
        "containment", col("shared_shingles") / col("item_shingles")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``documents`` for which ``find_leaks`` reports no leaks, preserving all columns.

    The rows are shuffled only if a large benchmark has leaked into more than ``MAX_BROADCAST_DIGESTS`` distinct texts.
    """
    text = col(text_column).cast("string")
    items = _deduplicate_items(benchmark)
    if _is_broadcastable(items, containment):
        return documents.filter(
            size(_find_leaks_by_broadcast(text, items, containment)) == 0
        )
    leaks = find_leaks_by_digest(
        documents.select(text.alias("text")), items, containment
    )
    contaminated = leaks.selectExpr("digest", "true AS is_contaminated").distinct()
    keyed_docs = documents.select(
        struct("*").alias("row"), text_digest(text).alias("digest")
    )
    if contaminated.count() <= MAX_BROADCAST_DIGESTS:
        return keyed_docs.join(broadcast(contaminated), "digest", "left_anti").select(
            "row.*"
        )
    salted_docs = keyed_docs.withColumn("draw", xxhash64(col("row").cast("string")))
    flagged_docs = salted_join(salted_docs, contaminated, ["digest"], ["draw"], "left")
    return flagged_docs.filter("is_contaminated IS NULL").select("row.*")


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select(col("item_id").cast("long"), col("text").cast("string"))
    return items.dropna(subset="text").distinct()


def _is_broadcastable(items: DataFrame, containment: ContainmentConfig) -> bool:
    return (
        items.agg(F.sum(octet_length("text") + _SKETCH_BYTES)).first()[0] or 0
    ) <= containment.block_bytes


def _find_leaks_by_broadcast(
    text: Column, items: DataFrame, containment: ContainmentConfig
) -> Column:
    """Return a ``LEAKS_SCHEMA`` column of the leaks in ``text``. ``items`` must be small enough to broadcast."""
    index = items.sparkSession.sparkContext.broadcast(
        ItemIndex(items.toArrow(), containment)
    )
    return apply_text_udf(partial(_search_index, index), LEAKS_SCHEMA, text)


def _search_index(index: Broadcast, texts: pa.Array) -> pa.Array:
    return index.value.search(texts)
