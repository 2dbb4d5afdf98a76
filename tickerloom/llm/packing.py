"""Retrieval-based sequence packing: fill each training sequence with lexically similar documents."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from tickerloom.llm.bm25 import ShardIndex, compute_corpus_statistics, assign_topics
from tickerloom.llm.hot_keys import with_hot_key_salt
from tickerloom.llm.tasks import (
    ROW_BYTES,
    to_binary_array,
    select_id_and_text,
    map_batches,
    get_shuffle_partitions,
    apply_text_udf,
    iter_text_slices,
)
from tickerloom.llm.tokens import TextEncoder, worker_encoder
from tickerloom.llm.words import lengths_to_offsets, run_bounds, split_terms

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
_MAX_SHARDS_PER_TASK = 32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    Attributes:
        window: Number of tokens per sequence.
        separator: Token id appended to each document.
        shard_bytes: Approximate bytes of text per shard index.
    """

    window: int = 2048
    separator: int = 1
    shard_bytes: int = 8 << 20


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    packing: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences and return one ``PIECES_SCHEMA`` row per document piece.

    The corpus is ordered by a MinHash of each text's terms and split into equal-sized shards. A topic larger than a
    shard, such as a group of duplicates, is spread across several. Within a shard, the first document of a sequence is
    its seed, followed by its top-ranked unused BM25 neighbours. A document that overflows the sequence is split and
    its remainder seeds the next one, so only the last sequence of a shard is short. Sequence ids are unique but not
    consecutive. ``token_ids`` is encoded as little-endian uint32.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields only the separator,
    and a very long text spans as many sequences as needed. Score ties are broken by the smaller id. Empty input
    returns no rows. Other columns are ignored, regardless of their names.
    """
    sc = documents.sparkSession.sparkContext
    texts = select_id_and_text(documents, id_column, text_column)
    statistics = sc.broadcast(compute_corpus_statistics(texts))
    tokenizer = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    total_bytes = max(int(statistics.value.topic_offsets[-1]), 1)
    num_shards = math.ceil(total_bytes / packing.shard_bytes)
    num_partitions = min(
        num_shards,
        max(
            get_shuffle_partitions(documents),
            math.ceil(num_shards / _MAX_SHARDS_PER_TASK),
        ),
    )
    sharded_df = (
        with_hot_key_salt(texts)
        .withColumn(
            "shard",
            floor(
                _compute_corpus_position(statistics)
                / math.ceil(total_bytes / num_shards)
            ),
        )
        .drop("copy")
        .repartitionById(num_partitions, (col("shard") % num_partitions).cast("int"))
        .sortWithinPartitions("shard", "doc_id", "text")
    )
    pack_fn = partial(
        _pack_shards, statistics=statistics, tokenizer=tokenizer, packing=packing
    )
    return map_batches(sharded_df, pack_fn, PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = PackingConfig.window, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``token_ids`` padded to ``window`` and per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("tokens")
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = unhex(
        repeat(
            lit(padding_id.to_bytes(4, "little").hex()),
            (window - col("tokens")).cast("int"),
        )
    )
    return sequences.select(
        "sequence_id",
        concat(token_ids, padding).alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def compute_retrieval_order(
    index: ShardIndex, lengths: list[int], packing: PackingConfig
) -> list[int]:
    """Return the shard's document indices in the order they are packed into consecutive windows."""
    unused_mask = np.arange(index.size) > 0
    order, filled_tokens = [0], lengths[0]
    while len(order) < index.size:
        filled_tokens %= packing.window
        for neighbour in index.neighbours(order[-1], unused_mask):
            order.append(neighbour)
            starts_window = filled_tokens == 0
            filled_tokens = filled_tokens + lengths[neighbour]
            if starts_window or filled_tokens >= packing.window:
                break
    return order


def _compute_corpus_position(statistics: Broadcast) -> Column:
    """Hash each row to a byte offset within its topic's range of the ordered corpus."""

    def get_topic_range(texts: pa.Array) -> pa.Array:
        offsets = statistics.value.topic_offsets
        topics = assign_topics(split_terms(texts))
        return pa.StructArray.from_arrays(
            [offsets[topics], offsets[topics + 1] - offsets[topics]], ["first", "size"]
        )

    topic_range = apply_text_udf(get_topic_range, "first long, size long", "text")
    return topic_range["first"] + pmod(
        xxhash64("doc_id", "text", "copy"), greatest(topic_range["size"], lit(1))
    )


def _pack_shards(
    batches: Iterator[pa.RecordBatch],
    statistics: Broadcast,
    tokenizer: Broadcast,
    packing: PackingConfig,
) -> Iterator[tuple]:
    encoder = worker_encoder(tokenizer.value)
    slices = (
        batch[start:end]
        for batch in iter_text_slices(batches)
        for start, end in pairwise(run_bounds(np.asarray(batch["shard"])))
    )
    for shard_id, shard_slices in groupby(
        slices, lambda batch: batch["shard"][0].as_py()
    ):
        next_sequence_id = shard_id << 32
        for chunk in _chunk_shard(shard_slices, 2 * packing.shard_bytes):
            tokens = [
                ids
                for batch in chunk
                for ids in _tokenize_documents(
                    encoder, batch["text"], packing.separator
                )
            ]
            index = ShardIndex((batch["text"] for batch in chunk), statistics.value)
            order = compute_retrieval_order(
                index, [len(ids) for ids in tokens], packing
            )
            doc_ids = pa.concat_arrays([batch["doc_id"] for batch in chunk]).take(order)
            yield _split_into_pieces(
                doc_ids, [tokens[i] for i in order], packing.window, next_sequence_id
            )
            next_sequence_id += math.ceil(sum(map(len, tokens)) / packing.window)


def _chunk_shard(
    slices: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Yield a shard in chunks of about ``max_bytes``. There is only one unless very long texts make it oversized."""
    chunk, chunk_bytes = [], 0
    for batch in slices:
        chunk.append(batch)
        chunk_bytes += batch["text"].nbytes + ROW_BYTES * len(batch)
        if chunk_bytes >= max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _tokenize_documents(
    encoder: TextEncoder, texts: pa.Array, separator: int
) -> list[np.ndarray]:
    token_ids, bounds = encoder.encode(texts)
    with_separators = np.insert(token_ids, bounds[1:], separator)
    return [
        with_separators[start:end]
        for start, end in pairwise((bounds + np.arange(len(bounds))).tolist())
    ]


def _split_into_pieces(
    doc_ids: pa.Array, tokens: list[np.ndarray], window: int, first_sequence_id: int
) -> tuple:
    doc_bounds = lengths_to_offsets([len(doc_tokens) for doc_tokens in tokens])
    piece_bounds = np.union1d(doc_bounds, np.arange(0, doc_bounds[-1], window))
    starts = piece_bounds[:-1]
    doc_indices = np.searchsorted(doc_bounds, starts, side="right") - 1
    return (
        doc_ids.take(doc_indices),
        starts - doc_bounds[doc_indices],
        np.diff(piece_bounds),
        np.diff(doc_bounds)[doc_indices],
        first_sequence_id + starts // window,
        starts % window,
        to_binary_array(np.concatenate(tokens, dtype="<u4"), piece_bounds),
    )
