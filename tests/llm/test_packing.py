"""Test that sequence packing round-trips token IDs exactly and that retrieval matches a reference BM25."""

import math
import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, build_edge_case_rows, generate_text
from tests.market import collect_sorted_rows
from tickerloom.llm import bm25, hot_keys, tokens
from tickerloom.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_documents,
    compute_retrieval_order,
)
from tickerloom.llm.queries import resolve_tokenizer_path

TEXT_FRAGMENTS = st.sampled_from(
    ["<|endoftext|>", "it's", "A", "b", "İ", "́", "7", " ", "\n", " ", *".,'|<"]
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path())


@pytest.fixture(scope="module")
def encoder() -> tokens.TextEncoder:
    return tokens.TextEncoder(Path(resolve_tokenizer_path()).read_text())


def encode_texts(encoder: tokens.TextEncoder, texts: list) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [chunk.tolist() for chunk in np.split(token_ids, offsets[1:-1])]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.lists(TEXT_FRAGMENTS).map("".join), min_size=1))
def test_cached_encoding_matches_tokenizer(encoder, tokenizer, texts):
    assert encode_texts(encoder, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_matches_each_tokenizer_when_cache_is_full(monkeypatch, name):
    monkeypatch.setattr(tokens, "_SLOTS", 16)
    monkeypatch.setattr(tokens, "_POOL_TOKENS", 50)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    small_cache_encoder = tokens.TextEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    for text in (generate_text(size, seed=1) for size in (10, 300, 20, 20)):
        assert encode_texts(small_cache_encoder, [text, None]) == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids,
            [],
        ]


def test_packs_each_token_once_and_fills_sequences(spark, tokenizer):
    rows = [
        *build_edge_case_rows(),
        *((i, generate_text(i, i)) for i in range(100, 200)),
    ]
    pieces = pack_documents(
        create_documents_df(spark, rows),
        resolve_tokenizer_path(),
        PackingConfig(shard_bytes=500_000),
    ).collect()

    expected_ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }
    coverage = {
        doc_id: np.zeros(len(token_ids)) for doc_id, token_ids in expected_ids.items()
    }
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        token_slice = slice(piece.start, piece.start + piece.length)
        assert (
            np.frombuffer(piece.token_ids, "<u4").tolist()
            == expected_ids[piece.doc_id][token_slice]
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(expected_ids[piece.doc_id]),
            sequence_lengths[piece.sequence_id],
        )
        coverage[piece.doc_id][token_slice] += 1
        sequence_lengths[piece.sequence_id] += piece.length
    assert all(
        (coverage[doc_id] == count).all()
        for doc_id, count in Counter(doc_id for doc_id, _ in rows).items()
    )
    assert (
        max(sequence_lengths.values()) == 2048
        and sum(size < 2048 for size in sequence_lengths.values()) <= 3
    )


def test_sequences_are_grouped_by_topic_regardless_of_partitioning(spark):
    topics = ["ka lo mi", "ru se ta", "vo ne di", "pu ge fa"]
    documents_df = create_documents_df(
        spark, [(i, generate_text(20, i, topics[i % 4])) for i in range(200)]
    )
    pieces_df = pack_documents(
        documents_df, resolve_tokenizer_path(), PackingConfig(window=256)
    )
    assert collect_sorted_rows(pieces_df) == collect_sorted_rows(
        pack_documents(
            documents_df.repartition(3),
            resolve_tokenizer_path(),
            PackingConfig(window=256),
        )
    )

    sequences = assemble_sequences(pieces_df, window=256).collect()
    assert (
        sum(len({doc_id % 4 for doc_id in row.doc_ids}) > 1 for row in sequences)
        <= 3
        < len(sequences) / 10
    )
    assert {len(row.token_ids) for row in sequences} == {4 * 256}


@pytest.mark.parametrize("ids", [range(600), [None] * 600])
def test_duplicate_texts_are_packed_in_bounded_batches(spark, ids):
    documents_df = create_documents_df(
        spark, [(doc_id, generate_text(600, seed=1)) for doc_id in ids]
    )
    pieces_df = pack_documents(
        documents_df, resolve_tokenizer_path(), PackingConfig(shard_bytes=500_000)
    )
    sequence_lengths = Counter()
    for sequence_id, length in collect_sorted_rows(pieces_df, "sequence_id", "length"):
        sequence_lengths[sequence_id] += length
    assert (
        sequence_lengths.total() == 600 * pieces_df.first().doc_tokens
        and max(sequence_lengths.values()) == 2048
    )
    assert 3 <= sum(size < 2048 for size in sequence_lengths.values()) <= 6


@pytest.mark.parametrize("hot_id", [7, None])
def test_duplicate_rows_are_distributed_across_shards(spark, monkeypatch, hot_id):
    monkeypatch.setattr(hot_keys, "ROWS_PER_SALT", 50)
    rows = [(hot_id, generate_text(100, seed=1))] * 600 + [
        (i, generate_text(20, i)) for i in range(100, 120)
    ]
    pieces_df = pack_documents(
        create_documents_df(spark, rows),
        resolve_tokenizer_path(),
        PackingConfig(shard_bytes=80_000),
    )
    first_pieces = collect_sorted_rows(
        pieces_df.filter("start = 0"), "doc_id", "sequence_id"
    )
    assert Counter(doc_id for doc_id, _ in first_pieces) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert (
        max(Counter(sequence_id >> 32 for _, sequence_id in first_pieces).values())
        < len(rows) / 4
    )


def reference_bm25(texts: list[str]) -> list[list[float]]:
    """Return BM25 scores indexed as ``[seed][document]``, using the seed's distinct terms as the query."""
    term_counts = [Counter(text.split()) for text in texts]
    doc_frequencies = Counter(term for counts in term_counts for term in counts)
    avg_length = sum(map(Counter.total, term_counts)) / len(term_counts)

    def score_term(term: str, counts: Counter) -> float:
        length_norm = bm25.K1 * (1 - bm25.B + bm25.B * counts.total() / avg_length)
        idf = math.log1p(
            (len(term_counts) - doc_frequencies[term] + 0.5)
            / (doc_frequencies[term] + 0.5)
        )
        return idf * counts[term] * (bm25.K1 + 1) / (counts[term] + length_norm)

    return [
        [
            sum(score_term(term, counts) for term in seed if term in counts)
            for counts in term_counts
        ]
        for seed in term_counts
    ]


def test_shard_scores_match_bm25_with_corpus_wide_statistics(spark):
    texts = [generate_text(10 + i, i, "ka lo mi") for i in range(40)]
    index = bm25.ShardIndex(
        [pa.array(texts[:10])],
        bm25.compute_corpus_statistics(create_documents_df(spark, enumerate(texts))),
    )
    assert index.scores(0)[1:] == pytest.approx(reference_bm25(texts)[0][1:10])


def test_retrieval_order_matches_greedy_search_with_ties_broken_by_index(spark):
    texts = [generate_text(100 + i % 70, i % 70, "ka lo mi ru") for i in range(100)]
    index = bm25.ShardIndex(
        [pa.array(texts)],
        bm25.compute_corpus_statistics(create_documents_df(spark, enumerate(texts))),
    )
    scores = reference_bm25(texts)
    expected_order = [0]
    seed = 0
    while remaining := [i for i in range(100) if i not in expected_order]:
        expected_order.append(max(remaining, key=scores[seed].__getitem__))
        # Each text has 101 tokens. The text that crosses into a new window becomes that window's seed.
        seed = expected_order[-1] if 101 * len(expected_order) % 400 <= 101 else seed
    assert (
        compute_retrieval_order(index, [101] * 100, PackingConfig(window=400))
        == expected_order
    )
