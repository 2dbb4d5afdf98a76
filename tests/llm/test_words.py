"""Test the vectorized array helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, create_labels_df, words_of
from tests.market import collect_sorted_rows
from tickerloom.llm.tasks import (
    SLICE_BYTES,
    aggregate_text_counts,
    sample_labelled_documents,
    slice_bounds,
)
from tickerloom.llm.words import split_terms, split_words

TEXTS = st.lists(
    st.none()
    | st.text("ab\0é日 \n\v\x1c", max_size=90)
    | st.text("a", min_size=60, max_size=70)
)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_splits_on_ascii_whitespace_without_hash_collisions(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    decoded_words = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert decoded_words == [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(decoded_words))
        == len(set(words.hashes))
        == len(set(zip(decoded_words, words.hashes)))
    )


def test_shingles_respect_text_boundaries_and_word_order():
    start_indices, hashes = split_words(pa.array(["a b a b", "a", "b a"])).shingles(2)
    assert start_indices.tolist() == [0, 1, 2, 5]
    assert hashes[0] == hashes[2] != hashes[1] == hashes[3]


def test_split_terms_ignores_unicode_case_and_punctuation():
    left_hashes, right_hashes = (
        split_terms(pa.array([text])).hashes
        for text in ("“Straße”—ÉTÉ, x2!", "STRASSE été X2")
    )
    assert left_hashes.tolist() == right_hashes.tolist() and len(left_hashes) == 3


def test_slices_cover_all_rows_and_are_bounded():
    texts = pa.array(
        ["x" * (SLICE_BYTES // 3)] * 7 + ["y" * 3 * SLICE_BYTES] + [None] * 20_000
    )
    bounds = list(slice_bounds(texts))
    assert [row for start, end in bounds for row in range(start, end)] == list(
        range(len(texts))
    )
    assert (
        bounds[:2] == [(0, 3), (3, 6)]
        and max(end - start for start, end in bounds) < 10_000
    )


def test_text_counts_are_summed_across_partitions(spark):
    def update_counts(counts, texts):
        np.add.at(counts, 1000 * texts.cast(pa.int64()).to_numpy(), 1)

    total_counts = aggregate_text_counts(
        spark.range(90, numPartitions=3).selectExpr("string(id % 9) AS text"),
        update_counts,
        8001,
    )
    assert total_counts[::1000].tolist() == [10] * 9 and total_counts.sum() == 90


def test_sampling_respects_limit_and_handles_conflicting_and_null_labels(spark):
    documents_df = create_documents_df(spark, [*enumerate("abcde"), (None, "f")])
    labels_df = create_labels_df(
        spark, "toxic", [(0, 0), (0, 1), (1, None), (2, 0), (3, 0), (None, 1)]
    )
    sample_df = sample_labelled_documents(
        documents_df, labels_df, "toxic", 9, "doc_id", "text"
    )
    assert collect_sorted_rows(sample_df) == [(0, "a", 1), (2, "c", 0), (3, "d", 0)]
    assert (
        sample_labelled_documents(
            documents_df, labels_df, "toxic", 2, "doc_id", "text"
        ).count()
        == 2
    )
