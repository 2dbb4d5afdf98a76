"""Test exact-result queries against brute force on a full sample corpus, including low-quality and duplicate texts."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from tests.llm.test_near_duplicates import reference_components, reference_fingerprint
from tests.llm.test_pii import reference_base_spans
from tests.llm.test_quality import plain_counts
from tests.market import collect_sorted_rows
from tickerloom.llm import queries
from tickerloom.llm.quality_rules import COUNT_NAMES


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def texts(folder) -> list[str]:
    """Return the document texts as a list indexed by ``doc_id``."""
    documents = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    assert documents["doc_id"].to_pylist() == list(range(len(documents)))
    return documents["text"].to_pylist()


def test_base_spans_match_reference_regexes(spark, folder, texts):
    serialized_spans = (
        ",".join("{}:{}:{}".format(*span) for span in reference_base_spans(text))
        for text in texts
    )
    digests = [hashlib.sha256(spans.encode()).hexdigest() for spans in serialized_spans]
    assert collect_sorted_rows(
        queries.personal_data(spark, folder), "doc_id", "base_sha256"
    ) == list(enumerate(digests))


def test_simhash_groups_match_all_pairs_comparison(spark, folder, texts):
    fingerprints = np.array([reference_fingerprint(text) for text in texts], np.uint64)
    adjacency = (
        np.flatnonzero(
            np.bitwise_count(fingerprints[:i] ^ fingerprints[i]) <= 2
        ).tolist()
        for i in range(len(texts))
    )
    groups = reference_components(
        range(len(texts)),
        ((i, j) for i, neighbours in enumerate(adjacency) for j in neighbours),
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id in range(len(texts))
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, folder)) == expected


def test_text_statistics_match_reference(spark, folder, texts):
    expected = [(doc_id, *plain_counts(text)) for doc_id, text in enumerate(texts)]
    assert (
        collect_sorted_rows(
            queries.quality_verdicts(spark, folder), "doc_id", *COUNT_NAMES
        )
        == expected
    )


def test_packed_pieces_contain_each_token_exactly_once(spark, folder, texts):
    encodings = Tokenizer.from_file(queries.resolve_tokenizer_path()).encode_batch(
        texts, add_special_tokens=False
    )
    token_ids = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    packed_counts = Counter()
    pieces = collect_sorted_rows(
        queries.packed_pieces(spark, folder), "doc_id", "start", "length", "ids_crc32"
    )
    for doc_id, start, length, checksum in pieces:
        assert (start, checksum) == (
            packed_counts[doc_id],
            zlib.crc32(token_ids[doc_id][start : start + length]),
        )
        packed_counts[doc_id] += length
    assert packed_counts == dict(enumerate(map(len, token_ids)))
