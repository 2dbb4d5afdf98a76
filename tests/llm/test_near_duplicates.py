"""Test SimHash grouping, the Hamming join and connected components against brute-force references."""

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    create_documents_df,
    build_edge_case_rows,
    generate_text,
    words_of,
)
from tests.market import create_df, collect_sorted_rows
from tickerloom.llm import hamming, hot_keys
from tickerloom.llm.components import connected_components
from tickerloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    return components


def generate_near_duplicates(count: int) -> list[str]:
    """Generate texts that each differ from the previous one by a single word."""
    rng = random.Random(1)
    words = generate_text(400, seed=5).split()
    texts = []
    for i in range(count):
        words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("rows_per_salt", [hot_keys.ROWS_PER_SALT, 2])
def test_groups_match_all_pairs_comparison(spark, monkeypatch, rows_per_salt):
    monkeypatch.setattr(hot_keys, "ROWS_PER_SALT", rows_per_salt)
    rows = [*build_edge_case_rows(), *enumerate(generate_near_duplicates(80), 100)]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
    ]
    groups = reference_components(range(len(rows)), edges)
    group_ids = [
        min((rows[j][0] for j in groups[i] if rows[j][0] is not None), default=None)
        for i in range(len(rows))
    ]
    assert any(
        (fingerprints[i] ^ fingerprints[j]).bit_count() > 2
        for i in groups
        for j in groups[i]
    )

    actual = collect_sorted_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows))
    )
    expected = [
        (doc_id, fingerprint, group_id)
        for (doc_id, _), fingerprint, group_id in zip(rows, fingerprints, group_ids)
    ]
    assert sorted(
        ((i, value & UINT64_MASK, group_id) for i, value, group_id in actual), key=str
    ) == sorted(expected, key=str)


@pytest.mark.parametrize("most_keys", [hot_keys.MAX_HOT_KEYS, 1])
def test_keeps_one_row_per_group_with_duplicate_and_null_ids(
    spark, monkeypatch, most_keys
):
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", most_keys)
    a, b, c, d = (generate_text(50, seed) for seed in range(4))
    rows = [
        (7, a),
        (3, a.upper()),
        (3, a.upper()),
        (None, a),
        (3, b),
        (None, c),
        (None, c),
        (9, d),
        (7, d),
        (1, None),
    ]
    documents_df = create_documents_df(spark, [*rows, (2, "")])
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, c),
        (1, None),
        (3, a.upper()),
        (3, b),
        (7, d),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "distance, parts, bucket_rows",
    [(2, 3, 150), (2, 2, 4096), (4, 5, 4096), (0, 1, 4096)],
)
def test_hamming_join_finds_all_pairs_in_dense_cluster(
    spark, monkeypatch, distance, parts, bucket_rows
):
    monkeypatch.setattr(hamming, "choose_part_count", lambda *_: parts)
    rng = random.Random(2)
    cluster = {
        -7 ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(0, 4)))
        for _ in range(900)
    }
    fingerprints = sorted(
        cluster | {rng.getrandbits(64) - 2**63 for _ in range(200)} | {0, -(2**63)}
    )
    edges_df = hamming.find_hamming_edges(
        create_df(spark, "fingerprint long", zip(fingerprints)), distance, bucket_rows
    )
    expected = {
        (b, a)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= distance
    }
    assert set(collect_sorted_rows(edges_df)) == expected


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(3).exponential(size=(3, 4, 50)).cumsum(axis=1)
    thresholds = hamming.allocate_thresholds(costs)
    valid_allocations = [
        units for units in product(range(4), repeat=3) if sum(units) == 3
    ]
    for query in range(50):
        assert tuple(thresholds[:, query] + 1) == min(
            valid_allocations, key=lambda units: costs[range(3), units, query].sum()
        )
    assert thresholds.min() == -1


def test_correlated_bits_are_grouped_in_same_part():
    rng = np.random.default_rng(4)
    bits = rng.integers(2, size=(4000, 64))
    bits[:, ::4] = bits[:, :1] ^ (rng.random((4000, 16)) < 0.1)
    parts = hamming.group_correlated_bits(bits.T @ bits / 4000, 3)
    assert sorted(sum(parts, [])) == list(range(64)) and set(range(0, 64, 4)) <= set(
        parts[0]
    )


def test_large_tables_use_fewer_parts():
    assert [
        hamming.choose_part_count(row_count, 2) for row_count in (10**5, 10**10)
    ] == [3, 2]


def test_connected_components_handles_long_paths_and_stars_across_tasks(spark):
    rng = random.Random(5)
    path = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(path, path[1:]),
        *((n, n + 1) for n in range(40)),
        *((500, n) for n in range(400, 460)),
    ]
    edges_df = create_df(
        spark,
        "node long, neighbour long",
        [(max(edge), min(edge)) for edge in edges * 2],
    )
    components = reference_components({node for edge in edges for node in edge}, edges)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(connected_components(edges_df, links_per_task=200))
        == expected
    )
