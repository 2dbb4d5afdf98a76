"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison. All texts are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    create_documents_df,
    build_edge_case_rows,
    generate_text,
    words_of,
)
from tests.market import create_df, collect_sorted_rows
from tickerloom.llm import hot_keys, prefilter, queries
from tickerloom.llm.jaccard import join, similar_groups, verification


def build_shingle_set(text: str | None, size: int) -> set[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


def reference_groups(
    rows: list[tuple], shingle_size: int, threshold_percent: int
) -> Counter:
    shingle_sets = [build_shingle_set(text, shingle_size) for _, text in rows]
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]

    def get_min_doc_id(group: int) -> int | None:
        return min(
            (
                row[0]
                for row, row_group in zip(rows, groups)
                if row_group == group and row[0] is not None
            ),
            default=None,
        )

    return Counter(
        (row[0], len(shingles), get_min_doc_id(group))
        for row, shingles, group in zip(rows, shingle_sets, groups)
    )


def run_similar_groups(
    spark, rows: list[tuple], shingle_size: int, threshold_percent: int, **options
) -> Counter:
    return Counter(
        map(
            tuple,
            similar_groups(
                create_documents_df(spark, rows),
                shingle_size,
                threshold_percent,
                **options,
            ).collect(),
        )
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.randrange(30)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def generate_edit_chains(seed: int) -> list[tuple]:
    """Generate clusters in which each text is an edit of an earlier one, so many groups are connected by a single edge."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(40):
        length = rng.choice([4, 9, 12, 20, 35, 60, 100, 170, 400])
        members = [generate_text(length, seed=1000 * seed + cluster_id)]
        for _ in range(11):
            members.append(
                apply_random_edits(
                    rng.choice(members), rng.randint(1, 1 + length // 20), rng
                )
            )
        texts += members
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "size, percent, block_bytes",
    [(3, 90, join.BLOCK_BYTES), (3, 90, 2000), (5, 60, 4000)],
)
def test_groups_match_brute_force(spark, size, percent, block_bytes):
    rows = generate_edit_chains(seed=block_bytes)
    expected = reference_groups(rows, size, percent)
    assert 40 < len({component for _, _, component in expected}) < 400
    assert (
        run_similar_groups(spark, rows, size, percent, block_bytes=block_bytes)
        == expected
    )


def test_links_pairs_at_threshold_but_not_below_for_all_set_sizes(spark):
    rows = []
    for overlap in range(9, 220):
        for num_unshared in (overlap // 9, overlap // 9 + 1):
            words = [
                f"w{overlap}_{num_unshared}_{i}" for i in range(overlap + num_unshared)
            ]
            offset = num_unshared * (overlap % 3) // 2
            rows += [
                (len(rows), " ".join(words[: overlap + offset])),
                (len(rows) + 1, " ".join(words[offset:])),
            ]
    components = {
        doc_id: component
        for doc_id, _, component in run_similar_groups(spark, rows, 1, 90)
    }
    assert components == {doc_id: doc_id - (doc_id % 4 == 1) for doc_id, _ in rows}


def test_handles_edge_case_rows_when_duplicates_and_candidates_exceed_broadcast_limits(
    spark, monkeypatch
):
    monkeypatch.setattr(join, "MAX_BROADCAST_COPIES", 0)
    monkeypatch.setattr(prefilter, "MAX_CELLS", 1)
    rows = build_edge_case_rows()
    longest_text = max((text or "" for _, text in rows), key=len)
    rows += [
        (20, longest_text + " more"),
        (21, "two words"),
        (22, "école naïve"),
        (23, "ÉCOLE naïve"),
        (None, "ha ha ha"),
    ]
    assert run_similar_groups(spark, rows, 3, 90) == reference_groups(rows, 3, 90)


def test_empty_input_returns_no_rows(spark):
    assert not run_similar_groups(spark, [], 3, 90)


def test_large_near_duplicate_group_is_verified_in_small_tiles_not_pairwise(
    spark, monkeypatch
):
    monkeypatch.setattr(hot_keys, "ROWS_PER_SALT", 50)
    tile_sizes = []
    original_leaders = verification._leaders

    def leaders_spy(assignments_df, *args):
        tile_sizes.extend(
            count
            for (count,) in collect_sorted_rows(
                assignments_df.groupBy("pivot", "block", "stray_block").count(), "count"
            )
        )
        return original_leaders(assignments_df, *args)

    monkeypatch.setattr(verification, "_leaders", leaders_spy)
    base_words = generate_text(120, seed=5).split()
    rows = [
        (n, " ".join([*base_words[: n % 120], f"own{n}", *base_words[n % 120 + 1 :]]))
        for n in range(1, 600)
    ]
    rows += [(0, " ".join(base_words))] * 200
    assert {
        component
        for _, _, component in run_similar_groups(
            spark, rows, 3, 90, block_bytes=40_000
        )
    } == {0}
    assert max(tile_sizes) < 60 and sum(tile_sizes) < 2 * 600


def test_probe_allocation_avoids_longest_posting_lists(spark):
    # With three segments and a budget of two, three of the six probe steps must be selected.
    hits = [
        (0, 10, False, 900, 0),
        (1, 11, False, 2, 3),
        (2, 12, False, 3, 0),
        (2, 13, True, 50, 1),
    ]
    schema = "node long, band int, spare int, segment int, signature long, shortened boolean, wholes long, shorts long"
    probes_df = join.allocate_probes(
        create_df(spark, schema, [(7, 0, 3, *hit) for hit in hits])
    )
    assert collect_sorted_rows(probes_df.filter("probed"), "signature", "depth") == [
        (11, 1),
        (11, 2),
        (12, 1),
    ]


def test_query_matches_reference_sql(spark, data_root):
    sf_dir = data_root / "sf0.01"
    assert_matches_sql(
        queries.jaccard_groups(spark, str(sf_dir)), sf_dir, queries.JACCARD_GROUPS_SQL
    )
