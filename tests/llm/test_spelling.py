"""Test spelling variants against brute-force edit enumeration. All words and misspellings are synthetic."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import create_documents_df, with_conflicting_columns
from tests.market import create_df, collect_sorted_rows
from tickerloom.llm import hot_keys, spelling


def reference_variant_groups(
    occurrences: list[str], min_length: int, min_count: int
) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = ["", *set("".join(counts))]
    neighbours = {}
    corrections = {}
    for word, n in counts.items():
        positions = range(len(word) + 1)
        edits = {
            word[:i] + char + word[i + num_deleted :]
            for i in positions
            for char in alphabet
            for num_deleted in (0, 1)
        }
        neighbours[word] = sorted(
            edits & counts.keys() - {word},
            key=lambda candidate: (-counts[candidate], candidate),
        )
        corrections[word] = (
            neighbours[word][0]
            if neighbours[word] and counts[neighbours[word][0]] >= 2 * n
            else None
        )

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return sorted(
        (
            word,
            correction,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(correction),
        )
        for word, correction in corrections.items()
    )


def run_group_variants(spark, occurrences, **options) -> list[tuple]:
    words_df = with_conflicting_columns(
        create_df(spark, "word string", [(word,) for word in occurrences])
    )
    return collect_sorted_rows(spelling.group_variants(words_df, **options))


@pytest.mark.parametrize(
    "min_length, min_count, block_words", [(5, 3, spelling.BLOCK_WORDS), (1, 1, 2)]
)
def test_variants_match_brute_force_edit_enumeration(
    spark, monkeypatch, min_length, min_count, block_words
):
    monkeypatch.setattr(hot_keys, "ROWS_PER_SALT", 10)
    rng, occurrences = random.Random(block_words), []
    for _ in range(2500):
        word = "".join(rng.choices("aaaabbÿ～\U0001d4b3", k=rng.randint(1, 10)))
        occurrences += [word] * rng.choice([1, 2, 3, 3, 6, 12, 40])
    expected = reference_variant_groups(occurrences, min_length, min_count)
    assert any(
        correction and correction != root for _, correction, root, *_ in expected
    )
    assert (
        run_group_variants(
            spark,
            occurrences,
            min_length=min_length,
            min_count=min_count,
            block_words=block_words,
        )
        == expected
    )


def test_resolves_long_chain_to_root_and_breaks_ties_lexicographically(spark):
    chain = [word for step in range(11) for word in ["a" * (5 + step)] * 3 * 2**step]
    results_by_word = {
        row[0]: row[1:]
        for row in run_group_variants(
            spark, chain + ["house"] * 3 + ["mouse", "louse"] * 6 + [None, ""] * 3
        )
    }
    assert results_by_word["aaaaa"] == ("aaaaaa", "a" * 15, 3, 1, 6)
    assert (results_by_word["house"], results_by_word["mouse"]) == (
        ("louse", "louse", 3, 2, 6),
        (None, "mouse", 6, 2, None),
    )
    assert len(results_by_word) == 14


def test_blocking_avoids_all_pairs_when_words_differ_in_one_segment(spark):
    word_counts = [(f"{i:04}" + "x" * 12, 3) for i in range(3000)]
    tiles_df = spelling._build_tiles(
        spelling._build_candidate_groups(
            create_df(spark, "word string, n long", word_counts), 50
        ),
        50,
    )
    assert tiles_df.selectExpr("max(size(members))").first()[0] <= 50
    assert tiles_df.selectExpr("sum(size(members) * size(members))").first()[
        0
    ] < 100 * len(word_counts)


def test_handles_edge_case_rows_without_truncating_long_texts(spark):
    long_word = "x" * 100_000
    texts = [
        None,
        "",
        " \t",
        "École ÉCOLE école",
        "Écoles,naïve1naïve_NAïVE",
        f"{long_word}y{long_word} " * 3,
        f"{long_word}{long_word}",
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[3]), *[(6, texts[6])] * 5]
    assert collect_sorted_rows(
        spelling.find_spelling_variants(create_documents_df(spark, rows))
    ) == [
        ("naïve", None, "naïve", 3, 0, None),
        (long_word + long_word, None, long_word + long_word, 6, 1, None),
        (
            f"{long_word}y{long_word}",
            long_word + long_word,
            long_word + long_word,
            3,
            1,
            6,
        ),
        ("École", None, "École", 6, 1, None),
        ("école", "École", "École", 3, 1, 6),
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_group_variants(spark, []) == []
