"""Tests for collocation mining against an in-memory reference that counts every phrase. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tests.comparison import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.market import create_df, collect_sorted_rows
from tickerloom.llm import collocations, hot_keys, queries, stripes


def reference_collocations(
    rows, longest=4, min_count=30, subsumed_percent=80, top=2000
) -> list[tuple]:
    counts_by_lang, result = defaultdict(Counter), []
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            counts_by_lang["und" if lang is None else lang].update(
                get_subphrases(words, longest)
            )
    for lang, counts in counts_by_lang.items():
        candidates = {
            phrase: freq
            for phrase, freq in counts.items()
            if len(phrase) > 1 and freq >= min_count
        }
        subsumed = {
            subphrase
            for phrase, freq in candidates.items()
            for subphrase in get_subphrases(phrase, len(phrase) - 1)
            if 100 * freq >= subsumed_percent * counts[subphrase]
        }
        total_words, scored = (
            sum(count for phrase, count in counts.items() if len(phrase) == 1),
            [],
        )
        for phrase in candidates.keys() - subsumed:
            freq, splits = counts[phrase], [
                (counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
            ]
            weakest_split = min(
                splits, key=lambda split: 2_000_000 * freq // sum(split)
            )
            scored.append(
                (
                    " ".join(phrase),
                    freq,
                    *weakest_split,
                    total_words,
                    2_000_000 * freq // sum(weakest_split),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return sorted(result)


def get_subphrases(words: tuple, longest: int) -> list[tuple]:
    return [
        words[start : start + size]
        for size in range(1, longest + 1)
        for start in range(len(words) - size + 1)
    ]


def run_mine_collocations(spark, rows, **options) -> list[tuple]:
    documents_df = with_conflicting_columns(
        create_df(spark, "lang string, text string", rows)
    ).repartition(3)
    return collect_sorted_rows(collocations.mine_collocations(documents_df, **options))


def generate_corpus_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    terms = [
        "the",
        "The",
        "of",
        "É",
        "é",
        "\U0001d4b3",
        "～",
        "new york",
        "new york city",
        "as soon as possible",
    ]
    terms += [f"w{i}" for i in range(40)]
    weights = [1 / rank for rank in range(1, len(terms) + 1)]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", "?!"]
    texts = (
        "".join(
            term + rng.choice(separators) for term in rng.choices(terms, weights, k=80)
        )
        for _ in range(300)
    )
    return [
        (rng.choice(["en", "en", "", "und", None, "two words"]), text.rstrip())
        for text in texts
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"min_count": 5},
        {"min_count": 1, "longest": 3, "top": 40, "subsumed_percent": 50},
    ],
)
def test_collocations_match_reference(spark, options):
    rows = generate_corpus_rows(seed=1)
    assert (
        run_mine_collocations(spark, rows, **options)
        == reference_collocations(rows, **options)
        != []
    )


def test_saturated_filter_sharded_stripes_and_small_batches_do_not_affect_results(
    spark, monkeypatch
):
    monkeypatch.setattr(stripes, "MAX_FILTER_CELLS", 2)
    monkeypatch.setattr(stripes, "OCCURRENCES_PER_SHARD", 40)
    monkeypatch.setattr(stripes, "MAX_SHARDED_PREFIXES", 25)
    monkeypatch.setattr(stripes, "WORDS_PER_BUCKET", 1000)
    monkeypatch.setattr(hot_keys, "ROWS_PER_SALT", 20)
    session = spark.newSession()
    rows = generate_corpus_rows(seed=2)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    assert run_mine_collocations(session, rows, min_count=5) == reference_collocations(
        rows, min_count=5
    )

    texts_df = create_df(
        session, "lang string, text string", [("en", text) for _, text in rows]
    )
    assert (
        stripes.compute_frequent_stripes(texts_df, 2, 5)
        .filter("prefix = 'the'")
        .count()
        > 10
    )


def test_stripe_contains_extension_counts_total_and_max(spark):
    texts_df = create_df(
        spark, "lang string, text string", [("en", "a b. a b, a b a c a c a d a")]
    )
    stripe = (
        stripes.compute_frequent_stripes(texts_df, longest=2, min_count=2)
        .filter("prefix = 'a'")
        .first()
    )
    assert (stripe.next, stripe.total, stripe.most) == ({"b": 3, "c": 2}, 7, 3)


def test_subsumption_requires_a_candidate_with_at_least_80_percent_of_occurrences(
    spark,
):
    rows = (
        [("a", "x y z")] * 40
        + [("a", "x y")] * 10
        + [("a", "y z")] * 11
        + [("b", "x y z")] * 29
        + [("b", "x y")]
    )
    assert [row[:4] for row in run_mine_collocations(spark, rows)] == [
        ("a", 1, "y z", 51),
        ("a", 2, "x y z", 40),
        ("b", 1, "x y", 30),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 2**62 - 1
    left_freq = 2**62 + 5
    right_freq = 2**63 - 7
    candidates_df = create_df(
        spark, "lang string, phrase string, a long", [("en", "x y", freq)]
    )
    totals_df = create_df(
        spark,
        "lang string, phrase string, total long",
        [("en", "x", left_freq), ("en", "y", right_freq)],
    )
    assert collocations._score_at_weakest_split(
        candidates_df, totals_df
    ).first().score == 2_000_000 * freq // (left_freq + right_freq)


def test_handles_edge_case_rows(spark):
    rows = [(lang, text) for text in EDGE_CASE_TEXTS for lang in (None, "und")]
    assert run_mine_collocations(
        spark, rows, min_count=2, longest=2
    ) == reference_collocations(rows, min_count=2, longest=2)


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", " . ")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert run_mine_collocations(spark, rows) == []


def test_query_matches_reference_sql(spark, data_root):
    sf_dir = data_root / "sf0.01"
    assert_matches_sql(
        queries.phrase_collocations(spark, str(sf_dir)),
        sf_dir,
        queries.PHRASE_COLLOCATIONS_SQL,
    )
