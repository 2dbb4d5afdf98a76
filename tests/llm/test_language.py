"""Tests for language identification using synthetic languages."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    create_documents_df,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.market import create_df, collect_sorted_rows
from tickerloom.llm import language

LANGUAGE_SYLLABLES = {
    "aa": "ka lo mi ru se ta",
    "bb": "ak ol im ur es at",
    "cc": "при вет мир да",
    "dd": "日 本 語 の 文",
}


def create_labelled_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "lang string, text string", rows))


@pytest.fixture(scope="module")
def profiles(spark) -> language.LanguageProfiles:
    rows = [
        (lang, generate_text(60, seed, syllables))
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for seed in range(20)
    ]
    return language.fit_language_profiles(
        create_labelled_df(
            spark, [*rows, rows[0], (None, "zzz"), ("ee", None), ("ee", "12 3")]
        )
    )


def test_identifies_unseen_short_texts_even_when_languages_differ_only_in_letter_order(
    spark, profiles
):
    rows = [
        (lang, generate_text(4, seed, syllables).upper())
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for seed in range(50, 90)
    ]
    predictions = collect_sorted_rows(
        create_labelled_df(spark, rows).select("lang", profiles.identify("text"))
    )
    assert profiles.languages == list(LANGUAGE_SYLLABLES)
    assert all(
        prediction.language == lang and 0 < prediction.score <= 1
        for lang, prediction in predictions
    )


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    for text, prediction in (
        create_documents_df(spark, build_edge_case_rows())
        .select("text", profiles.identify("text"))
        .collect()
    ):
        assert (tuple(prediction) == ("und", 0)) == (
            not any(map(str.isalpha, text or ""))
        )


def test_profile_is_weighted_sum_of_trigram_hypervectors():
    def encode_letter(letter: str, shift: int) -> np.ndarray:
        bits = np.unpackbits(
            language.letter_bits(np.array([ord(letter)])).view(np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 64 * shift)

    profiles = language.bundle(
        *language.compute_trigram_weights(pa.array(["Abab, ab-7é!", None, "?", "x"]))
    )
    for profile, letters in zip(profiles, [" abab ab é ", "", "", " x "]):
        trigram_counts = Counter(zip(letters, letters[1:], letters[2:]))
        expected = sum(
            n**0.5 * encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
            for (a, b, c), n in trigram_counts.items()
        )
        assert np.allclose(profile, expected, atol=1e-4)


def test_ties_break_alphabetically_and_empty_training_set_returns_undetermined(spark):
    tied_df = create_labelled_df(spark, [("zz", "same words"), ("yy", "same words")])
    for training_df, expected_lang in [(tied_df, "yy"), (tied_df.limit(0), "und")]:
        assert (
            language.fit_language_profiles(training_df)
            .nearest(pa.array(["same words"]))[0]["language"]
            .as_py()
            == expected_lang
        )


def test_too_many_languages_raises_value_error(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        language.fit_language_profiles(
            create_labelled_df(spark, [("aa", "one"), ("bb", "two")])
        )


def test_predictions_match_cosine_similarity_to_summed_normalized_profiles(spark):
    def build_profile(text: str) -> np.ndarray:
        bits_by_letter = {
            letter: language.letter_bits(np.array([ord(letter)])).view(np.uint8)
            for letter in f" {text}"
        }
        vectors = {
            letter: 1 - 2 * np.unpackbits(bits).astype(int)
            for letter, bits in bits_by_letter.items()
        }
        trigram_counts = Counter(zip(f" {text}", text, f"{text[1:]} "))
        trigram_vectors = [
            np.roll(vectors[a], 128) * np.roll(vectors[b], 64) * vectors[c]
            for a, b, c in trigram_counts
        ]
        return (
            np.sqrt(
                [count / trigram_counts.total() for count in trigram_counts.values()]
            )
            @ trigram_vectors
        )

    def cosine_similarity(u: np.ndarray, v: np.ndarray) -> float:
        return u @ v / np.linalg.norm(u) / np.linalg.norm(v)

    rows = [
        (lang, generate_text(5 + 9 * n, n, syllables))
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for n in range(5)
    ]
    prototypes = {
        lang: sum(build_profile(text) for label, text in rows if label == lang)
        for lang in LANGUAGE_SYLLABLES
    }
    texts = [
        generate_text(6, seed, " ".join(LANGUAGE_SYLLABLES.values()))
        for seed in range(40)
    ]
    for text, prediction in zip(
        texts,
        language.fit_language_profiles(create_labelled_df(spark, rows))
        .nearest(pa.array(texts))
        .to_pylist(),
    ):
        score, lang = max(
            (cosine_similarity(build_profile(text), prototype), lang)
            for lang, prototype in prototypes.items()
        )
        assert prediction == {"language": lang, "score": pytest.approx(score, abs=1e-3)}
