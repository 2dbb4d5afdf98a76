"""Test PII detection and masking. All names, addresses, numbers and secrets here are synthetic."""

import re
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, build_edge_case_rows, generate_text
from tests.llm.everyday_texts import PII_FREE_TEXTS, ANNOTATED_PII_TEXTS, unmarked
from tests.market import collect_sorted_rows
from tickerloom.llm.pii import Detector, learn_detector, mask_personal_data, semi_markov
from tickerloom.llm.pii.patterns import Span, find_base_spans
from tickerloom.llm.pii.segments import MAX_TOKENS, MAX_WORDS, Tokens
from tickerloom.llm.pii.semi_markov import viterbi_decode, forward_backward
from tickerloom.llm.pii.surrogates import generate_annotated_lines

FRAGMENTS = [
    "a",
    "b.c",
    "@",
    ".",
    "_",
    "-",
    " ",
    "+1",
    "(",
    ")",
    "0",
    "25",
    "256",
    "1.2",
    "é",
    "٣",
    "4111111111111111",
]


@pytest.fixture(scope="module")
def detector(spark) -> Detector:
    return learn_detector(
        create_documents_df(
            spark,
            [
                *build_edge_case_rows(),
                *((n, generate_text(20, n)) for n in range(100, 200)),
            ],
        )
    )


def reference_base_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match: str) -> bool:
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return 14 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=2000)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
    | st.text("a@._", max_size=30)
)
def test_base_spans_match_reference_regexes(text):
    assert find_base_spans(text) == reference_base_spans(text)


@pytest.mark.parametrize(
    "text, masked",
    [
        (
            "\N{ROCKET} jo.81@mail7.example.com, 10.0.0.255.",
            "\N{ROCKET} [EMAIL], [IP].",
        ),
        (
            "pay 4111 1111 1111 1111 or call +1 (202) 555-0143",
            "pay [CARD] or call [PHONE]",
        ),
        ("so 7536784127813051 4111111111111111 it", "so 7536784127813051 [ACCOUNT] it"),
        ("so +1 (826) 555-0181 192.0.2.204 du", "so [TELEPHONE] [IP] du"),
        (
            "We met Dr. Alice Wonder at 12 Rabbit Lane today",
            "We met Dr. [NAME] at [ADDRESS] today",
        ),
        ("write to jane [at] example [dot] com soon", "write to [MAILBOX] soon"),
        (
            'set token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"!! now',
            'set token = "[SECRET]"!! now',
        ),
        (
            f"so AKIA{'MADEUP27' * 2} and AKIA{'MADEUPAB' * 2}, then",
            "so [SECRET] and [SECRET], then",
        ),
        (f"and then ghp_{'madeUp123' * 4}.", "and then [SECRET]."),
        (
            "she was born on 3 May 1980, SSN 078-05-1120",
            "she was born on [BIRTHDATE], SSN [IDENTIFIER]",
        ),
    ],
)
def test_masks_pii(spark, detector, text, masked):
    assert (
        mask_personal_data(create_documents_df(spark, [(1, text)]), detector)
        .first()
        .text
        == masked
    )


def test_hard_negatives_and_edge_case_rows_are_not_masked(spark, detector):
    hard_negatives = [
        "Licensed under CC BY-NC 4.0.\nGNU General Public License, version 3.",
        "In 1999 about 1,250,000 people paid $12.50 on 2020-01-15 at 10:30 in New York",
        "the number 4111111111111112 and the address 300.1.2.3 are invalid",
        "The key to the house is the name of the rose",
        "ALL OF ASIA LIKES ASIAN FOOD AND INTERNATIONALISATION",
    ]
    documents_df = create_documents_df(
        spark, [*build_edge_case_rows(), *enumerate(hard_negatives, 100)]
    )
    assert collect_sorted_rows(
        mask_personal_data(documents_df, detector)
    ) == collect_sorted_rows(documents_df)


def test_detects_names_and_secrets_without_cues_in_handwritten_text(detector):
    texts, annotations = zip(*map(unmarked, ANNOTATED_PII_TEXTS + PII_FREE_TEXTS))
    predicted = {
        (i, *span[1:])
        for i, spans in enumerate(detector.find(pa.array(texts)))
        for span in spans
    }
    expected = {(i, *span) for i, spans in enumerate(annotations) for span in spans}
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))


@pytest.mark.parametrize("memo_bits", [2, 18])
def test_score_bound_pruning_matches_exhaustive_scoring(
    detector, monkeypatch, memo_bits
):
    monkeypatch.setattr(semi_markov, "_MEMO_BITS", memo_bits)
    model = replace(detector.model)
    lines = generate_annotated_lines(
        [generate_text(12, seed) for seed in range(50)], 600, seed=3
    )
    tokens = Tokens(
        [
            *(text for text, _ in lines),
            *(unmarked(line)[0] for line in ANNOTATED_PII_TEXTS + PII_FREE_TEXTS),
        ]
    )
    starts, ends = tokens.candidates(tokens.places)
    segments, kinds = np.nonzero(
        model.scores_of(tokens.features(starts, ends))
        > -2 * model.transitions.max(initial=0)
    )
    blocks = [
        tokens.places[offset : offset + 999]
        for offset in range(0, len(tokens.places), 999)
    ]
    actual = [
        entity[:3] for block in blocks for entity in model.contenders(tokens, block)
    ]
    assert sorted(actual) == sorted(zip(ends[segments], starts[segments], kinds)) != []


def test_candidates_are_all_short_single_line_word_spans():
    text = f"{generate_text(12, 1)}\n{generate_text(3, 2)} {'-'.join('abcdefghijklmno')} {generate_text(9, 3)}"
    tokens = Tokens([text])
    word_spans = [match.span() for match in re.finditer(r"\w+", text)]
    starts, ends = tokens.candidates(tokens.places)
    text_by_span = {
        (start, end): text[start:end]
        for start, _ in word_spans
        for _, end in word_spans
        if start < end
    }
    expected = [
        span
        for span, span_text in text_by_span.items()
        if "\n" not in span_text
        and len(span_text.split()) <= MAX_WORDS
        and len(re.findall(r"\w+|-", span_text)) <= MAX_TOKENS
    ]
    offset = tokens.text_starts[0]
    assert [
        *zip(tokens.starts[starts] - offset, tokens.ends[ends - 1] - offset)
    ] == expected


def test_rejects_model_with_mismatched_feature_set(detector):
    with pytest.raises(ValueError, match="train it again"):
        replace(detector.model, feature_set=1)


def test_learns_names_without_known_cues_from_examples(spark):
    examples = []
    for seed in range(100):
        name = generate_text(2, seed).title()
        prefix = f"{generate_text(seed % 3, seed + 100)} ".lstrip()
        examples.append(
            (
                f"{prefix}{name} wrote {generate_text(2, seed + 200)}",
                [Span("name", len(prefix), len(prefix + name))],
            )
        )
        examples.append(
            (
                f"{prefix}{generate_text(2, seed + 300).title()} {generate_text(3, seed + 400)}",
                [],
            )
        )
    trained_detector = learn_detector(
        create_documents_df(spark, [(1, generate_text(20, 1))]),
        surrogates=512,
        examples=examples,
    )
    texts = pa.array(["Alice Wonder wrote", "New York grew", "", None])
    assert trained_detector.find(texts) == [[("name", 0, 12)], [], [], []]


def test_detects_pii_at_end_of_long_numeric_text(detector):
    text = "row 12 of 345\n" * 5000 + "Dear Ann Other"
    assert detector.find(pa.array([text])) == [[("name", len(text) - 9, len(text))]]


def test_predicts_exact_boundaries_and_kinds_on_unseen_examples(detector):
    texts, annotations = zip(
        *generate_annotated_lines(
            [generate_text(12, seed) for seed in range(50)], 1500, seed=2
        )
    )
    predicted, expected = (
        {(i, *span) for i, spans in enumerate(spans_per_text) for span in spans}
        for spans_per_text in (detector.model.find(texts), annotations)
    )
    assert len(predicted & expected) > 0.97 * max(len(predicted), len(expected))


@pytest.mark.parametrize("seed", range(10))
def test_forward_backward_and_viterbi_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    segments = [
        (start, start + size)
        for start in range(6)
        for size in (1, 2, 3)
        if rng.random() < 0.7
    ]
    scores = rng.normal(size=(len(segments), 2))
    transitions = rng.normal(size=(2, 2))
    entities = [
        (end, start, kind, scores[n, kind])
        for n, (start, end) in enumerate(segments)
        for kind in (0, 1)
    ]

    def enumerate_segmentations(first_token: int) -> list[list[tuple]]:
        remaining = [entity for entity in entities if entity[1] >= first_token]
        return [
            [],
            *(
                [entity, *rest]
                for entity in remaining
                for rest in enumerate_segmentations(entity[0])
            ),
        ]

    def get_adjacent_kinds(path: list[tuple]) -> list[tuple]:
        return [
            (left[2], right[2]) for left, right in pairwise(path) if left[0] == right[1]
        ]

    def score_path(path: list[tuple]) -> float:
        return sum(entity[3] for entity in path) + sum(
            transitions[pair] for pair in get_adjacent_kinds(path)
        )

    paths = enumerate_segmentations(0)
    weights = np.exp([score_path(path) for path in paths])
    weights /= weights.sum()
    marginals, transition_counts = forward_backward(
        np.zeros(len(segments), int), *np.array(segments).T, scores, transitions
    )
    assert marginals.ravel() == pytest.approx(
        [weights @ [entity in path for path in paths] for entity in entities]
    )
    assert transition_counts[0, 1] == pytest.approx(
        weights @ [get_adjacent_kinds(path).count((0, 1)) for path in paths]
    )
    assert viterbi_decode(sorted(entities), transitions) == paths[weights.argmax()]
