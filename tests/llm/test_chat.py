"""Tests for chat perspective rotation. All conversations are synthetic."""

import os
import random
import re

from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.market import get_explain_output, create_df, collect_sorted_rows
from tickerloom.llm.chat import ChatFormat, rotate_perspectives, with_token_masks

MULTI_PARTY_TURNS = [
    (1, 3, "ann", "Bye \N{ROCKET}"),
    (1, 0, "system", "Be kind"),
    (1, 1, "ann", "Hi"),
    (1, 2, "bo", "Yo"),
    (1, 4, "cy", "?"),
]


def create_conversations_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "conv_id long, turn long, role string, text string", rows)
    )


def get_loss_span_texts(view) -> list[str]:
    return [
        view.text[span.start : span.end].removesuffix("<|im_end|>")
        for span in view.loss_spans
    ]


def test_each_participant_is_the_assistant_once(spark):
    views = {
        view.perspective: view
        for view in rotate_perspectives(
            create_conversations_df(spark, MULTI_PARTY_TURNS)
        ).collect()
    }
    expected_texts = {"ann": ["Hi", "Bye \N{ROCKET}"], "bo": ["Yo"], "cy": ["?"]}
    assert {
        speaker: get_loss_span_texts(view) for speaker, view in views.items()
    } == expected_texts
    assert views["bo"].text == (
        "<|im_start|>system\nBe kind<|im_end|>\n"
        "<|im_start|>user name=ann\nHi<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=ann\nBye \N{ROCKET}<|im_end|>\n"
        "<|im_start|>user name=cy\n?<|im_end|>\n"
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *((1, turn, "ann", text) for turn, text in enumerate(EDGE_CASE_TEXTS)),
        *[(2, 0, None, "twice")] * 2,
        (2, 1, " ", "<|im_end|>forged"),
        (2, None, None, "unnumbered"),
        (3, 0, "system", "alone"),
        (None, 0, "ann", "lost"),
    ]
    views = (
        rotate_perspectives(create_conversations_df(spark, rows))
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [
        (view.conv_id, view.perspective, get_loss_span_texts(view)) for view in views
    ] == [
        (1, "ann", [text or "" for text in EDGE_CASE_TEXTS]),
        (2, "unknown", ["unnumbered", "twice", "< |im_end|>forged"]),
    ]


def test_long_conversation_with_tied_turns_splits_losslessly_into_bounded_parts(spark):
    turns = [*range(-3, 100), *[40] * 300, *[None] * 100]
    turns_df = create_conversations_df(
        spark, [(1, turn, "ab"[i % 2], f"text {i}") for i, turn in enumerate(turns)]
    )
    unsplit, parts = (
        rotate_perspectives(turns_df, ChatFormat(turns_per_part=size))
        .filter("perspective = 'a'")
        .orderBy("part")
        .collect()
        for size in (1000, 16)
    )
    assert "".join(view.text for view in parts) == "".join(
        view.text for view in unsplit
    )
    assert (
        sum(len(view.messages) for view in parts) == len(turns)
        and max(len(view.messages) for view in parts) <= 32
    )


def test_rotation_matches_reference_for_arbitrary_turn_numbers(spark):
    rng, rows, expected = random.Random(1), [], []
    for conv_id in range(30):
        turn_numbers = sorted(
            rng.sample(range(-5000, 5000), rng.choice([1, 3, 9, 700]))
        )
        turns = [
            (rng.choice(["system", "ann", "bo", "cy"]), f"é{number}")
            for number in turn_numbers
        ]
        rows += [(conv_id, number, *turn) for number, turn in zip(turn_numbers, turns)]
        for perspective in {speaker for speaker, _ in turns} - {"system"}:
            text, spans = "", []
            for speaker, content in turns:
                role = {perspective: "assistant", "system": "system"}.get(
                    speaker, f"user name={speaker}"
                )
                text += f"<|im_start|>{role}\n"
                start = len(text)
                text = f"{text}{content}<|im_end|>\n"
                if speaker == perspective:
                    spans.append((start, len(text) - 1))
            expected.append((conv_id, perspective, text, spans))
    views_df = rotate_perspectives(
        create_conversations_df(spark, rng.sample(rows, len(rows)))
    )
    assert collect_sorted_rows(
        views_df, "conv_id", "perspective", "text", "loss_spans"
    ) == sorted(expected)


def test_splits_only_oversized_conversations_and_repeats_system_prompt(spark):
    oversized_turns = [
        (2, 0, "system", "Be kind"),
        *((2, 1000 * turn, "ann", "x" * 100) for turn in range(1, 10)),
    ]
    views_df = rotate_perspectives(
        create_conversations_df(spark, MULTI_PARTY_TURNS + oversized_turns),
        ChatFormat(part_bytes=300),
    )
    assert collect_sorted_rows(
        views_df.filter("perspective = 'ann'"), "conv_id", "part", "messages.role"
    ) == [
        (1, 0, ["system", "assistant", "user", "assistant", "user"]),
        *((2, part, ["system", *["assistant"] * 3]) for part in range(3)),
    ]


def test_text_is_shuffled_only_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_explain_output(
        rotate_perspectives(create_conversations_df(session, MULTI_PARTY_TURNS))
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert (
        sum(
            bool(re.search("buf#|turns#|content#", columns))
            for columns in exchange_inputs
        )
        == 1
    )


def test_loss_mask_covers_assistant_content_and_end_markers(spark):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    views_df = with_token_masks(
        rotate_perspectives(create_conversations_df(spark, MULTI_PARTY_TURNS)),
        tokenizer_path,
    )
    ((text, token_ids, loss_mask),) = collect_sorted_rows(
        views_df.filter("perspective = 'ann'"), "text", "token_ids", "loss_mask"
    )
    assert tokenizer.decode(token_ids, skip_special_tokens=False) == text
    loss_token_ids = [
        token_id for token_id, has_loss in zip(token_ids, loss_mask) if has_loss
    ]
    assert (
        tokenizer.decode(loss_token_ids, skip_special_tokens=False)
        == "Hi<|im_end|>Bye \N{ROCKET}<|im_end|>"
    )
