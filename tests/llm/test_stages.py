"""Test each pipeline stage in isolation on edge-case rows. All texts, the insult and the email address are synthetic."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.llm.test_queries import write_tables
from tests.market import collect_sorted_rows
from tickerloom.llm.queries import resolve_tokenizer_path

ITEM = generate_text(20, seed=999)
LONG = EDGE_CASE_TEXTS[-1]
TOXIC = (5, f"{generate_text(60, 77)} you nitwit")
LEAKY = (6, f"{LONG} {ITEM}")
PRIVATE = (7, "write to a@example.org now")
ROWS = [
    (1, None),
    (2, ""),
    (3, LONG),
    (None, generate_text(9, seed=998)),
    *[TOXIC, LEAKY, PRIVATE] * 2,
]

EXPECTED_ROWS_BY_STAGE = {
    "toxicity": [row for row in ROWS if row != TOXIC],
    "near_duplicates": [ROWS[0], *ROWS[2:4], TOXIC, PRIVATE],
    "decontamination": [row for row in ROWS if row != LEAKY],
    "pii": [(7, "write to [EMAIL] now") if row == PRIVATE else row for row in ROWS],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    texts = [
        generate_text(60, doc_id) + " you nitwit" * (doc_id >= 40)
        for doc_id in range(50)
    ]
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        documents={"doc_id": range(50), "text": texts},
        labels={
            "doc_id": range(50),
            "toxic": [int(doc_id >= 40) for doc_id in range(50)],
        },
        benchmark={"item_id": [1], "text": [ITEM]},
    )


@pytest.mark.parametrize("name, stage", STAGES[:-1])
def test_stage_returns_expected_rows_for_edge_cases(spark, folder, name, stage):
    documents_df = create_documents_df(spark, ROWS)
    result_df = stage(spark, documents_df, folder)
    assert result_df.dtypes == documents_df.dtypes and collect_sorted_rows(
        result_df
    ) == collect_sorted_rows(create_documents_df(spark, EXPECTED_ROWS_BY_STAGE[name]))


def test_packing_stage_preserves_token_counts_for_edge_cases(spark, folder):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    expected_counts = Counter()
    packed_counts = Counter()
    for doc_id, text in ROWS:
        expected_counts[doc_id] += (
            len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        )
    for doc_id, length in collect_sorted_rows(
        STAGES[-1][1](spark, create_documents_df(spark, ROWS), folder),
        "doc_id",
        "length",
    ):
        packed_counts[doc_id] += length
    assert packed_counts == expected_counts
