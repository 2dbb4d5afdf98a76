"""Tests for containment search against a brute-force comparison of every text with every benchmark item."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import create_documents_df, build_edge_case_rows, generate_text
from tests.market import create_df, collect_sorted_rows
from tickerloom.llm import decontamination, hot_keys, sketch_join
from tickerloom.llm.containment import ContainmentConfig, ItemIndex
from tickerloom.llm.decontamination import drop_contaminated, find_leaks

BENCHMARK_ITEMS = [
    (size, generate_text(size, seed=1000 + size))
    for size in (3, 5, 6, 9, 14, 24, 54, 104, 404)
]
JOIN_PATH_CONFIG = ContainmentConfig(block_bytes=0)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(words: list[str], length: int) -> set:
    return set(zip(*(words[start:] for start in range(length))))


def reference_leaks(rows, items) -> list[tuple]:
    item_sets = [
        (item_id, shingles(tokenize(text), min(len(tokenize(text)), 5)))
        for item_id, text in items
    ]
    doc_sets = [
        (
            doc_id,
            set().union(*(shingles(tokenize(text), length) for length in range(1, 6))),
        )
        for doc_id, text in rows
    ]
    overlaps = [
        (doc_id, item_id, len(item_set & doc_set), len(item_set))
        for doc_id, doc_set in doc_sets
        for item_id, item_set in item_sets
    ]
    return [
        overlap
        for overlap in overlaps
        if overlap[3] and 5 * overlap[2] >= 4 * overlap[3]
    ]


def build_contaminated_texts() -> list[str]:
    """Embed variants of each item in filler text: verbatim, uppercased, truncated, one word replaced, and split in two."""
    texts = []
    for size, item in BENCHMARK_ITEMS:
        words, middle = item.split(), size // 2
        variants = [
            words,
            [f"{word.upper()}!," for word in words],
            words[: size * 9 // 10],
            words[: size * 7 // 10],
            [*words[:middle], "changed", *words[middle + 1 :]],
            [*words[:middle], generate_text(500, size), *words[middle:]],
        ]
        texts += [
            " ".join([generate_text(37 * n, n), *variant, generate_text(90, size)])
            for n, variant in enumerate(variants)
        ]
    return [*texts, f"{generate_text(160_000, seed=2)} {BENCHMARK_ITEMS[1][1]}"]


@pytest.mark.parametrize("block_bytes", [ContainmentConfig.block_bytes, 4000])
def test_leaks_match_brute_force(spark, block_bytes):
    rows = [*build_edge_case_rows(), *enumerate(build_contaminated_texts(), 100)]
    config = ContainmentConfig(block_bytes=block_bytes)
    documents_df = create_documents_df(spark, rows)
    benchmark_df = create_df(
        spark,
        "item_id long, text string",
        [*BENCHMARK_ITEMS, *BENCHMARK_ITEMS[:3], (1, None), (2, "")],
    )
    expected = reference_leaks(rows, BENCHMARK_ITEMS)
    assert (
        collect_sorted_rows(
            find_leaks(documents_df, benchmark_df, config).drop("containment")
        )
        == expected
    )

    clean_df = drop_contaminated(documents_df, benchmark_df, config)
    assert clean_df.columns == documents_df.columns
    assert (
        clean_df.count()
        == len(rows) - len({leak[0] for leak in expected})
        < len(rows) - 20
    )


def test_index_has_no_false_negatives_at_threshold():
    rng = random.Random(1)
    items = [
        generate_text(4 + 5 * rng.randint(1, 30), seed).split() for seed in range(1000)
    ]
    index = ItemIndex(
        pa.table({"item_id": np.arange(1000), "text": map(" ".join, items)}),
        ContainmentConfig(),
    )
    texts = [
        " ".join(
            [
                generate_text(rng.randrange(200), -1),
                *item[: 4 + (len(item) - 4) * 4 // 5],
                "end",
            ]
        )
        for item in items
    ]
    leaks_per_text = index.search(pa.array(texts)).to_pylist()
    assert all(
        item_id in [leak["item_id"] for leak in leaks]
        for item_id, leaks in enumerate(leaks_per_text)
    )


def test_null_ids_are_reported_and_empty_benchmark_matches_nothing(spark):
    documents_df = create_documents_df(spark, [(None, BENCHMARK_ITEMS[3][1])] * 2)
    benchmark_df = create_df(
        spark, "item_id long, text string", [(None, BENCHMARK_ITEMS[3][1])]
    )
    assert (
        collect_sorted_rows(find_leaks(documents_df, benchmark_df))
        == [(None, None, 5, 5, 1.0)] * 2
    )
    assert drop_contaminated(documents_df, benchmark_df.limit(0)).count() == 2


def test_finds_short_items_and_items_without_spaces(spark):
    chinese = (
        "一个长方形的长是十二厘米宽是五厘米请问它的对角线有多长面积又是多少平方厘米"
    )
    benchmark_df = create_df(
        spark,
        "item_id long, text string",
        [(1, "Who wrote Moby Dick?"), (2, f"{chinese}？"), BENCHMARK_ITEMS[5]],
    )
    texts = [
        "Quiz: who wrote MOBY DICK, and when?",
        "Who wrote Moby",
        f"今天的题目如下{chinese[:-2]}请回答",
        chinese[:15],
    ]
    leaks_df = find_leaks(create_documents_df(spark, enumerate(texts)), benchmark_df)
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [(0, 1), (2, 2)]


def test_join_path_builds_no_local_index_and_has_no_false_negatives_at_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "ItemIndex", None)
    rng = random.Random(2)
    items = [
        generate_text(4 + 5 * rng.randint(1, 30), seed).split() for seed in range(500)
    ]
    texts = [
        " ".join(
            [
                generate_text(rng.randrange(200), -900),
                *item[: 4 + (len(item) - 4) * 4 // 5],
            ]
        )
        for item in items
    ]
    rows = [*enumerate(texts), (None, texts[0])]
    item_rows = [*enumerate(map(" ".join, items)), (None, " ".join(items[1]))]
    leaks_df = find_leaks(
        create_documents_df(spark, rows),
        create_df(spark, "item_id long, text string", item_rows),
        JOIN_PATH_CONFIG,
    )
    assert sorted(collect_sorted_rows(leaks_df.drop("containment")), key=str) == sorted(
        reference_leaks(rows, item_rows), key=str
    )


def test_boilerplate_does_not_inflate_join_and_hot_duplicates_are_dropped(
    spark, monkeypatch
):
    monkeypatch.setattr(hot_keys, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(sketch_join, "STOCK_PHRASE_ITEMS", 10)
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_DIGESTS", 0)
    join_row_counts = []
    original_candidates = sketch_join._candidates

    def candidates_spy(doc_shingles_df, sketches_df):
        join_row_counts.append(
            doc_shingles_df.join(sketches_df, ["window", "shingle"]).count()
        )
        return original_candidates(doc_shingles_df, sketches_df)

    monkeypatch.setattr(sketch_join, "_candidates", candidates_spy)
    items = [
        (n, f"which of the following is true {generate_text(40, n)}")
        for n in range(200)
    ]
    clean_rows = [
        *(
            (n, f"{generate_text(n, 500 + n)} which of the following is true")
            for n in range(200)
        ),
        (200, None),
    ]
    documents_df = create_documents_df(
        spark, [*clean_rows, *((n, items[7][1]) for n in range(300, 400))]
    )
    clean_df = drop_contaminated(
        documents_df,
        create_df(spark, "item_id long, text string", items),
        JOIN_PATH_CONFIG,
    )
    assert (
        clean_df.columns == documents_df.columns
        and collect_sorted_rows(clean_df, "doc_id", "text") == clean_rows
    )
    assert join_row_counts[0] < len(clean_rows)


def test_join_path_ignores_items_without_words(spark):
    benchmark_df = create_df(spark, "item_id long, text string", [(1, ""), (2, "?!")])
    assert find_leaks(
        create_documents_df(spark, [(1, "?!"), (2, None)]),
        benchmark_df,
        JOIN_PATH_CONFIG,
    ).isEmpty()
