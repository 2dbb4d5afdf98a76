"""Helpers for building small test corpora. Synthetic text is generated from random syllables."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.market import create_df

# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = """
    score label count row root node fingerprint component_id shard seed position block words spans language
    item_id start part turns perspective messages line example copy number
""".split()


def generate_text(
    num_words: int, seed: int, syllables: str = "ka lo mi ru se ta vo ne di pu ge fa"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "ÉCOLE naïve İstanbul Straße 日本語 \N{ROCKET} x\x1cy\x00z J̌",
    "ha " * 300,
    "x" * 200_000,
    "7" * 20_000,
    generate_text(160_000, seed=0),
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows and add the ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def build_edge_case_rows() -> list[tuple]:
    """Return rows for the ``EDGE_CASE_TEXTS``, plus a duplicate row and a row with a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (None, generate_text(30, seed=1)),
    ]


def create_labels_df(spark: SparkSession, label_col: str, rows) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, f"doc_id long, {label_col} int", rows)
    )
