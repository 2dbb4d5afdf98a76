"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove near duplicates, drop documents contaminated with a benchmark item, mask PII
and pack the result. Each stage is checkpointed to Parquet and read back by the next, so losing an executor recomputes
at most part of one stage, and an interrupted run can resume after its last completed stage.

Each stage takes the session, its input documents, and the directory with ``documents``, ``labels`` and ``benchmark``.
"""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tickerloom.filesystem import Folder
from tickerloom.llm.decontamination import drop_contaminated
from tickerloom.llm.near_duplicates import drop_near_duplicates
from tickerloom.llm.packing import assemble_sequences, pack_documents
from tickerloom.llm.pii import learn_detector, mask_personal_data
from tickerloom.llm.queries import read_table, resolve_tokenizer_path
from tickerloom.llm.toxicity import drop_toxic, learn_toxicity
from tickerloom.runtime import build_session, new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by a toxicity classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept, and very long texts are scored by their most toxic window. Duplicate rows are kept
    or dropped together. Empty input returns no rows. Other columns are preserved regardless of name.
    """
    return drop_toxic(
        docs,
        learn_toxicity(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group, breaking ties by ordering on all columns.

    Identical rows count as duplicates, as do all null and empty texts. Very long texts are fingerprinted in full.
    Empty input returns no rows. Other columns are preserved regardless of name.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of any benchmark item in ``sf_dir``.

    Null and empty texts are kept, and very long texts are searched in full. Duplicate rows are kept or dropped
    together. Empty input returns no rows. Other columns are preserved regardless of name.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` if present (null for a null text).

    All rows are kept, including duplicates. Null and empty texts are unchanged, and very long texts are searched in
    full. Empty input returns no rows. Other columns are preserved regardless of name.
    """
    masked_df = mask_personal_data(docs, learn_detector(docs))
    return (
        masked_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed chunks of every row, including duplicates, with their token ids and a CRC32 of those ids.

    A null or empty text yields only the separator, and a very long text spans multiple sequences. Ties between
    neighbours are broken by id. Empty input returns no chunks. Other columns are dropped regardless of name.
    """
    return pack_documents(docs, resolve_tokenizer_path()).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir`` and return the packed chunks.

    Stages are checkpointed in ``work_folder``, which defaults to a new scratch directory. Stages completed there by an
    earlier run are skipped, so only reuse it for the same version of the same corpus. Partial output is never read.
    """
    checkpoint_dir = Folder(spark, work_folder or new_scratch_path(spark, "pipeline"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        success_marker = f"{name}.finished"
        if not checkpoint_dir.exists(success_marker):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(checkpoint_dir.path(attempt_dir))
            checkpoint_dir.write_new_text(success_marker, attempt_dir)
        docs = spark.read.parquet(
            checkpoint_dir.path(checkpoint_dir.read_text(success_marker))
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into padded training sequences."
    )
    parser.add_argument("tables", help="folder of documents, labels and benchmark")
    parser.add_argument("output", help="new Parquet folder for the sequences")
    parser.add_argument(
        "--work",
        help="shared folder for the stages; name it again to resume a stopped run",
    )
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(), args.tables, args.work)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
