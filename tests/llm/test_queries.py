"""Test the queries and the pipeline on sample tables, synthetic cases and empty tables."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, raise_error, when
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import assert_matches_sql
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, generate_text
from tests.market import collect_sorted_rows
from tickerloom.llm import queries
from tickerloom.llm.__main__ import QUERIES, main
from tickerloom.llm.tasks import sample_labelled_documents

TABLES = ("documents", "labels", "benchmark", "conversations")


def write_tables(folder, **tables) -> str:
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "query, truth, is_right, least",
    [
        (queries.document_languages, "documents.lang", "lang_pred = lang", 0.98),
        (queries.toxicity_scores, "labels.toxic", "predicted = toxic", 0.93),
        (queries.quality_scores, "labels.quality", "predicted = quality", 0.95),
    ],
)
def test_held_out_accuracy_meets_threshold_for_every_class(
    spark, data_root, query, truth, is_right, least
):
    folder, (table, column) = str(data_root / "sf0.1"), truth.split(".")
    held_out_df = (
        query(spark, folder)
        .filter("held_out")
        .join(queries.read_table(spark, folder, table), "doc_id")
    )
    assert (
        min(
            accuracy
            for _, accuracy in held_out_df.groupBy(column)
            .agg(expr(f"avg(int({is_right}))"))
            .collect()
        )
        >= least
    )


@pytest.mark.parametrize(
    "query, truth, fold, folds, wrong",
    [
        (queries.document_languages, "documents.lang", 2, 4, lambda _: "xx"),
        (queries.toxicity_scores, "labels.toxic", 0, 5, lambda label: 1 - label),
        (queries.quality_scores, "labels.quality", 1, 3, lambda label: 1 - label),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, data_root, tmp_path, query, truth, fold, folds, wrong
):
    tables = {
        name: pq.read_table(data_root / "sf0.001" / f"{name}.parquet").to_pydict()
        for name in TABLES
    }
    name, column = truth.split(".")
    rows = zip(tables[name]["doc_id"], tables[name][column])
    tables[name][column] = [
        wrong(label) if zlib.crc32(b"%d" % doc_id) % folds == fold else label
        for doc_id, label in rows
    ]
    assert collect_sorted_rows(
        query(spark, write_tables(tmp_path, **tables))
    ) == collect_sorted_rows(query(spark, str(data_root / "sf0.001")))


def test_benchmark_leaks_match_reference_sql(spark, data_root):
    folder = data_root / "sf0.01"
    assert_matches_sql(
        queries.benchmark_leaks(spark, str(folder)), folder, queries.BENCHMARK_LEAKS_SQL
    )


def test_digests_use_documented_format(spark, tmp_path):
    # The addresses and the name are synthetic.
    texts = [None, "é a@example.org 192.0.2.1 Dr. Ann Other"]
    folder = write_tables(tmp_path, documents={"doc_id": [1, 2], "text": texts})
    base_spans = "email:2:15,ip:16:25"
    assert collect_sorted_rows(queries.personal_data(spark, folder)) == [
        (1, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
        (
            2,
            1,
            1,
            0,
            0,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},name:30:39",
        ),
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, folder))[0] == (
        1,
        "0" * 16,
        1,
    )
    assert collect_sorted_rows(queries.packed_pieces(spark, folder))[0] == (
        1,
        0,
        1,
        zlib.crc32(b"\1\0\0\0"),
        1,
        0,
        0,
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The insult and the address are synthetic.
    benchmark_text = generate_text(20, seed=999)
    clean_docs = {doc_id: generate_text(60, doc_id + 1) for doc_id in range(40)}
    toxic_docs = {
        doc_id: f"{generate_text(60, doc_id + 1)} you nitwit"
        for doc_id in range(40, 50)
    }
    retained_docs = clean_docs | {
        50: None,
        51: EDGE_CASE_TEXTS[-1],
        None: generate_text(9, seed=998),
    }
    injected_docs = {
        60: clean_docs[0].upper(),
        61: "",
        62: f"{generate_text(99, 997)} {benchmark_text}",
        63: "write to a@example.org now",
    }
    doc_ids, texts = zip(
        *(retained_docs | toxic_docs | injected_docs).items(), (1, clean_docs[1])
    )
    folder = write_tables(
        tmp_path,
        documents={
            "doc_id": doc_ids,
            "text": texts,
            **dict.fromkeys(["n_chars", *CONFLICTING_COLUMNS], doc_ids),
        },
        labels={
            "doc_id": range(48),
            "toxic": [int(doc_id in toxic_docs) for doc_id in range(48)],
        },
        benchmark={"item_id": [1], "text": [benchmark_text]},
    )
    token_ids_by_doc: dict = {}
    for doc_id, _, token_ids in collect_sorted_rows(
        corpus_pipeline.run(spark, folder), "doc_id", "start", "token_ids"
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(token_ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    expected = retained_docs | {63: "write to [EMAIL] now"}
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "").ids, 1]
        for doc_id, text in expected.items()
    }


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    folder = write_tables(
        tmp_path,
        documents={"doc_id": range(4), "text": ["one", "two", "three", "four"]},
    )
    work_dir = str(tmp_path / "work")
    output_path = str(tmp_path / "sequences")
    calls = []

    def drop_first_document(spark, docs, sf_dir):
        calls.append(sf_dir)
        return docs.filter("doc_id > 0")

    def fail_during_write(spark, docs, sf_dir):
        return docs.withColumn(
            "text", when(col("doc_id") < 3, "").otherwise(raise_error("stopped"))
        )

    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("filter", drop_first_document), ("last", fail_during_write)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main([folder, output_path, "--work", work_dir])
    corpus_pipeline.STAGES[-1] = "last", corpus_pipeline.pack_sequences
    corpus_pipeline.main([folder, output_path, "--work", work_dir])

    (sequence,) = spark.read.parquet(output_path).collect()
    assert (sequence.doc_ids, len(sequence.token_ids), len(calls)) == (
        [1, 2, 3],
        4 * 2048,
        1,
    )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, data_root, tmp_path, query):
    empty_tables = {
        name: pq.read_schema(data_root / "sf0.001" / f"{name}.parquet").empty_table()
        for name in TABLES
    }
    assert query(spark, write_tables(tmp_path, **empty_tables)).collect() == []


def test_cli_writes_full_query_result(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr("tickerloom.llm.__main__.build_session", lambda: spark)
    folder = str(data_root / "sf0.001")
    output_path = str(tmp_path / "leaks")
    main(["benchmark_leaks", folder, output_path])
    assert (
        collect_sorted_rows(spark.read.parquet(output_path))
        == collect_sorted_rows(queries.benchmark_leaks(spark, folder))
        != []
    )


def test_labelled_sample_has_requested_size_regardless_of_partitioning(spark):
    labels_df = spark.range(50_000).selectExpr(
        "id % 25000 AS doc_id", "int(id % 2) AS toxic"
    )
    documents_df = spark.range(25_000).selectExpr("id AS doc_id", "'' AS text")
    single_partition_df, multi_partition_df = (
        sample_labelled_documents(
            documents_df, labels_df.repartition(n), "toxic", 300, "doc_id", "text"
        )
        for n in (1, 5)
    )
    assert (
        collect_sorted_rows(single_partition_df)
        == collect_sorted_rows(multi_partition_df)
        and single_partition_df.count() == 300
    )
