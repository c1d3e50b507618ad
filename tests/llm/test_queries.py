"""Tests for the corpus queries and pipeline, run on generated and empty tables."""

from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import queries, sql, tables
from tallyhouse.llm.__main__ import main
from tallyhouse.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns
from tests.support.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.folders import read_table


def column(data_dir, table_name, column_name):
    return {row["doc_id"]: row[column_name] for row in read_table(data_dir, table_name)}


def fold(doc_id, num_folds):
    return crc32(str(doc_id).encode()) % num_folds


def checksum(token_ids):
    return crc32(np.array(token_ids, "<u4"))


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.96),
    ],
)
def test_predicts_held_out_labels_without_label_leakage(
    spark, sample_dir, tmp_path, query, label, least
):
    labels = column(sample_dir, "labels", label)
    actual = collect_rows(query(spark, sample_dir))
    assert_same_rows(
        [row[:2] for row in actual],
        [
            (doc_id, fold(doc_id, 5) == 0)
            for doc_id in column(sample_dir, "documents", "text")
        ],
    )
    is_correct = [
        predicted == labels[n]
        for n, held_out, _, predicted in actual
        if held_out and n in labels
    ]
    assert np.mean(is_correct) >= least

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    train_labels_df = tables.read_table(spark, sample_dir, "labels").where(
        ~tables.is_label_holdout()
    )
    train_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert_same_rows(query(spark, str(tmp_path)), actual)


def test_predicts_languages_of_held_out_documents(spark, sample_dir):
    languages = column(sample_dir, "documents", "lang")
    actual = collect_rows(queries.language_predictions(spark, sample_dir))
    assert_same_rows(
        [row[:2] for row in actual], [(n, fold(n, 3) == 1) for n in languages]
    )
    assert (
        np.mean(
            [
                predicted == languages[n]
                for n, held_out, predicted, _ in actual
                if held_out
            ]
        )
        >= 0.99
    )


def test_token_shards_match_per_document_encoding(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(column(sample_dir, "documents", "text").items()):
        token_ids = brute_force.encode_text("byte_bpe_50k.json", text, 2)
        expected.append((doc_id, start, len(token_ids), checksum(token_ids)))
        start += len(token_ids)
    assert_same_rows(queries.token_shards(spark, sample_dir), expected)


def test_benchmark_leaks_finds_all_verbatim_matches_without_false_positives(
    spark, sample_dir
):
    items = {
        row["item_id"]: " ".join(row["text"].split())
        for row in read_table(sample_dir, "benchmark")
    }
    texts = {
        n: " ".join(text.split())
        for n, text in column(sample_dir, "documents", "text").items()
    }
    expected = [
        (n, item_id)
        for n, text in texts.items()
        for item_id in items
        if items[item_id] in text
    ]
    assert expected
    assert_same_rows(
        queries.benchmark_leaks(spark, sample_dir).select("doc_id", "item_id"), expected
    )


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_dir), sample_dir, sql.URL_VERDICTS
    )


def test_pipeline_stages_drop_expected_rows_and_pack_the_rest(
    spark, sample_dir, odd_documents
):
    documents_df = with_conflicting_columns(
        tables.read_table(spark, sample_dir, "documents")
    )
    edge_case_df = odd_documents.withColumn("doc_id", -odd_documents.doc_id - 100)
    df = documents_df.unionByName(edge_case_df, allowMissingColumns=True).union(
        documents_df.limit(20)
    )
    stage_rows = [collect_rows(df.select("doc_id", "text"))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(stage(spark, df, sample_dir))
        assert df.dtypes == documents_df.dtypes
        stage_rows.append(collect_rows(df.select("doc_id", "text")))
    input_ids, language_ids, quality_ids, deduplicated_ids, decontaminated_ids = (
        {n for n, _ in rows} for rows in stage_rows
    )

    quality_labels = column(sample_dir, "labels", "quality")
    assert {-101, -102, -103, -93} <= input_ids - language_ids
    assert (
        np.mean([(n in quality_ids) == label for n, label in quality_labels.items()])
        >= 0.99
    )
    fingerprints = [brute_force.fingerprint(text) for _, text in stage_rows[2]]
    roots = brute_force.connected_components(
        range(len(fingerprints)), brute_force.find_hamming_pairs(fingerprints, 3)
    )
    assert len(stage_rows[3]) == len(set(roots.values())) < len(stage_rows[2])
    contaminated_ids = {
        row.doc_id for row in queries.benchmark_leaks(spark, sample_dir).collect()
    }
    assert decontaminated_ids == deduplicated_ids - contaminated_ids != deduplicated_ids

    chunks_df = corpus_pipeline.pack(spark, df, sample_dir).select(
        "doc_id", "start", "ids_crc32"
    )
    encoded = [
        (n, brute_force.encode_text("word_bpe_49k.json", text, 0))
        for n, text in stage_rows[4]
    ]
    chunk_starts = [
        (n, ids, start) for n, ids in encoded for start in range(0, len(ids), 2048)
    ]
    assert_same_rows(
        chunks_df,
        [
            (n, start, checksum(ids[start : start + 2048]))
            for n, ids, start in chunk_starts
        ],
    )


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for filename in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{filename}").slice(0, 0), tmp_path / filename
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_runs_query_and_reports_missing_input(spark, sample_dir, tmp_path, capsys):
    assert main(["benchmark_leaks", sample_dir, str(tmp_path / "leaks")]) == 0
    assert not spark.read.parquet(str(tmp_path / "leaks")).isEmpty()
    assert main(["benchmark_leaks", str(tmp_path), str(tmp_path / "none")]) == 1
    assert "Input not found" in capsys.readouterr().err
