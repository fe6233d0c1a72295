"""Tests for the corpus pipeline and the sampling of its models' training data."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, PIPELINE_STAGES
from sitegauge.llm import recipe
from sitegauge.llm.ids import sample_per_class
from tests.llm.support import DOCUMENTS_SCHEMA, read_table_rows
from tests.support import make_arrow_table

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def write_data_dir(path, documents, labels):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, documents), path / "documents.parquet"
    )
    pq.write_table(make_arrow_table(LABELS_SCHEMA, labels), path / "labels.parquet")
    return str(path)


def test_each_stage_consumes_previous_stage_output(spark, medium_data, tmp_path):
    documents = read_table_rows(medium_data, "documents")
    labels = read_table_rows(medium_data, "labels")
    clean_ids = {row["doc_id"] for row in labels if not row["toxic"]}
    text = next(
        r["text"]
        for r in documents
        if r["doc_id"] in clean_ids and 500 < r["n_chars"] < 2000
    )
    # Synthetic rows: obfuscated insults, a text without letters, and a duplicate.
    synthetic_rows = [
        (-1, f"{text} you 1d10t, stup1d m0r0n"),
        (-2, "12 34"),
        (10**6, f" {text}\n"),
    ]
    data_dir = write_data_dir(tmp_path, documents + synthetic_rows, labels)
    corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")

    stage_ids = [{row["doc_id"] for row in documents} | {-1, -2, 10**6}]
    for name, _ in PIPELINE_STAGES:
        stage_output = pq.read_table(f"{data_dir}/out/{name}")
        stage_ids.append(set(stage_output["doc_id"].to_pylist()))
        assert stage_ids[-1] <= stage_ids[-2]
        assert (
            stage_output.column_names == DOCUMENT_COLUMNS
            or name == PIPELINE_STAGES[-1][0]
        )
    toxic, unidentified, duplicates, unsampled, unpacked = (
        a - b for a, b in zip(stage_ids, stage_ids[1:])
    )
    assert -1 in toxic and len(toxic & clean_ids) <= 0.01 * len(clean_ids)
    assert unidentified == {-2} and 10**6 in duplicates
    assert 0 < len(unsampled) < len(stage_ids[4]) and not unpacked


@pytest.mark.parametrize(
    "stage, ids",
    [
        (corpus_pipeline.drop_toxic, [0, 1, 2, 3, 4, 5, 5, 6, 7, 7]),
        (corpus_pipeline.drop_unidentified, [0, 5, 5, 6, 7, 7]),
        (corpus_pipeline.drop_copies, [1, 4, 5, 6, 7]),
        (corpus_pipeline.mix_sources, [3, 4, 5, 6, 7]),
        (corpus_pipeline.pack, [0, 1, 2, 3, 4, 5, 5, 6, 7, 7]),
    ],
)
def test_stages_handle_edge_case_rows(spark, small_data, odd_documents, stage, ids):
    result_df = stage(spark, odd_documents, small_data)
    if stage is corpus_pipeline.pack:
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.columns == DOCUMENT_COLUMNS
    assert sorted(row.doc_id or 0 for row in result_df.collect()) == ids


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_data_dir(tmp_path, [], []))
    assert packed_df.count() == 0 and "sequence_id" in packed_df.columns


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    documents, labels = read_table_rows(small_data, "documents"), read_table_rows(
        small_data, "labels"
    )
    held_out = (
        recipe.read(spark, small_data, "documents").filter(recipe.held_out()).collect()
    )
    held_out = {row.doc_id for row in held_out}
    documents = [
        row | {"lang": "xx"} if row["doc_id"] in held_out else row for row in documents
    ]
    labels = [
        row | {"toxic": 1} if row["doc_id"] in held_out else row for row in labels
    ]
    data_dir = write_data_dir(tmp_path, documents, labels)
    assert recipe.fit_corpus_lexicon(spark, data_dir) == recipe.fit_corpus_lexicon(
        spark, small_data
    )
    assert "xx" not in recipe.fit_corpus_language_model(spark, data_dir).languages


def test_sampling_keeps_rare_class_and_downsamples_common_class(spark):
    df = spark.range(10_050).withColumn("rare", F.col("id") < 50)
    class_counts_df = (
        sample_per_class(df, "rare", F.col("id"), 500)
        .groupBy("rare", "stands_for")
        .count()
    )
    common, rare = sorted(class_counts_df.collect())
    assert rare == (True, 1.0, 50) and common[1] == 20.0 and 400 < common[2] < 600
