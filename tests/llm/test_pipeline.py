"""Tests for the five-stage pipeline on synthetic and edge-case rows, and for the pure SQL operators' query plans."""

import re

import pytest

import corpus_pipeline
from sellerlake.llm import decontamination, licences, pii, pii_examples
from sellerlake.operators.rows import create_small_df
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    generate_text,
)
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def corpus_of(spark, tmp_path):
    def write_corpus(rows):
        make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
        create_small_df(
            spark, "doc_id long, toxic int", [(1, 0), (2, 1)]
        ).write.parquet(f"{tmp_path}/labels.parquet")
        benchmark_df = create_small_df(
            spark, "item_id long, text string", [(1, generate_text(50, 20))]
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_corpus


def test_stages_remove_expected_rows_and_rerun_skips_completed_stages(
    spark, corpus_of, tmp_path, monkeypatch
):
    texts_by_id = {
        1: generate_text(1, 200),
        2: generate_text(2, 80) + ". You stupid idiot.",
        3: generate_text(1, 200).replace(" ", "\n"),
        4: replace_words(generate_text(1, 200), 50, 150),
        5: f"{generate_text(5, 40)} {generate_text(50, 12)}",
        6: generate_text(6, 3000),
    }
    corpus_dir = corpus_of([*texts_by_id.items(), *EDGE_CASE_ROWS])
    output_dir = tmp_path / "out"
    (output_dir / "packing" / "attempt-1" / "_temporary").mkdir(parents=True)
    packed_rows = collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir, str(output_dir))
    )

    input_df, removed_by_stage = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        {},
    )
    for name, _ in corpus_pipeline.STAGES[:-1]:
        output_df = spark.read.parquet(f"{output_dir}/{name}/attempt-1")
        removed_by_stage[name], input_df = [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                input_df.exceptAll(output_df), "doc_id"
            )
        ], output_df
    assert removed_by_stage == {
        "toxicity": [2],
        "exact_dedup": [3, 901, 902, 905, None],
        "near_dedup": [4],
        "decontamination": [5],
    }
    assert [row[:1] for row in packed_rows if row[1] == 0] == collect_sorted_rows(
        input_df, "doc_id"
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, corpus_dir, str(output_dir)))
        == packed_rows
    )


def test_handles_empty_corpus(spark, corpus_of):
    assert corpus_pipeline.run(spark, corpus_of([])).isEmpty()


def test_sql_operator_plans_avoid_python_udfs_and_cross_joins(spark, data_dir, capsys):
    documents_df = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    pii.find_pii(
        documents_df, pii.fit_span_model(pii_examples.generate_example_sentences(spark))
    ).explain()
    decontamination.find_contamination(
        documents_df, documents_df.withColumnRenamed("doc_id", "item_id")
    ).explain()
    licences.find_licences(documents_df).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
