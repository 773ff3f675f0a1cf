"""End-to-end and per-stage edge case tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    ids,
    make_edge_case_documents,
    generate_prose,
    table,
)
from tests.results import collect_by_key

STAGES = dict(corpus_pipeline.STAGES)
QUESTION = generate_prose(6, 5)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    table(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return path


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, folder, tmp_path
):
    original = generate_prose(400, "original")
    shared_passage = generate_prose(8, "passage")
    unique_text = generate_prose(10, "own")
    texts = {
        1: original,
        2: "1234 5678",
        3: f"{original} One more.",
        4: f"{generate_prose(10, 'first')}\n{shared_passage}",
        5: f"{shared_passage}\n{unique_text}",
        6: f"{generate_prose(10, 'leak')} {QUESTION}",
        7: shared_passage,
    }
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, folder, str(tmp_path))

    stage_dfs = [spark.read.parquet(str(tmp_path / name)) for name in STAGES]
    expected_ids_by_stage = [
        [1, 3, 4, 5, 6, 7],
        [1, 4, 5, 6, 7],
        [1, 4, 5, 6],
        [1, 4, 5],
        [1, 4, 5],
    ]
    assert [sorted(ids(df)) for df in stage_dfs] == expected_ids_by_stage
    expected_texts = {1: original, 4: texts[4], 5: unique_text}
    assert collect_by_key(stage_dfs[3], "doc_id", "text", "n_chars") == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    assert stage_dfs[3].dtypes == documents(spark, {}).dtypes
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [1, 5, 6, 7, 7, 8]),
        ("simhash_near_dedup", [1, 2, 5, 6, 7]),
        ("substring_dedup", [1, 2, 3, 4, 5, 6, 7, 7]),
        ("benchmark_decontamination", [1, 2, 3, 4, 6, 7, 7, 8]),
    ],
)
def test_stage_handles_edge_case_rows(spark, folder, stage, kept):
    docs_df = make_edge_case_documents(spark)
    result_df = STAGES[stage](spark, docs_df, folder)
    input_rows_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert result_df.dtypes == docs_df.dtypes
    assert result_df.orderBy("doc_id").collect() == [
        input_rows_by_id[doc_id] for doc_id in kept
    ]


def test_packing_stage_handles_edge_case_rows(spark, folder):
    assert set(
        ids(STAGES["best_fit_packing"](spark, make_edge_case_documents(spark), folder))
    ) == set(range(1, 9))


@pytest.mark.parametrize("stage", STAGES)
def test_stage_handles_empty_input(spark, folder, stage):
    assert STAGES[stage](spark, documents(spark, {}), folder).collect() == []
