"""Tests for winnowing-based benchmark overlap detection, checked against brute-force n-gram matching."""

import random

import pytest

from gridtally.llm import jobs
from gridtally.llm.decontamination import find_benchmark_overlap
from tests.duck import assert_same_rows, connect
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    make_edge_case_documents,
    generate_prose,
    uses_python_workers,
    table,
    with_clashing_columns,
)
from tests.results import collect_by_key


def items(spark, rows):
    return table(spark, rows, "item_id long, text string")


def reference_overlap(words, benchmark):
    matched_positions, item_ids = set(), set()
    for item_id, item_words in benchmark.items():
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(item_ids)


def test_job_matches_reference_sql_without_python_workers(spark, medium_extract):
    result_df = jobs.benchmark_contamination(spark, medium_extract)
    assert not uses_python_workers(result_df)
    assert_same_rows(
        result_df,
        connect(medium_extract).sql(jobs.BENCHMARK_CONTAMINATION_SQL).to_arrow_table(),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_finds_all_overlaps_with_many_duplicate_hashes(spark, broadcast_bytes):
    rng = random.Random(0)
    corpus = {
        doc_id: rng.choices("aab", k=rng.randrange(60)) for doc_id in range(300)
    } | {300: ["a"] * 40}
    benchmark = {
        length: rng.choices("ab", k=length) for length in (6, 7, 9, 10, 11, 25, 40)
    }
    benchmark |= {1: ["a"] * 12, 4: ["b"] * 4}
    docs_df = documents(
        spark, {doc_id: " ".join(words) for doc_id, words in corpus.items()}
    )
    benchmark_df = items(
        spark, [(item_id, " ".join(words)) for item_id, words in benchmark.items()]
    )

    actual = {
        row.doc_id: (
            row.n_words,
            [position for span in row.spans for position in range(*span)],
            row.item_ids,
        )
        for row in find_benchmark_overlap(
            docs_df, benchmark_df, broadcast_bytes=broadcast_bytes
        ).collect()
    }
    assert actual == {
        doc_id: reference_overlap(words, benchmark) for doc_id, words in corpus.items()
    }


def test_salts_skewed_join_keys_when_benchmark_is_not_broadcast(spark, capsys):
    passage = generate_prose(1, "quoted", length=10)
    docs_df = documents(
        spark,
        {doc_id: passage if doc_id % 4 else "other words" for doc_id in range(8_000)},
    )
    overlap_df = find_benchmark_overlap(
        docs_df, items(spark, [(1, passage)]), broadcast_bytes=0
    )
    overlap_df.explain()
    assert "_salt" in capsys.readouterr().out
    assert collect_by_key(overlap_df, "doc_id", "item_ids") == {
        doc_id: [1] if doc_id % 4 else [] for doc_id in range(8_000)
    }


def test_ignores_only_ascii_case_and_punctuation(spark):
    item_text = "one two three four five six seven eight nine été eleven"
    texts = {
        1: "So: ONE, two-three four\nfive six seven_eight nine été!",
        2: "one two three four five six seven eight nine Été eleven",
        3: "say Quux",
    }
    overlap_df = find_benchmark_overlap(
        documents(spark, texts), items(spark, [(10, item_text), (9, "quux?")])
    )
    assert collect_by_key(overlap_df, "doc_id", "spans", "item_ids") == {
        1: ([(1, 11)], [10]),
        2: ([], []),
        3: ([(1, 2)], [9]),
    }


def test_handles_edge_case_rows(spark):
    suffix = " ".join(LONG_TEXT.split()[-10:])
    benchmark_df = with_clashing_columns(
        items(
            spark,
            [
                (1, suffix),
                (1, suffix),
                (2, None),
                (3, "?!"),
                (None, generate_prose(6, 7)),
            ],
        )
    )
    actual = collect_by_key(
        find_benchmark_overlap(make_edge_case_documents(spark), benchmark_df),
        "doc_id",
        "n_words",
        "spans",
        "item_ids",
    )
    assert actual == {
        **dict.fromkeys([1, 5, 8], (48, [], [])),
        **dict.fromkeys([2, 3, 4], (0, [], [])),
        6: (120_000, [(119_990, 120_000)], [1]),
        7: (48, [(0, 48)], []),
    }


def test_handles_empty_input(spark):
    assert find_benchmark_overlap(
        documents(spark, {1: "two words"}), items(spark, [])
    ).collect() == [(1, 2, [], [])]
    assert find_benchmark_overlap(
        documents(spark, {}), items(spark, [(1, "item")])
    ).isEmpty()
