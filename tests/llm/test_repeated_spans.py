"""Tests for substring deduplication against a brute-force reference implementation."""

import random
from itertools import accumulate

import pytest

from gridtally.llm.repeated_spans import (
    SpanRule,
    remove_repeated_spans,
    find_sentence_boundaries,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_prose,
    words,
)
from tests.results import collect_by_key


def reference_dedup(corpus, rule):
    seen, result = set(), {}
    for doc_id, sentences in sorted(corpus.items()):
        duplicate_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:end])
                word_count = len(" ".join(span).split())
                if span in seen and (
                    word_count >= rule.long_words
                    or len(span) >= rule.sentences
                    and word_count >= rule.min_words
                ):
                    duplicate_indices.update(range(start, end))
                seen.add(span)
        result[doc_id] = " ".join(
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
        )
    return result


def test_splits_sentences_at_terminal_punctuation_and_line_breaks():
    text = ' Pi is 3.14, see a.b.org. "Really?!" Yes\nnext line… 好。End'
    boundaries = find_sentence_boundaries(text)
    actual = [text[start:end] for start, end in zip(boundaries, boundaries[1:])]
    assert actual == [
        "Pi is 3.14, see a.b.org. ",
        '"Really?!" ',
        "Yes\n",
        "next line… ",
        "好。",
        "End",
    ]


def test_sentence_includes_symbols_after_terminal_punctuation():
    sentences = ["**Bold.** ", "_Slanted!_ ", "Noted.†‡ ", "So...?!🙂 ", "End"]
    assert find_sentence_boundaries("".join(sentences)) == [
        0,
        *accumulate(map(len, sentences)),
    ]


def test_scans_long_punctuation_symbol_and_letter_sequences_in_linear_time():
    for text in ("." * 500_000, ".#" * 250_000, "x" * 500_000):
        assert find_sentence_boundaries(text) == [0, 500_000]


def test_removes_duplicate_span_from_unpunctuated_text(spark):
    passage = words(150, "spoken")
    unique_texts = [" ".join(words(80, seed)) for seed in range(5)]
    texts = {
        1: " ".join([unique_texts[0], *passage, unique_texts[1]]),
        2: " ".join([unique_texts[2], *passage, unique_texts[3]]),
        3: unique_texts[4],
    }
    actual = collect_by_key(
        remove_repeated_spans(documents(spark, texts)), "doc_id", "text"
    )
    assert (actual[1], actual[3]) == (texts[1], texts[3])
    assert actual[2].startswith(unique_texts[2]) and actual[2].endswith(unique_texts[3])
    assert len(actual[2].split()) < 2 * 80 + 30


def test_deduplication_matches_brute_force_reference(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(0)
    rule = SpanRule(sentences=3, min_words=8, long_words=14)
    sentence_pool = [
        generate_prose(1, seed, length=length)
        for seed, length in enumerate([1, 1, 2, 2, 3, 3, 4, 5, 6, 7, 9, 15])
    ]
    corpus = {
        doc_id: rng.choices(sentence_pool, k=rng.randrange(14)) for doc_id in range(120)
    }
    docs = documents(
        spark, {doc_id: " ".join(sentences) for doc_id, sentences in corpus.items()}
    ).repartition(5)
    assert collect_by_key(
        remove_repeated_spans(docs, rule), "doc_id", "text"
    ) == reference_dedup(corpus, rule)


def test_keeps_only_first_occurrence_of_span(spark):
    passage = generate_prose(7, "passage")
    footer = "Thanks. Come again. Bye."
    unique_texts = [generate_prose(2, seed) for seed in range(5)]
    texts = {
        9: f"{unique_texts[0]} {passage.upper()}\n{unique_texts[1]}\n{footer}",
        4: f"{unique_texts[2]}\n{passage}\n{footer}",
        6: f"{unique_texts[3]}  {unique_texts[4]}\n{footer}\n",
    }
    actual = collect_by_key(
        remove_repeated_spans(documents(spark, texts)),
        "doc_id",
        "text",
        "removed_chars",
    )
    assert actual == {
        9: (f"{unique_texts[0]}\n{unique_texts[1]}\n{footer}", len(passage) + 1),
        4: (texts[4], 0),
        6: (texts[6], 0),
    }


# These passages are synthetic test data.
@pytest.mark.parametrize(
    ("passage", "courtesy"),
    [
        (
            "今天早上河边起了大雾。渡船只好停在码头。乘客们都在茶馆里等候。",
            "是的。不是。也许。",
        ),
        (
            "けさは川に霧が出ました。フェリーは止まっています。みんなお茶を飲んでいます。",
            "はい。いいえ。たぶん。",
        ),
        (
            "เช้านี้มีหมอกลงหนามากที่ริมแม่น้ำ\nเรือข้ามฟากจึงต้องจอดรออยู่ที่ท่า\nผู้โดยสารทุกคนนั่งรอกันในร้านน้ำชา\n",
            "ใช่\nไม่ใช่\nอาจจะ",
        ),
    ],
    ids=["Chinese", "Japanese", "Thai"],
)
def test_deduplicates_unspaced_scripts_but_keeps_short_spans(spark, passage, courtesy):
    texts = {
        1: passage,
        2: passage,
        3: f"前言。\n{passage}后记。",
        4: courtesy,
        5: courtesy,
    }
    actual = collect_by_key(
        remove_repeated_spans(documents(spark, texts)), "doc_id", "text"
    )
    assert actual == texts | {2: "", 3: "前言。\n后记。"}


def test_removes_duplicate_span_from_text_without_spaces_or_punctuation(spark):
    rng = random.Random(0)
    passage, *unique_texts = (
        "".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(200))
        for _ in range(5)
    )
    texts = {
        1: unique_texts[0] + passage + unique_texts[1],
        2: unique_texts[2] + passage + unique_texts[3],
        3: generate_prose(4, 0),
        4: f"好。{generate_prose(4, 0)}",
    }
    actual = collect_by_key(
        remove_repeated_spans(documents(spark, texts)), "doc_id", "text"
    )
    assert (actual[1], actual[3], actual[4]) == (texts[1], texts[3], "好。")
    assert actual[2].startswith(unique_texts[2]) and actual[2].endswith(unique_texts[3])
    assert len(actual[2]) < 2 * 200 + 30


def test_scans_long_cjk_punctuation_sequence_in_linear_time():
    assert find_sentence_boundaries("・" * 500_000) == [0, 500_000]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    result = remove_repeated_spans(docs)
    expected = [
        (doc_id, "" if doc_id == 8 else text, "extra")
        for doc_id, text, *_ in EDGE_CASE_ROWS
        if doc_id
    ]
    assert result.columns == docs.columns
    assert (
        result.select("doc_id", "text", "cuts").orderBy("doc_id").collect() == expected
    )


def test_handles_empty_input(spark):
    assert remove_repeated_spans(documents(spark, {})).isEmpty()
