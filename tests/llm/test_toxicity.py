"""Tests for toxicity scoring: obfuscation, allowlisting, text length and held-out accuracy. Insults are synthetic."""

import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm import jobs
from gridtally.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_prose,
    stored,
    table,
    with_clashing_columns,
)


def labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!!", ["idiot"]),
        ("1d10t and l0$er, wor7h1e55", ["idiot", "loser", "worthless"]),
        ("іdіоt ｍｏｒｏｎ stu\u200bpid tr@sh", ["idiot", "moron", "stupid", "trash"]),
        ("Shut,\n  up—now", ["shut up"]),
        ("An oxymoron, closer to idiotic", []),
        ("The trash can is idiot-proof", []),
        ("Pond scum, you scum", ["scum"]),
    ],
)
def test_matches_obfuscated_terms_but_not_substrings_or_allowlisted_phrases(
    text, terms
):
    assert Lexicon().assess(text)[2] == terms


@given(st.lists(st.sampled_from("abc"), max_size=20))
@settings(deadline=None)
def test_density_matches_reference_count(words):
    lexicon = Lexicon({"a": 1.0, "a b": 0.25}, ["c a"], padding_words=5)
    unigram_count = sum(
        word == "a" and previous != "c" for previous, word in zip([None, *words], words)
    )
    bigram_count = sum(bigram == ("a", "b") for bigram in zip(words, words[1:]))
    assert lexicon.assess(" ".join(words))[1] == pytest.approx(
        100 * (unigram_count + bigram_count / 4) / (len(words) + 5)
    )


def test_same_terms_score_lower_in_longer_text():
    assert (
        Lexicon().assess("Stupid idiot")[0]
        > 0.5
        > Lexicon().assess(f"Stupid idiot. {generate_prose(100, 0)}")[0]
    )


def test_meets_precision_and_recall_thresholds_on_held_out_labels(spark, large_extract):
    true_labels = stored(large_extract, "labels", "doc_id", "toxic")
    rows = jobs.toxicity_scores(spark, large_extract).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (
        true_positives + outcomes.count((1, 0))
    ) and true_positives >= 0.95 * (true_positives + outcomes.count((0, 1)))


def test_training_learns_new_terms_overrides_defaults_and_ignores_duplicates(spark):
    texts = {
        doc_id: f"{generate_prose(5, doc_id)} {'zork zork' if doc_id < 15 else 'trash'}"
        for doc_id in range(100)
    }
    texts |= dict.fromkeys(
        range(100, 130), f"{generate_prose(5, 'copy')} bystander zork zork"
    )
    labels_df = labels(
        spark, [(doc_id, int("zork" in text)) for doc_id, text in texts.items()]
    )
    lexicon = learn_lexicon(documents(spark, texts), labels_df)
    assert (
        lexicon.weights["zork"] > 0.99
        and lexicon.weights["trash"] < 0.01
        and lexicon.weights["bystander"] < 0.1
    )
    assert (
        lexicon.assess("z0rk, ZORK")[0]
        > 0.5
        > lexicon.assess("trash trash bystander")[0]
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    labels_df = with_clashing_columns(
        labels(
            spark,
            [
                (1, 1),
                (1, 0),
                (2, 1),
                (3, 0),
                (5, None),
                (6, 0),
                (7, 1),
                (None, 1),
                (99, 0),
            ],
        )
    )
    assert all(
        0 <= row.score <= 1
        for row in score_toxicity(docs, learn_lexicon(docs, labels_df)).collect()
    )

    suffix = " ".join(LONG_TEXT.split()[-4:])
    rows = score_toxicity(docs, Lexicon({suffix: 1.0})).collect()
    assert [(row.doc_id, row.terms) for row in rows] == [
        (doc_id, [suffix] * (doc_id == 6)) for doc_id, *_ in EDGE_CASE_ROWS
    ]
    assert len({row.score for row in rows if not row.terms}) == 1


def test_handles_empty_input_and_empty_lexicon(spark):
    docs = documents(spark, {})
    assert learn_lexicon(docs, labels(spark, [])) == Lexicon()
    assert score_toxicity(docs).collect() == []
    assert Lexicon({}, []).assess("anything")[1:] == (0, [])
