"""Tests for token counts against the reference tokenizers."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from gridtally.llm import jobs
from gridtally.llm.corpus import resolve_tokenizer_path
from gridtally.llm.token_counts import (
    ModelCounter,
    UnigramCounter,
    count_tokens,
    get_piece_scores,
    compute_zipf_scores,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    stored,
)
from tests.results import collect_by_key

# Use few distinct scores so that many segmentations tie.
SCORES = st.sampled_from([-1.0, -2.0, -3.0])
VOCABULARIES = st.dictionaries(
    st.text("ab▁é.\n", min_size=1, max_size=3), SCORES, min_size=1
)


def make_unigram_tokenizer(scores, byte_fallback=True):
    min_score = min(scores.values())
    special_tokens = [
        "<unk>",
        *(f"<0x{byte:02X}>" for byte in range(256 * byte_fallback)),
    ]
    return Unigram(
        [*((piece, min_score) for piece in special_tokens), *scores.items()],
        0,
        byte_fallback,
    )


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(jobs.COUNTING_VOCABULARY))
    )


@pytest.fixture(scope="module")
def true_counts(model):
    unigram_tokenizer = make_unigram_tokenizer(
        compute_zipf_scores(get_piece_scores(model))
    )
    return lambda text: (
        len(unigram_tokenizer.tokenize(model.normalize(text or ""))),
        len(model.encode(text or "")),
    )


@pytest.fixture(scope="module")
def counter():
    return ModelCounter(resolve_tokenizer_path(jobs.COUNTING_VOCABULARY).read_bytes())


@given(VOCABULARIES, st.text("ab▁é.\n好", max_size=12), st.booleans())
@settings(max_examples=400, deadline=None)
def test_matches_unigram_tokenizer_on_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    tokens = make_unigram_tokenizer(scores, byte_fallback).tokenize(text)
    unigram_counter = UnigramCounter(scores, byte_fallback)
    assert (
        unigram_counter.count(text)
        == sum(map(unigram_counter.count, unigram_counter.words(text)))
        == len(tokens)
    )


def test_tie_break_prefers_longer_last_piece():
    assert UnigramCounter({"a": -1.0, "b": -1.0, "ab": -2.0}, False).count("ab") == 1
    assert (
        UnigramCounter(
            {"a": -1.0, "b": -1.0, "abc": -3.0, "cd": -2.0, "d": -1.0}, False
        ).count("abcd")
        == 3
    )


@given(
    text=st.text(
        st.sampled_from("the ring  \n\t.,0É好🙂▁") | st.characters(codec="utf-8"),
        max_size=60,
    )
)
@settings(max_examples=300, deadline=None)
def test_counts_match_reference_tokenizers_on_arbitrary_text(
    counter, true_counts, text
):
    assert counter.count(text) == true_counts(text)


def test_job_counts_match_reference_tokenizers(spark, small_extract, true_counts):
    texts = stored(small_extract, "documents", "doc_id", "text")
    actual = collect_by_key(
        jobs.unigram_token_counts(spark, small_extract),
        "doc_id",
        "n_unigram_tokens",
        "n_bpe_tokens",
    )
    assert actual == {doc_id: true_counts(text) for doc_id, text in texts.items()}


def test_handles_edge_case_rows_and_empty_input(spark, true_counts):
    tokenizer_path = resolve_tokenizer_path(jobs.COUNTING_VOCABULARY)
    result = count_tokens(make_edge_case_documents(spark), tokenizer_path).select(
        "doc_id", "n_unigram_tokens", "n_bpe_tokens", "words"
    )
    assert result.collect() == [
        (doc_id, *true_counts(text), "extra") for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert count_tokens(documents(spark, {}), tokenizer_path).collect() == []
