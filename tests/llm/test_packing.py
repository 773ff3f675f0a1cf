"""Tests for sequence packing, checked against brute-force subset sums and the reference tokenizer."""

import zlib
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridtally.llm import jobs, packing
from gridtally.llm.corpus import resolve_tokenizer_path
from gridtally.llm.tokenization import TOKEN_DTYPE, Encoder, tokenize_pieces
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_prose,
    stored,
    table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(jobs.PACKING_TOKENIZER)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=[jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = resolve_tokenizer_path(request.param).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_pieces(texts, tokenize):
    for doc_id, text in texts:
        ids = np.array(tokenize(text), TOKEN_DTYPE)
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            yield doc_id, piece_index, start, len(
                ids[start : start + 2048]
            ), zlib.crc32(ids[start : start + 2048])


def sequence_lengths(rows):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    lengths = []
    for _, pieces in groupby(sorted_rows, key=lambda row: row.sequence_id):
        lengths.append(0)
        for piece in pieces:
            assert piece.offset == lengths[-1]
            lengths[-1] += piece.length
    return lengths


@given(st.lists(st.integers(1, 30), max_size=9))
@settings(deadline=None)
def test_each_bin_contains_longest_remaining_piece_with_minimum_slack(lengths):
    remaining = Counter(lengths)
    for pattern, num_bins in packing.minimum_slack_bins(Counter(lengths), 30):
        for _ in range(num_bins):
            *others, longest = sorted(remaining.elements())
            sums = [
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            ]
            assert pattern <= remaining and longest in pattern
            assert sum(pattern.elements()) == max(
                total for total in sums if total <= 30
            )
            remaining -= pattern
    assert not remaining


def test_minimum_slack_beats_best_fit_decreasing_and_scales_to_billions_of_pieces():
    plan = list(packing.minimum_slack_bins({3: 2 * 10**9, 2: 4 * 10**9}, 7))
    assert plan == [({3: 1, 2: 2}, 2 * 10**9)]


@given(
    parts=st.lists(
        st.text(max_size=6)
        | st.sampled_from([*" \n\x01.,!a'\u0301Σ", "'s", "<|endoftext|>"])
    )
)
@settings(deadline=None)
def test_word_cache_does_not_change_token_ids(encoders, parts):
    encoder, tokenizer = encoders
    (ids,) = encoder.encode(["".join(parts)])
    assert (
        np.frombuffer(ids, TOKEN_DTYPE).tolist()
        == tokenizer.encode("".join(parts), add_special_tokens=False).ids
    )


def test_job_packs_all_pieces_with_near_optimal_sequence_count(
    spark, medium_extract, token_ids
):
    rows = jobs.best_fit_packing(spark, medium_extract).collect()
    texts = stored(medium_extract, "documents", "doc_id", "text")
    assert sorted(row[:5] for row in rows) == sorted(
        reference_pieces(texts.items(), token_ids)
    )
    lengths = sequence_lengths(rows)
    assert max(lengths) <= 2048 and len(lengths) <= sum(lengths) // 2048 + 2


def test_document_tokens_round_trip_through_packed_sequences(spark, token_ids):
    texts = {doc_id: generate_prose(doc_id, doc_id, length=3) for doc_id in range(12)}
    pieces_df = tokenize_pieces(
        documents(spark, texts), resolve_tokenizer_path(jobs.PACKING_TOKENIZER), 32, 0
    )
    packed_df = packing.pack_pieces(pieces_df, 32)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_DTYPE)
        for row in packing.assemble_sequences(packed_df).collect()
    }
    reconstructed = {doc_id: [] for doc_id in texts}
    for row in sorted(packed_df.collect()):
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert reconstructed == {doc_id: token_ids(text) for doc_id, text in texts.items()}


def test_sequences_contain_token_ids_and_document_offsets(spark, tmp_path, token_ids):
    documents(spark, {1: "Short.", 2: "A longer one."}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (sequence,) = jobs.training_sequences(spark, str(tmp_path)).collect()
    assert np.frombuffer(sequence.ids, TOKEN_DTYPE).tolist() == token_ids(
        "A longer one."
    ) + token_ids("Short.")
    assert (sequence.doc_ids, sequence.offsets) == ([2, 1], [0, 5])


def test_breaks_ties_by_doc_id_and_leaves_invalid_pieces_unassigned(spark):
    rows = [
        (4, 0, 5),
        (3, 0, 5),
        (2, 0, 5),
        (None, None, 5),
        (5, 0, None),
        (6, 0, 0),
        (7, 0, 11),
    ]
    packed_df = packing.pack_pieces(
        with_clashing_columns(
            table(spark, rows, "doc_id long, piece int, length int")
        ).repartition(3),
        10,
    )
    actual = {
        row.doc_id: (row.sequence_id, row.offset, row.number)
        for row in packed_df.collect()
    }
    expected_positions = {
        None: (0, 0),
        2: (0, 5),
        3: (1, 0),
        4: (1, 5),
    } | dict.fromkeys([5, 6, 7], (None, None))
    assert actual == {
        doc_id: (*position, "extra") for doc_id, position in expected_positions.items()
    }


def test_handles_edge_case_rows(spark, token_ids):
    rows = jobs.packing_manifest(make_edge_case_documents(spark)).collect()
    assert sorted(row[:5] for row in rows) == sorted(
        reference_pieces([row[:2] for row in EDGE_CASE_ROWS if row[0]], token_ids)
    )
    assert max(sequence_lengths(rows)) == 2048


def test_handles_empty_input(spark):
    assert jobs.packing_manifest(documents(spark, {})).collect() == []
