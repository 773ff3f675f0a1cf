"""Tokenization of documents into chunks of token ids for sequence packing."""

import os
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gridtally.llm.corpus import select_docs_with_id
from gridtally.llm.workers import flat_map_batches

TOKEN_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_MAX_CACHE_BYTES = 24 * 1024 * 1024
_TEXT_BATCH_SIZE = 2_048
_WORDS_PER_CALL = 512
_WORD_SEPARATOR = " \x01 "
_PROBE_TEXT = "One  two,\tit's 3 4.\r\n( five ) \v\fsix "


class Encoder:
    """Encodes texts as token ids, stored as little-endian unsigned 32-bit integers.

    A tokenizer that discards whitespace encodes each word independently, and most words repeat. For such tokenizers,
    the first words seen (which tend to include the frequent ones) and their ids are cached in two compact arrays. This
    is several times faster than encoding full texts. A probe text detects whether per-word encoding is supported.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = _tokenizer(definition)
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())
        self._divider = self._ids_of(_WORD_SEPARATOR)
        self._by_word = self._encode_by_word([_PROBE_TEXT]) == self._encode_whole(
            [_PROBE_TEXT]
        )

    def encode(self, texts: list[str]) -> list[bytes]:
        """Return the token ids of each text, without adding special tokens."""
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        return [self._ids_of(text).tobytes() for text in texts]

    def _encode_by_word(self, texts: list[str]) -> list[bytes]:
        words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        cached_count = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        unique_words = dict_encoded.dictionary
        uncached_batches = [
            unique_words.slice(offset, _WORDS_PER_CALL)
            for offset in range(cached_count, len(unique_words), _WORDS_PER_CALL)
        ]
        word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._encode_new, uncached_batches)]
        )
        if unique_words.nbytes + word_ids.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._word_ids = unique_words, word_ids
        ids_per_text = pa.ListArray.from_arrays(
            words.offsets, word_ids.take(dict_encoded.indices[cached_count:])
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode separator-delimited words in one call, or individually if any word contains the separator."""
        ids = self._ids_of(_WORD_SEPARATOR.join([*words.to_pylist(), ""]))
        is_separator = np.isin(ids, self._divider)
        if is_separator.sum() != len(words):
            return pa.array(self._encode_whole(words.to_pylist()))
        offsets = np.append(
            0, np.cumsum(~is_separator)[is_separator] * TOKEN_DTYPE.itemsize
        ).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(words),
            [None, *map(pa.py_buffer, (offsets, ids[~is_separator]))],
        )

    def _ids_of(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_DTYPE,
        )


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str | Path, max_length: int, end_id: int
) -> DataFrame:
    """Return ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (four bytes each) per token chunk.

    ``end_id`` is appended to each document's tokens. Only documents longer than ``max_length`` are split, into
    full-length chunks and a remainder. Null or empty text yields just ``end_id``. Duplicate rows yield duplicate
    chunks, rows without an id are dropped, and empty input yields an empty result.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    tokenize = partial(_tokenize_batch, definition, max_length, end_id)
    return flat_map_batches(
        select_docs_with_id(docs), tokenize, _PIECE_SCHEMA, _TEXT_BATCH_SIZE
    )


def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    # Each task has a single core, so tokenizer threads would only add contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _tokenize_batch(
    definition: Broadcast,
    max_length: int,
    end_id: int,
    doc_ids: list[int],
    texts: list[str],
) -> Iterator[Iterator[tuple]]:
    rows = []
    eos_bytes = np.array([end_id], TOKEN_DTYPE).tobytes()
    bytes_per_token = TOKEN_DTYPE.itemsize
    for doc_id, ids in zip(doc_ids, _get_encoder(definition.value).encode(texts)):
        ids += eos_bytes
        for chunk_index, start in enumerate(
            range(0, len(ids) // bytes_per_token, max_length)
        ):
            chunk = ids[
                start * bytes_per_token : (start + max_length) * bytes_per_token
            ]
            rows.append(
                (doc_id, chunk_index, start, len(chunk) // bytes_per_token, chunk)
            )
    yield zip(*rows)
