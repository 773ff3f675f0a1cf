"""Token counting without materializing tokens, using Aho-Corasick vocabulary matching and a Viterbi search."""

import math
import re
import string
from collections.abc import Callable, Collection, Iterator, Mapping
from functools import lru_cache, partial
from pathlib import Path

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from gridtally.llm.corpus import sanitize_text
from gridtally.llm.workers import make_batch_udf

_UNKNOWN_PENALTY = 10.0
_REMEMBERED_WORDS = 1_000_000
_LONGEST_REMEMBERED = 40
_HALF = 1 << 32
# An out-of-vocabulary character. Wrapping a word in it prevents a dummy prefix space and merges across its boundaries.
_SENTINEL = "\uffff"


class UnigramCounter:
    """Counts the pieces in the best segmentation of normalised text, where ``▁`` represents a space.

    Follows unigram tokenizer rules: the path with the highest sum of ``scores`` is chosen, with ties going to the path
    whose last piece starts earliest. An out-of-vocabulary character scores ten below the lowest-scoring piece. With
    ``byte_fallback`` it counts as one token per UTF-8 byte; otherwise, a run of such characters is one token. Scores
    are summed in double precision.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown = (1, min(scores.values()) - _UNKNOWN_PENALTY)
        self._byte_fallback = byte_fallback
        self._word = _build_word_pattern(scores, byte_fallback)

    def words(self, text: str) -> list[str]:
        """Split text at boundaries that no token can span, so the per-word counts sum to the total."""
        return self._word.findall(text)

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_piece, unknown_end = self._unknown, -1
        iter_matches = (
            self._automaton.iter
            if self._characters.issuperset(text)
            else self._matches_with_unknown
        )
        # Matches are ordered by end position, then longest first, so tie-breaking requires a strict comparison.
        for last_index, piece in iter_matches(text):
            end = last_index + 1
            start = end - piece[0]
            if (score := best_scores[start] + piece[1]) > best_scores[end]:
                best_scores[end] = score
                if piece is unknown_piece:
                    token_count = (
                        len(text[last_index].encode())
                        if self._byte_fallback
                        else int(unknown_end != start)
                    )
                    counts[end], unknown_end = counts[start] + token_count, end
                else:
                    counts[end] = counts[start] + 1
        return counts[-1]

    def _matches_with_unknown(
        self, text: str
    ) -> Iterator[tuple[int, tuple[int, float]]]:
        matches = self._automaton.iter(text)
        match = next(matches, None)
        for index, character in enumerate(text):
            while match and match[0] == index:
                yield match
                match = next(matches, None)
            if character not in self._characters:
                yield index, self._unknown


class _BoundedCache(dict):
    """Caches a function's results for the first words seen, which tend to include the frequent ones. Never evicts."""

    def __init__(self, func: Callable[[str], int]) -> None:
        super().__init__()
        self._function = func

    def __missing__(self, word: str) -> int:
        result = self._function(word)
        if len(self) < _REMEMBERED_WORDS and len(word) <= _LONGEST_REMEMBERED:
            self[word] = result
        return result


class ModelCounter:
    """Computes the counts for :func:`count_tokens` from a serialized model, caching results for frequent words."""

    def __init__(self, content: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=content)
        scores = get_piece_scores(model)
        byte_fallback = model.is_byte(model.piece_to_id("<0x00>"))
        self._merges = all(score.is_integer() for score in scores.values())
        self._unigrams = UnigramCounter(
            compute_zipf_scores(scores) if self._merges else scores, byte_fallback
        )
        self._fence_tokens = len(model.encode(f"{_SENTINEL}a{_SENTINEL}")) - 1
        self._word_counts = _BoundedCache(self._both_counts)

    def count(self, text: str) -> tuple[int, int | None]:
        """Return the unigram and BPE token counts of raw text. The BPE count is ``None`` for a unigram model."""
        packed_counts = sum(
            map(
                self._word_counts.__getitem__,
                self._unigrams.words(self._model.normalize(text)),
            )
        )
        return packed_counts % _HALF, packed_counts // _HALF if self._merges else None

    def _both_counts(self, word: str) -> int:
        """Pack the unigram and BPE counts into the low and high bits of one integer, so a single sum adds both."""
        bpe_count = (
            len(self._model.encode(f"{_SENTINEL}{word}{_SENTINEL}"))
            - self._fence_tokens
            if self._merges
            else 0
        )
        return self._unigrams.count(word) + _HALF * bpe_count


def count_tokens(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Add ``n_unigram_tokens`` and ``n_bpe_tokens``, the token counts of ``text`` under a SentencePiece model.

    Text is normalised using the model's rules, and no BOS or EOS token is added. For a unigram model, the unigram
    count matches the tokenizer and the BPE count is null. For a BPE model, the unigram count uses the model's pieces
    with :func:`compute_zipf_scores`, and the BPE count comes from the tokenizer itself, since no choice of unigram
    scores can reproduce it.

    Null and empty texts have zero tokens, and texts are never truncated. Each input row yields one output row
    regardless of its id, without a shuffle. Existing count columns are overwritten, and other columns are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        Path(model_file).read_bytes()
    )
    counts = make_batch_udf(
        docs.sparkSession, partial(_count_batch, broadcast_model), "array<long>"
    )(sanitize_text("text"))
    return docs.withColumns({"n_unigram_tokens": counts[0], "n_bpe_tokens": counts[1]})


def get_piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Return the score of each non-special piece: a log-probability, or an integer rank for a BPE model."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    regular_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    return {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in regular_ids
    }


def compute_zipf_scores(priorities: Mapping[str, float]) -> dict[str, float]:
    """Convert piece ranks to log-probabilities using Zipf's law, in single precision to match model files."""
    weights = 1 / np.arange(1, len(priorities) + 1)
    scores = np.log(weights / weights.sum()).astype(np.float32)
    return dict(
        zip(sorted(priorities, key=priorities.get, reverse=True), scores.tolist())
    )


def _build_word_pattern(pieces: Collection[str], byte_fallback: bool) -> re.Pattern:
    """Build a regex that splits at spaces, punctuation and newlines wherever no token could span the boundary."""
    delimiters = [
        delimiter
        for delimiter in f"▁\n{string.punctuation}"
        if byte_fallback or delimiter in pieces
    ]
    bigrams = {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}

    def build_char_class(characters: Collection[str]) -> str:
        return f"[{re.escape(''.join(characters))}]" if characters else r"[^\s\S]"

    non_delimiters = f"[^{re.escape(''.join(delimiters))}]*+" if delimiters else ".*+"
    attached_delimiter = f"(?<={build_char_class({first for first, second in bigrams if second in delimiters})}){build_char_class(delimiters)}"
    standalone_delimiter = build_char_class(
        set(delimiters) - {first for first, _ in bigrams}
    )
    return re.compile(
        f"{standalone_delimiter}|.{non_delimiters}(?:{attached_delimiter}{non_delimiters})*+",
        re.DOTALL,
    )


@lru_cache(maxsize=1)
def _get_counter(content: bytes) -> ModelCounter:
    return ModelCounter(content)


def _count_batch(
    content: Broadcast, texts: list[str]
) -> Iterator[tuple[int, int | None]]:
    return map(_get_counter(content.value).count, texts)
