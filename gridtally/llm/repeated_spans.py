"""Substring deduplication: remove spans of sentences that occur earlier anywhere in the corpus."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.corpus import select_docs_with_id, sanitize_text
from gridtally.llm.workers import flat_map_batches, make_row_udf
from gridtally.operators.joins import lookup
from gridtally.session import materialize

_SENTENCE_END = re.compile(
    r"[.!?…。！？\n](?:(?<=\n)\s*|(?<=[。！？])[。！？」”]*\s*|(?:[^\w\s.!?…]|_)*+\s+)"
)
_RUN_ON_CHARS, _USUAL_PART_WORDS = 400, 6

# Scripts without spaces between words: Han, kana, Bopomofo and Yi; then Thai, Lao, Tibetan, Burmese and Khmer.
_SYLLABLES = r"\u3005-\u3007\u3041-\u312f\u31f0-\u31ff\u3400-\u4dbf\u4e00-\ua48c\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_UNSPACED_LETTERS = r"\u0e01-\u0e3a\u0e40-\u109f\u1780-\u17ff"
_UNSPACED_SCRIPT = re.compile(f"[{_SYLLABLES}{_UNSPACED_LETTERS}]")
_PUNCTUATION = r"[^\w\s]*+"
_WORD = re.compile(
    rf"(?=\S)({_PUNCTUATION}(?:[{_SYLLABLES}]{_PUNCTUATION}|(?:[{_UNSPACED_LETTERS}]{_PUNCTUATION}){{1,3}}|[^\s{_SYLLABLES}{_UNSPACED_LETTERS}]*))\s*"
)

# With 96-bit digests, no hash collisions are expected among the trillions of spans in a 100 TB corpus.
_DIGEST_DTYPE = np.dtype([("high", "i8"), ("low", "i4"), ("unused", "i4")])
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SPAN_SCHEMA = "doc_id long, digest_high long, digest_low int, start int, end int, seen_in_document boolean"


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds at which a span of consecutive sentences is unlikely to repeat by chance.

    A span qualifies if it has at least ``sentences`` sentences and ``min_words`` words, which excludes text such as
    "Yes. No. Maybe." To handle sparse punctuation, a span with fewer sentences also qualifies if it has at least
    ``long_words`` words.

    In scripts without spaces between words, each Chinese or Japanese character counts as one word, as do three letters
    of a script such as Thai.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30

    def shortest_runs(self, word_counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest qualifying span that starts at each sentence and the shortest that ends at each.

        Spans are returned as arrays of start and exclusive end sentence indices. Any longer qualifying span is fully
        covered by the returned spans that it contains.
        """
        count = len(word_counts)
        cum_words = np.cumsum([0, *word_counts])
        idx = np.arange(count + 1)
        min_ends, long_ends = (
            np.searchsorted(cum_words, cum_words + n)
            for n in (self.min_words, self.long_words)
        )
        min_starts, long_starts = (
            np.searchsorted(cum_words, cum_words - n, "right") - 1
            for n in (self.min_words, self.long_words)
        )
        ends = np.minimum(np.maximum(idx + self.sentences, min_ends), long_ends)
        starts = np.maximum(np.minimum(idx - self.sentences, min_starts), long_starts)
        encoded_spans = np.union1d(
            (idx * (count + 1) + ends)[ends <= count],
            (starts * (count + 1) + idx)[starts >= 0],
        )
        return np.divmod(encoded_spans, count + 1)


def find_sentence_boundaries(text: str) -> list[int]:
    """Return the start offset of each sentence, followed by the end offset of the last one.

    A sentence includes any quotes, symbols and whitespace after its closing punctuation. Sentences over 400 characters,
    as in transcripts, are also split about every six words. Split points are content-defined, based on word hashes, so
    a passage is split the same way regardless of its position.
    """
    start = len(text) - len(text.lstrip())
    bounds = [start, *(match.end() for match in _SENTENCE_END.finditer(text, start))]
    if bounds[-1] < len(text):
        bounds.append(len(text))
    split_points = [
        word.end()
        for start, end in pairwise(bounds)
        if end - start > _RUN_ON_CHARS
        and len(" ".join(text[start:end].split())) > _RUN_ON_CHARS
        for word in _WORD.finditer(text, start, end)
        if word.end() < end
        and xxhash.xxh32_intdigest(word[1].lower().encode()) % _USUAL_PART_WORDS == 0
    ]
    return sorted(bounds + split_points)


def find_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` (in code points) for every occurrence of a span after its first.

    Occurrences are ordered by ``doc_id``, then by offset. Matching ignores case and whitespace differences. Only
    digests are shuffled. Map-side aggregation and a salted join handle skew, such as a passage that appears in a third
    of the corpus.
    """
    spans = materialize(
        flat_map_batches(
            select_docs_with_id(docs), partial(_hash_spans, rule), _SPAN_SCHEMA
        )
    )
    first_in_doc = spans.filter(~F.col("seen_in_document")).drop("seen_in_document")
    id_ranges = first_in_doc.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    shared_digests = materialize(id_ranges.filter("first_id < last_id").drop("last_id"))
    cross_doc_duplicates = lookup(
        first_in_doc, shared_digests, _DIGEST_COLUMNS, "inner"
    ).filter("doc_id > first_id")
    output_columns = ["doc_id", "start", "end"]
    return cross_doc_duplicates.select(*output_columns).union(
        spans.filter("seen_in_document").select(*output_columns)
    )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``docs`` and add a ``removed_chars`` column.

    Null texts, empty texts and texts without repeated spans are unchanged; a text with only repeated spans becomes
    empty. Texts are processed in full regardless of length. Rows that share a ``doc_id`` are treated as copies of one
    document and have the same spans removed. Rows with a null id are dropped, and empty input returns an empty result.
    An existing ``removed_chars`` column is overwritten, and all other columns are preserved.
    """
    spans = find_repeated_spans(docs, rule)
    doc_spans = materialize(
        spans.groupBy("doc_id").agg(
            F.collect_set(F.array("start", "end")).alias("cuts")
        )
    )
    joined = docs.filter(F.isnotnull("doc_id")).join(
        doc_spans, docs["doc_id"] == doc_spans["doc_id"], "left"
    )
    affected_text = F.when(doc_spans["cuts"].isNotNull(), sanitize_text("text"))
    # Marked nondeterministic only to stop Spark from evaluating the UDF twice when the result is filtered downstream.
    remove_spans_udf = make_row_udf(
        docs.sparkSession, _cut, "string"
    ).asNondeterministic()
    text = F.coalesce(remove_spans_udf(affected_text, doc_spans["cuts"]), docs["text"])
    return (
        joined.withColumns({"text": text, "removed_chars": F.length(docs["text"])})
        .drop(doc_spans["doc_id"], doc_spans["cuts"])
        .withColumn(
            "removed_chars",
            F.coalesce(F.col("removed_chars") - F.length("text"), F.lit(0)).cast(
                "long"
            ),
        )
    )


def _hash_spans(
    rule: SpanRule, doc_ids: list[int], texts: list[str]
) -> Iterator[tuple]:
    digests = []
    starts = []
    ends = []
    seen_in_doc = []
    for text in texts:
        bounds = find_sentence_boundaries(text)
        tokenize = (
            str.split
            if text.isascii() or not _UNSPACED_SCRIPT.search(text)
            else _WORD.findall
        )
        words = [tokenize(text[start:end].lower()) for start, end in pairwise(bounds)]
        sentences = [" ".join(sentence).encode() for sentence in words]
        start_indices, end_indices = rule.shortest_runs(list(map(len, words)))
        doc_digests = [
            xxhash.xxh3_128_digest(b"\n".join(sentences[start:end]))
            for start, end in zip(start_indices.tolist(), end_indices.tolist())
        ]
        first_index: dict[bytes, int] = {}
        seen_in_doc += [
            first_index.setdefault(digest, i) != i
            for i, digest in enumerate(doc_digests)
        ]
        digests += doc_digests
        offsets = np.array(bounds, np.int32)
        starts.append(offsets[start_indices])
        ends.append(offsets[end_indices])
    keys = np.frombuffer(b"".join(digests), _DIGEST_DTYPE)
    span_doc_ids = np.repeat(doc_ids, list(map(len, starts)))
    yield span_doc_ids, keys["high"], keys["low"], np.concatenate(
        starts
    ), np.concatenate(ends), seen_in_doc


def _cut(text: str | None, cuts: list[list[int]] | None) -> str | None:
    """Remove the ``cuts`` ranges from ``text``, keeping a line break where a removed range separated two lines."""
    if cuts is None:
        return None
    segments, cursor = [], 0
    for start, end in sorted(cuts):
        if start > cursor:
            segments.append(text[cursor:start])
        if segments and not segments[-1].endswith("\n") and "\n" in text[start:end]:
            segments[-1] = segments[-1].rstrip() + "\n"
        cursor = max(cursor, end)
    return (
        "".join(segments) + text[cursor:]
        if cursor < len(text)
        else "".join(segments).rstrip()
    )
