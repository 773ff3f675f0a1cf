"""Benchmark contamination detection using winnowing (Schleimer et al., 2003), built on Spark SQL functions.

Each window of ``span`` words contains several shorter k-grams, and the smallest k-gram hash is its fingerprint.
Identical windows have identical fingerprints, so joining documents to benchmark items on fingerprint finds every
shared window, even though adjacent windows usually share one. Each hit is then extended word by word in both
directions, which also eliminates false positives from hash collisions.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.corpus import select_docs_with_id, sanitize_text, without
from gridtally.operators.joins import prefilter, salted_join
from gridtally.session import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 5
BROADCAST_BYTES = 64 * 1024 * 1024

# Matches digits, lowercase letters and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_JOIN_KEYS = ["fingerprint", "span"]
_ROW_BYTES, _BYTES_PER_WORD = 128, 16


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``n_words``, the word ``spans`` shared with benchmark items, and their ``item_ids`` for each ``doc_id``.

    A match needs at least ``window_words`` consecutive words; shorter items must match in full. Words are runs of
    letters and digits, with A to Z lowercased. Spans are merged and sorted, each with a zero-based ``start`` and an
    exclusive ``end``. The benchmark fingerprints are broadcast if their estimated size is at most
    ``broadcast_bytes``, so no text is shuffled. Otherwise, document fingerprints are prefiltered against them before
    the shuffle, and the join is salted for passages that appear in many documents.

    Null and empty texts have no words, and long texts are not truncated. Duplicate documents and items count once.
    Documents with a null id are dropped; items with a null id still match but are omitted from ``item_ids``. An
    empty benchmark produces no matches, and an empty ``docs`` produces no rows.
    """
    items = benchmark.select(
        "item_id", _words(sanitize_text("text")).alias("words")
    ).filter(F.size("words") > 0)
    items = items.withColumn("span", F.least(F.size("words"), F.lit(window_words)))
    index = _winnow(items, ["item_id"], gram_words)
    index = index.select(*_JOIN_KEYS, "item_id", "before", "onward").distinct()
    context = F.concat("before", "onward")
    row_bytes = (
        _ROW_BYTES
        + _BYTES_PER_WORD * F.size(context)
        + F.octet_length(F.array_join(context, ""))
    )
    span_lengths, index_bytes, min_fingerprint = index.agg(
        F.collect_set("span"), F.sum(row_bytes), F.min("fingerprint")
    ).first()
    index = index.withColumnsRenamed({"before": "item_before", "onward": "item_onward"})

    texts = select_docs_with_id(docs).select(
        "doc_id", _words(F.col("text")).alias("words")
    )
    texts = texts.withColumn(
        "span", F.explode(F.lit(sorted(span_lengths) or [window_words]))
    )
    fingerprints = _winnow(texts, ["doc_id"], gram_words)
    if (index_bytes or 0) <= broadcast_bytes:
        hits = fingerprints.join(F.broadcast(index), _JOIN_KEYS, "left")
    else:
        index = materialize(index)
        # Probe with a known benchmark fingerprint for each document's first row, so every document passes the filter.
        probes = fingerprints.withColumn(
            "sought",
            F.when(F.col("opens_text"), min_fingerprint).otherwise(
                F.col("fingerprint")
            ),
        )
        candidates = prefilter(
            probes,
            materialize(index.select(F.col("fingerprint").alias("sought"))),
            ["sought"],
        )
        hits = salted_join(materialize(candidates.drop("sought")), index, _JOIN_KEYS)
    return _summarise_matches(
        _extend_matches(hits.filter(F.col("opens_text") | F.isnotnull("item_onward")))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that have an id and no match in :func:`find_benchmark_overlap`."""
    return without(
        docs,
        find_benchmark_overlap(docs, benchmark, window_words).filter(
            F.size("spans") > 0
        ),
    )


def _words(text: Column) -> Column:
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _winnow(texts: DataFrame, id_columns: list[str], gram_words: int) -> DataFrame:
    """Compute the fingerprints of ``words``, each with its ``position`` and context (``before`` and ``onward``).

    Ties go to the leftmost minimum hash. Each text emits a row flagged ``opens_text``, even if it has no fingerprint.
    """
    span = F.col("span")
    start = F.col("start")
    position = F.col("position")
    n_words = F.size("words")
    max_gram_offset = F.col("further_grams")

    def hash_gram(word: Column, index: Column) -> Column:
        return F.xxhash64(
            word,
            *[
                F.when(span > offset, F.get("words", index + offset))
                for offset in range(1, gram_words)
            ],
        )

    windows = (
        texts.withColumn("hashes", F.transform("words", hash_gram))
        .withColumn("further_grams", F.greatest(span - gram_words, F.lit(0)))
        .withColumn(
            "start",
            F.explode_outer(
                F.when(n_words >= span, F.sequence(F.lit(0), n_words - span))
            ),
        )
        .withColumn("run", F.slice("hashes", start + 1, max_gram_offset + 1))
        .withColumn("smallest", F.array_min("run"))
        .withColumn(
            "position",
            start + F.array_position("run", F.col("smallest")).cast("int") - 1,
        )
    )
    is_first_window = F.coalesce(start, F.lit(0)) == 0
    is_new_fingerprint = (position == start + max_gram_offset) | (
        F.get("hashes", start - 1) <= F.col("smallest")
    )
    prefix_length = F.least(position, max_gram_offset)
    return windows.filter(is_first_window | is_new_fingerprint).select(
        *id_columns,
        "span",
        "position",
        n_words.cast("long").alias("n_words"),
        is_first_window.alias("opens_text"),
        # Texts with no fingerprint use a hash of their id as a placeholder, to avoid skew in the shuffle.
        F.coalesce("smallest", F.xxhash64(*id_columns)).alias("fingerprint"),
        F.slice("words", position - prefix_length + 1, prefix_length).alias("before"),
        F.slice("words", position + 1, span).alias("onward"),
    )


def _extend_matches(hits: DataFrame) -> DataFrame:
    """Extend each hit to its matching word range; ``match`` and ``item_id`` are null if it is shorter than ``span``."""

    def common_prefix_length(doc_words: Column, item_words: Column) -> Column:
        is_equal = F.zip_with(
            doc_words, item_words, lambda left, right: left.eqNullSafe(right)
        )
        return F.when(
            item_words.isNotNull(),
            F.array_position(F.array_append(is_equal, False), False).cast("int") - 1,
        )

    extended = hits.withColumns(
        {
            "start": F.col("position")
            - common_prefix_length(F.reverse("before"), F.reverse("item_before")),
            "end": F.col("position")
            + common_prefix_length(F.col("onward"), F.col("item_onward")),
        }
    )
    meets_min_length = F.col("end") - F.col("start") >= F.col("span")
    return extended.select(
        "doc_id",
        "n_words",
        F.when(meets_min_length, F.struct("start", "end")).alias("match"),
        F.when(meets_min_length, F.col("item_id")).alias("item_id"),
    )


def _summarise_matches(matches: DataFrame) -> DataFrame:
    matched_positions = F.flatten(
        F.transform(
            F.collect_set("match"), lambda match: F.sequence(match.start, match.end - 1)
        )
    )
    doc_matches = matches.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.array_distinct(matched_positions)).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    next_positions = F.transform("hit", lambda position: position + 1)
    spans = F.zip_with(
        F.array_except("hit", next_positions),
        F.array_except(next_positions, "hit"),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return doc_matches.select("doc_id", "n_words", spans.alias("spans"), "item_ids")
