"""Bayesian language identification from a text, its declared language and its source address.

The likelihood comes from a naive Bayes model over byte trigrams. The prior is estimated from other texts on the same
host, smoothed hierarchically towards the domain, the top-level domain (TLD) and the whole corpus. The likelihood
therefore dominates for long texts, and the prior for short ones.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.corpus import bounded_sample, extract_host, sanitize_text, without
from gridtally.llm.dom import visible_text
from gridtally.llm.workers import flat_map_batches, make_row_udf
from gridtally.operators.joins import lookup
from gridtally.session import materialize

UNDETERMINED = "und"
SAMPLE_SIZE = 50_000
MAX_LANGUAGES = 200

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_MIN_UNSEEN_SHARE = 0.01
_TRIGRAM_BATCH_SIZE = 1 << 16
_LETTERS_ONLY_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
_PRIOR_LEVELS = ("suffix", "domain", "host")

_DECLARED_LANGUAGE_PATTERNS = [
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([\w-]+)""",
]

# Country-code TLDs, grouped by their dominant language.
COUNTRY_SUFFIXES = {
    "de": ["at", "de"],
    "en": ["au", "ie", "nz", "uk", "us"],
    "es": ["ar", "cl", "es", "mx", "pe"],
    "fr": ["fr"],
    "it": ["it"],
    "ja": ["jp"],
    "ko": ["kr"],
    "nl": ["nl"],
    "pl": ["pl"],
    "pt": ["br", "pt"],
    "ru": ["ru"],
    "sv": ["se"],
    "tr": ["tr"],
    "zh": ["cn", "tw"],
}


@dataclass(frozen=True)
class FusionConfig:
    """Evidence weights and the acceptance threshold.

    ``declared_odds`` multiplies the odds of the declared language. ``suffix_odds`` does the same for the dominant
    language of a country-code TLD, but observed counts can override it. ``smoothing`` is the pseudo-count, in texts,
    that each address level gives its parent's prior. ``min_confidence`` is the lowest posterior that is accepted.
    """

    declared_odds: float = 20.0
    suffix_odds: float = 10.0
    smoothing: float = 10.0
    min_confidence: float = 0.65


@dataclass(frozen=True)
class TextModel:
    """Trigram log-probabilities for each language. The last language, ``und``, has a uniform distribution."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def likelihoods(self, text: str) -> list[float] | None:
        """Return per-language likelihoods normalised to sum to one, or None if the text has no letters.

        Log-likelihoods are divided by three because each letter appears in three trigrams.
        """
        features = hash_trigrams(text)
        if not len(features):
            return None
        batches = (
            features[i : i + _TRIGRAM_BATCH_SIZE]
            for i in range(0, len(features), _TRIGRAM_BATCH_SIZE)
        )
        log_likelihoods = (
            sum(
                self.log_probabilities.take(batch, axis=1).sum(axis=1, dtype=float)
                for batch in batches
            )
            / 3
        )
        return np.exp(log_likelihoods - np.logaddexp.reduce(log_likelihoods)).tolist()


def hash_trigrams(text: str) -> np.ndarray:
    """Hash the byte trigram centred on each letter byte to a feature index."""
    codes = np.frombuffer(
        f" {text.lower()} ".encode().translate(_LETTERS_ONLY_TABLE), np.uint8
    ).astype(np.uint32)
    packed = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[codes[1:-1] != ord(" ")]
    return (packed * np.uint32(2654435761)) >> (32 - _FEATURE_BITS)


def train_text_model(
    docs: DataFrame, sample_size: int = SAMPLE_SIZE, max_languages: int = MAX_LANGUAGES
) -> TextModel:
    """Train a trigram model on at most ``sample_size`` documents, for the ``max_languages`` most frequent labels.

    Rows without a ``doc_id`` or without a language code in ``lang`` are ignored.
    """
    labelled = docs.select(
        "doc_id",
        _parse_language_code(F.col("lang")).alias("lang"),
        sanitize_text("text").alias("text"),
    )
    labelled = labelled.dropna(subset=["doc_id", "lang"])
    sampled_labels = materialize(
        bounded_sample(labelled.drop("text"), "doc_id", sample_size)
    )
    top_labels = (
        sampled_labels.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_languages)
    )
    languages = sorted(row.lang for row in top_labels)
    sample = labelled.join(F.broadcast(sampled_labels), "doc_id", "left_semi").filter(
        F.col("lang").isin(languages)
    )
    partial_counts = flat_map_batches(
        sample.drop("doc_id"),
        partial(_count_trigrams, languages),
        "cell long, uses long",
    )
    flat_indices, frequencies = (
        partial_counts.groupBy("cell").sum("uses").toArrow().columns
    )
    counts = np.zeros((len(languages) + 1, _NUM_FEATURES))
    counts.flat[flat_indices.to_numpy()] = frequencies.to_numpy()

    # Witten-Bell smoothing: a higher ratio of distinct to total trigrams reserves more mass for unseen ones.
    total = counts.sum(axis=1, keepdims=True)
    num_distinct = (counts > 0).sum(axis=1, keepdims=True)
    unseen_mass = np.maximum(
        (num_distinct + 1) / (total + num_distinct + 1), _MIN_UNSEEN_SHARE
    )
    probabilities = (1 - unseen_mass) * counts / np.maximum(
        total, 1
    ) + unseen_mass / _NUM_FEATURES
    return TextModel(
        (*languages, UNDETERMINED), np.log(probabilities).astype(np.float32)
    )


def extract_document_evidence(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and ``text``, with ``source`` as its address and a null declared language."""
    declared = F.lit(None).cast("string").alias("declared")
    return docs.select(
        "doc_id", "text", F.col("source").cast("string").alias("address"), declared
    )


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, visible text, ``url`` as its address, and the language declared in its HTML."""
    html = sanitize_text("html")
    declared = F.coalesce(
        *[
            _parse_language_code(F.regexp_extract(html, pattern, 1))
            for pattern in _DECLARED_LANGUAGE_PATTERNS
        ]
    )
    text = make_row_udf(pages.sparkSession, visible_text, "string")(html)
    return pages.select(
        "page_id",
        text.alias("text"),
        F.col("url").alias("address"),
        declared.alias("declared"),
    )


def identify_languages(
    evidence: DataFrame,
    model: TextModel,
    keys: Sequence[str] = ("doc_id",),
    fusion: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return each row's ``keys``, predicted ``language``, posterior as ``confidence``, and ``accepted`` flag.

    ``evidence`` must have ``text``, ``address`` (a URL or host) and ``declared`` (a language tag). A null address or
    declared language is ignored. ``text_language`` is the prediction from the text alone. Ties go to the language
    whose code sorts first.

    Text that fits none of the model's languages is labelled ``und`` and not accepted. The same applies, with
    confidence 0, to text that is null, empty or has no letters. Text is never truncated. Each input row produces one
    output row, including duplicates and rows with null keys, and empty input produces an empty result.
    """
    spark = evidence.sparkSession
    languages = model.languages
    broadcast_model = spark.sparkContext.broadcast(model)
    likelihood_udf = make_row_udf(
        spark, lambda text: broadcast_model.value.likelihoods(text), "array<double>"
    )
    scored = evidence.select(
        F.struct(*keys).alias("keys"),
        F.coalesce(extract_host("address"), F.lit("")).alias("host"),
        _parse_language_code(F.col("declared")).alias("declared"),
        likelihood_udf(sanitize_text("text")).alias("by_text"),
    )
    with_priors = _with_priors(materialize(scored), languages, fusion)
    declared_odds_fn = _make_odds_fn(languages, F.col("declared"), fusion.declared_odds)
    joint = _map_languages(
        languages,
        lambda i: F.col("prior")[i] * F.col("by_text")[i] * declared_odds_fn(i),
    )
    with_posteriors = _with_normalised_weights(with_priors, "posterior", joint)

    def argmax_language(probabilities_col: str) -> Column:
        index = F.array_position(probabilities_col, F.array_max(probabilities_col)) - 1
        return F.coalesce(
            F.get(F.lit(list(languages)), index.cast("int")), F.lit(UNDETERMINED)
        )

    confidence = F.coalesce(F.array_max("posterior"), F.lit(0.0))
    predictions = with_posteriors.select(
        "keys.*",
        argmax_language("posterior").alias("language"),
        confidence.alias("confidence"),
        (
            (argmax_language("posterior") != UNDETERMINED)
            & (confidence >= fusion.min_confidence)
        ).alias("accepted"),
        argmax_language("by_text").alias("text_language"),
    )
    # Block predicate pushdown: a downstream filter expression would multiply in size at every level of the prior.
    return materialize(predictions)


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    target_languages: Sequence[str] | None = None,
    fusion: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Filter ``docs`` to rows with an id and an accepted prediction in ``target_languages`` (any language if None)."""
    predictions = identify_languages(
        extract_document_evidence(docs), model, fusion=fusion
    )
    is_target = F.col("language").isin(
        list(model.languages if target_languages is None else target_languages)
    )
    return without(docs, predictions.filter(~(F.col("accepted") & is_target)))


def _with_priors(
    scored: DataFrame, languages: Sequence[str], fusion: FusionConfig
) -> DataFrame:
    """Add ``prior``, the hierarchically smoothed leave-one-out language distribution for each row's address."""

    def sum_elementwise(column: str) -> Column:
        return F.array(
            *[
                F.coalesce(F.sum(F.col(column)[i]), F.lit(0.0))
                for i in range(len(languages))
            ]
        )

    host_counts = materialize(
        scored.groupBy("host").agg(sum_elementwise("by_text").alias("in_host"))
    )
    corpus_counts = F.lit(host_counts.agg(sum_elementwise("in_host")).first()[0])
    host_counts = host_counts.filter("host != ''").withColumns(
        {
            "suffix": F.regexp_extract("host", r"\.([^.\d]+)$", 1),
            "domain": F.regexp_extract(
                "host",
                r"(?:^|\.)([^.]+\.(?:(?:ac|com?|gov|net|org)\.(?=..$))?[^.\d]+)$",
                1,
            ),
        }
    )
    hierarchy_counts = host_counts
    for level in ("suffix", "domain"):
        level_counts = (
            host_counts.filter(F.col(level) != "")
            .groupBy(level)
            .agg(sum_elementwise("in_host").alias(f"in_{level}"))
        )
        hierarchy_counts = lookup(hierarchy_counts, level_counts, [level]).select(
            *hierarchy_counts.columns, f"in_{level}"
        )
    df = lookup(scored, materialize(hierarchy_counts), ["host"])

    def leave_one_out(counts: Column, i: Column) -> Column:
        return F.greatest(counts[i] - F.col("by_text")[i], F.lit(0.0))

    suffix_language = F.coalesce(
        *[
            F.when(F.col("suffix").isin(suffixes), code)
            for code, suffixes in COUNTRY_SUFFIXES.items()
        ]
    )
    suffix_odds_fn = _make_odds_fn(languages, suffix_language, fusion.suffix_odds)
    df = _with_normalised_weights(
        df,
        "prior",
        _map_languages(
            languages,
            lambda i: (leave_one_out(corpus_counts, i) + 1) * suffix_odds_fn(i),
        ),
    )
    for level in _PRIOR_LEVELS:
        observed_counts = _map_languages(
            languages, partial(leave_one_out, F.col(f"in_{level}"))
        )
        df = _with_normalised_weights(
            df,
            "prior",
            F.zip_with(
                observed_counts,
                "prior",
                lambda n, parent_prior: n + fusion.smoothing * parent_prior,
            ),
        )
    return df


def _map_languages(languages: Sequence[str], fn: Callable[[Column], Column]) -> Column:
    return F.transform(F.lit(list(range(len(languages)))), lambda i: fn(i))


def _make_odds_fn(
    languages: Sequence[str], boosted_language: Column, odds: float
) -> Callable[[Column], Column]:
    return lambda i: F.when(
        F.lit(list(languages))[i] == boosted_language, odds
    ).otherwise(1.0)


def _with_normalised_weights(
    df: DataFrame, output_col: str, weights: Column
) -> DataFrame:
    """Add an array column of ``weights``, normalised to sum to one."""
    total = F.aggregate(output_col, F.lit(0.0), lambda acc, weight: acc + weight)
    normalised = F.zip_with(
        output_col,
        F.array_repeat(total, F.size(output_col)),
        lambda weight, weight_sum: weight / weight_sum,
    )
    return df.withColumn(output_col, weights).withColumn(output_col, normalised)


def _parse_language_code(tag: Column) -> Column:
    """Extract the primary language subtag (``de`` from ``de-AT``), or null if the tag specifies no language."""
    code = F.regexp_extract(
        F.lower(tag.cast("string")), r"^\s*([a-z]{2,3})(?![a-z])", 1
    )
    return F.when(~code.isin("", UNDETERMINED), code)


def _count_trigrams(
    languages: list[str], labels: list[str], texts: list[str]
) -> Iterator[tuple]:
    for label in set(labels):
        counts = np.bincount(
            hash_trigrams(
                " ".join(
                    text
                    for text_label, text in zip(labels, texts)
                    if text_label == label
                )
            )
        )
        features = np.flatnonzero(counts)
        yield languages.index(label) * _NUM_FEATURES + features, counts[features]
