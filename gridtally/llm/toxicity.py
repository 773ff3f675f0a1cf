"""Toxicity scoring by weighted term density, using a single Aho-Corasick pass over deobfuscated text."""

import math
import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.corpus import bounded_sample, select_docs_with_id, sanitize_text
from gridtally.llm.workers import flat_map_batches, make_row_udf
from gridtally.session import materialize

SAMPLE_SIZE = 40_000
MAX_TERMS = 20_000

# Common English insults, weighted by the probability of abusive use, and phrases in which they are harmless.
SEED_TERMS = {
    **dict.fromkeys(
        [
            "asshole",
            "bastard",
            "bitch",
            "dumbass",
            "fuck you",
            "kill yourself",
            "scumbag",
        ],
        0.9,
    ),
    **dict.fromkeys(
        ["cretin", "idiot", "idiots", "imbecile", "moron", "morons", "scum", "shut up"],
        0.8,
    ),
    **dict.fromkeys(
        ["dumb", "jerk", "loser", "losers", "pathetic", "stupid", "trash", "worthless"],
        0.5,
    ),
}
EXCEPTION_PHRASES = (
    "dumb luck",
    "dumb waiter",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

# Cyrillic and Greek letters mapped to their Latin homoglyphs.
_HOMOGLYPHS = dict(zip("авсԁеһніјкморԛѕтуԝх", "abcdehhijkmopqstywx")) | dict(
    zip("αβεικνορτυχ", "abeikvoptux")
)
_GREEK_CAPITALS = dict(zip("ΖΗΜΝΥ", "zhmny"))
# Leetspeak substitutions for letters: digits, and symbols within words.
_LEET_DIGITS = dict(zip(b"0134578", b"oieastb"))
_LEET_SYMBOLS = {"@": "a", "$": "s", "!": "i"}

# Matches leetspeak symbols and any character that is neither ASCII nor an accented Latin letter.
_OBFUSCATION_PATTERN = re.compile(r"[^\x00-\x20\x22\x23\x25-\x3F\x41-\x7FÀ-ÖØ-öø-ž]")
_ASCII_FOLD = bytes(
    _LEET_DIGITS.get(code, code) if code > 127 or chr(code).isalnum() else ord(" ")
    for code in range(256)
)

_EXPECTED_TERMS = 1_000
_TOXIC_SHARE_OF_USES = 0.9
_MAX_TERM_LENGTH = 64
_MINHASH_SHINGLE_SIZE = 5
_RIDGE_PENALTY = 0.05


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms with their ``weights``, and the phrases (``exceptions``) within which matches are ignored.

    A text's density is the total weight of its matches per hundred words. ``padding_words`` is added to the word
    count as smoothing, so that a single match cannot dominate a short text's score. The score is a logistic function
    of the density that equals 0.5 at ``midpoint``.
    """

    weights: Mapping[str, float] = field(default_factory=SEED_TERMS.copy)
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    padding_words: int = 100
    midpoint: float = 0.75
    steepness: float = 6.0

    def matches(self, words: list[bytes]) -> Counter[str]:
        """Count whole-word matches of each term, excluding those inside exception phrases."""
        term_spans, excluded_positions = [], set()
        for last_index, (length, term) in self._automaton.iter(
            f" {b' '.join(words).decode()} "
        ):
            if term is None:
                excluded_positions.update(range(last_index - length + 2, last_index))
            else:
                term_spans.append((last_index - length + 2, last_index, term))
        return Counter(
            term
            for start, end, term in term_spans
            if not excluded_positions.issuperset(range(start, end))
        )

    def assess(self, text: str) -> tuple[float, float, list[str]]:
        """Return a text's toxicity score, term density and sorted matched terms."""
        words = normalise_words(text)
        matches = self.matches(words)
        total_weight = sum(
            self.weights[term] * count for term, count in matches.items()
        )
        density = 100 * total_weight / max(len(words) + self.padding_words, 1)
        return (
            float(_logistic(self.steepness * (density - self.midpoint))),
            density,
            sorted(matches),
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        spellings: dict[str, str | None] = {}
        for term in self.weights:
            spellings[fold(term)] = term
            # The digit "1" normalises to "i", but is also leetspeak for "l".
            spellings.setdefault(fold(term).replace("l", "i"), term)
        spellings |= dict.fromkeys(["", *map(fold, self.exceptions)])
        automaton = ahocorasick.Automaton()
        for spelling, term in spellings.items():
            automaton.add_word(f" {spelling} ", (len(spelling) + 2, term))
        automaton.make_automaton()
        return automaton


def normalise_words(text: str) -> list[bytes]:
    """Split text into lowercase words, replacing homoglyphs and leetspeak and removing invisible characters."""
    deobfuscated = _OBFUSCATION_PATTERN.sub(
        _deobfuscate_char, unicodedata.normalize("NFKC", text)
    )
    return deobfuscated.lower().encode().translate(_ASCII_FOLD).split()


def fold(text: str) -> str:
    """Return the output of :func:`normalise_words` joined by spaces."""
    return b" ".join(normalise_words(text)).decode()


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` (0 to 1), ``density`` and sorted matched ``terms``.

    The score depends only on ``text``. Null and empty texts score the same as any text without a match, and texts are
    never truncated. Each input row yields one output row, including duplicates and rows without an id. No shuffle
    is required.
    """
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(replace(lexicon))
    return_type = "struct<score: double, density: double, terms: array<string>>"
    assess_udf = make_row_udf(
        docs.sparkSession,
        lambda text: broadcast_lexicon.value.assess(text),
        return_type,
    )
    return docs.select(
        "doc_id", assess_udf(sanitize_text("text")).alias("found")
    ).select("doc_id", "found.*")


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = Lexicon(),
    sample_size: int = SAMPLE_SIZE,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Extend and reweight ``seed_lexicon`` from up to ``sample_size`` documents with ``toxic`` 0 or 1 in ``labels``.

    A word's weight is the probability that it is a toxic term, given its toxic and clean document frequencies. The
    top ``max_terms`` are kept. Exact duplicates and most near-duplicates are removed first, as their rare words would
    otherwise all appear toxic. The logistic curve is fitted to leave-one-out densities, which exclude the contribution
    of each document's own label.

    Null labels are ignored, and a document with conflicting labels is treated as toxic. If either class is missing,
    ``seed_lexicon`` is returned unchanged.
    """
    spark = docs.sparkSession
    doc_labels = (
        labels.filter(F.isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")))
    )
    sampled_labels = bounded_sample(
        doc_labels.toDF("doc_id", "toxic"), "doc_id", sample_size
    )
    labelled_docs = select_docs_with_id(docs).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    minhash_groups = labelled_docs.withColumn(
        "family", make_row_udf(spark, _minhash, "long")("text")
    ).groupBy("family", "toxic")
    sample = materialize(minhash_groups.agg(F.min_by("text", "doc_id").alias("text")))
    if sample.select("toxic").distinct().count() < 2:
        return seed_lexicon
    log_odds, toxic_log_ratio, clean_log_ratio = _estimate_term_log_odds(
        sample, seed_lexicon, max_terms
    )

    def build_lexicon(held_out_evidence: float) -> Lexicon:
        learned_weights = {
            term: float(_logistic(logit - held_out_evidence))
            for term, logit in log_odds.items()
        }
        return replace(
            seed_lexicon,
            weights={
                fold(term): weight for term, weight in seed_lexicon.weights.items()
            }
            | learned_weights,
        )

    leave_one_out_lexicons = spark.sparkContext.broadcast(
        {True: build_lexicon(toxic_log_ratio), False: build_lexicon(clean_log_ratio)}
    )
    density_udf = make_row_udf(
        spark,
        lambda is_toxic, text: leave_one_out_lexicons.value[is_toxic].assess(text)[1],
        "double",
    )
    points = sample.select(
        density_udf("toxic", "text").alias("density"), "toxic"
    ).toArrow()
    points = points.sort_by([("density", "ascending"), ("toxic", "ascending")])
    midpoint, steepness = _fit_logistic_curve(
        points["density"].to_numpy(), points["toxic"].to_numpy(), seed_lexicon
    )
    return replace(build_lexicon(0.0), midpoint=midpoint, steepness=steepness)


def _estimate_term_log_odds(
    sample: DataFrame, seed_lexicon: Lexicon, max_terms: int
) -> tuple[dict[str, float], float, float]:
    """Return the log-odds that words are toxic, and the log-likelihood ratios added per toxic and per clean document."""
    doc_freqs = flat_map_batches(
        sample.select("toxic", "text"),
        _count_words,
        "word string, toxic long, clean long",
    )
    doc_freqs = materialize(
        doc_freqs.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    vocab_size, toxic_total, clean_total = (
        total or 0
        for total in doc_freqs.agg(F.count("*"), F.sum("toxic"), F.sum("clean")).first()
    )
    base_rate = (toxic_total + 1) / (toxic_total + clean_total + 2)
    toxic_term_rate = base_rate + _TOXIC_SHARE_OF_USES * (1 - base_rate)
    toxic_log_ratio = math.log(toxic_term_rate / base_rate)
    clean_log_ratio = math.log((1 - toxic_term_rate) / (1 - base_rate))

    priors = {
        fold(term): _logit(min(max(weight, 0.01), 0.99))
        for term, weight in seed_lexicon.weights.items()
    }
    default_prior = _logit(min(_EXPECTED_TERMS / (vocab_size + 1), 0.01))
    evidence = F.col("toxic") * toxic_log_ratio + F.col("clean") * clean_log_ratio
    word_evidence = doc_freqs.select("word", evidence.alias("evidence"))
    candidates = word_evidence.filter(
        (F.col("evidence") > 0) & (F.length("word") <= _MAX_TERM_LENGTH)
    )
    selected_terms = candidates.orderBy(F.desc("evidence"), "word").take(max_terms)
    selected_terms += word_evidence.filter(F.col("word").isin(list(priors))).collect()
    return (
        {
            word: priors.get(word, default_prior) + value
            for word, value in selected_terms
        },
        toxic_log_ratio,
        clean_log_ratio,
    )


def _fit_logistic_curve(
    densities: np.ndarray, labels: np.ndarray, seed_lexicon: Lexicon
) -> tuple[float, float]:
    """Fit the midpoint and steepness by logistic regression, with a small ridge penalty towards the seed curve."""
    design_matrix = np.column_stack([np.ones(len(densities)), densities])
    coefficients = prior = np.array(
        [-seed_lexicon.midpoint * seed_lexicon.steepness, seed_lexicon.steepness]
    )

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, np.where(labels, -1, 1) * (design_matrix @ candidate)).sum()
            + _RIDGE_PENALTY * sum((candidate - prior) ** 2) / 2
        )

    for _ in range(25):
        scores = _logistic(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * scores * (1 - scores)
        ) @ design_matrix + _RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(
            hessian,
            design_matrix.T @ (labels - scores)
            - _RIDGE_PENALTY * (coefficients - prior),
        )
        coefficients = min(
            (coefficients + step / 4**backtracks for backtracks in range(6)), key=loss
        )
    intercept, slope = coefficients.tolist()
    return (
        (-intercept / slope, slope)
        if slope > 0 > intercept
        else (seed_lexicon.midpoint, seed_lexicon.steepness)
    )


def _deobfuscate_char(match: re.Match) -> str:
    character = match[0]
    text = match.string
    index = match.start()
    if character in _LEET_SYMBOLS:
        inside_word = text[index + 1 : index + 2].isalnum() and (
            character == "$" or text[index - 1 : index].isalnum()
        )
        return _LEET_SYMBOLS[character] if inside_word else " "
    if latin := _GREEK_CAPITALS.get(character) or _HOMOGLYPHS.get(character.lower()):
        return latin
    category = unicodedata.category(character)
    return (
        "" if category in ("Cf", "Mn") else character if category[0] in "LMN" else " "
    )


def _minhash(text: str) -> int:
    """Return the minimum hash of a text's shingles, which near-duplicates usually share."""
    words = normalise_words(text)
    shingles = map(
        b" ".join,
        zip(
            *(words[start:] for start in range(min(_MINHASH_SHINGLE_SIZE, len(words))))
        ),
    )
    return min(map(zlib.crc32, shingles), default=0)


def _count_words(labels: list[bool], texts: list[str]) -> Iterator[tuple]:
    counts_by_label = {True: Counter(), False: Counter()}
    for is_toxic, text in zip(labels, texts):
        counts_by_label[is_toxic].update(set(normalise_words(text)))
    for is_toxic, word_counts in counts_by_label.items():
        doc_freqs = np.fromiter(word_counts.values(), np.int64)
        yield list(word_counts), doc_freqs * is_toxic, doc_freqs * (not is_toxic)


def _logistic(log_odds: float | np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
