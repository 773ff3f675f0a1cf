"""Licence detection using Spark SQL functions to join digests of normalised text against a catalogue."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.corpus import select_docs_with_id, sanitize_text
from gridtally.llm.license_texts import get_known_license_texts
from gridtally.operators.joins import broadcast_if_small
from gridtally.session import materialize

TEXT = "text"
PARAGRAPH = "paragraph"
LINE = "line"

_LINE_PADDING = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT = r"(?:copyright:?\h*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\h*\d{4})[^\n]*"
_RIGHTS_RESERVED = rf"(?:\n{_LINE_PADDING}all rights reserved{_LINE_PADDING}$)?"
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z])[.)](?=\h+\p{L})"
_LINE_PREFIX = (
    rf"(?md)^{_LINE_PADDING}(?:{_COPYRIGHT}{_RIGHTS_RESERVED}|{_LIST_MARKER})"
)
# Whitespace and punctuation, plus the trailing zero of a version such as 2.0.
_IGNORED_CHARS = r"[^\p{L}\p{N}\n]++(?:0(?<=\d\.0)(?!\d))?"

# Notice and version prefixes, matched after the text has been reduced to letters and digits.
_GRANT = (
    "^(?:(?:this|the)?(?:work|software|project|program|library|code|file|document|content|text|article|page)is)?"
    "(?:licensed|released|distributed|published|provided|available)under(?:thetermsof)?(?:the|a(?=cc|creative))?"
)
_VERSION = r"v(?:ersion)?(?=\d)"

# Variant -> canonical spelling, based on the SPDX matching guidelines.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}


def load_built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return ``license_id`` and ``text`` for common licences, their standard headers and their one-line notices."""
    entries_json = json.dumps(
        [
            {"license_id": license_id, "text": text}
            for license_id, text in get_known_license_texts()
        ]
    )
    entries = F.from_json(
        F.lit(entries_json), "array<struct<license_id: string, text: string>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(entries))


def read_catalogue(spark: SparkSession, license_dir: str) -> DataFrame:
    """Read a directory of licence files, named like ``GPL-3.0-only.txt``, into ``license_id`` and ``text`` columns."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias(
        "license_id"
    )
    return spark.read.text(license_dir, wholetext=True).select(
        license_id, F.col("value").alias("text")
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return sorted ``licenses`` and ``matches`` (``scope``, ``number``, ``license_id``) for each ``doc_id``.

    The full text is looked up, as is each complete paragraph and line (numbered from 1), to find notices inside
    longer documents. Matching ignores case, punctuation, whitespace, comment and list markers, copyright lines and
    spelling variants. It is otherwise exact: a modified licence, or a sentence that only mentions one, does not match.
    ``catalogue`` must have ``license_id`` and ``text``; a text listed under several ids matches all of them.
    A full-text match suppresses matches for other licences, such as the sample notice in the GPL's appendix.

    Null and empty texts never match, on either side of the join, and text is never truncated. Duplicate rows count
    once, rows without an id are dropped, and empty input produces an empty result.
    """
    catalogue = (
        load_built_in_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    normalised_catalogue = catalogue.select(
        "license_id",
        _remove_newlines(_normalise_lines(sanitize_text("text"))).alias("wording"),
    )
    license_digests = normalised_catalogue.filter(
        "wording != '' AND license_id IS NOT NULL"
    ).select(_digest("wording"), "license_id")

    normalised_docs = select_docs_with_id(docs).select(
        "doc_id", _normalise_lines(F.col("text")).alias("text")
    )
    scopes = {
        TEXT: F.array("text"),
        PARAGRAPH: _split_text(r"\n\n+"),
        LINE: _split_text(r"\n"),
    }
    segments_by_scope = F.create_map(
        *[
            column
            for scope, segments in scopes.items()
            for column in (F.lit(scope), segments)
        ]
    )
    segment_digests = (
        normalised_docs.select(
            "doc_id", F.explode(segments_by_scope).alias("scope", "parts")
        )
        .select(
            "doc_id", "scope", F.posexplode_outer("parts").alias("place", "wording")
        )
        .select(
            "doc_id",
            "scope",
            (F.col("place") + 1).alias("number"),
            _digest(_remove_newlines(F.col("wording"))),
        )
    )
    is_match = F.isnotnull("license_id")
    joined = segment_digests.join(
        broadcast_if_small(materialize(license_digests.distinct())), "digest", "left"
    )
    full_text_ids = F.filter("matches", lambda match: match.scope == TEXT).license_id
    valid_matches = F.filter(
        "matches",
        lambda match: (F.size(full_text_ids) == 0)
        | F.array_contains(full_text_ids, match.license_id),
    )
    return (
        joined.filter(is_match | (F.col("scope") == TEXT))
        .groupBy("doc_id")
        .agg(
            F.sort_array(
                F.collect_set(
                    F.when(is_match, F.struct("scope", "number", "license_id"))
                )
            ).alias("matches")
        )
        .withColumn("matches", valid_matches)
        .select(
            "doc_id",
            F.sort_array(F.array_distinct("matches.license_id")).alias("licenses"),
            "matches",
        )
    )


def _normalise_lines(text: Column) -> Column:
    """Reduce each line to lowercase letters and digits, stripping list markers and blanking copyright lines."""
    stripped = F.regexp_replace(F.lower(text), _LINE_PREFIX, "")
    return F.regexp_replace(
        F.replace(stripped, F.lit("&"), F.lit("and")), _IGNORED_CHARS, ""
    )


def _split_text(separator: str) -> Column:
    """Split the ``text`` column on ``separator``, returning null if there is only one segment."""
    segments = F.split("text", separator)
    return F.when(F.size(segments) > 1, segments)


def _remove_newlines(text: Column) -> Column:
    return F.replace(text, F.lit("\n"), F.lit(""))


def _digest(text: Column | str) -> Column:
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    text = F.regexp_replace(
        F.regexp_replace(text, _VERSION, ""), _GRANT, "licensedunder"
    )
    return F.sha2(text, 256).alias("digest")
