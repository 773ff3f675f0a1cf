"""Shared corpus helpers: text cleanup, URL parsing, sampling for model fitting, and removing documents by id."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.session import materialize

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_SAMPLE_HASH_RANGE = 1 << 52


def sanitize_text(column: str) -> Column:
    """Cast a column to string, converting null to an empty string and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def extract_host(column: str) -> Column:
    """Extract the lowercase host from a URL or bare hostname; null if there is none."""
    return F.nullif(
        F.regexp_extract(F.lower(sanitize_text(column)), _HOST_PATTERN, 1), F.lit("")
    )


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, dropping rows with a null id because results cannot reference them."""
    return docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id`` and drop null ids, leaving the other rows unchanged.

    The ids are materialized first so Spark knows their size. If they fit the broadcast threshold, no text is shuffled.
    """
    ids = materialize(excluded.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti").filter(
        F.isnotnull("doc_id")
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by hashing ``key``. The sample is deterministic under any partitioning."""
    key_hash = F.pmod(F.xxhash64(key), F.lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, (1.1 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < fraction * _SAMPLE_HASH_RANGE)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return a vocabulary file's path in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)
