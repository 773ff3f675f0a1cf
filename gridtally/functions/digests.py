"""Null-aware row and table hashes. A null hashes differently from any value and from a null in another column."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash, wide enough to compare the few rows that share a key."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def row_digest(columns: Sequence[str]) -> Column:
    """Return a SHA-256 row digest, wide enough for distinct counts over any number of rows."""
    return F.unhex(
        F.sha2(
            F.to_json(F.array(*[F.col(column).cast("string") for column in columns])),
            256,
        )
    )


def content_digest(columns: Sequence[str]) -> Column:
    """Aggregate rows into an order-independent checksum of 16 hex digits."""
    count_and_sum = F.concat_ws(
        " ", F.count("*"), F.sum(row_hash(columns).cast("decimal(28,0)"))
    )
    return F.left(F.sha2(count_and_sum, 256), F.lit(16))
