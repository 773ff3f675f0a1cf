"""Merge-on-read Parquet tables whose upsert cost scales with batch size rather than table size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gridtally.operators.records import get_latest_records
from gridtally.sources.datasets import (
    list_committed_versions,
    read_table,
    version_label,
    version_number,
    write_table,
)
from gridtally.sources.locations import Location

# Sequence column that `merge` can order by; later upserts have higher values.
WRITE_ORDER_COLUMN = "_write_order"

_COMPACTED = "compacted"
_MIN_BATCHES_TO_COMPACT = 8


def last_write_wins(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``merge`` function in which the latest row for each key fully replaces earlier rows."""
    return lambda rows: get_latest_records(rows, keys, [WRITE_ORDER_COLUMN])


def keep_all(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. This is the ``merge`` function for append-only tables."""
    return rows


class UpsertTable:
    """A merge-on-read table with one row per key, stored as one dataset version per batch.

    ``merge`` reduces a key's rows across batches to a single row and must be associative. The batch name is part
    of the version's directory name, so the data and the record that the batch was applied are committed
    atomically. Concurrent writers are not supported.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.location = location
        self.schema = schema
        self.merge = merge

    def applied_batches(self) -> list[str]:
        """Return the names of the applied batches in commit order."""
        labels = map(version_label, list_committed_versions(self.location))
        return [label for label in labels if label not in ("", _COMPACTED)]

    def upsert(self, rows: DataFrame, batch: str = "") -> bool:
        """Upsert rows with unique keys. Named batches are idempotent: a replay is a no-op and returns False."""
        versions = list_committed_versions(self.location)
        if batch and batch in map(version_label, versions):
            return False
        base, *deltas = *self._live(versions), self._add_version(rows, batch, versions)
        # Compact only once the stored size has doubled, which keeps the total rewrite cost linear.
        if (
            len(deltas) >= _MIN_BATCHES_TO_COMPACT
            and sum(map(Location.size, deltas)) >= base.size()
        ):
            self.compact()
        return True

    def upsert_source(self, rows: DataFrame, source: str, fingerprint: str) -> bool:
        """Upsert rows from a mutable source, unless its ``fingerprint`` is unchanged since it was last applied."""
        source_batches = [
            batch for batch in self.applied_batches() if batch.startswith(f"{source}-")
        ]
        is_unchanged = bool(source_batches) and source_batches[-1].endswith(
            f"-{fingerprint}"
        )
        return not is_unchanged and self.upsert(
            rows, f"{source}-{len(source_batches) + 1}-{fingerprint}"
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        live_versions = self._live(list_committed_versions(self.location))
        spark = self.location.spark
        if not live_versions:
            return spark.range(0).select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema]
            )
        stored_schema = StructType(
            [*self.schema.fields, StructField(WRITE_ORDER_COLUMN, LongType())]
        )
        rows = read_table(
            spark, [version.path for version in live_versions], stored_schema
        )
        return (self.merge(rows) if len(live_versions) > 1 else rows).select(
            *self.schema.names
        )

    def compact(self) -> None:
        """Rewrite the merged table as a single version, so readers can skip all earlier versions."""
        versions = list_committed_versions(self.location)
        if len(self._live(versions)) > 1:
            self._add_version(self.read(), _COMPACTED, versions)

    def _add_version(
        self, rows: DataFrame, label: str, existing_versions: Sequence[str]
    ) -> Location:
        write_order = F.lit(
            max(map(version_number, existing_versions), default=0) + 1
        ).cast("long")
        df = (
            rows.select(*self.schema.names)
            .to(self.schema.toNullable())
            .withColumn(WRITE_ORDER_COLUMN, write_order)
        )
        return Location(
            self.location.spark, write_table(df, self.location.path, label=label)
        )

    def _live(self, versions: Sequence[str]) -> list[Location]:
        """Return the locations of the latest compacted version, if any, and all subsequent batches."""
        compaction_indices = [
            index
            for index, name in enumerate(versions)
            if version_label(name) == _COMPACTED
        ]
        return [
            self.location / name
            for name in versions[max(compaction_indices, default=0) :]
        ]
