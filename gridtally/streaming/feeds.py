"""Streaming sources for the input tables."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.session import new_scratch_path
from gridtally.sources import schemas
from gridtally.sources.datasets import read_stream
from gridtally.sources.locations import Location
from gridtally.sources.tables import Tables

# Arrival timestamp column for each table that supports streaming.
ARRIVAL_COLUMNS = {
    "monthly_consumption": "received_at",
    "system_billing": "issued_at",
    "system_billing_detail": "posted_at",
}

_MIN_BATCHES = 3
_MAX_BYTES_PER_BATCH = 64 * 1024**3


class Feed:
    """A streaming source that reads a table with its declared schema in size-limited micro-batches.

    A directory is read in place, and new files are picked up as they arrive. A single file would form one
    micro-batch regardless of size, so it is split into deliveries that land under ``base_dir`` one at a time.
    A modified file is redelivered, and downstream queries treat previously seen rows as duplicates.
    """

    def __init__(
        self,
        tables: Tables,
        table: str,
        base_dir: Location,
        columns: Sequence[str] = (),
    ) -> None:
        self.tables = tables
        self.table = table
        self.columns = list(columns or schemas.TABLES[table].names)
        (self.files, *extra_locations), self.file_format = tables.locate(table)
        self.landing = (
            None
            if self.files.is_folder() and not extra_locations
            else base_dir / f"{table}_feed"
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the selected columns, covering existing and future files."""
        spark = self.tables.spark
        schema = schemas.TABLES[self.table]
        if self.landing:
            self.landing.make_folder()
            options = {
                "recursiveFileLookup": True,
                "maxBytesPerTrigger": _MAX_BYTES_PER_BATCH,
            }
            return read_stream(
                spark, self.landing.path, schema, "parquet", **options
            ).select(self.columns)
        max_bytes = min(
            _MAX_BYTES_PER_BATCH,
            self.files.size() // _MIN_BATCHES or _MAX_BYTES_PER_BATCH,
        )
        df = read_stream(
            spark,
            self.files.path,
            schema,
            self.file_format,
            maxBytesPerTrigger=max_bytes,
        )
        return df.select(self.columns)

    def deliveries(self) -> Iterator[None]:
        """Land each pending delivery with a single rename. Yield after each one, or once if none are pending."""
        pending = self._outstanding() if self.landing else {}
        if not pending:
            yield
            return
        staging_dir = self._cut()
        for delivery_id, target in pending.items():
            partition_dir = staging_dir / f"delivery={delivery_id}"
            partition_dir.make_folder()
            partition_dir.move_to(target)
            yield

    def _outstanding(self) -> dict[int, Location]:
        fingerprint = self.tables.fingerprint(self.table)
        targets = (
            self.landing / f"delivery-{fingerprint}-{delivery_id}"
            for delivery_id in range(_MIN_BATCHES)
        )
        return {
            delivery_id: target
            for delivery_id, target in enumerate(targets)
            if not target.exists()
        }

    def _cut(self) -> Location:
        """Stage the table in deterministic hash partitions, keeping rows with the same arrival time together."""
        staging_dir = Location(self.tables.spark, new_scratch_path(self.tables.spark))
        delivery_id = F.pmod(F.hash(ARRIVAL_COLUMNS[self.table]), F.lit(_MIN_BATCHES))
        df = self.tables.read(self.table).select(
            *self.columns, delivery_id.alias("delivery")
        )
        df.write.partitionBy("delivery").parquet(staging_dir.path)
        return staging_dir
