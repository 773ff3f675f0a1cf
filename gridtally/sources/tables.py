"""The input tables of a billing extract, resolved by name within a single directory."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from gridtally.sources import schemas
from gridtally.sources.csv_files import read_delivered_csv
from gridtally.sources.datasets import read_table
from gridtally.sources.locations import Location

FILE_FORMATS = ("parquet", "csv")


class Tables:
    """Lazy readers for ``<folder>/<table>.parquet``, falling back to ``<table>.csv``.

    A table may be a file, a directory, or yearly parts such as ``price_schedule_2026.csv``. Rows are returned raw,
    including duplicates and superseded versions.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)
        self._scans: dict[str, DataFrame] = {}

    def locate(self, table: str) -> tuple[list[Location], str]:
        """Return the locations of a table's parts and their file format."""
        if found := self._find(table):
            return found
        raise FileNotFoundError(
            f"{self.folder.path} has neither {table}.parquet nor {table}.csv"
        )

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema. Files are listed once, so every caller sees the same rows."""
        if table not in self._scans:
            parts, file_format = self.locate(table)
            paths = [part.path for part in parts]
            schema = schemas.TABLES[table]
            if file_format == "csv":
                self._scans[table] = read_delivered_csv(
                    self.spark, paths, schema, schemas.OPTIONAL_COLUMNS
                )
            else:
                self._scans[table] = read_table(self.spark, paths, schema)
        return self._scans[table]

    def fingerprint(self, *tables: str) -> str:
        """Return a short hash that changes whenever a file in ``tables`` (default: all existing tables) changes."""
        parts = [
            part
            for table in tables or schemas.TABLES
            if (found := self._find(table))
            for part in found[0]
        ]
        return hashlib.sha256(
            " ".join(part.fingerprint() for part in parts).encode()
        ).hexdigest()[:16]

    def _find(self, table: str) -> tuple[list[Location], str] | None:
        for stem in (table, f"{table}_{'[0-9]' * 4}"):
            for file_format in FILE_FORMATS:
                if names := self.folder.glob(f"{stem}.{file_format}"):
                    return [self.folder / name for name in names], file_format
        return None

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy of this extract with the given tables overridden, keyed by file name."""
        other = Tables(self.spark, self.folder.path)
        other._scans = self._scans | overrides
        return other

    @property
    def prices(self) -> DataFrame:
        """Approved rates, one row per price year, category and component."""
        return self.read("price_schedule")

    @property
    def drafts(self) -> DataFrame:
        """Manually entered price schedules pending validation."""
        return self.read("price_drafts")

    @property
    def retailers(self) -> DataFrame:
        """The retailers that are charged for delivery."""
        return self.read("retailer_master")

    @property
    def connections(self) -> DataFrame:
        """The register of metered connections (ICPs), with each one's retailer and price category."""
        return self.read("icp_master")

    @property
    def corrections(self) -> DataFrame:
        """Inserts, updates and deletes not yet applied to the register."""
        return self.read("icp_corrections")

    @property
    def usage(self) -> DataFrame:
        """Usage per bill, including every version received."""
        return self.read("monthly_consumption")

    @property
    def usage_file_lines(self) -> DataFrame:
        """Raw lines from retailers' CSV usage files."""
        return self.read("consumption_csv_lines")

    @property
    def billed_lines(self) -> DataFrame:
        """Charge lines posted by the billing system."""
        return self.read("system_billing_detail")

    @property
    def statements(self) -> DataFrame:
        """Per-bill totals reported by the billing system."""
        return self.read("system_billing")

    @property
    def rebill_lines(self) -> DataFrame:
        """The charge lines of reissued bills."""
        return self.read("rebill_detail")

    @property
    def audits(self) -> DataFrame:
        """Audit findings for a sample of bills."""
        return self.read("audited_bills")
