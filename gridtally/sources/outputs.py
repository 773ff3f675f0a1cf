"""Manage a job's output directory: its datasets, check report and release status."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridtally.session import run_concurrently, new_shared_path
from gridtally.sources.datasets import get_current_version_path, read_table, write_table
from gridtally.sources.locations import Location

log = logging.getLogger(__name__)

STATUS_FILE, SCHEMA_FILE = "_STATUS", "_SCHEMA"
RUNNING = "RUNNING"
RELEASED = "RELEASED"
FAILED = "FAILED"


class OutputNotReleasedError(Exception):
    """Raised when the requested output is incomplete or has failed its checks."""


@dataclass(frozen=True)
class Output:
    """A dataset to write. Pass ``rows`` as a callable if building the DataFrame itself triggers Spark jobs."""

    name: str
    rows: DataFrame | Callable[[], DataFrame]
    file_format: str = "parquet"
    order_by: Sequence[Column | str] = ()
    partition_by: Sequence[str] = ()


class OutputFolder:
    """A directory of datasets with a ``_STATUS`` file that is written last.

    The file's first line is ``RUNNING``, ``RELEASED`` or ``FAILED``; the failed checks follow, one per line.
    """

    def __init__(self, location: Location) -> None:
        self.location = location
        self.spark = location.spark

    @classmethod
    def of(cls, spark: SparkSession, out_dir: str | None, job: str) -> "OutputFolder":
        """Return the output folder at ``out_dir``, defaulting to a new path under the shared directory."""
        folder = cls(Location(spark, out_dir or new_shared_path(spark, job)))
        log.info("The output of %s is in %s", job, folder.location.path)
        return folder

    def subfolder(self, name: str) -> "OutputFolder":
        """Return a nested output folder with its own status."""
        return OutputFolder(self.location / name)

    def write(self, output: Output) -> DataFrame:
        """Write a dataset and return a DataFrame backed by the written files."""
        df = output.rows if isinstance(output.rows, DataFrame) else output.rows()
        dataset_path = (self.location / output.name).path
        if output.partition_by:
            # Save the schema: partition directory names carry no types, and an empty dataset has no data files.
            (self.location / output.name / SCHEMA_FILE).write_text(df.schema.json())
        version_path = write_table(
            df, dataset_path, output.file_format, output.order_by, output.partition_by
        )
        return read_table(self.spark, version_path, df.schema, output.file_format)

    def write_all(self, *outputs: Output) -> list[DataFrame]:
        """Write independent datasets concurrently and return DataFrames backed by the written files."""
        return run_concurrently(
            self.spark, *[partial(self.write, output) for output in outputs]
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of a Parquet dataset."""
        schema_json = (self.location / name / SCHEMA_FILE).read_text()
        schema = StructType.fromJson(json.loads(schema_json)) if schema_json else None
        return self.spark.read.load(
            get_current_version_path(self.location / name), "parquet", schema
        )

    def begin(self) -> None:
        """Set the status to ``RUNNING``, invalidating any previous release before its datasets are replaced."""
        self._set_status(RUNNING)

    def finish(self, failed_checks: Sequence[str] = ()) -> None:
        """Set the status to ``RELEASED``, or to ``FAILED`` with the list of failed checks."""
        if failed_checks:
            log.warning(
                "%s is not released; failed: %s",
                self.location.path,
                ", ".join(failed_checks),
            )
        self._set_status(FAILED if failed_checks else RELEASED, *failed_checks)

    def publish_if_valid(
        self, report: DataFrame, *outputs: Output, always: Sequence[Output] = ()
    ) -> DataFrame:
        """Write the check report and the ``always`` outputs. If no check failed, write ``outputs`` and release.

        The report has one row per check, with ``test_id`` and ``test_status``. Returns the stored report.
        """

        def write_report() -> tuple[DataFrame, list[str]]:
            checks = self.write(Output("checks", report, "csv"))
            return checks, sorted(
                row.test_id for row in checks.filter("test_status != 'PASS'").collect()
            )

        (stored_report, failed_checks), *_ = run_concurrently(
            self.spark,
            write_report,
            *[partial(self.write, output) for output in always],
        )
        if not failed_checks:
            self.write_all(*outputs)
        self.finish(failed_checks)
        return stored_report

    @property
    def is_released(self) -> bool:
        """Whether all outputs were written and all checks passed."""
        return self._status()[:1] == [RELEASED]

    @property
    def failed_checks(self) -> list[str]:
        """The checks that failed in the last run, in ascending order."""
        return self._status()[1:]

    def require_released(self) -> None:
        """Raise unless this folder is released, so downstream stages cannot consume unvalidated output."""
        if not self.is_released:
            reason = ", ".join(self.failed_checks) or "unfinished"
            raise OutputNotReleasedError(
                f"{self.location.path} is not released: {reason}"
            )

    def _status(self) -> list[str]:
        return (self.location / STATUS_FILE).read_text().splitlines()

    def _set_status(self, *lines: str) -> None:
        (self.location / STATUS_FILE).write_text("".join(f"{line}\n" for line in lines))
