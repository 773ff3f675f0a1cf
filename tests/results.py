"""Helpers for collecting small results into plain Python values for test assertions."""

import csv
from pathlib import Path

from pyspark.sql import DataFrame

from gridtally.sources.datasets import get_current_version_path
from gridtally.sources.outputs import OutputFolder


def collect_by_key(df: DataFrame, key: str | tuple[str, ...], *columns: str) -> dict:
    """Collect a dict mapping each key to a column value, or to a tuple for multiple columns. Keys must be unique."""
    key_columns = (key,) if isinstance(key, str) else key
    rows = df.collect()
    values_by_key = {
        _get_column_values(row, key_columns): _get_column_values(row, columns)
        for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def collect_failure_counts(report: DataFrame) -> dict[str, int]:
    """Return the failure count of each failed check, keyed by test ID."""
    return collect_by_key(
        report.filter("test_status != 'PASS'"), "test_id", "failure_count"
    )


def read_csv_records(folder: OutputFolder, dataset: str) -> list[dict[str, str]]:
    """Read a CSV dataset in part-file order, as a non-Spark consumer would."""
    records = []
    for part_path in sorted(
        Path(get_current_version_path(folder.location / dataset)).glob("*.csv")
    ):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            records.extend(csv.DictReader(csv_file))
    return records


def list_datasets(folder: OutputFolder) -> set[str]:
    """Return the subdirectory names in an output folder."""
    return {path.name for path in Path(folder.location.path).glob("*") if path.is_dir()}


def _get_column_values(row, columns):
    return (
        row[columns[0]]
        if len(columns) == 1
        else tuple(row[column] for column in columns)
    )
