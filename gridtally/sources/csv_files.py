"""Read upstream CSV files by header, allowing any column order, extra columns and multiple files."""

import csv
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridtally.operators.records import union_by_name
from gridtally.sources.datasets import read_table
from gridtally.sources.locations import Location


class MissingColumnError(ValueError):
    """Raised when an input file is missing a required column."""


def read_delivered_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    defaults: Mapping[str, str | None],
) -> DataFrame:
    """Read CSV files or directories, matching ``schema`` columns to each file's header by exact name.

    Extra columns are ignored. A missing column is filled from ``defaults``, or raises :class:`MissingColumnError`.
    Files stay splittable unless a quoted value actually contains a line break. In files with CRLF line endings,
    CRLF inside a value is also normalised to LF.
    """
    required_columns = [name for name in schema.names if name not in defaults]
    files_by_layout: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for path, (header, is_multiline) in _detect_file_layouts(
        spark, paths, required_columns[0]
    ).items():
        if missing := [name for name in required_columns if name not in header]:
            raise MissingColumnError(f"{path} lacks the column {missing[0]}")
        files_by_layout.setdefault((header, is_multiline), []).append(path)

    def read_files(
        header: tuple[str, ...], is_multiline: bool, files: list[str]
    ) -> DataFrame:
        fields_by_index = {
            header.index(field.name): field for field in schema if field.name in header
        }
        fields = [
            fields_by_index.get(i) or StructField(f"_other_{i}", StringType())
            for i in range(len(header))
        ]
        df = read_table(
            spark,
            files,
            StructType(fields),
            "csv",
            multiLine=is_multiline,
            enforceSchema=True,
        )
        default_columns = {
            f.name: F.lit(defaults[f.name]).cast(f.dataType)
            for f in schema
            if f.name not in header
        }
        return df.withColumns(default_columns).select(*schema.names)

    dfs = [read_files(*layout, files) for layout, files in files_by_layout.items()]
    return union_by_name(*dfs) if dfs else read_table(spark, list(paths), schema, "csv")


def _detect_file_layouts(
    spark: SparkSession, paths: Sequence[str], column: str
) -> dict[str, tuple[tuple[str, ...], bool]]:
    """Detect each file's header (if it contains ``column``) and whether it has multiline values, in one text scan."""
    lines = spark.read.text(list(paths))
    line = F.col("value")
    is_header_candidate = (F.col("_metadata.file_block_start") == 0) & line.contains(
        column
    )
    has_unbalanced_quotes = (
        F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    ) % 2 == 1
    candidates = lines.filter(is_header_candidate | has_unbalanced_quotes).select(
        F.col("_metadata.file_path").alias("file"),
        F.when(
            is_header_candidate, F.struct(F.monotonically_increasing_id(), line)
        ).alias("header"),
        has_unbalanced_quotes.alias("has_breaks"),
    )
    detected = (
        candidates.groupBy("file")
        .agg(F.min("header")["value"], F.bool_or("has_breaks"))
        .collect()
    )
    layouts = {
        _normalise_uri(file): (tuple(next(csv.reader([header or ""]))), is_multiline)
        for file, header, is_multiline in detected
    }
    headerless = [
        file
        for file in set(map(_normalise_uri, lines.inputFiles())) - layouts.keys()
        if Location(spark, file).size()
    ]
    return dict(sorted((layouts | dict.fromkeys(headerless, ((), False))).items()))


def _normalise_uri(uri: str) -> str:
    return unquote(uri).replace(":///", ":/", 1)
