"""Versioned Parquet and CSV datasets: writes add a new version and never delete an existing one.

Each write goes to the next numbered subdirectory (``v000001``, ``v000002``, ...) and is committed once Spark
writes its ``_SUCCESS`` marker. Readers use the latest committed version, so a failed write leaves the dataset
unchanged, and earlier versions remain as an audit trail.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridtally.sources.locations import Location

# RFC 4180 with a header row. Whitespace, backslashes, line breaks and microseconds all round-trip.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {
    "csv": _CSV_DIALECT
    | {
        "lineSep": "\n",
        "emptyValue": "",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
    "parquet": {"compression": "zstd"},
}
_READ_OPTIONS = {
    "csv": _CSV_DIALECT
    | {"multiLine": True, "mode": "FAILFAST", "enforceSchema": False}
}

_VERSION_PATTERN = "v" + "[0-9]" * 6 + "*"


def version_number(version: str) -> int:
    """Parse the number from a version directory name, e.g. 12 for ``v000012-2026Q1``."""
    return int(version.partition("-")[0][1:])


def version_label(version: str) -> str:
    """Parse the label from a version directory name, e.g. ``2026Q1`` for ``v000012-2026Q1``."""
    return version.partition("-")[2]


def list_committed_versions(dataset: Location) -> list[str]:
    """Return the directory names of all committed versions, oldest first."""
    markers = dataset.glob(f"{_VERSION_PATTERN}/_SUCCESS")
    return sorted((marker.partition("/")[0] for marker in markers), key=version_number)


def get_current_version_path(dataset: Location) -> str:
    """Return the path of the latest committed version."""
    versions = list_committed_versions(dataset)
    if not versions:
        raise FileNotFoundError(f"{dataset.path} has no complete version")
    return (dataset / versions[-1]).path


def get_next_version_path(dataset: Location, label: str = "") -> str:
    """Return the path for the next version, numbered above all existing versions, committed or not."""
    next_number = (
        max(map(version_number, dataset.glob(_VERSION_PATTERN)), default=0) + 1
    )
    return (
        dataset / (f"v{next_number:06d}-{label}" if label else f"v{next_number:06d}")
    ).path


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    order_by: Sequence[Column | str] = (),
    partition_by: Sequence[str] = (),
    label: str = "",
) -> str:
    """Write ``df`` as a new version of the dataset at ``path`` and return that version's path.

    With ``order_by``, rows are globally sorted across part files read in file name order.
    """
    version_path = get_next_version_path(Location(df.sparkSession, path), label)
    (df.orderBy(*order_by) if order_by else df).write.save(
        version_path,
        format=file_format,
        mode="errorifexists",
        partitionBy=list(partition_by) or None,
        **WRITE_OPTIONS.get(file_format, {})
        | {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True},
    )
    return version_path


def read_table(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str,
    file_format: str = "parquet",
    **options: bool,
) -> DataFrame:
    """Read files or directories that match ``schema`` exactly, such as the output of :func:`write_table`.

    For CSV, empty fields are read as null, and a header or type mismatch fails the read.
    """
    return spark.read.load(
        paths,
        format=file_format,
        schema=schema,
        **_READ_OPTIONS.get(file_format, {}) | options,
    )


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str,
    **options: object,
) -> DataFrame:
    """Stream the files that land in a directory, regardless of file age, parsing them as :func:`read_table` does."""
    read_options = (
        _READ_OPTIONS.get(file_format, {}) | {"maxFileAge": "36500d"} | options
    )
    return spark.readStream.load(
        path, format=file_format, schema=schema, **read_options
    )
