"""Helpers for running Python functions in Spark tasks, converting Arrow data to Python objects in small batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from gridtally.session import new_shared_path
from gridtally.sources.locations import Location

_ROW_BATCH_SIZE = 256
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip this library and distribute it to the executors via the shared directory, once per application."""
    if spark.sparkContext in _SHIPPED_CONTEXTS:
        return
    package = __name__.partition(".")[0]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, module in _iter_module_files(resources.files(package), package):
            archive.writestr(name, module.read_bytes())
    target = Location(spark, f"{new_shared_path(spark, 'library')}.zip")
    target.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)
    _SHIPPED_CONTEXTS.add(spark.sparkContext)


def make_batch_udf(
    spark: SparkSession, func: Callable[..., Iterable], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes a list of values per column and returns one result per row."""
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def evaluate(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array(list(func(*values)), arrow_type)
            for values in _iter_batches(columns)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(evaluate, return_type)


def make_row_udf(
    spark: SparkSession, func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes the values of a single row."""
    return make_batch_udf(spark, lambda *values: map(func, *values), return_type)


def flat_map_batches(
    df: DataFrame,
    func: Callable[..., Iterable[Sequence]],
    schema: str,
    batch_size: int = _ROW_BATCH_SIZE,
) -> DataFrame:
    """Flat-map ``df`` with a function that takes a list of values per column and yields sequences of output columns."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in _iter_batches(batch.columns, batch_size):
                for columns in func(*values):
                    yield pa.record_batch(list(columns), schema=arrow_schema)
        # The Python worker is reused, so release this memory for the executor's later tasks.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(evaluate, schema)


def _iter_batches(
    columns: Sequence[pa.Array], batch_size: int = _ROW_BATCH_SIZE
) -> Iterator[list[list]]:
    for start in range(0, len(columns[0]), batch_size):
        yield [column.slice(start, batch_size).to_pylist() for column in columns]


def _iter_module_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
