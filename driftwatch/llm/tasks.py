"""Run NumPy and Arrow code in Spark tasks on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftwatch.sources.files import qualify_path, write_bytes
from driftwatch.sources.scratch import scratch_path

BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
SLICE_BYTES = 1 << 20

Columns = Mapping[str, object]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def prepare_tasks(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(BATCH_BYTES_OPTION, str(BATCH_BYTES))

    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = scratch_path(spark, "library") + ".zip"
    write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(qualify_path(spark, path))
    _contexts_with_package.add(spark.sparkContext)


def slice_by_size(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``slice_size`` bytes or elements over a string, binary or list array.

    Values are never split, so the last value in a slice may push it over the target size.
    """
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // slice_size
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield slice(start, stop)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from arrays or lists keyed by column name. Missing columns are null."""
    n_rows = len(next(iter(columns.values())))
    arrays = [
        (
            pa.array(columns[field.name], field.type)
            if field.name in columns
            else pa.nulls(n_rows, field.type)
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's non-empty batches and return the columns it yields."""
    prepare_tasks(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield record_batch(columns, output_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[..., Iterable[Columns]],
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Call ``func`` with the columns of each slice of ``df`` and return the columns it yields.

    Put the largest column first: `slice_by_size` uses it to size the slices.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in slice_by_size(batch.column(0), slice_size):
                yield from func(*batch[row_slice].columns)

    return map_partitions(df, process_partition, schema)


def with_computed(
    df: DataFrame,
    func: Callable[..., Columns],
    inputs: Sequence[Column | str],
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add a ``computed`` struct column by applying ``func`` to slices of ``inputs``.

    Only the input columns are sent to Python. Put the largest first: `slice_by_size` uses it to
    size the slices.
    """
    prepare_tasks(df.sparkSession)
    output_schema = arrow_schema(schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def compute(*columns: pa.Array) -> pa.Array:
        chunks = [
            record_batch(
                func(*(column[row_slice] for column in columns)), output_schema
            ).to_struct_array()
            for row_slice in slice_by_size(columns[0], slice_size)
        ]
        return pa.chunked_array(chunks, pa.struct(output_schema)).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not copy it into later filters and projections.
    return df.withColumn("computed", compute.asNondeterministic()(*inputs))
