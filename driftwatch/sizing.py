"""Scale a job's task count with its input size to keep memory per task constant.

Spark splits scans by compressed size and shuffles into a fixed number of partitions. Samples expand
to over ten times their on-disk size in a sort or aggregation, so by default tasks grow with the
input until they spill. Only the task count changes here: duplicates are still combined map-side
before a shuffle, and skewed join keys are still split.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from driftwatch.series import KINDS
from driftwatch.session import session_options
from driftwatch.settings import DEFAULTS, Settings
from driftwatch.sources.scratch import stage
from driftwatch.workspace import Workspace

TASK_BYTES_OPTION = "spark.driftwatch.inputBytesPerTask"

SAMPLES = ("raw_samples",)
SAMPLES_AND_BASELINES = (*SAMPLES, *(kind.baseline_table for kind in KINDS))
# Placeholder for the wide table configured in `Settings.generic_table`.
WIDE_SAMPLES = ("wide_samples",)

_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MIN_PARTITIONS = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
_SCAN_BYTES = "spark.sql.files.maxPartitionBytes"
_OPEN_BYTES = "spark.sql.files.openCostInBytes"
_SHUFFLE_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

Job = Callable[..., DataFrame]


def auto_partition(
    tables: Sequence[str], stores_result: bool = False
) -> Callable[[Job], Job]:
    """Return a decorator that runs a job inside `partition_sizing_scope`.

    A lazy result would be evaluated after the scope exits, so it is staged when the input is large.
    Jobs with ``stores_result`` skip staging and use tasks twice as large to write fewer files.
    """

    def decorator(job: Job) -> Job:
        @wraps(job)
        def wrapper(
            spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
        ) -> DataFrame:
            space = Workspace(spark, data_dir, settings)
            with partition_sizing_scope(
                space, tables, scale=2 if stores_result else 1
            ) as is_large_input:
                result = job(spark, data_dir, settings)
                return stage(result) if is_large_input and not stores_result else result

        return wrapper

    return decorator


@contextmanager
def partition_sizing_scope(
    space: Workspace, tables: Sequence[str], scale: int = 1
) -> Iterator[bool]:
    """Temporarily target one task per ``scale`` times `TASK_BYTES_OPTION` bytes of ``tables``.

    Yields whether the tables are large enough to need tuning. Session options that already give
    smaller tasks are kept, and the previous values are restored on exit.
    """
    conf = space.spark.conf
    task_bytes = scale * _parse_bytes(conf.get(TASK_BYTES_OPTION, "8m"))
    table_names = (
        space.settings.generic_table if name in WIDE_SAMPLES else name
        for name in tables
    )
    num_tasks = math.ceil(sum(map(space.stored_bytes, table_names)) / task_bytes)
    partitions_option = (
        _INITIAL_PARTITIONS if conf.get(_INITIAL_PARTITIONS, None) else _PARTITIONS
    )
    num_partitions = int(conf.get(partitions_option))
    if num_tasks <= min(num_partitions, space.spark.sparkContext.defaultParallelism):
        yield False
        return

    options = dict.fromkeys(
        (_PARTITIONS, partitions_option), max(num_partitions, num_tasks)
    ) | {
        _SCAN_BYTES: min(_parse_bytes(conf.get(_SCAN_BYTES)), task_bytes),
        # Limit AQE coalescing: aggregates are small in the shuffle but may fan out after it.
        _SHUFFLE_BYTES: min(
            _parse_bytes(conf.get(_SHUFFLE_BYTES)), math.ceil(task_bytes / 2)
        ),
    }
    previous_options = {name: conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            conf.set(name, value)
        yield True
    finally:
        for name, value in previous_options.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def scale_shuffle_partitions(
    spark: SparkSession, factor: float
) -> AbstractContextManager[None]:
    """Temporarily scale the shuffle partition count by ``factor``, even after AQE coalescing."""
    conf = spark.conf
    partition_counts = {
        _PARTITIONS: conf.get(_PARTITIONS),
        _INITIAL_PARTITIONS: conf.get(_INITIAL_PARTITIONS, None),
        _MIN_PARTITIONS: conf.get(
            _MIN_PARTITIONS, str(spark.sparkContext.defaultParallelism)
        ),
    }
    options = {
        name: math.ceil(factor * int(count))
        for name, count in partition_counts.items()
        if count
    }
    options[_SHUFFLE_BYTES] = math.ceil(_parse_bytes(conf.get(_SHUFFLE_BYTES)) / factor)
    return session_options(spark, options)


def pack_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily pack more small files into each scan task, without raising its byte limit.

    Spark's default file open cost is 4 MB, so each task would otherwise read only a few tiny files.
    """
    open_cost_bytes = min(
        _parse_bytes(spark.conf.get(_OPEN_BYTES)), _parse_bytes("128k")
    )
    return session_options(spark, {_OPEN_BYTES: open_cost_bytes})


def _parse_bytes(size: str) -> int:
    """Parse a Spark size string, such as ``4096``, ``16m`` or ``64MB``, into bytes."""
    size = size.strip().lower().removesuffix("b")
    return (
        int(size)
        if size.isdigit()
        else int(size[:-1]) * 1024 ** ("kmgtp".index(size[-1]) + 1)
    )
