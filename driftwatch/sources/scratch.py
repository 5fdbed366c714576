"""Stage intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from driftwatch.sources.files import hadoop_path

_staged_in_scope: ContextVar[list[str] | None] = ContextVar(
    "staged_in_scope", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path below ``spark.checkpoint.dir`` that nothing else uses.

    Only a session that runs on one machine may do without that setting. It gets a temporary
    folder, which goes when the process ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_process_temp_dir().name
    return (
        f"{root.rstrip('/')}/driftwatch-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"
    )


def stage(
    df: DataFrame,
    compression: str | None = None,
    partition_by: list[str] | None = None,
    below: str | None = None,
) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table and return a DataFrame that reads it.

    Like a checkpoint, this truncates the lineage. It also enables column pruning on later reads
    and gives the planner accurate size statistics for choosing broadcast joins.

    ``partition_by`` lists partition columns, so that filters on them can prune partitions. The
    table is written to a new directory, under the parent directory ``below`` if given.
    """
    spark = df.sparkSession
    path = (
        f"{below}/stage-{uuid.uuid4().hex}" if below else scratch_path(spark, "stage")
    )
    df.write.parquet(
        path, "errorifexists", partitionBy=partition_by, compression=compression
    )
    if (staged_paths := _staged_in_scope.get()) is not None:
        staged_paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that `stage` created within this context."""
    staged_paths: list[str] = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for path in staged_paths:
            fs, jvm_path = hadoop_path(spark, path)
            fs.delete(jvm_path, True)


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="driftwatch-", ignore_cleanup_errors=True)
