"""Stage the large intermediate tables of corpus jobs and free them as early as possible."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from driftwatch.sources import scratch
from driftwatch.sources.files import hadoop_path

_WRITE_OPTIONS = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # If every lookup partition fits this limit, a shuffled hash join avoids sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and return the staged table."""
    with _write_options(df.sparkSession):
        return scratch.stage(df)


def save(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back."""
    with _write_options(df.sparkSession):
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WorkTables:
    """Context manager for one operator's temporary tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[DataFrame, str] = {}

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary table that lasts until the context exits."""
        path = scratch.scratch_path(self._spark, "work")
        table = save(df, path)
        self._paths[table] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables returned by `stage` without waiting for the context to exit."""
        for table in tables:
            file_system, table_dir = hadoop_path(self._spark, self._paths.pop(table))
            file_system.delete(table_dir, True)

    def __enter__(self) -> WorkTables:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop(*self._paths)


@contextmanager
def _write_options(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the write options that are not already set on the session."""
    unset_keys = [key for key in _WRITE_OPTIONS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _WRITE_OPTIONS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
