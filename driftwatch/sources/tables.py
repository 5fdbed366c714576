"""Versioned tables stored as plain directories of files.

Each commit is a single Spark write to a new numbered directory, and becomes visible only once
that directory has a ``_SUCCESS`` marker. An interrupted write therefore leaves the table
unchanged, and files are never overwritten or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
import math
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftwatch.sources.files import glob_paths, read_text, rename_folder, write_bytes
from driftwatch.sources.scratch import stage

logger = logging.getLogger(__name__)

APPEND = "append"
REPLACE = "replace"
REPLACE_PARTITIONS = "partitions"
ROWS_PER_FILE = 250_000

_LAYOUT_FILE = "_layout.json"


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the planner knows is empty, so joins with it are optimized away."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


class WriteError(RuntimeError):
    """Raised when a write fails. The table is left unchanged."""


@dataclass(frozen=True, order=True)
class Commit:
    """A completed write, stored in a directory named ``<number>.<action>.<tag>.<attempt>``."""

    path: str
    number: int
    action: str
    tag: str
    attempt: str

    @classmethod
    def at(cls, path: str) -> Commit:
        """Parse a commit from its directory name."""
        number, *rest = path.rpartition("/")[2].split(".")
        return cls(path, int(number), *rest)


@dataclass(frozen=True)
class CommitLayout:
    """A commit's schema, partitioning and replaced values of the first partition column."""

    schema: dict
    partition_by: list[str]
    replaces: list[str]


@dataclass(frozen=True)
class PendingCommit:
    """A staged but uncommitted table overwrite, with all its rows and the flagged subset."""

    change: Commit
    rows: DataFrame
    flagged: DataFrame


class StoredTable:
    """A versioned table at ``path`` that starts empty or with the base data at ``origin``.

    The origin is read in place rather than copied, and commits are stored separately. If
    ``schema`` is omitted, it is taken from the table's initial data. Writes through this instance
    are partitioned by ``partition_by``; readers do not need to know the partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        origin: str | None = None,
        file_format: str = "parquet",
        write_options: Mapping[str, object] | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._declared_schema = schema and StructType.fromDDL(schema)
        self._origin = origin
        self._format = file_format
        self._write_options = dict(write_options or {})
        self._changes: list[Commit] = []
        self._layouts: dict[str, CommitLayout] = {}

    def changes(self) -> list[Commit]:
        """Return all commits, oldest first. The listing is cached and refreshed incrementally."""
        while True:
            last_version = self._changes[-1].number if self._changes else 0
            pattern = (
                f"{{{last_version:09d},{last_version + 1:09d}}}.*"
                if last_version
                else "*"
            )
            markers = glob_paths(self.spark, f"{self.path}/{pattern}/_SUCCESS")
            commits = {
                Commit.at(marker.removesuffix("/_SUCCESS")) for marker in markers
            }
            self._changes = sorted(commits.union(self._changes))
            if not last_version or self._changes[-1].number == last_version:
                return self._changes

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return max((commit.number for commit in self.changes()), default=0)

    def live_changes(self) -> list[Commit]:
        """Return the commits in the current snapshot, starting at the last full overwrite."""
        commits = self.changes()
        start = max(
            (i for i, commit in enumerate(commits) if commit.action == REPLACE),
            default=0,
        )
        return commits[start:]

    def tagged(self, tag: str) -> Commit | None:
        """Return the commit with ``tag``, if any, so that a retry can skip a completed write."""
        return next((commit for commit in self.changes() if commit.tag == tag), None)

    def layout(self, commit: Commit) -> CommitLayout:
        """Return a commit's layout metadata, caching it on first read."""
        if commit.attempt not in self._layouts:
            layout_json = read_text(self.spark, f"{commit.path}/{_LAYOUT_FILE}")
            self._layouts[commit.attempt] = CommitLayout(**json.loads(layout_json))
        return self._layouts[commit.attempt]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        commits = self.live_changes()
        if not commits:
            return self.read_origin()
        schema = self._schema_after(commits)

        # Iterate newest first: a partition overwrite supersedes those partitions in older commits.
        partition_col = None
        overwritten = set()
        paths_by_commit = {}
        for commit in reversed(commits):
            layout = self.layout(commit)
            paths_by_commit[commit] = self._folders_without(commit, overwritten)
            if layout.replaces:
                partition_col = layout.partition_by[0]
                overwritten.update(layout.replaces)
        df = self._load(paths_by_commit, schema)
        if not self._origin or commits[0].action == REPLACE:
            return df
        base_df = self.spark.read.load(self._origin, self._format, schema)
        if overwritten:
            base_df = base_df.filter(
                ~F.col(partition_col).cast("string").isin(sorted(overwritten))
            )
        return df.unionByName(base_df, allowMissingColumns=True)

    def read_origin(self) -> DataFrame:
        """Read the table's base data, ignoring all commits."""
        if not self._origin:
            return self._load({}, self._declared_schema)
        return self.spark.read.load(self._origin, self._format, self._declared_schema)

    def read_changes(self, *commits: Commit) -> DataFrame:
        """Read the rows written by the given commits."""
        paths_by_commit = {commit: [commit.path] for commit in commits}
        return self._load(paths_by_commit, self._schema_after(commits))

    def append(self, df: DataFrame, tag: str = "", widen: bool = False) -> DataFrame:
        """Append ``df``, matching columns by name, and return the rows as stored.

        Columns missing from ``df`` are filled with nulls. Extra columns raise an error unless
        ``widen`` enables schema evolution.
        """
        return self._write(self._conformed(df, widen), APPEND, tag)

    def append_if_any(
        self, df: DataFrame, tag: str = "", widen: bool = False
    ) -> DataFrame:
        """Append ``df``, coalescing it to avoid small files. Skip the commit if it is empty."""
        df.persist()
        try:
            if row_count := df.count():
                logger.info("adding %d rows to %s", row_count, self.path)
                coalesced = df.coalesce(math.ceil(row_count / ROWS_PER_FILE))
                return self.append(coalesced, tag, widen).select(df.columns)
        finally:
            df.unpersist()
        logger.info("nothing new for %s", self.path)
        return empty_dataframe(self.spark, df.schema)

    def append_once(self, df: DataFrame, tag: str) -> DataFrame:
        """Append ``df`` with ``tag`` as the idempotency key and return the tagged commit's rows."""
        existing_commit = self.tagged(tag)
        return (
            self.read_changes(existing_commit)
            if existing_commit
            else self.append(df, tag)
        )

    def draft(
        self, df: DataFrame, flag: str, notes: Sequence[str] = ()
    ) -> PendingCommit:
        """Stage ``df`` as an overwrite that `replace` can commit without rewriting the data.

        Rows where ``flag`` is true are also copied to a separate partition, so they can be read
        without a full scan. The ``flag`` and ``notes`` columns are excluded from the table schema.
        Only Parquet tables are supported.
        """
        commit = self._next_change(REPLACE)
        draft_dir = f"{self.path}/_drafts/{commit.attempt}"
        flag_values = F.when(F.col(flag), F.lit([False, True])).otherwise(
            F.lit([False])
        )
        # Flagged copies need no further partitioning, so each task writes them to a single file.
        exploded = df.withColumn(flag, F.explode(flag_values)).withColumns(
            {name: F.when(~F.col(flag), F.col(name)) for name in self.partition_by}
        )
        with self._writing():
            staged = stage(
                exploded, "zstd", [flag, *self.partition_by], below=draft_dir
            )
            if staged.inputFiles():
                (data_path,) = glob_paths(self.spark, f"{draft_dir}/*/{flag}=false")
                rename_folder(self.spark, data_path, commit.path)
            self._describe(commit, df.drop(flag, *notes).schema)
        written = self.spark.read.schema(df.drop(flag).schema).parquet(commit.path)
        return PendingCommit(commit, written, staged.filter(flag))

    def replace(self, data: DataFrame | PendingCommit) -> DataFrame:
        """Overwrite the table's rows and schema with ``data``, which may derive from this table."""
        if not isinstance(data, PendingCommit):
            return self._write(data, REPLACE)
        if data.change.number != self.version() + 1:
            raise WriteError(f"{self.path} has changed since the draft was written")
        with self._writing():
            write_bytes(self.spark, f"{data.change.path}/_SUCCESS", b"")
        logger.info("wrote %s", data.change.path)
        return data.rows.select(self._schema_after([data.change]).names)

    def replace_partitions(
        self, df: DataFrame, values: Iterable, tag: str = ""
    ) -> DataFrame:
        """Overwrite the given partitions with ``df``.

        ``values`` are date or numeric values of the first partition column.
        """
        partitions = list(map(str, values))
        return self._write(
            self._conformed(df, widen=False), REPLACE_PARTITIONS, tag, partitions
        )

    def _conformed(self, df: DataFrame, widen: bool) -> DataFrame:
        schema = self._schema_after(self.changes())
        if schema is None:
            return df
        extra_columns = [name for name in df.columns if name not in schema.names]
        if extra_columns and not widen:
            raise WriteError(f"{self.path} has no column {', '.join(extra_columns)}")
        return df.to(
            StructType([*schema, *(df.schema[name] for name in extra_columns)])
        )

    def _write(
        self, df: DataFrame, action: str, tag: str = "", replaces: Sequence[str] = ()
    ) -> DataFrame:
        commit = self._next_change(action, tag)
        writer = df.write.format(self._format).options(**self._write_options)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with self._writing():
            self._describe(commit, df.schema, replaces)
            writer.save(commit.path, mode="append", partitionBy=self.partition_by)
        logger.info("wrote %s", commit.path)
        return self.read_changes(commit)

    def _next_change(self, action: str, tag: str = "") -> Commit:
        dir_name = f"{self.version() + 1:09d}.{action}.{tag}.{uuid.uuid4().hex[:12]}"
        return Commit.at(f"{self.path}/{dir_name}")

    def _describe(
        self, commit: Commit, schema: StructType, replaces: Sequence[str] = ()
    ) -> None:
        layout = CommitLayout(
            schema.toNullable().jsonValue(), self.partition_by, list(replaces)
        )
        write_bytes(
            self.spark,
            f"{commit.path}/{_LAYOUT_FILE}",
            json.dumps(vars(layout)).encode(),
        )
        self._layouts[commit.attempt] = layout

    @contextmanager
    def _writing(self) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            logger.error("could not write to %s", self.path)
            raise WriteError(f"could not write to {self.path}") from error

    def _schema_after(self, commits: Sequence[Commit]) -> StructType | None:
        if not commits:
            return self._declared_schema
        return StructType.fromJson(self.layout(commits[-1]).schema)

    def _folders_without(self, commit: Commit, excluded: set[str]) -> list[str]:
        commit_partitions = self.layout(commit).replaces
        if not excluded or commit_partitions and excluded.isdisjoint(commit_partitions):
            return [commit.path]
        if commit_partitions and excluded.issuperset(commit_partitions):
            return []
        partition_paths = glob_paths(self.spark, f"{commit.path}/*=*")
        return [
            path for path in partition_paths if path.rpartition("=")[2] not in excluded
        ]

    def _load(
        self, paths_by_commit: Mapping[Commit, list[str]], schema: StructType | None
    ) -> DataFrame:
        """Load the given paths, using one scan per partitioning scheme."""
        if schema is None:
            raise FileNotFoundError(f"no job has written {self.path} yet")
        paths_by_partitioning = defaultdict(list)
        for commit, paths in paths_by_commit.items():
            paths_by_partitioning[tuple(self.layout(commit).partition_by)] += paths
        # ignoreInvalidPartitionPaths lets partition discovery span multiple commit directories.
        options = {"basePath": self.path, "ignoreInvalidPartitionPaths": True}
        scans = [
            self.spark.read.load(paths, self._format, schema, **options).select(
                schema.names
            )
            for paths in paths_by_partitioning.values()
            if paths
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else empty_dataframe(self.spark, schema)
        )
