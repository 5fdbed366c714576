"""Table-backed state for streaming jobs.

These streams accept arbitrarily late samples, so a watermark could never evict their state.
Unbounded state is therefore kept in partitioned tables rather than Spark's state store, and each
micro-batch reads and rewrites only the affected partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.operators.joins import semi_join, anti_join, semi_join_large_table
from driftwatch.sources.scratch import stage
from driftwatch.sources.tables import StoredTable, empty_dataframe
from driftwatch.workspace import Workspace

COMPACT_AFTER = 32

_DAY, _BUCKET = "_day", "_bucket_of_"


class KeyedTable:
    """A stored table that supports upserts and deletes by ``keys``.

    The table is partitioned by ``day`` (a column name or expression) if given, and otherwise
    hash-bucketed on ``bucket_by``, which defaults to all keys. The keys must determine the day
    unless ``day_may_change`` is set. ``private`` columns hold internal streaming state and are
    hidden from `Workspace.read`.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: str,
        keys: Sequence[str],
        day: Column | str | None = None,
        day_may_change: bool = False,
        bucket_by: Sequence[str] = (),
        private: Sequence[str] = (),
    ):
        self._keys = list(keys)
        self._day_may_change = day_may_change
        self._empty = empty_dataframe(workspace.spark, schema)
        self._stored_names = {column: f"_{column}" for column in private}
        self._table = workspace.table(name)
        if day is None:
            num_buckets = workspace.settings.state_buckets
            if changes := self._table.changes():
                num_buckets = int(
                    self._table.layout(changes[-1])
                    .partition_by[0]
                    .removeprefix(_BUCKET)
                )
            self._partition = f"{_BUCKET}{num_buckets}"
            self._partition_of_row = F.pmod(
                F.hash(*(bucket_by or keys)), F.lit(num_buckets)
            )
        elif isinstance(day, str):
            self._partition = day
            self._partition_of_row = F.col(day)
        else:
            self._partition = _DAY
            self._partition_of_row = day
        self._table.partition_by = [self._partition]

    def is_new(self) -> bool:
        """Return whether the table has never been written to."""
        return self._table.version() == 0

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read all rows, or those matching ``keys_df``, whose keys must determine the partition."""
        if self.is_new():
            return self._empty
        if keys_df is None:
            return self._shown(self._table.read())
        stored_df = self._read_partitions(self._partitions_of(keys_df))
        keys = keys_df.columns
        return semi_join(
            _with_key_struct(stored_df, keys), _with_key_struct(keys_df, keys), ["_key"]
        ).drop("_key")

    def upsert(
        self,
        df: DataFrame,
        tag: str,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        instead_of: DataFrame | None = None,
    ) -> None:
        """Atomically upsert ``df`` by key. The write is idempotent per ``tag``.

        ``merge_fn`` receives the union of the new rows and the stored rows with matching keys,
        and returns the rows to write. Stored rows matching ``instead_of`` are deleted.
        """
        if self._table.tagged(tag):
            return
        df = df.to(self._empty.schema)
        if self.is_new():
            self._table.append(self._as_stored(df), tag)
            return

        df = stage(df)
        affected_df = (
            df if instead_of is None else df.union(instead_of.select(df.columns))
        )
        if self._day_may_change:
            affected_df = stage(
                affected_df.unionByName(
                    semi_join_large_table(self.read(), df, self._keys)
                )
            )
        if not (partitions := self._partitions_of(affected_df)):
            return
        stored_df = _with_key_struct(self._read_partitions(partitions), self._keys)
        if merge_fn:
            matched_df = stored_df.join(
                _with_key_struct(df, self._keys), "_key", "left_semi"
            ).drop("_key")
            df = merge_fn(df.unionByName(matched_df)).select(df.columns)
        unchanged_df = stored_df.join(
            _with_key_struct(affected_df, self._keys), "_key", "left_anti"
        ).drop("_key")
        self._table.replace_partitions(
            self._as_stored(unchanged_df.unionByName(df)), partitions, tag
        )
        _compact_if_due(self._table)

    def _partitions_of(self, df: DataFrame) -> list:
        return df.agg(F.collect_set(self._partition_of_row)).first()[0]

    def _read_partitions(self, partitions: list) -> DataFrame:
        return self._shown(
            self._table.read().filter(F.col(self._partition).isin(partitions))
        )

    def _shown(self, stored: DataFrame) -> DataFrame:
        columns = self._empty.columns
        return stored.select(
            *(F.col(self._stored_names.get(c, c)).alias(c) for c in columns)
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        output_df = df.withColumn(self._partition, self._partition_of_row)
        return output_df.withColumnsRenamed(self._stored_names).hint(
            "rebalance", self._partition
        )


def append_batch(table: StoredTable, batch_df: DataFrame, tag: str) -> DataFrame:
    """Append a batch to a ``day``-partitioned table once per tag and return the appended rows."""
    appended_df = table.append_once(batch_df.hint("rebalance", "day"), tag)
    _compact_if_due(table)
    return appended_df


def build_day_filter(df: DataFrame) -> Column:
    """Build a partition-pruning predicate that matches the ``day`` values in ``df``."""
    return F.col("day").isin(df.agg(F.collect_set("day")).first()[0])


def deduplicate_across_batches(
    seen_table: StoredTable, samples: DataFrame, tag: str
) -> DataFrame:
    """Return the distinct samples not seen in earlier batches and append them to ``seen_table``.

    Duplicates share the same ``day``, so only the batch's day partitions are scanned.
    """
    if not seen_table.tagged(tag):
        samples = samples.distinct()
        if seen_table.version():
            samples = stage(samples)
            samples = anti_join(
                samples,
                seen_table.read().filter(build_day_filter(samples)),
                ["sample_uri"],
            )
    return append_batch(seen_table, samples, tag)


def _with_key_struct(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the join keys as a ``_key`` struct for null-safe joins."""
    return df.withColumn("_key", F.struct(*keys))


def _compact_if_due(table: StoredTable) -> None:
    """Compact every `COMPACT_AFTER` changes if the deltas total at least half the base row count.

    The size threshold avoids rewriting a large table for a few small batches.
    """
    base, *deltas = table.live_changes()
    if not deltas or len(deltas) % COMPACT_AFTER:
        return
    if 2 * table.read_changes(*deltas).count() >= table.read_changes(base).count():
        table.replace(table.read().hint("rebalance", *table.partition_by))
