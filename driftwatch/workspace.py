"""Access to the tables that a job reads and writes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from driftwatch.days import ALL_DAYS, DateRange
from driftwatch.operators.baselines import current_entries, union_baseline_entries
from driftwatch.operators.samples import DAY_PARTITION, get_valid_samples
from driftwatch.series import KINDS, MetricKind
from driftwatch.settings import DEFAULTS, Settings
from driftwatch.sources import schemas
from driftwatch.sources.alert_store import AlertStore
from driftwatch.sources.files import glob_paths, total_bytes
from driftwatch.sources.scratch import scratch_path
from driftwatch.sources.tables import StoredTable

# Partition columns for the rows that jobs add to input tables.
INPUT_PARTITIONS = {"raw_samples": [DAY_PARTITION]} | {
    kind.baseline_table: ["entry_date"] for kind in KINDS
}
# Logical tables that are written together, each as a partition of one stored table.
VIEWS = {
    "clean_samples": ("validated_samples", "_verdict = 'clean'"),
    "quarantined_samples": ("validated_samples", "_verdict = 'quarantined'"),
}


class Workspace:
    """The input tables at ``<data_dir>/<name>.parquet``, overlaid with changes written by jobs.

    Inputs are read-only. All changes and output tables are stored in the configured state
    directory.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.settings = settings
        self._state_dir = settings.state_dir
        self._tables: dict[str, StoredTable] = {}

    def reopened(self) -> Workspace:
        """Return a new workspace over the same tables with nothing cached, as after a restart."""
        settings = replace(self.settings, state_dir=self._state_dir)
        return Workspace(self.spark, self.data_dir, settings)

    def input_path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.data_dir}/{name}.parquet"

    def state_path(self, name: str) -> str:
        """Return a path in the state directory. Dry runs get a scratch directory on first use."""
        self._state_dir = self._state_dir or scratch_path(self.spark, "state")
        return f"{self._state_dir}/{name}"

    def table(
        self, name: str, schema: str | None = None, partition_by: Sequence[str] = ()
    ) -> StoredTable:
        """Return a read/write handle to an input table or one that starts empty with ``schema``."""
        if name not in self._tables:
            source_path = self._origin(name) if name in schemas.INPUT_TABLES else None
            schema = schemas.INPUT_TABLES.get(name, schema)
            self._tables[name] = StoredTable(
                self.spark, self.state_path(name), schema, source_path
            )
        if partition_by := INPUT_PARTITIONS.get(name, partition_by):
            self._tables[name].partition_by = list(partition_by)
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot, excluding internal columns prefixed with ``_``."""
        if (
            self._state_dir is None
            and name in schemas.INPUT_TABLES
            and self._origin(name)
        ):
            return self.spark.read.schema(schemas.INPUT_TABLES[name]).parquet(
                self.input_path(name)
            )
        base_table, condition = VIEWS.get(name, (name, "true"))
        df = self.table(base_table).read().filter(condition)
        return df.select(
            [column for column in df.columns if not column.startswith("_")]
        )

    def stored_bytes(self, name: str) -> int:
        """Return the size in bytes of a catalog table, or of an input table plus its changes."""
        if "." in name:
            paths = list(map(unquote, self.spark.table(name).inputFiles()))
        else:
            changes = self.table(name).live_changes() if self._state_dir else []
            paths = [self.input_path(name), *(change.path for change in changes)]
        return sum(total_bytes(self.spark, path) for path in paths)

    def create_views(self, prefix: str = "") -> list[str]:
        """Register each table's current snapshot as a temp view and return the view names."""
        input_paths = glob_paths(self.spark, self.input_path("*"))
        names = {
            path.rpartition("/")[2].removesuffix(".parquet") for path in input_paths
        }
        marker_paths = glob_paths(self.spark, self.state_path("*/*/_SUCCESS"))
        names = names & schemas.INPUT_TABLES.keys() | {
            path.split("/")[-3] for path in marker_paths
        }
        names |= {
            view for view, (base_table, _) in VIEWS.items() if base_table in names
        }
        # Skip logs written by jobs: they are JSON text intended for external tools.
        tables = sorted(
            n for n in names if n in schemas.INPUT_TABLES or not n.endswith("_log")
        )
        for name in tables:
            self.read(name).createOrReplaceTempView(prefix + name)
        return [prefix + name for name in tables]

    def alert_store(
        self, name: str = "prior_alerts", schema: str | None = None
    ) -> AlertStore:
        """Return the store for an alert table and its JSON log."""
        return AlertStore(self.table(name, schema), self.state_path(f"{name}_log"))

    def samples(
        self,
        date_range: DateRange = ALL_DAYS,
        kinds: Sequence[MetricKind] = KINDS,
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Return valid samples from ``source`` or ``raw_samples``, filtered by date and kind."""
        return get_valid_samples(
            self.read("raw_samples") if source is None else source, date_range, kinds
        )

    def wide_samples(self) -> DataFrame:
        """Read the configured wide-format sample table."""
        name = self.settings.generic_table
        if "." in name:
            return self.spark.table(name)
        if self._state_dir is not None and self.table(name).changes():
            return self.table(name).read()
        return self.spark.read.schema(schemas.WIDE_SAMPLES).parquet(
            self.input_path(name)
        )

    def entries_of_all_ranges(self, kinds: Sequence[MetricKind] = KINDS) -> DataFrame:
        """Return the stored baseline entries for all lookback windows."""
        return union_baseline_entries(
            {kind: self.read(kind.baseline_table) for kind in kinds}
        )

    def entries(self, kinds: Sequence[MetricKind] = KINDS) -> DataFrame:
        """Return the stored baseline entries for the configured lookback window."""
        entries_df = self.entries_of_all_ranges(kinds)
        return entries_df.filter(
            entries_df.hist_range_days == self.settings.history_days
        )

    def current_baselines(self, kinds: Sequence[MetricKind] = KINDS) -> DataFrame:
        """Return the baseline entry in effect for each series on the run day."""
        return current_entries(self.entries(kinds), self.settings.oldest_baseline_day)

    def _origin(self, name: str) -> str | None:
        path = self.input_path(name)
        is_missing = name in schemas.MAINTAINED_TABLES and not glob_paths(
            self.spark, path
        )
        if is_missing and not glob_paths(self.spark, self.data_dir):
            raise FileNotFoundError(f"there is no folder {self.data_dir}")
        return None if is_missing else path
