"""Alerting on tables registered in the Spark session catalog, which any SQL user can query."""

import uuid
from dataclasses import asdict, dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.functions.times import epoch_to_timestamp
from driftwatch.operators.alerts import (
    added_columns,
    check_samples,
    is_after_kind_watermark,
    read_watermarks,
)
from driftwatch.operators.baselines import current_entries, union_baseline_entries
from driftwatch.operators.samples import (
    DAY_PARTITION,
    get_valid_samples,
    with_day_partition,
)
from driftwatch.series import KINDS
from driftwatch.settings import DEFAULTS, Settings
from driftwatch.sources.files import glob_paths
from driftwatch.sources.scratch import stage
from driftwatch.workspace import Workspace

# Epoch-seconds column used to derive each table's day partition. Baselines use entry_date instead.
_TIMES = {"raw_samples": "timestamp", "prior_alerts": "sample_timestamp"}


@dataclass(frozen=True)
class TableNames:
    """Catalog names of the tables used by an alert run."""

    raw_samples: str
    historic_latency: str
    historic_throughput: str
    prior_alerts: str

    @classmethod
    def in_database(cls, database: str) -> "TableNames":
        """Return the default table names qualified with ``database``."""
        return cls(*(f"{database}.{field.name}" for field in fields(cls)))


def catalog_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish samples, baselines and alerts as catalog tables, then run the alert checks on them.

    Returns ``stored_rows`` and this run's ``added_rows`` per table and day. Tables that are already
    published are not copied again, so the migration is idempotent.
    """
    workspace = Workspace(spark, data_dir, settings)
    database = settings.catalog_database
    if settings.state_dir is None:
        database += f"_{uuid.uuid4().hex[:12]}"
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    names = TableNames.in_database(database)
    for source, name in asdict(names).items():
        publish_table(workspace, source, name)

    def tag_rows(source: str, df: DataFrame, added: bool) -> DataFrame:
        tagged = df.select(F.lit(source), _get_partition_column(source), F.lit(added))
        return tagged.toDF("source", "day", "added")

    new_alerts = tag_rows(
        "prior_alerts", run_on_catalog(spark, names, settings), added=True
    )
    stored = (
        tag_rows(source, spark.table(name), False)
        for source, name in asdict(names).items()
    )
    return stage(
        reduce(DataFrame.union, stored, new_alerts)
        .groupBy("source", "day")
        .agg(
            F.expr("count_if(NOT added) AS stored_rows"),
            F.expr("count_if(added) AS added_rows"),
        )
    )


def publish_table(workspace: Workspace, source: str, name: str) -> None:
    """Copy a table to day-partitioned Parquet and register it in the catalog as ``name``.

    Only a completed write is registered. If the catalog entry is lost, the existing copy is reused.
    """
    spark = workspace.spark
    table_dir = workspace.state_path(f"catalog/{name}")
    if spark.catalog.tableExists(name):
        return
    df = workspace.read(source)
    if source in _TIMES:
        df = with_day_partition(df, epoch_to_timestamp(_TIMES[source]))
    if not glob_paths(spark, f"{table_dir}/*/_SUCCESS"):
        rebalanced = df.hint("rebalance", _get_partition_column(source))
        rebalanced.write.parquet(
            f"{table_dir}/{uuid.uuid4().hex}", partitionBy=_get_partition_column(source)
        )

    location = glob_paths(spark, f"{table_dir}/*/_SUCCESS")[0].removesuffix("/_SUCCESS")
    # The table reads as empty until its partitions are recovered, so use a staging name until then.
    staging_table = f"{name}_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE TABLE {staging_table} ({df.schema.toNullable().toDDL()}) USING parquet"
        f' PARTITIONED BY ({_get_partition_column(source)}) LOCATION r"{location}"'
    )
    spark.catalog.recoverPartitions(staging_table)
    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {name}")


def run_on_catalog(
    spark: SparkSession, names: TableNames, settings: Settings | None = None
) -> DataFrame:
    """Check latency and throughput using only catalog tables, and return the inserted alerts.

    If ``settings`` is omitted, the run day defaults to today.
    """
    settings = settings or Settings()
    prior_alerts = spark.table(names.prior_alerts)
    entries = union_baseline_entries(
        {kind: spark.table(getattr(names, kind.baseline_table)) for kind in KINDS}
    ).filter(F.col("hist_range_days") == settings.history_days)
    pending = get_valid_samples(
        spark.table(names.raw_samples), settings.alert_window
    ).filter(
        is_after_kind_watermark(read_watermarks(prior_alerts), settings.bootstrap)
        & F.lit(settings.enabled)
    )
    baselines = current_entries(entries, settings.oldest_baseline_day)
    alerts = check_samples(pending, baselines, settings, *added_columns(prior_alerts))
    if DAY_PARTITION in prior_alerts.columns:
        alerts = with_day_partition(alerts, epoch_to_timestamp("sample_timestamp"))
    alerts = stage(alerts)
    alerts.to(prior_alerts.schema).write.insertInto(names.prior_alerts)
    return alerts


def _get_partition_column(source: str) -> str:
    return DAY_PARTITION if source in _TIMES else "entry_date"
