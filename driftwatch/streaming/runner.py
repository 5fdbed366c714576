"""Read incoming files as a stream and pass each micro-batch to a job's handler."""

from collections.abc import Callable
from time import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.times import SECONDS_PER_DAY, day_start
from driftwatch.sources import schemas
from driftwatch.sources.files import is_folder, glob_paths
from driftwatch.sources.scratch import stage, staging_scope
from driftwatch.sources.tables import APPEND
from driftwatch.workspace import Workspace

BatchHandler = Callable[[DataFrame, str], None]


def read_table_stream(
    workspace: Workspace, table: str, schema: str | None = None
) -> DataFrame:
    """Stream an input table, including both upstream files and files appended by jobs."""

    def read_files(path: str, **options: object) -> DataFrame:
        return (
            workspace.spark.readStream.schema(schema or schemas.INPUT_TABLES[table])
            .option("maxFilesPerTrigger", workspace.settings.files_per_batch)
            # By default, Spark skips files modified over a week before the newest file seen.
            .option("maxFileAge", "36500d")
            .options(**options)
            .parquet(path)
        )

    path = workspace.input_path(table)
    if table not in schemas.MAINTAINED_TABLES and not glob_paths(workspace.spark, path):
        raise FileNotFoundError(f"there is no table {path}")
    # The file source accepts a single file or a nonexistent path only as a glob pattern.
    upstream = read_files(
        path
        if is_folder(workspace.spark, path)
        else workspace.input_path("{" + table + "}")
    )
    if workspace.settings.state_dir is None:
        return upstream
    appended = read_files(
        f"{workspace.state_path(table)}/*.{APPEND}.*", recursiveFileLookup=True
    )
    return upstream.unionByName(appended, allowMissingColumns=True)


def run_stream(
    workspace: Workspace, name: str, stream: DataFrame, process_batch: BatchHandler
) -> None:
    """Call ``process_batch(batch_df, tag)`` for each unprocessed micro-batch of stream ``name``.

    After a restart, the unfinished batch is replayed with the same rows and tag. Writes already
    committed under that tag are skipped, so each takes effect exactly once.

    A polling stream stops at the end of its run day, since its windows and baselines are specific
    to that day.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(workspace.spark):
            process_batch(batch_df, f"{name}-{batch_id}")

    interval = workspace.settings.poll_seconds
    seconds_left = (
        day_start(workspace.settings.run_day) + SECONDS_PER_DAY - time()
        if interval
        else 0
    )
    is_polling = seconds_left > 0
    trigger = (
        {"processingTime": f"{interval} seconds"}
        if is_polling
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.option(
            "checkpointLocation", workspace.state_path(f"checkpoints/{name}")
        )
        .foreachBatch(on_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination(seconds_left if is_polling else None)
    finally:
        query.stop()


def run_stream_to_run_day(
    workspace: Workspace, name: str, stream: DataFrame, process_batch: BatchHandler
) -> None:
    """Run a stream with `run_stream`, deferring rows whose ``day`` is after the run day.

    The checkpoint marks their files as processed, so deferred rows are buffered in the table
    ``<name>_parked`` and processed at the start of the first run on or after their day. After a
    restart, a row may be redelivered under a different tag, so ``process_batch`` must deduplicate
    samples.
    """
    deferred_table = workspace.table(f"{name}_parked", partition_by=["day"])
    is_due = F.col("day") <= workspace.settings.run_day

    if deferred_table.version():
        for day in sorted(
            deferred_table.read().filter(is_due).agg(F.collect_set("day")).first()[0]
        ):
            due_df = deferred_table.read().filter(F.col("day") == day)
            with staging_scope(workspace.spark):
                process_batch(due_df, f"{name}-{day}-parked{deferred_table.version()}")
            deferred_table.replace_partitions(due_df.limit(0), [day])

    def process_or_defer(batch_df: DataFrame, tag: str) -> None:
        batch_df = stage(batch_df)
        if not (future_df := batch_df.filter(~is_due)).isEmpty():
            deferred_table.append(future_df.hint("rebalance", "day"))
        process_batch(batch_df.filter(is_due), tag)

    run_stream(workspace, name, stream, process_or_defer)
