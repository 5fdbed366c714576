"""Jobs that ingest uploaded result files into the sample tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.days import DateRange
from driftwatch.functions.kinds import by_kind, is_any_kind, is_complete
from driftwatch.functions.labels import label
from driftwatch.functions.limits import Limits
from driftwatch.functions.numbers import finite_or_null
from driftwatch.functions.times import MICROS_PER_SECOND, utc_day
from driftwatch.operators.alerts import with_baseline
from driftwatch.operators.baselines import entries_for_day
from driftwatch.operators.joins import (
    with_match_flag,
    lookup_join,
    anti_join,
    semi_join_large_table,
)
from driftwatch.operators.quantiles import exact_median
from driftwatch.operators.repairs import REPAIR_FLAGS, with_repairs
from driftwatch.operators.samples import (
    DAY_PARTITION,
    deduplicate_samples,
    deduplicate_with_counts,
    with_day_partition,
    with_path,
    with_series,
    flatten_series,
    with_time,
)
from driftwatch.series import LATENCY, NETWORK_SETTINGS, SETUP_COLUMNS, THROUGHPUT
from driftwatch.settings import DEFAULTS, Settings
from driftwatch.sizing import (
    SAMPLES,
    pack_small_files,
    auto_partition,
    scale_shuffle_partitions,
)
from driftwatch.sources import schemas
from driftwatch.sources.result_files import read_result_files
from driftwatch.sources.result_lines import (
    SAMPLE_FIELDS,
    UPLOAD_ORDER,
    get_first_uploads,
    invalid_lines,
    is_late,
    parse_lines,
    valid_lines,
)
from driftwatch.sources.scratch import stage
from driftwatch.workspace import Workspace

RECEIVED_LINES = f"{schemas.INPUT_TABLES['result_lines']}, upload_day date"


def import_result_lines(
    workspace: Workspace,
    parsed_lines: DataFrame | None = None,
    existing_samples: DataFrame | None = None,
) -> DataFrame:
    """Append new samples from ``result_lines``, or ``parsed_lines`` if given, to ``raw_samples``.

    Returns the appended samples. A caller that has already looked up which samples are loaded can
    pass them as ``existing_samples`` to avoid a table scan.
    """
    if parsed_lines is None:
        parsed_lines = stage(parse_lines(workspace.read("result_lines")))

    invalid = invalid_lines(parsed_lines)
    quarantine = workspace.table("quarantined_lines", invalid.schema.toDDL())
    quarantine.append_if_any(anti_join(invalid, quarantine.read(), UPLOAD_ORDER))

    table = workspace.table("raw_samples")
    uploaded_samples = get_first_uploads(valid_lines(parsed_lines)).select(
        *SAMPLE_FIELDS, "file_path", "line_no"
    )
    if existing_samples is None:
        existing_samples = semi_join_large_table(
            table.read(), parsed_lines, ["sample_uri"]
        )
    new_samples = with_day_partition(
        anti_join(uploaded_samples, existing_samples, ["sample_uri"])
    )
    return table.append_if_any(new_samples, widen=True).drop(DAY_PARTITION)


def result_file_import(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the uploaded result lines into ``raw_samples`` and return the new samples.

    Samples are deduplicated by keeping the first uploaded line, along with its file path and line
    number. Invalid lines go to ``quarantined_lines``. The load is idempotent.
    """
    return import_result_lines(Workspace(spark, data_dir, settings))


def ingest_result_folder(
    workspace: Workspace,
    folder: str,
    path_mapper: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Store the lines of the files under ``folder`` in ``received_lines`` and load their samples.

    Returns every line of those files with its ``outcome``: ``blank``, ``invalid``, ``known`` (its
    sample was delivered in ``raw_samples``), ``loaded``, or ``repeat`` (a duplicate of a loaded
    line). Reruns add only new data, even after an interruption. On return, all files in the result
    are persisted and their owner may delete them; the library never does.

    ``path_mapper`` maps a path under the folder to the ``file_path`` that is recorded.
    """
    with pack_small_files(workspace.spark):
        lines = read_result_files(workspace.spark, folder)
    if path_mapper:
        lines = lines.withColumn("file_path", path_mapper(F.col("file_path")))
    received_table = workspace.table(
        "received_lines", RECEIVED_LINES, partition_by=["upload_day"]
    )
    parsed_lines = stage(parse_lines(lines, all_bodies=True))
    dated_lines = parsed_lines.select(
        *lines.columns, utc_day("uploaded_at").alias("upload_day")
    )
    upload_days = (
        dated_lines.agg(F.collect_set("upload_day")).first()[0]
        if received_table.version()
        else []
    )
    existing_lines = received_table.read().filter(F.col("upload_day").isin(upload_days))
    received_table.append_if_any(anti_join(dated_lines, existing_lines, UPLOAD_ORDER))

    # Reuse one sample table lookup for both the import and the outcomes.
    samples = semi_join_large_table(
        workspace.read("raw_samples"), parsed_lines, ["sample_uri"]
    )
    empty_sources = parsed_lines.select("file_path", "line_no").limit(0)
    source = F.struct("file_path", "line_no").alias("source")
    existing_samples = stage(
        deduplicate_samples(
            samples.unionByName(empty_sources, allowMissingColumns=True), source
        )
    )
    new_samples = import_result_lines(workspace, parsed_lines, existing_samples)
    sources = existing_samples.unionByName(new_samples.select("sample_uri", source))

    is_valid = F.col("status") == "valid"
    outcome = (
        F.when(~is_valid, F.col("status"))
        .when(F.isnull("source.file_path"), "known")
        .when(F.col("source") == F.struct("file_path", "line_no"), "loaded")
        .otherwise("repeat")
    )
    return lookup_join(parsed_lines, sources, ["sample_uri"], "left").select(
        *lines.columns,
        F.when(is_valid, F.col("sample_uri")).alias("sample_uri"),
        outcome.alias("outcome"),
    )


def daily_cycle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load new result files, recompute baselines, and return the alerts for the run day.

    Baselines are written to ``daily_baselines``, and alerts to ``daily_alerts`` and its log. No
    stored baseline or watermark is required, and rerunning a day is idempotent.
    """
    workspace = Workspace(spark, data_dir, settings)
    import_result_lines(workspace)

    recent = workspace.samples(
        DateRange.ending(settings.run_day, settings.history_days + 1)
    )
    is_imported = (
        F.isnotnull("file_path") if "file_path" in recent.columns else F.lit(False)
    )
    recent = stage(
        deduplicate_samples(
            recent, "series", "day", "timestamp", "value", is_imported.alias("imported")
        )
    )
    is_run_day = F.col("day") == settings.run_day
    history = recent.filter(~is_run_day)
    baselines = stage(entries_for_day(history, settings.run_day, settings.history_days))
    workspace.table("daily_baselines", partition_by=["entry_date"]).replace_partitions(
        flatten_series(baselines), [settings.run_day]
    )

    limits = Limits.per_kind(settings)
    alerts = stage(
        with_baseline(recent.filter(is_run_day & F.lit(settings.enabled)), baselines)
        .filter(limits.alerting())
        .select(
            "sample_uri",
            "series.*",
            "value",
            "hist_avg",
            "std_dev",
            limits.side().alias("side"),
            "imported",
            F.col("timestamp").alias("sample_timestamp"),
        )
    )
    store = workspace.alert_store("daily_alerts", alerts.schema.toDDL())
    store.publish(anti_join(alerts, store.table.read(), ["sample_uri"]), "daily")
    return alerts.drop("sample_timestamp")


def loaded_file_cleanup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each uploaded file is fully loaded, with its line counts by status.

    Files that are safe to delete are listed in ``deletable_files``; their owner must delete them.
    """
    workspace = Workspace(spark, data_dir, settings)
    lines = parse_lines(workspace.read("result_lines"))
    lines = stage(lines.select("file_path", "uploaded_at", "status", "sample_uri"))
    existing_samples = semi_join_large_table(
        workspace.read("raw_samples"), lines, ["sample_uri"]
    )
    file_stats = stage(
        with_match_flag(lines, existing_samples, ["sample_uri"], "loaded")
        .groupBy("file_path")
        .agg(
            F.max("uploaded_at").alias("uploaded_at"),
            F.count("*").alias("line_count"),
            F.expr("count_if(status = 'blank') AS blank_lines"),
            F.expr("count_if(status = 'invalid') AS invalid_lines"),
            F.expr("count_if(status = 'valid' AND loaded) AS loaded_lines"),
            F.expr("count_if(status = 'valid' AND NOT loaded) AS pending_lines"),
        )
        .withColumn("deletable", F.expr("invalid_lines = 0 AND pending_lines = 0"))
    )
    workspace.table("deletable_files").replace(
        file_stats.filter("deletable").select("file_path")
    )
    return file_stats


def upload_lag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute upload lag and the number of samples that miss the window, per upload day and test."""
    lines = valid_lines(
        parse_lines(Workspace(spark, data_dir, settings).read("result_lines"))
    )
    uploads = get_first_uploads(
        lines.drop("run_uri", "metric", "value", "unit", "labels")
    )
    lag_seconds = (
        F.unix_micros("uploaded_at") - F.unix_micros("time")
    ) / MICROS_PER_SECOND
    lags = stage(
        with_time(uploads)
        .filter(F.isnotnull("time"))
        .select(
            utc_day("uploaded_at").alias("upload_day"),
            "test",
            "file_path",
            lag_seconds.alias("value"),
            is_late(settings.window_days).alias("late"),
        )
    )
    keys = ["upload_day", "test"]
    totals = lags.groupBy(keys).agg(
        F.count_if("late").alias("too_late_samples"),
        F.count_distinct("file_path").alias("files"),
        F.max("value").alias("max_lag_seconds"),
    )
    return (
        exact_median(lags, keys, "median_lag_seconds", staged=True)
        .join(totals, keys)
        .select(
            *keys,
            "samples",
            "too_late_samples",
            "files",
            "median_lag_seconds",
            "max_lag_seconds",
        )
    )


@auto_partition(SAMPLES, stores_result=True)
def sample_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each raw sample a status: ``ok``, or the first validation rule it fails.

    After deduplication, valid samples go to ``clean_samples`` and invalid ones to
    ``quarantined_samples``. Both are populated in a single scan and write, partitioned by day.
    """
    workspace = Workspace(spark, data_dir, settings)
    samples = deduplicate_with_counts(workspace.read("raw_samples"))
    status = _validation_status(settings).alias("status")
    validated = with_series(with_time(samples)).select(*samples.columns, status)
    verdict = F.when(F.col("status") == "ok", "clean").otherwise("quarantined")
    table = workspace.table(
        "validated_samples", partition_by=["_verdict", DAY_PARTITION]
    )
    written = table.replace(
        with_day_partition(validated).withColumn("_verdict", verdict)
    )
    return written.select("sample_uri", "test", "metric", "copies", "status")


@auto_partition(SAMPLES, stores_result=True)
def sample_repair(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rewrite ``raw_samples``, deduplicating it and normalizing names, timestamps and units.

    These errors would otherwise raise false alerts or prevent a sample from being evaluated.
    Returns all samples with their repair flags. The originals of changed samples are written to
    ``raw_samples_archive``.
    """
    workspace = Workspace(spark, data_dir, settings)
    table = workspace.table("raw_samples")
    samples = deduplicate_with_counts(table.read()).drop("copies")
    is_changed = F.expr(" OR ".join(REPAIR_FLAGS))
    repaired = with_day_partition(with_repairs(samples)).withColumns(
        {"was": F.when(is_changed, F.col("was")), "changed": is_changed}
    )
    # Each task buffers its rows in two sorts (by sample, by day), and each takes whole memory pages.
    with scale_shuffle_partitions(spark, factor=2.5):
        draft = table.draft(repaired, flag="changed", notes=["was", *REPAIR_FLAGS])

    # Archive first with an idempotency tag, so a failure in between cannot lose or duplicate rows.
    originals = draft.flagged.select("sample_uri", "run_uri", "labels", "was.*")
    archive = workspace.table("raw_samples_archive", schemas.SAMPLES)
    archive.append_once(originals, f"of-{table.version()}")
    table.replace(draft)
    # Coalesce: with one file per task and day, a scan would launch a task for every few files.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return draft.rows.select(*SAMPLE_FIELDS, *REPAIR_FLAGS).coalesce(num_partitions)


@auto_partition(SAMPLES, stores_result=True)
def wide_table_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten the raw samples into ``built_wide_samples``, a table for the generic check."""
    workspace = Workspace(spark, data_dir, settings)
    timestamped = with_time(workspace.read("raw_samples")).filter(F.isnotnull("time"))
    mtu = F.col("vm_1_mtu")
    flattened = with_path(
        timestamped, {name: label(name) for name in NETWORK_SETTINGS}
    ).withColumn(
        "vm_1_mtu", F.when(mtu.rlike(r"\A[0-9]{1,18}\z"), mtu.try_cast("long"))
    )
    measurement_columns = ("run_uri", "test", "metric", finite_or_null("value"), "unit")
    wide_samples = deduplicate_samples(
        flattened,
        *measurement_columns,
        F.col("time").alias("date_time"),
        *SETUP_COLUMNS,
    )
    table = workspace.table("built_wide_samples", partition_by=[DAY_PARTITION])
    return table.replace(with_day_partition(wide_samples, "date_time")).drop(
        DAY_PARTITION
    )


def _validation_status(settings: Settings) -> Column:
    regions = F.concat("series.sending_region", "series.receiving_region")
    return (
        F.when(F.isnull("time"), "bad_time")
        .when(F.col("day") > settings.run_day, "future")
        .when(F.isnull(finite_or_null("value")), "no_value")
        .when(F.col("value") <= 0, "not_positive")
        .when(F.expr("labels IS NULL OR labels = ''"), "no_labels")
        .when(~is_any_kind(), "ok")
        .when(~is_complete(), "no_series")
        .when(regions.contains("|"), "bad_region")
        .when(
            ~F.col("unit").eqNullSafe(by_kind(LATENCY.unit, THROUGHPUT.unit)),
            "wrong_unit",
        )
        .otherwise("ok")
    )
